"""Operators that prepare text corpora for training language models.

Each module holds one operator over a DataFrame of documents, pages, vectors
or conversations; ``queries`` applies them to the stored tables. Nothing else
in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# The functions run inside tasks travel with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
