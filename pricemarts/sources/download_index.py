"""An index of judged downloads, so that a refresh reads new files and the downloads it merges.

Whether a download can be used depends on all of its rows. The index keeps the
statistics that decide it, by file and download. An update reads only files that
the index does not know yet; a reader of some downloads scans only the files
that hold them, as Spark skips the others by their path. Landed files must not
change afterwards; corrections land as new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..operators import standardise as S
from ..session import new_run_dir
from . import tables

FILE = "_metadata.file_path"
SCHEMA = f"file string, fetch_id bigint, {', '.join(f'{c} bigint' for c in S.STAT_COLUMNS)}"


def update(vendor: DataFrame, index_dir: str) -> DataFrame:
    """Add the files of ``vendor`` (a scan, perhaps with other columns selected) that are new, and return the index.

    Parts of the index count once they are written whole; a stopped update is repeated.
    """
    spark = vendor.sparkSession
    parts = tables.committed_children(spark, index_dir)
    known = [r.file for r in spark.read.schema(SCHEMA).parquet(*parts).select("file").distinct().collect()] if parts else []
    new = vendor.withColumn("file", F.col(FILE)).where(~F.col(FILE).isin(known))
    part = f"{index_dir}/{new_run_dir(spark, 'index').rsplit('/', 1)[1]}"
    tables.write_parquet(S.download_stats(new, "file", "fetch_id"), part)
    return spark.read.schema(SCHEMA).parquet(*parts, part)


def rows_of(vendor: DataFrame, index: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of the files that hold any of the ``chosen`` downloads (``fetch_id``)."""
    files = [r.file for r in index.join(chosen.select("fetch_id"), "fetch_id", "left_semi").select("file").distinct().collect()]
    return vendor.where(F.col(FILE).isin(files))
