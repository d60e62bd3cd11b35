"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.tables import write_parquet

#: A side of a join with at most this many narrow rows (an id and a few numbers) is broadcast.
BROADCAST_ROWS = 500_000


class Memo(dict):
    """A dictionary that computes missing values; ``trim`` keeps its size bounded."""

    def __init__(self, compute: Callable, limit: int = 300_000):
        super().__init__()
        self._compute, self._limit = compute, limit

    def __missing__(self, key):
        value = self[key] = self._compute(key)
        return value

    def trim(self) -> None:
        """Forget everything once the limit is passed; call it between documents."""
        if len(self) > self._limit:
            self.clear()


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table to shared storage and read it back.

    Later steps restart from these files, so a lost executor costs one task
    and nothing before the table is computed twice.
    """
    return write_parquet(df, new_run_dir(df.sparkSession, job))


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a staged table of narrow rows for broadcast if it is small enough.

    Beyond the limit the join shuffles both sides, which gives the same result.
    """
    return F.broadcast(df) if df.count() <= rows else df
