"""Exactly-once outputs of ``foreachBatch`` streams.

An epoch is one step of a stream's stored state, usually one micro-batch. All
outputs of one try at it go below ``<root>/epochs/<number>/<attempt>``, and a
marker in ``<root>/finished``, written last, makes them count together. A stop
at any write leaves an attempt without a marker: readers ignore it, and the
replayed batch makes a new one. The replay of a finished epoch does nothing.
Nothing is ever deleted or overwritten, so a restart from the stream checkpoint
neither loses nor repeats rows.

The marker's name tells the epoch, the attempt and its outputs, so one listing
of one folder finds all that counts.

An output that is kept by key can be compacted: an epoch then also stores what all
parts so far amount to, and later readers start from there.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..schemas import KEY, PRICE_TABLE, PRICE_TABLE_COLUMNS, conform
from ..sources import tables

# A batch's changes to a keyed price table: the key's new row, or present = false
# when the key no longer has a winner and the stored row shows through again.
DELTA_SCHEMA = ("date date, ticker string, open decimal(14,4), high decimal(14,4), low decimal(14,4), "
                "close decimal(14,4), adjusted_close decimal(14,4), volume bigint, ingested_at timestamp_ntz, "
                "present boolean, epoch bigint")


#: An output is compacted once it has this many parts.
COMPACT_AFTER = 16


def hash_bucket(col, buckets: int) -> F.Column:
    """A stable bucket number of ``col`` in [0, buckets), stored with rows to skip by bucket."""
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int").alias("bucket")


def clustered(df: DataFrame, *by: str) -> DataFrame:
    """Rows in sorted ranges of ``by``, the bucket first.

    Each file then covers a narrow range of buckets, so a later filter on
    ``bucket`` skips files and row groups through Parquet statistics. The finer
    columns split a bucket with many rows over several tasks.
    """
    return df.repartitionByRange(*by).sortWithinPartitions(*by)


@dataclass(frozen=True)
class Finished:
    """An epoch whose outputs count."""
    number: int
    path: str
    outputs: frozenset[str]


def finished(spark: SparkSession, root: str) -> list[Finished]:
    """All finished epochs, oldest first."""
    folder, fs = tables._fs(spark, f"{root}/finished")
    if not fs.exists(folder):
        return []
    found = []
    for status in fs.listStatus(folder):
        number, attempt, *outputs = status.getPath().getName().split("-")
        found.append(Finished(int(number), f"{root}/epochs/{number}/{attempt}", frozenset(outputs)))
    return sorted(found, key=lambda e: e.number)


def output_paths(epochs: list[Finished], output: str) -> list[str]:
    """Where to find an output: its last compacted form and every part since."""
    whole = [k for k, e in enumerate(epochs) if f"{output}_whole" in e.outputs]
    later = epochs[whole[-1] + 1:] if whole else epochs
    return [f"{epochs[k].path}/{output}_whole" for k in whole[-1:]] + [f"{e.path}/{output}" for e in later if output in e.outputs]


def read_paths(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    """One scan over many folders, which keeps the plan the same size however many epochs exist."""
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_output(spark: SparkSession, root: str, output: str, schema: str, last: bool = False) -> DataFrame:
    """An output of every finished epoch, or of the last one only (empty when there is none)."""
    paths = output_paths(finished(spark, root), output)
    return read_paths(spark, paths[-1:] if last else paths, schema)


class Epoch:
    """One try at an epoch: it sees the outputs of earlier epochs and its own."""

    def __init__(self, spark: SparkSession, root: str, number: int):
        self.spark, self.root, self.number = spark, root, number
        done = finished(spark, root)
        self.earlier = [e for e in done if e.number < number]
        self.finished = any(e.number == number for e in done)
        self.attempt = uuid.uuid4().hex
        self.path = f"{root}/epochs/{number:018d}/{self.attempt}"
        self.outputs: list[str] = []

    def write(self, output: str, df: DataFrame) -> DataFrame:
        """Store an output and return a scan of it."""
        written = tables.write_parquet(df, f"{self.path}/{output}")
        self.outputs.append(output)
        return written

    def read(self, output: str, schema: str, only: set[int] | None = None) -> DataFrame:
        """An output of all epochs so far, or of those numbered in ``only``."""
        earlier = [e for e in self.earlier if only is None or e.number in only]
        own = output in self.outputs and (only is None or self.number in only)
        return read_paths(self.spark, output_paths(earlier, output) + [f"{self.path}/{output}"] * own, schema)

    def compact(self, output: str, schema: str, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Store what all parts of an output amount to, if there are many by now."""
        if len(output_paths(self.earlier, output)) >= COMPACT_AFTER:
            self.write(f"{output}_whole", merge(self.read(output, schema)))

    def has_earlier(self, output: str) -> bool:
        return any(output in e.outputs for e in self.earlier)

    def finish(self) -> None:
        """Make all outputs count."""
        marker, fs = tables._fs(self.spark, f"{self.root}/finished/{'-'.join([f'{self.number:018d}', self.attempt, *self.outputs])}")
        fs.create(marker, False).close()


def overlay(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    """``stored`` with each key's latest delta applied (``present`` false restores the stored row)."""
    values = [c for c in PRICE_TABLE_COLUMNS if c not in KEY] + ["present"]
    latest = (deltas.groupBy(*KEY).agg(F.max_by(F.struct(*values), "epoch").alias("d"))
                    .select(*KEY, *[F.col(f"d.{c}").alias(c) for c in values]))
    stored = conform(stored, PRICE_TABLE)
    untouched = stored.join(latest.select(*KEY), KEY, "left_anti")
    restored = stored.join(latest.where(~F.col("present")).select(*KEY), KEY, "left_semi")
    present = conform(latest.where(F.col("present")), PRICE_TABLE)
    return conform(untouched.unionByName(restored).unionByName(present), PRICE_TABLE)
