"""Keyed upsert of bars into the price table.

A batch row replaces the stored row of its (date, ticker) key entirely,
nulls included, and stamps ``ingested_at``; new keys are inserted and nothing
is deleted. On files that cannot be updated in place this is an anti join
plus a union, written to a new location. When the batch is small, adaptive
execution turns the anti join into a broadcast, so the stored table is
streamed once without a shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from ..schemas import BAR_VALUE_COLUMNS, KEY, PRICE_TABLE, conform


def stamp(batch: DataFrame, now: dt.datetime | Column) -> DataFrame:
    """Batch rows with ``ingested_at`` = now, in the price table's column order."""
    when = now if isinstance(now, Column) else F.lit(now)
    return conform(batch.withColumn("ingested_at", when.cast("timestamp_ntz")), PRICE_TABLE)


def upsert(target: DataFrame, stamped_batch: DataFrame) -> DataFrame:
    """Replace or insert the batch's keys; keep every other stored row as it is.

    The batch must hold one row per key and carry its own ``ingested_at``.
    Tickers are compared exactly as stored.
    """
    untouched = target.join(stamped_batch.select(*KEY), KEY, "left_anti")
    return conform(untouched, PRICE_TABLE).unionByName(conform(stamped_batch, PRICE_TABLE))


def changes(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch keys the target lacks ('new') or holds with other values ('changed').

    A null equals only a null. Keys equal in all six values are absent.
    """
    stored = target.select(*KEY, *[F.col(c).alias(f"old_{c}") for c in BAR_VALUE_COLUMNS],
                           F.lit(True).alias("_held"))
    joined = batch.join(stored, KEY, "left")
    differs = None
    for c in BAR_VALUE_COLUMNS:
        d = ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
        differs = d if differs is None else differs | d
    change = F.when(F.col("_held").isNull(), F.lit("new")).when(differs, F.lit("changed"))
    return (joined.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*KEY, "change", F.col("old_close"), F.col("close").alias("new_close")))
