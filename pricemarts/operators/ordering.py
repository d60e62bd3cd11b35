"""Whole-table ordering without funnelling rows through one task.

An unpartitioned window (``row_number().over(Window.orderBy(...))``) moves every
row into a single task. These operators instead range-partition the rows on the
sort keys, number rows inside each partition, and add the row count of all
earlier partitions. Only one count per partition crosses the network to build
the offsets, a table whose size is bounded by the partition count and which is
therefore safe to broadcast.

The numbered rows are written once before the offsets are counted. Range
bounds come from sampling the input, so two separate evaluations could
partition rows differently; deriving both the counts and the positions from
the stored row numbers keeps them consistent, including after a task retry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import new_run_dir
from ..sources.tables import write_parquet

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def sequential_position(df: DataFrame, order: list[Column], name: str = "position",
                        partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` over the whole DataFrame.

    Rows that tie on every key take consecutive positions in either order.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(partitions, *order)
                  .sortWithinPartitions(*order)
                  .withColumn("_row_id", F.monotonically_increasing_id()))
    numbered = write_parquet(numbered, new_run_dir(spark, "ordering"))
    ranged = (numbered.withColumn("_part", F.shiftright("_row_id", _LOCAL_BITS))
                    .withColumn("_local", F.col("_row_id").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    out = (ranged.join(F.broadcast(offsets), "_part", "left")
                 .withColumn(name, (F.coalesce("_offset", F.lit(0)) + F.col("_local") + 1).cast("long")))
    return out.drop("_row_id", "_part", "_local", "_offset")


def rank_by(df: DataFrame, value: Column, name: str, descending: bool = True,
            nulls_first: bool = True, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = SQL rank() over the whole DataFrame by ``value``.

    Equal values share a rank and the next rank skips (1, 1, 3). The rank of a
    value is the position of its first row in the sorted order, found by a
    grouped minimum over the positions; no group holds more than one value.
    """
    if descending:
        key = value.desc_nulls_first() if nulls_first else value.desc_nulls_last()
    else:
        key = value.asc_nulls_first() if nulls_first else value.asc_nulls_last()
    positioned = sequential_position(df.withColumn("_rank_value", value), [key],
                                     name="_pos", partitions=partitions)
    firsts = positioned.groupBy("_rank_value").agg(F.min("_pos").alias(name))
    out = positioned.join(firsts, positioned["_rank_value"].eqNullSafe(firsts["_rank_value"]), "inner")
    return out.drop(firsts["_rank_value"]).drop("_rank_value", "_pos")
