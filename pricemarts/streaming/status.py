"""A running per-ticker tally of download outcomes as fetch attempts are logged.

A stateful streaming aggregation: counts by status and the latest fetch time
per upper-cased symbol. Counting is order-free, so late or out-of-order log
rows count the same; the state store and checkpoint make restarts exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..schemas import FETCH_LOG
from . import epochs as E

STATUS_SCHEMA = "ticker string, ok bigint, empty bigint, error bigint, last_fetched_at timestamp"


def read_fetch_log_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FETCH_LOG)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def fetch_tally(log: DataFrame) -> DataFrame:
    """Per ticker: ok, empty and error downloads and the latest fetch time."""
    return (log.groupBy(F.upper("symbol").alias("ticker"))
            .agg(*[F.count_if(F.col("status") == s).cast("long").alias(s) for s in ("ok", "empty", "error")],
                 F.max("fetched_at").alias("last_fetched_at")))


def run_fetch_status_stream(spark: SparkSession, source: DataFrame, state_dir: str) -> DataFrame:
    """Keep the tally current over everything available; return the latest tally."""
    def keep(tally: DataFrame, batch_id: int) -> None:
        epoch = E.Epoch(tally.sparkSession, state_dir, batch_id)
        if not epoch.finished:
            epoch.write("tally", tally)
            epoch.finish()

    query = (fetch_tally(source).writeStream.outputMode("complete").foreachBatch(keep)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return E.read_output(spark, state_dir, "tally", STATUS_SCHEMA, last=True)
