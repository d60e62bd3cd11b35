"""Every value the vendor gave for a bar, with the time span it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..operators import standardise as S
from ..sources import tables

VALUES = ["open", "high", "low", "close", "volume"]


def bar_versions(bars: DataFrame, dl: DataFrame) -> DataFrame:
    """One row per longest run of downloads, in the order they were fetched, that agree on a bar.

    ``valid_from`` is included, ``valid_to`` is not, and null for the latest
    version. A download that gives different values for one bar says nothing
    about it; of downloads fetched at the same time the greatest id counts. Rows
    are reduced to one per bar and download first, and only downloads of one bar
    meet in a window, never all bars of a ticker.
    """
    given = F.struct(*VALUES)
    agreed = (bars.where("close is not null").groupBy("ticker", "date", "fetch_id").agg(F.min(given).alias("v"), F.max(given).alias("other"))
              .where(F.col("v").eqNullSafe(F.col("other"))).join(dl.select("fetch_id", "fetched_at"), "fetch_id")
              .groupBy("ticker", "date", "fetched_at").agg(F.max_by("v", "fetch_id").alias("v")))
    by_time = Window.partitionBy("ticker", "date").orderBy("fetched_at")
    changed = ~F.col("v").eqNullSafe(F.lag("v").over(by_time))
    numbered = agreed.withColumn("changed", changed).withColumn("version", F.count_if("changed").over(by_time))
    versions = numbered.groupBy("ticker", "date", "version").agg(F.min("fetched_at").alias("valid_from"), F.first("v").alias("v"), F.count("*").alias("downloads"))
    valid_to = F.lead("valid_from").over(Window.partitionBy("ticker", "date").orderBy("valid_from"))
    return versions.select("ticker", "date", "valid_from", valid_to.alias("valid_to"), "v.*", "downloads")


def run_bar_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    vendor = tables.vendor_bars(spark, tables_dir)
    dl = S.downloads(vendor, tables.fetch_log(spark, tables_dir))
    return bar_versions(S.usable_bars(vendor, dl), dl)
