"""What still has to be requested from the vendor: refused downloads and gaps in the wanted history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..operators import standardise as S
from ..session import new_run_dir
from ..sources import tables
from .ingest import DEFAULT_AS_OF


def rejected_downloads(dl: DataFrame) -> DataFrame:
    """Every download that cannot be stored, with one reason and its number of bars."""
    return dl.where("reason is not null").select("fetch_id", "ticker", "fetched_at", "reason", F.col("rows").alias("bars"))


def quarantine(vendor: DataFrame, rejected: DataFrame, path: str) -> DataFrame:
    """Write the bars of rejected downloads as they came, in one folder per reason."""
    return tables.write_parquet(vendor.join(rejected.select("fetch_id", "reason"), "fetch_id"), path, partition_by=["reason"])


def plan_backfills(watchlist: DataFrame, dl: DataFrame, as_of: dt.date) -> DataFrame:
    """The longest date ranges of each listed ticker's wanted history that no stored download covers.

    ``end_date`` is exclusive, as in requests. Downloads are first reduced to one
    per ticker and start date, so a ticker's window is bounded by its calendar,
    however often it is fetched.
    """
    end = F.lit(as_of).cast("date")
    wanted = watchlist.groupBy("ticker").agg(F.date_sub(end, 365 * F.max("history_years")).alias("wanted_from"))
    covered = dl.where("reason is null").groupBy("ticker", "start_date").agg(F.max("end_date").alias("end_date"))
    ends = wanted.select("ticker", end.alias("start_date"), end.alias("end_date"))  # closes the last gap
    spans = covered.where(F.col("start_date") < end).unionByName(ends).join(wanted, "ticker")
    before = Window.partitionBy("ticker").orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    open_from = F.greatest("wanted_from", F.max("end_date").over(before))
    return (spans.select("ticker", open_from.alias("gap_from"), "start_date").where("start_date > gap_from")
            .select("ticker", F.col("gap_from").alias("start_date"), F.col("start_date").alias("end_date"),
                    F.datediff("start_date", "gap_from").cast("long").alias("days")))


def run_rejected_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    vendor, root = tables.vendor_bars(spark, tables_dir), new_run_dir(spark, "rejected_downloads")
    found = rejected_downloads(S.downloads(vendor, tables.fetch_log(spark, tables_dir)))
    rejected = tables.write_parquet(found, f"{root}/downloads")
    quarantine(vendor, rejected, f"{root}/quarantine")
    return rejected


def run_plan_backfills(spark: SparkSession, tables_dir: str) -> DataFrame:
    dl = S.downloads(tables.vendor_bars(spark, tables_dir), tables.fetch_log(spark, tables_dir))
    return plan_backfills(tables.watchlist(spark, tables_dir), dl, DEFAULT_AS_OF)
