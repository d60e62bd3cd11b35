"""Scheduled refreshes, backfills and replays of the stored price table.

A refresh takes each watchlist ticker's latest usable download that ends by
``as_of`` and covers ``years`` years, keeps its rows from the trailing window,
and upserts them into stored history; then every model is rebuilt and checked.
A backfill does the same into an empty table. A replay applies every usable
download in time order; its final state is "the last download holding a key
wins", so it is computed as one grouped reduction instead of a loop.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.numeric import to_price
from ..operators import standardise as S
from ..operators.quality import DataQualityError, failed_checks
from ..operators.upsert import changes, stamp, upsert
from ..schemas import KEY, empty_price_table
from ..session import new_run_dir, utc_now
from ..sources import download_index, tables
from ..sources.landing import read_csv_folder
from .build import build_and_test
from .ingest import DEFAULT_AS_OF, chosen_downloads, ingest_window, land_and_export, require_rows, window_bars
from .load import load_price_csvs


# Preference among different rows of one download for one key, and output order.
BATCH_PREFERENCE = ["close", "open", "high", "low", "adjusted_close", "volume"]
VALUE_ORDER = ["open", "high", "low", "close", "adjusted_close", "volume"]


@dataclass
class RefreshResult:
    root: str
    table: DataFrame
    checks: DataFrame


def as_batch(bars: DataFrame, dl: DataFrame) -> DataFrame:
    """Standardised vendor rows as price-table values, one row per download and key.

    adjusted_close copies close when the download has no adj_close at all;
    rows without a close are dropped; exact repeats count once. Should a
    download hold two different rows for one (date, ticker), the greatest by
    (close, open, high, low, adjusted_close, volume), nulls smallest, is kept,
    so the table stays keyed and the choice never depends on row order.
    """
    flags = dl.select("fetch_id", "has_adj_close")
    rows = bars.join(flags, "fetch_id").where(F.col("close").isNotNull())
    values = rows.select(
        "fetch_id", "date", "ticker",
        *[to_price(c).alias(c) for c in ("open", "high", "low", "close")],
        F.when(F.col("has_adj_close"), to_price("adjusted_close")).otherwise(to_price("close"))
         .alias("adjusted_close"),
        F.col("volume").try_cast("long").alias("volume"))
    best = F.max(F.struct(*BATCH_PREFERENCE)).alias("v")
    return (values.groupBy("fetch_id", "date", "ticker").agg(best)
                  .select("fetch_id", "date", "ticker", *[F.col(f"v.{c}").alias(c) for c in VALUE_ORDER]))


def refresh_batch(vendor: DataFrame, dl: DataFrame, tickers: DataFrame, as_of, years: int) -> DataFrame:
    """The batch a refresh merges: listed tickers' latest fitting downloads that can be stored, windowed."""
    dl = dl.where("reason is null")
    return as_batch(window_bars(vendor, dl, tickers, as_of, years), dl).drop("fetch_id")


def refresh(spark: SparkSession, stored: DataFrame | None, vendor: DataFrame, fetch_log: DataFrame,
            watchlist: DataFrame, as_of=DEFAULT_AS_OF, years: int = 1, now: dt.datetime | None = None,
            out_dir: str | None = None, strict: bool = True, index_dir: str | None = None) -> RefreshResult:
    """Merge the trailing window into history, rebuild every model, run the checks.

    ``stored`` None starts from an empty table (a backfill). With ``strict`` a
    failed check raises after the tables are published. ``vendor`` is a scan of
    landed files. ``index_dir`` keeps how their downloads were judged: a later
    refresh with the same folder reads only files that landed since, and those
    that hold the downloads it merges.
    """
    root = out_dir or new_run_dir(spark, "refresh")
    now = now or utc_now()
    stored = stored if stored is not None else empty_price_table(spark)
    index = download_index.update(vendor, index_dir or f"{root}/index")
    dl = tables.write_parquet(S.classify_downloads(S.combine_stats(index), fetch_log), f"{root}/downloads").where("reason is null")
    listed = watchlist.select("ticker")
    needed = download_index.rows_of(vendor, index, chosen_downloads(dl, listed, as_of, years))
    bars = tables.write_parquet(window_bars(needed, dl, listed, as_of, years), f"{root}/bars",
                                sort_within=["ticker", "date"])
    require_rows(bars, "watchlist ticker with a fitting download")
    land_and_export(spark, bars, dl, root)
    batch = stamp(as_batch(bars, dl).drop("fetch_id"), now)
    table = tables.write_price_table(upsert(stored, batch), f"{root}/price_table")
    return _publish(spark, root, table, f"{root}/price_table", watchlist, strict)


def _publish(spark: SparkSession, root: str, table: DataFrame, path: str, watchlist: DataFrame, strict: bool) -> RefreshResult:
    """Make a new price table the current one, rebuild every model and run the checks."""
    tables.name_table(spark, path, tables.PRICES)
    _, report = build_and_test(spark, table, watchlist, out_dir=f"{root}/models", strict=False)
    failed = failed_checks(report) if strict else []
    if failed:
        raise DataQualityError(failed)
    return RefreshResult(root, table, report)


def refresh_from_landed_csvs(spark: SparkSession, stored: DataFrame | None, vendor: DataFrame, fetch_log: DataFrame,
                             watchlist: DataFrame, as_of=DEFAULT_AS_OF, years: int = 1, now: dt.datetime | None = None,
                             landing_dir: str | None = None, out_dir: str | None = None, strict: bool = True) -> RefreshResult:
    """Land the downloads as CSV files, load the files of that folder, rebuild and check every model.

    Files that other runs left in ``landing_dir`` are loaded too, which repeats
    nothing. With ``strict`` a failed check raises after the tables are published.
    """
    root = out_dir or new_run_dir(spark, "landed_refresh")
    landing_dir = landing_dir or f"{root}/landed_csv"
    ingest_window(spark, vendor, fetch_log, watchlist.select("ticker"), years, as_of, f"{root}/ingest", landing_dir)
    loaded = load_price_csvs(spark, read_csv_folder(spark, landing_dir), stored, now, f"{root}/load", repeats_count_once=True)
    return _publish(spark, root, loaded.table, f"{loaded.root}/price_table", watchlist, strict)


def replay_winners(vendor: DataFrame, dl: DataFrame, *more: str) -> DataFrame:
    """Per (date, ticker): the batch row of the latest usable download holding it."""
    return winners_from_bars(S.usable_bars(vendor, dl), dl, *more)


def winners_from_bars(bars: DataFrame, dl: DataFrame, *more: str) -> DataFrame:
    """Latest download that can be stored wins each key of standardised ``bars``; ``more`` adds ``fetch_id``.

    ``ingested_at`` is that download's fetched_at read as UTC without zone.
    The reduction is a grouped max_by, combined map-side, so a key fetched by
    thousands of downloads (a benchmark symbol) never meets in one place whole.
    """
    usable = dl.where("reason is null")
    rows = as_batch(bars.join(usable.select("fetch_id"), "fetch_id", "left_semi"), usable).join(
        usable.select("fetch_id", "fetched_at"), "fetch_id")
    latest = F.max_by(F.struct("open", "high", "low", "close", "adjusted_close", "volume",
                               F.col("fetched_at").cast("timestamp_ntz").alias("ingested_at"), *more),
                      F.struct("fetched_at", "fetch_id"))
    return (rows.groupBy(*KEY).agg(latest.alias("w"))
                .select(*KEY, "w.*"))


def replay(spark: SparkSession, stored: DataFrame, vendor: DataFrame, fetch_log: DataFrame,
           out_dir: str | None = None, state_dir: str | None = None) -> DataFrame:
    """Stored history after applying every usable download in time order.

    ``state_dir`` keeps which downloads were applied, with their numbers of rows,
    and the row that won each key. A later call with the same folder applies the
    downloads that are not among them or have more rows by now; one that landed
    late still yields to newer ones. If later rows spoil a download that was
    applied, all are applied anew. The two parts of a state count once the second
    is written, so a stopped run is repeated from the state before it.
    """
    root = out_dir or new_run_dir(spark, "replay")
    state_dir = state_dir or f"{root}/state"
    dl = tables.write_parquet(S.downloads(vendor, fetch_log), f"{root}/downloads")
    before = tables.committed_children(spark, f"{state_dir}/winners")
    version = new_run_dir(spark, "state").rsplit("/", 1)[1]
    applying = dl.where("reason is null").select("fetch_id", "rows")
    if before:
        applied = spark.read.schema(applying.schema).parquet(f"{state_dir}/applied/{before[-1].rsplit('/', 1)[1]}")
        grown = dl.join(applied.withColumnRenamed("rows", "applied_rows"), "fetch_id").where("rows > coalesce(applied_rows, 0)")
        if not grown.where("reason is not null").isEmpty():
            before = []
    if before:
        dl = dl.join(applied.join(grown, "fetch_id", "left_anti"), "fetch_id", "left_anti")
    winners = replay_winners(vendor, dl, "fetch_id")
    if before:
        row = F.struct(*[c for c in winners.columns if c not in KEY])
        earlier = spark.read.parquet(before[-1]).withColumn("now", F.lit(False))
        winners = (winners.withColumn("now", F.lit(True)).unionByName(earlier).groupBy(*KEY)
                   .agg(F.max_by(row, F.struct("ingested_at", "fetch_id", "now")).alias("w")).select(*KEY, "w.*"))
        applying = applying.unionByName(applied).groupBy("fetch_id").agg(F.max("rows").alias("rows"))
    tables.write_parquet(applying, f"{state_dir}/applied/{version}")
    winners = tables.write_parquet(winners, f"{state_dir}/winners/{version}")
    return tables.write_price_table(upsert(stored, winners), f"{root}/price_table")


# ---------------------------------------------------------------------------
# Runnable jobs over a folder of input tables.

def _run_now(as_of: dt.date) -> dt.datetime:
    """The scheduled run time of a refresh: 02:00 UTC on its as-of day."""
    return dt.datetime.combine(as_of, dt.time(2, 0))


def run_daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh(spark, tables.price_history(spark, tables_dir), tables.vendor_bars(spark, tables_dir),
                   tables.fetch_log(spark, tables_dir), tables.watchlist(spark, tables_dir),
                   as_of=DEFAULT_AS_OF, years=1, now=_run_now(DEFAULT_AS_OF), strict=False).table


def run_refresh_from_landed_csvs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_from_landed_csvs(spark, tables.price_history(spark, tables_dir), tables.vendor_bars(spark, tables_dir),
                                    tables.fetch_log(spark, tables_dir), tables.watchlist(spark, tables_dir),
                                    now=_run_now(DEFAULT_AS_OF), strict=False).table


def run_full_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh(spark, None, tables.vendor_bars(spark, tables_dir), tables.fetch_log(spark, tables_dir),
                   tables.watchlist(spark, tables_dir), as_of=DEFAULT_AS_OF, years=5,
                   now=_run_now(DEFAULT_AS_OF), strict=False).table


def run_replay_fetch_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay(spark, tables.price_history(spark, tables_dir), tables.vendor_bars(spark, tables_dir),
                  tables.fetch_log(spark, tables_dir))


def run_pending_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    vendor, log = tables.vendor_bars(spark, tables_dir), tables.fetch_log(spark, tables_dir)
    dl = S.downloads(vendor, log)
    batch = refresh_batch(vendor, dl, tables.watchlist(spark, tables_dir).select("ticker"),
                          DEFAULT_AS_OF, 1)
    return changes(tables.price_history(spark, tables_dir), batch)
