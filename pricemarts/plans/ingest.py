"""The ingest job: vendor downloads to clean bars, landed CSVs and the series export.

One plan covers every ticker. Unusable downloads (failed, empty, with an
unparseable date, or losing every row) are skipped and the rest go on; the
run fails only when nothing usable is left.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions.text import unique_file_key
from ..operators import standardise as S
from ..schemas import VENDOR_BAR_COLUMNS
from ..session import new_run_dir
from ..sources import landing, tables, wide_files
from . import marts as M

DEFAULT_AS_OF = dt.date(2025, 7, 1)


class NoUsableDownloads(RuntimeError):
    """Raised when no download (or no listed ticker) is left to ingest."""


@dataclass
class IngestResult:
    root: str
    bars: DataFrame
    downloads: DataFrame
    csv_lines: DataFrame
    series: DataFrame
    summary: DataFrame
    cleaning: DataFrame | None


def require_rows(df: DataFrame, what: str) -> None:
    if df.limit(1).count() == 0:
        raise NoUsableDownloads(f"no {what} left to ingest")


def latest_download_bars(bars: DataFrame, dl: DataFrame) -> DataFrame:
    """Rows of each ticker's latest usable download.

    A download can hold rows of another symbol; those belong to that symbol's own latest download.
    """
    latest = S.latest_download_per_ticker(dl.where("usable")).select("fetch_id", "ticker")
    return bars.join(latest, ["fetch_id", "ticker"], "left_semi").select(bars.columns)


def ingest_summary(bars: DataFrame) -> DataFrame:
    """Tickers processed, rows, first and last date."""
    return bars.agg(F.countDistinct("ticker").cast("long").alias("tickers"),
                    F.count(F.lit(1)).cast("long").alias("row_count"),
                    F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def cleaning_counts(vendor: DataFrame, dl: DataFrame) -> DataFrame:
    """Rows dropped as empty bars and rows kept, per ticker, over 'ok' downloads whose dates parse."""
    parsed = dl.where("parsed").select("fetch_id")
    rows = vendor.join(parsed, "fetch_id", "left_semi")
    empty = S.all_values_missing()
    return (rows.groupBy(F.upper("symbol").alias("ticker"))
            .agg(F.count_if(empty).cast("long").alias("rows_dropped"),
                 F.count_if(~empty).cast("long").alias("rows_kept")))


def fetch_status(dl: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per requested ticker: downloads, usable and failed ones, last usable time, status."""
    per_ticker = dl.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if("usable").alias("usable_fetches"),
        F.max(F.when(F.col("usable"), F.col("fetched_at"))).alias("last_usable_at"))
    listed = watchlist.select("ticker").distinct().withColumn("in_watchlist", F.lit(True))
    both = per_ticker.join(listed, "ticker", "full")
    fetches = F.coalesce("fetches", F.lit(0)).cast("long")
    usable = F.coalesce("usable_fetches", F.lit(0)).cast("long")
    return both.select(
        "ticker", fetches.alias("fetches"), usable.alias("usable_fetches"),
        (fetches - usable).alias("failed_fetches"), "last_usable_at",
        F.when(fetches == 0, F.lit("never_fetched")).when(usable == 0, F.lit("failed"))
         .otherwise(F.lit("ok")).alias("status"),
        F.coalesce("in_watchlist", F.lit(False)).alias("in_watchlist"))


def vendor_revisions(bars: DataFrame, dl: DataFrame) -> DataFrame:
    """How the vendor's close for each (ticker, date) varied across downloads.

    Distinct downloads and closes are counted by their dense ranks. Several distinct
    counts in one aggregate would copy every row for each and sort the copies before the shuffle.
    """
    rows = (bars.where(F.col("close").isNotNull()).select("ticker", "date", "close", "fetch_id")
                .join(dl.select("fetch_id", "fetched_at"), "fetch_id"))
    key = Window.partitionBy("ticker", "date")
    ranked = rows.select("*", F.dense_rank().over(key.orderBy("fetch_id")).alias("nth_download"),
                         F.dense_rank().over(key.orderBy("close")).alias("nth_version"))
    return (ranked.groupBy("ticker", "date")
            .agg(F.max("nth_download").cast("long").alias("downloads"),
                 F.max("nth_version").cast("long").alias("versions"),
                 F.min("close").alias("min_close"), F.max("close").alias("max_close"),
                 F.max_by("close", F.struct("fetched_at", "fetch_id")).alias("latest_close")))


def split_mismatches(stg: DataFrame, latest_bars: DataFrame, max_factor: int = 50,
                     tolerance: float = 0.01) -> DataFrame:
    """Stored closes that differ from the newest download by a whole split factor.

    A pair matches factor f (2..max_factor) when stored / downloaded lies
    within ``tolerance`` of f. The windows of neighbouring factors do not
    overlap, so the nearest factor is the only candidate.
    """
    stored = stg.select("ticker", "date", F.col("close").cast("double").alias("stored"))
    fresh = latest_bars.select("ticker", "date", F.col("close").alias("fresh"))
    pairs = stored.join(fresh, ["ticker", "date"]).where((F.col("stored") > 0) & (F.col("fresh") > 0))
    ratio = F.col("stored") / F.col("fresh")
    pairs = pairs.where(ratio.between(1, max_factor + 1))  # also keeps the cast below within its range
    factor = F.least(F.round(ratio), F.lit(max_factor)).cast("int")
    matched = pairs.select("ticker", "date", factor.alias("factor"), ratio.alias("ratio")).where(
        (F.col("factor") >= 2) & (F.col("factor") <= max_factor)
        & (F.abs(F.col("ratio") - F.col("factor")) <= F.lit(tolerance) * F.col("factor")))
    return (matched.groupBy("ticker", "factor")
            .agg(F.count(F.lit(1)).cast("long").alias("row_count"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date")))


def chosen_downloads(dl: DataFrame, tickers: DataFrame, as_of, years: int) -> DataFrame:
    """``fetch_id`` and ``ticker`` of each listed ticker's latest fitting download."""
    listed = tickers.select(F.col(tickers.columns[0]).alias("ticker")).distinct()
    fitting = S.fitting_downloads(dl, as_of, years).join(listed, "ticker", "left_semi")
    return S.latest_download_per_ticker(fitting).select("fetch_id", "ticker")


def window_bars(vendor: DataFrame, dl: DataFrame, tickers: DataFrame, as_of, years: int) -> DataFrame:
    """For each listed ticker, its latest fitting download cut to the requested window."""
    chosen = chosen_downloads(dl, tickers, as_of, years)
    rows = S.standardise_rows(vendor)
    rows = rows.join(chosen, ["fetch_id", "ticker"], "left_semi").select(rows.columns)
    return S.in_window(rows, as_of, years)


def land_and_export(spark: SparkSession, bars: DataFrame, dl: DataFrame, root: str,
                    landing_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Land one CSV per ticker and write the series export for ``bars`` (one download each)."""
    lines = landing.csv_lines(bars, dl, unique_file_key(F.col("ticker")))
    landing.land_csv_lines(lines, landing_dir or f"{root}/landed_csv")
    series = landing.write_series_json(landing.ticker_series(bars), f"{root}/series_json")
    return lines, series


def ingest(spark: SparkSession, vendor: DataFrame, fetch_log: DataFrame,
           out_dir: str | None = None, landing_dir: str | None = None) -> IngestResult:
    """Standardise every usable download, land CSVs, export series, report counts."""
    root = out_dir or new_run_dir(spark, "ingest")
    dl = tables.write_parquet(S.downloads(vendor, fetch_log), f"{root}/downloads")
    require_rows(dl.where("usable"), "usable download")
    bars = tables.write_parquet(S.usable_bars(vendor, dl), f"{root}/bars", sort_within=["ticker", "date"])
    latest = latest_download_bars(bars, dl)
    lines, series = land_and_export(spark, latest, dl, root, landing_dir)
    summary = tables.write_parquet(ingest_summary(bars).coalesce(1), f"{root}/summary")
    cleaning = tables.write_parquet(cleaning_counts(vendor, dl), f"{root}/cleaning_counts")
    return IngestResult(root, bars, dl, lines, series, summary, cleaning)


def ingest_window(spark: SparkSession, vendor: DataFrame, fetch_log: DataFrame, tickers: DataFrame,
                  years: int = 5, as_of=DEFAULT_AS_OF, out_dir: str | None = None,
                  landing_dir: str | None = None) -> IngestResult:
    """The ingest command for a ticker list and history length."""
    root = out_dir or new_run_dir(spark, "ingest_window")
    dl = tables.write_parquet(S.downloads(vendor, fetch_log), f"{root}/downloads")
    bars = tables.write_parquet(window_bars(vendor, dl, tickers, as_of, years), f"{root}/bars",
                                sort_within=["ticker", "date"])
    require_rows(bars, "listed ticker with a fitting download")
    lines, series = land_and_export(spark, bars, dl, root, landing_dir)
    summary = tables.write_parquet(ingest_summary(bars).coalesce(1), f"{root}/summary")
    return IngestResult(root, bars, dl, lines, series, summary, None)


@dataclass
class WideIngestResult:
    root: str
    bars: DataFrame
    files: DataFrame


def ingest_wide_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> WideIngestResult:
    """Clean daily bars from a folder of vendor files with one column per metric and ticker.

    ``files`` tells which files were refused and why; the others are loaded. Bars
    are standardised like those of single downloads and have no ``fetch_id``.
    """
    root = out_dir or new_run_dir(spark, "ingest_wide_files")
    files = wide_files.read_files(spark, folder)
    rows = tables.write_parquet(wide_files.wide_to_long(files), f"{root}/rows")
    judged = tables.write_parquet(wide_files.judge_files(files, rows), f"{root}/files")
    loaded = rows.join(judged.where("reason is null"), "file_name", "left_semi")
    bars = S.standardise_rows(loaded.withColumn("fetch_id", F.lit(None).cast("long")))
    bars = tables.write_parquet(bars.select([c for c in VENDOR_BAR_COLUMNS if c != "fetch_id"]), f"{root}/bars", sort_within=["ticker", "date"])
    require_rows(bars, "file with a bar")
    return WideIngestResult(root, bars, judged)


# ---------------------------------------------------------------------------
# Runnable jobs over a folder of input tables.

def _inputs(spark: SparkSession, tables_dir: str):
    return tables.vendor_bars(spark, tables_dir), tables.fetch_log(spark, tables_dir)


def _downloads(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    vendor, log = _inputs(spark, tables_dir)
    return vendor, S.downloads(vendor, log)


def run_ingest_vendor_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest(spark, *_inputs(spark, tables_dir)).bars


def run_ticker_series_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    vendor, dl = _downloads(spark, tables_dir)
    latest = latest_download_bars(S.usable_bars(vendor, dl), dl)
    return landing.write_series_json(landing.ticker_series(latest),
                                     f"{new_run_dir(spark, 'series_export')}/series_json")


def run_land_ticker_csvs(spark: SparkSession, tables_dir: str) -> DataFrame:
    vendor, dl = _downloads(spark, tables_dir)
    root = new_run_dir(spark, "land_csv")
    dl = tables.write_parquet(dl, f"{root}/downloads")
    latest = tables.write_parquet(latest_download_bars(S.usable_bars(vendor, dl), dl), f"{root}/bars")
    lines = landing.csv_lines(latest, dl)
    landing.land_csv_lines(lines, f"{root}/landed_csv")
    return lines


def run_fetch_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, dl = _downloads(spark, tables_dir)
    return fetch_status(dl, tables.watchlist(spark, tables_dir))


def run_cleaning_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    vendor, dl = _downloads(spark, tables_dir)
    return cleaning_counts(vendor, dl)


def run_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    vendor, dl = _downloads(spark, tables_dir)
    return ingest_summary(S.usable_bars(vendor, dl))


def run_vendor_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    vendor, dl = _downloads(spark, tables_dir)
    return vendor_revisions(S.usable_bars(vendor, dl), dl)


def run_split_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    vendor, dl = _downloads(spark, tables_dir)
    latest = latest_download_bars(S.usable_bars(vendor, dl), dl)
    return split_mismatches(M.staged(spark, tables_dir), latest)


def run_ingest_tickers_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    vendor, log = _inputs(spark, tables_dir)
    return ingest_window(spark, vendor, log, tables.watchlist(spark, tables_dir).select("ticker")).bars
