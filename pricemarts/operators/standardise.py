"""Vendor download standardisation and download selection.

Vendor rows arrive per download (``fetch_id``). Whether a download is usable
depends on all of its rows, so usability is decided by one aggregate per
download (map-side combined, one small row per download) and joined back on
``fetch_id``. A benchmark symbol that every worker fetches holds a large share
of the rows but is spread over many downloads, so no task ever holds it whole:
downloads, not symbols, are the unit of grouping until rows are reduced to one
per (ticker, date).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.dates import iso_prefix_date
from ..functions.numeric import missing_float, round_vendor
from ..schemas import PRICE, TICKER_LENGTH, VENDOR_BAR_COLUMNS

VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]


def all_values_missing() -> Column:
    """True when open, high, low, close and volume are all null or NaN."""
    cond = None
    for c in VALUE_COLUMNS:
        m = missing_float(F.col(c))
        cond = m if cond is None else cond & m
    return cond


def too_large() -> Column:
    """True when a price or the volume, as standardised, does not fit the price table."""
    def beyond(c: str, limit: float) -> Column:
        return F.coalesce(F.abs(round_vendor(c)) >= limit, F.lit(False))

    prices = [beyond(c, 10.0 ** (PRICE.precision - PRICE.scale)) for c in ("open", "high", "low", "close", "adj_close")]
    return F.greatest(*prices, beyond("volume", 2.0 ** 63))


def download_stats(vendor: DataFrame, *by: str) -> DataFrame:
    """Per download, or by the columns named: rows, rows with an unparseable date, rows kept, rows with adj_close or with too large a value."""
    bad_date = iso_prefix_date(F.col("bar_date")).isNull()
    return (vendor.groupBy(*(by or ["fetch_id"]))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(bad_date).alias("bad_dates"),
                 F.count_if(~all_values_missing()).alias("kept_rows"),
                 F.count_if(~missing_float(F.col("adj_close"))).alias("adj_rows"),
                 F.count_if(missing_float(F.col("volume")) & ~all_values_missing()).alias("missing_volume_rows"),
                 F.count_if(too_large() & ~all_values_missing()).alias("too_large_rows")))


def downloads(vendor: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """One row per logged download with its usability.

    A download is usable when its status is 'ok', every bar_date starts with
    a real YYYY-MM-DD day, and at least one row survives the empty-bar drop.
    ``parsed`` marks 'ok' downloads whose dates all parse (usable or not).
    ``reason`` tells why a download cannot be stored: 'failed', 'bad_date',
    'no_bars', 'ticker_too_long' or 'too_large'; it is null for one that can.
    """
    return classify_downloads(download_stats(vendor), fetch_log)


def classify_downloads(stats: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Join per-download row statistics to the fetch log and decide usability."""
    log = fetch_log.select("fetch_id", "symbol", F.upper("symbol").alias("ticker"), "start_date",
                           "end_date", "fetched_at", "status")
    joined = log.join(stats, "fetch_id", "left")
    parsed = (F.col("status") == "ok") & (F.coalesce("bad_dates", F.lit(0)) == 0)
    reason = (F.when(~F.col("status").eqNullSafe("ok"), "failed").when(F.col("bad_dates") > 0, "bad_date")
              .when(F.coalesce("kept_rows", F.lit(0)) == 0, "no_bars").when(F.length("symbol") > TICKER_LENGTH, "ticker_too_long")
              .when(F.col("too_large_rows") > 0, "too_large"))
    return joined.select(
        "fetch_id", "symbol", "ticker", "start_date", "end_date", "fetched_at", "status",
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("kept_rows", F.lit(0)).alias("kept_rows"),
        (F.coalesce("adj_rows", F.lit(0)) > 0).alias("has_adj_close"),
        (F.coalesce("missing_volume_rows", F.lit(0)) > 0).alias("has_missing_volume"),
        parsed.alias("parsed"),
        (parsed & (F.coalesce("kept_rows", F.lit(0)) > 0)).alias("usable"), reason.alias("reason"))


STAT_COLUMNS = ["rows", "bad_dates", "kept_rows", "adj_rows", "missing_volume_rows", "too_large_rows"]


def combine_stats(stats: DataFrame) -> DataFrame:
    """Add up partial per-download statistics (for downloads seen in several batches)."""
    return stats.groupBy("fetch_id").agg(*[F.sum(c).alias(c) for c in STAT_COLUMNS])


def standardise_rows(vendor: DataFrame) -> DataFrame:
    """Clean every vendor row: calendar day, upper-cased ticker, 4-place NumPy rounding.

    Rows whose prices and volume are all missing are dropped; exact repeats stay.
    """
    return (vendor.where(~all_values_missing())
            .select(F.col("fetch_id"),
                    F.upper("symbol").alias("ticker"),
                    iso_prefix_date(F.col("bar_date")).alias("date"),
                    *[round_vendor(c).alias(c) for c in ("open", "high", "low", "close")],
                    round_vendor("adj_close").alias("adjusted_close"),
                    round_vendor("volume").alias("volume")))


def usable_bars(vendor: DataFrame, dl: DataFrame) -> DataFrame:
    """Standardised rows of usable downloads only."""
    usable_ids = dl.where("usable").select("fetch_id")
    return standardise_rows(vendor).join(usable_ids, "fetch_id", "left_semi").select(VENDOR_BAR_COLUMNS)


def latest_download_per_ticker(dl: DataFrame) -> DataFrame:
    """Each ticker's latest download of ``dl``: greatest fetched_at, then fetch_id.

    ``max_by`` is a plain aggregate, so it combines map-side; a ticker with
    thousands of downloads never needs all of them in one place.
    """
    return (dl.groupBy("ticker")
              .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("latest"))
              .select("ticker", F.col("latest.fetch_id").alias("fetch_id")))


def fitting_downloads(dl: DataFrame, as_of, years: int) -> DataFrame:
    """Usable downloads that end by ``as_of`` and cover at least ``years`` * 365 days."""
    return dl.where(F.col("usable") & (F.col("end_date") <= F.lit(as_of).cast("date"))
                    & (F.datediff("end_date", "start_date") >= 365 * years))


def in_window(bars: DataFrame, as_of, years: int) -> DataFrame:
    """Rows dated from ``as_of`` - 365 * years days up to, not including, ``as_of``."""
    end = F.lit(as_of).cast("date")
    return bars.where((F.col("date") >= F.date_sub(end, 365 * years)) & (F.col("date") < end))
