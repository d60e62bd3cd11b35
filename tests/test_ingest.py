"""Vendor downloads to bars, landed CSV lines and the series export.

The downloads and prices here are made up for the test.
"""

import datetime as dt
import math

import pytest

from pricemarts.operators import standardise as S
from pricemarts.plans import ingest as I
from pricemarts.schemas import FETCH_LOG, RAW_VENDOR_BARS
from pricemarts.sources import landing

NAN = float("nan")
T = dt.datetime(2024, 3, 1, 2, 0, tzinfo=dt.timezone.utc)

LOG = [
    (1, "BRK-B", dt.date(2023, 3, 1), dt.date(2024, 3, 1), T, "ok", None),
    (2, "brk-b", dt.date(2023, 3, 2), dt.date(2024, 3, 2), T + dt.timedelta(days=1), "ok", None),
    (3, "BAD", dt.date(2023, 3, 1), dt.date(2024, 3, 1), T, "ok", None),
    (4, "GONE", dt.date(2023, 3, 1), dt.date(2024, 3, 1), T, "error", "timeout\nretry later"),
    (5, "EMPTY", dt.date(2023, 3, 1), dt.date(2024, 3, 1), T, "ok", None),
]
BARS = [
    (1, "BRK-B", "2024-01-02", 10.00004, 11.0, 9.0, 10.5, None, 100.0),
    (2, "brk-b", "2024-01-02 00:00:00-05:00", 10.00005, 11.0, 9.0, 10.25, None, 100.0),
    (2, "brk-b", "2024-01-03 00:00:00-05:00", 10.0, 11.0, 9.0, NAN, None, NAN),
    (2, "brk-b", "2024-01-04 00:00:00-05:00", NAN, NAN, NAN, NAN, None, None),
    (2, "brk-b", "2024-01-05 00:00:00-05:00", 10.0, 11.0, 9.0, 7.0, None, 12345678.0),
    (3, "BAD", "2024-01-02", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
    (3, "BAD", "2024-02-30", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
    (5, "EMPTY", "2024-01-02", None, NAN, None, None, None, NAN),
]


@pytest.fixture()
def vendor(spark):
    return spark.createDataFrame(BARS, RAW_VENDOR_BARS)


@pytest.fixture()
def log(spark):
    return spark.createDataFrame(LOG, FETCH_LOG)


def test_usability_and_standardisation(vendor, log):
    dl = {r.fetch_id: r for r in S.downloads(vendor, log).collect()}
    assert [fid for fid in sorted(dl) if dl[fid].usable] == [1, 2]
    bars = S.usable_bars(vendor, S.downloads(vendor, log)).orderBy("fetch_id", "date").collect()
    assert [(r.fetch_id, r.ticker, str(r.date)) for r in bars] == [
        (1, "BRK-B", "2024-01-02"), (2, "BRK-B", "2024-01-02"), (2, "BRK-B", "2024-01-03"),
        (2, "BRK-B", "2024-01-05")]
    assert bars[0].open == 10.0 and bars[1].open == 10.0      # 4-place rounding, half to even
    assert bars[2].close is None and bars[2].volume is None  # NaN becomes null


def test_cleaning_counts_and_status(spark, vendor, log):
    dl = S.downloads(vendor, log)
    counts = {r.ticker: (r.rows_dropped, r.rows_kept) for r in I.cleaning_counts(vendor, dl).collect()}
    assert counts == {"BRK-B": (1, 4), "EMPTY": (1, 0)}
    watch = spark.createDataFrame([("BRK-B",), ("NEVER",)], "ticker string")
    status = {r.ticker: (r.fetches, r.usable_fetches, r.status, r.in_watchlist)
              for r in I.fetch_status(dl, watch).collect()}
    assert status == {"BRK-B": (2, 2, "ok", True), "BAD": (1, 0, "failed", False),
                      "GONE": (1, 0, "failed", False), "EMPTY": (1, 0, "failed", False),
                      "NEVER": (0, 0, "never_fetched", True)}


def test_latest_download_lands_and_exports(vendor, log):
    dl = S.downloads(vendor, log)
    latest = I.latest_download_bars(S.usable_bars(vendor, dl), dl)
    lines = sorted((r.file_name, r.line_no, r.line) for r in landing.csv_lines(latest, dl).collect())
    assert lines == [
        ("BRK_B.csv", 1, "date,open,high,low,close,volume,ticker"),
        ("BRK_B.csv", 2, "2024-01-02,10.0,11.0,9.0,10.25,100.0,BRK-B"),
        ("BRK_B.csv", 3, "2024-01-03,10.0,11.0,9.0,,,BRK-B"),
        ("BRK_B.csv", 4, "2024-01-05,10.0,11.0,9.0,7.0,12345678.0,BRK-B"),
    ]
    series = landing.ticker_series(latest).collect()[0]
    assert series.dates == ["2024-01-02", "2024-01-03", "2024-01-05"]
    assert series.close[0] == 10.25 and series.close[1] is None and series.close[2] == 7.0
    assert series.volume == [100, 0, 12345678]


def test_no_usable_download_fails(spark, log):
    bad = spark.createDataFrame([b for b in BARS if b[0] in (3, 5)], RAW_VENDOR_BARS)
    with pytest.raises(I.NoUsableDownloads):
        I.ingest(spark, bad, log)


def test_a_download_gives_rows_of_its_own_ticker_only(spark, data_root):
    """A download of one symbol can hold a row of another; the merged table must keep one row per key."""
    from pricemarts.plans import refresh
    rows = refresh.run_daily_refresh(spark, f"{data_root}/odd")
    assert rows.groupBy("date", "ticker").count().where("count > 1").count() == 0


def test_split_factors_at_the_edges(spark):
    import datetime as dt
    day = dt.date(2024, 1, 2)
    stored = spark.createDataFrame([("A", day, 50.5), ("B", day, 9e10), ("C", day, 2.0), ("D", day, 51.0)], "ticker string, date date, close double")
    fresh = stored.withColumn("close", stored["close"] * 0 + 1)
    assert {(r.ticker, r.factor) for r in I.split_mismatches(stored, fresh).collect()} == {("A", 50), ("C", 2)}


def test_revisions_count_distinct_downloads_and_closes_without_copies_of_rows(spark, log):
    day = lambda fetch, close: (fetch, "BRK-B", "2024-01-02", 1.0, 1.0, 1.0, close, None, 1.0)
    vendor = spark.createDataFrame([day(1, 3.0), day(1, 5.0), day(1, 5.0), day(2, 4.0), day(2, 4.0), day(2, NAN)], RAW_VENDOR_BARS)
    dl = S.downloads(vendor, log)
    found = I.vendor_revisions(S.usable_bars(vendor, dl), dl)
    assert [tuple(r)[2:] for r in found.collect()] == [(2, 3, 3.0, 5.0, 4.0)]
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
