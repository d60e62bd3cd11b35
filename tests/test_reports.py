"""Report edge cases on small built inputs (made up for the test)."""

import datetime as dt
from decimal import Decimal

from pricemarts.operators import quality as Q
from pricemarts.plans import marts as M
from pricemarts.plans import reports as R


def day(i, start=dt.date(2024, 1, 1)):
    return (start + dt.timedelta(days=i)).isoformat()


def fact_of(make_prices, rows):
    return M.fact_stock_prices(M.stg_stock_prices(make_prices(rows)))


def test_trailing_range_clamps_to_month_end(make_prices):
    rows = [("AAA", d, 1, 1, 1, 1) for d in ("2024-02-28", "2024-02-29", "2024-03-01", "2024-03-31")]
    fact = fact_of(make_prices, rows)
    got = sorted(str(r.date) for r in R.trailing_series(fact, months=1).collect())
    assert got == ["2024-02-29", "2024-03-01", "2024-03-31"]
    assert R.trailing_series(fact, months="all").count() == 4
    assert R.trailing_series(fact, months=1, tickers=["ZZZ"]).count() == 0


def test_rebased_performance_anchors_inside_range(make_prices):
    rows = [("AAA", "2023-01-02", 1, 1, 1, 50), ("AAA", "2024-01-02", 1, 1, 1, 100),
            ("AAA", "2024-06-03", 1, 1, 1, 150)]
    got = {str(r.date): r for r in R.rebased_performance(fact_of(make_prices, rows), months=12).collect()}
    assert set(got) == {"2024-01-02", "2024-06-03"}
    assert got["2024-06-03"].anchor_close == Decimal("100.0000")
    assert got["2024-06-03"].indexed_performance == Decimal("150.0000")


def test_crossovers_need_full_frames_and_flip(make_prices):
    closes = [10] * 30 + [20] * 5 + [1] * 10
    rows = [("AAA", day(i), 1, 1, 1, c) for i, c in enumerate(closes)]
    ma = M.mart_moving_averages(fact_of(make_prices, rows))
    got = [(str(r.date), r.direction) for r in R.sma_crossovers(ma).orderBy("date").collect()]
    # Row 30 is the first full frame whose previous row is also full; the 7-bar average
    # rises above the 30-bar one there, then falls below it once the closes drop.
    assert got[0] == (day(30), "up")
    assert [d for _, d in got] == ["up", "down"]


def test_range_outliers_strictly_above_k_times_prior_mean(make_prices):
    ranges = [2] * 30 + [4, 5]
    rows = [("AAA", day(i), 1, 1 + r, 1, 1) for i, r in enumerate(ranges)]
    got = R.range_outliers(fact_of(make_prices, rows)).collect()
    assert [(str(r.date), r.intraday_range, r.prior_mean_range) for r in got] == [
        (day(31), Decimal("5.0000"), Decimal("2.0667"))]


def test_volatility_ranking_nulls_last_and_ties(spark):
    vol = spark.createDataFrame(
        [("A", dt.date(2024, 1, 2), Decimal("1"), 5.0), ("A", dt.date(2024, 1, 3), Decimal("1"), 3.0),
         ("B", dt.date(2024, 1, 3), Decimal("1"), 3.0), ("C", dt.date(2024, 1, 3), Decimal("1"), None),
         ("D", dt.date(2024, 1, 3), Decimal("1"), 9.0)],
        "ticker string, date date, close decimal(14,4), annualised_volatility_pct double")
    got = {r.ticker: (r.annualised_volatility_pct, r.volatility_rank) for r in R.volatility_ranking(vol).collect()}
    assert got == {"D": (9.0, 1), "A": (3.0, 2), "B": (3.0, 2), "C": (None, 4)}


def test_spelling_variants_and_unique_keys(make_prices):
    raw = make_prices([(" abc ", "2024-01-02", 1, 1, 1, 1), ("ABC", "2024-01-02", 1, 1, 1, 1),
                       ("abc", "2024-01-03", 1, 1, 1, 1), ("XYZ", "2024-01-02", 1, 1, 1, 1)])
    got = R.ticker_spelling_variants(raw).collect()
    assert [(r.ticker, r.spellings, r.row_count, r.shared_dates) for r in got] == [
        ("ABC", [" abc ", "ABC", "abc"], 3, 1)]
    dupes = Q.repeated_keys(M.stg_stock_prices(raw), ["date", "ticker"]).collect()
    assert [(str(r.date), r.ticker, r.row_count) for r in dupes] == [("2024-01-02", "ABC", 2)]


def test_coverage_gaps_and_missing_latest(spark, make_prices):
    raw = make_prices([("AAA", "2024-01-02", 1, 1, 1, 1), ("AAA", "2024-01-09", 1, 1, 1, 1),
                       ("AAA", "2024-01-09", 1, 1, 1, 2), ("BBB", "2024-01-10", 1, 1, 1, 1)])
    stg = M.stg_stock_prices(raw)
    cov = {r.ticker: (r.bars, r.distinct_dates, r.max_gap_days) for r in R.ticker_coverage(stg).collect()}
    assert cov == {"AAA": (3, 2, 7), "BBB": (1, 1, None)}
    watch = spark.createDataFrame([("AAA",), ("BBB",), ("NEW",)], "ticker string")
    missing = {r.ticker: (r.last_date, r.bars) for r in R.missing_latest_bars(stg, watch).collect()}
    assert missing == {"AAA": (dt.date(2024, 1, 9), 3), "NEW": (None, 0)}
