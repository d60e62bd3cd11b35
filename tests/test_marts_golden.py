"""Hand-computed rows covering ties, calendar gaps, a late start and a zero anchor (made up for the test).

AAA has a rounding tie, a zero open and a gap; BBB ties with AAA and misses the
last date; CCC starts late; ZZZ has a zero first close.
"""

from decimal import Decimal

import pytest

from pricemarts.plans import marts as M

BARS = [
    ("AAA", "2024-01-02", 100, 104, 99, 100),
    ("AAA", "2024-01-03", 100, 111.0001, 100, 110),
    ("AAA", "2024-01-04", 110, 110, 98, 99),
    ("AAA", "2024-01-08", 0, 122, 0, 121),
    ("BBB", "2024-01-02", 50, 51, 49, 50),
    ("BBB", "2024-01-03", 51, 56, 50, 55),
    ("BBB", "2024-01-04", 55, 61, 54, 60),
    ("CCC", "2024-01-03", 21, 22, 19, 20),
    ("CCC", "2024-01-08", 20, 31, 20, 30),
    ("ZZZ", "2024-01-04", 1, 1, 0, 0),
    ("ZZZ", "2024-01-08", 4, 6, 4, 5),
]


def D(v):
    return None if v is None else Decimal(v)


@pytest.fixture()
def fact(make_prices):
    return M.fact_stock_prices(M.stg_stock_prices(make_prices(BARS)))


def rows_by_key(df, cols):
    return {(r.ticker, str(r.date)): tuple(r[c] for c in cols) for r in df.collect()}


def test_fact_columns(fact):
    got = rows_by_key(fact, ["intraday_range", "mid_price", "intraday_return_pct"])
    assert got[("AAA", "2024-01-03")] == (D("11.0001"), D("105.5001"), D("10.0000"))
    assert got[("AAA", "2024-01-08")] == (D("122.0000"), D("61.0000"), None)
    assert got[("BBB", "2024-01-03")] == (D("6.0000"), D("53.0000"), D("7.8431"))
    assert got[("CCC", "2024-01-03")][2] == D("-4.7619")
    assert got[("ZZZ", "2024-01-04")] == (D("1.0000"), D("0.5000"), D("-100.0000"))
    assert fact.count() == len(BARS)
    assert [f.dataType.simpleString() for f in fact.schema.fields][-3:] == [
        "decimal(15,4)", "decimal(14,4)", "decimal(22,4)"]


def test_moving_averages_short_series(fact):
    got = rows_by_key(M.mart_moving_averages(fact), ["sma_7d", "sma_30d", "sma_90d", "window_30d_rows"])
    assert got[("AAA", "2024-01-08")] == (D("107.5000"),) * 3 + (4,)
    assert got[("BBB", "2024-01-03")] == (D("52.5000"),) * 3 + (2,)
    assert got[("ZZZ", "2024-01-08")] == (D("2.5000"),) * 3 + (2,)


def test_moving_average_frame_edges(make_prices):
    rows = [("EDG", f"2024-{1 + i // 28:02d}-{1 + i % 28:02d}", 1, 1, 1, i + 1) for i in range(100)]
    fact = M.fact_stock_prices(M.stg_stock_prices(make_prices(rows)))
    last = M.mart_moving_averages(fact).orderBy("date").collect()[-1]
    assert (last.sma_7d, last.sma_30d, last.sma_90d, last.window_30d_rows) == (
        D("97.0000"), D("85.5000"), D("55.5000"), 30)


def test_volatility(fact):
    vol = M.mart_volatility(fact)
    got = rows_by_key(vol, ["daily_return_pct", "volatility_30d_pct", "annualised_volatility_pct",
                            "avg_return_30d_pct"])
    assert vol.count() == len(BARS) - 4
    assert got[("AAA", "2024-01-03")] == (D("10.000000"), None, None, D("10.000000"))
    assert got[("AAA", "2024-01-04")] == (D("-10.000000"), 14.142136, 224.499443, D("0.000000"))
    assert got[("AAA", "2024-01-08")] == (D("22.222222"), 16.266808, 258.227575, D("7.407407"))
    assert got[("BBB", "2024-01-04")] == (D("9.090909"), 0.642824, 10.204521, D("9.545455"))
    assert got[("CCC", "2024-01-08")] == (D("50.000000"), None, None, D("50.000000"))
    assert got[("ZZZ", "2024-01-08")] == (None, None, None, None)


def test_performance_and_ranks(fact):
    got = rows_by_key(M.mart_performance_comparison(fact),
                      ["anchor_close", "indexed_performance", "cumulative_return_pct", "rank_on_date"])
    assert got[("AAA", "2024-01-04")] == (D("100.0000"), D("99.0000"), D("-1.0000"), 3)
    assert got[("BBB", "2024-01-04")] == (D("50.0000"), D("120.0000"), D("20.0000"), 2)
    assert got[("AAA", "2024-01-03")][3] == 1 and got[("BBB", "2024-01-03")][3] == 1
    assert got[("CCC", "2024-01-03")][3] == 3
    assert got[("ZZZ", "2024-01-04")] == (D("0.0000"), None, None, 1)
    assert got[("ZZZ", "2024-01-08")][3] == 1
    assert got[("CCC", "2024-01-08")][3] == 2


def test_top_performers_order(fact):
    board = M.top_performers(M.mart_performance_comparison(fact)).orderBy("position").collect()
    assert [(r.ticker, r.indexed_performance, r.total_return_pct, r.performance_rank, r.position)
            for r in board] == [
        ("ZZZ", None, None, 1, 1),
        ("CCC", D("150.00"), D("50.00"), 2, 2),
        ("AAA", D("121.00"), D("21.00"), 3, 3),
    ]


def test_staging_normalises_and_fills(make_prices):
    raw = make_prices([(" aapl ", "2024-01-02", 1, 2, 1, 1.5, None), ("AAPL", "2024-01-02", 1, 2, 1, 1.5),
                       ("MSFT", "2024-01-02", 1, 2, 1, None)])
    stg = M.stg_stock_prices(raw).collect()
    assert sorted(r.ticker for r in stg) == ["AAPL", "AAPL"]
    assert all(r.adjusted_close == r.close for r in stg)
    assert any(r.volume is None for r in stg)
