"""Operators against brute-force versions on small built inputs, odd rows included."""

import datetime as dt
import math
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from pricemarts.functions.dates import csv_date, iso_prefix_date
from pricemarts.functions.numeric import round_vendor, rounded_quotient
from pricemarts.functions.text import header_name, plain_decimal
from pricemarts.operators.ordering import rank_by, sequential_position
from pricemarts.plans import marts as M
from pricemarts.plans import reports as R


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=0, max_size=40))
def test_rank_matches_sql_rank(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: r.rk for r in rank_by(df, F.col("v"), "rk", descending=True, nulls_first=True,
                                       partitions=3).collect()}
    ordered = sorted(values, key=lambda v: (v is not None, -(v or 0)))
    want = {i: 1 + ordered.index(v) for i, v in enumerate(values)}
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(0, 6), min_size=1, max_size=50))
def test_positions_are_a_sorted_permutation(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    rows = sequential_position(df, [F.col("v").desc()], partitions=4).collect()
    assert sorted(r.position for r in rows) == list(range(1, len(values) + 1))
    by_pos = [r.v for r in sorted(rows, key=lambda r: r.position)]
    assert by_pos == sorted(values, reverse=True)


def test_vendor_rounding_is_half_even(spark):
    values = [1.00005, 1.00015, 2.5e-5, -1.00005, 12.34565, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.y for r in df.select(round_vendor("x").alias("y")).collect()]
    want = [None if v is None or math.isnan(v) else round(v * 1e4) / 1e4 for v in values]
    assert got == want


def test_quotients_round_as_exact_decimals(spark):
    """Halves of the last place, signs, zero and the largest prices among them."""
    texts = ["0", "0.0001", "0.0002", "-0.0003", "1", "3", "8", "-8", "100.0050", "21.3724", "123456.7891", "9999999999.9998", "9999999999.9999"]
    pairs = [(Decimal(a), Decimal(b)) for a in texts for b in texts]
    df = spark.createDataFrame(pairs, "a decimal(14,4), b decimal(14,4)")
    rows = df.select("a", "b", rounded_quotient(F.col("a"), F.col("b"), 4, 100).cast("string").alias("q")).collect()
    assert len(rows) == len(pairs)
    for r in rows:
        if r.b == 0:
            assert r.q is None
            continue
        exact = abs(Fraction(r.a) * 10 ** 6 / Fraction(r.b))
        want = Decimal(int(exact + Fraction(1, 2))).scaleb(-4) * (-1 if (r.a < 0) != (r.b < 0) else 1)
        assert Decimal(r.q) == want, r


def test_moving_averages_look_up_each_total_once(spark, make_prices):
    fact = M.fact_stock_prices(M.stg_stock_prices(make_prices([("AAA", "2024-01-02", 1, 1, 1, 1), ("BBB", "2024-01-02", 2, 2, 2, 2)])))
    assert M.mart_moving_averages(fact)._jdf.queryExecution().optimizedPlan().toString().count("lag(") == 6


def test_date_parsing(spark):
    texts = ["2024-01-02", "2024-01-02 00:00:00", "2024-01-02 23:30:00-05:00", "NaT", "0000-00-00",
             "2024-02-30", "null", "01/02/2024", "1/2/2024", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", iso_prefix_date(F.col("t")).alias("iso"), csv_date(F.col("t")).alias("csv")).collect()
    iso = {r.t: r.iso for r in rows}
    csv = {r.t: r.csv for r in rows}
    day = dt.date(2024, 1, 2)
    assert [iso[t] for t in texts[:3]] == [day] * 3
    assert all(iso[t] is None for t in texts[3:])
    assert csv["01/02/2024"] == day and csv["2024-01-02 23:30:00-05:00"] == day
    assert csv["1/2/2024"] is None and csv["2024-02-30"] is None


def test_header_names_and_number_text(spark):
    df = spark.createDataFrame([(" Adj-Close ", 12.5), ("Adj Close", 7.0), ("VOLUME", 1234567.0),
                                ("x", 0.0001), ("y", None)], "h string, v double")
    rows = df.select(header_name(F.col("h")).alias("h"), plain_decimal(F.col("v")).alias("v")).collect()
    assert [r.h for r in rows] == ["adj_close", "adj_close", "volume", "x", "y"]
    assert [r.v for r in rows] == ["12.5", "7.0", "1234567.0", "0.0001", None]


def test_return_quantiles_within_rank_error(spark, make_prices):
    closes = [100 + ((i * 37) % 23) - 11 for i in range(400)]
    rows = [("QQQ", (dt.date(2020, 1, 1) + dt.timedelta(days=i)).isoformat(), c, c, c, c)
            for i, c in enumerate(closes)]
    vol = M.mart_volatility(M.fact_stock_prices(M.stg_stock_prices(make_prices(rows))))
    got = R.approx_return_quantiles(vol).collect()[0]
    values = sorted(float(r.daily_return_pct) for r in vol.collect() if r.daily_return_pct is not None)
    n = len(values)
    assert got.n == n
    for q, v in zip([0.01, 0.05, 0.5, 0.95, 0.99], [got.p01, got.p05, got.p50, got.p95, got.p99]):
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1
