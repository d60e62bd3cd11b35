"""Physical plan shape: shuffles, pruned scans, no Python in the hot path."""

import re

import pytest
from pyspark.sql import functions as F

from pricemarts.functions.dates import csv_date, iso_prefix_date
from pricemarts.functions.text import plain_decimal
from pricemarts.plans import marts as M
from pricemarts.plans import reports as R

PYTHON_NODES = re.compile(r"PythonUDF|BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(df):
    return len(re.findall(r"Exchange hashpartitioning\((\w+)#", plan(df)))


@pytest.fixture()
def fact(spark, sf0001):
    return M.fact(spark, sf0001)


def test_moving_averages_one_shuffle_pruned_scan(fact):
    p = plan(M.mart_moving_averages(fact))
    assert re.findall(r"Exchange hashpartitioning\((\w+)#", p) == ["ticker"]
    assert "ReadSchema: struct<date:date,ticker:string,close:decimal(14,4)>" in p
    assert "PushedFilters: [IsNotNull(date), IsNotNull(ticker), IsNotNull(close)]" in p
    assert p.count("Sort [") == 1


def test_volatility_stacked_windows_share_one_sort(fact):
    p = plan(M.mart_volatility(fact))
    assert re.findall(r"Exchange hashpartitioning\((\w+)#", p) == ["ticker"]
    assert p.count("Sort [") == 1
    assert p.count("stddev_samp") == 1


def test_performance_shuffles_by_ticker_then_date(fact):
    p = plan(M.mart_performance_comparison(fact))
    assert re.findall(r"Exchange hashpartitioning\((\w+)#", p) == ["date", "ticker"]


def test_no_python_in_any_model_or_report(spark, sf0001, fact):
    frames = [M.mart_moving_averages(fact), M.mart_volatility(fact), M.mart_performance_comparison(fact),
              M.top_performers(M.mart_performance_comparison(fact))]
    frames += [getattr(R, f"run_{n}")(spark, sf0001) for n in (
        "ticker_coverage", "ticker_spelling_variants", "sma_crossovers", "volatility_ranking",
        "range_outliers", "approx_return_quantiles", "top_performers_1y", "missing_latest_bars")]
    for df in frames:
        assert not PYTHON_NODES.search(plan(df))


def test_marts_on_bucketed_fact_need_no_ticker_shuffle(spark, sf0001):
    from pricemarts.plans.build import build_models
    from pricemarts.sources import tables
    models = build_models(spark, tables.price_history(spark, sf0001), only=())
    for df in (M.mart_moving_averages(models.fact), M.mart_volatility(models.fact)):
        p = plan(df)
        assert "Bucketed: true" in p and "Exchange" not in p
    assert re.findall(r"Exchange hashpartitioning\((\w+)#", plan(M.mart_performance_comparison(models.fact))) == ["date"]


def test_leaderboard_shuffles_first_closes_and_no_history(spark, sf001):
    fact = M.fact(spark, sf001)
    latest = M.latest_performance(fact)
    p = plan(latest)
    assert "partial_min_by" in p and set(re.findall(r"windowspecdefinition\((\w+)#", p)) == {"date"}  # only the rank, on one date
    assert sorted(map(tuple, latest.collect())) == sorted(map(tuple, M.latest_rows(M.mart_performance_comparison(fact)).collect()))


def test_prices_are_made_text_once_a_value(spark):
    text = plan(spark.range(1).select(plain_decimal(F.rand(1))))
    assert text.count("decimal(38,4)") == 1


def test_vendor_days_are_cast_without_a_date_pattern(spark):
    days = spark.createDataFrame([("2024-02-29 00:00:00-05:00",), ("2024-02-30",), ("0000-00-00",), ("2024-2-01",), (None,)], "day string")
    for parse in (iso_prefix_date, csv_date):
        assert [r[0] and str(r[0]) for r in days.select(parse(F.col("day"))).collect()] == ["2024-02-29", None, None, None, None]
    assert "gettimestamp" not in plan(days.select(iso_prefix_date(F.col("day")))).lower()


def test_daily_ranks_compare_doubles_before_long_decimals(make_prices):
    # The two growths differ by 4e-18, which doubles cannot tell apart.
    raw = make_prices([("AAA", "2024-01-02", 1, 2, 1, "50000.0001"), ("AAA", "2024-01-03", 1, 2, 1, "50000.0002"),
                       ("BBB", "2024-01-02", 1, 2, 1, "50000.0000"), ("BBB", "2024-01-03", 1, 2, 1, "50000.0001")])
    ranked = M.mart_performance_comparison(M.fact_stock_prices(M.stg_stock_prices(raw)))
    assert {r.ticker: r.rank_on_date for r in ranked.where("date = '2024-01-03'").collect()} == {"AAA": 2, "BBB": 1}
    assert re.search(r"rank\(_double#\d+, _ratio#\d+\)", plan(ranked))
