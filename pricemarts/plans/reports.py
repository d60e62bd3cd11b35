"""Health checks and dashboard reports over the stored prices and the marts.

Aggregations run with map-side partial aggregation, so a ticker with an
outsized share of rows is combined locally before anything is shuffled.
Trailing-range filters are applied after the windows that must see a
ticker's full history (the overlays), and before those that are defined on
the filtered range (the rebased chart).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.numeric import change_from, exact_ratio, rebased
from ..functions.text import normalise_ticker
from ..operators import quality as Q
from ..operators import windows as W
from ..operators.ordering import rank_by
from ..sources import tables
from . import marts as M

ALL = "all"


def table_freshness(raw: DataFrame) -> DataFrame:
    """Latest stored date and row count."""
    return raw.agg(F.max("date").alias("latest_date"), F.count(F.lit(1)).cast("long").alias("row_count"))


def ticker_spelling_variants(raw: DataFrame) -> DataFrame:
    """Normalised tickers reached from two or more distinct stored spellings."""
    rows = raw.where(F.col("ticker").isNotNull()).withColumn("norm", normalise_ticker(F.col("ticker")))
    per_spelling = rows.groupBy("norm", "ticker").agg(F.count(F.lit(1)).alias("n"))
    spellings = (per_spelling.groupBy("norm")
                 .agg(F.sort_array(F.collect_list("ticker")).alias("spellings"),
                      F.sum("n").cast("long").alias("row_count"))
                 .where(F.size("spellings") >= 2))
    shared = (rows.groupBy("norm", "date").agg(F.countDistinct("ticker").alias("k"))
                  .where(F.col("k") > 1)
                  .groupBy("norm").agg(F.count(F.lit(1)).cast("long").alias("shared_dates")))
    return (spellings.join(shared, "norm", "left")
            .select(F.col("norm").alias("ticker"), "spellings", "row_count",
                    F.coalesce("shared_dates", F.lit(0)).cast("long").alias("shared_dates")))


def ticker_coverage(stg: DataFrame) -> DataFrame:
    """Span, bar count, distinct dates and largest calendar gap per ticker.

    Rows are first reduced to one per (ticker, date), so the gap window runs
    over a ticker's distinct trading days only.
    """
    per_day = stg.groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("n"))
    gaps = per_day.withColumn("gap", F.datediff("date", W.previous("date", order=("date",))))
    return (gaps.groupBy("ticker")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.sum("n").cast("long").alias("bars"),
                 F.count(F.lit(1)).cast("long").alias("distinct_dates"),
                 F.max("gap").cast("int").alias("max_gap_days")))


def missing_latest_bars(stg: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Watchlist tickers without a staged bar on the latest staged date.

    A ticker has a bar on the global latest date exactly when its own last
    date equals it, so one aggregate per ticker answers the question.
    """
    latest = stg.select(F.max("date")).scalar()
    per_ticker = stg.groupBy("ticker").agg(F.max("date").alias("last_date"),
                                           F.count(F.lit(1)).alias("bars"))
    return (watchlist.select("ticker").distinct()
            .join(per_ticker, "ticker", "left")
            .where(F.col("last_date").isNull() | (F.col("last_date") != latest))
            .select("ticker", "last_date", F.coalesce("bars", F.lit(0)).cast("long").alias("bars")))


def _listed(df: DataFrame, tickers) -> DataFrame:
    if tickers is None:
        return df
    if isinstance(tickers, DataFrame):
        return df.join(tickers.select(F.col(tickers.columns[0]).alias("ticker")).distinct(),
                       "ticker", "left_semi")
    return df.where(F.col("ticker").isin(list(tickers)))


def _in_trailing_range(df: DataFrame, months) -> DataFrame:
    """Rows dated on or after the latest date minus ``months`` calendar months.

    ``add_months`` clamps a missing day to the month's end (31 March minus one
    month is the last day of February). ``all`` keeps every row.
    """
    if months == ALL or months is None:
        return df
    first = df.select(F.add_months(F.max("date"), -int(months))).scalar()  # a plain value, so the scan can skip older rows
    return df.where(F.col("date") >= first)


def trailing_series(fact: DataFrame, months=12, tickers=None) -> DataFrame:
    """Close and volume of listed tickers from the latest date minus ``months`` months."""
    rows = _in_trailing_range(fact, months)
    return _listed(rows, tickers).select("ticker", "date", "close", "volume")


def sma_overlay(moving_averages: DataFrame, tickers=None) -> DataFrame:
    """Close beside its 30-bar average; the averages use each ticker's full history."""
    return _listed(moving_averages, tickers).select("date", "ticker", "close", "sma_30d")


def rebased_performance(fact: DataFrame, months=12) -> DataFrame:
    """Base 100 at each ticker's first bar inside the trailing range."""
    kept = _in_trailing_range(fact.select("date", "ticker", "close"), months)
    anchored = M.with_anchor(kept)
    return anchored.select("date", "ticker", "close", "anchor_close",
                           rebased("close", "anchor_close", 4).cast("decimal(22,4)").alias("indexed_performance"))


def top_performers_1y(fact: DataFrame, months: int = 12) -> DataFrame:
    """Leaderboard by growth over the trailing year, anchored inside that year."""
    perf = M.latest_rows(rebased_performance(fact, months))
    board = perf.select(
        "ticker",
        F.round("indexed_performance", 2).cast("decimal(21,2)").alias("indexed_performance"),
        change_from("close", "anchor_close", 2).cast("decimal(21,2)").alias("total_return_pct"),
        exact_ratio("close", "anchor_close").alias("_ratio"))
    ranked = rank_by(board, F.col("_ratio"), "performance_rank", descending=True, nulls_first=True)
    ranked = ranked.withColumn("performance_rank", F.col("performance_rank").cast("long"))
    return M.leaderboard_position(ranked).select(
        "ticker", "indexed_performance", "total_return_pct", "performance_rank", "position")


def sma_crossovers(moving_averages: DataFrame, warmup_col: str = "window_30d_rows",
                   full: int = 30) -> DataFrame:
    """Rows where 'sma_7d > sma_30d' changes truth from the previous row, both warmed up."""
    above = F.coalesce(F.col("sma_7d") > F.col("sma_30d"), F.lit(False))
    marked = moving_averages.select(
        "date", "ticker", "close", "sma_7d", "sma_30d", (F.col(warmup_col) == full).alias("warm"),
        above.alias("above"))
    with_prev = (marked.withColumn("prev_warm", W.previous("warm"))
                       .withColumn("prev_above", W.previous("above")))
    return (with_prev.where(F.col("warm") & F.col("prev_warm") & (F.col("above") != F.col("prev_above")))
            .select("date", "ticker",
                    F.when(F.col("above"), F.lit("up")).otherwise(F.lit("down")).alias("direction"),
                    "sma_7d", "sma_30d"))


def volatility_ranking(volatility: DataFrame) -> DataFrame:
    """Tickers ranked by their latest annualised volatility, highest first, nulls last."""
    latest = (volatility.groupBy("ticker")
              .agg(F.max(F.struct("date", "close", "annualised_volatility_pct")).alias("v"))
              .select("ticker", "v.date", "v.annualised_volatility_pct"))
    ranked = rank_by(latest, F.col("annualised_volatility_pct"), "volatility_rank",
                     descending=True, nulls_first=False)
    return ranked.select("ticker", "date", "annualised_volatility_pct",
                         F.col("volatility_rank").cast("long").alias("volatility_rank"))


def range_outliers(fact: DataFrame, k: int = 2, lookback: int = 30) -> DataFrame:
    """Bars whose range exceeds k times the exact mean range of the prior ``lookback`` rows.

    The test range * n > k * sum is exact in decimals; the mean itself is only
    rounded for display.
    """
    prior = W.series(("date", "close", "intraday_range")).rowsBetween(-lookback, -1)
    frame = fact.select("date", "ticker", "intraday_range",
                        F.sum("intraday_range").over(prior).alias("s"),
                        F.count("intraday_range").over(prior).alias("n"))
    mean = F.col("s") / F.col("n")
    exceeds = F.col("intraday_range") * F.col("n") > F.lit(k) * F.col("s")
    return (frame.where(F.col("intraday_range").isNotNull() & (F.col("n") > 0) & exceeds)
            .select("date", "ticker", "intraday_range",
                    F.round(mean, 4).cast("decimal(15,4)").alias("prior_mean_range")))


def approx_return_quantiles(volatility: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate daily-return percentiles per ticker (mergeable sketches, no full sort)."""
    qs = [0.01, 0.05, 0.5, 0.95, 0.99]
    r = F.col("daily_return_pct").cast("double")
    agg = (volatility.where(F.col("daily_return_pct").isNotNull())
           .groupBy("ticker")
           .agg(F.count(F.lit(1)).cast("long").alias("n"),
                F.percentile_approx(r, qs, accuracy).alias("q")))
    names = ["p01", "p05", "p50", "p95", "p99"]
    return agg.select("ticker", "n", *[F.col("q")[i].alias(nm) for i, nm in enumerate(names)])


# ---------------------------------------------------------------------------
# Runnable jobs over a folder of input tables.

def run_table_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_freshness(tables.price_history(spark, tables_dir))


def run_check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_not_null(tables.price_history(spark, tables_dir), ["date", "ticker", "close", "volume"])


def run_check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_accepted_values(tables.price_history(spark, tables_dir), "ticker",
                                   tables.watchlist(spark, tables_dir).select("ticker"))


def run_check_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.repeated_keys(M.staged(spark, tables_dir), ["date", "ticker"])


def run_ticker_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticker_spelling_variants(tables.price_history(spark, tables_dir))


def run_ticker_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticker_coverage(M.staged(spark, tables_dir))


def run_missing_latest_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_latest_bars(M.staged(spark, tables_dir), tables.watchlist(spark, tables_dir))


def run_trailing_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trailing_series(M.fact(spark, tables_dir), months=12)


def run_sma_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sma_overlay(M.mart_moving_averages(M.fact(spark, tables_dir)))


def run_rebased_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rebased_performance(M.fact(spark, tables_dir), months=12)


def run_top_performers_1y(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_performers_1y(M.fact(spark, tables_dir))


def run_sma_crossovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sma_crossovers(M.mart_moving_averages(M.fact(spark, tables_dir)))


def run_volatility_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volatility_ranking(M.mart_volatility(M.fact(spark, tables_dir)))


def run_range_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return range_outliers(M.fact(spark, tables_dir))


def run_approx_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_return_quantiles(M.mart_volatility(M.fact(spark, tables_dir)))
