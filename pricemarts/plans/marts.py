"""The modelled layer: staging, the fact table, three marts and the leaderboard.

Every function is a pure ``DataFrame -> DataFrame`` transformation. The only
shuffles are the ones the semantics need: one on ticker for the per-ticker
series (Catalyst shares it between stacked windows) and, for the daily
cross-sectional rank, one on date. A date's partition holds one row per ticker
of that date, and a ticker's partition one row per trading day.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions.numeric import change_from, exact_ratio, pct_change, rebased
from ..functions.text import normalise_ticker
from ..operators import windows as W
from ..operators.ordering import sequential_position
from ..schemas import PRICE
from ..sources import tables

def stg_stock_prices(raw: DataFrame) -> DataFrame:
    """Typed staging rows: complete bars only, normalised tickers, filled adjusted close.

    Nothing is de-duplicated: ' abcd ' and 'ABCD' both become 'ABCD' and may
    then share a date.
    """
    return (raw.where(F.col("date").isNotNull() & F.col("ticker").isNotNull()
                      & F.col("close").isNotNull())
               .select(F.col("date").cast("date").alias("date"),
                       normalise_ticker(F.col("ticker")).alias("ticker"),
                       *[F.col(c).cast(PRICE).alias(c) for c in ("open", "high", "low", "close")],
                       F.coalesce("adjusted_close", "close").cast(PRICE).alias("adjusted_close"),
                       F.col("volume").cast("long").alias("volume"),
                       F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at")))


def fact_stock_prices(stg: DataFrame) -> DataFrame:
    """One row per staged bar with intraday range, mid price and open-to-close return."""
    high, low, open_, close = F.col("high"), F.col("low"), F.col("open"), F.col("close")
    return stg.select(
        "date", "ticker", "open", "high", "low", "close", "adjusted_close", "volume",
        (high - low).cast("decimal(15,4)").alias("intraday_range"),
        F.round((high + low) * F.lit(Decimal("0.5")), 4).cast(PRICE).alias("mid_price"),
        pct_change(close, open_, 4).cast("decimal(22,4)").alias("intraday_return_pct"),
    )


def mart_moving_averages(fact: DataFrame) -> DataFrame:
    """7-, 30- and 90-bar moving averages of close with the 30-bar warm-up count."""
    return W.moving_averages(fact, (7, 30, 90), warmup=30)


def mart_volatility(fact: DataFrame, n: int = 30, periods_per_year: int = 252) -> DataFrame:
    """Close-to-close returns with rolling volatility, annualised volatility and mean return.

    Each ticker's first bar is dropped before the rolling statistics. The
    statistics read the returns already rounded to six places.
    """
    with_prev = fact.select("date", "ticker", "close", W.previous("close").alias("prev_close"))
    returns = (with_prev.where(F.col("prev_close").isNotNull())
                        .withColumn("r", pct_change("close", "prev_close", 6).cast("decimal(24,6)")))
    totals = (W.with_running_totals(returns, "r", "r")
              .withColumn("_dev", F.stddev_samp("r").over(W.trailing_frame(n))))
    deviation = F.col("_dev")
    return W.with_trailing_totals(totals, "r", n).select(
        "date", "ticker", "close",
        F.col("r").alias("daily_return_pct"),
        F.round(deviation, 6).alias("volatility_30d_pct"),
        F.round(deviation * F.sqrt(F.lit(float(periods_per_year))), 6).alias("annualised_volatility_pct"),
        W.trailing_mean("r", n, 6).cast("decimal(24,6)").alias("avg_return_30d_pct"),
    )


def with_anchor(fact: DataFrame) -> DataFrame:
    """Attach each ticker's close on its own first date."""
    return fact.withColumn("anchor_close", W.first_in_series("close"))


def mart_performance_comparison(fact: DataFrame) -> DataFrame:
    """Close rebased to 100 at the first bar, cumulative return, and the daily rank."""
    return performance(with_anchor(fact.select("date", "ticker", "close")))


def latest_performance(fact: DataFrame) -> DataFrame:
    """``mart_performance_comparison`` on the latest date alone.

    Each ticker's first close is an aggregate that tasks build from their own rows,
    so one row per ticker and task is shuffled instead of all history.
    """
    rows = fact.select("date", "ticker", "close")
    first = rows.groupBy("ticker").agg(F.min_by("close", F.struct("date", "close")).alias("anchor_close"))
    return performance(latest_rows(rows).join(first, "ticker"))


def performance(anchored: DataFrame) -> DataFrame:
    """Bars with their ``anchor_close`` as rebased performance, cumulative return and daily rank.

    Rows are ranked by their exact ratio. Its double comes first in the order: it never
    contradicts the ratio and compares faster, so long decimals meet only where doubles tie.
    """
    ratio = exact_ratio("close", "anchor_close")
    by_date = Window.partitionBy("date").orderBy(F.col("_double").desc_nulls_first(), F.col("_ratio").desc_nulls_first())
    return (anchored.withColumn("_ratio", ratio).withColumn("_double", F.col("_ratio").cast("double"))
            .select("date", "ticker", "close", "anchor_close",
                    rebased("close", "anchor_close", 4).cast("decimal(22,4)").alias("indexed_performance"),
                    change_from("close", "anchor_close", 4).cast("decimal(22,4)").alias("cumulative_return_pct"),
                    F.rank().over(by_date).cast("long").alias("rank_on_date")))


def latest_rows(df: DataFrame) -> DataFrame:
    """Rows on the single greatest date of ``df`` (an uncorrelated scalar subquery)."""
    return df.where(F.col("date") == df.select(F.max("date")).scalar())


def leaderboard_position(df: DataFrame) -> DataFrame:
    """Order by 2-place performance (nulls first), then rank, then ticker."""
    order = [F.col("indexed_performance").desc_nulls_first(),
             F.col("performance_rank").asc_nulls_last(), F.col("ticker").asc_nulls_last()]
    return sequential_position(df, order, name="position")


def top_performers(perf: DataFrame) -> DataFrame:
    """Leaderboard on the latest date by growth since each ticker's first stored bar."""
    return leaderboard(latest_rows(perf))


def leaderboard(latest: DataFrame) -> DataFrame:
    """The leaderboard from the performance rows of one date."""
    board = latest.select(
        "ticker",
        F.round("indexed_performance", 2).cast("decimal(21,2)").alias("indexed_performance"),
        F.round("cumulative_return_pct", 2).cast("decimal(21,2)").alias("total_return_pct"),
        F.col("rank_on_date").alias("performance_rank"))
    return leaderboard_position(board).select(
        "ticker", "indexed_performance", "total_return_pct", "performance_rank", "position")


def distinct_bar_groups(fact: DataFrame) -> DataFrame:
    """Distinct (ticker, close, date) groups with their least date."""
    return (fact.groupBy("ticker", "close", "date")
                .agg(F.min("date").alias("first_date"))
                .select("ticker", "close", "date", "first_date"))


# ---------------------------------------------------------------------------
# Runnable jobs over a folder of input tables.

def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stg_stock_prices(tables.price_history(spark, tables_dir))


def fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_stock_prices(staged(spark, tables_dir))


def run_stg_stock_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the staging view over the stored prices and return it."""
    return tables.publish(staged(spark, tables_dir), "stg_stock_prices")


def run_fact_stock_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .build import build_models
    return build_models(spark, tables.price_history(spark, tables_dir), only=()).fact


def run_mart_moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .build import build_models
    return build_models(spark, tables.price_history(spark, tables_dir),
                        only=("mart_moving_averages",)).moving_averages


def run_mart_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .build import build_models
    return build_models(spark, tables.price_history(spark, tables_dir),
                        only=("mart_volatility",)).volatility


def run_mart_performance_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .build import build_models
    return build_models(spark, tables.price_history(spark, tables_dir),
                        only=("mart_performance_comparison",)).performance


def run_top_performers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboard(latest_performance(fact(spark, tables_dir)))


def run_distinct_bar_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_bar_groups(fact(spark, tables_dir))
