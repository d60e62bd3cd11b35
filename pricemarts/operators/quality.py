"""Declarative data checks evaluated as Spark aggregates.

Each check returns a table rather than raising, so every check runs even when
an earlier one fails; the caller decides whether a failure fails the run.
All not-null checks of one relation are counted in a single pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

# The declared checks: relation -> (not-null columns, whether ticker takes accepted values).
DECLARED_CHECKS = [
    ("raw", ["date", "ticker", "close", "volume"], True),
    ("stg_stock_prices", ["date", "ticker", "close", "volume"], True),
    ("fact_stock_prices", ["date", "ticker", "close", "volume"], True),
    ("mart_moving_averages", ["date", "ticker", "close"], False),
    ("mart_volatility", ["date", "ticker"], False),
    ("mart_performance_comparison", ["date", "ticker", "indexed_performance"], False),
]

CHECK_COLUMNS = ["relation", "column_name", "check_name", "failures", "passed"]


class DataQualityError(RuntimeError):
    """Raised after publishing when a declared check fails."""

    def __init__(self, failed: list[tuple[str, str, str, int]]):
        self.failed = failed
        lines = ", ".join(f"{r}.{c} {k} ({n})" for r, c, k, n in failed)
        super().__init__(f"{len(failed)} data check(s) failed: {lines}")


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: (column_name, null_rows), all counted in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = F.expr("stack({n}, {pairs})".format(
        n=len(columns), pairs=", ".join(f"'{c}', `{c}`" for c in columns)))
    return counts.select(stacked.alias("column_name", "null_rows"))


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Null rows per checked column and whether the check passed."""
    return (null_counts(df, columns)
            .select("column_name", F.col("null_rows").cast("long").alias("null_rows"),
                    (F.col("null_rows") == 0).alias("passed")))


def values_outside(df: DataFrame, column: str, accepted: DataFrame) -> DataFrame:
    """Distinct non-null values of ``column`` absent from ``accepted``, with row counts.

    Values are compared exactly (case and spaces matter). The count is
    aggregated before the anti join, so only one row per distinct value moves.
    """
    accepted_values = accepted.select(F.col(accepted.columns[0]).alias(column)).distinct()
    counted = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.join(accepted_values, column, "left_anti")


def check_accepted_values(df: DataFrame, column: str, accepted: DataFrame) -> DataFrame:
    return values_outside(df, column, accepted).select(
        column, F.col("row_count").cast("long").alias("row_count"))


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys held by more than one row, with their row count (partial aggregation first)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
              .where(F.col("row_count") > 1)
              .select(*keys, F.col("row_count").cast("long").alias("row_count")))


def run_checks(relations: dict[str, DataFrame], accepted_tickers: DataFrame,
               declared=DECLARED_CHECKS) -> DataFrame:
    """Evaluate every declared check; one row per (relation, column, check)."""
    parts = []
    for relation, not_null, has_accepted in declared:
        df = relations[relation]
        parts.append(null_counts(df, not_null).select(
            F.lit(relation).alias("relation"), "column_name",
            F.lit("not_null").alias("check_name"),
            F.col("null_rows").cast("long").alias("failures")))
        if has_accepted:
            outside = values_outside(df, "ticker", accepted_tickers)
            parts.append(outside.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(relation).alias("relation"), F.lit("ticker").alias("column_name"),
                F.lit("accepted_values").alias("check_name"),
                F.col("failures").cast("long").alias("failures")))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failures") == 0).select(CHECK_COLUMNS)


def failed_checks(report: DataFrame) -> list[tuple[str, str, str, int]]:
    """The failed rows of a check report (at most one row per declared check)."""
    rows = report.where(~F.col("passed")).collect()
    return [(r.relation, r.column_name, r.check_name, int(r.failures)) for r in rows]
