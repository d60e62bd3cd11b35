"""Build and check the modelled layer from a version of the price table.

Staging is published as a view. The fact table and the three marts are written
in full to a fresh folder, then the catalog's tables of their names point to it, so a
rebuild replaces them as a whole and readers never see a partial table. The fact
table is written once, bucketed by ticker, and read by all three marts: the
per-ticker windows then run on the stored layout without another shuffle,
and a lost executor recomputes a mart from the stored fact files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..operators.quality import DataQualityError, failed_checks, run_checks
from ..session import new_run_dir
from ..sources import tables
from . import marts as M

MART_BUILDERS = {
    "mart_moving_averages": M.mart_moving_averages,
    "mart_volatility": M.mart_volatility,
    "mart_performance_comparison": M.mart_performance_comparison,
}


@dataclass
class Models:
    root: str
    stg: DataFrame
    fact: DataFrame
    moving_averages: DataFrame | None = None
    volatility: DataFrame | None = None
    performance: DataFrame | None = None

    def relations(self, raw: DataFrame) -> dict[str, DataFrame]:
        return {"raw": raw, "stg_stock_prices": self.stg, "fact_stock_prices": self.fact,
                "mart_moving_averages": self.moving_averages,
                "mart_volatility": self.volatility,
                "mart_performance_comparison": self.performance}


def build_models(spark: SparkSession, raw: DataFrame, out_dir: str | None = None,
                 only: tuple[str, ...] | None = None, buckets: int | None = None) -> Models:
    """Publish staging, write the fact table and the requested marts (all by default).

    ``buckets`` sets the fact table's bucket count (by default the session's
    shuffle partition count); size it so one bucket fits a task comfortably.
    """
    out_dir = out_dir or new_run_dir(spark, "models")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    stg = tables.publish(M.stg_stock_prices(raw), "stg_stock_prices")
    fact = tables.replace_table(M.fact_stock_prices(stg), f"{out_dir}/fact_stock_prices", "fact_stock_prices",
                                sort_by=["ticker", "date", "close"], bucket_by="ticker", buckets=buckets)
    built = {name: tables.replace_table(builder(fact), f"{out_dir}/{name}", name, sort_by=["ticker", "date"])
             for name, builder in MART_BUILDERS.items() if only is None or name in only}
    return Models(out_dir, stg, fact, built.get("mart_moving_averages"),
                  built.get("mart_volatility"), built.get("mart_performance_comparison"))


def build_and_test(spark: SparkSession, raw: DataFrame, accepted_tickers: DataFrame,
                   out_dir: str | None = None, strict: bool = True) -> tuple[Models, DataFrame]:
    """Rebuild every model, then run all declared checks on the published tables.

    The check report is written beside the models. With ``strict`` a failed
    check raises ``DataQualityError`` after everything is published.
    """
    models = build_models(spark, raw, out_dir)
    report = tables.write_parquet(run_checks(models.relations(raw), accepted_tickers).coalesce(1),
                                  f"{models.root}/quality_report")
    if strict:
        failed = failed_checks(report)
        if failed:
            raise DataQualityError(failed)
    return models, report


def run_build_and_test_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild all models from the stored prices and report the 23 declared checks.

    The stored history is known to carry nulls, so the report is returned
    rather than raised; scheduled runs use ``build_and_test(strict=True)``.
    """
    _, report = build_and_test(spark, tables.price_history(spark, tables_dir),
                               tables.watchlist(spark, tables_dir), strict=False)
    return report
