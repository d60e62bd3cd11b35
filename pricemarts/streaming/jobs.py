"""Runnable streaming jobs over a folder of landed tables.

Each job reads its table as a stream from the folder (every Parquet file of
that table that lands there), runs until everything available is processed,
and returns the maintained result. State lives in a fresh folder below the
shared root; rerunning a job with the same state folder resumes from its
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.quality import run_checks
from ..plans import marts as M
from ..session import new_run_dir
from ..sources import tables
from . import csv_load, status, vendor as V


def _merge(spark: SparkSession, tables_dir: str, refresh_marts: bool = True):
    state = V.VendorState(new_run_dir(spark, "vendor_stream"))
    source = V.read_vendor_stream(spark, f"{tables_dir}/vendor_bars*.parquet")
    stored = tables.price_history(spark, tables_dir)
    table = V.run_merge_stream(spark, source, tables.fetch_log(spark, tables_dir), stored, state,
                               refresh_marts)
    return state, table


def run_stream_standardise_vendor_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = V.VendorState(new_run_dir(spark, "vendor_stream"))
    source = V.read_vendor_stream(spark, f"{tables_dir}/vendor_bars*.parquet")
    return V.run_standardise_stream(spark, source, tables.fetch_log(spark, tables_dir), state)


def run_stream_merge_vendor_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _merge(spark, tables_dir, refresh_marts=False)[1]


def run_stream_moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    state, _ = _merge(spark, tables_dir)
    return V.current_mart(spark, state, "mart_moving_averages")


def run_stream_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    state, _ = _merge(spark, tables_dir)
    return V.current_mart(spark, state, "mart_volatility")


def run_stream_top_performers(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, table = _merge(spark, tables_dir, refresh_marts=False)
    return M.leaderboard(M.latest_performance(M.fact_stock_prices(M.stg_stock_prices(table))))


def run_stream_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    state, merged = _merge(spark, tables_dir)
    table = tables.write_price_table(merged, f"{new_run_dir(spark, 'quality_checks')}/price_table")  # every check reads it
    stg = M.stg_stock_prices(table)
    fact = M.fact_stock_prices(stg)
    relations = {"raw": table, "stg_stock_prices": stg, "fact_stock_prices": fact,
                 "mart_moving_averages": V.current_mart(spark, state, "mart_moving_averages"),
                 "mart_volatility": V.current_mart(spark, state, "mart_volatility"),
                 "mart_performance_comparison": M.mart_performance_comparison(fact)}
    return run_checks(relations, tables.watchlist(spark, tables_dir).select("ticker"))


def run_stream_fetch_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = status.read_fetch_log_stream(spark, f"{tables_dir}/fetch_log*.parquet")
    return status.run_fetch_status_stream(spark, source, new_run_dir(spark, "fetch_status_stream"))


def run_stream_load_price_csvs(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = csv_load.read_csv_line_stream(spark, f"{tables_dir}/csv_lines*.parquet")
    return csv_load.run_csv_load_stream(spark, source, tables.price_history(spark, tables_dir),
                                        new_run_dir(spark, "csv_stream"))
