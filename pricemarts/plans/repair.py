"""Bring a stored price history onto one split scale.

Vendors adjust prices for the splits known at download time. A history merged
from older and newer downloads therefore jumps by a whole factor where rows of
different loads meet. Such a seam is found between two consecutive bars, and
all rows before it are rescaled to what follows.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..schemas import PRICE_COLUMNS, PRICE_TABLE, PRICE_TABLE_COLUMNS, conform
from ..session import new_run_dir
from ..sources import tables
from .build import Models, build_models

# The functions run inside tasks travel with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LARGEST_FACTOR = 50
#: A ratio fits its nearest whole number if they differ by at most one part in this many.
FIT = 20
#: Prices are stored in units of 1 / 10,000 and below 10 ** 14 such units.
UNITS, PRICE_LIMIT, VOLUME_LIMIT = 10 ** 4, 10 ** 14, 2 ** 63


@dataclass
class Repair:
    root: str
    table: DataFrame
    seams: DataFrame
    models: Models


def _whole_ratio(a: Column, b: Column) -> Column:
    """The whole number from 2 to 50 that a / b fits, else null; exact, as both count price units."""
    near = F.floor(F.when(a < (LARGEST_FACTOR + 1) * b, a) / b + 0.5)
    return F.when(near.between(2, LARGEST_FACTOR) & (FIT * F.abs(a - near * b) <= near * b), near)


def with_seams(prices: DataFrame) -> DataFrame:
    """Add ``factor`` and ``since``: set on the first row behind a seam.

    Earlier prices are ``factor`` times too high, or -``factor`` times too low.
    ``since`` is the date of the last row before the seam.
    """
    units = lambda c: (F.col(c) * UNITS).cast("long")
    by_date = Window.partitionBy("ticker").orderBy("date", "close")
    before = lambda c: F.lag(c).over(by_date)
    opened = F.when(F.col("open") > 0, units("open")).otherwise(units("close"))
    traded = (prices.where("close > 0").withColumn("earlier", before(units("close"))).withColumn("loaded", before(F.col("ingested_at")))
              .withColumn("since", before(F.col("date"))).withColumn("later", opened))
    factor = F.coalesce(_whole_ratio(F.col("earlier"), F.col("later")), -_whole_ratio(F.col("later"), F.col("earlier")))
    marked = traded.withColumn("factor", F.when(~F.col("loaded").eqNullSafe(F.col("ingested_at")), factor).cast("int"))
    others = prices.where("not coalesce(close > 0, false)")
    return marked.select(*PRICE_TABLE_COLUMNS, "factor", "since").unionByName(others.select(*PRICE_TABLE_COLUMNS), allowMissingColumns=True)


def _rounded(value: Fraction) -> int:
    """Halves away from zero."""
    size = (2 * abs(value.numerator) + value.denominator) // (2 * value.denominator)
    return size if value >= 0 else -size


def _rescaled(rows: pd.DataFrame) -> pd.DataFrame:
    """One ticker's rows on the scale of its latest, or unchanged if a value would not fit its column."""
    rows = rows.sort_values(["date", "close"], ascending=False, na_position="last")
    scale, scales = Fraction(1), []
    for factor in rows["factor"]:
        scales.append(scale)
        if not pd.isna(factor):
            scale *= Fraction(int(factor)) if factor > 0 else Fraction(1, -int(factor))
    changed = rows[PRICE_TABLE_COLUMNS].copy()
    for column in [*PRICE_COLUMNS, "volume"]:
        price = column != "volume"
        values = [None if v is None else _rounded(Fraction(v) * UNITS / s) if price else _rounded(Fraction(v) * s)
                  for v, s in zip(rows[column], scales)]
        if any(v is not None and abs(v) >= (PRICE_LIMIT if price else VOLUME_LIMIT) for v in values):
            return rows[PRICE_TABLE_COLUMNS]
        exact = [None if v is None else Decimal(v).scaleb(-4 if price else 0) for v in values]
        changed[column] = pd.Series(exact, index=rows.index, dtype=object)
    return changed


def rescale(marked: DataFrame) -> DataFrame:
    """Rows from ``with_seams`` with each ticker on its newest scale.

    Only tickers with a seam are taken apart; a task holds one ticker's bars at a
    time, which its calendar bounds.
    """
    split = marked.where("factor is not null").select("ticker").distinct()
    jumping = marked.join(split, "ticker").withColumn("volume", F.col("volume").cast("decimal(20,0)"))  # exact in pandas
    mended = jumping.groupBy("ticker").applyInPandas(_rescaled, jumping.select(PRICE_TABLE_COLUMNS).schema)
    return marked.join(split, "ticker", "left_anti").select(PRICE_TABLE_COLUMNS).unionByName(conform(mended, PRICE_TABLE))


def seams(marked: DataFrame) -> DataFrame:
    """Each jump of a ticker: the last date before it, the first behind it, and what earlier prices are divided by.

    Those of tickers that ``rescale`` leaves as they are count too; ``repaired_seams`` leaves them out.
    """
    divisor = F.when(F.col("factor") > 0, F.col("factor").cast("double")).otherwise(-1 / F.col("factor"))
    return marked.where("factor is not null").select("ticker", F.col("since").alias("until_date"), F.col("date").alias("from_date"),
                                                     divisor.alias("divisor"))


def repaired_seams(marked: DataFrame, repaired: DataFrame) -> DataFrame:
    """The seams of tickers with a changed price or volume.

    A ticker's rows change together or not at all, so it is enough to compare
    totals of its values' hashes.
    """
    def content(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("ticker").agg(F.sum(F.xxhash64("date", *PRICE_COLUMNS, "volume").cast("decimal(38,0)")).alias(name))

    found = seams(marked)
    tickers = found.select("ticker").distinct()
    changed = (content(marked.join(tickers, "ticker"), "was").join(content(repaired.join(tickers, "ticker"), "is"), "ticker")
               .where(F.col("was") != F.col("is")).select("ticker"))
    return found.join(changed, "ticker", "left_semi")


def repair_split_history(spark: SparkSession, stored: DataFrame, out_dir: str | None = None) -> Repair:
    """Write the repaired history as a new version of the price table, list the seams it no longer has, and rebuild all models."""
    root = out_dir or new_run_dir(spark, "repair")
    marked = tables.write_parquet(with_seams(stored), f"{root}/marked")
    table = tables.write_price_table(rescale(marked), f"{root}/price_table")
    found = tables.write_parquet(repaired_seams(marked, table), f"{root}/seams")
    tables.name_table(spark, f"{root}/price_table", tables.PRICES)
    return Repair(root, table, found, build_models(spark, table, f"{root}/models"))


def run_repair_split_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair_split_history(spark, tables.price_history(spark, tables_dir)).table
