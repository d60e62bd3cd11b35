"""Column layouts of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

PRICE = T.DecimalType(14, 4)
#: Longest ticker that the price table takes.
TICKER_LENGTH = 10
PRICE_COLUMNS = ["open", "high", "low", "close", "adjusted_close"]
KEY = ["date", "ticker"]

# Daily bars of the stored price table, keyed by (date, ticker).
PRICE_TABLE = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("open", PRICE),
    T.StructField("high", PRICE),
    T.StructField("low", PRICE),
    T.StructField("close", PRICE),
    T.StructField("adjusted_close", PRICE),
    T.StructField("volume", T.LongType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])
PRICE_TABLE_COLUMNS = [f.name for f in PRICE_TABLE.fields]
BAR_VALUE_COLUMNS = PRICE_COLUMNS + ["volume"]

# Standardised vendor bars: one row per kept row of a usable download.
VENDOR_BARS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adjusted_close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])
VENDOR_BAR_COLUMNS = [f.name for f in VENDOR_BARS.fields]

# Raw vendor download rows as landed.
RAW_VENDOR_BARS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_date", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

FETCH_LOG = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
])

CSV_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def empty_price_table(spark) -> DataFrame:
    return spark.createDataFrame([], PRICE_TABLE)
