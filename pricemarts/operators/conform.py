"""Landed CSV lines to load-ready bars, file by file under each file's own header.

Spark's CSV reader applies one header to every file by position, which
silently swaps columns between files whose headers differ. Instead each
file's header row is turned into column positions (one small row per file)
and joined to that file's data lines, so every line is read by name under its
own header in one distributed pass, whatever mix of headers the files use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.dates import csv_date
from ..functions.text import header_name
from ..schemas import PRICE, TICKER_LENGTH

TARGET_COLUMNS = ["date", "ticker", "open", "high", "low", "close", "adjusted_close", "volume"]
PRICE_TEXT = ["open", "high", "low", "close", "adjusted_close"]
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
OVERFLOW = 10 ** 10

# Reject reasons in the order they are tested; a line gets the first that holds.
REASONS = ["bad_date", "ticker_too_long", "price_overflow", "fractional_volume"]


def strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def header_positions(lines: DataFrame) -> DataFrame:
    """Per file: 1-based position of each target column in its header, 0 when absent.

    'adj_close' or 'adjclose' stands in for adjusted_close when the header
    has no adjusted_close of its own.
    """
    heads = lines.where(F.col("line_no") == 1).select(
        "file_name", F.transform(F.split(strip_cr(F.col("line")), ","), header_name).alias("names"))
    pos = {c: F.array_position("names", c) for c in TARGET_COLUMNS}
    adj_close, adjclose = F.array_position("names", "adj_close"), F.array_position("names", "adjclose")
    alias = F.when(adj_close > 0, adj_close).otherwise(adjclose)
    pos["adjusted_close"] = F.when(pos["adjusted_close"] > 0, pos["adjusted_close"]).otherwise(alias)
    return heads.select("file_name", *[pos[c].cast("int").alias(f"p_{c}") for c in TARGET_COLUMNS])


def cell_texts(lines: DataFrame) -> DataFrame:
    """Data lines (line_no > 1) with each target column's text, null when blank or absent."""
    positions = header_positions(lines)
    data = (lines.where(F.col("line_no") > 1).join(positions, "file_name")
                 .withColumn("fields", F.split(strip_cr(F.col("line")), ",")))

    def cell(c: str) -> Column:
        p = F.col(f"p_{c}")
        text = F.when(p > 0, F.try_element_at(F.col("fields"), p))
        return F.when(text != "", text)

    return data.select("file_name", "line_no", (F.col("p_adjusted_close") > 0).alias("has_adjusted_close"),
                       *[cell(c).alias(f"t_{c}") for c in TARGET_COLUMNS])


def _numeric(text: Column) -> Column:
    """The text as a double when it is a plain or exponent number, else null."""
    return F.when(text.rlike(NUMBER), F.trim(text).cast("double"))


def with_numbers(texts: DataFrame) -> DataFrame:
    """Add each value parsed once: n_* doubles, the CSV date and exact decimals."""
    price = lambda c: F.when(F.col(f"t_{c}").rlike(NUMBER), F.trim(F.col(f"t_{c}")).try_cast(PRICE))
    vol_num = F.when(F.col("t_volume").rlike(NUMBER), F.trim(F.col("t_volume")).try_cast("decimal(38,6)"))
    return texts.select(
        "*", csv_date(F.col("t_date")).alias("d_date"),
        *[_numeric(F.col(f"t_{c}")).alias(f"n_{c}") for c in PRICE_TEXT + ["volume"]],
        *[price(c).alias(f"v_{c}") for c in PRICE_TEXT], vol_num.alias("v_volume"))


def reject_reason() -> Column:
    """The first reason the price table would refuse the line, or null."""
    overflow = None
    for c in PRICE_TEXT:
        cond = F.coalesce(F.abs(F.col(f"n_{c}")) >= F.lit(float(OVERFLOW)), F.lit(False))
        overflow = cond if overflow is None else overflow | cond
    vol = F.col("v_volume")  # the exact decimal: large doubles have no fraction to test
    fractional = F.coalesce(vol != F.floor(vol), F.lit(False))
    return (F.when((F.trim("t_date") != "") & F.col("d_date").isNull(), F.lit("bad_date"))
             .when(F.length(F.col("t_ticker")) > TICKER_LENGTH, F.lit("ticker_too_long"))
             .when(overflow, F.lit("price_overflow"))
             .when(fractional, F.lit("fractional_volume")))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its parsed values and its reject reason (null when accepted)."""
    values = with_numbers(cell_texts(lines))
    vol_num = F.col("v_volume")
    volume = F.when(vol_num == F.floor(vol_num), vol_num.try_cast("bigint"))
    adjusted = F.when(F.col("has_adjusted_close"), F.col("v_adjusted_close")).otherwise(F.col("v_close"))
    return values.select(
        "file_name", "line_no", reject_reason().alias("reason"),
        F.col("d_date").alias("date"), F.col("t_ticker").alias("ticker"),
        F.col("v_open").alias("open"), F.col("v_high").alias("high"), F.col("v_low").alias("low"),
        F.col("v_close").alias("close"), adjusted.alias("adjusted_close"), volume.alias("volume"))


def rejects(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def kept_rows(parsed: DataFrame) -> DataFrame:
    """Accepted lines that have a date, a ticker and a close."""
    return parsed.where(F.col("reason").isNull() & F.col("date").isNotNull()
                        & F.col("ticker").isNotNull() & F.col("close").isNotNull())


def quarantined_files(kept: DataFrame) -> DataFrame:
    """Files whose kept rows repeat a (date, ticker) key; they are loaded not at all."""
    return (kept.groupBy("file_name", "date", "ticker").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).select("file_name").distinct())


def submitted_rows(kept: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Kept rows of files that are not quarantined."""
    return kept.join(quarantined, "file_name", "left_anti")


def last_file_wins(rows: DataFrame, *more: str) -> DataFrame:
    """One row per (date, ticker): the row of the greatest file_name holding the key, with its ``more`` columns."""
    columns = [*TARGET_COLUMNS, *more]
    winner = F.max_by(F.struct(*columns), F.col("file_name"))
    return (rows.groupBy("date", "ticker").agg(winner.alias("w"))
                .select(*[F.col(f"w.{c}").alias(c) for c in columns]))


def load_counts(submitted: DataFrame) -> DataFrame:
    """Rows submitted per file, plus a total row whose file_name is null."""
    count = F.count(F.lit(1)).cast("long").alias("rows_submitted")
    total = submitted.agg(count).select(F.lit(None).cast("string").alias("file_name"), "rows_submitted")  # also without any file
    return submitted.groupBy("file_name").agg(count).unionByName(total)
