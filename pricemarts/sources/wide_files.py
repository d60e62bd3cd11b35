"""Vendor files of several tickers at once, with one column per metric and ticker.

Such a file is comma-separated, without quotes. Its first line is the heading;
``Close:ABCD`` names the metric and the ticker of a column. In metrics and date
headings, case, outer spaces and '-' or '_' for a space do not matter; a ticker
is taken as written. Other columns are ignored, and of repeated ones the first counts. The date column is the one
headed ``date``, else ``datetime``, else the first, whatever its heading.

Every file is read under its own heading in one distributed pass: the heading
becomes a list of tickers with their column numbers, and each line is turned
into one row per ticker from it. A file is one unit of trust, so a single date
or number that cannot be read sets the whole file aside, with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions.dates import iso_prefix_date
from ..functions.text import bind, header_name
from ..operators.standardise import all_values_missing

#: Headings of the metrics, as ``header_name`` spells them, by vendor column.
METRICS = {"open": ["open"], "high": ["high"], "low": ["low"], "close": ["close"],
           "adj_close": ["adj_close", "adjclose", "adjusted_close"], "volume": ["volume"]}
MISSING = ["", "nan", "null"]
NUMBER = r"(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|infinity)$"


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name`` and ``content`` of every CSV file in a folder; content is null for a file that cannot be read.

    Compressed files (``.csv.gz``) are read like others; a damaged one counts as unreadable as a whole.
    Files without any content are not listed.
    """
    name = F.col("_metadata.file_name").alias("file_name")
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv*").load(folder).select(name)
    texts = (spark.read.option("pathGlobFilter", "*.csv*").option("ignoreCorruptFiles", True)
             .text(folder, wholetext=True).select(name, F.col("value").alias("content")))
    unread = listed.join(texts.select("file_name"), "file_name", "left_anti")  # only names are shuffled, never the texts
    return texts.unionByName(unread.withColumn("content", F.lit(None).cast("string")))


def ticker_columns(names: Column) -> Column:
    """Per ticker in the cells of a heading, the number of each metric's column from 1, or 0 without one."""
    def known(cell: Column) -> Column:
        name = header_name(F.substring_index(cell, ":", 1))
        metric = F.coalesce(*[F.when(name.isin(spelled), F.lit(f"{m}:")) for m, spelled in METRICS.items()])
        return F.when(F.contains(cell, F.lit(":")), F.concat(metric, ticker(cell)))

    def ticker(cell: Column) -> Column:
        return F.substr(cell, F.instr(cell, ":") + 1)

    return bind(F.transform(names, known), lambda keys: F.transform(
        F.array_distinct(F.transform(F.array_compact(keys), ticker)),
        lambda t: F.struct(t.alias("symbol"), *[F.array_position(keys, F.concat(F.lit(f"{m}:"), t)).cast("int").alias(m) for m in METRICS])))


def date_column(names: Column) -> Column:
    """The number, from 1, of the column that holds the dates."""
    def named(name: str) -> Column:
        return F.nullif(F.array_position(F.transform(names, header_name), name), F.lit(0))

    return F.coalesce(named("date"), named("datetime"), F.lit(1)).cast("int")


def wide_to_long(files: DataFrame) -> DataFrame:
    """One row per line and ticker with any value: ``file_name``, the vendor columns, and ``bad_number``.

    ``files`` has ``file_name`` and ``content``. A cell that is neither missing nor a number sets ``bad_number``.
    """
    names = F.split(F.regexp_extract("content", r"^\x{FEFF}?([^\r\n]*)", 1), ",")
    lines = (files.where("content is not null")
             .select("file_name", ticker_columns(names).alias("columns"), date_column(names).alias("dates"), F.split("content", "\r\n|\n|\r").alias("lines"))
             .select("file_name", "columns", "dates", F.posexplode("lines").alias("line_no", "line")).where("line_no > 0"))

    def cell(cells: Column, number: Column) -> Column:
        text = F.trim(F.get(cells, number - 1))
        return F.when(~F.lower(text).isin(MISSING), text)

    def rows(cells: Column) -> Column:
        return F.transform("columns", lambda c: F.struct(c["symbol"].alias("symbol"), F.get(cells, F.col("dates") - 1).alias("bar_date"),
                                                         *[cell(cells, c[m]).alias(m) for m in METRICS]))

    texts = lines.select("file_name", F.inline(bind(F.split("line", ","), rows))).where(F.coalesce(*METRICS).isNotNull())
    is_number = lambda m: F.col(m).rlike(NUMBER)
    bad = [F.coalesce(~is_number(m), F.lit(False)) for m in METRICS]
    return texts.select("file_name", "symbol", "bar_date", *[F.when(is_number(m), F.col(m).cast("double")).alias(m) for m in METRICS],
                        F.greatest(*bad).alias("bad_number"))


def judge_files(files: DataFrame, rows: DataFrame) -> DataFrame:
    """``file_name``, ``bars`` and ``reason`` of every file; the reason is null for a file that is loaded.

    A file is refused as 'unreadable', for a 'bad_date' or a 'bad_number', or for having 'no_bars'.
    """
    found = rows.groupBy("file_name").agg(F.count_if(~all_values_missing()).alias("bars"), F.max("bad_number").alias("bad_number"),
                                          F.max(iso_prefix_date(F.col("bar_date")).isNull()).alias("bad_date"))
    reason = (F.when(F.col("unreadable"), F.lit("unreadable")).when(F.col("bad_date"), F.lit("bad_date"))
              .when(F.col("bad_number"), F.lit("bad_number")).when(F.coalesce("bars", F.lit(0)) == 0, F.lit("no_bars")))
    known = files.select("file_name", F.col("content").isNull().alias("unreadable"))
    return known.join(found, "file_name", "left").select("file_name", F.coalesce("bars", F.lit(0)).alias("bars"), reason.alias("reason"))
