"""Per-ticker CSV files and the dashboard series export: what ingest hands on.

The CSV hand-over is built as (file_name, line_no, line) rows: line 1 is the
header, then one line per bar in date order. Landing writes each file's lines
as one text file under its own name and replaces only the files of this run.
A folder of such files reads back as the same rows.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, functions as F, types as T

from ..functions.text import file_key, plain_decimal, whole_number
from ..session import new_run_dir

PRICE_FIELDS = ["open", "high", "low", "close"]

#: The file of lines that have no file name, as Spark names it in partitioned writes.
NO_NAME = "__HIVE_DEFAULT_PARTITION__"

SERIES_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("dates", T.ArrayType(T.StringType())),
    T.StructField("close", T.ArrayType(T.DoubleType())),
    T.StructField("volume", T.ArrayType(T.LongType())),
])


def _cell(c) -> F.Column:
    return F.coalesce(c, F.lit(""))


def csv_lines(bars: DataFrame, flags: DataFrame, stem: Column | None = None) -> DataFrame:
    """CSV lines for each ticker's bars.

    ``bars`` holds the standardised rows to land (one download per ticker);
    ``flags`` gives per fetch_id whether adj_close is present anywhere
    (``has_adj_close``). ``stem`` names a ticker's file, by default the ticker
    with '_' for '-'. Lines are in date order, rows sharing a date by their
    text, so a file never depends on row order. Numbers are written as the
    shortest plain decimal (prices keep one fraction digit); volumes are whole
    numbers, or carry '.0' throughout a file that has a missing volume, as a
    float column would.
    """
    name = F.concat(file_key(F.col("ticker")) if stem is None else stem, F.lit(".csv"))
    rows = (bars.join(flags.select("fetch_id", "has_adj_close"), "fetch_id").withColumn("file_name", name)
            .withColumn("lacks_volume", F.max(F.col("volume").isNull()).over(Window.partitionBy("file_name"))))
    volume = F.when(F.col("lacks_volume"), plain_decimal(F.col("volume"))).otherwise(whole_number(F.col("volume")))
    head = [F.col("date").cast("string")] + [_cell(plain_decimal(F.col(c))) for c in PRICE_FIELDS]
    tail = [_cell(volume), _cell(F.col("ticker"))]
    line = F.when(F.col("has_adj_close"),
                  F.concat_ws(",", *head, _cell(plain_decimal(F.col("adjusted_close"))), *tail)) \
            .otherwise(F.concat_ws(",", *head, *tail))
    data = rows.select("file_name", "date", line.alias("line"), "has_adj_close")
    numbered = data.withColumn(
        "line_no", (F.row_number().over(Window.partitionBy("file_name").orderBy("date", "line")) + 1).cast("int"))
    headers = (data.select("file_name", "has_adj_close").distinct()
               .select("file_name", F.lit(1).cast("int").alias("line_no"),
                       F.when(F.col("has_adj_close"),
                              F.lit("date,open,high,low,close,adjusted_close,volume,ticker"))
                        .otherwise(F.lit("date,open,high,low,close,volume,ticker")).alias("line")))
    return headers.unionByName(numbered.select("file_name", "line_no", "line"))


def _file_writer(folder: str) -> Callable[[Iterator[Row]], None]:
    """A function for tasks that writes each row's text under its ``file_name`` in a folder.

    A file is written under a hidden name, then takes its own. The function travels with the job, so executors need no copy of the package.
    """
    def put(name: str, content: bytes) -> None:
        hidden = os.path.join(folder, f".{uuid.uuid4().hex}")
        with open(hidden, "xb") as file:
            file.write(content)
        os.replace(hidden, os.path.join(folder, name))

    def write(rows: Iterator[Row]) -> None:
        for row in rows:
            checksum = f".{row.file_name}.crc"
            if os.path.exists(os.path.join(folder, checksum)):
                put(checksum, b"")  # Hadoop would hold the new text against the sums of the old one
            put(row.file_name, row.text)

    return write


def land_csv_lines(lines: DataFrame, landing_dir: str) -> None:
    """Write each file's lines in order as one text file named ``file_name``.

    Each file takes its name as a whole, over an earlier file of that name. Other
    files stay. A stopped run leaves whole files only, and a rerun replaces them all.
    In a folder on a file system of the machines, which all of them share, the tasks
    write the files in place, as each of Hadoop's calls would start a process there.
    Elsewhere Spark writes them to a new folder, and one metadata call a file moves them.
    """
    spark = lines.sparkSession
    # One row a file, as a partitioned write may order the rows of a partition anew.
    texts = (lines.groupBy("file_name").agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("rows"))
             .select("file_name", F.array_join("rows.line", "\n").alias("text")))
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    target = hadoop.Path(landing_dir)
    system = target.getFileSystem(conf)
    system.mkdirs(target)
    if system.getUri().getScheme() == "file":
        folder = system.makeQualified(target).toUri().getPath()
        named = texts.select(F.coalesce("file_name", F.lit(NO_NAME)).alias("file_name"), F.concat("text", F.lit("\n")).cast("binary").alias("text"))
        named.foreachPartition(_file_writer(folder))
    else:
        _write_and_move(texts, target)


def _write_and_move(texts: DataFrame, target: JavaObject) -> None:
    """Write the texts beside each other in a new folder, then move each to its name in the folder ``target``."""
    spark = texts.sparkSession
    written = new_run_dir(spark, "landing")
    (texts.write.mode("errorifexists").option("maxRecordsPerFile", 0)
          .partitionBy("file_name").text(written))
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    hadoop, conf = jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    files = hadoop.FileContext.getFileContext(target.getFileSystem(conf).getUri(), conf)
    rename = getattr(hadoop, "Options$Rename")
    options = gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    source = hadoop.Path(written)
    for part in source.getFileSystem(conf).globStatus(hadoop.Path(source, "file_name=*/part-*")):
        path = part.getPath()
        name = unquote(path.getParent().getName().removeprefix("file_name="))
        files.rename(path, hadoop.Path(target, name), options)


def read_csv_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The lines of every CSV file in a folder as ``file_name``, ``line_no`` (from 1) and ``line``.

    A file is read as a whole, which numbers its lines; it holds one ticker's bars.
    """
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))  # Spark gives it as part of a URI
    whole = (spark.read.option("pathGlobFilter", "*.csv").text(landing_dir, wholetext=True)
             .select(name.alias("file_name"), F.regexp_replace("value", r"\n\z", "").alias("value")))
    return (whole.select("file_name", F.posexplode(F.split("value", "\n")).alias("line_no", "line"))
            .select("file_name", (F.col("line_no") + 1).cast("int").alias("line_no"), "line"))


def ticker_series(bars: DataFrame) -> DataFrame:
    """Per ticker, aligned date-ordered arrays of dates, closes and volumes.

    Rows are collected as structs and sorted, so a missing close stays in
    place (a plain collect_list would drop it and misalign the arrays). Each
    ticker contributes one download, which bounds the array length.
    """
    grouped = bars.groupBy("ticker").agg(
        F.sort_array(F.collect_list(F.struct("date", "close", "volume"))).alias("rows"))
    return grouped.select(
        "ticker",
        F.transform("rows", lambda r: r["date"].cast("string")).alias("dates"),
        F.transform("rows", lambda r: r["close"]).alias("close"),
        F.transform("rows", lambda r: F.coalesce(r["volume"].cast("long"), F.lit(0).cast("long"))).alias("volume"))


def write_series_json(series: DataFrame, path: str) -> DataFrame:
    """Write one compact JSON object per ticker and return a scan of the export."""
    series.write.mode("errorifexists").json(path)
    return series.sparkSession.read.schema(SERIES_SCHEMA).json(path)
