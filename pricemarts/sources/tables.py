"""Reading the input tables and writing job outputs.

Inputs are Parquet tables named ``<name>.parquet`` inside one folder. Outputs
go to fresh folders below the shared root (see ``pricemarts.session``): a new
version of a table is always written beside the old one and then read back, so
a job never overwrites the files it is reading and a reader never sees a half
written table. Reading the written copy back also cuts the lineage, so later
steps restart from stored files after an executor loss instead of recomputing
the whole plan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..schemas import (CSV_LINES, FETCH_LOG, PRICE_TABLE, PRICE_TABLE_COLUMNS, RAW_VENDOR_BARS,
                       conform, empty_price_table)

#: The catalog's name of the current version of the price table.
PRICES = "stock_prices"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one input table; filters and column choices later reach the Parquet reader."""
    return spark.read.parquet(table_path(tables_dir, name))


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_table(spark, tables_dir, "price_history"), PRICE_TABLE)


def vendor_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_table(spark, tables_dir, "vendor_bars"), RAW_VENDOR_BARS)


def fetch_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_table(spark, tables_dir, "fetch_log"), FETCH_LOG)


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_table(spark, tables_dir, "csv_lines"), CSV_LINES)


def watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watchlist")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  sort_within: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder and return a scan of what was written."""
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    schema = df.schema
    if partition_by:
        fields = [f for f in schema.fields if f.name not in partition_by]
        fields += [schema[c] for c in partition_by]
        schema = type(schema)(fields)
    return df.sparkSession.read.schema(schema).parquet(path)


def _layout(spark: SparkSession, name: str) -> tuple:
    """The columns and buckets that the catalog knows of a table."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED `{name}`").where("col_name in ('Num Buckets', 'Bucket Columns', 'Sort Columns')")
    return spark.table(name).schema.simpleString(), sorted(map(tuple, details.select("col_name", "data_type").collect()))


def replace_table(df: DataFrame, path: str, name: str, sort_by: list[str], bucket_by: str | None = None,
                  buckets: int = 0) -> DataFrame:
    """Write ``df`` to a new folder, let the catalog's table ``name`` point to it, and return a scan.

    Whoever reads the table by name, in this or a later session on the same
    catalog, gets the new content as a whole; the files of the version before
    stay for readers that still use them. The name moves in one catalog call once
    all files are written, so a stop at any point leaves the old or the new
    table. Only a version with other columns or buckets takes a new entry.

    Scans of a table bucketed by a column keep its hash layout, so later windows
    or joins on it need no shuffle. Rows are first partitioned the same way, so
    each task writes one file per bucket.
    """
    spark = df.sparkSession
    if bucket_by:
        writer = df.repartition(buckets, bucket_by).write.bucketBy(buckets, bucket_by).sortBy(*sort_by)
    else:
        writer = df.sortWithinPartitions(*sort_by).write
    spark.catalog.dropTempView(name)  # a view of that name would hide the table
    if not spark.catalog.tableExists(name):
        writer.option("path", path).saveAsTable(name)
        return spark.table(name)
    version = f"{name}_{uuid.uuid4().hex}"
    writer.option("path", path).saveAsTable(version)
    if _layout(spark, name) == _layout(spark, version):
        _move(spark, name, path)
        spark.sql(f"DROP TABLE `{version}`")  # the entry alone, the files belong to ``name`` now
    else:
        spark.sql(f"DROP TABLE `{name}`")
        spark.sql(f"ALTER TABLE `{version}` RENAME TO `{name}`")
    return spark.table(name)


def _move(spark: SparkSession, name: str, path: str) -> None:
    spark.sql(f"ALTER TABLE `{name}` SET LOCATION {{path}}", path=path)


def write_price_table(df: DataFrame, path: str) -> DataFrame:
    """Write a version of the price table, rows clustered by ticker and date."""
    written = write_parquet(df.select(PRICE_TABLE_COLUMNS), path, sort_within=["ticker", "date"])
    return conform(written, PRICE_TABLE)


def name_table(spark: SparkSession, path: str, name: str) -> None:
    """Let the catalog's table ``name`` point to the Parquet files at ``path``, which have its columns.

    This is one catalog call, so a stop leaves the old or the new table. Files it pointed to before stay.
    """
    if spark.catalog.tableExists(name):
        _move(spark, name, path)
    else:
        spark.catalog.createTable(name, path, "parquet")


def current_prices(spark: SparkSession) -> DataFrame:
    """The price table as the last refresh left it, or an empty one before the first."""
    return conform(spark.table(PRICES), PRICE_TABLE) if spark.catalog.tableExists(PRICES) else empty_price_table(spark)


def publish(df: DataFrame, name: str) -> DataFrame:
    """Publish a relation under a name for this session's SQL users (the staging view)."""
    df.createOrReplaceTempView(name)
    return df


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its job-commit marker exists)."""
    marker, fs = _fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(marker))


def committed_children(spark: SparkSession, folder: str) -> list[str]:
    """Sub-folders of ``folder`` holding a finished Spark write, in name order."""
    hpath, fs = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    children = sorted(str(s.getPath().toString()) for s in fs.listStatus(hpath) if s.isDirectory())
    return [c for c in children if is_committed(spark, c)]


def ensure_price_table(spark: SparkSession, path: str) -> DataFrame:
    """The price table stored at ``path``, created empty with its fixed schema when absent."""
    if not is_committed(spark, path):
        write_parquet(spark.createDataFrame([], PRICE_TABLE), path)
    return conform(spark.read.schema(PRICE_TABLE).parquet(path), PRICE_TABLE)
