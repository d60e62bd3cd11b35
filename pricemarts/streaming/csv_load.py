"""Landed CSV lines as a stream, ending with the same table as one batch load.

The load's rules are file-level: a file is read under its own header line and
quarantined when its kept rows repeat a key, and the greater file name wins a
shared key. A file's lines may arrive over several micro-batches, header
last. So each batch stores its lines durably (with a hash bucket of the file
name, so reading a file's lines back skips other buckets), then re-judges
only the files that received lines, from all of their stored lines, and
records each such file's current contribution (its submitted rows, none
while quarantined).

The table is maintained incrementally: only keys that a re-judged file
contributes now or contributed before can change. For those keys the winner
is recomputed from the current contributions of every file (greatest file
name wins) and written as the batch's delta; the current table is the starting
table overlaid with each key's latest delta. A winner carries the time of the
batch that made it win, and keeps it while its file and values stay the same.
All outputs of a batch count together once it has finished, and the checkpoint
makes a restart resume at the first unfinished batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import conform as C
from ..schemas import BAR_VALUE_COLUMNS, CSV_LINES, KEY, PRICE_TABLE_COLUMNS
from ..session import utc_now
from . import epochs as E

CONTRIBUTION_SCHEMA = ("file_name string, date date, ticker string, open decimal(14,4), high decimal(14,4), "
                       "low decimal(14,4), close decimal(14,4), adjusted_close decimal(14,4), volume bigint, "
                       "epoch bigint")
JUDGED_SCHEMA = "file_name string, epoch bigint"
LINE_BUCKETS = 64
STORED_LINES = "file_name string, line_no int, line string, bucket int"
REJECT_SCHEMA = "file_name string, line_no int, reason string, epoch bigint"
TABLE_SCHEMA = f"{E.DELTA_SCHEMA}, file_name string"


def read_csv_line_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CSV_LINES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _current(df: DataFrame, judged: DataFrame) -> DataFrame:
    """Rows from each file's most recent judgement only."""
    latest = judged.groupBy("file_name").agg(F.max("epoch").alias("epoch"))
    return df.join(latest, ["file_name", "epoch"], "left_semi")


def load_batch(batch: DataFrame, batch_id: int, state_dir: str, now: dt.datetime | None = None) -> None:
    """Judge the files that received lines anew and record the winners of the keys this can change."""
    epoch = E.Epoch(batch.sparkSession, state_dir, batch_id)
    if epoch.finished:
        return
    received = epoch.write("lines", E.clustered(batch.select("*", E.hash_bucket(F.col("file_name"), LINE_BUCKETS)),
                                                "bucket", "file_name", "line_no"))
    number = F.lit(batch_id).cast("long").alias("epoch")
    files = epoch.write("judged", received.select("file_name").distinct().select("file_name", number)).select("file_name")
    buckets = [r.bucket for r in received.select("bucket").distinct().collect()]
    lines = (epoch.read("lines", STORED_LINES).where(F.col("bucket").isin(buckets))
             .select(*CSV_LINES.fieldNames()).join(files, "file_name", "left_semi")
             .dropDuplicates(["file_name", "line_no"]))
    parsed = C.parse_lines(lines)
    kept = C.kept_rows(parsed)
    submitted = C.submitted_rows(kept, C.quarantined_files(kept))
    epoch.write("contributions", submitted.select("file_name", *C.TARGET_COLUMNS, number))
    epoch.write("rejects", C.rejects(parsed).select("*", number))

    contributions = epoch.read("contributions", CONTRIBUTION_SCHEMA)
    affected = contributions.join(files, "file_name", "left_semi").select(*KEY).distinct()
    current = _current(contributions, epoch.read("judged", JUDGED_SCHEMA)).join(affected, KEY, "left_semi")
    compared = [*BAR_VALUE_COLUMNS, "file_name"]
    before = (epoch.read("table", TABLE_SCHEMA).groupBy(*KEY)
              .agg(F.max_by(F.struct("ingested_at", *compared), "epoch").alias("before")))
    same = F.forall(F.array(*[F.col(c).eqNullSafe(F.col(f"before.{c}")) for c in compared]), lambda equal: equal)
    present = F.col("file_name").isNotNull()
    applied = F.when(same, F.col("before.ingested_at")).otherwise(F.lit(now or utc_now()).cast("timestamp_ntz"))
    rows = affected.join(C.last_file_wins(current, "file_name"), KEY, "left").join(before, KEY, "left")
    delta = rows.withColumn("ingested_at", F.when(present, applied))
    epoch.write("table", delta.select(*PRICE_TABLE_COLUMNS, present.alias("present"), number, "file_name"))
    epoch.finish()


def current_table(spark: SparkSession, start: DataFrame, state_dir: str) -> DataFrame:
    """The starting table overlaid with each key's latest recorded winner."""
    return E.overlay(start, E.read_output(spark, state_dir, "table", E.DELTA_SCHEMA))


def current_rejects(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rejected lines of every file, from each file's latest judgement."""
    judged = E.read_output(spark, state_dir, "judged", JUDGED_SCHEMA)
    return _current(E.read_output(spark, state_dir, "rejects", REJECT_SCHEMA), judged).drop("epoch")


def run_csv_load_stream(spark: SparkSession, source: DataFrame, start: DataFrame, state_dir: str) -> DataFrame:
    query = (source.writeStream
             .foreachBatch(lambda df, batch_id: load_batch(df, batch_id, state_dir))
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_table(spark, start, state_dir)
