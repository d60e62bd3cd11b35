"""The load job: landed CSV lines into the stored price table.

Each file is read under its own header; lines the table would refuse go to a
rejects table with a reason; a file whose kept rows repeat a key is
quarantined whole; for keys held by several files the greatest file name
wins; the winning rows replace stored rows entirely. The merged table is
written to a new location, never over the table it reads.

The resumable variant splits the files, in name order, into steps. Each step's
winning rows are written as a committed delta; a stopped load restarts after
its last committed delta. The merged table is written once, after all deltas
exist, so no partly loaded table is ever exposed. Files that landed since the
first run get steps of their own. Deltas keep the file name, so the greatest
one wins a shared key whatever the order of steps.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import conform as C
from ..operators.ordering import sequential_position
from ..operators.upsert import stamp, upsert
from ..schemas import BAR_VALUE_COLUMNS, KEY, empty_price_table
from ..session import new_run_dir, utc_now
from ..sources import tables


@dataclass
class LoadResult:
    root: str
    table: DataFrame
    rejects: DataFrame
    quarantined: DataFrame
    counts: DataFrame


def load_price_csvs(spark: SparkSession, lines: DataFrame, target: DataFrame | None,
                    now: dt.datetime | None = None, out_dir: str | None = None,
                    repeats_count_once: bool = False) -> LoadResult:
    """Load every landed file into a new version of the price table.

    With ``repeats_count_once`` equal rows of a file are one row, so that only
    differing rows of one key quarantine it.
    """
    root = out_dir or new_run_dir(spark, "load")
    now = now or utc_now()
    target = target if target is not None else empty_price_table(spark)
    parsed = tables.write_parquet(C.parse_lines(lines), f"{root}/parsed_lines")
    kept = C.kept_rows(parsed)
    if repeats_count_once:
        kept = kept.drop("line_no").distinct()
    rejected = tables.write_parquet(C.rejects(parsed), f"{root}/rejects")
    quarantined = tables.write_parquet(C.quarantined_files(kept), f"{root}/quarantined")
    submitted = C.submitted_rows(kept, quarantined)
    counts = tables.write_parquet(C.load_counts(submitted), f"{root}/load_counts")
    batch = stamp(C.last_file_wins(submitted), now)
    table = tables.write_price_table(upsert(target, batch), f"{root}/price_table")
    return LoadResult(root, table, rejected, quarantined, counts)


def step_plan(lines: DataFrame, files_per_step: int) -> DataFrame:
    """Assign files, in name order, to steps of ``files_per_step`` files."""
    files = lines.select("file_name").distinct()
    ordered = sequential_position(files, [F.col("file_name").asc()], name="_n")
    return ordered.select("file_name", F.floor((F.col("_n") - 1) / files_per_step).cast("int").alias("step"))


def _plan(spark: SparkSession, lines: DataFrame, state_dir: str, files_per_step: int | None, steps: int) -> DataFrame:
    """The recorded steps of all files; files without one are added behind the last step."""
    files, first = lines.select("file_name").distinct(), 0
    recorded = tables.committed_children(spark, f"{state_dir}/plan")
    if recorded:
        known = spark.read.parquet(*recorded)
        files = files.join(known, "file_name", "left_anti")
        first = known.agg(F.coalesce(F.max("step") + 1, F.lit(0))).first()[0]
    count = files.count()
    if count or not recorded:
        path = f"{state_dir}/plan/attempt={uuid.uuid4().hex}"
        added = step_plan(files, files_per_step or max(1, -(-count // steps)))
        tables.write_parquet(added.withColumn("step", F.col("step") + first), path)
        recorded.append(path)
    return spark.read.parquet(*recorded)


def _first_committed(spark: SparkSession, folder: str) -> str | None:
    done = tables.committed_children(spark, folder)
    return done[0] if done else None


def load_resumable(spark: SparkSession, lines: DataFrame, target: DataFrame | None, state_dir: str,
                   now: dt.datetime | None = None, files_per_step: int | None = None, steps: int = 8,
                   max_steps: int | None = None) -> LoadResult | None:
    """Load in committed steps; a rerun with the same ``state_dir`` resumes.

    Files are split in name order into ``steps`` steps (or steps of
    ``files_per_step`` files). The split is recorded and reused by every
    restart; files that landed since get further steps. ``max_steps`` bounds the steps applied by this
    call; when it stops the load early the call returns None and a later
    call continues. Every write goes to a fresh attempt folder and counts only
    once committed, so an interrupted write is ignored rather than cleaned up.
    """
    now = now or utc_now()
    target = target if target is not None else empty_price_table(spark)
    plan = _plan(spark, lines, state_dir, files_per_step, steps)
    last_step = plan.agg(F.max("step")).first()[0]
    last_step = -1 if last_step is None else last_step
    run_dir = f"{state_dir}/runs/run={uuid.uuid4().hex}"
    parsed = tables.write_parquet(C.parse_lines(lines), f"{run_dir}/parsed_lines")
    kept = C.kept_rows(parsed)
    quarantined = tables.write_parquet(C.quarantined_files(kept), f"{run_dir}/quarantined")
    submitted = tables.write_parquet(C.submitted_rows(kept, quarantined).join(plan, "file_name"),
                                     f"{run_dir}/submitted", partition_by=["step"])
    applied = 0
    deltas = []
    for k in range(last_step + 1):
        done = _first_committed(spark, f"{state_dir}/deltas/step={k}")
        if done is None:
            if max_steps is not None and applied >= max_steps:
                return None
            done = f"{state_dir}/deltas/step={k}/attempt={uuid.uuid4().hex}"
            batch = C.last_file_wins(submitted.where(F.col("step") == k), "file_name")
            tables.write_parquet(batch.withColumn("ingested_at", F.lit(now).cast("timestamp_ntz")), done)
            applied += 1
        deltas.append(done)
    root = f"{state_dir}/result/attempt={uuid.uuid4().hex}"
    if deltas:
        winner = F.max_by(F.struct(*BAR_VALUE_COLUMNS, "ingested_at"), "file_name")
        winners = spark.read.parquet(*deltas).groupBy(*KEY).agg(winner.alias("w")).select(*KEY, "w.*")
    else:
        winners = stamp(empty_price_table(spark), now)
    table = tables.write_price_table(upsert(target, winners), f"{root}/price_table")
    counts = C.load_counts(submitted.drop("step"))
    return LoadResult(root, table, C.rejects(parsed), quarantined, counts)


# ---------------------------------------------------------------------------
# Runnable jobs over a folder of input tables.

def run_load_price_csvs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_price_csvs(spark, tables.csv_lines(spark, tables_dir),
                           tables.price_history(spark, tables_dir)).table


def run_check_table_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.rejects(C.parse_lines(tables.csv_lines(spark, tables_dir)))


def run_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_price_csvs(spark, tables.csv_lines(spark, tables_dir),
                           tables.price_history(spark, tables_dir)).counts


def run_resume_load_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load with a stop after the first step, then restart to completion."""
    lines = tables.csv_lines(spark, tables_dir)
    target = tables.price_history(spark, tables_dir)
    state = new_run_dir(spark, "resumable_load")
    first = load_resumable(spark, lines, target, state, now=utc_now(), steps=4, max_steps=1)
    if first is not None:
        return first.table
    return load_resumable(spark, lines, target, state, now=utc_now(), steps=4).table
