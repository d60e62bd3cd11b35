"""Vendor bars as a stream: standardisation and a continuously merged price table.

Whether a download is usable depends on all of its rows and on its entry in the
fetch log. Rows may arrive over several micro-batches, late, or before the
entry. So each batch stores the standardised rows of every download, whatever
the log says, and partial per-download statistics. Usability is always decided
from the sum of the statistics and the log as it is then, never from one batch.

The merged price table is maintained incrementally: a step can change the
winner only of keys held by downloads that received rows or whose usability
changed. Their rows are compared with the one winner kept per key, the latest
usable download winning, so a step reads in proportion to what it received and
not to the history. Only when a download that was usable no longer is do its
keys need every stored candidate again. New winners are the step's delta; the
current table is the stored table overlaid with each key's latest delta, and
outputs kept by key are compacted now and then. The per-ticker
marts are recomputed for the tickers of the changed keys only, again as deltas.
Each step therefore writes in proportion to what it changes, not to the table.
All outputs of a step count together once it has finished (see ``epochs``), and
a restart from the stream checkpoint resumes at the first unfinished batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.text import normalise_ticker
from ..operators import standardise as S
from ..plans import marts as M
from ..plans.refresh import winners_from_bars
from ..schemas import KEY, PRICE_TABLE_COLUMNS, RAW_VENDOR_BARS, VENDOR_BAR_COLUMNS
from ..sources import tables
from . import epochs as E

STATS_SCHEMA = "fetch_id bigint, rows bigint, bad_dates bigint, kept_rows bigint, adj_rows bigint, " \
               "missing_volume_rows bigint, too_large_rows bigint"
# Stored candidate rows carry a hash bucket of the ticker and are written in
# bucket ranges, sorted; Parquet's min/max statistics then let a batch skip
# the files and row groups of buckets whose tickers it did not touch.
CANDIDATE_BUCKETS = 64
CANDIDATE_SCHEMA = ("fetch_id bigint, ticker string, date date, open double, high double, low double, "
                    "close double, adjusted_close double, volume double, bucket int")
# Which epochs and buckets hold rows of a download, and how each download was last judged.
HELD_SCHEMA = "fetch_id bigint, bucket int, epoch bigint"
JUDGED_SCHEMA = "fetch_id bigint, usable boolean, was_usable boolean, epoch bigint"
WINNER_SCHEMA = f"{E.DELTA_SCHEMA}, fetch_id bigint"
MARTS = {
    "mart_moving_averages": (M.mart_moving_averages,
                             "date date, ticker string, close decimal(14,4), sma_7d decimal(14,4), sma_30d decimal(14,4), "
                             "sma_90d decimal(14,4), window_30d_rows bigint"),
    "mart_volatility": (M.mart_volatility,
                        "date date, ticker string, close decimal(14,4), daily_return_pct decimal(24,6), "
                        "volatility_30d_pct double, annualised_volatility_pct double, avg_return_30d_pct decimal(24,6)"),
}
MARK_SCHEMA = "ticker string, epoch bigint"
# Batches are numbered in these steps, which leaves room for steps between them.
BATCH_STEP = 1_000_000


def read_vendor_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Vendor rows landing as Parquet files in ``source_dir``, in arrival order."""
    reader = spark.readStream.schema(RAW_VENDOR_BARS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


@dataclass
class VendorState:
    """Folder of one stream's durable state."""
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def store_rows(batch: DataFrame, epoch: E.Epoch) -> DataFrame:
    """Store a batch's standardised rows and partial download statistics; return the statistics."""
    bucket = E.hash_bucket(F.col("ticker"), CANDIDATE_BUCKETS)
    rows = S.standardise_rows(batch).where(F.col("date").isNotNull()).select(*VENDOR_BAR_COLUMNS, bucket)
    written = epoch.write("candidates", E.clustered(rows, "bucket", "ticker", "date"))
    epoch.write("held", written.select("fetch_id", "bucket", F.lit(epoch.number).cast("long").alias("epoch")).distinct())
    return epoch.write("stats", S.download_stats(batch))


def store_batch(batch: DataFrame, batch_id: int, state: VendorState) -> None:
    epoch = E.Epoch(batch.sparkSession, state.root, batch_id * BATCH_STEP)
    if not epoch.finished:
        store_rows(batch, epoch)
        epoch.finish()


def standardised_so_far(spark: SparkSession, fetch_log: DataFrame, state: VendorState) -> DataFrame:
    """Standardised rows of every download that is usable given all rows seen so far."""
    stats = S.combine_stats(E.read_output(spark, state.root, "stats", STATS_SCHEMA))
    usable = S.classify_downloads(stats, fetch_log).where("usable").select("fetch_id")
    rows = E.read_output(spark, state.root, "candidates", CANDIDATE_SCHEMA).drop("bucket")
    return rows.join(usable, "fetch_id", "left_semi")


def merge_batch(batch: DataFrame, batch_id: int, fetch_log: DataFrame, stored: DataFrame,
                state: VendorState, refresh_marts: bool = True) -> None:
    """Store the batch, then record the new winners of the keys it can change (and marts)."""
    epoch = E.Epoch(batch.sparkSession, state.root, batch_id * BATCH_STEP)
    if not epoch.finished:
        stats = store_rows(batch, epoch)
        record_changes(epoch, stats.select("fetch_id"), fetch_log, stored, refresh_marts)
        epoch.finish()
        compact(E.Epoch(epoch.spark, state.root, epoch.number + 1))


def catch_up(spark: SparkSession, fetch_log: DataFrame, stored: DataFrame, state: VendorState,
             refresh_marts: bool = True) -> None:
    """Record what changed in the fetch log alone, such as entries that came after their rows."""
    done = E.finished(spark, state.root)
    if done:
        epoch = E.Epoch(spark, state.root, done[-1].number + 1)
        nothing = spark.createDataFrame([], "fetch_id bigint")
        if record_changes(epoch, nothing, fetch_log, stored, refresh_marts):
            epoch.finish()


def record_changes(epoch: E.Epoch, received: DataFrame, fetch_log: DataFrame, stored: DataFrame,
                   refresh_marts: bool) -> bool:
    """Write the winners of all keys of downloads that received rows or are judged anew.

    Only these keys are written, each with a presence flag: a key whose
    downloads all became unusable is recorded as absent, so the stored row
    shows through again. Returns False if there is no such download.
    """
    number = F.lit(epoch.number).cast("long").alias("epoch")
    dl = S.classify_downloads(S.combine_stats(epoch.read("stats", STATS_SCHEMA)), fetch_log).withColumn("usable", F.col("reason").isNull())
    before = epoch.read("judged", JUDGED_SCHEMA).groupBy("fetch_id").agg(F.max_by("usable", "epoch").alias("was_usable"))
    judged = (dl.select("fetch_id", "usable").join(before, "fetch_id", "left")
              .join(received.withColumn("received", F.lit(True)), "fetch_id", "left")
              .where(F.col("received").isNotNull() | (F.col("usable") != F.coalesce("was_usable", F.lit(False)))))
    touched = epoch.write("judged", judged.select("fetch_id", "usable", F.coalesce("was_usable", F.lit(False)).alias("was_usable"), number))
    if touched.isEmpty():
        return False
    held = epoch.read("held", HELD_SCHEMA).join(touched, "fetch_id", "left_semi")
    if touched.where("was_usable and not usable").isEmpty():
        delta = new_winners(epoch, held, touched.where("usable"), dl)
    else:
        delta = all_winners(epoch, held, touched, dl)
    changed = epoch.write("table", delta.select(*PRICE_TABLE_COLUMNS, "present", number, "fetch_id"))
    if refresh_marts:
        table = E.overlay(stored, epoch.read("table", E.DELTA_SCHEMA))
        refresh_ticker_marts(table, changed.select(normalise_ticker(F.col("ticker")).alias("ticker")).distinct(), epoch)
    return True


def new_winners(epoch: E.Epoch, held: DataFrame, received: DataFrame, dl: DataFrame) -> DataFrame:
    """Winners among the ``received`` downloads that beat the winner so far; reads only the epochs that hold them."""
    parts = {r.epoch for r in held.join(received, "fetch_id", "left_semi").select("epoch").distinct().collect()}
    rows = epoch.read("candidates", CANDIDATE_SCHEMA, parts).drop("bucket").join(received, "fetch_id", "left_semi")
    winners = winners_from_bars(rows, dl, "fetch_id").withColumn("present", F.lit(True))
    so_far = latest_by_key(epoch.read("table", WINNER_SCHEMA).join(winners.select(*KEY), KEY, "left_semi")).where("present")
    so_far = so_far.select(*KEY, F.struct("ingested_at", "fetch_id").alias("so_far"))
    rank = F.struct("ingested_at", "fetch_id")
    return winners.join(so_far, KEY, "left").where(F.col("so_far").isNull() | (rank >= F.col("so_far")))


def all_winners(epoch: E.Epoch, held: DataFrame, touched: DataFrame, dl: DataFrame) -> DataFrame:
    """The winners of every key of the ``touched`` downloads, from all stored candidates."""
    buckets = [r.bucket for r in held.select("bucket").distinct().collect()]
    candidates = epoch.read("candidates", CANDIDATE_SCHEMA).where(F.col("bucket").isin(buckets)).drop("bucket")
    affected = candidates.join(touched, "fetch_id", "left_semi").select(*KEY).distinct()
    winners = winners_from_bars(candidates.join(affected, KEY, "left_semi"), dl, "fetch_id")
    return affected.join(winners, KEY, "left").withColumn("present", F.col("ingested_at").isNotNull())


def latest_by_key(deltas: DataFrame) -> DataFrame:
    values = F.struct(*[c for c in deltas.columns if c not in KEY])
    return deltas.groupBy(*KEY).agg(F.max_by(values, "epoch").alias("w")).select(*KEY, "w.*")


def compact(epoch: E.Epoch) -> None:
    """Keep one row per download, key or ticker in the outputs that every step reads; a step of its own."""
    latest = lambda df: df.groupBy("fetch_id").agg(F.max_by(F.struct("usable", "was_usable", "epoch"), "epoch").alias("j")).select("fetch_id", "j.*")
    epoch.compact("stats", STATS_SCHEMA, S.combine_stats)
    epoch.compact("judged", JUDGED_SCHEMA, latest)
    epoch.compact("held", HELD_SCHEMA, DataFrame.distinct)
    epoch.compact("table", WINNER_SCHEMA, latest_by_key)
    marks = latest_marks(epoch.read("mart_tickers", MARK_SCHEMA))
    for name, (_, schema) in MARTS.items():
        epoch.compact(name, f"{schema}, epoch bigint", lambda rows: rows.join(marks, ["ticker", "epoch"], "left_semi").select(rows.columns))
    epoch.compact("mart_tickers", MARK_SCHEMA, latest_marks)
    if epoch.outputs:
        epoch.finish()


def latest_marks(marks: DataFrame) -> DataFrame:
    """The last epoch that recomputed each ticker's marts."""
    return marks.groupBy("ticker").agg(F.max("epoch").alias("epoch"))


def refresh_ticker_marts(table: DataFrame, tickers: DataFrame, epoch: E.Epoch) -> None:
    """Recompute the per-ticker marts of ``tickers`` (every ticker the first time).

    The list of tickers goes out with the rows: a ticker's current rows are
    those of the last epoch that listed it, so a ticker left without rows
    cannot keep stale ones.
    """
    stg = M.stg_stock_prices(table)
    if epoch.has_earlier("mart_tickers"):
        stg = stg.join(tickers, "ticker", "left_semi")
        fact = stored_fact(stg, epoch)
    else:
        fact = stored_fact(stg, epoch)
        tickers = fact.select("ticker").distinct()
    number = F.lit(epoch.number).cast("long").alias("epoch")
    for name, (builder, _) in MARTS.items():
        epoch.write(name, builder(fact).select("*", number))
    epoch.write("mart_tickers", tickers.select("ticker", number))


def stored_fact(stg: DataFrame, epoch: E.Epoch) -> DataFrame:
    """The fact rows of a step, written once, so that each mart reads them instead of merging the table anew."""
    return tables.write_parquet(M.fact_stock_prices(stg), f"{epoch.path}/fact")


def run_standardise_stream(spark: SparkSession, source: DataFrame, fetch_log: DataFrame,
                           state: VendorState) -> DataFrame:
    """Run the standardising stream over everything available; return the rows so far."""
    query = (source.writeStream
             .foreachBatch(lambda df, batch_id: store_batch(df, batch_id, state))
             .option("checkpointLocation", state.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return standardised_so_far(spark, fetch_log, state)


def run_merge_stream(spark: SparkSession, source: DataFrame, fetch_log: DataFrame, stored: DataFrame,
                     state: VendorState, refresh_marts: bool = True) -> DataFrame:
    """Run the merging stream over everything available; return the current table."""
    query = (source.writeStream
             .foreachBatch(lambda df, batch_id: merge_batch(df, batch_id, fetch_log, stored, state, refresh_marts))
             .option("checkpointLocation", state.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    catch_up(spark, fetch_log, stored, state, refresh_marts)
    return current_table(spark, stored, state)


def current_table(spark: SparkSession, stored: DataFrame, state: VendorState) -> DataFrame:
    """Stored rows overlaid with each key's latest recorded winner."""
    return E.overlay(stored, E.read_output(spark, state.root, "table", E.DELTA_SCHEMA))


def current_mart(spark: SparkSession, state: VendorState, name: str) -> DataFrame:
    """Each ticker's rows from the last epoch that recomputed it."""
    latest = latest_marks(E.read_output(spark, state.root, "mart_tickers", MARK_SCHEMA))
    rows = E.read_output(spark, state.root, name, f"{MARTS[name][1]}, epoch bigint")
    return rows.join(latest, ["ticker", "epoch"], "left_semi").select([c for c in rows.columns if c != "epoch"])
