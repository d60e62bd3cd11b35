"""From raw documents to training ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes (spark, docs, sf_dir) and works on all that the one before it
kept. Stages that remove documents do so by id and keep every column.

Defined results: documents without an id or text stay, and only encoding gives
them null ids of pieces; rows with the same id stay or go together, unless their
texts alone decide, as for toxicity. Further columns pass through unchanged,
whatever their names. Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemarts.llm import benchmarks, credentials, near_copies, queries, sentencepieces, toxicity
from pricemarts.llm.common import small_side, stage
from pricemarts.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(small_side(stage(ids.select("doc_id").distinct(), "removed")), "doc_id", "left_anti").select(docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold; the classifier learns from all labels."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model)["score"] < toxicity.THRESHOLD)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return _without(docs, near_copies.near_copies(docs).where("not kept"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return _without(docs, benchmarks.leaks(docs, read_table(spark, sf_dir, "benchmark")))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the credentials that only few sources have replaced in their texts."""
    scanned = credentials.scan(docs, owner="source")
    live = stage(scanned.select("doc_id", F.array_except(F.array_distinct("found.fingerprint"), F.col("copied")).alias("live"))
                 .where("size(live) > 0").groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("live"))).alias("live")), "live-credentials")
    # The row travels as one column, so its own columns cannot clash with those of the search.
    rows = docs.select("doc_id", "text", F.struct("*").alias("row")).join(small_side(live), "doc_id", "left")
    changed = credentials.redact(rows, "live").withColumn("row", F.col("row").withField("text", F.col("text")))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("live").isNotNull(), F.char_length("text").cast("long")).otherwise(F.col("row.n_chars"))
        changed = changed.withColumn("row", F.col("row").withField("n_chars", n_chars))
    return changed.select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document."""
    return docs.select("doc_id", sentencepieces.encode(F.col("text"), queries.vocabulary()).alias("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_copies", remove_near_copies),
    ("benchmark_leaks", remove_benchmark_leaks),
    ("credentials", redact_credentials),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is written and read back before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), f"corpus-{name}")
    return docs
