"""The corpus operators applied to the stored tables, one function for each job.

Each takes a session and the folder that holds the tables and returns the whole
result. Besides what an operator finds, the results carry counts and digests
that make two runs easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (benchmarks, chat, credentials, hard_negatives, language, main_text, near_copies, ngram_join, periodic_runs,
               personal, sentencepieces, top_scores, toxicity)

#: The vocabulary used when a job names none.
VOCABULARY_FILE = "piece_bpe_32k.model"


def vocabulary(path: str | None = None) -> sentencepieces.Vocabulary:
    """The SentencePiece model at ``path``, else the one in the folder ``TOKENIZER_DIR`` names."""
    return sentencepieces.load(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def _fold(folds: int) -> Column:
    """A document's fold for held-out measurement."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _joined(found: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all places, and a digest of the basic kinds."""
    found = read_table(spark, sf_dir, "documents").select("doc_id", personal.personal_data(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda f: f["kind"].isin(*personal.BASE_KINDS))
    return found.select("doc_id", *map(count, personal.BASE_KINDS),
                        F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"),
                        F.transform("found", lambda f: f["score"]).alias("scores"))


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; ``held_out`` marks the others."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _fold(3) == 1
    model = language.train(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labels; ``held_out`` marks the others."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _fold(4) == 2
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
                    "found.passages"))


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives the text back."""
    pieces = vocabulary()
    coded = read_table(spark, sf_dir, "documents").select("doc_id", "text", sentencepieces.encode(F.col("text"), pieces).alias("ids"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids",
                        F.col("text").eqNullSafe(sentencepieces.decode(F.col("ids"), pieces)).alias("restored"))


def extract_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every web page."""
    return (read_table(spark, sf_dir, "pages").select("page_id", "url", main_text.extract(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def group_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and the one document of it to keep."""
    return near_copies.near_copies(read_table(spark, sf_dir, "documents"))


def join_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of documents that links of at least 85 % common n-grams join each document to."""
    return ngram_join.ngram_join(read_table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector, on a grid of 1/64."""
    vectors = read_table(spark, sf_dir, "embeddings").select(F.col("vec_id").alias("id"), top_scores.whole_numbers(F.col("embedding"), 64).alias("v"))
    return top_scores.top_scores(vectors.where("id % 20 = 0"), vectors, 20).withColumnRenamed("id", "vec_id")


def mine_hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector (``vec_id``, ``embedding``, ``label``), on a grid of 1/256."""
    rows = vectors.select(F.col("vec_id").alias("id"), "label", top_scores.whole_numbers(F.col("embedding"), 256).alias("v"))
    return hard_negatives.hard_negatives(rows, "id % 100 = 0")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``) and describe what the output holds."""
    made = chat.format_conversations(chat.linear_replies(turns, "conv_id", ["turn", "role", "text"]))
    read = made.withColumn("turns", chat.read_back(F.col("formatted"))).withColumn("learned", chat.masked_text(F.col("formatted"), F.col("loss_mask")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return read.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        digest(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), digest(F.col("learned")).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "formatted", "loss_mask")


def find_credentials(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document, and how many of them only few sources have."""
    scanned = credentials.scan(read_table(spark, sf_dir, "documents"), owner="source")
    count = lambda kind: F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda f: f["kind"].isin(*credentials.BASE_KINDS))
    live = F.size(F.array_except(F.array_distinct("found.fingerprint"), F.col("copied"))).cast("long")
    return scanned.select("doc_id", *map(count, credentials.BASE_KINDS), F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"),
                          _joined(F.col("found")).alias("spans"), live.alias("n_live"), F.size("copied").cast("long").alias("n_copied"))


def find_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and its place."""
    return benchmarks.leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic passages of documents (``doc_id``, ``text``): their number, the one repeated most often, and digests of all."""
    found = docs.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    most = F.aggregate("runs", F.try_element_at("runs", F.lit(1)),
                       lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"), lines.alias("lines"), "collapsed").select(
        "doc_id", "n_runs", "most.start", "most.length", "most.period",
        F.floor(F.expr("1000 * most.length div most.period")).cast("long").alias("exponent_milli"),
        digest(F.col("lines")).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))
