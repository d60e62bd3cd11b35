"""Passages of benchmark items in documents, found by SimHash windows.

A document is compared with each item through windows of the item's length in
words. A window and an item match if their weighted five-word shingles (each
counted as often as it occurs) have a similarity of 75 % or more.

1. A window that similar shares at least six sevenths of the item's shingles.
   So only windows with that many shingles of items of their length are looked
   at, from each such shingle on. A join of the documents' shingles with those of
   all items finds them in one pass.
2. Each window and item gets a 64-bit SimHash of its words. The hashes are cut
   into five blocks. Two hashes that differ in at most 19 bits differ in at most
   three bits of some block, so an index of all items under every block value
   within three bits finds all items within that radius.
3. The shingles of the pairs found are compared exactly.

Words are separated by white space and compared in lower case. Everything is made of
DataFrame functions. Defined results: texts and items without words match
nothing; one with fewer than five words is a single shingle and matches only
documents that consist of it. Repeated items are reported under each id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import small_side, stage

SHINGLE_WORDS = 5
SIMILARITY = 0.75
#: If both sides have n shingles, a similarity of 3/4 means that 6/7 of them are shared.
SHARED = 2 * SIMILARITY / (1 + SIMILARITY)
RADIUS = 19
#: First bit and width of each block.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))


def words(text: Column) -> Column:
    lower = F.btrim(F.lower(text), F.lit(" \t\n\x0b\f\r"))
    return F.when(F.char_length(lower) > 0, F.split(lower, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def with_shingles(df: DataFrame) -> DataFrame:
    """Add ``shingles``, the hashes of the shingles of the column ``words`` in order.

    Words are a column and not an expression, since a lambda function would
    split the text again for every shingle.
    """
    found = F.col("words")
    last = F.size(found) - SHINGLE_WORDS
    several = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(SHINGLE_WORDS)]))
    return df.withColumn("shingles", F.when(F.size(found) > 0, several).otherwise(F.array().cast("array<bigint>")))


def with_counted(df: DataFrame) -> DataFrame:
    """Make ``shingles`` distinct by how often each has occurred before, so that sets compare like weights."""
    hashes = F.col("shingles")
    again = F.transform(hashes, lambda h, i: F.xxhash64(h, F.size(F.filter(F.slice(hashes, 1, i), lambda x: x == h))))
    once = F.transform(hashes, lambda h: F.xxhash64(h, F.lit(0)))
    return df.withColumn("shingles", F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), once).otherwise(again))


def simhash(windows: DataFrame, keys: list[str]) -> DataFrame:
    """A 64-bit SimHash of each row's ``words``, by ``keys``.

    Sixteen sums hold four counters each: in every quarter of a sum, how many
    words have a given bit set.
    """
    lanes = F.lit(0x0001000100010001)
    hashed = windows.select(*keys, F.explode("words").alias("word")).withColumn("h", F.xxhash64("word"))
    sums = hashed.groupBy(*keys).agg(F.count("*").alias("n"), *[F.sum(F.shiftrightunsigned("h", k).bitwiseAND(lanes)).alias(f"s{k}") for k in range(16)])
    bits = [F.when(F.shiftrightunsigned(f"s{k}", 16 * q).bitwiseAND(0xFFFF) * 2 > F.col("n"), F.expr(f"shiftleft(1L, {16 * q + k})")).otherwise(F.lit(0).cast("long"))
            for k in range(16) for q in range(4)]
    return sums.select(*keys, reduce(lambda a, b: a.bitwiseOR(b), bits).alias("simhash"))


def _block(simhash: Column, number: int) -> Column:
    first, width = BLOCKS[number]
    return F.shiftrightunsigned(simhash, first).bitwiseAND((1 << width) - 1)


def _near_values(number: int) -> Column:
    """Masks that change at most ``RADIUS // len(BLOCKS)`` bits of a block."""
    masks = [m for m in range(1 << BLOCKS[number][1]) if m.bit_count() <= RADIUS // len(BLOCKS)]
    return F.expr(f"array({', '.join(f'{m}L' for m in masks)})")


def _windows(hits: Column, size: Column) -> Column:
    """Windows (``first`` word, ``size``) with enough known shingles, from the sorted places of these.

    A window starts at a known shingle, as an earlier start would add none; the
    last shingle it needs must lie inside it.
    """
    shingles = F.greatest(size - (SHINGLE_WORDS - 1), F.lit(1))
    needed = F.ceil(shingles * SHARED - 1e-9).cast("int")
    starts = F.filter(hits, lambda first, i: F.get(hits, i + needed - 1) < first + shingles)
    return F.transform(starts, lambda first: F.struct(first.alias("first"), size.alias("size")))


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Matches as ``doc_id``, ``item_id``, ``similarity``, ``first_word`` and ``n_words``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    A document and an item are reported once, with their best window.
    """
    items = stage(with_shingles(benchmark.where("item_id is not null").select("item_id", words(F.col("text")).alias("words"))).where("size(words) > 0"), "benchmark-items")
    known = stage(items.select(F.size("words").alias("size"), F.explode("shingles").alias("h")).distinct(), "benchmark-shingles")
    if known.isEmpty():
        return docs.select("doc_id").limit(0).join(items.select("item_id").limit(0), F.lit(True)).selectExpr(
            "doc_id", "item_id", "0d similarity", "0 first_word", "0 n_words")

    hits = (with_shingles(docs.select("doc_id", words(F.col("text")).alias("words")))
            # The outer form, as Spark would else compute the shingles within a filter first, word by word.
            .select("doc_id", F.posexplode_outer("shingles").alias("place", "h")).join(small_side(known), "h")
            .groupBy("doc_id", "size").agg(F.sort_array(F.collect_set("place")).alias("hits")))
    placed = stage(hits.select("doc_id", _windows(F.col("hits"), F.col("size")).alias("windows")).where("size(windows) > 0")
                   .groupBy("doc_id").agg(F.flatten(F.collect_list("windows")).alias("windows")), "windows")
    cut = (docs.select("doc_id", "text").join(small_side(placed), "doc_id")
           .select("doc_id", "windows", F.explode_outer(F.array(words(F.col("text")))).alias("words"))  # split once, not once a window
           .select("doc_id", F.explode_outer(F.transform("windows", lambda w: F.struct(
               w["first"].alias("first_word"), w["size"].alias("n_words"),
               F.array_join(F.slice("words", w["first"] + 1, w["size"]), " ").alias("window")))).alias("w")).select("doc_id", "w.*"))
    cut = stage(cut, "windows")

    # The same passage in many documents is compared once.
    different = cut.select("window").distinct().withColumn("words", F.split("window", " "))
    coded = simhash(different, ["window"])
    index = simhash(items, ["item_id"])
    near = reduce(DataFrame.unionByName, [
        index.select("item_id", F.col("simhash").alias("item_hash"), F.lit(k).alias("block"), F.explode(_near_values(k)).alias("mask"))
        .withColumn("value", _block(F.col("item_hash"), k).bitwiseXOR(F.col("mask"))).drop("mask") for k in range(len(BLOCKS))])
    looked_up = coded.select("window", "simhash", F.explode(F.array(*[
        F.struct(F.lit(k).alias("block"), _block(F.col("simhash"), k).alias("value")) for k in range(len(BLOCKS))])).alias("b")).select("window", "simhash", "b.*")
    pairs = (looked_up.join(near, ["block", "value"]).where(F.bit_count(F.col("simhash").bitwiseXOR(F.col("item_hash"))) <= RADIUS)
             .select("window", "item_id").distinct())

    mine = with_counted(items).select("item_id", F.col("shingles").alias("item_shingles"))
    theirs = with_counted(with_shingles(pairs.withColumn("words", F.split("window", " "))))
    both = F.size(F.array_intersect("shingles", "item_shingles"))
    similar = stage(theirs.join(mine, "item_id")
                    .withColumn("similarity", both / (F.size("shingles") + F.size("item_shingles") - both))
                    .where(F.col("similarity") >= SIMILARITY).select("window", "item_id", "similarity"), "benchmark-matches")
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("before"), "n_words")).alias("best")
    return (cut.join(small_side(similar), "window").groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.before")).alias("first_word"), "best.n_words"))
