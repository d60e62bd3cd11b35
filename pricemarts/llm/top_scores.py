"""Exact top-k search over vectors by distributed histogram selection.

Every query is scored against every candidate, in blocks: vectors are packed
into blocks of bounded size and each pair of blocks is one row of work. No
score is kept. Each round counts scores in a histogram per query, adds up the
histograms of all blocks and narrows the range in which the k-th best score
lies to one bin. When a bin is one score wide, that score is the threshold: a
last pass returns what reaches it, and ties go to smaller ids.

A block sends only the bins down to its own k-th best score, since the k-th
best of all cannot be lower. So neither the histograms nor the returned scores
hold more than k entries per query and block, however many candidates tie.

Defined results: vectors that are null or hold a null or non-finite component
take no part; missing components of shorter vectors count as zero. A repeated
query id is one query, with the greatest of its vectors. A candidate with the
query's own id is never returned. Queries without candidates have no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stage

BINS = 256
CANDIDATE_BLOCK, QUERY_BLOCK = 8192, 8192
LOWEST = -2**62


def whole_numbers(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null if the vector can take no part."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _packed(vectors: DataFrame, name: str, block: int, rows: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """Vectors (``id``, ``v`` and ``extra``) in blocks of about ``block`` rows, dealt by their ids."""
    count = max(1, -(-rows // block))
    packed = (vectors.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).alias(name))
              .agg(F.collect_list(F.struct("id", *extra, "v")).alias("rows")))
    return packed.select(name, *[F.col(f"rows.{c}").alias(f"{name}_{c}") for c in ("id", *extra)],
                         F.flatten("rows.v").alias(f"{name}_v"))


def _numbers(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """Each pair of blocks as arrays by column name."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield {n: batch.column(n)[k].values.to_numpy(zero_copy_only=False) for n in batch.schema.names if n not in ("candidate", "query")}


def _best(row: dict[str, np.ndarray], k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places of queries and candidates in a row, with scores, that reach the query's ``k``-th best score in it; never a query's own id."""
    ids, own = row["candidate_id"], row["query_id"]
    c, q = row["candidate_v"].reshape(len(ids), -1), row["query_v"].reshape(len(own), -1)
    largest = float(np.abs(c).max(initial=0)) * float(np.abs(q).max(initial=0)) * max(1, c.shape[1])
    if largest < 2**53:  # exact in floats, and much faster
        kind = np.float32 if largest < 2**24 else np.float64
        c, q = c.astype(kind), q.astype(kind)
    shared = np.flatnonzero(np.isin(ids, own))
    for first in range(0, len(own), 256):
        scores = q[first:first + 256] @ c.T
        same, at = np.nonzero(own[first:first + 256, None] == ids[None, shared])
        scores[same, shared[at]] = LOWEST
        least = np.partition(scores, -k, axis=1)[:, -k, None] if len(ids) > k else LOWEST
        found, candidate = np.nonzero((scores >= least) & (scores > LOWEST))
        yield found + first, candidate, scores[found, candidate].astype(np.int64)


def top_scores(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id``, ``rank``, ``id``, ``score``.

    Both inputs have ``id`` and ``v``, an array of whole numbers.
    """
    candidates = stage(candidates.where("v is not null and id is not null").select("id", "v"), "candidates")
    queries = stage(queries.where("v is not null and id is not null").groupBy("id").agg(F.max("v").alias("v")), "queries")
    found = candidates.select(F.size("v").alias("n"), F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")).alias("s"))
    size = lambda df: df.agg(F.count("*"), F.coalesce(F.max("n"), F.lit(0)), F.coalesce(F.max("s"), F.lit(0.0))).first()
    rows, width, norm = size(found)
    asked, wider, query_norm = size(queries.select(F.size("v").alias("n"), F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")).alias("s")))
    width = max(width, wider)
    even = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v"))).alias("v")
    bound = min(int((norm * query_norm) ** 0.5) + 1, 2**61)  # no inner product is larger

    packed = stage(_packed(candidates.select("id", even), "candidate", CANDIDATE_BLOCK, rows), "candidate-blocks")
    blocks, query_blocks = max(1, -(-rows // CANDIDATE_BLOCK)), max(1, -(-asked // QUERY_BLOCK))
    dealt = lambda df: df.repartition(blocks * query_blocks, "candidate", "query")  # a task holds few pairs of blocks
    spread = dealt(packed.withColumn("query", _numbers(query_blocks)))

    def meet(state: DataFrame) -> DataFrame:
        asked_blocks = _packed(state, "query", QUERY_BLOCK, asked, ("low",))
        each = dealt(asked_blocks.withColumn("candidate", _numbers(blocks)))
        # Spark judges the blocks by their small files and would broadcast every copy of them.
        return spread.join(each.hint("shuffle_hash"), ["candidate", "query"])

    def histogram(step: int):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _rows(batches):
                for q, _, scores in _best(row, k):
                    bins = (scores - row["query_low"][q]) // step
                    kept = bins >= 0
                    places, counts = np.unique(q[kept] * (BINS + 1) + np.minimum(bins[kept], BINS), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(row["query_id"][places // (BINS + 1)]), pa.array(places % (BINS + 1)), pa.array(counts)], ["id", "bin", "n"])
        return count

    state, step = queries.select("id", even, F.lit(-bound).cast("long").alias("low")), 2 * bound + 1
    while step > 1:
        step = -(-step // BINS)
        counts = meet(state).mapInArrow(histogram(step), "id long, bin long, n long").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        best_first = Window.partitionBy("id").orderBy(F.desc("bin"))
        reached = (counts.withColumn("so_far", F.sum("n").over(best_first)).where(F.col("so_far") >= k)
                   .groupBy("id").agg(F.max("bin").alias("bin")))
        state = stage(state.join(reached, "id", "left").select("id", "v", (F.col("low") + F.coalesce("bin", F.lit(0)) * step).alias("low")), "thresholds")

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            for q, c, scores in _best(row, k):
                reached = scores >= row["query_low"][q]
                q, ids, scores = q[reached], row["candidate_id"][c[reached]], scores[reached]
                order = np.lexsort((ids, -scores, q))
                order = order[np.arange(len(q)) - np.searchsorted(q, q) < k]  # ``q`` ascends before and after
                yield pa.RecordBatch.from_arrays([pa.array(row["query_id"][q[order]]), pa.array(ids[order]), pa.array(scores[order])], ["query_id", "id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (meet(state).mapInArrow(select, "query_id long, id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score"))
