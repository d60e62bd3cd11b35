"""Near-duplicate documents by fast similarity sketches and exact verification.

A document is the set of its five-word shingles. Two documents are linked if
the shingles they share are at least 75 % of those they have together, and
linked documents form components.

1. One pass over the texts gives each document its number of shingles, a
   fingerprint of the whole set, and a sketch. The sketch throws every shingle
   into one of 128 bins and keeps the smallest value of each. Rounds with new
   hash functions go on until all bins are full, and after 128 rounds each bin
   gets a round of its own, so short documents have full sketches as well.
2. Documents with the same fingerprint are copies; one stands for all.
3. Documents that agree in any of 32 bands of four bins meet in a bucket. Their
   sketches are compared in blocks, and those that could be similar are joined
   to clusters. A pair at exactly 75 % is missed with a chance below 1 in 100,000.
4. Within each cluster the full sets are compared, again in blocks of bounded
   size, so that a large group spreads over many tasks. A block returns which
   documents are connected in it, never its pairs.

Defined results: documents without words have an empty set and are linked with
nothing; fewer than five words form one shingle. Rows with the same id count as
one document, with the smallest component of any. Rows without an id are
returned with a null component and kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import small_side, stage
from .components import connected_components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BINS, BAND_BINS = 128, 4
#: Matching bins from which on two sketches are worth an exact comparison: five deviations below 75 %.
LEAST_MATCHES = 71
BUCKET_BLOCK, CLUSTER_BLOCK = 512, 128

_random = np.random.default_rng(20240607)
PLACES = _random.integers(1, 2**63, 1024, np.uint64) | np.uint64(1)
ORDER = _random.integers(1, 2**63, max(SHINGLE_WORDS, BAND_BINS), np.uint64) | np.uint64(1)
ROUNDS = _random.integers(1, 2**63, 2 * BINS, np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)  # lower() of bytes changes A-Z only
    letter = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], letter, [False]]).view(np.int8)))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    keys = PLACES[place & 1023] * (2 * (place >> 10) + 1).astype(np.uint64)
    words = mix(np.add.reduceat((data[letter].astype(np.uint64) + np.uint64(1)) * keys, np.cumsum(lengths) - lengths))
    size = min(SHINGLE_WORDS, len(words))
    count = len(words) - size + 1
    return np.unique(mix(sum(words[k:k + count] * ORDER[k] for k in range(size))))


def sketch(values: np.ndarray) -> np.ndarray:
    """The smallest value of each bin; the round comes first in a value, so earlier rounds win."""
    bins = np.full(BINS, 2**64 - 1, np.uint64)
    step, r = max(1, min(BINS, 4 * BINS // len(values))), 0
    while r < BINS and bins.max() == 2**64 - 1:
        rounds = np.arange(r, min(r + step, BINS), dtype=np.uint64)
        hashed = mix(values[None, :] * ROUNDS[rounds][:, None])
        np.minimum.at(bins, (hashed >> np.uint64(57)).ravel(), ((hashed >> np.uint64(8)) & np.uint64(2**48 - 1) | rounds[:, None] << np.uint64(48)).ravel())
        r += step
    for k in np.flatnonzero(bins == 2**64 - 1):
        bins[k] = (mix(values * ROUNDS[BINS + k]) >> np.uint64(16)).min() | np.uint64((BINS + k) << 48)
    return mix(bins)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = np.arange(BINS // BAND_BINS, dtype=np.uint64)
    for batch in batches:
        sizes, prints, sketches, bands = [], [], [], []
        for text in batch.column("text"):
            values = shingles(text.as_py())
            sizes.append(len(values))
            if len(values):
                bins = sketch(values)
                prints.append(blake2b(values.tobytes(), digest_size=16).digest())
                sketches.append(bins.astype(np.uint8).tobytes())
                bands.append(mix((bins.reshape(-1, BAND_BINS) * ORDER[:BAND_BINS]).sum(axis=1, dtype=np.uint64) + number).view(np.int64))
            else:
                prints.append(None), sketches.append(None), bands.append(None)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                                          pa.array(sketches, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                                         ["doc_id", "n_shingles", "print", "sketch", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([shingles(t.as_py()).tobytes() for t in batch.column("text")], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("bucket"), batch.column("members"), sets],
                                         ["doc_id", "bucket", "members", "data"])


def similar_sketches(rows: list[bytes]) -> np.ndarray:
    bins = np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1)
    return np.array([(bins == row).sum(axis=1) >= LEAST_MATCHES for row in bins])


def similar_sets(rows: list[bytes]) -> np.ndarray:
    """Which sets share enough of their shingles, from exact intersection sizes."""
    sets = [np.frombuffer(r, np.uint64) for r in rows]
    sizes = np.array(list(map(len, sets)))
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int((times > 1).sum()), 8192):
        a, b = np.searchsorted(column, [first, first + 8192])
        has = np.zeros((len(sets), 8192), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        both += has @ has.T
    both = both.astype(np.int64)
    return 100 * both >= SIMILARITY_PERCENT * (sizes[:, None] + sizes[None, :] - both)


def connected(similar: np.ndarray) -> np.ndarray:
    """For each row the first row it is connected with."""
    label = np.arange(len(similar))
    while True:
        lower = np.minimum(label, np.where(similar, label[None, :], len(label)).min(axis=1))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _compare_blocks(rows: DataFrame, block: int, similar: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Connections found inside each bucket: ``a``, ``b``.

    ``rows`` has ``bucket``, ``members`` (their number), ``doc_id`` and ``data``. A
    bucket of more than ``block`` members is cut into parts, and every two parts
    meet in a task of their own.
    """
    parts = F.ceil(F.col("members") / block).cast("int")
    part = F.pmod(F.xxhash64("doc_id"), parts).cast("int")
    blocks = (rows.withColumn("part", part)
              .withColumn("other", F.explode(F.when(parts > 1, F.sequence(F.lit(0), parts - 1)).otherwise(F.array(F.lit(0)))))
              .select("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "doc_id", "data"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, data = None, [], []

        def found() -> pa.RecordBatch:
            first = connected(similar(data)) if len(ids) > 1 else np.zeros(len(ids), int)
            pairs = [(i, ids[f]) for i, f in zip(ids, first) if i != ids[f]]
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("bucket", "low", "high", "doc_id", "data")]
            for *now, doc, datum in zip(*columns):
                if now != key:
                    if len(ids) > 1:
                        yield found()
                    key, ids, data = now, [], []
                ids.append(doc)
                data.append(datum)
        if len(ids) > 1:
            yield found()

    keys = ["bucket", "low", "high"]
    return blocks.repartition(*keys).sortWithinPartitions(*keys, "doc_id").mapInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs`` (``doc_id``, ``text``)."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stage(texts.mapInArrow(_describe, "doc_id long, n_shingles long, print binary, sketch binary, bands array<long>"), "sketches")
    copies = stage(described.where("print is not null and doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("first")), "copies")
    firsts = described.join(copies, (described["print"] == copies["print"]) & (F.col("doc_id") == F.col("first"))).select("doc_id", "sketch", "bands")

    banded = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    crowded = banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    met = stage(banded.join(crowded, "bucket"), "buckets")
    maybe = _compare_blocks(met.join(firsts.select("doc_id", F.col("sketch").alias("data")), "doc_id"), BUCKET_BLOCK, similar_sketches)
    clusters = stage(connected_components(maybe), "clusters")
    clusters = stage(clusters.join(clusters.groupBy("component").agg(F.count("*").alias("members")), "component")
                     .select(F.col("node").alias("doc_id"), F.col("component").alias("bucket"), "members"), "clusters")

    sets = texts.join(small_side(clusters), "doc_id").mapInArrow(_full_sets, "doc_id long, bucket long, members long, data binary")
    linked = stage(connected_components(_compare_blocks(sets, CLUSTER_BLOCK, similar_sets)), "components")

    grouped = (copies.join(linked, F.col("first") == F.col("node"), "left")
               .select("print", F.coalesce("component", "first").alias("component_id")))
    result = described.select("doc_id", "n_shingles", "print").join(grouped, "print", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
