"""Exact similarity join of documents on their word n-grams, skipping by set relations.

A document is the set of its four-word shingles. Two documents are linked if the
shingles they share are at least 85 % of those they have together. No link is
missed, whatever the number or the size of the groups.

1. All shingles are put in one order, rare ones first, by a table of counts over
   all documents. The table has a fixed size, so shingles can share a counter;
   that changes how fast the join is, never what it finds.
2. Index lists name the documents that hold a shingle. Two linked documents meet
   at the first shingle they share, which is among the first 15 % of each. Its
   position bounds how large the other document may be, so lists are cut into
   blocks by document size and a document skips those its position rules out.
   Lists with the same members are read once.
3. In a block, documents are compared by the parities of their hashed shingles.
   The number of parities that differ is never above the number of shingles that
   do, so one comparison with a leading document decides for all that are very
   similar to it. Those that could be linked form families.
4. In a family, each set is stored as its difference from one member. The
   difference of any two sets follows from these short lists, which gives the
   exact similarity of all pairs. Large families are compared in parts.

Defined results: documents without words have an empty set and no links; fewer
than four words form one shingle. Documents with equal sets are linked. Rows with
the same id belong to one component; each row counts as a document in the number
of links. Rows without an id have no component and no links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import Memo, small_side, stage
from .components import connected_components
from .near_copies import connected, mix

SHINGLE_WORDS = 4
SIMILARITY_PERCENT = 85
#: Counters of hashed shingles, in pieces that tasks add up one by one.
COUNTERS, PIECES = 1 << 18, 16
#: Documents of one block or family that are compared in one task.
LIST_PART, FAMILY_PART = 4096, 1024

#: Linked sets differ in at most this share of their summed sizes.
DIFFERENCE = (100 - SIMILARITY_PERCENT) / (100 + SIMILARITY_PERCENT)


def _size_classes() -> np.ndarray:
    """Least sizes of the size classes; linked sets are in the same class or in neighbouring ones."""
    least = [1]
    while least[-1] < 2**40:
        least.append(least[-1] * 100 // SIMILARITY_PERCENT + 1)
    return np.array(least)


SIZE_CLASSES = _size_classes()


def shingles(text: bytes | None, words: Memo) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    hashes = np.array(list(map(words.__getitem__, (text or b"").lower().split())), np.uint64)  # lower() of bytes changes A-Z only
    if not len(hashes):
        return hashes
    size = min(SHINGLE_WORDS, len(hashes))
    count = len(hashes) - size + 1
    joined = hashes[:count]
    for k in range(1, size):
        joined = mix(joined) + hashes[k:k + count]
    return np.unique(mix(joined))


def _word_hashes() -> Memo:
    return Memo(lambda word: int.from_bytes(blake2b(word, digest_size=8).digest(), "little"))


def _fingerprint(values: np.ndarray) -> bytes | None:
    return blake2b(values.tobytes(), digest_size=16).digest() if len(values) else None


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How often the shingles of each counter occur, over all documents."""
    schema = "piece int, counts binary"

    def added(pieces: Iterator[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        totals: dict[int, np.ndarray] = {}
        for piece, counts in pieces:
            totals[piece] = totals.get(piece, 0) + counts
        return pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
                                          ["piece", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = _word_hashes(), np.zeros(COUNTERS, np.int64)
        for batch in batches:
            found = [shingles(text.as_py(), words) for text in batch.column("text")]
            counts += np.bincount(_counter(np.concatenate([np.empty(0, np.uint64), *found])), minlength=COUNTERS)
            words.trim()
        yield added(enumerate(counts.reshape(PIECES, -1)))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield added((p.as_py(), np.frombuffer(c.as_py(), np.int64)) for batch in batches for p, c in zip(*batch.columns))

    counts = np.zeros((PIECES, COUNTERS // PIECES), np.int64)
    summed = texts.select("text").mapInArrow(count, schema).repartition(PIECES, "piece").mapInArrow(total, schema)
    for row in summed.collect():  # a table of fixed size
        counts[row.piece] = np.frombuffer(row.counts, np.int64)
    return counts.ravel()


def _counter(values: np.ndarray) -> np.ndarray:
    return (values % np.uint64(COUNTERS)).astype(np.int64)


def list_blocks(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The blocks of index lists in which a set has to look for sets like it."""
    n = len(values)
    needed = -(-SIMILARITY_PERCENT * n // 100)  # shared with any linked set
    first = values[np.lexsort((values, counts[_counter(values)]))[:n - needed + 1]]
    largest = (n - np.arange(len(first))) * (100 + SIMILARITY_PERCENT) // SIMILARITY_PERCENT - n  # set that can still be linked here
    size_class = int(np.searchsorted(SIZE_CLASSES, n, "right")) - 1
    here = first[largest >= SIZE_CLASSES[size_class]]
    below = first if needed < SIZE_CLASSES[size_class] else first[:0]
    return np.concatenate([mix(here + np.uint64(size_class)), mix(below + np.uint64(size_class - 1 if size_class else 0))])


def parities(values: np.ndarray) -> np.ndarray:
    """Whether each of at least ``len(values)`` bins holds an odd number of shingles, as bits."""
    bins = 1 << max(6, int(len(values) - 1).bit_length())
    return np.packbits(np.bincount(((values >> np.uint64(20)) % np.uint64(bins)).astype(np.int64), minlength=bins).astype(np.uint8) & 1, bitorder="little")


def _describe(counts: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_hashes()
        for batch in batches:
            sets = [shingles(text.as_py(), words) for text in batch.column("text")]
            blocks = [list_blocks(v, counts).view(np.int64) if len(v) else np.empty(0, np.int64) for v in sets]
            ends = np.cumsum([0, *map(len, blocks)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(list(map(len, sets)), pa.int64()), pa.array(list(map(_fingerprint, sets)), pa.binary()),
                 pa.array([parities(v).tobytes() if len(v) else None for v in sets], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *blocks])))],
                ["doc_id", "n_shingles", "print", "bits", "blocks"])
            words.trim()
    return describe


def families(sizes: np.ndarray, bits: list[bytes]) -> np.ndarray:
    """For each set the first one of its family; linked sets are always in one family.

    Each leader stands for the sets within a fixed distance of it. By the
    triangle inequality, whatever is linked with one of those is not much
    further from the leader, and joins its family.
    """
    width = min(map(len, bits))
    rows = np.empty((len(bits), width), np.uint8)
    for k, row in enumerate(bits):  # halving the bins adds up their parities
        rows[k] = np.bitwise_xor.reduce(np.frombuffer(row, np.uint8).reshape(-1, width), axis=0)
    rows = rows.view(np.uint64)
    family, open_ = np.arange(len(rows)), np.ones(len(rows), bool)
    farthest = DIFFERENCE * sizes * (1 + 100 / SIMILARITY_PERCENT) + 1e-6
    while open_.any():
        leader = int(open_.argmax())
        distance = np.bitwise_count(rows ^ rows[leader]).sum(axis=1, dtype=np.int64)
        near = DIFFERENCE * sizes[leader]
        open_ &= distance > near
        open_[leader] = False
        joined = np.unique(family[distance <= near + farthest])
        if len(joined) > 1:
            family[np.isin(family, joined)] = joined[0]
    return family


def linked_sets(sizes: np.ndarray, changes: list[bytes]) -> np.ndarray:
    """Which sets are linked, from their differences to one common set."""
    rows = [np.frombuffer(c, np.uint64) for c in changes]
    lengths = np.array(list(map(len, rows)))
    owner = np.repeat(np.arange(len(rows)), lengths)
    _, column, times = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both, step = np.zeros((len(rows), len(rows)), np.float32), 4096
    for first in range(0, int((times > 1).sum()), step):
        a, b = np.searchsorted(column, [first, first + step])
        has = np.zeros((len(rows), min(step, int(column[b - 1]) - first + 1)), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        both += has @ has.T
    differ = lengths[:, None] + lengths[None, :] - 2 * both.astype(np.int64)
    summed = sizes[:, None] + sizes[None, :]
    return 100 * (summed - differ) >= SIMILARITY_PERCENT * (summed + differ)


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, list]]:
    """Neighbouring rows with equal keys, as lists by column."""
    key, rows, names = None, [], []
    for batch in batches:
        names = batch.schema.names
        places = [names.index(k) for k in keys]
        for row in zip(*[c.to_pylist() for c in batch.columns]):
            now = [row[p] for p in places]
            if now != key:
                if rows:
                    yield dict(zip(names, map(list, zip(*rows))))
                key, rows = now, []
            rows.append(row)
    if rows:
        yield dict(zip(names, map(list, zip(*rows))))


def _in_parts(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Deal the rows of each ``key`` so that any two of them meet in some task, and no task holds more than about two parts.

    ``members`` is the number of rows of the key. ``part`` is a row's own part.
    """
    parts = F.ceil(F.col("members") / size).cast("int")
    rows = rows.withColumn("part", F.pmod(F.xxhash64("print"), parts).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    rows = rows.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("other", "members")
    return rows.repartition(key, "low", "high").sortWithinPartitions(key, "low", "high", "print")


def _join_families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in _groups(batches, ["block", "low", "high"]):
        ids = np.array(group["id"])
        first = ids[families(np.array(group["n_shingles"]), group["bits"])]
        other = ids != first
        yield pa.RecordBatch.from_arrays([pa.array(ids[other]), pa.array(first[other])], ["a", "b"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each wanted set; another text of the same id is not wanted."""
    words = _word_hashes()
    for batch in batches:
        sets = [shingles(text.as_py(), words) for text in batch.column("text")]
        wanted = pa.array([_fingerprint(v) == p.as_py() for v, p in zip(sets, batch.column("print"))], pa.bool_())
        columns = [batch.column(c) for c in ("family", "members", "id", "print", "copies")]
        made = pa.RecordBatch.from_arrays([*columns, pa.array([v.tobytes() for v in sets], pa.binary())],
                                          ["family", "members", "id", "print", "copies", "shingles"])
        yield made.filter(wanted)
        words.trim()


def _changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set as its difference from the family's first, which precedes the others of every part."""
    key = common = last = None
    for batch in batches:
        kept = {name: [] for name in ("family", "members", "id", "print", "copies", "n_shingles", "changes")}
        for row in batch.to_pylist():
            values = np.frombuffer(row["shingles"], np.uint64)
            if (row["family"], row["part"]) != key:
                key, common, last = (row["family"], row["part"]), values, None
            if row["part"] == row["own_part"] and row["print"] != last:  # repeated rows count once here
                last = row["print"]
                row |= {"n_shingles": len(values), "changes": np.setxor1d(values, common, assume_unique=True).tobytes()}
                for name, column in kept.items():
                    column.append(row[name])
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(kept.values(), types)], list(kept))


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in _groups(batches, ["family", "low", "high"]):
        linked = linked_sets(np.array(group["n_shingles"]), group["changes"])
        np.fill_diagonal(linked, False)
        part, ids = np.array(group["part"]), np.array(group["id"])
        if group["low"][0] != group["high"][0]:  # pairs within a part are counted in a task of their own
            linked &= part[:, None] != part[None, :]
        yield pa.RecordBatch.from_arrays([pa.array(group["print"], pa.binary()), pa.array(linked @ np.array(group["copies"])), pa.array(ids), pa.array(ids[connected(linked)])],
                                         ["print", "links", "a", "b"])


def ngram_join(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id that links lead to, ``n_links`` the number
    of other documents linked with this one.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    described = stage(texts.mapInArrow(_describe(shingle_counts(texts)), "doc_id long, n_shingles long, print binary, bits binary, blocks array<long>"), "sets")
    copies = stage(described.where("print is not null and doc_id is not null").groupBy("print")
                   .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")), "equal-sets")
    sets = described.join(copies, "print").where("doc_id = id")

    listed = sets.select("id", F.explode("blocks").alias("block"))
    same = [F.bit_xor(F.xxhash64("id", F.lit(seed))).alias(f"same{seed}") for seed in (1, 2)]
    lists = (listed.groupBy("block").agg(F.count("*").alias("members"), *same).where("members > 1")
             .groupBy("same1", "same2", "members").agg(F.min("block").alias("block")).select("block", "members"))
    met = stage(listed.join(lists, "block"), "lists").join(sets.select("id", "print", "n_shingles", "bits"), "id")
    maybe = connected_components(_in_parts(met, "block", LIST_PART).mapInArrow(_join_families, "a long, b long"))
    maybe = stage(maybe, "families")
    members = stage(maybe.join(maybe.groupBy("component").agg(F.count("*").alias("members")), "component")
                    .join(copies, F.col("node") == F.col("id")).select(F.col("component").alias("family"), "members", "id", "print", "copies"), "families")

    full = texts.join(small_side(members), F.col("doc_id") == F.col("id")).mapInArrow(
        _full_sets, "family long, members long, id long, print binary, copies long, shingles binary")
    parts = F.ceil(F.col("members") / FAMILY_PART).cast("int")
    own = F.pmod(F.xxhash64("print"), parts).cast("int")
    everywhere = F.when(F.col("id") == F.col("family"), F.sequence(F.lit(0), parts - 1)).otherwise(F.array(own))
    dealt = full.withColumn("own_part", own).withColumn("part", F.explode(everywhere)).withColumn("later", F.col("id") != F.col("family"))
    changes = dealt.repartition("family", "part").sortWithinPartitions("family", "part", "later", "print").mapInArrow(
        _changes, "family long, members long, id long, print binary, copies long, n_shingles long, changes binary")
    found = stage(_in_parts(changes, "family", FAMILY_PART).mapInArrow(_links, "print binary, links long, a long, b long"), "links")
    repeated = (described.where("doc_id is not null and print is not null").groupBy("doc_id")
                .agg(F.min("print").alias("low"), F.max("print").alias("high")).where("low <> high").select("doc_id"))
    same_id = described.join(repeated, "doc_id").join(copies, "print").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    components = connected_components(found.select("a", "b").unionByName(same_id))

    counted = found.groupBy("print").agg(F.sum("links").alias("links"))
    grouped = (copies.join(components, F.col("id") == F.col("node"), "left").join(counted, "print", "left")
               .select("print", F.coalesce("component", "id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    result = described.select("doc_id", "n_shingles", "print").join(grouped, "print", "left")
    known = F.col("doc_id").isNotNull()
    return result.select("doc_id", "n_shingles", F.when(known, F.coalesce("component_id", "doc_id")).alias("component_id"),
                         F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"))
