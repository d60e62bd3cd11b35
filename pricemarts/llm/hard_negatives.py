"""Hard negatives for contrastive training, found with bounds from segment summaries.

For each anchor, the most similar rows of its label are its positives. For each
positive, the hard negatives are the best rows of other labels whose score lies
in a band below the positive's. Scores are inner products of whole numbers.

Every vector is stored with the mean and the deviation of each of its segments.
The product of two means, times the segment's length, plus or minus the product
of the deviations bounds what the segment adds to a score. One segment for the
whole vector decides most pairs; the others are split into smaller segments, and
only what no bound rules out is scored exactly. Anchors are compared with each
other first: their k-th best score is a floor for the search through all rows.

Anchors are broadcast in groups of bounded size and all rows stay where they are
stored, so nothing is shuffled but the k best of each task.

Defined results: rows without an id, a label or a vector take no part; missing
components of shorter vectors count as zero. A repeated anchor id is one anchor,
with the greatest of its rows; other repeated rows each count. A row is never
returned for an anchor of its own id. Anchors without positives, and positives
without rows in their band, have no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stage

#: Segments of a vector at each step of refinement; the last ones are stored.
SEGMENTS = (1, 4, 16)
#: Bytes of anchors sent to every executor at a time.
ANCHOR_BYTES = 32 << 20
ANCHOR_ROWS, ROWS, PAIRS = 128, 1024, 1 << 16

FOUND = "anchor long, place int, id long, score long"


class Vectors(NamedTuple):
    """Rows as arrays, with means and deviations by step of refinement."""

    ids: np.ndarray
    labels: np.ndarray
    v: np.ndarray
    means: list[np.ndarray]
    spreads: list[np.ndarray]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the mean and the deviation of every segment."""
    for batch in batches:
        if batch.num_rows:
            segments = _matrix(batch.column("v")).astype(float).reshape(batch.num_rows, SEGMENTS[-1], -1)
            lists = [pa.array(list(x)) for x in (segments.mean(axis=2), segments.std(axis=2))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], [*batch.schema.names, "means", "spreads"])


def _vectors(batch: pa.RecordBatch | pa.Table) -> Vectors:
    get = lambda name: batch.column(name).combine_chunks() if isinstance(batch, pa.Table) else batch.column(name)
    means, spreads = [_matrix(get("means"))], [_matrix(get("spreads"))]
    for count in SEGMENTS[-2::-1]:  # a longer segment's variance is the mean variance of its parts plus that of their means
        parts, inner = (x[0].reshape(len(x[0]), count, -1) for x in (means, spreads))
        means.insert(0, parts.mean(axis=2))
        spreads.insert(0, np.sqrt((inner**2).mean(axis=2) + parts.var(axis=2)))
    return Vectors(get("id").to_numpy(), get("label").to_numpy(), _matrix(get("v")), means, spreads)


def _best(anchor: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best scores of each anchor, ties to smaller ids."""
    order = np.lexsort((ids, -scores, anchor))
    sorted_ = anchor[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_, sorted_) < k]


def possible_pairs(a: Vectors, rows: Vectors, low: np.ndarray, high: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (a matrix of flags) whose score can lie between ``low`` and ``high`` of the anchor."""
    width = a.v.shape[1]
    norm = lambda x: np.sqrt(width * (x.means[0]**2 + x.spreads[0]**2).max(initial=0))
    slack = 1e-9 * norm(a) * norm(rows) + 1e-6  # rounding of the bounds themselves
    middle, around = width * (a.means[0] @ rows.means[0].T), width * (a.spreads[0] @ rows.spreads[0].T)
    left, right = np.nonzero(pairs & (middle + around >= low[:, None] - slack) & (middle - around <= high[:, None] + slack))
    for step, count in enumerate(SEGMENTS[1:], 1):
        keep = np.empty(len(left), bool)
        for first in range(0, len(left), PAIRS):
            part = slice(first, first + PAIRS)
            i, j = left[part], right[part]
            middle = width // count * np.einsum("ij,ij->i", a.means[step][i], rows.means[step][j])
            around = width // count * np.einsum("ij,ij->i", a.spreads[step][i], rows.spreads[step][j])
            keep[part] = (middle + around >= low[i] - slack) & (middle - around <= high[i] + slack)
        left, right = left[keep], right[keep]
    return left, right


def _scores(a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        a, b = a.astype(float), b.astype(float)  # exact in doubles, and faster
    parts = [np.einsum("ij,ij->i", a[left[f:f + PAIRS]], b[right[f:f + PAIRS]]) for f in range(0, len(left), PAIRS)]
    return np.concatenate([np.empty(0), *parts] if a.dtype == float else [np.empty(0, np.int64), *parts]).astype(np.int64)


def _search(rows: DataFrame, anchors: pa.Table, low: np.ndarray, high: np.ndarray, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of each task for every anchor and every range of scores of it."""
    sent = rows.sparkSession.sparkContext.broadcast((anchors, low, high))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, low, high = sent.value
        low, ranges = low.copy(), low.shape[1]
        every = _vectors(table)
        found = [(np.empty(0, np.int64),) * 3] * -(-len(low) // ANCHOR_ROWS)  # range, id, score
        for batch in batches:
            for begin in range(0, batch.num_rows, ROWS):
                some = _vectors(batch.slice(begin, ROWS))
                for number, first in enumerate(range(0, len(low), ANCHOR_ROWS)):
                    part = slice(first, first + ANCHOR_ROWS)
                    a = Vectors(every.ids[part], every.labels[part], every.v[part], [m[part] for m in every.means], [s[part] for s in every.spreads])
                    lows, highs = low[part], high[part]
                    allowed = ((a.labels[:, None] == some.labels) == same_label) & (a.ids[:, None] != some.ids)
                    open_ = lows <= highs
                    least = np.where(open_, lows, np.iinfo(np.int64).max).min(axis=1)
                    most = np.where(open_, highs, np.iinfo(np.int64).min).max(axis=1)
                    left, right = possible_pairs(a, some, least.astype(float), most.astype(float), allowed & open_.any(axis=1)[:, None])
                    scores = _scores(a.v, some.v, left, right)
                    pair, place = np.nonzero((scores[:, None] >= lows[left]) & (scores[:, None] <= highs[left]))
                    if not len(pair):
                        continue
                    new = (left[pair] * ranges + place, some.ids[right[pair]], scores[pair])
                    merged = [np.concatenate(x) for x in zip(found[number], new)]
                    kept = _best(*merged, k)
                    found[number] = asked, _, scores = tuple(x[kept] for x in merged)
                    full, at = np.unique(asked, return_index=True)
                    at = at[np.bincount(asked, minlength=1)[full] == k] + k - 1  # the k-th best raises the floor
                    lows.reshape(-1)[asked[at]] = np.maximum(lows.reshape(-1)[asked[at]], scores[at])
        for number, (asked, ids, scores) in enumerate(found):
            anchor = every.ids[number * ANCHOR_ROWS + asked // ranges]
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array((asked % ranges).astype(np.int32)), pa.array(ids), pa.array(scores)],
                                             ["anchor", "place", "id", "score"])

    best = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return (rows.select("id", "label", "v", "means", "spreads").mapInArrow(search, FOUND)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def best_in_ranges(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``anchor``, ``place``, ``id``, ``score`` and ``rank`` of the ``k`` best rows in each range of scores.

    ``anchors`` are some of ``rows`` with an array ``ranges`` of (``low``, ``high``), as many for each anchor.
    """
    count, width, ranges = anchors.agg(F.count("*"), F.max(F.size("v")), F.max(F.size("ranges"))).first()
    groups = max(1, -(-count * 8 * ((width or 0) + 2 * SEGMENTS[-1] + 2 * (ranges or 0)) // ANCHOR_BYTES))
    found = None
    for group in range(groups):
        table = anchors.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toArrow()  # ANCHOR_BYTES at most, about
        if not table.num_rows:
            continue
        bounds = table.column("ranges").combine_chunks().flatten()
        low, high = (bounds.field(name).to_numpy().reshape(table.num_rows, -1).copy() for name in ("low", "high"))
        table = table.drop_columns("ranges")
        order = {anchor: n for n, anchor in enumerate(table.column("id").to_pylist())}
        floors = _search(anchors, table, low, high, k, same_label).where(F.col("rank") == k).select("anchor", "place", "score").toArrow()
        places = [order[a] for a in floors.column("anchor").to_pylist()], floors.column("place").to_numpy()
        low[places] = np.maximum(low[places], floors.column("score").to_numpy())
        part = stage(_search(rows, table, low, high, k, same_label), "best-in-ranges")
        found = part if found is None else found.unionByName(part)
    return found if found is not None else rows.sparkSession.createDataFrame([], f"{FOUND}, rank int")


def hard_negatives(rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10,
                   band: tuple[int, int] = (30, 90)) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``rows`` has ``id``, ``label`` and ``v``, an array of whole numbers. ``is_anchor`` is a condition
    on ``id``, and ``band`` the lowest and highest score of a negative in percent of the positive's.
    """
    rows = rows.where("id is not null and label is not null and v is not null").select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "v")
    width = rows.agg(F.max(F.size("v"))).first()[0] or 1
    width = -(-width // SEGMENTS[-1]) * SEGMENTS[-1]
    even = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v")))
    schema = "id long, label long, v array<long>, means array<double>, spreads array<double>"
    rows = stage(rows.withColumn("v", even).mapInArrow(_summarise, schema), "summaries")
    anchors = (rows.where(is_anchor).groupBy("id").agg(F.max(F.struct("label", "v", "means", "spreads")).alias("row")).select("id", "row.*"))

    everything = F.array(F.struct(F.lit(-2**62).cast("long").alias("low"), F.lit(2**62).cast("long").alias("high")))
    near = best_in_ranges(rows, anchors.withColumn("ranges", everything), positives, True)
    near = near.select(F.col("anchor").alias("anchor_id"), (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))

    low, high = F.ceil(F.col("positive_score") * band[0] / F.lit(100).cast("decimal(3,0)")), F.floor(F.col("positive_score") * band[1] / F.lit(100).cast("decimal(3,0)"))
    bands = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", low.cast("long").alias("low"), high.cast("long").alias("high")))).alias("b"))
    none = F.struct(F.lit(1).cast("long").alias("low"), F.lit(0).cast("long").alias("high"))
    ranges = F.concat(F.transform("b", lambda b: F.struct(b["low"].alias("low"), b["high"].alias("high"))), F.array_repeat(none, F.lit(positives) - F.size("b")))
    asked = anchors.join(bands.select("anchor_id", ranges.alias("ranges")), F.col("id") == F.col("anchor_id")).drop("anchor_id")
    hard = best_in_ranges(rows, asked, negatives, False).withColumnRenamed("anchor", "anchor_id")
    return near.join(hard, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
