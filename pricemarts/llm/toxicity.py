"""Toxicity scoring by maximum-scoring segments.

Every word has a log-odds score: how much likelier it occurs in a toxic than
in a clean document. The odds come from document counts under Dirichlet
priors, and the prior of a word is what is known of its beginning: the odds of
``abcdef`` start from those of ``abcde``, which start from those of ``abcd``.
An unseen inflection of an insult is thus scored by its stem, and a word seen
once hardly moves away from its stem.

Every letter counts: scripts without spaces between words are read as
overlapping pairs of characters, and very long words both whole and as the
overlapping parts behind their stem. Each of these is a word in what follows.

A toxic passage is a run of words whose scores sum to a local maximum. All such
segments of a text are found in one linear scan. How large a sum must be to
mean anything grows with the text's length; the extreme-value distribution of
the largest sums in clean documents says by how much. The documents' evidence
(the sum of what their segments exceed it by, and the largest one) is mapped to
a probability by a logistic curve.

The classifier is fitted on at most ``max_documents`` labelled documents and
knows every word that two of them hold; word scores used for calibration come
from the other half of that sample.

Defined results: a null or empty text, or one without letters, has no segment
and gets the score of a document without evidence. Labels other than 0 and 1
are ignored; a document labelled twice counts as toxic if any label says so.
Without labelled documents of both kinds every score is 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import Memo, stage

#: Letters and vowel signs of Thai, Lao, Burmese, Khmer, Japanese and Chinese, which put no spaces between words.
UNSPACED = "\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ece\u1000-\u103f\u1780-\u17d3\u3005-\u3007\u3041-\u309f\u30a1-\u30fa\u30fc-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
HAS_UNSPACED = re.compile(f"[{UNSPACED}]")
WORD = re.compile(r"[^\W\d_]+")
MIXED_WORD = re.compile(rf"[{UNSPACED}]+|[^\W\d_{UNSPACED}]+")
#: Enough letters to tell stems apart, and few enough to be seen often.
LONGEST_STEM = 7
#: Longer words are compounds or run together, and are read in parts of a stem's length too.
LONGEST_WORD = 2 * LONGEST_STEM
SHORTEST_STEM = 3
PRIOR_DOCUMENTS = 10.0
#: Subtracted from each word's log-odds, so that ordinary text sums to less than zero.
DRIFT = 2.0
MAX_DOCUMENTS = 8_000
#: A document is toxic from this score on.
THRESHOLD = 0.3


def _parts(run: str, length: int) -> list[str]:
    return [run[k:k + length] for k in range(max(len(run) - length, 0) + 1)]


def split_words(text: str | None) -> list[str]:
    """The words of a text in lower case, with overlapping parts in place of long or unspaced ones."""
    lower = (text or "").lower()
    unspaced = not lower.isascii() and HAS_UNSPACED.search(lower)
    found = (MIXED_WORD if unspaced else WORD).findall(lower)
    if not unspaced and max(map(len, found), default=0) <= LONGEST_WORD:
        return found
    return [part for word in found for part in (
        _parts(word, 2) if HAS_UNSPACED.match(word) else
        [word, *_parts(word, LONGEST_STEM)[1:]] if len(word) > LONGEST_WORD else [word])]  # the first part is the stem of the whole


def pieces(word: str) -> list[str]:
    """A word's beginnings from the shortest to the longest stem, then the word itself."""
    return [word[:k] for k in range(SHORTEST_STEM, min(len(word), LONGEST_STEM + 1))] + [word]


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs as (first, past the last, sum), in linear time.

    A run is maximal if no longer run around it and no part of it has a larger
    sum. Only positive scores can start or extend one, so the scan visits those
    alone and takes the sums between them from running totals.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[list] = []  # first, past the last, total before, total after, previous with a lower total before
    for i in np.flatnonzero(scores > 0).tolist():
        new = [i, i + 1, total[i], total[i + 1], -1]
        while True:
            j = len(found) - 1 if new[4] == -1 else new[4]
            while j >= 0 and found[j][2] >= new[2]:
                j = found[j][4]
            if j < 0 or found[j][3] >= new[3]:
                new[4] = j if j >= 0 else -2
                found.append(new)
                break
            new = [found[j][0], new[1], found[j][2], new[3], found[j][4]]
            del found[j:]
            if new[4] == -2:
                found.append(new)
                break
    return [(a, b, float(after - before)) for a, b, before, after, _ in found]


@dataclass
class ToxicityModel:
    """Counts of labelled documents by word piece, and the calibration of segment sums."""

    toxic: dict[str, int] = field(default_factory=dict)
    total: dict[str, int] = field(default_factory=dict)
    base: float = 0.0
    scale: float = 1.0      # lambda of the extreme-value distribution
    log_rate: float = 0.0   # ln K: expected chance segments per word
    weights: tuple[float, ...] = ()

    def word_score(self, word: str) -> float:
        odds, last = self.base, None
        for piece in pieces(word):
            n = self.total.get(piece, 0)
            if not n:
                break
            if n != last:  # the same documents as for the shorter piece say nothing new
                odds = (self.toxic.get(piece, 0) + PRIOR_DOCUMENTS * odds) / (n + PRIOR_DOCUMENTS)
            last = n
        return math.log(odds / (1 - odds)) - math.log(self.base / (1 - self.base)) - DRIFT

    def evidence(self, sums: list[float], words: int) -> tuple[float, float]:
        """How far segment sums exceed chance: the largest, and all that do together."""
        over = [self.scale * s - self.log_rate - math.log(max(words, 1)) for s in sums]
        return max([0.0, *over]), sum(x for x in over if x > 0)

    def probability(self, sums: list[float], words: int) -> float:
        if not self.weights:
            return 0.0
        best, every = self.evidence(sums, words)
        z = self.weights[0] + self.weights[1] * math.log1p(best) + self.weights[2] * math.log1p(every)
        return 1 / (1 + math.exp(-min(max(z, -30), 30)))


def passages(text: str | None, memo: Memo) -> tuple[list[tuple[int, int, float]], int]:
    """The segments of a text in positions among its ``split_words``, and the number of these."""
    memo.trim()
    words = split_words(text)
    return segments(np.fromiter(map(memo.__getitem__, words), float, len(words))), len(words)


def _counts(sample: DataFrame) -> DataFrame:
    """Documents per piece by label and half of the sample."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for text, kind in zip(batch["text"], batch["toxic"] * 2 + batch["half"]):
                seen.update((piece, kind) for piece in {p for w in set(split_words(text)) for p in pieces(w)})
            yield pd.DataFrame([(p, k, n) for (p, k), n in seen.items()], columns=["piece", "kind", "n"])

    counted = sample.mapInPandas(count, "piece string, kind int, n long")
    sums = [F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(4)]
    return counted.groupBy("piece").agg(F.sum("n").alias("total"), *sums).where("total > 1")


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    x, w = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(50):  # Newton's method with a light ridge
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return tuple(map(float, w))


def train(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS) -> ToxicityModel:
    """Fit the classifier on labelled documents (``doc_id``, ``text``; ``doc_id``, ``toxic``)."""
    spark = docs.sparkSession
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    sample = stage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                   .select("text", "toxic", F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)).cast("int").alias("half"))
                   .repartition(spark.sparkContext.defaultParallelism * 2), "toxicity-sample")
    sizes = {(r.toxic, r.half): r["count"] for r in sample.groupBy("toxic", "half").count().collect()}
    toxic, clean = (sum(n for (t, _), n in sizes.items() if t == k) for k in (1, 0))
    if not toxic or not clean:
        return ToxicityModel()
    table = _counts(sample).toArrow().to_pydict()

    def model(halves: tuple[int, ...]) -> ToxicityModel:
        bad = np.sum([table[f"n{2 + h}"] for h in halves], axis=0).tolist()
        every = (np.sum([table[f"n{h}"] for h in halves], axis=0) + bad).tolist()
        return ToxicityModel(dict(zip(table["piece"], bad)), dict(zip(table["piece"], every)), toxic / (toxic + clean))

    halves = [model((1,)), model((0,))]  # each half is scored by the other's counts

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memos = [Memo(m.word_score) for m in halves]
        for batch in batches:
            rows = []
            for text, bad, half in zip(batch["text"], batch["toxic"], batch["half"]):
                found, words = passages(text, memos[half])
                rows.append((bad, words, [s for _, _, s in found]))
            yield pd.DataFrame(rows, columns=["toxic", "words", "sums"])

    measured = stage(sample.mapInPandas(measure, "toxic int, words long, sums array<double>"), "toxicity-sums").select(
        "toxic", "sums", F.log(F.greatest("words", F.lit(1))).alias("n"))
    fitted = model((0, 1))
    y, n, top = measured.select("toxic", "n", F.coalesce(F.array_max("sums"), F.lit(0.0))).toPandas().to_numpy(float).T
    # The largest sum of a clean text of n words follows a Gumbel distribution around ln(K n) / lambda.
    fitted.scale = float(np.pi / (np.sqrt(6) * max(np.std(top[y == 0]), 0.1)))
    fitted.log_rate = float(fitted.scale * top[y == 0].mean() - n[y == 0].mean() - np.euler_gamma)
    over = F.filter(F.transform("sums", lambda s: s * fitted.scale - fitted.log_rate - F.col("n")), lambda x: x > 0)
    best, every = F.coalesce(F.array_max("over"), F.lit(0.0)), F.aggregate("over", F.lit(0.0), lambda a, b: a + b)
    found = measured.select("toxic", over.alias("over")).select("toxic", F.log1p(best), F.log1p(every)).toPandas().to_numpy(float)
    fitted.weights = _logistic(found[:, 1:], found[:, 0])
    return fitted


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct of ``score`` (0 to 1) and ``passages``: toxic segments as word positions and sums."""
    @F.pandas_udf("score double, passages array<struct<first:int,past:int,sum:double>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        memo = Memo(model.word_score if model.weights else lambda word: 0.0)
        for texts in batches:
            scores, spans = [], []
            for text in texts:
                found, words = passages(text, memo)
                scores.append(model.probability([s for _, _, s in found], words))
                spans.append([{"first": a, "past": b, "sum": s} for a, b, s in found
                              if model.evidence([s], words)[0] > 0])
            yield pd.DataFrame({"score": scores, "passages": spans})

    return score(text)
