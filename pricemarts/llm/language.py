"""Language identification by word frequencies with character n-gram backoff.

A known word adds its log frequency in each language. An unseen word is scored
by the character n-grams that cover it: at every position the longest known
n-gram counts, falling back to shorter ones, down to single letters. The
language with the largest sum wins, and its share of the total likelihood is
the score.

The classifier is fitted on about ``per_language`` documents of each language,
which bounds its size, and keeps every word and n-gram that they hold twice.

Defined results: a text that is null or has no letter gets ``und`` and score 0.
Equal sums go to the language that comes first in the alphabet. Without any
training document every text gets ``und``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stage

#: Signs such as ½ and ² that belong to words for a pattern, but are no letters.
NUMERALS = "".join(c for c in map(chr, range(0x110000)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())
WORD, WORD_OR_SIGN = re.compile(rf"[^\W\d_{NUMERALS}]+"), re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
LONGEST_GRAM = 4
PER_LANGUAGE = 1_000


def words_of(text: str | None) -> list[str]:
    """The runs of letters of a text in lower case."""
    text = (text or "").lower()
    words = WORD_OR_SIGN.findall(text)  # much the faster pattern, and nearly always right
    return words if "".join(words).isalpha() else WORD.findall(text)


def gram_codes(text: str, size: int) -> np.ndarray:
    """The n-gram that ends at each character, as one number; 0 where the text is too short."""
    characters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) & np.uint64(0xFFFF)
    codes = characters.copy()
    for k in range(1, size):
        codes[k:] |= characters[:-k] << np.uint64(16 * k)
    codes[:size - 1] = 0
    return codes


@dataclass
class LanguageModel:
    """Log frequencies of words and n-grams, one number for each language."""

    languages: list[str] = field(default_factory=list)
    words: dict[str, int] = field(default_factory=dict)  # rows of word_scores
    word_scores: np.ndarray | None = None
    grams: list[np.ndarray] = field(default_factory=list)  # sorted codes by size, from 1 on
    gram_scores: list[np.ndarray] = field(default_factory=list)

    def unseen(self, words: list[str]) -> np.ndarray:
        """Scores of unseen words: at each character the longest known n-gram that ends there."""
        text = f" {' '.join(words)} "
        left, total = np.arange(1, len(text)), np.zeros(len(self.languages))
        for size in range(len(self.grams), 0, -1):
            codes, known = gram_codes(text, size)[left], self.grams[size - 1]
            if len(known):
                place = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                hit = known[place] == codes
                total += self.gram_scores[size - 1][place[hit]].sum(axis=0)
                left = left[~hit]
        return total / LONGEST_GRAM  # each character is in that many n-grams

    def predict(self, text: str | None) -> tuple[str, float]:
        words = words_of(text)
        if not words or not self.languages:
            return UNKNOWN, 0.0
        rows = list(map(self.words.get, words))
        total = self.word_scores[[r for r in rows if r is not None]].sum(axis=0)
        if None in rows:
            total = total + self.unseen([w for w, r in zip(words, rows) if r is None])
        best = int(np.argmax(total))
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def _log_frequencies(table: dict, languages: list[str]) -> np.ndarray:
    """Smoothed log share of each entry in each language, less its mean over the languages."""
    counts = np.array([[dict(pairs).get(x, 0) for x in languages] for pairs in table["by_language"]], float)
    smooth = counts.reshape(-1, len(languages)) + 0.5
    logs = np.log(smooth / smooth.sum(axis=0))
    return logs - logs.mean(axis=1, keepdims=True)


def train(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fit the classifier on documents with ``doc_id``, ``text`` and ``lang``."""
    known = docs.select("doc_id", "text", "lang").where("lang is not null and doc_id is not null")
    sizes = stage(known.groupBy("lang").agg(F.count("*").alias("documents")), "language-sizes")
    part = (F.xxhash64("doc_id") % 1_000_000 + 1_000_000) % 1_000_000  # even over all documents of a language
    sample = stage(known.join(sizes, "lang").where(part < F.lit(1_000_000 * per_language) / F.col("documents"))
                   .select("text", "lang").repartition(docs.sparkSession.sparkContext.defaultParallelism * 2),
                   "language-sample")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words: Counter = Counter()
            for text, lang in zip(batch["text"], batch["lang"]):
                words.update((w, lang) for w in words_of(text))
            grams: Counter = Counter()
            for (word, lang), n in words.items():
                marked = f" {word} "
                for size in range(1, LONGEST_GRAM + 1):
                    for k in range(len(marked) - size + 1):
                        grams[marked[k:k + size], lang] += n
            yield pd.DataFrame([(kind, piece, lang, n) for kind, found in (("word", words), ("gram", grams))
                                for (piece, lang), n in found.items()], columns=["kind", "piece", "lang", "n"])

    counted = stage(sample.mapInPandas(count, "kind string, piece string, lang string, n long")
                    .groupBy("kind", "piece", "lang").agg(F.sum("n").alias("n"))
                    .groupBy("kind", "piece").agg(F.sum("n").alias("total"),
                                                  F.collect_list(F.struct("lang", "n")).alias("by_language"))
                    .where("total > 1"), "language-pieces")

    def table(kind: str) -> dict:
        found = counted.where(F.col("kind") == kind).select("piece", "by_language").toArrow().to_pydict()
        found["by_language"] = [[(x["lang"], x["n"]) for x in pairs] for pairs in found["by_language"]]
        return found

    words, grams = table("word"), table("gram")
    languages = sorted({lang for pairs in grams["by_language"] for lang, _ in pairs})
    if not languages:
        return LanguageModel()
    model = LanguageModel(languages, {w: row for row, w in enumerate(words["piece"])}, _log_frequencies(words, languages))
    scores, sizes = _log_frequencies(grams, languages), np.array(list(map(len, grams["piece"])))
    codes = np.array([gram_codes(g, len(g))[-1] for g in grams["piece"]], np.uint64)
    for size in range(1, LONGEST_GRAM + 1):
        order = np.flatnonzero(sizes == size)
        order = order[np.argsort(codes[order])]
        model.grams.append(codes[order])
        model.gram_scores.append(scores[order])
    return model


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score``."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)
