"""The n-gram join against all pairs of small tables."""

import random

import numpy as np
import pytest

from pricemarts.llm import ngram_join


def brute_join(rows):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    ids = [i for i, _ in rows]
    linked = [[a != b and bool(s) and 100 * len(s & t) >= 85 * len(s | t) for b, t in enumerate(sets)] for a, s in enumerate(sets)]
    label = {i: i for i in ids}
    for _ in ids:
        for a, row in enumerate(linked):
            for b in np.flatnonzero(row):
                label[ids[a]] = label[ids[b]] = min(label[ids[a]], label[ids[b]])
    return sorted((i, len(s), label[i], sum(row)) for i, s, row in zip(ids, sets, linked))


def edited_copies(rng, copies):
    """Texts around a few originals, with so many changed words that pairs lie on both sides of the threshold."""
    rows = [(0, None), (1, ""), (2, "one two"), (3, "One  TWO"), (4, "one two three four five")]
    for k in range(copies):
        length = rng.choice([6, 7, 12, 40, 90, 300])
        words = [f"w{length}_{i}" for i in range(length)] if rng.random() < .8 else [f"x{rng.randrange(9)}" for _ in range(length)]
        for _ in range(rng.randrange(1 + length // 25)):
            words[rng.randrange(length)] = f"n{rng.randrange(5)}"
        rows.append((10 + k, " ".join(words[:length - rng.randrange(1 + length // 12)])))
    return rows


@pytest.mark.parametrize("part", [3, 1000])
def test_join_matches_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(ngram_join, "LIST_PART", part)
    monkeypatch.setattr(ngram_join, "FAMILY_PART", part)
    rows = edited_copies(random.Random(part), 150)
    got = ngram_join.ngram_join(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = brute_join(rows)
    assert sum(r[3] for r in want) > 100 and sorted(map(tuple, got)) == want


def test_odd_rows(spark):
    rows = [(5, "a b c d e"), (5, "a b c d e"), (7, "a b c d e"), (7, "v w x y z"), (9, "V W X Y Z"), (None, "a b c d e"), (3, "alone")]
    docs = spark.createDataFrame([(i, t, b"x", 1) for i, t in rows], "doc_id long, text string, print binary, members int")
    got = sorted(map(tuple, ngram_join.ngram_join(docs).collect()), key=str)
    assert got == sorted([(5, 2, 5, 2), (5, 2, 5, 2), (7, 2, 5, 2), (7, 2, 5, 1), (9, 2, 5, 1), (None, 2, None, 0), (3, 1, 3, 0)], key=str)
    assert ngram_join.ngram_join(docs.limit(0)).count() == 0
