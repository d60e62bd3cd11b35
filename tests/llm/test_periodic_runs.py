"""Periodic passages against a plain search over every period."""

import random

import pytest
from pyspark.sql import functions as F

from pricemarts.llm import periodic_runs
from pricemarts.llm.queries import run_digests


def brute_runs(words):
    longest = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(24, 3 * q):
                longest.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((s, q, n) for (s, n), q in longest.items())


def repetitive(rng):
    """Random words, part of which repeat those before them."""
    words = [str(rng.randrange(rng.choice([1, 2, 50]))) for _ in range(rng.choice([1, 23, 24, 70, 150]))]
    a, q = rng.randrange(len(words)), rng.randrange(1, 20)
    for i in range(a + q, rng.randrange(a, len(words) + 1)):
        words[i] = words[i - q]
    return words


@pytest.mark.parametrize("at_once", [16, 1 << 18])
def test_runs_match_brute_force(monkeypatch, at_once):
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", at_once)
    rng = random.Random(at_once)
    for _ in range(40):
        texts = [repetitive(rng) for _ in range(8)]
        made = periodic_runs._together([[w.encode() for w in words] for words in texts])
        for words, (found, collapsed) in zip(texts, made):
            runs = brute_runs(words)
            assert [(r["start"], r["period"], r["length"]) for r in found] == runs
            dropped = {i for s, q, n in runs for i in range(s + q, s + n)}
            assert collapsed.decode().split() == [w for i, w in enumerate(words) if i not in dropped]


def test_odd_rows(spark):
    long = "a b c " * 200_000
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "x y  z"), (5, "no no " * 12), (5, "no no " * 12), (None, "no " * 23), (6, long)]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, runs string")
    found = docs.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("f")).collect()
    assert [(r.doc_id, [tuple(x) for x in r.f.runs], r.f.collapsed) for r in found] == [
        (1, [], ""), (2, [], ""), (3, [], ""), (4, [], "x y z"), (5, [(0, 24, 1)], "no"), (5, [(0, 24, 1)], "no"),
        (None, [], " ".join(["no"] * 23)), (6, [(0, 600_000, 3)], "a b c")]
    assert run_digests(docs.limit(0)).count() == 0


def test_digests_name_the_run_repeated_most_often(spark):
    text = " ".join(["a b c"] * 10 + ["x y"] * 20 + ["z"] * 30 + ["q"] * 30)
    row = run_digests(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (4, 70, 30, 1, 30000)
