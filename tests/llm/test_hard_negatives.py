"""Hard negatives against a plain search over all rows."""

import numpy as np
import pyarrow as pa
import pytest

from pricemarts.llm import hard_negatives
from pricemarts.llm.hard_negatives import hard_negatives as mine

SCHEMA = "id long, label int, v array<long>"


def brute(rows, every, positives=5, negatives=10):
    width = max(len(v) for _, _, v in rows)
    vectors = {i: np.array(v + [0] * (width - len(v))) for i, _, v in rows}
    label = {i: c for i, c, _ in rows}
    found = []
    for a in (i for i in vectors if i % every == 0):
        ranked = sorted((-int(vectors[a] @ v), i) for i, v in vectors.items() if i != a)
        for p, i in [x for x in ranked if label[x[1]] == label[a]][:positives]:
            band = [(n, j) for n, j in ranked if label[j] != label[a] and 30 * -p <= 100 * -n <= 90 * -p]
            found += [(a, i, r, j, -p, -n) for r, (n, j) in enumerate(band[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("sent", [2000, 32 << 20])
def test_hard_negatives_match_brute_force(spark, monkeypatch, sent):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", sent)
    monkeypatch.setattr(hard_negatives, "ROWS", 50)
    rng = np.random.default_rng(sent)
    centres = rng.integers(-3, 4, (4, 19))  # few values, so that many scores tie
    rows = [(i, int(c), (centres[c] + rng.integers(-2, 3, 19)).tolist()) for i, c in enumerate(rng.integers(0, 4, 400))]
    got = sorted(map(tuple, mine(spark.createDataFrame(rows, SCHEMA), "id % 40 = 0").collect()))
    want = brute(rows, 40)
    assert len(want) > 300 and got == want


def test_bounds_leave_out_only_what_cannot_match():
    rng = np.random.default_rng(1)
    v = np.repeat(rng.integers(-9, 10, (60, 16)), 2, axis=1) + rng.integers(0, 2, (60, 32))
    batch = pa.RecordBatch.from_pydict({"id": range(60), "label": [0] * 60, "v": pa.array(list(v))})
    rows = hard_negatives._vectors(next(hard_negatives._summarise(iter([batch]))))
    scores = v @ v.T
    high, low = np.full(60, 1e9), np.sort(scores, axis=1)[:, -5].astype(float)
    left, right = hard_negatives.possible_pairs(rows, rows, low, high, np.ones((60, 60), bool))
    kept = set(zip(left.tolist(), right.tolist()))
    assert set(zip(*np.nonzero(scores >= low[:, None]))) <= kept and len(kept) < 1000


def test_odd_rows(spark):
    rows = [(0, 1, [10, 0]), (1, 1, [10]), (1, 1, [10]), (2, 2, [5, 7]), (3, None, [5, 0]), (4, 2, None), (None, 2, [5, 0]), (5, 2, [9, 0]), (6, 2, [10, 0]), (7, 2, [])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", means string")
    got = sorted(map(tuple, mine(docs, "id = 0").collect()))
    assert got == sorted([(0, 1, 1, 5, 100, 90), (0, 1, 2, 2, 100, 50)] * 2)
    assert mine(docs.limit(0), "id = 0").count() == 0
    assert mine(docs, "id = 99").count() == 0
