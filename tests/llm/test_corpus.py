"""Operators that compare rows with each other, against brute force on small tables."""

import random

import numpy as np
from pyspark.sql import functions as F

from pricemarts.llm import benchmarks, chat, near_copies, top_scores


def test_top_scores_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.integers(-2, 3, 4) / 4]) for i in range(120)]  # many ties
    odd = [(200, None), (201, [None, 1.0, 0.0, 0.0]), (202, [float("nan")] * 4), (203, [float("inf")] * 4), (204, [0.5])]
    df = spark.createDataFrame(vectors + odd, "id long, e array<double>").select("id", top_scores.whole_numbers(F.col("e"), 64).alias("v"))
    got = sorted(tuple(r) for r in top_scores.top_scores(df.where("id % 20 = 0"), df, 5).collect())
    known = {i: np.floor(np.array(v + [0] * (4 - len(v))) * 64) for i, v in vectors + [odd[-1]]}
    want = [(q, rank, i, -s) for q in known if q % 20 == 0
            for rank, (s, i) in enumerate(sorted((-int(known[q] @ v), i) for i, v in known.items() if i != q)[:5], 1)]
    assert got == sorted(want)
    assert top_scores.top_scores(df.limit(0), df, 5).count() == 0


def test_top_scores_never_broadcast_blocks(spark):
    """Small files may hold blocks that are copied for every pair, too much for one machine."""
    vectors = spark.range(300).selectExpr("id", "array(id % 7, id % 5) as v")
    found = top_scores.top_scores(vectors.where("id % 20 = 0"), vectors, 5)
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def brute_components(texts):
    sets = {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_copies_match_brute_force(spark):
    random.seed(5)
    base = [f"w{random.randrange(200)}" for _ in range(80)]
    texts = {0: None, 1: "", 2: "one two", 3: "One  TWO", 4: "x", 50: " ".join(base)}
    for i in range(5, 40):  # chains of small edits around the threshold
        words = list(base)
        for _ in range(i % 5):
            words[random.randrange(80)] = f"n{i}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = near_copies.near_copies(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_components(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BUCKET_BLOCK", 4)
    monkeypatch.setattr(near_copies, "CLUSTER_BLOCK", 4)
    texts = [(i, " ".join(f"w{k}" for k in range(60)) + f" end{i}") for i in range(30)]
    rows = near_copies.near_copies(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.component_id for r in rows} == {0}


def test_benchmark_passages_are_found(spark):
    item = " ".join(f"Item{k}" for k in range(40))
    changed = item.replace("Item20", "other")
    docs = spark.createDataFrame([(1, f"before it {item.lower()} and after"), (2, f"x {changed} y"), (3, " ".join(item.split()[:20])), (4, None), (5, "what is it"),
                                  (6, "a long text where somebody asks what is it that counts")], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "what is it"), (9, None), (10, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmarks.leaks(docs, items).collect()}
    assert set(found) == {(1, 7), (2, 7), (5, 8)}
    assert found[1, 7].first_word == 2 and found[1, 7].similarity == 1
    assert benchmarks.leaks(docs, items.limit(0)).count() == 0


def test_short_benchmark_passages_are_found_at_every_place(spark):
    items = spark.createDataFrame([(1, "what is the name of it"), (2, "so what is the name")], "item_id long, text string")
    docs = spark.createDataFrame([(k, "x " * k + "so what is the name of it then") for k in range(6)], "doc_id long, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, r.similarity) for r in benchmarks.leaks(docs, items).collect()}
    assert found == {(k, i): (k + (i == 1), 1.0) for k in range(6) for i in (1, 2)}


def test_every_simhash_within_the_radius_shares_a_block_value(spark):
    assert benchmarks.RADIUS >= 19
    rng, masks = random.Random(4), spark.range(1).select(*[benchmarks._near_values(k).alias(str(k)) for k in range(len(benchmarks.BLOCKS))]).first()
    for _ in range(500):
        changed = sum(1 << b for b in rng.sample(range(64), benchmarks.RADIUS))
        assert any((changed >> first) % (1 << width) in masks[k] for k, (first, width) in enumerate(benchmarks.BLOCKS))


def test_branches_and_round_trip(spark):
    # Made-up messages: 1 is answered by 2 and 3, 3 by 4; 8 and 9 answer each other.
    rows = [("t", 1, None, 0.0, "user", "</s>[INST] \\ <|end|>\n"), ("t", 2, 1, 0.9, "assistant", "short"), ("t", 3, 1, 0.1, "assistant", None),
            ("t", 4, 3, 0.1, None, "<|x|>"), ("t", 8, 9, 1.0, "user", "a"), ("t", 9, 8, 1.0, "user", "b")]
    messages = spark.createDataFrame(rows, "tree string, node long, parent long, score double, role string, text string")
    made = chat.format_conversations(messages, per_tree=5).withColumn("turns", chat.read_back(F.col("formatted")))
    read = {r.leaf: r for r in made.withColumn("learned", chat.masked_text(F.col("formatted"), F.col("loss_mask"))).collect()}
    assert {k: [tuple(t) for t in r.turns] for k, r in read.items()} == {
        2: [("user", rows[0][5]), ("assistant", "short")], 4: [("user", rows[0][5]), ("assistant", ""), ("", "<|x|>")]}
    assert read[2].learned == "short" and "[INST]" not in read[2].formatted
    assert [r.leaf for r in chat.format_conversations(messages).collect()] == [2]


def test_turns_without_a_conversation_id_are_kept(spark):
    # Made-up turns.
    turns = spark.createDataFrame([(None, 0, "user", "a"), (None, 1, "assistant", "b"), (1, 0, "user", "c")], "conv_id long, turn int, role string, text string")
    made = chat.format_conversations(chat.linear_replies(turns, "conv_id", ["turn"]))
    assert {r.tree: r.formatted for r in made.collect()} == {
        None: "<|user|>\na<|end|>\n<|assistant|>\nb<|end|>\n", 1: "<|user|>\nc<|end|>\n"}
