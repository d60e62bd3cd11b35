"""The stages of the corpus pipeline on small tables with odd rows."""

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string, n_chars long, _live string, _matches long, live string, row int, kept boolean"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Labels and benchmark items made up for the test."""
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(100, 500)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


ITEM = "which of these four rivers flows through the most capital cities of the whole continent"
STORY = " ".join(f"word{k}" for k in range(60))
KEY = "AKIA" + "QWERTYUIOPASDFGH"  # made up


def _rows(spark, texts):
    return spark.createDataFrame([(i, t, "s", len(t or ""), "a", 1, "b", 2, True) for i, t in texts], COLUMNS)


ODD = [(1, None), (2, ""), (3, STORY), (3, STORY), (None, "no id"), (5, "x" * 50_000)]


@pytest.mark.parametrize("name,step", corpus_pipeline.STAGES)
def test_stages_accept_odd_and_empty_tables(spark, tables, name, step):
    docs = _rows(spark, ODD)
    assert step(spark, docs.limit(0), tables).count() == 0
    found = step(spark, docs, tables)
    assert found.count() == len(ODD)
    if name != "encoding":
        assert found.columns == docs.columns and found.exceptAll(docs).count() == 0


def test_stages_do_their_work(spark, tables):
    steps = dict(corpus_pipeline.STAGES)
    ids = lambda df: sorted(r.doc_id for r in df.select("doc_id").collect())
    insult = [(k, f"{'you utter blockhead' if k % 5 == 0 else 'thank you friend'} number {k}") for k in range(100, 500)]
    assert ids(steps["toxicity"](spark, _rows(spark, insult), tables)) == [k for k in range(100, 500) if k % 5]
    assert ids(steps["near_copies"](spark, _rows(spark, [(1, STORY), (2, STORY + " end"), (3, "another text")]), tables)) == [1, 3]
    assert ids(steps["benchmark_leaks"](spark, _rows(spark, [(1, STORY), (2, f"{STORY} {ITEM} {STORY}")]), tables)) == [1]
    redacted = steps["credentials"](spark, _rows(spark, [(1, f"key {KEY} ends"), (2, "none")]), tables).collect()
    assert {(r.doc_id, r.text, r.n_chars, r._live, r.live) for r in redacted} == {(1, "key [access] ends", 17, "a", "b"), (2, "none", 4, "a", "b")}
