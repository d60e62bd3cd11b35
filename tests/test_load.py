"""CSV lines to the price table: one case per cleaning, reject, quarantine and upsert rule.

All file contents here are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from pricemarts.operators import conform as C
from pricemarts.plans.load import load_price_csvs, load_resumable
from pricemarts.schemas import CSV_LINES

NOW = dt.datetime(2025, 7, 2, 3, 0)
OLD = dt.datetime(2024, 1, 1)

FILES = {
    # Header with padding, mixed case and a hyphen; a dividends column to ignore.
    "a.csv": ["Date,Open,High,Low,Close, Adj-Close ,Volume,Ticker,Dividends",
              "2024-01-02,10,11,9,10.5,10.4,1000,AAA,0.0",
              "2024-01-03 23:30:00-05:00,10,11,9,10.6,,1000,AAA,0.0",
              "01/04/2024,abc,11,9,10.7,10.6,100.0,AAA,0.0",
              "2024-01-05,10,11,9,10.8,10.7,,AAA,0.0",
              "2024-01-08,10,11,9,10.9,10.8,1000, aaa ,0.0",
              "2024-01-09,10,11,9,,10.8,1000,AAA,0.0"],
    # Different column order and no adjusted close at all.
    "b.csv": ["ticker,volume,close,low,high,open,date\r",
              "AAA,2000,20.5,19,21,20,2024-01-02\r",
              "BBB,3000,30.5,29,31,30,2024-01-02\r"],
    # Every reject reason once, then a comment line.
    "c.csv": ["date,ticker,open,high,low,close,adjusted_close,volume",
              "2024-02-30,CCC,1,1,1,1,,1",
              "2024-01-02,ABCDEFGHIJK,1,1,1,1,,1",
              "2024-01-02,CCC,12345678901,1,1,1,,1",
              "2024-01-02,CCC,1,1,1,1,,100.5",
              "# a comment line that is not a bar",
              "2024-01-03,CCC,1,2,0.5,1.5,,7"],
    # Repeats a key: quarantined whole.
    "d.csv": ["date,ticker,close", "2024-01-02,DDD,1", "2024-01-02,DDD,2"],
    # Header only.
    "e.csv": ["date,ticker,close"],
}


@pytest.fixture()
def lines(spark):
    rows = [(name, i + 1, text) for name, content in FILES.items() for i, text in enumerate(content)]
    return spark.createDataFrame(rows, CSV_LINES)


def D(v):
    return None if v is None else Decimal(v)


def test_reject_reasons(lines):
    got = {(r.file_name, r.line_no): r.reason for r in C.rejects(C.parse_lines(lines)).collect()}
    assert got == {("c.csv", 2): "bad_date", ("c.csv", 3): "ticker_too_long",
                   ("c.csv", 4): "price_overflow", ("c.csv", 5): "fractional_volume",
                   ("c.csv", 6): "bad_date"}


def test_parsing_by_own_header(lines):
    parsed = {(r.file_name, r.line_no): r for r in C.parse_lines(lines).collect()}
    a2, a3, a4, a5 = (parsed[("a.csv", i)] for i in (2, 3, 4, 5))
    assert (a2.date, a2.adjusted_close, a2.close) == (dt.date(2024, 1, 2), D("10.4000"), D("10.5000"))
    assert a3.date == dt.date(2024, 1, 3) and a3.adjusted_close is None
    assert a4.date == dt.date(2024, 1, 4) and a4.open is None and a4.volume == 100
    assert a5.volume is None
    assert parsed[("a.csv", 6)].ticker == " aaa "
    b2 = parsed[("b.csv", 2)]
    assert (b2.open, b2.high, b2.low, b2.close, b2.volume) == (D("20"), D("21"), D("19"), D("20.5"), 2000)
    assert b2.adjusted_close == b2.close


def test_load_merges_files(spark, lines, make_prices):
    stored = make_prices([("AAA", "2024-01-02", 1, 1, 1, 1), ("ZZZ", "2024-01-02", 5, 5, 5, 5)])
    result = load_price_csvs(spark, lines, stored, now=NOW)
    table = {(r.ticker, str(r.date)): r for r in result.table.collect()}
    # b.csv sorts after a.csv, so its row wins the shared key and replaces the stored one.
    assert table[("AAA", "2024-01-02")].close == D("20.5") and table[("AAA", "2024-01-02")].ingested_at == NOW
    assert table[("ZZZ", "2024-01-02")].ingested_at == OLD
    assert ("AAA", "2024-01-09") not in table                     # no close: dropped
    assert (" aaa ", "2024-01-08") in table                        # tickers stay as written
    assert ("DDD", "2024-01-02") not in table                      # quarantined file
    assert table[("CCC", "2024-01-03")].close == D("1.5")
    counts = {r.file_name: r.rows_submitted for r in result.counts.collect()}
    assert counts == {"a.csv": 5, "b.csv": 2, "c.csv": 1, None: 8}
    assert [r.file_name for r in result.quarantined.collect()] == ["d.csv"]


def test_null_overwrites_whole_row(spark, make_prices):
    stored = make_prices([("AAA", "2024-01-02", 9, 9, 9, 9)])
    new = spark.createDataFrame([("x.csv", 1, "date,ticker,close"), ("x.csv", 2, "2024-01-02,AAA,3")], CSV_LINES)
    row = load_price_csvs(spark, new, stored, now=NOW).table.collect()[0]
    assert (row.open, row.high, row.low, row.close, row.adjusted_close, row.volume) == (
        None, None, None, D("3"), D("3"), None)


def test_repeated_load_changes_nothing(spark, lines, make_prices):
    stored = make_prices([("ZZZ", "2024-01-02", 5, 5, 5, 5)])
    once = load_price_csvs(spark, lines, stored, now=NOW).table
    twice = load_price_csvs(spark, lines, once, now=NOW).table
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


@pytest.mark.parametrize("per_step", [1, 2, 10])
def test_resumed_load_equals_one_load(spark, lines, make_prices, per_step, tmp_path):
    stored = make_prices([("AAA", "2024-01-02", 1, 1, 1, 1), ("ZZZ", "2024-01-02", 5, 5, 5, 5)])
    whole = load_price_csvs(spark, lines, stored, now=NOW).table.drop("ingested_at")
    state = str(tmp_path / "state")
    first = load_resumable(spark, lines, stored, state, now=NOW, files_per_step=per_step, max_steps=1)
    later = dt.datetime(2025, 7, 3)
    final = first if first is not None else load_resumable(spark, lines, stored, state, now=later,
                                                           files_per_step=per_step)
    again = load_resumable(spark, lines, stored, state, now=later, files_per_step=per_step)
    for table in (final.table, again.table):
        assert table.drop("ingested_at").exceptAll(whole).count() == 0
        assert whole.exceptAll(table.drop("ingested_at")).count() == 0
    stamps = {r.ingested_at for r in final.table.where("ticker != 'ZZZ'").collect()}
    assert stamps <= {NOW, later}
    assert final.table.where("ticker = 'ZZZ'").first().ingested_at == OLD


def test_resumed_load_takes_in_files_that_landed_since(spark, lines, make_prices, tmp_path):
    stored = make_prices([("ZZZ", "2024-01-02", 5, 5, 5, 5)])
    early = lines.where("file_name in ('b.csv', 'd.csv')")  # a.csv comes later but loses its shared key to b.csv
    assert load_resumable(spark, early, stored, str(tmp_path), now=NOW, files_per_step=1, max_steps=1) is None
    got = load_resumable(spark, lines, stored, str(tmp_path), now=NOW, files_per_step=1).table
    whole = load_price_csvs(spark, lines, stored, now=NOW).table
    assert got.exceptAll(whole).count() == 0 and whole.exceptAll(got).count() == 0


def test_load_into_a_table_created_when_absent(spark, lines, tmp_path):
    from pricemarts.sources.tables import ensure_price_table
    path = str(tmp_path / "prices")
    created = ensure_price_table(spark, path)
    assert created.count() == 0 and created.schema == ensure_price_table(spark, path).schema
    loaded = load_price_csvs(spark, lines, created, now=NOW).table
    assert loaded.count() == 7 and {r.ingested_at for r in loaded.collect()} == {NOW}
