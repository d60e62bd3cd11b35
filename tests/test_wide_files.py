"""Vendor files with one column per metric and ticker; all files are made up for the tests."""

import gzip

import pytest

from pricemarts.plans.ingest import NoUsableDownloads, ingest_wide_files
from pricemarts.sources.wide_files import read_files, wide_to_long

GOOD = {
    "dates.csv": "Close:ABC,Date,Volume:ABC\n1.23456,2024-01-02,10\n",
    "datetime.csv": " DateTime ,adj_close:x-b,CLOSE:x-b,Open:ABC\r\n2024-01-02 00:00:00-05:00,3,4,\r\n2024-01-03,,NaN,5e0\r\n\r\n",
    "unnamed.csv": ",Adj-Close:ABC, High :ABC,Dividends:ABC,Low\n2024-01-04,7,8,oops,oops\n2024-01-04,7,8,,\n",
}
BARS = {("ABC", "2024-01-02", None, None, 1.2346, None, 10.0), ("X-B", "2024-01-02", None, None, 4.0, 3.0, None),
        ("ABC", "2024-01-03", 5.0, None, None, None, None), ("ABC", "2024-01-04", None, 8.0, None, 7.0, None)}


def land(folder, files):
    for name, text in files.items():
        (folder / name).write_bytes(text if isinstance(text, bytes) else text.encode())
    return str(folder)


def test_files_with_different_headings_load_together(spark, tmp_path):
    bars = ingest_wide_files(spark, land(tmp_path, GOOD), str(tmp_path / "out")).bars
    rows = [(r.ticker, str(r.date), r.open, r.high, r.close, r.adjusted_close, r.volume) for r in bars.collect()]
    assert set(rows) == BARS and len(rows) == 5  # the repeated line counts twice


def test_a_file_that_cannot_be_read_is_skipped_with_a_reason(spark, tmp_path):
    damaged = gzip.compress(b"Date,Close:ABC\n" + b"2024-01-02,1\n" * 5000)[:60]
    bad = {"number.csv": "Date,Close:ABC\n2024-01-02,1\n2024-01-03,one\n", "date.csv": "Date,Close:ABC\n2024-02-30,1\n", "damaged.csv.gz": damaged,
           "heading.csv": "Date,Close:ABC", "other.csv": "a,b\n1,2\n", "adjusted.csv": "Date,Adj Close:ABC\n2024-01-02,1\n"}
    result = ingest_wide_files(spark, land(tmp_path, {**GOOD, **bad}), str(tmp_path / "out"))
    assert {r.file_name: r.reason for r in result.files.collect()} == {
        **dict.fromkeys(GOOD), "number.csv": "bad_number", "date.csv": "bad_date", "damaged.csv.gz": "unreadable",
        "heading.csv": "no_bars", "other.csv": "no_bars", "adjusted.csv": "no_bars"}
    assert result.bars.count() == 5


def test_a_folder_without_bars_fails(spark, tmp_path):
    with pytest.raises(NoUsableDownloads):
        ingest_wide_files(spark, land(tmp_path, {"a.csv": "Date\n2024-01-02\n"}), str(tmp_path / "out"))


def test_texts_of_files_are_parsed_where_they_are_read(spark, tmp_path):
    rows = wide_to_long(read_files(spark, land(tmp_path, GOOD)))
    assert rows.count() == 5
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
