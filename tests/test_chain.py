"""From landed files to durable tables: landing, the chained refresh, replay restarts and split repair.

All bars and downloads built here are made up for the test.
"""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest

from pricemarts.operators.quality import DataQualityError
from pricemarts.plans import refresh as RF
from pricemarts.plans import repair
from pricemarts.schemas import CSV_LINES, PRICE_TABLE, VENDOR_BARS
from pricemarts.sources import landing, tables

from oracle import assert_same, oracle_sql

RUN_AT = dt.datetime(2025, 7, 1, 2, 0)


def _inputs(spark, d):
    return tables.vendor_bars(spark, d), tables.fetch_log(spark, d)


def test_landing_replaces_only_its_own_files(spark, tmp_path):
    folder = tmp_path / "landed"
    make = lambda rows: spark.createDataFrame(rows, CSV_LINES)
    landing.land_csv_lines(make([("^X.csv", 2, "b"), ("^X.csv", 1, "a"), ("A_B.csv", 1, "old"), ("A_B.csv", 2, "")]), str(folder))
    landing.land_csv_lines(make([("^X.csv", 1, "new")]), str(folder))
    assert sorted(p.name for p in folder.glob("*.csv")) == ["A_B.csv", "^X.csv"]
    assert (folder / "^X.csv").read_text() == "new\n"
    got = sorted(map(tuple, landing.read_csv_folder(spark, str(folder)).collect()))
    assert got == [("A_B.csv", 1, "old"), ("A_B.csv", 2, ""), ("^X.csv", 1, "new")]


def test_landing_leaves_nothing_beside_the_files(spark, tmp_path):
    lines = spark.range(600).selectExpr("concat('T', id % 300, '.csv') as file_name", "cast(id div 300 + 1 as int) as line_no", "cast(id as string) as line")
    landing.land_csv_lines(lines, str(tmp_path / "new"))
    assert {p.name: p.read_text() for p in (tmp_path / "new").iterdir()} == {f"T{i}.csv": f"{i}\n{i + 300}\n" for i in range(300)}


def test_landing_replaces_files_that_have_checksums(spark, tmp_path):
    (tmp_path / "A.csv").write_text("old\n")
    (tmp_path / ".A.csv.crc").write_bytes(b"crc\0\0\0\2\0" + bytes(4))  # made up for the test
    landing.land_csv_lines(spark.createDataFrame([("A.csv", 1, "new")], CSV_LINES), str(tmp_path))
    assert [tuple(r) for r in landing.read_csv_folder(spark, str(tmp_path)).collect()] == [("A.csv", 1, "new")]


def test_volume_style_follows_the_rows_of_the_file(spark):
    day = dt.date(2024, 1, 2)
    bars = spark.createDataFrame([(1, "AAA", day, 1.0, 1.0, 1.0, 1.0, None, 5.0), (2, "BBB", day, 1.0, 1.0, 1.0, 1.0, None, 5.0),
                                  (2, "BBB", day, 2.0, 1.0, 1.0, 1.0, None, None)], VENDOR_BARS)
    flags = spark.createDataFrame([(1, False, True), (2, False, True)], "fetch_id long, has_adj_close boolean, has_missing_volume boolean")
    lines = {r.line for r in landing.csv_lines(bars, flags).where("line_no > 1").collect()}
    assert lines == {"2024-01-02,1.0,1.0,1.0,1.0,5,AAA", "2024-01-02,1.0,1.0,1.0,1.0,5.0,BBB", "2024-01-02,2.0,1.0,1.0,1.0,,BBB"}


def test_refresh_through_files_equals_the_direct_one(spark, sf0001, tmp_path):
    vendor, log = _inputs(spark, sf0001)
    arguments = dict(now=RUN_AT, landing_dir=str(tmp_path / "landed"))
    with pytest.raises(DataQualityError):  # the stored history has gaps that the checks report
        RF.refresh_from_landed_csvs(spark, tables.price_history(spark, sf0001), vendor, log, tables.watchlist(spark, sf0001), **arguments)
    other = spark.newSession()  # tables outlast the session that wrote them
    assert_same(tables.current_prices(other), sf0001, oracle_sql("daily_refresh"))
    assert other.table("mart_volatility").count() > 0
    assert not [t.name for t in other.catalog.listTables() if t.name.startswith("fact_stock_prices_")]
    again = RF.refresh_from_landed_csvs(spark, tables.current_prices(spark), vendor, log, tables.watchlist(spark, sf0001),
                                        strict=False, **arguments).table
    assert_same(again, sf0001, oracle_sql("daily_refresh"))


def _bars(spark, rows):
    dec = lambda v: None if v is None else Decimal(str(v)).quantize(Decimal("0.0001"))
    return spark.createDataFrame([(dt.date(2024, 1, day), ticker, dec(o), dec(c), dec(c), dec(c), None, volume, dt.datetime(2024, 2, load))
                                  for ticker, day, o, c, volume, load in rows], PRICE_TABLE)


def test_split_repair(spark):
    stored = _bars(spark, [
        ("TWO", 1, 40, 40.0001, 100, 1), ("TWO", 2, None, None, 7, 1), ("TWO", 3, 20, 20.5, None, 2), ("TWO", 4, 61, 61, 9, 3),
        ("SAME", 1, 40, 40, 100, 1), ("SAME", 2, 20, 20, 100, 1),                         # one load: a real fall
        ("NEAR", 1, 107, 107, 1, 1), ("NEAR", 2, 50, 50, 1, 2),                           # 2.14 is not within 5 % of 2
        ("HUGE", 1, 10, 10, 2**62, 1), ("HUGE", 2, 1, 1, 1, 2),                           # the volume would not fit
        ("ZERO", 1, 1, 30, 3, 1), ("ZERO", 2, 0, 10, 3, 2)])
    marked = repair.with_seams(stored)
    got = {(r.ticker, r.date.day): (r.close, r.volume) for r in repair.rescale(marked).collect()}
    D = Decimal
    assert got[("TWO", 4)] == (D("61.0000"), 9)
    assert got[("TWO", 3)] == (D("61.5000"), None)            # earlier prices are a third of the later ones
    assert got[("TWO", 1)] == (D("60.0002"), 67)              # 40.0001 / 2 * 3 and 100 * 2 / 3
    assert got[("TWO", 2)] == (None, 5)
    assert got[("ZERO", 1)] == (D("10.0000"), 9)
    untouched = {(r.ticker, r.date.day): (r.close, r.volume) for r in stored.collect() if r.ticker in ("SAME", "NEAR", "HUGE")}
    assert {k: got[k] for k in untouched} == untouched and len(got) == stored.count()
    assert {(r.ticker, r.from_date.day, round(r.divisor, 3)) for r in repair.seams(marked).collect()} == {
        ("TWO", 3, 2.0), ("TWO", 4, 0.333), ("HUGE", 2, 10.0), ("ZERO", 2, 3.0)}
    listed = repair.repaired_seams(marked, repair.rescale(marked)).collect()
    assert sorted((r.ticker, r.from_date.day) for r in listed) == [("TWO", 3), ("TWO", 4), ("ZERO", 2)]
