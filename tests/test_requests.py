"""Downloads that cannot be stored, and the ranges that still have to be requested. All downloads are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import SparkSession

from pricemarts.operators import standardise as S
from pricemarts.plans import refresh as RF
from pricemarts.plans import requests as R
from pricemarts.schemas import FETCH_LOG, RAW_VENDOR_BARS
from pricemarts.sources import tables

from oracle import assert_same, oracle_sql

AS_OF = dt.date(2025, 7, 1)
NAN = float("nan")


def downloads(spark, made):
    """Vendor rows and log from {fetch_id: (symbol, start, end, status, [rows of bar_date, close, adj_close, volume])}."""
    log = [(i, s, a, b, dt.datetime(2025, 6, 1, i), status, None) for i, (s, a, b, status, _) in made.items()]
    bars = [(i, m[0], day, None, None, None, close, adjusted, volume) for i, m in made.items() for day, close, adjusted, volume in m[4]]
    return spark.createDataFrame(bars, RAW_VENDOR_BARS), spark.createDataFrame(log, FETCH_LOG)


def day(text):
    return dt.date.fromisoformat(text)


def test_one_bad_value_rejects_its_own_download_only(spark, tmp_path):
    year = (day("2024-07-01"), AS_OF)
    good = ("2025-01-02", 5.0, None, 7.0)
    vendor, log = downloads(spark, {
        1: ("aaa", *year, "ok", [good]), 2: ("AAA", *year, "ok", [good, ("2025-01-03", 2e10, None, 1.0)]),
        3: ("BBB", *year, "ok", [("2025-01-02", 9999999999.9999, None, NAN)]), 4: ("CCC", *year, "ok", [("2025-01-02", 1.0, float("inf"), 1.0)]),
        5: ("DDD", *year, "ok", [("2025-01-02", 1.0, None, 2.0**63)]), 6: ("LONGTICKER1", *year, "ok", [good]), 7: ("EEE", *year, "ok", [("2025-01-02", NAN, 2e10, None)]),
        8: ("FFF", *year, "ok", [("2025-02-30", 2e10, None, 1.0)]), 9: ("GGG", *year, "error", []), 10: ("BBB", *year, "ok", [good, ("2025-01-03", NAN, 2e10, NAN)])})
    dl = S.downloads(vendor, log)
    rejected = R.rejected_downloads(dl)
    assert {r.fetch_id: (r.reason, r.bars) for r in rejected.collect()} == {
        2: ("too_large", 2), 4: ("too_large", 1), 5: ("too_large", 1), 6: ("ticker_too_long", 1), 7: ("no_bars", 1), 8: ("bad_date", 1), 9: ("failed", 0)}
    aside = R.quarantine(vendor, rejected, str(tmp_path / "quarantine"))
    assert {(r.fetch_id, r.reason) for r in aside.collect()} == {(2, "too_large"), (4, "too_large"), (5, "too_large"), (6, "ticker_too_long"), (7, "no_bars"), (8, "bad_date")}
    listed = spark.createDataFrame([(t,) for t in ("AAA", "BBB", "CCC", "DDD")], "ticker string")
    batch = RF.refresh_batch(vendor, dl, listed, AS_OF, 1)
    assert {(r.ticker, float(r.close), r.volume) for r in batch.collect()} == {("AAA", 5.0, 7), ("BBB", 5.0, 7)}
    assert {r.ticker for r in RF.replay_winners(vendor, dl).collect()} == {"AAA", "BBB"}


def test_backfills_cover_what_no_stored_download_does(spark):
    bar = [("2025-01-02", 5.0, None, 7.0)]
    made = {1: ("aaa", day("2024-08-01"), day("2024-10-01"), "ok", bar), 2: ("AAA", day("2024-08-10"), day("2024-09-01"), "ok", bar),  # nested
            3: ("AAA", day("2024-10-01"), day("2025-01-01"), "ok", bar), 4: ("AAA", day("2025-06-30"), day("2025-09-01"), "ok", bar),
            5: ("BBB", day("2020-01-01"), AS_OF, "error", []), 6: ("CCC", day("2019-01-01"), AS_OF, "ok", bar), 7: ("AAA", day("2020-01-01"), day("2021-01-01"), "ok", bar)}
    watchlist = spark.createDataFrame([("AAA", 1), ("BBB", 2), ("CCC", 5), ("DDD", 1)], "ticker string, history_years int")
    plan = lambda made: sorted(map(tuple, R.plan_backfills(watchlist, S.downloads(*downloads(spark, made)), AS_OF).collect()))
    found = plan(made)
    assert found == [("AAA", day("2024-07-01"), day("2024-08-01"), 31), ("AAA", day("2025-01-01"), day("2025-06-30"), 180),
                     ("BBB", day("2023-07-02"), AS_OF, 730), ("DDD", day("2024-07-01"), AS_OF, 365)]
    made |= {10 + n: (ticker, start, end, "ok", bar) for n, (ticker, start, end, _) in enumerate(found)}
    assert plan(made) == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["rejected_downloads", "plan_backfills"])
def test_matches_oracle(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    assert_same(getattr(R, f"run_{name}")(spark, folder), folder, oracle_sql(name))


@pytest.mark.parametrize("bucketed", [False, True])
def test_a_stop_while_naming_leaves_a_whole_table(spark, tmp_path, monkeypatch, bucketed):
    name, run = f"named_{bucketed}".lower(), SparkSession.sql

    def publish(rows, version):
        path, df = str(tmp_path / version), spark.range(rows)
        if bucketed:
            tables.replace_table(df, path, name, ["id"], "id", 2)
        else:
            df.write.parquet(path)
            tables.name_table(spark, path, name)

    publish(1, "first")
    for stop in range(5):
        calls = iter(range(9))

        def stopping(session, *args, **kwargs):
            if next(calls) == stop:
                raise InterruptedError
            return run(session, *args, **kwargs)

        monkeypatch.setattr(SparkSession, "sql", stopping)
        try:
            publish(2 + stop, f"next{stop}")
        except InterruptedError:
            pass
        monkeypatch.setattr(SparkSession, "sql", run)
        assert spark.table(name).count() in (1, 1 + stop, 2 + stop)
    publish(9, "last")
    assert spark.table(name).count() == 9
    spark.sql(f"DROP TABLE {name}")
