"""Streams end where the batch jobs end, whatever the arrival order and restarts."""

import datetime as dt
import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from pricemarts.operators import standardise as S
from pricemarts.operators.upsert import upsert
from pricemarts.plans import load as L
from pricemarts.plans import marts as M
from pricemarts.plans import refresh as RF
from pricemarts.schemas import CSV_LINES, FETCH_LOG, RAW_VENDOR_BARS, empty_price_table
from pricemarts.sources import tables
from pricemarts.streaming import csv_load, status
from pricemarts.streaming import vendor as V


def land(table, folder, name, pieces):
    """Write ``pieces`` (row index arrays) as separate files, oldest first."""
    os.makedirs(folder, exist_ok=True)
    for k, idx in enumerate(pieces):
        pq.write_table(table.take(idx), f"{folder}/{name}_{k:03d}.parquet")
        time.sleep(0.01)


def shuffled_pieces(n, parts):
    """Interleaved slices, last slice first: downloads split across files and landing late."""
    return [list(range(k, n, parts)) for k in reversed(range(parts))]


def same_rows(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def vendor_files(sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    table = pq.read_table(f"{sf0001}/vendor_bars.parquet")
    pieces = shuffled_pieces(table.num_rows, 6)
    return folder, table, pieces


def test_standardise_stream_equals_batch(spark, sf0001, vendor_files, tmp_path):
    folder, table, pieces = vendor_files
    land(table, folder + "/std", "vendor_bars", pieces)
    log = tables.fetch_log(spark, sf0001)
    state = V.VendorState(str(tmp_path / "state"))
    source = V.read_vendor_stream(spark, folder + "/std", glob="vendor_bars*.parquet", files_per_batch=2)
    got = V.run_standardise_stream(spark, source, log, state)
    vendor = tables.vendor_bars(spark, sf0001)
    same_rows(got, S.usable_bars(vendor, S.downloads(vendor, log)))


def test_merge_stream_with_restart_equals_replay(spark, sf0001, vendor_files, tmp_path):
    folder, table, pieces = vendor_files
    landing = folder + "/merge"
    log = tables.fetch_log(spark, sf0001)
    stored = tables.price_history(spark, sf0001)
    state = V.VendorState(str(tmp_path / "state"))
    # First half lands and is processed; the rest lands later and the stream restarts.
    land(table, landing, "vendor_bars_a", pieces[:3])
    source = V.read_vendor_stream(spark, landing, glob="vendor_bars*.parquet", files_per_batch=1)
    V.run_merge_stream(spark, source, log, stored, state)
    land(table, landing, "vendor_bars_b", pieces[3:])
    source = V.read_vendor_stream(spark, landing, glob="vendor_bars*.parquet", files_per_batch=1)
    got = V.run_merge_stream(spark, source, log, stored, state)
    vendor = tables.vendor_bars(spark, sf0001)
    want = upsert(stored, RF.replay_winners(vendor, S.downloads(vendor, log)))
    same_rows(got, want)
    fact = M.fact_stock_prices(M.stg_stock_prices(want))
    same_rows(V.current_mart(spark, state, "mart_moving_averages"), M.mart_moving_averages(fact))
    same_rows(V.current_mart(spark, state, "mart_volatility"), M.mart_volatility(fact))


def test_fetch_status_stream(spark, sf0001, tmp_path):
    table = pq.read_table(f"{sf0001}/fetch_log.parquet")
    landing = str(tmp_path / "log")
    land(table, landing, "fetch_log", shuffled_pieces(table.num_rows, 3))
    source = status.read_fetch_log_stream(spark, landing, glob="fetch_log*.parquet", files_per_batch=1)
    got = status.run_fetch_status_stream(spark, source, str(tmp_path / "state"))
    same_rows(got, status.fetch_tally(tables.fetch_log(spark, sf0001)))


def test_csv_stream_equals_batch_load(spark, sf0001, tmp_path):
    table = pq.read_table(f"{sf0001}/csv_lines.parquet")
    # Lines of one file land in different batches, and headers after their data.
    order = pc.sort_indices(table, sort_keys=[("line_no", "descending")]).to_pylist()
    landing = str(tmp_path / "lines")
    land(table, landing, "csv_lines", [order[k::4] for k in range(4)])
    stored = tables.price_history(spark, sf0001)
    source = csv_load.read_csv_line_stream(spark, landing, glob="csv_lines*.parquet", files_per_batch=1)
    state = str(tmp_path / "state")
    got = csv_load.run_csv_load_stream(spark, source, stored, state)
    batch = L.load_price_csvs(spark, tables.csv_lines(spark, sf0001), stored)
    same_rows(got.drop("ingested_at"), batch.table.drop("ingested_at"))
    same_rows(csv_load.current_rejects(spark, state), batch.rejects)


def test_streams_read_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    from pricemarts.streaming import jobs
    for name in ("vendor_bars", "fetch_log"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.run_stream_standardise_vendor_bars(spark, str(tmp_path)).count() == jobs.run_stream_standardise_vendor_bars(spark, sf0001).count() > 0


def test_bars_that_land_before_their_log_entry(spark, sf0001, tmp_path):
    table = pq.read_table(f"{sf0001}/vendor_bars.parquet")
    land(table, str(tmp_path / "bars"), "vendor_bars", [list(range(table.num_rows))])
    log, stored = tables.fetch_log(spark, sf0001), tables.price_history(spark, sf0001)
    late = log.where("status = 'ok'").orderBy("fetched_at").first().fetch_id
    state = V.VendorState(str(tmp_path / "state"))
    run = lambda known: V.run_merge_stream(spark, V.read_vendor_stream(spark, str(tmp_path / "bars")), known, stored, state)
    run(log.where(f"fetch_id != {late}"))
    got = run(log)  # no new bars, only the entry
    vendor = tables.vendor_bars(spark, sf0001)
    same_rows(got, upsert(stored, RF.replay_winners(vendor, S.downloads(vendor, log))))
    same_rows(V.standardised_so_far(spark, log, state), S.usable_bars(vendor, S.downloads(vendor, log)))


@pytest.mark.parametrize("stop_at", ["table", "mart_tickers"])
def test_a_stop_inside_the_first_batch_loses_nothing(spark, sf0001, tmp_path, monkeypatch, stop_at):
    log, stored = tables.fetch_log(spark, sf0001), tables.price_history(spark, sf0001)
    vendor = tables.vendor_bars(spark, sf0001).where("upper(symbol) < 'M'")
    state = V.VendorState(str(tmp_path / "state"))
    write = V.E.Epoch.write

    def stopping(self, output, df):
        if output == stop_at:
            raise RuntimeError("stopped for the test")
        return write(self, output, df)

    monkeypatch.setattr(V.E.Epoch, "write", stopping)
    with pytest.raises(RuntimeError):
        V.merge_batch(vendor, 0, log, stored, state)
    monkeypatch.setattr(V.E.Epoch, "write", write)
    V.merge_batch(vendor, 0, log, stored, state)
    V.merge_batch(vendor, 0, log, stored, state)  # a replay of a finished batch
    want = upsert(stored, RF.replay_winners(vendor, S.downloads(vendor, log)))
    same_rows(V.current_table(spark, stored, state), want)
    same_rows(V.current_mart(spark, state, "mart_volatility"), M.mart_volatility(M.fact_stock_prices(M.stg_stock_prices(want))))


def test_csv_stream_keeps_the_time_of_unchanged_winners(spark, make_prices, tmp_path):
    """File contents are made up for the test."""
    lines = lambda name, close: spark.createDataFrame([(name, 1, "date,ticker,close"), (name, 2, f"2024-01-02,AAA,{close}")], CSV_LINES)
    first, second, third = (dt.datetime(2025, 7, d) for d in (1, 2, 3))
    state, start = str(tmp_path), make_prices([("ZZZ", "2024-01-02", 5, 5, 5, 5)])
    stamps = []
    for k, (batch, now) in enumerate([(lines("m.csv", 3), first), (lines("a.csv", 4), second), (lines("z.csv", 3), third)]):
        csv_load.load_batch(batch, k, state, now)
        row = csv_load.current_table(spark, start, state).where("ticker = 'AAA'").first()
        stamps.append((int(row.close), row.ingested_at))
    assert stamps == [(3, first), (3, first), (3, third)]


def test_steps_read_what_they_receive_and_outputs_are_compacted(spark, tmp_path, monkeypatch):
    """Downloads are made up for the test: each day's covers all days so far, and one is spoiled in the end."""
    monkeypatch.setattr(V.E, "COMPACT_AFTER", 2)
    days = [dt.date(2024, 1, d) for d in range(1, 8)]
    log = spark.createDataFrame([(k, "AAA", days[0], days[-1], dt.datetime(2024, 2, k), "ok", None) for k in range(1, 8)], FETCH_LOG)
    bar = lambda k, day: (k, "AAA", str(day), float(k), float(k), float(k), float(k), None, 1.0)
    state, read = V.VendorState(str(tmp_path)), []
    read_paths = V.E.read_paths

    def counting(spark, paths, schema):
        read.extend(p for p in paths if "/candidates" in p or "/table" in p)
        return read_paths(spark, paths, schema)

    monkeypatch.setattr(V.E, "read_paths", counting)
    stored, rows = empty_price_table(spark), []
    for k in range(1, 8):
        batch = [bar(k, d) for d in days[:3]] + [bar(1, days[5])] * (k == 7)  # the last one also brings a late row of the first
        rows += batch
        read.clear()
        V.merge_batch(spark.createDataFrame(batch, RAW_VENDOR_BARS), k, log, stored, state, refresh_marts=k > 4)
        assert len(set(read)) <= 7
    vendor = spark.createDataFrame(rows, RAW_VENDOR_BARS)
    same_rows(V.current_table(spark, stored, state), RF.replay_winners(vendor, S.downloads(vendor, log)).select(stored.columns))
    spoiled = (7, "AAA", "no date", 1.0, 1.0, 1.0, 1.0, None, 1.0)
    V.merge_batch(spark.createDataFrame([spoiled], RAW_VENDOR_BARS), 8, log, stored, state)
    assert {(r.date, int(r.close)) for r in V.current_table(spark, stored, state).collect()} == {(days[0], 6), (days[1], 6), (days[2], 6), (days[5], 1)}
    assert V.current_mart(spark, state, "mart_volatility").count() == 3


def test_checks_read_the_merged_table_and_do_not_merge_it_anew(spark, tmp_path):
    """The downloads are made up for the test."""
    from pricemarts.streaming import jobs
    days = [dt.date(2024, 1, d) for d in range(1, 4)]
    bars = [(1, "AAA", str(day), 1.0, 1.0, 1.0, 2.0, None, 1.0) for day in days]
    inputs = {"vendor_bars": spark.createDataFrame(bars, RAW_VENDOR_BARS), "price_history": empty_price_table(spark),
              "fetch_log": spark.createDataFrame([(1, "AAA", days[0], days[-1], dt.datetime(2024, 2, 1), "ok", None)], FETCH_LOG),
              "watchlist": spark.createDataFrame([("BBB",)], "ticker string")}
    for name, rows in inputs.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    report = jobs.run_stream_quality_checks(spark, str(tmp_path))
    assert [(r.relation, r.check_name, r.failures) for r in report.where("not passed").collect()] == [
        (relation, "accepted_values", 1) for relation in ("raw", "stg_stock_prices", "fact_stock_prices")]
    assert report.count() == 23
    assert not [path for path in report.inputFiles() if "/epochs/" in path and "/table/" in path]
