"""A refresh reads new files and those that hold the downloads it merges. All downloads are made up for the tests."""

import datetime as dt

from pricemarts.plans import refresh as RF
from pricemarts.schemas import FETCH_LOG, RAW_VENDOR_BARS
from pricemarts.sources import download_index

AS_OF = dt.date(2025, 7, 1)


def test_later_refreshes_skip_files_they_do_not_need(spark, tmp_path):
    landed, index = tmp_path / "landed", str(tmp_path / "index")
    watchlist = spark.createDataFrame([("AAA",), ("BBB",)], "ticker string")
    log = []

    def land(fetch_id, symbol, close, part=0):
        if not part:
            log.append((fetch_id, symbol, dt.date(2024, 7, 1), AS_OF, dt.datetime(2025, 7, 1, fetch_id), "ok", None))
        rows = [(fetch_id, symbol, f"2025-01-0{part + 2}", close, close, close, close, None, 1.0)]
        spark.createDataFrame(rows, RAW_VENDOR_BARS).coalesce(1).write.mode("append").parquet(str(landed))

    def refresh():
        vendor = spark.read.schema(RAW_VENDOR_BARS).parquet(str(landed))
        table = RF.refresh(spark, None, vendor, spark.createDataFrame(log, FETCH_LOG), watchlist, as_of=AS_OF, strict=False, index_dir=index).table
        return {(r.ticker, r.date.day): float(r.close) for r in table.collect()}

    land(1, "AAA", 1.0)
    files = set(landed.glob("*.parquet"))
    land(2, "BBB", 2.0)
    assert refresh() == {("AAA", 2): 1.0, ("BBB", 2): 2.0}
    land(3, "AAA", 3.0)
    for file in files:  # made by this test; reading it again would fail
        file.write_bytes(b"no longer a table")
        file.with_name(f".{file.name}.crc").unlink()
    assert refresh() == {("AAA", 2): 3.0, ("BBB", 2): 2.0}
    land(3, "AAA", 4.0, part=1)  # more rows of a known download
    assert refresh() == {("AAA", 2): 3.0, ("AAA", 3): 4.0, ("BBB", 2): 2.0}
    vendor = spark.read.schema(RAW_VENDOR_BARS).parquet(str(landed))
    assert download_index.update(vendor, index).count() == 4
