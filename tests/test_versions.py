"""Versions of single bars; all downloads are made up for the test."""

import datetime as dt

from pricemarts.plans.versions import bar_versions
from pricemarts.schemas import VENDOR_BARS


def test_versions_follow_the_values_in_time_order(spark):
    day, at = dt.date(2024, 1, 2), lambda hour: dt.datetime(2024, 2, 1, hour)
    row = lambda fetch, close, volume=1.0: (fetch, "AAA", day, None, None, None, close, None, volume)
    rows = [row(1, 5.0), row(2, 5.0), row(2, 5.0), row(3, 6.0), row(4, 5.0, None), row(5, 5.0), row(6, 7.0), row(6, 8.0), row(7, 9.0), row(8, 5.0), row(9, None)]
    hours = {1: 1, 2: 2, 3: 4, 4: 3, 5: 5, 6: 6, 7: 7, 8: 7, 9: 8}  # 3 and 4 landed out of order, 7 and 8 were fetched together
    dl = spark.createDataFrame([(i, at(h)) for i, h in hours.items()], "fetch_id long, fetched_at timestamp")
    got = sorted(map(tuple, bar_versions(spark.createDataFrame(rows, VENDOR_BARS), dl).select("valid_from", "valid_to", "close", "volume", "downloads").collect()))
    assert got == [(at(1), at(3), 5.0, 1.0, 2), (at(3), at(4), 5.0, None, 1), (at(4), at(5), 6.0, 1.0, 1), (at(5), None, 5.0, 1.0, 2)]
