"""Per-ticker time-series window operators.

A ticker's rows ordered by date form its series; "previous" means the previous
stored row across any calendar gap, and every frame is counted in rows. All the
operators here partition by ticker and order by date, so a chain of them costs
one shuffle and one sort: Catalyst plans the stacked Window nodes over a single
exchange. A ticker's partition is bounded by its calendar (about 252 bars a
year), whatever the size of the universe.

Trailing means are computed from running sums: the mean of the last n rows is
(running sum now - running sum n rows ago) / rows in the frame. Decimal sums
are exact, so this equals the mean of the frame to the last digit, while each
row costs a constant amount of work instead of re-adding the whole frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.numeric import rounded_quotient
from ..schemas import PRICE


# Order of a ticker's rows: by date, and by close within a repeated date. The
# order of rows that share a date is open, so close breaks the tie; rows that
# share both are interchangeable in every frame computed here, which makes
# every value deterministic.
SERIES_ORDER = ("date", "close")


def series(order=SERIES_ORDER):
    """Each ticker's rows in date order."""
    return Window.partitionBy("ticker").orderBy(*order)


def running(order=SERIES_ORDER):
    """From the ticker's first row up to the current one."""
    return series(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing_frame(n: int, order=SERIES_ORDER):
    """The current row and up to n - 1 rows before it."""
    return series(order).rowsBetween(-(n - 1), Window.currentRow)


def with_running_totals(df: DataFrame, value: str, prefix: str) -> DataFrame:
    """Add the running sum and running non-null count of ``value`` per ticker."""
    return (df.withColumn(f"{prefix}_sum", F.sum(value).over(running()))
              .withColumn(f"{prefix}_cnt", F.count(value).over(running())))


def trailing_sum_count(prefix: str, n: int) -> tuple[Column, Column]:
    """Sum and non-null count of the trailing n-row frame from running totals."""
    s, c = F.col(f"{prefix}_sum"), F.col(f"{prefix}_cnt")
    lag_s = F.lag(s, n).over(series())
    lag_c = F.lag(c, n).over(series())
    frame_sum = s - F.coalesce(lag_s, F.lit(0))
    frame_cnt = c - F.coalesce(lag_c, F.lit(0))
    return frame_sum, frame_cnt


def with_trailing_totals(df: DataFrame, prefix: str, *sizes: int) -> DataFrame:
    """Add the sum and non-null count of each trailing frame from running totals, so that each is looked up once a row."""
    totals = {}
    for n in sizes:
        totals[f"{prefix}_sum_{n}"], totals[f"{prefix}_cnt_{n}"] = trailing_sum_count(prefix, n)
    return df.withColumns(totals)


def trailing_mean(prefix: str, n: int, places: int) -> Column:
    """Exact mean of the non-null values in the trailing n-row frame, rounded, from ``with_trailing_totals``."""
    return rounded_quotient(F.col(f"{prefix}_sum_{n}"), F.col(f"{prefix}_cnt_{n}"), places)


def previous(col: str, order=SERIES_ORDER) -> Column:
    return F.lag(col).over(series(order))


def first_in_series(col: str) -> Column:
    """The value on the ticker's first row, repeated on every row."""
    return F.first(col).over(running())


def moving_averages(fact: DataFrame, sizes: tuple[int, ...] = (7, 30, 90),
                    warmup: int = 30) -> DataFrame:
    """Simple moving averages of close over each size, plus the warm-up row count."""
    base = with_running_totals(fact.select("date", "ticker", "close"), "close", "c")
    out = with_trailing_totals(base, "c", *dict.fromkeys([*sizes, warmup])).select(
        "date", "ticker", "close",
        *[trailing_mean("c", n, 4).cast(PRICE).alias(f"sma_{n}d") for n in sizes],
        F.col(f"c_cnt_{warmup}").cast("long").alias(f"window_{warmup}d_rows"),
    )
    return out
