"""Numeric column expressions.

Two rounding rules are in play. Vendor floats are rounded the way NumPy rounds
(scale, round half to even, unscale), which ``rint`` reproduces exactly. The
SQL models round exact decimals half away from zero, which is what Spark's
``round`` does on decimals. Integer literals keep decimal arithmetic exact: a
Python float literal would silently turn a decimal expression into a double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, functions as F

from ..schemas import PRICE


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_float(c: Column | str) -> Column:
    """True where a double is null or NaN."""
    c = col_of(c)
    return c.isNull() | F.isnan(c)


def round_vendor(c: Column | str, places: int = 4) -> Column:
    """Round a vendor float to ``places`` decimals, half to even; NaN becomes null."""
    c = col_of(c)
    scale = float(10 ** places)
    return F.when(missing_float(c), F.lit(None).cast("double")).otherwise(F.rint(c * scale) / scale)


def to_price(c: Column | str) -> Column:
    """A double or text value as the stored price type decimal(14,4); null if it does not fit."""
    return col_of(c).try_cast(PRICE)


def rounded_quotient(value: Column, by: Column, places: int, times: int = 1, where: Column | None = None) -> Column:
    """value * times / by rounded half away from zero, as exact decimals give it; null unless ``where`` holds.

    Dividing long decimals is slow. A quotient of doubles settles how most rows round;
    only rows close to half of the last place, or of more than eleven digits, are divided exactly.
    """
    where = by != 0 if where is None else where
    last_places = F.try_divide(value.cast("double") * F.lit(float(times * 10 ** places)), by.cast("double"))
    nearest = F.rint(last_places)
    settled = (F.abs(last_places) < 99_999_999_999) & (F.abs(last_places - nearest) < 0.499)
    return (F.when(where & settled, nearest.cast("long").cast("decimal(11,0)") * F.lit(Decimal(1).scaleb(-places)))
             .when(where, F.round(value * F.lit(times) / by, places)))


def pct_change(new: Column | str, base: Column | str, places: int) -> Column:
    """(new - base) * 100 / base rounded half away from zero; null unless base > 0."""
    new, base = col_of(new), col_of(base)
    return rounded_quotient(new - base, base, places, 100, base > 0)


def rebased(value: Column | str, anchor: Column | str, places: int = 4) -> Column:
    """value * 100 / anchor rounded half away from zero; null for a zero anchor."""
    return rounded_quotient(col_of(value), col_of(anchor), places, 100)


def change_from(value: Column | str, anchor: Column | str, places: int = 4) -> Column:
    """(value - anchor) * 100 / anchor rounded on its own; null for a zero anchor."""
    value, anchor = col_of(value), col_of(anchor)
    return rounded_quotient(value - anchor, anchor, places, 100)


def exact_ratio(value: Column | str, anchor: Column | str) -> Column:
    """value / anchor as an exact decimal quotient; null for a zero anchor."""
    value, anchor = col_of(value), col_of(anchor)
    return F.when(anchor != 0, value / anchor)
