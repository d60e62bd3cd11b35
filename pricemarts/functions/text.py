"""String expressions: ticker normalisation, header names and number formatting."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F


def normalise_ticker(c: Column) -> Column:
    """Trim surrounding spaces, then upper-case (' abcd ' and 'ABCD' become equal)."""
    return F.upper(F.trim(c))


def file_key(ticker: Column) -> Column:
    """The per-ticker file stem: every '-' becomes '_' (BRK-B is stored as BRK_B)."""
    return F.translate(ticker, "-", "_")


def unique_file_key(ticker: Column) -> Column:
    """Like ``file_key``, but no two tickers share a stem: '_', '/' and '%' themselves are escaped."""
    escaped = ticker
    for character, code in (("%", "%25"), ("_", "%5F"), ("/", "%2F")):
        escaped = F.replace(escaped, F.lit(character), F.lit(code))
    return file_key(escaped)


def header_name(name: Column) -> Column:
    """Header cell to column name: trim, lower-case, spaces and hyphens to '_'."""
    return F.translate(F.lower(F.trim(name)), " -", "__")


def plain_decimal(value: Column, max_places: int = 4) -> Column:
    """A double with at most ``max_places`` decimals as the shortest plain decimal text.

    The text keeps at least one fraction digit (12.5, 7.0), never uses an exponent,
    and reads back as the same double. Values rounded to four places have a
    shortest form of at most four places, so going through decimal(38, 4) is exact.
    Only zeros behind the first fraction digit are cut, so the text is made once a value.
    """
    text = value.cast(f"decimal(38,{max_places})").cast("string")
    return F.regexp_replace(text, rf"(?<=\.[0-9]{{1,{max_places}}})0+$", "")


def whole_number(value: Column) -> Column:
    """A whole-valued double as integer text (no '.0')."""
    return value.cast("long").cast("string")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, also where ``use`` needs it for every element of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)
