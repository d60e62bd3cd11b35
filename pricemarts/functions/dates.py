"""Date parsing expressions.

All parsing is strict: a value either names a real calendar day in one of the
accepted layouts or yields null. Nulls feed the reject and usability rules,
so nothing is guessed per row.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

ISO_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def iso_prefix_date(text: Column) -> Column:
    """The calendar day in the first ten characters (YYYY-MM-DD), time and offset ignored.

    ``2024-01-02 23:30:00-05:00`` is 2 January: the local calendar day is kept
    instead of converting the instant to UTC.
    """
    return F.when(text.rlike(ISO_PREFIX), F.substring(text, 1, 10).try_cast("date"))


def csv_date(text: Column) -> Column:
    """A landed CSV date: YYYY-MM-DD with optional trailing text, or MM/DD/YYYY."""
    return (F.when(text.rlike(ISO_PREFIX), F.substring(text, 1, 10).try_cast("date"))
            .when(text.rlike(US_DATE), F.try_to_date(text, "MM/dd/yyyy")))

