"""Month/day/year text dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or two digits for month and day, four for the year; nothing else.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mdy(c: str | Column) -> Column:
    """Parse ``M/d/yyyy`` text to a date; NULL for NULL, other shapes and impossible days."""
    c = _col(c)
    return F.when(c.rlike(MDY_PATTERN), F.try_to_date(c, "M/d/yyyy"))


def bad_mdy(c: str | Column) -> Column:
    """True when the text is present but is not a valid ``M/d/yyyy`` date."""
    c = _col(c)
    return c.isNotNull() & parse_mdy(c).isNull()


def year_month(d: str | Column) -> Column:
    """``yyyy-MM`` label of a date."""
    return F.date_format(_col(d), "yyyy-MM")
