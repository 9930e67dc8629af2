"""Ratios and growth rates as doubles, NULL instead of a division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double; NULL when either is NULL or ``den`` is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def growth(cur: str | Column, prior: str | Column) -> Column:
    """``(cur - prior) / |prior|`` as double; NULL when prior is NULL or 0.

    Dividing by the absolute base makes a shrinking loss read as growth.
    """
    cur, prior = _col(cur), _col(prior)
    return F.try_divide((cur - prior).cast("double"), F.abs(prior).cast("double"))


def number(c: str | Column) -> Column:
    """The value, or NULL where it is NaN: what is not a number counts as missing."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def line_margin(profit: str | Column = "profit", sales: str | Column = "sales") -> Column:
    """Profit over sales of one line, NULL at zero sales and where either is not a number."""
    return ratio(number(profit), number(sales))
