"""Money and rate amounts. Amounts are handled at 4 decimals and rounded half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.schema import WORK_AMOUNT


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount4(c: str | Column) -> Column:
    """A numeric amount as DECIMAL(22,4); NULL when it does not fit."""
    return _col(c).try_cast(WORK_AMOUNT)


def _stripped(c: Column) -> Column:
    return F.translate(F.trim(c), "$,", "")


def text_amount4(c: str | Column) -> Column:
    """Amount text such as `` $1,234.50 ``: trimmed, ``$`` and ``,`` removed, as DECIMAL(22,4).

    Text that is still not a number gives NULL; see :func:`text_amount_is_bad`.
    """
    c = _col(c)
    s = _stripped(c)
    return F.when(s != "", s.try_cast(WORK_AMOUNT))


def text_amount_is_bad(c: str | Column) -> Column:
    """True when amount text is non-empty after cleaning yet not a number."""
    c = _col(c)
    s = _stripped(c)
    return (s != "") & s.try_cast(WORK_AMOUNT).isNull()


def money2(c: str | Column, scale: int = 2) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` on decimals)."""
    return F.round(_col(c), scale)
