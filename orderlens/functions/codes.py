"""Postal codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Five digits, optionally followed by a hyphen and four digits (ZIP+4).
POSTAL_PATTERN = r"^[0-9]{5}(-[0-9]{4})?\z"


def postal_text(c: str | Column) -> Column:
    """A numeric postal code as plain decimal text; lost leading zeros stay lost."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def padded_postal(text: Column, width: int = 5) -> Column:
    """Left-pad with zeros to ``width`` and cut to ``width`` (``12345-6789`` gives ``12345``)."""
    return F.lpad(text, width, "0")
