"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from orderlens.functions.amounts import amount4, money2, text_amount4, text_amount_is_bad
from orderlens.functions.codes import POSTAL_PATTERN, padded_postal, postal_text
from orderlens.functions.dates import MDY_PATTERN, bad_mdy, parse_mdy, year_month
from orderlens.functions.ratios import growth, line_margin, ratio

__all__ = [
    "amount4", "money2", "text_amount4", "text_amount_is_bad", "POSTAL_PATTERN",
    "padded_postal", "postal_text", "MDY_PATTERN", "bad_mdy", "parse_mdy", "year_month",
    "growth", "line_margin", "ratio",
]
