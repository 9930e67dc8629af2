"""Readers and writers."""

from orderlens.sources.tables import line_feed, order_rows, read_table, report_slices

__all__ = ["line_feed", "order_rows", "read_table", "report_slices"]
