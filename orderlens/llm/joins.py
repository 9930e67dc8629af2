"""Joins of whole texts with small tables."""

from orderlens.operators.joins import BROADCAST_ROWS, small_side

__all__ = ["BROADCAST_ROWS", "small_side"]
