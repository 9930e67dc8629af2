"""Majority-vote lookup maps (one canonical value per key)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def vote_counts(df: DataFrame, key: str, value: str) -> DataFrame:
    """``_votes``: rows per pair of ``key`` and ``value``. Rows where either is NULL do not vote."""
    return df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_votes"))


def most_voted(votes: DataFrame, key: str, value: str, out_value: str) -> DataFrame:
    """For each ``key``, the ``value`` with most ``_votes``; ties go to the smallest value."""
    best = Window.partitionBy(key).orderBy(F.desc("_votes"), F.asc(value))
    return (
        votes.withColumn("_rank", F.row_number().over(best))
        .where(F.col("_rank") == 1)
        .select(key, F.col(value).alias(out_value))
    )


def canonical_map(df: DataFrame, key: str, value: str, out_value: str) -> DataFrame:
    """For each non-NULL ``key``, the ``value`` seen on most rows; ties go to the smallest value.

    Votes are first counted per (key, value) pair, which the partial aggregation combines
    map-side, so the ranking window only sees distinct pairs (a catalogue-sized table, not the
    line table).
    """
    return most_voted(vote_counts(df, key, value), key, value, out_value)
