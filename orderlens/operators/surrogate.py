"""Dense surrogate keys without a single-partition window over the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


BUCKETS = 64  # fixed: the numbering must not depend on session settings


def hash_bucket(columns: list[str], buckets: int = BUCKETS) -> Column:
    """The hash bucket of a row's ``columns`` in the numbering."""
    return (F.pmod(F.xxhash64(*columns), F.lit(buckets)) if columns else F.lit(0)).cast("int")


def bucket_offsets(counts: DataFrame, lead: str) -> DataFrame:
    """``_offset``: the ``_rows`` of all buckets before each one, by ``lead`` and ``_bucket``."""
    before = Window.orderBy(lead, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(lead, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))


def add_surrogate_key(
    df: DataFrame, order_by: list[str], name: str = "id", buckets: int = BUCKETS
) -> DataFrame:
    """Number rows 1..n, densely and deterministically.

    ``order_by`` must be non-NULL and unique per row. Rows are numbered in order of the
    first column, then a hash bucket of the others, then the others. Splitting each
    value of the first column (a date, say) into ``buckets`` hash buckets keeps a hot
    value from landing in one task: the numbering window is partitioned by
    (first column, bucket). A small table of row counts per (first column, bucket) gives
    each window its starting offset; only that table is ordered as a whole.

    The result does not depend on how the input is partitioned, so a rerun or a
    recomputed partition gives every row the same key.
    """
    # enough buckets to split a hot date over many tasks, few enough that the offset
    # table (distinct first-column values x buckets) stays small
    lead, rest = order_by[0], order_by[1:]
    bucketed = df.withColumn("_bucket", hash_bucket(rest, buckets))
    within = Window.partitionBy(lead, "_bucket").orderBy(*rest) if rest else Window.partitionBy(lead, "_bucket").orderBy(lead)
    numbered = bucketed.withColumn("_pos", F.row_number().over(within))
    counts = bucketed.groupBy(lead, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        numbered.join(bucket_offsets(counts, lead), [lead, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("long"))
        .drop("_bucket", "_pos", "_offset")
    )
