"""Functional-dependency checks: keys that map to more than one value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.joins import small_side
from orderlens.session import stage


def joined_values(values: Column, sep: str = " | ") -> Column:
    """Distinct values sorted by code point and joined; NULL when there are none."""
    s = F.array_sort(values)
    return F.when(F.size(s) > 0, F.array_join(s, sep))


def rows_of_mixed_keys(df: DataFrame, keys: list[str], dependents: list[str]) -> DataFrame:
    """The rows whose key has more than one value in a dependent column, and few others.

    For tables with about as many keys as rows. Keys and values are compared by their hashes, so a
    task holds a few numbers per key instead of every distinct row with its texts.
    """
    key = F.xxhash64(*keys).alias("_key")
    hashes = df.select(key, *[F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(f"_{i}") for i, c in enumerate(dependents)])
    ends = [end(f"_{i}").alias(f"_{name}{i}") for i in range(len(dependents)) for name, end in (("min", F.min), ("max", F.max))]
    mixed = " or ".join(f"_min{i} < _max{i}" for i in range(len(dependents)))
    found = small_side(stage(hashes.groupBy("_key").agg(*ends).where(mixed).select("_key"), "mixed_keys"))
    return df.withColumn("_key", F.xxhash64(*keys)).join(found, "_key", "left_semi").drop("_key")


def dependency_violations(
    df: DataFrame,
    keys: list[str],
    dependents: dict[str, str],
    list_values: dict[str, str] | None = None,
) -> DataFrame:
    """Key groups where any dependent column has more than one distinct non-NULL value.

    ``dependents`` maps an output count name to a column; ``list_values`` maps an output
    name to a column whose distinct values are listed (sorted, joined with ``' | '``).
    Rows are first reduced to their distinct keys and values, which combines map-side even
    for a very hot key; several distinct counts then multiply only those few rows.
    """
    used = dict.fromkeys([*keys, *dependents.values(), *(list_values or {}).values()])
    aggs = [F.count_distinct(F.col(c)).alias(name) for name, c in dependents.items()]
    aggs += [joined_values(F.collect_set(F.col(c))).alias(name) for name, c in (list_values or {}).items()]
    grouped = df.select(*used).distinct().groupBy(*keys).agg(*aggs)
    cond = None
    for name in dependents:
        term = F.col(name) > 1
        cond = term if cond is None else cond | term
    return grouped.where(cond)
