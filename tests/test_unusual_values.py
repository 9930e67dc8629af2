"""Values at the edge: not-a-number, very large amounts, very long fields. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from orderlens.operators.surrogate import add_surrogate_key
from orderlens.plans import audit
from orderlens.plans.cleaning import build_clean
from orderlens.schema import RAW_SCHEMA

LINE = (
    1, "SO-2015-00000001", "7/21/2015", "7/23/2015", "First Class", "AB-1", "Ann Bee", "Consumer", "Land", "Town", "State",
    12345, "West", "STA-PA-1", "Supplies", "Paper", "Pad", 10.0, 2, 0.0, 1.0,
)


def _line(row_id: int, **changed) -> tuple:
    row = dict(zip(RAW_SCHEMA.names, LINE)) | {"row_id": row_id, "order_id": f"SO-2015-{row_id:08d}"} | changed
    return tuple(row[c] for c in RAW_SCHEMA.names)


def test_large_valid_amounts_survive_the_build(spark):
    raw = spark.createDataFrame([_line(1, sales=2.5e9, quantity=1_500_000_000), _line(2, sales=2.5e10)], RAW_SCHEMA)
    build = build_clean(raw)
    assert [(float(r.sales), r.quantity) for r in build.clean.collect()] == [(2.5e9, 1_500_000_000)]
    assert [r.reason for r in build.rejected.collect()] == ["sales out of range"]
    assert float(audit.monthly_volume(spark, "", raw=raw).first().sales) == 2.75e10


def test_keys_do_not_depend_on_shuffle_partitions(spark):
    rows = spark.range(500).select((F.col("id") % 3).alias("day"), F.col("id").cast("string").alias("name"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    for partitions in ("3", "16"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        found.append({r.name: r.id for r in add_surrogate_key(rows, ["day", "name"]).collect()})
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] and sorted(found[0].values()) == list(range(1, 501))
