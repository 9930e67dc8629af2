"""The clean build against its reference SQL: clean rows, rejected groups, both vote maps."""

import pytest

from orderlens.plans import cleaning as C
from orderlens.schema import CLEAN_COLUMNS
from tests.oracle import compare, duck

REJECTED_COLUMNS = [
    "order_id", "product_id", "ship_mode", "customer_id", "customer_name", "segment", "country", "city",
    "state", "region", "category", "sub_category", "lines", "sales", "profit", "quantity",
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_clean_rows_match_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    b = C.clean_build_for(spark, folder)
    cols = [c for c in CLEAN_COLUMNS if c != "clean_id"]
    ok, msg = compare(b.clean, duck(folder), C.with_clean_ctes("SELECT * FROM clean_lines"), cols)
    assert ok, msg


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_rejected_groups_match_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    b = C.clean_build_for(spark, folder)
    ok, msg = compare(b.rejected, duck(folder), C.CLEAN_REJECTED_ROWS_SQL, REJECTED_COLUMNS)
    assert ok, msg
    assert b.rejected.where("reason = '' OR reason IS NULL").count() == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_vote_maps_match_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    b = C.clean_build_for(spark, folder)
    con = duck(folder)
    for df, sql in ((b.canon_names, C.CLEAN_CANONICAL_NAMES_SQL), (b.canon_ids, C.CLEAN_CANONICAL_IDS_SQL)):
        ok, msg = compare(df, con, sql)
        assert ok, msg


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_clean_ids_dense_and_every_line_once(spark, request, which):
    folder = request.getfixturevalue(which)
    from pyspark.sql import functions as F

    from orderlens.sources.tables import order_rows

    b = C.clean_build_for(spark, folder)
    n = b.clean.count()
    r = b.clean.agg(F.min("clean_id"), F.max("clean_id"), F.count_distinct("clean_id")).first()
    assert (r[0], r[1], r[2]) == (1, n, n)
    raw_lines = order_rows(spark, folder).count()
    rejected_lines = b.rejected.agg(F.sum("lines")).first()[0] or 0
    merged_lines = C.stage(C.with_reasons(C.merge_lines(
        C.resolve_product_ids(C.normalize_lines(order_rows(spark, folder)), b.canon_ids), b.canon_names,
    )).where("reason = ''"), "test").agg(F.sum("lines")).first()[0] or 0
    assert merged_lines + rejected_lines == raw_lines


def test_clean_rows_are_numbered_without_shuffling_them_again(spark, odd_dir):
    from orderlens.operators.surrogate import add_surrogate_key
    from orderlens.schema import KEY_COLUMNS
    from orderlens.sources.tables import order_rows
    from pyspark.sql import functions as F

    raw = order_rows(spark, odd_dir)
    # some lines again with a later order date, and some with none: their groups keep the first date
    later = raw.where("row_id % 7 = 0").withColumn("order_date", F.lit("12/30/2017"))
    undated = raw.where("row_id % 11 = 0").withColumn("order_date", F.lit(None).cast("string"))
    clean = C.build_clean(raw, later, undated).clean
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "Window" not in plan
    numbered = add_surrogate_key(clean.withColumnRenamed("clean_id", "found"), ["order_date", *KEY_COLUMNS], "expected")
    assert numbered.count() > 0 and numbered.where("found <> expected").isEmpty()


def test_lines_are_shuffled_once_when_the_planner_broadcasts_nothing(spark, small_dir, monkeypatch):
    from orderlens.session import stage
    from orderlens.sources.tables import order_rows

    plans = {}

    def recorded(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return stage(df, name)

    monkeypatch.setattr(C, "stage", recorded)
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        clean = C.build_clean(order_rows(spark, small_dir)).clean
        numbering = clean._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert plans["merged_groups"].count("Exchange hashpartitioning") == 1
    assert "Exchange hashpartitioning" not in numbering
