"""Physical-plan checks: no Python in the batch jobs, one scan where one suffices, pruned reads."""

import re

import pytest
from orderlens.plans import audit, business, cleaning, kpis, labels, reports
from orderlens.plans.cleaning import clean_build_for
from orderlens.session import stage
from orderlens.sources.tables import order_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


@pytest.mark.parametrize("fn", [
    audit.label_conflicts, audit.product_conflict_crosstab, audit.context_outliers, kpis.kpi_period_totals,
    kpis.kpi_contribution, reports.report_regions, business.biz_repeat_customers,
], ids=lambda f: f.__name__)
def test_no_python_in_plan(spark, small_dir, fn):
    plan = plan_of(fn(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_clean_build_has_no_python(spark, small_dir):
    b = clean_build_for(spark, small_dir)
    for df in (b.clean, b.rejected, b.canon_ids, b.canon_names):
        assert not any(node in plan_of(df) for node in PYTHON_NODES)


def test_label_conflicts_scans_once(spark, small_dir):
    assert len(scans(plan_of(audit.label_conflicts(spark, small_dir)))) == 1


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, small_dir):
    plan = plan_of(audit.discount_bands(spark, small_dir))
    (scan,) = scans(plan)
    read = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert {c.split(":")[0] for c in read.split(",")} == {"sales", "discount", "profit"}
    assert "GreaterThan(sales,0.0)" in scan


def test_postal_histogram_reads_one_column(spark, small_dir):
    (scan,) = scans(plan_of(audit.postal_lengths(spark, small_dir)))
    assert "ReadSchema: struct<postal_code:int>" in scan
    assert "IsNotNull(postal_code)" in scan


def test_lines_are_not_sorted_before_the_merge_shuffle(spark, small_dir):
    raw = order_rows(spark, small_dir)
    b = clean_build_for(spark, small_dir)
    plan = plan_of(cleaning.merge_lines(cleaning.resolve_product_ids(cleaning.normalize_lines(raw), b.canon_ids), b.canon_names))
    before = plan[plan.index("Exchange hashpartitioning(order_id"):]
    assert "Aggregate" in plan and "Aggregate" not in before and "Sort " not in before


def test_clean_table_takes_no_executor_memory(spark, small_dir):
    plan = plan_of(clean_build_for(spark, small_dir).clean.select("sales"))
    assert "InMemoryTableScan" not in plan and "Window" not in plan
    assert "ReadSchema: struct<sales:decimal(12,2)>" in plan


def test_regional_report_shuffles_each_line_once(spark, small_dir):
    plan = plan_of(reports.report_regions(spark, small_dir))
    keys = [re.findall(r"(\w+)#", found) for found in re.findall(r"hashpartitioning\(([^)]*)\)", plan)]
    # the lines by order before they are repeated per level, then sums per place
    assert [k for k in keys if "order_id" in k] == [["order_id"]]
    assert len(keys) == 2


def test_orders_in_conflict_are_found_without_grouping_all_texts(spark, small_dir):
    for fn in (audit.order_geo_conflicts, audit.order_customer_conflicts):
        assert re.search(r"BroadcastHashJoin \[_key", plan_of(fn(spark, small_dir)))


def test_label_joins_do_not_shuffle_the_lines(spark, small_dir):
    raw, columns = order_rows(spark, small_dir), list(audit.LABEL_COLUMNS.values())
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(labels.standardised(raw, stage(labels.label_map(raw, columns), "labels"), columns))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
