"""Jobs that write: reruns replace, types survive, exports read back exactly, counts agree."""

import tempfile

from pyspark.sql import functions as F

from orderlens.plans import audit, jobs
from orderlens.plans.cleaning import clean_build_for
from orderlens.schema import CLEAN_COLUMNS, clean_schema


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_build_writes_and_reruns_identically(spark, small_dir):
    target = tempfile.mkdtemp(prefix="build-")
    first = rows(jobs.build_clean_order_lines(spark, small_dir, target))
    again = jobs.build_clean_order_lines(spark, small_dir, target)
    assert rows(again) == first
    for part in ("canonical_names", "canonical_ids", "rejected"):
        assert spark.read.parquet(f"{target}/{part}").count() > 0
    assert [f.dataType for f in again.schema.fields] == [f.dataType for f in clean_schema().fields]


def test_partitioned_copy_replaces_and_keeps_types(spark, small_dir, odd_dir):
    target = tempfile.mkdtemp(prefix="by-year-")
    jobs.materialize_clean_partitioned(spark, odd_dir, target)  # earlier content, to be replaced
    back = jobs.materialize_clean_partitioned(spark, small_dir, target)
    clean = clean_build_for(spark, small_dir).clean
    assert rows(back.drop("order_year")) == rows(clean)
    assert back.where(F.col("order_year") != F.year("order_date")).count() == 0
    assert back.schema["sales"].dataType.simpleString() == "decimal(12,2)"
    assert back.schema["order_date"].dataType.simpleString() == "date"
    assert back.columns == [*CLEAN_COLUMNS, "order_year"]


def _rows_read(df):
    """Rows that the table scan of a query without shuffles hands on."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_orders_are_found_in_stored_clean_tables(spark, small_dir):
    target = tempfile.mkdtemp(prefix="lookup-clean-")
    stored = jobs.build_clean_order_lines(spark, small_dir, f"{target}/build")
    order = stored.orderBy("clean_id").first().order_id
    expected = rows(stored.where(F.col("order_id") == order))
    by_year = jobs.materialize_clean_partitioned(spark, small_dir, f"{target}/by-year")
    assert rows(jobs.find_lines(stored, order_ids=[order])) == rows(jobs.find_lines(by_year, order_ids=[order]).drop("order_year")) == expected


def test_scorecard_counts_each_check(spark, small_dir):
    target = tempfile.mkdtemp(prefix="audit-")
    card = {r.check: r.findings for r in jobs.audit_scorecard(spark, small_dir, target).collect()}
    assert len(card) == 18
    assert card["dq_duplicate_row_ids"] == audit.duplicate_row_ids(spark, small_dir).count()
    assert card["dq_worst_margins"] >= audit.worst_margins(spark, small_dir).count()
    assert card["dq_label_conflicts"] == audit.label_conflicts(spark, small_dir).count()
    assert spark.read.parquet(f"{target}/dq_sigma_outliers").count() == card["dq_sigma_outliers"]


def test_publish_records_every_table(spark, small_dir):
    target = tempfile.mkdtemp(prefix="suite-")
    manifest = jobs.publish_report_suite(spark, small_dir, target).collect()
    assert {r.table for r in manifest} == set(jobs.SUITE_TABLES)
    for r in manifest:
        assert spark.read.parquet(r.path).count() == r.rows
