"""Jobs that write tables: the clean build, its partitioned copy, report exports, the audit
scorecard and the published report suite.

Each job takes the Spark session, the folder with the source tables and an optional
target folder. Without a target, output goes below the shared folder named by
``spark.checkpoint.dir``. Writes are full refreshes, so a rerun replaces the previous
output with the same rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans import audit, business, reports
from orderlens.plans.cleaning import clean_build_for
from orderlens.schema import CLEAN_COLUMNS, RAW_COLUMNS
from orderlens.session import stage, work_dir
from orderlens.sources import versions
from orderlens.sources.csv import read_export
from orderlens.sources.tables import order_rows
from orderlens.sources.writers import folder_slug, write_csv, write_partitioned, write_table


# Independent small jobs (one per written table) are submitted from a few threads so the
# scheduler can run them side by side instead of leaving most executors idle.
PARALLEL_WRITES = 4

# Columns by which single lines are looked up in the stored clean table.
LOOKUP_COLUMNS = ["order_id", "product_id"]


def _in_parallel(tasks):
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        return list(pool.map(lambda task: task(), tasks))


def _target(spark: SparkSession, kind: str, folder: str, target: str | None) -> str:
    return (target or work_dir(spark, kind, folder_slug(folder))).rstrip("/")


def build_clean_order_lines(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Build and store the clean table, the two canonical maps and the rejected groups.

    Always builds anew from the folder's present rows. Returns the stored clean table, read back.
    """
    out = _target(spark, "clean_build", folder, target)
    b = clean_build_for(spark, folder, fresh=True)
    tables = {"canonical_names": b.canon_names, "canonical_ids": b.canon_ids, "rejected": b.rejected}
    writes = [(lambda name=name, df=df: write_table(df, f"{out}/{name}")) for name, df in tables.items()]
    _in_parallel([*writes, lambda: write_table(b.clean, f"{out}/clean", LOOKUP_COLUMNS)])
    return spark.read.parquet(f"{out}/clean").select(*CLEAN_COLUMNS)


def find_lines(table: DataFrame, order_ids: Collection[str] = (), product_ids: Collection[str] = ()) -> DataFrame:
    """The lines of a stored clean table with one of these order IDs and one of these product IDs.

    An empty collection allows every ID. The stored tables have bloom filters on both columns, so
    only row groups that may hold such a line are read.
    """
    for column, wanted in zip(LOOKUP_COLUMNS, (order_ids, product_ids)):
        if wanted:
            table = table.where(F.col(column).isin(*wanted))
    return table


def import_csv_export(spark: SparkSession, export: str, target: str | None = None) -> DataFrame:
    """Load headed CSV files of order lines, audit them and build the clean table from them.

    Below the target, ``order_rows.parquet`` holds the imported rows, ``quarantine`` the records that
    could not be read, with the reason, ``audit`` the findings and ``scorecard`` their counts,
    and ``clean``, ``rejected`` and the canonical maps the build. The target is a source folder for
    all other queries. Returns the clean table, read back.
    """
    out = _target(spark, "csv_import", export, target)
    records = stage(read_export(spark, export), "csv_records")
    write_table(records.where("reason is null").select(*RAW_COLUMNS), f"{out}/order_rows.parquet")
    write_table(records.where("reason is not null").select("record", "reason"), f"{out}/quarantine")
    write_table(audit_scorecard(spark, out, f"{out}/audit"), f"{out}/scorecard")
    return build_clean_order_lines(spark, out, out)


def clean_canonical_names(spark: SparkSession, folder: str) -> DataFrame:
    """The most common product name per product ID, voted over raw rows."""
    return clean_build_for(spark, folder).canon_names


def clean_canonical_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The most common product ID per product name, voted over raw rows."""
    return clean_build_for(spark, folder).canon_ids


def clean_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Merged groups that break the clean table's rules, with the reasons."""
    return clean_build_for(spark, folder).rejected


def materialize_clean_partitioned(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store the clean table partitioned by order year, sorted by region, state and city.

    Reports filtering on a year read only that year's folder. Each run writes a folder of its own
    below the target and publishes it last, so readers (:func:`clean_by_year`) see the old table
    or the new one, whenever a run stops. Returns the new one.
    """
    out = _target(spark, "clean_by_year", folder, target)
    clean = clean_build_for(spark, folder).clean.withColumn("order_year", F.year("order_date"))
    path = versions.new_folder(out)
    write_partitioned(clean, path, ["order_year"], ["region", "state", "city"], lookup_by=LOOKUP_COLUMNS)
    versions.publish(spark, out, {"path": path})
    return clean_by_year(spark, out)


def clean_by_year(spark: SparkSession, target: str) -> DataFrame:
    """The table last published by :func:`materialize_clean_partitioned`."""
    return spark.read.parquet(versions.version(spark, target)["path"]).select(*CLEAN_COLUMNS, "order_year")


REPORT_TABLES = reports.REPORTS


def export_report_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the five report tables as CSV (with header) and as Parquet; count rows read back."""
    out = _target(spark, "report_exports", folder, target)

    def export(name, fn):
        def run():
            report = fn(spark, folder)
            csv_path, pq_path = f"{out}/csv/{name}", f"{out}/parquet/{name}"
            stored = write_table(report, pq_path)  # the report is computed once; the CSV is written from its files
            return [(name, "csv", write_csv(spark.read.parquet(pq_path), csv_path)), (name, "parquet", stored)]
        return run

    rows = [row for pair in _in_parallel([export(n, f) for n, f in REPORT_TABLES.items()]) for row in pair]
    return spark.createDataFrame(rows, "report string, format string, rows bigint")


# The audit checks that report finding rows, by name.
SCORECARD_CHECKS = {
    "dq_duplicate_row_ids": audit.duplicate_row_ids,
    "dq_duplicate_order_lines": audit.duplicate_order_lines,
    "dq_duplicate_line_rows": audit.duplicate_line_rows,
    "dq_label_conflicts": audit.label_conflicts,
    "dq_ship_delay_outliers": audit.ship_delay_outliers,
    "dq_sigma_outliers": audit.sales_sigma_outliers,
    "dq_state_region_conflicts": audit.state_region_conflicts,
    "dq_city_region_conflicts": audit.city_region_conflicts,
    "dq_high_discount_high_margin": lambda s, f, raw: audit.high_discount_high_margin(s, f, limit=None, raw=raw),
    "dq_worst_margins": lambda s, f, raw: audit.worst_margins(s, f, limit=None, raw=raw),
    "dq_order_date_span": audit.order_date_span,
    "dq_order_geo_conflicts": audit.order_geo_conflicts,
    "dq_order_customer_conflicts": audit.order_customer_conflicts,
    "dq_product_id_conflicts": audit.product_id_conflicts,
    "dq_product_name_conflicts": audit.product_name_conflicts,
    "dq_context_outliers": audit.context_outliers,
    "dq_postal_geo_conflicts": audit.postal_geo_conflicts,
    "dq_product_segments": audit.product_segments,
}


def audit_scorecard(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Run the audit checks in one job, store each check's findings, count them per check.

    The raw table is read once and kept in executor storage (spilling to disk) while the
    checks run; each check's rows are written as a table and counted from its files.
    """
    out = _target(spark, "audit", folder, target)
    raw = order_rows(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        raw.count()  # fills the storage before several checks ask for it at once
        counts = _in_parallel([
            (lambda name=name, check=check: (name, write_table(check(spark, folder, raw=raw), f"{out}/{name}")))
            for name, check in SCORECARD_CHECKS.items()
        ])
    finally:
        raw.unpersist()
    return spark.createDataFrame(counts, "check string, findings bigint")


SUITE_TABLES = {
    **reports.REPORTS,
    "biz_sales_profit_trend": business.biz_sales_profit_trend,
    "biz_volume_vs_price": business.biz_volume_vs_price,
    "biz_segment_profit": business.biz_segment_profit,
    "biz_repeat_customers": business.biz_repeat_customers,
    "biz_product_leaders": business.biz_product_leaders,
    "biz_sku_consistency": business.biz_sku_consistency,
    "biz_region_ranking": business.biz_region_ranking,
    "biz_geo_quality": business.biz_geo_quality,
    "biz_order_value_trend": business.biz_order_value_trend,
    "biz_order_seasonality": business.biz_order_seasonality,
}


def publish_report_suite(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rebuild every report and business-question table and publish them as one version.

    All tables are written below a new version folder; only when every table is written
    is the version recorded in ``_published`` (a one-row table replaced last), so readers
    following it never see a mix of old and new tables.
    """
    out = _target(spark, "report_suite", folder, target)
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    base = f"{out}/versions/{version}"
    rows = _in_parallel([
        (lambda name=name, fn=fn: (name, write_table(fn(spark, folder), f"{base}/{name}"), f"{base}/{name}", version))
        for name, fn in SUITE_TABLES.items()
    ])
    manifest = spark.createDataFrame(rows, "table string, rows bigint, path string, version string")
    write_table(manifest.coalesce(1), f"{out}/_published")
    return spark.read.parquet(f"{out}/_published")
