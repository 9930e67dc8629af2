"""Follow raw rows into the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.cleaning import LINE_KEYS, CleanBuild, clean_build_for, with_clean_ctes
from orderlens.schema import KEY_COLUMNS
from orderlens.sources.tables import order_rows


def traced(raw: DataFrame, build: CleanBuild) -> DataFrame:
    """Every raw row with the merged group that took it in, and that group's clean line, if it became one.

    Groups are found by the 12 key columns, where NULL equals NULL.
    """
    ids = build.clean.select(*KEY_COLUMNS, "clean_id")  # clean lines have no NULL in their key
    groups = build.groups.select(*KEY_COLUMNS, "product_name", "lines", "reason").join(ids, KEY_COLUMNS, "left").select(
        *[F.col(k).alias(f"_{k}") for k in KEY_COLUMNS], F.col("product_name").alias("final_product_name"), F.col("lines").alias("merged_lines"), "reason", "clean_id"
    )
    rows = raw.select("row_id", "product_id", "product_name", "sales", "quantity", *LINE_KEYS).join(build.canon_ids, "product_name", "left")
    rows = rows.withColumn("final_product_id", F.coalesce("canon_product_id", "product_id"))
    same = [F.col("final_product_id" if k == "product_id" else k).eqNullSafe(F.col(f"_{k}")) for k in KEY_COLUMNS]
    return rows.join(groups, same).select(
        "row_id", "order_id", "product_id", "product_name", "sales", "quantity", "final_product_id", "final_product_name",
        F.when(F.col("reason") == "", "clean").otherwise("rejected").alias("status"), "merged_lines", "clean_id",
    )


def trace_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which clean line or rejected group each raw row went into."""
    return traced(order_rows(spark, folder), clean_build_for(spark, folder))


# Without clean_id, whose order is this library's choice
TRACE_RAW_LINES_SQL = with_clean_ctes(f"""
SELECT o.row_id, o.order_id, o.product_id, o.product_name, o.sales, o.quantity, g.product_id AS final_product_id, g.product_name AS final_product_name,
       CASE WHEN g.is_rejected THEN 'rejected' ELSE 'clean' END AS status, g.lines AS merged_lines
FROM order_rows o LEFT JOIN canon_ids ci ON o.product_name = ci.product_name
JOIN checked_groups g ON COALESCE(ci.canon_product_id, o.product_id) IS NOT DISTINCT FROM g.product_id AND {" AND ".join(f"o.{k} IS NOT DISTINCT FROM g.{k}" for k in LINE_KEYS)}""")
