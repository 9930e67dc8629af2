"""Approximate aggregates for very large tables: sketches instead of exact distinct sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.cleaning import clean_lines
from orderlens.plans.kpis import days_to_ship, month_start

# log2 of the HLL sketch's register count: 2^14 registers give a relative standard error
# near 0.8 percent, and the sketch counts small sets almost exactly (list and set modes).
HLL_LG_K = 14
# Rank accuracy of the quantile sketch: the rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(col: str, lg_k: int = HLL_LG_K):
    """Estimated number of distinct values of ``col`` (an HLL sketch, merged map-side)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def monthly_distinct_estimates(clean: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated active customers and products per order month.

    Sketches merge map-side, so the shuffle carries one small sketch per month and task
    instead of every distinct id.
    """
    return clean.groupBy(month_start().alias("month_start")).agg(
        distinct_estimate("customer_id", lg_k).alias("customers_est"),
        distinct_estimate("product_id", lg_k).alias("products_est"),
    )


def approx_monthly_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate active customers and products per order month."""
    return monthly_distinct_estimates(clean_lines(spark, folder))


def ship_day_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of shipping days per ship mode."""
    q = F.percentile_approx(days_to_ship(), [0.5, 0.9, 0.99], accuracy)
    return (
        clean.groupBy("ship_mode")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select(
            "ship_mode", "lines",
            F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def approx_ship_day_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate shipping-day quantiles per ship mode."""
    return ship_day_quantiles(clean_lines(spark, folder))
