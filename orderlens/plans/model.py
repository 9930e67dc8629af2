"""The report model: a date table and the monthly per-customer and per-product measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.ratios import ratio
from orderlens.plans.cleaning import clean_lines, with_clean_ctes
from orderlens.plans.kpis import _d, month_start


def date_dimension(clean: DataFrame) -> DataFrame:
    """Every day from January 1 of the earliest year to December 31 of the latest year.

    Only the two bounds are aggregated from the lines; the days are generated from them,
    so the table's size is the span in days, independent of the line count.
    """
    bounds = clean.agg(
        F.least(F.min("order_date"), F.min("ship_date")).alias("lo"),
        F.greatest(F.max("order_date"), F.max("ship_date")).alias("hi"),
    ).where(F.col("lo").isNotNull())
    days = bounds.select(
        F.explode(F.sequence(F.trunc("lo", "year"), F.last_day(F.add_months(F.trunc("hi", "year"), 11)))).alias("cal_date")
    )
    d = F.col("cal_date")
    return days.select(
        d,
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        (F.weekday(d) + 1).alias("day_of_week_num"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.month(d).alias("month_num"),
        F.date_format(d, "MMM yyyy").alias("month_year"),
        (F.year(d) * 100 + F.month(d)).alias("month_year_num"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
    )


def model_date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Date table over the years the clean table spans, with report attributes."""
    return date_dimension(clean_lines(spark, folder))


MODEL_DATE_DIMENSION_SQL = with_clean_ctes("""
, b AS (SELECT least(min(order_date), min(ship_date)) AS lo, greatest(max(order_date), max(ship_date)) AS hi FROM clean_lines),
  d AS (SELECT CAST(unnest(generate_series(CAST(date_trunc('year', lo) AS DATE),
                                        CAST(date_trunc('year', hi) + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE),
                                        INTERVAL 1 DAY)) AS DATE) AS cal_date FROM b WHERE lo IS NOT NULL)
SELECT cal_date, strftime(cal_date, '%A') AS day_of_week_name, CAST(isodow(cal_date) AS INTEGER) AS day_of_week_num,
       strftime(cal_date, '%B') AS month_name, CAST(month(cal_date) AS INTEGER) AS month_num,
       strftime(cal_date, '%b %Y') AS month_year, CAST(year(cal_date) * 100 + month(cal_date) AS INTEGER) AS month_year_num,
       CAST(quarter(cal_date) AS INTEGER) AS quarter, CAST(year(cal_date) AS INTEGER) AS year
FROM d""")


def monthly_active(clean: DataFrame) -> DataFrame:
    """Per order month: active customers and products and the totals per active one."""
    g = clean.groupBy(month_start().alias("month_start")).agg(
        F.count_distinct("customer_id").alias("customers"), F.count_distinct("product_id").alias("products"),
        F.sum("sales").alias("_s"), F.sum("profit").alias("_p"), F.sum("quantity").alias("_q"),
    )
    cols = ["month_start", "customers", "products"]
    for entity, n in (("customer", "customers"), ("product", "products")):
        cols += [
            ratio("_s", n).alias(f"sales_per_{entity}"), ratio("_p", n).alias(f"profit_per_{entity}"),
            ratio("_q", n).alias(f"quantity_per_{entity}"),
        ]
    return g.select(*cols)


def model_monthly_active(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers and products per order month, and the month's totals per active one."""
    return monthly_active(clean_lines(spark, folder))


_MONTHLY_ACTIVE_SELECT = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start,
       count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products,
       {_d("sum(sales)", "count(DISTINCT customer_id)")} AS sales_per_customer,
       {_d("sum(profit)", "count(DISTINCT customer_id)")} AS profit_per_customer,
       {_d("sum(quantity)", "count(DISTINCT customer_id)")} AS quantity_per_customer,
       {_d("sum(sales)", "count(DISTINCT product_id)")} AS sales_per_product,
       {_d("sum(profit)", "count(DISTINCT product_id)")} AS profit_per_product,
       {_d("sum(quantity)", "count(DISTINCT product_id)")} AS quantity_per_product
FROM clean_lines GROUP BY 1"""
MODEL_MONTHLY_ACTIVE_SQL = with_clean_ctes(_MONTHLY_ACTIVE_SELECT)


def model_avg_per_entity_month(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean over active months of the monthly values per active customer/product."""
    m = monthly_active(clean_lines(spark, folder))
    parts = [
        m.agg(
            F.lit(e).alias("entity"), F.avg(f"sales_per_{e}").alias("avg_sales"),
            F.avg(f"profit_per_{e}").alias("avg_profit"), F.avg(f"quantity_per_{e}").alias("avg_quantity"),
        )
        for e in ("customer", "product")
    ]
    return parts[0].unionByName(parts[1])


MODEL_AVG_PER_ENTITY_MONTH_SQL = with_clean_ctes(f"""
, m AS ({_MONTHLY_ACTIVE_SELECT})
SELECT 'customer' AS entity, avg(sales_per_customer) AS avg_sales, avg(profit_per_customer) AS avg_profit,
       avg(quantity_per_customer) AS avg_quantity FROM m
UNION ALL
SELECT 'product', avg(sales_per_product), avg(profit_per_product), avg(quantity_per_product) FROM m""")


def model_activity_months(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order months per customer (NumMonths) and per product (Months Sold)."""
    c = clean_lines(spark, folder).select("customer_id", "product_id", month_start().alias("m"))
    parts = [
        c.groupBy(F.col(col).alias("id")).agg(F.count_distinct("m").alias("months")).select(
            F.lit(entity).alias("entity"), "id", "months"
        )
        for entity, col in (("customer", "customer_id"), ("product", "product_id"))
    ]
    return parts[0].unionByName(parts[1])


MODEL_ACTIVITY_MONTHS_SQL = with_clean_ctes("""
SELECT 'customer' AS entity, customer_id AS id, count(DISTINCT date_trunc('month', order_date)) AS months
FROM clean_lines GROUP BY customer_id
UNION ALL
SELECT 'product', product_id, count(DISTINCT date_trunc('month', order_date)) FROM clean_lines GROUP BY product_id""")


def model_by_ship_date(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, sales, profit and quantity per month of ship date."""
    return clean_lines(spark, folder).groupBy(month_start("ship_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
        F.sum("quantity").alias("quantity"),
    )


MODEL_BY_SHIP_DATE_SQL = with_clean_ctes("""
SELECT CAST(date_trunc('month', ship_date) AS DATE) AS month_start, count(*) AS lines, sum(sales) AS sales,
       sum(profit) AS profit, sum(quantity) AS quantity FROM clean_lines GROUP BY 1""")


def with_line_margin(clean: DataFrame) -> DataFrame:
    """Clean lines with ``margin`` = profit / sales of the line (NULL at zero sales)."""
    return clean.withColumn("margin", ratio("profit", "sales"))


def model_line_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean line with its own margin (the line-level Margin column)."""
    return with_line_margin(clean_lines(spark, folder))
