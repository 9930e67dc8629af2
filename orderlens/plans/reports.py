"""The five report tables behind the dashboard tabs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.ratios import growth, ratio
from orderlens.plans.cleaning import clean_lines, with_clean_ctes
from orderlens.plans.kpis import _d, _g, days_to_ship, headline_aggs, month_start, order_year


def executive_overview(clean: DataFrame) -> DataFrame:
    """Headline KPIs per order year with change against the preceding calendar year."""
    yearly = clean.groupBy(order_year()).agg(*headline_aggs())
    prior = yearly.select(
        (F.col("order_year") + 1).alias("order_year"),
        *[F.col(c).alias(f"_prior_{c}") for c in ("total_sales", "total_quantity", "total_profit", "orders")],
    )
    return yearly.join(prior, "order_year", "left").select(
        "order_year", "lines", "total_sales", "total_quantity", "total_profit", "margin", "orders", "avg_discount",
        growth("total_sales", "_prior_total_sales").alias("sales_growth"),
        growth("total_quantity", "_prior_total_quantity").alias("quantity_growth"),
        growth("total_profit", "_prior_total_profit").alias("profit_growth"),
        growth("orders", "_prior_orders").alias("orders_growth"),
    )


def report_executive(spark: SparkSession, folder: str) -> DataFrame:
    """Executive overview: headline KPIs per order year with year-over-year change."""
    return executive_overview(clean_lines(spark, folder))


_HEADLINE_SQL = f"""count(*) AS lines, sum(sales) AS total_sales, sum(quantity) AS total_quantity,
       sum(profit) AS total_profit, {_d("sum(profit)", "sum(sales)")} AS margin,
       count(DISTINCT order_id) AS orders, avg(discount) AS avg_discount"""

REPORT_EXECUTIVE_SQL = with_clean_ctes(f"""
, y AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year, {_HEADLINE_SQL} FROM clean_lines GROUP BY 1)
SELECT y.*, {_g("y.total_sales", "p.total_sales")} AS sales_growth,
       {_g("y.total_quantity", "p.total_quantity")} AS quantity_growth,
       {_g("y.total_profit", "p.total_profit")} AS profit_growth, {_g("y.orders", "p.orders")} AS orders_growth
FROM y LEFT JOIN y p ON p.order_year = y.order_year - 1""")


def report_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer insights per segment and year, with the share who bought in several months.

    Lines are first reduced to one row per (segment, year, customer), which carries the
    customer's totals and active months; the report is an aggregate of those rows.
    """
    c = clean_lines(spark, folder)
    per_customer = c.groupBy("segment", order_year(), "customer_id").agg(
        F.sum("sales").alias("s"), F.sum("profit").alias("p"), F.sum("quantity").alias("q"),
        F.count_distinct(month_start()).alias("months"),
    )
    g = per_customer.groupBy("segment", "order_year").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("s").alias("_s"), F.sum("p").alias("_p"), F.sum("q").alias("_q"),
        F.count_if(F.col("months") > 1).alias("_repeat"),
    )
    return g.select(
        "segment", "order_year", "customers",
        ratio("_s", "customers").alias("sales_per_customer"), ratio("_p", "customers").alias("profit_per_customer"),
        ratio("_q", "customers").alias("quantity_per_customer"), ratio("_p", "_s").alias("margin"),
        ratio("_repeat", "customers").alias("repeat_share"),
    )


REPORT_CUSTOMERS_SQL = with_clean_ctes(f"""
, pc AS (SELECT segment, CAST(year(order_date) AS INTEGER) AS order_year, customer_id, sum(sales) AS s,
                sum(profit) AS p, sum(quantity) AS q, count(DISTINCT date_trunc('month', order_date)) AS months
         FROM clean_lines GROUP BY 1, 2, 3)
SELECT segment, order_year, count(*) AS customers, {_d("sum(s)", "count(*)")} AS sales_per_customer,
       {_d("sum(p)", "count(*)")} AS profit_per_customer, {_d("sum(q)", "count(*)")} AS quantity_per_customer,
       {_d("sum(p)", "sum(s)")} AS margin, {_d("count(*) FILTER (WHERE months > 1)", "count(*)")} AS repeat_share
FROM pc GROUP BY 1, 2""")


def product_profitability(clean: DataFrame) -> DataFrame:
    """Per product: name, smallest category, totals, margin, months sold, profit per unit."""
    return clean.groupBy("product_id").agg(
        F.max("product_name").alias("product_name"), F.min("category").alias("category"),
        F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity"), F.sum("profit").alias("profit"),
        ratio(F.sum("profit"), F.sum("sales")).alias("margin"),
        F.count_distinct(month_start()).alias("months_sold"),
        ratio(F.sum("profit"), F.sum("quantity")).alias("profit_per_unit"),
    )


def report_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product profitability for every product."""
    return product_profitability(clean_lines(spark, folder))


REPORT_PRODUCTS_SQL = with_clean_ctes(f"""
SELECT product_id, max(product_name) AS product_name, min(category) AS category, sum(sales) AS sales,
       sum(quantity) AS quantity, sum(profit) AS profit, {_d("sum(profit)", "sum(sales)")} AS margin,
       count(DISTINCT date_trunc('month', order_date)) AS months_sold,
       {_d("sum(profit)", "sum(quantity)")} AS profit_per_unit
FROM clean_lines GROUP BY product_id""")

LEVELS = {"city": 3, "state": 2, "region": 1, "total": 0}  # number of place columns that tell rows apart
PLACE = ["region", "state", "city"]


def regional_performance(clean: DataFrame) -> DataFrame:
    """Headline KPIs at city, state, region and grand-total level.

    The lines are dealt out by order before each one is counted at its four levels, so that
    distinct orders are counted without shuffling a row per line and level.
    """
    lines = clean.select("order_id", *PLACE, "sales", "quantity", "profit", "discount").repartition("order_id")
    levels = [
        F.struct(F.lit(level).alias("level"), *[(F.col(c) if k < n else F.lit(None).cast("string")).alias(c) for k, c in enumerate(PLACE)])
        for level, n in LEVELS.items()
    ]
    counted = lines.withColumn("at", F.explode(F.array(*levels))).drop(*PLACE).select("*", "at.*")
    return counted.groupBy("level", *PLACE).agg(*headline_aggs())


def report_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Headline KPIs at city, state, region and grand-total level."""
    return regional_performance(clean_lines(spark, folder)).select(
        "level", *PLACE, "lines", "total_sales", "total_quantity", "total_profit", "margin", "orders", "avg_discount",
    )


REPORT_REGIONS_SQL = with_clean_ctes(f"""
SELECT CASE grouping(region, state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'region' ELSE 'total' END AS level,
       region, state, city, {_HEADLINE_SQL}
FROM clean_lines GROUP BY ROLLUP (region, state, city)""")


def report_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order efficiency: per order totals, margin, mean discount and mean shipping days."""
    return clean_lines(spark, folder).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity"),
        F.sum("profit").alias("profit"), ratio(F.sum("profit"), F.sum("sales")).alias("margin"),
        F.avg(F.col("discount").cast("double")).alias("avg_discount"), F.avg(days_to_ship()).cast("double").alias("ship_days"),
    )


REPORT_ORDERS_SQL = with_clean_ctes(f"""
SELECT order_id, count(*) AS lines, sum(sales) AS sales, sum(quantity) AS quantity, sum(profit) AS profit,
       {_d("sum(profit)", "sum(sales)")} AS margin, avg(discount) AS avg_discount,
       avg(date_diff('day', order_date, ship_date)) AS ship_days
FROM clean_lines GROUP BY order_id""")

REPORTS = {
    "report_executive": report_executive,
    "report_customers": report_customers,
    "report_products": report_products,
    "report_regions": report_regions,
    "report_orders": report_orders,
}
