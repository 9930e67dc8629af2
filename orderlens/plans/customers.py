"""How customers develop: moves between segments, and whether new customers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import year_month
from orderlens.functions.ratios import ratio
from orderlens.plans.cleaning import clean_lines, with_clean_ctes


def segment_moves(clean: DataFrame) -> DataFrame:
    """Customers whose main segment of a year differs from that of their previous active year.

    Segments compare without case and outer spaces. Lines are counted per customer, year and
    segment first, so the windows see a few rows per customer.
    """
    lines = clean.select("customer_id", F.year("order_date").alias("order_year"), F.lower(F.trim("segment")).alias("segment"))
    counts = lines.groupBy("customer_id", "order_year", "segment").agg(F.count("*").alias("n"))
    main = counts.groupBy("customer_id", "order_year").agg(F.min(F.struct(-F.col("n"), "segment")).alias("top")).select("customer_id", "order_year", "top.segment")
    years = Window.partitionBy("customer_id").orderBy("order_year")
    before = main.withColumn("prev_year", F.lag("order_year").over(years)).withColumn("prev_segment", F.lag("segment").over(years))
    return before.where(F.col("segment") != F.col("prev_segment"))


def kpi_customer_segments_migration(spark: SparkSession, folder: str) -> DataFrame:
    """The segment each moving customer left and the one it joined, by year."""
    return segment_moves(clean_lines(spark, folder))


KPI_CUSTOMER_SEGMENTS_MIGRATION_SQL = with_clean_ctes("""
, counted AS (SELECT customer_id, CAST(year(order_date) AS INTEGER) AS order_year, lower(trim(segment)) AS segment, count(*) AS n FROM clean_lines GROUP BY ALL),
main AS (SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY customer_id, order_year ORDER BY n DESC, segment) = 1)
SELECT a.customer_id, a.order_year, a.segment, b.order_year AS prev_year, b.segment AS prev_segment
FROM main a ASOF JOIN main b ON a.customer_id = b.customer_id AND a.order_year > b.order_year WHERE a.segment <> b.segment""")


def cohorts(clean: DataFrame) -> DataFrame:
    """Per month of first order and months since: how many of its customers bought, and for how much."""
    monthly = clean.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort").cast("int")
    grouped = monthly.withColumn("cohort", first).groupBy("cohort", since.alias("months_since")).agg(
        F.count("*").alias("customers"), F.sum("sales").cast("decimal(22,2)").alias("total_sales"), F.sum("profit").cast("decimal(22,2)").alias("total_profit")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return grouped.withColumn("cohort_customers", size).select(
        year_month("cohort").alias("cohort_month"), "months_since", "cohort_customers", "customers",
        ratio("customers", "cohort_customers").alias("retention"), "total_sales", "total_profit",
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each month's new customers buy again in later months."""
    return cohorts(clean_lines(spark, folder))


COHORT_RETENTION_SQL = with_clean_ctes("""
, firsts AS (SELECT customer_id, min(order_date) AS first_date FROM clean_lines GROUP BY 1),
placed AS (SELECT c.*, strftime(first_date, '%Y-%m') AS cohort_month,
  CAST((year(order_date) - year(first_date)) * 12 + month(order_date) - month(first_date) AS INTEGER) AS months_since FROM clean_lines c JOIN firsts USING (customer_id)),
sizes AS (SELECT strftime(first_date, '%Y-%m') AS cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY 1)
SELECT cohort_month, months_since, any_value(cohort_customers) AS cohort_customers, count(DISTINCT customer_id) AS customers,
  count(DISTINCT customer_id) / any_value(cohort_customers) AS retention, sum(sales) AS total_sales, sum(profit) AS total_profit
FROM placed JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since""")


def product_pairs(clean: DataFrame) -> DataFrame:
    """Products bought together in one order, with how much likelier that is than by chance.

    Every order lists its distinct products once; its pairs are what the result counts.
    """
    baskets = clean.select("order_id", "product_id").distinct()
    total = baskets.agg(F.count_distinct("order_id")).scalar()
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    first, second = baskets.withColumnRenamed("product_id", "product_a"), baskets.withColumnRenamed("product_id", "product_b")
    pairs = first.join(second, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_both"))
    named = pairs.join(orders.toDF("product_a", "orders_a"), "product_a").join(orders.toDF("product_b", "orders_b"), "product_b")
    lift = F.col("orders_both").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return named.select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def basket_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that share orders, as the basis for bundles."""
    return product_pairs(clean_lines(spark, folder))


BASKET_PRODUCT_PAIRS_SQL = with_clean_ctes("""
, baskets AS (SELECT DISTINCT order_id, product_id FROM clean_lines),
orders AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
  count(*) * (SELECT count(DISTINCT order_id) FROM baskets)::DOUBLE / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN orders x ON x.product_id = a.product_id JOIN orders y ON y.product_id = b.product_id GROUP BY 1, 2""")
