"""Tables answering the business questions of the report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.codes import POSTAL_PATTERN, postal_text
from orderlens.functions.ratios import growth, ratio
from orderlens.operators.dependency import dependency_violations
from orderlens.operators.duplicates import all_present
from orderlens.plans.cleaning import clean_lines, with_clean_ctes
from orderlens.plans.kpis import _d, _g, month_start, order_year, top_n
from orderlens.sources.tables import order_rows


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_lines(spark, folder)


def biz_sales_profit_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, profit, quantity and margin per quarter, with the quarter's share of its year."""
    q = _clean(spark, folder).groupBy(order_year(), F.quarter("order_date").alias("quarter")).agg(
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit"), F.sum("quantity").alias("quantity"),
        ratio(F.sum("profit"), F.sum("sales")).alias("margin"),
    )
    year = Window.partitionBy("order_year")  # four rows per year at most
    return q.withColumn("year_share", ratio("sales", F.sum("sales").over(year)))


BIZ_SALES_PROFIT_TREND_SQL = with_clean_ctes(f"""
, q AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(quarter(order_date) AS INTEGER) AS quarter,
               sum(sales) AS sales, sum(profit) AS profit, sum(quantity) AS quantity,
               {_d("sum(profit)", "sum(sales)")} AS margin FROM clean_lines GROUP BY 1, 2)
SELECT *, {_d("sales", "sum(sales) OVER (PARTITION BY order_year)")} AS year_share FROM q""")


def _with_prior_year(yearly: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Left-join each row to the same keys one calendar year earlier (``_prior_<col>``)."""
    prior = yearly.select(
        *keys, (F.col("order_year") + 1).alias("order_year"), *[F.col(c).alias(f"_prior_{c}") for c in cols]
    )
    return yearly.join(prior, [*keys, "order_year"], "left")


def biz_volume_vs_price(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly quantity growth beside growth in sales and in sales per product, and margin change."""
    y = _clean(spark, folder).groupBy(order_year()).agg(
        F.sum("quantity").alias("quantity"), F.sum("sales").alias("sales"),
        ratio(F.sum("sales"), F.count_distinct("product_id")).alias("sales_per_product"),
        ratio(F.sum("profit"), F.sum("sales")).alias("margin"),
    )
    j = _with_prior_year(y, [], ["quantity", "sales", "sales_per_product", "margin"])
    return j.select(
        "order_year", "quantity", "sales", "sales_per_product", "margin",
        growth("quantity", "_prior_quantity").alias("quantity_growth"),
        growth("sales", "_prior_sales").alias("sales_growth"),
        growth("sales_per_product", "_prior_sales_per_product").alias("sales_per_product_growth"),
        (F.col("margin") - F.col("_prior_margin")).alias("margin_change"),
    )


BIZ_VOLUME_VS_PRICE_SQL = with_clean_ctes(f"""
, y AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year, sum(quantity) AS quantity, sum(sales) AS sales,
               {_d("sum(sales)", "count(DISTINCT product_id)")} AS sales_per_product,
               {_d("sum(profit)", "sum(sales)")} AS margin FROM clean_lines GROUP BY 1)
SELECT y.*, {_g("y.quantity", "p.quantity")} AS quantity_growth, {_g("y.sales", "p.sales")} AS sales_growth,
       {_g("y.sales_per_product", "p.sales_per_product")} AS sales_per_product_growth,
       y.margin - p.margin AS margin_change
FROM y LEFT JOIN y p ON p.order_year = y.order_year - 1""")


def _all_and_per_year(clean: DataFrame, keys: list[str], aggs: list[Column]) -> DataFrame:
    """The same aggregate over all years (``order_year`` NULL) and per year."""
    overall = clean.groupBy(*keys).agg(*aggs).withColumn("order_year", F.lit(None).cast("int"))
    per_year = clean.groupBy(order_year(), *keys).agg(*aggs)
    return overall.unionByName(per_year)


def biz_segment_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Segments ranked by profit and by margin, over all years and per year."""
    aggs = [
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit"), F.sum("quantity").alias("quantity"),
        ratio(F.sum("profit"), F.sum("sales")).alias("margin"),
    ]
    s = _all_and_per_year(_clean(spark, folder), ["segment"], aggs)
    scope = Window.partitionBy("order_year")  # a handful of segments per scope
    return s.select(
        "order_year", "segment", "sales", "profit", "quantity", "margin",
        F.rank().over(scope.orderBy(F.col("profit").desc())).alias("profit_rank"),
        F.rank().over(scope.orderBy(F.col("margin").desc_nulls_last())).alias("margin_rank"),
    )


BIZ_SEGMENT_PROFIT_SQL = with_clean_ctes(f"""
, s AS (SELECT CAST(NULL AS INTEGER) AS order_year, segment, sum(sales) AS sales, sum(profit) AS profit,
               sum(quantity) AS quantity, {_d("sum(profit)", "sum(sales)")} AS margin FROM clean_lines GROUP BY segment
        UNION ALL
        SELECT CAST(year(order_date) AS INTEGER), segment, sum(sales), sum(profit), sum(quantity),
               {_d("sum(profit)", "sum(sales)")} FROM clean_lines GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (PARTITION BY order_year ORDER BY profit DESC) AS INTEGER) AS profit_rank,
       CAST(rank() OVER (PARTITION BY order_year ORDER BY margin DESC NULLS LAST) AS INTEGER) AS margin_rank
FROM s""")


def biz_repeat_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and their profit by number of active months, over all years and per year.

    Months are counted per (customer, year) once; a customer's count over all years is
    the sum of its yearly counts, since months of different years never coincide.
    """
    per_year = _clean(spark, folder).groupBy("customer_id", order_year()).agg(
        F.count_distinct(month_start()).alias("num_months"), F.sum("profit").alias("profit")
    )
    overall = per_year.groupBy("customer_id").agg(
        F.sum("num_months").alias("num_months"), F.sum("profit").alias("profit")
    ).withColumn("order_year", F.lit(None).cast("int"))
    scopes = per_year.unionByName(overall)
    return scopes.groupBy("order_year", F.col("num_months").cast("bigint").alias("num_months")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("profit").cast("decimal(22,2)").alias("profit")
    )


BIZ_REPEAT_CUSTOMERS_SQL = with_clean_ctes("""
, c AS (SELECT NULL::INTEGER AS order_year, customer_id, count(DISTINCT date_trunc('month', order_date)) AS num_months,
               sum(profit) AS profit FROM clean_lines GROUP BY customer_id
        UNION ALL
        SELECT CAST(year(order_date) AS INTEGER), customer_id, count(DISTINCT date_trunc('month', order_date)),
               sum(profit) FROM clean_lines GROUP BY 1, 2)
SELECT order_year, num_months, count(*) AS customers, CAST(sum(profit) AS DECIMAL(22,2)) AS profit FROM c GROUP BY 1, 2""")


def biz_product_leaders(spark: SparkSession, folder: str, n: int = 10, min_profit: float = 1000) -> DataFrame:
    """Top products by sales, by profit, and by margin among products earning over ``min_profit``."""
    totals = _clean(spark, folder).groupBy("product_id").agg(
        F.max("product_name").alias("product_name"), F.min("category").alias("category"),
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
        ratio(F.sum("profit"), F.sum("sales")).alias("margin"),
    )
    lists = {
        "sales": top_n(totals, "product_id", "sales", n),
        "profit": top_n(totals, "product_id", "profit", n),
        "margin": top_n(totals.where(F.col("profit") > min_profit), "product_id", "margin", n),
    }
    cols = ["rank", "product_id", "product_name", "category", "sales", "profit", "margin"]
    parts = [df.select(F.lit(name).alias("list"), *cols) for name, df in lists.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


BIZ_PRODUCT_LEADERS_SQL = with_clean_ctes(f"""
, t AS (SELECT product_id, max(product_name) AS product_name, min(category) AS category, sum(sales) AS sales,
               sum(profit) AS profit, {_d("sum(profit)", "sum(sales)")} AS margin FROM clean_lines GROUP BY 1)
SELECT 'sales' AS list, CAST(row_number() OVER (ORDER BY sales DESC, product_id) AS INTEGER) AS rank, *
FROM t QUALIFY row_number() OVER (ORDER BY sales DESC, product_id) <= 10
UNION ALL
SELECT 'profit', CAST(row_number() OVER (ORDER BY profit DESC, product_id) AS INTEGER), *
FROM t QUALIFY row_number() OVER (ORDER BY profit DESC, product_id) <= 10
UNION ALL
SELECT 'margin', CAST(row_number() OVER (ORDER BY margin DESC, product_id) AS INTEGER), *
FROM t WHERE profit > 1000 AND margin IS NOT NULL QUALIFY row_number() OVER (ORDER BY margin DESC, product_id) <= 10""")


def _conflict_count(df: DataFrame, key: str, value: str) -> DataFrame:
    v = dependency_violations(df.where(F.col(key).isNotNull()), [key], {"_n": value})
    return v.agg(F.count(F.lit(1)).alias("findings"))


def identity_summary(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Conflicting product IDs and names, before and after cleaning."""
    parts = []
    for stage, df in (("raw", raw), ("clean", clean)):
        for measure, key, value in (
            ("ids_with_several_names", "product_id", "product_name"),
            ("names_with_several_ids", "product_name", "product_id"),
        ):
            parts.append(_conflict_count(df, key, value).select(F.lit(stage).alias("stage"), F.lit(measure).alias("measure"), "findings"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def biz_sku_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Conflicting product IDs and names before and after cleaning."""
    return identity_summary(order_rows(spark, folder), _clean(spark, folder))


def _conflicts_sql(table: str, key: str, value: str) -> str:
    return (
        f"(SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} "
        f"HAVING count(DISTINCT {value}) > 1))"
    )


BIZ_SKU_CONSISTENCY_SQL = with_clean_ctes("\n" + "\nUNION ALL\n".join(
    f"SELECT '{stage}' AS stage, '{measure}' AS measure, {_conflicts_sql(table, k, v)} AS findings"
    for stage, table in (("raw", "order_rows"), ("clean", "clean_lines"))
    for measure, k, v in (
        ("ids_with_several_names", "product_id", "product_name"),
        ("names_with_several_ids", "product_name", "product_id"),
    )
))


def biz_region_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Regions ranked by sales and profit, with quantity, profit per customer and Q4 share."""
    r = _clean(spark, folder).groupBy("region").agg(
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit"), F.sum("quantity").alias("quantity"),
        ratio(F.sum("profit"), F.count_distinct("customer_id")).alias("profit_per_customer"),
        ratio(F.sum(F.when(F.quarter("order_date") == 4, F.col("sales"))), F.sum("sales")).alias("_q4"),
    )
    regions = Window.orderBy(F.col("sales").desc())  # one row per region value
    return r.select(
        "region", "sales", "profit", "quantity", "profit_per_customer",
        F.coalesce(F.col("_q4"), F.when(F.col("sales") != 0, F.lit(0.0))).alias("q4_share"),
        F.rank().over(regions).alias("sales_rank"),
        F.rank().over(Window.orderBy(F.col("profit").desc())).alias("profit_rank"),
    )


BIZ_REGION_RANKING_SQL = with_clean_ctes(f"""
, r AS (SELECT region, sum(sales) AS sales, sum(profit) AS profit, sum(quantity) AS quantity,
               {_d("sum(profit)", "count(DISTINCT customer_id)")} AS profit_per_customer,
               {_d("COALESCE(sum(sales) FILTER (WHERE quarter(order_date) = 4), 0)", "sum(sales)")} AS q4_share
        FROM clean_lines GROUP BY region)
SELECT *, CAST(rank() OVER (ORDER BY sales DESC) AS INTEGER) AS sales_rank,
       CAST(rank() OVER (ORDER BY profit DESC) AS INTEGER) AS profit_rank FROM r""")


def _geo_measures(df: DataFrame, postal: Column, trimmed: bool) -> DataFrame:
    tested = F.trim(postal) if trimmed else postal
    counts = df.agg(
        F.count_if(postal.isNull() | (F.trim(postal) == "")).alias("blank_postal"),
        F.count_if(postal.isNotNull() & ~tested.rlike(POSTAL_PATTERN)).alias("invalid_postal"),
    )
    states = dependency_violations(df.where(F.col("state").isNotNull()), ["state"], {"_n": "region"}).agg(
        F.count(F.lit(1)).alias("states_in_several_regions"))
    cities = dependency_violations(df.where(all_present(["state", "city"])), ["state", "city"], {"_n": "region"}).agg(
        F.count(F.lit(1)).alias("cities_in_several_regions"))
    codes = dependency_violations(
        df.where(postal.isNotNull()).withColumn("_postal", postal), ["_postal"], {"_s": "state", "_r": "region"}
    ).agg(F.count(F.lit(1)).alias("postal_in_several_states_or_regions"))
    wide = counts.select(
        "blank_postal", "invalid_postal", states.scalar().alias("states_in_several_regions"),
        cities.scalar().alias("cities_in_several_regions"), codes.scalar().alias("postal_in_several_states_or_regions"),
    )
    names = ["blank_postal", "invalid_postal", "states_in_several_regions", "cities_in_several_regions",
             "postal_in_several_states_or_regions"]
    return wide.unpivot([], names, "measure", "findings")


def geo_summary(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Invalid postal codes and geographic conflicts before and after cleaning."""
    r = _geo_measures(raw, postal_text("postal_code"), trimmed=False).withColumn("stage", F.lit("raw"))
    c = _geo_measures(clean, F.col("postal_code"), trimmed=True).withColumn("stage", F.lit("clean"))
    return r.unionByName(c).select("stage", "measure", F.col("findings").cast("bigint"))


def biz_geo_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid postal codes and geographic conflicts before and after cleaning."""
    return geo_summary(order_rows(spark, folder), _clean(spark, folder))


def _geo_sql(stage: str, table: str, postal: str, trimmed: bool) -> str:
    tested = f"trim({postal})" if trimmed else postal
    ok = f"regexp_full_match({tested}, '[0-9]{{5}}(-[0-9]{{4}})?')"
    measures = {
        "blank_postal": f"(SELECT count(*) FROM {table} WHERE {postal} IS NULL OR trim({postal}) = '')",
        "invalid_postal": f"(SELECT count(*) FROM {table} WHERE {postal} IS NOT NULL AND NOT {ok})",
        "states_in_several_regions": _conflicts_sql(table, "state", "region"),
        "cities_in_several_regions": f"(SELECT count(*) FROM (SELECT 1 FROM {table} WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY state, city HAVING count(DISTINCT region) > 1))",
        "postal_in_several_states_or_regions": f"(SELECT count(*) FROM (SELECT 1 FROM {table} WHERE {postal} IS NOT NULL GROUP BY {postal} HAVING count(DISTINCT state) > 1 OR count(DISTINCT region) > 1))",
    }
    return "\nUNION ALL\n".join(f"SELECT '{stage}' AS stage, '{m}' AS measure, {q} AS findings" for m, q in measures.items())


BIZ_GEO_QUALITY_SQL = with_clean_ctes(
    "\n" + _geo_sql("raw", "order_rows", "CAST(postal_code AS VARCHAR)", False)
    + "\nUNION ALL\n" + _geo_sql("clean", "clean_lines", "postal_code", True)
)


def biz_order_value_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and sales per order by year, over all categories and per category, with change."""
    aggs = [F.count_distinct("order_id").alias("orders"), F.sum("sales").alias("sales")]
    c = _clean(spark, folder)
    overall = c.groupBy(order_year()).agg(*aggs).withColumn("category", F.lit(None).cast("string"))
    per_cat = c.groupBy("category", order_year()).agg(*aggs)
    y = overall.unionByName(per_cat).withColumn("sales_per_order", ratio("sales", "orders"))
    prior = y.select(
        F.col("category").alias("_pc"), (F.col("order_year") + 1).alias("_py"),
        F.col("orders").alias("_po"), F.col("sales_per_order").alias("_pspo"),
    )
    cond = F.col("category").eqNullSafe(F.col("_pc")) & (F.col("order_year") == F.col("_py"))
    return y.join(prior, cond, "left").select(
        "category", "order_year", "orders", "sales", "sales_per_order",
        growth("orders", "_po").alias("orders_growth"), growth("sales_per_order", "_pspo").alias("sales_per_order_growth"),
    )


BIZ_ORDER_VALUE_TREND_SQL = with_clean_ctes(f"""
, y AS (SELECT NULL::VARCHAR AS category, CAST(year(order_date) AS INTEGER) AS order_year, count(DISTINCT order_id) AS orders,
               sum(sales) AS sales FROM clean_lines GROUP BY 2
        UNION ALL
        SELECT category, CAST(year(order_date) AS INTEGER), count(DISTINCT order_id), sum(sales) FROM clean_lines GROUP BY 1, 2),
  z AS (SELECT *, {_d("sales", "orders")} AS sales_per_order FROM y)
SELECT z.category, z.order_year, z.orders, z.sales, z.sales_per_order, {_g("z.orders", "p.orders")} AS orders_growth,
       {_g("z.sales_per_order", "p.sales_per_order")} AS sales_per_order_growth
FROM z LEFT JOIN z p ON p.category IS NOT DISTINCT FROM z.category AND p.order_year = z.order_year - 1""")


def biz_order_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, profit and quantity per order for each calendar month, all years pooled."""
    m = _clean(spark, folder).groupBy(F.month("order_date").alias("month")).agg(
        F.count_distinct("order_id").alias("orders"), F.sum("sales").alias("_s"), F.sum("profit").alias("_p"),
        F.sum("quantity").alias("_q"),
    )
    return m.select(
        "month", "orders", ratio("_s", "orders").alias("sales_per_order"),
        ratio("_p", "orders").alias("profit_per_order"), ratio("_q", "orders").alias("quantity_per_order"),
    )


BIZ_ORDER_SEASONALITY_SQL = with_clean_ctes(f"""
SELECT CAST(month(order_date) AS INTEGER) AS month, count(DISTINCT order_id) AS orders,
       {_d("sum(sales)", "count(DISTINCT order_id)")} AS sales_per_order,
       {_d("sum(profit)", "count(DISTINCT order_id)")} AS profit_per_order,
       {_d("sum(quantity)", "count(DISTINCT order_id)")} AS quantity_per_order
FROM clean_lines GROUP BY 1""")
