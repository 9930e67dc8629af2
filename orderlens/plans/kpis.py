"""KPIs over the clean order lines.

The DataFrame-level functions take the clean table (or any filtered slice of it) and
return small aggregates; the ``(spark, folder)`` wrappers build the clean table from
``order_rows`` first. Margins are ratios of sums, recomputed at each grouping level.
Money totals keep the clean table's exact decimals; ratios are doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.ratios import growth, ratio
from orderlens.plans.cleaning import clean_lines, with_clean_ctes

# Expected shipping days per ship mode, for the late-shipment rate.
EXPECTED_SHIP_DAYS = {"Same Day": 0, "First Class": 2, "Second Class": 3, "Standard Class": 5}


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_lines(spark, folder)


def order_year() -> Column:
    return F.year("order_date").alias("order_year")


def month_start(c: str = "order_date") -> Column:
    return F.trunc(F.col(c), "month")


def headline_aggs() -> list[Column]:
    """Lines, totals, margin, distinct orders and mean discount of a group of lines."""
    return [
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("profit").alias("total_profit"),
        ratio(F.sum("profit"), F.sum("sales")).alias("margin"),
        F.count_distinct("order_id").alias("orders"),
        F.avg(F.col("discount").cast("double")).alias("avg_discount"),
    ]


def core_kpis(clean: DataFrame) -> DataFrame:
    """One row of headline totals; sums are 0 and ratios NULL on no lines."""
    return clean.agg(*headline_aggs()).select(
        F.coalesce("total_sales", F.lit(0).cast("decimal(22,2)")).alias("total_sales"),
        F.coalesce("total_quantity", F.lit(0).cast("bigint")).alias("total_quantity"),
        F.coalesce("total_profit", F.lit(0).cast("decimal(22,2)")).alias("total_profit"),
        "margin", "orders", "avg_discount",
    )


def kpi_core(spark: SparkSession, folder: str) -> DataFrame:
    """Headline totals of the clean table."""
    return core_kpis(_clean(spark, folder))


KPI_CORE_SQL = with_clean_ctes("""
SELECT COALESCE(sum(sales), 0) AS total_sales, COALESCE(sum(quantity), 0) AS total_quantity,
       COALESCE(sum(profit), 0) AS total_profit,
       CAST(sum(profit) AS DOUBLE) / NULLIF(CAST(sum(sales) AS DOUBLE), 0) AS margin,
       count(DISTINCT order_id) AS orders, avg(discount) AS avg_discount
FROM clean_lines""")

_DIV = "CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0)"


def _d(a: str, b: str) -> str:
    return _DIV.format(a=a, b=b)


def per_entity(clean: DataFrame, entity: str, by: list[Column], prefix: str) -> DataFrame:
    """Sales, profit and quantity per distinct ``entity`` within each ``by`` group."""
    return clean.groupBy(*by).agg(
        F.count_distinct(entity).alias(prefix),
        F.sum("sales").alias("_s"), F.sum("profit").alias("_p"), F.sum("quantity").alias("_q"),
    )


def kpi_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, profit and quantity per distinct customer, per order year."""
    g = per_entity(_clean(spark, folder), "customer_id", [order_year()], "customers")
    return g.select(
        "order_year", "customers",
        ratio("_s", "customers").alias("sales_per_customer"),
        ratio("_p", "customers").alias("profit_per_customer"),
        ratio("_q", "customers").alias("quantity_per_customer"),
    )


KPI_PER_CUSTOMER_SQL = with_clean_ctes(f"""
SELECT CAST(year(order_date) AS INTEGER) AS order_year, count(DISTINCT customer_id) AS customers,
       {_d("sum(sales)", "count(DISTINCT customer_id)")} AS sales_per_customer,
       {_d("sum(profit)", "count(DISTINCT customer_id)")} AS profit_per_customer,
       {_d("sum(quantity)", "count(DISTINCT customer_id)")} AS quantity_per_customer
FROM clean_lines GROUP BY 1""")


def kpi_per_order_product(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, profit and quantity per distinct order and per distinct product, by year."""
    c = _clean(spark, folder)
    g = c.groupBy(order_year()).agg(
        F.count_distinct("order_id").alias("orders"), F.count_distinct("product_id").alias("products"),
        F.sum("sales").alias("_s"), F.sum("profit").alias("_p"), F.sum("quantity").alias("_q"),
    )
    return g.select(
        "order_year", "orders", "products",
        ratio("_s", "orders").alias("sales_per_order"), ratio("_p", "orders").alias("profit_per_order"),
        ratio("_q", "orders").alias("quantity_per_order"),
        ratio("_s", "products").alias("sales_per_product"), ratio("_p", "products").alias("profit_per_product"),
        ratio("_q", "products").alias("quantity_per_product"),
    )


KPI_PER_ORDER_PRODUCT_SQL = with_clean_ctes(f"""
SELECT CAST(year(order_date) AS INTEGER) AS order_year, count(DISTINCT order_id) AS orders,
       count(DISTINCT product_id) AS products,
       {_d("sum(sales)", "count(DISTINCT order_id)")} AS sales_per_order,
       {_d("sum(profit)", "count(DISTINCT order_id)")} AS profit_per_order,
       {_d("sum(quantity)", "count(DISTINCT order_id)")} AS quantity_per_order,
       {_d("sum(sales)", "count(DISTINCT product_id)")} AS sales_per_product,
       {_d("sum(profit)", "count(DISTINCT product_id)")} AS profit_per_product,
       {_d("sum(quantity)", "count(DISTINCT product_id)")} AS quantity_per_product
FROM clean_lines GROUP BY 1""")


def top_n(totals: DataFrame, id_col: str, metric: str, n: int, descending: bool = True) -> DataFrame:
    """The ``n`` rows with the largest (or smallest) ``metric``; ties go to the smaller id.

    A sort plus limit that Spark runs as a per-partition top-k, never a full sort.
    """
    m = F.col(metric).desc() if descending else F.col(metric).asc()
    ranked = totals.where(F.col(metric).isNotNull()).orderBy(m, F.col(id_col).asc()).limit(n)
    w = Window.orderBy(m, F.col(id_col).asc())  # at most n rows
    return ranked.withColumn("rank", F.row_number().over(w))


def kpi_top_customers(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the most sales and the ``n`` with the most profit."""
    totals = _clean(spark, folder).groupBy("customer_id").agg(
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit")
    )
    lists = [
        top_n(totals, "customer_id", m, n).select(F.lit(m).alias("metric"), "rank", "customer_id", F.col(m).alias("value"))
        for m in ("sales", "profit")
    ]
    return lists[0].unionByName(lists[1])


KPI_TOP_CUSTOMERS_SQL = with_clean_ctes("""
, totals AS (SELECT customer_id, sum(sales) AS sales, sum(profit) AS profit FROM clean_lines GROUP BY 1)
SELECT 'sales' AS metric, CAST(row_number() OVER (ORDER BY sales DESC, customer_id) AS INTEGER) AS rank,
       customer_id, sales AS value FROM totals QUALIFY rank <= 10
UNION ALL
SELECT 'profit', CAST(row_number() OVER (ORDER BY profit DESC, customer_id) AS INTEGER),
       customer_id, profit FROM totals QUALIFY row_number() OVER (ORDER BY profit DESC, customer_id) <= 10""")


def kpi_customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Running cumulative sales of each customer over its order dates, with the lifetime total.

    Lines are first summed per (customer, day), so even the busiest customer's window
    holds one row per active day.
    """
    daily = _clean(spark, folder).groupBy("customer_id", "order_date").agg(F.sum("sales").alias("day_sales"))
    running = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("customer_id")
    return daily.select(
        "customer_id", "order_date", "day_sales",
        F.sum("day_sales").over(running).cast("decimal(22,2)").alias("cumulative_sales"),
        F.sum("day_sales").over(whole).cast("decimal(22,2)").alias("lifetime_sales"),
    )


KPI_CUSTOMER_LIFETIME_VALUE_SQL = with_clean_ctes("""
, daily AS (SELECT customer_id, order_date, sum(sales) AS day_sales FROM clean_lines GROUP BY 1, 2)
SELECT customer_id, order_date, day_sales,
       sum(day_sales) OVER (PARTITION BY customer_id ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_sales,
       sum(day_sales) OVER (PARTITION BY customer_id) AS lifetime_sales
FROM daily""")


def product_totals(clean: DataFrame) -> DataFrame:
    return clean.groupBy("product_id").agg(
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
        ratio(F.sum("profit"), F.sum("sales")).alias("margin"),
    )


def kpi_top_bottom_products(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Top and bottom ``n`` products by sales, by profit and by margin: six lists."""
    totals = product_totals(_clean(spark, folder))
    out = None
    for metric in ("sales", "profit", "margin"):
        for direction in ("top", "bottom"):
            part = top_n(totals, "product_id", metric, n, descending=direction == "top").select(
                F.lit(metric).alias("metric"), F.lit(direction).alias("direction"), "rank", "product_id",
                F.col(metric).cast("double").alias("value"),
            )
            out = part if out is None else out.unionByName(part)
    return out


def _top_bottom_sql() -> str:
    parts = []
    for metric in ("sales", "profit", "margin"):
        for direction, order in (("top", "DESC"), ("bottom", "ASC")):
            parts.append(
                f"SELECT '{metric}' AS metric, '{direction}' AS direction, "
                f"CAST(row_number() OVER (ORDER BY {metric} {order}, product_id) AS INTEGER) AS rank, product_id, "
                f"CAST({metric} AS DOUBLE) AS value FROM totals WHERE {metric} IS NOT NULL "
                f"QUALIFY row_number() OVER (ORDER BY {metric} {order}, product_id) <= 10"
            )
    return with_clean_ctes(
        ", totals AS (SELECT product_id, sum(sales) AS sales, sum(profit) AS profit, "
        f"{_d('sum(profit)', 'sum(sales)')} AS margin FROM clean_lines GROUP BY 1)\n" + "\nUNION ALL\n".join(parts)
    )


KPI_TOP_BOTTOM_PRODUCTS_SQL = _top_bottom_sql()


def kpi_pareto_share(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Share of all sales that comes from the ``n`` best-selling products."""
    clean = _clean(spark, folder)
    totals = clean.groupBy("product_id").agg(F.sum("sales").alias("sales"))
    top = top_n(totals, "product_id", "sales", n).agg(F.sum("sales").alias("top_sales")).scalar()
    whole = clean.agg(F.sum("sales").alias("total_sales")).withColumn("top_sales", top)
    return whole.select(
        F.coalesce("top_sales", F.lit(0)).cast("decimal(22,2)").alias("top_sales"),
        F.coalesce("total_sales", F.lit(0).cast("decimal(22,2)")).alias("total_sales"),
        ratio("top_sales", "total_sales").alias("share"),
    )


KPI_PARETO_SHARE_SQL = with_clean_ctes(f"""
, top AS (SELECT sum(s) AS top_sales FROM (SELECT product_id, sum(sales) AS s FROM clean_lines GROUP BY 1
          ORDER BY s DESC, product_id LIMIT 20))
SELECT COALESCE(top_sales, 0) AS top_sales, COALESCE(t, 0) AS total_sales, {_d("top_sales", "t")} AS share
FROM top, (SELECT sum(sales) AS t FROM clean_lines)""")

GRAINS = ("week", "month", "quarter", "year")


def period_start(grain: str, c: str = "order_date") -> Column:
    """First day of the period holding the date; weeks start on Monday."""
    return F.date_trunc(grain, F.col(c)).cast("date")


def kpi_period_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, sales and profit per week, month, quarter and year, in one scan."""
    clean = _clean(spark, folder)
    periods = F.explode(F.array(*[
        F.struct(F.lit(g).alias("grain"), period_start(g).alias("period_start")) for g in GRAINS
    ])).alias("p")
    return (
        clean.select(periods, "sales", "profit")
        .groupBy("p.grain", "p.period_start")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
    )


KPI_PERIOD_TOTALS_SQL = with_clean_ctes("\n" + "\nUNION ALL\n".join(
    f"SELECT '{g}' AS grain, CAST(date_trunc('{g}', order_date) AS DATE) AS period_start, count(*) AS lines, "
    f"sum(sales) AS sales, sum(profit) AS profit FROM clean_lines GROUP BY 2"
    for g in GRAINS
))


def kpi_order_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month growth in distinct orders; an empty month breaks the chain."""
    monthly = _clean(spark, folder).groupBy(month_start().alias("month_start")).agg(
        F.count_distinct("order_id").alias("orders")
    )
    prior = monthly.select(F.add_months("month_start", 1).alias("month_start"), F.col("orders").alias("prev_orders"))
    return monthly.join(prior, "month_start", "left").select(
        "month_start", "orders", "prev_orders", growth("orders", "prev_orders").alias("growth")
    )


KPI_ORDER_GROWTH_SQL = with_clean_ctes(f"""
, m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, count(DISTINCT order_id) AS orders
        FROM clean_lines GROUP BY 1)
SELECT m.month_start, m.orders, p.orders AS prev_orders,
       CAST(m.orders - p.orders AS DOUBLE) / NULLIF(abs(CAST(p.orders AS DOUBLE)), 0) AS growth
FROM m LEFT JOIN m p ON p.month_start = CAST(m.month_start - INTERVAL 1 MONTH AS DATE)""")


def kpi_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Each calendar month's mean monthly sales against the mean of all months, ranked."""
    monthly = _clean(spark, folder).groupBy(month_start().alias("m")).agg(F.sum("sales").alias("s"))
    overall = monthly.agg(F.avg(F.col("s").cast("double")).alias("_all")).scalar()
    by_month = monthly.groupBy(F.month("m").alias("month")).agg(F.avg(F.col("s").cast("double")).alias("avg_month_sales"))
    rank_w = Window.orderBy(F.col("index").desc())  # twelve rows at most
    return (
        by_month.withColumn("index", F.try_divide(F.col("avg_month_sales"), overall))
        .withColumn("rank", F.rank().over(rank_w))
        .select("month", "avg_month_sales", "index", "rank")
    )


KPI_SEASONALITY_SQL = with_clean_ctes("""
, m AS (SELECT date_trunc('month', order_date) AS m, CAST(sum(sales) AS DOUBLE) AS s FROM clean_lines GROUP BY 1),
  b AS (SELECT CAST(month(m) AS INTEGER) AS month, avg(s) AS avg_month_sales FROM m GROUP BY 1)
SELECT month, avg_month_sales, avg_month_sales / NULLIF((SELECT avg(s) FROM m), 0) AS index,
       CAST(rank() OVER (ORDER BY avg_month_sales / NULLIF((SELECT avg(s) FROM m), 0) DESC) AS INTEGER) AS rank
FROM b""")


def days_to_ship() -> Column:
    return F.datediff("ship_date", "order_date")


def kpi_late_shipments(spark: SparkSession, folder: str, expected: dict[str, int] | None = None) -> DataFrame:
    """Mean shipping days and the share of lines shipped later than expected, per ship mode."""
    exp = expected or EXPECTED_SHIP_DAYS
    limit = F.create_map(*[x for k, v in exp.items() for x in (F.lit(k), F.lit(v))])[F.col("ship_mode")]
    lines = _clean(spark, folder).select("ship_mode", days_to_ship().alias("days"), limit.alias("_limit"))
    return (
        lines.where(F.col("_limit").isNotNull())
        .groupBy("ship_mode")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg("days").cast("double").alias("avg_ship_days"),
            F.count_if(F.col("days") > F.col("_limit")).alias("late_lines"),
        )
        .withColumn("late_share", ratio("late_lines", "lines"))
    )


KPI_LATE_SHIPMENTS_SQL = with_clean_ctes("""
, e(ship_mode, lim) AS (VALUES ('Same Day', 0), ('First Class', 2), ('Second Class', 3), ('Standard Class', 5))
SELECT c.ship_mode, count(*) AS lines, avg(date_diff('day', order_date, ship_date)) AS avg_ship_days,
       count(*) FILTER (WHERE date_diff('day', order_date, ship_date) > e.lim) AS late_lines,
       CAST(count(*) FILTER (WHERE date_diff('day', order_date, ship_date) > e.lim) AS DOUBLE) / count(*) AS late_share
FROM clean_lines c JOIN e ON c.ship_mode = e.ship_mode GROUP BY c.ship_mode""")


def kpi_ship_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, sales, profit, quantity and margin per ship mode as stored."""
    return _clean(spark, folder).groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
        F.sum("quantity").alias("quantity"), ratio(F.sum("profit"), F.sum("sales")).alias("margin"),
    )


KPI_SHIP_MODE_SQL = with_clean_ctes(f"""
SELECT ship_mode, count(*) AS lines, sum(sales) AS sales, sum(profit) AS profit, sum(quantity) AS quantity,
       {_d("sum(profit)", "sum(sales)")} AS margin FROM clean_lines GROUP BY 1""")


def kpi_discount_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Margin of orders with any discounted line against orders with none."""
    orders = _clean(spark, folder).groupBy("order_id").agg(
        (F.max("discount") > 0).alias("discounted"), F.sum("sales").alias("s"), F.sum("profit").alias("p")
    )
    return orders.groupBy("discounted").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("s").cast("decimal(22,2)").alias("sales"),
        F.sum("p").cast("decimal(22,2)").alias("profit"), ratio(F.sum("p"), F.sum("s")).alias("margin"),
    )


KPI_DISCOUNT_IMPACT_SQL = with_clean_ctes(f"""
, o AS (SELECT order_id, bool_or(discount > 0) AS discounted, sum(sales) AS s, sum(profit) AS p FROM clean_lines GROUP BY 1)
SELECT discounted, count(*) AS orders, CAST(sum(s) AS DECIMAL(22,2)) AS sales, CAST(sum(p) AS DECIMAL(22,2)) AS profit,
       {_d("sum(p)", "sum(s)")} AS margin FROM o GROUP BY 1""")


def kpi_return_risk(spark: SparkSession, folder: str, min_discount: float = 0.5, max_margin: float = -0.5) -> DataFrame:
    """Clean lines with a very high discount and a very negative line margin."""
    from orderlens.schema import KEY_COLUMNS

    c = _clean(spark, folder).withColumn("line_margin", ratio("profit", "sales"))
    return c.where((F.col("discount") >= min_discount) & (F.col("line_margin") <= max_margin)).select(
        *KEY_COLUMNS, "order_date", "discount", "sales", "profit", "line_margin"
    )


KPI_RETURN_RISK_SQL = with_clean_ctes(f"""
SELECT order_id, product_id, ship_mode, customer_id, customer_name, segment, country, city, state, region,
       category, sub_category, order_date, discount, sales, profit, {_d("profit", "sales")} AS line_margin
FROM clean_lines WHERE discount >= 0.5 AND {_d("profit", "sales")} <= -0.5""")

CONTRIBUTION_DIMENSIONS = ("segment", "category", "sub_category")


def kpi_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Share of total sales and profit by segment, by category and by sub-category, in one scan."""
    clean = _clean(spark, folder)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in CONTRIBUTION_DIMENSIONS
    ])).alias("p")
    groups = clean.select(pairs, "sales", "profit").groupBy("p.dimension", "p.value").agg(
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit")
    )
    totals = clean.agg(F.struct(F.sum("sales").alias("ts"), F.sum("profit").alias("tp"))).scalar()
    return groups.select(
        "dimension", "value", "sales", "profit",
        ratio("sales", totals["ts"]).alias("sales_share"), ratio("profit", totals["tp"]).alias("profit_share"),
    )


KPI_CONTRIBUTION_SQL = with_clean_ctes("\n, t AS (SELECT sum(sales) AS ts, sum(profit) AS tp FROM clean_lines)\n" + "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dimension, {d} AS value, sum(sales) AS sales, sum(profit) AS profit, "
    f"{_d('sum(sales)', 'any_value(t.ts)')} AS sales_share, {_d('sum(profit)', 'any_value(t.tp)')} AS profit_share "
    f"FROM clean_lines, t GROUP BY {d}"
    for d in CONTRIBUTION_DIMENSIONS
))


def kpi_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, profit and quantity per year and per month against the same period a year earlier."""
    clean = _clean(spark, folder)
    periods = F.explode(F.array(*[
        F.struct(F.lit(g).alias("grain"), period_start(g).alias("period_start")) for g in ("year", "month")
    ])).alias("p")
    totals = clean.select(periods, "sales", "profit", "quantity").groupBy("p.grain", "p.period_start").agg(
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit"), F.sum("quantity").alias("quantity")
    )
    prior = totals.select(
        "grain", F.add_months("period_start", 12).alias("period_start"),
        F.col("sales").alias("prior_sales"), F.col("profit").alias("prior_profit"), F.col("quantity").alias("prior_quantity"),
    )
    return totals.join(prior, ["grain", "period_start"], "left").select(
        "grain", "period_start", "sales", "profit", "quantity", "prior_sales", "prior_profit", "prior_quantity",
        growth("sales", "prior_sales").alias("sales_growth"),
        growth("profit", "prior_profit").alias("profit_growth"),
        growth("quantity", "prior_quantity").alias("quantity_growth"),
    )


def _g(cur: str, prior: str) -> str:
    return f"CAST({cur} - {prior} AS DOUBLE) / NULLIF(abs(CAST({prior} AS DOUBLE)), 0)"


KPI_YEAR_OVER_YEAR_SQL = with_clean_ctes(f"""
, t AS ({" UNION ALL ".join(
    f"SELECT '{g}' AS grain, CAST(date_trunc('{g}', order_date) AS DATE) AS period_start, sum(sales) AS sales, "
    f"sum(profit) AS profit, sum(quantity) AS quantity FROM clean_lines GROUP BY 2" for g in ("year", "month"))})
SELECT t.grain, t.period_start, t.sales, t.profit, t.quantity, p.sales AS prior_sales, p.profit AS prior_profit,
       p.quantity AS prior_quantity, {_g("t.sales", "p.sales")} AS sales_growth,
       {_g("t.profit", "p.profit")} AS profit_growth, {_g("t.quantity", "p.quantity")} AS quantity_growth
FROM t LEFT JOIN t p ON p.grain = t.grain AND p.period_start = CAST(t.period_start - INTERVAL 12 MONTH AS DATE)""")


def kpi_product_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, sales, profit and quantity per product."""
    return _clean(spark, folder).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
        F.sum("quantity").alias("quantity"),
    )


KPI_PRODUCT_TOTALS_SQL = with_clean_ctes("""
SELECT product_id, count(*) AS lines, sum(sales) AS sales, sum(profit) AS profit, sum(quantity) AS quantity
FROM clean_lines GROUP BY product_id""")


def kpi_profitability_index(spark: SparkSession, folder: str) -> DataFrame:
    """Profit per unit sold ("bang for buck") per category and sub-category."""
    return _clean(spark, folder).groupBy("category", "sub_category").agg(
        F.sum("quantity").alias("quantity"), F.sum("profit").alias("profit"),
        ratio(F.sum("profit"), F.sum("quantity")).alias("profit_per_unit"),
    )


KPI_PROFITABILITY_INDEX_SQL = with_clean_ctes(f"""
SELECT category, sub_category, sum(quantity) AS quantity, sum(profit) AS profit,
       {_d("sum(profit)", "sum(quantity)")} AS profit_per_unit
FROM clean_lines GROUP BY category, sub_category""")


def kpi_shipping_days(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and mean, minimum and maximum shipping days per ship mode and over all lines."""
    days = _clean(spark, folder).select("ship_mode", days_to_ship().alias("days"))
    aggs = [
        F.count(F.lit(1)).alias("lines"), F.avg("days").cast("double").alias("avg_ship_days"),
        F.min("days").alias("min_ship_days"), F.max("days").alias("max_ship_days"),
    ]
    per_mode = days.groupBy("ship_mode").agg(*aggs).withColumn("scope", F.lit("ship_mode"))
    overall = days.agg(*aggs).withColumn("ship_mode", F.lit(None).cast("string")).withColumn("scope", F.lit("all"))
    cols = ["scope", "ship_mode", "lines", "avg_ship_days", "min_ship_days", "max_ship_days"]
    return per_mode.select(*cols).unionByName(overall.select(*cols))


KPI_SHIPPING_DAYS_SQL = with_clean_ctes("""
, d AS (SELECT ship_mode, CAST(date_diff('day', order_date, ship_date) AS INTEGER) AS days FROM clean_lines)
SELECT 'ship_mode' AS scope, ship_mode, count(*) AS lines, avg(days) AS avg_ship_days, min(days) AS min_ship_days,
       max(days) AS max_ship_days FROM d GROUP BY ship_mode
UNION ALL
SELECT 'all', NULL, count(*), avg(days), min(days), max(days) FROM d""")
