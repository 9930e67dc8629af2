"""Audit of the raw order lines: one function per check, each returning a DataFrame.

Every check takes the Spark session and the folder holding ``order_rows`` and reads
the whole table. The checks never modify the data; findings are reported, not removed.
Each ``*_SQL`` constant states the same check as DuckDB SQL over a view ``order_rows``;
the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.amounts import amount4, money2
from orderlens.functions.codes import POSTAL_PATTERN, postal_text
from orderlens.functions.dates import parse_mdy, year_month
from orderlens.functions.ratios import line_margin
from orderlens.operators.dependency import dependency_violations, rows_of_mixed_keys
from orderlens.operators.duplicates import duplicate_keys, duplicate_rows, exact_duplicate_groups
from orderlens.operators.outliers import sigma_outliers
from orderlens.operators.profiling import frequencies, label_conflicts as label_conflict_groups
from orderlens.operators.profiling import null_counts as null_count_row
from orderlens.operators.profiling import rule_counts, spelling_variants
from orderlens.schema import RAW_COLUMNS
from orderlens.session import stage
from orderlens.sources.tables import order_rows

# DuckDB text of the M/d/yyyy date parse, for the reference SQL.
def _dd(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) END)"


OD, SD = _dd("order_date"), _dd("ship_date")
DAYS = f"CAST(date_diff('day', {OD}, {SD}) AS INTEGER)"
MARGIN = "(profit / NULLIF(sales, 0))"
RAW_COLS_SQL = ", ".join(RAW_COLUMNS)


def ship_days() -> Column:
    """Ship date minus order date in days; NULL unless both parse."""
    return F.datediff(parse_mdy("ship_date"), parse_mdy("order_date"))


def _raw(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    return raw if raw is not None else order_rows(spark, folder)


# --- uniqueness and duplicates -------------------------------------------------------

def duplicate_row_ids(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """Row IDs on more than one raw row, with their count ``c``."""
    return duplicate_keys(_raw(spark, folder, raw), ["row_id"])


DUPLICATE_ROW_IDS_SQL = "SELECT row_id, count(*) AS c FROM order_rows GROUP BY row_id HAVING count(*) > 1"


def duplicate_order_lines(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """Order and product pairs on more than one raw row: split lines."""
    return duplicate_keys(_raw(spark, folder, raw), ["order_id", "product_id"])


DUPLICATE_ORDER_LINES_SQL = (
    "SELECT order_id, product_id, count(*) AS c FROM order_rows GROUP BY order_id, product_id HAVING count(*) > 1"
)


def duplicate_line_rows(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """Every raw row whose (non-NULL) order and product pair repeats."""
    return duplicate_rows(_raw(spark, folder, raw), ["order_id", "product_id"])


DUPLICATE_LINE_ROWS_SQL = f"""
SELECT {", ".join("o." + c for c in RAW_COLUMNS)} FROM order_rows o
JOIN (SELECT order_id, product_id FROM order_rows
      WHERE order_id IS NOT NULL AND product_id IS NOT NULL
      GROUP BY order_id, product_id HAVING count(*) > 1) d
  ON o.order_id = d.order_id AND o.product_id = d.product_id
"""


def exact_duplicates(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """Number of distinct full rows (all 21 columns) that occur more than once."""
    return exact_duplicate_groups(_raw(spark, folder, raw))


EXACT_DUPLICATES_SQL = f"""
SELECT count(*) AS exact_dup_lines FROM (
  SELECT 1 FROM order_rows GROUP BY {RAW_COLS_SQL} HAVING count(*) > 1)
"""

# --- missing values and labels -------------------------------------------------------

NULL_COLUMNS = {
    "null_order_id": "order_id", "null_order_date": "order_date", "null_ship_date": "ship_date",
    "null_customer_id": "customer_id", "null_product_id": "product_id", "null_sales": "sales",
    "null_qty": "quantity", "null_profit": "profit", "null_category": "category",
    "null_sub_category": "sub_category", "null_region": "region", "null_state": "state",
}


def null_counts(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """NULL counts of the twelve key raw columns, in one scan."""
    return null_count_row(_raw(spark, folder, raw), NULL_COLUMNS)


NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {n}" for n, c in NULL_COLUMNS.items()
) + " FROM order_rows"


def category_spellings(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """Raw spellings of each category, grouped by lower case (not trimmed)."""
    v = spelling_variants(_raw(spark, folder, raw), "category", F.lower(F.col("category")), "cat_key")
    return v.select("cat_key", "raw_variants", "rows_")


def _duck_variants(col: str) -> str:
    return (
        f"CASE WHEN count({col}) > 0 THEN array_to_string(list_sort(list_distinct(list({col}))), ' | ') END"
    )


CATEGORY_SPELLINGS_SQL = f"""
SELECT lower(category) AS cat_key, {_duck_variants("category")} AS raw_variants, count(*) AS rows_
FROM order_rows GROUP BY lower(category)
"""

LABEL_COLUMNS = {
    "Category": "category", "Sub-Category": "sub_category", "Ship Mode": "ship_mode",
    "Segment": "segment", "Country": "country", "Region": "region", "State": "state",
    "City": "city", "Product Name": "product_name", "Customer Name": "customer_name",
}


def label_conflicts(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """Labels differing only in case or outer spaces, across ten text columns, in one scan."""
    return label_conflict_groups(_raw(spark, folder, raw), LABEL_COLUMNS)


LABEL_CONFLICTS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"""SELECT '{name}' AS col, lower(trim({c})) AS key_lower, count(DISTINCT {c}) AS variant_count,
        {_duck_variants(c)} AS raw_variants, count(*) AS rows_
        FROM order_rows GROUP BY lower(trim({c}))"""
    for name, c in LABEL_COLUMNS.items()
) + ") WHERE variant_count > 1"


def category_pairs(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """Row count per (category, sub_category) pair as written."""
    return frequencies(_raw(spark, folder, raw), ["category", "sub_category"])


CATEGORY_PAIRS_SQL = "SELECT category, sub_category, count(*) AS c FROM order_rows GROUP BY category, sub_category"

# --- dates ---------------------------------------------------------------------------

def ship_delay_stats(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """Rows shipped before ordered, and the minimum, mean and maximum shipping delay."""
    raw = _raw(spark, folder, raw).select(ship_days().alias("days"))
    return raw.agg(
        F.count_if(F.col("days") < 0).alias("ship_before_order"),
        F.min("days").alias("min_ship_days"),
        F.avg("days").cast("double").alias("avg_ship_days"),
        F.max("days").alias("max_ship_days"),
    )


SHIP_DELAY_STATS_SQL = f"""
SELECT count(*) FILTER (WHERE days < 0) AS ship_before_order, min(days) AS min_ship_days,
       avg(days) AS avg_ship_days, max(days) AS max_ship_days
FROM (SELECT {DAYS} AS days FROM order_rows)
"""


def ship_delay_outliers(spark: SparkSession, folder: str, low: int = 0, high: int = 30, raw: DataFrame | None = None) -> DataFrame:
    """Raw rows shipped before they were ordered or more than ``high`` days after."""
    days = ship_days()
    return _raw(spark, folder, raw).where((days < low) | (days > high))


SHIP_DELAY_OUTLIERS_SQL = f"SELECT {RAW_COLS_SQL} FROM order_rows WHERE {DAYS} < 0 OR {DAYS} > 30"


def date_coverage(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """First and last order date and the number of distinct order months."""
    d = _raw(spark, folder, raw).select(parse_mdy("order_date").alias("d"))
    return d.agg(
        F.min("d").alias("first_order"),
        F.max("d").alias("last_order"),
        F.count_distinct(F.trunc("d", "month")).alias("distinct_months"),
    )


DATE_COVERAGE_SQL = f"""
SELECT min(d) AS first_order, max(d) AS last_order, count(DISTINCT date_trunc('month', d)) AS distinct_months
FROM (SELECT {OD} AS d FROM order_rows)
"""


def monthly_volume(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """Rows and sales per order month (``yyyy-MM``); unparsable dates form a NULL month."""
    raw = _raw(spark, folder, raw)
    return raw.groupBy(year_month(parse_mdy("order_date")).alias("order_month")).agg(
        F.count(F.lit(1)).alias("rows_"),
        money2(F.sum(amount4("sales"))).cast("decimal(23,2)").alias("sales"),
    )


MONTHLY_VOLUME_SQL = f"""
SELECT strftime({OD}, '%Y-%m') AS order_month, count(*) AS rows_,
       CAST(round(sum(CAST(sales AS DECIMAL(22,4))), 2) AS DECIMAL(23,2)) AS sales
FROM order_rows GROUP BY 1
"""

# --- numbers -------------------------------------------------------------------------

def numeric_sanity(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """Counts of impossible or suspicious numbers and the range of discounts."""
    raw = _raw(spark, folder, raw)
    d = F.col("discount")
    out = rule_counts(
        raw,
        {
            "nonpositive_qty": F.col("quantity") <= 0,
            "negative_sales": F.col("sales") < 0,
            "negative_profit_rows": F.col("profit") < 0,
            "discount_out_of_0_1": (d < 0) | (d > 1),
        },
        extra={
            "avg_discount": F.round(F.avg(d), 3),
            "min_discount": F.min(d),
            "max_discount": F.max(d),
        },
    )
    return out.select(
        "nonpositive_qty", "negative_sales", "negative_profit_rows", "avg_discount",
        "min_discount", "max_discount", "discount_out_of_0_1",
    )


NUMERIC_SANITY_SQL = """
SELECT count(*) FILTER (WHERE quantity <= 0) AS nonpositive_qty,
       count(*) FILTER (WHERE sales < 0) AS negative_sales,
       count(*) FILTER (WHERE profit < 0) AS negative_profit_rows,
       round(avg(discount), 3) AS avg_discount, min(discount) AS min_discount,
       max(discount) AS max_discount,
       count(*) FILTER (WHERE discount < 0 OR discount > 1) AS discount_out_of_0_1
FROM order_rows
"""


def sales_sigma_outliers(spark: SparkSession, folder: str, k: float = 3.0, raw: DataFrame | None = None) -> DataFrame:
    """Raw rows whose sales lie more than ``k`` sample standard deviations from the mean."""
    return sigma_outliers(_raw(spark, folder, raw), "sales", k)


SIGMA_OUTLIERS_SQL = f"""
SELECT {", ".join("o." + c for c in RAW_COLUMNS)} FROM order_rows o,
  (SELECT avg(sales) AS mu, stddev_samp(sales) AS sigma FROM order_rows) s
WHERE o.sales > s.mu + 3 * s.sigma OR o.sales < s.mu - 3 * s.sigma
"""


def context_outliers(spark: SparkSession, folder: str, k: float = 3.0, raw: DataFrame | None = None) -> DataFrame:
    """Raw rows whose sales lie more than ``k`` sample deviations from their sub-category's mean."""
    return sigma_outliers(_raw(spark, folder, raw), "sales", k, by=["sub_category"])


CONTEXT_OUTLIERS_SQL = f"""
SELECT {", ".join("o." + c for c in RAW_COLUMNS)} FROM order_rows o
JOIN (SELECT sub_category, avg(sales) AS mu, stddev_samp(sales) AS sigma FROM order_rows GROUP BY sub_category) s
  ON o.sub_category IS NOT DISTINCT FROM s.sub_category
WHERE o.sales > s.mu + 3 * s.sigma OR o.sales < s.mu - 3 * s.sigma
"""

# --- geography -----------------------------------------------------------------------

def state_region_conflicts(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """States that appear in more than one region."""
    return dependency_violations(_raw(spark, folder, raw), ["state"], {"region_count": "region"})


STATE_REGION_CONFLICTS_SQL = (
    "SELECT state, count(DISTINCT region) AS region_count FROM order_rows GROUP BY state HAVING count(DISTINCT region) > 1"
)


def state_region_counts(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """Row count per (state, region) pair."""
    return frequencies(_raw(spark, folder, raw), ["state", "region"])


STATE_REGION_COUNTS_SQL = "SELECT state, region, count(*) AS c FROM order_rows GROUP BY state, region"


def city_region_conflicts(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """(state, city) pairs that appear in more than one region."""
    return dependency_violations(_raw(spark, folder, raw), ["state", "city"], {"region_count": "region"})


CITY_REGION_CONFLICTS_SQL = (
    "SELECT state, city, count(DISTINCT region) AS region_count FROM order_rows "
    "GROUP BY state, city HAVING count(DISTINCT region) > 1"
)


def _postal() -> Column:
    return postal_text("postal_code")


def postal_format(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """Missing (NULL or blank) and malformed postal codes, tested untrimmed."""
    p = _postal()
    return rule_counts(
        _raw(spark, folder, raw),
        {
            "blank_postal": p.isNull() | (F.trim(p) == ""),
            "invalid_format": p.isNotNull() & ~p.rlike(POSTAL_PATTERN),
        },
        extra={"total_rows": F.count(F.lit(1))},
    ).select("total_rows", "blank_postal", "invalid_format")


_DUCK_POSTAL = "CAST(postal_code AS VARCHAR)"
_DUCK_POSTAL_OK = f"regexp_full_match({_DUCK_POSTAL}, '[0-9]{{5}}(-[0-9]{{4}})?')"
POSTAL_FORMAT_SQL = f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE postal_code IS NULL OR trim({_DUCK_POSTAL}) = '') AS blank_postal,
       count(*) FILTER (WHERE postal_code IS NOT NULL AND NOT {_DUCK_POSTAL_OK}) AS invalid_format
FROM order_rows
"""


def postal_lengths(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """Histogram of trimmed postal-code lengths in bytes, skipping NULL and blank codes."""
    t = F.trim(_postal())
    return (
        _raw(spark, folder, raw)
        .where(F.col("postal_code").isNotNull() & (t != ""))
        .groupBy(F.octet_length(t).alias("zip_len"))
        .agg(F.count(F.lit(1)).alias("rows_"))
    )


POSTAL_LENGTHS_SQL = f"""
SELECT CAST(octet_length(encode(trim({_DUCK_POSTAL}))) AS INTEGER) AS zip_len, count(*) AS rows_
FROM order_rows WHERE postal_code IS NOT NULL AND trim({_DUCK_POSTAL}) <> '' GROUP BY 1
"""


def invalid_postal_samples(spark: SparkSession, folder: str, limit: int = 50, raw: DataFrame | None = None) -> DataFrame:
    """The ``limit`` smallest distinct malformed postal codes, in byte order."""
    p = _postal()
    return (
        _raw(spark, folder, raw)
        .select(p.alias("postal_code"))
        .where(F.col("postal_code").isNotNull() & (F.trim("postal_code") != "") & ~F.col("postal_code").rlike(POSTAL_PATTERN))
        .distinct()
        .orderBy("postal_code")
        .limit(limit)
    )


INVALID_POSTAL_SAMPLES_SQL = f"""
SELECT DISTINCT {_DUCK_POSTAL} AS postal_code FROM order_rows
WHERE postal_code IS NOT NULL AND trim({_DUCK_POSTAL}) <> '' AND NOT {_DUCK_POSTAL_OK}
ORDER BY 1 LIMIT 50
"""


def postal_geo_conflicts(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """Postal codes that map to more than one state or region."""
    raw = _raw(spark, folder, raw).where(F.col("postal_code").isNotNull())
    return dependency_violations(raw, ["postal_code"], {"states": "state", "regions": "region"})


POSTAL_GEO_CONFLICTS_SQL = """
SELECT postal_code, count(DISTINCT state) AS states, count(DISTINCT region) AS regions
FROM order_rows WHERE postal_code IS NOT NULL GROUP BY postal_code
HAVING count(DISTINCT state) > 1 OR count(DISTINCT region) > 1
"""

# --- business rules ------------------------------------------------------------------

def _rest_ascending(first: list[str], columns: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns if c not in first]


def high_discount_high_margin(spark: SparkSession, folder: str, limit: int | None = 200, raw: DataFrame | None = None) -> DataFrame:
    """Lines with discount >= 0.5 and line margin >= 0.3: suspicious combinations (top-k)."""
    raw = _raw(spark, folder, raw).withColumn("margin", line_margin())
    hits = raw.where((F.col("sales") > 0) & (F.col("discount") >= 0.5) & (F.col("margin") >= 0.3))
    order = [F.col("discount").desc(), F.col("margin").desc(), F.col("row_id").asc_nulls_last()]
    order += _rest_ascending(["discount", "margin", "row_id"], RAW_COLUMNS)
    # with no cap the rows are returned unsorted: a full sort would buy nothing
    return hits.orderBy(*order).limit(limit) if limit is not None else hits


HIGH_DISCOUNT_HIGH_MARGIN_SQL = f"""
SELECT {RAW_COLS_SQL}, {MARGIN} AS margin FROM order_rows
WHERE sales > 0 AND discount >= 0.5 AND {MARGIN} >= 0.3
ORDER BY discount DESC, margin DESC, row_id ASC NULLS LAST,
  {", ".join(c + " ASC NULLS LAST" for c in RAW_COLUMNS if c not in ("discount", "row_id"))}
LIMIT 200
"""


def discount_bins(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """Profitability of lines with positive sales by discount rounded to the nearest tenth."""
    raw = _raw(spark, folder, raw).where((F.col("sales") > 0) & ~F.isnan("sales"))
    return raw.groupBy((F.bround(F.col("discount") * 10, 0) / 10).alias("discount_bin")).agg(
        F.count(F.lit(1)).alias("rows_"),
        F.round(F.avg(line_margin()), 3).alias("avg_margin"),
        money2(F.sum(amount4("sales"))).cast("decimal(23,2)").alias("total_sales"),
        money2(F.sum(amount4("profit"))).cast("decimal(23,2)").alias("total_profit"),
    )


DISCOUNT_BINS_SQL = f"""
SELECT round_even(discount * 10, 0) / 10 AS discount_bin, count(*) AS rows_,
       round(avg({MARGIN}), 3) AS avg_margin,
       CAST(round(sum(CAST(sales AS DECIMAL(22,4))), 2) AS DECIMAL(23,2)) AS total_sales,
       CAST(round(sum(CAST(profit AS DECIMAL(22,4))), 2) AS DECIMAL(23,2)) AS total_profit
FROM order_rows WHERE sales > 0 AND NOT isnan(sales) GROUP BY 1
"""


def margin_range(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """Lines with non-positive sales, or a line margin above 100% or below -100%."""
    m = line_margin()
    return rule_counts(
        _raw(spark, folder, raw),
        {
            "nonpositive_sales_rows": F.col("sales") <= 0,
            "margin_gt_100pct_rows": m > 1,
            "margin_lt_neg100pct_rows": m < -1,
        },
    )


MARGIN_RANGE_SQL = f"""
SELECT count(*) FILTER (WHERE sales <= 0) AS nonpositive_sales_rows,
       count(*) FILTER (WHERE {MARGIN} > 1) AS margin_gt_100pct_rows,
       count(*) FILTER (WHERE {MARGIN} < -1) AS margin_lt_neg100pct_rows
FROM order_rows
"""

WORST_MARGIN_COLUMNS = [
    "order_id", "order_date", "category", "sub_category", "product_name", "sales",
    "discount", "quantity", "profit",
]


def worst_margins(spark: SparkSession, folder: str, limit: int | None = 50, raw: DataFrame | None = None) -> DataFrame:
    """The ``limit`` lines with the most negative margin below -100% (top-k)."""
    raw = _raw(spark, folder, raw)
    hits = raw.where((F.col("sales") > 0) & (line_margin() < -1)).withColumn("margin", F.round(line_margin(), 3))
    order = [F.col("margin").asc(), F.col("row_id").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in WORST_MARGIN_COLUMNS]
    picked = hits.orderBy(*order).limit(limit) if limit is not None else hits
    return picked.select(*WORST_MARGIN_COLUMNS, "margin")


WORST_MARGINS_SQL = f"""
SELECT {", ".join(WORST_MARGIN_COLUMNS)}, margin FROM (
  SELECT *, round({MARGIN}, 3) AS margin FROM order_rows WHERE sales > 0 AND {MARGIN} < -1
  ORDER BY margin ASC, row_id ASC NULLS LAST,
    {", ".join(c + " ASC NULLS LAST" for c in WORST_MARGIN_COLUMNS)}
  LIMIT 50)
"""


def discount_band(d: Column) -> Column:
    """Discount band, first match wins; NULL falls in the last band."""
    return (
        F.when(d == 0, "0%")
        .when(d < 0.2, "0–20%")
        .when(d < 0.4, "20–40%")
        .when(d < 0.6, "40–60%")
        .otherwise("60%+")
    )


def discount_bands(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """Mean line margin of lines with positive sales per discount band."""
    raw = _raw(spark, folder, raw).where((F.col("sales") > 0) & ~F.isnan("sales"))
    return raw.groupBy(discount_band(F.col("discount")).alias("discount_band")).agg(
        F.count(F.lit(1)).alias("rows_"), F.round(F.avg(line_margin()), 3).alias("avg_margin")
    )


DISCOUNT_BANDS_SQL = f"""
SELECT CASE WHEN discount = 0 THEN '0%' WHEN discount < 0.2 THEN '0–20%'
            WHEN discount < 0.4 THEN '20–40%' WHEN discount < 0.6 THEN '40–60%' ELSE '60%+' END AS discount_band,
       count(*) AS rows_, round(avg({MARGIN}), 3) AS avg_margin
FROM order_rows WHERE sales > 0 AND NOT isnan(sales) GROUP BY 1
"""


def ship_mode_delays(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """Shipping delay statistics per ship mode as written."""
    raw = _raw(spark, folder, raw).select("ship_mode", ship_days().alias("days"))
    return raw.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("rows_"),
        F.min("days").alias("min_days"),
        F.round(F.avg("days"), 2).alias("avg_days"),
        F.max("days").alias("max_days"),
    )


SHIP_MODE_DELAYS_SQL = f"""
SELECT ship_mode, count(*) AS rows_, min(days) AS min_days, round(avg(days), 2) AS avg_days, max(days) AS max_days
FROM (SELECT ship_mode, {DAYS} AS days FROM order_rows) GROUP BY ship_mode
"""

# --- identity across rows ------------------------------------------------------------

def order_date_span(spark: SparkSession, folder: str, max_days: int = 1, raw: DataFrame | None = None) -> DataFrame:
    """Orders whose lines carry order dates more than ``max_days`` apart."""
    raw = _raw(spark, folder, raw).select("order_id", parse_mdy("order_date").alias("d"))
    return (
        raw.groupBy("order_id")
        .agg(F.min("d").alias("min_order_dt"), F.max("d").alias("max_order_dt"), F.count(F.lit(1)).alias("line_count"))
        .withColumn("span_days", F.datediff("max_order_dt", "min_order_dt"))
        .where(F.col("span_days") > max_days)
        .select("order_id", "min_order_dt", "max_order_dt", "span_days", "line_count")
    )


ORDER_DATE_SPAN_SQL = f"""
SELECT order_id, min(d) AS min_order_dt, max(d) AS max_order_dt,
       CAST(date_diff('day', min(d), max(d)) AS INTEGER) AS span_days, count(*) AS line_count
FROM (SELECT order_id, {OD} AS d FROM order_rows) GROUP BY order_id
HAVING date_diff('day', min(d), max(d)) > 1
"""


def order_geo_conflicts(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """Orders whose lines name more than one region, state or city."""
    places = {"regions": "region", "states": "state", "cities": "city"}
    lines = rows_of_mixed_keys(_raw(spark, folder, raw), ["order_id"], list(places.values()))
    return dependency_violations(lines, ["order_id"], places)


ORDER_GEO_CONFLICTS_SQL = """
SELECT order_id, count(DISTINCT region) AS regions, count(DISTINCT state) AS states, count(DISTINCT city) AS cities
FROM order_rows GROUP BY order_id
HAVING count(DISTINCT region) > 1 OR count(DISTINCT state) > 1 OR count(DISTINCT city) > 1
"""


def order_customer_conflicts(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """Orders whose lines name more than one customer ID or customer name."""
    buyers = {"distinct_customers": "customer_id", "distinct_names": "customer_name"}
    lines = rows_of_mixed_keys(_raw(spark, folder, raw), ["order_id"], list(buyers.values()))
    return dependency_violations(lines, ["order_id"], buyers)


ORDER_CUSTOMER_CONFLICTS_SQL = """
SELECT order_id, count(DISTINCT customer_id) AS distinct_customers, count(DISTINCT customer_name) AS distinct_names
FROM order_rows GROUP BY order_id
HAVING count(DISTINCT customer_id) > 1 OR count(DISTINCT customer_name) > 1
"""


def product_id_conflicts(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """Product IDs with more than one name, listing the names."""
    return dependency_violations(
        _raw(spark, folder, raw), ["product_id"], {"name_variants": "product_name"}, {"variants": "product_name"}
    )


PRODUCT_ID_CONFLICTS_SQL = f"""
SELECT product_id, count(DISTINCT product_name) AS name_variants, {_duck_variants("product_name")} AS variants
FROM order_rows GROUP BY product_id HAVING count(DISTINCT product_name) > 1
"""


def product_name_conflicts(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """Product names used by more than one product ID, listing the IDs."""
    return dependency_violations(
        _raw(spark, folder, raw), ["product_name"], {"id_variants": "product_id"}, {"ids": "product_id"}
    )


PRODUCT_NAME_CONFLICTS_SQL = f"""
SELECT product_name, count(DISTINCT product_id) AS id_variants, {_duck_variants("product_id")} AS ids
FROM order_rows GROUP BY product_name HAVING count(DISTINCT product_id) > 1
"""


def product_name_support(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """For product IDs with several names, the raw rows carrying each name."""
    raw = _raw(spark, folder, raw).where(F.col("product_id").isNotNull() & F.col("product_name").isNotNull())
    pairs = frequencies(raw, ["product_id", "product_name"], "row_count")
    conflicted = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("_names")).where(F.col("_names") > 1)
    return pairs.join(conflicted.select("product_id"), "product_id", "left_semi")


PRODUCT_NAME_SUPPORT_SQL = """
SELECT product_id, product_name, count(*) AS row_count FROM order_rows
WHERE product_id IS NOT NULL AND product_name IS NOT NULL
  AND product_id IN (SELECT product_id FROM order_rows WHERE product_id IS NOT NULL
                     GROUP BY product_id HAVING count(DISTINCT product_name) > 1)
GROUP BY product_id, product_name
"""

REGIONS = ["West", "East", "Central", "South"]
YEARS = [2014, 2015, 2016, 2017]
SHIP_MODES = {"same_day": "Same Day", "first_class": "First Class", "second_class": "Second Class", "standard_class": "Standard Class"}


def _crosstab_rules(years: list[int]) -> dict[str, Column]:
    d = F.col("discount")
    year = F.year(parse_mdy("order_date"))
    rules: dict[str, Column] = {r: F.col("region") == r for r in REGIONS}
    rules.update({f"y{y}": year == y for y in years})
    rules.update({name: F.col("ship_mode") == mode for name, mode in SHIP_MODES.items()})
    rules["disc_0"] = d == 0
    for i in range(1, 9):
        rules[f"disc_{i * 10}"] = (d >= i / 10) & (d < (i + 1) / 10)
    rules["disc_90plus"] = d >= 0.9
    return rules


def product_conflict_crosstab(spark: SparkSession, folder: str, years: list[int] | None = None, raw: DataFrame | None = None) -> DataFrame:
    """For names used by several IDs, each ID's rows by region, year, ship mode and discount."""
    raw = _raw(spark, folder, raw)
    multi = (
        raw.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.count_distinct("product_id").alias("_ids"))
        .where(F.col("_ids") > 1)
        .select("product_name")
    )
    # written first: the planner then broadcasts a small list instead of shuffling rows by name
    rows = raw.join(stage(multi, "shared_names"), "product_name", "left_semi")
    rules = _crosstab_rules(years or YEARS)
    return rows.groupBy("product_name", "product_id").agg(
        *[F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in rules.items()],
        F.count(F.lit(1)).alias("total_rows"),
    )


def _crosstab_sql() -> str:
    parts = [f"count(*) FILTER (WHERE region = '{r}') AS {r}" for r in REGIONS]
    parts += [f"count(*) FILTER (WHERE year({OD}) = {y}) AS y{y}" for y in YEARS]
    parts += [f"count(*) FILTER (WHERE ship_mode = '{m}') AS {n}" for n, m in SHIP_MODES.items()]
    parts.append("count(*) FILTER (WHERE discount = 0) AS disc_0")
    parts += [
        f"count(*) FILTER (WHERE discount >= {i}/10 AND discount < {i + 1}/10) AS disc_{i * 10}" for i in range(1, 9)
    ]
    parts.append("count(*) FILTER (WHERE discount >= 0.9) AS disc_90plus")
    parts.append("count(*) AS total_rows")
    return f"""
SELECT product_name, product_id, {", ".join(parts)} FROM order_rows
WHERE product_name IN (SELECT product_name FROM order_rows WHERE product_name IS NOT NULL
                       GROUP BY product_name HAVING count(DISTINCT product_id) > 1)
GROUP BY product_name, product_id
"""


PRODUCT_CONFLICT_CROSSTAB_SQL = _crosstab_sql()


def product_segments(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """Products sold to more than one customer segment (informational)."""
    raw = _raw(spark, folder, raw).where(F.col("product_id").isNotNull())
    return dependency_violations(raw, ["product_id"], {"segments": "segment"})


PRODUCT_SEGMENTS_SQL = """
SELECT product_id, count(DISTINCT segment) AS segments FROM order_rows
WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(DISTINCT segment) > 1
"""

# --- structure -----------------------------------------------------------------------

def preview(spark: SparkSession, folder: str, n: int = 10, raw: DataFrame | None = None) -> DataFrame:
    """The first ``n`` raw rows in row-id order (then by every column), to eyeball the export."""
    order = [F.col(c).asc_nulls_last() for c in RAW_COLUMNS]
    return _raw(spark, folder, raw).orderBy(*order).limit(n)


PREVIEW_SQL = f"SELECT * FROM order_rows ORDER BY {', '.join(c + ' ASC NULLS LAST' for c in RAW_COLUMNS)} LIMIT 10"


def schema_of(df: DataFrame) -> DataFrame:
    """One row per column: name and Spark SQL type, in column order."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def raw_schema(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """Name and type of every raw column, as read."""
    return schema_of(_raw(spark, folder, raw))


def row_count(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """Number of raw rows."""
    return _raw(spark, folder, raw).agg(F.count(F.lit(1)).alias("row_count"))


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM order_rows"
