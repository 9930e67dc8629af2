"""Build the typed clean order-line table from raw lines.

Steps, all lazy DataFrame transformations:

1. Vote two lookup maps from the raw rows: the most common name per product ID and the
   most common product ID per name (:func:`canonical_names`, :func:`canonical_ids`).
2. Normalise each line (:func:`normalize_lines`): parse ``M/d/yyyy`` dates, pad postal
   codes, take amounts at 4 decimals, and flag text that is present but unreadable.
3. Resolve the product: the final ID is the canonical ID of the line's name, else its
   own ID; the final name is the canonical name of the final ID.
4. Merge split lines (:func:`merge_lines`): one row per 12-column key, sums for money and
   quantity, the plain mean discount, the earliest dates, the largest postal code.
5. Enforce the clean contract (:func:`enforce_contract`): groups with a NULL, an overlong
   text, an out-of-range number or an unreadable line are set aside with a reason.
6. Number the clean rows (``clean_id``) in order of order date and key.

The lines are shuffled once, for the merge and the numbering together. The two catalogue-sized
maps are written first and broadcast up to a million rows; larger ones are joined by shuffling.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.amounts import amount4, money2, text_amount4, text_amount_is_bad
from orderlens.functions.codes import padded_postal, postal_text
from orderlens.functions.dates import bad_mdy, parse_mdy
from orderlens.operators.canonical import canonical_map
from orderlens.operators.joins import small_side
from orderlens.operators.surrogate import bucket_offsets, hash_bucket
from orderlens.schema import CLEAN_CONTRACT, CLEAN_COLUMNS, KEY_COLUMNS, clean_schema
from orderlens.session import stage
from orderlens.sources.tables import order_rows

AMOUNT_COLUMNS = ["sales", "quantity", "discount", "profit"]
DATE_COLUMNS = ["order_date", "ship_date"]
# Key columns other than the product, taken from the line as written.
LINE_KEYS = [k for k in KEY_COLUMNS if k != "product_id"]

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
MONEY_LIMIT = 10**10  # DECIMAL(12,2) holds |x| < 10^10
RATE_LIMIT = 100  # DECIMAL(6,4) holds |x| < 100


def canonical_names(raw: DataFrame) -> DataFrame:
    """``product_id, canon_product_name``: the name on most raw rows of each ID."""
    return canonical_map(raw, "product_id", "product_name", "canon_product_name")


def canonical_ids(raw: DataFrame) -> DataFrame:
    """``product_name, canon_product_id``: the ID on most raw rows of each name."""
    return canonical_map(raw, "product_name", "product_id", "canon_product_id")


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def normalize_lines(raw: DataFrame) -> DataFrame:
    """Per-line parsed values and flags, for typed raw rows or text rows from files.

    Amount columns may be numbers or text such as `` $1,234.50 ``; postal codes may be
    numbers that lost their leading zeros or text. Adds ``bad_<col>`` flags for values
    that are present but unreadable.
    """
    cols: list[Column] = [F.col(k) for k in LINE_KEYS]
    cols += [F.col("product_id").alias("raw_product_id"), F.col("product_name")]
    for d in DATE_COLUMNS:
        cols += [parse_mdy(d).alias(d), bad_mdy(d).alias(f"bad_{d}")]
    postal = F.col("postal_code")
    cols.append(padded_postal(postal if _is_text(raw, "postal_code") else postal_text(postal)).alias("postal_code"))
    for a in AMOUNT_COLUMNS:
        if _is_text(raw, a):
            cols += [text_amount4(a).alias(a), text_amount_is_bad(a).alias(f"bad_{a}")]
        else:
            cols += [amount4(a).alias(a), (F.col(a).isNotNull() & amount4(a).isNull()).alias(f"bad_{a}")]
    return raw.select(*cols)


def resolve_product_ids(lines: DataFrame, canon_ids: DataFrame) -> DataFrame:
    """Final product ID: the canonical ID of the line's name, else the line's own ID."""
    return lines.join(canon_ids, on="product_name", how="left").withColumn(
        "product_id", F.coalesce(F.col("canon_product_id"), F.col("raw_product_id"))
    )


def merge_lines(resolved: DataFrame, canon_names: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One row per 12-column key (NULL matches NULL) with merged amounts and flags.

    The canonical name is looked up after merging: it depends only on the final ID,
    which is a key, so the join sees merged rows rather than raw lines. Lines keep their own
    name only if they have no ID: an ID without a canonical name has no line with a name.

    Few lines share a key, so adding up before the shuffle would sort each task's whole input
    and save nothing. The lines are dealt out by key first and sorted in small partitions.

    ``within`` names columns that are equal on all lines of a key. The lines are then dealt out
    by these, and the result keeps them, so later steps within their values need no shuffle.
    """
    flags = [f"bad_{c}" for c in DATE_COLUMNS + AMOUNT_COLUMNS]
    lines = resolved.withColumn("product_name", F.when(F.col("product_id").isNull(), F.col("product_name")))
    lines = lines.select(*within, *KEY_COLUMNS, "product_name", *DATE_COLUMNS, "postal_code", *AMOUNT_COLUMNS, *flags)
    merged = lines.repartition(*(within or KEY_COLUMNS)).groupBy(*within, *KEY_COLUMNS).agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("product_name").alias("raw_product_name"),
        F.min("order_date").alias("order_date"),
        F.min("ship_date").alias("ship_date"),
        F.max("postal_code").alias("postal_code"),
        F.sum("sales").alias("sales_sum"),
        F.sum("quantity").alias("quantity_sum"),
        F.sum("profit").alias("profit_sum"),
        F.avg("discount").alias("discount_avg"),
        *[F.max(f).alias(f) for f in flags],
    )
    return merged.join(canon_names, on="product_id", how="left").withColumn(
        "product_name", F.coalesce(F.col("canon_product_name"), F.col("raw_product_name"))
    )


def _failures(m: DataFrame) -> Column:
    """Text naming every rule a merged group breaks; empty when it breaks none."""
    checks: list[tuple[Column, str]] = []
    values = {
        "sales": money2("sales_sum"),
        "profit": money2("profit_sum"),
        "quantity": F.round("quantity_sum", 0),
        "discount": F.round("discount_avg", 4),
    }
    for rule in CLEAN_CONTRACT:
        if rule.name == "clean_id":
            continue
        c = values.get(rule.name, F.col(rule.name))
        checks.append((c.isNull(), f"{rule.name} is NULL"))
        if rule.max_length is not None:
            checks.append((F.length(c) > rule.max_length, f"{rule.name} longer than {rule.max_length}"))
    checks += [
        (F.abs(values["sales"]) >= MONEY_LIMIT, "sales out of range"),
        (F.abs(values["profit"]) >= MONEY_LIMIT, "profit out of range"),
        (~values["quantity"].between(INT_MIN, INT_MAX), "quantity out of range"),
        (F.abs(values["discount"]) >= RATE_LIMIT, "discount out of range"),
        (F.col("bad_order_date"), "unparsable order_date"),
        (F.col("bad_ship_date"), "unparsable ship_date"),
    ]
    checks += [(F.col(f"bad_{a}"), f"unparsable {a}") for a in AMOUNT_COLUMNS]
    return F.concat_ws("; ", *[F.when(cond, F.lit(msg)) for cond, msg in checks])


def with_reasons(merged: DataFrame) -> DataFrame:
    """Merged groups with ``reason``: every rule the group breaks, empty when none."""
    return merged.withColumn("reason", _failures(merged))


def _with_group_date(resolved: DataFrame) -> DataFrame:
    """Lines with ``_day``: the order date of the group that their key is merged into.

    That is a line's own date unless the lines of its key carry several. Those few keys are found
    by their hashes alone, and written, so that their number is known before the join.
    """
    hashed = resolved.withColumn("_key", F.xxhash64(*KEY_COLUMNS))
    dates = hashed.select("_key", "order_date").repartition("_key").groupBy("_key").agg(
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last"), F.bool_or(F.col("order_date").isNull()).alias("_missing")
    )
    several = small_side(stage(dates.where("_first < _last or (_missing and _first is not null)").select("_key", "_first"), "several_order_dates"))
    return hashed.join(several, "_key", "left").withColumn("_day", F.coalesce("_first", "order_date")).drop("_key", "_first")


def numbered_groups(resolved: DataFrame, canon_names: DataFrame) -> DataFrame:
    """Merged and checked groups, stored, with the ``clean_id`` of those that break no rule.

    They are numbered like :func:`~orderlens.operators.surrogate.add_surrogate_key` does by order
    date and key. The lines are dealt out for the merge by the date and hash bucket within which
    groups are counted, so the merged groups need not be shuffled again.
    """
    place = ["_day", "_bucket"]
    lines = _with_group_date(resolved).withColumn("_bucket", hash_bucket(KEY_COLUMNS))
    checked = with_reasons(merge_lines(lines, canon_names, place))
    so_far = Window.partitionBy(*place).orderBy(*KEY_COLUMNS).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valid = F.col("reason") == ""
    # One stage boundary: the checked groups are written once to the shared folder, so
    # the clean rows, the rejected groups and the numbering read them instead of each
    # re-running the merge; it also cuts the lineage for recovery.
    groups = stage(checked.withColumn("_position", F.when(valid, F.count_if(valid).over(so_far))), "merged_groups")
    counts = groups.where(valid).groupBy(*place).agg(F.count(F.lit(1)).alias("_rows"))
    # a row per day and bucket, however many groups there are
    offsets = small_side(stage(bucket_offsets(counts, "_day"), "clean_id_offsets"))
    return groups.join(offsets, place, "left").withColumn("clean_id", F.col("_offset") + F.col("_position")).drop(*place, "_position", "_offset")


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows in clean types, rejected groups with a reason) of checked groups.

    Valid rows keep their ``clean_id`` if the groups are numbered.
    """
    valid = checked.where(F.col("reason") == "").select(
        *[c for c in checked.columns if c == "clean_id"],
        *[F.col(c) for c in KEY_COLUMNS],
        "product_name", "order_date", "ship_date", "postal_code",
        money2("sales_sum").cast("decimal(12,2)").alias("sales"),
        F.round("quantity_sum", 0).cast("int").alias("quantity"),
        money2("profit_sum").cast("decimal(12,2)").alias("profit"),
        F.round("discount_avg", 4).cast("decimal(6,4)").alias("discount"),
    )
    rejected = checked.where(F.col("reason") != "").select(
        *KEY_COLUMNS,
        F.col("lines").cast("bigint").alias("lines"),
        money2("sales_sum").cast("decimal(23,2)").alias("sales"),
        money2("profit_sum").cast("decimal(23,2)").alias("profit"),
        F.round("quantity_sum", 0).cast("bigint").alias("quantity"),
        "reason",
    )
    return valid, rejected


class ContractViolation(ValueError):
    """Raised in strict mode when a merged group breaks the clean table's rules."""


def enforce_contract(merged: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split merged groups into (valid rows in clean types, rejected groups with a reason).

    With ``strict`` the first failing group raises instead, like a load that aborts.
    """
    valid, rejected = split_checked(with_reasons(merged))
    if strict:
        bad = rejected.select(*KEY_COLUMNS, "reason").limit(1).collect()
        if bad:
            raise ContractViolation(f"group {tuple(bad[0])[:-1]} breaks the clean table's rules: {bad[0]['reason']}")
    return valid, rejected


def with_clean_types(valid: DataFrame) -> DataFrame:
    """Apply the contract's column order and field metadata to numbered rows."""
    schema = clean_schema()
    return valid.select(*[F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema])


@dataclass
class CleanBuild:
    clean: DataFrame
    rejected: DataFrame
    canon_names: DataFrame
    canon_ids: DataFrame
    groups: DataFrame  # all merged groups, clean and rejected, with ``lines`` and ``reason``


def build_clean(raw: DataFrame, *more: DataFrame) -> CleanBuild:
    """The whole build over raw lines: typed order rows and/or text rows from files.

    With several sources, both canonical maps are voted over all of their lines and the
    lines are merged together, exactly as if they were one table.
    """
    sources = [raw, *more]
    votes = sources[0].select("product_id", "product_name")
    lines = normalize_lines(sources[0])
    for extra in sources[1:]:
        votes = votes.unionByName(extra.select("product_id", "product_name"))
        lines = lines.unionByName(normalize_lines(extra))
    # written before the joins: maps of up to a million products are broadcast, so that the lines
    # are not shuffled for them
    names = stage(canonical_names(votes), "canonical_names")
    ids = stage(canonical_ids(votes), "canonical_ids")
    checked = numbered_groups(resolve_product_ids(lines, small_side(ids)), small_side(names))
    valid, rejected = split_checked(checked)
    return CleanBuild(with_clean_types(valid), rejected, names, ids, checked)


_BUILDS: dict[tuple[str, str], CleanBuild] = {}
_BUILDS_LOCK = threading.Lock()


def clean_build_for(spark: SparkSession, folder: str, fresh: bool = False) -> CleanBuild:
    """The build over ``order_rows`` of a folder, with the clean table stored for reuse.

    Reports read the clean table many times; like the materialised table it stands for,
    it is computed once per session (also when several threads ask at once); ``fresh``
    builds it anew from the folder's present rows. The table lies in files, so it takes no
    memory from the queries that read it, and they read only the columns they need.
    """
    key = (spark.sparkContext.applicationId, folder.rstrip("/"))
    with _BUILDS_LOCK:
        if fresh or key not in _BUILDS:
            build = build_clean(order_rows(spark, folder))
            _BUILDS[key] = replace(build, clean=stage(build.clean, "clean_lines"))
        return _BUILDS[key]


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The clean order lines built from ``order_rows`` of a folder."""
    return clean_build_for(spark, folder).clean


def forget_builds() -> None:
    """Forget stored builds (for long-lived sessions that re-read changed folders)."""
    with _BUILDS_LOCK:
        _BUILDS.clear()



# Reference SQL (DuckDB dialect, over a view ``order_rows``): the same build written as
# common table expressions, used by the tests as an independent statement of the rules.
# ``clean_lines`` lacks ``clean_id``, whose numbering order is this library's choice.
CLEAN_BUILD_CTES_SQL = r"""
canon_names AS (
  SELECT product_id, canon_product_name FROM (
    SELECT product_id, product_name AS canon_product_name,
           row_number() OVER (PARTITION BY product_id ORDER BY cnt DESC, product_name) AS rn
    FROM (SELECT product_id, product_name, count(*) AS cnt FROM order_rows
          WHERE product_id IS NOT NULL AND product_name IS NOT NULL GROUP BY 1, 2)
  ) WHERE rn = 1
),
canon_ids AS (
  SELECT product_name, canon_product_id FROM (
    SELECT product_name, product_id AS canon_product_id,
           row_number() OVER (PARTITION BY product_name ORDER BY cnt DESC, product_id) AS rn
    FROM (SELECT product_name, product_id, count(*) AS cnt FROM order_rows
          WHERE product_id IS NOT NULL AND product_name IS NOT NULL GROUP BY 1, 2)
  ) WHERE rn = 1
),
parsed_lines AS (
  SELECT o.order_id, COALESCE(ci.canon_product_id, o.product_id) AS product_id,
         o.ship_mode, o.customer_id, o.customer_name, o.segment, o.country, o.city, o.state,
         o.region, o.category, o.sub_category, o.product_name,
         CASE WHEN regexp_full_match(o.order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(o.order_date, '%m/%d/%Y') AS DATE) END AS od,
         CASE WHEN regexp_full_match(o.ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(o.ship_date, '%m/%d/%Y') AS DATE) END AS sd,
         o.order_date IS NOT NULL AND od IS NULL AS bad_od,
         o.ship_date IS NOT NULL AND sd IS NULL AS bad_sd,
         lpad(CAST(o.postal_code AS VARCHAR), 5, '0') AS pc,
         CAST(o.sales AS DECIMAL(22,4)) AS s4,
         CAST(o.quantity AS BIGINT) AS q,
         CAST(o.profit AS DECIMAL(22,4)) AS p4,
         CAST(o.discount AS DECIMAL(22,4)) AS d4
  FROM order_rows o LEFT JOIN canon_ids ci ON o.product_name = ci.product_name
),
merged_groups AS (
  SELECT order_id, product_id, ship_mode, customer_id, customer_name, segment, country,
         city, state, region, category, sub_category,
         count(*) AS lines, max(product_name) AS raw_name, min(od) AS order_date,
         min(sd) AS ship_date, max(pc) AS postal_code,
         sum(s4) AS sales_sum, sum(q) AS quantity_sum, sum(p4) AS profit_sum,
         CAST(sum(d4 * 10000) AS HUGEINT) AS d_units, count(d4) AS d_n,
         bool_or(bad_od) AS bad_od, bool_or(bad_sd) AS bad_sd
  FROM parsed_lines
  GROUP BY order_id, product_id, ship_mode, customer_id, customer_name, segment, country,
           city, state, region, category, sub_category
),
checked_groups AS (
  SELECT g.*, COALESCE(cn.canon_product_name, g.raw_name) AS product_name,
         round(sales_sum, 2) AS sales, round(profit_sum, 2) AS profit,
         CASE WHEN d_n > 0 THEN CAST(sign(d_units) * ((2 * abs(d_units) + d_n) // (2 * d_n)) AS DECIMAL(38,0)) / 10000 END AS discount_r,
         (g.order_id IS NULL OR length(g.order_id) > 30
          OR g.product_id IS NULL OR length(g.product_id) > 30
          OR COALESCE(cn.canon_product_name, g.raw_name) IS NULL
          OR length(COALESCE(cn.canon_product_name, g.raw_name)) > 255
          OR g.order_date IS NULL OR g.ship_date IS NULL
          OR g.ship_mode IS NULL OR length(g.ship_mode) > 30
          OR g.customer_id IS NULL OR length(g.customer_id) > 30
          OR g.customer_name IS NULL OR length(g.customer_name) > 100
          OR g.segment IS NULL OR length(g.segment) > 30
          OR g.country IS NULL OR length(g.country) > 50
          OR g.city IS NULL OR length(g.city) > 100
          OR g.state IS NULL OR length(g.state) > 50
          OR g.postal_code IS NULL OR length(g.postal_code) > 5
          OR g.region IS NULL OR length(g.region) > 50
          OR g.category IS NULL OR length(g.category) > 50
          OR g.sub_category IS NULL OR length(g.sub_category) > 50
          OR sales_sum IS NULL OR abs(round(sales_sum, 2)) >= 10000000000
          OR profit_sum IS NULL OR abs(round(profit_sum, 2)) >= 10000000000
          OR quantity_sum IS NULL OR quantity_sum NOT BETWEEN -2147483648 AND 2147483647
          OR d_n = 0 OR abs(discount_r) >= 100
          OR bad_od OR bad_sd) AS is_rejected
  FROM merged_groups g LEFT JOIN canon_names cn ON g.product_id = cn.product_id
),
clean_lines AS (
  SELECT order_id, product_id, product_name, order_date, ship_date, ship_mode, customer_id,
         customer_name, segment, country, city, state, postal_code, region, category,
         sub_category, CAST(sales AS DECIMAL(12,2)) AS sales,
         CAST(quantity_sum AS INTEGER) AS quantity, CAST(profit AS DECIMAL(12,2)) AS profit,
         CAST(discount_r AS DECIMAL(6,4)) AS discount
  FROM checked_groups WHERE NOT is_rejected
),
rejected_groups AS (
  SELECT order_id, product_id, ship_mode, customer_id, customer_name, segment, country,
         city, state, region, category, sub_category, CAST(lines AS BIGINT) AS lines,
         CAST(sales AS DECIMAL(23,2)) AS sales, CAST(profit AS DECIMAL(23,2)) AS profit,
         CAST(quantity_sum AS BIGINT) AS quantity
  FROM checked_groups WHERE is_rejected
)
"""


def with_clean_ctes(select_sql: str) -> str:
    """Reference SQL for a query over ``clean_lines`` (and ``rejected_groups``)."""
    return "WITH " + CLEAN_BUILD_CTES_SQL.strip() + "\n" + select_sql


CLEAN_CANONICAL_NAMES_SQL = "WITH " + CLEAN_BUILD_CTES_SQL.strip() + "\nSELECT product_id, canon_product_name FROM canon_names"
CLEAN_CANONICAL_IDS_SQL = "WITH " + CLEAN_BUILD_CTES_SQL.strip() + "\nSELECT product_name, canon_product_id FROM canon_ids"
CLEAN_REJECTED_ROWS_SQL = with_clean_ctes("SELECT * FROM rejected_groups")
