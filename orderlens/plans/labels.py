"""Give every label one spelling before the clean build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.joins import small_side
from orderlens.plans.audit import LABEL_COLUMNS
from orderlens.plans.cleaning import CLEAN_BUILD_CTES_SQL, build_clean
from orderlens.schema import CLEAN_COLUMNS
from orderlens.session import stage, work_dir
from orderlens.sources.tables import order_rows
from orderlens.sources.writers import folder_slug, write_table


def label_map(raw: DataFrame, columns: list[str]) -> DataFrame:
    """``column, spelling, standard``: for each label the spelling on most rows among those that
    differ only in case or outer spaces; ties go to the smallest.

    All columns are counted in one scan. NULL has no spelling.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("spelling")) for c in columns])
    counted = raw.select(F.explode(pairs).alias("p")).select("p.*").where("spelling is not null").groupBy("column", "spelling").agg(F.count(F.lit(1)).alias("rows_"))
    alike = Window.partitionBy("column", F.lower(F.trim("spelling"))).orderBy(F.desc("rows_"), "spelling")
    return counted.select("column", "spelling", F.first("spelling").over(alike).alias("standard"))


def standardised(raw: DataFrame, labels: DataFrame, columns: list[str]) -> DataFrame:
    """The rows with every label in its standard spelling.

    Only spellings that change are looked up. ``labels`` should be a stored table, as the changed
    spellings of each column are counted first and broadcast up to a million.
    """
    out = raw
    for c in columns:
        changed = labels.where((F.col("column") == c) & (F.col("spelling") != F.col("standard"))).select(F.col("spelling").alias(c), F.col("standard").alias("_standard"))
        out = out.join(small_side(changed), c, "left").withColumn(c, F.coalesce("_standard", c)).drop("_standard")
    return out.select(*raw.columns)


def clean_standard_labels(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The clean table built from rows whose labels have one spelling each.

    Writes ``labels`` (the map of :func:`label_map`), ``clean`` and ``rejected`` below the target
    and returns ``clean`` read back.
    """
    out = (target or work_dir(spark, "standard_labels", folder_slug(folder))).rstrip("/")
    raw, columns = order_rows(spark, folder), list(LABEL_COLUMNS.values())
    write_table(label_map(raw, columns), f"{out}/labels")
    # written once: the build reads its rows for the votes and for the lines
    rows = stage(standardised(raw, spark.read.parquet(f"{out}/labels"), columns), "standard_rows")
    build = build_clean(rows)
    write_table(build.clean, f"{out}/clean")
    write_table(build.rejected, f"{out}/rejected")
    return spark.read.parquet(f"{out}/clean").select(*CLEAN_COLUMNS)


_STANDARD = ", ".join(
    f"""(SELECT s.standard FROM (SELECT {c} AS spelling, first_value({c}) OVER (PARTITION BY lower(trim({c})) ORDER BY count(*) DESC, {c}) AS standard
         FROM main.order_rows WHERE {c} IS NOT NULL GROUP BY {c}) s WHERE s.spelling = r.{c}) AS {c}"""
    for c in LABEL_COLUMNS.values()
)
# Without clean_id, whose order is this library's choice
CLEAN_STANDARD_LABELS_SQL = f"WITH order_rows AS (SELECT r.* REPLACE ({_STANDARD}) FROM main.order_rows r),\n{CLEAN_BUILD_CTES_SQL.strip()}\nSELECT * FROM clean_lines"
