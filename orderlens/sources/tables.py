"""Read the source tables of a folder: ``order_rows``, ``line_feed``, ``report_slices``.

Each table is one Parquet file or folder named ``<table>.parquet`` below the folder.
Reads are lazy; Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.schema import RAW_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The raw order lines, in the export's column order."""
    return read_table(spark, folder, "order_rows").select(*RAW_COLUMNS)


def line_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered CSV file lines, one row per line of a delivered file."""
    return read_table(spark, folder, "line_feed")


def report_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Saved report views: one row per view and filtered field."""
    return read_table(spark, folder, "report_slices")
