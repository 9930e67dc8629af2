"""Lines and sales per order month, kept current as feed files arrive.

The ingest stream takes in the files. It keeps each file line once, whichever copy lands first, and
sets malformed ones aside; so this table counts exactly the lines that the batch jobs see. Per ``row_id``
only the latest delivered version counts: a correction sent in a later file replaces the earlier
line. Rows arriving any number of days late still count: nothing is dropped by event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.amounts import text_amount4
from orderlens.functions.dates import parse_mdy, year_month
from orderlens.streaming.feed_stream import stream_ingest_feed


def monthly_volume(lines: DataFrame) -> DataFrame:
    """``order_month``, ``rows_`` and ``sales`` of ingested file lines, the latest version of each row.

    The versions of a row are reduced to the latest where they are read, before the shuffle.
    """
    facts = F.struct(year_month(parse_mdy("order_date")).alias("order_month"), text_amount4("sales").alias("sales"))
    latest = lines.groupBy("row_id").agg(F.max_by(facts, F.struct("received_at", "line_no", "file_name")).alias("row"))
    return latest.groupBy("row.order_month").agg(
        F.count(F.lit(1)).alias("rows_"), F.round(F.sum("row.sales"), 2).cast("decimal(23,2)").alias("sales")
    )


def stream_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and sales per order month, after taking in the folder's feed files as a stream."""
    return monthly_volume(stream_ingest_feed(spark, folder))
