"""Product identity clusters: IDs and names linked through any raw row, followed transitively.

Unlike the clean build (one vote per ID and per name, applied once), this sizes the
catalogue's identity problem: how many IDs and names are tangled together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.components import connected_components
from orderlens.sources.tables import order_rows

# Node keys: IDs sort before names, so a cluster's smallest node is its smallest ID.
ID_TAG, NAME_TAG = "0", "1"


def identity_clusters(raw: DataFrame) -> DataFrame:
    """``product_id, cluster_id, ids, names`` for every non-NULL product ID."""
    pairs = raw.where(F.col("product_id").isNotNull() & F.col("product_name").isNotNull()).select(
        "product_id", "product_name"
    ).distinct()
    edges = pairs.select(
        F.concat(F.lit(ID_TAG), "product_id").alias("u"), F.concat(F.lit(NAME_TAG), "product_name").alias("v")
    )
    ids = raw.where(F.col("product_id").isNotNull()).select(F.concat(F.lit(ID_TAG), "product_id").alias("node")).distinct()
    labels = connected_components(edges, ids)
    sized = labels.groupBy("component").agg(
        F.count_if(F.col("node").startswith(ID_TAG)).alias("ids"),
        F.count_if(F.col("node").startswith(NAME_TAG)).alias("names"),
    )
    return (
        labels.where(F.col("node").startswith(ID_TAG))
        .join(sized, "component")
        .select(
            F.substring("node", 2, 1 << 30).alias("product_id"),
            F.substring("component", 2, 1 << 30).alias("cluster_id"),
            F.col("ids").cast("bigint"), F.col("names").cast("bigint"),
        )
    )


def product_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Identity clusters of product IDs and names over the raw order rows."""
    return identity_clusters(order_rows(spark, folder))
