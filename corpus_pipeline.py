"""Prepare the ``documents`` table for language-model training, stage by stage.

``STAGES`` lists the steps in order. Each takes the documents its predecessor kept, and its
result is written as Parquet and read again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import bpe_codec, decontamination, near_duplicates, quality_model, surrogates
from orderlens.llm.joins import small_side
from orderlens.session import stage
from orderlens.sources.tables import read_table

SURROGATE_KEY = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    labels = quality_model.training_labels(read_table(spark, sf_dir, "labels"))
    model = quality_model.train_quality_model(docs, labels)
    return quality_model.accepted(docs, model)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID of each group of near-duplicates."""
    dropped = near_duplicates.near_duplicate_groups(docs).filter("not kept").select("doc_id")
    return docs.join(small_side(stage(dropped, "near-duplicates")), "doc_id", "left_anti").select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain an item of the ``benchmark`` table."""
    found = decontamination.contained_items(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(small_side(stage(found, "contaminated")), "doc_id", "left_anti").select(*docs.columns)


def without_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by surrogates; set SURROGATE_KEY to keep these the same in all runs."""
    return surrogates.with_surrogates(docs, SURROGATE_KEY).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token IDs of each text, and the text they decode to."""
    return bpe_codec.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("private_data", without_private_data),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
