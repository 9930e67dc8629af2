"""Find benchmark items inside training documents.

A short test item hidden in a long document hardly raises their Jaccard similarity, so the
search asks for containment: the share of an item's five-word shingles that the document has.

1. Items are partitioned by the size of their shingle set. Each partition has a sketch
   length, and each item keeps that many of its smallest shingle hashes (bottom-k MinHash).
   The length is one more than the number of shingles an item of that partition can miss and
   still count as contained, so every contained item has at least one sketch hash in the
   document: no match is lost, however long the document is.
2. One scan looks up every shingle of every document in these sketches. Only documents with a
   hit go on.
3. For those, the shingles themselves are compared with the items' full sets, and items
   contained by at least 75 percent are reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.joins import small_side
from orderlens.session import stage
from orderlens.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.75

_SPACE = " \t\n\x0b\f\r"


def _words(text: Column) -> Column:
    """Lower-case words between white space; an empty text has one empty word."""
    return F.split(F.lower(F.btrim(text, F.lit(_SPACE))), r"[ \t\n\x0B\f\r]+")


def _shingle_rows(texts: DataFrame, key: str) -> DataFrame:
    """``key``, the words and ``at``, the start of each run of five words.

    A text with fewer words has one row for its whole sequence, one without words has none.
    """
    split = texts.select(key, _words(F.col("text")).alias("words")).filter(F.col("words")[0] != "")
    return split.select(key, "words", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0)))).alias("at"))


def _hash() -> Column:
    return F.xxhash64(*(F.get("words", F.col("at") + k) for k in range(SHINGLE_WORDS)))


def _shingle() -> Column:
    return F.concat_ws(" ", F.slice("words", F.col("at") + 1, SHINGLE_WORDS))


def item_sketches(items: DataFrame) -> DataFrame:
    """``hash``: the smallest shingle hashes of each item, as many as its size partition needs."""
    hashes = _shingle_rows(items, "item_id").select("item_id", _hash().alias("hash")).distinct()
    sets = hashes.groupBy("item_id").agg(F.sort_array(F.collect_list("hash")).alias("hashes"))
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("hashes") + 1.0))) - 1  # of the item's partition
    length = (largest - F.ceil(largest * MIN_CONTAINMENT) + 1).cast("int")
    return sets.select(F.explode(F.slice("hashes", F.lit(1), length)).alias("hash")).distinct()


def contained_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Takes ``documents`` (``doc_id``, ``text``) and ``items`` (``item_id``, ``text``); other
    columns are ignored. Returns ``doc_id``, ``item_id``, ``item_shingles``, ``found_shingles``
    and ``containment``. NULL or empty texts match nothing; an item with fewer than five words
    matches only documents that consist of the same words. Repeated rows add no pairs.
    """
    items = items.select("item_id", "text").dropna()
    documents = documents.select("doc_id", "text").dropna()
    sketches = small_side(stage(item_sketches(items), "item-sketches"))
    shingles = stage(_shingle_rows(items, "item_id").select("item_id", _shingle().alias("shingle")).distinct(), "item-shingles")
    hits = _shingle_rows(documents, "doc_id").select("doc_id", _hash().alias("hash")).join(sketches, "hash")
    suspects = small_side(stage(hits.select("doc_id").distinct(), "suspects"))
    checked = _shingle_rows(documents.join(suspects, "doc_id", "left_semi"), "doc_id").select("doc_id", _shingle().alias("shingle"))
    found = checked.join(small_side(shingles), "shingle").groupBy("doc_id", "item_id").agg(F.count_distinct("shingle").alias("found_shingles"))
    sizes = small_side(stage(shingles.groupBy("item_id").agg(F.count("*").alias("item_shingles")), "item-sizes"))
    share = F.col("found_shingles") / F.col("item_shingles")
    pairs = found.join(sizes, "item_id").filter(share >= MIN_CONTAINMENT)
    return pairs.select("doc_id", "item_id", "item_shingles", "found_shingles", share.alias("containment"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
