"""Near-duplicate documents by MinHash over word shingles.

Two documents are linked when their sets of distinct five-word shingles overlap by at least
75 percent (Jaccard). The steps, each a Spark job over bounded rows:

1. Each text becomes one row: the size and a 128-bit digest of its shingle set, and a
   one-permutation MinHash signature. One hash per shingle fills 128 bins with their minima;
   an empty bin copies the first filled bin of its own fixed random order (optimal
   densification), so short texts keep the same chance of agreement as long ones.
2. Texts with equal sets collapse to the smallest document ID before anything is compared.
3. The signature is cut into 32 bands of 4 bins. Documents that agree on a band share a
   bucket, and each is compared with the bucket's smallest member only: a star, so a bucket
   of n documents gives n - 1 candidate pairs. Two sets at 75 percent overlap miss every one
   of the 32 bands with a probability of about 5 in a million.
4. Candidates are confirmed on their full shingle sets, and confirmed links are joined into
   components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import text_arrays as ta
from orderlens.llm.joins import small_side
from orderlens.operators.components import connected_components
from orderlens.session import stage
from orderlens.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_OVERLAP_PERCENT = 75
BINS = 128
BAND_BINS = 4

_SKETCH_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, buckets array<long>"


def _distinct_sets(words: ta.Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, and their bounds by text."""
    hashes, bounds = ta.shingles(words, size)
    kept = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return (np.concatenate(kept) if kept else hashes), np.concatenate([[0], np.cumsum([len(x) for x in kept])]).astype(np.int64)


def _probe_order() -> np.ndarray:
    """For each bin, the fixed random order in which it looks for a filled bin."""
    keys = ta.mix(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS)
    return np.argsort(keys, axis=1)


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One-permutation MinHash signatures, one row of ``BINS`` values per non-empty set."""
    n = len(bounds) - 1
    text = np.repeat(np.arange(n), np.diff(bounds))
    cell = text * BINS + (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(cell, prepend=-1))  # sets are sorted: the first of a bin is its minimum
    minima, filled = np.zeros(n * BINS, np.uint64), np.zeros(n * BINS, bool)
    minima[cell[first]], filled[cell[first]] = hashes[first], True
    minima, filled = minima.reshape(n, BINS), filled.reshape(n, BINS)
    made, done, order = minima.copy(), filled.copy(), _probe_order()
    for probe in order.T:
        rows, bins = np.nonzero(~done)
        if not len(rows):
            break
        found = filled[rows, probe[bins]]
        rows, bins = rows[found], bins[found]
        made[rows, bins], done[rows, bins] = minima[rows, probe[bins]], True
    return made


def _buckets(signature: np.ndarray) -> np.ndarray:
    """One bucket key per band; the key includes the band's number."""
    bands = signature.reshape(len(signature), -1, BAND_BINS)
    weights = ta.mix(np.arange(101, 101 + BAND_BINS, dtype=np.uint64))
    return ta.mix((bands * weights).sum(axis=2, dtype=np.uint64) + np.arange(bands.shape[1], dtype=np.uint64))


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values.view(np.int64)))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = ta.utf8_buffer(batch.column("text"))
        for words in ta.word_blocks(data, offsets):
            hashes, bounds = _distinct_sets(words, SHINGLE_WORDS)
            sizes = np.diff(bounds)
            some = sizes > 0
            keys = np.zeros((len(sizes), BINS // BAND_BINS), np.uint64)
            if some.any():
                keys[some] = _buckets(signatures(hashes, np.concatenate([[0], np.cumsum(sizes[some])])))
            sums = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(np.stack([hashes, ta.mix(hashes)], 1), axis=0, dtype=np.uint64)])
            digest = sums[bounds[1:]] - sums[bounds[:-1]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(words.first, words.last - words.first),
                    pa.array(sizes),
                    *(pa.array(np.ascontiguousarray(part).view(np.int64)) for part in digest.T),
                    _lists(keys[some].ravel(), np.where(some, keys.shape[1], 0)),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "buckets"],
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = ta.utf8_buffer(batch.column("text"))
        for words in ta.word_blocks(data, offsets):
            hashes, bounds = _distinct_sets(words, SHINGLE_WORDS)
            ids = batch.column("doc_id").slice(words.first, words.last - words.first)
            yield pa.RecordBatch.from_arrays([ids, _lists(hashes, np.diff(bounds))], names=["doc_id", "shingles"])


def confirmed_links(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    """The candidate pairs (u, v) whose full shingle sets overlap enough."""
    wanted = small_side(stage(candidates.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct(), "compared"))
    sets = stage(documents.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(_shingle_sets, "doc_id long, shingles array<long>"), "shingle-sets")
    both = candidates.join(sets.select(F.col("doc_id").alias("u"), F.col("shingles").alias("set_u")), "u").join(
        sets.select(F.col("doc_id").alias("v"), F.col("shingles").alias("set_v")), "v"
    )
    sized = both.withColumn("common", F.size(F.array_intersect("set_u", "set_v"))).withColumn("total", F.size("set_u") + F.size("set_v") - F.col("common"))
    return sized.filter(F.col("common") * 100 >= F.col("total") * MIN_OVERLAP_PERCENT).select("u", "v")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Assign each document the smallest ``doc_id`` it reaches over near-duplicate links.

    Takes ``doc_id`` (unique, not NULL) and ``text``; other columns are ignored. Returns
    ``doc_id``, ``n_shingles`` (distinct shingles), ``component_id`` and ``kept`` (whether the
    document stands for its group). A text with fewer than five words has its whole word
    sequence as its only shingle. NULL texts and texts without words have none and stay alone.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stage(documents.mapInArrow(_sketch, _SKETCH_SCHEMA), "sketches")
    digest = ["n_shingles", "set_a", "set_b"]
    some = sketches.filter("n_shingles > 0")
    classes = some.groupBy(*digest).agg(F.min("doc_id").alias("first_id"))
    firsts = stage(sketches.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "buckets"), "distinct-texts")
    members = firsts.select(F.explode("buckets").alias("bucket"), "doc_id")
    centres = members.groupBy("bucket").agg(F.min("doc_id").alias("u"), F.count("*").alias("size")).filter("size > 1").select("bucket", "u")
    candidates = members.join(centres, "bucket").filter("doc_id <> u").select("u", F.col("doc_id").alias("v")).distinct()
    links = stage(confirmed_links(stage(candidates, "candidates"), documents), "links")
    groups = connected_components(links)
    named = classes.join(groups.select(F.col("node").alias("first_id"), "component"), "first_id", "left").select(
        *digest, F.coalesce("component", "first_id").alias("component_id")
    )
    found = sketches.join(named, digest, "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
