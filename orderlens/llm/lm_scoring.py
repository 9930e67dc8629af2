"""Score documents with an n-gram language model of the corpus itself (stupid backoff).

A word is scored by how often it follows the word before it: count(pair) / count(first word).
A pair found nowhere else backs off to 0.4 x count(word) / all words. Counts leave out the
occurrence being scored, so a document is judged by the rest of the corpus; a word found
nowhere else counts as half an occurrence.

The counts come from all documents and are never gathered in one place:

1. Documents are packed into blocks of a few megabytes of text.
2. Each block explodes into its distinct n-grams, as 64-bit hashes with their counts there. They
   are exchanged by hash range, packed as arrays: one row per block and range.
3. Each range adds up its part of the count table and joins it back to the blocks' n-grams.
4. Each block sums the scores of its documents' words.

A very frequent n-gram is one entry per block, however often it occurs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import text_arrays as ta
from orderlens.session import stage
from orderlens.sources.tables import read_table

BACKOFF = 0.4
UNSEEN = 0.5
BLOCK_BYTES = 1 << 22
RANGE_BYTES = 1 << 24  # of text for each hash range

_BLOCKS = "block string, doc_ids array<long>, bounds array<long>, text binary, n_bytes long, n_words long"


def _packed(values: np.ndarray) -> bytes:
    """Compress an array after putting bytes of equal rank together."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, dtype: type) -> np.ndarray:
    n, width = int.from_bytes(packed[:8], "little"), np.dtype(dtype).itemsize
    planes = pa.decompress(packed[8:], decompressed_size=n * width, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, n).T).view(dtype).ravel()


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = ta.utf8_buffer(batch.column("text"))
        for first, last in ta.blocks(offsets, BLOCK_BYTES):
            bounds = offsets[first : last + 1]
            text = data[bounds[0] : bounds[-1]]
            n_words = sum(len(w.hashes) for w in ta.word_blocks(text, bounds - bounds[0]))
            row = {
                "block": uuid.uuid4().hex,
                "doc_ids": batch.column("doc_id").slice(first, last - first).to_pylist(),
                "bounds": (bounds - bounds[0]).tolist(),
                "text": len(text).to_bytes(8, "little") + pa.compress(text.tobytes(), codec="zstd", asbytes=True),
                "n_bytes": len(text),
                "n_words": n_words,
            }
            yield pa.RecordBatch.from_pylist([row])


def _ngrams(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a block: its words' hashes, the hash of each with the word before it, and word bounds by text.

    A text's first word has no pair; 0 stands in its place.
    """
    size = int.from_bytes(row["text"][:8], "little")
    text = np.frombuffer(pa.decompress(row["text"][8:], decompressed_size=size, codec="zstd", asbytes=True), np.uint8)
    parts = list(ta.word_blocks(text, np.array(row["bounds"])))
    words = np.concatenate([p.hashes for p in parts])
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p.bounds) for p in parts]))])
    pairs = np.zeros(len(words), np.uint64)
    pairs[1:] = ta.mix(words[:-1] * np.uint64(3) + ta.mix(words[1:]))
    starts = bounds[:-1]
    pairs[starts[starts < len(words)]] = 0
    return words, pairs, bounds


def _cuts(hashes: np.ndarray, range_bits: int) -> np.ndarray:
    """Where each hash range begins and ends in sorted hashes."""
    if not range_bits:
        return np.array([0, len(hashes)])
    edges = np.arange(1, 1 << range_bits, dtype=np.uint64) << np.uint64(64 - range_bits)
    return np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])


def _distinct_ngrams(row: dict) -> tuple[np.ndarray, np.ndarray]:
    words, pairs, _ = _ngrams(row)
    return np.unique(np.concatenate([words, pairs[pairs != 0]]), return_counts=True)


def _exploder(range_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes, counts = _distinct_ngrams(row)
                cuts = _cuts(hashes, range_bits)
                rows = [
                    {"range": k, "block": row["block"], "hashes": _packed(np.diff(hashes[a:b], prepend=np.uint64(0))), "counts": _packed(counts[a:b].astype(np.uint32))}
                    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))
                    if b > a
                ]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    return explode


def _count_range(rows: pa.Table) -> pa.Table:
    """Join the n-grams of all blocks in one hash range with their summed counts."""
    hashes = [np.cumsum(_unpacked(x.as_py(), np.uint64), dtype=np.uint64) for x in rows["hashes"]]
    counts = [_unpacked(x.as_py(), np.uint32) for x in rows["counts"]]
    _, at = np.unique(np.concatenate(hashes), return_inverse=True)
    total = np.bincount(at, weights=np.concatenate(counts)).astype(np.uint64)[at]
    ends = np.cumsum([len(h) for h in hashes])
    totals = [_packed(part) for part in np.split(total, ends[:-1])]
    return pa.table({"block": rows["block"], "range": rows["range"], "totals": pa.array(totals, pa.binary())})


def _scorer(n_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, pairs, bounds = _ngrams(row)
                known = np.unique(np.concatenate([words, pairs[pairs != 0]]))
                parts = sorted(row["counted"] or [], key=lambda part: part["range"])
                totals = np.concatenate([_unpacked(part["totals"], np.uint64) for part in parts]).astype(float) if parts else np.zeros(0)
                elsewhere = lambda hashes: totals[np.searchsorted(known, hashes)] - 1
                single, scores = elsewhere(words), np.zeros(len(words))
                paired = pairs != 0
                scores[:] = np.where(paired, BACKOFF, 1.0) * np.maximum(single, UNSEEN) / max(n_words, 1)
                at = np.flatnonzero(paired)
                both = elsewhere(pairs[at])
                seen = both > 0
                scores[at[seen]] = both[seen] / single[at[seen] - 1]
                summed = np.concatenate([[0.0], np.cumsum(np.log10(scores))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(np.diff(bounds)), pa.array(summed[bounds[1:]] - summed[bounds[:-1]])],
                    names=["doc_id", "n_words", "log10_score"],
                )

    return score


def backoff_scores(documents: DataFrame) -> DataFrame:
    """Score every document against the n-gram counts of all ``documents``.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``n_words``,
    ``log10_score`` (the sum over its words) and ``log10_per_word``. NULL texts and texts
    without words have a sum of 0 and a NULL mean. Repeated rows count and are scored each.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = stage(texts.mapInArrow(_pack_blocks, _BLOCKS), "text-blocks")
    size = blocks.agg(F.coalesce(F.sum("n_bytes"), F.lit(0)).alias("n_bytes"), F.coalesce(F.sum("n_words"), F.lit(0)).alias("n_words")).first()
    range_bits = max(0, (size.n_bytes // RANGE_BYTES).bit_length())
    ngrams = blocks.mapInArrow(_exploder(range_bits), "range long, block string, hashes binary, counts binary")
    counted = ngrams.groupBy("range").applyInArrow(_count_range, "block string, range long, totals binary")
    by_block = counted.groupBy("block").agg(F.collect_list(F.struct("range", "totals")).alias("counted"))
    joined = blocks.join(by_block, "block", "left").select("doc_ids", "bounds", "text", "counted")
    scored = joined.mapInArrow(_scorer(size.n_words), "doc_id long, n_words long, log10_score double")
    return scored.withColumn("log10_per_word", F.try_divide("log10_score", "n_words"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of the ``documents`` table."""
    return backoff_scores(read_table(spark, folder, "documents"))
