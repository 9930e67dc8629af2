"""Text quality by a factorisation machine.

A text is described by its words, hashed into a fixed number of slots, and by structure
statistics (share of capitals, digits and symbols, repetition, word and line lengths), each
as the quantile range it falls into. A factorisation machine gives every such feature a
weight and a short vector; each pair of features adds the product of their vectors. The sum
over all pairs takes linear time: half of (sum of vectors)^2 minus (sum of squared vectors).

The model is fitted on a bounded sample of labelled texts (``max_rows``, chosen by a hash of
the document ID) and then scores every text inside Spark's tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import text_arrays as ta
from orderlens.sources.tables import read_table

WORD_SLOTS = 1 << 14
RANGES = 8
FACTORS = 8
TRAINING_ROWS = 8000
KEEP_SCORE = 0.3
FOLDS = 5

_STATISTICS = 10


class Features(NamedTuple):
    """Word slots of a run of texts (text i has entries bounds[i] to bounds[i + 1]) and statistics."""

    slots: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    statistics: np.ndarray


class Model(NamedTuple):
    """Weights by slot: first the words', then ``RANGES`` for each statistic."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    edges: np.ndarray  # per statistic, the inner borders of its quantile ranges


def _byte_shares(text: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Shares of capitals, digits, symbols and line feeds among each text's bytes."""
    symbol = ((text > 32) & (text < 127)) & ~(((text | 32) >= 97) & ((text | 32) <= 122)) & ~((text >= 48) & (text <= 57))
    marks = [(text >= 65) & (text <= 90), (text >= 48) & (text <= 57), symbol, text == 10]
    size = np.maximum(np.diff(bounds), 1)
    shares = []
    for mark in marks:
        total = np.concatenate([[0], np.cumsum(mark)])
        shares.append((total[bounds[1:]] - total[bounds[:-1]]) / size)
    return np.stack(shares, 1)


def _features(data: np.ndarray, offsets: np.ndarray, words: ta.Words) -> Features:
    slots, values, sizes = [], [], []
    n = words.last - words.first
    statistics = np.zeros((n, _STATISTICS))
    own = offsets[words.first : words.last + 1]
    statistics[:, :4] = _byte_shares(data[own[0] : own[-1]], own - own[0])
    lengths = words.ends - words.starts
    for i in range(n):
        a, b = words.bounds[i], words.bounds[i + 1]
        found, count = np.unique(words.hashes[a:b], return_counts=True)
        slot, where = np.unique(found >> np.uint64(64 - 14), return_inverse=True)
        value = np.log1p(np.bincount(where, weights=count, minlength=len(slot)))
        slots.append(slot.astype(np.int32))
        values.append(value / max(np.sqrt((value**2).sum()), 1e-9))
        sizes.append(len(slot))
        if b > a:
            again = (words.hashes[a + 1 : b] == words.hashes[a : b - 1]).mean() if b > a + 1 else 0.0
            size = lengths[a:b]
            statistics[i, 4:] = np.log(b - a), len(found) / (b - a), count.max() / (b - a), again, size.mean(), size.std()
    return Features(np.concatenate(slots), np.concatenate(values).astype(np.float32), np.concatenate([[0], np.cumsum(sizes)]), statistics)


def _with_ranges(features: Features, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All features of each text as (slots, values, bounds): its words, then its statistics' ranges."""
    n, ends = len(features.statistics), features.bounds[1:]
    ranges = np.stack([np.searchsorted(edges[k], features.statistics[:, k], side="right") for k in range(_STATISTICS)], 1)
    ranges = WORD_SLOTS + np.arange(_STATISTICS) * RANGES + ranges
    at = np.repeat(ends, _STATISTICS)
    slots = np.insert(features.slots, at, ranges.ravel())
    values = np.insert(features.values, at, np.float32(_STATISTICS**-0.5))
    return slots, values, features.bounds + np.arange(n + 1) * _STATISTICS


def _raw_scores(model: Model, slots: np.ndarray, values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The machine's output before the logistic function, and each text's summed vectors."""
    vectors = model.vectors[slots] * values[:, None]
    summed = np.add.reduceat(vectors, bounds[:-1], axis=0)
    linear = np.add.reduceat(model.weights[slots] * values, bounds[:-1])
    squares = np.add.reduceat((vectors**2).sum(1), bounds[:-1])
    return model.bias + linear + 0.5 * ((summed**2).sum(1) - squares), summed


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(features: Features, labels: np.ndarray, steps: int = 200, batch: int = 500, rate: float = 0.02, decay: float = 1e-4) -> Model:
    """Fit by Adam on the logistic loss; without both labels, a constant score."""
    edges = np.quantile(features.statistics, np.linspace(0, 1, RANGES + 1)[1:-1], axis=0).T if len(labels) else np.zeros((_STATISTICS, RANGES - 1))
    size = WORD_SLOTS + _STATISTICS * RANGES
    share = (labels.sum() + 1) / (len(labels) + 2)
    rng = np.random.default_rng(7)
    table = np.zeros((size, FACTORS + 1))  # vectors, then the weight
    constant = Model(float(np.log(share / (1 - share))), table[:, -1].copy(), table[:, :-1].copy(), edges)
    if len(np.unique(labels)) < 2:
        return constant
    table[:, :-1] = rng.normal(0, 0.05, (size, FACTORS))
    slots, values, bounds = _with_ranges(features, edges)
    bias, mean, spread, step = constant.bias, np.zeros_like(table), np.zeros_like(table), 0
    batches = max(1, len(labels) // batch)
    for _ in range(-(-steps // batches)):
        for rows in np.array_split(rng.permutation(len(labels)), batches):
            counts = bounds[rows + 1] - bounds[rows]
            own = np.concatenate([[0], np.cumsum(counts)])
            at = np.repeat(bounds[rows] - own[:-1], counts) + np.arange(own[-1])
            slot, value = slots[at], values[at]
            score, summed = _raw_scores(Model(bias, table[:, -1], table[:, :-1], edges), slot, value, own)
            error = (_logistic(score) - labels[rows]) / len(rows)
            each = np.repeat(error, counts) * value
            pull = np.repeat(summed, counts, axis=0) - table[slot, :-1] * value[:, None]
            gradient = decay * table
            for k in range(FACTORS):
                gradient[:, k] += np.bincount(slot, weights=each * pull[:, k], minlength=size)
            gradient[:, -1] += np.bincount(slot, weights=each, minlength=size)
            step += 1
            mean += 0.1 * (gradient - mean)
            spread += 0.001 * (gradient**2 - spread)
            table -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
            bias -= rate * error.sum()
    return Model(float(bias), table[:, -1].astype(np.float32), table[:, :-1].astype(np.float32), edges)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = ta.utf8_buffer(batch.column("text"))
        for words in ta.word_blocks(data, offsets):
            found = _features(data, offsets, words)
            bounds = pa.array(found.bounds, pa.int32())
            statistics = pa.ListArray.from_arrays(pa.array(np.arange(len(found.statistics) + 1) * _STATISTICS, pa.int32()), pa.array(found.statistics.ravel()))
            label = batch.column("label").slice(words.first, words.last - words.first)
            yield pa.RecordBatch.from_arrays(
                [label, pa.ListArray.from_arrays(bounds, pa.array(found.slots)), pa.ListArray.from_arrays(bounds, pa.array(found.values)), statistics],
                names=["label", "slots", "values", "statistics"],
            )


def train_quality_model(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Model:
    """Fit on at most ``max_rows`` documents of ``labels`` (``doc_id``, ``quality`` 0 or 1).

    The sample takes the rows with the smallest hash of ``doc_id``. Rows with a NULL are
    ignored; a document with several labels takes the largest.
    """
    known = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")  # at most max_rows pairs of numbers
        .select("label", "text")
        .mapInArrow(_feature_rows, "label double, slots array<int>, values array<float>, statistics array<double>")
        .toArrow()
        .combine_chunks()
    )
    if not len(rows):
        none = np.zeros(0)
        return fit(Features(none.astype(np.int32), none, np.zeros(1, np.int64), np.zeros((0, _STATISTICS))), none)
    column = lambda name: rows[name].combine_chunks()
    slots, values = column("slots"), column("values")
    sizes = np.asarray(slots.value_lengths())
    features = Features(
        slots.flatten().to_numpy(zero_copy_only=False),
        values.flatten().to_numpy(zero_copy_only=False),
        np.concatenate([[0], np.cumsum(sizes)]),
        column("statistics").flatten().to_numpy(zero_copy_only=False).reshape(-1, _STATISTICS),
    )
    order = np.lexsort((sizes, features.statistics[:, 0], features.statistics[:, 8]))  # Spark's row order may vary; the fit must not
    return fit(_take(features, order), column("label").to_numpy(zero_copy_only=False)[order])


def _take(features: Features, order: np.ndarray) -> Features:
    counts = np.diff(features.bounds)[order]
    bounds = np.concatenate([[0], np.cumsum(counts)])
    at = np.repeat(features.bounds[order] - bounds[:-1], counts) + np.arange(bounds[-1])
    return Features(features.slots[at], features.values[at], bounds, features.statistics[order])


def _scorer(model: Model, keep: list[str], name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = ta.utf8_buffer(batch.column("text"))
            scores = np.zeros(len(batch))
            for words in ta.word_blocks(data, offsets):
                entries = _with_ranges(_features(data, offsets, words), model.edges)
                scores[words.first : words.last] = _logistic(_raw_scores(model, *entries)[0])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(scores)], names=[*keep, name])

    return score


def quality_scores(documents: DataFrame, model: Model, keep: list[str] | None = None, name: str = "score") -> DataFrame:
    """The columns ``keep`` of every document (default: all) and ``name``, the score from 0 to 1, higher for better text.

    A column of ``documents`` that already has this name is replaced. NULL and empty texts
    get the score of a text without words. Repeated rows are scored alike.
    """
    keep = [c for c in (keep or documents.columns) if c.lower() != name.lower()]
    schema = documents.select(*keep).schema.add(name, "double")
    return documents.select(*dict.fromkeys([*keep, "text"])).mapInArrow(_scorer(model, keep, name), schema)


def accepted(documents: DataFrame, model: Model, threshold: float = KEEP_SCORE) -> DataFrame:
    """The rows of ``documents`` whose score reaches the threshold, all columns unchanged."""
    scored = quality_scores(documents, model, name="__score")
    return scored.filter(F.col("__score") >= threshold).select(*documents.columns)


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels of the four folds of five that the model may learn from."""
    return labels.filter(~_held_out())


def _held_out() -> F.Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; ``held_out`` marks the fold that the model has not seen."""
    documents = read_table(spark, folder, "documents")
    model = train_quality_model(documents, training_labels(read_table(spark, folder, "labels")))
    scored = quality_scores(documents, model, ["doc_id"])
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
