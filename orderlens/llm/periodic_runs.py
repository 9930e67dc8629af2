"""Find stretches of words that repeat with a short period, such as looping machine output.

Each text is searched on its own. Suffixes with a long common prefix are united in order of
decreasing prefix length, as Kruskal's algorithm unites nodes by edge weight: every class keeps its
positions in order, and two positions that become neighbours at a distance within their common
prefix mark a run with that distance as its period. They can't become neighbours if the run has a
shorter period, because a position in between would have joined the class earlier.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
OUTPUT_ROWS = 500


def common_prefixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in sorted order, and the length of the prefix that each shares with the one before it.

    Suffixes are ranked by their first 1, 2, 4, ... symbols until all ranks differ; the ranks
    of all these steps then give the shared lengths, from the longest step down.
    """
    n = len(symbols)
    steps = [np.append(np.unique(symbols, return_inverse=True)[1], -1).astype(np.int32)]
    while steps[-1].max() < n - 1:
        rank, width = steps[-1].astype(np.int64), 1 << (len(steps) - 1)
        following = rank[np.minimum(np.arange(n) + width, n)]
        ranked = np.unique(rank[:n] * (n + 1) + following + 1, return_inverse=True)[1]
        steps.append(np.append(ranked, -1).astype(np.int32))
    order = np.argsort(steps[-1][:n])
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n - 1, np.int64)
    for k in range(len(steps) - 2, -1, -1):
        same = (steps[k][left] == steps[k][right]) & (left < n) & (right < n)
        moved = np.where(same, 1 << k, 0)
        shared += moved
        left, right = np.minimum(left + moved, n), np.minimum(right + moved, n)
    return order, np.append(0, shared)


def periodic_runs(symbols: np.ndarray, min_length: int = 6, min_periods: int = 4) -> list[tuple[int, int, int]]:
    """All (start, length, period) of maximal stretches that repeat, by start, then period.

    ``period`` is the smallest distance at which all symbols of the stretch agree. Returned are
    those of at least ``min_length`` symbols and ``min_periods`` (2 or more) periods.
    """
    least = min(max(min_length, min_periods * q) - q for q in range(1, max(1, min_length // min_periods) + 2))
    n = len(symbols)
    if n <= least:
        return []
    windows = np.zeros(n - least + 1, np.uint64)  # a hash of the next ``least`` symbols: only a quick test
    for k in range(least):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + symbols[k : n - least + 1 + k].astype(np.uint64)
    if len(np.unique(windows)) == len(windows):
        return []

    order, shared = common_prefixes(symbols)
    parent: dict[int, int] = {}
    members: dict[int, list[int]] = {}

    def find(at: int) -> int:
        root = at
        while (above := parent.get(root, root)) != root:
            root = above
        while at != root:
            parent[at], at = root, parent.get(at, at)
        return root

    first: dict[tuple[int, int], int] = {}  # by period and end of a run: the first position that reveals it

    def neighbours(p: int, q: int, common: int) -> None:
        period = q - p
        if common + period >= max(min_length, min_periods * period):
            key = period, q + common
            first[key] = min(first.get(key, p), p)

    edges = np.flatnonzero(shared >= least)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    for edge, common in zip(edges.tolist(), shared[edges].tolist()):
        small, large = find(edge - 1), find(edge)
        few, many = members.pop(small, None) or [int(order[small])], members.pop(large, None) or [int(order[large])]
        if len(few) > len(many):
            small, large, few, many = large, small, many, few
        for p in few:
            insort(many, p)
        joined = set(few)
        for p in few:
            at = bisect_left(many, p)
            if at and many[at - 1] not in joined:
                neighbours(many[at - 1], p, common)
            if at + 1 < len(many) and many[at + 1] not in joined:
                neighbours(p, many[at + 1], common)
        parent[small], members[large] = large, many
    return sorted((start, end - start, period) for (period, end), start in first.items())


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """The words left when each run keeps its first period only."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [word for word, covered in zip(words, np.cumsum(change).tolist()) if not covered]


def _searcher(min_length: int, min_periods: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), OUTPUT_ROWS):
                rows = batch.slice(begin, OUTPUT_ROWS)
                found, collapsed = [], []
                for text in rows.column("text"):
                    words = WORD.findall(text.as_py() or "")
                    number: dict[str, int] = {}
                    runs = periodic_runs(np.array([number.setdefault(w, len(number)) for w in words], np.int64), min_length, min_periods)
                    found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                    collapsed.append(" ".join(without_repeats(words, runs) if runs else words))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found, RUNS), pa.array(collapsed, pa.string())], names=["doc_id", "runs", "collapsed"])

    return search


def repeated_stretches(documents: DataFrame, min_length: int = 6, min_periods: int = 4) -> DataFrame:
    """``doc_id``, the ``runs`` of each text and its text ``collapsed`` to one period of each run.

    A run is a stretch of at least ``min_length`` words and ``min_periods`` periods; ``start``
    numbers words from 0. ``collapsed`` joins the words that are left by one space. NULL and
    empty texts have no runs and an empty ``collapsed``. Repeated rows each give a row, an empty
    table gives none, and columns other than ``doc_id`` and ``text`` are ignored. A text is
    handled as a whole, with about 100 bytes of memory for each of its words.
    """
    found = StructType.fromDDL("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    return documents.select("doc_id", "text").mapInArrow(_searcher(min_length, min_periods), StructType([*documents.select("doc_id").schema, *found]))


def run_report(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with the most periods, and SHA-256 digests of runs and collapsed text.

    Of runs with equally many periods, the first counts, then the one with the smaller period.
    """
    runs = F.col("runs")
    # a/b > c/d for whole numbers, without rounding
    ahead = lambda a, b: (a.length * b.period > b.length * a.period)
    best = F.aggregate(F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.get(runs, F.lit(0)), lambda top, run: F.when(ahead(run, top), run).otherwise(top))
    lines = F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return repeated_stretches(documents).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
