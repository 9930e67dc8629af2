"""Words and shingles of many texts at once, as NumPy arrays.

A batch of texts arrives from Spark as one Arrow string column: a buffer of UTF-8 bytes
and the offsets where texts begin. These helpers find the words of all its texts in a few
passes over that buffer and give each word, and each run of words, a 64-bit hash that
depends on its bytes alone, so equal words have equal hashes in every task.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return; A to Z count as a to z. NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers 0..n-1 and their inverses, kept per process up to a block's length."""
    global _powers
    if len(_powers[0]) >= n:
        return _powers
    size = max(n, BLOCK_BYTES + 1)
    made = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        made.append(np.multiply.accumulate(steps))
    if size <= 4 * BLOCK_BYTES:
        _powers = (made[0], made[1])
    return made[0], made[1]


def prefix_sums(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums (one more than bytes) and inverse powers that give any stretch's hash.

    ``(sums[end] - sums[start]) * inverse[start]`` depends only on the bytes from start to end.
    """
    power, inverse = _powers_to(len(text) + 1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[text] * power[: len(text)], out=sums[1:])
    return sums, inverse


def utf8_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts (one more than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), bounds


class Words(NamedTuple):
    """Words of texts ``first`` to ``last - 1`` of a batch."""

    first: int
    last: int
    hashes: np.ndarray  # uint64, one per word
    bounds: np.ndarray  # text i of the block has words bounds[i] to bounds[i + 1]
    starts: np.ndarray  # byte offsets in the batch's buffer
    ends: np.ndarray


def blocks(bounds: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of whole texts with at most ``size`` bytes together, or one longer text."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def word_blocks(data: np.ndarray, bounds: np.ndarray) -> Iterator[Words]:
    """The words of all texts, block by block, so that memory doesn't grow with the batch."""
    for first, last in blocks(bounds):
        base, end = int(bounds[first]), int(bounds[last])
        own = bounds[first : last + 1] - base
        if base == end:
            none = np.zeros(0, np.int64)
            yield Words(first, last, np.zeros(0, np.uint64), np.zeros(last - first + 1, np.int64), none, none)
            continue
        low = _LOWER[data[base:end]]
        inside = _IN_WORD[low]
        edge = np.zeros(len(low) + 1, bool)
        edge[own] = True  # words never run from one text into the next
        start = inside.copy()
        start[1:] &= ~inside[:-1] | edge[1:-1]
        stop = inside.copy()
        stop[:-1] &= ~inside[1:] | edge[1:-1]
        starts, ends = np.flatnonzero(start), np.flatnonzero(stop) + 1
        total, inverse = prefix_sums(low)
        hashes = mix((total[ends] - total[starts]) * inverse[starts])
        yield Words(first, last, hashes, np.searchsorted(starts, own), starts + base, ends + base)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and their bounds by text.

    A text with fewer words has one, its whole sequence; a text without words has none.
    Repeats stay.
    """
    n, bounds = len(words.hashes), words.bounds
    counts = np.diff(bounds)
    weights = mix(np.arange(11, 11 + size, dtype=np.uint64))
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    summed = np.zeros(n, np.uint64)
    for k in range(size):
        summed += padded[k : k + n] * weights[k]
    left = np.repeat(bounds[1:], counts) - np.arange(n)  # words from here to the text's end
    whole = left >= size
    short = np.flatnonzero((counts > 0) & (counts < size))
    for i in short:
        own = words.hashes[bounds[i] : bounds[i + 1]]
        summed[bounds[i]] = (own * weights[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
        whole[bounds[i]] = True
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mix(summed[whole]), np.concatenate([[0], np.cumsum(made)])
