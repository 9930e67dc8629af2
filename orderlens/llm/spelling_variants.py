"""Group the spellings of a vocabulary that differ by one letter.

The vocabulary is dealt into blocks. In a block, each word owns one bit, and for every position and
letter there is a bitset of the words that have this letter there. A word to look up walks over
the index letter by letter and keeps two bitsets: the words that agree with it so far, and those
that agree but for one letter. Looking one position ahead or behind, they also cover a letter too
many or missing. One machine instruction advances 64 words.

Two words that differ by one letter share their first two letters or their last two. So every word
is dealt twice, by its beginning and by its end; pairs with a common beginning count in the first
deal only. Beginnings and ends that very many words share are split over several blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import stage

RUN = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH = 5
MIN_COUNT = 3
RATIO = 2  # a form is so many times as frequent as its variant
SHARED = 2  # letters of a beginning or an end
BLOCK_WORDS = 10_000
BATCH_BYTES = 1 << 22  # of a bitset for every looked-up word at once


class LengthIndex:
    """Bitsets of words of one length, by position and letter. The words' order gives their bits."""

    def __init__(self, letters: np.ndarray):
        self.count, self.length = letters.shape
        self.width = -(-self.count // 64)
        codes = letters + 256 * np.arange(self.length, dtype=np.int64)
        self.codes, row = np.unique(codes, return_inverse=True)
        self.bits = np.zeros((len(self.codes) + 1, self.width), np.uint64)  # the last row stays empty
        word = np.arange(self.count)[:, None]
        np.bitwise_or.at(self.bits, (row.reshape(codes.shape), word // 64), np.uint64(1) << (word % 64).astype(np.uint64))

    def having(self, position: int, letters: np.ndarray) -> np.ndarray:
        """For each letter, the bitset of words that have it at ``position``."""
        code = letters + 256 * np.int64(position)
        row = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return self.bits[np.where(self.codes[row] == code, row, len(self.codes))]

    def near(self, letters: np.ndarray, same_start: bool) -> np.ndarray:
        """For each word (a row of ``letters``), the bitset of words one letter away from it.

        Only those with the same first letters, or only those with others.
        """
        longer = self.length - letters.shape[1]  # by 1, 0 or -1 letters
        exact = np.full((len(letters), self.width), ~np.uint64(0))
        one_off = np.zeros_like(exact)
        for at in range(letters.shape[1]):
            here = self.having(at, letters[:, at])
            if longer == 0:
                one_off = (one_off & here) | (exact & ~here)
            elif longer > 0:
                one_off = (one_off | exact) & self.having(at + 1, letters[:, at])
            else:
                one_off = (one_off & self.having(at - 1, letters[:, at])) | exact
            exact = exact & here
            if at == SHARED - 1:
                started = exact
        if longer > 0:
            one_off |= exact
        if self.count % 64:
            one_off[:, -1] &= (np.uint64(1) << np.uint64(self.count % 64)) - np.uint64(1)
        return one_off & (started if same_start else ~started)


def _letters(words: np.ndarray) -> np.ndarray:
    """Words of one length as rows of letter codes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1).astype(np.int64)


def near_words(words: np.ndarray, indexed: np.ndarray, same_start: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Look up all words of a block among those marked as ``indexed``, in batches.

    Yields the numbers of words that have near ones, how many these are, and the first of them.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    places = {length: np.flatnonzero(lengths == length) for length in np.unique(lengths).tolist()}
    owners = {length: at[indexed[at]] for length, at in places.items()}
    indexes = {length: LengthIndex(_letters(words[at])) for length, at in owners.items() if len(at)}
    for length, at in places.items():
        targets = [k for k in (length - 1, length, length + 1) if k in indexes]
        size = max(1, BATCH_BYTES // (8 * max((indexes[k].width for k in targets), default=1)))
        for begin in range(0, len(at), size):
            looked_up = at[begin : begin + size]
            letters = _letters(words[looked_up])
            near, first = np.zeros(len(looked_up), np.int64), np.full(len(looked_up), len(words))
            for k in targets:
                found = indexes[k].near(letters, same_start)
                near += np.bitwise_count(found).sum(axis=1, dtype=np.int64)
                chunk = (found != 0).argmax(axis=1)
                bits = found[np.arange(len(found)), chunk]
                lowest = np.bitwise_count(~bits & (bits - np.uint64(1))).astype(np.int64)
                hit = bits != 0
                first[hit] = np.minimum(first[hit], owners[k][chunk[hit] * 64 + lowest[hit]])
            yield looked_up[near > 0], near[near > 0], first[near > 0]


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The near words in one block, whose rows come by falling ``n``, then by word."""
    received = list(batches)
    if not received:
        return
    block = pa.Table.from_batches(received)
    for side in (0, 1):
        rows = block.filter(pc.equal(block.column("side"), side))
        words, n, indexed = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("word", "n", "indexed"))
        if not len(words):
            continue
        # a word dealt to several parts of a beginning or end may meet itself here
        own = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
        words, n, indexed = words[own], n[own], np.logical_or.reduceat(indexed.astype(bool), own)
        for at, near, first in near_words(words, indexed, same_start=side == 0):
            yield pa.RecordBatch.from_arrays([pa.array(words[at], pa.string()), pa.array(near), pa.array(words[first], pa.string()), pa.array(n[first])], names=["word", "near", "form", "form_n"])


def word_counts(documents: DataFrame) -> DataFrame:
    """``word`` and ``n`` of all runs of Latin letters of 5 or more that occur 3 times or more; A to Z count as a to z."""
    runs = documents.select(F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("word")).filter(F.length("word") >= MIN_LENGTH)
    spelled = runs.groupBy("word").agg(F.count("*").alias("n"))
    return spelled.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT)


def dealt(words: DataFrame) -> DataFrame:
    """Every word by its beginning (``side`` 0) and its end (1), once for each part that these are split in.

    ``indexed`` marks the one part that holds the word; in the others it is only looked up.
    """
    sides = F.array(F.struct(F.lit(0).alias("side"), F.substring("word", 1, SHARED).alias("piece")), F.struct(F.lit(1).alias("side"), F.substring("word", -SHARED, SHARED).alias("piece")))
    rows = words.select("word", "n", F.explode(sides).alias("s")).select("word", "n", "s.*")
    # at most two rows for each pair of letters
    parts = rows.groupBy("side", "piece").agg(F.ceil(F.count("*") / BLOCK_WORDS).cast("int").alias("parts"))
    numbered = rows.join(F.broadcast(parts), ["side", "piece"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return numbered.withColumn("indexed", F.pmod(F.xxhash64("word"), "parts") == F.col("part"))


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``: the last word on the way from ``word`` to its ``form``, to that word's form, and so on.

    Every round doubles the length of the way covered, and each form is at least twice as
    frequent as its variant, so few rounds do.
    """
    ways = stage(forms.filter("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling-roots")
    while not ways.filter("moved").isEmpty():
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ways = stage(ways.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
    return forms.join(ways.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(documents: DataFrame) -> DataFrame:
    """The vocabulary of ``documents.text`` with each word's more frequent spelling, if it has one.

    Columns: ``word``, ``form``, ``root``, ``n`` (occurrences), ``n_near`` (words one inserted, deleted or
    replaced letter away) and ``form_n``. ``form`` is the near word with most occurrences, or of several
    the smallest, if it has at least twice as many as the word; ``root`` follows forms to the last.
    NULL and empty texts have no words, an empty table gives no rows, repeated rows count as often
    as they occur, and other columns are ignored.
    """
    words = stage(word_counts(documents), "vocabulary")
    blocks = -(-2 * words.count() // BLOCK_WORDS) or 1
    block = dealt(words).select("side", "piece", "part", "word", "n", "indexed").repartition(blocks, "side", "piece", "part").sortWithinPartitions(F.desc("n"), "word")
    found = block.select("side", "word", "n", "indexed").mapInArrow(_look_up, "word string, near long, form string, form_n long")
    best = found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rank"), "form", "form_n")).alias("best"))
    usual = F.col("best.form_n") >= RATIO * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.form_n")).alias("form_n")
    )
    return with_roots(stage(forms, "spelling-forms")).select("word", "form", "root", "n", "n_near", "form_n")
