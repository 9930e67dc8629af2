"""Exact token counts of whole texts under a byte-level BPE tokenizer.

Such a tokenizer first cuts a text into pre-tokens (a word with the space before it, a run of
digits, of punctuation, of white space) and then encodes each of them alone, so a text's count
is the sum over its pre-tokens. Most of them are common ones. Two tiers answer for a pre-token's
length: a broadcast table of frequent pre-tokens, and each worker's own cache, which encodes what
it meets for the first time. No pre-token is ever shuffled.

The table is drawn from a bounded sample and only saves work: counts never depend on it.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.sources.tables import read_table

TABLE_WORDS = 50_000
SAMPLE_ROWS = 2_000
CACHED_WORDS = 200_000
CONTEXT_TOKENS = 1024

# How byte-level BPE tokenizers of this family split a text into pre-tokens
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class Lengths(dict):
    """Token counts of pre-tokens: the frequent ones, then a bounded cache of all others."""

    def __init__(self, frequent: dict[str, int], tokenizer: Tokenizer):
        super().__init__(frequent)
        self.tokenizer, self.others = tokenizer, {}

    def __missing__(self, pre_token: str) -> int:
        length = self.others.get(pre_token)
        if length is None:
            if len(self.others) >= CACHED_WORDS:
                self.others.clear()
            length = self.others[pre_token] = len(self.tokenizer.encode(pre_token, add_special_tokens=False))
        return length


def load_tokenizer(specification: str) -> tuple[Tokenizer, regex.Pattern | None]:
    """The tokenizer without truncation or padding, and a pattern of its special strings."""
    tokenizer = Tokenizer.from_str(specification)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = [t["content"] for t in json.loads(specification)["added_tokens"]]
    return tokenizer, regex.compile("|".join(map(regex.escape, special))) if special else None


def _counter(specification: str, frequent: dict[str, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, special = load_tokenizer(specification)
        length, split = Lengths(frequent, tokenizer).__getitem__, PRE_TOKEN.findall

        def tokens(text: str) -> int:
            if special is None or not special.search(text):
                return sum(map(length, split(text)))
            parts = special.split(text)  # each special string is one token
            return len(parts) - 1 + sum(sum(map(length, split(part))) for part in parts)

        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            counts = pa.array((tokens(text.as_py()) for text in texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), counts], names=["doc_id", "n_bytes", "n_tokens"])

    return count


def _frequent_in_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column("text"):
            seen.update(PRE_TOKEN.findall(text.as_py() or ""))
    common = seen.most_common(TABLE_WORDS)
    yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in common], pa.string()), pa.array([n for _, n in common], pa.int64())], names=["word", "n"])


def frequent_lengths(documents: DataFrame, specification: str) -> dict[str, int]:
    """Token counts of the most frequent pre-tokens of a sample of ``SAMPLE_ROWS`` texts."""
    sample = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left_semi").select("text")
    words = texts.mapInArrow(_frequent_in_sample, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    common = [row.word for row in words.orderBy(F.desc("n"), "word").limit(TABLE_WORDS).collect()]
    tokenizer, _ = load_tokenizer(specification)
    return {word: len(tokenizer.encode(word, add_special_tokens=False)) for word in common}


def token_counts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text; a NULL text counts as empty.

    ``tokenizer_file`` is a byte-level BPE tokenizer in the ``tokenizers`` library's format,
    read on the driver only. Special strings inside a text count as one token each.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        specification = file.read()
    frequent = frequent_lengths(documents, specification)
    return documents.select("doc_id", "text").mapInArrow(_counter(specification, frequent), documents.select("doc_id").schema.add("n_bytes", "long").add("n_tokens", "long"))


def document_token_counts(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts of ``documents`` and whether each exceeds a context of 1,024 tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(read_table(spark, folder, "documents"), tokenizer_file).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
