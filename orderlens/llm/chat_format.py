"""Render conversations as training examples: token IDs and a mask of the tokens to learn from.

A conversation becomes one text. Each turn is ``<|turn|>role<|text|>text<|end|>``; the three marks
are added to the tokenizer as tokens of their own. Marks of this and other templates that occur in a
text are escaped by a backslash after their first character, so that no text can pose as a turn.

The whole text is encoded once, with the place of every token in it. A binary search of the tokens'
places among the sorted places of the learnt texts then gives the mask.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import AddedToken, Tokenizer

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Other control strings, of common chat templates; none has its first character again further on
FOREIGN = ["<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]"]
LEARNT_ROLES = ("assistant",)
OUTPUT_ROWS = 200

_REST = "|".join(re.escape(mark[1:]) for mark in [TURN, TEXT, END, *FOREIGN])
_MARK = re.compile(rf"([<\[])(\\*)(?={_REST})")
_ESCAPED_MARK = re.compile(rf"([<\[])\\(\\*)(?={_REST})")
_RENDERED_TURN = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)

Turns = list[tuple[str, str]]


def escape(text: str) -> str:
    """The text with one more backslash in each control string, escaped ones included."""
    return _MARK.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED_MARK.sub(r"\1\2", text)


def render(turns: Turns, learnt_roles: tuple[str, ...] = LEARNT_ROLES) -> tuple[str, list[int]]:
    """A conversation of (role, text) turns as one text, and where its learnt texts start and end, in turn."""
    parts, bounds, length = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role in learnt_roles and body:
            bounds += [length + len(head), length + len(head) + len(body)]
        parts += [head, body, END]
        length += len(head) + len(body) + len(END)
    return "".join(parts), bounds


def token_mask(offsets: list[tuple[int, int]], bounds: list[int]) -> np.ndarray:
    """Which tokens, given by where they start and end, overlap the learnt stretches."""
    if not bounds:
        return np.zeros(len(offsets), bool)
    places = np.array(offsets, np.int64).reshape(-1, 2)
    starts, ends = np.array(bounds[::2]), np.array(bounds[1::2])
    at = np.searchsorted(ends, places[:, 0], side="right")  # the first stretch that ends after the token's start
    return (at < len(ends)) & (starts[np.minimum(at, len(ends) - 1)] < places[:, 1])


def load_tokenizer(specification: str) -> Tokenizer:
    """The tokenizer with the template's marks as tokens of their own, without truncation or padding."""
    tokenizer = Tokenizer.from_str(specification)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens([AddedToken(mark, special=True, normalized=False) for mark in (TURN, TEXT, END)])
    return tokenizer


def _formatter(specification: str, learnt_roles: tuple[str, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(specification)
        for batch in batches:
            for begin in range(0, len(batch), OUTPUT_ROWS):
                rows = batch.slice(begin, OUTPUT_ROWS)
                texts, ids, masks = [], [], []
                for turns in rows.column("turns").to_pylist():
                    text, bounds = render([(turn["role"], turn["text"]) for turn in turns], learnt_roles)
                    encoding = tokenizer.encode(text, add_special_tokens=False)
                    texts.append(text)
                    ids.append(np.array(encoding.ids, "<u4").tobytes())
                    masks.append(token_mask(encoding.offsets, bounds).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("conv_id"), pa.array(texts, pa.string()), pa.array(ids, pa.binary()), pa.array(masks, pa.binary())],
                    names=["conv_id", "formatted", "token_ids", "loss_mask"],
                )

    return form


def _specification(tokenizer_file: str | None) -> str:
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def format_conversations(conversations: DataFrame, tokenizer_file: str | None = None, learnt_roles: tuple[str, ...] = LEARNT_ROLES) -> DataFrame:
    """One row per ``conv_id``: its ``formatted`` text, ``token_ids`` and ``loss_mask``.

    Turns follow each other by ``turn`` (NULL first), equal ones by role, then text; repeated rows
    stay repeated. A NULL role or text counts as empty, rows with a NULL ``conv_id`` form one
    conversation, an empty table gives no rows and other columns are ignored. ``token_ids`` holds unsigned
    32-bit little-endian integers, ``loss_mask`` one byte per token: 1 within texts of
    ``learnt_roles``, else 0. ``tokenizer_file`` is a byte-level BPE tokenizer in the ``tokenizers``
    library's format, read on the driver only; by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.

    An example is one row, so a single conversation must fit in a task's memory.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    schema = conversations.select("conv_id").schema.add("formatted", "string").add("token_ids", "binary").add("loss_mask", "binary")
    return whole.mapInArrow(_formatter(_specification(tokenizer_file), learnt_roles), schema)


def _reader(specification: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(specification)
        decode = lambda ids: tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            for begin in range(0, len(batch), OUTPUT_ROWS):
                rows = batch.slice(begin, OUTPUT_ROWS)
                formatted, turns, learnt = [], [], []
                for packed, mask in zip(rows.column("token_ids"), rows.column("loss_mask")):
                    ids, inside = np.frombuffer(packed.as_py(), "<u4"), np.frombuffer(mask.as_py(), bool)
                    formatted.append(decode(ids))
                    turns.append([{"role": unescape(role), "text": unescape(text)} for role, text in _RENDERED_TURN.findall(formatted[-1])])
                    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
                    learnt.append([unescape(decode(ids[a:b])) for a, b in zip(edges[::2], edges[1::2])])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("conv_id"), pa.array(formatted, pa.string()), pa.array(turns, turn_type), pa.array(learnt, pa.list_(pa.string()))],
                    names=["conv_id", "formatted", "turns", "learnt"],
                )

    return read


def read_examples(examples: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Per row of ``examples``, what its token IDs and mask stand for: ``formatted``, ``turns`` (role, text) and ``learnt`` texts.

    The way back from :func:`format_conversations`, to inspect what a model will see. Empty texts
    have no tokens, so they are missing in ``learnt``.
    """
    read = StructType.fromDDL("formatted string, turns array<struct<role: string, text: string>>, learnt array<string>")
    return examples.select("conv_id", "token_ids", "loss_mask").mapInArrow(_reader(_specification(tokenizer_file)), StructType([*examples.select("conv_id").schema, *read]))


def conversation_report(conversations: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Per conversation, SHA-256 digests of its turns and of its learnt texts, as read back from the encoded example."""
    read = read_examples(format_conversations(conversations, tokenizer_file), tokenizer_file)
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    turns = F.array_join(F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))), "")
    return read.withColumn("loss", F.array_join("learnt", "")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        digest(turns).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        digest(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
