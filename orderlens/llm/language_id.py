"""Language identification by cross-parsing.

A text is cut from left to right into the longest phrases that also occur in a reference text
of some language. Fewer phrases mean a shorter description of the text in terms of that
language (Ziv and Merhav's cross-parsing entropy), and the language with the shortest one wins.

A suffix automaton of each reference text follows all its substrings, so parsing takes one step
a character. All texts of a block are parsed side by side against all languages, as lanes of
one array; a long text takes several lanes. Texts are reduced to lower-case letters with single
spaces between words.

The reference texts are a bounded sample: ``SAMPLE_ROWS`` labelled documents of each language,
chosen by a hash of their ID, up to ``SAMPLE_CHARACTERS`` characters.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.sources.tables import read_table

SAMPLE_ROWS = 40
SAMPLE_CHARACTERS = 20_000
SYMBOLS = 64
LANE = 512
BLOCK_CHARACTERS = 1 << 21
UNDETERMINED = "und"
FOLDS, HELD_OUT_FOLD = 4, 2

_SPACE, _RARE = 0, 1  # symbols of everything but letters, and of letters without their own symbol


class Model(NamedTuple):
    languages: list[str]
    symbols: np.ndarray  # by code point
    steps: np.ndarray  # by state and symbol: twice the next state, plus 1 where a new phrase starts
    starts: np.ndarray  # each language's first state
    bits: np.ndarray  # to name a place in each language's reference text


def _suffix_automaton(text: np.ndarray) -> np.ndarray:
    """Transitions by state and symbol of the smallest automaton of all substrings; -1 for none."""
    steps, link, length, last = [{}], [-1], [0], 0
    for symbol in text.tolist():
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        new, state = len(steps) - 1, last
        while state != -1 and symbol not in steps[state]:
            steps[state][symbol] = new
            state = link[state]
        if state != -1:
            target = steps[state][symbol]
            if length[target] != length[state] + 1:
                steps.append(dict(steps[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                copy = len(steps) - 1
                while state != -1 and steps[state].get(symbol) == target:
                    steps[state][symbol] = copy
                    state = link[state]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
    table = np.full((len(steps), SYMBOLS), -1, np.int64)
    for state, own in enumerate(steps):
        for symbol, target in own.items():
            table[state, symbol] = target
    return table


def _symbol_table(texts: list[str]) -> np.ndarray:
    """A symbol for each code point: the commonest letters have their own, in either case."""
    common = [c for c, _ in Counter("".join(texts).lower()).most_common() if c.isalpha()][: SYMBOLS - 2]
    number = {c: i + 2 for i, c in enumerate(sorted(common))}
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    for code in range(sys.maxunicode + 1):
        character = chr(code)
        if unicodedata.category(character)[0] == "L":
            table[code] = number.get(character.lower(), _RARE)
    return table


def _encode(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as symbols with single spaces, and where each text begins."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    symbols = table[codes]
    kept = symbols != _SPACE
    kept[1:] |= symbols[:-1] != _SPACE
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    return symbols[kept], np.concatenate([[0], np.cumsum(kept)])[bounds]


def fit(samples: dict[str, list[str]], characters: int = SAMPLE_CHARACTERS) -> Model:
    """Build the automata of the languages' reference texts."""
    languages = sorted(language for language, texts in samples.items() if any(c.isalpha() for t in texts for c in t))
    symbols = _symbol_table([t for language in languages for t in samples[language]])
    steps, starts, bits, size = [], [], [], 0
    for language in languages:
        text, _ = _encode([t + " " for t in samples[language]], symbols)
        table = _suffix_automaton(text[:characters])
        again = np.broadcast_to(np.maximum(table[0], 0), table.shape)  # a phrase ends; the next one starts here
        steps.append(np.where(table >= 0, (table + size) * 2, (again + size) * 2 + 1).astype(np.int32))
        starts.append(size)
        bits.append(np.log2(min(len(text), characters) + 2))
        size += len(table)
    return Model(languages, symbols, np.concatenate(steps).ravel() if steps else np.zeros(0, np.int32), np.array(starts, np.int64), np.array(bits))


def phrases(texts: list[str], model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of each text (rows) in each language (columns), and whether it has letters."""
    symbols, bounds = _encode(texts, model.symbols)
    sizes = np.diff(bounds)
    lanes = -(-sizes // LANE)
    text = np.repeat(np.arange(len(texts)), lanes)
    place = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    start = bounds[text] + place * LANE
    length = np.minimum(LANE, bounds[text + 1] - start)
    order = np.argsort(-length, kind="stable")  # lanes end one after the other, the last ones first
    start, length = start[order], length[order]
    active = np.searchsorted(-length, -np.arange(LANE), side="left")
    counts = np.ones((len(model.languages), len(start)), np.int32)
    states = np.repeat(model.starts[:, None], len(start), axis=1)
    for step in range(int(length[0]) if len(length) else 0):
        n = active[step]
        found = model.steps[states[:, :n] * SYMBOLS + symbols[start[:n] + step]]
        counts[:, :n] += found & 1
        states[:, :n] = found >> 1
    total = np.stack([np.bincount(text[order], weights=c, minlength=len(texts)) for c in counts], 1)
    letters = np.concatenate([[0], np.cumsum(symbols != _SPACE)])
    return total, letters[bounds[1:]] > letters[bounds[:-1]]


def _identifier(model: Model, keep: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            ends = np.cumsum(np.asarray(pc.utf8_length(texts)), dtype=np.int64)
            names, scores, first = [], [], 0
            while first < len(texts):
                done = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, done + BLOCK_CHARACTERS, side="right")))
                count, letters = phrases(texts.slice(first, last - first).to_pylist(), model)
                bits = count * model.bits
                best = bits.argmin(axis=1)
                share = 1 / np.exp2(np.clip(bits.min(axis=1, keepdims=True) - bits, -60, 0)).sum(axis=1)
                names += [model.languages[k] if known else UNDETERMINED for k, known in zip(best, letters)]
                scores.append(np.where(letters, share, 0.0))
                first = last
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                names=[*keep, "lang_pred", "score"],
            )

    return identify


def train_language_model(labelled: DataFrame) -> Model:
    """Fit on a sample of ``labelled`` (``doc_id``, ``text``, ``lang``); rows with a NULL are ignored."""
    known = labelled.select("doc_id", "text", "lang").filter("lang is not null and text is not null")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = known.select("doc_id", "lang").withColumn("rank", rank).filter(F.col("rank") <= SAMPLE_ROWS)
    rows = known.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # SAMPLE_ROWS short rows a language
    samples: dict[str, list[str]] = {}
    for row in rows.select("lang", "rank", F.substring("text", 1, SAMPLE_CHARACTERS).alias("text")).orderBy("lang", "rank", "text").collect():
        samples.setdefault(row.lang, []).append(row.text)
    return fit(samples)


def identify_languages(documents: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of every document (default: all), ``lang_pred`` and ``score``.

    ``score`` is the probability that the code lengths give the winner, 0 to 1. A NULL text or
    one without letters is ``und`` with score 0, as are all texts if the model knows no
    language. Columns of ``documents`` with these two names are replaced.
    """
    keep = [c for c in (keep or documents.columns) if c.lower() not in ("lang_pred", "score")]
    if not model.languages:
        return documents.select(*keep, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = documents.select(*keep).schema.add("lang_pred", "string").add("score", "double")
    return documents.select(*dict.fromkeys([*keep, "text"])).mapInArrow(_identifier(model, keep), schema)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; ``held_out`` marks the fold that the model has not seen."""
    documents = read_table(spark, folder, "documents")
    model = train_language_model(documents.filter(~_held_out()))
    return identify_languages(documents, model, ["doc_id"]).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")
