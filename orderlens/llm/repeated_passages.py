"""Remove every passage of 400 bytes or more that occurs more than once in the corpus.

Two equal 400-byte strings contain the same 200-byte strings, so also the same smallest hash
among them. That hash is a string's key: it brings equal strings together without comparing
documents with each other.

1. Each text is cut into segments: stretches of neighbouring string starts with one key.
   Segments travel as digests. Where all bytes of a segment recur, all of its strings do.
2. Only segments that share a key with a different one, or repeat within themselves, are read
   again, one copy of each, and packed into blocks of whole keys.
3. Each block is suffix-sorted into a Burrows-Wheeler transform. Extending strings backwards,
   breadth first, finds the places where the common prefix of neighbouring suffixes is 0, 1,
   2, ... bytes long. The search stops at 400: the places left over are repeats.
4. The repeats of a segment hold for all of its copies, and each text loses the bytes they cover.

A key with more text than a block holds (a passage that very many documents share, each in its
own surroundings) is settled by counting digests of its strings instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm import text_arrays as ta
from orderlens.llm.joins import small_side
from orderlens.session import stage
from orderlens.sources.tables import read_table

LENGTH = 400
KEY_BYTES = 200
BLOCK_BYTES = 1 << 20
SCAN_BYTES = 1 << 19

_SEGMENT = ["key", "digest", "size"]


def string_digests(text: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` bytes."""
    if len(text) < length:
        return np.zeros(0, np.uint64)
    totals, inverse = ta.prefix_sums(text)
    return ta.mix((totals[length:] - totals[:-length]) * inverse[: len(text) - length + 1])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    reach = 1
    out = values
    while reach * 2 <= width:
        out = np.minimum(out[:-reach], out[reach:])
        reach *= 2
    return np.minimum(out[: len(out) - (width - reach)], out[width - reach :])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    width = LENGTH - KEY_BYTES + 1
    for batch in batches:
        data, offsets = ta.utf8_buffer(batch.column("text"))
        for first, last in ta.blocks(offsets, SCAN_BYTES):
            base = offsets[first]
            text, own = data[base : offsets[last]], offsets[first : last + 1] - base
            if len(text) < LENGTH:
                continue
            hashes = string_digests(text, KEY_BYTES)
            keys = _smallest(hashes, width)
            document = np.searchsorted(own, np.arange(len(keys)), side="right") - 1
            inside = np.arange(len(keys)) + LENGTH <= own[document + 1]
            change = np.ones(len(keys), bool)
            change[1:] = (keys[1:] != keys[:-1]) | (document[1:] != document[:-1]) | (inside[1:] != inside[:-1])
            starts = np.flatnonzero(change)
            ends = np.append(starts[1:], len(keys))  # of the string starts
            starts, ends = starts[inside[starts]], ends[inside[starts]]
            totals, inverse = ta.prefix_sums(text)
            digest = ta.mix((totals[ends + LENGTH - 1] - totals[starts]) * inverse[starts])
            # two places with the key's 200 bytes: the segment may repeat within itself
            inner = np.array([np.count_nonzero(hashes[a : b + width - 1] == keys[a]) > 1 for a, b in zip(starts, ends)], bool)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(document[starts] + first)),
                    pa.array(starts - own[document[starts]]),
                    pa.array(keys[starts].view(np.int64)),
                    pa.array(digest.view(np.int64)),
                    pa.array(ends - starts + LENGTH - 1),
                    pa.array(inner),
                ],
                names=["doc_id", "start", *_SEGMENT, "inner"],
            )


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted segments of each text."""
    for batch in batches:
        for text, wanted in zip(batch.column("text"), batch.column("wanted")):
            data = text.as_py().encode()
            rows = wanted.as_py()
            yield pa.RecordBatch.from_pylist([{**{c: r[c] for c in _SEGMENT}, "bytes": data[r["start"] : r["start"] + r["size"]]} for r in rows])


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """All suffixes in order, by doubling the compared length. ``text`` ends in its only 0."""
    n, length = len(text), 7
    padded = np.concatenate([text, np.zeros(length, text.dtype)]).astype(np.uint64)
    value = np.zeros(n, np.uint64)
    for k in range(length):
        value = (value << np.uint64(9)) | padded[k : k + n]
    while True:
        order = np.argsort(value)
        ordered = value[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        if rank[order[-1]] == n:
            return order
        value = rank * np.uint64(n + 1)
        value[: max(0, n - length)] += rank[length:]
        length *= 2


def repeated_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, where strings of ``length`` bytes start that also start elsewhere in the pieces."""
    sizes = np.array([len(p) for p in pieces])
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.uint16) + 2
    ends = np.cumsum(sizes + 1) - 1
    text[ends] = 1  # between pieces
    text[-1] = 0
    n = len(text)
    order = _suffix_order(text)
    position = np.empty(n, np.int64)
    position[order] = np.arange(n)
    transform = text[order - 1]  # the byte before each suffix
    extended = position[order - 1]  # and the place of the suffix that begins with it
    by_byte = np.argsort(transform, kind="stable")
    previous = np.full(n, -1, np.int64)  # the place before that has the same byte
    same = transform[by_byte[1:]] == transform[by_byte[:-1]]
    previous[by_byte[1:][same]] = by_byte[:-1][same]
    places = np.split(by_byte, np.flatnonzero(~same) + 1)

    # common[i]: how many bytes suffix i shares with the one before it, as far as known
    common = np.full(n + 1, -1, np.int32)
    common[n] = 0
    first = text[order]
    new = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
    common[new] = 0
    for known in range(1, length):
        found, at, ahead = [], new, new
        for _ in range(32):  # the next suffixes that no shorter common prefix separates from this place
            hit = (previous[ahead] < at) & (previous[ahead] >= 0)
            found.append(extended[ahead[hit]])
            near = common[ahead + 1] < 0
            at, ahead = at[near], ahead[near] + 1
            if not len(at):
                break
        else:  # a wide range: look up the next place of each byte
            for own in places:
                k = np.searchsorted(own, at)
                found.append(extended[own[k[(k > 0) & (k < len(own))]]])
        new = np.unique(np.concatenate(found))
        new = new[common[new] < 0]
        common[new] = known
        if not len(new):
            break
    again = np.flatnonzero(common[:n] < 0)
    starts = np.unique(np.concatenate([order[again], order[again - 1]]))
    begins = ends - sizes
    piece = np.searchsorted(ends, starts)
    whole = starts + length <= ends[piece]
    starts, piece = starts[whole] - begins[piece[whole]], piece[whole]
    return np.split(starts, np.searchsorted(piece, np.arange(1, len(pieces))))


def _runs(starts: np.ndarray) -> tuple[list[int], list[int]]:
    """The bytes covered by strings that start here, as ranges from and to."""
    if not len(starts):
        return [], []
    cut = np.flatnonzero(np.diff(starts) > LENGTH) + 1
    return starts[np.concatenate([[0], cut])].tolist(), (starts[np.concatenate([cut - 1, [len(starts) - 1]])] + LENGTH).tolist()


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find repeats in blocks of whole keys; rows arrive sorted by key."""

    def found(rows: list[dict]) -> pa.RecordBatch:
        made = []
        for row, starts in zip(rows, repeated_starts([r["bytes"] for r in rows], LENGTH)):
            begins, ends = _runs(starts)
            made += [{**{c: row[c] for c in _SEGMENT}, "begin": a, "end": b} for a, b in zip(begins, ends)]
        return pa.RecordBatch.from_pylist(made, schema=pa.schema([(c, pa.int64()) for c in (*_SEGMENT, "begin", "end")]))

    rows, size = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if size >= BLOCK_BYTES and row["key"] != rows[-1]["key"]:
                yield found(rows)
                rows, size = [], 0
            rows.append(row)
            size += row["size"]
    if rows:
        yield found(rows)


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            digests = string_digests(np.frombuffer(row["bytes"], np.uint8), LENGTH).view(np.int64)
            yield pa.RecordBatch.from_pylist([{**{c: row[c] for c in _SEGMENT}, "strings": digests.tolist()}])


def _counted(pieces: DataFrame) -> DataFrame:
    """The same as :func:`_search`, by counting the digest of every string."""
    strings = stage(pieces.mapInArrow(_strings, "key long, digest long, size long, strings array<long>"), "strings").select(*_SEGMENT, F.posexplode("strings").alias("begin", "string"))
    again = strings.groupBy("string").agg(F.count("*").alias("n")).filter("n > 1").select("string")
    found = strings.join(again, "string")
    run = F.col("begin") - F.row_number().over(Window.partitionBy(*_SEGMENT).orderBy("begin"))  # equal for neighbouring starts
    runs = found.withColumn("run", run).groupBy(*_SEGMENT, "run")
    return runs.agg(F.min("begin").cast("long").alias("begin"), (F.max("begin") + LENGTH).cast("long").alias("end")).drop("run")


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the given ranges of bytes from each text."""
    for batch in batches:
        n_bytes, removed, spans, kept = [], [], [], []
        for text, ranges in zip(batch.column("text"), batch.column("ranges")):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            found = ranges.as_py()
            if not found:
                n_bytes.append(len(data)), removed.append(0), spans.append([]), kept.append(data.tobytes())
                continue
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, [r["begin"] for r in found], 1)
            np.add.at(depth, [r["end"] for r in found], -1)
            gone = np.cumsum(depth)[:-1] > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
            n_bytes.append(len(data)), removed.append(int(gone.sum())), kept.append(data[~gone].tobytes())
            spans.append([{"begin": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
        span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "spans", "kept"],
        )


def without_repeats(documents: DataFrame) -> DataFrame:
    """Each document without the bytes of strings of 400 bytes that start more than once.

    Takes ``doc_id`` (unique) and ``text``; other columns are ignored. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``spans`` (removed stretches, ``begin`` and ``end`` in bytes)
    and ``kept``, the remaining bytes; a cut may fall inside a character. All copies of a string
    go, the first one too. Texts under 400 bytes, empty and NULL texts lose nothing.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    segments = stage(documents.mapInArrow(_segments, "doc_id long, start long, key long, digest long, size long, inner boolean"), "segments")
    shared = segments.groupBy("key").agg(F.count("*").alias("n"), F.max("inner").alias("inner")).filter("n > 1 or inner").select("key")
    recurring = stage(segments.join(small_side(stage(shared, "shared-keys")), "key", "left_semi"), "recurring")
    classes = stage(recurring.groupBy(*_SEGMENT).agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("first"), F.max("inner").alias("inner")), "segment-texts")
    mixed = classes.groupBy("key").agg(F.count("*").alias("texts"), F.sum("size").alias("bytes"), F.max("inner").alias("inner"))
    unsettled = classes.select(*_SEGMENT, "first").join(mixed.filter("texts > 1 or inner").select("key", "bytes"), "key")
    wanted = unsettled.groupBy(F.col("first.doc_id").alias("doc_id")).agg(F.collect_list(F.struct(*_SEGMENT, "first.start")).alias("wanted"))
    cut = documents.join(wanted, "doc_id").select("text", "wanted")
    pieces = stage(cut.mapInArrow(_cut_out, "key long, digest long, size long, bytes binary"), "segment-bytes")
    wide = small_side(stage(mixed.filter(F.col("bytes") > 2 * BLOCK_BYTES).select("key"), "wide-keys"))
    found = pieces.join(wide, "key", "left_anti").repartition("key").sortWithinPartitions("key").mapInArrow(_search, "key long, digest long, size long, begin long, end long")
    if not wide.isEmpty():
        found = found.unionByName(_counted(pieces.join(wide, "key", "left_semi")))
    whole = classes.filter("n > 1").select(*_SEGMENT, F.lit(0).cast("long").alias("begin"), F.col("size").alias("end"))
    repeats = stage(whole.unionByName(found), "repeats")
    ranges = recurring.join(repeats, _SEGMENT).groupBy("doc_id").agg(
        F.collect_set(F.struct((F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end")).alias("end"))).alias("ranges")
    )
    schema = "doc_id long, n_bytes long, n_removed long, spans array<struct<begin: long, end: long>>, kept binary"
    return documents.join(ranges, "doc_id", "left").select("doc_id", "text", "ranges").mapInArrow(_without, schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What ``documents`` lose with all repeated passages, and a digest of what they keep."""
    cleaned = without_repeats(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
