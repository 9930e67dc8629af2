"""Document fingerprints that tell how much of the text two versions have in common.

A text is cut into pieces of about four words. The words themselves decide where a piece ends, so
an insertion moves no cut but those beside it. Each piece has a 64-bit digest whose lower half is a
hash of its upper half, so a digest proves itself. The fingerprint is an invertible Bloom lookup
table: the first bits of a digest choose its cell, and a cell holds the number of its digests and
their XOR.

Subtracting one table from another leaves only the digests that differ. A cell with a single one
shows it. A cell with several is tried again with more cells of its own. If some still hold several,
a table follows in which every digest has one cell in each of three rows: taking a digest that
shows out of its other cells uncovers more, until all are known (peeling). If that gets stuck, a
larger table with newly hashed places follows.

All of this is Spark SQL; each document is compared within its own row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word with the space after it; unspaced runs of over 40 characters are taken one by one
WORD = r"(?<!\S)\S{1,40}+(?!\S)\s*|\S\s*|\s+"
WORDS_PER_PIECE = 4
CHARACTERS_PER_PIECE = 16  # in unspaced runs
CUT = "\0"  # one in the text itself is a cut like any other
PIECE = r"[^\x00]{1,250}"
CELLS_PER_DIGEST = 2  # of a fingerprint, at least
COMPARED_CELLS_PER_DIGEST = 8  # of the tables subtracted from each other, at least
INNER_CELLS = 8
WIDTHS = [4, 8, 16, 32, 64, 128, 256, 512]  # cells in each of the three rows of further tables, by attempt
ROUNDS = 30

_LOWER_HALF = 0xFFFFFFFF


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _proof(upper: Column) -> Column:
    return F.xxhash64(upper).bitwiseAND(F.lit(_LOWER_HALF)).bitwiseOR(F.lit(1))  # never 0, which marks groups


def pieces(text: Column) -> Column:
    """A text's pieces in order, each ending where a hash of its last words says so or a word keeps repeating."""

    def marked(words: Column) -> Column:
        def mark(word: Column, at: Column) -> Column:
            before = [F.get(words, at - k) for k in (1, 2, 3)]
            ends = F.when(F.length(word) > 1, F.xxhash64(word, before[0]) % WORDS_PER_PIECE == 0).otherwise(F.xxhash64(word, *before) % CHARACTERS_PER_PIECE == 0)
            repeats = (word == before[0]) & (word == before[1]) & (word == before[2])
            return F.when(ends | repeats, F.concat(word, F.lit(CUT))).otherwise(word)

        return F.array_join(F.transform(words, mark), "")

    return F.regexp_extract_all(_let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), marked), F.lit(PIECE), F.lit(0))


def piece_digests(text: Column) -> Column:
    """The distinct digests of a text's pieces."""
    upper = lambda piece: F.shiftrightunsigned(F.xxhash64(piece), 32)
    digest = lambda piece: _let(upper(piece), lambda h: F.shiftleft(h, 32).bitwiseOR(_proof(h)))
    return F.array_distinct(F.transform(pieces(text), digest))


def cell_bits(digests: Column, cells: int) -> Column:
    """How many first bits choose the cell in a table with ``cells`` for each of these digests."""
    return F.ceil(F.log2(F.greatest(F.size(digests), F.lit(1)) * cells)).cast("int")


def used_cells(digests: Column, bits: Column, of: Callable[[Column, Column, Column], Column], type: str) -> Column:
    """``of(ordered, first, size)`` for every cell that holds some of the digests; the first ``bits`` bits choose it.

    The digests of a cell follow each other once sorted: ``size`` of them, from position ``first`` of
    ``ordered``. Empty cells cost nothing.
    """

    def cut(ordered: Column, rest: Column) -> Column:
        new = lambda i: (i == 0) | (F.call_function("shiftrightunsigned", F.get(ordered, i).bitwiseXOR(F.get(ordered, i - 1)), rest) != 0)
        between = lambda firsts: F.transform(firsts, lambda first, k: of(ordered, first, F.coalesce(F.get(firsts, k + 1), F.size(ordered)) - first))
        return _let(F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), new), between)

    cells = _let(F.sort_array(digests), lambda ordered: _let(64 - bits, lambda rest: cut(ordered, rest)))
    return F.when(F.size(digests) == 0, F.array().cast(f"array<{type}>")).otherwise(cells)


def _cell(digest: Column, row: int, width: int) -> Column:
    """The cell of a digest in a row; tables of another width hash it anew."""
    places = digest if width == WIDTHS[0] else F.xxhash64(digest, F.lit(width))
    return F.shiftrightunsigned(places, 10 * row + 1).bitwiseAND(F.lit(width - 1))


def _xor(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def _sum(digests: Column) -> Column:
    """A cell that holds these digests."""
    return F.struct(F.size(digests).alias("n"), _xor(digests).alias("digests"))


def _difference(x: Column, y: Column) -> Column:
    return F.struct((x.n - y.n).alias("n"), x.digests.bitwiseXOR(y.digests).alias("digests"))


def _single(cell: Column) -> Column:
    """Whether a cell holds one digest; the digest proves itself."""
    return (F.abs(cell.n) == 1) & (cell.digests.bitwiseAND(F.lit(_LOWER_HALF)) == _proof(F.shiftrightunsigned(cell.digests, 32)))


def _empty(cell: Column) -> Column:
    return (cell.n == 0) & (cell.digests == 0)


def table(digests: Column, width: int = WIDTHS[0]) -> Column:
    """The lookup table of a group: three rows of ``width`` cells."""
    own = lambda row: lambda at: _sum(F.filter(digests, lambda d: _cell(d, row, width) == at))
    return F.concat(*(F.transform(F.lit(list(range(width))), own(row)) for row in range(3)))


def peeled(difference: Column, width: int = WIDTHS[0], rounds: int = ROUNDS) -> Column:
    """How many digests a difference of two tables holds, or NULL if peeling gets stuck."""

    def without(cells: Column, known: Column) -> Column:
        def rest(row: int) -> Column:
            own = lambda at: F.filter(known, lambda k: _cell(k.digests, row, width) == at)
            take = lambda c, at: F.aggregate(own(at), c, _difference)
            return F.transform(F.slice(cells, row * width + 1, width), take)

        return F.concat(*(rest(row) for row in range(3)))

    def step(state: Column, _: Column) -> Column:
        def move(known: Column) -> Column:
            more = F.size(known) > 0
            return F.struct(F.when(more, without(state.cells, known)).otherwise(state.cells).alias("cells"), (state.found + F.size(known)).alias("found"), more.alias("more"))

        return F.when(state.more, _let(F.array_distinct(F.filter(state.cells, _single)), move)).otherwise(state)

    start = F.struct(difference.alias("cells"), F.lit(0).alias("found"), F.lit(True).alias("more"))
    finish = lambda state: F.when(F.forall(state.cells, _empty), state.found)
    return F.aggregate(F.lit(list(range(rounds))), start, step, finish)


def opened(x: Column, y: Column) -> Column:
    """How many digests of a cell differ, if each gets a cell of its own among :data:`INNER_CELLS` new ones; else NULL."""
    place = lambda d: F.shiftrightunsigned(d, 1).bitwiseAND(F.lit(INNER_CELLS - 1))
    own = lambda digests, at: _sum(F.filter(digests, lambda d: place(d) == at))
    used = F.array_distinct(F.transform(F.concat(x, y), place))  # the other cells are empty
    cells = F.transform(used, lambda at: _difference(own(x, at), own(y, at)))
    known = lambda cell: F.when(_empty(cell), 0).when(_single(cell), 1)  # NULL for several, which makes the sum NULL
    return F.aggregate(cells, F.lit(0), lambda total, cell: total + known(cell))


def differing(a: Column, b: Column) -> Column:
    """How many digests are in only one of two lists, found by peeling alone.

    Both lists are dealt into the same cells. NULL if a cell resists all attempts.
    """
    # the last bit is 1 in every digest; among both lists together, 0 marks those of b, which are subtracted
    from_a = lambda cell: F.filter(cell, lambda d: d.bitwiseAND(F.lit(1)) == 1)
    from_b = lambda cell: F.transform(F.filter(cell, lambda d: d.bitwiseAND(F.lit(1)) == 0), lambda d: d + 1)
    difference = lambda cell: F.struct((2 * F.size(from_a(cell)) - F.size(cell)).alias("n"), _xor(F.transform(cell, lambda d: d.bitwiseOR(F.lit(1)))).alias("digests"))

    def retried(x: Column, y: Column) -> Column:
        return F.coalesce(opened(x, y), *[peeled(F.zip_with(table(x, width), table(y, width), _difference), width) for width in WIDTHS])

    def several(cell: Column) -> Column:
        return _let(difference(cell), lambda left: F.when(_empty(left), 0).when(_single(left), 1).otherwise(_let(from_a(cell), lambda x: _let(from_b(cell), lambda y: retried(x, y)))))

    def in_cell(ordered: Column, first: Column, size: Column) -> Column:
        cancels = (size == 2) & (F.get(ordered, first) + 1 == F.get(ordered, first + 1))  # the same digest from both
        return F.when(size == 1, 1).when(cancels, 0).otherwise(_let(F.slice(ordered, first + 1, size), several))

    bits = F.greatest(cell_bits(a, COMPARED_CELLS_PER_DIGEST), cell_bits(b, COMPARED_CELLS_PER_DIGEST))
    both = F.concat(a, F.transform(b, lambda d: d - 1))
    return F.aggregate(_let(both, lambda digests: used_cells(digests, bits, in_cell, "int")), F.lit(0), lambda total, n: total + n)


def likeness(a: Column, b: Column) -> Column:
    """Share of pieces in common, 0 to 1, of two texts given by their :func:`piece_digests`."""
    size = F.size(a) + F.size(b)
    return F.when(size == 0, 1.0).otherwise(1 - differing(a, b) / size)


def fingerprint(digests: Column) -> Column:
    """The table of these digests as text: the bits that choose a cell, a vertical bar, and the used cells.

    Each cell is given by its place, the number of its digests and their XOR, as decimal numbers.
    """

    def in_text(bits: Column) -> Column:
        place = lambda digest: F.call_function("shiftrightunsigned", digest, 64 - bits)
        cell = lambda ordered, first, size: F.concat_ws(" ", place(F.get(ordered, first)), size, F.when(size == 1, F.get(ordered, first)).otherwise(_xor(F.slice(ordered, first + 1, size))))
        return F.concat(bits, F.lit("|"), F.array_join(used_cells(digests, bits, cell, "string"), ","))

    return _let(cell_bits(digests, CELLS_PER_DIGEST), in_text)


def with_digests(rows: DataFrame, text: str = "text", name: str = "digests") -> DataFrame:
    """Add the digests of a text column's pieces, to compare by :func:`likeness`. A NULL text counts as empty."""
    return rows.withColumn(name, piece_digests(F.coalesce(text, F.lit(""))))


def compare_versions(rows: DataFrame, text: str, *others: str) -> DataFrame:
    """Add the fingerprint of each named text column, and the likeness of ``text`` to each of ``others``.

    The columns are called ``<name>_fingerprint`` and ``near_<name>``; existing ones of these names are
    replaced, all others stay. A NULL text counts as empty, two empty texts are alike, repeated rows
    stay repeated, and an empty table stays empty.
    """
    digests = {name: f"__digests_{name}" for name in (text, *others)}
    made = rows
    for name, column in digests.items():
        made = with_digests(made, name, column)
    made = made.withColumns({f"{name}_fingerprint": fingerprint(F.col(column)) for name, column in digests.items()})
    return made.withColumns({f"near_{name}": likeness(F.col(digests[text]), F.col(digests[name])) for name in others}).drop(*digests.values())
