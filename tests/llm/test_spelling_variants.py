"""Spelling variants against a plain search of all pairs."""

import random

from orderlens.llm.spelling_variants import spelling_variants


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts: dict[str, int]) -> set[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_letter_apart(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_equals_a_search_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("orderlens.llm.spelling_variants.BLOCK_WORDS", 20)  # so that beginnings and ends are split
    draw = random.Random(5)
    counts = {"".join(draw.choice("abà") for _ in range(draw.randint(4, 7))): draw.choice([2, 3, 4, 7, 15, 40]) for _ in range(500)}
    counts |= {"z" * 3_000: 3, "z" * 3_001: 9, "z" * 3_002: 18}
    rows = [(" ".join([w] * n), 1) for w, n in counts.items()] + [(None, 1), ("", 1), ("1234 ...", 1)]
    found = spelling_variants(spark.createDataFrame(rows, "text string, n int").repartition(3))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected(counts), key=str)


def test_only_ascii_capitals_are_folded_and_empty_tables_give_nothing(spark):
    found = spelling_variants(spark.createDataFrame([("HÉLLO héllo hÉllo HÉLLO",)], "text string"))
    assert [(r.word, r.n) for r in found.collect()] == [("hÉllo", 3)]
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
