"""Periodic runs against a plain search of all distances."""

import random

import numpy as np
import pytest

from orderlens.llm.periodic_runs import periodic_runs, repeated_stretches, run_report


def expected(symbols: list[int], min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(symbols)):
        same = [a == b for a, b in zip(symbols, symbols[period:])] + [False]
        start = None
        for i, agrees in enumerate(same):
            if agrees and start is None:
                start = i
            elif not agrees and start is not None:
                part = symbols[start : i + period]
                shortest = next(q for q in range(1, len(part) + 1) if part[q:] == part[:-q])
                if shortest == period and len(part) >= max(min_length, min_periods * period):
                    found.append((start, len(part), period))
                start = None
    return sorted(found)


@pytest.mark.parametrize("min_length, min_periods", [(6, 4), (2, 2), (10, 3)])
def test_equals_a_search_of_all_distances(min_length, min_periods):
    draw = random.Random(min_length)
    for _ in range(1_500):
        symbols = [draw.randrange(draw.randint(1, 4)) for _ in range(draw.randint(0, 40))]
        if symbols and draw.random() < 0.5:
            begin, period = draw.randrange(len(symbols)), draw.randint(1, 8)
            symbols[begin:] = [symbols[begin + (i - begin) % period] if begin + (i - begin) % period < len(symbols) else 0 for i in range(begin, len(symbols))]
        assert periodic_runs(np.array(symbols, np.int64), min_length, min_periods) == expected(symbols, min_length, min_periods)


def test_rows_of_a_table(spark):
    rows = [(1, "so it goes " * 5 + "on", 0), (2, None, 0), (3, " \t\n", 0), (3, " \t\n", 0), (4, "la " * 50_000, 0), (None, "a b", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = {r.doc_id: r for r in repeated_stretches(documents).collect()}
    assert len(found) == 5
    assert [tuple(r) for r in found[1].runs] == [(0, 15, 3)]
    assert (found[1].collapsed, found[2].collapsed, found[4].collapsed, found[None].collapsed) == ("so it goes on", "", "la", "a b")
    assert repeated_stretches(documents.limit(0)).collect() == []


def test_report_names_the_run_with_the_most_periods(spark):
    text = "a b " * 4 + "x " * 7 + "y " * 7 + "end"
    best = run_report(spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (best[0].n_runs, best[0].start, best[0].length, best[0].period, best[0].exponent_milli) == (3, 8, 7, 1, 7000)
    assert (best[1].n_runs, best[1].start, best[1].exponent_milli) == (0, None, None)
