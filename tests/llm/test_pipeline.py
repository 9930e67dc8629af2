"""The stages of the training-text pipeline, and two of its operators against brute force. All texts are made up."""

import random

import numpy as np
import pytest

import corpus_pipeline
from orderlens.llm import decontamination, quality_model

NOUNS = ["river", "garden", "teacher", "window", "letter", "village", "engine", "winter", "market", "doctor", "island", "story"]
VERBS = ["crossed", "painted", "remembered", "opened", "followed", "described", "repaired", "visited"]
ITEM = "Which of the seven bridges was the last to be closed after the great flood?"


def _prose(rng: random.Random, sentences: int = 12) -> str:
    return " ".join(f"The {rng.choice(NOUNS)} {rng.choice(VERBS)} the {rng.choice(NOUNS)} near the {rng.choice(NOUNS)}." for _ in range(sentences))


def _junk(rng: random.Random) -> str:
    return " ".join(rng.choice(["$$$", "CLICK", "0000", "!!!", "###", "win777", "|||"]) for _ in range(80))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(3)
    texts = {i: _prose(rng) for i in range(100)} | {i: _junk(rng) for i in range(100, 200)}
    labels = [(i, int(i < 100), 0) for i in texts]
    texts |= {200: texts[0], 201: f"{_prose(rng)} {ITEM} {_prose(rng)}", 202: f"{_prose(rng)} Write to jane.doe@example.com today.", 203: _prose(rng), 204: _junk(rng)}
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "made-up", len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, function in corpus_pipeline.STAGES:
        docs = function(spark, docs, folder).cache()
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns[: len(columns)] == columns
    clean = {*range(100), 202, 203}
    assert kept["quality"] == clean | {200, 201}
    assert kept["near_duplicates"] == clean | {201}
    assert kept["decontamination"] == kept["private_data"] == kept["encoding"] == clean
    before = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    after = {r.doc_id: r for r in docs.collect()}
    assert "jane.doe@example.com" not in after[202].text and "@" in after[202].text
    assert all(after[i].text == before[i] for i in clean - {202})
    assert all(r.n_chars == len(r.text) for r in after.values())


def _shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def test_containment_equals_brute_force(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcdefgh", k=rng.randint(0, 300))) for _ in range(80)] + [None, "", "a b", "a b"]
    items = [None, "", "a b", "c"]
    for _ in range(80):  # passages with up to three changed words
        words = rng.choice(texts[:80]).split() or ["a"]
        start = rng.randrange(len(words))
        passage = words[start : start + rng.randint(1, 60)]
        for _ in range(rng.randint(0, 3)):
            passage[rng.randrange(len(passage))] = "z"
        items.append(" ".join(passage))
    found = decontamination.contained_items(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    )
    expected = set()
    for i, item in enumerate(items):
        wanted = _shingles(item)
        expected |= {(d, i, len(wanted), len(wanted & _shingles(t))) for d, t in enumerate(texts) if wanted and len(wanted & _shingles(t)) >= 0.75 * len(wanted)}
    assert {tuple(r)[:4] for r in found.collect()} == expected and len(expected) > 40


def test_interactions_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(5)
    model = quality_model.Model(0.3, rng.normal(size=50), rng.normal(size=(50, 4)), np.zeros((1, 1)))
    sizes = [1, 2, 9, 30]
    slots, values, bounds = rng.integers(0, 50, sum(sizes)), rng.normal(size=sum(sizes)), np.concatenate([[0], np.cumsum(sizes)])
    found, _ = quality_model._raw_scores(model, slots, values, bounds)
    for score, a, b in zip(found, bounds[:-1], bounds[1:]):
        pairs = sum(values[i] * values[j] * (model.vectors[slots[i]] @ model.vectors[slots[j]]) for i in range(a, b) for j in range(i + 1, b))
        assert score == pytest.approx(0.3 + model.weights[slots[a:b]] @ values[a:b] + pairs)
