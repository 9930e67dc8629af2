"""Formatted conversations, read back from their tokens. All turns are made up for these tests."""

import random

from orderlens.llm import chat_format

PARTS = ["<|turn|>", "<|text|>", "<|end|>", "<|endoftext|>", "</s>", "[INST]", "<", "[", "\\", "|end|>", "/s>", "é", "日本", " ", "\n", "word", "👍🏽", "\0"]


def test_escaping_is_reversible_and_leaves_no_control_string():
    draw = random.Random(3)
    marks = [chat_format.TURN, chat_format.TEXT, chat_format.END, *chat_format.FOREIGN]
    for _ in range(20_000):
        text = "".join(draw.choices(PARTS, k=draw.randint(0, 8)))
        escaped = chat_format.escape(text)
        assert chat_format.unescape(escaped) == text
        assert not any(mark in escaped for mark in marks)


def test_conversations_come_back_whole_and_only_assistant_texts_are_learnt(spark):
    draw = random.Random(4)
    rows = []
    for conversation in range(60):
        for turn in range(draw.randint(1, 6)):
            text = draw.choice([None, "", "".join(draw.choices(PARTS, k=draw.randint(1, 30)))])
            rows.append((conversation, turn, draw.choice(["system", "user", "assistant", None, "<|end|>"]), text, "other"))
    rows += [(100, 0, "assistant", "very long " * 50_000, ""), (100, 0, "assistant", "same turn", ""), (101, None, "user", "twice", ""), (101, None, "user", "twice", "")]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string").repartition(4)
    examples = chat_format.format_conversations(conversations)
    found = {r.conv_id: r for r in chat_format.read_examples(examples).collect()}

    expected: dict[int, list] = {}
    for conversation, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] or 0, r[2] or "", r[3] or "")):
        expected.setdefault(conversation, []).append((role or "", text or ""))
    assert found.keys() == expected.keys()
    formatted = {r.conv_id: r.formatted for r in examples.collect()}
    for conversation, turns in expected.items():
        assert [tuple(t) for t in found[conversation].turns] == turns
        assert found[conversation].learnt == [text for role, text in turns if role == "assistant" and text]
        assert found[conversation].formatted == formatted[conversation]
    assert chat_format.conversation_report(conversations.limit(0)).collect() == []


def test_mask_equals_a_comparison_of_all_places():
    draw = random.Random(6)
    for _ in range(500):
        cuts = sorted(draw.sample(range(60), 2 * draw.randint(0, 6)))
        tokens = [(a, a + draw.randint(1, 5)) for a in sorted(draw.choices(range(60), k=20))]
        stretches = list(zip(cuts[::2], cuts[1::2]))
        assert chat_format.token_mask(tokens, cuts).tolist() == [any(a < end and start < b for start, end in stretches) for a, b in tokens]
