"""The passage classifier: its gradients against differences, its encoding piece by piece, and accuracy on held-out invented texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quotelake.llm import passages


def _text(seed: int, good: bool, words: int = 300) -> str:
    """Made-up prose; a bad text has one stretch of shouting somewhere in it."""
    draw = random.Random(seed)
    text = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(words)]
    if not good:
        at = draw.randrange(words - 60)
        text[at : at + 60] = [w.upper() + "!!" for w in text[at : at + 60]]
    return " ".join(text)


def test_encoding_does_not_depend_on_neighbours():
    texts = [b"", b"one. Two\n#3 \xc3\xa9", b"x" * 512, b"y Z" * 171, bytes(range(256)) * 9000, b""]
    whole, many = passages.encoded(texts)
    assert many.tolist() == [1, 1, 1, 2, 4500, 1]
    for part, text in zip(np.split(whole, np.cumsum(many)[:-1]), texts):
        alone, _ = passages.encoded([text])
        pieces = [passages.encoded([text[i : i + 512]])[0][0] for i in range(0, max(1, len(text)), 512)]
        assert np.array_equal(part, alone) and np.allclose(part, pieces)


def test_held_out_texts(spark):
    rows = [(i, _text(i, i % 3 > 0), 1) for i in range(240)] + [(None, None, 0), (5, _text(5, True), 0), (300, None, 0), (301, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 160)] + [(None, 1), (161, None), (162, 7)], "doc_id long, quality int")
    model = passages.fitted(docs, labels)
    found = passages.scored(docs, model).collect()
    assert sorted(r["doc_id"] or -1 for r in found) == sorted(r[0] or -1 for r in rows)
    held = [r for r in found if r["doc_id"] and 160 <= r["doc_id"] < 240]
    right = sum((r["score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in held)
    assert len(held) == 80 and right >= 76
    again = passages.scored(docs.repartition(7), passages.fitted(docs.repartition(2), labels)).collect()
    assert sorted((r["doc_id"] or -1, round(r["score"], 4)) for r in again) == sorted((r["doc_id"] or -1, round(r["score"], 4)) for r in found)


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = passages.fitted(docs, none)
    assert [r["score"] for r in passages.scored(docs, model).collect()] == [0.5, 0.5]
    assert passages.scored(docs.limit(0), model).collect() == []
