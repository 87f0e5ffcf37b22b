"""Repeated passages against a search of every string of every text."""

from __future__ import annotations

import random

import numpy as np
import pytest

from textmill.llm.passages import drop_repeated_passages, repeated_spans, transform


def left_over(docs: list[tuple], length: int) -> dict:
    """What stays of each text, by id; equal ids are one document."""
    first: dict[bytes, int] = {}
    texts = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    for doc_id, text in texts:
        for k in range(len(text) - length + 1):
            if doc_id is not None:
                first[text[k : k + length]] = min(doc_id, first.get(text[k : k + length], doc_id))
    kept = {}
    for doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            if doc_id is not None and first[text[k : k + length]] < doc_id:
                gone[k : k + length] = True
        kept[doc_id, text] = np.frombuffer(text, np.uint8)[~gone].tobytes()
    return kept


def removed(spark, docs: list[tuple], length: int = 50) -> dict:
    frame = spark.createDataFrame([(*doc, 1) for doc in docs], "doc_id long, text string, doc long").repartition(3)
    return {(r["doc_id"], (r["text"] or "").encode()): bytes(r["kept"]) for r in drop_repeated_passages(frame, length).collect()}


@pytest.mark.parametrize("length", [20, 31, 50])
def test_passages_of_random_texts(spark, length):
    rng = random.Random(length)
    texts: list[str] = []
    for _ in range(60):
        text = "".join(rng.choice("ab é.") for _ in range(rng.randrange(300)))
        for _ in range(rng.randrange(4)):
            source = rng.choice([text, *texts])
            a = rng.randrange(len(source) + 1)
            text += source[a : a + rng.randrange(30, 90)]
        texts.append(text)
    docs = [(k * 7 % 61, text) for k, text in enumerate(texts)]
    assert removed(spark, docs, length) == left_over(docs, length)


def test_odd_rows(spark):
    passage = "The committee thanks everyone who sent in a proposal. "
    docs = [(5, None), (6, ""), (1, passage), (2, "x" + passage + "y"), (3, passage[:49]), (None, passage), (7, passage), (7, passage), (7, "é" + passage),
            (8, "-" * 3000), (9, "+" + "-" * 60)]
    found = removed(spark, docs)
    assert found == left_over(docs, 50)
    assert found[2, f"x{passage}y".encode()] == b"xy" and found[None, passage.encode()] == passage.encode()
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_merged_transforms_know_the_first_document():
    shards = [[b"banana", b"bandana"], [b"ananas"]]
    lasts, entries = zip(*map(transform, shards))
    string, start, end = repeated_spans(list(lasts), list(entries), np.array([3, 1, 2]), np.array([6, 7, 6]), 3)
    # 'ban' and 'ana' are in document 1, 'nan' and 'ana' in document 2.
    assert sorted(zip(string.tolist(), start.tolist(), end.tolist())) == [(0, 0, 6), (2, 0, 3), (2, 2, 5)]
