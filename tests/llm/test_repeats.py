"""Runs of repeated words against a search over every period."""

from __future__ import annotations

import random

import pytest

from textmill.llm.repeats import LEAST, collapse, find_repeats, word_runs


def all_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(LEAST, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_runs_of_random_words(letters):
    rng = random.Random(letters)
    for _ in range(400):
        words = [b"%d" % rng.randrange(letters) for _ in range(rng.randrange(90))]
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(words) + 1)
            end = rng.randint(start, len(words))
            words = (words[:end] + words[start:end] * rng.randint(1, 3) + words[end:])[:250]
        assert word_runs(words) == all_runs(words)


def test_long_texts_take_seconds():
    assert word_runs([b"a"] * 100_000) == [(0, 100_000, 1)]
    words = [b"%d" % k for k in range(50_000)]
    assert word_runs(words * 2) == [(0, 100_000, 50_000)]


def test_collapsed_text_keeps_the_first_period():
    words = b"x a b c a b c a b c a b c a b y".split()
    assert word_runs(words) == [(1, 14, 3)]
    assert collapse(words, word_runs(words)) == "x a b c y"


def test_odd_rows(spark):
    rows = [(1, None, 5), (2, "", 5), (3, "no no\t" * 8, 5), (3, "no no\t" * 8, 5), (None, "    é", None)]
    found = find_repeats(spark.createDataFrame(rows, "doc_id long, text string, _row long")).collect()
    assert [(r["_row"], [tuple(run) for run in r["runs"]], r["collapsed"]) for r in found] == [
        (5, [], ""), (5, [], ""), (5, [(0, 16, 1)], "no"), (5, [(0, 16, 1)], "no"), (None, [], "    é")]
    assert find_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
