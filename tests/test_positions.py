"""The stored index of word positions, against searches in plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

import brute
from compare import rows_of_spark
from porter_oracle import stem
from textmill.plans import corpus

TERMS = ("infantri", "reinforc", "brigad", "fire")


def shortest(lines: list[dict], terms=TERMS) -> set[tuple]:
    """The shortest passage of every file, trying each first word."""
    files = defaultdict(list)
    for r in sorted(lines, key=lambda r: r["line_offset"]):
        files[r["file_path"]] += [(stem(t), r["line_offset"]) for t in brute.word_tokens(r["line"] or "", keep_empty=False)]
    found = set()
    for path, words in files.items():
        hits = [(i, term, offset) for i, (term, offset) in enumerate(words) if term in terms]
        best = None
        for k, (i, _, first) in enumerate(hits):
            missing = set(terms)
            for j, term, last in hits[k:]:
                missing.discard(term)
                if not missing:
                    if best is None or j - i + 1 < best[1]:
                        best = (i, j - i + 1, first, last)
                    break
        if best:
            found.add((path, *best))
    return found


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_passages_of_the_corpus(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = shortest(brute.corpus_lines(folder))
    found = rows_of_spark(corpus.closest_passages(spark, folder))
    assert expected and set(found) == expected and max(found.values()) == 1
