"""Near-duplicates and terms that go together, against plain Python."""

from __future__ import annotations

import math
import re
import time
from collections import Counter
from itertools import combinations

import pytest

from brute import corpus_lines, table
from porter_oracle import stem


def document_vectors(folder: str) -> dict[int, dict[str, float]]:
    """TF-IDF weights of every document with a term."""
    counts = {row["doc_id"]: Counter(stem(w) for w in re.findall("[A-Za-z0-9_']+", row["text"] or "")) for row in table(folder, "documents")}
    df = Counter(term for terms in counts.values() for term in terms)
    return {d: {t: n * math.log(1 + 1 / df[t]) for t, n in terms.items()} for d, terms in counts.items() if terms}


def keyword_sets_by_growing(revisions: list[set[str]], needed: int) -> dict[str, int]:
    """Frequent sets of two or more keywords, each grown from a frequent one by a later keyword."""
    found, level = {}, {(): revisions}
    while level:
        grown = {}
        for items, carriers in level.items():
            for term, n in Counter(t for r in carriers for t in r if not items or t > items[-1]).items():
                if n >= needed:
                    grown[*items, term] = [r for r in carriers if term in r]
        found |= {" ".join(items): len(carriers) for items, carriers in grown.items() if len(items) > 1}
        level = grown
    return found


def test_long_revision_counts_in_full(spark):
    """Invented postings: one revision has every keyword, ten have three in common."""
    from textmill.operators.keyword_sets import frequent_keyword_sets

    rows = [("long", f"k{i}") for i in range(5000)] + [(f"r{i}", term) for i in range(9) for term in ("k1", "k2", "k3", f"own{i}")] * 2
    found = frequent_keyword_sets(spark.createDataFrame(rows, "doc_id string, term string"))
    assert {(r["keywords"], r["n_revisions"]) for r in found.collect()} == {("k1 k2", 10), ("k1 k3", 10), ("k2 k3", 10), ("k1 k2 k3", 10)}
    assert frequent_keyword_sets(spark.createDataFrame([], "doc_id string, term string")).count() == 0


def mean_cosines(vectors: dict[int, dict[str, float]], cluster: dict[int, int]) -> tuple[dict[int, float], float]:
    """Each document's cosine with its cluster's centre, and the share of documents nearer to another."""
    unit, sums = {}, {}
    for d, weights in vectors.items():
        length = math.sqrt(sum(w * w for w in weights.values()))
        unit[d] = {t: w / length for t, w in weights.items()}
        sums.setdefault(cluster[d], Counter()).update(unit[d])
    lengths = {c: math.sqrt(sum(w * w for w in total.values())) for c, total in sums.items()}
    cosines = {d: {c: sum(w * total[t] for t, w in weights.items()) / lengths[c] for c, total in sums.items()} for d, weights in unit.items()}
    away = sum(max(found.values()) > found[cluster[d]] + 1e-9 for d, found in cosines.items()) / max(1, len(cosines))
    return {d: found[cluster[d]] for d, found in cosines.items()}, away


def test_sampled_cooccurrence_is_near(spark):
    """Made-up documents: number d has the term k if k divides it. Samples are a tenth of the most frequent terms' documents."""
    from textmill.operators.cooccurrence import cooccurring_terms
    from textmill.plans.exports import with_sequence

    tf = spark.range(60_000).selectExpr("id doc_id", "explode(filter(sequence(1, 9), k -> id % k = 0)) k").selectExpr("doc_id", "concat('t', k) term", "1L tf")
    found = {(r["term_a"], r["term_b"]): r["n_docs"] for r in cooccurring_terms(tf, with_sequence, sample=6000).collect()}
    assert found.keys() == {(f"t{a}", f"t{b}") for a, b in combinations(range(1, 10), 2)}
    for (a, b), n in found.items():
        assert n == pytest.approx(60_000 / math.lcm(int(a[1:]), int(b[1:])), rel=0.1)


def test_pairs_are_counted_before_they_are_exchanged(spark, monkeypatch):
    """Made-up documents with the same 60 terms: blocks of few counts each report a pair once."""
    from textmill.operators import cooccurrence

    monkeypatch.setattr(cooccurrence, "HELD_PAIRS", 200)
    ids = spark.range(1, 61).selectExpr("id seq", "concat('t', id) term", "30L df")
    starts = cooccurrence.block_starts(ids, 60, 50_000)
    documents = spark.range(30).selectExpr("transform(sequence(1, 60), k -> k) terms", "transform(sequence(1, 60), k -> true) drawn")
    pairs = cooccurrence.count_pairs(cooccurrence.by_block(documents, starts), starts, 20, 60).collect()
    assert len(starts) > 10 and sorted(tuple(p) for p in pairs) == [(a, b, 30) for a, b in combinations(range(1, 61), 2)]
