"""Keyword history of articles against plain Python."""

from __future__ import annotations

from collections import defaultdict

from textmill.operators.history import keyword_history
from textmill.plans import revisions
from textmill.plans.exports import with_sequence


def title_of(url: str) -> str:
    for mark in ("title=", "/wiki/"):
        if mark in url:
            rest = url.split(mark, 1)[1]
            return rest[: min([rest.index(c) for c in "&?#" if c in rest], default=len(rest))]
    return ""


def expected(postings, locations) -> dict:
    keywords, articles = defaultdict(set), defaultdict(set)
    for doc_id, term in postings:
        keywords[doc_id].add(term)
    for doc_id, url in locations:
        if title_of(url) and doc_id and set(doc_id) <= set("0123456789"):
            articles[title_of(url)].add(doc_id)
    rows = {}
    for title, ids in articles.items():
        previous = None
        for doc_id in sorted(ids, key=lambda d: (int(d), d)):
            now, then = keywords.get(doc_id, set()), keywords.get(previous, set())
            rows[title, doc_id] = (previous, len(now), sorted(now - then), sorted(then - now))
            previous = doc_id
    return rows


def found(df) -> dict:
    rows = df.collect()
    assert len(rows) == len({r[:2] for r in rows})
    return {tuple(r[:2]): tuple(r[2:]) for r in rows}


def test_titles_ids_and_missing_keywords(spark):
    """Invented revisions: ids of equal number, ids beyond 64 bits, empty titles, an id that is no number."""
    long_id = "9" * 25
    postings = [("7", "fire"), ("7", "fire"), ("07", "brigad"), ("10", "é"), ("10", "a"), (long_id, "a"), ("x", "a")]
    locations = [(i, "http://h/w?title=A&oldid=1") for i in ("10", "7", "07", "8", long_id, "x", "7")]
    locations += [("7", "http://h/wiki/A#top"), ("7", "http://h/wiki/B?title="), ("7", "http://h/wiki/B/wiki/C"), ("8", "http://h/"), ("000", "h/wiki/A")]
    result = keyword_history(spark.createDataFrame(postings, "doc_id string, term string"),
                             spark.createDataFrame(locations, "doc_id string, url string"), with_sequence)
    assert found(result) == expected(postings, locations)
    assert {k[1] for k in expected(postings, locations) if k[0] == "A"} == {"000", "07", "7", "8", "10", long_id}
