"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from textmill.llm.spelling import WORD, group_variants, lowered, words_in


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(texts: list[str | None], ratio: int = 5) -> dict[str, tuple]:
    counts = Counter(lowered(w) for text in texts for w in WORD.findall(text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit_apart(v, w)] for w in words}
    best = {w: min(found, key=lambda v: (-words[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in best.items() if words[v] >= ratio * words[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def variants(spark, texts: list[str | None]) -> dict[str, tuple]:
    docs = spark.createDataFrame([(text, "x") for text in texts], "text string, word string")
    return {r["word"]: tuple(r)[1:] for r in group_variants(docs).collect()}


def test_variants_of_random_words(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(5, 8))) for _ in range(60)]
    texts = [" ".join(rng.choices(words, [3.0 ** (k % 7) for k in range(60)], k=400)) for _ in range(12)]
    assert variants(spark, texts) == expected(texts)


def test_forms_lead_to_a_root(spark):
    texts = ["letters " * 130, "Lettters " * 25, "letttters, " * 5, "LETTERZ " * 4, None, "", "ÀÀÀÀÀÀ " * 3 + "àààààà " * 5]
    found = variants(spark, texts)
    assert found == expected(texts)
    assert found["letttters"][:2] == ("lettters", "letters")
    assert found["àààààà"] == (None, "àààààà", 5, 0, None)


def test_no_words(spark):
    assert variants(spark, [None, "", "1 2"]) == {}
    assert group_variants(spark.createDataFrame([], "text string")).count() == 0


def test_long_texts_are_read_in_pieces():
    text = "Some words, été and  others. " * 9
    for piece in (1, 5, 29):
        assert [w for words in words_in(text, piece) for w in words] == WORD.findall(text)
