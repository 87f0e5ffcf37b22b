"""Property tests: random lines and words against the plain-Python rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from porter_oracle import stem
from textmill.functions.porter import STEP2_RULES, STEP3_RULES, STEP4_SUFFIXES
from textmill.functions.tokenize import class_tokens, word_tokens
from textmill.operators.terms import stem_vocabulary

# Letters, digits, separators, no-break and other spaces, symbols, accents and an emoji.
ALPHABET = list("abcdefxyzAEIXYZ0129_' \t.,-!?()=") + [" ", " ", "é", "ü", "ß", "日", "²", "—", "\U0001f525"]
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=60)

SUFFIXES = sorted({s for s, _ in STEP2_RULES} | {s for s, _ in STEP3_RULES} | set(STEP4_SUFFIXES)
                  | {"s", "es", "ies", "sses", "ss", "ed", "eed", "ing", "y", "e", "ll", "at", "bl", "iz"})
WORDS = st.lists(
    st.builds(lambda head, tail: head + tail, st.text(alphabet="aeiouybcdlmnrstwxzAY'0", max_size=9),
              st.sampled_from(SUFFIXES + [""])),
    min_size=1, max_size=200)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(LINES)
def test_tokenizers_match_the_rules(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r["i"]: (r["w"], r["c"]) for r in df.select(
        "i", word_tokens(F.col("line")).alias("w"), class_tokens(F.col("line")).alias("c")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == (brute.word_tokens(line), brute.class_tokens(line)), repr(line)


@SETTINGS
@given(WORDS)
def test_stemmer_matches_the_rules(spark, words):
    df = spark.createDataFrame([(w, 1) for w in set(words)], "token string, n long")
    got = {r["token"]: r["term"] for r in stem_vocabulary(df).collect()}
    assert got == {w: stem(w) for w in set(words)}


KEYWORDS = ["infantri", "reinforc", "brigad", "fire", "Fire", "tank", ""]
