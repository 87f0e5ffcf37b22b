"""Spelling variants: words that differ by one letter, and the common form each stands for.

Words are marked with a terminator and rotated. If a letter of a word is skipped,
what follows it, the terminator and what precedes it form one string. All words
that agree in it differ by a replaced letter; a word one letter shorter has that
very string as a whole rotation. So the sorted rotations, without their last
letter, put near words side by side in groups that hold at most one word for each
letter of the alphabet, and one for none.

Defined results: a NULL or empty text has no words; repeated rows count each
time; an empty table gives an empty table; no other column is read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.session import checkpointed, parallelism, splittable

#: Latin letters, with those of Latin-1; only A to Z have a lower case here.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
END = "\x01"
DISTINCT_WORDS = 200_000


def lowered(word: str) -> str:
    return word.lower() if word.isascii() else word.translate(LOWER)


def words_in(text: str, piece: int = 1_000_000) -> Iterator[list[str]]:
    """The words of a text, in lists for about ``piece`` characters each."""
    at = 0
    while at < len(text):
        end = min(at + piece, len(text))
        if cut := WORD.match(text, end - 1):
            end = cut.end()
        yield WORD.findall(text, at, end)
        at = end


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n`` over all texts. A task reports its counts whenever it holds many words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def report() -> pa.RecordBatch:
            merged: Counter[str] = Counter()
            for word, n in counts.items():
                merged[lowered(word)] += n
            counts.clear()
            return pa.record_batch({"word": pa.array(merged.keys(), pa.string()), "n": pa.array(merged.values(), pa.int64())})

        for batch in batches:
            for text in batch.column(0):
                for words in words_in(text.as_py() or ""):
                    counts.update(words)
                    if len(counts) > DISTINCT_WORDS:
                        yield report()
        yield report()

    return docs.select(text_col).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """For every word of ``word, n`` that has near words: ``word, n_near, near, near_n``.

    Near words differ by exactly one inserted, deleted or replaced letter;
    ``near`` is the most frequent, the first of equals.
    """
    after = F.expr("substring(word, place + 1)")  # from the letter at `place` on, which is the first after a skipped one
    letter, before = F.expr("substring(word, place, 1)"), F.expr("left(word, place - 1)")
    # Few words become many rotations, so they are dealt out first.
    places = words.repartition(parallelism(words.sparkSession)).select("word", "n", F.explode(F.sequence(F.lit(0), F.char_length("word"))).alias("place"))
    whole = F.struct(F.concat(after, F.lit(END), F.expr("left(word, place)")).alias("rotation"), F.lit(None).cast("boolean").alias("first"))
    # Skipping any of several equal letters in a row gives the same shorter word; only the first counts for it.
    skipped = F.struct(F.concat(after, F.lit(END), before).alias("rotation"), (~before.endswith(letter) | (F.col("place") == 1)).alias("first"))
    rotations = places.select("word", "n", F.explode(F.when(F.col("place") > 0, F.array(whole, skipped)).otherwise(F.array(whole))).alias("r"))
    groups = rotations.groupBy("r.rotation").agg(F.collect_list(F.struct("word", "n", "r.first")).alias("members")).where(F.size("members") > 1)

    def near(member):
        def other(x):
            both = member["first"].isNotNull() & x["first"].isNotNull()
            return (x["word"] != member["word"]) & (both | F.coalesce(member["first"], x["first"]))

        found = F.transform(F.filter("members", other), lambda x: F.struct((-x["n"]).alias("less"), x["word"].alias("near")))
        return F.struct(member["word"].alias("word"), F.size(found).alias("n_near"), F.array_min(found).alias("best"))

    found = groups.select(F.explode(F.transform("members", near)).alias("m")).where("m.n_near > 0")
    best = found.groupBy("m.word").agg(F.sum("m.n_near").alias("n_near"), F.min("m.best").alias("best"))
    return best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: where following the forms ends. There are no circles, since forms grow in number."""
    steps = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = splittable(steps.select(F.col("word").alias("root"), F.col("root").alias("next")))
        steps = checkpointed(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.drop("moved")


def group_variants(docs: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every word of the corpus with the form it is a variant of: ``word, form, root, n, n_near, form_n``.

    Words are runs of letters in lower case, ``least_length`` long and found
    ``least_count`` times at least. A word's ``form`` is its most frequent near
    word, if that is ``ratio`` times as frequent; ``root`` is the form's form and
    so on, or the word itself.
    """
    counts = word_counts(docs, text_col)
    words = checkpointed(counts.where((F.char_length("word") >= least_length) & (F.col("n") >= least_count)))
    common = F.col("near_n") >= ratio * F.col("n")
    found = checkpointed(words.join(near_words(words), "word", "left").select(
        "word", F.when(common, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(common, F.col("near_n")).alias("form_n")))
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
