"""Part-of-speech tagging with a lexicon and suffix rules, and tag statistics.

The tagger gives each token one tag, by the first rule that applies:

1. the token's tag in the lexicon (exact, case-sensitive): the tag with the
   largest total frequency over distinct lexicon rows, ties to the smallest tag;
2. ``NUM`` when every character is a decimal digit;
3. ``PUNCT`` when no character is a letter or digit;
4. the tag of the longest suffix rule the token ends with and that is shorter
   than the token, by largest frequency, then smallest tag;
5. ``NOUN``.

The model tables are resolved to one tag per key and joined by equality, so
there is no per-row Python and no nested loop. Suffix rules of all lengths are
one lookup table: a row for each last letter, with its suffixes from the longest
to the shortest. Spark broadcasts both tables while they are small, and can split
frequent tokens and letters when they are not. Callers usually tag a *distinct*
token table with counts, since the rule looks at the token alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.functions.tokenize import class_tokens
from textmill.session import splittable


def _best_tag(rows: DataFrame, key: str) -> DataFrame:
    """One tag per key: largest summed freq over distinct rows, ties to smallest tag."""
    sums = rows.select(key, "tag", "freq").distinct().groupBy(key, "tag").agg(F.sum("freq").alias("total"))
    return sums.groupBy(key).agg(F.min_by("tag", F.struct(-F.col("total"), F.col("tag"))).alias("tag"))


def resolve_lexicon(tag_lexicon: DataFrame) -> DataFrame:
    """``token, tag`` with one tag per lexicon token."""
    return _best_tag(tag_lexicon, "token")


def resolve_suffix_rules(tag_suffixes: DataFrame) -> DataFrame:
    """``suffix, tag`` with one tag per suffix."""
    return _best_tag(tag_suffixes, "suffix")


class LexiconTagger:
    """The lexicon-and-suffix tagger over resolved model tables."""

    def __init__(self, tag_lexicon: DataFrame, tag_suffixes: DataFrame):
        self.lexicon = splittable(resolve_lexicon(tag_lexicon).toDF("_lex_token", "_lex_tag"))
        rules = resolve_suffix_rules(tag_suffixes).where(F.length("suffix") > 0)
        rule = F.struct((-F.length("suffix")).alias("less"), "suffix", "tag")
        self.rules = splittable(rules.groupBy(F.right("suffix", F.lit(1)).alias("_last")).agg(F.array_sort(F.collect_list(rule)).alias("_rules")))

    def tag(self, df: DataFrame, token_col: str = "token", tag_col: str = "tag") -> DataFrame:
        """``df`` with a tag column for ``token_col``."""
        token = F.col(token_col)
        out = df.join(self.lexicon, token == F.col("_lex_token"), "left").join(self.rules, F.right(token, F.lit(1)) == F.col("_last"), "left")
        fitting = F.filter("_rules", lambda rule: (F.length(token) > -rule["less"]) & F.endswith(token, rule["suffix"]))
        tag = (
            F.when(F.col("_lex_tag").isNotNull(), F.col("_lex_tag"))
            .when(token.rlike(r"^\p{Nd}+$"), F.lit("NUM"))
            .when(~token.rlike(r"[\p{L}\p{Nd}]"), F.lit("PUNCT"))
            .otherwise(F.coalesce(F.get(fitting, F.lit(0))["tag"], F.lit("NOUN")))
        )
        keep = [F.col(c) for c in df.columns]
        return out.select(*keep, F.when(token.isNotNull(), tag).alias(tag_col))


def class_token_counts(lines: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Occurrences of each class token, per the grouping columns ``by``: ``*by, token, n``."""
    by = by or []
    tokens = lines.select(*by, F.explode(class_tokens(F.col("line"))).alias("token"))
    return tokens.groupBy(*by, "token").agg(F.count(F.lit(1)).alias("n"))


def is_noun(tag: Column, noun_tag: str = "NOUN") -> Column:
    """Exactly the noun tag; ``PROPN`` is not a noun."""
    return tag == F.lit(noun_tag)


def noun_and_token_totals(tagged_counts: DataFrame, by: list[str] | None = None,
                          noun_tag: str = "NOUN") -> DataFrame:
    """``*by, n_nouns, n_tokens`` from ``*by, token, n, tag``."""
    by = by or []
    return tagged_counts.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(is_noun(F.col("tag"), noun_tag), F.col("n"))), F.lit(0)).cast("bigint").alias("n_nouns"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_tokens"),
    )


def filter_tag(tagged: DataFrame, tag: str = "NOUN") -> DataFrame:
    """Tokens carrying exactly ``tag`` (so ``PROPN`` is not a ``NOUN``)."""
    return tagged.where(F.col("tag") == F.lit(tag))


def tag_count(tagged: DataFrame, tag: str = "NOUN", label: str = "Noun") -> DataFrame:
    """``label, n``: tokens with ``tag``; no row when there are none."""
    return filter_tag(tagged, tag).groupBy(F.lit(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))


def token_count(lines: DataFrame, label: str = "Total") -> DataFrame:
    """``label, n``: class tokens over all lines, per line and then summed.

    A corpus of blank lines gives ``n = 0``; a corpus without lines gives no row.
    """
    return lines.groupBy(F.lit(label).alias("label")).agg(
        F.coalesce(F.sum(F.size(class_tokens(F.col("line")))), F.lit(0)).cast("bigint").alias("n"))


def tag_and_total(tagged: DataFrame, tag: str = "NOUN") -> DataFrame:
    """'Noun' and 'Total' rows from one pass over tagged tokens; zero counts give no row."""
    counts = tagged.groupBy("token", "tag").agg(F.count(F.lit(1)).alias("n"))
    return labelled_counts(noun_and_token_totals(counts, noun_tag=tag))


def tag_fraction(tagged: DataFrame, tag: str = "NOUN", label: str = "Noun Percentage") -> DataFrame:
    """``label, fraction``: share of tokens with ``tag``; no row without tokens."""
    counts = tagged.groupBy("token", "tag").agg(F.count(F.lit(1)).alias("n"))
    return labelled_fraction(noun_and_token_totals(counts, noun_tag=tag), label)


def labelled_counts(totals: DataFrame) -> DataFrame:
    """``label, n`` rows 'Noun' and 'Total' from a one-row ``n_nouns, n_tokens``; zero counts give no row."""
    rows = totals.select(F.expr("stack(2, 'Noun', n_nouns, 'Total', n_tokens) as (label, n)"))
    return rows.where(F.col("n") > 0).select("label", F.col("n").cast("bigint"))


def labelled_fraction(totals: DataFrame, label: str = "Noun Percentage") -> DataFrame:
    """``label, fraction`` (nouns / tokens, in [0, 1]); no row without tokens."""
    return totals.where(F.col("n_tokens") > 0).select(
        F.lit(label).alias("label"), (F.col("n_nouns") / F.col("n_tokens")).alias("fraction")
    )


def gold_examples(tagged_sentences: DataFrame, split: str | None = None) -> DataFrame:
    """``sent_id, pos, token, gold`` from sentences whose tags align with their tokens."""
    ok = F.col("tags").isNotNull() & (F.size("tags") == F.size("tokens"))
    rows = tagged_sentences.where(ok)
    if split is not None:
        rows = rows.where(F.col("split") == split)
    pairs = rows.select("sent_id", F.posexplode(F.arrays_zip("tokens", "tags")).alias("pos", "pair"))
    return pairs.select("sent_id", "pos", F.col("pair.tokens").alias("token"), F.col("pair.tags").alias("gold"))


def skipped_sentences(tagged_sentences: DataFrame) -> DataFrame:
    """Sentences left out of training or scoring, with the reason."""
    reason = F.when(F.col("tags").isNull(), F.lit("missing tags")).otherwise(F.lit("misaligned tags"))
    bad = F.col("tags").isNull() | (F.size("tags") != F.size("tokens"))
    return tagged_sentences.where(bad).select("sent_id", "split", reason.alias("reason"))


def learn_lexicon(tagged_sentences: DataFrame, split: str = "train") -> DataFrame:
    """Lexicon and suffix rules learned from gold sentences: ``kind, key, tag, freq``.

    ``kind='token'`` rows count (token, tag) pairs; ``kind='suffix'`` rows
    count the last 1, 2 and 3 characters, lower-cased, of tokens of at least
    four characters against their gold tag.
    """
    ex = gold_examples(tagged_sentences, split)
    tokens = ex.groupBy(F.col("token").alias("key"), F.col("gold").alias("tag")).agg(
        F.count(F.lit(1)).alias("freq")
    ).select(F.lit("token").alias("kind"), "key", "tag", "freq")
    long_ones = ex.where(F.length("token") >= 4)
    suffixes = long_ones.select(
        F.explode(F.array(*[F.lower(F.substring("token", -k, k)) for k in (1, 2, 3)])).alias("key"),
        F.col("gold").alias("tag"),
    ).groupBy("key", "tag").agg(F.count(F.lit(1)).alias("freq")).select(
        F.lit("suffix").alias("kind"), "key", "tag", "freq"
    )
    return tokens.unionByName(suffixes)


def tagger_accuracy(tagged_sentences: DataFrame, tagger: LexiconTagger, split: str = "test") -> DataFrame:
    """Per gold tag and overall ('ALL'): ``tag, n, n_correct, accuracy``."""
    ex = gold_examples(tagged_sentences, split)
    counts = ex.groupBy("token", "gold").agg(F.count(F.lit(1)).alias("n"))
    predicted = tagger.tag(counts, "token", "predicted")
    scored = predicted.select(
        "gold", "n", F.when(F.col("predicted") == F.col("gold"), F.col("n")).otherwise(F.lit(0)).alias("ok")
    )
    per_tag = scored.groupBy(F.col("gold").alias("tag")).agg(F.sum("n").alias("n"), F.sum("ok").alias("n_correct"))
    overall = scored.agg(F.sum("n").alias("n"), F.sum("ok").alias("n_correct")).where(F.col("n") > 0).select(
        F.lit("ALL").alias("tag"), "n", "n_correct"
    )
    both = per_tag.unionByName(overall)
    return both.select(
        "tag",
        F.col("n").cast("bigint"),
        F.col("n_correct").cast("bigint"),
        (F.col("n_correct") / F.col("n")).alias("accuracy"),
    )
