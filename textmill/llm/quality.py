"""Quality filtering by weak supervision.

Hand-written rules vote *good*, vote *bad* or abstain on each document. No
rule is trusted outright: expectation-maximisation estimates how often each
one is right on good and on bad documents from the way the rules agree, and a
document is kept when its posterior probability of being good is high enough.

Everything is a DataFrame expression. Documents are reduced to one row per
distinct vote pattern (at most 3^7 rows), so the iterations of the
estimation cost the same for any corpus.

Defined results: a NULL or empty text has no words, fails the base rule and is
not kept; repeated rows each get the same verdict; an empty table gives an
empty table; other columns pass through, and columns of the input named like
a result are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.session import checkpointed

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 8
MIN_WORDS = 20
#: Words over which vocabulary is measured, since a longer text repeats more of its words.
VOCABULARY_WINDOW = 1000
MAX_REPEAT_PERCENT = 30
FEATURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_capitals", "n_marks", "n_distinct_words", "n_vocabulary_words"]
RULES = ["symbols", "capitals", "marks", "word_length", "vocabulary", "repeated_lines", "repeated_words"]


def repeated_window_words(words: Column, n_words: Column) -> Column:
    """Words that lie in an 8-word window occurring at least twice in the text.

    Windows are compared by 64-bit hashes, built by pairing hashes of half the
    length. A text whose 4-word windows all differ is done there; otherwise its
    8-word windows are sorted by hash, those with an equal neighbour are kept,
    and the stretches they cover are added up.
    """
    def paired(hashes: Column, step: int) -> Column:
        return F.zip_with(hashes, F.slice(hashes, step + 1, F.size(hashes)), lambda a, b: F.xxhash64(a, b))

    def located(fours: Column) -> Column:
        windows = F.slice(paired(fours, WINDOW // 2), F.lit(1), n_words - WINDOW + 1)
        return let(let(F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), repeats), covered)

    def repeats(keyed: Column) -> Column:
        def same(p: Column, at: Column) -> Column:
            return F.coalesce(F.when(at >= 0, F.get(keyed, at)["h"]) == p["h"], F.lit(False))

        return F.sort_array(F.transform(F.filter(keyed, lambda p, i: same(p, i - 1) | same(p, i + 1)), lambda p: p["i"]))

    def covered(at: Column) -> Column:
        spans = F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(spans, F.lit(0), lambda a, b: a + b)

    singles = F.transform(words, lambda word: F.xxhash64(word))
    fours = let(let(singles, lambda h: paired(h, 1)), lambda h: paired(h, 2))
    count = let(fours, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(located(h)))
    return F.when(n_words <= WINDOW, 0).otherwise(count).cast("bigint")


def distinct_window_words(words: Column, n_words: Column) -> Column:
    """Distinct words of each window of ``VOCABULARY_WINDOW`` words, added up; the last window ends with the text."""
    starts = F.sequence(F.lit(0), F.greatest(n_words - 1, F.lit(0)), F.lit(VOCABULARY_WINDOW))
    begin = F.greatest(n_words - VOCABULARY_WINDOW, F.lit(0))
    return F.aggregate(starts, F.lit(0), lambda total, at: total + F.size(F.array_distinct(F.slice(words, F.least(at, begin) + 1, VOCABULARY_WINDOW))))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_features(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts the rules read (``FEATURES``, all bigint).

    Words are runs of anything but ASCII white space; lines count only if they
    hold a word, and a repeated line is one equal to an earlier line.
    """
    kept = [c for c in docs.columns if c not in FEATURES]
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        *kept,
        F.array_remove(F.split(text, SPACE + "+"), "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("_symbols"),
        F.regexp_count(text, F.lit(r"[A-Z]")).alias("_capitals"),
        F.regexp_count(text, F.lit(r"[!-/:-@\[-`{-~]")).alias("_marks"),
    )
    n_words = F.size("_words")
    counts = {
        "n_words": n_words,
        "word_chars": F.char_length(F.array_join("_words", "")),
        "n_symbols": F.col("_symbols"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": repeated_window_words(F.col("_words"), n_words),
        "n_lines": F.size("_lines"),
        "n_capitals": F.col("_capitals"),
        "n_marks": F.col("_marks"),
        "n_distinct_words": distinct_window_words(F.col("_words"), n_words),
        "n_vocabulary_words": F.ceil(n_words / VOCABULARY_WINDOW) * F.least(n_words, F.lit(VOCABULARY_WINDOW)),
    }
    return split.select(*kept, *[counts[name].cast("bigint").alias(name) for name in FEATURES])


def base_failed() -> Column:
    """The plain length and repetition rule no posterior can overturn."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def rule_votes() -> dict[str, Column]:
    """Each rule's vote on a row of features: 1 good, 0 bad, NULL abstains.

    A share above the second bound is bad and one up to the first is good;
    between them the rule abstains.
    """
    words, chars = F.col("n_words"), F.col("word_chars")

    def low(value: Column, whole: Column, good: float, bad: float) -> Column:
        return F.when(whole == 0, None).when(value > bad * whole, 0).when(value <= good * whole, 1)

    per_word = chars / F.when(words > 0, words)
    return {
        "symbols": low(F.col("n_symbols"), words, 0.02, 0.15),
        "capitals": low(F.col("n_capitals"), chars, 0.12, 0.30),
        "marks": low(F.col("n_marks"), chars, 0.12, 0.20),
        "word_length": F.when((per_word < 2) | (per_word > 9), 0).when(per_word.between(3.5, 6.5), 1),
        "vocabulary": F.when(words < MIN_WORDS, None).when(F.col("n_distinct_words") < 0.40 * F.col("n_vocabulary_words"), 0)
                       .when(F.col("n_distinct_words") >= 0.50 * F.col("n_vocabulary_words"), 1),
        "repeated_lines": low(F.col("n_dup_lines"), F.col("n_lines"), 0.10, 0.40),
        "repeated_words": low(F.col("n_repeat_words"), words, 0.10, 0.25),
    }


@dataclass(frozen=True)
class RuleModel:
    """Share of good documents, and each rule's accuracy on good and on bad ones."""

    good_share: float
    on_good: dict[str, float]
    on_bad: dict[str, float]

    def posterior(self) -> Column:
        """Probability that a row with vote columns ``_vote_<rule>`` is good."""
        log_odds = F.log(F.lit(self.good_share / (1 - self.good_share)))
        for rule in RULES:
            good, bad, vote = self.on_good[rule], self.on_bad[rule], F.col(f"_vote_{rule}")
            log_odds = log_odds + F.when(vote == 1, F.log(F.lit(good / (1 - bad)))).when(
                vote == 0, F.log(F.lit((1 - good) / bad))).otherwise(0.0)
        return 1 / (1 + F.exp(-log_odds))


#: What is assumed before any document is seen: rules seldom reject a good
#: document, and each catches some of the bad ones.
PRIOR = RuleModel(0.85, dict.fromkeys(RULES, 0.98), dict.fromkeys(RULES, 0.40))


def with_votes(features: DataFrame) -> DataFrame:
    return features.select("*", *[vote.alias(f"_vote_{rule}") for rule, vote in rule_votes().items()])


def fit_rules(features: DataFrame, rounds: int = 12, prior_weight: float = 0.02) -> RuleModel:
    """Estimate the rules' accuracies by expectation-maximisation.

    Reads every row of ``features`` once, as counts of vote patterns; rows that
    fail the base rule are settled already and have no say. Each round is one
    aggregate over that small table. ``prior_weight`` is the
    weight of ``PRIOR`` as a share of the documents, which keeps "good" the
    class that rules accept, even where a corpus holds no bad document.
    """
    votes = [f"_vote_{rule}" for rule in RULES]
    patterns = checkpointed(with_votes(features.where(~base_failed())).groupBy(*votes).agg(F.count(F.lit(1)).alias("n")).coalesce(1))
    model = PRIOR
    for _ in range(rounds):
        good = F.col("n") * F.col("_good")
        sums = [F.sum("n").alias("n"), F.sum(good).alias("good")]
        for rule in RULES:
            vote = F.col(f"_vote_{rule}")
            sums += [F.sum(F.when(vote.isNotNull(), good)).alias(f"good_{rule}"),
                     F.sum(F.when(vote == 1, good)).alias(f"right_good_{rule}"),
                     F.sum(F.when(vote.isNotNull(), F.col("n") - good)).alias(f"bad_{rule}"),
                     F.sum(F.when(vote == 0, F.col("n") - good)).alias(f"right_bad_{rule}")]
        row = patterns.withColumn("_good", model.posterior()).agg(*sums).first()
        if not row["n"]:
            return PRIOR
        weight = prior_weight * row["n"]

        def accuracy(kind: str, rule: str, prior: float) -> float:
            right, seen = row[f"right_{kind}_{rule}"] or 0.0, row[f"{kind}_{rule}"] or 0.0
            return min(0.999, max(0.001, (right + prior * weight) / (seen + weight)))

        model = RuleModel(
            (row["good"] + PRIOR.good_share * weight) / (row["n"] + weight),
            {r: accuracy("good", r, PRIOR.on_good[r]) for r in RULES},
            {r: accuracy("bad", r, PRIOR.on_bad[r]) for r in RULES},
        )
    return model


def judge(features: DataFrame, model: RuleModel, threshold: float = 0.5) -> DataFrame:
    """Add ``quality`` (the posterior), ``base_failed`` and ``kept`` to a table of features."""
    scored = with_votes(features).withColumns({"quality": model.posterior(), "base_failed": base_failed()})
    scored = scored.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
    return scored.drop(*[f"_vote_{rule}" for rule in RULES])


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and verdict of every document, without its text."""
    features = checkpointed(text_features(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text")), "_text").drop("_text"))
    return judge(features, fit_rules(features))


def filter_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the base rule and are probably good, columns unchanged."""
    features = checkpointed(text_features(docs.select(F.col(text_col).alias("_text")), "_text").drop("_text"))
    model = fit_rules(features)
    everything = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col(text_col).alias("_text"))
    judged = judge(text_features(everything, "_text"), model)
    # A filter would be pushed below the features and compute them once for each use.
    return judged.select("_row", F.explode(F.when(F.col("kept"), F.array(F.lit(True))))).select("_row.*")
