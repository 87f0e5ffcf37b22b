"""Part-of-speech jobs: tagging the corpus and counting nouns and tokens.

Tagging looks at one token at a time, so every count here first aggregates
class tokens to ``(group, token, n)`` with a map-side partial aggregate and
tags that much smaller table; per-occurrence rows are tagged only where the
output asks for them (:func:`pos_tag_lexicon`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.functions.tokenize import class_tokens, is_blank, trim_white_space
from textmill.operators import tagging as G
from textmill.operators.terms import tokenize_classes
from textmill.plans.corpus import lines
from textmill.operators.sequence_tagger import count_tags, saved_tagger, tag_with_model, train_hmm
from textmill.session import checkpointed, read_table, scratch_path
from textmill.sources.corpus import corpus_lines

# Share of corpus lines the sampled noun estimate tags.
SAMPLE_RATE = 0.05


def tagger(spark: SparkSession, tables_dir: str) -> G.LexiconTagger:
    """The lexicon tagger over ``tag_lexicon`` and ``tag_suffixes``."""
    return G.LexiconTagger(read_table(spark, tables_dir, "tag_lexicon"), read_table(spark, tables_dir, "tag_suffixes"))


def pos_tag_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every class token with its lexicon tag, one row per occurrence."""
    tokens = tokenize_classes(lines(spark, tables_dir))
    return tagger(spark, tables_dir).tag(tokens)


def noun_totals(spark: SparkSession, tables_dir: str, corpus: DataFrame | None = None, model_dir: str | None = None) -> DataFrame:
    """``n_nouns, n_tokens`` of the corpus under the lexicon tagger, or under a saved sentence tagger."""
    corpus = corpus if corpus is not None else lines(spark, tables_dir)
    if model_dir is None:
        return G.noun_and_token_totals(tagger(spark, tables_dir).tag(G.class_token_counts(corpus)))
    return G.noun_and_token_totals(count_tags(corpus, saved_tagger(spark, model_dir)))


def noun_and_total(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """'Noun' and 'Total' class-token counts in one job; a zero count gives no row."""
    return G.labelled_counts(noun_totals(spark, tables_dir, model_dir=model_dir))


def noun_and_total_separately(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """'Noun' (only when above zero) and 'Total' (whenever the corpus has a line) as two results."""
    corpus = lines(spark, tables_dir)
    nouns = G.labelled_counts(noun_totals(spark, tables_dir, corpus, model_dir)).where(F.col("label") == "Noun")
    total = corpus.groupBy(F.lit("Total").alias("label")).agg(
        F.coalesce(F.sum(F.size(class_tokens(F.col("line")))), F.lit(0)).cast("bigint").alias("n")
    )
    return nouns.unionByName(total)


def noun_fraction(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """'Noun Percentage': nouns over class tokens, a value in [0, 1]."""
    return G.labelled_fraction(noun_totals(spark, tables_dir, model_dir=model_dir))


def approx_noun_fraction_sampled(spark: SparkSession, tables_dir: str, rate: float = SAMPLE_RATE,
                                 seed: int = 7) -> DataFrame:
    """Noun share estimated from a random sample of the distinct corpus lines.

    A hash of a line's key decides whether it is sampled, so the count and the
    share come from the same lines, and only those are de-duplicated.
    """
    drawn = F.pmod(F.xxhash64(F.lit(seed), "file_path", "line_offset"), F.lit(1_000_000)) < rate * 1_000_000
    sample = corpus_lines(read_table(spark, tables_dir, "article_lines").where(drawn))
    counts = G.class_token_counts(sample)
    totals = G.noun_and_token_totals(tagger(spark, tables_dir).tag(counts))
    n_lines = sample.agg(F.count(F.lit(1))).scalar()
    return totals.select(
        F.lit("Noun Percentage").alias("label"),
        F.when(F.col("n_tokens") > 0, F.col("n_nouns") / F.col("n_tokens")).alias("fraction_est"),
        n_lines.alias("n_lines_sampled"),
    )


def noun_fraction_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document with class tokens: ``doc_id, n_tokens, n_nouns, fraction``."""
    counts = G.class_token_counts(lines(spark, tables_dir), by=["doc_id"])
    per_doc = G.noun_and_token_totals(tagger(spark, tables_dir).tag(counts), by=["doc_id"])
    return per_doc.where(F.col("n_tokens") > 0).select(
        "doc_id", "n_tokens", "n_nouns", (F.col("n_nouns") / F.col("n_tokens")).alias("fraction")
    )


def noun_count_by_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder with a corpus line: ``folder, n_tokens, n_nouns, fraction`` (NULL without tokens)."""
    corpus = lines(spark, tables_dir).withColumn("folder", F.regexp_replace("file_path", "/[^/]*$", ""))
    tokens = corpus.select("folder", F.explode_outer(class_tokens(F.col("line"))).alias("token"))
    counts = tokens.groupBy("folder", "token").agg(F.count("token").alias("n"))
    per_folder = G.noun_and_token_totals(tagger(spark, tables_dir).tag(counts), by=["folder"])
    return per_folder.select(
        "folder", "n_tokens", "n_nouns",
        F.when(F.col("n_tokens") > 0, F.col("n_nouns") / F.col("n_tokens")).alias("fraction"),
    )


def proper_noun_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens tagged PROPN: ``token, n, n_docs``."""
    counts = G.class_token_counts(lines(spark, tables_dir), by=["doc_id"])
    tagged = tagger(spark, tables_dir).tag(counts).where(F.col("tag") == "PROPN")
    return tagged.groupBy("token").agg(F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("n_docs"))


def tag_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class tokens per tag with their share of all class tokens."""
    counts = G.class_token_counts(lines(spark, tables_dir))
    per_tag = tagger(spark, tables_dir).tag(counts).groupBy("tag").agg(F.sum("n").cast("bigint").alias("n"))
    total = per_tag.agg(F.sum("n")).scalar()
    return per_tag.select("tag", "n", (F.col("n") / total).alias("share"))


def line_kind(line) -> F.Column:
    """'blank', 'heading' (trimmed line opens and closes with '=='), or 'text'."""
    trimmed = trim_white_space(line)
    return (
        F.when(is_blank(line), F.lit("blank"))
        .when(trimmed.startswith("==") & trimmed.endswith("=="), F.lit("heading"))
        .otherwise(F.lit("text"))
    )


def token_totals_by_line_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and class tokens per line kind."""
    corpus = lines(spark, tables_dir)
    return corpus.groupBy(line_kind(F.col("line")).alias("kind")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum(F.size(class_tokens(F.col("line")))), F.lit(0)).cast("bigint").alias("n_tokens"),
    )


def learn_tag_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon and suffix rules learned from the training sentences."""
    return G.learn_lexicon(read_table(spark, tables_dir, "tagged_sentences"), "train")


def tagger_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of the lexicon tagger with gold tags on the test sentences."""
    return G.tagger_accuracy(read_table(spark, tables_dir, "tagged_sentences"), tagger(spark, tables_dir), "test")


def train_sequence_tagger(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train the HMM tagger on the training sentences and tag every class token of the corpus.

    The model tables go to ``model_dir`` (a new folder under the session's
    checkpoint folder by default) and are read back once per task.
    """
    model_dir = model_dir or scratch_path(spark, "hmm-model")
    train_hmm(read_table(spark, tables_dir, "tagged_sentences"), model_dir)
    return pos_tag_saved_model(spark, tables_dir, model_dir)


def pos_tag_saved_model(spark: SparkSession, tables_dir: str, model_dir: str) -> DataFrame:
    """Tag every class token of the corpus with a saved sentence tagger, one line as one sequence."""
    return tag_with_model(lines(spark, tables_dir), saved_tagger(spark, model_dir))


def noun_counts_by_tagger(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Noun and token totals under the lexicon tagger and a sentence tagger, with their accuracy on annotated lines.

    ``model_dir`` holds a saved tagger; without one, a tagger is trained on the
    training sentences and saved in a new folder. Annotations count if they
    belong to a corpus line and have one tag for each of its tokens.
    """
    if model_dir is None:
        model_dir = train_hmm(read_table(spark, tables_dir, "tagged_sentences"), scratch_path(spark, "hmm-model"))
    key = ["file_path", "line_offset"]
    gold = read_table(spark, tables_dir, "gold_line_tags").select(*key, "tags").dropDuplicates(key)
    annotated = checkpointed(lines(spark, tables_dir).join(gold, key).where(F.size(class_tokens(F.col("line"))) == F.size("tags")))
    expected = annotated.select(*key, F.posexplode("tags").alias("pos", "gold"))
    tagged = {
        "lexicon": (noun_totals(spark, tables_dir), tagger(spark, tables_dir).tag(tokenize_classes(annotated))),
        "hmm": (noun_totals(spark, tables_dir, model_dir=model_dir), tag_with_model(annotated, saved_tagger(spark, model_dir))),
    }
    rows = []
    for name, (totals, tokens) in tagged.items():
        right = tokens.join(expected, [*key, "pos"]).agg(F.count(F.lit(1)).alias("n_gold"), F.avg((F.col("tag").eqNullSafe(F.col("gold"))).cast("double")).alias("accuracy"))
        rows.append(totals.select(F.lit(name).alias("tagger"), "n_nouns", "n_tokens", right.select("n_gold").scalar().alias("n_gold"),
                                  right.select("accuracy").scalar().alias("accuracy")))
    return rows[0].unionByName(rows[1])
