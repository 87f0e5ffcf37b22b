"""Approximate corpus statistics: vocabulary size, top terms, length quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.functions.tokenize import word_tokens
from textmill.operators import terms as T
from textmill.plans.corpus import lines, presence_lines

# log2 of the HLL sketch size: relative standard error about 1.04 / 2**(14/2) = 0.8%.
HLL_LG_CONFIG_K = 14
# Quantiles of document length reported.
LENGTH_QUANTILES = (0.5, 0.9, 0.99, 0.999)
# percentile_approx accuracy: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Terms returned by the top-terms estimate.
TOP_TERMS = 100


def approx_distinct_terms(spark: SparkSession, tables_dir: str, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Estimated distinct non-empty terms per document, plus the corpus (``doc_id`` NULL).

    One HLL sketch per document is built straight from the stemmed token
    counts, with no ``(doc_id, term)`` de-duplication; the corpus estimate is
    the union of the document sketches, so no second pass over the tokens. A
    document without words has an estimate of 0.
    """
    corpus_lines = presence_lines(spark, tables_dir)
    counts = T.word_token_counts(corpus_lines, keep_empty=False)
    stems = T.stem_vocabulary(counts)
    sketches = counts.join(stems, "token").groupBy("doc_id").agg(
        F.hll_sketch_agg("term", lg_config_k).alias("sketch")
    )
    estimates = sketches.select("doc_id", F.hll_sketch_estimate("sketch").alias("n_terms_est"))
    per_doc = corpus_lines.select("doc_id").distinct().join(estimates, "doc_id", "left").fillna(0, "n_terms_est")
    corpus = sketches.agg(F.hll_union_agg("sketch").alias("sketch")).select(
        F.lit(None).cast("string").alias("doc_id"), F.hll_sketch_estimate("sketch").alias("n_terms_est")
    )
    return per_doc.unionByName(corpus)


def approx_top_terms_by_df(spark: SparkSession, tables_dir: str, top: int = TOP_TERMS) -> DataFrame:
    """The ``top`` non-empty terms by document frequency: ``rank, term, df_est``.

    The frequencies come from the ``(doc_id, term)`` table, so the estimate
    is exact; the top rows are picked by a per-task top-k followed by a merge
    of at most ``top`` rows per task, never a global sort.
    """
    dfs = T.document_frequency(T.term_frequency(presence_lines(spark, tables_dir), keep_empty=False))
    best = dfs.orderBy(F.col("df").desc(), F.col("term")).limit(top)
    w = Window.orderBy(F.col("df").desc(), F.col("term"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "term", F.col("df").alias("df_est"))


def approx_document_length_quantiles(spark: SparkSession, tables_dir: str,
                                     quantiles: tuple[float, ...] = LENGTH_QUANTILES,
                                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of document length in non-empty word tokens: ``q, value``."""
    corpus = lines(spark, tables_dir)
    lengths = corpus.groupBy("doc_id").agg(
        F.sum(F.size(word_tokens(F.col("line"), keep_empty=False))).cast("bigint").alias("length")
    )
    qs = F.array(*[F.lit(q) for q in quantiles])
    values = lengths.agg(F.percentile_approx("length", qs, accuracy).alias("v"))
    return values.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(qs, F.col("i") + 1).alias("q"), F.col("value").cast("bigint")
    )
