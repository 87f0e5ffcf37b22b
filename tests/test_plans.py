"""Physical plans: no all-pairs joins, Python only where the tagger model runs,
and a stemmer whose plan stays small when later steps filter on the stem."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from textmill.operators import terms as T
from textmill.plans import approx, corpus, exports, revisions, tagging
from textmill.sources.corpus import lines_from_documents

QUERIES = [
    corpus.read_corpus_lines, corpus.term_frequency_table, corpus.corpus_document_frequency,
    corpus.tfidf_real_idf, corpus.tfidf_stored_frequencies, corpus.top_terms_per_document,
    corpus.term_collection_stats, corpus.document_frequency_histogram, corpus.document_length_stats,
    corpus.inverted_index, corpus.bigram_counts, corpus.stem_families, corpus.search_corpus_documents,
    corpus.ranked_document_search, corpus.stored_frequency_drift, corpus.terms_missing_frequencies,
    corpus.corpus_quality_report, tagging.noun_and_total, tagging.noun_and_total_separately,
    tagging.noun_fraction, tagging.tag_distribution, tagging.noun_count_by_folder,
    tagging.approx_noun_fraction_sampled, tagging.pos_tag_lexicon, revisions.search_flags_combined,
    revisions.revision_profiles, revisions.export_file_quality, revisions.host_match_summary,
    approx.approx_distinct_terms, approx.approx_document_length_quantiles,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda f: f.__name__)
def test_no_pairs_join_and_no_python(spark, tiny_dir, query):
    plan = plan_text(query(spark, tiny_dir))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                      "MapInPandas", "FlatMapGroupsInPandas"):
        assert forbidden not in plan, forbidden


def test_scan_reads_only_needed_columns(spark, tiny_dir):
    plan = plan_text(revisions.search_flags_combined(spark, tiny_dir))
    assert "ReadSchema: struct<src_file:string,line_no:bigint,line:string>" in plan or "line:string" in plan
    df_plan = plan_text(corpus.corpus_document_frequency(spark, tiny_dir))
    assert "modified_at" not in df_plan and "arrived_at" not in df_plan


def test_stem_chain_stays_small_under_a_filter(spark, tiny_dir):
    counts = T.word_token_counts(corpus.lines(spark, tiny_dir))
    filtered = T.stem_vocabulary(counts).where(F.col("term").isin("fire", "brigad"))
    plain = T.stem_vocabulary(counts)
    size_filtered = len(filtered._jdf.queryExecution().optimizedPlan().toString())
    size_plain = len(plain._jdf.queryExecution().optimizedPlan().toString())
    assert size_filtered < 1.5 * size_plain


def test_ordered_export_has_no_single_partition_window_over_rows(spark, tiny_dir):
    df = exports.document_frequency_export_text(spark, tiny_dir)
    plan = plan_text(df)
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_hot_term_is_split_in_the_frequency_join(spark):
    """One invented term makes up most rows; its partition is split, and the scores stay right."""
    from textmill.operators.terms import attach_document_frequency

    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        tf = spark.range(0, 200_000, 1, 16).selectExpr("uuid() doc_id", "if(id % 10 < 8, 'hot', concat('t', id)) term", "1L tf")
        joined = attach_document_frequency(tf, tf.groupBy("term").count().withColumnRenamed("count", "df"))
        assert joined.where("term = 'hot' and df = 160000").count() == 160_000
        joined.collect()
        assert "skew=true" in plan_text(joined)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_bad_stored_count_fails_whatever_is_read(spark):
    from textmill.sources.exports import parse_stored_frequencies

    for count in ("x", "0"):
        stored = spark.createDataFrame([("f", 1, f"fire\t{count}")], "src_file string, line_no bigint, line string")
        with pytest.raises(Exception, match="not a positive integer"):
            parse_stored_frequencies(stored).select("term").collect()


def test_bigram_counts_share_out_pairs_by_the_size_of_the_table(spark, scratch):
    rows = [("/a/x.txt", "x.txt", 0, "to the river to the"), ("/a/x.txt", "x.txt", 0, "to the river to the"),
            ("/a/x.txt", "x.txt", 1 << 21, "to the"), ("/b/x.txt", "x.txt", 0, "to the"), ("/b/y.txt", "y.txt", 0, "to the, river")]
    table = spark.createDataFrame(rows, "file_path string, file_name string, line_offset bigint, line string")
    table.repartition(5).write.parquet(f"{scratch}/article_lines.parquet")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        counts = corpus.bigram_counts(spark, scratch)
        assert counts.rdd.getNumPartitions() >= spark.read.parquet(f"{scratch}/article_lines.parquet").rdd.getNumPartitions() * 2
        got = {tuple(r) for r in counts.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {("to", "the", 5, 2), ("the", "river", 2, 2), ("river", "to", 1, 1)}


def test_words_of_whole_texts_are_counted_before_they_are_exchanged(spark, scratch):
    texts = [(1, "armies marched\n, army marched"), (2, "an army"), (2, "armies of an army"), (3, None), (4, "")]
    documents = spark.createDataFrame(texts, "doc_id bigint, text string")
    documents.write.parquet(f"{scratch}/documents.parquet")
    scores = corpus.tfidf_shared_documents(spark, scratch)
    assert "hashpartitioning(doc_id" not in plan_text(scores)
    assert rows_of_spark(scores) == rows_of_spark(T.tfidf(lines_from_documents(documents), "integer"))
