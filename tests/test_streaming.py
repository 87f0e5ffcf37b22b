"""Streams over landed files: a stop and restart, and a re-delivered file,
leave the same tables as the batch jobs over the whole input."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from textmill.plans import corpus, revisions, tagging
from textmill.session import read_table
from textmill.streaming import corpus_stream as CS
from textmill.streaming import export_stream as ES


def land(df, path, parts, order):
    df.repartitionByRange(parts, *order).write.mode("append").parquet(path)


def test_corpus_stream_survives_restart_and_redelivery(spark, tiny_dir, scratch):
    raw = read_table(spark, tiny_dir, "article_lines")
    cut = raw.agg(F.percentile_approx(F.unix_timestamp("arrived_at"), 0.5)).first()[0]
    early = raw.where(F.unix_timestamp("arrived_at") <= cut)
    late = raw.where(F.unix_timestamp("arrived_at") > cut)
    landing, state, ckpt = (os.path.join(scratch, n) for n in ("landing", "state", "ckpt"))
    lex, sfx = read_table(spark, tiny_dir, "tag_lexicon"), read_table(spark, tiny_dir, "tag_suffixes")

    land(early, landing, 2, ["arrived_at"])
    CS.start_corpus_stream(spark, landing, state, ckpt, lex, sfx).awaitTermination()
    land(late, landing, 1, ["arrived_at"])
    land(early.limit(40), landing, 1, ["arrived_at"])
    CS.start_corpus_stream(spark, landing, state, ckpt, lex, sfx).awaitTermination()

    got_lines = rows_of_spark(CS.ingested_lines(spark, state).drop("arrived_at"))
    assert got_lines == rows_of_spark(corpus.read_corpus_lines(spark, tiny_dir))
    assert rows_of_spark(CS.current_document_frequency(spark, state)) == rows_of_spark(
        corpus.corpus_document_frequency(spark, tiny_dir))
    assert rows_of_spark(CS.running_totals(spark, state)) == rows_of_spark(tagging.noun_and_total(spark, tiny_dir))
    assert rows_of_spark(CS.current_tfidf(spark, state)) == rows_of_spark(corpus.tfidf_real_idf(spark, tiny_dir))


def test_export_stream_matches_batch_flags(spark, tiny_dir, scratch):
    kw, uri, state, ckpt = (os.path.join(scratch, n) for n in ("kw", "uri", "state", "ckpt"))
    keywords = read_table(spark, tiny_dir, "keyword_lines")
    land(keywords, kw, 2, ["src_file", "line_no"])
    land(read_table(spark, tiny_dir, "uri_lines"), uri, 1, ["src_file", "line_no"])
    ES.start_export_stream(spark, kw, uri, state, ckpt).awaitTermination()
    land(keywords.limit(100), kw, 1, ["src_file", "line_no"])
    ES.start_export_stream(spark, kw, uri, state, ckpt).awaitTermination()
    flags = ES.current_flags(spark, state).select("doc_id", "url", "n_query_terms", "has_all", "has_any", "has_only")
    assert rows_of_spark(flags) == rows_of_spark(revisions.search_flags_combined(spark, tiny_dir))
    n_records = ES.ingested_records(spark, state).count()
    assert n_records == revisions.postings(spark, tiny_dir).count() + revisions.locations(spark, tiny_dir).count()


@pytest.fixture()
def many_tasks(spark):
    """Small exchanges keep all their partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def files_per_bucket(table: str) -> set[int]:
    return {sum(name.endswith(".parquet") for name in names) for at, _, names in os.walk(table) if "bucket=" in at}


def article_lines(spark, n_files: int):
    at = datetime.datetime(2026, 1, 2)
    return spark.createDataFrame([(f"/c/{i}.txt", f"{i}.txt", 0, "armies marched on", at, at) for i in range(n_files)], CS.LINE_INPUT)


def test_export_records_take_one_file_a_bucket(spark, scratch, many_tasks):
    batch = spark.range(500).selectExpr("'k.tsv' AS src_file", "id AS line_no", "concat(id, '\tfire\t1') AS line", "'keywords' AS kind")
    ES.ExportBatchUpdater(ES.ExportState(spark, scratch))(batch, 0)
    assert files_per_bucket(f"{scratch}/records") == {1}
    assert ES.current_flags(spark, scratch).where("has_any").count() == 500


def test_stored_document_terms_take_one_file_a_bucket(spark, scratch, many_tasks):
    CS.CorpusBatchUpdater(CS.CorpusState(spark, scratch))(article_lines(spark, 300), 0)
    assert files_per_bucket(f"{scratch}/doc_terms") == files_per_bucket(f"{scratch}/day_terms") == {1}
    assert {r["df"] for r in CS.current_document_frequency(spark, scratch).collect()} == {300}


def test_stored_lines_take_one_file_a_bucket(spark, scratch, many_tasks):
    at = datetime.datetime(2026, 1, 2)
    lines = [(f"/c/{i}.txt", f"{i}.txt", k, f"line {k}", at, at) for i in range(9) for k in range(40)]
    CS.CorpusBatchUpdater(CS.CorpusState(spark, scratch))(spark.createDataFrame(lines, CS.LINE_INPUT), 0)
    assert files_per_bucket(f"{scratch}/lines") == {1}
    assert CS.ingested_lines(spark, scratch).count() == 360


def test_later_files_of_known_documents(spark, scratch):
    """Files of one name on the same and on other days, one of them late."""
    update = CS.CorpusBatchUpdater(CS.CorpusState(spark, scratch))
    first, second = datetime.datetime(2026, 1, 2), datetime.datetime(2026, 1, 3)
    deliveries = [[("/a/x.txt", "fire fire", first, first), ("/a/y.txt", "fire", first, first)],
                  [("/b/x.txt", "fire brigade", first, first), ("/c/x.txt", "fire", second, second), ("/d/x.txt", "fire", None, second)]]
    for b, files in enumerate(deliveries):
        rows = [(path, path[3:], 0, line, modified, arrived) for path, line, modified, arrived in files]
        update(spark.createDataFrame(rows, CS.LINE_INPUT), b)
    assert {tuple(r)[:4] for r in CS.current_tfidf(spark, scratch).collect()} == {
        ("x.txt", "fire", 5, 2), ("x.txt", "brigad", 1, 1), ("y.txt", "fire", 1, 2)}
    assert {tuple(r) for r in CS.daily_term_counts(spark, scratch).collect()} == {
        (first.date(), "fire", 4, 2), (first.date(), "brigad", 1, 1), (second.date(), "fire", 1, 1)}


def test_repeated_files_leave_every_table_alone(spark, tiny_dir, scratch):
    lexicon, suffixes = read_table(spark, tiny_dir, "tag_lexicon"), read_table(spark, tiny_dir, "tag_suffixes")
    update = CS.CorpusBatchUpdater(CS.CorpusState(spark, scratch), lexicon, suffixes)
    for batch_id in range(2):
        update(article_lines(spark, 3), batch_id)
    assert {name for table in os.listdir(scratch) for name in os.listdir(f"{scratch}/{table}") if "=" in name} == {"batch_id=0"}


def test_batch_table_snapshots_keep_the_newest_row_per_key(spark, scratch):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from textmill.streaming.state import BatchTable

    schema = StructType([StructField("k", StringType()), StructField("v", LongType())])
    table = BatchTable(spark, os.path.join(scratch, "t"), schema, ["k"], snapshot_every=2)
    expected = {}
    for b in range(7):
        rows = [(f"k{(b * 3 + i) % 5}", b * 10 + i) for i in range(2)]
        table.write(spark.createDataFrame(rows, schema), b)
        expected.update(dict(rows))
        if b == 3:
            table.write(spark.createDataFrame(rows, schema), b)  # a replayed batch
        got = {r["k"]: r["v"] for r in table.latest(before=b + 1).collect()}
        assert got == expected
    assert sorted(table._snapshots()) == [1, 3, 5]
