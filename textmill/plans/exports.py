"""Exact text output of the jobs, line by line.

The ``*_export_text`` functions return the lines a job writes as
``seq, line``, where ``seq`` is the 1-based position in the output order.
The position comes from a range-partitioned sort: each task numbers its own
rows and adds the row count of the tasks before it, which is a table of one
row per partition, so no step ever holds all rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.plans import corpus as C
from textmill.plans import revisions as R
from textmill.plans import tagging as G
from textmill.session import checkpointed
from textmill.sources.sinks import tab_line


def with_sequence(df: DataFrame, order_by: list[Column], seq_col: str = "seq") -> DataFrame:
    """``df`` with a 1-based position ``seq_col`` in ``order_by`` order.

    The sorted rows are checkpointed, so the partition layout the numbering
    relies on cannot change between the two passes over them.
    """
    cols = df.columns
    ordered = df.orderBy(*order_by).select(
        *cols, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid")
    )
    ordered = checkpointed(ordered)
    bounds = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bounds.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    numbered = ordered.join(F.broadcast(offsets), "_part")
    seq = (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("bigint")
    return numbered.select(seq.alias(seq_col), *cols)


def _lines(df: DataFrame, line: Column, order_by: list[Column]) -> DataFrame:
    return with_sequence(df.select(*order_by, line.alias("line")), order_by).select("seq", "line")


def noun_total_export_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the combined noun-and-total job: ``Noun<TAB>n``, ``Total<TAB>n``."""
    rows = G.noun_and_total(spark, tables_dir)
    return _lines(rows, tab_line(F.col("label"), F.col("n")), [F.col("label")])


def document_frequency_export_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the document-frequency file, ``term<TAB>df``, in term byte order."""
    rows = C.corpus_document_frequency(spark, tables_dir)
    return _lines(rows, tab_line(F.col("term"), F.col("df")), [F.col("term")])


def tfidf_export_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the stored-frequency scoring job, ``doc_id<TAB>term<TAB>score``, by term then id."""
    rows = C.tfidf_stored_frequencies(spark, tables_dir)
    line = tab_line(F.col("doc_id"), F.col("term"), F.col("score"))
    return with_sequence(rows.select("term", "doc_id", line.alias("line")), [F.col("term"), F.col("doc_id")]).select(
        "seq", "line"
    )


def search_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the any-keyword search, ``url<TAB>true|false``, by id as text."""
    rows = R.search_any_term(spark, tables_dir)
    line = tab_line(F.col("url"), F.when(F.col("matched"), F.lit("true")).otherwise(F.lit("false")))
    return with_sequence(rows.select("doc_id", line.alias("line")), [F.col("doc_id")]).select("seq", "line")
