"""Incremental ingest of the keyword and URL exports, with search flags kept current.

The two exports are read as file streams and unioned into one query, so
their micro-batches are applied one after another and never race. Each
batch:

* parses its lines, sets malformed ones aside in ``rejects``, and stores the
  well-formed records keyed by ``(kind, src_file, line_no)``; a replayed line
  is already stored and adds nothing;
* recomputes the search flags of just the ids the batch touched, from all of
  their stored records, and upserts them into ``flags``.

Records are hash-bucketed by id, so both lookups read only the buckets of the
batch's ids.

State is partitioned by micro-batch (see :mod:`textmill.streaming.state`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from textmill.operators.search import search_flags
from textmill.sources.exports import parse_keyword_lines, parse_uri_lines
from textmill.streaming.state import BatchTable

# Batches between snapshots of the flag table.
SNAPSHOT_EVERY = 10
# Hash buckets of the record table, by revision id.
RECORD_BUCKETS = 64

EXPORT_INPUT = StructType([
    StructField("src_file", StringType()), StructField("line_no", LongType()), StructField("line", StringType()),
])


class ExportState:
    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        s, n = StringType(), LongType()
        self.records = BatchTable(spark, f"{root}/records", StructType([
            StructField("kind", s), StructField("src_file", s), StructField("line_no", n),
            StructField("doc_id", s), StructField("value", s)]), ["kind", "src_file", "line_no"],
            bucket_by=("doc_id", RECORD_BUCKETS))
        self.rejects = BatchTable(spark, f"{root}/rejects", StructType([
            StructField("kind", s), StructField("src_file", s), StructField("line_no", n),
            StructField("line", s)]), ["kind", "src_file", "line_no"])
        self.flags = BatchTable(spark, f"{root}/flags", StructType([
            StructField("doc_id", s), StructField("url", s), StructField("n_query_terms", IntegerType()),
            StructField("has_all", BooleanType()), StructField("has_any", BooleanType()),
            StructField("has_only", BooleanType())]), ["doc_id"], snapshot_every=SNAPSHOT_EVERY)


class ExportBatchUpdater:
    def __init__(self, state: ExportState):
        self.state = state

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        s = self.state
        kw = parse_keyword_lines(batch.where(F.col("kind") == "keywords").drop("kind"))
        uri = parse_uri_lines(batch.where(F.col("kind") == "uris").drop("kind"))
        records = kw.rows.select(F.lit("keywords").alias("kind"), "src_file", "line_no", "doc_id",
                                 F.col("term").alias("value")).unionByName(
            uri.rows.select(F.lit("uris").alias("kind"), "src_file", "line_no", "doc_id", F.col("url").alias("value")))
        key = ["kind", "src_file", "line_no"]
        # A line's id decides its bucket, so a replayed line is looked up only
        # among the buckets of this batch's ids.
        seen = s.records.rows(before=batch_id, buckets=s.records.buckets(records)).select(*key)
        new = records.dropDuplicates(key).join(seen, key, "left_anti")
        # Dealt out by bucket, so that a bucket is one file, not one from every task.
        s.records.write(new.repartition(s.records.bucket_of(new)), batch_id)
        rejects = kw.rejects.select(F.lit("keywords").alias("kind"), "*").unionByName(
            uri.rejects.select(F.lit("uris").alias("kind"), "*"))
        s.rejects.write(rejects.dropDuplicates(key), batch_id)
        if not s.records.has(batch_id):
            return  # without new records, no flag changes
        added = s.records.batch(batch_id)
        touched = added.select("doc_id").distinct()
        mine = s.records.rows(buckets=s.records.buckets(added)).join(touched, "doc_id", "left_semi")
        postings = mine.where(F.col("kind") == "keywords").select("doc_id", F.col("value").alias("term"))
        locations = mine.where(F.col("kind") == "uris").select("doc_id", F.col("value").alias("url"))
        s.flags.write(search_flags(postings, locations), batch_id)


def start_export_stream(spark: SparkSession, keyword_landing: str, uri_landing: str, state_root: str,
                        checkpoint_dir: str, files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet export-line files landing in two folders."""
    def read(path: str, kind: str) -> DataFrame:
        stream = spark.readStream.schema(EXPORT_INPUT).option("maxFilesPerTrigger", files_per_batch).parquet(path)
        return stream.withColumn("kind", F.lit(kind))

    both = read(keyword_landing, "keywords").unionByName(read(uri_landing, "uris"))
    writer = both.writeStream.foreachBatch(ExportBatchUpdater(ExportState(spark, state_root))).option(
        "checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested_records(spark: SparkSession, state_root: str) -> DataFrame:
    """Postings and locations as ``kind, src_file, line_no, doc_id, value``."""
    return ExportState(spark, state_root).records.latest()


def current_flags(spark: SparkSession, state_root: str) -> DataFrame:
    """Per id: newest URL and flags."""
    return ExportState(spark, state_root).flags.latest()


def rejected_lines(spark: SparkSession, state_root: str) -> DataFrame:
    return ExportState(spark, state_root).rejects.latest()
