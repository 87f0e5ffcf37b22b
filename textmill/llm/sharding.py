"""Contiguous shards of nearly equal byte size.

Documents are put in one global order, running totals of their sizes are
taken from per-partition totals, and the order is cut at equal byte targets.
Each document goes where its midpoint falls, so a shard misses its target by
less than one document. Ordering by a hash of the text puts equal texts next
to each other, so at most one group of copies is divided at each cut.

Defined results: a NULL text has no bytes and counts as one; repeated rows each
get a place; an empty table gives an empty table; of other columns none is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.running import running_totals


def balanced_shards(rows: DataFrame, n_shards: int, size_col: str, order_by: list[Column]) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless in each shard) to ``rows``.

    ``size_col`` must be positive. All columns pass through a sort, so give it
    ids and sizes rather than whole texts where those are not needed.
    """
    placed = running_totals(rows.withColumn("_one", F.lit(1)), order_by, _start=size_col, _row="_one")
    total = placed.agg(F.sum(size_col)).first()[0] or 1
    middle = 2 * F.col("_start") + F.col(size_col)
    placed = placed.withColumn("shard", F.floor(middle * n_shards / (2 * total)).cast("int"))
    first = placed.groupBy("shard").agg(F.min("_row").alias("_first"))  # one row a shard
    return placed.join(F.broadcast(first), "shard").withColumn("slot", F.col("_row") - F.col("_first")).drop(
        "_start", "_row", "_one", "_first", "_at")


def shard_documents(docs: DataFrame, n_shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shard and slot of every document: ``doc_id, size, text_crc32, shard, slot``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("_hash"),
    )
    return balanced_shards(sized, n_shards, "size", [F.col("_hash"), F.col("doc_id")]).drop("_hash")
