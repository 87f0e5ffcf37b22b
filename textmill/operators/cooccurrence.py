"""Terms that share many documents.

A pair of terms is counted in the documents of its rarer term. A term in more than
``sample`` documents is represented by those of its documents with the smallest
hashes, about ``sample`` of them, and its counts are scaled up. All terms use the
same hash, so the work for one document falls as its terms get more frequent.

The rarer terms are dealt into blocks, and a document goes to every block that it has
a drawn term of. A block counts its pairs in memory and reports only those that
matter, so what is exchanged are the documents' terms, not their pairs.

Counts are exact where the rarer term has at most ``sample`` documents. Otherwise
the standard error of an estimate n is sqrt(n * df / sample), with df the number of
documents of the rarer term: 2% for terms that share half of 5,000,000 documents,
at the default.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.operators.terms import document_frequency
from textmill.session import checkpointed, parallelism

#: Counts that a block holds.
HELD_PAIRS = 50_000_000
#: Counts looked through, or terms sent on, at a time.
PIECE = 2_000_000


def block_starts(ids: DataFrame, n: int, sample: int) -> np.ndarray:
    """First terms of blocks of about equal work, and the end; ``ids`` numbers ``n`` terms from 1."""
    step = max(1, min(n // 4096, HELD_PAIRS // n))
    parts = ids.groupBy(F.floor((F.col("seq") - 1) / step).alias("part")).agg(F.sum(F.least("df", F.lit(sample))).alias("work")).orderBy("part").collect()
    most = sum(p["work"] for p in parts) / (3 * parallelism(ids.sparkSession))
    starts, work = [1], 0
    for p in parts:
        first = p["part"] * step + 1
        if first > starts[-1] and (work + p["work"] > most or (first + step - starts[-1]) * (n + 1 - starts[-1]) > HELD_PAIRS):
            starts.append(first)
            work = 0
        work += p["work"]
    return np.array([*starts, n + 1])


def by_block(documents: DataFrame, starts: np.ndarray) -> DataFrame:
    """``block, terms, places``: a document's terms from the block's first on, and where its drawn terms of the block stand."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for terms, drawn in zip(batch["terms"], batch["drawn"]):
                terms, drawn = terms.values.to_numpy(), np.flatnonzero(drawn.values.to_numpy(zero_copy_only=False))
                blocks = np.searchsorted(starts, terms[drawn], "right") - 1
                for block in np.unique(blocks):
                    first = np.searchsorted(terms, starts[block])
                    rows.append((block, terms[first:], (drawn[blocks == block] - first).astype(np.int32)))
                    size += len(rows[-1][1])
                    if size > PIECE:
                        yield dealt(rows)
                        rows, size = [], 0
        if rows:
            yield dealt(rows)

    def dealt(rows: list[tuple]) -> pa.RecordBatch:
        block, terms, places = zip(*rows)
        return pa.record_batch({"block": pa.array(block, pa.int32()), "terms": pa.array(terms, pa.list_(pa.int32())), "places": pa.array(places, pa.list_(pa.int32()))})

    return documents.mapInArrow(deal, "block int, terms array<int>, places array<int>")


def count_pairs(dealt: DataFrame, starts: np.ndarray, least: int, exact: int) -> DataFrame:
    """``seq_rare, seq_common, n`` of each block's pairs; up to the term ``exact``, only those that ``least`` documents share."""
    def report(block: int, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        step = max(1, PIECE // counts.shape[1])
        for first in range(0, len(counts), step):
            part = counts[first : first + step]
            needed = np.where(starts[block] + first + np.arange(len(part)) <= exact, least, 1)
            rare, common = np.nonzero(part >= needed[:, None])
            yield pa.record_batch({"seq_rare": rare + first + starts[block], "seq_common": common + starts[block], "n": part[rare, common].astype(np.int64)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts = None, None
        for batch in batches:
            for block, terms, places in zip(batch["block"].to_pylist(), batch["terms"], batch["places"]):
                if block != current:
                    if current is not None:
                        yield from report(current, counts)
                    current, counts = block, None
                    counts = np.zeros((starts[block + 1] - starts[block], starts[-1] - starts[block]), np.int32)
                terms = terms.values.to_numpy() - starts[block]
                for place in places.values.to_numpy():
                    counts[terms[place]][terms[place + 1 :]] += 1
        if current is not None:
            yield from report(current, counts)

    together = dealt.repartition(len(starts) - 1, "block").sortWithinPartitions("block")
    return together.mapInArrow(count, "seq_rare bigint, seq_common bigint, n bigint")


def cooccurring_terms(tf: DataFrame, numbered, least: int = 20, sample: int = 50_000) -> DataFrame:
    """``term_a, term_b, n_docs, jaccard`` for the pairs of terms that share ``least`` documents or more.

    ``tf`` has one row for each ``doc_id, term``. ``numbered(rows, order_by)`` adds
    the position of each row, ``seq``, in a global order.
    """
    tf = checkpointed(tf.select("doc_id", "term", "tf"))
    frequent = document_frequency(tf).where(F.col("df") >= least)
    ids = checkpointed(numbered(frequent, [F.col("df"), F.col("term")]))
    n, exact = ids.agg(F.count(F.lit(1)), F.coalesce(F.max(F.when(F.col("df") <= sample, F.col("seq"))), F.lit(0))).first()
    starts = block_starts(ids, n, sample) if n else np.array([1, 1])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) * F.col("df") < sample * (1 << 30)
    # A block has a count for every term, so the terms fit in memory.
    entries = tf.join(F.broadcast(ids), "term").select("doc_id", F.struct(F.col("seq").cast("int").alias("seq"), drawn.alias("drawn")).alias("t"))
    documents = entries.groupBy("doc_id").agg(F.array_sort(F.collect_list("t")).alias("t")).select(F.col("t.seq").alias("terms"), F.col("t.drawn").alias("drawn"))
    pairs = count_pairs(by_block(documents, starts), starts, least, exact)

    rare, common = (ids.select(F.col("seq").alias(f"seq_{k}"), F.col("term").alias(k), F.col("df").alias(f"df_{k}")) for k in ("rare", "common"))
    named = pairs.join(F.broadcast(rare), "seq_rare").join(F.broadcast(common), "seq_common")
    scaled = F.least(F.round(F.col("n") * F.greatest(F.lit(1.0), F.col("df_rare") / sample)).cast("bigint"), F.col("df_rare"))
    return named.withColumn("n_docs", scaled).where(F.col("n_docs") >= least).select(
        F.least("rare", "common").alias("term_a"), F.greatest("rare", "common").alias("term_b"), "n_docs",
        (F.col("n_docs") / (F.col("df_rare") + F.col("df_common") - F.col("n_docs"))).alias("jaccard"))
