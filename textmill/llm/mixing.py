"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, run through up to
three times. A document's virtual finish time is the number of words its
source has sent up to its end, divided by the source's target. Serving all
queues by finish time gives every source words in proportion to its target at
any point of the order, and the order is cut at the total budget.

Defined results: a NULL text has no words and is never taken; NULL is a source
of its own, last in order; repeated rows queue one by one; an empty table gives
an empty table; the shuffle is a hash of the id, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.llm.running import running_totals

MAX_PASSES = 3
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], max_passes: int = MAX_PASSES) -> DataFrame:
    """Words wanted of each source: ``source, source_size, target``.

    ``sizes`` has ``source, size``. Sources in order take ``weights`` in turn
    and share the total size by weight. No target exceeds ``max_passes`` times
    its source; the excess is shared by weight among the rest. Sources that
    fill up first come first in ``ratio`` order, so one pass over the table of
    sources (one row each) settles who is capped.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights))
    limit = (max_passes * F.col("source_size")).cast("double")
    everyone = Window.partitionBy(F.lit(1))
    fuller = everyone.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = sources.withColumn("weight", weight).withColumns({"limit": limit, "ratio": limit / F.col("weight")})
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(fuller), F.lit(0.0))
    open_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    ranked = ranked.withColumn("level", left / open_weight)
    ranked = ranked.withColumn("capped", F.col("ratio") <= F.col("level"))
    level = F.max(F.when(~F.col("capped"), F.struct(-F.col("ratio"), F.col("level")))).over(everyone)["level"]
    return ranked.withColumn("open_level", level).select(
        "source", "source_size", F.when(F.col("capped"), F.col("limit")).otherwise(F.col("open_level") * F.col("weight")).alias("target"))


def fair_queue(docs: DataFrame, weights: Sequence[float], seed: int = 0) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``source, size`` and a key).

    Adds ``source_size, target, copies``. Columns besides ``source`` and
    ``size`` identify the row and fix its place in the shuffle.
    """
    key = [c for c in docs.columns if c not in ("source", "size")]
    shuffled = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    queued = running_totals(docs, [F.col("source").asc_nulls_last(), shuffled, *[F.col(c) for c in key]], _sent="size")
    heads = queued.groupBy("source").agg(F.min("_sent").alias("_head"))
    targets = source_targets(queued, weights).withColumnRenamed("source", "_source")
    targets = targets.join(heads, F.col("_source").eqNullSafe(F.col("source"))).drop("source")
    known = queued.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    sent = F.col("_sent") - F.col("_head") + F.col("size")
    passes = known.withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1))))
    passes = passes.withColumn("_finish", F.when(F.col("target") > 0, (F.col("_pass") * F.col("source_size") + sent) / F.col("target")))
    budget = docs.agg(F.sum("size")).first()[0] or 0
    served = running_totals(passes.withColumnRenamed("_at", "_row").drop("_sent", "_head"),
                            [F.col("_finish").asc_nulls_last(), F.col("_row"), F.col("_pass")], _before="size")
    taken = (F.col("size") > 0) & (F.col("_before") + F.col("size") <= budget)
    return served.groupBy("_row", *docs.columns, "source_size", "target").agg(F.count_if(taken).alias("copies")).drop("_row")


def mix_report(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), id_col: str = "doc_id",
               text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Words the mix takes of each document: ``doc_id, size, source_size, target, taken``."""
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), words(F.col(text_col)).alias("size"))
    mixed = fair_queue(sized, weights)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of the mix: each row of ``docs`` as often as it is taken, columns unchanged.

    Equal rows are queued one by one and then drawn from one of them.
    """
    columns = docs.columns
    key = F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns])), 256)
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"), key.alias("_key"))
    sized = docs.select(key.alias("_key"), F.col(source_col).alias("source"), words(F.col(text_col)).alias("size"))
    copies = fair_queue(sized, weights).groupBy("_key").agg(F.sum("copies").alias("_copies")).where("_copies > 0")
    drawn = keyed.dropDuplicates(["_key"]).join(copies, "_key")
    return drawn.select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_row.*")


def words(text: Column) -> Column:
    """Runs of anything but ASCII white space; none in NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")
