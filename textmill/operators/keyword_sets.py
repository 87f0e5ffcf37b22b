"""Sets of keywords that many revisions carry together.

Only keywords that are frequent by themselves can be in a frequent set. If a set
must be found in one revision out of fifty, there are at most fifty times as many
such keywords as a revision has on average. Revisions are cut down to them before
their keywords are gathered, so one with a very long list stays short and still
counts in full. Spark's parallel FP-growth then grows the sets.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.session import checkpointed


def frequent_keyword_sets(postings: DataFrame, one_in: int = 50, least: int = 10) -> DataFrame:
    """``keywords, n_keywords, n_revisions, share, lift`` for every frequent set of two or more keywords.

    ``postings`` has ``doc_id, term``, repeated or not. A set is frequent if one
    revision out of ``one_in``, and ``least`` revisions at all, carry all of it.
    ``lift`` is its share of the revisions over the product of its members'.
    """
    postings = checkpointed(postings.select("doc_id", "term").distinct())
    n = postings.select("doc_id").distinct().count()
    needed = max(least, -(-n // one_in))
    single = checkpointed(postings.groupBy("term").agg(F.count(F.lit(1)).alias("n_term")).where(F.col("n_term") >= needed))
    revisions = checkpointed(postings.join(single, "term", "left_semi").groupBy("doc_id").agg(F.collect_list("term").alias("items")).where(F.size("items") > 1))
    n_candidates = revisions.count()
    # Half a revision less keeps rounding from asking for one more than needed.
    support = min(1.0, (needed - 0.5) / max(1, n_candidates))
    found = FPGrowth(itemsCol="items", minSupport=support, numPartitions=int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))).fit(revisions).freqItemsets
    sets = found.where((F.size("items") > 1) & (F.col("freq") >= needed)).select(F.array_sort("items").alias("items"), F.col("freq").alias("n_revisions"))
    members = sets.select("items", "n_revisions", F.explode("items").alias("term")).join(single, "term")
    chance = members.groupBy("items", "n_revisions").agg(F.product(F.col("n_term") / F.lit(n)).alias("chance"))
    share = F.col("n_revisions") / F.lit(n)
    return chance.select(F.array_join("items", " ").alias("keywords"), F.size("items").alias("n_keywords"), "n_revisions",
                         share.alias("share"), (share / F.col("chance")).alias("lift"))
