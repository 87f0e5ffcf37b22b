"""What each revision of an article changed in its keywords."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def article_title(url: Column) -> Column:
    """The article a URL names: its first ``title=`` or, without one, what follows its first ``/wiki/``."""
    return F.when(url.contains("title="), F.regexp_extract(url, "title=([^&?#]*)", 1)).otherwise(
        F.regexp_extract(url, "/wiki/([^&?#]*)", 1))


def keyword_history(postings: DataFrame, locations: DataFrame, with_sequence: Callable[..., DataFrame]) -> DataFrame:
    """``title, doc_id, previous_id, n_keywords, gained, lost`` for every revision of every article.

    Takes ``doc_id, term`` and ``doc_id, url``. Revisions follow each other by the
    number in their id, of any length, then by its text. Ids that are not numbers and
    URLs without a title are left out; a revision without postings has no keywords.

    ``with_sequence(rows, order)`` numbers all revisions in one order as ``seq``, and each
    looks up the number before its own. So an article with very many revisions is
    shared out over tasks, which a window over each article would not do.
    """
    digits = F.regexp_replace("doc_id", "^0+", "")
    named = locations.where(F.col("doc_id").rlike("\\A[0-9]+\\z")).select(article_title(F.col("url")).alias("title"), "doc_id")
    revisions = named.where("title <> ''").distinct().withColumns({"size": F.length(digits), "digits": digits})
    numbered = with_sequence(revisions, [F.col(c) for c in ("title", "size", "digits", "doc_id")]).select("seq", "title", "doc_id")
    before = numbered.select((F.col("seq") + 1).alias("seq"), "title", F.col("doc_id").alias("previous_id"))

    keywords = postings.groupBy("doc_id").agg(F.array_sort(F.collect_set("term")).alias("now"))
    rows = numbered.join(before, ["seq", "title"], "left").join(keywords, "doc_id", "left")
    rows = rows.join(keywords.withColumnsRenamed({"doc_id": "previous_id", "now": "then"}), "previous_id", "left")
    none = F.array().cast("array<string>")
    now, then = F.coalesce("now", none), F.coalesce("then", none)
    return rows.select("title", "doc_id", "previous_id", F.size(now).cast("bigint").alias("n_keywords"),
                       F.array_except(now, then).alias("gained"), F.array_except(then, now).alias("lost"))
