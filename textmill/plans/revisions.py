"""Revision jobs over the keyword and URL exports: parsing, search and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators import search as S
from textmill.session import read_table
from textmill.sources import exports
from textmill.sources.exports import parse_keyword_lines, parse_uri_lines


def postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed keyword postings ``src_file, line_no, doc_id, term``."""
    return parse_keyword_lines(read_table(spark, tables_dir, "keyword_lines")).rows


def locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed revision locations ``src_file, line_no, doc_id, url``."""
    return parse_uri_lines(read_table(spark, tables_dir, "uri_lines")).rows


def parse_keyword_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword export as postings; malformed lines are in ``parse_keyword_lines(...).rejects``."""
    return postings(spark, tables_dir)


def parse_revision_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The URL export as locations; malformed lines are in ``parse_uri_lines(...).rejects``."""
    return locations(spark, tables_dir)


def keyword_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed keyword-export lines (fewer than two fields): ``src_file, line_no, line``."""
    return parse_keyword_lines(read_table(spark, tables_dir, "keyword_lines")).rejects


def uri_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed URL-export lines (fewer than two fields): ``src_file, line_no, line``."""
    return parse_uri_lines(read_table(spark, tables_dir, "uri_lines")).rejects


def parse_stored_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored document-frequency file as ``term, df``."""
    return exports.parse_stored_frequencies(read_table(spark, tables_dir, "stored_frequencies"))


def search_all_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every id with whether it has all four query keywords."""
    return S.match_all(postings(spark, tables_dir), locations(spark, tables_dir))


def search_any_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every id with whether it has at least one of the query keywords."""
    return S.match_any(postings(spark, tables_dir), locations(spark, tables_dir))


def search_only_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every id with whether it has 'reinforc' and none of the other three keywords."""
    return S.match_only(postings(spark, tables_dir), locations(spark, tables_dir))


def search_passthrough(spark: SparkSession, tables_dir: str, query_number: int = 0) -> DataFrame:
    """The search job for a query number other than 1 to 3: every parsed record."""
    return S.run_search(query_number, postings(spark, tables_dir), locations(spark, tables_dir))


def search_flags_combined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three flags, the query-term count and the URL (NULL if none) per id."""
    return S.search_flags(postings(spark, tables_dir), locations(spark, tables_dir))


def keyword_revision_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword: distinct ids and lines carrying it."""
    per_id = postings(spark, tables_dir).groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("c"))
    return per_id.groupBy("term").agg(F.count(F.lit(1)).alias("n_ids"), F.sum("c").cast("bigint").alias("n_lines"))


def revisions_without_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids with keywords and no URL line, with their distinct keyword count."""
    kw = postings(spark, tables_dir).select("doc_id", "term").distinct().groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_keywords")
    )
    return kw.join(locations(spark, tables_dir).select("doc_id"), "doc_id", "left_anti")


def urls_without_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids with a URL and no keyword posting: ``doc_id, url, n_urls``."""
    per_url = locations(spark, tables_dir).select("doc_id", "url").distinct()
    per_id = per_url.groupBy("doc_id").agg(F.max("url").alias("url"), F.count(F.lit(1)).alias("n_urls"))
    return per_id.join(postings(spark, tables_dir).select("doc_id"), "doc_id", "left_anti")


def conflicting_revision_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids with two or more distinct URLs: ``doc_id, n_urls, urls, chosen``."""
    per_url = locations(spark, tables_dir).select("doc_id", "url").distinct()
    per_id = per_url.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_urls"), F.array_sort(F.collect_list("url")).alias("urls"), F.max("url").alias("chosen")
    )
    return per_id.where(F.col("n_urls") >= 2)


def host_match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL host: ids, ids with any query keyword, ids with all four."""
    flags = S.search_flags(postings(spark, tables_dir), locations(spark, tables_dir)).where(F.col("url").isNotNull())
    return flags.groupBy(S.url_host(F.col("url")).alias("host")).agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.sum(F.col("has_any").cast("bigint")).alias("n_any"),
        F.sum(F.col("has_all").cast("bigint")).alias("n_all"),
    )


def _file_quality(raw: DataFrame, parsed, kind: str) -> DataFrame:
    per_text = raw.groupBy("src_file", "line").agg(F.count(F.lit(1)).alias("c"))
    lines = per_text.groupBy("src_file").agg(
        F.sum("c").cast("bigint").alias("n_lines"), F.count(F.lit(1)).alias("n_texts")
    )
    bad = parsed.rejects.groupBy("src_file").agg(F.count(F.lit(1)).alias("n_malformed"))
    ids = parsed.rows.select("src_file", "doc_id").distinct().groupBy("src_file").agg(F.count(F.lit(1)).alias("n_ids"))
    out = lines.join(bad, "src_file", "left").join(ids, "src_file", "left")
    return out.select(
        F.lit(kind).alias("kind"),
        "src_file",
        "n_lines",
        F.coalesce(F.col("n_malformed"), F.lit(0)).cast("bigint").alias("n_malformed"),
        (F.col("n_lines") - F.col("n_texts")).cast("bigint").alias("n_repeated"),
        F.coalesce(F.col("n_ids"), F.lit(0)).cast("bigint").alias("n_ids"),
    )


def export_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw export file: lines, malformed lines, repeated lines and distinct ids."""
    kw = read_table(spark, tables_dir, "keyword_lines")
    uri = read_table(spark, tables_dir, "uri_lines")
    return _file_quality(kw, parse_keyword_lines(kw), "keywords").unionByName(
        _file_quality(uri, parse_uri_lines(uri), "uris")
    )


def revision_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per id: sorted distinct keywords and URLs, keyword lines, any-keyword flag."""
    kw = postings(spark, tables_dir).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("term")).alias("keywords"),
        F.count(F.lit(1)).alias("n_keyword_lines"),
        F.max(F.col("term").isin(*S.QUERY_TERMS)).alias("has_any"),
    )
    urls = locations(spark, tables_dir).groupBy("doc_id").agg(F.array_sort(F.collect_set("url")).alias("urls"))
    both = kw.join(urls, "doc_id", "full_outer")
    empty = F.array().cast("array<string>")
    return both.select(
        "doc_id",
        F.coalesce(F.col("keywords"), empty).alias("keywords"),
        F.coalesce(F.col("urls"), empty).alias("urls"),
        F.coalesce(F.col("n_keyword_lines"), F.lit(0)).cast("bigint").alias("n_keyword_lines"),
        F.coalesce(F.col("has_any"), F.lit(False)).alias("has_any"),
    )
