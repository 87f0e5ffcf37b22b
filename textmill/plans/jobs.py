"""Jobs that write what they compute.

Each job computes its rows once, writes them and returns them. Text folders are
headerless, unquoted and tab-separated; tables are Parquet. A job fails when an
output folder already exists. An output without a path goes to a new folder
under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators import search as S
from textmill.operators.tagging import skipped_sentences
from textmill.operators.terms import term_frequency
from textmill.plans import corpus as C
from textmill.plans import exports as E
from textmill.plans import revisions as R
from textmill.plans import tagging as G
from textmill.session import checkpointed, read_table, scratch_path
from textmill.sources.exports import Parsed, parse_keyword_lines, parse_uri_lines
from textmill.sources.sinks import tab_line, write_lines


def write_text(rows: DataFrame, out: str | None, columns: list[str], order_by: list[str] | None = None) -> DataFrame:
    """Write ``columns`` of ``rows`` as text lines in ``order_by`` order, and return ``rows``."""
    rows, order_by = checkpointed(rows), order_by or []
    lines = rows.select(*order_by, tab_line(*[F.col(c) for c in columns]).alias("line"))
    write_lines(lines, out or scratch_path(rows.sparkSession, "text"), [F.col(c) for c in order_by])
    return rows


def write_table(rows: DataFrame, out: str | None) -> DataFrame:
    """Write ``rows`` as a Parquet table and return the table."""
    out = out or scratch_path(rows.sparkSession, "table")
    rows.write.mode("errorifexists").parquet(out)
    return rows.sparkSession.read.parquet(out)


# Tables


def write_corpus_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The clean line table."""
    return write_table(C.read_corpus_lines(spark, tables_dir), out)


def write_term_frequencies(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Occurrences of each stemmed term in each document."""
    return write_table(C.term_frequency_table(spark, tables_dir), out)


def write_inverted_index(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each term with its documents."""
    return write_table(C.inverted_index(spark, tables_dir), out)


def write_stored_frequencies(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The stored frequency file as a table of ``term, df``."""
    return write_table(C.stored_frequencies(spark, tables_dir), out)


def write_keyword_postings(spark: SparkSession, tables_dir: str, out: str | None = None, rejects_out: str | None = None) -> DataFrame:
    """The keyword export as postings; malformed lines go to a table of their own."""
    parsed = parse_keyword_lines(read_table(spark, tables_dir, "keyword_lines"))
    write_table(parsed.rejects, rejects_out)
    return write_table(parsed.rows, out)


def write_revision_locations(spark: SparkSession, tables_dir: str, out: str | None = None, rejects_out: str | None = None) -> DataFrame:
    """The URL export as locations; malformed lines go to a table of their own."""
    parsed = parse_uri_lines(read_table(spark, tables_dir, "uri_lines"))
    write_table(parsed.rejects, rejects_out)
    return write_table(parsed.rows, out)


def write_revision_profiles(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One row per revision with its keywords, URLs and query flags."""
    return write_table(R.revision_profiles(spark, tables_dir), out)


def write_tag_lexicon(spark: SparkSession, tables_dir: str, lexicon_out: str | None = None, suffixes_out: str | None = None,
                      skipped_out: str | None = None) -> DataFrame:
    """Learned word and suffix rules, in the layouts the lexicon tagger reads.

    ``skipped_out`` gets the number of training sentences left out, by reason.
    """
    learned = checkpointed(G.learn_tag_lexicon(spark, tables_dir))
    for kind, key, out in (("token", "token", lexicon_out), ("suffix", "suffix", suffixes_out)):
        write_table(learned.where(F.col("kind") == kind).select(F.col("key").alias(key), "tag", "freq"), out)
    skipped = skipped_sentences(read_table(spark, tables_dir, "tagged_sentences")).where("split = 'train'")
    write_table(skipped.groupBy("reason").agg(F.count(F.lit(1)).alias("n_sentences")), skipped_out)
    return learned


# Counts and scores. ``model_dir`` holds a saved sentence tagger to use in place of the lexicon.


def write_noun_and_total_separately(spark: SparkSession, tables_dir: str, nouns_out: str | None = None, total_out: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Noun count to one folder and token total to another."""
    rows = checkpointed(G.noun_and_total_separately(spark, tables_dir, model_dir))
    for label, out in (("Noun", nouns_out), ("Total", total_out)):
        write_text(rows.where(F.col("label") == label), out, ["label", "n"])
    return rows


def write_noun_and_total(spark: SparkSession, tables_dir: str, out: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Both counts to one folder."""
    return write_text(G.noun_and_total(spark, tables_dir, model_dir), out, ["label", "n"], ["label"])


def write_noun_fraction(spark: SparkSession, tables_dir: str, out: str | None = None, model_dir: str | None = None) -> DataFrame:
    """The share of nouns among all tokens."""
    return write_text(G.noun_fraction(spark, tables_dir, model_dir), out, ["label", "fraction"])


def write_document_frequency(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The document-frequency file, in byte order of the terms."""
    return write_text(C.corpus_document_frequency(spark, tables_dir), out, ["term", "df"], ["term"])


def write_tfidf(spark: SparkSession, tables_dir: str, frequencies_out: str | None = None, scores_out: str | None = None) -> DataFrame:
    """Frequency file written, reloaded and used to score every document's terms."""
    rows = C.corpus_tfidf(spark, tables_dir, out_dir=frequencies_out)
    return write_text(rows, scores_out, ["doc_id", "term", "score"], ["term", "doc_id"])


def write_tfidf_stored_frequencies(spark: SparkSession, tables_dir: str, out: str | None = None, missing_out: str | None = None) -> DataFrame:
    """Scores against the stored file; corpus terms it lacks go to ``missing_out`` with their counts."""
    tf = checkpointed(term_frequency(C.lines(spark, tables_dir), keep_empty=True))
    missing = C.terms_missing_frequencies(spark, tables_dir, tf)
    write_text(missing, missing_out, ["term", "n_docs", "occurrences"], ["term"])
    return write_text(C.tfidf_stored_frequencies(spark, tables_dir, tf), out, ["doc_id", "term", "score"], ["term", "doc_id"])


# Keyword search


def write_search(spark: SparkSession, tables_dir: str, query_number: int, out: str | None = None, rejects_out: str | None = None) -> DataFrame:
    """Search 1 (all keywords), 2 (any) or 3 (one without the others); any other number writes every record.

    Malformed export lines go to ``rejects_out`` with their file and line number.
    """
    exports: dict[str, Parsed] = {
        "keywords": parse_keyword_lines(read_table(spark, tables_dir, "keyword_lines")),
        "uris": parse_uri_lines(read_table(spark, tables_dir, "uri_lines")),
    }
    keywords, uris = [parsed.rejects.select(F.lit(kind).alias("kind"), "*") for kind, parsed in exports.items()]
    write_table(keywords.unionByName(uris), rejects_out)
    found = S.run_search(query_number, exports["keywords"].rows, exports["uris"].rows)
    if query_number in (1, 2, 3):
        return write_text(found, out, ["url", "matched"], ["doc_id"])
    return write_text(found, out, ["doc_id", "value"])


def write_search_all(spark: SparkSession, tables_dir: str, out: str | None = None, rejects_out: str | None = None) -> DataFrame:
    """Which revisions have all query keywords."""
    return write_search(spark, tables_dir, 1, out, rejects_out)


def write_search_any(spark: SparkSession, tables_dir: str, out: str | None = None, rejects_out: str | None = None) -> DataFrame:
    """Which revisions have any query keyword."""
    return write_search(spark, tables_dir, 2, out, rejects_out)


def write_search_only(spark: SparkSession, tables_dir: str, out: str | None = None, rejects_out: str | None = None) -> DataFrame:
    """Which revisions have 'reinforc' and no other query keyword."""
    return write_search(spark, tables_dir, 3, out, rejects_out)


def write_search_records(spark: SparkSession, tables_dir: str, out: str | None = None, rejects_out: str | None = None) -> DataFrame:
    """Every parsed keyword and URL record."""
    return write_search(spark, tables_dir, 0, out, rejects_out)


# Numbered lines


def write_numbered(lines: DataFrame, out: str | None) -> DataFrame:
    """Write the text of ``seq, line`` in that order, and return both columns."""
    return write_text(lines, out, ["line"], ["seq"])


def write_noun_total_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Lines of the noun and token counts."""
    return write_numbered(E.noun_total_export_text(spark, tables_dir), out)


def write_document_frequency_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Lines of the document-frequency file."""
    return write_numbered(E.document_frequency_export_text(spark, tables_dir), out)


def write_tfidf_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Lines of the scores against the stored frequency file."""
    return write_numbered(E.tfidf_export_text(spark, tables_dir), out)


def write_search_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Lines of the any-keyword search."""
    return write_numbered(E.search_export_lines(spark, tables_dir), out)
