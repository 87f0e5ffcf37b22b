"""Readers of the tab-separated exports: keyword postings, revision URLs and a
stored document-frequency file.

Each export arrives as raw lines ``src_file, line_no, line``, either from a
table (``keyword_lines``, ``uri_lines``, ``stored_frequencies``) or from text
files, plain or gzip (:func:`read_export_files`). Fields are picked by
position after a split that follows Java's ``String.split``: a leading empty
field is kept and trailing empty fields are dropped. Malformed lines are not
dropped silently: the parsers return them as a rejects table.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.functions.tokenize import ASCII_SPACE_CHAR, NON_ASCII_SPACE_CHAR, NON_WORD_CHAR, WORD_CHAR, split_runs


class Parsed(NamedTuple):
    """Well-formed rows and the malformed lines set aside."""

    rows: DataFrame
    rejects: DataFrame


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of export files (gzip is read transparently).

    ``line_no`` is a key that grows in file order; the text reader does not
    number lines, and no per-file window is used, so a huge file still spreads
    over tasks.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("src_file"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )


def with_line_numbers(rows: DataFrame, raw: DataFrame) -> DataFrame:
    """``rows`` with the key ``line_no`` of :func:`read_export_files` replaced by the 1-based line number in the file.

    ``raw`` holds all lines of the files. Lines are counted by file and task; only
    these counts are added up in order.
    """
    task = F.shiftright("line_no", 33)
    counts = raw.groupBy("src_file", task.alias("_task")).agg(F.min("line_no").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("src_file").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("src_file", "_task", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_shift"))
    numbered = rows.withColumn("_task", task).join(starts, ["src_file", "_task"])
    return numbered.withColumn("line_no", F.col("line_no") + F.col("_shift")).select(*rows.columns)


def _split_two(raw: DataFrame, field_class: str, separator_class: str, first: str, second: str,
               on_malformed: str = "reject") -> Parsed:
    if on_malformed not in ("reject", "error"):
        raise ValueError(f"on_malformed must be 'reject' or 'error', not {on_malformed!r}")
    fields = raw.select("src_file", "line_no", "line", split_runs(F.col("line"), field_class, separator_class).alias("_f"))
    if on_malformed == "error":
        where = F.concat_ws(":", F.col("src_file"), F.col("line_no").cast("string"))
        fields = fields.where(F.when(F.size("_f") >= 2, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed export line (fewer than two fields) at "), where))))
    good = fields.where(F.size("_f") >= 2).select(
        "src_file",
        "line_no",
        F.get(F.col("_f"), 0).alias(first),
        F.get(F.col("_f"), 1).alias(second),
    )
    bad = fields.where(F.size("_f") < 2).select("src_file", "line_no", "line")
    return Parsed(good, bad)


def parse_keyword_lines(keyword_lines: DataFrame, on_malformed: str = "reject") -> Parsed:
    """Keyword postings ``src_file, line_no, doc_id, term``.

    Fields are split at runs of characters other than ASCII letters, digits,
    '_' and apostrophe, so ``12-3<TAB>fire`` gives id ``12`` and keyword ``3``.
    Later fields are ignored, no header is skipped, and a line with fewer than
    two fields is a reject, or fails the job with ``on_malformed='error'``.
    Repeated lines stay repeated rows.
    """
    return _split_two(keyword_lines, WORD_CHAR, NON_WORD_CHAR, "doc_id", "term", on_malformed)


def parse_uri_lines(uri_lines: DataFrame, on_malformed: str = "reject") -> Parsed:
    """Revision locations ``src_file, line_no, doc_id, url``.

    Fields are split at runs of ASCII white space; a line opening with white
    space therefore has the empty id. A line with fewer than two fields is a
    reject, or fails the job with ``on_malformed='error'``. An id may have
    several URLs.
    """
    return _split_two(uri_lines, NON_ASCII_SPACE_CHAR, ASCII_SPACE_CHAR, "doc_id", "url", on_malformed)


def parse_stored_frequencies(stored_lines: DataFrame) -> DataFrame:
    """Reload a stored document-frequency file as ``term, df``.

    Only lines that split into exactly two word fields count; the term may be
    empty (``<TAB>57``). When a term is listed more than once, the line with
    the greatest ``line_no`` wins. A counted line whose count is not a decimal
    integer, or is zero, fails the job, as scoring against it would.
    """
    fields = stored_lines.select("src_file", "line_no", split_runs(F.col("line"), WORD_CHAR, NON_WORD_CHAR).alias("_f"))
    counted = fields.where(F.size("_f") == 2)
    raw_df = F.get(F.col("_f"), 1)
    value = F.when(raw_df.rlike("^[0-9]+$"), raw_df.try_cast("bigint"))
    # A filter, unlike a column, is evaluated whichever columns are read later.
    checked = F.when(value > 0, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("stored frequency is not a positive integer: "), F.coalesce(raw_df, F.lit("")))).cast("boolean"))
    rows = counted.where(checked).select(
        F.get(F.col("_f"), 0).alias("term"),
        value.alias("df"),
        F.struct("line_no", "src_file").alias("_at"),
    )
    return rows.groupBy("term").agg(F.max_by("df", "_at").alias("df"))


def read_stored_frequencies(spark: SparkSession, path: str) -> DataFrame:
    """A stored ``term<TAB>df`` file or folder (plain or gzip) as ``term, df``."""
    return parse_stored_frequencies(read_export_files(spark, path))
