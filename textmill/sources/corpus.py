"""Corpus sources: the clean line table every corpus job starts from.

A corpus is a folder of text files; a document is a file, identified by its
base name, so equal names in different folders are one document. Three ways
in, all giving ``doc_id, file_path, line_offset, line``:

* :func:`corpus_lines` cleans a table of lines as a line reader delivered
  them (``article_lines``): hidden files are skipped, re-delivered lines
  count once, a byte-order mark at offset 0 and one trailing CR are removed.
* :func:`read_corpus_folder` reads a folder of text files directly.
* :func:`lines_from_documents` splits a table of whole texts into lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.session import parallelism

# Blocks of documents for each task that reads them in blocks.
BLOCKS_PER_TASK = 4


def is_hidden(file_name: Column) -> Column:
    """Files a folder reader skips: names starting with '_' or '.'."""
    return file_name.startswith("_") | file_name.startswith(".")


def clean_line(line: Column, line_offset: Column) -> Column:
    """Drop a byte-order mark opening the file and one trailing CR."""
    no_bom = F.when(line_offset == 0, F.regexp_replace(line, "^\\x{FEFF}", "")).otherwise(line)
    return F.regexp_replace(no_bom, "\r\\z", "")


def corpus_lines(article_lines: DataFrame, extra_columns: tuple[str, ...] = (), dedupe: bool = True) -> DataFrame:
    """Clean line table from raw lines keyed by ``(file_path, line_offset)``.

    Rows equal in ``(file_path, line_offset)`` are whole copies of one line (a
    file delivered twice), so a distinct over the carried columns keeps one of
    each. That is a hash aggregate keyed by the line, so even a single huge
    document spreads over all tasks, and its partial aggregation drops copies
    before the shuffle. ``extra_columns`` (for example ``arrived_at``, equal
    on copies) are carried along.

    ``dedupe=False`` keeps the copies and saves that full shuffle of the
    corpus; it is exact for jobs that only ask whether a term occurs in a
    document (document frequency, vocabularies, presence search), since
    their ``(doc_id, token)`` aggregate absorbs repeated lines anyway.
    """
    keep = ["file_name", "file_path", "line_offset", "line", *extra_columns]
    visible = article_lines.where(~is_hidden(F.col("file_name"))).select(*keep)
    unique = visible.distinct() if dedupe else spread(visible)
    return unique.select(
        F.col("file_name").alias("doc_id"),
        "file_path",
        "line_offset",
        clean_line(F.col("line"), F.col("line_offset")).alias("line"),
        *extra_columns,
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a file or folder, blank lines included: ``line``."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_corpus_folder(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Corpus lines of a folder of text files.

    Spark's text reader already skips files whose names start with '_' or
    '.', drops a byte-order mark at the start of a file, ends lines at LF,
    CR LF or CR, and yields no row for an empty file. The document id is the
    file's base name, decoded from the URI form the file metadata carries
    ('a%20b.txt' is 'a b.txt'). The reader gives no byte offsets, so
    ``line_offset`` is a line key that is unique and grows in file order; no
    window over a file is needed, so one huge file still spreads over tasks.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    raw = reader.text(path)

    def decode(col: Column) -> Column:
        return F.url_decode(F.replace(col, F.lit("+"), F.lit("%2B")))

    return raw.select(
        decode(F.col("_metadata.file_name")).alias("doc_id"),
        decode(F.regexp_replace(F.col("_metadata.file_path"), "^file:", "")).alias("file_path"),
        F.monotonically_increasing_id().alias("line_offset"),
        F.col("value").alias("line"),
    )


def spread(df: DataFrame) -> DataFrame:
    """``df`` repartitioned when it has fewer partitions than the cluster has cores.

    A table stored as one large row group is read by a single task; without
    a shuffle before tokenizing, that task would do all of the work. Inputs
    that already split widely are left alone.
    """
    cores = parallelism(df.sparkSession)
    try:
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(cores) if splits < cores else df


def lines_from_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", in_blocks: bool = False) -> DataFrame:
    """Corpus lines of a table of whole texts.

    A NULL or empty text gives no line; other texts lose one final line ending
    and are split at CR LF, CR or LF. ``doc_id`` is the id as decimal text and
    ``line_offset`` the line's position in the text. ``in_blocks`` adds the column
    ``block``, a hash of the id, and deals the texts out by it, so that all rows of
    a document are in one task.
    """
    texts = documents.where(F.col(text_col).isNotNull() & (F.col(text_col) != ""))
    block = []
    if in_blocks:
        tasks = max(parallelism(documents.sparkSession), documents.rdd.getNumPartitions())
        # Never NULL, so that joins by block leave their inputs as they are, and equal inputs are worked out once.
        number = F.coalesce(F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(tasks * BLOCKS_PER_TASK)), F.lit(0))
        texts, block = texts.select(id_col, text_col, number.alias("block")).repartition(tasks, "block"), ["block"]
    else:
        texts = spread(texts)
    body = F.regexp_replace(F.col(text_col), "(?:\r\n|\r|\n)\\z", "")
    return texts.select(
        F.col(id_col).cast("string").alias("doc_id"),
        F.col(id_col).cast("string").alias("file_path"),
        *block,
        F.posexplode(F.split(body, "\r\n|\r|\n", -1)).alias("line_offset", "line"),
    ).select("doc_id", "file_path", F.col("line_offset").cast("bigint"), "line", *block)
