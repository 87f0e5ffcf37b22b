"""Text sinks: headerless, unquoted, tab-separated output.

Values are written as text, not through the CSV writer, which would quote
empty strings and escape quotes. Doubles print as Java prints them
(``0.0``, ``1.3862943611198906``, ``1.0E-4``), which is what Spark's cast of
a double to string gives. A sink fails when its folder already exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tab_line(*cols: Column) -> Column:
    """Columns as text joined by tabs; NULL prints as an empty field."""
    return F.concat_ws("\t", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def write_lines(lines: DataFrame, path: str, order_by: list[Column] | None = None) -> None:
    """Write one text line per row of the single column ``line``.

    With ``order_by``, rows are range-partitioned and sorted first, so the
    part files, read in name order, hold the lines in that order. The write
    fails if ``path`` exists.
    """
    frame = lines
    if order_by:
        frame = frame.orderBy(*order_by)
    frame.select(F.col("line").cast("string")).write.mode("errorifexists").text(path)


def write_tsv(df: DataFrame, path: str, columns: list[str], order_by: list[Column] | None = None) -> None:
    """Write ``columns`` of ``df`` as tab-separated text lines."""
    lines = df.select(*[F.col(c) for c in columns], tab_line(*[F.col(c) for c in columns]).alias("line"))
    write_lines(lines, path, order_by)
