"""Tokens, stems, term frequency, document frequency and TF-IDF.

The plan every term job shares:

1. explode the word tokens of each corpus line;
2. count ``(doc_id, token)`` with a partial (map-side) aggregate, so a hot
   document or a common word never travels as one row per occurrence;
3. stem the *distinct* tokens once (:func:`stem_vocabulary`) and join the
   stems back on ``token``; AQE turns that join into a broadcast when the
   vocabulary is small and keeps a skew-split sort-merge join when it is not;
4. sum the counts per ``(doc_id, term)``.

Document frequency is then a plain count of ``(doc_id, term)`` rows per term,
which needs no distinct aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.functions.porter import stem_column
from textmill.functions.tokenize import class_tokens, word_tokens
from textmill.session import parallelism, splittable

LINE_KEY = ["doc_id", "file_path", "line_offset"]


def tokenize_words(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """One row per word token: ``doc_id, file_path, line_offset, pos, token``."""
    return lines.select(*LINE_KEY, F.posexplode(word_tokens(F.col("line"), keep_empty)).alias("pos", "token"))


def tokenize_classes(lines: DataFrame) -> DataFrame:
    """One row per class token: ``doc_id, file_path, line_offset, pos, token``."""
    return lines.select(*LINE_KEY, F.posexplode(class_tokens(F.col("line"))).alias("pos", "token"))


def word_token_counts(lines: DataFrame, keep_empty: bool = True, by: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Occurrences per group and word token: ``*by, token, n`` (by document by default)."""
    tokens = lines.select(*by, F.explode(word_tokens(F.col("line"), keep_empty)).alias("token"))
    return tokens.groupBy(*by, "token").agg(F.count(F.lit(1)).alias("n"))


def token_totals(token_counts: DataFrame) -> DataFrame:
    """Per token: occurrences and documents, ``token, n, n_docs``, from ``doc_id, token, n``.

    Counting documents needs the per-document aggregate below, so the
    optimizer cannot fold the two levels into one; a plan that also uses
    ``token_counts`` directly then reuses its exchange instead of tokenizing
    the corpus a second time.
    """
    return token_counts.groupBy("token").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_docs"))


def stem_vocabulary(token_counts: DataFrame) -> DataFrame:
    """Porter stem of every distinct token of ``doc_id, token, n``: ``token, term``.

    The stem is a chain of projections over the distinct tokens. The final
    ``explode(array(...))`` is a barrier that stops the optimizer from
    copying that chain into filters or join conditions placed on ``term``
    further up.
    """
    totals = token_totals(token_counts)
    # Reading both totals keeps them (and so the per-document aggregate)
    # from being pruned away, which lets the exchange below be shared.
    vocabulary = totals.where((F.col("n") > 0) & (F.col("n_docs") > 0)).select("token")
    # Stemming costs tens of microseconds a word; an explicit partition count
    # (which adaptive execution keeps) spreads it over every core even when
    # the vocabulary is a few megabytes.
    vocabulary = vocabulary.repartition(parallelism(token_counts.sparkSession))
    stemmed = stem_column(vocabulary, "token", "_stem")
    return stemmed.select("token", F.explode(F.array("_stem")).alias("term"))


def term_counts_from_tokens(token_counts: DataFrame) -> DataFrame:
    """``doc_id, term, tf`` from ``doc_id, token, n`` via the stem vocabulary."""
    stems = stem_vocabulary(token_counts)
    return token_counts.join(stems, "token").groupBy("doc_id", "term").agg(F.sum("n").alias("tf"))


def term_frequency(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Occurrences of each stemmed term in each document: ``doc_id, term, tf``.

    With ``keep_empty`` the empty word token (see the tokenizer) is a term.
    The sum of ``tf`` equals the number of word tokens.
    """
    return term_counts_from_tokens(word_token_counts(lines, keep_empty))


def document_frequency(tf: DataFrame) -> DataFrame:
    """Distinct documents per term, from a term-frequency table: ``term, df``.

    Every row has ``tf >= 1``, so counting rows with ``tf > 0`` counts them
    all; reading ``tf`` keeps the term-frequency aggregate in this branch
    identical to the one scores use, so a plan joining the two computes it
    once and reuses its exchange instead of tokenizing the corpus again.
    """
    return tf.groupBy("term").agg(F.count_if(F.col("tf") > 0).alias("df"))


def idf_weight(df: Column, idf: str = "integer") -> Column:
    """Inverse document frequency ``ln(1 + 1/df)``.

    ``idf='integer'`` divides integers (the stored-file scoring rule), so the
    weight is ``ln 2`` for a term in one document and ``0.0`` otherwise;
    ``idf='real'`` uses real division.
    """
    if idf == "integer":
        return F.log(F.lit(1.0) + F.floor(F.lit(1.0) / df))
    if idf == "real":
        return F.log(F.lit(1.0) + F.lit(1.0) / df)
    raise ValueError(f"idf must be 'integer' or 'real', not {idf!r}")


def attach_document_frequency(tf: DataFrame, dfs: DataFrame, on_missing: str = "error") -> DataFrame:
    """Join ``term, df`` to ``doc_id, term, tf``.

    ``on_missing='error'`` fails the job when a term has no frequency;
    ``'drop'`` leaves such pairs out. Frequencies must be positive (a zero
    would divide by zero), which :func:`parse_stored_frequencies` enforces.
    """
    if on_missing == "drop":
        return tf.join(splittable(dfs), "term", "inner")
    if on_missing != "error":
        raise ValueError(f"on_missing must be 'error' or 'drop', not {on_missing!r}")
    joined = tf.join(splittable(dfs), "term", "left")
    checked = F.when(
        F.col("df").isNull(),
        F.raise_error(F.concat(F.lit("no document frequency for term: "), F.col("term"))),
    ).otherwise(F.col("df"))
    return joined.select("doc_id", "term", "tf", checked.cast("bigint").alias("df"))


def tfidf_score(tf_df: DataFrame, idf: str = "integer") -> DataFrame:
    """Add ``score = tf * idf_weight(df)`` to ``doc_id, term, tf, df``."""
    return tf_df.withColumn("score", F.col("tf") * idf_weight(F.col("df"), idf))


def tfidf(lines: DataFrame, idf: str = "real", keep_empty: bool = True) -> DataFrame:
    """``doc_id, term, tf, df, score`` with document frequency from the same corpus."""
    tf = term_frequency(lines, keep_empty)
    scored = tfidf_score(tf.join(splittable(document_frequency(tf)), "term"), idf)
    return scored.select("doc_id", "term", "tf", "df", "score")


def tfidf_of_blocks(lines: DataFrame, stems: DataFrame, idf: str = "real", keep_empty: bool = True) -> DataFrame:
    """The result of :func:`tfidf` for ``block, doc_id, line`` dealt out by ``block``, with less data exchanged.

    ``stems`` has the ``token, term`` of every word. All lines of a document are
    in one block, so its words are counted where the lines are. Each term of a
    block is then dealt out once: its documents are scored where they are
    counted, and only the number of them is exchanged.
    """
    counts = word_token_counts(lines, keep_empty, ("block", "doc_id"))
    termed = counts.join(stems, "token").select("block", "term", "doc_id", "n").repartition("term", "block")
    tf = termed.groupBy("term", "block", "doc_id").agg(F.sum("n").alias("tf"))
    in_block = tf.groupBy("term", "block").agg(F.count_if(F.col("tf") > 0).alias("n"))
    dfs = in_block.select("term", "block", F.sum("n").over(Window.partitionBy("term")).alias("df"))
    return tfidf_score(tf.join(dfs, ["term", "block"]), idf).select("doc_id", "term", "tf", "df", "score")
