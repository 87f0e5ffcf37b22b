"""Corpus jobs over the article line table: tokens, stems, frequencies, scores.

Every function takes ``(spark, tables_dir)``, reads the Parquet tables it
needs from that folder and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.functions.porter import stem_column
from textmill.functions.tokenize import class_tokens, is_blank, word_tokens
from textmill.operators import positions
from textmill.operators import terms as T
from textmill.operators.search import ONLY_TERM, QUERY_TERMS
from textmill.session import checkpointed, parallelism, read_table, scratch_path, splittable
from textmill.sources.corpus import corpus_lines, is_hidden, lines_from_documents
from textmill.sources.exports import parse_stored_frequencies, read_stored_frequencies
from textmill.sources.sinks import tab_line, write_lines

# Free-text query of the ranked document search.
RANKED_QUERY = "infantry brigade reinforced fire"
# Documents returned by the ranked search.
RANKED_TOP = 20
# Terms per document in the top-terms report.
TOP_TERMS_PER_DOCUMENT = 10
# Tasks that count word pairs for each split that the line table is read in.
PAIR_TASKS_PER_SPLIT = 16


def lines(spark: SparkSession, tables_dir: str, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """The clean corpus line table of ``article_lines``."""
    return corpus_lines(read_table(spark, tables_dir, "article_lines"), extra_columns)


def presence_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean corpus lines with repeated deliveries kept, for jobs that only test presence."""
    return corpus_lines(read_table(spark, tables_dir, "article_lines"), dedupe=False)


def read_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean line table keyed by file and offset: ``doc_id, file_path, line_offset, line``."""
    return lines(spark, tables_dir)


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word token of every corpus line, with its position in the line."""
    return T.tokenize_words(lines(spark, tables_dir), keep_empty=True)


def tokenize_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every class token of every corpus line, with its position in the line."""
    return T.tokenize_classes(lines(spark, tables_dir))


def stem_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Porter stem of every distinct word token, the empty token included."""
    return T.stem_vocabulary(T.word_token_counts(presence_lines(spark, tables_dir)))


def term_frequency_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each stemmed term in each document: ``doc_id, term, tf``."""
    return T.term_frequency(lines(spark, tables_dir), keep_empty=True)


def corpus_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct documents containing each stemmed term, the empty term included."""
    return T.document_frequency(T.term_frequency(presence_lines(spark, tables_dir), keep_empty=True))


def document_frequency_nonempty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency per non-empty stemmed term."""
    return T.document_frequency(T.term_frequency(presence_lines(spark, tables_dir), keep_empty=False))


def tfidf_real_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, term, tf, df, score`` with ``score = tf * ln(1 + 1/df)``."""
    return T.tfidf(lines(spark, tables_dir), idf="real", keep_empty=True)


def stored_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored document-frequency file as ``term, df``."""
    return parse_stored_frequencies(read_table(spark, tables_dir, "stored_frequencies"))


def tfidf_stored_frequencies(spark: SparkSession, tables_dir: str, tf: DataFrame | None = None) -> DataFrame:
    """Integer-mode scores of corpus terms against the stored frequency file.

    Pairs whose term has no stored frequency are left out here; they are
    listed by :func:`terms_missing_frequencies`. ``tf`` is the corpus's
    term-frequency table, where the caller has it.
    """
    tf = tf or T.term_frequency(lines(spark, tables_dir), keep_empty=True)
    scored = T.tfidf_score(T.attach_document_frequency(tf, stored_frequencies(spark, tables_dir), "drop"), "integer")
    return scored.select("doc_id", "term", "score")


def terms_missing_frequencies(spark: SparkSession, tables_dir: str, tf: DataFrame | None = None) -> DataFrame:
    """Corpus terms absent from the stored frequency file: ``term, n_docs, occurrences``."""
    tf = tf or T.term_frequency(lines(spark, tables_dir), keep_empty=True)
    stats = tf.groupBy("term").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("tf").alias("occurrences"))
    return stats.join(stored_frequencies(spark, tables_dir), "term", "left_anti")


def stored_frequency_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored against recomputed document frequency, term by term."""
    current = T.document_frequency(T.term_frequency(presence_lines(spark, tables_dir), keep_empty=True))
    stored = stored_frequencies(spark, tables_dir).withColumnRenamed("df", "stored_df")
    both = stored.join(current.withColumnRenamed("df", "current_df"), "term", "full_outer")
    status = (
        F.when(F.col("stored_df").isNotNull() & F.col("current_df").isNotNull(), F.lit("both"))
        .when(F.col("stored_df").isNotNull(), F.lit("stored_only"))
        .otherwise(F.lit("corpus_only"))
    )
    return both.select(
        "term", "stored_df", "current_df", (F.col("current_df") - F.col("stored_df")).alias("delta"), status.alias("status")
    )


def corpus_tfidf(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Document frequencies stored as a ``term<TAB>df`` file, reloaded, then used for scoring.

    The frequency file goes to ``out_dir`` (a new folder under the session's
    checkpoint folder by default); it is read back with the stored-file
    reader, so the scores depend only on what was written.
    """
    corpus = lines(spark, tables_dir)
    # Written once to the shared folder: both the frequency file and the
    # scores read it, so the corpus is tokenized a single time.
    tf = checkpointed(T.term_frequency(corpus, keep_empty=True))
    dfs = T.document_frequency(tf)
    path = out_dir or scratch_path(spark, "document-frequency")
    write_lines(dfs.select("term", tab_line(F.col("term"), F.col("df")).alias("line")), path, [F.col("term")])
    reloaded = read_stored_frequencies(spark, path)
    scored = T.tfidf_score(T.attach_document_frequency(tf, reloaded, "error"), "integer")
    return scored.select("doc_id", "term", "score")


def top_terms_per_document(spark: SparkSession, tables_dir: str, k: int = TOP_TERMS_PER_DOCUMENT) -> DataFrame:
    """The ``k`` best real-idf terms of each document: ``doc_id, rank, term, score``.

    The rank filter sits right on the window, so Spark keeps only the top
    ``k`` rows per document in each task before the shuffle.
    """
    scored = T.tfidf(lines(spark, tables_dir), idf="real", keep_empty=False)
    w = Window.partitionBy("doc_id").orderBy(F.col("score").desc(), F.col("term"))
    ranked = scored.select("doc_id", "term", "score", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("doc_id", F.col("rank").cast("int"), "term", "score")


def term_collection_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term: documents, total occurrences and share of all word tokens."""
    tf = T.term_frequency(lines(spark, tables_dir), keep_empty=True)
    per_term = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("cf"))
    total = per_term.agg(F.sum("cf")).scalar()
    return per_term.select("term", "df", F.col("cf").cast("bigint"), (F.col("cf") / total).alias("share"))


def document_frequency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many terms have each document frequency, with the running total.

    The histogram has at most one row per distinct df value, so the running
    total's single-partition window sees a small table.
    """
    dfs = T.document_frequency(T.term_frequency(presence_lines(spark, tables_dir), keep_empty=True))
    hist = dfs.groupBy("df").agg(F.count(F.lit(1)).alias("n_terms"))
    running = Window.orderBy("df").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hist.select("df", "n_terms", F.sum("n_terms").over(running).cast("bigint").alias("cum_terms"))


def document_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines, blank lines, word tokens, class tokens and distinct terms."""
    corpus = lines(spark, tables_dir)
    per_doc = corpus.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(is_blank(F.col("line")), 1).otherwise(0)).cast("bigint").alias("n_blank"),
        F.sum(F.size(word_tokens(F.col("line"), keep_empty=False))).cast("bigint").alias("n_words"),
        F.sum(F.size(class_tokens(F.col("line")))).cast("bigint").alias("n_class_tokens"),
    )
    n_terms = T.term_frequency(corpus, keep_empty=False).groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_terms"))
    out = per_doc.join(n_terms, "doc_id", "left")
    return out.select(
        "doc_id", "n_lines", "n_blank", "n_words", "n_class_tokens",
        F.coalesce(F.col("n_terms"), F.lit(0)).cast("bigint").alias("n_terms"),
    )


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term to sorted distinct documents: ``term, df, cf, docs``.

    The posting list of a term is one row by definition, so a term found in
    every document carries every document id; the list is built from the
    already de-duplicated ``(doc_id, term)`` table.
    """
    tf = T.term_frequency(lines(spark, tables_dir), keep_empty=False)
    return tf.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"),
        F.sum("tf").cast("bigint").alias("cf"),
        F.array_sort(F.collect_list("doc_id")).alias("docs"),
    )


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent non-empty word-token pairs within a line: ``first, second, n, n_docs``.

    A task counts the pairs of some blocks of files, then all of some pairs. Tasks
    grow in number with the table, so that the memory of each stays the same.
    """
    raw = read_table(spark, tables_dir, "article_lines")
    tasks = max(parallelism(spark), PAIR_TASKS_PER_SPLIT * raw.rdd.getNumPartitions())
    block = F.shiftright("line_offset", positions.BLOCK_BITS).alias("block")
    corpus = corpus_lines(raw, dedupe=False).select("doc_id", "file_path", block, "line_offset", "line")
    toks = word_tokens(F.col("line"), keep_empty=False)
    by_block = corpus.repartition(tasks, "file_path", "block").distinct().select("doc_id", "file_path", "block", toks.alias("t"))
    pairs = by_block.where(F.size("t") >= 2).select(
        "doc_id", "file_path", "block",
        F.explode(F.arrays_zip(F.slice("t", 1, F.size("t") - 1), F.slice("t", 2, F.size("t") - 1))).alias("p"),
    )
    per_block = pairs.groupBy("doc_id", "file_path", "block", F.col("p.0").alias("first"), F.col("p.1").alias("second")).agg(
        F.count(F.lit(1)).alias("c")
    )
    per_doc = per_block.select("first", "second", "doc_id", "c").repartition(tasks, "first", "second").groupBy(
        "first", "second", "doc_id").agg(F.sum("c").alias("c"))
    return per_doc.groupBy("first", "second").agg(
        F.sum("c").cast("bigint").alias("n"), F.count(F.lit(1)).alias("n_docs")
    )


def stem_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surface words of each stem: ``term, n_forms, forms, occurrences``."""
    counts = T.word_token_counts(lines(spark, tables_dir), keep_empty=False)
    per_token = counts.groupBy("token").agg(F.sum("n").alias("n"))
    stems = T.stem_vocabulary(per_token)
    return per_token.join(stems, "token").groupBy("term").agg(
        F.count(F.lit(1)).alias("n_forms"),
        F.array_sort(F.collect_list("token")).alias("forms"),
        F.sum("n").cast("bigint").alias("occurrences"),
    )


def search_corpus_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three keyword queries over each document's own stemmed terms."""
    corpus = presence_lines(spark, tables_dir)
    tf = T.term_frequency(corpus, keep_empty=True)
    hits = tf.where(F.col("term").isin(*QUERY_TERMS)).groupBy("doc_id").agg(F.collect_set("term").alias("hits"))
    docs = corpus.select("doc_id").distinct()
    h = F.coalesce(F.col("hits"), F.array().cast("array<string>"))
    return docs.join(hits, "doc_id", "left").select(
        "doc_id",
        (F.size(h) == len(set(QUERY_TERMS))).alias("has_all"),
        (F.size(h) >= 1).alias("has_any"),
        ((F.size(h) == 1) & F.array_contains(h, ONLY_TERM)).alias("has_only"),
    )


def closest_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shortest passage with all query terms in every article file that has them, from a stored index."""
    path = scratch_path(spark, "word-positions")
    positions.write_position_index(presence_lines(spark, tables_dir), path)
    return positions.closest_passages(spark, path)


def keyword_in_context(spark: SparkSession, tables_dir: str, terms: tuple[str, ...] = QUERY_TERMS, width: int = 5) -> DataFrame:
    """Every occurrence of a form of ``terms``, with up to ``width`` words of its line on either side.

    A stem differs from its word in at most its last two letters, so only
    tokens that open like a term are given a context and stemmed. That happens
    where the line is read; no occurrence is shuffled.
    """
    opening = "|".join(sorted({f"\\Q{term[:-2]}\\E" for term in terms}))
    tokens = lines(spark, tables_dir).select(*T.LINE_KEY, word_tokens(F.col("line"), keep_empty=True).alias("_tokens"))

    def words(start: Column, length: Column) -> Column:
        return F.array_join(F.array_remove(F.slice("_tokens", start, length), ""), " ")

    placed = F.transform("_tokens", lambda token, i: F.struct(i.alias("pos"), token.alias("token")))
    likely = F.filter(placed, lambda at: at["token"].rlike(f"^({opening})"))
    shown = F.transform(likely, lambda at: F.struct(
        at["pos"].alias("pos"), at["token"].alias("token"),
        words(F.greatest(at["pos"] - width, F.lit(0)) + 1, F.least(at["pos"], F.lit(width))).alias("left_context"),
        words(at["pos"] + 2, F.lit(width)).alias("right_context")))
    stemmed = stem_column(tokens.select(*T.LINE_KEY, F.inline(shown)), "token", "_stem")
    # The explode keeps the filter from copying the stemmer's steps into itself.
    hits = stemmed.withColumn("term", F.explode(F.array("_stem"))).where(F.col("term").isin(*terms))
    return hits.select(*T.LINE_KEY, "pos", "term", "token", "left_context", "right_context")


def ranked_document_search(spark: SparkSession, tables_dir: str, query: str = RANKED_QUERY,
                           top: int = RANKED_TOP) -> DataFrame:
    """Best documents for a free-text query by summed real-idf TF-IDF of its stems.

    The query is tokenized and stemmed by the same Spark expressions as the
    corpus; the filter on its few stems is pushed below the scoring, so only
    their frequencies are computed in full.
    """
    corpus = lines(spark, tables_dir)
    q = spark.createDataFrame([(query,)], "line string")
    q_tokens = q.select(F.explode(word_tokens(F.col("line"), keep_empty=False)).alias("token"), F.lit(1).alias("n"))
    q_terms = T.stem_vocabulary(q_tokens)
    q_terms = F.broadcast(q_terms.select("term").distinct())
    token_counts = T.word_token_counts(corpus, keep_empty=True)
    stems = T.stem_vocabulary(token_counts).join(q_terms, "term", "left_semi")
    tf = token_counts.join(stems, "token").groupBy("doc_id", "term").agg(F.sum("n").alias("tf"))
    scored = T.tfidf_score(tf.join(splittable(T.document_frequency(tf)), "term"), "real")
    per_doc = scored.groupBy("doc_id").agg(F.sum("score").alias("score"), F.count(F.lit(1)).cast("int").alias("n_matched"))
    best = per_doc.orderBy(F.col("score").desc(), F.col("doc_id")).limit(top)
    w = Window.orderBy(F.col("score").desc(), F.col("doc_id"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "doc_id", "score", "n_matched")


def shared_document_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base names shared by files in different folders: ``file_name, n_paths, paths, n_lines``."""
    raw = read_table(spark, tables_dir, "article_lines").where(~is_hidden(F.col("file_name")))
    per_path = raw.groupBy("file_name", "file_path").agg(F.count_distinct("line_offset").alias("n_lines"))
    per_name = per_path.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_paths"),
        F.array_sort(F.collect_list("file_path")).alias("paths"),
        F.sum("n_lines").cast("bigint").alias("n_lines"),
    )
    return per_name.where(F.col("n_paths") >= 2)


def corpus_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row health report of the raw line table, hidden files included.

    Three aggregation levels (line key, file, corpus) replace any join: each
    level is a partial aggregate over the one before.
    """
    raw = read_table(spark, tables_dir, "article_lines")
    per_line = raw.groupBy("file_path", "line_offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("file_name").alias("file_name"),
        F.first("line").alias("line"),
        F.min("modified_at").alias("modified_at"),
        F.min("arrived_at").alias("arrived_at"),
    )
    line = F.col("line")
    per_file = per_line.groupBy("file_path").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.first("file_name").alias("file_name"),
        F.sum(F.when((F.col("line_offset") == 0) & line.startswith("\ufeff"), 1).otherwise(0)).alias("bom"),
        F.sum(F.when(line.endswith("\r"), 1).otherwise(0)).alias("cr"),
        F.sum(F.when(is_blank(line), 1).otherwise(0)).alias("blank"),
        F.min("modified_at").alias("modified_at"),
        F.min("arrived_at").alias("arrived_at"),
    )
    late = F.col("modified_at") < F.col("arrived_at") - F.expr("INTERVAL 24 HOURS")
    report = per_file.agg(
        F.sum("rows").alias("n_rows"),
        (F.sum("rows") - F.sum("lines")).alias("n_repeated"),
        F.count(F.lit(1)).alias("n_files"),
        F.sum(F.when(is_hidden(F.col("file_name")), 1).otherwise(0)).alias("n_hidden_files"),
        F.sum("bom").alias("n_bom_lines"),
        F.sum("cr").alias("n_cr_lines"),
        F.sum("blank").alias("n_blank_lines"),
        F.sum(F.when(late, 1).otherwise(0)).alias("n_late_files"),
        F.sum(F.when(F.col("modified_at").isNull(), 1).otherwise(0)).alias("n_unknown_mtime"),
    )
    return report.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in report.columns])


def tfidf_shared_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer-mode TF-IDF over a corpus built from the ``documents`` table of whole texts."""
    documents = read_table(spark, tables_dir, "documents")
    stems = T.stem_vocabulary(T.word_token_counts(lines_from_documents(documents), by=()))
    return T.tfidf_of_blocks(lines_from_documents(documents, in_blocks=True), stems, "integer")
