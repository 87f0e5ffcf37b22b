"""Command-line batch jobs over raw inputs.

    python -m textmill noun-totals-separately CORPUS NOUNS_OUT TOTAL_OUT TAGGER
    python -m textmill noun-totals CORPUS OUT TAGGER
    python -m textmill noun-fraction CORPUS OUT TAGGER
    python -m textmill train-tagger SENTENCES MODEL_OUT
    python -m textmill document-frequency CORPUS OUT
    python -m textmill tfidf FREQUENCY_FILE CORPUS OUT [--missing MISSING_OUT]
    python -m textmill search KEYWORDS URIS OUT --query N [--rejects REJECTS_OUT]

CORPUS is a folder of text files (one document per file, named by its base
name); KEYWORDS and URIS are tab-separated export files, plain or gzip; the
frequency file is the ``term<TAB>df`` text a document-frequency run writes.
TAGGER is ``--model MODEL``, a folder that ``train-tagger`` wrote, or
``--lexicon L --suffixes S``, Parquet tables ``token, tag, freq`` and
``suffix, tag, freq``. SENTENCES is a Parquet table with ``sent_id, tokens, tags,
split``; those with split ``train`` are used. Outputs are headerless tab-separated text folders;
a job fails if an output folder exists.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.functions.tokenize import class_tokens
from textmill.operators import search as S
from textmill.operators import tagging as G
from textmill.operators import terms as T
from textmill.operators.positions import closest_passages, write_position_index
from textmill.operators.sequence_tagger import saved_tagger, tag_with_model, train_hmm
from textmill.sources.corpus import read_corpus_folder
from textmill.sources.exports import parse_keyword_lines, parse_uri_lines, read_export_files, read_stored_frequencies, with_line_numbers
from textmill.sources.sinks import tab_line, write_lines


def _totals(spark: SparkSession, corpus: str, lexicon: str | None, suffixes: str | None, model: str | None) -> tuple[DataFrame, DataFrame]:
    lines = read_corpus_folder(spark, corpus)
    if model is not None:
        tagged = tag_with_model(lines, saved_tagger(spark, model))
        return lines, G.noun_and_token_totals(tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("n")))
    tagger = G.LexiconTagger(spark.read.parquet(lexicon), spark.read.parquet(suffixes))
    return lines, G.noun_and_token_totals(tagger.tag(G.class_token_counts(lines)))


def noun_totals_separately(spark, corpus, nouns_out, total_out, lexicon=None, suffixes=None, model=None) -> None:
    """Noun count and class-token total, each to its own folder."""
    lines, totals = _totals(spark, corpus, lexicon, suffixes, model)
    line = tab_line(F.col("label"), F.col("n"))
    write_lines(G.labelled_counts(totals).where(F.col("label") == "Noun").select(line.alias("line")), nouns_out)
    total = lines.groupBy(F.lit("Total").alias("label")).agg(
        F.coalesce(F.sum(F.size(class_tokens(F.col("line")))), F.lit(0)).cast("bigint").alias("n"))
    write_lines(total.select(line.alias("line")), total_out)


def noun_totals(spark, corpus, out, lexicon=None, suffixes=None, model=None) -> None:
    """Both counts to one folder, ordered by label."""
    _, totals = _totals(spark, corpus, lexicon, suffixes, model)
    rows = G.labelled_counts(totals)
    write_lines(rows.select("label", tab_line(F.col("label"), F.col("n")).alias("line")), out, [F.col("label")])


def noun_fraction(spark, corpus, out, lexicon=None, suffixes=None, model=None) -> None:
    """``Noun Percentage<TAB>fraction``."""
    _, totals = _totals(spark, corpus, lexicon, suffixes, model)
    write_lines(G.labelled_fraction(totals).select(tab_line(F.col("label"), F.col("fraction")).alias("line")), out)


def document_frequency(spark, corpus, out) -> None:
    """``term<TAB>df`` in term byte order."""
    dfs = T.document_frequency(T.term_frequency(read_corpus_folder(spark, corpus)))
    write_lines(dfs.select("term", tab_line(F.col("term"), F.col("df")).alias("line")), out, [F.col("term")])


def tfidf(spark, frequency_file, corpus, out, missing_out=None) -> None:
    """Integer-mode scores of the corpus against a stored frequency file.

    A term without a stored frequency fails the job, unless ``missing_out``
    names a folder for such terms; then they are written there and not scored.
    """
    tf = T.term_frequency(read_corpus_folder(spark, corpus))
    stored = read_stored_frequencies(spark, frequency_file)
    scored = T.tfidf_score(T.attach_document_frequency(tf, stored, "error" if missing_out is None else "drop"), "integer")
    line = tab_line(F.col("doc_id"), F.col("term"), F.col("score"))
    write_lines(scored.select("term", "doc_id", line.alias("line")), out, [F.col("term"), F.col("doc_id")])
    if missing_out is not None:
        missing = tf.groupBy("term").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("tf").alias("occurrences")).join(
            stored, "term", "left_anti")
        write_lines(missing.select("term", tab_line(F.col("term"), F.col("n_docs"), F.col("occurrences")).alias("line")),
                    missing_out, [F.col("term")])


def search(spark, keywords, uris, out, query_number, rejects_out=None) -> None:
    """Query 1 (all), 2 (any) or 3 (only); any other number writes every record."""
    raw_kw, raw_loc = read_export_files(spark, keywords), read_export_files(spark, uris)
    kw, loc = parse_keyword_lines(raw_kw), parse_uri_lines(raw_loc)
    result = S.run_search(query_number, kw.rows, loc.rows)
    if query_number in (1, 2, 3):
        flag = F.when(F.col("matched"), F.lit("true")).otherwise(F.lit("false"))
        write_lines(result.select("doc_id", tab_line(F.col("url"), flag).alias("line")), out, [F.col("doc_id")])
    else:
        write_lines(result.select(tab_line(F.col("doc_id"), F.col("value")).alias("line")), out)
    if rejects_out is not None:
        rejects = with_line_numbers(kw.rejects, raw_kw).select(F.lit("keywords").alias("kind"), "*").unionByName(
            with_line_numbers(loc.rejects, raw_loc).select(F.lit("uris").alias("kind"), "*"))
        write_lines(rejects.select(tab_line(F.col("kind"), F.col("src_file"), F.col("line_no"), F.col("line")).alias("line")),
                    rejects_out)


def passages(spark, index, out, terms) -> None:
    """``path<TAB>first word<TAB>words<TAB>first line offset<TAB>last line offset`` of the shortest passage a file has."""
    found = closest_passages(spark, index, terms)
    write_lines(found.select("file_path", tab_line(*[F.col(c) for c in found.columns]).alias("line")), out, [F.col("file_path")])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="textmill", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)

    def with_model(p):
        p.add_argument("--lexicon")
        p.add_argument("--suffixes")
        p.add_argument("--model")
        return p

    def job(name, *positional, model=False):
        p = sub.add_parser(name)
        for arg in positional:
            p.add_argument(arg)
        return with_model(p) if model else p

    job("noun-totals-separately", "corpus", "nouns_out", "total_out", model=True)
    job("noun-totals", "corpus", "out", model=True)
    job("noun-fraction", "corpus", "out", model=True)
    job("train-tagger", "sentences", "out")
    job("document-frequency", "corpus", "out")
    job("tfidf", "frequency_file", "corpus", "out").add_argument("--missing")
    p = job("search", "keywords", "uris", "out")
    p.add_argument("--query", type=int, required=True)
    p.add_argument("--rejects")
    job("index", "corpus", "out")
    job("passages", "index", "out").add_argument("terms", nargs="+")
    a = parser.parse_args(argv)
    if "model" in a and not a.model and not (a.lexicon and a.suffixes):
        parser.error("give --model, or both --lexicon and --suffixes")

    spark = SparkSession.builder.appName(f"textmill-{a.job}").getOrCreate()
    if a.job == "noun-totals-separately":
        noun_totals_separately(spark, a.corpus, a.nouns_out, a.total_out, a.lexicon, a.suffixes, a.model)
    elif a.job == "noun-totals":
        noun_totals(spark, a.corpus, a.out, a.lexicon, a.suffixes, a.model)
    elif a.job == "noun-fraction":
        noun_fraction(spark, a.corpus, a.out, a.lexicon, a.suffixes, a.model)
    elif a.job == "train-tagger":
        train_hmm(spark.read.parquet(a.sentences), a.out)
    elif a.job == "document-frequency":
        document_frequency(spark, a.corpus, a.out)
    elif a.job == "tfidf":
        tfidf(spark, a.frequency_file, a.corpus, a.out, a.missing)
    elif a.job == "index":
        write_position_index(read_corpus_folder(spark, a.corpus), a.out)
    elif a.job == "passages":
        passages(spark, a.index, a.out, a.terms)
    else:
        search(spark, a.keywords, a.uris, a.out, a.query, a.rejects)
