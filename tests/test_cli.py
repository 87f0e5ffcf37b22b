"""The command-line jobs over raw files: a corpus folder, gzip exports and a
stored frequency file written by the document-frequency job."""

from __future__ import annotations

import gzip
import os

from textmill import cli
from textmill.operators.sequence_tagger import train_hmm


def read_text(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                out.extend(f.read().splitlines())
    return out


def write_corpus(folder):
    os.makedirs(folder)
    files = {"a.txt": "fire fires brigade\nFire\n", "b.txt": "brigade infantry\n\n",
             "c.txt": "(reinforced) infantry infantry\n...\n", "d.txt": ""}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)


def test_frequency_file_round_trip_and_scores(spark, scratch):
    corpus = os.path.join(scratch, "corpus")
    write_corpus(corpus)
    freq = os.path.join(scratch, "df")
    cli.document_frequency(spark, corpus, freq)
    assert read_text(freq) == ["\t2", "Fire\t1", "brigad\t2", "fire\t1", "infantri\t2", "reinforc\t1"]
    scores = os.path.join(scratch, "scores")
    cli.tfidf(spark, freq, corpus, scores)
    assert read_text(scores) == [
        "b.txt\t\t0.0", "c.txt\t\t0.0", "a.txt\tFire\t0.6931471805599453", "a.txt\tbrigad\t0.0",
        "b.txt\tbrigad\t0.0", "a.txt\tfire\t1.3862943611198906", "b.txt\tinfantri\t0.0",
        "c.txt\tinfantri\t0.0", "c.txt\treinforc\t0.6931471805599453"]


def test_search_jobs_over_gzip_exports(spark, scratch):
    kw = os.path.join(scratch, "KEYWORDS.TSV.gz")
    uri = os.path.join(scratch, "REVISION_URIS.TSV.gz")
    with gzip.open(kw, "wt") as f:
        f.write("1\tinfantri\n1\treinforc\n1\tbrigad\n1\tfire\n10\treinforc\n2\treinforc\n2\ttank\n7\n")
    with gzip.open(uri, "wt") as f:
        f.write("1\thttp://example.org/1\n2\thttp://example.org/2\n5\thttp://example.org/5\n")
    out_all, out_only, rejects = (os.path.join(scratch, n) for n in ("all", "only", "rejects"))
    cli.search(spark, kw, uri, out_all, 1, rejects)
    cli.search(spark, kw, uri, out_only, 3)
    assert read_text(out_all) == ["http://example.org/1\ttrue", "temporary_URL\tfalse",
                                  "http://example.org/2\tfalse", "http://example.org/5\tfalse"]
    assert read_text(out_only) == ["http://example.org/1\tfalse", "temp\ttrue",
                                   "http://example.org/2\ttrue", "http://example.org/5\tfalse"]
    assert read_text(rejects) == ["keywords\tKEYWORDS.TSV.gz\t8\t7"]


def test_noun_jobs_with_model_tables(spark, scratch):
    corpus = os.path.join(scratch, "corpus")
    write_corpus(corpus)
    # A made-up two-row lexicon and one suffix rule.
    lexicon = os.path.join(scratch, "lexicon")
    spark.createDataFrame([("fire", "NOUN", 3), ("Fire", "PROPN", 2)], "token string, tag string, freq long") \
        .write.parquet(lexicon)
    suffixes = os.path.join(scratch, "suffixes")
    spark.createDataFrame([("ed", "VERB", 9)], "suffix string, tag string, freq long").write.parquet(suffixes)
    nouns, total, both, frac = (os.path.join(scratch, n) for n in ("nouns", "total", "both", "frac"))
    cli.noun_totals_separately(spark, corpus, nouns, total, lexicon, suffixes)
    cli.noun_totals(spark, corpus, both, lexicon, suffixes)
    cli.noun_fraction(spark, corpus, frac, lexicon, suffixes)
    # Tokens: fire fires brigade Fire brigade infantry ( reinforced ) infantry infantry ... = 12;
    # nouns: everything but Fire (PROPN), reinforced (VERB) and the three symbol tokens = 7.
    assert read_text(nouns) == ["Noun\t7"]
    assert read_text(total) == ["Total\t12"]
    assert read_text(both) == ["Noun\t7", "Total\t12"]
    assert read_text(frac) == [f"Noun Percentage\t{7 / 12}"]


def test_noun_jobs_with_a_saved_tagger(spark, scratch):
    corpus, sentences, model, both = (os.path.join(scratch, n) for n in ("corpus", "sentences", "model", "both"))
    write_corpus(corpus)
    # One made-up sentence: what is not a symbol is a noun.
    spark.createDataFrame([(1, ["fire", "fires", "."], ["NOUN", "NOUN", "PUNCT"], "train")], "sent_id long, tokens array<string>, tags array<string>, split string") \
        .write.parquet(sentences)
    train_hmm(spark.read.parquet(sentences), model)
    cli.noun_totals(spark, corpus, both, model=model)
    assert read_text(both) == ["Noun\t9", "Total\t12"]


def test_closest_passages_from_a_stored_index(spark, scratch):
    corpus, index, out = (os.path.join(scratch, name) for name in ("corpus", "index", "passages"))
    write_corpus(corpus)
    cli.write_position_index(cli.read_corpus_folder(spark, corpus), index)
    cli.passages(spark, index, out, ["fire", "brigad"])
    (line,) = read_text(out)
    path, first, words, *_ = line.split("\t")
    assert (path.endswith("corpus/a.txt"), first, words) == (True, "1", "2")
