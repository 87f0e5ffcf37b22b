"""Small hand-built inputs with known answers: tokenizer edges, scores, tag
statistics, boolean search and file handling."""

from __future__ import annotations

import gzip
import math
import os

import pytest
from pyspark.sql import functions as F

from textmill.functions.tokenize import class_tokens, word_tokens
from textmill.operators import tagging as G
from textmill.operators import terms as T
from textmill.sources.corpus import corpus_lines, lines_from_documents, read_corpus_folder
from textmill.sources.exports import parse_keyword_lines, parse_stored_frequencies, parse_uri_lines, read_export_files
from textmill.sources.sinks import tab_line, write_lines

TOKEN_CASES = [
    ("", [""], []),
    ("   ", [], []),
    ("...", [], ["..."]),
    (" fire", ["", "fire"], ["fire"]),
    ("fire!", ["fire"], ["fire", "!"]),
    ("don't re-enter", ["don't", "re", "enter"], ["don", "'", "t", "re", "-", "enter"]),
    ("a_b 3.14 B52", ["a_b", "3", "14", "B52"], ["a", "_", "b", "3", ".", "14", "B", "52"]),
    ("café über", ["caf", "ber"], ["café", "über"]),
    ("été", ["", "t"], ["été"]),
    ("(what?!!)", ["", "what"], ["(", "what", "?", "!!", ")"]),
    ("a b", ["a", "b"], ["a", "b"]),
]


def test_tokenizer_edges(spark):
    df = spark.createDataFrame([(line,) for line, _, _ in TOKEN_CASES], "line string")
    got = {r["line"]: (r["w"], r["c"]) for r in df.select(
        "line", word_tokens(F.col("line")).alias("w"), class_tokens(F.col("line")).alias("c")).collect()}
    for line, words, classes in TOKEN_CASES:
        assert got[line] == (words, classes), line


def test_word_tokens_without_empty(spark):
    df = spark.createDataFrame([("",), (" fire",), ("(what?!!)",)], "line string")
    got = [r[0] for r in df.select(word_tokens(F.col("line"), keep_empty=False)).collect()]
    assert got == [[], ["fire"], ["what"]]


CORPUS = {
    "a.txt": ["fire fires brigade", "Fire"],
    "b.txt": ["brigade infantry", ""],
    "c.txt": ["(reinforced) infantry infantry", "..."],
}


def fixture_lines(spark):
    rows = [(doc, doc, i, line) for doc, lines in CORPUS.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "doc_id string, file_path string, line_offset long, line string")


def test_frequencies_and_both_score_modes(spark):
    tf = T.term_frequency(fixture_lines(spark))
    scored = tf.join(T.document_frequency(tf), "term")
    integer = {(r["doc_id"], r["term"]): (r["tf"], r["df"], round(r["score"], 6))
               for r in T.tfidf_score(scored, "integer").collect()}
    real = {(r["doc_id"], r["term"]): round(r["score"], 6) for r in T.tfidf_score(scored, "real").collect()}
    expected = {
        ("b.txt", ""): (1, 2, 0.0, 0.405465),
        ("c.txt", ""): (1, 2, 0.0, 0.405465),
        ("a.txt", "Fire"): (1, 1, 0.693147, 0.693147),
        ("a.txt", "brigad"): (1, 2, 0.0, 0.405465),
        ("b.txt", "brigad"): (1, 2, 0.0, 0.405465),
        ("a.txt", "fire"): (2, 1, 1.386294, 1.386294),
        ("b.txt", "infantri"): (1, 2, 0.0, 0.405465),
        ("c.txt", "infantri"): (2, 2, 0.0, 0.81093),
        ("c.txt", "reinforc"): (1, 1, 0.693147, 0.693147),
    }
    assert set(integer) == set(expected)
    for key, (n, d, s_int, s_real) in expected.items():
        assert integer[key] == (n, d, s_int)
        assert real[key] == s_real


def test_missing_frequency_fails(spark):
    tf = T.term_frequency(fixture_lines(spark))
    partial = spark.createDataFrame([("fire", 1)], "term string, df long")
    with pytest.raises(Exception, match="no document frequency"):
        T.attach_document_frequency(tf, partial, "error").collect()
    kept = T.attach_document_frequency(tf, partial, "drop").collect()
    assert [(r["doc_id"], r["term"]) for r in kept] == [("a.txt", "fire")]


def tagged_counts(spark, sentences):
    rows = [(tok, tag) for s in sentences for tok, tag in s]
    df = spark.createDataFrame(rows, "token string, tag string") if rows else spark.createDataFrame([], "token string, tag string")
    return df.groupBy("token", "tag").agg(F.count(F.lit(1)).alias("n"))


def test_tag_statistics_with_given_tags(spark):
    sentence = [("The", "DET"), ("brigade", "NOUN"), ("left", "VERB"), ("Paris", "PROPN"), ("by", "ADP"),
                ("train", "NOUN"), ("again", "ADV"), (".", "PUNCT")]
    totals = G.noun_and_token_totals(tagged_counts(spark, [sentence]))
    assert sorted(map(tuple, G.labelled_counts(totals).collect())) == [("Noun", 2), ("Total", 8)]
    assert G.labelled_fraction(totals).first()["fraction"] == 0.25

    no_nouns = G.noun_and_token_totals(tagged_counts(spark, [[("Go", "VERB"), ("!", "PUNCT")]]))
    assert sorted(map(tuple, G.labelled_counts(no_nouns).collect())) == [("Total", 2)]
    assert G.labelled_fraction(no_nouns).first()["fraction"] == 0.0

    empty = G.noun_and_token_totals(tagged_counts(spark, []))
    assert G.labelled_counts(empty).count() == 0
    assert G.labelled_fraction(empty).count() == 0


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_tagger_rule_order(spark, threshold):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # A made-up lexicon and suffix table for the rule order.
    lexicon = spark.createDataFrame(
        [("run", "VERB", 5), ("run", "NOUN", 5), ("Paris", "PROPN", 3), ("Paris", "PROPN", 3), ("42", "X", 1)],
        "token string, tag string, freq long")
    suffixes = spark.createDataFrame(
        [("s", "NOUN", 4), ("ly", "ADV", 9), ("ing", "VERB", 2), ("ing", "ADJ", 2)],
        "suffix string, tag string, freq long")
    tagger = G.LexiconTagger(lexicon, suffixes)
    tokens = spark.createDataFrame([(t,) for t in ["run", "Paris", "42", "17", "!!", "quickly", "ly", "singing",
                                                   "cats", "table", "Ly"]], "token string")
    got = {r["token"]: r["tag"] for r in tagger.tag(tokens).collect()}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == {"run": "NOUN", "Paris": "PROPN", "42": "X", "17": "NUM", "!!": "PUNCT", "quickly": "ADV",
                   "ly": "NOUN", "singing": "ADJ", "cats": "NOUN", "table": "NOUN", "Ly": "NOUN"}


def search_inputs(spark):
    keywords = [("1", "infantri"), ("1", "reinforc"), ("1", "brigad"), ("1", "fire"), ("10", "reinforc"),
                ("2", "reinforc"), ("2", "reinforc"), ("2", "tank"), ("3", "reinforc"), ("3", "fire"),
                ("4", "tank"), ("4", "Fire")]
    urls = [(str(i), f"http://example.org/{i}") for i in (1, 2, 3, 4, 5)]
    postings = spark.createDataFrame(keywords, "doc_id string, term string")
    locations = spark.createDataFrame(urls, "doc_id string, url string")
    return postings, locations


def test_folder_reader_edges(spark, scratch):
    folder = os.path.join(scratch, "corpus")
    os.makedirs(os.path.join(folder, "sub"))
    with open(os.path.join(folder, "a b.txt"), "wb") as f:
        f.write("\ufefffirst\r\nsecond\rthird\nlast".encode())
    with open(os.path.join(folder, "sub", "p+q%.txt"), "wb") as f:
        f.write(b"one\n")
    for hidden in ("_SUCCESS", ".hidden.txt"):
        with open(os.path.join(folder, hidden), "wb") as f:
            f.write(b"never\n")
    open(os.path.join(folder, "empty.txt"), "wb").close()
    rows = read_corpus_folder(spark, folder).orderBy("line_offset").collect()
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r["line"])
    assert by_doc == {"a b.txt": ["first", "second", "third", "last"], "p+q%.txt": ["one"]}


def test_gzip_exports_and_malformed_lines(spark, scratch):
    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    text = "7\tfire\t0.5\n12-3\tfire\n\n7\n7\t\n"
    with gzip.open(os.path.join(folder, "K.TSV.gz"), "wt") as f:
        f.write(text)
    with open(os.path.join(folder, "K.TSV"), "w") as f:
        f.write(text)
    raw = read_export_files(spark, folder)
    parsed = parse_keyword_lines(raw)
    rows = sorted((r["src_file"], r["doc_id"], r["term"]) for r in parsed.rows.collect())
    assert rows == [("K.TSV", "12", "3"), ("K.TSV", "7", "fire"), ("K.TSV.gz", "12", "3"), ("K.TSV.gz", "7", "fire")]
    assert parsed.rejects.count() == 6

    uris = spark.createDataFrame([("u", 1, " 9\thttp://x/9"), ("u", 2, "8\thttp://x/8\t2020\r"), ("u", 3, "8\t")],
                                 "src_file string, line_no long, line string")
    loc = parse_uri_lines(uris)
    assert sorted((r["doc_id"], r["url"]) for r in loc.rows.collect()) == [("", "9"), ("8", "http://x/8")]
    assert loc.rejects.count() == 1


def test_stored_frequency_rules(spark):
    lines = spark.createDataFrame(
        [("f", 1, "\t2"), ("f", 2, "a b\t2"), ("f", 3, "fire\t3"), ("f", 4, "fire\t5"), ("f", 5, ""),
         ("f", 6, "term\t2\t9")],
        "src_file string, line_no long, line string")
    assert sorted(map(tuple, parse_stored_frequencies(lines).collect())) == [("", 2), ("fire", 5)]
    for bad in ("fire\tx", "fire\t0"):
        df = spark.createDataFrame([("f", 1, bad)], "src_file string, line_no long, line string")
        with pytest.raises(Exception, match="not a positive integer"):
            parse_stored_frequencies(df).collect()


def test_text_sink_round_trip_and_existing_folder(spark, scratch):
    out = os.path.join(scratch, "df")
    rows = spark.createDataFrame([("", 2), ("fire", 1), ("Fire", 3)], "term string, df long")
    write_lines(rows.select("term", tab_line(F.col("term"), F.col("df")).alias("line")), out, [F.col("term")])
    text = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name)) as f:
                text.extend(f.read().splitlines())
    assert text == ["\t2", "Fire\t3", "fire\t1"]
    reread = spark.read.text(out).select(F.lit("x").alias("src_file"), F.lit(1).alias("line_no"),
                                         F.col("value").alias("line"))
    assert sorted(map(tuple, parse_stored_frequencies(reread).collect())) == [("", 2), ("Fire", 3), ("fire", 1)]
    with pytest.raises(Exception):
        write_lines(rows.select(F.lit("x").alias("line")), out)


def test_java_number_format(spark):
    df = spark.createDataFrame([(0.0,), (math.log(2) * 2,), (1e-4,), (1.25e7,)], "x double")
    assert [r[0] for r in df.select(tab_line(F.col("x"))).collect()] == ["0.0", "1.3862943611198906", "1.0E-4",
                                                                          "1.25E7"]


def test_lines_from_documents(spark):
    docs = spark.createDataFrame([(1, "a\r\nb\rc\n"), (2, ""), (3, None), (4, "x\n\ny")], "doc_id long, text string")
    got = sorted((r["doc_id"], r["line_offset"], r["line"]) for r in lines_from_documents(docs).collect())
    assert got == [("1", 0, "a"), ("1", 1, "b"), ("1", 2, "c"), ("4", 0, "x"), ("4", 1, ""), ("4", 2, "y")]


def test_corpus_lines_cleaning(spark):
    raw = spark.createDataFrame(
        [("/c/x/a.txt", "a.txt", 0, "\ufeffhead\r"), ("/c/x/a.txt", "a.txt", 0, "\ufeffhead\r"),
         ("/c/x/a.txt", "a.txt", 6, "mid\r\r"), ("/c/y/a.txt", "a.txt", 0, "\ufeffkept"),
         ("/c/x/_h.txt", "_h.txt", 0, "hidden")],
        "file_path string, file_name string, line_offset long, line string")
    got = sorted((r["doc_id"], r["file_path"], r["line_offset"], r["line"]) for r in corpus_lines(raw).collect())
    assert got == [("a.txt", "/c/x/a.txt", 0, "head"), ("a.txt", "/c/x/a.txt", 6, "mid\r"),
                   ("a.txt", "/c/y/a.txt", 0, "kept")]


def test_malformed_lines_can_fail_the_job(spark):
    lines = spark.createDataFrame([("k", 1, "7\tfire"), ("k", 2, "7")], "src_file string, line_no long, line string")
    assert parse_keyword_lines(lines).rows.count() == 1
    with pytest.raises(Exception, match="malformed export line"):
        parse_keyword_lines(lines, on_malformed="error").rows.collect()
    clean = lines.where("line_no = 1")
    assert parse_uri_lines(clean, on_malformed="error").rows.count() == 1
