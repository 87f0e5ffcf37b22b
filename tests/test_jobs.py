"""What the writing jobs leave on disk, against rows written out by hand."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from textmill.plans import jobs

# Made up for these tests.
ARTICLES = [("/wiki/a/One.txt", "One.txt", 0, "Fires burn fires"), ("/wiki/a/One.txt", "One.txt", 17, ""),
            ("/wiki/b/Two.txt", "Two.txt", 0, "\ufeffburn 12!\r"), ("/wiki/b/Two.txt", "Two.txt", 0, "\ufeffburn 12!\r"),
            ("/wiki/b/_hidden.txt", "_hidden.txt", 0, "burn")]
KEYWORDS = ["1\tfire", "1\tbrigad", "1\tinfantri", "1\treinforc", "2\treinforc", "3", "4\tsea"]
URIS = ["1\thttp://a.example/1", "1\thttp://b.example/1", "5\thttp://a.example/5", ""]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    save("article_lines", [(*row, None, None) for row in ARTICLES],
         "file_path string, file_name string, line_offset bigint, line string, modified_at timestamp, arrived_at timestamp")
    for name, lines in (("keyword_lines", KEYWORDS), ("uri_lines", URIS), ("stored_frequencies", ["burn\t1", "fire\t4"])):
        save(name, [("f.tsv", i, line) for i, line in enumerate(lines, 1)], "src_file string, line_no bigint, line string")
    save("tag_lexicon", [("burn", "NOUN", 3), ("burn", "VERB", 1)], "token string, tag string, freq bigint")
    save("tag_suffixes", [("es", "VERB", 1)], "suffix string, tag string, freq bigint")
    save("tagged_sentences", [(1, ["burns", "."], ["VERB", "PUNCT"], "train"), (2, ["a"], None, "train"), (3, ["a"], None, "test")],
         "sent_id bigint, tokens array<string>, tags array<string>, split string")
    return folder


def text(spark, path):
    """Lines of a text folder, part file by part file."""
    rows = spark.read.text(path).selectExpr("_metadata.file_name AS f", "monotonically_increasing_id() AS i", "value").collect()
    return [r["value"] for r in sorted(rows, key=lambda r: (r["f"], r["i"]))]


def test_frequency_and_score_files(spark, tables, scratch):
    rows = jobs.write_document_frequency(spark, tables, f"{scratch}/df")
    assert text(spark, f"{scratch}/df") == ["\t1", "12\t1", "Fire\t1", "burn\t2", "fire\t1"]
    assert rows.count() == 5
    with pytest.raises(AnalysisException):
        jobs.write_document_frequency(spark, tables, f"{scratch}/df")
    jobs.write_tfidf_stored_frequencies(spark, tables, f"{scratch}/scores", f"{scratch}/missing")
    assert text(spark, f"{scratch}/scores") == ["One.txt\tburn\t0.6931471805599453", "Two.txt\tburn\t0.6931471805599453", "One.txt\tfire\t0.0"]
    assert text(spark, f"{scratch}/missing") == ["\t1\t1", "12\t1\t1", "Fire\t1\t1"]
    numbered = jobs.write_tfidf_lines(spark, tables, f"{scratch}/lines")
    assert [r["line"] for r in numbered.orderBy("seq").collect()] == text(spark, f"{scratch}/lines") == text(spark, f"{scratch}/scores")


def test_noun_files(spark, tables, scratch):
    jobs.write_noun_and_total(spark, tables, f"{scratch}/both")
    counts = text(spark, f"{scratch}/both")
    assert counts[-1] == "Total\t6"
    jobs.write_noun_and_total_separately(spark, tables, f"{scratch}/nouns", f"{scratch}/total")
    assert text(spark, f"{scratch}/nouns") + text(spark, f"{scratch}/total") == counts
    jobs.write_noun_total_lines(spark, tables, f"{scratch}/lines")
    assert text(spark, f"{scratch}/lines") == counts


def test_search_files_and_rejects(spark, tables, scratch):
    first, last = "http://b.example/1\t", "http://a.example/5\tfalse"
    for job, no_url, found in ((jobs.write_search_all, "temporary_URL", "true false false"), (jobs.write_search_any, "temp", "true true false"),
                               (jobs.write_search_only, "temp", "false true false")):
        out = f"{scratch}/{job.__name__}"
        job(spark, tables, out, f"{out}-rejects")
        flags = found.split()
        assert text(spark, out) == [first + flags[0], f"{no_url}\t{flags[1]}", f"{no_url}\t{flags[2]}", last]
        rejects = {tuple(r) for r in spark.read.parquet(f"{out}-rejects").collect()}
        assert rejects == {("keywords", "f.tsv", 6, "3"), ("uris", "f.tsv", 4, "")}
    assert jobs.write_search_records(spark, tables, f"{scratch}/all").count() == 9
    assert "5\tURL: http://a.example/5" in text(spark, f"{scratch}/all")


def test_tables_are_written(spark, tables, scratch):
    for job in (jobs.write_corpus_lines, jobs.write_term_frequencies, jobs.write_inverted_index, jobs.write_stored_frequencies,
                jobs.write_keyword_postings, jobs.write_revision_locations, jobs.write_revision_profiles):
        rows = job(spark, tables, f"{scratch}/{job.__name__}")
        assert rows.count() == spark.read.parquet(f"{scratch}/{job.__name__}").count() > 0
    lines = spark.read.parquet(f"{scratch}/write_corpus_lines").orderBy("file_path", "line_offset").collect()
    assert [r["line"] for r in lines] == ["Fires burn fires", "", "burn 12!"]
    jobs.write_tag_lexicon(spark, tables, f"{scratch}/words", f"{scratch}/suffixes", f"{scratch}/skipped")
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/words").collect()} == {("burns", "VERB", 1), (".", "PUNCT", 1)}
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/skipped").collect()] == [("missing tags", 1)]
