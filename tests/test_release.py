"""A release holds every output, or does not exist."""

from __future__ import annotations

import os

import pytest

from textmill.plans import jobs
from textmill.plans.release import OUTPUTS, publish_release


def text_lines(folder: str) -> list[str]:
    found = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8", newline="\n") as file:
                found += file.read().split("\n")[:-1]
    return found


def test_release_has_the_outputs_of_the_single_jobs(spark, tiny_dir, scratch):
    out = os.path.join(scratch, "release")
    manifest = {r["output"]: r for r in publish_release(spark, tiny_dir, out).collect()}
    assert manifest.keys() == set(OUTPUTS) and os.listdir(scratch) == ["release"]
    singly = {"noun_and_total": jobs.write_noun_and_total, "noun_fraction": jobs.write_noun_fraction, "corpus_document_frequency": jobs.write_document_frequency,
              "search_all_terms": jobs.write_search_all, "search_any_term": jobs.write_search_any, "search_only_term": jobs.write_search_only}
    for name, job in singly.items():
        job(spark, tiny_dir, os.path.join(scratch, name))
        assert text_lines(f"{out}/{name}") == text_lines(os.path.join(scratch, name))
    jobs.write_tfidf(spark, tiny_dir, scores_out=os.path.join(scratch, "corpus_tfidf"))
    assert text_lines(f"{out}/corpus_tfidf") == text_lines(os.path.join(scratch, "corpus_tfidf"))
    n_rejected = spark.read.parquet(f"{out}/rejects").where("src_file is not null and line_no > 0").count()
    assert n_rejected > 0
    for name, row in manifest.items():
        lines = text_lines(f"{out}/{name}")
        values = [{"true": 1.0, "false": 0.0}.get(v) if v in ("true", "false") else float(v) for v in (line.rsplit("\t", 1)[1] for line in lines)]
        assert (row.n_lines, row.n_rejected) == (len(lines), n_rejected if name.startswith("search") else 0)
        assert row.total == pytest.approx(sum(values))
    with pytest.raises(FileExistsError):
        publish_release(spark, tiny_dir, out)


def test_failed_release_leaves_nothing(spark, tiny_dir, scratch):
    """The last input is missing, so the run fails after most outputs are written."""
    tables = os.path.join(scratch, "tables")
    os.mkdir(tables)
    for name in ("article_lines", "tag_lexicon", "tag_suffixes", "keyword_lines"):
        os.symlink(f"{tiny_dir}/{name}.parquet", f"{tables}/{name}.parquet")
    with pytest.raises(Exception, match="uri_lines"):
        publish_release(spark, tables, os.path.join(scratch, "release"))
    assert os.listdir(scratch) == ["tables"]
