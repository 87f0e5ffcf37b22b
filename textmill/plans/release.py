"""All jobs over one set of inputs, published as a single release.

Outputs are written to a folder beside the release. Once all are complete, with
their manifest, that folder is renamed; a run that fails removes it again. So the
release is there as a whole or not at all, on file systems that rename folders in
one step. On object stores, which copy, wait for ``manifest/_SUCCESS``: it is
renamed like the rest, but was written last.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators import search as S
from textmill.operators import tagging as G
from textmill.plans import corpus as C
from textmill.plans.jobs import write_table, write_text
from textmill.plans.tagging import noun_totals
from textmill.session import checkpointed, read_table, scratch_path
from textmill.sources.exports import parse_keyword_lines, parse_uri_lines

SEARCHES = {"search_all_terms": 1, "search_any_term": 2, "search_only_term": 3}
OUTPUTS = ("noun_and_total", "noun_fraction", "corpus_document_frequency", "corpus_tfidf", *SEARCHES)


def write_outputs(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """The text folders of all jobs, and ``rejects``, a table of malformed export lines."""
    totals = checkpointed(noun_totals(spark, tables_dir))
    write_text(G.labelled_counts(totals), f"{folder}/noun_and_total", ["label", "n"], ["label"])
    write_text(G.labelled_fraction(totals), f"{folder}/noun_fraction", ["label", "fraction"])
    scores = C.corpus_tfidf(spark, tables_dir, out_dir=f"{folder}/corpus_document_frequency")
    write_text(scores, f"{folder}/corpus_tfidf", ["doc_id", "term", "score"], ["term", "doc_id"])
    keywords, uris = parse_keyword_lines(read_table(spark, tables_dir, "keyword_lines")), parse_uri_lines(read_table(spark, tables_dir, "uri_lines"))
    rejects = [parsed.rejects.select(F.lit(kind).alias("kind"), "*") for kind, parsed in (("keywords", keywords), ("uris", uris))]
    write_table(rejects[0].unionByName(rejects[1]), f"{folder}/rejects")
    for name, number in SEARCHES.items():
        write_text(S.run_search(number, keywords.rows, uris.rows), f"{folder}/{name}", ["url", "matched"], ["doc_id"])


def manifest_of(spark: SparkSession, folder: str) -> DataFrame:
    """``output, n_lines, total, n_rejected`` from the files in a release folder.

    ``total`` adds up the last field of each line, true as 1 and false as 0. It is
    summed as a decimal, so the order of the lines makes no difference.
    """
    last = F.substring_index("value", "\t", -1)
    number = F.when(last == "true", 1).when(last == "false", 0).otherwise(last.cast("decimal(38,18)"))
    rejected = spark.read.parquet(f"{folder}/rejects").count()
    rows = [
        spark.read.text(f"{folder}/{name}", lineSep="\n").agg(F.count(F.lit(1)).alias("n_lines"), F.coalesce(F.sum(number).cast("double"), F.lit(0.0)).alias("total"))
        .select(F.lit(name).alias("output"), "n_lines", "total", F.lit(rejected if name in SEARCHES else 0).cast("bigint").alias("n_rejected"))
        for name in OUTPUTS
    ]
    manifest = rows[0]
    for row in rows[1:]:
        manifest = manifest.unionByName(row)
    return manifest


def publish_release(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Run all jobs, publish their outputs as the folder ``out`` and return the manifest.

    Fails, and publishes nothing, if ``out`` exists or if any job fails.
    """
    out = (out or scratch_path(spark, "release")).rstrip("/")
    jvm = spark.sparkContext._jvm
    final, staged = jvm.org.apache.hadoop.fs.Path(out), jvm.org.apache.hadoop.fs.Path(f"{out}.unpublished-{uuid.uuid4().hex}")
    files = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(final):
        raise FileExistsError(f"release folder exists: {out}")
    try:
        write_outputs(spark, tables_dir, staged.toString())
        manifest_of(spark, staged.toString()).coalesce(1).write.parquet(f"{staged.toString()}/manifest")
        # A folder moved onto an existing one would end up inside it.
        if files.exists(final) or not files.rename(staged, final):
            raise FileExistsError(f"release folder exists: {out}")
    except BaseException:
        files.delete(staged, True)
        raise
    return spark.read.parquet(f"{out}/manifest")
