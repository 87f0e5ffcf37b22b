"""Every query with check SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from compare import diff, rows_of_duck, rows_of_spark
from textmill.plans import approx, corpus, exports, revisions, tagging
from textmill.plans.sql import oracle_queries

TABLES = ("article_lines", "keyword_lines", "uri_lines", "stored_frequencies", "tag_lexicon",
          "tag_suffixes", "tagged_sentences")
MODULES = (revisions, corpus, tagging, exports, approx)


def query_function(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


def duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(oracle_queries()))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_query_matches_sql(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    df = query_function(name)(spark, tables)
    got = rows_of_spark(df)
    want = rows_of_duck(duck(tables), oracle_queries()[name], df.columns)
    assert got == want, diff(got, want)


EXPORT_QUERIES = ("parse_keyword_postings", "parse_revision_locations", "parse_stored_frequencies",
                  "search_flags_combined", "search_all_terms", "export_file_quality")
