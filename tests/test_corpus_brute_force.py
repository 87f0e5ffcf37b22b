"""Corpus queries against plain-Python versions of the same rules.

The odd tables hold nulls, repeated rows, repeated keys, hidden files, byte
order marks, CR line ends and non-ASCII text, so they exercise every rule.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from compare import diff, norm, rows_of_spark
from porter_oracle import stem
from textmill.plans import approx, corpus, tagging


@pytest.fixture(scope="module")
def folder(odd_dir):
    return odd_dir


@pytest.fixture(scope="module")
def lines(folder):
    return brute.corpus_lines(folder)


@pytest.fixture(scope="module")
def tf(lines):
    return brute.term_frequency(lines, keep_empty=True)


@pytest.fixture(scope="module")
def tagger(folder):
    return brute.Tagger(folder)


def stored(folder):
    best = {}
    for r in sorted(brute.table(folder, "stored_frequencies"), key=lambda r: (r["line_no"], r["src_file"])):
        f = brute.split_fields(r["line"], lambda c: c in brute.WORD)
        if len(f) == 2:
            best[f[0]] = int(f[1])
    return best


def test_read_corpus_lines(spark, folder, lines):
    got = rows_of_spark(corpus.read_corpus_lines(spark, folder))
    want = Counter((r["doc_id"], r["file_path"], r["line_offset"], r["line"]) for r in lines)
    assert got == want, diff(got, want)


def test_tokenize_classes(spark, folder, lines):
    got = rows_of_spark(corpus.tokenize_classes(spark, folder), ["file_path", "line_offset", "pos", "token"])
    want = Counter((r["file_path"], r["line_offset"], i, t)
                   for r in lines for i, t in enumerate(brute.class_tokens(r["line"])))
    assert got == want, diff(got, want)


def test_stem_vocabulary(spark, folder, lines):
    got = rows_of_spark(corpus.stem_vocabulary(spark, folder))
    vocab = {t for r in lines for t in brute.word_tokens(r["line"])}
    assert got == Counter((t, stem(t)) for t in vocab)


def test_term_frequency_table(spark, folder, tf, lines):
    got = rows_of_spark(corpus.term_frequency_table(spark, folder))
    assert got == Counter((d, t, n) for (d, t), n in tf.items())
    assert sum(tf.values()) == sum(len(brute.word_tokens(r["line"])) for r in lines)


def test_document_frequency(spark, folder, tf):
    df = brute.document_frequency(tf)
    assert rows_of_spark(corpus.corpus_document_frequency(spark, folder)) == Counter(df.items())
    nonempty = Counter((t, n) for t, n in df.items() if t != "")
    assert rows_of_spark(corpus.document_frequency_nonempty(spark, folder)) == nonempty


def test_tfidf_real(spark, folder, tf):
    df = brute.document_frequency(tf)
    scores = brute.tfidf(tf, df, integer=False)
    want = Counter((d, t, n, df[t], norm(scores[(d, t)])) for (d, t), n in tf.items())
    got = rows_of_spark(corpus.tfidf_real_idf(spark, folder), ["doc_id", "term", "tf", "df", "score"])
    assert got == want, diff(got, want)


def test_tfidf_against_stored_file(spark, folder, tf):
    s = stored(folder)
    want = Counter((d, t, norm(n * math.log(1 + 1 // s[t]))) for (d, t), n in tf.items() if t in s)
    got = rows_of_spark(corpus.tfidf_stored_frequencies(spark, folder))
    assert got == want, diff(got, want)
    missing = Counter()
    occ = Counter()
    for (d, t), n in tf.items():
        if t not in s:
            missing[t] += 1
            occ[t] += n
    got_missing = rows_of_spark(corpus.terms_missing_frequencies(spark, folder))
    assert got_missing == Counter((t, missing[t], occ[t]) for t in missing)


def test_corpus_tfidf_round_trip(spark, folder, tf):
    df = brute.document_frequency(tf)
    scores = brute.tfidf(tf, df, integer=True)
    got = rows_of_spark(corpus.corpus_tfidf(spark, folder))
    assert got == Counter((d, t, norm(v)) for (d, t), v in scores.items())


def test_stored_frequency_drift(spark, folder, tf):
    s = stored(folder)
    cur = brute.document_frequency(tf)
    want = Counter()
    for t in set(s) | set(cur):
        a, b = s.get(t), cur.get(t)
        status = "both" if a is not None and b is not None else ("stored_only" if a is not None else "corpus_only")
        want[(t, a, b, None if a is None or b is None else b - a, status)] += 1
    assert rows_of_spark(corpus.stored_frequency_drift(spark, folder)) == want


def test_top_terms_and_collection_stats(spark, folder, lines):
    tf = brute.term_frequency(lines, keep_empty=False)
    df = brute.document_frequency(tf)
    scores = brute.tfidf(tf, df, integer=False)
    per_doc = defaultdict(list)
    for (d, t), v in scores.items():
        per_doc[d].append((-v, t))
    want = Counter()
    for d, items in per_doc.items():
        for rank, (neg, t) in enumerate(sorted(items)[:10], start=1):
            want[(d, rank, t, norm(-neg))] += 1
    got = rows_of_spark(corpus.top_terms_per_document(spark, folder))
    assert got == want, diff(got, want)

    tf_all = brute.term_frequency(lines, keep_empty=True)
    total = sum(tf_all.values())
    cf = Counter()
    for (_, t), n in tf_all.items():
        cf[t] += n
    dfa = brute.document_frequency(tf_all)
    want_stats = Counter((t, dfa[t], cf[t], norm(cf[t] / total)) for t in cf)
    assert rows_of_spark(corpus.term_collection_stats(spark, folder)) == want_stats


def test_histogram_index_and_families(spark, folder, lines, tf):
    df = brute.document_frequency(tf)
    hist = Counter(df.values())
    running, want = 0, Counter()
    for value in sorted(hist):
        running += hist[value]
        want[(value, hist[value], running)] += 1
    assert rows_of_spark(corpus.document_frequency_histogram(spark, folder)) == want

    tf_ne = brute.term_frequency(lines, keep_empty=False)
    docs, cf = defaultdict(set), Counter()
    for (d, t), n in tf_ne.items():
        docs[t].add(d)
        cf[t] += n
    want_index = Counter((t, len(docs[t]), cf[t], tuple(sorted(docs[t]))) for t in docs)
    assert rows_of_spark(corpus.inverted_index(spark, folder)) == want_index

    forms, occ = defaultdict(set), Counter()
    for r in lines:
        for tok in brute.word_tokens(r["line"], keep_empty=False):
            forms[stem(tok)].add(tok)
            occ[stem(tok)] += 1
    want_fam = Counter((t, len(forms[t]), tuple(sorted(forms[t])), occ[t]) for t in forms)
    assert rows_of_spark(corpus.stem_families(spark, folder)) == want_fam


def test_document_length_stats(spark, folder, lines):
    per = defaultdict(lambda: [0, 0, 0, 0, set()])
    for r in lines:
        p = per[r["doc_id"]]
        p[0] += 1
        p[1] += int(r["line"].strip() == "" and all(c.isspace() for c in r["line"]))
        words = brute.word_tokens(r["line"], keep_empty=False)
        p[2] += len(words)
        p[3] += len(brute.class_tokens(r["line"]))
        p[4].update(stem(w) for w in words)
    want = Counter((d, p[0], p[1], p[2], p[3], len(p[4])) for d, p in per.items())
    assert rows_of_spark(corpus.document_length_stats(spark, folder)) == want


def test_search_corpus_documents_and_ranking(spark, folder, lines, tf):
    terms = {"infantri", "reinforc", "brigad", "fire"}
    hits = defaultdict(set)
    for (d, t) in tf:
        if t in terms:
            hits[d].add(t)
    docs = {r["doc_id"] for r in lines}
    want = Counter((d, len(hits[d]) == 4, len(hits[d]) >= 1, hits[d] == {"reinforc"}) for d in docs)
    assert rows_of_spark(corpus.search_corpus_documents(spark, folder)) == want

    df = brute.document_frequency(tf)
    score, matched = Counter(), Counter()
    for (d, t), n in tf.items():
        if t in terms:
            score[d] += n * math.log(1 + 1 / df[t])
            matched[d] += 1
    best = sorted(score, key=lambda d: (-score[d], d.encode()))[:20]
    want_rank = [(i + 1, d, norm(score[d]), matched[d]) for i, d in enumerate(best)]
    got = corpus.ranked_document_search(spark, folder).orderBy("rank").collect()
    assert [(r["rank"], r["doc_id"], norm(r["score"]), r["n_matched"]) for r in got] == want_rank


def test_keyword_in_context(spark, folder, lines):
    want = []
    for r in lines:
        tokens = brute.word_tokens(r["line"])
        for i, token in enumerate(tokens):
            if stem(token) in ("infantri", "reinforc", "brigad", "fire"):
                left, right = [t for t in tokens[:i] if t][-5:], tokens[i + 1 : i + 6]
                want.append((r["doc_id"], r["file_path"], r["line_offset"], i, stem(token), token, " ".join(left), " ".join(right)))
    assert want
    assert sorted(map(tuple, corpus.keyword_in_context(spark, folder).collect())) == sorted(want)


def test_tag_counts(spark, folder, lines, tagger):
    counts = Counter()
    per_doc = defaultdict(Counter)
    propn = defaultdict(lambda: [0, set()])
    for r in lines:
        for tok in brute.class_tokens(r["line"]):
            tag = tagger.tag(tok)
            counts[tag] += 1
            per_doc[r["doc_id"]][tag == "NOUN"] += 1
            if tag == "PROPN":
                propn[tok][0] += 1
                propn[tok][1].add(r["doc_id"])
    nouns, total = counts["NOUN"], sum(counts.values())
    want = Counter({("Noun", nouns): 1, ("Total", total): 1})
    assert rows_of_spark(tagging.noun_and_total(spark, folder)) == want
    assert rows_of_spark(tagging.noun_and_total_separately(spark, folder)) == want
    assert rows_of_spark(tagging.noun_fraction(spark, folder)) == Counter({("Noun Percentage", norm(nouns / total)): 1})
    want_tags = Counter((t, n, norm(n / total)) for t, n in counts.items())
    assert rows_of_spark(tagging.tag_distribution(spark, folder)) == want_tags
    want_docs = Counter((d, c[True] + c[False], c[True], norm(c[True] / (c[True] + c[False])))
                        for d, c in per_doc.items() if c[True] + c[False] > 0)
    assert rows_of_spark(tagging.noun_fraction_per_document(spark, folder)) == want_docs
    want_propn = Counter((t, v[0], len(v[1])) for t, v in propn.items())
    assert rows_of_spark(tagging.proper_noun_counts(spark, folder)) == want_propn


def test_pos_tag_lexicon(spark, folder, lines, tagger):
    got = rows_of_spark(tagging.pos_tag_lexicon(spark, folder), ["file_path", "line_offset", "pos", "token", "tag"])
    want = Counter((r["file_path"], r["line_offset"], i, t, tagger.tag(t))
                   for r in lines for i, t in enumerate(brute.class_tokens(r["line"])))
    assert got == want, diff(got, want)


def test_folder_and_line_kind_totals(spark, folder, lines, tagger):
    per = defaultdict(lambda: [0, 0])
    kinds = defaultdict(lambda: [0, 0])
    for r in lines:
        folder_name = r["file_path"].rsplit("/", 1)[0]
        toks = brute.class_tokens(r["line"])
        per[folder_name][0] += len(toks)
        per[folder_name][1] += sum(tagger.tag(t) == "NOUN" for t in toks)
        stripped = r["line"].strip()
        kind = "blank" if stripped == "" else ("heading" if stripped.startswith("==") and stripped.endswith("==") else "text")
        kinds[kind][0] += 1
        kinds[kind][1] += len(toks)
    want = Counter((f, v[0], v[1], norm(v[1] / v[0]) if v[0] else None) for f, v in per.items())
    assert rows_of_spark(tagging.noun_count_by_folder(spark, folder)) == want
    assert rows_of_spark(tagging.token_totals_by_line_kind(spark, folder)) == Counter(
        (k, v[0], v[1]) for k, v in kinds.items())


def test_tagger_accuracy(spark, folder, tagger):
    stats = defaultdict(lambda: [0, 0])
    for r in brute.table(folder, "tagged_sentences"):
        if r["split"] != "test" or r["tags"] is None or len(r["tags"]) != len(r["tokens"]):
            continue
        for tok, gold in zip(r["tokens"], r["tags"]):
            ok = tagger.tag(tok) == gold
            for key in (gold, "ALL"):
                stats[key][0] += 1
                stats[key][1] += ok
    want = Counter((t, n, c, norm(c / n)) for t, (n, c) in stats.items())
    assert rows_of_spark(tagging.tagger_accuracy(spark, folder)) == want


def test_approximate_queries_within_their_bounds(spark, folder, lines):
    tf = brute.term_frequency(lines, keep_empty=False)
    exact = Counter({r["doc_id"]: 0 for r in lines})
    exact.update(d for (d, _) in tf)
    exact[None] = len({t for (_, t) in tf})
    est = {r["doc_id"]: r["n_terms_est"] for r in approx.approx_distinct_terms(spark, folder).collect()}
    assert set(est) == set(exact)
    close = sum(abs(est[d] - n) <= 0.03 * n for d, n in exact.items())
    assert close >= 0.99 * len(exact)

    df = brute.document_frequency(tf)
    n_docs = len({r["doc_id"] for r in lines})
    top = approx.approx_top_terms_by_df(spark, folder).orderBy("rank").collect()
    assert len(top) == min(100, len(df))
    for r in top:
        assert abs(r["df_est"] - df[r["term"]]) <= 0.01 * n_docs

    lengths = Counter()
    for r in lines:
        lengths[r["doc_id"]] += len(brute.word_tokens(r["line"], keep_empty=False))
    ordered = sorted(lengths.values())
    for r in approx.approx_document_length_quantiles(spark, folder).collect():
        rank_lo = sum(v < r["value"] for v in ordered)
        rank_hi = sum(v <= r["value"] for v in ordered)
        target = r["q"] * len(ordered)
        assert rank_lo - 0.01 * len(ordered) - 1 <= target <= rank_hi + 0.01 * len(ordered) + 1


def test_sampled_noun_fraction_is_close(spark, small_dir):
    exact = tagging.noun_fraction(spark, small_dir).first()["fraction"]
    est = tagging.approx_noun_fraction_sampled(spark, small_dir).first()
    assert est["n_lines_sampled"] > 0
    assert abs(est["fraction_est"] - exact) <= 0.01
