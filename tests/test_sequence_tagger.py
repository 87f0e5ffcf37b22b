"""The HMM tagger: held-out accuracy and one tag per class token."""

from __future__ import annotations

import os

import brute
from textmill.operators.sequence_tagger import accuracy, count_tags, load_hmm, saved_tagger, tag_with_model, train_hmm
from textmill.plans.corpus import lines
from textmill.plans.tagging import noun_counts_by_tagger


def held_out(folder):
    return [(r["tokens"], r["tags"]) for r in brute.table(folder, "tagged_sentences")
            if r["split"] == "test" and r["tags"] is not None and len(r["tags"]) == len(r["tokens"])]


def test_hmm_beats_the_context_free_tagger_on_held_out_sentences(spark, small_dir, scratch):
    model_dir = os.path.join(scratch, "model")
    train_hmm(spark.read.parquet(f"{small_dir}/tagged_sentences.parquet"), model_dir)
    model = load_hmm(spark, model_dir)
    test = held_out(small_dir)
    lexicon = brute.Tagger(small_dir)
    lex_acc = sum(lexicon.tag(t) == g for toks, gold in test for t, g in zip(toks, gold)) / sum(len(t) for t, _ in test)
    hmm_acc = accuracy(model, test)
    assert hmm_acc >= 0.8
    assert hmm_acc >= lex_acc - 0.02


def test_tag_with_model_gives_one_tag_per_class_token(spark, tiny_dir, scratch):
    model_dir = os.path.join(scratch, "model")
    train_hmm(spark.read.parquet(f"{tiny_dir}/tagged_sentences.parquet"), model_dir)
    corpus = lines(spark, tiny_dir)
    tagged = tag_with_model(corpus, saved_tagger(spark, model_dir))
    expected = sum(len(brute.class_tokens(r["line"])) for r in brute.corpus_lines(tiny_dir))
    assert tagged.count() == expected
    assert tagged.where("tag is null").count() == 0


def test_noun_counts_by_tagger(spark, tiny_dir, scratch):
    model_dir = train_hmm(spark.read.parquet(f"{tiny_dir}/tagged_sentences.parquet"), os.path.join(scratch, "model"))
    found = {r["tagger"]: r for r in noun_counts_by_tagger(spark, tiny_dir, model_dir).collect()}
    tagger, gold = brute.Tagger(tiny_dir), {(r["file_path"], r["line_offset"]): r["tags"] for r in brute.table(tiny_dir, "gold_line_tags")}
    nouns = n_tokens = n_gold = right = 0
    for line in brute.corpus_lines(tiny_dir):
        tags = [tagger.tag(t) for t in brute.class_tokens(line["line"])]
        nouns, n_tokens = nouns + tags.count("NOUN"), n_tokens + len(tags)
        expected = gold.get((line["file_path"], line["line_offset"]))
        if expected is not None and len(expected) == len(tags):
            n_gold, right = n_gold + len(tags), right + sum(a == b for a, b in zip(tags, expected))
    assert tuple(found["lexicon"]) == ("lexicon", nouns, n_tokens, n_gold, right / n_gold)
    assert (found["hmm"].n_tokens, found["hmm"].n_gold) == (n_tokens, n_gold) and found["hmm"].accuracy >= 0.5


def test_very_long_line_is_tagged_in_pieces(spark, tiny_dir, scratch):
    model_dir = train_hmm(spark.read.parquet(f"{tiny_dir}/tagged_sentences.parquet"), os.path.join(scratch, "model"))
    lines_ = spark.createDataFrame([("d", "p", 0, "fire. " * 125_000), ("d", "p", 9, "")], "doc_id string, file_path string, line_offset long, line string")
    tagged = tag_with_model(lines_, saved_tagger(spark, model_dir))
    assert tuple(tagged.selectExpr("count(*)", "count(distinct pos)", "min(pos)", "max(pos)", "count(distinct token, tag)").first()) == (250_000, 250_000, 0, 249_999, 2)


def test_lines_are_tagged_together_as_one_by_one(spark, tiny_dir, scratch):
    """Viterbi decoding of each line by itself gives the same tags, in a fraction of the steps."""
    model = load_hmm(spark, train_hmm(spark.read.parquet(f"{tiny_dir}/tagged_sentences.parquet"), os.path.join(scratch, "model")))
    k, lines_ = len(model.tags), [[], *(brute.class_tokens(r["line"]) for r in brute.corpus_lines(tiny_dir)), []]
    expected = []
    for tokens in lines_:
        score, back = None, []
        for token in tokens:
            cand = model.log_trans[k][None] if score is None else score[:, None] + model.log_trans[:k]
            back.append(cand.argmax(axis=0))
            score = cand.max(axis=0) + model._emission(token)
        path = [int(score.argmax())] if tokens else []
        for step in reversed(back[1:]):
            path.append(int(step[path[-1]]))
        expected.append([model.tags[i] for i in reversed(path)])
    assert model.tag_lines(lines_) == expected


def test_tags_are_counted_within_tasks(spark):
    """A made-up tagger that knows only ``tag``; a task reports each tag once."""
    class Lengths:
        def tag(self, tokens):
            return [str(len(token)) for token in tokens]

    lines_ = spark.createDataFrame([("d", "p", k, "one three, five") for k in range(50)] + [("d", "p", 50, "")], "doc_id string, file_path string, line_offset long, line string")
    assert {tuple(r) for r in count_tags(lines_.coalesce(1), Lengths).collect()} == {("3", 50), ("5", 50), ("1", 50), ("4", 50)}
    assert count_tags(lines_.limit(0), Lengths).count() == 0
