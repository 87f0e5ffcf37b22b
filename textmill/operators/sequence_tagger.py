"""Context-aware part-of-speech tagging with a pretrained sequence model.

Two parts:

* :func:`tag_with_model` tags corpus lines with any caller-supplied sentence
  tagger. The model is loaded once per task inside ``mapInPandas`` and each
  line is tagged as one sequence, as a line-by-line tagger would.
* A first-order hidden Markov model: :func:`train_hmm` counts transitions,
  word emissions and suffix emissions with Spark aggregations and saves them
  as Parquet tables in a model folder, on any file system Spark can write to;
  :func:`saved_tagger` loads such a folder, and :class:`HmmTagger` decodes each
  line with the Viterbi algorithm.

A model is as large as the vocabulary of the sentences it was trained on, not
of the corpus. It is sent to the tasks after a check of its size.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.functions.tokenize import class_tokens
from textmill.operators.tagging import gold_examples

START = "<s>"
# Suffix lengths the model keeps for unknown words.
SUFFIX_LENGTHS = (1, 2, 3)
# Words of at least this many characters contribute suffix examples.
MIN_SUFFIX_WORD = 4
# Log emission of a known word under a tag it was never seen with.
UNSEEN_LOG = -25.0
# Pseudo-count weight pulling suffix tag distributions towards the tag prior.
SUFFIX_SMOOTHING = 5.0

# Rows of the largest model that is sent to every task.
MAX_MODEL_ROWS = 5_000_000
# Tokens in one piece of a task's output.
PIECE = 100_000

TAGGED_SCHEMA = "doc_id string, file_path string, line_offset bigint, pos int, token string, tag string"


def train_hmm(tagged_sentences: DataFrame, model_dir: str, split: str = "train") -> str:
    """Count the model's statistics from aligned gold sentences and write them.

    Tables under ``model_dir``: ``transitions`` (prev, tag, n), ``emissions``
    (token, tag, n) and ``suffixes`` (suffix, tag, n). Returns ``model_dir``.
    """
    ex = gold_examples(tagged_sentences, split)
    prev = F.lag("gold").over(Window.partitionBy("sent_id").orderBy("pos"))
    pairs = ex.select(F.coalesce(prev, F.lit(START)).alias("prev"), F.col("gold").alias("tag"))
    pairs.groupBy("prev", "tag").agg(F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(
        f"{model_dir}/transitions")
    ex.groupBy("token", F.col("gold").alias("tag")).agg(F.count(F.lit(1)).alias("n")).write.mode(
        "errorifexists").parquet(f"{model_dir}/emissions")
    suffixes = ex.where(F.length("token") >= MIN_SUFFIX_WORD).select(
        F.explode(F.array(*[F.lower(F.substring("token", -k, k)) for k in SUFFIX_LENGTHS])).alias("suffix"),
        F.col("gold").alias("tag"),
    )
    suffixes.groupBy("suffix", "tag").agg(F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(
        f"{model_dir}/suffixes")
    return model_dir


class HmmTagger:
    """Viterbi decoding: add-one smoothed transitions, word emissions, suffix model for unknown words.

    Takes the three tables that :func:`train_hmm` saves.
    """

    def __init__(self, trans: pd.DataFrame, emis: pd.DataFrame, sfx: pd.DataFrame):
        self.tags = sorted(set(emis["tag"]) | set(trans["tag"]))
        index = {t: i for i, t in enumerate(self.tags)}
        k = len(self.tags)
        counts = np.ones((k + 1, k))
        for prev, tag, n in trans.itertuples(index=False):
            counts[index.get(prev, k), index[tag]] += n
        self.log_trans = np.log(counts / counts.sum(axis=1, keepdims=True))
        tag_totals = np.ones(k)
        for tag, n in emis.groupby("tag")["n"].sum().items():
            tag_totals[index[tag]] += n
        self.log_prior = np.log(tag_totals / tag_totals.sum())
        self.words = self._word_scores(emis, index, tag_totals)
        self.suffixes = self._suffix_scores(sfx, index)
        self.index = index

    def _word_scores(self, table: pd.DataFrame, index: dict, tag_totals: np.ndarray) -> dict:
        """log P(word | tag); a tag never seen with the word gets a floor."""
        word, names = pd.factorize(table["token"])
        tag = table["tag"].map(index).to_numpy(int)
        scores = np.full((len(names), len(index)), UNSEEN_LOG)
        scores[word, tag] = np.log(table["n"].to_numpy() / tag_totals[tag])
        return dict(zip(names, scores))

    def _suffix_scores(self, table: pd.DataFrame, index: dict) -> dict:
        """log P(tag | suffix) - log P(tag), smoothed towards the prior so rare tags are not inflated."""
        suffix, names = pd.factorize(table["suffix"])
        seen = np.tile(SUFFIX_SMOOTHING * np.exp(self.log_prior), (len(names), 1))
        seen[suffix, table["tag"].map(index).to_numpy(int)] += table["n"].to_numpy()
        return dict(zip(names, np.log(seen / seen.sum(axis=1, keepdims=True)) - self.log_prior))

    def _emission(self, token: str) -> np.ndarray:
        if token in self.words:
            return self.words[token]
        lower = token.lower()
        if lower in self.words:
            return self.words[lower]
        if token and all(unicodedata.category(c) == "Nd" for c in token) and "NUM" in self.index:
            return self._forced("NUM")
        if not any(unicodedata.category(c)[0] in "LN" for c in token) and "PUNCT" in self.index:
            return self._forced("PUNCT")
        for n in sorted(SUFFIX_LENGTHS, reverse=True):
            if len(token) > n and lower[-n:] in self.suffixes:
                return self.suffixes[lower[-n:]]
        return np.zeros(len(self.tags))

    def _forced(self, tag: str) -> np.ndarray:
        v = np.full(len(self.tags), -20.0)
        v[self.index[tag]] = 0.0
        return v

    def tag(self, tokens: list[str]) -> list[str]:
        return self.tag_lines([tokens])[0]

    def tag_lines(self, lines: list[list[str]]) -> list[list[str]]:
        """The tags of every line. All lines advance together, so each step is one array operation."""
        order = sorted((i for i, tokens in enumerate(lines) if len(tokens)), key=lambda i: -len(lines[i]))
        found = [[] for _ in lines]
        if not order:
            return found
        k, sizes = len(self.tags), np.array([len(lines[i]) for i in order])
        ids: dict[str, int] = {}
        words = np.array([ids.setdefault(t, len(ids)) for i in order for t in lines[i]])
        emission = np.array([self._emission(t) for t in ids])
        starts = np.cumsum(sizes) - sizes
        # Longest lines first: those that reach a position are always the first ones.
        reach = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), "right")
        scores = np.empty((len(words), k))
        scores[starts] = self.log_trans[k] + emission[words[starts]]
        for pos in range(1, sizes[0]):
            at = starts[: reach[pos]] + pos
            best = (scores[at - 1].T[:, :, None] + self.log_trans[:k, None, :]).max(axis=0)
            scores[at] = best + emission[words[at]]
        # The tag before is looked for only along the best path.
        path = np.empty(len(words), dtype=np.int16)
        ends = starts + sizes - 1
        path[ends] = scores[ends].argmax(axis=1)
        into = np.ascontiguousarray(self.log_trans[:k].T)
        for pos in range(sizes[0] - 1, 0, -1):
            at = starts[: reach[pos]] + pos
            path[at - 1] = (scores[at - 1] + into[path[at]]).argmax(axis=1)
        tags = np.array(self.tags, object)[path]
        for i, start, size in zip(order, starts, sizes):
            found[i] = tags[start : start + size].tolist()
        return found


def tag_with_model(lines: DataFrame, load_model: Callable[[], object]) -> DataFrame:
    """Tag every class token of ``lines``, one line as one sequence.

    ``load_model`` is called once per task and must return an object with a
    ``tag(tokens) -> tags`` method. If it also has ``tag_lines``, that gets many
    lines at once. Returns ``doc_id, file_path, line_offset, pos, token, tag``.
    """
    def tag_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for key, tokens, tags, last in tagged_lines(batches, load_model()):
            for start in range(0, len(tags), PIECE):
                held.append((*key, start, tokens[start : start + PIECE], tags[start : start + PIECE]))
                size += len(held[-1][4])
                if size >= PIECE:
                    yield tagged_rows(held)
                    held, size = [], 0
            if last and held:
                yield tagged_rows(held)
                held, size = [], 0

    return with_class_tokens(lines).mapInPandas(tag_partition, TAGGED_SCHEMA)


def count_tags(lines: DataFrame, load_model: Callable[[], object]) -> DataFrame:
    """``tag, n`` of all class tokens of ``lines`` under a model as in :func:`tag_with_model`, added up within each task."""
    def count_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for _, _, tags, _ in tagged_lines(batches, load_model()):
            counts.update(tags)
        yield pd.DataFrame({"tag": list(counts.keys()), "n": list(counts.values())})

    counted = with_class_tokens(lines).mapInPandas(count_partition, "tag string, n bigint")
    return counted.groupBy("tag").agg(F.sum("n").alias("n"))


def with_class_tokens(lines: DataFrame) -> DataFrame:
    return lines.select("doc_id", "file_path", "line_offset", class_tokens(F.col("line")).alias("tokens"))


def tagged_lines(batches: Iterator[pd.DataFrame], model: object) -> Iterator[tuple]:
    """Key, tokens and tags of every line, and whether it is the last of those tagged together."""
    tag_lines = getattr(model, "tag_lines", None) or (lambda many: [model.tag(tokens) for tokens in many])

    def tagged(rows: list[tuple]) -> Iterator[tuple]:
        for i, ((key, tokens), tags) in enumerate(zip(rows, tag_lines([tokens for _, tokens in rows])), 1):
            yield key, tokens, tags, i == len(rows)

    for batch in batches:
        rows, size = [], 0
        for *key, tokens in batch.itertuples(index=False):
            rows.append((key, list(tokens) if tokens is not None else []))
            size += len(rows[-1][1])
            if size >= PIECE:
                yield from tagged(rows)
                rows, size = [], 0
        if rows:
            yield from tagged(rows)


def tagged_rows(pieces: list[tuple]) -> pd.DataFrame:
    """One row per token from ``doc_id, file_path, line_offset, first position, tokens, tags``."""
    sizes = [len(piece[4]) for piece in pieces]
    doc_id, file_path, line_offset, start, tokens, tags = zip(*pieces)
    return pd.DataFrame({
        "doc_id": np.repeat(np.array(doc_id, object), sizes), "file_path": np.repeat(np.array(file_path, object), sizes),
        "line_offset": np.repeat(np.array(line_offset, np.int64), sizes),
        "pos": np.concatenate([np.arange(a, a + n, dtype=np.int32) for a, n in zip(start, sizes)]),
        "token": np.concatenate(tokens), "tag": np.concatenate(tags)})


def model_tables(spark: SparkSession, model_dir: str) -> list[pd.DataFrame]:
    """The tables of a saved tagger, read by Spark; an error if they are too large to send to every task."""
    tables = [spark.read.parquet(f"{model_dir.rstrip('/')}/{name}") for name in ("transitions", "emissions", "suffixes")]
    n_rows = sum(table.count() for table in tables)
    if n_rows > MAX_MODEL_ROWS:
        raise ValueError(f"the tagger in {model_dir} has {n_rows} rows; at most {MAX_MODEL_ROWS} fit in a task")
    return [table.toPandas() for table in tables]


def load_hmm(spark: SparkSession, model_dir: str) -> HmmTagger:
    """A tagger that :func:`train_hmm` saved."""
    return HmmTagger(*model_tables(spark, model_dir))


def saved_tagger(spark: SparkSession, model_dir: str) -> Callable[[], HmmTagger]:
    """A loader for :func:`tag_with_model` of a tagger that :func:`train_hmm` saved."""
    tables = spark.sparkContext.broadcast(model_tables(spark, model_dir))
    return lambda: HmmTagger(*tables.value)


def accuracy(model: HmmTagger, sentences: list[tuple[list[str], list[str]]]) -> float:
    """Share of tokens tagged as in the gold sentences."""
    total = correct = 0
    for tokens, gold in sentences:
        for p, g in zip(model.tag(tokens), gold):
            total += 1
            correct += p == g
    return correct / total if total else math.nan
