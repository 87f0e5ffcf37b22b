"""Finding credentials by pattern and by learned format.

Three patterns find credentials that announce themselves. What they find also
serves as labelled examples for grammar inference: the examples are stored in a
prefix tree, and states whose continuations are statistically alike are merged
(the ALERGIA algorithm), which gives a probabilistic automaton of what
credentials look like. A second automaton learns ordinary tokens. Every other
token of every text that is as long as a credential can be is then scored by
both, and one that reads much more like a credential is reported as ``format``.

Defined results: a NULL or empty text has no spans; repeated rows each get the
same spans; an empty table gives an empty table; with no labelled credential in
the corpus only the patterns report; other columns pass through.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "format")
PATTERNS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{32,}"),
}
KEYWORDS = ("passw", "secret", "token", "apikey", "api_key")
#: Other tokens of at least the length from which an announced credential counts.
LONG_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
#: Characters that formats tell apart; any other stands for itself.
CLASSES = str.maketrans({c: k for k, chars in {"0": "0123456789", "f": "abcdef", "z": "ghijklmnopqrstuvwxyz", "F": "ABCDEF",
                                 "Z": "GHIJKLMNOPQRSTUVWXYZ"}.items() for c in chars})
#: Parts in which a group of tokens is ranked before it is ranked as a whole.
PARTS = 64
SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"


def pattern_spans(text: str) -> list[tuple[int, int, str, str]]:
    """``start, end, kind, credential`` of every pattern match that is long enough."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        found += [(m.start(), m.end(), "assign", m[2]) for m in PATTERNS["assign"].finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access", m[0]) for m in PATTERNS["access"].finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), m.end(), "hex", m[0]) for m in PATTERNS["hex"].finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def other_tokens(text: str, spans: list[tuple[int, int, str, str]]) -> Iterator[re.Match]:
    """Long tokens that no pattern match touches. ``spans`` are in order of their start."""
    coming, reach = 0, 0
    for token in LONG_TOKEN.finditer(text):
        while coming < len(spans) and spans[coming][0] < token.end():
            reach = max(reach, spans[coming][1])
            coming += 1
        if reach <= token.start():
            yield token


class Automaton:
    """A probabilistic automaton over character classes, inferred from examples.

    ``alpha`` is the significance level at which two states count as different.
    """

    def __init__(self, examples: Iterable[str], alpha: float = 0.05):
        self.next: list[dict[str, int]] = [{}]
        self.count: list[Counter] = [Counter()]  # by symbol; "" ends the token
        self.margin = math.sqrt(0.5 * math.log(2 / alpha))
        for example in examples:
            state = 0
            for symbol in symbols(example):
                self.count[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.count.append(Counter())
                state = self.next[state][symbol]
            self.count[state][""] += 1
        self._merge_states()

    def _merge_states(self) -> None:
        settled = [0]
        edges = [(0, symbol) for symbol in sorted(self.next[0])]
        while edges:
            edges.sort(key=lambda e: -self.count[e[0]][e[1]])
            parent, symbol = edges.pop(0)
            state = self.next[parent][symbol]
            if state in settled:
                continue
            match = next((s for s in settled if self._alike(s, state)), None)
            if match is None:
                settled.append(state)
            else:
                self.next[parent][symbol] = match
                self._fold(match, state)
            known = set(settled)
            edges = [(s, x) for s in settled for x, to in self.next[s].items() if to not in known]

    def _alike(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.count[a].total(), self.count[b].total()
            if n and m:
                bound = self.margin * (n ** -0.5 + m ** -0.5)
                if any(abs(self.count[a][x] / n - self.count[b][x] / m) > bound for x in {*self.count[a], *self.count[b]}):
                    return False
                pairs += [(self.next[a][x], self.next[b][x]) for x in self.next[b] if x in self.next[a]]
        return True

    def _fold(self, into: int, state: int) -> None:
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            self.count[into].update(self.count[state])
            for symbol, to in self.next[state].items():
                if symbol in self.next[into]:
                    pairs.append((self.next[into][symbol], to))
                else:
                    self.next[into][symbol] = to

    def likelihood(self, token: str) -> float:
        """Mean log probability of a symbol; what was never seen counts as one in a thousand."""
        state: int | None = 0
        total = 0.0
        for symbol in symbols(token):
            seen = self.count[state] if state is not None else Counter()
            total += math.log(max(seen[symbol] / max(1, seen.total()), 1e-3))
            state = self.next[state].get(symbol) if state is not None else None
        return total / max(1, len(token))


def symbols(token: str) -> str:
    return token.translate(CLASSES)


class FormatModel:
    """Automata of credentials and of ordinary tokens, and the score that separates them."""

    def __init__(self, credentials: list[str], ordinary: list[str]):
        held_out = credentials[::4]
        self.credentials = Automaton(c for i, c in enumerate(credentials) if i % 4 or len(credentials) < 4)
        typical = sorted(self.credentials.likelihood(c) for c in held_out)
        self.least = typical[len(typical) // 20] if typical else math.inf
        # Credentials that nothing announces are among the other tokens and must not pass for ordinary.
        # A plain number is likely under any format with digits, so that says nothing about it.
        self.ordinary = Automaton(t for t in ordinary if t.isdigit() or self.credentials.likelihood(t) < self.least)
        self.judged: dict[str, bool] = {}  # by symbols, which most words share with others

    def accepts(self, token: str) -> bool:
        shape = symbols(token)
        if shape not in self.judged:
            if len(self.judged) >= 100_000:
                self.judged.clear()
            score = self.credentials.likelihood(token)
            self.judged[shape] = score >= self.least and score > self.ordinary.likelihood(token) + 0.2
        return self.judged[shape]


def learn_formats(docs: DataFrame, text_col: str = "text", examples: int = 1000, longest: int = 200) -> FormatModel | None:
    """Fit a model on the credentials that patterns find and on other tokens.

    Every text is searched; of the distinct tokens found, those with the
    ``examples`` smallest hashes are used of credentials, of other tokens under
    16 characters and of longer ones, which are rare. None without credentials.
    """
    @F.pandas_udf("array<struct<label: boolean, token: string>>")
    def labelled(texts: pd.Series) -> pd.Series:
        def tokens(text: str | None) -> list[dict]:
            spans = pattern_spans(text or "")
            found = {(True, s[3]) for s in spans} | {(False, m[0]) for m in other_tokens(text or "", spans)}
            return [{"label": label, "token": token} for label, token in found if len(token) <= longest]

        return texts.map(tokens)

    tokens = docs.select(F.explode(labelled(F.col(text_col))).alias("t")).select("t.*").distinct()
    # Few can be among the first of their group, and those are among the first of any part of it.
    group, order = ["label", ~F.col("label") & (F.length("token") < 16)], [F.xxhash64("token"), F.col("token")]
    for parts in ([F.pmod(F.hash("token"), F.lit(PARTS))], []):
        tokens = tokens.withColumn("n", F.row_number().over(Window.partitionBy(*group, *parts).orderBy(*order))).where(F.col("n") <= examples)
    by_label: dict[bool, list[str]] = defaultdict(list)
    for row in sorted(tokens.collect(), key=lambda row: (row["n"], row["token"])):
        by_label[row["label"]].append(row["token"])
    return FormatModel(by_label[True], by_label[False]) if by_label[True] else None


def all_spans(text: str, model: FormatModel | None) -> list[tuple[int, int, str]]:
    spans = pattern_spans(text)
    learned = [(m.start(), m.end(), "format") for m in other_tokens(text, spans) if model and model.accepts(m[0])]
    return sorted([*[s[:3] for s in spans], *learned], key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(docs: DataFrame, text_col: str = "text", spans_col: str = "secret_spans") -> DataFrame:
    """Add the spans of credentials, in code points with the end exclusive, in order of their start."""
    model = learn_formats(docs, text_col)

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [{"kind": k, "start": a, "end": b} for a, b, k in all_spans(text or "", model)])

    return docs.withColumn(spans_col, spans(F.col(text_col)))


def redact_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every credential replaced by ``mask``; nothing else changes."""
    model = learn_formats(docs, text_col)

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        def clean(text: str | None) -> str | None:
            parts, at = [], 0
            for start, end, _ in all_spans(text or "", model):
                if start >= at:
                    parts += [text[at:start], mask]
                at = max(at, end)
            return "".join([*parts, text[at:]]) if parts else text

        return texts.map(clean)

    return docs.withColumn(text_col, redacted(F.col(text_col)))


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Credentials of every document: counts by kind, all spans as text, and a digest of the pattern matches."""
    found = find_secrets(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text")), "_text", "_spans")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str):
        return F.size(F.filter("_spans", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(listed(F.filter("_spans", lambda s: s["kind"] != "format")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("_spans")).alias("spans"),
    )
