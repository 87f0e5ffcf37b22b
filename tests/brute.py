"""Plain-Python versions of the corpus rules, used as test oracles.

They read the Parquet tables with pyarrow and apply the rules line by line,
character by character, independently of the Spark expressions under test.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from porter_oracle import stem

WORD = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_'")


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def corpus_lines(folder: str) -> list[dict]:
    seen = {}
    for r in table(folder, "article_lines"):
        if r["file_name"].startswith(("_", ".")):
            continue
        key = (r["file_path"], r["line_offset"])
        if key in seen:
            continue
        line = r["line"]
        if r["line_offset"] == 0 and line.startswith("\ufeff"):
            line = line[1:]
        if line.endswith("\r"):
            line = line[:-1]
        seen[key] = {"doc_id": r["file_name"], "file_path": r["file_path"], "line_offset": r["line_offset"],
                     "line": line}
    return list(seen.values())


def split_fields(text: str, is_field_char) -> list[str]:
    """Java String.split on runs of non-field characters."""
    fields, cur, in_field = [], [], False
    for ch in text:
        if is_field_char(ch):
            cur.append(ch)
            in_field = True
        else:
            if in_field:
                fields.append("".join(cur))
                cur, in_field = [], False
    if in_field:
        fields.append("".join(cur))
    if text == "":
        return [""]
    if fields and not is_field_char(text[0]):
        fields.insert(0, "")
    return fields


def word_tokens(line: str, keep_empty: bool = True) -> list[str]:
    toks = split_fields(line, lambda c: c in WORD)
    return toks if keep_empty else [t for t in toks if t != ""]


def _kind(ch: str) -> str:
    cat = unicodedata.category(ch)
    if cat.startswith("L"):
        return "L"
    if cat == "Nd":
        return "D"
    if ch.isspace():
        return " "
    return "S"


def class_tokens(line: str) -> list[str]:
    out, cur, cur_kind = [], "", None
    for ch in line:
        k = _kind(ch)
        if k == " ":
            if cur:
                out.append(cur)
            cur, cur_kind = "", None
            continue
        if cur and k == cur_kind and (k != "S" or ch == cur[-1]):
            cur += ch
        else:
            if cur:
                out.append(cur)
            cur, cur_kind = ch, k
    if cur:
        out.append(cur)
    return out


def term_frequency(lines: list[dict], keep_empty: bool = True) -> dict[tuple[str, str], int]:
    tf = Counter()
    for r in lines:
        for tok in word_tokens(r["line"], keep_empty):
            tf[(r["doc_id"], stem(tok))] += 1
    return dict(tf)


def document_frequency(tf: dict) -> dict[str, int]:
    df = Counter()
    for (_, term) in tf:
        df[term] += 1
    return dict(df)


def tfidf(tf: dict, df: dict, integer: bool) -> dict[tuple[str, str], float]:
    out = {}
    for (doc, term), n in tf.items():
        d = df[term]
        w = math.log(1 + (1 // d if integer else 1 / d))
        out[(doc, term)] = n * w
    return out


class Tagger:
    """The lexicon-and-suffix tag rule, one token at a time."""

    def __init__(self, folder: str):
        sums = defaultdict(int)
        for tok, tag, freq in {(r["token"], r["tag"], r["freq"]) for r in table(folder, "tag_lexicon")}:
            sums[(tok, tag)] += freq
        self.lex = {}
        for (tok, tag), total in sums.items():
            best = self.lex.get(tok)
            if best is None or (-total, tag) < (-best[1], best[0]):
                self.lex[tok] = (tag, total)
        ssum = defaultdict(int)
        for sfx, tag, freq in {(r["suffix"], r["tag"], r["freq"]) for r in table(folder, "tag_suffixes")}:
            ssum[(sfx, tag)] += freq
        self.suffix = {}
        for (sfx, tag), total in ssum.items():
            best = self.suffix.get(sfx)
            if best is None or (-total, tag) < (-best[1], best[0]):
                self.suffix[sfx] = (tag, total)

    def tag(self, token: str) -> str:
        if token in self.lex:
            return self.lex[token][0]
        if token and all(unicodedata.category(c) == "Nd" for c in token):
            return "NUM"
        if not any(unicodedata.category(c).startswith("L") or unicodedata.category(c) == "Nd" for c in token):
            return "PUNCT"
        for k in range(len(token) - 1, 0, -1):
            sfx = token[-k:]
            if sfx in self.suffix:
                return self.suffix[sfx][0]
        return "NOUN"
