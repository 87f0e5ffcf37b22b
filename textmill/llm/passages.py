"""Removing passages that an earlier document already has, to the byte.

A passage counts if it is ``length`` bytes long or more. Finding out takes a
sorted list of all suffixes, which no machine can hold. So texts are first cut
where it is cheap to tell what may be equal: every window of ``length`` bytes is
filed under the smallest hash of a short string in it, so equal windows are filed
under the same one, and consecutive windows mostly are too. Windows are dropped
unless another text has a longer string around the same short one.

What is left forms shards: strings of up to a few dozen bytes, whose
Burrows-Wheeler transform is made once, by the task that cut them. Shards with the
same hashes are then merged without their texts and without sorting suffixes
again. The merged order is refined one letter at a time: the letters before the
suffixes, put in order without disturbing equals, give the order by one letter
more. Places where neighbours come apart within ``length`` letters bound the
repeated intervals, and in each of them every document but the first loses the
window.

Defined results: a NULL text is an empty one; repeated rows, which share an id,
count as one document and lose the same bytes; a row without an id stays whole and is no
example for others; an empty table gives an empty table; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.jaccard import mixed, powers
from textmill.llm.shared import packed, shared_keys, shortened, unpacked
from textmill.session import checkpointed, splittable

GRAM = 12
END = 0xFF  # no byte of UTF-8
#: Windows filed together at most, so that a text of one repeated letter is cut as well.
TOGETHER = 256
SHARDS = pa.schema([("bucket", pa.int32()), ("last", pa.binary()), ("entry", pa.binary()), *[(c, pa.binary()) for c in ("doc", "copy", "start", "end")]])
SPANS = pa.schema([(c, pa.int64()) for c in ("doc", "copy", "start", "end")])
SPAN_COLUMNS = "doc bigint, copy bigint, start bigint, end bigint"


def nearest(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def gram_hashes(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all short strings, the smallest in each window, and hashes of the longer strings.

    A window reaches beyond its short string on one side at least by half of what
    the window is longer. So equal windows have a longer string in common too, one that
    begins or ends with the short one.
    """
    up, down = powers(len(text) + 1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((np.frombuffer(text, np.uint8) + np.uint64(1)) * up[:-1], out=sums[1:])
    grams, longer = (mixed((sums[n:] - sums[:-n]) * down[: len(text) - n + 1]) for n in (GRAM, GRAM + (length - GRAM) // 2))
    return grams, nearest(grams, length - GRAM + 1, np.minimum), longer


def window_keys(text: bytes, length: int) -> np.ndarray:
    """Hashes of the longer strings around the short ones that windows are filed under."""
    if len(text) < length:
        return np.empty(0, np.int64)
    grams, least, longer = gram_hashes(text, length)
    around, half = np.zeros(length - GRAM, np.uint64), (length - GRAM) // 2
    reach = nearest(np.concatenate([around, least, around]), length - GRAM - half + 1, np.maximum)
    begins, ends = np.flatnonzero(reach[half:] == grams), np.flatnonzero(reach[: len(grams)] == grams)
    return np.unique(np.concatenate([longer[begins], longer[ends - half]])).view(np.int64)


def filed_windows(text: bytes, length: int, shared: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``key, first, last``: consecutive windows, by where they start, and the hash they are filed under.

    Only windows around a string whose hash is among the ``shared`` ones.
    """
    grams, least, longer = gram_hashes(text, length)
    spare, half, none = length - GRAM, (length - GRAM) // 2, np.uint64(2**64 - 1)
    known = np.isin(shortened(longer, buckets), shared)
    after, before = np.full(len(grams), none), np.full(len(grams), none)
    after[: len(longer)][known] = grams[: len(longer)][known]
    before[half:][known] = grams[half:][known]
    filed = (nearest(after, spare - half + 1, np.minimum)[: len(least)] == least) | (nearest(before, spare - half + 1, np.minimum)[half:] == least)
    at = np.flatnonzero(filed)
    if not len(at):
        return np.empty(0, np.int64), at, at
    begins = np.flatnonzero(np.append(True, (at[1:] != at[:-1] + 1) | (least[at[1:]] != least[at[:-1]])))
    first, last = at[begins], at[np.append(begins[1:], len(at)) - 1]
    if (last - first).max() >= TOGETHER:
        parts = [np.arange(a, b + 1, TOGETHER) for a, b in zip(first, last)]
        last = np.concatenate([np.append(part[1:] - 1, b) for part, b in zip(parts, last)])
        first = np.concatenate(parts)
    return least[first].view(np.int64), first, last


def keys_of_texts(length: int) -> Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]:
    def keys_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        found = [window_keys(text.as_py().encode("utf-8", "surrogatepass"), length) for text in batch["text"]]
        return np.repeat(batch["copy"].to_numpy(), [len(f) for f in found]), np.concatenate([np.empty(0, np.int64), *found])

    return keys_of


def transform(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The Burrows-Wheeler transform of the strings, each followed by ``END``, and the row of each ``END``."""
    text = np.frombuffer(b"\xff".join([*strings, b""]), np.uint8)
    n, reach = len(text), 8
    key = np.zeros(n, np.uint64)
    for k in range(reach):
        key = key << np.uint64(8) | np.roll(text, -k)
    while True:
        order = np.argsort(key)
        ranks = np.append(0, np.cumsum(key[order[1:]] != key[order[:-1]]))
        rank = np.empty(n, np.int64)
        rank[order] = ranks
        if ranks[-1] == n - 1 or reach >= n:
            break
        key = rank * n + np.roll(rank, -reach)
        reach *= 2
    rows = np.empty(n, np.int32)
    rows[order] = np.arange(n, dtype=np.int32)
    return text[order - 1], rows[text == END]


def cut_shards(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """Shards of the windows filed under shared hashes, from ``doc, text, keys``.

    Of equal strings in a batch only the first document's go on; the other
    documents' are known to be repeated, which rows without a transform say.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            pieces: dict[bytes, list[tuple[int, int, int, int]]] = {}
            by_bucket: dict[int, list[tuple[bytes, int, int, int]]] = {}
            for doc, copy, text, keys in zip(*(batch[c] for c in ("doc", "copy", "text", "keys"))):
                text, place = text.as_py().encode("utf-8", "surrogatepass"), (doc.as_py(), copy.as_py())
                for k, a, b in zip(*(c.tolist() for c in filed_windows(text, length, keys.values.to_numpy(), buckets))):
                    pieces.setdefault(text[a : b + length], []).append((*place, a, k))
            repeated = []
            for string, places in pieces.items():
                least = min(places)[0]
                for doc, copy, start, key in places:
                    if doc == least:
                        by_bucket.setdefault(key % buckets, []).append((string, doc, copy, start))
                    else:
                        repeated.append((doc, copy, start, start + len(string)))
            if repeated:
                yield packed(number % buckets, SHARDS, np.empty(0, np.uint8), np.empty(0, np.int32), *np.array(repeated, np.int64).T.copy())
            for bucket, found in by_bucket.items():
                strings, *places = zip(*found)
                doc, copy, start = np.array(places, np.int64)
                yield packed(bucket, SHARDS, *transform(strings), doc, copy, start, start + [len(s) for s in strings])

    return docs.mapInArrow(cut, "bucket int, last binary, entry binary, doc binary, copy binary, start binary, end binary")


def longer_suffixes(lasts: list[np.ndarray]) -> np.ndarray:
    """For every row of the transforms, one after the other, that of the suffix one letter longer."""
    longer, base = np.empty(sum(map(len, lasts)), np.int32), 0
    for last in lasts:
        longer[base + np.argsort(last, kind="stable")] = np.arange(base, base + len(last), dtype=np.int32)
        base += len(last)
    return longer


def merged_transforms(lasts: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows in merged order, and the repeated interval each is in.

    ``lasts`` holds the transforms. Intervals are those of equal first
    ``length`` letters without an ``END``. A row that is alone in its interval is
    dropped on the way: longer suffixes than this one are alone as well.
    """
    last, longer = np.concatenate(lasts), longer_suffixes(lasts)
    merged, interval = np.arange(len(last), dtype=np.int32), np.zeros(len(last), np.int32)
    # Two letters a step, and one to begin with if their number is odd.
    pairs, longer_by_two = last[longer].astype(np.uint16) << 8 | last, longer[longer]
    for depth in range(2 - length % 2, length + 1, 2):
        letters, onward = (last, longer) if depth == 1 else (pairs, longer_by_two)
        letter = letters[merged]
        order = np.argsort(letter, kind="stable")
        letter, interval, merged = letter[order], interval[order], onward[merged[order]]
        apart = np.ones(len(merged) + 1, bool)
        apart[1:-1] = (letter[1:] != letter[:-1]) | (interval[1:] != interval[:-1]) | (letter[1:] & 0xFF == END) | (letter[1:] >> 8 == END)
        interval = np.cumsum(apart[:-1], dtype=np.int32)
        if depth % 4 < 2 or depth == length:
            several = ~(apart[:-1] & apart[1:])
            merged, interval = merged[several], interval[several]
    return merged, interval


def strings_of_rows(lasts: list[np.ndarray], at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The string each row is in and how far from its end, then the length of each string and a 128-bit hash.

    ``at`` holds the row of each string's ``END``, from which its letters are read backwards.
    """
    last, longer = np.concatenate(lasts), longer_suffixes(lasts)
    string, back, owner, step = np.empty(len(last), np.int32), np.zeros(len(last), np.int32), np.arange(len(at)), 0
    size, hashes = np.zeros(len(at), np.int64), np.zeros((2, len(at)), np.uint64)
    hashes[1] = 1
    string[at] = owner
    while len(at):
        inside = last[at] != END
        at, owner, step = at[inside], owner[inside], step + 1
        hashes[:, owner] = mixed(hashes[:, owner] * np.uint64(257) + last[at])
        at = longer[at]
        string[at], back[at], size[owner] = owner, step, step
    return string, back, size, hashes


def repeated_spans(lasts: list[np.ndarray], entries: list[np.ndarray], doc: np.ndarray, end: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``string, start, end`` of what documents other than the first repeat.

    ``doc`` and ``end`` say for each string whose it is and where it ends. A
    string that an earlier document has whole is taken out of its transform first:
    the other rows keep their order, so what is left is the transform of the other strings.
    """
    bases = np.cumsum([0, *map(len, lasts)])
    string, back, size, hashes = strings_of_rows(lasts, np.concatenate([e + base for e, base in zip(entries, bases)]))
    order = np.lexsort((doc, *hashes))
    fresh = np.append(True, (hashes[:, order[1:]] != hashes[:, order[:-1]]).any(0))
    earliest = np.empty(len(doc), np.int64)
    earliest[order] = doc[order[np.flatnonzero(fresh)]][np.cumsum(fresh) - 1]
    whole = np.flatnonzero(doc > earliest)
    stays = (doc == earliest)[string]
    lasts = [last[stays[base : base + len(last)]] for last, base in zip(lasts, bases)]
    string, back = string[stays], back[stays]

    merged, interval = merged_transforms(lasts, length)
    string, back = string[merged], back[merged]
    docs = doc[string]
    starts = np.flatnonzero(np.append(True, interval[1:] != interval[:-1])[: len(interval)])
    least = np.repeat(np.minimum.reduceat(docs, starts), np.diff(np.append(starts, len(docs)))) if len(docs) else docs
    gone = docs > least
    string, start = string[gone], end[string[gone]] - back[gone]
    order = np.lexsort((start, string))
    string, start = string[order], start[order]
    first = np.append(True, (string[1:] != string[:-1]) | (start[1:] != start[:-1] + 1))[: len(start)]
    ends = start[np.append(first[1:], True)[: len(start)]] + length
    return np.append(string[first], whole), np.append(start[first], end[whole] - size[whole]), np.append(ends, end[whole])


def merge_shards(shards: DataFrame, length: int) -> DataFrame:
    """``doc, copy, start, end``: bytes that a document repeats from one with a smaller id."""
    def merge(group: pa.Table) -> pa.Table:
        columns = {c: [unpacked(v, np.int64) for v in group[c].to_pylist()] for c in ("doc", "copy", "start", "end")}
        lasts = [unpacked(v, np.uint8) for v in group["last"].to_pylist()]
        entries = [unpacked(v, np.int32) for v in group["entry"].to_pylist()]
        known = [k for k, last in enumerate(lasts) if not len(last)]
        shard = [k for k, last in enumerate(lasts) if len(last)]
        found = [[columns[c][k] for k in known] for c in SPANS.names]
        if shard:
            doc, copy, end = (np.concatenate([columns[c][k] for k in shard]) for c in ("doc", "copy", "end"))
            string, begins, ends = repeated_spans([lasts[k] for k in shard], [entries[k] for k in shard], doc, end, length)
            for column, values in zip(found, (doc[string], copy[string], begins, ends)):
                column.append(values)
        return pa.table([np.concatenate(c) for c in found], schema=SPANS)

    return shards.groupBy("bucket").applyInArrow(merge, SPAN_COLUMNS)


def without(text: str | None, spans: list[dict] | None) -> tuple[bytes, list[dict]]:
    """The bytes of a text outside of ``spans``, which come in order, and the spans with overlaps joined."""
    data, joined = (text or "").encode("utf-8", "surrogatepass"), []
    for span in () if spans is None else spans:
        if joined and span["start"] <= joined[-1]["end"]:
            joined[-1]["end"] = max(joined[-1]["end"], span["end"])
        else:
            joined.append(dict(span))
    edges = [0, *[edge for span in joined for edge in (span["start"], span["end"])], len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), joined


def drop_repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", kept_col: str = "kept", removed_col: str = "removed") -> DataFrame:
    """``docs`` with the bytes of each text that stay, and the spans removed (byte positions, end exclusive).

    A byte is removed if a string of ``length`` bytes covers it that also starts
    in a document with a smaller id. Strings are judged on the texts as given.
    """
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM}")
    texts = docs.where(F.col(id_col).isNotNull() & (F.octet_length(text_col) >= length)).select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text"))
    buckets = max(8, 8 * docs.rdd.getNumPartitions())
    # Repeated rows of one id may differ in text, so a text is known by its id and its hash.
    texts = texts.select("doc", F.xxhash64("text").alias("copy"), "text")
    # Of equal texts the first stands for all; the others are repeated from end to end.
    slim = texts.select("doc", "copy", F.xxhash64(F.lit(1), "text").alias("check"), F.octet_length("text").cast("bigint").alias("end"))
    firsts = checkpointed(slim.groupBy("copy", "check").agg(F.min("doc").alias("first"), F.max("doc").alias("latest")))
    later = slim.join(splittable(firsts.where("latest > first")), ["copy", "check"]).where("doc > first").select("doc", "copy", F.lit(0).cast("bigint").alias("start"), "end")
    keys = shared_keys(texts, keys_of_texts(length), buckets).groupBy(F.col("doc").alias("copy")).agg(F.collect_set("key").alias("keys"))
    keys = firsts.select(F.col("first").alias("doc"), "copy").join(keys, "copy")
    candidates = texts.join(keys, ["doc", "copy"]).select("doc", "copy", "text", "keys")
    spans = merge_shards(cut_shards(candidates, length, buckets), length).unionByName(later)
    by_text = checkpointed(spans.groupBy("doc", "copy").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_spans")))

    @F.pandas_udf("kept binary, removed array<struct<start: bigint, end: bigint>>")
    def clean(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without(text, found) for text, found in zip(texts, spans)], columns=["kept", "removed"])

    marked = docs.withColumns({"_doc": F.col(id_col).cast("bigint"), "_copy": F.xxhash64(text_col)})
    by_text = by_text.withColumnsRenamed({"doc": "_doc", "copy": "_copy"})
    found = marked.join(by_text, ["_doc", "_copy"], "left").withColumn("_clean", clean(F.col(text_col), F.col("_spans")))
    return found.select(*docs.columns, F.col("_clean.kept").alias(kept_col), F.col("_clean.removed").alias(removed_col))
