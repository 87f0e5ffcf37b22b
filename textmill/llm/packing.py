"""Packing tokenized documents into training windows by minimum bin slack.

Each document is tokenized, closed with a separator id and cut into pieces of
one window; only its last piece is shorter. What matters for packing is how
many pieces there are of each length, a table of at most one row a length. A
window is filled by taking the longest piece left and finding, by subset sums
held as the bits of one integer, the multiset of other lengths that comes
closest to the space that remains. That pattern is repeated while pieces of its
lengths last. The pieces themselves never leave the executors: each finds its
window from its rank among the pieces of its length.

Defined results: a NULL text is an empty one, and its only token is the
separator; repeated rows are packed one by one; an empty table gives an empty
table; no other column of the documents is read.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.running import running_totals
from textmill.session import scratch_path

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: That pattern looks back over a run of white space, and runs out of memory on a very long one.
LONG_SPACE = re.compile(r"\s{10000}")
PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"


def byte_encoder(tokenizer_json: str):
    """An encoder with the vocabulary of a byte-level BPE ``tokenizer.json``.

    Such a file writes each byte as a printable character: those that are
    printable in Latin-1 stand for themselves, the others follow from U+0100.
    Ids are merge ranks, so the vocabulary alone defines the encoding.
    """
    import tiktoken

    stored = json.loads(tokenizer_json)
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    as_byte = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    ranks = {bytes(as_byte[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def tokenize_pieces(docs: DataFrame, tokenizer: str | None = None, window: int = 1024, separator: int = 0,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every document in pieces of at most ``window``.

    ``doc_id, start, length, doc_tokens, ids``; ``ids`` holds little-endian
    unsigned 32-bit integers. ``tokenizer`` is the path of a byte-level BPE
    ``tokenizer.json``, by default ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(vocabulary)

        def encode(text: str) -> np.ndarray | list[int]:
            if LONG_SPACE.search(text):
                from tokenizers import Tokenizer  # slower, with equal results

                return Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids
            return encoder.encode_to_numpy(text, allowed_special="all")

        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(encode(text.as_py() or ""), separator).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    rows.append((doc_id.as_py(), start, len(piece), len(ids), piece.tobytes()))
                held += len(ids)
                if held > 2_000_000:
                    yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                    rows, held = [], 0
            if rows:
                yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(cut, PIECES)


def fill(space: int, counts: dict[int, int]) -> dict[int, int]:
    """How many of each length come closest to ``space`` without exceeding it.

    Bit ``s`` of ``sums`` says that some choice adds up to ``s``. Lengths enter
    in groups of 1, 2, 4, ... pieces, and the bits before each group tell, going
    back, whether the group was needed.
    """
    sums, mask, groups = 1, (1 << (space + 1)) - 1, []
    for length in sorted((n for n in counts if 0 < n <= space), reverse=True):
        left, group = min(counts[length], space // length), 1
        while left and not sums >> space & 1:
            group = min(group, left)
            groups.append((length, group, sums))
            sums |= sums << length * group & mask
            left, group = left - group, group * 2
    total, chosen = sums.bit_length() - 1, {}
    for length, group, before in reversed(groups):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + group
            total -= length * group
    return chosen


def window_patterns(counts: dict[int, int], window: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where pieces go, by length and rank among the pieces of that length.

    Rows ``length, first_rank, last_rank, each, first_window, offset``: pieces
    of these ranks lie ``each`` to a window, from ``offset`` on.
    """
    counts, used, rows, windows = dict(counts), dict.fromkeys(counts, 0), [], 0
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        pattern = fill(window - longest, counts)
        counts[longest] += 1
        pattern[longest] = pattern.get(longest, 0) + 1
        times, offset = min(counts[n] // each for n, each in pattern.items()), 0
        for length, each in sorted(pattern.items(), reverse=True):
            rows.append((length, used[length], used[length] + times * each - 1, each, windows, offset))
            used[length] += times * each
            counts[length] -= times * each
            offset += length * each
            if not counts[length]:
                del counts[length]
        windows += times
    return rows


def pack_pieces(pieces: DataFrame, window: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``doc_id, start, length`` and any others)."""
    ranked = running_totals(pieces.withColumn("_one", F.lit(1)), [F.col("length"), F.xxhash64("doc_id", "start"), F.col("doc_id"), F.col("start")], _row="_one")
    lengths = ranked.groupBy("length").agg(F.count(F.lit(1)).alias("n"), F.min("_row").alias("first")).collect()  # at most one row a length
    first = {r["length"]: r["first"] for r in lengths}
    plan = [(n, first[n] + a, first[n] + b, each, w, o) for n, a, b, each, w, o in window_patterns({r["length"]: r["n"] for r in lengths}, window)]
    patterns = pieces.sparkSession.createDataFrame(plan, "_length bigint, _from bigint, _to bigint, _each bigint, _window bigint, _offset bigint")
    fits = (F.col("length") == F.col("_length")) & F.col("_row").between(F.col("_from"), F.col("_to"))
    nth = F.col("_row") - F.col("_from")
    return ranked.join(F.broadcast(patterns), fits).select(
        *pieces.columns,
        (F.col("_window") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_each") * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str | None = None, window: int = 1024) -> DataFrame:
    """The pieces of all documents with their token ids, and where each lies in the training sequences.

    The tokens are stored once; only lengths and keys are sorted to find the places.
    """
    path = scratch_path(docs.sparkSession, "pieces")
    tokenize_pieces(docs, tokenizer, window).withColumn("_piece", F.monotonically_increasing_id()).write.parquet(path, compression="zstd")
    pieces = docs.sparkSession.read.parquet(path)
    places = pack_pieces(pieces.select("_piece", "doc_id", "start", "length"), window).select("_piece", "sequence_id", "offset")
    return pieces.join(places, "_piece").drop("_piece")
