"""Keys that several documents have, found with one small shuffle.

Keys are 64-bit hashes. Those of a batch of documents travel together, in one row a
bucket and four bytes a key; the bucket says the rest. A short key may stand for
two long ones, so the answer can hold a key that only one document has, but lacks none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

ASKED = pa.schema([("bucket", pa.int32()), ("key", pa.binary()), ("doc", pa.binary()), ("settled", pa.bool_())])


def packed(bucket: int, schema: pa.Schema, *columns) -> pa.RecordBatch:
    """One row, whose arrays are stored as compressed bytes."""
    compress = zstandard.ZstdCompressor(level=1).compress
    values = [compress(c.tobytes()) if isinstance(c, np.ndarray) else c for c in columns]
    return pa.record_batch([pa.array([v], field.type) for v, field in zip((bucket, *values), schema)], schema=schema)


def unpacked(value: bytes, kind: type) -> np.ndarray:
    """An array that ``packed`` stored."""
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(value), kind)


def shortened(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Keys as ``shared_keys`` returns them: a bucket and 32 bits more."""
    return (keys.view(np.uint64) % np.uint64(buckets << 32)).view(np.int64)


def shared_keys(docs: DataFrame, keys_of: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], buckets: int) -> DataFrame:
    """``doc, key`` for every short key that at least two documents have.

    ``keys_of`` returns the documents and 64-bit keys of a batch, an entry each. A
    batch asks about each key for two of its documents at most. Any others then
    know the answer, so a key that most documents have stays small.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            doc, key = keys_of(batch)
            key = shortened(key, buckets)
            order = np.lexsort((doc, key))
            key, doc = key[order], doc[order]
            fresh = np.append(True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1]))[: len(key)]
            key, doc = key[fresh], doc[fresh]
            settled = np.zeros(len(key), bool)
            settled[2:] = key[2:] == key[:-2]
            if settled.any():
                yield packed(number % buckets, ASKED, key[settled], doc[settled], True)
            key, doc = key[~settled], doc[~settled]
            bucket = key % buckets
            # In order of documents, which repeat and so compress well.
            order = np.lexsort((doc, bucket))
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            key, doc = (key // buckets).astype(np.uint32)[order], doc[order]
            for b in np.flatnonzero(np.diff(cuts)):
                yield packed(b, ASKED, key[cuts[b] : cuts[b + 1]], doc[cuts[b] : cuts[b + 1]], False)

    def answer(asked: pa.Table) -> pa.Table:
        known, open_ = [(np.empty(0, np.int64),) * 2], [(np.empty(0, np.int64),) * 2]
        for bucket, key, doc, settled in zip(*(asked[c].to_pylist() for c in ASKED.names)):
            doc = unpacked(doc, np.int64)
            if settled:
                known.append((doc, unpacked(key, np.int64)))
            else:
                open_.append((doc, unpacked(key, np.uint32).astype(np.int64) * buckets + bucket))
        doc, key = map(np.concatenate, zip(*open_))
        order = np.lexsort((doc, key))
        doc, key = doc[order], key[order]
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        sizes = np.diff(np.append(starts, len(key)))
        several = np.repeat(doc[starts] != doc[starts + sizes - 1], sizes)
        known.append((doc[several], key[several]))
        return pa.table(dict(zip(("doc", "key"), map(np.concatenate, zip(*known)))))

    asked = docs.mapInArrow(ask, "bucket int, key binary, doc binary, settled boolean")
    return asked.groupBy("bucket").applyInArrow(answer, "doc bigint, key bigint")
