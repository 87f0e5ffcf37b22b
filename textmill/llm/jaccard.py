"""Near-duplicate documents by exact Jaccard similarity of word shingles.

Which documents are compared. Shingles are put in one order, frequent ones
last. Two sets that are similar enough must share one of their first shingles,
so the documents that have such a shingle in common form a tile, and only tiles
of two or more matter. Documents with equal sets are one from the start.

How they are compared. Sizes rule out pairs that differ too much. A bitmap
signature, in which every shingle flips one bit, rules out more: the number of
differing bits is at most the number of shingles that differ, which bounds the
overlap from above. Signatures double with the size band of the set; a longer
one folds onto a shorter one by exclusive or. Pairs that remain are decided by intersecting the sorted
arrays of shingles.

In which order. First every member of a tile is compared with the smallest one,
which joins most groups of copies in linear time. Then the members of each tile
that are still apart are compared with each other, in blocks of bounded size.
No link is lost: every pair that shares a tile is either joined or compared.

Defined results: a NULL text and one without words have no shingles and are
linked with nothing; a text with fewer words than a shingle is one shingle;
repeated rows are copies; a row without an id gets no component;
an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.components import connected_components
from textmill.llm.shared import shared_keys
from textmill.session import checkpointed, scratch_path, splittable

BITS, SHINGLES_PER_SIGNATURE = 1024, 1500
LOAD_BITS = 22
BLOCK = 2048
BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``BASE`` and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        size = 1 << n.bit_length()
        for k, factor in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a text, A-Z in lower case."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    words = mixed((sums[ends] - sums[starts]) * down[starts])
    width = min(width, len(words))
    joined = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        joined = joined * np.uint64(BASE) + words[k : len(words) - width + 1 + k]
    return np.unique(mixed(joined))


def signature(hashes: np.ndarray) -> bytes:
    """The parity of the shingles that fall on each bit; longer for larger sets."""
    width = BITS << (len(hashes) // SHINGLES_PER_SIGNATURE).bit_length()
    flips = np.bincount((hashes & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(flips.astype(np.uint8)).tobytes()


def folded(bits: bytes, n_words: int) -> np.ndarray:
    """A signature as ``n_words`` 64-bit words."""
    words = np.frombuffer(bits, np.uint64)
    while len(words) > n_words:
        words = words[: len(words) // 2] ^ words[len(words) // 2 :]
    return words


def frequent_buckets(texts: DataFrame, width: int) -> np.ndarray:
    """How frequent shingles are, by hash bucket: 0 for most, more by each doubling from 0.02% of the documents on.

    All texts are counted. A task reports the buckets that stand out from its
    own mean, so what reaches the driver is at most one number a bucket. The
    result only orders shingles; any order finds all pairs.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads, n = np.zeros(1 << LOAD_BITS, np.int32), 0
        for batch in batches:
            for text in batch["text"]:
                np.add.at(loads, (shingle_set(text.as_py(), width) >> np.uint64(64 - LOAD_BITS)).astype(np.int64), 1)
                n += 1
        high = np.flatnonzero(loads > 3 * loads.mean() + 4)
        yield pa.record_batch({"bucket": np.append(high, -1), "load": np.append(loads[high], n).astype(np.int64)})

    loads = texts.mapInArrow(count, "bucket bigint, load bigint").groupBy("bucket").agg(F.sum("load").alias("load"))
    found = loads.toPandas()
    n = int(found.loc[found.bucket < 0, "load"].sum())
    found = found[(found.bucket >= 0) & (found.load * 5000 > n)]
    classes = np.zeros(1 << LOAD_BITS, np.uint8)
    classes[found.bucket.to_numpy(int)] = np.log2(found.load.to_numpy(float) * 5000 / max(n, 1)).astype(np.uint8) + 1
    return classes


def with_signatures(texts: DataFrame, width: int, percent: int, classes: np.ndarray) -> DataFrame:
    """Size, digest, signature and first shingles of every document's set."""
    schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("digest", pa.binary()), ("bits", pa.binary()), ("first", pa.list_(pa.int64()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"], batch["text"]):
                hashes = shingle_set(text.as_py(), width)
                n = len(hashes)
                order = (classes[(hashes >> np.uint64(64 - LOAD_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(59)) | (hashes >> np.uint64(5))
                order.sort()
                first = order[: n - -(-percent * n // 100) + 1] if n else order
                digest = np.array([n, np.bitwise_xor.reduce(hashes), mixed(hashes ^ np.uint64(BASE)).sum()] if n else [0, 0, 0], np.uint64)
                rows.append((doc_id.as_py(), n, digest.tobytes(), signature(hashes), first.view(np.int64)))
            if rows:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return texts.mapInArrow(sign, "id bigint, n bigint, digest binary, bits binary, first array<bigint>")


def possible(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` that sizes (``n_a, n_b``) and signatures (``bits_a, bits_b``) do not rule out."""
    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, x, y in zip((batch["n_a"].to_numpy() + batch["n_b"].to_numpy()).tolist(), batch["bits_a"], batch["bits_b"]):
                x, y = x.as_py(), y.as_py()
                words = min(len(x), len(y)) // 8
                differing = int(np.bitwise_count(folded(x, words) ^ folded(y, words)).sum(dtype=np.int64))
                keep.append((100 + percent) * differing <= (100 - percent) * n)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    close = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    return pairs.where(close).mapInArrow(bounded, "a bigint, b bigint")


def verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough, by exact intersection.

    The ids wanted are written first. Spark then knows their size and, where
    they are few, filters the texts without a shuffle.
    """
    spark, path = texts.sparkSession, scratch_path(texts.sparkSession, "pairs")
    pairs.write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().orderBy("id").write.parquet(f"{path}/ids")
    wanted = spark.read.parquet(f"{path}/ids")

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), width).tobytes() for text in batch["text"]]
            yield pa.record_batch({"id": batch["id"], "shingles": pa.array(sets, pa.binary())})

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = checkpointed(texts.join(wanted, "id", "left_semi").mapInArrow(arrays, "id bigint, shingles binary").dropDuplicates(["id"]))
    x = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(y, "b").join(x, "a").select("a", "b", "x", "y").mapInArrow(similar, "a bigint, b bigint")


def pairs_apart(tiles: DataFrame, signs: DataFrame, percent: int) -> DataFrame:
    """Pairs within a tile that are in different components and may be linked.

    ``tiles`` has ``tile, id, component``, ``signs`` has ``id, n, bits``. A tile of more than
    ``BLOCK`` members is split into blocks, and each two blocks meet in a task
    of their own.
    """
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("n", ignore_index=True)
        ids, n, component, block = (rows[c].to_numpy() for c in ("id", "n", "component", "block"))
        words, left, right = rows["bits"].map(len).to_numpy() // 8, key[1], key[2]
        by_width = {}
        for width in set(words.tolist()):  # sets close in size have signatures of this width or the next
            near = np.flatnonzero((words == width) | (words == 2 * width))
            by_width[width] = np.zeros((len(rows), width), np.uint64)
            by_width[width][near] = [folded(rows["bits"][k], width) for k in near]
        found = []
        for i in range(len(rows) - 1):
            to = np.searchsorted(n, n[i] * 100 // percent, "right")
            other = np.arange(i + 1, to)
            other = other[(component[i + 1 : to] != component[i]) & ((left == right) | (block[i + 1 : to] != block[i]))]
            if len(other):
                bits = by_width[words[i]]
                differing = np.bitwise_count(bits[other] ^ bits[i]).sum(1, dtype=np.int64)
                other = other[(100 + percent) * differing <= (100 - percent) * (n[i] + n[other])]
                found.append(np.stack([np.minimum(ids[i], ids[other]), np.maximum(ids[i], ids[other])], 1))
        return pd.DataFrame(np.concatenate(found) if found else np.empty((0, 2), np.int64), columns=["a", "b"])

    sizes = tiles.groupBy("tile").agg(F.count(F.lit(1)).alias("members"), F.min("component").alias("low"), F.max("component").alias("high"))
    apart = sizes.where("low <> high and members > 2").select("tile", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"))
    rows = tiles.join(splittable(apart), "tile").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, F.col("block")).alias("left"), F.greatest(k, F.col("block")).alias("right")))
    rows = rows.withColumn("meet", F.explode(meets)).select("tile", "meet.*", "id", "component", "block").join(signs, "id")
    return rows.groupBy("tile", "left", "right").applyInPandas(compare, "a bigint, b bigint").distinct()


def first_shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ids and first shingles of a batch of documents, one entry each."""
    first = batch["first"]
    return np.repeat(batch["id"].to_numpy(), first.value_lengths().to_numpy()), first.flatten().to_numpy()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Two documents are linked if the intersection of their sets is at least
    ``percent`` of the union; a component is named by its smallest id.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = checkpointed(with_signatures(texts, width, percent, frequent_buckets(texts, width)))
    # One document stands for all with an equal set.
    distinct = signed.where("n > 0 and id is not null").groupBy("digest").agg(F.min(F.struct("id", "n", "bits", "first")).alias("s")).select("digest", "s.*")
    distinct = checkpointed(distinct)
    # Most first shingles occur in one document and leave here.
    buckets = max(8, 8 * docs.rdd.getNumPartitions())
    entries = checkpointed(shared_keys(distinct.select("id", "first"), first_shingles, buckets).withColumnRenamed("doc", "id"))
    # A tile is known by its number of members and two hashes over them; many
    # shingles of a copied passage give the same tile.
    tiled = entries.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.min("id").alias("centre"), F.bit_xor(F.xxhash64("id")).alias("h1"),
                                       F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("h2"))
    kept = tiled.groupBy("members", "centre", "h1", "h2").agg(F.min("key").alias("key")).select("key", "centre")
    tiles = checkpointed(entries.join(splittable(kept), "key").select(F.col("key").alias("tile"), "centre", "id"))

    signs = distinct.select("id", "n", "bits")
    centres = signs.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("bits").alias("bits_a"))
    spokes = tiles.where("centre <> id").select(F.col("centre").alias("a"), "id").distinct()
    members = signs.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("bits").alias("bits_b"))
    spokes = spokes.withColumnRenamed("id", "b").join(members, "b").join(centres, "a")
    links = checkpointed(verified(possible(spokes, percent), texts, width, percent))

    joined = connected_components(links).withColumnRenamed("node", "id")
    placed = tiles.select("tile", "id").join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    links = links.unionByName(verified(pairs_apart(placed, signs, percent), texts, width, percent))
    components = connected_components(links).withColumnRenamed("node", "first_id")

    classes = distinct.select("digest", F.col("id").alias("first_id")).join(components, "first_id", "left")
    classes = classes.select("digest", F.coalesce("component", "first_id").alias("component"))
    return signed.select("id", "n", "digest").join(splittable(classes), "digest", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each component, that with the smallest id; columns unchanged.

    An id stands for one document: repeated rows of the id that stays all stay,
    and so do rows without an id.
    """
    later = near_duplicates(docs.where(F.col(id_col).isNotNull()), width, percent, id_col, text_col).where("doc_id <> component_id")
    later = later.select(F.col("doc_id").alias("_later")).distinct()
    return docs.join(later, F.col(id_col) == F.col("_later"), "left_anti")
