"""Context-triggered piecewise fingerprints of whole texts.

A rolling hash of the last seven characters decides where a text is cut, so an
edit moves only the cuts around it. Each chunk becomes one letter of a large
alphabet, and two fingerprints are compared by the edit distance of their
letters. The average chunk grows with the text, by powers of two; a fingerprint
holds the letters for its own chunk size and for the next, so texts whose
lengths differ by up to about two are still comparable.

Defined results: a NULL text is an empty one, whose fingerprint has no letters;
it is wholly like another empty text and unlike any other; equal texts have
equal fingerprints.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

REACH = 7
CHUNKS = 64
#: Chunks are written with 16,384 ideographs from U+4E00 on, so that one letter is one chunk.
FIRST_LETTER, LETTERS = 0x4E00, 1 << 14


def fingerprint_text(text: str) -> str:
    """``size:letters:letters`` for chunks of ``size`` and of twice that size."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint32)
    size = 1 << max(0, (len(codes) - 1) // CHUNKS).bit_length()
    rolling = np.zeros(len(codes), np.uint32)
    for back in range(min(REACH, len(codes))):
        rolling[back:] += (codes[: len(codes) - back] + np.uint32(1)) * np.uint32(pow(0x9E3779B1, back + 1, 1 << 32))
    rolling ^= rolling >> np.uint32(15)
    rolling *= np.uint32(0x85EBCA6B)
    rolling ^= rolling >> np.uint32(13)
    return f"{size}:{chunk_letters(rolling, size)}:{chunk_letters(rolling, 2 * size)}"


def chunk_letters(rolling: np.ndarray, size: int) -> str:
    """A letter for each chunk; chunks are ``size`` long on average and an eighth of it at least."""
    if not len(rolling):
        return ""
    triggers = np.flatnonzero((rolling & np.uint32(size - 1)) == size - 1) + 1
    least, starts, at = max(1, size // 8), [0], 0
    while (k := np.searchsorted(triggers, at + least)) < len(triggers) and triggers[k] < len(rolling):
        at = int(triggers[k])
        starts.append(at)
    mixed = np.add.reduceat((rolling * np.uint32(0xC2B2AE35)) ^ (rolling >> np.uint32(16)), starts)
    letters = (mixed ^ (mixed >> np.uint32(14))) & np.uint32(LETTERS - 1)
    return (letters + np.uint32(FIRST_LETTER)).astype("<u4").tobytes().decode("utf-32-le")


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of each text."""
    return texts.map(lambda text: fingerprint_text(text or ""))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1.

    Letters are compared at each chunk size that both have; the better result
    counts. Without a common size the texts differ too much in length: 0.
    """
    parts_a, parts_b = F.split(a, ":"), F.split(b, ":")
    size_a, size_b = parts_a[0].cast("bigint"), parts_b[0].cast("bigint")

    def alike(x: Column, y: Column) -> Column:
        longest = F.greatest(F.char_length(x), F.char_length(y))
        return F.when(longest == 0, 1.0).otherwise(1 - F.levenshtein(x, y) / longest)

    different = F.when(size_a == size_b, F.greatest(alike(parts_a[1], parts_b[1]), alike(parts_a[2], parts_b[2]))).when(
        size_a == 2 * size_b, alike(parts_a[1], parts_b[2])).when(2 * size_a == size_b, alike(parts_a[2], parts_b[1])).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(different)
