"""Stretches of text that repeat themselves, word for word, over and over.

A run is a stretch of consecutive words with a period: words that many places
apart are equal, and the stretch is at least two periods long. Words are taken
one at a time. Every block of 1, 2, 4, ... words that is complete becomes a
catcher: it waits for its words to come again, two to four block lengths later,
which is where the second half of a square would hold them. A comparison of
suffixes then tells where the repeated part began, and so at which later word
the square is complete. From there on it grows word by word into a run.

Blocks are only consulted while the last four words have occurred before, so
ordinary text costs one lookup a word. Multiples of a period are left out.

Defined results: a NULL or empty text has no runs and collapses to an empty
text; repeated rows each get the same runs; an empty table gives an empty table;
other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words in the shortest run. The four-word test below relies on it.
LEAST = 12
MODULUS, BASE = (1 << 61) - 1, 0x1F3D5B79A2C4E687
RUNS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


class RunCatcher:
    """Finds all runs of at least ``LEAST`` words while words are appended."""

    def __init__(self) -> None:
        self.words: list[bytes] = []
        self.found: list[tuple[int, int, int]] = []  # start, length, period
        self.growing: dict[int, int] = {}  # period: start of a run that reaches the last word
        self.due: dict[int, list[int]] = {}  # last word of a square to come: its periods
        self.first_seen: dict[tuple[bytes | None, ...], int] = {}
        self.groups: list[int] = []  # for each word, where the four words up to it were first seen
        self.known = 0  # words in a row whose group had been seen
        self.sums, self.powers = [0], [1]

    def append(self, *words: bytes) -> None:
        """Take the next words, one after the other."""
        taken, groups, first_seen = self.words, self.groups, self.first_seen
        third, second, last = [None, None, None, *taken[-3:]][-3:]
        for at, word in enumerate(words, len(taken)):
            taken.append(word)
            seen = first_seen.setdefault((third, second, last, word), at)
            groups.append(seen)
            third, second, last = second, last, word
            if seen != at:
                self.known += 1
                self._advance(at)
            elif self.known:
                self.known = 0
                self._end_runs(at)

    def runs(self) -> list[tuple[int, int, int]]:
        """``start, length, period`` of every run, in order; call it after the last word."""
        self._end_runs(len(self.words))
        return sorted(self.found, key=lambda run: (run[0], run[2]))

    def _end_runs(self, end: int, periods: Iterable[int] | None = None) -> None:
        for period in list(self.growing if periods is None else periods):
            start = self.growing.pop(period)
            if end - start >= LEAST:
                self.found.append((start, end - start, period))

    def _advance(self, at: int) -> None:
        words, groups = self.words, self.groups
        if self.growing:
            self._end_runs(at, [p for p in self.growing if words[at - p] != words[at]])
        for period in self.due.pop(at, ()):
            self._start_run(at - 2 * period + 1, period, at)
        size = 1
        while size <= self.known + 3 and 3 * size - 2 <= at:
            newest = (at - 3 * size + 2) // size * size
            for block in (newest, newest - size):
                period = at - size + 1 - block
                if block < 0 or groups[at - period] != groups[at]:
                    continue
                if not self._explained(block, period) and (size <= 4 or self._equal(block, block + period, size)):
                    start = self._first_equal(block, period)
                    if start + 2 * period - 1 <= at:
                        self._start_run(start, period, at)
                    elif period not in (waiting := self.due.setdefault(start + 2 * period - 1, [])):
                        waiting.append(period)
            size *= 2

    def _explained(self, block: int, period: int) -> bool:
        """Whether a growing run from before ``block`` repeats after this many words anyway."""
        for known, start in self.growing.items():
            if start <= block and period % known == 0:
                return True
        return False

    def _start_run(self, start: int, period: int, at: int) -> None:
        if self.words[start : at + 1 - period] == self.words[start + period : at + 1]:
            self.growing[period] = start

    def _first_equal(self, at: int, period: int) -> int:
        """Go back from ``at`` while words equal those a period later."""
        step = 1
        while step:
            if at >= step and self._equal(at - step, at - step + period, step):
                at, step = at - step, 2 * step
            else:
                step //= 2
        return at

    def _equal(self, a: int, b: int, size: int) -> bool:
        """Whether ``size`` words from ``a`` and from ``b`` on have equal hashes."""
        if size == 1:
            return self.words[a] == self.words[b]
        sums, powers = self.sums, self.powers
        while len(sums) <= len(self.words):
            sums.append((sums[-1] * BASE + hash(self.words[len(sums) - 1])) % MODULUS)
            powers.append(powers[-1] * BASE % MODULUS)
        return (sums[a + size] - sums[b + size] - (sums[a] - sums[b]) * powers[size]) % MODULUS == 0


def word_runs(words: Iterable[bytes]) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run in a sequence of words."""
    catcher = RunCatcher()
    catcher.append(*words)
    return catcher.runs()


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by one space, each run cut down to its first period."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:start]
        at = max(at, end)
    return b" ".join(kept + words[at:]).decode("utf-8", "surrogatepass")


def find_repeats(docs: DataFrame, text_col: str = "text", runs_col: str = "runs", collapsed_col: str = "collapsed") -> DataFrame:
    """Add every text's runs, and the text with each run cut down to its first period.

    Words are separated by ASCII white space and numbered from 0.
    """
    @F.pandas_udf(RUNS)
    def repeats(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or "").encode("utf-8", "surrogatepass").split()
            runs = word_runs(words)
            rows.append(([{"start": s, "length": n, "period": p} for s, n, p in runs], collapse(words, runs)))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    found = docs.withColumn("_repeats", repeats(F.col(text_col)))
    return found.withColumns({runs_col: F.col("_repeats.runs"), collapsed_col: F.col("_repeats.collapsed")}).drop("_repeats")
