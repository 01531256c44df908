"""Periodic runs of words: stretches that repeat one phrase three times or more without a break.

Words are appended to a text from left to right. Every completed block of a power of two words, at
a multiple of its own length, has a catcher. With each word that is appended, the last words of
the text are compared with the catcher's block; when they equal it at a distance of one to two
block lengths, that distance is a candidate period. From there on the text is compared with itself
at that distance, word by word. As soon as the comparison has held for a whole period it has found
a square, and with every further word the squares merge into one run, until a word differs.

Each run is caught: one that repeats three times has a block of at least half its period, and the
same words one period on, inside it. Appending works on arrays of words, so the many comparisons
that fail at once cost little.
"""

from __future__ import annotations

from bisect import bisect_right
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from aerocast.llm.tables import in_batches
from aerocast.llm.text import encoded

SHORTEST = 24  # words of a run
TIMES = 3  # periods of a run
_FIRST = 3  # the smallest blocks have 2**3 words; they also catch all smaller periods
_BATCH = 1 << 16  # words appended at a time
# Odd factors, one for each block length. Unequal blocks that hash alike cost a comparison, no more.
_SCRAMBLE = np.random.default_rng(12).integers(0, 2**62, 48, dtype=np.uint64) * np.uint64(4) + np.uint64(3)


class SquareCatcher:
    """Finds the periodic runs of a text while words, given as numbers, are appended to it.

    Periods over `longest` may be missed.
    """

    def __init__(self, longest: int = 1 << 40):
        self.longest = longest
        self.words = np.empty(0, np.int64)
        self.size = 0
        self._windows: list[tuple[int, np.ndarray]] = []  # per block length: first position kept, hashes from there on
        self._open: dict[int, int] = {}  # period -> start of a comparison that has held up to the last word
        self._closed: set[tuple[int, int, int]] = set()  # start, end, period

    def append(self, words: np.ndarray) -> None:
        old, self.size = self.size, self.size + len(words)
        if self.size > len(self.words):
            self.words = np.concatenate([self.words[:old], np.empty(max(self.size, 2 * old) - old, np.int64)])
        self.words[old : self.size] = words
        held = [(start, self._held_until(old, period), period) for period, start in self._open.items()]
        self._open = {}
        for stretch in held:
            self._keep(*stretch)
        for level, at, back in self._catches():
            self._compare(level, at, back, held)

    def runs(self) -> list[tuple[int, int, int]]:
        """(start, length, smallest period) of every run in the text so far, in order."""
        ends = [(start, self.size, period) for period, start in self._open.items()]
        smallest: dict[tuple[int, int], int] = {}
        for start, end, period in [*self._closed, *ends]:
            if end - start >= max(SHORTEST, TIMES * period):
                smallest[start, end] = min(period, smallest.get((start, end), period))
        return sorted((start, end - start, period) for (start, end), period in smallest.items())

    def _catches(self):
        """(block length, positions, distances) where the newly completed windows equal a catcher's block."""
        hashes, first, level = None, 0, 0
        while self.size >= 1 << level and (level <= _FIRST or 1 << level <= self.longest):
            length = 1 << level
            kept_from, kept = self._windows[level] if level < len(self._windows) else (0, np.empty(0, np.uint64))
            fresh = kept_from + len(kept)  # the first window that is not known yet
            if level == 0:
                new = self.words[fresh : self.size].view(np.uint64) * _SCRAMBLE[0]
                new ^= new >> np.uint64(29)
            else:
                below = hashes[fresh - first :]
                new = below[: len(below) - length // 2] * _SCRAMBLE[level]
                new += below[length // 2 :]
            hashes, first = np.concatenate([kept, new]), kept_from
            if level >= _FIRST:
                for blocks_back in (0, 1) if level == _FIRST else (1,):
                    begin = max(fresh, first + blocks_back * length)
                    block = ((begin >> level) - blocks_back) << level
                    watched = hashes[block - first :: length].repeat(length)[begin % length :]
                    windows = hashes[begin - first :]
                    at = begin + np.flatnonzero(windows == watched[: len(windows)])
                    back = at - (((at >> level) - blocks_back) << level)
                    if back.any():
                        yield length, at[back > 0], back[back > 0]
            # Later windows are compared with blocks up to two lengths back, and longer windows start here.
            keep = max(first, (max(0, self.size - 3 * length) >> level) << level)
            self._windows[level : level + 1] = [(keep, hashes[keep - first :])]
            level += 1

    def _compare(self, length: int, at: np.ndarray, back: np.ndarray, found: list[tuple[int, int, int]]) -> None:
        """Open a comparison for each catch that no known stretch explains."""

        def unexplained(start: int, end: int, period: int) -> np.ndarray:
            return (at - back < start) | (at + length > end) | (back % period != 0)

        for stretch in found:
            left = unexplained(*stretch)
            at, back = at[left], back[left]
        while len(at):
            period = int(back[0])
            start, end = self._held_since(int(at[0]), period) - period, self._held_until(int(at[0]), period)
            if end >= at[0] + length:
                found.append((start, end, period))
                self._keep(start, end, period)
            left = unexplained(start, end, period)
            left[0] = False
            at, back = at[left], back[left]

    def _keep(self, start: int, end: int, period: int) -> None:
        if end == self.size:
            self._open[period] = start
        elif end - start >= max(SHORTEST, TIMES * period):
            self._closed.add((start, end, period))

    def _held_until(self, at: int, period: int) -> int:
        """First position from `at` on whose word differs from the one `period` before it."""
        step = 64
        while at < self.size:
            end = min(at + step, self.size)
            differs = self.words[at:end] != self.words[at - period : end - period]
            if differs.any():
                return at + int(differs.argmax())
            at, step = end, 2 * step
        return at

    def _held_since(self, at: int, period: int) -> int:
        """First position of the stretch before `at` in which each word equals the one `period` before it."""
        step = 64
        while at > period:
            begin = max(at - step, period)
            differs = self.words[begin:at] != self.words[begin - period : at - period]
            if differs.any():
                return at - int(differs[::-1].argmax())
            at, step = begin, 2 * step
        return at


def runs_of(texts: list[list]) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of the periodic runs of each text, given as lists of words.

    The texts are appended to one, each followed by a word that occurs nowhere else, so no run
    leaves its text.
    """
    numbers: dict = {}
    ids = np.empty(sum(map(len, texts)) + len(texts), np.int64)
    begins, at = [], 0
    for i, words in enumerate(texts):
        begins.append(at)
        ids[at : at + len(words)] = [numbers.setdefault(w, len(numbers)) for w in words]
        at += len(words) + 1
        ids[at - 1] = -1 - i
    catcher = SquareCatcher(max(map(len, texts), default=0) // TIMES)
    for i in range(0, len(ids), _BATCH):
        catcher.append(ids[i : i + _BATCH])
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in catcher.runs():
        text = bisect_right(begins, start) - 1
        found[text].append((start - begins[text], length, period))
    return found


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that a run only repeats, joined by single spaces."""
    if not runs:
        return b" ".join(words)
    repeats = np.zeros(len(words), bool)
    for start, length, period in runs:
        repeats[start + period : start + length] = True
    return b" ".join([w for w, r in zip(words, repeats.tolist()) if not r])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text, and the text without their repeats.

    Args:
        docs: `doc_id` and `text`; other columns are ignored. Words are parted by space and by tab
            to carriage return; texts without words, null ones included, have no runs.

    Returns one row per row of `docs`: doc_id; runs, an array of structs (start, length, period) in
    words, ordered by start and period; strongest, the one of these that repeats most often, the
    first on ties, or null; collapsed, the text with each run cut to its first period and single
    spaces between words. A run has at least 24 words and three periods, cannot be extended, and
    has no smaller period.
    """

    def convert(columns: dict) -> dict:
        out = {"doc_id": columns["doc_id"], "runs": [], "strongest": [], "collapsed": []}
        waiting, size = [], 0
        for i, text in enumerate(columns["text"], 1):
            waiting.append(encoded(text).split())
            size += len(waiting[-1])
            if size < _BATCH and i < len(columns["text"]):
                continue
            for words, runs in zip(waiting, runs_of(waiting)):
                best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
                named = [dict(zip(("start", "length", "period"), r)) for r in runs]
                out["runs"].append(named)
                out["strongest"].append(named[runs.index(best)] if runs else None)
                out["collapsed"].append(collapsed(words, runs).decode("utf-8", "surrogatepass"))
            waiting, size = [], 0
        return out

    run = "struct<start: long, length: long, period: long>"
    return in_batches(docs.select("doc_id", "text"), f"doc_id long, runs array<{run}>, strongest {run}, collapsed string", convert)
