"""The Burrows-Wheeler transform and common prefixes of many texts, built column by column.

Each round puts one more symbol in front of every text's current suffix, last symbols first.
The transform stored so far tells where the longer suffix belongs: suffixes that start with one
symbol keep the order of their remainders. The lengths of common prefixes follow from those of
the remainders. A round reads and writes the arrays once from front to back.
"""

from __future__ import annotations

import numpy as np


class SuffixCollection:
    """Sorted suffixes of a list of byte strings.

    Attributes:
        before: symbol in front of each suffix in sorted order plus one, 0 at the start of a text.
        shared: length of the prefix that each suffix shares with the one sorted before it, at most `cap`.
        place: rank of each whole text among the suffixes.
    """

    def __init__(self, texts: list[bytes], cap: int = 255):
        m = len(texts)
        lengths = np.fromiter(map(len, texts), np.int64, m)
        # Longest texts first, so the texts that still have symbols are always a prefix of the list.
        order = np.argsort(-lengths, kind="stable")
        ends = np.cumsum(lengths)
        symbols = np.frombuffer(b"".join(texts), np.uint8)
        ends, lengths = ends[order], lengths[order]
        # One byte a symbol where none is 255, as in UTF-8, sorts in half the time.
        self.before = np.zeros(m, np.uint8 if symbols.max(initial=0) < 255 else np.uint16)
        self.shared = np.zeros(m, np.uint8)
        self._cap = cap
        self._ends_only = m
        place = np.arange(m)
        live = m
        for column in range(1, int(lengths[0]) + 1 if m else 0):
            live = int(np.searchsorted(-lengths, -column, side="right"))
            place[:live], old = self._insert(place[:live], symbols[ends[:live] - column])
            if live < m:
                place[live:] = np.flatnonzero(old)[place[live:]]
        self.place = np.empty(m, np.int64)
        self.place[order] = place

    def _sorted_symbols(self) -> np.ndarray:
        """Ranks of the suffixes with a symbol in front, by that symbol and then by rank."""
        by_symbol = np.argsort(self.before, kind="stable")
        return by_symbol[np.count_nonzero(self.before == 0) :]

    def _insert(self, place: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        before, shared, n = self.before, self.shared, len(self.before)
        before[place] = symbols.astype(before.dtype) + 1
        tails = self._sorted_symbols()  # the k-th suffix after the bare ends continues in suffix tails[k]
        at = np.empty(n, np.int64)
        at[tails] = np.arange(len(tails))
        k = at[place]
        fresh = np.zeros(len(tails), bool)
        fresh[k] = True

        # A prefix shared with the neighbour in front: one symbol more than the remainders share.
        nexts = k + 1
        nexts = nexts[nexts < len(tails)]
        changed = np.concatenate([k, nexts[~fresh[nexts]]])
        tail, previous = tails[changed], tails[np.maximum(changed - 1, 0)]
        same = (changed > 0) & (before[tail] == before[previous])
        length = np.zeros(len(changed), np.uint8)
        if same.any():
            # From the back to the front, so that each pair of bounds is reduced by itself.
            back = np.flatnonzero(same)[np.argsort(-tail[same])]
            bounds = np.stack([previous[back] + 1, tail[back] + 1], axis=1).ravel()
            least = np.minimum.reduceat(np.append(shared, np.uint8(0)), bounds)[::2]
            length[back] = np.minimum(least.astype(np.int64) + 1, self._cap)

        ends = self._ends_only
        old = np.ones(ends + len(tails), bool)
        old[ends + k] = False
        self.before = np.zeros(len(old), before.dtype)
        self.before[old] = before
        self.shared = np.zeros(len(old), np.uint8)
        self.shared[old] = shared
        self.shared[ends + changed] = length
        return ends + k, old

    def ranks(self, starts: int) -> np.ndarray:
        """Ranks of the suffixes that start at symbols 0 to `starts` - 1 of each text, one row a text.

        `starts` must not exceed the shortest text's length by more than its end.
        """
        tails = self._sorted_symbols()
        out = np.empty((len(self.place), starts), np.int64)
        now = self.place.copy()
        for i in range(starts):
            out[:, i] = now
            now = np.where(now >= self._ends_only, tails[np.maximum(now - self._ends_only, 0)], now)
        return out
