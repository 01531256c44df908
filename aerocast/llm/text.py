"""Words and rolling hashes of texts as NumPy arrays, for use inside Spark tasks.

A word is a run of bytes other than space and tab to carriage return. Hashes are 64-bit
polynomials over a random value per byte, so the hash of any slice of a text comes from
two prefix sums and equal slices hash alike on every machine.
"""

from __future__ import annotations

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_PIECE = 1 << 20  # bytes hashed at a time; bounds the working memory of very long texts

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def encoded(text: str | None, lower: bool = False) -> bytes:
    """UTF-8 bytes of a text, null as empty; `lower` maps A-Z only."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return data.lower() if lower else data


def mixed(h: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values that spreads every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _scales(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), 1 << 14)
        for name, step in (("_powers", _MULTIPLIER), ("_inverses", pow(_MULTIPLIER, -1, 2**64))):
            steps = np.full(size, step, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverses


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of `data[starts[i]:ends[i]]` for each i; `data` holds bytes."""
    powers, inverses = _scales(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in an array of bytes."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACES[data]
    turns = np.flatnonzero(np.diff(inside))
    return turns[0::2], turns[1::2]


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash per word, in order."""
    if len(data) <= _PIECE:
        a = np.frombuffer(data, np.uint8)
        return slice_hashes(a, *word_spans(a))
    parts, at = [], 0
    while at < len(data):
        end = min(at + _PIECE, len(data))
        while end < len(data) and not _SPACES[data[end]]:
            end += 1
        a = np.frombuffer(data, np.uint8, end - at, at)
        parts.append(slice_hashes(a, *word_spans(a)))
        at = end
    return np.concatenate(parts)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of `size` words; a shorter text is one run, an empty one has none."""
    if len(words) == 0:
        return words
    size_now = min(size, len(words))
    n = len(words) - size_now + 1
    h = np.full(n, size_now, np.uint64)
    for i in range(size_now):
        h = mixed(h * np.uint64(_MULTIPLIER) + words[i : i + n])
    return h
