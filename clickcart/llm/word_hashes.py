"""Numpy hashes of the words, and of runs of words, of a whole batch of texts at once.

Words are runs of bytes other than space and the control characters 9 to 13. Hashes depend on
the words alone, not on the white space between them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers over the whole number; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of texts: where each begins and ends in ``raw``, and for each text the
    number of its first word (with the number of all words last)."""

    raw: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self, seed: int) -> np.ndarray:
        """A 64-bit hash of each word: its bytes weighted by random numbers for their places."""
        if not len(self.begin):
            return np.zeros(0, np.uint64)
        sizes = self.end - self.begin
        at = np.cumsum(sizes) - sizes
        place = np.arange(at[-1] + sizes[-1], dtype=np.int64) - np.repeat(at, sizes)
        weights = mixed(np.arange(1, sizes.max() + 1, dtype=np.uint64) * np.uint64(2 * seed + 1)) | np.uint64(1)
        letters = self.raw[~_IS_SPACE[self.raw]].astype(np.uint64) + np.uint64(1)
        return mixed(np.add.reduceat(weights[place] * letters, at))


def words_of(texts: pa.Array) -> Words:
    """Find the words of an Arrow string array without nulls."""
    texts = texts.cast(pa.large_string())
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[edges[0] : edges[-1]] if data else np.zeros(0, np.uint8)
    edges = edges - edges[0]
    word = ~_IS_SPACE[raw]
    # A word also begins where a text begins, and ends where a text ends.
    cut = np.zeros(len(raw) + 1, bool)
    cut[edges] = True
    begin = word.copy()
    begin[1:] &= ~word[:-1] | cut[1:-1]
    end = word.copy()
    end[:-1] &= ~word[1:] | cut[1:-1]
    begin = np.flatnonzero(begin)
    return Words(raw, begin, np.flatnonzero(end) + 1, np.searchsorted(begin, edges))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """For each place, a hash of the ``length`` word hashes from there on."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, power, step = None, 0, words, 1
    factor = np.uint64(0x9E3779B97F4A7C15)
    left = length
    with np.errstate(over="ignore"):
        while left:  # runs of 1, 2, 4, ... words, joined to the run of the asked length
            if left & 1:
                part = power[done : done + n]
                out = part.copy() if out is None else out * factor + part
                done += step
            left >>= 1
            if left:
                power = power[: len(power) - step] * factor + power[step:]
                factor = factor * factor
                step *= 2
    return mixed(out)


def sliding(values: np.ndarray, length: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``length`` values."""
    step = 1
    while 2 * step <= length:
        values = pick(values[:-step], values[step:]) if len(values) > step else values[:0]
        step *= 2
    rest = length - step
    return pick(values[: len(values) - rest], values[rest:]) if rest and len(values) > rest else values[:0] if rest else values
