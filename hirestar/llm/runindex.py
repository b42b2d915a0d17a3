"""A run-length compressed Burrows-Wheeler index of a text, in one task.

Sorting all suffixes and writing down the letter before each gives the
transform.  In repetitive texts it consists of few long runs.  The length of the
longest match between a suffix and its neighbour in sorted order only has to be
measured where a run begins or ends: within a run, it is one less than at the
text position before.  So samples at run ends, streamed over the text, give the
matching statistics of every position.
"""

from __future__ import annotations

import numpy as np

from hirestar.llm.hashing import U64


def _eights(text: np.ndarray) -> np.ndarray:
    """Eight bytes from each position as one number, the first byte leading."""
    padded = np.zeros(len(text) + 8, np.uint8)
    padded[:len(text)] = text
    out = np.zeros(len(text), U64)
    for j in range(8):
        out = (out << U64(8)) | padded[j:j + len(text)]
    return out


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    n, keys, step = len(text), _eights(text), 8
    while True:
        order = np.argsort(keys)
        keys = keys[order]
        new = np.ones(n, U64)
        new[1:] = keys[1:] != keys[:-1]
        rank = np.empty(n, U64)
        rank[order] = np.cumsum(new)
        if not n or int(rank[order[-1]]) == n:
            return order
        keys = rank << U64(32)
        keys[:max(0, n - step)] |= rank[step:]
        step *= 2


def common_prefix(eights: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at a and b share, pair by pair."""
    length, alive, n = np.zeros(len(a), np.int64), np.arange(len(a)), len(eights)
    while len(alive):
        x, y = a[alive] + length[alive], b[alive] + length[alive]
        inside = (x < n) & (y < n)
        alive, x, y = alive[inside], x[inside], y[inside]
        differ = eights[x] ^ eights[y]
        same = differ == 0
        rest = differ[~same]
        length[alive[~same]] += sum((rest >> U64(8 * k)) == 0 for k in range(1, 8))
        alive = alive[same]
        length[alive] += 8
    return np.minimum(length, n - np.maximum(a, b))


class RunIndex:
    """Runs of the transform with the suffixes at their two ends."""

    def __init__(self, text: np.ndarray):
        self.text = text
        order = suffix_array(text)
        letters = text[order - 1].astype(np.int16)
        letters[order == 0] = -1
        begin = np.ones(len(text), bool)
        begin[1:] = letters[1:] != letters[:-1]
        heads = np.flatnonzero(begin)
        self.letters, self.heads = letters[heads], heads
        self.first, self.last = order[heads], order[np.append(heads[1:], len(text)) - 1]

    def matching_statistics(self) -> np.ndarray:
        """For each position, the length of the longest string from there that
        also starts at another position."""
        n, eights = len(self.text), _eights(self.text)
        above, below = self.last[:-1], self.first[1:]
        shared = common_prefix(eights, above, below)
        best = np.zeros(n, np.int64)
        for samples in (below, above):
            reach = np.zeros(n, np.int64)
            reach[samples] = samples + shared
            best = np.maximum(best, np.maximum.accumulate(reach) - np.arange(n))
        return best
