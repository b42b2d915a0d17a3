"""Vectorised fingerprints of words and windows inside one task.

All functions work on numpy arrays of unsigned 64-bit integers, whose
arithmetic wraps around.  A window's fingerprint is a polynomial in the values
it covers, so prefix sums give the fingerprint of every window of any length.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 18
_LONG_WORD = 256


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values whose bits are all well spread."""
    out = values ^ (values >> U64(32))
    out *= U64(0xD6E8FEB86659FD93)
    out ^= out >> U64(32)
    out *= U64(0xD6E8FEB86659FD93)
    out ^= out >> U64(32)
    return out


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, U64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), cached in sizes that are powers of two."""
    return _powers(base, 1 << max(10, (n - 1).bit_length()))[:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums of values[j] * BASE**j over j < i, for i = 0 .. len(values)."""
    out = np.zeros(len(values) + 1, U64)
    np.cumsum(values * powers(_BASE, len(values)), out=out[1:])
    return out


def spans(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of [start, end) from ``prefix_sums``."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts]
               + (ends - starts).astype(U64))


def windows(sums: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of all windows of one length, by their start."""
    n = len(sums) - length
    if n <= 0:
        return np.empty(0, U64)
    return mix((sums[length:] - sums[:-length]) * powers(_INVERSE, n) + U64(length))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out = np.minimum(out[:-step], out[step:]) if len(out) > step else out[:0]
        done += step
    return out


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LETTERS = mix(np.arange(1, 257, dtype=U64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def words(text: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and fingerprint of every run of bytes other than white space.

    ``text`` holds UTF-8 bytes.  White space is the space and the control
    characters 0x09 to 0x0D.  ``lower`` folds A-Z.  Long texts are read in
    blocks that end at white space, so temporary arrays stay small.
    """
    table = LETTERS[_LOWER] if lower else LETTERS
    space = _SPACE[text]
    parts, at = [], 0
    while at < len(text):
        stop = min(len(text), at + _BLOCK)
        while stop < len(text):
            gap = np.flatnonzero(space[stop:stop + _BLOCK])
            if len(gap):
                stop += int(gap[0]) + 1
                break
            stop = min(len(text), stop + _BLOCK)
        edges = np.flatnonzero(np.diff(np.concatenate(([True], space[at:stop], [True]))))
        starts, ends = edges[::2], edges[1::2]
        if len(starts):
            sums = prefix_sums(table[text[at:stop]])
            marks = spans(sums, starts, ends)
            # Long words of two letters exist whose polynomials are equal for any base.
            for i in np.flatnonzero(ends - starts > _LONG_WORD):
                word = text[at + starts[i]:at + ends[i]]
                data = (_LOWER[word] if lower else word).tobytes()
                marks[i] = int.from_bytes(hashlib.blake2b(data, digest_size=8).digest())
            parts.append((starts + at, ends + at, marks))
        at = stop
    if not parts:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, U64)
    return tuple(np.concatenate(column) for column in zip(*parts))


def contains(found: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is in ``found``, which is sorted."""
    if not len(found):
        return np.zeros(len(values), bool)
    at = np.searchsorted(found, values)
    at[at == len(found)] = 0
    return found[at] == values


def covered(starts: np.ndarray, length, n: int) -> np.ndarray:
    """Which of n places lie in [start, start + length) for any start."""
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:-1]) > 0
