"""Hashes of words and word windows, for numpy code inside tasks."""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(11)


def _odd(n: int) -> np.ndarray:
    return _random.integers(0, 2 ** 63, n, np.uint64) * np.uint64(2) + np.uint64(1)


_BASE = int(_odd(1)[0])
_INVERSE = pow(_BASE, -1, 2 ** 64)
_BYTES = _odd(256)
_CASELESS = _BYTES.copy()
_CASELESS[65:91] = _BYTES[97:123]
_MULTIPLIERS = _odd(6)

CHUNK = 1 << 16
"""Bytes hashed at a time; only a word longer than that makes the tables of powers grow."""

_powers = np.ones((2, 1), np.uint64)


def _power_tables(n: int) -> np.ndarray:
    """The first n powers of the base, and of its inverse, modulo 2^64."""
    global _powers
    while _powers.shape[1] < n:
        have = _powers.shape[1]
        factors = np.array([[pow(_BASE, have, 2 ** 64)], [pow(_INVERSE, have, 2 ** 64)]], np.uint64)
        _powers = np.hstack([_powers, _powers * factors])
    return _powers


def _mix(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MULTIPLIERS[0]
    return hashes ^ (hashes >> np.uint64(29))


def _is_space(codes: np.ndarray) -> np.ndarray:
    return (codes == 32) | ((codes >= 9) & (codes <= 13))


def word_hashes(text: bytes, ignore_case: bool = False) -> np.ndarray:
    """A 64-bit hash for each word; words are what space, tab, line feed, VT, FF and CR separate.

    With ``ignore_case``, A-Z count as a-z.
    """
    codes = np.frombuffer(text, np.uint8)
    found, begin = [], 0
    while begin < len(codes):
        space = _is_space(codes[begin:begin + CHUNK])
        end = begin + len(space)
        while end < len(codes) and not space[-1] and not space.any():  # one word so far: take more
            space = _is_space(codes[begin:begin + 2 * len(space)])
            end = begin + len(space)
        if end < len(codes):
            end = begin + int(np.flatnonzero(space)[-1]) + 1
            space = space[:end - begin]
        found.append(_chunk_hashes(codes[begin:end], space, _CASELESS if ignore_case else _BYTES))
        begin = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _chunk_hashes(codes: np.ndarray, space: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hashes of whole words: each is a polynomial of its bytes, taken from running sums."""
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    edge = np.concatenate([[0] * (not space[0]), edge, [len(space)] * (not space[-1])]).astype(np.int64)
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    powers, inverses = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(values.take(codes) * powers[:len(codes)], out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * inverses[starts])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each window of ``width`` (up to 5) consecutive words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    mixed = words[:n] * _MULTIPLIERS[1]
    for i in range(1, width):
        mixed = (mixed ^ (mixed >> np.uint64(31))) + words[i:i + n] * _MULTIPLIERS[i + 1]
    return _mix(mixed)
