"""HyperMinHash signatures of word-shingle sets."""

from __future__ import annotations

import numpy as np
import xxhash

from tidemark.llm.words import window_hashes, word_hashes

SHINGLE_WORDS = 5
REGISTERS = 130
ZERO_BITS, MANTISSA_BITS = 6, 10
"""A register is 16 bits: the leading zeros of the least hash, then the bits after its first one."""

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 2 ** 31, REGISTERS, np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 2 ** 32, REGISTERS, np.uint32)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The sorted distinct values; faster here than numpy's own function, which builds a hash table."""
    hashes = np.sort(hashes)
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct 5-word shingles of a UTF-8 text, with A-Z in lower case.

    A text of fewer words has one shingle, the whole sequence; one without words has none.
    """
    words = word_hashes(text, ignore_case=True)
    if len(words) >= SHINGLE_WORDS:
        return distinct(window_hashes(words, SHINGLE_WORDS))
    return window_hashes(words, len(words)) + np.uint64(len(words)) if len(words) else np.empty(0, np.uint64)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The compressed registers of a non-empty set, each from a hash function of its own."""
    least = np.full(REGISTERS, np.iinfo(np.uint32).max)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1024):
        hashes = short[at:at + 1024] * _FACTORS[:, None]
        hashes += _OFFSETS[:, None]
        np.minimum(least, hashes.min(1), out=least)
    # A float's exponent tells the leading zeros, and its mantissa begins after the first one.
    mantissa, exponent = np.frexp(least.astype(np.float64))
    zeros = (32 - exponent).astype(np.uint16)
    bits = (np.maximum(mantissa * 2 - 1, 0) * 2 ** MANTISSA_BITS).astype(np.uint16)
    return zeros << np.uint16(MANTISSA_BITS) | bits


def chance_collision() -> float:
    """How often the registers of sets without common shingles agree.

    The least of n hashes is nearly exponential, so the share is that of two exponential
    values that fall into one register cell; it hardly depends on n.
    """
    edges = np.concatenate([2.0 ** z * (1 + np.arange(2 ** MANTISSA_BITS) / 2 ** MANTISSA_BITS) for z in range(-30, 8)])
    return float((np.diff(np.exp(-edges)) ** 2).sum())


COLLISION = chance_collision()


def similarity(agreeing: np.ndarray) -> np.ndarray:
    """The Jaccard similarity estimated from the share of agreeing registers, without chance collisions."""
    return (agreeing - COLLISION) / (1 - COLLISION)


def digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())
