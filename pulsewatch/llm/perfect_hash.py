"""Minimal perfect hashing: n known keys get the numbers 0 to n - 1, at about three bits a key."""

from __future__ import annotations

import numpy as np

from pulsewatch.session import ship_by_value

ship_by_value(__name__)


def _scatter(keys: np.ndarray, level: int) -> np.ndarray:
    """A number for each key, a row of 64-bit words, that is drawn anew on each level."""
    x = np.full(len(keys), (level + 1) * 0x9E3779B97F4A7C15 % 2**64, np.uint64)
    for part in keys.T:
        x = (x ^ part) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ x >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(32)
    return x


Levels = list[tuple[int, np.ndarray]]  # of each level the number of places, and a bit for each taken one


def build(keys: np.ndarray) -> Levels:
    """A perfect hash of distinct keys, rows of 64-bit words.

    On each level, keys that have a place to themselves stay there, and the others go on to the next.
    """
    levels: Levels = []
    while len(keys):
        places = 3 * len(keys) // 2 + 1
        at = (_scatter(keys, len(levels)) % np.uint64(places)).astype(np.int64)
        alone = np.bincount(at, minlength=places) == 1
        levels.append((places, np.packbits(alone)))
        keys = keys[~alone[at]]
        if len(levels) > 1000:
            raise ValueError("keys for a perfect hash must be distinct")
    return levels


def numbers(levels: Levels, keys: np.ndarray) -> np.ndarray:
    """The number of each key: how many places are taken before its own.

    Unknown keys get a number too, or -1, so what is stored under a number has to be compared with the key.
    """
    out, left, before = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, (places, packed) in enumerate(levels):
        taken = np.unpackbits(packed, count=places).astype(bool)
        at = (_scatter(keys[left], level) % np.uint64(places)).astype(np.int64)
        here = taken[at]
        out[left[here]] = before + np.cumsum(taken)[at[here]] - 1
        left, before = left[~here], before + int(taken.sum())
    return out
