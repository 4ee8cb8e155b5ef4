"""A minimal perfect hash over integer keys, as flat arrays that can be stored and searched.

Keys are placed in levels of bits. On each level every remaining key hashes to one bit; keys
alone on their bit stay there and the others go to the next, smaller level. The number of set
bits before a key's bit is its slot, so n keys fill slots 0 to n - 1 without gaps. Counts kept
for each 64-bit word make a look-up constant-time. A stored fingerprint per slot tells keys
that were never indexed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITS_PER_KEY = 2.0
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FINGERPRINT = 1 << 20  # a seed that no level reaches


def _mix(keys: np.ndarray, level: int) -> np.ndarray:
    """A 64-bit finaliser, seeded by the level."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.int64).view(np.uint64) + _GOLDEN * np.uint64(level + 1)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, _FINGERPRINT) >> np.uint64(32)).astype("<u4")


@dataclass
class KeyIndex:
    """``level_words``: 64-bit words of each level; ``bits``: all levels' words; ``ranks``: set
    bits before each word."""

    level_words: np.ndarray
    bits: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        """Index distinct int64 ``keys``."""
        left, levels = np.asarray(keys, np.int64), []
        while len(left):
            size = 64 * max(1, -(-int(len(left) * BITS_PER_KEY) // 64))
            at = (_mix(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            left = left[~alone[at]]
        bits = np.concatenate(levels) if levels else np.zeros(0, "<u8")
        counts = np.bitwise_count(bits).astype(np.int64)
        return cls(
            np.array([len(x) for x in levels], "<u4"), bits, (np.cumsum(counts) - counts).astype("<u4")
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 where no level holds it."""
        keys = np.asarray(keys, np.int64)
        out, base = np.full(len(keys), -1, np.int64), 0
        left = np.arange(len(keys))
        for level, words in enumerate(self.level_words.tolist()):
            at = _mix(keys[left], level) % np.uint64(64 * words)
            word, bit = base + (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            here = (self.bits[word] >> bit) & np.uint64(1) == 1
            below = self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            slot = self.ranks[word].astype(np.int64) + np.bitwise_count(below)
            out[left[here]] = slot[here]
            left, base = left[~here], base + words
        return out
