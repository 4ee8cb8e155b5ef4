"""Hashed word n-grams of whole texts, computed on byte arrays."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

SLICE = 1 << 20  # bytes hashed at a time, so that memory does not grow with the text
_GAP = re.compile(rb"[\x00- ]")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
with np.errstate(over="ignore"):
    _POWERS = np.cumprod(np.full(64, 0x100000001B3, np.uint64), dtype=np.uint64)


def _word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes above the space."""
    visible = data > 32
    at = np.flatnonzero(visible)
    if not len(at):
        return np.zeros(0, np.uint64)
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    place = np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at)))
    with np.errstate(over="ignore"):
        return np.add.reduceat(data[at] * _POWERS[np.minimum(place, 63)], first) * _MULTIPLIER


def ngram_buckets(text: str | None, bits: int) -> Iterator[np.ndarray]:
    """Buckets from 0 to 2^bits - 1 of all words and word pairs of a text, slice by slice.

    Letters are lower-cased. Slices end between words, and the last word of one makes a pair with the
    first of the next.
    """
    raw = (text or "").lower().encode("utf-8", "replace")
    data, shift, start = np.frombuffer(raw, np.uint8), np.uint64(64 - bits), 0
    last = np.zeros(0, np.uint64)
    while start < len(data):
        gap = _GAP.search(raw, start + SLICE)
        end = gap.start() if gap else len(data)
        words = _word_hashes(data[start:end])
        row = np.concatenate([last, words])
        with np.errstate(over="ignore"):
            pairs = (row[:-1] * np.uint64(31) + row[1:]) * _MULTIPLIER
        yield (np.concatenate([words, pairs]) >> shift).astype(np.int64)
        start, last = end, row[-1:]
