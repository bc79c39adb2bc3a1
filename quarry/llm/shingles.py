"""Hashed word shingles of whole texts."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

# Distinct words whose hashes one Python worker remembers at a time.
_REMEMBERED = 200_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(31)
_PLACE = np.uint64(0xD1B54A32D192ED03)
_BYTE_KEYS = np.random.default_rng(5).integers(0, 2**64, 256, dtype=np.uint64)


def byte_table(members: bytes) -> np.ndarray:
    """For each byte value, whether it is among ``members``."""
    return np.isin(np.arange(256), list(members))


WHITE_SPACE = byte_table(b" \t\n\v\f\r")


class WordHashes(dict):
    """64-bit hashes of words, computed once per word while remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit values over all their bits."""
    values = values * _FACTOR
    return values ^ (values >> _SHIFT)


def byte_hashes(text: bytes, blank: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash for each byte that is not ``blank``, by its value and its place
    in its word; these places; and where each word starts among them.

    A word's hash is the sum over its bytes, so whole texts are hashed without
    a Python object per word.
    """
    data = np.frombuffer(text, np.uint8)
    inside = ~blank[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first[inside])
    letters = data[inside]
    places = np.arange(len(letters)) - np.repeat(starts, np.diff(starts, append=len(letters)))
    return mixed(mixed(_BYTE_KEYS[letters] + places.astype(np.uint64) * _PLACE)), places, starts


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words between ASCII white space, with A-Z in lower case."""
    values, _, starts = byte_hashes(text.encode().lower())
    return np.add.reduceat(values, starts) if len(starts) else values


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of every run of ``width`` words; a shorter text
    is one shingle, a text without words has none."""
    values = word_hashes(text or "")
    if not len(values):
        return values
    width = min(width, len(values))
    count = len(values) - width + 1
    out = np.full(count, width, np.uint64)
    for k in range(width):
        out = mixed(out ^ values[k:k + count])
    return np.unique(out)
