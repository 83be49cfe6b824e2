"""Words, shingles and hashes of whole texts, for code that runs inside Spark tasks."""

from __future__ import annotations

import numpy as np
import xxhash

#: Words whose hash a task keeps; further words are hashed again when they return.
KEPT_WORDS = 400_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_M1 = np.uint64(0xFF51AFD7ED558CCD)
_M2 = np.uint64(0xC4CEB9FE1A85EC53)
_SHIFT = np.uint64(33)


def words(text: str | None) -> list[bytes]:
    """The runs of bytes other than space, tab, line feed, vertical tab, form
    feed and carriage return, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


class WordHashes(dict):
    """64-bit hash per word; bounded, and equal in every process."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < KEPT_WORDS:
            self[word] = value
        return value


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit numbers."""
    values = (values ^ (values >> _SHIFT)) * _M1
    values = (values ^ (values >> _SHIFT)) * _M2
    return values ^ (values >> _SHIFT)


def shingles(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``size`` words.

    A text with fewer words has one shingle, its whole sequence; a text
    without words, or null, has none.
    """
    found = words(text)
    if not found:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    width = min(size, len(h))
    runs = np.full(len(h) - width + 1, width, np.uint64)
    for k in range(width):
        runs = runs * _STEP + h[k:len(h) - width + 1 + k]
    return np.unique(mix(runs))
