"""Documents as arrays of word ids: what the operators that compare texts share.

Texts arrive as UTF-8 bytes. ``bytes.split()`` cuts at space and 0x09-0x0D only, and
``bytes.lower()`` touches A-Z only.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def bare_word(word: bytes) -> bytes:
    """Lower case, without punctuation at either end; empty when nothing else is in it."""
    return _EDGES.sub("", word.decode("utf-8", "replace").lower()).encode()


class WordIds(dict):
    """Maps a word to its 64-bit id, remembering at most ``limit`` words per task."""

    def __init__(self, normalise: Callable[[bytes], bytes] | None = None, limit: int = 120_000):
        super().__init__()
        self.normalise, self.limit = normalise, limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        plain = self.normalise(word) if self.normalise else word
        value = self[word] = xxhash.xxh3_64_intdigest(plain) or 1 if plain else 0
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        """Ids in order; words that normalise to nothing are left out."""
        ids = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        return ids[ids != 0] if self.normalise else ids


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their order and high bits are as good as random."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def gram_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` words; none when there are fewer words."""
    n = len(ids) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + ids[k:k + n]
    return mixed(total)


def shingle_set(ids: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingles; a shorter text is one shingle, an empty one has none."""
    return np.unique(gram_hashes(ids, min(size, len(ids)))) if len(ids) else np.empty(0, np.uint64)
