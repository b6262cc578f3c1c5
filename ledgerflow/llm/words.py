"""Words of a text for comparing documents: ASCII letters lower-cased, punctuation dropped."""

from __future__ import annotations

import numpy as np
import xxhash

#: ASCII letters become lower case, digits and all bytes of other scripts stay, the rest are gaps.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in order, as UTF-8; null has none."""
    return text.encode("utf-8", "replace").translate(_TO_WORDS).split() if text else []


class WordHashes(dict):
    """Remembers a 64-bit hash for each word; the memory starts anew beyond max_words."""

    def __init__(self, max_words: int = 500_000):
        super().__init__()
        self.max_words = max_words

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.max_words:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingle_hashes(words: list[bytes], hashes: WordHashes, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words; a shorter text is one run."""
    if not words:
        return np.empty(0, np.uint64)
    h = hashes.of(words)
    size = min(size, len(h))
    runs = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        runs = (runs ^ h[i:len(h) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)
