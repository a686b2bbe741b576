"""64-bit hashes of words and of runs of consecutive words."""

from __future__ import annotations

import numpy as np
import xxhash

from cedolino.llm.worker import kept

MAX_CACHED = 200_000  # words, about 30 MB
MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_CACHED:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(kept(_Hashes, _Hashes).__getitem__, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words; none if there are fewer."""
    if len(hashes) < n:
        return hashes[:0]
    found = hashes[: len(hashes) - n + 1].copy()
    for i in range(1, n):
        found = (found ^ (found >> np.uint64(32))) * MULTIPLIER + hashes[i : len(hashes) - n + 1 + i]
    return mixed(found)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes of hashes."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MULTIPLIER
    return hashes ^ (hashes >> np.uint64(29))
