"""Words of a text and hashes of runs of words, for functions that work on one text at a time."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_digest

MULTIPLIER, SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(29)


def words_of(text: str | None, fold: bool = False) -> list[bytes]:
    """Words between ASCII white space, as UTF-8; ``fold`` lower-cases A-Z."""
    whole = (text or "").encode("utf-8", "replace")
    return (whole.lower() if fold else whole).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.frombuffer(b"".join(map(xxh3_64_digest, words)), ">u8").astype(np.uint64)


def joined_hashes(each: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` consecutive words, by the run's start, from the hashes of the words."""
    runs = len(each) - length + 1
    if runs < 1:
        return np.zeros(0, np.int64)
    total = np.zeros(runs, np.uint64)
    for place in range(length):
        total ^= each[place : place + runs]
        total *= MULTIPLIER
        total ^= total >> SHIFT
    return total.view(np.int64)


def run_hashes(words: list[bytes], length: int) -> np.ndarray:
    """``joined_hashes`` of the words themselves."""
    return joined_hashes(word_hashes(words), length) if len(words) >= length else np.zeros(0, np.int64)
