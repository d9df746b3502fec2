"""Words and short word sequences of long texts, read in bounded pieces."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import xxhash

SPACE = re.compile(rb"[ \t-\r]")
PIECE_BYTES = 4 << 20


def word_runs(data: bytes, overlap: int) -> Iterator[list[bytes]]:
    """The words of ``data`` (split at space and the bytes 09 to 0D) in lists of bounded length.

    Each list but the first starts with the last ``overlap`` words before it.
    A text without words gives one empty list.
    """
    start, carried = 0, []
    while True:
        end = start + PIECE_BYTES
        cut = SPACE.search(data, end) if end < len(data) else None
        words = carried + data[start:cut.start() if cut else len(data)].split()
        yield words
        if cut is None:
            return
        start, carried = cut.start(), words[-overlap:] if overlap else []


#: Lower-cases A-Z and turns ASCII other than letters and digits into spaces.
LETTERS_AND_DIGITS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def word_codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def sequence_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words, by its first word."""
    out = np.zeros(max(0, len(codes) - length + 1), np.uint64)
    for i in range(length if len(out) else 0):
        out = (out ^ codes[i:i + len(out)]) * np.uint64(0x9FB21C651E98DF25)
        out ^= out >> np.uint64(32)
    return out
