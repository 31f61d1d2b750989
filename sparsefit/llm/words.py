"""Hash codes of words and shingles for whole Arrow batches of texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Letters, digits and all bytes of non-ASCII characters make words, in lower case; 0 separates.
LETTER = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 0 for b in range(128)] + [*range(128, 256)], np.uint8)
BASE = 0x9E3779B97F4A7C15
PIECE_BYTES = 1 << 20


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    grown = [np.full(n, base % 2**64, np.uint64) for base in (BASE, pow(BASE, -1, 2**64))]
    for powers in grown:
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
    return grown[0], grown[1]


def text_slices(texts: pa.Array, most: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of rows of about ``most`` bytes, or one longer row.

    Yields first row, end row, the run's UTF-8 bytes and the rows' offsets in them.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1, row + 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all words, the number of words before each row, and the words' first and end bytes."""
    plain = LETTER[data]
    inside = plain != 0
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    first, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    codes, word = np.empty(len(first), np.uint64), 0
    while word < len(first):  # prefix sums of a polynomial give every word's hash
        stop = max(int(np.searchsorted(end, first[word] + PIECE_BYTES, "right")), word + 1)
        start, length = first[word], int(end[stop - 1] - first[word])
        powers, inverse = _powers(max(PIECE_BYTES, length))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(plain[start:start + length] * powers[:length])])
        at = first[word:stop] - start
        codes[word:stop] = (sums[end[word:stop] - start] - sums[at]) * inverse[at]
        word = stop
    return mix(codes), np.searchsorted(first, offsets), first, end


def shingle_codes(codes: np.ndarray, words_before: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all runs of ``size`` words, with the row and the first word of each.

    A row of fewer words has one shingle of all of them; a row without words has none.
    """
    row = np.repeat(np.arange(len(words_before) - 1), np.diff(words_before))
    at, end = np.arange(len(codes)), words_before[1:][row]
    total = np.zeros(len(codes), np.uint64)
    for step in range(size):
        next_code = codes[np.minimum(at + step, len(codes) - 1)]
        total = total * np.uint64(BASE) + np.where(at + step < end, next_code, np.uint64(0))
    keep = (at + size <= end) | (at == words_before[:-1][row])
    return mix(total[keep]), row[keep], at[keep]
