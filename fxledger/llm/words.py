"""Words and word n-grams of many texts at once, as numpy arrays.

A word is a run of characters other than the six ASCII white-space ones
(space, tab, line feed, vertical tab, form feed, carriage return).  Those
bytes never occur inside a longer UTF-8 character, so words are found on the
encoded bytes of a whole batch of texts, and every word gets a 64-bit hash
without a Python loop over words.  Texts are taken in slices of a few
megabytes, which bounds the memory of a task whatever a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text hashed at once; a longer single text is taken alone.
SLICE_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE_CODES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[65:91] = _IS_LETTER[97:123] = True
_IS_MARK = np.zeros(256, dtype=bool)
_IS_MARK[list(b".,;:!?#$%&*")] = True


class Words(NamedTuple):
    """Words of texts `first` to `first + n_texts - 1` of a batch.

    `bounds` has n_texts + 1 entries: text i owns words bounds[i]:bounds[i+1].
    `starts` and `ends` are byte offsets into `data`.
    """
    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def split_words(texts: pa.Array, lower: bool = False, cut_marks: bool = False, between: np.ndarray = _IS_SPACE) -> Iterator[Words]:
    """Words of a string array in slices of whole texts; a NULL text has none.

    With `lower`, hashes ignore the case of A-Z.  With `cut_marks`, a word also
    ends between one of these letters and a following punctuation mark.
    `between` tells for each byte value whether it parts words; values from 128
    on must not.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield _slice_words(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], lower, cut_marks, between)
        first = last


def _slice_words(first: int, data: np.ndarray, offsets: np.ndarray, lower: bool, cut_marks: bool, between: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~between[data]
    # A word also starts where a text starts, and ends where a text ends.
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes = ~inside
    finishes[1:] &= inside[:-1]
    finishes[0] = False
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    finishes[cuts] |= inside[cuts - 1]
    if cut_marks:
        marks = np.flatnonzero(_IS_LETTER[data[:-1]] & _IS_MARK[data[1:]]) + 1
        begins[marks] = finishes[marks] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes)
    codes = _BYTE_CODES[_LOWER] if lower else _BYTE_CODES
    summed = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * _powers(_BASE, len(data)), out=summed[1:])
    hashes = mix((summed[ends] - summed[starts]) * _powers(_INVERSE, len(data) + 1)[starts])
    return Words(first, np.searchsorted(starts, offsets), hashes, starts, ends, data)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive words; empty when there are fewer.

    Runs may cross from one text into the next: callers mask those out.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    if size <= 8:
        out = np.zeros(n, dtype=np.uint64)
        for k in range(size):
            out += hashes[k:k + n] * _PLACE_CODES[k]
        return mix(out)
    summed = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _powers(_BASE, len(hashes)), out=summed[1:])
    return mix((summed[size:] - summed[:-size]) * _powers(_INVERSE, n))


def within_text(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, word position) of every run of `size` words inside one text."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    first = np.repeat(bounds[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
    return text, np.arange(len(text)) + first
