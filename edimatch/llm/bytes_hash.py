"""Hashes of many substrings at once, taken from one running hash over a batch of texts.

The texts of an Arrow batch lie back to back in one buffer. With the running sum
``S[i] = b[0]*r^0 + ... + b[i-1]*r^(i-1)`` (64-bit, r odd), the value
``(S[j] - S[i]) * r^-i`` depends only on the bytes between i and j. Every word or
character window of a batch is hashed by a few numpy operations that way, without
a Python step per word.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """r^0 .. r^(size-1) modulo 2^64, grown as longer buffers arrive."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table[:size]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets): text i is ``bytes[offsets[i]:offsets[i+1]]``; NULL is empty."""
    texts = pa.compute.fill_null(texts, "").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


class RunningHash:
    """Hashes of any byte ranges of one buffer."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data)), out=self._sums[1:])
        self._back = _power_table(_INVERSE, len(data) + 1)

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._back[starts])

    def windows(self, size: int) -> np.ndarray:
        """The hash of each window of ``size`` bytes."""
        if len(self._sums) <= size:
            return np.zeros(0, np.uint64)
        return mixed((self._sums[size:] - self._sums[:-size]) * self._back[:len(self._sums) - size])


def word_ranges(inside: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, ...]:
    """(starts, ends, first): byte ranges of all words, and the index of each text's first word.

    ``inside`` tells for each byte whether it belongs to a word; a word also ends
    before each of the bytes at ``breaks``, and where its text ends. ``first`` has
    one entry more than there are texts.
    """
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    for edges in (offsets[1:-1], breaks):
        edges = edges[(edges > 0) & (edges < len(inside))]
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


#: ASCII letters and digits, and all bytes of characters beyond ASCII.
ALPHANUMERIC = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
#: Everything but ASCII white space.
NOT_SPACE = np.array([b not in b" \t\n\r\x0b\x0c" for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

def ascii_lower(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


_SEPARATOR, _LETTER, _ALONE, _JOINED = range(4)
#: Blocks of scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, Tai, Balinese, Javanese,
#: Chinese, Japanese, Yi, Tangut and Nushu.
_UNSPACED = ((0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F),
             (0x2E80, 0x2FDF), (0x3005, 0x3007), (0x3021, 0x312F), (0x31A0, 0x31BF), (0x31F0, 0x31FF), (0x3400, 0x4DBF),
             (0x4E00, 0xA4CF), (0xA980, 0xA9FF), (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x16FE0, 0x18DFF),
             (0x1AFF0, 0x1B2FF), (0x20000, 0x3FFFF))


@cache
def _character_kinds() -> np.ndarray:
    """For each code point: separator, part of a word, a word of its own, or a mark that joins the character before it."""
    groups = "".join(unicodedata.category(chr(c))[0] for c in range(sys.maxunicode + 1)).encode()
    group = np.frombuffer(groups, np.uint8)
    kinds = np.where(np.isin(group, list(b"PZ")), _SEPARATOR, _LETTER).astype(np.uint8)
    # Control characters, and marks that only say where lines break or which way text runs.
    for first, last in ((0x80, 0x9F), (0x200B, 0x200B), (0x200E, 0x200F), (0x202A, 0x202E), (0x2060, 0x2069), (0xFEFF, 0xFEFF)):
        kinds[first:last + 1] = _SEPARATOR
    for first, last in _UNSPACED:
        own = kinds[first:last + 1]
        own[own == _LETTER] = _ALONE
        own[group[first:last + 1] == ord("M")] = _JOINED
    return kinds


def word_bytes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes of UTF-8 text belong to words, and before which bytes a word ends within them.

    Punctuation and spaces of all scripts separate words. Where a script puts no
    spaces between words, each character counts as one, with its marks.
    """
    inside = ALPHANUMERIC[data]
    leads = np.flatnonzero(data >= 0xC0)
    if not len(leads):
        return inside, leads
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    code, size = padded[leads].astype(np.int64), 2 + (data[leads] >= 0xE0) + (data[leads] >= 0xF0)
    code &= 0x7F >> size
    for i in range(1, 4):
        more = size > i
        code[more] = code[more] << 6 | padded[leads[more] + i] & 0x3F
    kinds = _character_kinds()[np.minimum(code, sys.maxunicode)]
    apart = kinds == _SEPARATOR
    for i in range(4):
        inside[leads[apart & (size > i)] + i] = False
    after = (leads + size)[kinds >= _ALONE]
    breaks = np.concatenate([leads[kinds == _ALONE], after[~np.isin(after, leads[kinds == _JOINED])]])
    return inside, breaks


SLICE_BYTES = 1 << 19


def small_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches cut so that ``column`` holds about ``limit`` bytes of text in each.

    The arrays made per byte then stay small; a longer text gets a slice of its own.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        ends = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(batch):
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


class Words:
    """The words of a batch of texts, compared in lower case for ASCII letters.

    ``is_word`` tells for each byte value whether it belongs to a word; without it
    words are told by character, as in ``word_bytes``.

    ``hashes[first[i]:first[i + 1]]`` are those of text i; ``starts`` and ``ends``
    are byte offsets into the batch, ``offsets`` those of the texts.
    """

    def __init__(self, texts: pa.Array, is_word: np.ndarray | None = None):
        data, self.offsets = text_buffer(texts)
        inside, breaks = word_bytes(data) if is_word is None else (is_word[data], np.zeros(0, np.int64))
        self.starts, self.ends, self.first = word_ranges(inside, self.offsets, breaks)
        self.hashes = RunningHash(ascii_lower(data)).ranges(self.starts, self.ends)
