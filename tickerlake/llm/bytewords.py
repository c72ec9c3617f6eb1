"""Words and word windows of many texts at once, as NumPy arrays over their UTF-8 bytes.

Two word rules are offered. ``SPACED`` words are what lies between ASCII white
space, unchanged. ``ALNUM`` words are runs of ASCII letters and digits and of
any non-ASCII characters, with A-Z lower-cased. Every separator is a single
ASCII byte, so words never split a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
_SAME = _BYTES.astype(np.uint8)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

#: (byte mapping, which mapped bytes belong to a word)
SPACED = (_SAME, ~np.isin(_BYTES, [32, *range(9, 14)]))
ALNUM = (LOWER, ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128))

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_SLICE_BYTES = 1 << 20


class Words(NamedTuple):
    """The words of some consecutive rows of a text column."""

    first_row: int
    data: np.ndarray  # mapped bytes of all rows
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # one past its last byte
    rows: np.ndarray  # rows + 1 offsets into start and end

    def text(self, word: int) -> bytes:
        return self.data[self.start[word] : self.end[word]].tobytes()


@lru_cache(maxsize=8)
def _powers(base: int, log2: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and its inverse modulo 2^64, for i below ``2 ** log2``."""

    def run(b: int) -> np.ndarray:
        out = np.full(1 << log2, b, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return run(base), run(pow(base, -1, 1 << 64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of each 64-bit value over all of its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_hasher(values: np.ndarray, base: int = _WORD_BASE) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of (start, end) that gives a position-independent hash of ``values[start:end]`` for each pair."""
    power, inverse = _powers(base, max(10, int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return lambda start, end: mixed((total[end] - total[start]) * inverse[start])


def _ranges(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    return range_hasher(values, base)(start, end)


def slices(texts: pa.Array, rule: tuple[np.ndarray, np.ndarray], size: int = _SLICE_BYTES) -> Iterator[Words]:
    """The words of a text column, some rows at a time (about ``size`` bytes, one row at least). Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, places, raw = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    change, inside = rule
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        data = change[whole[offsets[row] : offsets[last]]]
        edges = offsets[row : last + 1] - offsets[row]
        word = np.zeros(len(data) + 2, bool)
        word[1:-1] = inside[data]
        before, after = word[:-2].copy(), word[2:].copy()
        before[edges[:-1][edges[:-1] < len(data)]] = False
        after[edges[1:][edges[1:] > 0] - 1] = False
        start = np.flatnonzero(word[1:-1] & ~before)
        end = np.flatnonzero(word[1:-1] & ~after) + 1
        yield Words(row, data, start, end, np.searchsorted(start, edges))
        row = last


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word; equal words have equal hashes."""
    return _ranges(words.data.astype(np.uint64) + np.uint64(1), words.start, words.end, _BYTE_BASE)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each word on, rows ignored; too few words left: no entry."""
    start = np.arange(max(0, len(hashes) - length + 1))
    return _ranges(hashes, start, start + length, _WORD_BASE)
