"""Numpy views of the text in Arrow batches, for operators that run inside tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20


def text_slices(batches, column: str = "text",
                slice_bytes: int = SLICE_BYTES) -> Iterator[tuple]:
    """Yield (rows, data, begin, end) for runs of rows of about ``slice_bytes``.

    ``rows`` is the slice of the record batch, ``data`` its texts as one
    uint8 array and ``begin``/``end`` each row's place in it. A NULL text is
    an empty one. A longer text is a slice of its own, never cut.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        if not len(texts):
            continue
        at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8)
        row = 0
        while row < len(texts):
            stop = max(row + 1, int(np.searchsorted(at, at[row] + slice_bytes, "right")) - 1)
            stop = min(stop, len(texts))
            base = at[row]
            yield (batch.slice(row, stop - row), data[base:at[stop]],
                   at[row:stop] - base, at[row + 1:stop + 1] - base)
            row = stop


def mixed(h: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit value of each 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def ranges(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers begin[i] .. begin[i] + length[i] - 1, for all i in turn."""
    total = int(length.sum())
    step = np.ones(total, np.int64)
    full = length > 0
    b, n = begin[full].astype(np.int64), length[full].astype(np.int64)
    if not total:
        return step
    step[0] = b[0]
    step[np.cumsum(n)[:-1]] = b[1:] - (b[:-1] + n[:-1] - 1)
    return np.cumsum(step)


_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))[_LOWER]
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def word_hashes(data: np.ndarray, begin: np.ndarray):
    """(row, place in ``data``, hash) of every word, ASCII letters in lower case.

    Words are runs of bytes other than white space; rows begin at ``begin``.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    gap = _SPACE[data]
    cut = np.ones(n + 1, bool)
    cut[1:n] = gap[1:] != gap[:-1]
    cut[begin[begin < n]] = True
    edge = np.flatnonzero(cut)
    word = ~gap[edge[:-1]]
    start, stop = edge[:-1][word], edge[1:][word]
    # A word's hash sums its bytes' values times powers of a base, relative to its start.
    power = np.full(n, _BASE, np.uint64)
    power[0] = 1
    power = np.cumprod(power)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[data] * power, out=total[1:])
    undo = np.uint64(pow(pow(_BASE, n - 1, 1 << 64), -1, 1 << 64))
    h = mixed((total[stop] - total[start]) * power[n - 1 - start] * undo
              + (stop - start).astype(np.uint64))
    return np.searchsorted(begin, start, "right") - 1, start, h


_BLANK = re.compile(rb"[\x20\x09-\x0D]")


def pieces(text: bytes, size: int = 1 << 21) -> Iterator[bytes]:
    """A text in parts of about ``size`` bytes, cut at white space only."""
    at = 0
    while at < len(text):
        blank = _BLANK.search(text, at + size)
        stop = blank.start() if blank else len(text)
        yield text[at:stop]
        at = stop
