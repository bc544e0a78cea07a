"""Words of a whole Arrow text column as numpy arrays.

Tasks that hash every word of a corpus work on the column's bytes at once
instead of on Python strings. A word is a run of bytes other than white
space (0x20, 0x09-0x0D); A-Z count as a-z. Null texts are empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BYTE_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C13  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_WORD_BASE = 0xD1342543DE82EF95
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


class Words(NamedTuple):
    """Words of some rows: byte ranges in ``data``, hashes, and for row i
    the words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        made = []
        for base in (_BASE, _INVERSE):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            made.append(np.multiply.accumulate(p))
        _powers = tuple(made)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and its row offsets."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def row_chunks(batches: Iterator[pa.RecordBatch], text: str,
               chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with about ``chunk_bytes`` of text (one row at least),
    so working arrays stay small whatever the batch size."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield (batch.slice(row, end - row), data[offsets[row]:offsets[end]],
                   offsets[row:end + 1] - offsets[row])
            row = end


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find and hash the words of texts laid end to end in ``data``."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, offsets, none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = ~IS_SPACE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]  # a text's first word does not join the previous text's last
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    power, inverse = _powers_up_to(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[LOWER[data]] * power[:len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverse[starts])
    return Words(data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on (the last n - 1
    positions have none). Runs over row ends are for the caller to skip."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out, have, block, length = None, 0, hashes, 1
    while True:
        if n & length:
            if out is None:
                out = block
            else:  # the run so far, then the next `length` words
                tail = block[have:]
                out = out[:len(tail)] * np.uint64(pow(_WORD_BASE, length, 2**64)) + tail[:len(out)]
            have += length
            if have == n:
                return mix(out[:len(hashes) - n + 1])
        block = block[:-length] * np.uint64(pow(_WORD_BASE, length, 2**64)) + block[length:]
        length *= 2
