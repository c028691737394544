"""Helpers for working through whole texts in Arrow batches with bounded memory.

Texts travel as UTF-8 bytes. Words are found with numpy over many documents
at once, so no Python code runs per character.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = re.compile(rb"[\x20\x09-\x0d]")


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary or string column, and where each value starts (one entry more than values)."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: int, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Split a batch so that each part holds about ``size`` bytes of one column, and one row at least."""
    if batch.num_rows == 0:
        return
    _, bounds = flat_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def text_blocks(text: bytes, size: int = 4 << 20) -> Iterator[bytes]:
    """The text in parts of about ``size`` bytes that end at ASCII white space, so that a huge text stays cheap."""
    start = 0
    while start < len(text):
        end = start + size
        if end < len(text):
            space = SPACE.search(text, end)
            end = space.start() if space else len(text)
        yield text[start:end]
        start = end


def word_blocks(text: bytes, size: int = 4 << 20) -> Iterator[list[bytes]]:
    """Words between ASCII white space, in lists that cover about ``size`` bytes each."""
    return (block.split() for block in text_blocks(text, size))


def word_bounds(data: np.ndarray, inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that ``inside`` marks, and the row each run belongs to.

    A run never crosses from one value into the next.
    """
    kept = inside[data]
    before = np.empty(len(data), bool)
    before[:1] = False
    before[1:] = kept[:-1]
    edges = bounds[1:-1]
    before[edges[edges < len(data)]] = False
    starts = np.flatnonzero(kept & ~before)
    after = np.empty(len(data), bool)
    after[-1:] = False
    after[:-1] = kept[1:]
    edges = edges[edges > 0]
    after[edges - 1] = False
    ends = np.flatnonzero(kept & ~after) + 1
    return starts, ends, np.searchsorted(bounds, starts, side="right") - 1
