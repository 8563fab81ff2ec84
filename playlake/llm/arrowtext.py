"""Helpers for text columns inside Arrow-batched tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def utf8_texts(column: pa.Array) -> pa.Array:
    """The column's UTF-8 bytes per row; a null counts as an empty text."""
    return pc.fill_null(column.cast(pa.large_binary()), b"")


def row_blocks(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``max_bytes`` of text each; a longer
    text is a range of its own."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start, before = 0, 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield start, stop
        start, before = stop, int(ends[stop - 1])
