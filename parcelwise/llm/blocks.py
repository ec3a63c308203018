"""Bounded blocks of text inside a task, for operators that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_blocks(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``max_bytes`` of text each.

    A single row above the limit forms its own block, so no text is ever cut.
    """
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    start, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > max_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array and the offsets of each (null counts as empty)."""
    data = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, values = data.buffers()
    offsets = np.frombuffer(offsets, np.int64)[data.offset:data.offset + len(data) + 1]
    joined = np.frombuffer(values, np.uint8)[offsets[0]:offsets[-1]] if len(data) and values else np.zeros(0, np.uint8)
    return joined, offsets - offsets[0]
