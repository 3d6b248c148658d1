"""Rows that stream through a task in sorted order, without holding a group in memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

ROWS = 2000  # rows in an outgoing Arrow batch
BATCH_TEXT = 4_000_000  # and characters of text, at most, unless one row has more


def read_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def write_rows(rows: Iterable[tuple], **types: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Arrow batches of rows whose columns have these names and types."""
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(waiting) == ROWS or size > BATCH_TEXT:
            yield as_batch(waiting, types)
            waiting, size = [], 0
    if waiting:
        yield as_batch(waiting, types)


def as_batch(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types.values())], names=list(types))
