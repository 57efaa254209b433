"""Counts that a task sums up before it hands them on.

A corpus repeats the same words over and over. Tasks therefore keep a table of
counts while they read, and send each key once instead of once per occurrence.
The table has a bounded size: when it outgrows it, it is handed on and begun
afresh, and Spark adds the parts up."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from chartaudit.llm.words import Words, ragged

#: Rows that a task holds at most, apart from those of the last part it read.
MAX_ROWS = 1_000_000


def fold(parts: Iterator[pa.Table], sums: Sequence[str], max_rows: int = MAX_ROWS,
         shape: Callable[[pa.Table], pa.Table] | None = None) -> Iterator[pa.RecordBatch]:
    """The rows of ``parts`` with the columns ``sums`` added up over rows that
    agree in all others. ``shape`` may change each table before it is handed on."""
    held, rows, names = [], 0, []

    def merged() -> pa.Table:
        keys = [name for name in names if name not in sums]
        found = pa.concat_tables(held).group_by(keys, use_threads=False).aggregate([(name, "sum") for name in sums])
        return found.select([*keys, *(f"{name}_sum" for name in sums)]).rename_columns([*keys, *sums]).select(names)

    def ready(table: pa.Table) -> list[pa.RecordBatch]:
        return (shape(table) if shape else table).to_batches(max_chunksize=65536)

    for part in parts:
        names = part.schema.names
        held.append(part)
        rows += len(part)
        if rows > max_rows:
            total = merged()
            held, rows = [total], len(total)
            if rows > max_rows // 2:
                yield from ready(total)
                held, rows = [], 0
    if held:
        yield from ready(merged())


def phrases(words: Words, first: np.ndarray, size: int) -> pa.Array:
    """The ``size`` words from each index in ``first`` on, with A-Z lower-cased
    and one blank between words."""
    at = (first[:, None] + np.arange(size)).reshape(-1)
    lengths = words.stops[at] - words.starts[at] + 1
    lengths[size - 1::size] -= 1
    ends = np.cumsum(lengths)
    data = words.data[ragged(words.starts[at], lengths)] if len(at) else np.empty(0, np.uint8)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    between = np.ones(len(at), bool)
    between[size - 1::size] = False
    data[ends[between] - 1] = 32
    offsets = np.concatenate([[0], ends[size - 1::size]]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
