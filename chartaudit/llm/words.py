"""Words of many texts at once, as NumPy arrays.

The operators that look at every word of a corpus cut a few megabytes of text
at a time into words and hash them with array operations, so no Python object
is made for a word. Hashes are the same on every machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at a time; one longer text is taken alone.
CHUNK_BYTES = 1 << 19

_STEP = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def byte_codes(fold_case: bool = False) -> np.ndarray:
    """A 64-bit code for each byte; A-Z like a-z with ``fold_case``."""
    table = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        table[65:91] = table[97:123]
    return mix(table * np.uint64(_STEP))


def white_space() -> np.ndarray:
    """Which bytes are white space: blank, tab, line ends and the like."""
    table = np.zeros(256, bool)
    table[[9, 10, 11, 12, 13, 32]] = True
    return table


def ascii_letters() -> np.ndarray:
    table = np.zeros(256, bool)
    table[65:91] = table[97:123] = True
    return table


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as bytes; a null is an empty text."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def chunks(texts: list[bytes], size: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """``texts`` in order, in lists of about ``size`` bytes."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text)
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part


class Words:
    """The words of some texts: where each starts and stops in ``data``, and
    in which text it stands."""

    def __init__(self, texts: list[bytes], apart: np.ndarray, break_before: tuple | None = None):
        """``apart`` marks the bytes between words and must mark the line
        feed, which is put between texts. ``break_before`` is a pair of byte
        tables: a word also ends where a byte of the first is followed by one
        of the second."""
        self.n_texts = len(texts)
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        self.inside = ~apart[self.data]
        first = self.inside.copy()
        first[1:] &= ~self.inside[:-1]
        if break_before:
            left, right = break_before
            first[1:] |= left[self.data[:-1]] & right[self.data[1:]]
        last = self.inside.copy()
        last[:-1] &= ~self.inside[1:] | first[1:]
        self.starts = np.flatnonzero(first)
        self.stops = np.flatnonzero(last) + 1
        ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
        self.text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(self.starts, ends), prepend=0))

    def hashes(self, codes: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        lengths = self.stops - self.starts
        begins = np.cumsum(lengths) - lengths
        place = np.arange(begins[-1] + lengths[-1]) - np.repeat(begins, lengths)
        powers = np.full(int(lengths.max()), _STEP | 1, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        return mix(np.add.reduceat(codes[self.data[self.inside]] * powers[place], begins))

    def heads(self, codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first ``size`` bytes of the words that are longer, and
        which words those are."""
        which = np.flatnonzero(self.stops - self.starts > size)
        total = np.full(len(which), size, np.uint64)
        for k in range(size):
            total = total * np.uint64(_STEP | 1) + codes[self.data[self.starts[which] + k]]
        return mix(total), which


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the elements of many slices, one slice after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)
