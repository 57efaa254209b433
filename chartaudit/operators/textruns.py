"""The passages that differ between two texts.

An edit script turns the old text into the new one by keeping a longest common
subsequence of characters. Lengths of common subsequences are held as bit
vectors, one for each character of the old text. Only some of them are stored;
those in between are worked out again when the script reaches them, so memory
grows with the text's length times the root of it, not with its square.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN = T.StructType([T.StructField("diff_type", T.StringType()), T.StructField("startidx", T.IntegerType()),
                    T.StructField("endidx", T.IntegerType()), T.StructField("string", T.StringType())])


class _Rests:
    """Lengths of the longest common subsequence of the rests of two texts."""

    def __init__(self, old: str, new: str):
        self.old, self.size = old, len(new)
        self.full = (1 << self.size) - 1
        codes = np.frombuffer(new[::-1].encode("utf-32-le"), np.uint32)
        self.places = {ch: int.from_bytes(np.packbits(codes == ord(ch), bitorder="little").tobytes(), "little")
                       for ch in set(old) & set(new)}
        self.step = max(64, isqrt(len(old)))
        row, self.stored = self.full, {len(old): self.full}
        for i in range(len(old) - 1, -1, -1):
            row = self._before(i, row)
            if i % self.step == 0:
                self.stored[i] = row
        self.block: dict[int, int] = {}

    def _before(self, i: int, row: int) -> int:
        """The vector of the rest from ``i`` on, from that of the rest after it.
        Bit k is 0 where one more character of the new text adds to the length."""
        found = row & self.places.get(self.old[i], 0)
        return ((row + found) | (row - found)) & self.full

    def length(self, i: int, j: int) -> int:
        """For the old text from ``i`` and the new one from ``j``; ``i`` never
        falls by more than a few characters between calls."""
        if i not in self.block:
            end = next(k for k in range(i, len(self.old) + 1) if k in self.stored)
            self.block = {end: self.stored[end]}
            for k in range(end - 1, max(0, end - self.step) - 1, -1):
                self.block[k] = self._before(k, self.block[k + 1])
        left = self.size - j
        return left - (self.block[i] & ((1 << left) - 1)).bit_count()


def changed_runs(old: str, new: str) -> list[tuple[str, int, int, str]]:
    """The runs deleted from ``old`` ('-') and inserted into ``new`` ('+'), as
    (kind, start, end, text), with start and end in the text that holds the run.

    Equal characters are kept as soon as they meet. Otherwise the next old
    character is deleted if the rests have as long a common subsequence without
    it, else the next new one is inserted. Without their runs both texts are equal."""
    i = 0
    while i < min(len(old), len(new)) and old[i] == new[i]:
        i += 1
    j, runs = i, []
    rests = _Rests(old[i:], new[i:]) if i < min(len(old), len(new)) else None
    first, common = i, rests.length(0, 0) if rests else 0
    while i < len(old) or j < len(new):
        if common == len(old) - i == len(new) - j:
            break
        from_i, from_j = i, j
        while common < max(len(old) - i, len(new) - j) and not (i < len(old) and j < len(new) and old[i] == new[j]):
            if i < len(old) and (j == len(new) or rests.length(i + 1 - first, j - first) == common):
                i += 1
            else:
                j += 1
        if i > from_i:
            runs.append(("-", from_i, i, old[from_i:i]))
        if j > from_j:
            runs.append(("+", from_j, j, new[from_j:j]))
        while i < len(old) and j < len(new) and old[i] == new[j]:
            i, j, common = i + 1, j + 1, common - 1
    return runs


@F.pandas_udf(T.ArrayType(RUN))
def _runs_udf(old: pd.Series, new: pd.Series) -> pd.Series:
    return pd.Series([None if a is None or b is None else [dict(zip(RUN.names, run)) for run in changed_runs(a, b)]
                      for a, b in zip(old, new)], dtype=object)


def text_runs(old: Column | str, new: Column | str) -> Column:
    """Column with the list of changed runs; null if a side is null."""
    return _runs_udf(old, new)
