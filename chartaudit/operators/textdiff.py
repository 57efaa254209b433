"""Exact character-level change measures between two texts.

The longest common subsequence (in code points) is computed with the
bit-parallel recurrence of Allison and Dix / Hyyro, using Python integers
as bit vectors after trimming the common prefix and suffix, so long,
mostly equal texts cost little.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of two strings."""
    start = 0
    limit = min(len(a), len(b))
    while start < limit and a[start] == b[start]:
        start += 1
    end = 0
    while end < limit - start and a[len(a) - 1 - end] == b[len(b) - 1 - end]:
        end += 1
    core_a, core_b = a[start:len(a) - end], b[start:len(b) - end]
    common = start + end
    if not core_a or not core_b:
        return common
    if len(core_a) < len(core_b):
        core_a, core_b = core_b, core_a
    codes = np.frombuffer(core_a.encode("utf-32-le"), dtype=np.uint32)
    masks = {}
    for ch in set(core_b):
        bits = np.packbits(codes == ord(ch), bitorder="little")
        masks[ch] = int.from_bytes(bits.tobytes(), "little")
    full = (1 << len(core_a)) - 1
    v = full
    for ch in core_b:
        m = masks[ch]
        u = v & m
        v = ((v + u) | (v - u)) & full
    return common + len(core_a) - v.bit_count()


@F.pandas_udf(IntegerType())
def _lcs_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([None if x is None or y is None else lcs_length(x, y) for x, y in zip(a, b)],
                     dtype="Int32")


def lcs(a: Column | str, b: Column | str) -> Column:
    """Column of LCS lengths (Arrow-batched helper; null if a side is null)."""
    return _lcs_udf(a, b)


def change_measures(old: Column | str, new: Column | str) -> dict[str, Column]:
    """deleted, inserted and changed_pct of ``new`` against ``old``."""
    o = F.col(old) if isinstance(old, str) else old
    n = F.col(new) if isinstance(new, str) else new
    common = lcs(o, n)
    deleted = (F.length(o) - common).cast("int")
    inserted = (F.length(n) - common).cast("int")
    pct = F.when(F.length(o) > 0, 100.0 * (deleted + inserted) / F.length(o))
    return {"deleted": deleted, "inserted": inserted, "changed_pct": pct}
