"""Working on tables that may have columns of any name."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, used: Sequence[str]) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """``docs`` with all columns but ``used`` renamed, so that they can't clash with
    those of an operator, and a function that gives a table with them their names and
    order back. It drops other columns except those it is told to add."""
    names = {c: c if c in used else f"kept_{k}" for k, c in enumerate(docs.columns)}

    def restore(rows: DataFrame, *more: str) -> DataFrame:
        return rows.select(*(F.col(new).alias(old) for old, new in names.items()), *more)

    return docs.select(*(F.col(f"`{old}`").alias(new) for old, new in names.items())), restore
