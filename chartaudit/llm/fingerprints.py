"""Fingerprints that stay alike when a text is edited.

Context-triggered piecewise hashing: a hash of the last seven bytes decides
where a piece ends, so an edit changes only the pieces it touches. A
fingerprint has one character per piece, for three block sizes, and two
fingerprints are compared by edit distance where their block sizes meet."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartaudit.session import materialize

#: Bytes that decide whether a piece ends.
WINDOW = 7
#: Most pieces of a text; the block size is the smallest power of two that keeps to it.
MAX_PIECES = 64
#: Pieces in a row that two fingerprints must share to be alike at all.
SHARED_RUN = 4

_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def fingerprint(text: bytes) -> str:
    """``k:pieces:pieces:pieces`` for block sizes 2**k, 2**(k+1) and 2**(k+2), so
    that a text and its half share one; an empty text gives ``0:::``. Every byte counts, and equal texts have equal fingerprints."""
    data = np.frombuffer(bytes(WINDOW - 1) + text, np.uint8).astype(np.uint32) + np.uint32(1)
    rolling = np.zeros(len(text), np.uint32)
    for k in range(WINDOW):
        rolling = rolling * np.uint32(0x01000193) + data[k:k + len(text)]
    rolling = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    rolling ^= rolling >> np.uint32(13)

    def ends(size: int, among: np.ndarray | None = None) -> np.ndarray:
        mask = np.uint32((1 << size) - 1)
        return np.flatnonzero(rolling & mask == 0) if among is None else among[rolling[among] & mask == 0]

    size = max(0, len(text).bit_length() - 7)
    found = ends(size)
    while len(found) < MAX_PIECES and size and len(finer := ends(size - 1)) < MAX_PIECES:
        size, found = size - 1, finer
    while len(found) >= MAX_PIECES and size < 32:
        size += 1
        found = ends(size, found)
    return ":".join([str(size), *(_pieces(text, ends(min(size + k, 32), found)) for k in range(3))])


def _pieces(text: bytes, ends: np.ndarray) -> str:
    stops = [e + 1 for e in ends.tolist()]
    if text and (not stops or stops[-1] < len(text)):
        stops.append(len(text))
    return "".join(_LETTERS[zlib.crc32(text[a:b]) & 63] for a, b in zip([0, *stops], stops))


def likeness(a: str, b: str) -> float:
    """From 0 (nothing in common) to 1, at the block sizes both have. The
    coarsest, with few pieces, counts only if it is the only one."""
    if a == b:
        return 1.0
    (i, *x), (j, *y) = a.split(":"), b.split(":")
    sizes = {int(i) + k: pieces for k, pieces in enumerate(x)}
    shared = [(sizes[int(j) + k], pieces) for k, pieces in enumerate(y) if int(j) + k in sizes]
    return max((_alike(*pieces) for pieces in shared[:-1] or shared), default=0.0)


def _alike(a: str, b: str) -> float:
    """1 less the insertions and deletions between two piece strings, as a
    share of their lengths; 0 unless they share a run of pieces."""
    if not a or not b:
        return 0.0
    run = min(SHARED_RUN, -(-min(len(a), len(b)) // 2))
    if {a[k:k + run] for k in range(len(a) - run + 1)}.isdisjoint(b[k:k + run] for k in range(len(b) - run + 1)):
        return 0.0
    # Longest common subsequence with one bit per character of a.
    at: dict[str, int] = {}
    for k, letter in enumerate(a):
        at[letter] = at.get(letter, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for letter in b:
        both = row & at.get(letter, 0)
        row = (row + both | row - both) & full
    return 2 * (len(a) - row.bit_count()) / (len(a) + len(b))


def _compared(text: str, own: str, following: str, next_print: str) -> tuple:
    """What ``with_next`` returns for a text and the one after it."""
    half = len(text) // 2
    edited = (text[:len(text) - half] + following[:half]).encode()
    edited_print = fingerprint(edited)
    return (len(text), hashlib.sha256(edited).hexdigest(), own, edited_print,
            likeness(own, edited_print), likeness(own, next_print))


_RESULT = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_TYPES = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
_SCHEMA = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def with_next(docs: DataFrame) -> DataFrame:
    """How well fingerprints follow an edit, for each document.

    In descending order of ``doc_id`` (nulls last, then by text) each text is
    compared with the next, and with itself after its last half is replaced by
    the beginning of the next. After the last document comes the first. A null
    text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = TaskContext.get().partitionId(), None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                text = text or ""
                own = fingerprint(text.encode())
                if held is None:
                    rows.append((None, *[None] * 6, part, "first", text))
                else:
                    rows.append((held[0], *_compared(held[1], held[2], text, own), part, "row", None))
                held = doc_id, text, own
            yield _batch(rows)
        if held:
            yield _batch([(held[0], *[None] * 6, part, "last", held[1])])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), *_TYPES, pa.int64(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                          ["doc_id", *_RESULT, "part", "kind", "text"])

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(row["doc_id"], *_compared(row["text"], fingerprint(row["text"].encode()), row["next_text"],
                                               fingerprint(row["next_text"].encode()))) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in
                                              enumerate([pa.int64(), *_TYPES])], ["doc_id", *_RESULT])

    order = F.col("doc_id").desc_nulls_last()
    rows = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                       .repartitionByRange(order).sortWithinPartitions(order, "text")
                       .mapInArrow(run, f"doc_id long, {_SCHEMA}, part long, kind string, text string"), "fingerprints")
    # The last document of each partition meets the first of the next one: two rows per partition.
    parts = rows.where("kind = 'last'").select("part")
    ring = parts.select("part", F.coalesce(F.lead("part").over(Window.orderBy("part")),
                                           F.min("part").over(Window.partitionBy())).alias("next_part"))
    firsts = rows.where("kind = 'first'").select(F.col("part").alias("next_part"), F.col("text").alias("next_text"))
    seams = (rows.where("kind = 'last'").select("doc_id", "text", "part").join(ring, "part").join(firsts, "next_part")
             .select("doc_id", "text", "next_text").mapInArrow(across, f"doc_id long, {_SCHEMA}"))
    return rows.where("kind = 'row'").select("doc_id", *_RESULT).union(seams)
