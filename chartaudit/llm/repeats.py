"""Passages that stand in several documents, byte by byte.

Suffixes of the texts are brought together and sorted, so that equal beginnings
lie side by side. Three things keep that small:

- Of each 50 bytes in a row, the 20 with the smallest hash are its anchor. Only
  passages whose anchor stands in more than one document can repeat.
- Neighbouring suffixes mostly have one anchor and travel as one string.
- Spark deals the strings out by ranges of the anchor's first bytes, with
  splitters from a sample. Equal suffixes have the same anchor, so they never
  lie on two sides of a splitter."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartaudit.llm.similar_texts import PACKED, count_shared, hash_ranges, packed_slices, unpack
from chartaudit.llm.words import chunks, mix, ragged, utf8
from chartaudit.session import materialize

#: Bytes that must be equal, and bytes of an anchor.
LENGTH, ANCHOR = 50, 20
#: Strings that are sorted at a time.
SORTED_ROWS = 100_000

_LAST = (1 << 63) - 1


def _eight(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """For each position from which ``LENGTH`` bytes of one text follow: the
    position, its text, and the position and hash of its anchor. Positions
    count through all texts."""
    data = np.frombuffer(b"".join(texts) + bytes(LENGTH), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    full = np.maximum(sizes - LENGTH + 1, 0)
    starts, text = ragged(np.cumsum(sizes) - sizes, full), np.repeat(np.arange(len(texts)), full)
    eight = _eight(data)
    n = len(data) - LENGTH
    hashes = mix(mix(eight[:n] + np.uint64(1)) + eight[8:n + 8] * np.uint64(0x9E3779B97F4A7C15) + (eight[12:n + 12] >> np.uint64(32)))
    # The smallest hash of a window, and the leftmost of equals, by doubling.
    place = np.uint64((1 << 28) - 1)
    least = (hashes & ~place) | np.arange(n, dtype=np.uint64)
    window, width = LENGTH - ANCHOR + 1, 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = window - width
    least = np.minimum(least[:len(least) - rest], least[rest:]) if len(starts) else least
    at = (least[starts] & place).astype(np.int64)
    return starts, text, at, hashes[at]


def _anchor_items(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct anchors of each text, and the text each belongs to."""
    _, text, at, found = anchors(texts)
    new = np.flatnonzero(np.diff(at, prepend=-1) != 0)
    found, text = found[new], text[new]
    first = np.unique(mix(found + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    first = first[np.argsort(text[first], kind="stable")]
    return found[first], text[first]


def _shared_anchors(table: pa.Table) -> pa.Table:
    about = table["about"].to_numpy()
    keys = np.frombuffer(table.filter(pa.array(about))["data"][0].as_buffer(), np.int64).reshape(5, -1)[0]
    rest = table.filter(pa.array(~about))
    rows = [unpack(data, 3) for data in rest["data"]]
    if not rows:
        return pa.table([pa.array([], pa.int64()), pa.array([], pa.list_(pa.int64()))], ["key", "shared"])
    low, owner, _ = np.hstack(rows)
    values = np.repeat(rest["bucket"].to_numpy(), [r.shape[1] for r in rows]) << 32 | low.astype(np.int64)
    order = np.argsort(owner, kind="stable")
    cuts = np.searchsorted(owner[order], np.arange(len(keys) + 1))
    has = np.diff(cuts) > 0
    lists = pa.ListArray.from_arrays(np.append(0, cuts[1:][has]).astype(np.int32), values[order])
    return pa.table([pa.array(keys[has]), lists], ["key", "shared"])


def _strings(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Strings of neighbouring suffixes with the same shared anchor: the first
    bytes of the anchor, the document, where the string starts in it, the string."""
    bits = np.uint64(64 - buckets.bit_length() + 1 - 32)
    for batch in batches:
        keys, ids = batch.column("key").to_numpy(), batch.column("doc_id").to_numpy()
        shared, done = batch.column("shared"), 0
        for texts in chunks(utf8(batch.column("text"))):
            starts, text, at, found = anchors(texts)
            data = b"".join(texts)
            begins = np.cumsum([0, *map(len, texts)])
            lists = shared.slice(done, len(texts))
            # Anchors and texts as one number each, so that one search tells which are shared.
            own = mix(lists.flatten().to_numpy().astype(np.uint64) + mix(np.repeat(
                np.arange(len(texts)), lists.value_lengths().to_numpy()).astype(np.uint64)))
            new = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
            last = np.append(new[1:], len(at)) - 1
            keep = np.isin(mix((found[new] >> bits) + mix(text[new].astype(np.uint64))), own)
            new, last = new[keep], last[keep]
            if len(new):
                row = text[new]
                lead = _eight(np.frombuffer(data + bytes(8), np.uint8))[at[new]].byteswap() ^ np.uint64(1 << 63)
                cut = [data[a:b + LENGTH] for a, b in zip(starts[new].tolist(), starts[last].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lead.astype(np.int64)), pa.array(keys[done + row]), pa.array(ids[done + row]),
                     pa.array(starts[new] - begins[row]), pa.array(cut, pa.binary())], ["lead", "key", "doc_id", "start", "string"])
            done += len(texts)


def sort_suffixes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Multikey sort of the suffixes at ``starts`` by their first ``LENGTH``
    bytes, eight bytes at a time; only ties are sorted on. Returns the order,
    in which equals keep theirs, and a number for each suffix in it that is the
    same for equal ones."""
    eight = _eight(data)
    order = np.argsort(eight[starts], kind="stable")
    group = np.cumsum(np.diff(eight[starts][order], prepend=np.uint64(0)) != 0)
    for step in [*range(8, LENGTH - 7, 8), LENGTH - 8]:
        same = group[1:] == group[:-1]
        tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
        if not len(tied):
            break
        word = eight[starts[order[tied]] + step]
        differs = (word[1:] != word[:-1]) & (group[tied][1:] == group[tied][:-1])
        if differs.any():
            again = np.lexsort((word, group[tied]))
            order[tied], word = order[tied][again], word[again]
        split = np.zeros(len(order), np.int64)
        split[tied[1:]] = word[1:] != word[:-1]
        group = np.cumsum((np.diff(group, prepend=-1) != 0) | (split > 0))
    return order, group


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which suffixes also start in a document with a smaller id: for each
    document, start and stop of the bytes that they cover.

    Strings come sorted by their anchor's first bytes, then by document. Of an
    anchor that fills more than one round, every string seen so far that had
    something new is kept for the next."""
    held: list[pa.Table] = []

    def judge(table: pa.Table, told: int) -> tuple[pa.RecordBatch, np.ndarray]:
        strings = table["string"].to_pylist()
        data = np.frombuffer(b"".join(strings) + bytes(8), np.uint8)
        sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        counts, begins = sizes - LENGTH + 1, np.cumsum(sizes) - sizes
        starts, row = ragged(begins, counts), np.repeat(np.arange(len(strings)), counts)
        order, group = sort_suffixes(data, starts)
        ids = table["doc_id"].to_numpy()[row]
        first = np.flatnonzero(np.diff(group, prepend=-1))
        repeated = np.zeros(len(starts), bool)
        repeated[order] = ids[order] > np.repeat(ids[order[first]], np.diff(first, append=len(order)))
        new = np.zeros(len(strings), bool)
        new[row[~repeated]] = True
        edge = np.flatnonzero(np.diff(row, prepend=-1) | np.diff(repeated, prepend=False))
        last = np.append(edge[1:], len(row)) - 1
        keep = repeated[edge] & (row[edge] >= told)
        edge, last = edge[keep], last[keep]
        within = table["start"].to_numpy()[row[edge]] - begins[row[edge]]
        return pa.RecordBatch.from_arrays(
            [pa.array(table["key"].to_numpy()[row[edge]]), pa.array(starts[edge] + within),
             pa.array(starts[last] + within + LENGTH)], ["key", "start", "stop"]), new

    told = rows = 0
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        rows += len(batch)
        if rows < SORTED_ROWS or not rows:
            continue
        table = pa.concat_tables(held).combine_chunks()
        found, new = judge(table, told)
        yield found
        lead = table["lead"].to_numpy()
        held = [table.filter(pa.array(new & (lead == lead[-1])))]
        told = len(held[0])
        rows = 0
    if rows:
        yield judge(pa.concat_tables(held).combine_chunks(), told)[0]


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the passages that stand in a document with a smaller id.

    Each byte goes that is covered by 50 bytes which also start in a document
    with a smaller ``doc_id``, overlaps included, judged on the texts as given.
    Adds ``kept`` (binary, since a cut may split a character), n_bytes,
    n_removed and n_spans (runs of removed bytes). A null text counts as empty.
    Rows with the same id do not remove from each other; rows without an id come
    last. ``docs`` must be a stored table: a lost part is computed again."""
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans", "key")
    keyed = docs.withColumn("key", F.xxhash64("doc_id", text))
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST))
    texts = keyed.select("key", ids.alias("doc_id"), F.col(text).alias("text")).where(F.octet_length("text") >= LENGTH)
    # Whole copies of an earlier text are repeats from end to end.
    equal = materialize(texts.select("key", "doc_id", F.md5("text").alias("md5"), F.octet_length("text").cast("long").alias("stop")), "text-digests")
    firsts = equal.groupBy("md5").agg(F.min("doc_id").alias("first"))
    copies = materialize(equal.join(firsts, "md5").where("doc_id > first").select("key", "stop").distinct(), "whole-copies")

    buckets = hash_ranges(docs)
    shared = (texts.select(F.col("key").alias("doc_id"), "text")
              .mapInArrow(lambda batches: packed_slices(batches, buckets, _anchor_items, False), PACKED)
              .groupBy("bucket").applyInArrow(count_shared, PACKED)
              .groupBy("slice").applyInArrow(_shared_anchors, "key long, shared array<long>"))
    shared = materialize(shared.dropDuplicates(["key"]).join(copies, "key", "left_anti"), "shared-anchors")
    spans = (texts.join(shared, "key")
             .mapInArrow(lambda batches: _strings(batches, buckets), "lead long, key long, doc_id long, start long, string binary")
             .repartitionByRange("lead").sortWithinPartitions("lead", "doc_id")
             .mapInArrow(_repeated, "key long, start long, stop long"))
    spans = materialize(spans.union(copies.select("key", F.lit(0).cast("long"), "stop")).groupBy("key")
                        .agg(F.collect_list(F.struct("start", "stop")).alias("spans")), "repeated-spans")

    columns = docs.columns
    out = keyed.join(spans, "key", "left").select(*columns, "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, numbers = [], []
            for data, own in zip(utf8(batch.column(text)), batch.column("spans").to_pylist()):
                parts, at, runs = [], 0, 0
                stop = -1
                for span in sorted(own or [], key=lambda s: s["start"]):
                    if span["start"] > stop:
                        parts.append(data[at:span["start"]])
                        runs += 1
                    stop = at = max(stop, span["stop"])
                parts.append(data[at:])
                kept.append(b"".join(parts))
                numbers.append((len(data), len(data) - len(kept[-1]), runs))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(kept, pa.binary()),
                 *(pa.array([n[k] for n in numbers], pa.int64()) for k in range(3))],
                [*columns, "kept", "n_bytes", "n_removed", "n_spans"])

    from pyspark.sql import types as T
    added = [T.StructField("kept", T.BinaryType()), *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans"))]
    return out.mapInArrow(cut, T.StructType([*docs.schema.fields, *added]))


def repeat_digests(docs: DataFrame) -> DataFrame:
    """What ``remove_repeats`` removes of each document, and the SHA-256 of the rest."""
    return remove_repeats(docs.select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
