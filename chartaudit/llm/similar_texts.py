"""Documents that share most of their five-word sequences.

An exact join on Jaccard similarity by prefixes. With the sequences of all
documents in one order, rarest first, similar documents must share one within
a short prefix; if the prefixes are longer by k, they must share k + 1. Each
document picks the length that promises the least work, and a pair is compared
when it shares as many as the shorter of its two prefixes asks for.

1. One pass over the texts hashes their sequences. The hashes of a slice of
   documents travel in packed arrays, dealt out by hash range, to be counted
   over all documents, and what occurs more than once comes back to its slice.
   Most documents keep too few shared sequences to be similar to any other.
2. Documents with equal sets are one from here on.
3. Each document is compared with the first one in its prefixes; that finds
   large groups of near copies without forming their pairs.
4. What still meets in a prefix but is not connected yet is compared, too. Each
   set has a short bitmap in which every sequence flips a bit. Two sets differ in
   at least as many sequences as their bitmaps do in bits, which rules out most
   pairs of a large group of looser copies while they meet."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartaudit.llm.columns import set_aside
from chartaudit.llm.components import connected
from chartaudit.llm.words import Words, byte_codes, chunks, mix, utf8, white_space
from chartaudit.session import materialize

#: Words in a sequence.
WORDS = 5
#: Least similarity in percent: shared sequences of all sequences of the two.
PERCENT = 80
#: Bytes of text in a slice.
SLICE_BYTES = 1 << 24
#: How far prefixes may grow beyond the shortest, and the cost of comparing a pair against reading one entry.
MOST_EXTRA, COMPARISON = 8, 40
#: 64-bit words in the bitmap of a set.
BITMAP = 8


def sequences(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word sequences of each text, hashed, and the text each
    belongs to, in order of the texts. Only A-Z are lower-cased; words are what
    stands between blanks, tabs and line ends. A text with fewer than five words
    is one sequence; one without words has none."""
    words = Words(texts, white_space())
    hashes, text = words.hashes(byte_codes(fold_case=True)), words.text
    counts = np.bincount(text, minlength=len(texts))
    total = np.zeros(max(0, len(hashes) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        total = mix(total + hashes[k:k + len(total)])
    whole = text[:len(total)] == text[WORDS - 1:]
    values, owner = total[whole], text[:len(total)][whole]
    starts = np.cumsum(counts) - counts
    few = np.flatnonzero((counts > 0) & (counts < WORDS))
    short = np.full(len(few), 1, np.uint64)
    for k in range(WORDS - 1):
        has = counts[few] > k
        short[has] = mix(short[has] + hashes[starts[few][has] + k])
    values, owner = np.concatenate([values, short]), np.concatenate([owner, few])
    first = np.unique(mix(values + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    first = first[np.argsort(owner[first], kind="stable")]
    return values[first], owner[first]


PACKED = "bucket long, slice long, about boolean, data binary"


def hash_ranges(docs: DataFrame) -> int:
    """How many ranges hashes are dealt out by: a power of two that follows
    the number of shuffle partitions."""
    return 1 << max(8, (2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))).bit_length())


def _pack(*columns: np.ndarray) -> bytes:
    """32-bit columns, of which the second grows slowly: as differences, byte
    by byte, it is mostly zeros for Spark's compression."""
    first, second, *rest = map(np.ascontiguousarray, columns)
    steps = np.diff(second, prepend=np.uint32(0)).astype(np.uint32)
    planes = [np.ascontiguousarray(c.view(np.uint8).reshape(-1, 4).T).tobytes() for c in (steps, *rest)]
    return first.tobytes() + b"".join(planes)


def unpack(data: pa.Scalar, columns: int) -> np.ndarray:
    raw = np.frombuffer(data.as_buffer(), np.uint8).reshape(columns, -1)
    planes = [np.ascontiguousarray(r.reshape(4, -1).T).reshape(-1).view(np.uint32) for r in raw[1:]]
    return np.vstack([raw[0].view(np.uint32), np.cumsum(planes[0], dtype=np.uint32), *planes[1:]])


def packed_slices(batches: Iterator[pa.RecordBatch], buckets: int, items: Callable = sequences,
                  merge_equal: bool = True) -> Iterator[pa.RecordBatch]:
    """The hashed items of documents, packed by slices of documents: a row for
    each hash range, and one with the documents' ids, set sizes and set hashes.
    With ``merge_equal``, equal sets of a slice travel once."""
    bits = np.uint64(64 - buckets.bit_length() + 1)
    part, n_slices, held, size = TaskContext.get().partitionId(), 0, [], 0

    def packed() -> pa.RecordBatch:
        counts = np.cumsum([0, *(len(h[0]) for h in held)])
        ids = [i for h in held for i in h[0]]
        values = np.concatenate([h[1] for h in held])
        owner = np.concatenate([h[2] + at for h, at in zip(held, counts)])
        sizes = np.bincount(owner, minlength=len(ids))
        keys = np.zeros((2, len(ids)), np.uint64)
        if len(values):
            starts = (np.cumsum(sizes) - sizes)[sizes > 0]
            for k in range(2):
                keys[k, sizes > 0] = np.add.reduceat(mix(values + np.uint64(k + 1)), starts)
        first = np.full(len(ids), not merge_equal)
        first[np.unique(keys[0] ^ mix(keys[1]), return_index=True)[1]] = True
        values, owner = values[first[owner]], owner[first[owner]]
        bucket = (values >> bits).astype(np.int64)
        order = np.argsort(bucket.astype(np.uint32), kind="stable")
        low = (values >> (bits - np.uint64(32))).astype(np.uint32)[order]
        own, bucket = owner.astype(np.uint32)[order], bucket[order]
        cuts = np.searchsorted(bucket, np.arange(buckets + 1)).tolist()
        full = [b for b in range(buckets) if cuts[b] < cuts[b + 1]]
        meta = np.array([[0 if i is None else i for i in ids], [i is None for i in ids], sizes, *keys.astype(np.int64)], np.int64)
        number = part << 32 | n_slices
        return pa.RecordBatch.from_arrays([
            pa.array([*full, number % buckets], pa.int64()), pa.array([number] * (len(full) + 1), pa.int64()),
            pa.array([*[False] * len(full), True]),
            pa.array([*(_pack(low[cuts[b]:cuts[b + 1]], own[cuts[b]:cuts[b + 1]]) for b in full), meta.tobytes()], pa.binary())],
            ["bucket", "slice", "about", "data"])

    for batch in batches:
        ids, at = batch.column("doc_id").to_pylist(), 0
        for texts in chunks(utf8(batch.column("text"))):
            held.append((ids[at:at + len(texts)], *items(texts)))
            at, size = at + len(texts), size + sum(map(len, texts))
            if size >= SLICE_BYTES:
                yield packed()
                n_slices, held, size = n_slices + 1, [], 0
    if held:
        yield packed()


def count_shared(table: pa.Table) -> pa.Table:
    """Of one hash range, what occurs more than once, with a measure of how
    often (eight steps for each doubling), by slice."""
    about = table["about"].to_numpy()
    rows = [unpack(data, 2) for data, a in zip(table["data"], about) if not a]
    kept = table.filter(pa.array(about))
    if not rows:
        return kept
    _, which, counts = np.unique(np.concatenate([r[0] for r in rows]), return_inverse=True, return_counts=True)
    often = np.minimum(8 * np.log2(counts), 255).astype(np.uint32)[which]
    found, at = [], 0
    for row in rows:
        own = often[at:at + row.shape[1]]
        at += row.shape[1]
        found.append(_pack(*np.vstack([row, own])[:, own > 0]))
    shared = table.filter(pa.array(~about))
    shared = shared.set_column(shared.schema.get_field_index("data"), "data", pa.array(found, pa.binary()))
    return pa.concat_tables([kept, shared])


def _prefix(n: int, often: np.ndarray) -> tuple[int, int]:
    """How many of a document's shared sequences (rarest first) its prefix
    holds, and how many another must share."""
    alone = n - len(often)
    shortest = n - -(-PERCENT * n // 100) - alone  # without the first one to share
    entries = np.cumsum(2.0 ** (often[:max(0, shortest + MOST_EXTRA)] / 8))
    best = None
    for need in range(1, MOST_EXTRA + 1):
        size = min(shortest + need, len(often))
        if size < need:
            continue
        cost = entries[size - 1] * (1 + COMPARISON / need ** 2)
        if best is None or cost < best[0]:
            best = cost, size, need
    return best[1:] if best else (0, 1)


def bitmap(values: np.ndarray) -> np.ndarray:
    """Which of the bitmap's places an odd number of ``values`` falls on."""
    places = mix(values.astype(np.uint64)) % np.uint64(64 * BITMAP)
    odd = np.bincount(places.astype(np.int64), minlength=64 * BITMAP) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _assemble(table: pa.Table) -> pa.Table:
    """The documents of a slice, with their shared sequences if they have
    enough of them to be similar to another document."""
    about = table["about"].to_numpy()
    ids, missing, sizes, *keys = np.frombuffer(table.filter(pa.array(about))["data"][0].as_buffer(), np.int64).reshape(5, -1)
    rest = table.filter(pa.array(~about))
    rows = [unpack(data, 3) for data in rest["data"]]
    tokens: list = [None] * len(ids)
    prefixes: list = [None] * len(ids)
    needs = np.zeros(len(ids), np.int32)
    bitmaps = np.zeros((len(ids), BITMAP), np.int64)
    if rows:
        low, owner, often = np.hstack(rows)
        values = np.repeat(rest["bucket"].to_numpy(), [r.shape[1] for r in rows]) << 32 | low.astype(np.int64)
        order = np.lexsort((values, often, owner))
        values, owner, often = values[order], owner[order], often[order]
        cuts = np.searchsorted(owner, np.arange(len(ids) + 1))
        enough = (100 * np.diff(cuts) >= PERCENT * sizes) & (sizes > 0) & (np.diff(cuts) > 0)
        for k in np.flatnonzero(enough).tolist():
            own = values[cuts[k]:cuts[k + 1]]
            size, needs[k] = _prefix(int(sizes[k]), often[cuts[k]:cuts[k + 1]])
            tokens[k], prefixes[k], bitmaps[k] = own, own[:size], bitmap(own)
    longs = pa.list_(pa.int64())
    return pa.table([pa.array(ids, mask=missing.astype(bool)), pa.array(sizes), pa.array(keys[0]), pa.array(keys[1]),
                     pa.array(tokens, longs), pa.array(prefixes, longs), pa.array(needs),
                     pa.array([None if t is None else b for t, b in zip(tokens, bitmaps)], longs)],
                    ["doc_id", "n_shingles", "key_1", "key_2", "tokens", "prefix", "need", "bitmap"])


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) that reach the similarity."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("tokens").alias(f"t_{name}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b").where(
        f"100 * least(n_a, n_b) >= {PERCENT} * greatest(n_a, n_b)")
    return joined.withColumn("both", F.size(F.array_intersect("t_a", "t_b"))).where(
        f"100 * both >= {PERCENT} * (n_a + n_b - both)").select("a", "b")


def groups(docs: DataFrame) -> DataFrame:
    """For each document the number of its five-word sequences and its group.

    Returns doc_id, n_shingles and component_id: the smallest doc_id reachable
    over pairs with a similarity of 80 % or more, or its own. Texts without
    words are similar to nothing. Rows that repeat a doc_id count as one
    document that has all their links; rows without one get no component.
    ``docs`` must be a stored table: a lost part of a slice is computed again."""
    buckets = hash_ranges(docs)
    rows = materialize(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(lambda batches: packed_slices(batches, buckets), PACKED)
        .groupBy("bucket").applyInArrow(count_shared, PACKED)
        .groupBy("slice").applyInArrow(_assemble, "doc_id long, n_shingles long, key_1 long, key_2 long, tokens array<long>, prefix array<long>, need int, bitmap array<long>"),
        "text-sets")
    named = rows.where("doc_id is not null and n_shingles > 0")
    sets = materialize(named.groupBy("key_1", "key_2").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("tokens", True).alias("tokens"),
        F.first("prefix", True).alias("prefix"), F.max("need").alias("need"), F.first("bitmap", True).alias("bitmap")), "distinct-sets")
    entries = materialize(sets.select(
        "node", "need", "n_shingles", F.size("tokens").alias("shared"),
        (F.size("tokens") - F.size("prefix")).alias("rest"), F.explode("prefix").alias("token")), "prefixes")

    # Each document with the first of its prefixes that it shares the most with.
    heads = entries.groupBy("token").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1")
    best = (entries.join(heads, "token").where("node <> head").groupBy("node", "head").agg(F.count("*").alias("n"))
            .groupBy("node").agg(F.max_by("head", F.struct("n", -F.col("head"))).alias("head")))
    first = materialize(_similar(best.select(F.col("node").alias("a"), F.col("head").alias("b")), sets), "first-links")
    roots = connected(first)

    # What meets in a prefix across the groups found so far.
    entries = entries.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = entries.groupBy("token").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x < y").select("token")
    words = [f"bits_{k}" for k in range(BITMAP)]
    bits = sets.where("bitmap is not null").select("node", *(F.col("bitmap")[k].alias(w) for k, w in enumerate(words)))
    open_entries = materialize(entries.join(mixed, "token", "left_semi").join(bits, "node"), "open-prefixes")
    side = lambda name: open_entries.select("token", F.col("node").alias(name), *(
        F.col(c).alias(f"{c}_{name}") for c in ("need", "root", "n_shingles", "shared", "rest", *words)))
    # To be similar, two sets must have this many sequences in common. Those
    # that do not meet in the prefixes lie behind the prefix that ends first.
    common = f"ceil({PERCENT} * (n_shingles_a + n_shingles_b) / {100 + PERCENT})"
    differ = " + ".join(f"bit_count({w}_a ^ {w}_b)" for w in words)
    pairs = (side("a").join(side("b"), "token")
             .where(f"root_a < root_b and least(shared_a, shared_b) >= {common} and {differ} + 2 * {common} <= shared_a + shared_b")
             .groupBy("a", "b").agg(F.count("*").alias("n"), F.first(F.greatest(
                 F.least("need_a", "need_b"), F.expr(f"{common} - greatest(rest_a, rest_b)"))).alias("need"))
             .where("n >= need").select("a", "b"))
    links = first.union(_similar(pairs, sets))
    # Rows that repeat a doc_id join what their texts are linked with.
    same = named.join(sets.select("key_1", "key_2", "node"), ["key_1", "key_2"]).select("doc_id", "node")
    repeated = same.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b")
    more = same.join(repeated.select("doc_id"), "doc_id", "left_semi").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    roots = connected(links.union(more))
    whole = rows.join(sets.select("key_1", "key_2", "node"), ["key_1", "key_2"], "left").join(roots, "node", "left")
    return whole.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "node", "doc_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with only the document of smallest ``doc_id`` of each group, in
    one row. Rows that repeat a doc_id with another text are documents of their
    own. Rows without an id stay."""
    docs, restore = set_aside(docs, ["doc_id", "text"])
    text = F.xxhash64("text")
    repeated = materialize(docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(text).alias("first_text"), F.max(text).alias("last_text"))
                           .where("first_text < last_text").select("doc_id", "first_text"), "repeated-ids")
    # One text keeps the id; the others get numbers above all usual ids.
    other = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(1 << 62)
    numbered = docs.where("doc_id is not null").join(repeated, "doc_id", "left").withColumn(
        "row_id", F.when(text != F.col("first_text"), other).otherwise(F.col("doc_id").cast("long"))).drop("first_text")
    renamed = materialize(numbered.where("row_id <> doc_id").select("row_id", F.col("doc_id").alias("own_id")).distinct(), "renamed-rows")
    rows = groups(numbered.select(F.col("row_id").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row_id")
    first = rows.join(renamed, "row_id", "left").groupBy("component_id").agg(
        F.min_by("row_id", F.struct(F.coalesce("own_id", "row_id"), "row_id")).alias("row_id")).select("row_id")
    kept = numbered.join(first, "row_id", "left_semi").dropDuplicates(["row_id"]).select(docs.columns)
    return restore(kept.union(docs.where("doc_id is null")))
