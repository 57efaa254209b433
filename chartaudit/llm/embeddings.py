"""Near-duplicate vectors by lattice hashing.

Each vector is projected to eight random directions and falls into the cell of
the nearest point of the E8 lattice, the densest packing of that dimension.
Several such tables are used, and in each a vector also visits the cells
nearest to it. All vectors that meet in a cell are compared by cosine, however many
they are, so whether two vectors are linked does not depend on the others. What
meets gives the components; links are then counted within components."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartaudit.llm.components import connected
from chartaudit.llm.words import mix
from chartaudit.session import materialize

TABLES = 6
#: Neighbouring cells that each vector visits, besides its own.
PROBES = 3
#: Size of a cell, as a share of the usual length of a projected unit vector.
CELL = 0.5
#: Vectors in a cell or component from which on they are compared in several pieces of work.
CROWDED = 1024


def _roots() -> np.ndarray:
    """The 240 shortest vectors of E8."""
    pairs = [[a if k == i else b if k == j else 0 for k in range(8)]
             for i in range(8) for j in range(i) for a, b in product((-1, 1), repeat=2)]
    halves = [signs for signs in product((-0.5, 0.5), repeat=8) if sum(s < 0 for s in signs) % 2 == 0]
    return np.array([*pairs, *halves], float)


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row: whole numbers with an even
    sum, or the same moved by one half."""
    best = None
    for shift in (0.0, 0.5):
        moved = points - shift
        found = np.rint(moved)
        off = moved - found
        worst = np.abs(off).argmax(axis=1)
        odd = np.flatnonzero(found.sum(axis=1) % 2)
        found[odd, worst[odd]] += np.where(off[odd, worst[odd]] >= 0, 1, -1)
        found += shift
        if best is None:
            best = found
        else:
            closer = ((points - found) ** 2).sum(axis=1) < ((points - best) ** 2).sum(axis=1)
            best[closer] = found[closer]
    return best


def cells(vectors: np.ndarray, tables: int = TABLES, seed: int = 8) -> np.ndarray:
    """Hashes of the cells of unit vectors: a row each, its own cell and the
    visited ones of every table."""
    draw, roots, size = np.random.default_rng(seed), _roots(), vectors.shape[1]
    found = []
    for table in range(tables):
        directions = np.linalg.qr(draw.standard_normal((max(size, 8), 8)))[0][:size]
        points = vectors @ directions / (CELL * np.sqrt(8 / size))
        own = nearest_e8(points)
        near = np.argsort(-((points - own) @ roots.T), axis=1)[:, :PROBES]
        for place in [own, *(own + roots[near[:, k]] for k in range(PROBES))]:
            total = np.full(len(vectors), table + 1, np.uint64)
            for axis in (place * 2).astype(np.int64).T:
                total = mix(total * np.uint64(31) + axis.astype(np.uint64))
            found.append(total)
    return np.array(found).T.astype(np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _in_blocks(rows: DataFrame, key: str, size: int = CROWDED) -> DataFrame:
    """``rows`` (key, node, ...) dealt out so that each two rows of a key meet
    in a group ``(key, i, j)`` and no group has much over two blocks of ``size``.
    Keys with one row are left out."""
    blocks = rows.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key, F.ceil(F.col("n") / size).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    return (rows.join(blocks, key).withColumn("own", own)
            .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("other", "blocks"))


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of rows sorted by ``keys``, one at a time."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        values = np.array([table[k].to_numpy() for k in keys]).T
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(), len(table)]
        for a, b in zip(cuts, cuts[1:]):
            part = table.slice(a, b - a)
            if held and any(held[-1][k][-1] != part[k][0] for k in keys):
                yield pa.concat_tables(held)
                held = []
            if len(part):
                held.append(part)
    if held:
        yield pa.concat_tables(held)


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, crowded: int = CROWDED) -> DataFrame:
    """Groups of vectors with equal labels whose cosine is ``threshold`` or more.

    ``vectors`` has vec_id, embedding and label. Returns for each row vec_id,
    n_links (other vectors linked to it), component_id (the smallest vec_id
    reachable by links) and kept (whether that is its own). Vectors without a
    label, null, zero or with a null or non-finite component link with nothing.
    Rows that repeat a vec_id count as one vector that has all their links; rows
    without one are returned without links or component, and kept. Vectors are
    compared with those of the same length. Cells of more than ``crowded`` vectors
    are compared in several pieces of work, with the same result."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", number)
              & F.exists("embedding", lambda x: x != 0))
    equal = materialize(vectors.where(usable).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("embedding").value_lengths().to_numpy()
            for size in np.unique(lengths):
                part = pa.Table.from_batches([batch]).filter(pa.array(lengths == size)).combine_chunks().to_batches()[0]
                found = cells(_unit(_matrix(part.column("embedding"))))
                labels = part.column("label").to_numpy().astype(np.int64)
                keys = mix((found.astype(np.uint64) * np.uint64(2 * size + 1)) ^ mix(labels.astype(np.uint64) + np.uint64(1))[:, None])
                yield placed(keys, part.column("node"))

    def placed(keys: np.ndarray, nodes: pa.Array) -> pa.RecordBatch:
        rows = np.repeat(np.arange(len(keys)), keys.shape[1])
        return pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1).astype(np.int64)), nodes.take(pa.array(rows)),
                                           pa.array(np.tile(np.arange(keys.shape[1]) % (PROBES + 1) > 0, len(keys)))],
                                          ["cell", "node", "visits"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, ["cell", "i", "j"]):
            nodes = group["node"].to_numpy()
            found = _unit(_matrix(group["embedding"].combine_chunks()))
            linked = found @ found.T >= threshold
            root = np.arange(len(nodes))
            while True:
                least = np.where(linked, root, len(root)).min(axis=1)
                if (least == root).all():
                    break
                root = least
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[root])], ["a", "b"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, ["root", "i", "j"]):
            i, j, own = (group[k].to_numpy() for k in ("i", "j", "own"))
            copies, labels = group["copies"].to_numpy(), group["label"].to_numpy()
            lengths = group["embedding"].combine_chunks().value_lengths().to_numpy()
            links = np.zeros(len(own), np.int64)
            for size in np.unique(lengths):
                at = np.flatnonzero(lengths == size)
                found = _unit(_matrix(group["embedding"].combine_chunks().take(pa.array(at))))
                meet = (found @ found.T >= threshold) & (labels[at][:, None] == labels[at])
                meet &= (i[at] == j[at])[:, None] | (own[at][:, None] != own[at])
                np.fill_diagonal(meet, False)
                links[at] = meet @ copies[at]
            yield pa.RecordBatch.from_arrays([group["key"].combine_chunks(), pa.array(links)], ["key", "links"])

    dealt = materialize(equal.mapInArrow(deal, "cell long, node long, visits boolean")
                        .groupBy("cell", "node").agg(F.min("visits").alias("visits")), "cells")
    # Visitors only matter in cells that are someone's own.
    owned = dealt.groupBy("cell").agg(F.min("visits").alias("visits"), F.count("*").alias("n")).where("not visits and n > 1")
    met = _in_blocks(dealt.join(owned, "cell", "left_semi").select("cell", "node"), "cell", crowded)
    edges = (met.join(equal.select("node", "embedding"), "node").repartition("cell", "i", "j").sortWithinPartitions("cell", "i", "j")
             .select("cell", "i", "j", "node", "embedding").mapInArrow(join, "a long, b long"))
    roots = connected(edges)
    members = equal.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    members = materialize(members.withColumn("key", F.xxhash64("label", "embedding")), "members")
    counted = (_in_blocks(members, "root").repartition("root", "i", "j").sortWithinPartitions("root", "i", "j")
               .mapInArrow(count, "key long, links long").groupBy("key").agg(F.sum("links").alias("links")))
    linked = members.join(counted, "key", "left").select(
        "label", "embedding", "root", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    rows = vectors.select("vec_id", "embedding", "label", usable.alias("usable"))
    found = rows.where("usable").join(linked, ["label", "embedding"]).select("vec_id", "links", "root").union(
        rows.where("not coalesce(usable, false)").select("vec_id", F.lit(0).cast("long"), "vec_id"))
    return found.select("vec_id", F.col("links").alias("n_links"), F.col("root").alias("component_id"),
                        F.coalesce(F.col("vec_id") == F.col("root"), F.lit(True)).alias("kept"))
