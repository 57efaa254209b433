"""How the sources of a corpus differ in the words they use.

Each task folds whole documents into stripes: for each term of a language, in how
many documents it occurs and how often in each source. Stripes are added up by
term, and each merged stripe then gives its share of every divergence: between
two sources of the language, and between a source and the whole language.

Divergences compare smoothed shares of the sources' words, in parts per 10^9,
by (p - q)^2 / (p + q). All arithmetic is exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartaudit.llm.stripes import fold, phrases
from chartaudit.llm.words import Words, byte_codes, chunks, mix, utf8
from chartaudit.session import materialize

#: Documents of a language that a term must occur in.
MIN_DOCUMENTS = 10
#: Terms listed for each source.
TOP_TERMS = 10
#: Counts that are worked on at a time.
CELLS = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)


def between_terms() -> np.ndarray:
    """Which bytes are no part of a term: all of ASCII but the letters."""
    table = np.zeros(256, bool)
    table[:65] = table[91:97] = table[123:128] = True
    return table


def _stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Counts of the terms of some documents by language and source. Each group
    of a language and a source also has a row for the empty term."""
    apart, codes = between_terms(), byte_codes(fold_case=True)
    for batch in batches:
        groups: dict[tuple[str, str], int] = {}
        pairs = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
        group = np.array([groups.setdefault(pair, len(groups)) for pair in pairs], np.int64)
        names = [pa.array(column, pa.string()) for column in zip(*groups)] if groups else [pa.array([], pa.string())] * 2
        nothing = pa.array(np.zeros(len(groups), np.int64))
        yield pa.table([*names, pa.array([""] * len(groups), pa.string()), nothing, nothing],
                       ["lang", "source", "term", "documents", "count"])
        done = 0
        for part in chunks(utf8(batch.column("text"))):
            words = Words(part, apart)
            hashes = words.hashes(codes)
            _, first, counts = np.unique(mix(hashes + words.text.astype(np.uint64) * _STEP), return_index=True, return_counts=True)
            of = group[done + words.text[first]]
            _, lead, which = np.unique(mix(hashes[first] + of.astype(np.uint64) * _STEP), return_index=True, return_inverse=True)
            yield pa.table([*(name.take(pa.array(of[lead])) for name in names), phrases(words, first[lead], 1),
                            pa.array(np.bincount(which, minlength=len(lead)).astype(np.int64)),
                            pa.array(np.bincount(which, counts, len(lead)).astype(np.int64))],
                           ["lang", "source", "term", "documents", "count"])
            done += len(part)


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * counts / totals), three digits at a time, so that no
    product leaves 64 bits. No count is above its total."""
    found, left = np.zeros_like(counts), counts
    for _ in range(3):
        left = left * 1000
        found = found * 1000 + left // totals
        left = left % totals
    return found + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _top(values: np.ndarray, terms: pa.Array) -> list[tuple[int, bytes]]:
    """The ``TOP_TERMS`` greatest values with their terms, ties by term."""
    at = np.arange(len(values))
    if len(values) > TOP_TERMS:
        at = np.flatnonzero(values >= np.partition(values, -TOP_TERMS)[-TOP_TERMS])
    names = terms.take(pa.array(at)).cast(pa.binary()).to_pylist()
    return sorted(zip((-values[at]).tolist(), names))[:TOP_TERMS]


def divergences(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Divergences of the sources of each language, from ``docs`` (text, lang,
    source).

    Returns lang, source, part, item, value and rank, from 1 on for each source
    and part, greatest value first and ties by item. Part ``pair`` has a row for
    each other source of the language, with the divergence over all terms. Part
    ``term`` has the ten terms that are most typical of the source. Terms are runs
    of letters (anything outside ASCII counts as one), with A-Z lower-cased, in at
    least ``min_documents`` documents of the language.

    A null text, language or source counts as an empty one, and repeated rows
    count each. A source without terms has its rows in part ``pair``; a language
    with one source has none there. An empty table gives no rows.

    The number of words of each source is gathered on the driver; the result has
    a row for each two sources, so there are few of them against its size."""
    rows = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")))
    counts = rows.mapInArrow(lambda batches: fold(_stripes(batches), ["documents", "count"]),
                             "lang string, source string, term string, documents long, count long")
    stripes = materialize(
        counts.groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("count").alias("count"))
        .groupBy("lang", "term").agg(F.sum("documents").alias("documents"),
                                     F.collect_list("source").alias("sources"), F.collect_list("count").alias("counts"))
        .where((F.col("term") == "") | (F.col("documents") >= min_documents)), "stripes")
    sizes = (stripes.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("of"))
             .groupBy("lang", F.col("of.sources").alias("source")).agg(F.sum("of.counts").alias("words")))
    terms = {r["lang"]: r["terms"] for r in stripes.groupBy("lang").agg(F.count("*").alias("terms")).toLocalIterator()}
    languages: dict[str, tuple[list[str], list[int]]] = {}
    for r in sizes.toLocalIterator():
        names, words = languages.setdefault(r["lang"], ([], []))
        names.append(r["source"])
        words.append(r["words"])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(lang: str, part: str, source: pa.Array, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(value), pa.string()), source, pa.array([part] * len(value), pa.string()),
                                               item, pa.array(value, pa.int64())], ["lang", "source", "part", "item", "value"])

        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                own = batch.filter(pc.equal(batch.column("lang"), lang))
                names, n = pa.array(languages[lang][0], pa.string()), len(languages[lang][0])
                words = np.array([*languages[lang][1], sum(languages[lang][1])], np.int64)
                totals = words + 2 * (terms[lang] - 1)  # one stripe is that of the empty term
                step = max(1, CELLS // n)
                for start in range(0, len(own), step):
                    piece = own.slice(start, step)
                    piece = piece.filter(pc.not_equal(piece.column("term"), ""))
                    table = np.zeros((len(piece), n + 1), np.int64)
                    lists = piece.column("sources")
                    row = np.repeat(np.arange(len(piece)), lists.value_lengths().to_numpy())
                    table[row, pc.index_in(lists.flatten(), value_set=names).to_numpy()] = piece.column("counts").flatten().to_numpy()
                    table[:, n] = table.sum(axis=1)
                    p = shares(table + 2, totals) if len(piece) else table
                    for low in range(0, n, step):
                        high = min(n, low + step)
                        value = np.array([distance(p[:, :n], p[:, s:s + 1]).sum(axis=0) for s in range(low, high)]).reshape(-1)
                        source, item = np.repeat(np.arange(low, high), n), np.tile(np.arange(n), high - low)
                        other = source != item
                        yield rows(lang, "pair", names.take(pa.array(source[other])), names.take(pa.array(item[other])), value[other])
                    for s in range(n):
                        at = np.flatnonzero((table[:, s] > 0) & (p[:, s] > p[:, n]))
                        best = _top(distance(p[at, s], p[at, n]), piece.column("term").take(pa.array(at)))
                        yield rows(lang, "term", pa.array([names[s].as_py()] * len(best), pa.string()),
                                   pa.array([name.decode() for _, name in best], pa.string()), np.array([-v for v, _ in best], np.int64))

    found = materialize(stripes.mapInArrow(emit, "lang string, source string, part string, item string, value long"), "divergences")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = (found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
             .withColumn("rank", F.row_number().over(order)))
    best = found.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    return pairs.unionByName(best)
