"""Toxicity scores that do not depend on which group a text mentions.

A logistic classifier on the words of a text and on their beginnings. For
labelled texts that mention a group of people, a copy is made in which the
mention is swapped for another group, and training penalises every difference
between the scores of the two. A neutral mention of a group that happens to
stand in many toxic texts then adds nothing to a score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartaudit.llm.words import Words, ascii_letters, byte_codes, chunks

#: Groups of people by what sets them apart; each term is swapped for the next.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "arab"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("disabled", "deaf", "blind", "elderly", "young"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("frauen", "männer"),
    ("muslime", "christen", "juden"), ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
#: Most labelled texts that a model is fitted on; of more, a share is drawn by the hash of their ids.
MAX_LABELLED = 12_000
#: A text is toxic from this score on.
THRESHOLD = 0.7

_BUCKETS = 1 << 20
_HEADS = (4, 5, 6)


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text and the text each belongs to: its
    words in lower case and the first bytes of longer ones, hashed."""
    apart = ~ascii_letters()
    apart[128:] = False
    codes = byte_codes()
    words = Words([text.lower().encode() for text in texts], apart)
    heads = [words.heads(codes, size) for size in _HEADS]
    ids = np.concatenate([words.hashes(codes), *(h for h, _ in heads)]) % np.uint64(_BUCKETS)
    text = np.concatenate([words.text, *(words.text[which] for _, which in heads)])
    both = np.unique(text.astype(np.int64) * _BUCKETS + ids.astype(np.int64))
    return both % _BUCKETS, both // _BUCKETS


def swapped(text: str, terms: tuple[tuple[str, ...], ...]) -> str | None:
    """``text`` in lower case with each identity term replaced by the next of
    its group; None if it has no such term."""
    following = {a: b for group in terms for a, b in zip(group, group[1:] + group[:1])}
    pattern = r"\b(" + "|".join(map(re.escape, following)) + r")\b"
    changed, n = re.subn(pattern, lambda m: following[m[0]], text.lower())
    return changed if n else None


def _labelled_features(rows: DataFrame, terms: tuple[tuple[str, ...], ...]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist()):
                other = swapped(text or "", terms)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([label], pa.int32())] + [pa.array([ids], pa.list_(pa.int32())) for ids in
                                                       (features([text or ""])[0], other and features([other])[0])],
                    ["label", "ids", "swapped"])

    return rows.select("label", "text").mapInArrow(run, "label int, ids array<int>, swapped array<int>")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Text and label of about ``most`` labelled documents, or of all if there
    are fewer. Documents are drawn by the hash of their ids; rows without an id
    or a label are left out."""
    labels = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(
        F.max(label).cast("int").alias("label"))
    share = min(1.0, most / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) < share * 1_000_000)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = MAX_LABELLED,
        terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights by feature and an intercept, learnt from a bounded sample of
    ``labels`` (doc_id and a 0/1 column). Without labels of both kinds every
    text gets a score of 0.5 or less."""
    rows = _labelled_features(labelled_sample(docs, labels, label, most), terms).toArrow()
    y = rows["label"].to_numpy().astype(float)
    weights = np.zeros(_BUCKETS, np.float32)
    if not 0 < y.sum() < len(y):
        return weights, 0.0 if y.sum() else -3.0
    ids, text = _flat(rows["ids"])
    toxic = np.bincount(ids, y[text], _BUCKETS) / y.sum()
    clean = np.bincount(ids, 1 - y[text], _BUCKETS) / (1 - y).sum()
    both = np.bincount(ids, minlength=_BUCKETS) / len(y)
    chance = both * (1 - both) * (1 / y.sum() + 1 / (1 - y).sum()) + 1e-12
    telling = np.flatnonzero(((toxic - clean) ** 2 / chance > 12) & (both * len(y) >= 3))
    place = np.full(_BUCKETS, -1)
    place[telling] = np.arange(len(telling))
    rows_x, cols_x = text[place[ids] >= 0], place[ids][place[ids] >= 0]
    other, other_text = _flat(rows["swapped"])
    has_other = np.zeros(len(y), bool)
    has_other[other_text] = True
    rows_o, cols_o = other_text[place[other] >= 0], place[other][place[other] >= 0]
    w, intercept, speed = np.zeros(len(telling)), 0.0, np.zeros(len(telling) + 1)
    share = np.where(y > 0, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    # A swap changes up to two words with their heads, which bounds how steep the penalty is.
    step = 2.0 / (1 + 4 * (1 + len(_HEADS)) * penalty * has_other.any())
    for _ in range(800):
        score = intercept + np.bincount(rows_x, w[cols_x], len(y))
        wrong = (_sigmoid(score) - y) * share
        change = np.where(has_other, score - intercept - np.bincount(rows_o, w[cols_o], len(y)), 0)
        change *= 2 * penalty / max(1, has_other.sum())
        slope = (np.bincount(cols_x, (wrong + change)[rows_x], len(w))
                 - np.bincount(cols_o, change[rows_o], len(w)) + 1e-4 * w)
        speed = 0.9 * speed - step * np.append(slope, wrong.sum())
        w, intercept = w + speed[:-1], intercept + speed[-1]
    score = np.bincount(rows_x, w[cols_x], len(y))
    weights[telling] = w
    return weights, float(np.log(THRESHOLD / (1 - THRESHOLD)) - best_cut(score, y))


def best_cut(score: np.ndarray, y: np.ndarray) -> float:
    """The cut with the best F1 of label 1 above it, midway in its gap."""
    order = np.argsort(-score)
    hits = np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + y.sum())
    f1[:-1][score[order][:-1] == score[order][1:]] = -1
    at = int(np.argmax(f1))
    return float(score[order[at]] + score[order[min(at + 1, len(y) - 1)]]) / 2


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    counts = [0 if x is None else x for x in lists.combine_chunks().value_lengths().to_pylist()]
    return lists.combine_chunks().flatten().to_numpy(), np.repeat(np.arange(len(counts)), counts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``docs`` with a new column ``toxicity`` from 0 to 1 for each whole text
    (an earlier one is replaced). A null text scores like an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("toxicity")
    schema = T.StructType([*docs.schema.fields, T.StructField("toxicity", T.DoubleType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, intercept = shared.value
        for batch in batches:
            found = []
            for part in chunks([text or "" for text in batch.column("text").to_pylist()]):
                ids, text = features(part)
                found.append(_sigmoid(intercept + np.bincount(text, weights[ids], len(part))))
            scores = np.concatenate(found) if found else np.empty(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(run, schema)


def held_out_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model that has not seen the labels of one
    third of them: those with crc32(doc_id) mod 3 = 1."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit(docs, labels.where(~held_out))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
