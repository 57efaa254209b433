"""Text quality learnt from preferences between documents.

A Bradley-Terry model: each document has a worth, a weighted sum of measures
of its text, and the chance that one document is preferred to another is the
logistic function of the difference of their worths. The cut between good and
bad is the quantile of worths that the share of bad documents gives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartaudit.llm.toxicity import labelled_sample
from chartaudit.llm.words import Words, ascii_letters, byte_codes, chunks, utf8, white_space

#: Most labelled texts that a model is fitted on.
MAX_LABELLED = 12_000
#: Preference pairs drawn between good and bad documents of the sample.
PAIRS = 50_000
#: A text is good from this score on.
THRESHOLD = 0.7

_SYMBOLS = b"#$%&*+/<=>@\\^_{|}~"


def measures(texts: list[bytes]) -> np.ndarray:
    """One row per text: shares of its bytes and words, from 0 to about 1."""
    words = Words(texts, white_space())
    n, count = len(texts), np.bincount(words.text, minlength=len(texts))
    sizes = np.fromiter(map(len, texts), float, n)
    text_of = np.repeat(np.arange(n), sizes.astype(np.int64) + 1)

    def share(of: np.ndarray) -> np.ndarray:
        return np.bincount(text_of, of[words.data], n) / np.maximum(sizes, 1)

    upper, digit, symbol, shout = (np.zeros(256) for _ in range(4))
    upper[65:91] = digit[48:58] = shout[[33, 63]] = 1
    symbol[list(_SYMBOLS)] = 1
    letters = ascii_letters()
    letters[128:] = True
    hashes = words.hashes(byte_codes(fold_case=True))
    again = np.zeros(len(hashes))
    again[1:] = (hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1])
    last = words.data[words.stops - 1]
    per_word = lambda of: np.bincount(words.text, of, n) / np.maximum(count, 1)
    rows = [share(upper), share(digit), share(symbol), share(shout), share(letters.astype(float)),
            per_word(again), per_word(~letters[words.data[words.starts]] * 1.0), per_word(symbol[last]),
            per_word(shout[last]), per_word(np.minimum(words.stops - words.starts, 40) / 20),
            per_word((words.stops - words.starts == 1) & (symbol[last] > 0)), np.log1p(count) / 10]
    table = np.array(rows).T
    return np.hstack([table, np.sqrt(table[:, [0, 2, 3, 5, 10]])])


def _with_measures(rows: DataFrame, name: str) -> DataFrame:
    schema = T.StructType([*rows.schema.fields, T.StructField(name, T.ArrayType(T.DoubleType()), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row for part in chunks(utf8(batch.column("text"))) for row in measures(part)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.float64()))],
                                             [*batch.schema.names, name])

    return rows.mapInArrow(run, schema)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = MAX_LABELLED) -> tuple[np.ndarray, float]:
    """Weights of the measures and the intercept that puts the cut at
    ``THRESHOLD``, learnt from a bounded sample of ``labels``. Without labels of
    both kinds every text gets the same score."""
    rows = _with_measures(labelled_sample(docs, labels, label, most), "measures").select("label", "measures").toArrow()
    y = rows["label"].to_numpy()
    at_cut = float(np.log(THRESHOLD / (1 - THRESHOLD)))
    if not 0 < y.sum() < len(y):
        n = len(measures([b""])[0])
        return np.zeros(n), at_cut + (1.0 if y.sum() else -1.0)
    x = np.array(rows["measures"].to_pylist())
    spread = x.std(axis=0) + 1e-3
    draw = np.random.default_rng(11)
    better, worse = draw.choice(np.flatnonzero(y == 1), PAIRS), draw.choice(np.flatnonzero(y == 0), PAIRS)
    lead = (x[better] - x[worse]) / spread
    w, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(600):
        lost = 1 / (1 + np.exp(np.clip(lead @ w, -30, 30)))
        speed = 0.9 * speed + 0.2 * (lost @ lead / PAIRS - 1e-3 * w)
        w += speed
    worth = np.sort(x @ (w / spread))
    at = int((y == 0).sum())  # the quantile: as many lie below as were judged bad
    return w / spread, at_cut - (worth[at - 1] + worth[at]) / 2


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``docs`` with a new column ``quality_score`` from 0 to 1 for each whole
    text (an earlier one is replaced). A null text scores like an empty one."""
    docs = docs.drop("quality_score")
    schema = T.StructType([*docs.schema.fields, T.StructField("quality_score", T.DoubleType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, intercept = model
        for batch in batches:
            found = [measures(part) @ weights + intercept for part in chunks(utf8(batch.column("text")))]
            worth = np.clip(np.concatenate(found) if found else np.empty(0), -30, 30)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-worth)))],
                                             [*batch.schema.names, "quality_score"])

    return docs.mapInArrow(run, schema)


def held_out_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model that has not seen the labels of one
    quarter of them: those with crc32(doc_id) mod 4 = 2."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit(docs, labels.where(~held_out))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))
