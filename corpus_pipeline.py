"""From raw documents to token ids for training.

Each stage takes the documents that the one before it kept, as a stored table,
and returns them in the same columns; the last returns token ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartaudit.llm import bpe, mixing, secret_scan, similar_texts, toxicity
from chartaudit.llm.columns import set_aside
from chartaudit.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity threshold, by a model of all ``labels``."""
    rows, restore = set_aside(docs, ["doc_id", "text"])
    model = toxicity.fit(rows, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
    return restore(toxicity.score(rows, model).where(F.col("toxicity") < toxicity.THRESHOLD))


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares most of its word sequences."""
    return similar_texts.one_of_each_group(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with every secret replaced by a mark."""
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents, whole or in pieces, as often as their sources' weights say."""
    return mixing.mixture(docs, shard=None)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text."""
    ids = bpe.encode(docs.select("doc_id", "source", "text"), bpe.vocabulary())
    return ids.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_similar), ("secrets", redact_secrets),
          ("mixing", mix_sources), ("tokens", encode_tokens)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name}")
    return docs
