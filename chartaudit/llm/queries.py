"""One job per operator over the tables of a folder: ``documents``, ``labels``
and ``embeddings``, each as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartaudit.llm import (bpe, collocations, divergence, embeddings, fingerprints, license_scan, mixing, quality, repeats, secret_scan,
                            similar_texts, token_files, toxicity)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that is blind to a third of the labels."""
    return toxicity.held_out_scores(_read(spark, folder, "documents"), _read(spark, folder, "labels"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    return bpe.token_digests(_read(spark, folder, "documents"), bpe.vocabulary())


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors with equal labels, their links and components."""
    return embeddings.near_duplicates(_read(spark, folder, "embeddings"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret in the documents, by place and digest."""
    return secret_scan.scan(_read(spark, folder, "documents"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document before and after an edit."""
    return fingerprints.with_next(_read(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model that is blind to a quarter of the labels."""
    return quality.held_out_scores(_read(spark, folder, "documents"), _read(spark, folder, "labels"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every document written to token files, and where each lies in them."""
    return token_files.token_index(_read(spark, folder, "documents"), bpe.vocabulary())


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their five-word sequences."""
    return similar_texts.groups(_read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return repeats.repeat_digests(_read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document in the mixture by source weights, counted in its texts."""
    return mixing.words_taken(_read(spark, folder, "documents"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names, by phrases and by edited notices."""
    return license_scan.license_labels(_read(spark, folder, "documents"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations.collocations(_read(spark, folder, "documents"))


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in the words they use."""
    return divergence.divergences(_read(spark, folder, "documents"))
