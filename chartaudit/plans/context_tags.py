"""Context tags for sentences that the tagger skipped.

A sentence's ``tagSans`` lists the contexts it is free of, such as negation. Some
sentences have no tags at all, and the audit cannot see them. Here the tags are
learnt from tagged sentences, which is counting in Spark from end to end: how
often each word, pair of words, first word and sentence type goes with each tag.
A sentence that also occurs with tags follows those occurrences; the more there
are, the less its words count.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartaudit.functions.text import tokens
from chartaudit.operators.joins import null_safe_join
from chartaudit.session import broadcast_if_small, materialize

TAGS = ("SANS_ATCD", "SANS_FAMILIAL", "SANS_HEADER", "SANS_HYPOTHESE", "SANS_METASTASE", "SANS_NEGATION", "SANS_TITLE")
#: Tagged sentences that a feature must occur in to count.
MIN_SENTENCES = 3
#: Occurrences of the same sentence that weigh as much as all of its words.
OWN_WEIGHT = 2.0
#: One report in this many is kept out of learning when accuracy is measured.
HELD_OUT = 5

TEXT = ["sentence", "sentence_type"]


def _features(sentence: str = "sentence", kind: str = "sentence_type") -> Column:
    """Words, neighbouring words, the first word and the type of a sentence.
    Numbers are all alike."""

    def features(words: Column) -> Column:
        pairs = F.transform(words, lambda word, i: F.concat_ws(" ", F.get(words, i - 1), word))
        first = F.concat(F.lit("^"), F.coalesce(F.get(words, F.lit(0)), F.lit("")))
        return F.array_distinct(F.concat(words, pairs, F.array(first, F.concat(F.lit("#"), F.coalesce(kind, F.lit(""))))))

    # As the variable of a function the words are found once, not again for each of them.
    return F.get(F.transform(F.array(tokens(F.regexp_replace(sentence, r"\d+", "0"))), features), F.lit(0))


def _counts(tagged: Column) -> list[Column]:
    """How many tagged sentences there are, and how many are free of each context."""
    return [F.count(F.when(tagged, 1)).alias("n"),
            *(F.count(F.when(tagged & F.array_contains("tagSans", tag), 1)).alias(tag) for tag in TAGS)]


def _probabilities(texts: DataFrame, asked: DataFrame) -> DataFrame:
    """For each distinct text of ``asked``, how likely it is free of each context,
    by the counts of ``texts`` (sentence, sentence_type, n and a column per tag)."""
    counts = ["n", *TAGS]
    texts = texts.where("n > 0")
    total = texts.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts)).first()
    evidence = (texts.select(*counts, F.explode(_features()).alias("feature")).groupBy("feature")
                .agg(*(F.sum(c).alias(c) for c in counts)).where(F.col("n") >= MIN_SENTENCES))

    share = {tag: (total[tag] + 0.5) / (total["n"] + 1) for tag in TAGS}
    prior = {tag: log(p / (1 - p)) for tag, p in share.items()}
    # A rare feature is drawn towards the share of all sentences, so it says little.
    weights = evidence.select("feature", *(
        (F.log((F.col(tag) + p) / (F.col("n") - F.col(tag) + 1 - p)) - prior[tag]).alias(tag) for tag, p in share.items()))
    weights = materialize(weights, "tag-weights")  # measured, then joined
    words = (asked.select(*TEXT).distinct().withColumn("feature", F.explode(_features()))
             .join(broadcast_if_small(weights), "feature", "left")
             .groupBy(*TEXT).agg(*(F.coalesce(F.sum(tag), F.lit(0.0)).alias(f"by_{tag}") for tag in TAGS)))
    own = null_safe_join(words, texts, TEXT, "left")
    by_words = {tag: 1 / (1 + F.exp(-(F.col(f"by_{tag}") + prior[tag]))) for tag in TAGS}
    return own.select(*TEXT, *(((F.coalesce(tag, F.lit(0)) + OWN_WEIGHT * by_words[tag]) / (F.coalesce("n", F.lit(0)) + OWN_WEIGHT)).alias(tag)
                               for tag in TAGS))


def _with_estimates(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """``rows`` once per tag, with ``tag``, ``probability`` and ``free_of``."""
    tags = F.explode(F.array(*(F.struct(F.lit(tag).alias("tag"), F.col(tag).alias("probability")) for tag in TAGS)))
    found = null_safe_join(rows, _probabilities(texts, rows), TEXT).withColumn("_of", tags).drop(*TAGS)
    return found.select("*", "_of.*").drop("_of").withColumn("free_of", F.col("probability") >= 0.5)


def context_tag_recovery(sentences: DataFrame) -> DataFrame:
    """Each untagged sentence with each context tag: id, ipp, offset, tag, the
    ``probability`` that it is free of that context, and ``free_of`` (0.5 or more).

    ``sentences`` has a row per sentence, with null ``tagSans`` where it has no
    tags; sentences without text are left out. Without any tagged sentence all
    probabilities are one half."""
    rows = sentences.where(F.col("sentence").isNotNull())
    texts = materialize(rows.groupBy(*TEXT).agg(*_counts(F.col("tagSans").isNotNull())), "sentence-tags")
    untagged = rows.where(F.col("tagSans").isNull()).select("id", "ipp", "offset", *TEXT)
    return _with_estimates(untagged, texts).select("id", "ipp", "offset", "tag", "probability", "free_of")


def context_tag_accuracy(sentences: DataFrame) -> DataFrame:
    """How well tags are recovered on tagged reports kept out of learning.

    One report in five is held out, by a hash of its id. For each tag and each true
    value of ``free_of``: the held-out sentences and the share that is recovered."""
    rows = sentences.where(F.col("sentence").isNotNull() & F.col("tagSans").isNotNull())
    held_out = F.pmod(F.crc32(F.coalesce("id", F.lit(""))), F.lit(HELD_OUT)) == 0
    texts = materialize(rows.where(~held_out).groupBy(*TEXT).agg(*_counts(F.lit(True))), "sentence-tags")
    found = _with_estimates(rows.where(held_out).select(*TEXT, "tagSans"), texts).withColumnRenamed("free_of", "guess")
    return (found.groupBy("tag", F.expr("array_contains(tagSans, tag)").alias("free_of"))
            .agg(F.count(F.lit(1)).alias("sentences"), F.avg((F.col("guess") == F.expr("array_contains(tagSans, tag)")).cast("int")).alias("recovered")))
