"""Diagnosis code suggestions learned from past stays.

Training: for every current stay discharged before a cutoff, the distinct
tokens of the affirmed sentences (free of negation) of the reports placed in
it, and its exact diagnosis codes and categories. For a token t and a code
c the model keeps the smoothed share of stays with t that carry c,
``(n_tc + alpha * p_c) / (n_t + alpha)``, when t and c co-occur in at least
``min_support`` stays and the share exceeds the code's base rate ``p_c``.

Scoring: each later stay gets, for every code it does not carry, the
largest share among its tokens (the strongest single piece of evidence;
ties go to the larger summed log-lift), with the token behind it. Everything is joins and aggregations; no model leaves Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartaudit.functions import codes as C
from chartaudit.operators.stays import dated_stays, flatten_stays, stay_documents
from chartaudit.plans.stay_terms import stay_terms
from chartaudit.session import broadcast_if_small, materialize
from chartaudit.sources.tables import version


def train(stays: DataFrame, alike: DataFrame, terms: DataFrame, alpha: float = 5.0, min_support: int = 5) -> DataFrame:
    """Token-to-code shares learned from the given stays, whose tokens are those of
    :func:`stay_terms`. A code's tokens are numbered by share, the best first."""
    stay_codes = stays.select("code_visite", F.explode("codes").alias("code")).distinct()
    visits = stays.select("code_visite").distinct()
    code_rate = stay_codes.groupBy("code").agg((F.count(F.lit(1)) / F.lit(visits.count())).alias("p_c"))
    token_n = terms.join(alike.join(visits, "code_visite").groupBy("sample").agg(F.count("*").alias("n")), "sample").groupBy("term").agg(F.sum("n").alias("n_t"))
    sample_codes = stay_codes.join(alike, "code_visite").groupBy("sample", "code").agg(F.count("*").alias("n"))
    pairs = (terms.join(sample_codes, "sample").groupBy("term", "code")
             .agg(F.sum("n").alias("n_tc")).where(F.col("n_tc") >= min_support))
    model = pairs.join(token_n, "term").join(code_rate, "code").withColumn(
        "share", (F.col("n_tc") + alpha * F.col("p_c")) / (F.col("n_t") + alpha))
    best_first = F.row_number().over(Window.partitionBy("code").orderBy(F.desc("share"), F.desc("term")))
    return model.where(F.col("share") > F.col("p_c")).select(
        "term", "code", "share", F.log(F.col("share") / F.col("p_c")).alias("lift"), best_first.alias("place"))


def score(model: DataFrame, stays: DataFrame, alike: DataFrame, terms: DataFrame, top_k: int | None = None) -> DataFrame:
    """Missing codes per stay, or only the best ``top_k``, by their strongest token share."""
    asked = terms.join(alike.join(stays, "code_visite", "left_semi").select("sample").distinct(), "sample", "left_semi")
    # Only numbers are gathered for a stay and code; the token comes back by its place.
    evidence = asked.join(broadcast_if_small(model.select("term", "code", "lift", "place")), "term")
    combined = evidence.groupBy("sample", "code").agg(F.min("place").alias("place"), F.sum("lift").alias("_lift"))
    combined = combined.join(model.select("code", "place", F.col("share").alias("score"), F.col("term").alias("best_token")), ["code", "place"])
    missing = (stays.select("code_visite", "patient_ipp", "codes").join(alike, "code_visite").join(combined, "sample")
               .where(~F.array_contains("codes", F.col("code"))))
    ranked = missing.drop("codes").withColumn("rank", F.row_number().over(
        Window.partitionBy("code_visite").orderBy(F.desc("score"), F.desc("_lift"), "code")))
    best = ranked if top_k is None else ranked.where(F.col("rank") <= top_k)
    return best.select(
        "code_visite", "patient_ipp", "code", "score", F.col("rank").cast("int"), "best_token")


def diagnosis_code_prediction(docs: DataFrame, cutoff: str, top_k: int | None = None) -> DataFrame:
    """Train on stays discharged before ``cutoff``; suggest missing codes
    for stays discharged on or after it."""
    alike, terms = stay_terms(docs, ["SANS_NEGATION"])
    stays = dated_stays(flatten_stays(stay_documents(version(docs)), keep=[C.diagnosis_code_array("diagnostics").alias("codes")]))
    stays = materialize(stays.select("patient_ipp", "code_visite", "sortie", "codes"), "coded-stays")
    cut = F.to_date(F.lit(cutoff))
    model = materialize(train(stays.where(F.col("sortie") < cut), alike, terms), "token-shares")
    return score(model, stays.where(F.col("sortie") >= cut), alike, terms, top_k)
