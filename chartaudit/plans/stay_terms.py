"""The words that the reports of each stay use.

One patient id can collect the reports of many patients. Its stays then overlap, and
pairing each of them with each of their reports grows with the square of that
patient's documents. Stays of one patient with equal days have the same reports, so
their words are found once, for the first of them, and a report's words are first
merged with those of the same patient and day.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartaudit.functions.dates import day_as_written
from chartaudit.functions.text import tokens
from chartaudit.operators.intervals import LOOKBACK_TYPE, place_in_stays
from chartaudit.operators.stays import dated_stays, extract_stays
from chartaudit.session import materialize
from chartaudit.sources.tables import version


def _report_terms(tags: Sequence[str]) -> Column:
    """The distinct terms of a report's sentences that are free of all ``tags``."""
    def usable(sentence: Column) -> Column:
        return reduce(lambda a, tag: a & F.coalesce(F.array_contains(sentence["tagSans"], tag), F.lit(False)),
                      tags, sentence["texte"].isNotNull())

    return F.array_distinct(F.flatten(F.transform(F.filter("phrases", usable), lambda s: tokens(s["texte"]))))


def stay_terms(docs: DataFrame, tags: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The terms of current stays, by the sentences free of ``tags`` in the reports
    placed in them: stays as (code_visite, sample) and terms as distinct
    (sample, term). ``sample`` names a stay with the same reports. Stays without
    terms are left out. Copies of a report change nothing."""
    current = version(docs)
    stays = dated_stays(extract_stays(current)).where(F.col("patient_ipp").isNotNull())
    days = F.array_sort(F.collect_set(F.struct("patient_ipp", "entreele", "sortie"))).alias("days")
    stays = stays.groupBy("code_visite").agg(days).withColumn("sample", F.min("code_visite").over(Window.partitionBy("days")))
    stays = materialize(stays, "alike-stays")

    early = F.when(F.col("type.libelle") == LOOKBACK_TYPE, LOOKBACK_TYPE).alias("type")
    reports = (current.where((F.col("source") == "CR") & F.col("ipp").isNotNull())
               .select("ipp", day_as_written("dateDebut").alias("day"), early, _report_terms(tags).alias("terms"))
               .where(F.col("day").isNotNull() & (F.size("terms") > 0)).groupBy("ipp", "day", "type")
               .agg(F.array_distinct(F.flatten(F.collect_set("terms"))).alias("terms")).withColumn("id", F.col("day").cast("string")))
    samples = stays.where("code_visite = sample").select("sample", F.inline("days"))
    terms = materialize(place_in_stays(samples, reports).select("sample", F.explode("terms").alias("term")).distinct(), "stay-terms")
    stays = stays.join(terms.select("sample").distinct(), "sample", "left_semi").select("code_visite", "sample")
    return materialize(stays, "stays-with-terms"), terms
