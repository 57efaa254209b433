"""Billing stays: flattening, eligibility and billing groups."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartaudit.functions import codes as C
from chartaudit.functions.dates import day_as_written, utc_day
from chartaudit.operators.documents import cohort_filter, date_range_filter, drop_copies
from chartaudit.sources.tables import version

#: Source label of billing stay documents.
STAY_SOURCE = "PMSI"

#: Eligibility defaults: stays must last more than this many days.
MIN_STAY_DAYS = 2
#: Radiotherapy markers: procedure substrings and a diagnosis pattern (a
#: regular expression, so the dot matches any character).
RADIOTHERAPY_PROCEDURES = ("ZZNL", "ZZMK")
RADIOTHERAPY_DIAGNOSIS = "Z51.0"


def stay_documents(docs: DataFrame, patient_ids: Iterable[str] | None = None,
                   start: str | None = None, end: str | None = None,
                   date_field: str = "dateFin") -> DataFrame:
    """Billing stay documents of the given rows, copies removed; patient and
    UTC-day filters applied when given (the period needs both days)."""
    stays = docs.filter(F.col("source") == STAY_SOURCE)
    if patient_ids is not None:
        stays = cohort_filter(stays, patient_ids)
    stays = date_range_filter(stays, start, end, field=date_field)
    pruned = stays.select("context", "id", "ipp", "indexed_at", "dateDebut", "dateFin",
                          "actes", "diagnostics")
    return drop_copies(pruned)


def flatten_stays(stay_docs: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Six stay columns per stay document: patient_ipp, code_visite,
    entreele, sortie (first ten characters of the dates as written), and the
    folded code strings diagcodes and actes."""
    return stay_docs.select(
        F.col("ipp").alias("patient_ipp"),
        C.strip_namespace("id", C.STAY_ID_PREFIX).alias("code_visite"),
        F.substring("dateDebut", 1, 10).alias("entreele"),
        F.substring("dateFin", 1, 10).alias("sortie"),
        C.fold_diagnoses("diagnostics").alias("diagcodes"),
        C.fold_procedures("actes").alias("actes"),
        *keep,
    )


def extract_stays(docs: DataFrame, patient_ids: Iterable[str] | None = None,
                  start: str | None = None, end: str | None = None,
                  date_field: str = "dateFin") -> DataFrame:
    """Flatten billing stay documents into one row per stay."""
    return flatten_stays(stay_documents(docs, patient_ids, start, end, date_field))


def dated_stays(stays: DataFrame) -> DataFrame:
    """Flattened stays whose entreele and sortie read as dates, with both
    converted to dates."""
    return (stays.withColumn("entreele", day_as_written("entreele"))
            .withColumn("sortie", day_as_written("sortie"))
            .where(F.col("entreele").isNotNull() & F.col("sortie").isNotNull()))


def radiotherapy(procedures: Iterable[str] = RADIOTHERAPY_PROCEDURES,
                 diagnosis_pattern: str = RADIOTHERAPY_DIAGNOSIS):
    """Predicate over flattened stays: radiotherapy by procedure or diagnosis."""
    found = F.coalesce(F.col("diagcodes").rlike(diagnosis_pattern), F.lit(False))
    for marker in procedures:
        found = found | F.col("actes").contains(marker)
    return found


def eligibility(min_days: int = MIN_STAY_DAYS, **markers):
    """Predicate over dated stays: longer than ``min_days`` days and not a
    radiotherapy stay."""
    return (F.datediff("sortie", "entreele") > min_days) & ~radiotherapy(**markers)


def eligible_stays(docs: DataFrame, start: str, end: str, **rules) -> DataFrame:
    """Stays discharged (UTC day of dateFin) in the period, without short or
    radiotherapy stays. Columns: patient_ipp, code_visite, entreele (date),
    sortie (date), diagcodes."""
    stays = dated_stays(extract_stays(docs, start=start, end=end, date_field="dateFin"))
    return stays.where(eligibility(**rules)).drop("actes")


def period_stays(docs: DataFrame, periods: list[tuple[str, str]], **rules) -> DataFrame:
    """Eligible current stays of several periods in one scan, each tagged
    with the ``period_start`` of every period its discharge day falls in."""
    docs = version(docs)
    lit_periods = F.array(*[F.struct(F.to_date(F.lit(a)).alias("start"), F.to_date(F.lit(b)).alias("end"))
                            for a, b in periods])
    stay_docs = stay_documents(docs).withColumn("_utc_end", utc_day("dateFin"))
    flat = flatten_stays(stay_docs, keep=["_utc_end"])
    tagged = flat.withColumn("_period", F.explode(F.filter(
        lit_periods, lambda p: F.col("_utc_end").between(p["start"], p["end"]))))
    return (dated_stays(tagged).where(eligibility(**rules))
            .select(F.col("_period.start").alias("period_start"), "patient_ipp", "code_visite",
                    "entreele", "sortie", "diagcodes"))


def stay_groups(groups: DataFrame, start: str, end: str) -> DataFrame:
    """Distinct (code_visite, ghm_code, ghm_lib) of billing rows discharged
    in the period, with the severity level ``code_severite``."""
    return (groups.where(F.col("sortie").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
            .select("code_visite", "ghm_code", "ghm_lib").distinct()
            .withColumn("code_severite", C.severity("ghm_code")))


def period_groups(groups: DataFrame, periods: list[tuple[str, str]]) -> DataFrame:
    """:func:`stay_groups` of several periods, tagged with ``period_start``."""
    lit_periods = F.array(*[F.struct(F.to_date(F.lit(a)).alias("start"), F.to_date(F.lit(b)).alias("end"))
                            for a, b in periods])
    tagged = groups.withColumn("_period", F.explode(F.filter(
        lit_periods, lambda p: F.col("sortie").between(p["start"], p["end"]))))
    return (tagged.select(F.col("_period.start").alias("period_start"), "code_visite", "ghm_code", "ghm_lib")
            .distinct().withColumn("code_severite", C.severity("ghm_code")))


def stay_code_lists(docs: DataFrame) -> DataFrame:
    """Exact per-stay code arrays without string folding: diag_codes (each
    code then its category, later repeats removed) and proc_codes."""
    stays = stay_documents(docs)
    return stays.select(
        F.col("ipp").alias("patient_ipp"),
        C.strip_namespace("id", C.STAY_ID_PREFIX).alias("code_visite"),
        C.diagnosis_code_array("diagnostics").alias("diag_codes"),
        C.procedure_code_array("actes").alias("proc_codes"),
    )
