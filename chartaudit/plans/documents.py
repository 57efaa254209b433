"""Document and patient extraction: lookups by id, by patient, and bulk
extraction by patients, sources and dates, with nested field projection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartaudit.operators.documents import (
    cohort_filter, date_range_filter, drop_copies, field_projection, source_filter,
)
from chartaudit.sources.tables import CURRENT, version

#: Default sources of a bulk extraction.
EXTRACTION_SOURCES = ("CR", "Fiche tumeur")
#: Patient subtrees left out unless an exclude list is given.
PATIENT_DEFAULT_EXCLUDE = ("*.documents", "*.ecartsExamen")


def _ids_filter(df: DataFrame, ids: Iterable[str] | DataFrame, column: str) -> DataFrame:
    if isinstance(ids, DataFrame):
        keys = ids.select(F.col(ids.columns[0]).alias("__id")).distinct()
        return df.join(keys, F.col(column) == F.col("__id"), "left_semi")
    ids = [ids] if isinstance(ids, str) else list(ids)
    return df.filter(F.col(column).isin(ids))


def get_documents(docs: DataFrame, ids: Iterable[str] | DataFrame, context: str = CURRENT,
                  include: Sequence[str] | None = None,
                  exclude: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows of one version whose id is listed, from any source. A
    long id list is best given as a one-column DataFrame (semi join)."""
    found = drop_copies(_ids_filter(version(docs, context), ids, "id"))
    if include is None and exclude is None:
        return found
    return field_projection(found, include, exclude)


def linked_document_ids(patients: DataFrame, context: str = CURRENT) -> DataFrame:
    """Distinct document ids listed under the stays of patient records."""
    return (version(patients, context).select(F.explode("sejours.documents").alias("_of_stay"))
            .select(F.explode("_of_stay").alias("d"))
            .select(F.col("d.id").alias("id")).where(F.col("id").isNotNull()).distinct())


def patient_documents(docs: DataFrame, ipp: str, sources: Sequence[str] | None = None,
                      context: str = CURRENT, include: Sequence[str] | None = None,
                      exclude: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows of one version for one patient (exact id), optionally
    limited to some sources."""
    rows = drop_copies(source_filter(version(docs, context).filter(F.col("ipp") == ipp), sources))
    if include is None and exclude is None:
        return rows
    return field_projection(rows, include, exclude)


def find_documents(docs: DataFrame, patients: Iterable[str] | DataFrame | None = None,
                   sources: Sequence[str] | None = EXTRACTION_SOURCES,
                   start: str | None = None, end: str | None = None,
                   date_field: str = "dateDebut", include: Sequence[str] | None = None,
                   exclude: Sequence[str] | None = None, context: str = CURRENT) -> DataFrame:
    """Bulk extraction by patients, sources and a UTC day range on the
    start or end date (applied only with both days)."""
    rows = source_filter(version(docs, context), sources)
    if patients is not None:
        rows = cohort_filter(rows, patients)
    rows = drop_copies(date_range_filter(rows, start, end, date_field))
    if include is None and exclude is None:
        return rows
    return field_projection(rows, include, exclude)


def get_patients(patients: DataFrame, ids: str | Iterable[str] | DataFrame, context: str = CURRENT,
                 include: Sequence[str] | None = None,
                 exclude: Sequence[str] | None = None) -> DataFrame:
    """Distinct patient records of one version with a listed ipp. Without
    an explicit ``exclude`` the stays' documents and exam delays are left
    out; an explicit empty list keeps them."""
    rows = drop_copies(_ids_filter(version(patients, context), ids, "ipp"), ("context", "ipp", "updated_at"))
    if exclude is None:
        exclude = list(PATIENT_DEFAULT_EXCLUDE)
    return field_projection(rows, include, exclude)
