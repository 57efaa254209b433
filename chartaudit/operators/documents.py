"""Document-level filters and projections.

All filters are Column predicates, so Catalyst pushes the simple ones
(context, source, id lists) into the Parquet scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from chartaudit.functions.dates import utc_day

#: Columns that identify a stored row: rows equal on these are exact copies.
COPY_KEY = ("context", "id", "ipp", "indexed_at")

#: Date fields a date range may apply to.
DATE_FIELDS = ("dateDebut", "dateFin")


def drop_copies(docs: DataFrame, key: Sequence[str] = COPY_KEY) -> DataFrame:
    """Keep one row of each group of exact copies.

    Copies agree on the whole row, so de-duplicating on the identifying
    columns shuffles by those columns only."""
    return docs.dropDuplicates(list(key))


def _as_list(values: str | Iterable[str] | None) -> list[str] | None:
    if values is None:
        return None
    if isinstance(values, str):
        return [values]
    return list(values)


def source_filter(docs: DataFrame, sources: str | Iterable[str] | None) -> DataFrame:
    """Keep listed sources; ``None`` keeps all."""
    sources = _as_list(sources)
    return docs if sources is None else docs.filter(F.col("source").isin(sources))


def type_id_filter(docs: DataFrame, types: Iterable[str] | None = None,
                   ids: Iterable[str] | None = None) -> DataFrame:
    """Keep listed document ids, or else listed type labels.

    An id list replaces the type list, as in the search request the
    collection was built for; an empty or missing list disables a filter.
    Comparisons are exact. A null type never matches."""
    ids = _as_list(ids)
    types = _as_list(types)
    if ids:
        return docs.filter(F.col("id").isin(ids))
    if types:
        return docs.filter(F.col("type.libelle").isin(types))
    return docs


def cohort_filter(docs: DataFrame, patients: Iterable[str] | DataFrame | None = None,
                  low: str | None = None, high: str | None = None,
                  column: str = "ipp") -> DataFrame:
    """Keep rows of a patient cohort: an id list, an inclusive id range, or both.

    ``patients=None`` means no list; an empty list matches no one. Range
    bounds come together; one alone is an error. Ids compare as strings.
    A large cohort can be passed as a DataFrame with an ``ipp`` column; it is
    then applied as a left semi join.
    """
    if (low is None) != (high is None):
        raise ValueError("an ipp range needs both bounds")
    in_range = F.col(column).between(F.lit(low), F.lit(high)) if low is not None else None
    if isinstance(patients, DataFrame):
        cohort = patients.select(F.col("ipp").alias("__cohort_ipp")).distinct()
        on = F.col(column) == F.col("__cohort_ipp")
        if in_range is None:
            return docs.join(cohort, on, "left_semi")
        # The cohort side is distinct, so the outer join adds no rows.
        return (docs.join(cohort, on, "left_outer")
                .filter(F.col("__cohort_ipp").isNotNull() | F.coalesce(in_range, F.lit(False)))
                .drop("__cohort_ipp"))
    patients = _as_list(patients)
    if patients is None and in_range is None:
        return docs
    cond = F.lit(False)
    if patients:
        cond = cond | F.col(column).isin(patients)
    if in_range is not None:
        cond = cond | in_range
    return docs.filter(F.coalesce(cond, F.lit(False)))


def date_range_filter(docs: DataFrame, start: str | None, end: str | None,
                      field: str = "dateDebut", with_day: bool = False) -> DataFrame:
    """Keep rows whose ``field``, read as an instant and converted to UTC,
    falls on a day from ``start`` to ``end`` inclusive.

    Applied only when both days are given. Unreadable values fail the filter.
    ``with_day`` adds the UTC day as column ``utc_day``."""
    if field not in DATE_FIELDS:
        raise ValueError(f"date field must be one of {DATE_FIELDS}, not {field!r}")
    out = docs.withColumn("utc_day", utc_day(field)) if with_day else docs
    if start is None or end is None:
        return out
    day = F.col("utc_day") if with_day else utc_day(field)
    return out.filter(day.between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def record_kind_filter(records: DataFrame, kind: str) -> DataFrame:
    """Keep one record kind of a mixed export: ``patient`` or ``document``.

    The export is expected to carry a ``_type`` column; without one, the kind
    is recognised from the columns each kind always fills (documents have an
    ``id`` and ``source``, patient records do not)."""
    if kind not in ("patient", "document"):
        raise ValueError("kind must be 'patient' or 'document'")
    if "_type" in records.columns:
        return records.filter(F.col("_type") == kind)
    is_document = F.col("id").isNotNull() & F.col("source").isNotNull()
    return records.filter(is_document if kind == "document" else ~is_document)


# ---------------------------------------------------------------- projection

def _segment_regex(segment: str) -> re.Pattern:
    return re.compile("^" + ".*".join(re.escape(part) for part in segment.split("*")) + "$")


def _compile(paths: Iterable[str] | None):
    if paths is None:
        return None
    return [[_segment_regex(seg) for seg in path.split(".")] for path in paths]


def _matches_prefix(pattern, path: list[str]) -> bool:
    """True when the pattern matches ``path`` or one of its ancestors."""
    if len(pattern) > len(path):
        return False
    return all(seg.match(name) for seg, name in zip(pattern, path))


def _may_match_below(pattern, path: list[str]) -> bool:
    """True when the pattern could match a descendant of ``path``."""
    if len(pattern) <= len(path):
        return False
    return all(seg.match(name) for seg, name in zip(pattern, path))


def _project(col: Column, dtype: DataType, path: list[str], include, exclude,
             included: bool) -> tuple[Column | None, bool]:
    """Return (projected column or None, changed flag)."""
    if exclude and any(_matches_prefix(p, path) for p in exclude):
        return None, True
    if not included:
        if include is None or any(_matches_prefix(p, path) for p in include):
            included = True
        elif not any(_may_match_below(p, path) for p in include):
            return None, True
    element = dtype.elementType if isinstance(dtype, ArrayType) else None
    struct = dtype if isinstance(dtype, StructType) else element
    if not isinstance(struct, StructType):
        return (col if included else None), not included

    def rebuild(value: Column) -> tuple[Column | None, bool]:
        kept, changed = [], False
        for field in struct.fields:
            child, child_changed = _project(value[field.name], field.dataType,
                                            path + [field.name], include, exclude, included)
            changed = changed or child_changed
            if child is not None:
                kept.append(child.alias(field.name))
        if not kept:
            return None, True
        if not changed:
            return value, False
        return F.when(value.isNull(), F.lit(None)).otherwise(F.struct(*kept)), True

    if element is None:
        return rebuild(col)
    probe, changed = rebuild(F.lit(None).cast(struct))
    if probe is None:
        return None, True
    if not changed:
        return col, False
    return F.transform(col, lambda e: rebuild(e)[0]), True


def field_projection(df: DataFrame, include: Iterable[str] | None = None,
                     exclude: Iterable[str] | None = None) -> DataFrame:
    """Keep and drop nested fields by dotted paths.

    ``*`` matches any run of characters inside one path segment, and a path
    reaches through arrays into their elements. Exclusion wins over
    inclusion. Null parents stay null; a struct whose fields are all removed
    is dropped. The row count never changes."""
    inc, exc = _compile(include), _compile(exclude)
    cols = []
    for field in df.schema.fields:
        projected, _ = _project(F.col(f"`{field.name}`"), field.dataType, [field.name],
                                inc, exc, False)
        if projected is not None:
            cols.append(projected.alias(field.name))
    return df.select(*cols)


def metadata_merge(df: DataFrame) -> DataFrame:
    """Add the source file's path and modification time to each row, unless
    the document already has a field of that name. ``df`` must come straight
    from a file scan, whose hidden ``_metadata`` column carries both."""
    additions = {
        "file_path": F.col("_metadata.file_path"),
        "file_modified": F.col("_metadata.file_modification_time"),
    }
    return df.withColumns({k: v for k, v in additions.items() if k not in df.columns})
