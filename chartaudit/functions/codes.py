"""Diagnosis and procedure code expressions.

Stays carry procedures as ``ccam:<code>`` and diagnoses as ``cim10:<code>``
URIs. The audit compares codes as comma-joined strings built by a fold that
mirrors how billing exports are read: each diagnosis brings its three-letter
category along, and an item already present as a substring is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Prefixes removed from ids and URIs.
STAY_ID_PREFIX = "PMSI_"
PROCEDURE_PREFIX = "ccam:"
DIAGNOSIS_PREFIX = "cim10:"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_namespace(col: Column | str, prefix: str) -> Column:
    """Remove every occurrence of ``prefix``."""
    return F.replace(_c(col), F.lit(prefix))


def code_category(col: Column | str) -> Column:
    """First three characters of a code of length three or more, else null."""
    c = _c(col)
    return F.when(F.length(c) >= 3, F.substring(c, 1, 3))


def severity(ghm_code: Column | str) -> Column:
    """Severity level: the last character of the billing group code; null
    for a null or empty code."""
    c = _c(ghm_code)
    return F.when(F.length(c) > 0, F.substring(c, -1, 1))


def _substring_fold(items: Column) -> Column:
    """Fold items to ``,i1,i2`` skipping an item that already occurs as a
    substring of the string built so far. Null items are skipped."""
    return F.aggregate(
        F.coalesce(items, F.array().cast("array<string>")),
        F.lit(""),
        lambda acc, item: F.when(item.isNull() | (F.instr(acc, item) > 0), acc)
        .otherwise(F.concat(acc, F.lit(","), item)),
    )


def procedure_codes(actes: Column | str) -> Column:
    """Procedure codes of an ``actes`` array, in array order."""
    return F.transform(_c(actes), lambda a: strip_namespace(a["uri"], PROCEDURE_PREFIX))


def diagnosis_codes(diagnostics: Column | str) -> Column:
    """Diagnosis codes of a ``diagnostics`` array, in array order."""
    return F.transform(_c(diagnostics), lambda d: strip_namespace(d["uri"], DIAGNOSIS_PREFIX))


def fold_procedures(actes: Column | str) -> Column:
    """Comma-led procedure string, e.g. ``,123,124``; ``''`` without codes."""
    return _substring_fold(procedure_codes(actes))


def fold_diagnoses(diagnostics: Column | str) -> Column:
    """Comma-led diagnosis string where each code is followed by its
    category: ``E11.1, E11.9`` gives ``,E11.1,E11,E11.9,E11``."""
    items = F.transform(
        diagnosis_codes(diagnostics),
        lambda code: F.when(F.length(code) >= 3,
                            F.concat(code, F.lit(","), F.substring(code, 1, 3)))
        .otherwise(code),
    )
    return _substring_fold(items)


def diagnosis_code_array(diagnostics: Column | str) -> Column:
    """Exact code array: each code then its category, later repeats removed,
    null codes skipped; empty for null or empty input."""
    per_code = F.transform(
        F.filter(diagnosis_codes(diagnostics), lambda c: c.isNotNull()),
        lambda code: F.when(F.length(code) >= 3, F.array(code, F.substring(code, 1, 3)))
        .otherwise(F.array(code)),
    )
    return F.coalesce(F.array_distinct(F.flatten(per_code)), F.array().cast("array<string>"))


def procedure_code_array(actes: Column | str) -> Column:
    """Distinct procedure codes in array order; empty for null input."""
    codes = F.filter(procedure_codes(actes), lambda c: c.isNotNull())
    return F.coalesce(F.array_distinct(codes), F.array().cast("array<string>"))


def code_list(codes: Column | str) -> Column:
    """A comma-separated code string as an array: items trimmed, empty items
    dropped, order kept. Null input gives an empty array."""
    return F.filter(
        F.transform(F.split(F.coalesce(_c(codes), F.lit("")), ","), lambda x: F.trim(x)),
        lambda x: x != "",
    )


def codes_overlap(stay_codes: Column | str, rule_codes: Column | str) -> Column:
    """True when an item of the comma-joined stay code string equals one of
    ``rule_codes`` (an array), exactly and case-sensitively. Null stay codes
    give false."""
    return F.coalesce(
        F.arrays_overlap(F.split(_c(stay_codes), ","), _c(rule_codes)), F.lit(False))
