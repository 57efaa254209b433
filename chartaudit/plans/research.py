"""Extracts for research, without identifiers or true dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartaudit.functions.dates import day_as_written
from chartaudit.operators.documents import drop_copies
from chartaudit.sources.tables import version

#: Most days that a patient's documents are moved back by.
MOST_DAYS = 365
#: Day and month, with or without a year, not part of a longer number or path.
WRITTEN_DATE = r"(?<![0-9/])(?:0[1-9]|[12][0-9]|3[01])/(?:0[1-9]|1[0-2])(?:/(?:[0-9]{4}|[0-9]{2}))?(?![0-9/])"


def keyed_hash(secret: str, purpose: str, *values: str) -> Column:
    """HMAC-SHA-256 of some string columns as 64 hex digits. Values are written
    with their lengths, so different values never read alike."""
    key = secret.encode()
    if len(key) > 64:
        raise ValueError("the secret may have at most 64 bytes")
    inner, outer = (bytearray(byte ^ pad for byte in key.ljust(64, b"\0")) for pad in (0x36, 0x5C))
    message = F.concat(F.lit(purpose), *(part for value in values for part in (
        F.lit("|"), F.length(value).cast("string"), F.lit(":"), F.col(value))))
    return F.sha2(F.concat(F.lit(outer), F.unhex(F.sha2(F.concat(F.lit(inner), F.encode(message, "UTF-8")), 256))), 256)


def research_extract(docs: DataFrame, secret: str) -> DataFrame:
    """Current reports with keys in place of ids and shifted days.

    Returns patient_key, document_key, type, shifted_day and texte, a row for each
    report with a patient, a text and a readable day. Keys are hashes keyed by
    ``secret`` (up to 64 bytes): the same secret gives the same keys in every run, and
    without it no id can be recovered or confirmed. All documents of a patient are
    moved back by the same number of days, 1 to 365. Dates in the text become [DATE];
    names in it are not looked for.

    The keyed constants stand in the query plan, so treat plans and event logs of
    this job like the secret."""
    if not secret:
        raise ValueError("a research extract needs a secret")
    rows = version(docs).where((F.col("source") == "CR") & F.col("ipp").isNotNull() & F.col("texte").isNotNull())
    rows = drop_copies(rows.select("context", "id", "ipp", "indexed_at", "type", "dateDebut", "texte"))
    rows = rows.withColumn("_day", day_as_written("dateDebut")).where(F.col("_day").isNotNull())
    # 15 hex digits fit a 64-bit number; against their range, 365 days are close to equally likely.
    shift = F.conv(F.substring(keyed_hash(secret, "shift", "ipp"), 1, 15), 16, 10).cast("long") % MOST_DAYS + 1
    return rows.select(
        keyed_hash(secret, "patient", "ipp").alias("patient_key"), keyed_hash(secret, "document", "id", "ipp").alias("document_key"),
        F.col("type.libelle").alias("type"), F.date_sub("_day", shift.cast("int")).alias("shifted_day"),
        F.regexp_replace("texte", WRITTEN_DATE, "[DATE]").alias("texte"))
