"""Sentence unnesting and context-tag filters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Document fields carried onto every sentence row by default.
DOCUMENT_FIELDS = ("id", "ipp", "source", "dateDebut")


#: Sentence subfields: output name, stored field and type.
SUBFIELDS = {
    "sentence": ("texte", "string"),
    "sentence_type": ("type", "string"),
    "sentence_order": ("ordre", "int"),
    "tagAvec": ("tagAvec", "array<string>"),
    "tagSans": ("tagSans", "array<string>"),
}


def explode_sentences(docs: DataFrame, fields: Sequence[str] = DOCUMENT_FIELDS,
                      with_labels: bool = True, subfields: Sequence[str] = tuple(SUBFIELDS)) -> DataFrame:
    """One row per element of ``phrases`` with its document's ``fields``.

    Only the listed sentence ``subfields`` are zipped together, so the scan
    reads no other nested column; the others are typed nulls. ``offset`` is
    the 0-based position, ``sentence_order`` the stored ordinal. Null or
    empty ``phrases`` give no rows."""
    wanted = [name for name in SUBFIELDS if name in subfields]
    zipped = F.arrays_zip(*[F.col(f"phrases.{SUBFIELDS[name][0]}").alias(name) for name in wanted])
    cols = [F.col(f) for f in fields]
    if with_labels:
        cols += [F.col("type.libelle").alias("type"), F.col("sousType.libelle").alias("sousType")]
    exploded = docs.select(*cols, F.posexplode(zipped).alias("offset", "_s"))
    return exploded.select(
        *[c for c in exploded.columns if c not in ("_s",)],
        *[(F.col(f"_s.{name}") if name in wanted else F.lit(None).cast(SUBFIELDS[name][1])).alias(name)
          for name in ("sentence_order", "sentence", "sentence_type", "tagAvec", "tagSans")],
    )


def sentence_unnest(docs: DataFrame) -> DataFrame:
    """One row per sentence of the given documents (copies removed first).

    Columns: id, ipp, source, dateDebut, type, sousType, offset,
    sentence_order, sentence, sentence_type, tagAvec, tagSans."""
    from chartaudit.operators.documents import drop_copies

    pruned = docs.select("context", "id", "ipp", "indexed_at", "source", "dateDebut",
                         "type", "sousType", "phrases")
    out = explode_sentences(drop_copies(pruned))
    return out.select("id", "ipp", "source", "dateDebut", "type", "sousType", "offset",
                      "sentence_order", "sentence", "sentence_type", "tagAvec", "tagSans")


def has_all_tags(tag_column: str, tags: Iterable[str]) -> Column:
    """True when the tag array holds every listed tag (exact comparison).
    A null array holds nothing; an empty list is always true."""
    cond = F.lit(True)
    arr = F.coalesce(F.col(tag_column), F.array().cast("array<string>"))
    for tag in tags:
        cond = cond & F.array_contains(arr, F.lit(tag))
    return cond


def with_tags(sentences: DataFrame, tags: Iterable[str]) -> DataFrame:
    """Sentences whose ``tagAvec`` carries every listed tag."""
    tags = list(tags or [])
    return sentences.filter(has_all_tags("tagAvec", tags)) if tags else sentences


def free_of_tags(sentences: DataFrame, tags: Iterable[str]) -> DataFrame:
    """Sentences whose ``tagSans`` holds every listed tag.

    ``tagSans`` lists the contexts a sentence is free of, so this is a
    containment test: ``SANS_NEGATION`` present means "not negated"."""
    tags = list(tags or [])
    return sentences.filter(has_all_tags("tagSans", tags)) if tags else sentences
