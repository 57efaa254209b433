import pytest
from pyspark.sql import functions as F

from chartaudit.operators.documents import cohort_filter, date_range_filter, field_projection, type_id_filter
from chartaudit.operators.sentences import free_of_tags, sentence_unnest, with_tags
from tests.helpers import doc, docs_frame, sentence


def _docs(spark):
    return docs_frame(spark, [
        doc("d1", "a", date="2021-03-01T00:30:00+0200", sentences=[
            sentence("Un.", tags_free=("SANS_NEGATION", "SANS_HYPOTHESE"), tags_with=("AVEC_TITLE",)),
            sentence(None, tags_free=None)]),
        doc("d2", "m", date="2021-03-01T10:00:00Z", type_label="CR d'anesthésie", sentences=[]),
        doc("d3", "n", date="2021-02-30T10:00:00Z", type_label=None, sentences=None),
        doc("d4", "p", date=None, sentences=[sentence("Deux.", tags_free=("SANS_NEGATION",))]),
        doc("d5", "q", date="01/03/2021"),
        doc("d6", None),
    ])


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_cohort_filter(spark):
    docs = _docs(spark)
    assert ids(cohort_filter(docs, ["a"], "m", "p")) == ["d1", "d2", "d3", "d4"]
    assert ids(cohort_filter(docs, [])) == []
    assert len(ids(cohort_filter(docs))) == 6
    assert ids(cohort_filter(docs, spark.createDataFrame([("a",), ("q",)], "ipp string"), "m", "n")) == [
        "d1", "d2", "d3", "d5"]
    with pytest.raises(ValueError):
        cohort_filter(docs, None, "m", None)


def test_type_and_id_filters(spark):
    docs = _docs(spark)
    assert ids(type_id_filter(docs, ["CR d'anesthésie"])) == ["d2"]
    assert ids(type_id_filter(docs, ["CR d'anesthésie"], ["d1", "dx"])) == ["d1"]
    assert len(ids(type_id_filter(docs, [], None))) == 6


def test_date_range_filter(spark):
    docs = _docs(spark)
    assert ids(date_range_filter(docs, "2021-02-28", "2021-02-28")) == ["d1"]
    assert ids(date_range_filter(docs, "2021-03-01", "2021-03-01")) == ["d2"]
    assert len(ids(date_range_filter(docs, "2021-03-01", None))) == 6
    with pytest.raises(ValueError):
        date_range_filter(docs, "2021-01-01", "2021-12-31", field="indexed_at")


def test_sentences_and_tags(spark):
    rows = sentence_unnest(_docs(spark))
    assert sorted((r["id"], r["offset"]) for r in rows.collect()) == [("d1", 0), ("d1", 1), ("d4", 0)]
    assert ids(free_of_tags(rows, ["SANS_NEGATION"])) == ["d1", "d4"]
    assert ids(free_of_tags(rows, ["SANS_NEGATION", "SANS_HYPOTHESE"])) == ["d1"]
    assert ids(with_tags(rows, ["AVEC_TITLE"])) == ["d1"]
    assert len(ids(with_tags(rows, []))) == 3


def test_field_projection(spark):
    docs = _docs(spark)
    out = field_projection(docs, exclude=["texte", "phrases.tag*", "diagnostics.type", "sousType.libelle"])
    assert "texte" not in out.columns and "sousType" not in out.columns
    assert out.schema["phrases"].dataType.elementType.fieldNames() == ["texte", "type", "ordre"]
    assert out.count() == docs.count()
    rows = {r["id"]: r for r in out.collect()}
    assert rows["d3"]["phrases"] is None and rows["d2"]["phrases"] == []
    inc = field_projection(docs, include=["id", "phrases.texte", "type"])
    assert inc.columns == ["id", "type", "phrases"]
    assert inc.schema["phrases"].dataType.elementType.fieldNames() == ["texte"]
    assert {r["id"]: r["type"] for r in inc.collect()}["d3"] is None
