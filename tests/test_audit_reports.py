"""Reports over the audit, against rows worked out by hand."""

import pytest
from pyspark.sql import functions as F

from chartaudit.plans import audit as A
from chartaudit.plans.ingest import stay_table_upsert
from tests.helpers import doc, docs_frame, sentence, stay

RULES = "keyword string, codes string, commentaire string"


@pytest.fixture(scope="module")
def tables(spark):
    """Two stays with an unnamed condition, one that codes it, and one in the
    next year; one report lies outside every stay. All rows are made up."""
    docs = docs_frame(spark, [
        stay("S1", "P1", "2023-03-01", "2023-03-10", diagnoses=["C50.9"]),
        stay("S2", "P2", "2023-03-01", "2023-03-10", diagnoses=["D61.1"]),
        stay("S3", "P3", "2023-05-01", "2023-05-10", diagnoses=["C50.9"]),
        stay("S4", "P1", "2024-02-01", "2024-02-10", diagnoses=["C50.9"]),
        doc("CR_1", "P1", date="2023-03-05T09:00:00Z", sentences=[sentence("Aplasie."), sentence("Aplasie sévère.")]),
        doc("CR_2", "P2", date="2023-03-06T09:00:00Z", sentences=[sentence("Aplasie.")]),
        doc("CR_3", "P3", date="2023-05-02T09:00:00Z", sentences=[sentence("Pas d'aplasie.", tags_free=())]),
        doc("CR_4", "P1", date="2024-02-05T09:00:00Z", sentences=[sentence("Aplasie.")]),
        doc("CR_5", "P2", date="2023-09-01T09:00:00Z", sentences=[sentence("Aplasie.")]),
    ])
    groups = spark.createDataFrame([("S1", "16M111", "a", "2023-03-10"), ("S2", "16M111", "a", "2023-03-10")],
                                   "code_visite string, ghm_code string, ghm_lib string, sortie string") \
        .withColumn("sortie", F.to_date("sortie"))
    rules = spark.createDataFrame([("aplasie", "D61.1", None), ("anémie", "D64", None)], RULES)
    return docs, groups, rules


@pytest.fixture(scope="module")
def audit(tables):
    return A.Audit(*tables, [("2023-01-01", "2023-12-31")])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_keyword_yield_counts_hits_stays_and_findings(audit):
    found = {r["keyword"]: tuple(r)[1:] for r in A.keyword_yield(audit).collect()}
    # Sentences, documents and patients of the whole cohort; stays and findings of the year.
    assert found["aplasie"][3:] == (2, 2)
    assert found["aplasie"][2] == 2
    assert found["anémie"] == (0, 0, 0, 0, 0)


def test_gap_rate_keeps_stays_without_a_group(audit):
    findings = audit.findings("")
    assert _rows(A.coding_gap_rate(audit, findings).select("ghm_code", "stays", "flagged", "rate")) == [
        ("16M111", 2, 1, 0.5), (None, 1, 0, 0.0)]
    assert _rows(A.finding_summary(findings)) == [("aplasie", "16M111", "2023-03", 2, 1, 1)]


def test_years_are_audited_apart(tables):
    found = A.multi_period_audit(*tables, 2023, 2024).select(F.col("period_start").cast("string"), "code_visite", "id")
    assert _rows(found) == [("2023-01-01", "S1", "CR_1"), ("2023-01-01", "S1", "CR_1"), ("2024-01-01", "S4", "CR_4")]


def test_rule_sets_differ_where_only_one_finds(spark, tables):
    docs, groups, rules = tables
    other = spark.createDataFrame([("aplasie", "D61.1", None), ("aplasie sévère", "D61.1", None), ("aplasie", "C50.9", None)], RULES)
    found = A.compare_rule_sets(docs, groups, rules, other, "2023-01-01", "2023-12-31")
    assert _rows(found.select("code_visite", "sentence", "keyword", "codes", "side")) == [
        ("S1", "Aplasie sévère.", "aplasie sévère", "D61.1", "b"), ("S2", "Aplasie.", "aplasie", "C50.9", "b")]


def test_stay_table_keeps_the_latest_row_of_each_stay(spark, scratch):
    docs = docs_frame(spark, [
        stay("S1", "P1", "2023-03-01", "2023-03-10", diagnoses=["C50.9"], context="2024_06", indexed_at="2024-01-01 00:00:00"),
        stay("S1", "P1", "2023-03-01", "2023-03-12", diagnoses=["C50.9", "D64"], indexed_at="2024-06-01 00:00:00"),
        stay("S2", "P2", "2023-03-01", "2023-03-10", context="2024_06", indexed_at="2024-01-01 00:00:00"),
    ])
    for _ in range(2):  # applying the same batches again changes nothing
        found = stay_table_upsert(docs, f"{scratch}/stays")
        assert _rows(found.select("code_visite", F.col("sortie").cast("string"), F.coalesce(F.col("diagcodes").contains("D64"), F.lit(False)), "versions")) == [
            ("S1", "2023-03-12", True, 2), ("S2", "2023-03-10", False, 1)]
