import pytest
from pyspark.sql import functions as F

from chartaudit.operators.intervals import place_in_stays
from chartaudit.operators.stays import eligible_stays, extract_stays, stay_groups
from chartaudit.plans.audit import FINDING_COLUMNS, Audit, coding_audit
from tests.helpers import doc, docs_frame, sentence, stay

RULES_SCHEMA = "keyword string, codes string, commentaire string"


def test_interval_placement(spark):
    stays = spark.createDataFrame([
        ("P1", "S1", "2024-03-10", "2024-03-20"), ("P1", "S2", "2024-03-15", "2024-03-25"),
    ], "patient_ipp string, code_visite string, entreele string, sortie string").select(
        "patient_ipp", "code_visite", F.to_date("entreele").alias("entreele"), F.to_date("sortie").alias("sortie"))
    events = spark.createDataFrame([
        ("e1", "P1", "2024-03-10", "Consultation"), ("e2", "P1", "2024-03-20", "Consultation"),
        ("e3", "P1", "2024-03-26", "Consultation"), ("e4", "P1", "2024-03-17", "Consultation"),
        ("e5", "P1", "2023-12-11", "CR d'anesthésie"), ("e6", "P1", "2023-12-10", "CR d'anesthésie"),
        ("e7", "P2", "2024-03-12", "Consultation"), ("e8", "P1", None, "Consultation"),
    ], "id string, ipp string, day string, type string").withColumn("day", F.to_date("day"))
    pairs = {(r["id"], r["code_visite"], r["lookback_only"]) for r in place_in_stays(stays, events).collect()}
    assert pairs == {("e1", "S1", False), ("e2", "S1", False), ("e2", "S2", False), ("e4", "S1", False),
                     ("e4", "S2", False), ("e5", "S1", True)}


def _audit_docs(spark):
    return docs_frame(spark, [
        stay("S1", "P1", "2024-03-01", "2024-03-10", diagnoses=["D61.1", "C50.9"]),
        stay("S2", "P2", "2024-03-01", "2024-03-10", diagnoses=[]),
        stay("S3", "P3", "2024-03-01", "2024-03-03", diagnoses=["D70"]),  # two days: not eligible
        stay("S4", "P4", "2024-03-01", "2024-03-10", diagnoses=["Z51.01"]),  # radiotherapy
        stay("S1", "P1", "2024-03-01", "2024-03-10", diagnoses=["D61.1"], context="2024_06"),
        doc("CR_1", "P1", date="2024-03-05T09:00:00.000+0000", sentences=[sentence("Aplasie médullaire.")]),
        doc("CR_1", "P1", date="2024-03-05T09:00:00.000+0000", sentences=[sentence("Aplasie médullaire.")]),
        doc("CR_2", "P2", date="2024-03-06T09:00:00Z", sentences=[
            sentence("Aplasie."), sentence("Pas d'aplasie.", tags_free=("SANS_HYPOTHESE",))]),
        doc("CR_3", "P1", date="2024-03-12T09:00:00Z", sentences=[sentence("Aplasie.")]),
    ])


def test_coding_audit_end_to_end(spark):
    docs = _audit_docs(spark)
    rules = spark.createDataFrame([
        ("aplasie", "D61", None), ("aplasie", "D61.9", None), ("aplasie", "X00,D61.1", None),
        ("aplasie", None, None), ("anémie", "D64", None),
    ], RULES_SCHEMA)
    groups = spark.createDataFrame([("S1", "16M11E", "label", "2024-03-10"), ("S1", "16M112", "label", "2024-03-10")],
                                   "code_visite string, ghm_code string, ghm_lib string, sortie string") \
        .withColumn("sortie", F.to_date("sortie"))
    out = coding_audit(docs, groups, rules, "2024-01-01", "2024-12-31", ["SANS_NEGATION"], "https://v/")
    assert out.columns == list(FINDING_COLUMNS)
    rows = out.collect()
    p1 = sorted((r["code_visite"], r["codes"], r["ghm_code"]) for r in rows if r["patient_ipp"] == "P1")
    assert p1 == [("S1", "D61.9", "16M112"), ("S1", "D61.9", "16M11E")]
    p2 = sorted((r["codes"], r["sentence"]) for r in rows if r["patient_ipp"] == "P2")
    assert p2 == [("D61", "Aplasie."), ("D61.9", "Aplasie."), ("X00,D61.1", "Aplasie.")]
    first = [r for r in rows if r["patient_ipp"] == "P2"][0]
    assert (first["entreele"], first["sortie"], first["date_doc"]) == ("01/03/2024", "10/03/2024", "06/03/2024")
    assert first["document_link"] == "https://v/CR_2" and first["ghm_code"] is None


def test_audit_period_guard(spark):
    docs = _audit_docs(spark)
    rules = spark.createDataFrame([("aplasie", "D61", None)], RULES_SCHEMA)
    Audit(docs, None, rules, [("2024-01-01", "2024-12-31")])
    with pytest.raises(ValueError):
        Audit(docs, None, rules, [("2023-01-01", "2024-01-02")])
    with pytest.raises(ValueError):
        Audit(docs, None, rules, [("2024-02-01", "2024-01-01")])


def test_audit_nothing_found_keeps_schema(spark):
    docs = _audit_docs(spark)
    rules = spark.createDataFrame([("inexistant", "X1", None)], RULES_SCHEMA)
    out = coding_audit(docs, None, rules, "2024-01-01", "2024-12-31")
    assert out.columns == list(FINDING_COLUMNS) and out.count() == 0
    assert all(f.dataType.simpleString() == "string" for f in out.schema.fields)


def test_stays_and_eligibility(spark):
    docs = docs_frame(spark, [
        stay("A", "P", "2024-01-01", "2024-01-03", diagnoses=["C50"]),
        stay("B", "P", "2024-01-01", "2024-01-04", diagnoses=["C50"]),
        stay("C", "P", "2024-01-01", "2024-01-10", procedures=["ZZNL001"]),
        stay("D", "P", "2024-01-01", "2024-01-10", procedures=["ZZMK002"]),
        stay("E", "P", "2024-01-01", "2024-01-10", diagnoses=["Z51.01"]),
        stay("F", "P", "2024-01-01", "2024-01-10", diagnoses=["Z5110"]),
        stay("G", "P", "2024-01-01", "2024-01-10", diagnoses=["Z51.1"]),
        stay("H", "P", "2023-01-01", "2023-01-10", diagnoses=["Z51.1"]),
    ])
    kept = sorted(r["code_visite"] for r in eligible_stays(docs, "2024-01-01", "2024-12-31").collect())
    assert kept == ["B", "G"]
    flat = {r["code_visite"]: r for r in extract_stays(docs).collect()}
    assert flat["A"]["diagcodes"] == ",C50,C50" and flat["C"]["actes"] == ",ZZNL001"
    assert flat["A"]["entreele"] == "2024-01-01"


def test_stay_groups(spark):
    groups = spark.createDataFrame([
        ("1", "04M052", "lib", "2024-01-05"), ("1", "04M052", "lib ", "2024-01-05"), ("2", "", "x", "2024-01-05"),
        ("3", None, "x", "2024-01-05"), ("4", "04M052", "lib", None), ("5", "04M051", "lib", "2023-01-05"),
    ], "code_visite string, ghm_code string, ghm_lib string, sortie string").withColumn("sortie", F.to_date("sortie"))
    rows = sorted((r["code_visite"], r["ghm_lib"], r["code_severite"])
                  for r in stay_groups(groups, "2024-01-01", "2024-12-31").collect())
    assert rows == [("1", "lib", "2"), ("1", "lib ", "2"), ("2", "x", None), ("3", "x", None)]
