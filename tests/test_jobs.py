"""Jobs over a small folder of tables, with every expected row written by hand."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chartaudit import jobs
from chartaudit.operators.documents import metadata_merge, record_kind_filter
from chartaudit.operators.intervals import place_in_stays
from chartaudit.plans import audit, documents, ingest, search
from chartaudit.sources import sql
from chartaudit.sources.schemas import BILLING_GROUP, PATIENT, RULE
from tests.helpers import doc, docs_frame, sentence, stay

JULY = dt.datetime(2024, 7, 1)


def _patient(ipp, stays=(), context="current", updated=JULY):
    stays = None if stays is None else [
        {"code_visite": code, "entreele": start, "sortie": end, "documents": linked and [{"id": i, "source": "CR"} for i in linked],
         "ecartsExamen": [{"examen": "IRM", "ecartJours": 3}]} for code, start, end, linked in stays]
    return {"ipp": ipp, "context": context, "identite": {"sexe": "F", "anneeNaissance": 1950, "codePostal": None}, "sejours": stays, "updated_at": updated}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with all tables; copies, nulls and an older version included."""
    out = str(tmp_path_factory.mktemp("tables"))
    affirmed, denied = ("SANS_NEGATION", "SANS_HYPOTHESE"), ("SANS_HYPOTHESE",)
    docs = [
        doc("CR_1", "A", date="2024-03-05T10:00:00.000+0000", sentences=[
            sentence("Anémie et fièvre.", affirmed), sentence("Anémie.", denied), sentence(None, None), sentence("Fièvre, anémie.", affirmed), sentence("Anémie !", affirmed)]),
        doc("CR_2", "B", date="2024-03-06T10:00:00Z", type_label=None, sentences=[sentence("ANEMIE", affirmed), sentence("Titre anémie", affirmed, kind="titre")]),
        doc("CR_3", None, date="2024-02-30T10:00:00Z", sentences=[sentence("Fièvre", affirmed)]),
        doc("CR_4", "A", date="2023-12-31T23:30:00.000+0000", sentences=[]), doc("FT_1", "A", source="Fiche tumeur", date="2024-03-07T10:00:00Z", sentences=None),
        doc("CR_1", "A", date="2024-03-05T10:00:00.000+0000", sentences=[sentence("Ancien")], context="2024_06"),
        stay("1", "A", "2024-03-01", "2024-03-10", ["D64.9"]), stay("2", "B", "2024-03-01", "2024-03-10"), stay("3", "B", "2024-03-01", "2024-03-02", ["D64", "R50"]),
    ]
    docs.insert(3, docs[0])
    patients = [_patient("A", [("1", "2024-03-01", "2024-03-10", ["CR_1", "CR_4", "gone"]), ("9", "2020-01-01", "2020-01-02", None)]), _patient("B", None),
                _patient("A", [("1", "2024-03-01", "2024-03-10", ["old"])], "2024_06"), _patient("C", [("2", "2024-02-30", "2024-03-10", [])])]
    patients.append(patients[0])
    day = dt.date(2024, 3, 10)
    groups = [("1", "05M091", "label", day, JULY), ("1", "05M091", "label", day, JULY), ("2", None, None, day, JULY), ("3", "", "x", dt.date(2025, 1, 1), JULY)]
    rules = [("anémie", "D64, D50", None), ("anémie", "D64, D50", None), ("anémie fièvre", "R50,", None), ("ictère", "R17", None), ("ictère", None, None), (None, "X99", None)]
    for name, frame in (("clinical_docs", docs_frame(spark, docs)), ("patient_records", spark.createDataFrame(patients, PATIENT)),
                        ("billing_groups", spark.createDataFrame(groups, BILLING_GROUP)), ("keyword_rules", spark.createDataFrame(rules, RULE))):
        frame.write.parquet(f"{out}/{name}.parquet")
    return out


def rows(df, *columns):
    return Counter(tuple(r) for r in (df.select(*columns) if columns else df).collect())


def test_patients(spark, folder):
    assert rows(jobs.patient_scan(spark, folder), "ipp", "context") == {("A", "current"): 2, ("B", "current"): 1, ("C", "current"): 1}
    found = {r["ipp"]: r for r in jobs.get_patients(spark, folder).collect()}
    assert set(found) == {"A", "B"} and found["B"]["sejours"] is None
    assert [s.asDict() for s in found["A"]["sejours"]] == [{"code_visite": "1", "entreele": "2024-03-01", "sortie": "2024-03-10"},
                                                           {"code_visite": "9", "entreele": "2020-01-01", "sortie": "2020-01-02"}]
    table = jobs.ClinicalTables(spark, folder).patients()
    whole = documents.get_patients(table, "A", exclude=[]).collect()
    assert len(whole) == 1 and [d["id"] for d in whole[0]["sejours"][0]["documents"]] == ["CR_1", "CR_4", "gone"]
    assert documents.get_patients(table, [], include=["ipp"]).count() == 0


def test_documents(spark, folder):
    docs = jobs.ClinicalTables(spark, folder).documents()
    assert rows(jobs.get_documents(spark, folder), "id", "ipp") == {("CR_1", "A"): 1, ("CR_4", "A"): 1}
    old = documents.get_documents(docs, "CR_1", "2024_06", include=["id", "phrases.texte"]).collect()
    assert [r.asDict(recursive=True) for r in old] == [{"id": "CR_1", "phrases": [{"texte": "Ancien"}]}]
    of = lambda *args: rows(documents.patient_documents(docs, *args), "id")
    assert of("A") == {("CR_1",): 1, ("CR_4",): 1, ("FT_1",): 1, ("PMSI_1",): 1} and of("A", ["CR"]) == {("CR_1",): 1, ("CR_4",): 1} and not of("a")
    found = lambda **what: rows(documents.find_documents(docs, **what), "id")
    assert found() == {("CR_1",): 1, ("CR_2",): 1, ("CR_3",): 1, ("CR_4",): 1, ("FT_1",): 1}
    assert found(start="2024-03-05", end="2024-03-06") == {("CR_1",): 1, ("CR_2",): 1}
    assert found(patients=["A", "none"], start="2023-12-31", end="2024-03-05") == {("CR_1",): 1, ("CR_4",): 1}
    assert found(sources=None, start="2024-03-10", end="2024-03-10", date_field="dateFin") == {("PMSI_1",): 1, ("PMSI_2",): 1}
    assert not found(patients=[])


def test_metadata_and_record_kinds(spark, folder, scratch):
    found = jobs.metadata_merge(spark, folder)
    assert found.count() == 10 and all("clinical_docs.parquet/part-" in r["file_path"] and r["file_modified"] for r in found.collect())
    spark.createDataFrame([("own", 1), (None, 2)], "file_path string, n int").write.parquet(f"{scratch}/t")
    assert rows(metadata_merge(spark.read.parquet(f"{scratch}/t")), "file_path", "n") == {("own", 1): 1, (None, 2): 1}
    mixed = spark.createDataFrame([("1", "CR", "A", None), (None, None, "A", "current"), ("2", None, "B", None)], "id string, source string, ipp string, context string")
    assert rows(record_kind_filter(mixed, "document"), "id") == {("1",): 1} and rows(record_kind_filter(mixed, "patient"), "id") == {(None,): 1, ("2",): 1}
    typed = mixed.withColumn("_type", F.when(F.col("ipp") == "A", "patient").otherwise("document"))
    assert rows(record_kind_filter(typed, "document"), "id") == {("2",): 1}
    with pytest.raises(ValueError):
        record_kind_filter(mixed, "stay")


def test_searches(spark, folder):
    assert rows(jobs.hit_count(spark, folder)) == {("anémie", 2): 1, ("anémie fièvre", 1): 1, ("ictère", 0): 1}
    top = rows(jobs.top_sentences_per_doc(spark, folder), "keyword", "id", "offset", "rank")
    assert top == {("anémie", "CR_1", 0, 1): 1, ("anémie", "CR_1", 1, 2): 1, ("anémie", "CR_1", 3, 3): 1, ("anémie", "CR_2", 0, 1): 1,
                   ("anémie", "CR_2", 1, 2): 1, ("anémie fièvre", "CR_1", 0, 1): 1, ("anémie fièvre", "CR_1", 3, 2): 1}
    union = rows(jobs.hit_union(spark, folder), "search", "keyword", "id", "offset")
    every = {("anémie", "CR_1", k) for k in (0, 1, 3, 4)} | {("anémie", "CR_2", 0), ("anémie", "CR_2", 1), ("anémie fièvre", "CR_1", 0), ("anémie fièvre", "CR_1", 3)}
    assert union == {**{("all", *hit): 1 for hit in every}, **{("affirmed", *hit): 1 for hit in every - {("anémie", "CR_1", 1)}}}
    part = spark.createDataFrame([("k", "1", None, 0)], "keyword string, id string, ipp string, offset int")
    assert rows(search.hit_union([("x", part), ("x", part)])) == {("x", "k", "1", None, 0): 2}
    assert rows(jobs.distinct_keys(spark, folder)) == {("patient", "A"): 1, ("patient", "B"): 1, ("keyword", "anémie"): 1, ("keyword", "anémie fièvre"): 1, ("keyword", "ictère"): 1}
    assert rows(jobs.monthly_mention_trend(spark, folder)) == {("anémie", "2024-03", 2, 5): 1, ("anémie fièvre", "2024-03", 1, 2): 1}


def test_monitoring(spark, folder):
    found = {(r["type"], r["tag"]): (r["sentences"], r["with_tag"]) for r in jobs.tag_profile(spark, folder).collect()}
    assert found["Consultation", "SANS_NEGATION"] == (5, 4) and found["Consultation", "SANS_HYPOTHESE"] == (5, 5)
    assert found[None, "SANS_NEGATION"] == (1, 1) and found[None, "SANS_TITLE"] == (1, 0) and len(found) == 14
    assert rows(jobs.rule_code_usage(spark, folder)) == {("D64", 1, 2): 1, ("D50", 1, 0): 1, ("R50", 1, 1): 1, ("R17", 1, 0): 1, ("X99", 0, 0): 1}
    assert rows(jobs.patient_stay_consistency(spark, folder)) == {
        ("9", True, False, "A", None): 1, ("2", True, True, "C", "B"): 1, ("3", False, True, None, "B"): 1}


def test_finding_trend(spark, folder):
    t = jobs.ClinicalTables(spark, folder)
    run = audit.Audit(t.documents(), t.billing_groups(), t.rules(), audit.yearly_periods(2023, 2024))
    # Two equal rule rows double the findings, not the stays; stay 3 is too short to be audited.
    assert rows(audit.finding_trend(run, run.findings())) == {
        ("anémie", "2024-03", 4, 1, 2, 0.5): 1, ("anémie fièvre", "2024-03", 2, 1, 2, 0.5): 1, ("ictère", "2024-03", 0, 0, 2, 0.0): 1}


def test_ingest(spark, folder, scratch):
    t = jobs.ClinicalTables(spark, folder)
    for _ in range(2):  # a rerun replaces the tables
        found = ingest.document_ingest(t.documents(), f"{scratch}/docs")
        patients = ingest.patient_ingest(t.patients(), f"{scratch}/patients")
    assert rows(found, "id", "context", F.col("doc_day").cast("string"), F.col("end_day").cast("string")) == {
        ("CR_1", "current", "2024-03-05", None): 1, ("CR_1", "2024_06", "2024-03-05", None): 1, ("CR_2", "current", "2024-03-06", None): 1,
        ("CR_4", "current", "2023-12-31", None): 1, ("FT_1", "current", "2024-03-07", None): 1, ("PMSI_1", "current", "2024-03-01", "2024-03-10"): 1,
        ("PMSI_2", "current", "2024-03-01", "2024-03-10"): 1, ("PMSI_3", "current", "2024-03-01", "2024-03-02"): 1}
    assert rows(spark.read.parquet(f"{scratch}/docs/quarantine"), "id", "reason") == {("CR_3", "no_patient"): 1}
    assert rows(patients, "ipp", "context", "stays", "documents", "exams") == {("A", "current", 2, 3, 2): 1, ("A", "2024_06", 1, 1, 1): 1, ("B", "current", 0, 0, 0): 1}
    assert rows(spark.read.parquet(f"{scratch}/patients/quarantine"), "ipp", "reason") == {("C", "bad_stay_date"): 1}


def test_stored_queries(spark, folder, scratch):
    assert rows(jobs.stored_query_run(spark, folder)) == {("1", "05M091", "label"): 1, ("2", None, None): 1}
    path = os.path.join(scratch, "q.sql")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("SELECT name FROM people WHERE name = :name OR name IS NULL AND :all")
    people = spark.createDataFrame([("x' OR 'a' = 'a",), ("b",), (None,)], "name string")
    ask = lambda **params: rows(sql.run_stored_query(spark, path, params, {"people": people}))
    assert ask(name="x' OR 'a' = 'a", all=False) == {("x' OR 'a' = 'a",): 1} and ask(name="b", all=True) == {("b",): 1, (None,): 1}


def test_report_sink_replaces_an_earlier_run(spark, scratch):
    frame = lambda *values: spark.createDataFrame([(v,) for v in values], "keyword string")
    assert rows(audit.write_findings(frame("a", "a", None), f"{scratch}/findings")) == {("a",): 2, (None,): 1}
    assert rows(audit.write_findings(frame("b"), f"{scratch}/findings")) == {("b",): 1} == rows(spark.read.parquet(f"{scratch}/findings"))


def test_events_of_the_placeholder_patient_meet_every_stay_once(spark):
    day = lambda k: dt.date(2024, 1, 1) + dt.timedelta(k)
    stays = [(ipp, f"{ipp}{k}", day(k), day(k + k % 40)) for ipp in ("000000000X", "A") for k in range(0, 120, 3)]
    events = [(f"e{k}", ipp, day(k % 150), "Consultation" if k % 5 else "CR d'anesthésie") for ipp in ("000000000X", "A", None) for k in range(200)]
    found = place_in_stays(spark.createDataFrame(stays, "patient_ipp string, code_visite string, entreele date, sortie date"),
                           spark.createDataFrame(events, "id string, ipp string, day date, type string"))
    assert rows(found, "code_visite", "id") == Counter(
        (code, i) for patient, code, start, end in stays for i, ipp, at, kind in events
        if patient == ipp and start - dt.timedelta(0 if kind == "Consultation" else 90) <= at <= end)
