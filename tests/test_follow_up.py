"""Jobs that read a patient's stays and reports together, with expected rows
written by hand. Patients and texts are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chartaudit.plans import audit, coding_support, follow_up, retention
from chartaudit.sources.schemas import BILLING_GROUP, PATIENT
from chartaudit.sources.tables import ClinicalTables
from tests.helpers import doc, docs_frame, sentence, stay

YEARS = ("2019-01-01", "2024-12-31")
NOBODY = "000000000X"
CLEAR = ("SANS_NEGATION", "SANS_HYPOTHESE", "SANS_ATCD")


def day(text):
    return dt.date.fromisoformat(text)


def note(id_, ipp, date, *texts, tags=CLEAR, **fields):
    return doc(id_, ipp, date=f"{date}T10:00:00Z", sentences=[sentence(t, tags) for t in texts], **fields)


def collected(df):
    found = [tuple(r) for r in df.collect()]
    return sorted(found, key=str)


def test_chronic_diagnoses_missing_from_a_later_stay(spark):
    docs = [stay("1", "A", "2010-01-01", "2010-01-02", ["E11.9", "I10", "S72"]), stay("2", "A", "2019-06-01", "2019-06-02", ["E119", "i10"]),
            stay("3", "A", "2020-01-01", "2020-01-09", ["I10"]), stay("4", "A", "2020-01-05", "2020-01-20", ["E11"]),
            stay("5", "A", "2021-01-01", "2021-01-02"),  # too short to be looked at
            stay("6", "B", "2020-01-01", "2020-01-09"), stay("7", "B", "2020-01-09", "2020-01-20", ["N18.5"]),
            *(stay(f"{n}{k}", who, f"202{k}-01-01", f"202{k}-01-09", ["J44"] if k == 0 else []) for n, who in (("8", NOBODY), ("9", None)) for k in (0, 1))]
    docs += [docs[0], stay("3", "A", "2020-01-01", "2020-01-09", ["E11"], context="2024_06")]
    found = collected(follow_up.chronic_code_gaps(docs_frame(spark, docs), *YEARS))
    assert found == [("A", "3", day("2020-01-01"), "E11", ["E11.9", "E119"], 2, day("2019-06-02")),
                     ("A", "4", day("2020-01-05"), "I10", ["I10"], 1, day("2010-01-02"))]


def test_cancer_registry(spark):
    docs = [stay("1", "A", "2020-01-01", "2020-01-02", ["Z51.1"]), stay("2", "A", "2020-02-01", "2020-02-02", ["C50.9", "C77"]),
            stay("3", "A", "2020-03-01", "2020-03-02", ["C509", "Z511"]), stay("4", "A", "2020-02-20", "2020-02-20", [], ["ZZNL062"]),
            stay("5", "A", "2021-02-20", "2021-02-20", ["C96"]), stay("6", "B", "2020-01-01", "2020-01-02", ["C76", "C80", "C78.0", "D05"]),
            stay("7", "C", "2020-02-30", "2020-03-02", ["C18"]), stay("8", "C", "2020-05-01", "2020-02-30", ["C18"]),
            stay("9", NOBODY, "2020-01-01", "2020-01-02", ["C18"]), stay("10", None, "2020-01-01", "2020-01-02", ["C18"]),
            note("FT_1", "A", "2020-02-10", source="Fiche tumeur"), note("FT_2", "A", "2020-02-05", source="Fiche tumeur"),
            note("FT_3", "A", "2020-02-30", source="Fiche tumeur")]
    assert collected(follow_up.cancer_registry(docs_frame(spark, docs + docs[:3]))) == [
        ("A", "C50", day("2020-02-01"), 2, day("2020-03-01"), day("2020-02-20"), day("2020-02-01"), 19, day("2020-02-05")),
        ("A", "C96", day("2021-02-20"), 1, None, None, None, None, day("2020-02-05")),
        ("C", "C18", day("2020-05-01"), 1, None, None, None, None, None)]


@pytest.mark.parametrize("text, kg", [
    ("Poids : 62,5 kg.", 62.5), ("POIDS 70KG, taille 1,70 m", 70), ("poids 50 kg, dose 2 mg/kg", 50), ("poids 400 kg et 5 kg de moins", 400),
    ("poids 62 kg contre 70 kg", None), ("poids 19,9 kg", None), ("poids 25 kg/m2", None), ("pesée 60 kg", None), ("poids A60 kg", None),
    ("poids 1.60.5 kg", None), ("poids 60 kgs", None), ("poids", None), (None, None)])
def test_weights_in_sentences(spark, text, kg):
    found = follow_up.patient_weights(docs_frame(spark, [note("A", "P", "2020-01-01", text)])).collect()
    assert [float(r["kg"]) for r in found] == ([] if kg is None else [kg])


def test_weight_lost_before_a_stay(spark):
    weigh = lambda id_, ipp, date, kg: note(id_, ipp, date, f"Poids {kg} kg")
    docs = [stay("1", "A", "2020-06-01", "2020-06-20"), stay("2", "A", "2020-06-01", "2020-06-20", ["E44.0"]), stay("3", "B", "2020-06-01", "2020-06-20"),
            stay("4", NOBODY, "2020-06-01", "2020-06-20"),
            weigh("a", "A", "2019-12-01", 90), weigh("b", "A", "2020-01-01", 50), weigh("c", "A", "2020-02-01", 100), weigh("d", "A", "2020-06-02", 45),
            weigh("e", "A", "2020-06-10", 90), weigh("f", "A", "2020-07-10", 20),
            weigh("g", "B", "2020-05-01", 50), weigh("h", "B", "2020-06-03", "45,1"), weigh("i", NOBODY, "2020-05-01", 90), weigh("j", NOBODY, "2020-06-03", 45)]
    assert collected(follow_up.weight_loss_audit(docs_frame(spark, docs + docs[-4:]), *YEARS)) == [
        ("A", "1", day("2020-02-01"), 100.0, day("2020-06-02"), 45.0, 55.0)]
    docs = [docs[2], weigh("g", "B", "2020-05-01", 50), weigh("h", "B", "2020-06-03", 45), weigh("k", "B", "2020-06-01", 70), weigh("l", "B", "2020-06-04", 63)]
    assert collected(follow_up.weight_loss_audit(docs_frame(spark, docs), *YEARS)) == [
        ("B", "3", day("2020-06-01"), 70.0, day("2020-06-03"), 45.0, 100 * 25 / 70)]


def test_codes_that_no_report_confirms(spark):
    rules = spark.createDataFrame([("anémie", "D64, D50.9"), ("anémie", "D64, D50.9"), ("aplasie", "D61.9"), ("ictère", None), (None, "R17")],
                                  "keyword string, codes string")
    docs = [stay("1", "A", "2020-01-01", "2020-01-09", ["D64.9", "D61.9", "D50.0", "R17"]), stay("2", "B", "2020-01-01", "2020-01-09", ["D50.9", "D64"]),
            stay("3", None, "2020-01-01", "2020-01-09", ["D64.8"]),
            note("CR_1", "A", "2020-01-02", "Anémie.", "Aplasie ?"), note("CR_2", "A", "2020-01-03", "Pas d'aplasie.", "Aplasie possible.", tags=CLEAR[1:]),
            note("CR_3", "B", "2020-01-03", "Anémie ?", tags=None), note("CR_4", "B", "2020-02-03", "Anémie."),
            note("CR_5", "B", "2019-12-20", "Vu.", type_label="CR d'anesthésie")]
    docs[3]["phrases"][1]["tagSans"] = None
    found = collected(coding_support.unsupported_codes(docs_frame(spark, docs + docs[3:5]), rules, *YEARS, CLEAR))
    assert found == sorted([("A", "1", "D61.9", 2, 3), ("B", "2", "D50.9", 2, 1), ("B", "2", "D64", 2, 1), (None, "3", "D64.8", 0, 0)], key=str)


def test_reports_of_a_stay_are_counted_by_day(spark):
    rows = [(f"CR_{k}", "A", day("2020-01-02"), "Consultation", False) for k in range(50)]
    rows += [("CR_X", "A", day(f"2020-01-0{k}"), None, False) for k in (3, 3, 4)]
    found = coding_support._by_day(spark.createDataFrame(rows, "id string, ipp string, day date, type string, clear boolean"), ["id"])
    assert collected(found.select(F.col("day").cast("string"), "n", "item.id")) == [
        ("2020-01-02", 50, None), ("2020-01-03", 0, "CR_X"), ("2020-01-04", 0, "CR_X")]
    # A stay with two rows, and a report that moved to another day of it.
    rules = spark.createDataFrame([("aplasie", "D61.9")], "keyword string, codes string")
    docs = [stay("1", "A", "2020-01-01", "2020-01-09", ["D61.9"]), stay("1", "A", "2020-01-01", "2020-01-10", ["D61.9"], indexed_at="2024-07-01 00:00:00"),
            note("CR_1", "A", "2020-01-02", "Aplasie ?", tags=None), note("CR_1", "A", "2020-01-03", "Aplasie ?", tags=None, indexed_at="2024-07-01 00:00:00"),
            note("CR_2", "A", "2020-01-02", "Aplasie ?", "Aplasie.", tags=None)]
    assert collected(coding_support.unsupported_codes(docs_frame(spark, docs), rules, *YEARS, CLEAR)) == [("A", "1", "D61.9", 2, 3)]


def test_findings_on_copied_sentences(spark):
    finding = lambda ipp, id_, written, text: (ipp, "1", "10/01/2020", id_, written, "anémie", text)
    findings = spark.createDataFrame(
        [finding("A", "CR_9", "12/01/2020", "Anémie, fatigue."), finding("A", "CR_9", "12/01/2020", "Anémie, fatigue."), finding("A", "CR_9", "12/01/2020", "Anémie."),
         finding("A", "CR_1", "02/01/2020", "Anémie, fatigue."), finding(NOBODY, "CR_9", "12/01/2020", "Anémie.")],
        "patient_ipp string, code_visite string, entreele string, id string, date_doc string, keyword string, sentence string")
    docs = [note("CR_1", "A", "2020-01-02", "ANEMIE  fatigue"), note("CR_2", "A", "2020-01-05", "Anémie (fatigue)", tags=None), note("CR_3", "A", "2020-01-05", "Fatigue, anémie."),
            note("CR_4", "A", "2020-01-10", "Anémie."), note("CR_5", "B", "2020-01-01", "Anémie."), note("CR_9", "A", "2020-01-01", "Anémie."),
            note("CR_6", "A", "2020-02-30", "Anémie."), note("CR_7", "A", "2020-01-01", "Anémie.", context="2024_06"), note("FT_1", "A", "2020-01-01", "Anémie.", source="Fiche tumeur")]
    head = ("A", "1", day("2020-01-10"))
    assert collected(coding_support.copied_evidence(findings, docs_frame(spark, docs + docs[:2]))) == sorted([
        (*head, "CR_9", day("2020-01-12"), "anémie", "Anémie, fatigue.", 2, day("2020-01-02"), True),
        (*head, "CR_9", day("2020-01-12"), "anémie", "Anémie.", 0, None, False),
        (*head, "CR_1", day("2020-01-02"), "anémie", "Anémie, fatigue.", 0, None, False)], key=str)


def record(ipp, *stays, born=1950, context="current"):
    return {"ipp": ipp, "context": context, "identite": None if born is None else {"sexe": "F", "anneeNaissance": born, "codePostal": None},
            "sejours": [{"code_visite": c, "entreele": a, "sortie": b, "documents": None, "ecartsExamen": None} for c, a, b in stays] or None,
            "updated_at": dt.datetime(2024, 7, 1)}


def test_rules_whose_findings_are_doubtful(spark):
    rules = spark.createDataFrame([("anémie", "D64"), ("anémie", "D64"), ("anémie", "D50"), ("fièvre", "R50"), ("ictère", None), (None, None)],
                                  "keyword string, codes string")
    carrying = lambda text, *tags: sentence(text, ("SANS_NEGATION",), tags)
    docs = [stay("1", "A", "2020-01-01", "2020-01-09", ["D50.9"]),
            doc("CR_1", "A", date="2020-01-02T10:00:00Z", sentences=[
                carrying("Anémie."), carrying("Anémie ?", "AVEC_HYPOTHESE"), carrying("Anémie connue ?", "AVEC_HYPOTHESE", "AVEC_ATCD"), sentence("Anémie", ())])]
    docs[1]["phrases"][0]["tagAvec"] = None
    groups = spark.createDataFrame([("1", "05M091", "label", day("2020-01-09"), dt.datetime(2024, 7, 1))], BILLING_GROUP)
    review = audit.rule_precision_review(audit.Audit(docs_frame(spark, docs + docs), groups, rules, audit.yearly_periods(2019, 2021)))
    assert collected(review) == sorted([("anémie", "D64", 6, 4, 2, 4, 4 / 6), ("anémie", "D50", 0, 0, 0, 0, None), ("fièvre", "R50", 0, 0, 0, 0, None),
                                        ("ictère", None, 0, 0, 0, 0, None), (None, None, 0, 0, 0, 0, None)], key=str)


def test_patients_who_may_fit_a_study(spark):
    coded = lambda code, ipp, *codes, start="2020-01-01": stay(code, ipp, start, "2020-01-02", codes)
    docs = [coded("1", "A", "C50.9"), coded("2", "A", "C50", start="2019-05-01"), coded("3", "B", "C50.9"), coded("4", "B", "I50.1", start="2020-02-30"),
            coded("5", "C", "C50.9"), coded("6", "D", "C50.9", start="2020-02-30"), coded("7", "E", "C50.1"), coded("8", NOBODY, "C50"), coded("9", None, "C50"), coded("10", "F", "C51")]
    free = ("SANS_NEGATION", "SANS_HYPOTHESE", "SANS_FAMILIAL")
    docs += [note(f"CR_{ipp}", ipp, "2010-01-01", "Métastases osseuses.", "Osseuses, métastases.", tags=free) for ipp in "ABC"]
    docs.append(note("CR_E", "E", "2010-01-01", "Métastases osseuses ?"))
    people = [record("A", born=2001), record("A", born=2001), record("B"), record("C", born=None), record("E"), record("C", context="2024_06")]
    found = follow_up.study_prescreening(docs_frame(spark, docs), spark.createDataFrame(people, PATIENT), "C50", '"métastases osseuses"', "I50", 18)
    assert collected(found) == [("A", day("2019-05-01"), 18, 1, False, True), ("B", day("2020-01-01"), 70, 1, True, False),
                                ("C", day("2020-01-01"), None, 1, False, False), ("E", day("2020-01-01"), 70, 0, False, False)]


def test_purge_of_patients_not_seen_since_a_day(spark, scratch):
    docs = [note("CR_1", "A", "2020-01-01"), note("CR_1", "A", "2020-01-01"), note("CR_1", "B", "2020-01-01"), stay("1", "A", "2020-01-01", "2020-01-05"),
            stay("2", "A", "2020-01-01", "2020-01-05"), note("CR_2", "B", "2019-01-01", context="2024_06"), note("CR_3", NOBODY, "2010-01-01"), note("CR_4", None, "2010-01-01"),
            note("CR_5", "C", "2020-02-30"), stay("3", "D", "2023-12-30", "2024-01-01"), note("CR_6", "E", "2023-12-31")]
    people = [record("A", ("4", "2021-01-01", "2021-01-02")), record("B", ("2", "2020-01-01", "2024-05-01")), record("C"), record("F", ("1", "2020-01-01", None), ("5", None, None))]
    billed = [(code, "05M091", None, day("2020-01-05"), dt.datetime(2024, 7, 1)) for code in ("1", "1", "2", "3", "4", "5", "6")]
    tables = docs_frame(spark, docs), spark.createDataFrame(people, PATIENT), spark.createDataFrame(billed, BILLING_GROUP)
    assert collected(retention.retention_purge(*tables, "2024-01-01", f"{scratch}/first")) == [
        ("A", day("2021-01-02"), 4, 1, 3), ("E", day("2023-12-31"), 1, 0, 0), ("F", day("2020-01-01"), 0, 1, 3)]
    left = ClinicalTables(spark, f"{scratch}/first")
    left = left.documents(), left.patients(), left.billing_groups()
    gone = [lambda r: r["ipp"] in ("A", "E", "F"), lambda r: r["ipp"] in ("A", "E", "F"), lambda r: r["code_visite"] in ("1", "4", "5")]
    for before, after, removed in zip(tables, left, gone):
        assert sorted(map(str, after.collect())) == sorted(str(r) for r in before.collect() if not removed(r))
    assert retention.retention_purge(*left, "2024-01-01", f"{scratch}/second").count() == 0
