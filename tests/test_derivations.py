"""Context tags, patient records, research extracts and coding support, against
rows written by hand and plain-Python versions."""

import datetime as dt
import hashlib
import hmac
import re
from collections import Counter, defaultdict

import pytest

from chartaudit import jobs
from chartaudit.functions.text import fold_text
from chartaudit.plans import coding_support, context_tags, patients, research
from tests.helpers import doc, docs_frame, sentence, stay

TAGGED = "id string, ipp string, offset int, sentence string, sentence_type string, tagSans array<string>"


def test_recovered_tags_follow_equal_sentences(spark, data_root):
    """Where a sentence has a clear majority among tagged ones, the estimate agrees with it."""
    rows = jobs.sentence_unnest(spark, f"{data_root}/sf0.01").where("sentence is not null").collect()
    seen, free = Counter(), Counter()
    for r in rows:
        if r["tagSans"] is not None:
            seen[r["sentence"], r["sentence_type"]] += 1
            free.update((r["sentence"], r["sentence_type"], tag) for tag in set(r["tagSans"]))
    untagged = {(r["id"], r["ipp"], r["offset"]): (r["sentence"], r["sentence_type"]) for r in rows if r["tagSans"] is None}
    found = jobs.context_tag_recovery(spark, f"{data_root}/sf0.01").collect()
    assert {(r["id"], r["ipp"], r["offset"]) for r in found} == set(untagged) and len(found) == 7 * len(untagged)
    right, total = Counter(), Counter()
    for r in found:
        assert 0 <= r["probability"] <= 1 and r["free_of"] == (r["probability"] >= 0.5)
        text = untagged[r["id"], r["ipp"], r["offset"]]
        share = free[(*text, r["tag"])] / seen[text] if seen[text] else 0.5
        if seen[text] >= 10 and max(share, 1 - share) >= 0.8:
            total[r["tag"], share > 0.5] += 1
            right[r["tag"], share > 0.5] += r["free_of"] == (share > 0.5)
    assert total and all(right[key] >= 0.9 * n for key, n in total.items())


def test_recovered_tags_of_reports_kept_out_of_learning(spark, data_root):
    found = {(r["tag"], r["free_of"]): r for r in jobs.context_tag_accuracy(spark, f"{data_root}/sf0.01").collect()}
    for tag in ("SANS_NEGATION", "SANS_HYPOTHESE", "SANS_TITLE"):
        assert found[tag, True]["recovered"] > 0.95 and found[tag, False]["recovered"] > 0.9


def test_recovered_tags_of_odd_rows(spark):
    rows = [("a", None, 0, "Pas de fièvre", "texte", None), ("b", "p", 1, "", None, None), ("c", "p", 2, None, "texte", None)]
    found = context_tags.context_tag_recovery(spark.createDataFrame(rows, TAGGED)).collect()
    assert Counter(r["id"] for r in found) == {"a": 7, "b": 7} and {r["probability"] for r in found} == {0.5}
    tagged = [(f"t{k}", "p", 0, f"Pas de {word}", "texte", ["SANS_TITLE"]) for k, word in enumerate("abcdefgh")]
    tagged += [(f"u{k}", "p", 0, f"Avec {word}", "texte", ["SANS_TITLE", "SANS_NEGATION"]) for k, word in enumerate("abcdefgh")]
    found = context_tags.context_tag_recovery(spark.createDataFrame(rows + tagged, TAGGED)).collect()
    free = {(r["id"], r["tag"]): r["free_of"] for r in found}
    assert not free["a", "SANS_NEGATION"] and free["a", "SANS_TITLE"] and not free["a", "SANS_ATCD"]
    assert context_tags.context_tag_recovery(spark.createDataFrame([], TAGGED)).count() == 0


def test_words_of_a_sentence_are_found_once(spark):
    frame = spark.createDataFrame([("Pas de fièvre 39", "texte")], "sentence string, sentence_type string")
    features = frame.select(context_tags._features().alias("features"))
    assert set(features.first()[0]) == {"pas", "de", "fievre", "0", "pas de", "de fievre", "fievre 0", "^pas", "#texte"}
    assert features._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1


def test_patient_records(spark):
    rows = [
        stay("2", "A", "2024-03-01", "2024-03-10"), stay("1", "A", "2024-03-05", "2024-03-20"), stay("1", "A", "2024-03-05", "2024-03-20"),
        stay("3", "A", "2024-02-30", "2024-03-20"), stay("4", None, "2024-03-01", "2024-03-10"), stay("5", "old", "2024-03-01", "2024-03-10", context="2024_06"),
        doc("CR_2", "A", date="2024-03-06T23:00:00.000+0000"), doc("CR_1", "A", date="2024-03-01T10:00:00Z"), doc("CR_1", "A", date="2024-03-01T10:00:00Z"),
        doc("FT_1", "A", source="Fiche tumeur", date="2024-03-20T10:00:00.000+0000"), doc("CR_anesth", "A", date="2024-01-02T10:00:00.000+0000", type_label="CR d'anesthésie"),
        doc("CR_out", "A", date="2024-01-02T10:00:00.000+0000"), doc("CR_undated", "A", date=None), doc("CR_b", "B", date=""), doc("CR_null", None),
    ]
    day = lambda text: dt.date.fromisoformat(text)
    found = {r["ipp"]: ([tuple(s) for s in r["sejours"]], r["autres_documents"]) for r in patients.patient_record_rebuild(docs_frame(spark, rows)).collect()}
    assert found == {
        "A": ([("2", day("2024-03-01"), day("2024-03-10"), ["CR_1", "CR_2", "CR_anesth"]),
               ("1", day("2024-03-05"), day("2024-03-20"), ["CR_2", "CR_anesth", "FT_1"]),
               ("3", None, day("2024-03-20"), [])], ["CR_out", "CR_undated"]),
        "B": ([], ["CR_b"]),
    }


def test_stays_meet_the_days_of_documents(spark, monkeypatch):
    """No step makes a row for each document in each stay."""
    rows = [stay(f"{i:02}", patients.PLACEHOLDER_IPP, "2024-03-01", "2024-03-20") for i in range(20)]
    rows += [doc(f"CR_{i:02}", patients.PLACEHOLDER_IPP, date="2024-03-06T10:00:00Z") for i in range(30)]
    rows += [doc("CR_00", patients.PLACEHOLDER_IPP, date=date) for date in ("2024-03-07T10:00:00Z", "2024-05-01T10:00:00Z")]
    stored, store = [], patients.materialize

    def counted(df, label):
        table = store(df, label)
        stored.append(table.count())
        return table

    monkeypatch.setattr(patients, "materialize", counted)
    record, = patients.patient_record_rebuild(docs_frame(spark, rows)).collect()
    ids = [f"CR_{i:02}" for i in range(30)]
    assert [(s["code_visite"], s["documents"]) for s in record["sejours"]] == [(f"{i:02}", ids) for i in range(20)]
    assert record["autres_documents"] == [] and max(stored) <= len(rows)


def test_every_document_stands_in_its_patients_record(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/clinical_docs.parquet")
    expected = defaultdict(set)
    for r in docs.where("context = 'current' and source in ('CR', 'Fiche tumeur') and ipp is not null").select("ipp", "id").collect():
        expected[r["ipp"]].add(r["id"])
    found = patients.patient_record_rebuild(docs).collect()
    assert len({r["ipp"] for r in found}) == len(found)
    for r in found:
        inside = {x for s in r["sejours"] for x in s["documents"]}
        assert inside | set(r["autres_documents"]) == expected[r["ipp"]] and not inside & set(r["autres_documents"])


def test_research_extract(spark):
    text = "Vu le 01/02, le 31/12/2023 et le 5/12/23, 05/12/23; ratio 120/80/10, 12/05/202, 32/01, 01/13, 1/01/02/2024, (28/02/1999)"
    rows = [doc("CR_1", "A", texte=text, date="2024-03-10T10:00:00Z"), doc("CR_2", "A", texte="", date="2024-03-01T10:00:00Z", type_label=None),
            doc("CR_1", "B", texte="x", date="2024-03-10T10:00:00Z"), doc("CR_3", None, texte="x"), doc("CR_4", "A", texte=None), doc("CR_5", "A", texte="x", date="?")]
    rows += rows[:1]
    docs = docs_frame(spark, rows)
    # A secret made up for the test.
    found = research.research_extract(docs, "made-up secret").collect()
    key = lambda message: hmac.new(b"made-up secret", message.encode(), hashlib.sha256).hexdigest()
    assert Counter((r["patient_key"], r["document_key"], r["type"]) for r in found) == {
        (key("patient|1:A"), key("document|4:CR_1|1:A"), "Consultation"): 1, (key("patient|1:A"), key("document|4:CR_2|1:A"), None): 1,
        (key("patient|1:B"), key("document|4:CR_1|1:B"), "Consultation"): 1}
    days = {r["document_key"]: r["shifted_day"] for r in found}
    shift = int(key("shift|1:A")[:15], 16) % 365 + 1
    assert days[key("document|4:CR_1|1:A")] == dt.date(2024, 3, 10) - dt.timedelta(shift)
    assert days[key("document|4:CR_2|1:A")] == dt.date(2024, 3, 1) - dt.timedelta(shift)
    assert "Vu le [DATE], le [DATE] et le 5/12/23, [DATE]; ratio 120/80/10, 12/05/202, 32/01, 01/13, 1/01/02/2024, ([DATE])" in {r["texte"] for r in found}
    assert not {r["patient_key"] for r in found} & {r["patient_key"] for r in research.research_extract(docs, "another").collect()}
    with pytest.raises(ValueError):
        research.research_extract(docs, "")


def test_keyword_suggestions_by_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = {(r["id"], r["ipp"], r["indexed_at"]): r for r in
            spark.read.parquet(f"{folder}/clinical_docs.parquet").where("context = 'current'").collect()}.values()

    def day(text):
        try:
            return dt.date.fromisoformat((text or "")[:10])
        except ValueError:
            return None

    reports = defaultdict(list)
    for r in docs:
        if r["source"] == "CR" and day(r["dateDebut"]):
            terms = {t for s in r["phrases"] or [] if s["texte"] and set(jobs.STRICT_TAGS) <= set(s["tagSans"] or [])
                     for t in re.findall(r"[^\W_]+", fold_text(s["texte"]))}
            reports[r["ipp"]].append((day(r["dateDebut"]), r["type"] and r["type"]["libelle"], terms))
    terms, categories = defaultdict(set), defaultdict(set)
    for r in docs:
        start, end = day(r["dateDebut"]), day(r["dateFin"])
        if r["source"] != "PMSI":
            continue
        code = r["id"].replace("PMSI_", "")
        categories[code] |= {c[:3] for d in r["diagnostics"] or [] if d["uri"] for c in [d["uri"].replace("cim10:", "")] if len(c) >= 3}
        for at, kind, found in reports[r["ipp"]] if r["ipp"] and start and end else []:
            early = dt.timedelta(90 if kind == "CR d'anesthésie" else 0)
            if start - early <= at <= end:
                terms[code] |= found
    terms = {code: found for code, found in terms.items() if found}
    with_term = Counter(t for found in terms.values() for t in found)
    with_category = Counter(c for code in terms for c in categories[code])
    both = Counter((c, t) for code, found in terms.items() for c in categories[code] for t in found)
    expected = {(c, t): (n, round(n / with_category[c] / (with_term[t] / len(terms)), 9)) for (c, t), n in both.items() if n >= 5}
    found = jobs.keyword_suggestion(spark, folder).collect()
    assert expected and {(r["category"], r["term"]): (r["stays"], round(r["lift"], 9)) for r in found} == expected


def test_known_keywords(spark):
    note = [sentence("Asthénie et dénutrition sévère", tags_free=jobs.STRICT_TAGS), sentence("Pas de mycose", tags_free=("SANS_ATCD",))]
    rows = [stay("1", "A", "2024-03-01", "2024-03-20", ["E43", "C5"]), doc("CR_1", "A", sentences=note)]
    rules = spark.createDataFrame([("dénutr*", "E43.1"), ("asthénie | fatigue", "R53"), ("asthénie", None)], "keyword string, codes string")
    found = coding_support.keyword_suggestion(docs_frame(spark, rows), rules, jobs.STRICT_TAGS, least_stays=1).collect()
    assert {tuple(r) for r in found} == {("E43", term, 1, 1.0, term == "denutrition") for term in ("asthenie", "et", "denutrition", "severe")}


def test_finding_severity_gain(spark):
    findings = spark.createDataFrame([
        ("1", "05M091", "k", "E43, E44"), ("1", "05M091", "k", "E43, E44"), ("1", "05M091", "other", "Z99"), ("2", "05M09T", "k", "E43"),
        ("3", None, "k", "E43"), ("4", "06M094", "k", "E43, E44")], "code_visite string, ghm_code string, keyword string, codes string")
    docs = docs_frame(spark, [stay("10", "A", "2020-03-01", "2020-03-20", ["E43", "E44"]), stay("11", "A", "2020-03-01", "2020-03-20", ["E44.1"]),
                              stay("12", "B", "2020-03-01", "2020-03-20", ["E43"]), stay("12", "C", "2020-03-01", "2020-03-20", ["E43"]),
                              stay("13", "B", "2020-03-01", "2020-03-20", ["C50"]), stay("14", "B", "2020-03-01", "2020-03-20", ["E43"])])
    groups = spark.createDataFrame([("10", "05M094"), ("10", "05M094"), ("11", "05M093"), ("12", "05M092"), ("13", "05M094"), ("14", "05M09J"), ("14", None),
                                    ("99", "05M094")], "code_visite string, ghm_code string")
    found = {tuple(r) for r in coding_support.finding_severity_gain(findings, docs, groups).collect()}
    # E44.1 also counts as its category E44.
    assert found == {("1", "05M091", "k", "E43, E44", 1, 3, 3.0, 2.0), ("1", "05M091", "other", "Z99", 1, 0, None, None),
                     ("4", "06M094", "k", "E43, E44", 4, 0, None, None)}
