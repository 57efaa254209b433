"""What changed between versions: rows written by hand, and the sample tables."""

import datetime as dt
import io
import os
import zipfile

from chartaudit.plans import changes
from chartaudit.sources.workbook import write_workbook
from tests.helpers import doc, docs_frame, sentence, stay
from tests.test_text_runs import expected_runs


def test_text_changes(spark):
    rows = [
        doc("CR_1", "A", texte="le patient va bien", context="2024_06"), doc("CR_1", "A", texte="le patient ne va pas bien"),
        doc("CR_1", None, texte="ab", context="2024_06"), doc("CR_1", None, texte="b"), doc("CR_1", None, texte="b"),
        # Only the last indexed row of a version counts, even without a text.
        doc("CR_2", "A", texte="old", context="2024_06"), doc("CR_2", "A", texte="new", indexed_at="2024-03-01 00:00:00"),
        doc("CR_2", "A", texte=None, indexed_at="2024-03-12 00:00:00"),
        doc("CR_3", "A", texte="same", context="2024_06"), doc("CR_3", "A", texte="same"), doc("CR_4", "A", texte="alone"),
    ]
    found = {tuple(r) for r in changes.text_changes(docs_frame(spark, rows)).collect()}
    assert found == {("CR_1", "A", "+", 11, 14, "ne "), ("CR_1", "A", "+", 17, 21, "pas "), ("CR_1", None, "-", 0, 1, "a")}


def test_text_changes_of_sample_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/clinical_docs.parquet")
    texts = {}
    for r in docs.select("id", "ipp", "context", "indexed_at", "texte").orderBy("indexed_at").collect():
        texts.setdefault((r["id"], r["ipp"]), {})[r["context"]] = r["texte"]
    expected = {(*key, *run) for key, both in texts.items() if both.get("2024_06") is not None and both.get("current") is not None
                for run in expected_runs(both["2024_06"], both["current"])}
    assert expected and {tuple(r) for r in changes.text_changes(docs).collect()} == expected


def _workbook(folder, name, sheets):
    path = os.path.join(folder, name)
    write_workbook(path, sheets)
    with open(path, "rb") as handle:
        return handle.read()


def _saved_later(content):
    """The same workbook packed anew: other bytes, same cells."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as new:
        for name in reversed(old.namelist()):
            new.writestr(zipfile.ZipInfo(name, (2030, 1, 1, 0, 0, 0)), old.read(name))
    return out.getvalue()


def test_workbook_diff(spark, scratch):
    expected = _workbook(scratch, "a.xlsx", [("rules", ["keyword", "codes", "note", "gone"], [["a", "1", None, "x"], ["b", "2 ", "n", None], ["c", "3", None, None]]),
                                             ("lost", ["k"], [["v"]]), ("twice", ["k", "k"], [["v", "w"]])])
    output = _workbook(scratch, "b.xlsx", [("more", ["k"], []), ("twice", ["k", "k"], [["v", "changed"]]),
                                           ("rules", ["codes", "keyword", "note", "New"], [["1", "a", None], ["2", "b", None], ["3", "c"], ["4", None, "n"]])])
    now = dt.datetime(2024, 1, 1)
    later = now + dt.timedelta(1)
    files = spark.createDataFrame([("a", now, expected), ("again", now, _saved_later(expected)), ("b", now, b"not a workbook"), ("b", later, output)],
                                  "path string, modified timestamp, content binary")
    found = {tuple(r) for r in changes.workbook_diff(files, [("a", "b"), ("a", "again"), ("a", "none"), ("a", "b")]).collect()}
    assert found == {
        ("a", "none", "file", None, None, None, None, None),
        ("a", "b", "sheet", "lost", None, None, None, None),
        ("a", "b", "column", "rules", "gone", None, "gone", None),
        ("a", "b", "column", "rules", "New", None, None, "New"),
        ("a", "b", "cell", "rules", "codes", 3, "2 ", "2"),
        ("a", "b", "cell", "rules", "note", 3, "n", None),
        ("a", "b", "cell", "rules", "codes", 5, None, "4"),
        ("a", "b", "cell", "rules", "note", 5, None, "n"),
    }


def test_audit_run_changes(spark):
    note = [sentence("Dénutrition sévère")]
    rows = [
        stay("1", "A", "2024-03-01", "2024-03-20", ["C50"], indexed_at="2024-04-01 00:00:00"),
        # The code was added between the two runs.
        stay("2", "B", "2024-03-01", "2024-03-20", ["C50"], indexed_at="2024-04-01 00:00:00", context="2024_06"),
        stay("2", "B", "2024-03-01", "2024-03-20", ["C50", "E43"], indexed_at="2024-08-01 00:00:00"),
        doc("CR_open", "A", sentences=note, indexed_at="2024-04-01 00:00:00"), doc("CR_open", "A", sentences=note, indexed_at="2024-04-01 00:00:00"),
        doc("CR_late", "A", sentences=note, indexed_at="2024-09-01 00:00:00"), doc("CR_after", "A", sentences=note, indexed_at="2025-02-01 00:00:00"),
        doc("CR_coded", "B", sentences=note, indexed_at="2024-04-01 00:00:00"),
        # The sentence was struck out between the two runs; on a tie the current version counts.
        doc("CR_struck", "A", sentences=note, indexed_at="2024-04-01 00:00:00", context="2024_06"),
        doc("CR_struck", "A", sentences=[sentence("RAS")], indexed_at="2024-08-01 00:00:00"),
        doc("CR_tie", "A", sentences=note, indexed_at="2024-04-01 00:00:00", context="2024_06"),
        doc("CR_tie", "A", sentences=[sentence("RAS")], indexed_at="2024-04-01 00:00:00"),
    ]
    docs = docs_frame(spark, rows)
    rules = spark.createDataFrame([("dénutrition", "E43, E44"), ("dénutrition", "E43, E44"), ("ras", None)], "keyword string, codes string")
    run = lambda a, b: {(r["id"], r["code_visite"], r["status"]) for r in changes.audit_run_changes(
        docs, rules, a, b, "2024-01-01", "2024-12-31", ["SANS_NEGATION"]).collect()}
    early, late = dt.datetime(2024, 7, 1), dt.datetime(2025, 1, 1)
    assert run(early, late) == {("CR_open", "1", "open"), ("CR_late", "1", "new"), ("CR_coded", "2", "closed"), ("CR_struck", "1", "closed")}
    assert run(late, late) == {("CR_open", "1", "open"), ("CR_late", "1", "open")}


def test_audit_run_changes_gathers_no_findings(spark):
    note = [sentence("Dénutrition sévère"), sentence("Dénutrition connue")]
    rows = [
        stay("1", "A", "2024-03-01", "2024-03-10", ["C50"], indexed_at="2024-04-01 00:00:00"),
        stay("2", "A", "2024-03-08", "2024-03-20", ["C50"], indexed_at="2024-04-01 00:00:00"),
        doc("CR_both", "A", sentences=note, date="2024-03-09T10:00:00Z", type_label=None, indexed_at="2024-04-01 00:00:00"),
        # The report's day was corrected between the two runs.
        doc("CR_moved", "A", sentences=note[:1], date="2024-03-02T10:00:00Z", indexed_at="2024-04-01 00:00:00", context="2024_06"),
        doc("CR_moved", "A", sentences=note[:1], date="2024-03-15T10:00:00Z", indexed_at="2024-08-01 00:00:00"),
    ]
    rules = spark.createDataFrame([("dénutrition", "E43")], "keyword string, codes string")
    found = changes.audit_run_changes(docs_frame(spark, rows), rules, dt.datetime(2024, 7, 1), dt.datetime(2025, 1, 1),
                                      "2024-01-01", "2024-12-31", ["SANS_NEGATION"])
    assert sorted((r["id"], r["sentence"], r["code_visite"], r["status"]) for r in found.collect()) == [
        ("CR_both", "Dénutrition connue", "1", "open"), ("CR_both", "Dénutrition connue", "2", "open"),
        ("CR_both", "Dénutrition sévère", "1", "open"), ("CR_both", "Dénutrition sévère", "2", "open"),
        ("CR_moved", "Dénutrition sévère", "1", "closed"), ("CR_moved", "Dénutrition sévère", "2", "new")]
    # A sentence is a finding in each of its stays; such rows are too many to be grouped.
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    grouped = [line for line in plan if "Aggregate [" in line]
    assert grouped and not any("sentence" in line for line in grouped)
