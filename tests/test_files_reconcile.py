import datetime as dt
import os
import random

from pyspark.sql import functions as F

from chartaudit.operators.textdiff import lcs_length
from chartaudit.plans.reconcile import cell_diff, dataset_diff, schema_diff
from chartaudit.sources.files import rule_workbook_rows, stay_csv_rows, text_files
from chartaudit.sources.schemas import SOURCE_FILE
from chartaudit.sources.workbook import read_sheet, write_workbook


def lcs_reference(a, b):
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, other in enumerate(b):
            cur.append(prev[j] + 1 if ch == other else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def test_lcs_matches_dynamic_programming():
    rng = random.Random(2)
    for _ in range(400):
        a = "".join(rng.choice("abcé ") for _ in range(rng.randint(0, 40)))
        b = "".join(rng.choice("abcé ") for _ in range(rng.randint(0, 40)))
        assert lcs_length(a, b) == lcs_reference(a, b)
    long_a = "x" * 5000 + "middle" + "y" * 5000
    assert lcs_length(long_a, "x" * 5000 + "y" * 5000) == 10000


def files_frame(spark, entries):
    rows = [(p, dt.datetime(2025, 1, 1), len(c), bytearray(c)) for p, c in entries]
    return spark.createDataFrame(rows, SOURCE_FILE)


def test_workbook_round_trip_and_rule_rows(spark, scratch):
    path = os.path.join(scratch, "rules.xlsx")
    # Made-up rule sheet: columns out of order, an empty row, a second sheet.
    write_workbook(path, [("Règles", ["codes", "keyword", "autre"],
                           [[" D61.1, D61", "aplasie ", None], [None, None, None], ["E44", "dénutrition~1", "x"]]),
                          ("Notes", ["mise à jour"], [["juillet"]])])
    content = open(path, "rb").read()
    assert read_sheet(content)[0] == (1, {0: "codes", 1: "keyword", 2: "autre"})
    assert read_sheet(content, "Absent") is None
    files = files_frame(spark, [("runs/a/keywords.xlsx", content), ("notes.txt", b"x")])
    rows = [tuple(r) for r in rule_workbook_rows(files).orderBy("row_number").collect()]
    assert rows == [("runs/a/keywords.xlsx", "Règles", 2, "aplasie ", " D61.1, D61", None),
                    ("runs/a/keywords.xlsx", "Règles", 4, "dénutrition~1", "E44", None)]
    assert rule_workbook_rows(files, "Notes").count() == 1
    assert rule_workbook_rows(files, "Absent").count() == 0


def test_csv_and_text_files(spark):
    files = files_frame(spark, [
        ("a/sejours.csv", "patient_ipp;code_visite;diagcodes\nP1;S1;,D61\n\nP2;S2;\n".encode()),
        ("b/notes_latin1.txt", "Conclusion\xa0: revue".encode("latin-1")),
        ("b/bad.txt", b"ok \xff end"),  # bytes corrupted on purpose for the test
        ("b/empty.txt", b""),
    ])
    rows = [tuple(r) for r in stay_csv_rows(files).orderBy("line").collect()]
    assert rows == [("a/sejours.csv", 2, "P1", "S1", None, None, ",D61", None, None),
                    ("a/sejours.csv", 4, "P2", "S2", None, None, "", None, None)]
    texts = {r["path"]: (r["encoding"], r["text"], r["chars"]) for r in text_files(files).collect()}
    assert texts["b/notes_latin1.txt"] == ("Latin-1", "Conclusion\xa0: revue", 18)
    assert texts["b/bad.txt"] == ("UTF-8", "ok � end", 8)
    assert texts["b/empty.txt"] == ("UTF-8", "", 0)


def test_folder_comparison(spark):
    files = files_frame(spark, [
        ("referentiels/x/t.csv", b"a;b;c\n1;2;3\n4;5;6\n"),
        ("output/x/t.csv", b"a;b;d\n1;9;3\n"),
        ("referentiels/n/t.txt", b"abcdefghij"),
        ("output/n/t.txt", b"abcdefghiX"),
        ("referentiels/n/missing.txt", b"zz"),
        ("output/extra.txt", b"zz"),
    ])
    assert sorted(tuple(r) for r in schema_diff(files).collect()) == [("x/t.csv", "c", "expected"),
                                                                      ("x/t.csv", "d", "output")]
    status = {r["path"]: tuple(r)[1:] for r in dataset_diff(files, 10.0).collect()}
    assert status["x/t.csv"] == ("different", 3, 2, None)
    assert status["n/t.txt"] == ("different", None, None, 20.0)
    assert status["n/missing.txt"][0] == "missing"
    assert "extra.txt" not in status


def test_cell_diff(spark):
    left = spark.createDataFrame([("d1", "a", "x", 1), ("d2", None, "y", 2), ("d3", "c", None, 3)],
                                 "id string, ipp string, t string, n int")
    right = spark.createDataFrame([("d1", "a", "x", 5), ("d2", None, "z", 2), ("d4", "e", None, None)],
                                  "id string, ipp string, t string, n int")
    got = sorted((r["id"], r["column"], r["left_value"], r["right_value"])
                 for r in cell_diff(left, right, ignore=()).collect())
    assert got == [("d1", "n", "1", "5"), ("d2", "t", '"y"', '"z"'), ("d3", "n", "3", None)]
