import random

import pytest
import regex
from pyspark.sql import functions as F

from chartaudit.functions import codes as C
from chartaudit.functions.dates import day_as_written, utc_day
from chartaudit.functions.text import fold_text, tokens


def python_tokens(text):
    return regex.findall(r"[\p{L}\p{N}]+", fold_text(text))


def test_tokens_match_python_model(spark):
    rng = random.Random(7)
    alphabet = list("abcxyzÉéèêëàâîïôöùûüçœŒæÆ'’-.,;: 0123456789 ²µ") + ["\n"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(300)]
    texts += ["L’anémie Œdème sévère", "NEUTROPÉNIE FÉBRILE", "l'œuf", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["tok"] for r in df.select(tokens("t").alias("tok")).collect()]
    assert got == [python_tokens(t) for t in texts]


def test_tokens_null_text(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(tokens("t").alias("tok")).first()["tok"] is None


def fold_rows(spark, actes, diags):
    schema = "actes array<struct<uri:string>>, diagnostics array<struct<uri:string,type:string>>"
    rows = [([{"uri": f"ccam:{a}"} for a in actes] if actes is not None else None,
             [{"uri": f"cim10:{d}", "type": "associe"} for d in diags] if diags is not None else None)]
    df = spark.createDataFrame(rows, schema)
    return df.select(C.fold_procedures("actes").alias("a"), C.fold_diagnoses("diagnostics").alias("d"),
                     C.diagnosis_code_array("diagnostics").alias("da"),
                     C.procedure_code_array("actes").alias("pa")).first()


@pytest.mark.parametrize("actes,diags,a,d", [
    (["123", "124"], ["456", "456"], ",123,124", ",456,456"),
    (["AB1", "AB", "C"], ["789", "567"], ",AB1,C", ",789,789,567,567"),
    ([], ["E11.1", "E11.9"], "", ",E11.1,E11,E11.9,E11"),
    (None, None, "", ""),
])
def test_code_folds(spark, actes, diags, a, d):
    row = fold_rows(spark, actes, diags)
    assert row["a"] == a and row["d"] == d


def test_exact_code_arrays(spark):
    row = fold_rows(spark, ["AB1", "AB", "C", "AB"], ["E11.1", "E11.9", "C5"])
    assert row["pa"] == ["AB1", "AB", "C"]
    assert row["da"] == ["E11.1", "E11", "E11.9", "C5"]
    empty = fold_rows(spark, None, None)
    assert empty["pa"] == [] and empty["da"] == []


def test_scalar_code_functions(spark):
    df = spark.createDataFrame([("PMSI_1", "04M052", "ccam:ccam:X"), ("PMSI_PMSI_2", "", None),
                                ("3", None, "Z")], "id string, ghm string, u string")
    rows = df.select(C.strip_namespace("id", "PMSI_").alias("id"), C.severity("ghm").alias("sev"),
                     C.strip_namespace("u", "ccam:").alias("u"), C.code_category("u").alias("cat")).collect()
    assert [r["id"] for r in rows] == ["1", "2", "3"]
    assert [r["sev"] for r in rows] == ["2", None, None]
    assert [r["u"] for r in rows] == ["X", None, "Z"]


@pytest.mark.parametrize("stay_codes,rule_codes,expected", [
    (",D61.1,D61", "D61", True),
    (",D61.1,D61", "D61.9", False),
    (",D61.1,D61", "X00, D61.1", True),
    (None, "D61", False),
    (",d61.1", "D61.1", False),
    (",D61.1,D61", "D61.1,", True),
])
def test_codes_overlap(spark, stay_codes, rule_codes, expected):
    df = spark.createDataFrame([(stay_codes, rule_codes)], "s string, r string")
    got = df.select(C.codes_overlap("s", C.code_list("r")).alias("x")).first()["x"]
    assert got is expected


def test_dates(spark):
    values = ["2023-01-01T00:00:00Z", "2021-03-01T00:30:00+0200", "2021-02-30T00:00:00Z", "01/02/2021", "", None,
              "2023-08-23T10:00:00.000+0000"]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    rows = df.select(day_as_written("d").cast("string").alias("w"), utc_day("d").cast("string").alias("u")).collect()
    assert [r["w"] for r in rows] == ["2023-01-01", "2021-03-01", None, None, None, None, "2023-08-23"]
    assert [r["u"] for r in rows] == ["2023-01-01", "2021-02-28", None, None, None, None, "2023-08-23"]


def test_code_list_trims_and_drops_empty(spark):
    df = spark.createDataFrame([(" E44.0, E44,",), (None,), ("I89.0;I97.2",)], "c string")
    assert [r["l"] for r in df.select(C.code_list("c").alias("l")).collect()] == [
        ["E44.0", "E44"], [], ["I89.0;I97.2"]]
