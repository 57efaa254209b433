"""Passwords of any form. All values are made up."""

import random

from pyspark.sql import functions as F

from chartaudit.llm import secret_scan

SCHEMA = "doc_id long, text string, source string"


def test_passwords_without_digits_with_symbols_and_short_ones(spark):
    draw = random.Random(8)
    key = lambda: "".join(draw.choice("0123456789abcdef") for _ in range(40))
    rows = [(k, f'token = "{key()}" then call 5551234567 or commit {key()}', "src") for k in range(60)]
    asked = {100: ('é password = "', "correcthorsebattery", '" and on'), 101: ("password: '", "S3cr3t!pass", "'"),
             102: ("db_password1=", "a7!", " a7!b stays"), 103: ('{"pwd": "', "blue Horse 7", '"}'), 104: ("PASSWORD = ", "S3cr3t!pass", "")}
    rows += [(k, "".join(parts), "src") for k, parts in asked.items()]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {(r["doc_id"], r["start"], r["length"]) for r in secret_scan.scan(docs).where("doc_id >= 100").collect()}
    assert found == {(k, len(before), len(value)) for k, (before, value, _) in asked.items()}
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact(docs).where(F.col("doc_id") >= 100).collect()}
    assert clean == {k: f"{before}[secret]{after}" for k, (before, _, after) in asked.items()}


def test_undecided_findings_of_a_uniform_table_are_kept(spark):
    rows = [(1, "use 9fK2mQ7xT4vB1z here", "src"), (2, 'password = "correcthorsebattery"', "src"), (3, "nothing", "src")]
    for docs in (spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([*rows, (4, "call 5551234567", "src")], SCHEMA)):
        found = {r["doc_id"]: r["probability"] for r in secret_scan.scan(docs).collect()}
        assert found == {1: secret_scan.UNDECIDED, 2: secret_scan.UNDECIDED}
