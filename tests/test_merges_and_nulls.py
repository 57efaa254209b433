"""Merged tables, exports and comparisons, against rows worked out by hand."""

import datetime as dt
import os

from pyspark.sql import functions as F

from chartaudit.operators.similarity import near_duplicates
from chartaudit.plans import ingest
from chartaudit.plans.analytics import near_duplicate_reports
from chartaudit.plans.reconcile import dataset_diff, text_diff
from chartaudit.plans.search import nested_match
from tests.helpers import doc, docs_frame, sentence, stay


def test_version_merge_covers_every_version_and_ignores_unfinished_ones(spark, scratch):
    docs = docs_frame(spark, [
        doc("A", "P1", context="2023_01", indexed_at="2024-01-05 00:00:00"),
        doc("A", "P1", context="current", indexed_at="2024-01-03 00:00:00"),
        doc("B", None, context="2024_06", indexed_at="2024-01-01 00:00:00"),
        doc("B", None, context="current", indexed_at="2024-01-01 00:00:00"),
        doc("C", "P2", context="2023_01", indexed_at="2024-01-01 00:00:00")])
    expected = {("A", "P1", "2023_01", 2), ("B", None, "current", 2), ("C", "P2", "2023_01", 1)}
    read = lambda df: {(r["id"], r["ipp"], r["context"], r["versions"]) for r in df.collect()}
    target = os.path.join(scratch, "latest")
    assert read(ingest.document_version_merge(docs, target)) == expected
    os.makedirs(f"{target}/v000099/_key_hash=1")  # as an interrupted write leaves it
    assert read(ingest.document_version_merge(docs, target)) == expected
    assert ingest.current_version(spark, target).count() == 3


def test_a_small_batch_rewrites_only_its_parts_until_the_table_outgrows_them(spark, scratch):
    target = os.path.join(scratch, "latest")

    def merge(ids, version):
        batch = spark.createDataFrame([(i, version) for i in ids], "id int, version int")
        table = ingest.merge_latest(batch, target, ["id"], F.col("version"), F.col("version"), bucket_rows=10)
        return {r["id"]: r["version"] for r in table.collect()}

    def written(number):
        (dealt,) = [d for d in os.listdir(f"{target}/v{number:06d}") if d.startswith("_buckets=")]
        return dealt, len([d for d in os.listdir(f"{target}/v{number:06d}/{dealt}")])

    expected = dict.fromkeys(range(500), 1)
    assert merge(range(500), 1) == expected
    assert written(1) == ("_buckets=64", 64)
    assert merge([7], 2) == expected | {7: 2}
    assert written(2) == ("_buckets=64", 1)
    assert merge([7], 1) == expected | {7: 2}
    everything = expected | {7: 2} | dict.fromkeys(range(500, 3000), 3)
    assert merge(range(500, 3000), 3) == everything
    assert written(4)[0] == "_buckets=512"
    assert merge([], 4) == everything
    assert merge([8, 9], 5) == everything | {8: 5, 9: 5}
    assert written(5)[1] <= 2


def test_stay_table_keeps_the_latest_row_of_each_stay(spark, scratch):
    docs = docs_frame(spark, [
        stay("S1", "P1", "2024-01-01", "2024-01-05", diagnoses=["C50.9"], context="2024_06", indexed_at="2024-02-01 00:00:00"),
        stay("S1", "P1", "2024-01-01", "2024-01-06", diagnoses=["C50.9"], indexed_at="2024-03-01 00:00:00"),
        stay("S2", "P2", "2024-01-01", "2024-01-02", context="2024_06", indexed_at="2024-02-01 00:00:00")])
    table = ingest.stay_table_upsert(docs, os.path.join(scratch, "stays"))
    assert {(r["code_visite"], str(r["sortie"])[:10], r["versions"]) for r in table.collect()} == {
        ("S1", "2024-01-06", 2), ("S2", "2024-01-02", 1)}


def test_nested_match_reads_tumour_records_and_needs_one_sentence_for_all(spark):
    docs = docs_frame(spark, [
        doc("FT_1", "P1", source="Fiche tumeur", sentences=[sentence("Aplasie notée.")]),
        doc("CR_1", "P1", sentences=[sentence("Aplasie.", tags_free=()), sentence("Rien.")])])
    found = nested_match(docs, ["aplasie"], sources=None, tag_free_of=["SANS_NEGATION"]).collect()
    assert [(r["id"], r["sentences"]) for r in found] == [("FT_1", 1)]


def test_null_patients_are_equal_to_each_other(spark):
    text = " ".join(f"mot{i}" for i in range(60))
    docs = docs_frame(spark, [doc("A", None, texte=text), doc("B", None, texte=text + " fin")])
    pairs = near_duplicate_reports(docs).collect()
    assert [(r["id_a"], r["id_b"]) for r in pairs] == [("A", "B")]
    both = docs_frame(spark, [doc("A", None, texte="abc"), doc("A", None, texte="abcd", context="2024_06")])
    assert [(r["id"], r["deleted"], r["inserted"]) for r in text_diff(both).collect()] == [("A", 1, 0)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_of_copied_texts_equal_all_pairs(spark):
    words = [f"mot{i}" for i in range(60)]
    texts = [words, words, words, words + ["fin"], words[:-1], words[:-1], words[:30], ["court"], ["court", "court"], ["autre"]]
    docs = docs_frame(spark, [doc(f"D{9 - i}", None if i % 2 else "P", texte=" ".join(t)) for i, t in enumerate(texts)])
    sets = {(f"D{9 - i}", None if i % 2 else "P"): {tuple(t[k:k + 5]) for k in range(len(t) - 4)} or set(t) for i, t in enumerate(texts)}
    expected = {(*a, *b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a in sets for b in sets if a[0] < b[0]}
    found = near_duplicates(docs).collect()
    assert {tuple(r)[:4]: r["similarity"] for r in found} == {pair: s for pair, s in expected.items() if s >= 0.8}
    assert len(found) == len({tuple(r)[:4] for r in found})


def test_line_ends_and_blank_lines_do_not_count_as_differences(spark):
    files = [("referentiels/a.csv", b"x;y\r\n1;2\r\n3;4\r\n"), ("output/a.csv", b"x;y\n1;2\n\n3;4\n"),
             ("referentiels/b.csv", b"x;y\r\n1;2\r\n"), ("output/b.csv", b"x;y\r\n1;9\r\n")]
    frame = spark.createDataFrame([(p, dt.datetime(2024, 1, 1), len(c), bytearray(c)) for p, c in files],
                                  "path string, modified timestamp, length long, content binary")
    found = {r["path"]: (r["status"], r["differing_cells"]) for r in dataset_diff(frame).select(
        "path", "status", F.col("differing_cells")).collect()}
    assert found == {"a.csv": ("equal", 0), "b.csv": ("different", 1)}
