"""The search job on real tables against a brute-force reading of every
sentence with the plain-Python keyword model."""

import os

import duckdb

from chartaudit import jobs
from tests.test_rules_matching import model_match


def test_keyword_join_equals_brute_force(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    docs = f"read_parquet('{sf}/clinical_docs.parquet')"
    keywords = [r[0] for r in con.execute(
        f"SELECT DISTINCT keyword FROM read_parquet('{sf}/keyword_rules.parquet') WHERE keyword IS NOT NULL"
    ).fetchall()]
    sentences = con.execute(f"""
        WITH d AS (SELECT DISTINCT ON (context, id, ipp, indexed_at) * FROM {docs} WHERE context = 'current')
        SELECT id, ipp, CAST(o AS INTEGER), phrases[o + 1].texte
        FROM (SELECT id, ipp, phrases, unnest(range(len(phrases))) AS o FROM d WHERE len(phrases) > 0)
    """).fetchall()
    expected = {(k, i, p, o) for k in keywords for i, p, o, text in sentences if model_match(k, text)}
    got = {tuple(r) for r in jobs.keyword_join(spark, sf).collect()}
    assert got == expected
    assert len(expected) > 100


def test_keyword_limit_and_hit_order_on_real_hits(spark, data_root):
    from chartaudit.plans.search import hit_order, keyword_limit
    from chartaudit.plans.search import search_sentences
    from chartaudit.sources.tables import ClinicalTables

    t = ClinicalTables(spark, os.path.join(data_root, "sf0.001"))
    hits = search_sentences(t.documents(), t.rules())
    rows = [(r["keyword"], r["id"], r["ipp"], r["offset"], r["patient_ipp"], r["dateDebut"]) for r in hits.collect()]
    kept = {(r["keyword"], r["id"], r["ipp"], r["offset"]) for r in keyword_limit(hits, 2).collect()}
    first_ids = {}
    for k, i, *_ in rows:
        first_ids.setdefault(k, set()).add(i)
    first_ids = {k: sorted(v)[:2] for k, v in first_ids.items()}
    assert kept == {(k, i, p, o) for k, i, p, o, *_ in rows if i in first_ids[k]}

    ordered = [(r["patient_ipp"], r["keyword"], r["dateDebut"], r["id"], r["offset"])
               for r in hit_order(hits).orderBy("position").collect()]
    key = lambda r: tuple((v is not None, v) for v in r)  # nulls first
    assert ordered == sorted([(p, k, d, i, o) for k, i, _, o, p, d in rows], key=key)


def test_approx_patients_within_tolerance(spark, data_root):
    from pyspark.sql import functions as F

    from chartaudit.plans.search import approx_patients_per_keyword, matches_over_all_sources
    from chartaudit.sources.tables import ClinicalTables

    t = ClinicalTables(spark, os.path.join(data_root, "sf0.01"))
    matches = matches_over_all_sources(t.documents(), t.rules())
    exact = {r["keyword"]: r["n"] for r in
             matches.groupBy("keyword").agg(F.count_distinct("ipp").alias("n")).collect()}
    approx = {r["keyword"]: r["patients"] for r in approx_patients_per_keyword(matches).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(0.05 * n, 10)
