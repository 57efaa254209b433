"""Jobs against their DuckDB reference SQL on the sf0.01 tables."""

import datetime as dt
import os

import duckdb
import pytest

from chartaudit import jobs

TABLES = ("clinical_docs", "patient_records", "billing_groups", "keyword_rules", "source_files")

CASES = {
    "stay_groups": jobs.STAY_GROUPS_SQL,
    "stay_group_conflicts": jobs.STAY_GROUP_CONFLICTS_SQL,
    "code_frequency": jobs.CODE_FREQUENCY_SQL,
    "type_id_filter": jobs.TYPE_ID_FILTER_SQL,
    "late_arrivals": jobs.LATE_ARRIVALS_SQL,
    "sentence_unnest": jobs.SENTENCE_UNNEST_SQL,
    "free_of_tags": jobs.FREE_OF_TAGS_SQL,
    "with_tags": jobs.WITH_TAGS_SQL,
    "date_format_audit": jobs.DATE_FORMAT_AUDIT_SQL,
    "duplicate_documents": jobs.DUPLICATE_DOCUMENTS_SQL,
    "cohort_filter": jobs.COHORT_FILTER_SQL,
    "group_severity_profile": jobs.GROUP_SEVERITY_PROFILE_SQL,
    "overlapping_stays": jobs.OVERLAPPING_STAYS_SQL,
    "patient_timeline": jobs.PATIENT_TIMELINE_SQL,
    "stay_document_coverage": jobs.STAY_DOCUMENT_COVERAGE_SQL,
    "stay_episode_chains": jobs.STAY_EPISODE_CHAINS_SQL,
    "orphan_reports": jobs.ORPHAN_REPORTS_SQL,
}


def _norm(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, name):
    sf = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    df = getattr(jobs, name)(spark, sf)
    expected = con.execute(CASES[name]).fetchall()
    got = [tuple(r) for r in df.collect()]
    assert _rows(got) == _rows(expected)


def test_stay_length_quantiles_rank_error(spark, data_root):
    import math

    sf = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    lengths = {}
    for group, days in con.execute(f"""
        WITH s AS ({jobs._CURRENT_STAYS_SQL})
        SELECT g.ghm_code, min(date_diff('day', s.entreele, s.sortie))
        FROM s JOIN (SELECT DISTINCT code_visite, ghm_code FROM billing_groups) g USING (code_visite)
        GROUP BY g.ghm_code, s.code_visite""").fetchall():
        lengths.setdefault(group, []).append(days)
    got = {r["ghm_code"]: r for r in jobs.stay_length_quantiles(spark, sf).collect()}
    assert got.keys() == lengths.keys()
    for group, values in lengths.items():
        values.sort()
        n = len(values)
        assert got[group]["stays"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[group][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
