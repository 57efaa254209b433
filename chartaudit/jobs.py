"""Runnable jobs: one function per report, each taking a SparkSession and
the folder holding the clinical tables, with the defaults below.

These are the entry points a scheduler (or ``python -m chartaudit``) calls;
each reads the tables with their declared schemas, runs one plan and
returns its DataFrame. Jobs that must store a table write it under the
session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartaudit.operators import documents as D
from chartaudit.operators import rules as R
from chartaudit.operators import sentences as S
from chartaudit.operators import stays as ST
from chartaudit.plans import audit as A
from chartaudit.plans import search as Q
from chartaudit.session import materialize, work_dir
from chartaudit.sources.tables import CURRENT, ClinicalTables, version

#: Default audit period, required tags and document viewer address.
AUDIT_START, AUDIT_END = "2024-01-01", "2024-12-31"
AUDIT_TAGS = ("SANS_NEGATION",)
VIEWER_URL = "https://dossier.example/document/"
#: Years covered by the multi-period audit.
FIRST_YEAR, LAST_YEAR = 2019, 2024
#: Patients last seen before this day are purged.
PURGE_BEFORE = "2024-01-01"
ALL_YEARS = (f"{FIRST_YEAR}-01-01", f"{LAST_YEAR}-12-31")


def _audit(spark: SparkSession, data_dir: str, rules: DataFrame | None = None) -> A.Audit:
    t = ClinicalTables(spark, data_dir)
    return A.Audit(t.documents(), t.billing_groups(), rules if rules is not None else t.rules(),
                   [(AUDIT_START, AUDIT_END)], AUDIT_TAGS)


# ------------------------------------------------------------------ stays

def extract_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """All current billing stays flattened to six columns."""
    return ST.extract_stays(version(ClinicalTables(spark, data_dir).documents()))


def eligible_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays of the default audit period that the audit considers."""
    docs = version(ClinicalTables(spark, data_dir).documents())
    return ST.eligible_stays(docs, AUDIT_START, AUDIT_END)


def stay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing group and severity of stays discharged in the audit period."""
    return ST.stay_groups(ClinicalTables(spark, data_dir).billing_groups(), AUDIT_START, AUDIT_END)


def stay_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact diagnosis and procedure code arrays of current stays."""
    return ST.stay_code_lists(version(ClinicalTables(spark, data_dir).documents()))


# ----------------------------------------------------------------- search

def sentence_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sentence of every current document."""
    return S.sentence_unnest(version(ClinicalTables(spark, data_dir).documents()))


def with_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences carrying the negation context tag (AVEC_NEGATION)."""
    rows = sentence_unnest(spark, data_dir)
    return S.with_tags(rows, ["AVEC_NEGATION"]).select("id", "ipp", "offset", "sentence")


def free_of_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences neither negated nor hypothetical."""
    rows = sentence_unnest(spark, data_dir)
    return S.free_of_tags(rows, ["SANS_NEGATION", "SANS_HYPOTHESE"]).select(
        "id", "ipp", "offset", "sentence")


def rule_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule keywords expanded to OR-branches of clauses."""
    return R.rule_clauses(ClinicalTables(spark, data_dir).rules())


def keyword_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule keyword against every current sentence, all sources."""
    t = ClinicalTables(spark, data_dir)
    return Q.matches_over_all_sources(t.documents(), t.rules()).select("keyword", "id", "ipp", "offset")


def _keywords_where(spark: SparkSession, data_dir: str, predicate) -> DataFrame:
    t = ClinicalTables(spark, data_dir)
    kw = t.rules().select("keyword").where(F.col("keyword").isNotNull()).distinct()
    return Q.matches_over_all_sources(t.documents(), kw.where(predicate))


_PLAIN = r"^[^\"*~|+\-()]*$"


def match_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences matching the rule keywords made of plain words only."""
    return _keywords_where(spark, data_dir, F.col("keyword").rlike(_PLAIN))


def match_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences matching the keywords with |, + or a negated term."""
    return _keywords_where(spark, data_dir, F.col("keyword").rlike(r"\||\+|(^|\s)-"))


def match_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences matching the keywords that are one quoted phrase."""
    return _keywords_where(spark, data_dir, F.trim("keyword").rlike(r'^"[^"~]*"$'))


def match_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences matching the keywords of the form "words"~N."""
    return _keywords_where(spark, data_dir, F.trim("keyword").rlike(r'^"[^"]*"~\d+$'))


def match_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences matching the keywords ending with *."""
    return _keywords_where(spark, data_dir, F.trim("keyword").rlike(r"\*$"))


def match_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences matching the keywords ending with ~N (not a phrase)."""
    return _keywords_where(spark, data_dir, F.trim("keyword").rlike(r'^[^"]*~\d+$'))


def search_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current report sentences matching every rule keyword (search defaults:
    sources CR, no cohort, no tags)."""
    t = ClinicalTables(spark, data_dir)
    hits = Q.search_sentences(t.documents(), t.rules())
    return Q.search_result(hits)


def _plain_search(spark: SparkSession, data_dir: str, **search) -> DataFrame:
    t = ClinicalTables(spark, data_dir)
    return Q.search_sentences(t.documents(), t.rules(), **search)


def hit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching report count per rule keyword, zeros included."""
    t = ClinicalTables(spark, data_dir)
    return Q.hit_count(t.documents(), t.rules())


def nested_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of every source in which one sentence matches a rule keyword
    (tag conditions are parameters of the plan)."""
    t = ClinicalTables(spark, data_dir)
    return Q.nested_match(t.documents(), t.rules(), sources=None)


def top_sentences_per_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three matching sentences per keyword and report."""
    return Q.top_sentences_per_doc(_plain_search(spark, data_dir), 3)


def keyword_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits of at most 1,000,000 reports per keyword."""
    hits = _plain_search(spark, data_dir)
    return Q.keyword_limit(hits, 1_000_000).select("keyword", "id", "ipp", "offset")


def hit_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hits numbered in reading order."""
    return Q.hit_order(_plain_search(spark, data_dir))


def hit_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """All hits and affirmed hits, stacked with their search label."""
    t = ClinicalTables(spark, data_dir)
    docs, rules = t.documents(), t.rules()
    hits = materialize(Q.search_sentences(docs, rules), "all-hits")
    return Q.hit_union([("all", hits), ("affirmed", S.free_of_tags(hits, ["SANS_NEGATION"]))])


def approx_patients_per_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per keyword over all current sentences."""
    t = ClinicalTables(spark, data_dir)
    return Q.approx_patients_per_keyword(Q.matches_over_all_sources(t.documents(), t.rules()))


def monthly_mention_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients per keyword and month with an affirmed, certain mention."""
    hits = _plain_search(spark, data_dir, tag_free_of=["SANS_NEGATION", "SANS_HYPOTHESE"])
    return Q.monthly_mention_trend(hits)


# ------------------------------------------------------------------ audit

def coding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-code findings of the default period, written and read back."""
    findings = _audit(spark, data_dir).findings(VIEWER_URL)
    return A.write_findings(findings, work_dir(spark, "coding_audit") + "/findings")


def stay_sentence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits placed in the eligible stays of the default period."""
    return A.stay_sentence_pairs(_audit(spark, data_dir))


def multi_period_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of every calendar year of the data, stacked."""
    t = ClinicalTables(spark, data_dir)
    return A.multi_period_audit(t.documents(), t.billing_groups(), t.rules(), FIRST_YEAR, LAST_YEAR,
                                AUDIT_TAGS, VIEWER_URL)


def finding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the findings of the default period concentrate."""
    return A.finding_summary(_audit(spark, data_dir).findings(VIEWER_URL))


def coding_gap_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of eligible stays with a finding, per billing group."""
    audit = _audit(spark, data_dir)
    return A.coding_gap_rate(audit, audit.findings(VIEWER_URL))


def keyword_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule keyword: hits, stays reached and findings."""
    return A.keyword_yield(_audit(spark, data_dir), VIEWER_URL)


# -------------------------------------------------------------- documents

#: Default document-job parameters.
COHORT_LIST = ("000000000X",)
COHORT_RANGE = ("100000010", "100000020")
TYPE_LIST = ("CR d'anesthésie", "CR opératoire")
EXTRACT_START, EXTRACT_END = "2023-01-01", "2023-12-31"
PLACEHOLDER_PATIENT = "000000000X"
PROJECTION_EXCLUDE = ("texte", "phrases.tag*", "diagnostics.type")


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ClinicalTables(spark, data_dir).documents()


def cohort_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current documents of the placeholder patient and an id range."""
    docs = D.drop_copies(version(_docs(spark, data_dir)))
    return D.cohort_filter(docs, list(COHORT_LIST), *COHORT_RANGE).select("id", "ipp", "source")


def type_id_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current anaesthesia and operative reports."""
    docs = D.drop_copies(version(_docs(spark, data_dir)))
    return D.type_id_filter(docs, list(TYPE_LIST)).select("id", "ipp", F.col("type.libelle").alias("type"))


def date_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current documents starting (UTC day) in the extraction year."""
    docs = D.drop_copies(version(_docs(spark, data_dir)))
    out = D.date_range_filter(docs, EXTRACT_START, EXTRACT_END, "dateDebut", with_day=True)
    return out.select("id", "ipp", "utc_day")


def find_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and tumour records of the extraction year, all patients."""
    from chartaudit.plans.documents import find_documents as find

    return find(_docs(spark, data_dir), start=EXTRACT_START, end=EXTRACT_END)


def get_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents referenced from current patient records' stays, by id."""
    from chartaudit.plans.documents import get_documents as get, linked_document_ids

    t = ClinicalTables(spark, data_dir)
    return get(t.documents(), linked_document_ids(t.patients()))


def patient_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All current documents of the placeholder patient."""
    from chartaudit.plans.documents import patient_documents as docs_of

    return docs_of(_docs(spark, data_dir), PLACEHOLDER_PATIENT)


def get_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records of every patient with a current document, without
    the bulky subtrees."""
    from chartaudit.plans.documents import get_patients as get

    t = ClinicalTables(spark, data_dir)
    ids = version(t.documents()).select("ipp").where(F.col("ipp").isNotNull())
    return get(t.patients(), ids)


def field_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current documents without text, sentence tags and diagnosis types."""
    return D.field_projection(version(_docs(spark, data_dir)), exclude=list(PROJECTION_EXCLUDE))


def metadata_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the path and time of the file it came from."""
    return D.metadata_merge(_docs(spark, data_dir)).select("id", "ipp", "context", "file_path",
                                                           "file_modified")


# -------------------------------------------------------------- analytics

def code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays per diagnosis category and admission year."""
    from chartaudit.plans.analytics import code_frequency as run

    return run(_docs(spark, data_dir))


def group_severity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays and mean length per billing group root and severity."""
    from chartaudit.plans.analytics import group_severity_profile as run

    t = ClinicalTables(spark, data_dir)
    return run(t.documents(), t.billing_groups())


def stay_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of stay length per group."""
    from chartaudit.plans.analytics import stay_length_quantiles as run

    t = ClinicalTables(spark, data_dir)
    return run(t.documents(), t.billing_groups())


def tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of body sentences free of each context, per document type."""
    from chartaudit.plans.analytics import tag_profile as run

    return run(sentence_unnest(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current documents indexed more than 30 days after their day."""
    from chartaudit.plans.analytics import late_arrivals as run

    return run(_docs(spark, data_dir), 30)


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the document dates are written, per source and field."""
    from chartaudit.plans.analytics import date_format_audit as run

    return run(_docs(spark, data_dir))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents stored more than once within one version."""
    from chartaudit.plans.analytics import duplicate_documents as run

    return run(_docs(spark, data_dir))


def rule_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rule code, the current stays already coded with it."""
    from chartaudit.plans.analytics import rule_code_usage as run

    t = ClinicalTables(spark, data_dir)
    return run(t.rules(), t.documents())


def stay_group_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays with several or blank billing groups."""
    from chartaudit.plans.analytics import stay_group_conflicts as run

    return run(ClinicalTables(spark, data_dir).billing_groups())


def patient_stay_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays disagreeing between patient records and billing documents."""
    from chartaudit.plans.analytics import patient_stay_consistency as run

    t = ClinicalTables(spark, data_dir)
    return run(t.patients(), t.documents())


def patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's stays and reports in date order."""
    from chartaudit.plans.patients import patient_timeline as run

    return run(_docs(spark, data_dir))


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of overlapping stays of one patient."""
    from chartaudit.plans.patients import overlapping_stays as run

    return run(_docs(spark, data_dir))


def stay_episode_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Care episodes of stays at most one day apart."""
    from chartaudit.plans.patients import stay_episode_chains as run

    return run(_docs(spark, data_dir), 1)


def orphan_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that fall in no stay of their patient."""
    from chartaudit.plans.patients import orphan_reports as run

    return run(_docs(spark, data_dir))


def stay_document_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per stay, directly and through the anaesthesia look-back."""
    from chartaudit.plans.patients import stay_document_coverage as run

    return run(_docs(spark, data_dir))


def patient_record_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's stays with their documents, from the current documents."""
    from chartaudit.plans.patients import patient_record_rebuild as run

    return run(_docs(spark, data_dir))


def patient_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient ids linked by shared documents (placeholder ignored)."""
    from chartaudit.plans.patients import patient_identity_groups as run

    return run(_docs(spark, data_dir))


def rule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule sheet check; clean and set-aside rules are written as tables."""
    from chartaudit.plans.ingest import validate_rules

    return validate_rules(ClinicalTables(spark, data_dir).rules(), work_dir(spark, "rule_validation"))


# ------------------------------------------------------------------ files

def rule_workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule rows of the first sheet of every rule workbook."""
    from chartaudit.sources.files import rule_workbook_rows

    return rule_workbook_rows(ClinicalTables(spark, data_dir).files())


def stays_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay rows of every semicolon-separated stay export."""
    from chartaudit.sources.files import stay_csv_rows

    return stay_csv_rows(ClinicalTables(spark, data_dir).files())


def text_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text file decoded whole."""
    from chartaudit.sources.files import text_files

    return text_files(ClinicalTables(spark, data_dir).files())


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns present in only one of an expected CSV and its output."""
    from chartaudit.plans.reconcile import schema_diff as run

    return run(ClinicalTables(spark, data_dir).files())


def dataset_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected run folder against the output folder (10 % text threshold)."""
    from chartaudit.plans.reconcile import dataset_diff as run

    return run(ClinicalTables(spark, data_dir).files(), 10.0)


def cell_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differing fields between the current and the 2024_06 documents."""
    from chartaudit.plans.reconcile import document_versions_diff

    return document_versions_diff(_docs(spark, data_dir))


def text_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed characters of each text since the 2024_06 snapshot."""
    from chartaudit.plans.reconcile import text_diff as run

    return run(_docs(spark, data_dir), threshold=0.0)


def text_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages deleted from and inserted into each text since the 2024_06 snapshot."""
    from chartaudit.plans.changes import text_changes as run

    return run(_docs(spark, data_dir))


#: Rule workbooks compared cell by cell: the expected one and the outputs.
EXPECTED_WORKBOOK = "runs/2023_s2/keywords.xlsx"
OUTPUT_WORKBOOKS = ("runs/2024_s1/keywords.xlsx", "runs/2024_s1/keywords_v2.xlsx")


def workbook_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences of the 2024 rule workbooks from that of 2023."""
    from chartaudit.plans.changes import workbook_diff as run

    return run(ClinicalTables(spark, data_dir).files(), [(EXPECTED_WORKBOOK, path) for path in OUTPUT_WORKBOOKS])


#: Days (00:00 UTC) at which two runs of the audit are compared, and their tags.
EARLIER_RUN, LATER_RUN = "2024-07-01", "2025-01-01"
STRICT_TAGS = ("SANS_NEGATION", "SANS_HYPOTHESE", "SANS_ATCD")


def audit_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, open and closed findings between two runs of the default audit."""
    import datetime as dt

    from chartaudit.plans.changes import audit_run_changes as run

    t = ClinicalTables(spark, data_dir)
    earlier, later = (dt.datetime.fromisoformat(day) for day in (EARLIER_RUN, LATER_RUN))
    return run(t.documents(), t.rules(), earlier, later, AUDIT_START, AUDIT_END, STRICT_TAGS)


# ------------------------------------------------------------ derivations

def context_tag_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Context tags of sentences that have none, learnt from those that do."""
    from chartaudit.plans.context_tags import context_tag_recovery as run

    return run(sentence_unnest(spark, data_dir))


def context_tag_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of context tags recovered on reports kept out of learning."""
    from chartaudit.plans.context_tags import context_tag_accuracy as run

    return run(sentence_unnest(spark, data_dir))


def research_extract(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Current reports under keys in place of ids. Without a ``secret``, the one in
    the environment variable EXTRACT_SECRET is used, or else one drawn for this
    process, so that extracts of different processes can't be linked."""
    from chartaudit.plans.research import research_extract as run

    return run(_docs(spark, data_dir), secret or os.environ.get("EXTRACT_SECRET") or _DRAWN_SECRET)


_DRAWN_SECRET = secrets.token_hex(16)


def keyword_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms found with a diagnosis category in five stays or more."""
    from chartaudit.plans.coding_support import keyword_suggestion as run

    t = ClinicalTables(spark, data_dir)
    return run(t.documents(), t.rules(), STRICT_TAGS)


def finding_severity_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity that the missing codes of all yearly audits could add."""
    from chartaudit.plans.coding_support import finding_severity_gain as run

    t = ClinicalTables(spark, data_dir)
    findings = A.multi_period_audit(t.documents(), t.billing_groups(), t.rules(), FIRST_YEAR, LAST_YEAR, STRICT_TAGS)
    return run(findings, t.documents(), t.billing_groups())


def audit_finding_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings per rule keyword and discharge month over all yearly audits."""
    t = ClinicalTables(spark, data_dir)
    audit = A.Audit(t.documents(), t.billing_groups(), t.rules(), A.yearly_periods(FIRST_YEAR, LAST_YEAR), STRICT_TAGS)
    return A.finding_trend(audit, audit.findings())


def unsupported_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed codes of all years that no report of their stay confirms."""
    from chartaudit.plans.coding_support import unsupported_codes as run

    t = ClinicalTables(spark, data_dir)
    return run(t.documents(), t.rules(), *ALL_YEARS, STRICT_TAGS)


def copied_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings of all yearly audits, told apart by whether their sentence was
    copied from an earlier report."""
    from chartaudit.plans.coding_support import copied_evidence as run

    t = ClinicalTables(spark, data_dir)
    findings = A.multi_period_audit(t.documents(), t.billing_groups(), t.rules(), FIRST_YEAR, LAST_YEAR, STRICT_TAGS)
    return run(findings, t.documents())


def chronic_code_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronic diagnoses coded on earlier stays and missing from a later one."""
    from chartaudit.plans.follow_up import chronic_code_gaps as run

    return run(_docs(spark, data_dir), *ALL_YEARS)


def cancer_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's tumours with first stay, treatments, spread and record."""
    from chartaudit.plans.follow_up import cancer_registry as run

    return run(_docs(spark, data_dir))


def weight_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays with a marked weight loss in the reports and no malnutrition code."""
    from chartaudit.plans.follow_up import weight_loss_audit as run

    return run(_docs(spark, data_dir), *ALL_YEARS)


def rule_precision_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each rule's findings whose sentence is a hypothesis or history."""
    t = ClinicalTables(spark, data_dir)
    return A.rule_precision_review(A.Audit(t.documents(), t.billing_groups(), t.rules(),
                                           A.yearly_periods(FIRST_YEAR, LAST_YEAR), AUDIT_TAGS))


def study_prescreening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adults with breast cancer and bone metastases, without heart failure."""
    from chartaudit.plans.follow_up import study_prescreening as run

    t = ClinicalTables(spark, data_dir)
    return run(t.documents(), t.patients(), "C50", '"métastases osseuses"', "I50", 18)


def retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients not seen since ``PURGE_BEFORE``; the tables without them are
    written to a folder of their own."""
    from chartaudit.plans.retention import retention_purge as run

    t = ClinicalTables(spark, data_dir)
    return run(t.documents(), t.patients(), t.billing_groups(), PURGE_BEFORE, work_dir(spark, "retention_purge"))


# ----------------------------------------------------- ingest and export

def document_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated document table, bad rows quarantined."""
    from chartaudit.plans.ingest import document_ingest as run

    return run(_docs(spark, data_dir), work_dir(spark, "document_ingest"))


def patient_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated patient tables, one per collection version."""
    from chartaudit.plans.ingest import patient_ingest as run

    return run(ClinicalTables(spark, data_dir).patients(), work_dir(spark, "patient_ingest"))


def document_version_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-document table after merging both collection versions."""
    from chartaudit.plans.ingest import document_version_merge as run

    return run(_docs(spark, data_dir), work_dir(spark, "document_version_merge"))


def stay_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay table after upserting the stays of both versions."""
    from chartaudit.plans.ingest import stay_table_upsert as run

    return run(_docs(spark, data_dir), work_dir(spark, "stay_table_upsert"))


def text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines written to a text folder and counted back."""
    from chartaudit.sources.sinks import write_text

    docs = D.drop_copies(version(_docs(spark, data_dir)).where(F.col("source") == "CR"))
    lines = docs.where(F.col("texte").isNotNull()).select(F.explode(F.split("texte", "\n")).alias("value"))
    folder = work_dir(spark, "text_export") + "/texts"
    write_text(lines, folder, "overwrite")
    return (spark.read.text(folder).groupBy(F.col("value").alias("line"))
            .agg(F.count(F.lit(1)).alias("occurrences")))


def audit_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings of the default period as a flat table and one workbook per
    billing group."""
    from chartaudit.sources.sinks import export_workbooks

    out = work_dir(spark, "audit_report_export")
    findings = A.write_findings(_audit(spark, data_dir).findings(VIEWER_URL), out + "/findings")
    return export_workbooks(findings, out + "/workbooks", list(A.FINDING_COLUMNS))


#: Rule workbooks compared by default.
RULES_A, RULES_B = "runs/2023_s2/keywords.xlsx", "runs/2024_s1/keywords.xlsx"


def rule_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings gained or lost between two rule workbooks."""
    from chartaudit.sources.files import rule_workbook_rows

    t = ClinicalTables(spark, data_dir)
    rows = rule_workbook_rows(t.files().where(F.col("path").isin(RULES_A, RULES_B)))
    rows = rows.where(F.col("keyword").isNotNull())
    a = rows.where(F.col("path") == RULES_A)
    b = rows.where(F.col("path") == RULES_B)
    return A.compare_rule_sets(t.documents(), t.billing_groups(), a, b, AUDIT_START, AUDIT_END, AUDIT_TAGS)


def stored_query_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored billing-group query of the audit period, parameters bound."""
    import datetime as dt

    from chartaudit.sources.sql import run_stored_query, stored_query_path

    return run_stored_query(
        spark, stored_query_path("stay_groups_for_period"),
        {"start_day": dt.date.fromisoformat(AUDIT_START), "end_day": dt.date.fromisoformat(AUDIT_END)},
        {"billing_groups": ClinicalTables(spark, data_dir).billing_groups()})


def near_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of current reports with nearly the same text."""
    from chartaudit.plans.analytics import near_duplicate_reports as run

    return run(_docs(spark, data_dir), 0.8)


#: Stays discharged before this day train the code suggestions.
PREDICTION_CUTOFF = "2024-01-01"


def diagnosis_code_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes the reports of 2024 stays suggest but the stays lack."""
    from chartaudit.plans.prediction import diagnosis_code_prediction as run

    return run(_docs(spark, data_dir), PREDICTION_CUTOFF)


# ------------------------------------------------ reference SQL (DuckDB)
# Each constant states, over the tables registered as views under their
# names, what the job of the same name returns with its defaults.

STAY_GROUPS_SQL = f"""
SELECT DISTINCT code_visite, ghm_code, ghm_lib,
       CASE WHEN length(ghm_code) > 0 THEN right(ghm_code, 1) END AS code_severite
FROM billing_groups
WHERE sortie BETWEEN DATE '{AUDIT_START}' AND DATE '{AUDIT_END}'
"""

STAY_GROUP_CONFLICTS_SQL = """
SELECT code_visite,
       coalesce(list_sort(list_distinct(list(ghm_code) FILTER (WHERE trim(ghm_code) <> ''))), [])
           AS groups,
       count(*) FILTER (WHERE ghm_code IS NULL OR trim(ghm_code) = '') AS blank_rows,
       count(*) AS rows
FROM billing_groups
GROUP BY code_visite
HAVING len(list_distinct(list(ghm_code) FILTER (WHERE trim(ghm_code) <> ''))) >= 2
    OR count(*) FILTER (WHERE ghm_code IS NULL OR trim(ghm_code) = '') > 0
"""

CODE_FREQUENCY_SQL = """
WITH stays AS (
  SELECT DISTINCT context, id, ipp, indexed_at, dateDebut, diagnostics FROM clinical_docs
  WHERE context = 'current' AND source = 'PMSI'
), dated AS (
  SELECT replace(id, 'PMSI_', '') AS code_visite,
         year(try_strptime(substr(dateDebut, 1, 10), '%Y-%m-%d')) AS year, unnest(diagnostics) AS d
  FROM stays WHERE try_strptime(substr(dateDebut, 1, 10), '%Y-%m-%d') IS NOT NULL
)
SELECT substr(replace(d.uri, 'cim10:', ''), 1, 3) AS category, year,
       count(DISTINCT code_visite) AS stays,
       count(DISTINCT code_visite) FILTER (WHERE d.type = 'principal') AS principal_stays
FROM dated WHERE d.uri IS NOT NULL
GROUP BY ALL
"""

TYPE_ID_FILTER_SQL = """
SELECT DISTINCT ON (context, id, ipp, indexed_at) id, ipp, type.libelle AS type
FROM clinical_docs
WHERE context = 'current' AND type.libelle IN ('CR d''anesthésie', 'CR opératoire')
"""

LATE_ARRIVALS_SQL = """
WITH docs AS (
  SELECT DISTINCT context, id, ipp, indexed_at, source, dateDebut, dateFin FROM clinical_docs
  WHERE context = 'current'
), dated AS (
  SELECT id, ipp, source, indexed_at,
         CAST(try_strptime(substr(CASE WHEN source = 'PMSI' THEN dateFin ELSE dateDebut END, 1, 10),
                           '%Y-%m-%d') AS DATE) AS day
  FROM docs
)
SELECT id, ipp, source, day, indexed_at,
       CAST(date_diff('day', day, CAST(timezone('UTC', indexed_at) AS DATE)) AS INTEGER) AS delay_days
FROM dated
WHERE day IS NOT NULL AND date_diff('day', day, CAST(timezone('UTC', indexed_at) AS DATE)) > 30
"""

SENTENCE_UNNEST_SQL = """
WITH docs AS (
  SELECT DISTINCT ON (context, id, ipp, indexed_at) * FROM clinical_docs WHERE context = 'current'
), sentences AS (
  SELECT id, ipp, source, dateDebut, type.libelle AS type, sousType.libelle AS sousType,
         unnest(range(len(phrases))) AS "offset", phrases
  FROM docs WHERE len(phrases) > 0
)
SELECT id, ipp, source, dateDebut, type, sousType, CAST("offset" AS INTEGER) AS "offset",
       phrases["offset" + 1].ordre AS sentence_order, phrases["offset" + 1].texte AS sentence,
       phrases["offset" + 1].type AS sentence_type, phrases["offset" + 1].tagAvec AS tagAvec,
       phrases["offset" + 1].tagSans AS tagSans
FROM sentences
"""

FREE_OF_TAGS_SQL = f"""
SELECT id, ipp, "offset", sentence FROM ({SENTENCE_UNNEST_SQL})
WHERE list_contains(coalesce(tagSans, []), 'SANS_NEGATION')
  AND list_contains(coalesce(tagSans, []), 'SANS_HYPOTHESE')
"""

WITH_TAGS_SQL = f"""
SELECT id, ipp, "offset", sentence FROM ({SENTENCE_UNNEST_SQL})
WHERE list_contains(coalesce(tagAvec, []), 'AVEC_NEGATION')
"""

DATE_FORMAT_AUDIT_SQL = r"""
WITH v AS (
  SELECT source, 'dateDebut' AS field, dateDebut AS value FROM clinical_docs
  UNION ALL SELECT source, 'dateFin', dateFin FROM clinical_docs
)
SELECT source, field,
  CASE WHEN value IS NULL THEN 'null'
       WHEN trim(value) = '' THEN 'empty'
       WHEN regexp_full_match(value, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}([+-]\d{2}:?\d{2}|Z)')
         THEN CASE WHEN try_strptime(substr(value, 1, 10), '%Y-%m-%d') IS NULL THEN 'invalid_date' ELSE 'iso_millis' END
       WHEN regexp_full_match(value, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
         THEN CASE WHEN try_strptime(substr(value, 1, 10), '%Y-%m-%d') IS NULL THEN 'invalid_date' ELSE 'iso_z' END
       WHEN regexp_full_match(value, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}')
         THEN CASE WHEN try_strptime(substr(value, 1, 10), '%Y-%m-%d') IS NULL THEN 'invalid_date' ELSE 'iso_offset' END
       ELSE 'other' END AS format,
  count(*) AS "values"
FROM v GROUP BY ALL
"""

DUPLICATE_DOCUMENTS_SQL = """
WITH g AS (
  SELECT context, id, count(*) AS rows, count(DISTINCT ipp) AS patients
  FROM clinical_docs GROUP BY context, id HAVING count(*) > 1
), d AS (
  SELECT context, id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM clinical_docs) GROUP BY context, id
)
SELECT g.context, g.id, g.rows, d.distinct_rows, g.patients FROM g JOIN d USING (context, id)
"""

COHORT_FILTER_SQL = f"""
SELECT DISTINCT ON (context, id, ipp, indexed_at) id, ipp, source
FROM clinical_docs
WHERE context = 'current'
  AND (ipp IN ('{COHORT_LIST[0]}') OR ipp BETWEEN '{COHORT_RANGE[0]}' AND '{COHORT_RANGE[1]}')
"""

GROUP_SEVERITY_PROFILE_SQL = """
WITH stays AS (
  SELECT DISTINCT ON (context, id, ipp, indexed_at)
         replace(id, 'PMSI_', '') AS code_visite,
         CAST(try_strptime(substr(dateDebut, 1, 10), '%Y-%m-%d') AS DATE) AS entreele,
         CAST(try_strptime(substr(dateFin, 1, 10), '%Y-%m-%d') AS DATE) AS sortie
  FROM clinical_docs WHERE context = 'current' AND source = 'PMSI'
), grouped AS (
  SELECT substr(g.ghm_code, 1, 5) AS root, substr(g.ghm_code, 6, 1) AS severity, s.code_visite,
         min(date_diff('day', s.entreele, s.sortie)) AS days
  FROM stays s JOIN (SELECT DISTINCT code_visite, ghm_code FROM billing_groups) g USING (code_visite)
  WHERE s.entreele IS NOT NULL AND s.sortie IS NOT NULL AND length(g.ghm_code) = 6
  GROUP BY ALL
)
SELECT root, severity, count(*) AS stays, avg(days) AS mean_days FROM grouped GROUP BY ALL
"""


# ------------------------------------------------------ single operators
# Each runs one operator of the library over the tables, for inspection
# and as a building block on its own.

def document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of the document collection, as stored."""
    return version(_docs(spark, data_dir))


def patient_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of the patient records, as stored."""
    return version(ClinicalTables(spark, data_dir).patients())


def patient_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current documents of a patient list (the placeholder patient)."""
    docs = D.drop_copies(version(_docs(spark, data_dir)))
    return D.cohort_filter(docs, list(COHORT_LIST)).select("id", "ipp", "source")


def patient_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current documents of an inclusive patient id range."""
    docs = D.drop_copies(version(_docs(spark, data_dir)))
    return D.cohort_filter(docs, None, *COHORT_RANGE).select("id", "ipp", "source")


def source_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports and tumour records."""
    docs = D.drop_copies(version(_docs(spark, data_dir)))
    return D.source_filter(docs, ["CR", "Fiche tumeur"]).select("id", "ipp", "source")


def type_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current anaesthesia and operative reports, by type label."""
    return type_id_filter(spark, data_dir)


def id_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current documents whose id is referenced by a patient record."""
    from chartaudit.plans.documents import linked_document_ids

    t = ClinicalTables(spark, data_dir)
    docs = D.drop_copies(version(t.documents()))
    return docs.join(linked_document_ids(t.patients()), "id", "left_semi").select("id", "ipp", "source")


def stay_length_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stays lasting more than two days."""
    stays = ST.dated_stays(ST.extract_stays(version(_docs(spark, data_dir))))
    return stays.where(F.datediff("sortie", "entreele") > ST.MIN_STAY_DAYS)


def code_exclusion_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stays that are not radiotherapy stays."""
    stays = ST.extract_stays(version(_docs(spark, data_dir)))
    keep = F.lit(True)
    for marker in ST.RADIOTHERAPY_PROCEDURES:
        keep = keep & ~F.col("actes").contains(marker)
    return stays.where(keep & ~F.coalesce(F.col("diagcodes").rlike(ST.RADIOTHERAPY_DIAGNOSIS), F.lit(False)))


def group_enrich_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible stays of the audit period with their billing groups."""
    audit = _audit(spark, data_dir)
    return audit.stays().join(audit.groups(), ["period_start", "code_visite"], "left")


def cohort_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports of patients having an eligible stay in the period."""
    audit = _audit(spark, data_dir)
    cohort = audit.stays().select(F.col("patient_ipp").alias("ipp")).distinct()
    docs = D.drop_copies(version(_docs(spark, data_dir)).where(F.col("source") == "CR"))
    return docs.join(cohort, "ipp", "left_semi").select("id", "ipp")


def stay_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits placed in eligible stays by their own dates."""
    return stay_sentence_pairs(spark, data_dir).where(~F.col("lookback_only"))


def lookback_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anaesthesia hits reaching an eligible stay only through the look-back."""
    return stay_sentence_pairs(spark, data_dir).where(F.col("lookback_only"))


def rule_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placed hits with every rule row of their keyword, and whether a rule
    code is already on the stay."""
    from chartaudit.functions.codes import codes_overlap as overlap
    from chartaudit.operators.rules import clean_rules

    audit = _audit(spark, data_dir)
    rules = clean_rules(audit.rules).select("keyword", "codes", "rule_codes")
    pairs = audit.pairs().select("code_visite", "patient_ipp", "keyword", "id", "offset", "diagcodes")
    return (pairs.join(rules, "keyword").withColumn("already_coded", overlap("diagcodes", "rule_codes"))
            .drop("rule_codes"))


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patients with an eligible stay and distinct rule keywords."""
    audit = _audit(spark, data_dir)
    patients = audit.stays().select(F.lit("patient").alias("kind"), F.col("patient_ipp").alias("value"))
    keywords = audit.keywords().select(F.lit("keyword").alias("kind"), F.col("keyword").alias("value"))
    return patients.distinct().unionByName(keywords)


def procedure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded procedure string of each current stay."""
    return extract_stays(spark, data_dir).select("code_visite", "actes")


def diagnosis_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded diagnosis string (codes and categories) of each current stay."""
    return extract_stays(spark, data_dir).select("code_visite", "diagcodes")


def strip_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay ids and diagnosis codes without their namespaces."""
    from chartaudit.functions import codes as C

    stays = D.drop_copies(version(_docs(spark, data_dir)).where(F.col("source") == ST.STAY_SOURCE))
    return stays.select("id", C.strip_namespace("id", C.STAY_ID_PREFIX).alias("code_visite"),
                        C.diagnosis_codes("diagnostics").alias("codes"))


def code_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct diagnosis codes of current stays with their categories."""
    from chartaudit.functions import codes as C

    stays = version(_docs(spark, data_dir)).where(F.col("source") == ST.STAY_SOURCE)
    codes = stays.select(F.explode(C.diagnosis_codes("diagnostics")).alias("code")).distinct()
    return codes.select("code", C.code_category("code").alias("category"))


def severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct billing group codes with their severity level."""
    from chartaudit.functions import codes as C

    groups = ClinicalTables(spark, data_dir).billing_groups().select("ghm_code").distinct()
    return groups.select("ghm_code", C.severity("ghm_code").alias("code_severite"))


def iso_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start day of each current document as written and as a UTC day."""
    from chartaudit.functions.dates import day_as_written, utc_day

    docs = D.drop_copies(version(_docs(spark, data_dir)))
    return docs.select("id", "ipp", "dateDebut", day_as_written("dateDebut").alias("day_as_written"),
                       utc_day("dateDebut").alias("utc_day"))


def format_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible stays with their days written as day/month/year."""
    from chartaudit.functions.dates import format_day

    stays = eligible_stays(spark, data_dir)
    return stays.select("code_visite", format_day("entreele").alias("entreele"),
                        format_day("sortie").alias("sortie"))


def document_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewer link of each current report."""
    docs = D.drop_copies(version(_docs(spark, data_dir)).where(F.col("source") == "CR"))
    return docs.select("id", "ipp", F.concat(F.lit(VIEWER_URL), F.col("id")).alias("document_link"))

_CURRENT_STAYS_SQL = """
  SELECT DISTINCT ipp, code_visite, entreele, sortie FROM (
    SELECT DISTINCT ON (context, id, ipp, indexed_at) ipp, replace(id, 'PMSI_', '') AS code_visite,
           CAST(try_strptime(substr(dateDebut, 1, 10), '%Y-%m-%d') AS DATE) AS entreele,
           CAST(try_strptime(substr(dateFin, 1, 10), '%Y-%m-%d') AS DATE) AS sortie
    FROM clinical_docs WHERE context = 'current' AND source = 'PMSI')
  WHERE entreele IS NOT NULL AND sortie IS NOT NULL
"""

_REPORTS_SQL = """
  SELECT id, ipp, CAST(try_strptime(substr(dateDebut, 1, 10), '%Y-%m-%d') AS DATE) AS day, type
  FROM (SELECT DISTINCT ON (context, id, ipp, indexed_at) id, ipp, dateDebut, type.libelle AS type
        FROM clinical_docs WHERE context = 'current' AND source = 'CR')
  WHERE try_strptime(substr(dateDebut, 1, 10), '%Y-%m-%d') IS NOT NULL
"""

OVERLAPPING_STAYS_SQL = f"""
WITH s AS ({_CURRENT_STAYS_SQL})
SELECT a.ipp, a.code_visite AS code_visite_a, b.code_visite AS code_visite_b,
       CAST(date_diff('day', greatest(a.entreele, b.entreele), least(a.sortie, b.sortie)) + 1 AS INTEGER)
           AS overlap_days
FROM s a JOIN s b ON a.ipp = b.ipp AND a.code_visite < b.code_visite
WHERE a.entreele <= b.sortie AND b.entreele <= a.sortie
  AND a.sortie >= a.entreele AND b.sortie >= b.entreele
"""

PATIENT_TIMELINE_SQL = f"""
WITH e AS (
  SELECT ipp, entreele AS day, 'stay' AS kind, code_visite AS event_id FROM ({_CURRENT_STAYS_SQL})
  UNION ALL
  SELECT ipp, CAST(try_strptime(substr(dateDebut, 1, 10), '%Y-%m-%d') AS DATE), 'report', id
  FROM (SELECT DISTINCT ON (context, id, ipp, indexed_at) id, ipp, dateDebut FROM clinical_docs
        WHERE context = 'current' AND source IN ('CR', 'Fiche tumeur'))
)
SELECT ipp, CAST(row_number() OVER w AS INTEGER) AS seq, day, kind, event_id,
       CAST(date_diff('day', lag(day) OVER w, day) AS INTEGER) AS gap_days
FROM e WHERE ipp IS NOT NULL AND day IS NOT NULL
WINDOW w AS (PARTITION BY ipp ORDER BY day, kind, event_id)
"""

STAY_DOCUMENT_COVERAGE_SQL = f"""
WITH s AS ({_CURRENT_STAYS_SQL}), r AS ({_REPORTS_SQL})
SELECT s.code_visite, s.ipp,
       count(r.id) FILTER (WHERE r.day BETWEEN s.entreele AND s.sortie) AS reports,
       count(r.id) FILTER (WHERE r.type = 'CR d''anesthésie' AND r.day < s.entreele
                           AND r.day >= s.entreele - INTERVAL 90 DAY) AS lookback_reports
FROM s LEFT JOIN r ON r.ipp = s.ipp
GROUP BY s.code_visite, s.ipp
"""

STAY_EPISODE_CHAINS_SQL = f"""
WITH s AS ({_CURRENT_STAYS_SQL}),
o AS (
  SELECT *, max(sortie) OVER (PARTITION BY ipp ORDER BY entreele, code_visite
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_out
  FROM s
), f AS (
  SELECT *, sum(CASE WHEN prev_out IS NULL OR entreele > prev_out + INTERVAL 1 DAY THEN 1 ELSE 0 END)
              OVER (PARTITION BY ipp ORDER BY entreele, code_visite) AS episode
  FROM o
), e AS (
  SELECT ipp, episode, min(entreele) AS episode_start, max(sortie) AS episode_end,
         CAST(count(DISTINCT code_visite) AS INTEGER) AS episode_stays
  FROM f GROUP BY ipp, episode
)
SELECT f.code_visite, f.ipp, CAST(e.episode_start AS DATE) AS episode_start,
       CAST(e.episode_end AS DATE) AS episode_end, e.episode_stays
FROM f JOIN e USING (ipp, episode)
"""

ORPHAN_REPORTS_SQL = f"""
WITH s AS ({_CURRENT_STAYS_SQL}), r AS ({_REPORTS_SQL})
SELECT r.id, r.ipp, r.day, r.type,
       (SELECT CAST(min(CASE WHEN r.day < s.entreele THEN date_diff('day', r.day, s.entreele)
                             WHEN r.day > s.sortie THEN date_diff('day', s.sortie, r.day) ELSE 0 END) AS INTEGER)
        FROM s WHERE s.ipp = r.ipp) AS nearest_gap_days
FROM r
WHERE NOT EXISTS (
  SELECT 1 FROM s WHERE s.ipp = r.ipp
    AND (r.day BETWEEN s.entreele AND s.sortie
         OR (r.type = 'CR d''anesthésie' AND r.day BETWEEN s.entreele - INTERVAL 90 DAY AND s.sortie)))
"""
