"""The coding audit: report sentences naming a condition whose diagnosis
code is missing from the billing record of the patient's matching stay.

Plan (one pass over the report text for any number of rules and periods):

1. Eligible stays of each period (billing documents discharged in it,
   without short or radiotherapy stays), materialised once because three
   later joins read them.
2. Sentence hits for every distinct rule keyword over current reports,
   restricted first to patients with an eligible stay and to days that can
   fall in one of their stays (a semi join on each patient's date span).
3. Hits placed in stays by patient and date (bucketed range join, with the
   anaesthesia look-back).
4. Billing groups of the period left-joined on the stay id, then every rule
   row of the hit's keyword; a row is kept unless one of the rule's codes is
   an item of the stay's diagnosis codes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartaudit.functions.codes import codes_overlap
from chartaudit.functions.dates import REPORT_DATE_FORMAT, check_period, day_as_written, format_day
from chartaudit.operators.intervals import LOOKBACK_DAYS, LOOKBACK_TYPE, place_in_stays
from chartaudit.operators.rules import clean_rules
from chartaudit.operators.stays import period_groups, period_stays
from chartaudit.plans.search import search_sentences
from chartaudit.session import broadcast_if_small, checkpoint_root, materialize

#: Context tags an audit may require a sentence to be free of.
AUDIT_TAGS = ("SANS_NEGATION", "SANS_HYPOTHESE", "SANS_ATCD")

#: Columns of the findings table, in order.
FINDING_COLUMNS = ("patient_ipp", "code_visite", "entreele", "sortie", "ghm_code", "ghm_lib",
                   "code_severite", "providerOrganisation", "date_doc", "titre", "sousType", "id",
                   "type", "keyword", "sentence", "codes", "document_link")

#: Longest audit period, in days between start and end.
MAX_PERIOD_DAYS = 365


def _check_tags(tags: Sequence[str]) -> list[str]:
    unknown = [t for t in tags if t not in AUDIT_TAGS]
    if unknown:
        raise ValueError(f"unknown audit tags {unknown}; use some of {AUDIT_TAGS}")
    return list(tags)


def yearly_periods(first_year: int, last_year: int) -> list[tuple[str, str]]:
    """Calendar-year periods from ``first_year`` to ``last_year``."""
    return [(f"{y}-01-01", f"{y}-12-31") for y in range(first_year, last_year + 1)]


class Audit:
    """Intermediate tables of one audit run over one or more periods."""

    def __init__(self, docs: DataFrame, billing_groups: DataFrame | None, rules: DataFrame,
                 periods: Sequence[tuple[str, str]], tags: Sequence[str] = ("SANS_NEGATION",),
                 lookback_type: str = LOOKBACK_TYPE, lookback_days: int = LOOKBACK_DAYS,
                 max_period_days: int | None = MAX_PERIOD_DAYS):
        for start, end in periods:
            check_period(start, end, max_period_days)
        checkpoint_root(docs.sparkSession)
        self.docs = docs
        self.billing_groups = billing_groups
        # Rules may come from parsed workbooks; read them once.
        self.rules = materialize(rules.select("keyword", "codes"), "rules", single_file=True)
        self.periods = list(periods)
        self.tags = _check_tags(tags)
        self.lookback_type = lookback_type
        self.lookback_days = lookback_days
        self._stays = None

    # -- stays ---------------------------------------------------------------
    def stays(self) -> DataFrame:
        """Eligible stays tagged with ``period_start``, materialised in the
        shared checkpoint folder (read by several joins)."""
        if self._stays is None:
            checkpoint_root(self.docs.sparkSession)
            self._stays = materialize(period_stays(self.docs, self.periods), "eligible-stays")
        return self._stays

    def _small(self, df: DataFrame) -> DataFrame:
        """Broadcast a table derived from the stored stays if it is small."""
        self.stays()
        return broadcast_if_small(df)

    def groups(self) -> DataFrame:
        """Billing groups of each period; typed nulls without a source."""
        if self.billing_groups is None:
            spark = self.docs.sparkSession
            return spark.createDataFrame(
                [], "period_start date, code_visite string, ghm_code string, ghm_lib string, "
                    "code_severite string")
        return period_groups(self.billing_groups, self.periods)

    # -- hits ----------------------------------------------------------------
    def keywords(self) -> DataFrame:
        return self.rules.select("keyword").where(F.col("keyword").isNotNull()).distinct()

    def hits(self, within_stay_days: bool = True, carried_tags: bool = False) -> DataFrame:
        """Search hits of every rule keyword for patients with an eligible
        stay, with the report day (first ten characters of dateDebut).

        With ``within_stay_days`` (used for pairing) reports whose day lies
        outside every span [first admission - look-back, last discharge] of
        their patient are skipped before matching, since they can pair with
        no stay; without it all of the cohort's hits are returned."""
        stays = self.stays()
        lookback = self.lookback_days if self.lookback_type else 0
        if within_stay_days:
            spans = (stays.groupBy("patient_ipp")
                     .agg(F.date_sub(F.min("entreele"), lookback).alias("_lo"), F.max("sortie").alias("_hi")))
            hits = search_sentences(self.docs, self.keywords(), tag_free_of=self.tags, spans=self._small(spans),
                                    carried_tags=carried_tags)
        else:
            cohort = stays.select(F.col("patient_ipp").alias("ipp")).distinct()
            hits = search_sentences(self.docs, self.keywords(), tag_free_of=self.tags, patients=cohort,
                                    carried_tags=carried_tags)
        return hits.drop("patient_ipp").withColumn("day", day_as_written("dateDebut"))

    def pairs(self, **hits) -> DataFrame:
        """(eligible stay, hit) pairs of one patient placed by date."""
        return place_in_stays(self.stays(), self.hits(**hits), lookback_type=self.lookback_type,
                              lookback_days=self.lookback_days)

    def findings(self, base_url: str = "", with_period: bool = False) -> DataFrame:
        """Findings table: 17 string columns (plus ``period_start``)."""
        return self.findings_of(self.pairs(), base_url, with_period)

    def findings_of(self, pairs: DataFrame, base_url: str = "", with_period: bool = False) -> DataFrame:
        """Findings of given (stay, hit) pairs."""
        return findings_from_pairs(pairs, self.groups(), self.rules, base_url, with_period)


def missing_codes(pairs: DataFrame, groups: DataFrame, rules: DataFrame) -> DataFrame:
    """Attach billing groups (by period and stay) and every rule row of the
    hit's keyword to (stay, hit) pairs, and keep a row unless one of the
    rule's codes is an item of the stay's diagnosis codes."""
    grouped = pairs.join(groups, ["period_start", "code_visite"], "left")
    clean = clean_rules(rules).select("keyword", "codes", "rule_codes")
    joined = grouped.join(broadcast_if_small(clean), "keyword")
    return joined.where(~codes_overlap("diagcodes", "rule_codes"))


def findings_from_pairs(pairs: DataFrame, groups: DataFrame, rules: DataFrame, base_url: str = "",
                        with_period: bool = False) -> DataFrame:
    """The findings table of (stay, hit) pairs, see :func:`missing_codes`."""
    kept = missing_codes(pairs, groups, rules)
    return kept.select(
        *(["period_start"] if with_period else []),
        "patient_ipp", F.col("code_visite").cast("string").alias("code_visite"),
        format_day("entreele").alias("entreele"), format_day("sortie").alias("sortie"),
        "ghm_code", "ghm_lib", "code_severite", "providerOrganisation",
        format_day("day").alias("date_doc"), "titre", "sousType", "id", "type", "keyword",
        "sentence", "codes", F.concat(F.lit(base_url), F.col("id")).alias("document_link"),
    )


def coding_audit(docs: DataFrame, billing_groups: DataFrame | None, rules: DataFrame,
                 start: str, end: str, tags: Sequence[str] = ("SANS_NEGATION",),
                 base_url: str = "") -> DataFrame:
    """Findings of one period (at most 365 days, not reversed)."""
    return Audit(docs, billing_groups, rules, [(start, end)], tags).findings(base_url)


def multi_period_audit(docs: DataFrame, billing_groups: DataFrame | None, rules: DataFrame,
                       first_year: int, last_year: int, tags: Sequence[str] = ("SANS_NEGATION",),
                       base_url: str = "") -> DataFrame:
    """The audit of each calendar year, stacked with ``period_start``. All
    years share one scan of the reports."""
    audit = Audit(docs, billing_groups, rules, yearly_periods(first_year, last_year), tags)
    return audit.findings(base_url, with_period=True)


def stay_sentence_pairs(audit: Audit) -> DataFrame:
    """(eligible stay, hit) pairs with the report day and look-back flag."""
    return audit.pairs().select("code_visite", "patient_ipp", "keyword", "id", "offset",
                                F.col("day").alias("date_doc"), "lookback_only")


def write_findings(findings: DataFrame, path: str) -> DataFrame:
    """Write the findings table (replacing an earlier run) and return it as
    read back, so later steps start from the stored table."""
    findings.write.mode("overwrite").parquet(path)
    return findings.sparkSession.read.parquet(path)


def finding_summary(findings: DataFrame) -> DataFrame:
    """Findings, stays and patients per (keyword, ghm_code, discharge month)."""
    month = F.date_format(F.to_date("sortie", "dd/MM/yyyy"), "yyyy-MM")
    return (findings.groupBy("keyword", "ghm_code", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("findings"), F.count_distinct("code_visite").alias("stays"),
                 F.count_distinct("patient_ipp").alias("patients")))


def finding_trend(audit: Audit, findings: DataFrame) -> DataFrame:
    """Findings of each rule keyword by discharge month, against the stays audited:
    keyword, month, findings, flagged_stays, audited_stays and rate (flagged of
    audited). Every keyword has a row for each month with an audited stay."""
    keywords = [F.lit(r["keyword"]) for r in audit.keywords().collect()]
    months = (audit.stays().groupBy(F.date_format("sortie", "yyyy-MM").alias("month"))
              .agg(F.count_distinct("code_visite").alias("audited_stays"))
              .withColumn("keyword", F.explode(F.array(*keywords).cast("array<string>"))))
    found = (findings.groupBy("keyword", F.date_format(F.to_date("sortie", REPORT_DATE_FORMAT), "yyyy-MM").alias("month"))
             .agg(F.count(F.lit(1)).alias("findings"), F.count_distinct("code_visite").alias("flagged_stays")))
    return (months.join(found, ["keyword", "month"], "left").fillna(0, ["findings", "flagged_stays"])
            .select("keyword", "month", "findings", "flagged_stays", "audited_stays",
                    (F.col("flagged_stays") / F.col("audited_stays")).alias("rate")))


def rule_precision_review(audit: Audit) -> DataFrame:
    """For each rule (keyword, codes) its findings, those whose sentence carries a
    hypothesis or a history tag, and the share with either. Rules without findings
    stay in, with zeros and a null share."""
    carries = lambda tag: F.coalesce(F.array_contains("tagAvec", tag), F.lit(False))
    found = missing_codes(audit.pairs(carried_tags=True), audit.groups(), audit.rules)
    counts = (found.select("keyword", "codes", carries("AVEC_HYPOTHESE").alias("h"), carries("AVEC_ATCD").alias("p"))
              .groupBy("keyword", "codes").agg(F.count("*").alias("findings"), F.count_if("h").alias("hypothesis"),
                                               F.count_if("p").alias("history"), F.count_if(F.col("h") | F.col("p")).alias("doubtful")))
    return (audit.rules.distinct().join(counts, ["keyword", "codes"], "left").fillna(0, ["findings", "hypothesis", "history", "doubtful"])
            .withColumn("doubtful_share", F.when(F.col("findings") > 0, F.col("doubtful") / F.col("findings"))))


def coding_gap_rate(audit: Audit, findings: DataFrame) -> DataFrame:
    """Share of eligible stays of each billing group with a finding."""
    stays = (audit.stays().join(audit.groups(), ["period_start", "code_visite"], "left")
             .select("code_visite", "ghm_code"))
    flagged = findings.select("code_visite", "ghm_code").distinct().withColumn("_flag", F.lit(1))
    # eqNullSafe keeps stays without a group as their own group.
    joined = stays.join(flagged, (stays.code_visite == flagged.code_visite)
                        & stays.ghm_code.eqNullSafe(flagged.ghm_code), "left") \
        .select(stays.code_visite, stays.ghm_code, "_flag")
    agg = joined.groupBy("ghm_code").agg(
        F.count_distinct("code_visite").alias("stays"),
        F.count_distinct(F.when(F.col("_flag") == 1, F.col("code_visite"))).alias("flagged"))
    return agg.withColumn("rate", F.col("flagged") / F.col("stays"))


def keyword_yield(audit: Audit, base_url: str = "") -> DataFrame:
    """Per rule keyword: the cohort's hits (sentences, documents, patients),
    the stays they reach and the findings; keywords without hits show zeros.
    One stored search serves the counts and the pairing (pairing keeps only
    hits inside a stay, so the wider hit set gives the same pairs)."""
    kw = audit.keywords()
    hits = materialize(audit.hits(within_stay_days=False), "cohort-hits")
    pairs = place_in_stays(audit.stays(), hits, lookback_type=audit.lookback_type,
                           lookback_days=audit.lookback_days)
    findings = audit.findings_of(pairs, base_url)
    counts = hits.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("sentences"), F.count_distinct("id").alias("documents"),
        F.count_distinct("ipp").alias("patients"))
    stays = pairs.groupBy("keyword").agg(F.count_distinct("code_visite").alias("stays"))
    found = findings.groupBy("keyword").agg(F.count(F.lit(1)).alias("findings"))
    out = kw.join(counts, "keyword", "left").join(stays, "keyword", "left").join(found, "keyword", "left")
    return out.select("keyword", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                   for c in ("sentences", "documents", "patients", "stays", "findings")])


def compare_rule_sets(docs: DataFrame, billing_groups: DataFrame | None, rules_a: DataFrame,
                      rules_b: DataFrame, start: str, end: str,
                      tags: Sequence[str] = ("SANS_NEGATION",)) -> DataFrame:
    """Distinct findings (code_visite, id, sentence, keyword, codes) produced
    by exactly one of two rule sets, labelled ``a`` or ``b``. The two rule
    sets share one search over the union of their keywords."""
    both = rules_a.select("keyword", "codes").unionByName(rules_b.select("keyword", "codes"))
    audit = Audit(docs, billing_groups, both, [(start, end)], tags)
    # Both sides read the pairs; stored, the search behind them runs once.
    pairs = materialize(audit.pairs().select("code_visite", "diagcodes", "id", "sentence", "keyword"), "rule-set-pairs")
    key = ["code_visite", "id", "sentence", "keyword", "codes"]

    def side(rules: DataFrame, label: str) -> DataFrame:
        r = clean_rules(rules).select("keyword", "codes", "rule_codes")
        return (pairs.join(broadcast_if_small(r), "keyword").where(~codes_overlap("diagcodes", "rule_codes"))
                .select(*key, F.lit(label).alias("side")))

    both_sides = side(rules_a, "a").unionByName(side(rules_b, "b"))
    sides = both_sides.groupBy(*key).agg(F.collect_set("side").alias("_sides"))
    return sides.where(F.size("_sides") == 1).select(*key, F.col("_sides")[0].alias("side"))
