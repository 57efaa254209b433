"""Help for those who keep the rules and code the stays: words that could become
rule keywords, what a missing code could be worth, codes that no report confirms,
and findings that rest on copied sentences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartaudit.functions.codes import code_category, code_list, diagnosis_codes, strip_namespace, STAY_ID_PREFIX
from chartaudit.functions.dates import REPORT_DATE_FORMAT, day_as_written
from chartaudit.functions.text import tokens
from chartaudit.operators.documents import drop_copies
from chartaudit.operators.intervals import LOOKBACK_TYPE, place_in_stays
from chartaudit.operators.joins import null_safe_join
from chartaudit.operators.rules import clean_rules, rule_clauses
from chartaudit.operators.sentences import explode_sentences, has_all_tags
from chartaudit.operators.stays import dated_stays, extract_stays, stay_documents
from chartaudit.plans.audit import Audit
from chartaudit.plans.follow_up import stay_diagnoses
from chartaudit.plans.patients import PLACEHOLDER_IPP, reports
from chartaudit.plans.stay_terms import stay_terms
from chartaudit.session import broadcast_if_small, materialize
from chartaudit.sources.tables import version

#: Severity levels that a billing group can have, as its last character.
LEVELS = ("1", "2", "3", "4")


def _known_terms(rules: DataFrame) -> DataFrame:
    """For each code category that rules name, the terms of their keywords and the
    beginnings that they ask for."""
    clauses = rule_clauses(rules).select("keyword", "kind", F.explode("terms").alias("term"))
    named = (clean_rules(rules).select("keyword", F.explode("rule_codes").alias("code"))
             .select("keyword", code_category("code").alias("category")).where(F.col("category").isNotNull()).distinct())
    prefix = F.col("kind") == "prefix"
    return named.join(clauses, "keyword").groupBy("category").agg(
        F.collect_set(F.when(~prefix, F.col("term"))).alias("terms"), F.collect_set(F.when(prefix, F.col("term"))).alias("beginnings"))


def keyword_suggestion(docs: DataFrame, rules: DataFrame, tags: Sequence[str], least_stays: int = 5) -> DataFrame:
    """Terms that mark out the reports of stays with a diagnosis category.

    A row for each category and term found together in ``least_stays`` stays or
    more: category, term, stays, lift (how many times as often as chance would have
    it) and known (whether a rule for the category has the term already). Stays
    without terms count nowhere. Terms and categories that are too rare on their own
    are dropped before pairs are formed."""
    stays, terms = stay_terms(docs, tags)
    codes = F.explode(F.transform(diagnosis_codes("diagnostics"), code_category))
    categories = (stay_documents(version(docs)).select(strip_namespace("id", STAY_ID_PREFIX).alias("code_visite"), codes.alias("category"))
                  .where(F.col("category").isNotNull()).distinct().join(stays, "code_visite")
                  .groupBy("sample", "category").agg(F.count("*").alias("n")))
    categories = materialize(categories, "stay-categories")
    n_stays = stays.count()
    with_term = (terms.join(stays.groupBy("sample").agg(F.count("*").alias("n")), "sample").groupBy("term")
                 .agg(F.sum("n").alias("with_term")).where(F.col("with_term") >= least_stays))
    with_category = categories.groupBy("category").agg(F.sum("n").alias("with_category")).where(F.col("with_category") >= least_stays)
    with_term = materialize(with_term, "terms")
    pairs = (terms.join(with_term, "term", "left_semi").join(categories.join(with_category, "category", "left_semi"), "sample")
             .groupBy("category", "term").agg(F.sum("n").alias("stays")).where(F.col("stays") >= least_stays))
    known = F.array_contains("terms", F.col("term")) | F.exists("beginnings", lambda start: F.startswith(F.col("term"), start))
    return (pairs.join(with_term, "term").join(with_category, "category")
            .join(broadcast_if_small(_known_terms(rules)), "category", "left")
            .select("category", "term", "stays",
                    ((F.col("stays") / F.col("with_category")) / (F.col("with_term") / F.lit(n_stays))).alias("lift"),
                    F.coalesce(known, F.lit(False)).alias("known")))


def finding_severity_gain(findings: DataFrame, docs: DataFrame, billing_groups: DataFrame) -> DataFrame:
    """How far each missing code could raise the severity of its stay.

    ``findings`` are those of an audit. Peers of a finding are stays of the same
    billing group, whatever its level, that are coded with one of the rule's codes.
    Returns code_visite, ghm_code, keyword, codes, level, peers, peer_level (mean)
    and gain. A finding without peers stays, with nulls; one whose group has no
    severity level is left out."""
    graded = (F.length("ghm_code") == 6) & F.substring("ghm_code", -1, 1).isin(*LEVELS)
    root, level = F.substring("ghm_code", 1, 5).alias("root"), F.substring("ghm_code", -1, 1).cast("int").alias("level")
    asked = findings.where(graded).select("code_visite", "ghm_code", "keyword", "codes", root, level).distinct()
    asked = materialize(asked, "graded-findings")
    # An index from code to stays, for the codes asked for.
    wanted = asked.select("codes").distinct().select("codes", F.explode(F.array_distinct(code_list("codes"))).alias("code"))
    coded = extract_stays(version(docs)).select("code_visite", F.explode(F.array_distinct(F.split("diagcodes", ","))).alias("code"))
    stays = coded.join(broadcast_if_small(wanted), "code").select("codes", "code_visite").distinct()
    groups = billing_groups.where(graded).select("code_visite", "ghm_code", root, level).distinct()
    peers = (stays.join(groups, "code_visite").groupBy("codes", "root")
             .agg(F.count("*").alias("peers"), F.avg("level").alias("peer_level")))
    return asked.join(peers, ["codes", "root"], "left").select(
        "code_visite", "ghm_code", "keyword", "codes", "level", F.coalesce("peers", F.lit(0)).cast("long").alias("peers"),
        "peer_level", (F.col("peer_level") - F.col("level")).alias("gain"))


def _by_day(events: DataFrame, key: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """Dated events counted by patient, ``group``, day, look-back type and ``clear``.

    Events equal in ``key`` are one. Those that stand at several places are listed
    there one by one as ``item``, so that they can be counted once; all others are
    counted in ``n``. Stays then meet days instead of each event."""
    kind = F.when(F.col("type") == LOOKBACK_TYPE, F.col("type")).alias("type")
    events = events.where(F.col("day").isNotNull()).select("ipp", *group, *key, F.struct("day", kind, "clear").alias("place"))
    places = events.groupBy("ipp", *group, *key).agg(F.collect_set("place").alias("places"))
    item = F.when(F.size("places") > 1, F.struct(*key)).alias("item")
    return (places.select("ipp", *group, item, F.explode("places").alias("place")).groupBy("ipp", *group, "item", "place")
            .agg(F.count_if(F.col("item").isNull()).alias("n"))
            .select("ipp", *group, "item", "n", "place.*", F.col("place.day").cast("string").alias("id")))


def _placed_once(stays: DataFrame, days: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows of :func:`_by_day` in each stay, once for all rows of a stay."""
    return place_in_stays(stays, days).select(*key, "day", "type", "clear", "item", "n").distinct()


def unsupported_codes(docs: DataFrame, rules: DataFrame, start: str, end: str, tags: Sequence[str]) -> DataFrame:
    """Diagnosis codes of eligible stays that a rule knows and no report of the stay
    confirms: patient_ipp, code_visite, code, reports and unclear.

    A report confirms a code with a sentence that matches a keyword for it and is
    free of all ``tags``. ``reports`` counts the reports of the stay; ``unclear`` the
    sentences that match but lack a tag. Stays without reports stay in, with zeros."""
    stay = ["patient_ipp", "code_visite"]
    audit = Audit(docs, None, rules, [(start, end)], (), max_period_days=None)
    known = clean_rules(audit.rules).select("keyword", F.explode("rule_codes").alias("named")).distinct()
    codes = null_safe_join(stay_diagnoses(docs), audit.stays().select(*stay).distinct(), stay, "left_semi")
    covered = (codes.withColumn("named", F.explode(F.array_distinct(F.array("code", F.substring("code", 1, 3)))))
               .join(broadcast_if_small(known), "named").groupBy(*stay, "code").agg(F.array_sort(F.collect_set("keyword")).alias("keywords")))
    covered = materialize(covered, "covered-codes")
    # Codes with the same keywords share their sentences.
    sets = covered.select("keywords").distinct().select(F.col("keywords").alias("met"), F.explode("keywords").alias("keyword"))
    hits = audit.hits().withColumn("clear", has_all_tags("tagSans", tags)).join(broadcast_if_small(sets), "keyword")
    sentences = materialize(_by_day(hits, ["id", "offset"], ["met"]), "sentence-days")
    # Hits have a patient, so a stay without one meets none of them.
    asked = audit.stays().select(*stay, "entreele", "sortie").join(covered, stay)
    total = F.sum("n") + F.count_distinct("item")
    # Only codes without a clear sentence are returned, so all of theirs are unclear.
    judged = (_placed_once(asked, sentences, [*stay, "code", "keywords", "met"]).where(F.col("keywords") == F.col("met"))
              .groupBy(*stay, "code").agg(F.max("clear").alias("confirmed"), total.alias("unclear")))
    written = _by_day(reports(docs).withColumn("clear", F.lit(False)), ["id"])
    placed = _placed_once(audit.stays(), written, stay).groupBy(*stay).agg(total.alias("reports"))
    return (covered.select(*stay, "code").join(placed, stay, "left").join(judged, [*stay, "code"], "left")
            .where(~F.coalesce("confirmed", F.lit(False)))
            .select(*stay, "code", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("reports", "unclear")]))


def copied_evidence(findings: DataFrame, docs: DataFrame) -> DataFrame:
    """Findings of an audit with the patient's earlier reports that hold the same
    sentence: earlier_reports, first_day and copied.

    Sentences are the same if their words are, in order. A report is earlier if it
    precedes both the admission and the finding's own report. The placeholder
    patient is left out."""
    day = lambda name: F.to_date(name, REPORT_DATE_FORMAT).alias(name)
    words = F.sha2(F.array_join(tokens("sentence"), " "), 256).alias("words")
    key = ["patient_ipp", "code_visite", "entreele", "id", "date_doc", "keyword", "sentence"]
    found = (findings.where(F.col("patient_ipp") != PLACEHOLDER_IPP)
             .select("patient_ipp", "code_visite", day("entreele"), "id", day("date_doc"), "keyword", "sentence").distinct())
    found = materialize(found.withColumn("words", words), "distinct-findings")
    written = version(docs).where(F.col("source") == "CR").join(
        broadcast_if_small(found.select(F.col("patient_ipp").alias("ipp")).distinct()), "ipp", "left_semi")
    earlier = (explode_sentences(written, ("id", "ipp", "dateDebut"), with_labels=False, subfields=("sentence",))
               .select(F.col("ipp").alias("patient_ipp"), words, F.col("id").alias("earlier"), day_as_written("dateDebut").alias("day"))
               .where(F.col("day").isNotNull())
               .join(found.select("patient_ipp", "words").distinct(), ["patient_ipp", "words"], "left_semi").distinct())
    matches = (found.join(earlier, ["patient_ipp", "words"])
               .where((F.col("earlier") != F.col("id")) & (F.col("day") < F.least("entreele", "date_doc")))
               .groupBy(*key).agg(F.count_distinct("earlier").alias("earlier_reports"), F.min("day").alias("first_day")))
    return found.join(matches, key, "left").select(
        *key, F.coalesce("earlier_reports", F.lit(0)).cast("long").alias("earlier_reports"), "first_day",
        F.col("first_day").isNotNull().alias("copied"))
