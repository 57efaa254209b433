"""Monitoring and data-quality reports over the collection: code
frequencies, billing groups, stay lengths, tagger profile, late documents,
date formats, duplicates, rule coverage and patient/stay consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartaudit.functions import codes as C
from chartaudit.functions.dates import day_as_written
from chartaudit.operators.documents import drop_copies
from chartaudit.operators.stays import STAY_SOURCE, dated_stays, extract_stays
from chartaudit.session import broadcast_if_small
from chartaudit.sources.tables import version

#: Context tags a sentence may be flagged free of, as the tagger writes them.
SANS_TAGS = ("SANS_NEGATION", "SANS_HYPOTHESE", "SANS_ATCD", "SANS_FAMILIAL", "SANS_HEADER",
             "SANS_METASTASE", "SANS_TITLE")

#: Date layouts recognised by the date-format audit, in order of test.
_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"
DATE_CLASSES = (
    ("iso_millis", _ISO + r"\.\d{3}([+-]\d{2}:?\d{2}|Z)$"),
    ("iso_z", _ISO + r"Z$"),
    ("iso_offset", _ISO + r"[+-]\d{4}$"),
)


def current_stays(docs: DataFrame) -> DataFrame:
    """Flattened current stays with readable admission and discharge days."""
    return dated_stays(extract_stays(version(docs)))


def _utc_date(ts) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def code_frequency(docs: DataFrame) -> DataFrame:
    """Stays per (diagnosis category, admission year), and those where the
    category comes from the principal diagnosis."""
    stays = drop_copies(version(docs).where(F.col("source") == STAY_SOURCE)
                        .select("context", "id", "ipp", "indexed_at", "dateDebut", "diagnostics"))
    rows = (stays.withColumn("_day", day_as_written("dateDebut")).where(F.col("_day").isNotNull())
            .select(C.strip_namespace("id", C.STAY_ID_PREFIX).alias("code_visite"),
                    F.year("_day").alias("year"), F.explode("diagnostics").alias("d"))
            .where(F.col("d.uri").isNotNull()))
    code = C.strip_namespace(F.col("d.uri"), C.DIAGNOSIS_PREFIX)
    rows = rows.select("code_visite", "year", F.substring(code, 1, 3).alias("category"),
                       (F.col("d.type") == "principal").alias("_principal"))
    return rows.groupBy("category", "year").agg(
        F.count_distinct("code_visite").alias("stays"),
        F.count_distinct(F.when(F.col("_principal"), F.col("code_visite"))).alias("principal_stays"))


def _stays_with_groups(docs: DataFrame, groups: DataFrame) -> DataFrame:
    stays = current_stays(docs).select(
        "code_visite", F.datediff("sortie", "entreele").alias("days"))
    pairs = groups.select("code_visite", "ghm_code").distinct()
    return stays.join(pairs, "code_visite")


def group_severity_profile(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct stays and mean length per (group root, severity level)."""
    joined = _stays_with_groups(docs, groups).where(F.length("ghm_code") == 6)
    per_stay = (joined.groupBy(F.substring("ghm_code", 1, 5).alias("root"),
                               F.substring("ghm_code", 6, 1).alias("severity"), "code_visite")
                .agg(F.min("days").alias("days")))
    return per_stay.groupBy("root", "severity").agg(
        F.count(F.lit(1)).alias("stays"), F.avg("days").alias("mean_days"))


def stay_length_quantiles(docs: DataFrame, groups: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Distinct stays and approximate median and 90th percentile of length
    per billing group (a null group is its own group)."""
    per_stay = (_stays_with_groups(docs, groups).groupBy("ghm_code", "code_visite")
                .agg(F.min("days").alias("days")))
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return (per_stay.groupBy("ghm_code").agg(F.count(F.lit(1)).alias("stays"), q.alias("_q"))
            .select("ghm_code", "stays", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def tag_profile(sentences: DataFrame, tags=SANS_TAGS) -> DataFrame:
    """Share of body sentences flagged free of each context, per document
    type. One aggregation pass; the tag columns are unpivoted afterwards."""
    body = sentences.where(F.col("tagSans").isNotNull() & (F.col("sentence_type") == "texte"))
    counts = body.groupBy("type").agg(
        F.count(F.lit(1)).alias("sentences"),
        *[F.sum(F.array_contains("tagSans", t).cast("long")).alias(t) for t in tags])
    long = counts.unpivot(["type", "sentences"], list(tags), "tag", "with_tag")
    return long.select("type", "tag", "sentences", F.col("with_tag").cast("long"),
                       (F.col("with_tag") / F.col("sentences")).alias("share"))


def late_arrivals(docs: DataFrame, delay_days: int = 30) -> DataFrame:
    """Current documents indexed more than ``delay_days`` after their day
    (discharge day for stays, start day otherwise)."""
    rows = drop_copies(version(docs).select("context", "id", "ipp", "indexed_at", "source",
                                            "dateDebut", "dateFin"))
    day = F.when(F.col("source") == STAY_SOURCE, day_as_written("dateFin")).otherwise(
        day_as_written("dateDebut"))
    out = rows.withColumn("day", day).where(F.col("day").isNotNull()).withColumn(
        "delay_days", F.datediff(_utc_date(F.col("indexed_at")), F.col("day")))
    return out.where(F.col("delay_days") > delay_days).select(
        "id", "ipp", "source", "day", "indexed_at", F.col("delay_days").cast("int"))


def date_format_audit(docs: DataFrame) -> DataFrame:
    """Row counts per (source, date field, layout class)."""
    long = docs.select("source", F.stack(F.lit(2), F.lit("dateDebut"), "dateDebut",
                                         F.lit("dateFin"), "dateFin").alias("field", "value"))
    v = F.col("value")
    valid = day_as_written(v).isNotNull()
    fmt = F.when(v.isNull(), "null").when(F.trim(v) == "", "empty")
    for name, pattern in DATE_CLASSES:
        fmt = fmt.when(v.rlike(pattern), F.when(valid, name).otherwise("invalid_date"))
    fmt = fmt.otherwise("other")
    return long.groupBy("source", "field", fmt.alias("format")).agg(F.count(F.lit(1)).alias("values"))


def duplicate_documents(docs: DataFrame) -> DataFrame:
    """(context, id) groups with more than one row: rows, distinct rows and
    distinct patients. Whole-row comparison runs only on repeated ids."""
    counts = docs.groupBy("context", "id").agg(F.count(F.lit(1)).alias("rows"),
                                               F.count_distinct("ipp").alias("patients"))
    repeated = counts.where(F.col("rows") > 1)
    rows = docs.join(repeated.select("context", "id"), ["context", "id"], "left_semi")
    distinct_rows = rows.dropDuplicates().groupBy("context", "id").agg(
        F.count(F.lit(1)).alias("distinct_rows"))
    return repeated.join(distinct_rows, ["context", "id"]).select(
        "context", "id", "rows", "distinct_rows", "patients")


def rule_code_usage(rules: DataFrame, docs: DataFrame) -> DataFrame:
    """Per code named by a rule: distinct keywords naming it and distinct
    current stays already coded with it (exact item of diagcodes)."""
    rule_codes = (rules.select("keyword", F.explode(C.code_list("codes")).alias("code"))
                  .groupBy("code").agg(F.count_distinct("keyword").alias("rules")))
    stays = extract_stays(version(docs)).select(
        "code_visite", F.explode(F.split("diagcodes", ",")).alias("code")).distinct()
    used = (stays.join(broadcast_if_small(rule_codes.select("code")), "code")
            .groupBy("code").agg(F.count_distinct("code_visite").alias("stays")))
    return rule_codes.join(used, "code", "left").select(
        "code", "rules", F.coalesce("stays", F.lit(0)).cast("long").alias("stays"))


def stay_group_conflicts(groups: DataFrame) -> DataFrame:
    """Stays with two or more distinct non-blank groups, or a blank one."""
    blank = F.col("ghm_code").isNull() | (F.trim("ghm_code") == "")
    agg = groups.groupBy("code_visite").agg(
        F.array_sort(F.collect_set(F.when(~blank, F.col("ghm_code")))).alias("groups"),
        F.sum(blank.cast("long")).alias("blank_rows"), F.count(F.lit(1)).alias("rows"))
    return agg.where((F.size("groups") >= 2) | (F.col("blank_rows") > 0))


def patient_stay_consistency(patients: DataFrame, docs: DataFrame) -> DataFrame:
    """Stays listed on one side only (patient records or billing documents),
    or under different patients on the two sides."""
    record = (version(patients).select("ipp", F.explode("sejours").alias("s"))
              .select("ipp", F.col("s.code_visite").alias("code_visite"))
              .where(F.col("code_visite").isNotNull()).distinct()
              .groupBy("code_visite").agg(F.array_sort(F.collect_set("ipp")).alias("_r")))
    documents = (current_stays(docs).select(F.col("patient_ipp").alias("ipp"), "code_visite").distinct()
                 .groupBy("code_visite").agg(F.array_sort(F.collect_set("ipp")).alias("_d")))
    both = record.join(documents, "code_visite", "full")
    out = both.select(
        "code_visite", F.col("_r").isNotNull().alias("in_record"),
        F.col("_d").isNotNull().alias("in_documents"),
        F.col("_r")[0].alias("record_ipp"), F.col("_d")[0].alias("document_ipp"), "_r", "_d")
    differs = ~F.col("in_record") | ~F.col("in_documents") | (F.col("_r") != F.col("_d"))
    return out.where(differs).drop("_r", "_d")


def near_duplicate_reports(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of distinct current reports and tumour records whose texts are
    nearly the same (Jaccard index of 5-token shingles)."""
    from chartaudit.operators.similarity import near_duplicates

    reports = drop_copies(version(docs).where(F.col("source").isin("CR", "Fiche tumeur") & F.col("texte").isNotNull())
                          .select("context", "id", "ipp", "indexed_at", "texte"))
    return near_duplicates(reports, ("id", "ipp"), "texte", threshold)
