"""What a patient's stays and reports say when read together over the years:
chronic diagnoses that a later stay lacks, tumours and their treatment, weight
lost before a stay, and whether a patient may fit a study.

All work is per patient. Rows without a patient, and the placeholder patient who
stands for many people, are left out, so the rows of one patient stay few."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartaudit.functions.codes import STAY_ID_PREFIX, code_category, diagnosis_codes, strip_namespace
from chartaudit.functions.dates import day_as_written
from chartaudit.operators.stays import dated_stays, eligible_stays, extract_stays, radiotherapy, stay_documents
from chartaudit.plans.patients import PLACEHOLDER_IPP
from chartaudit.plans.search import search_sentences
from chartaudit.session import materialize
from chartaudit.sources.tables import version

#: Diagnosis categories that a patient keeps for life: thyroid failure, diabetes, epilepsy,
#: high blood pressure, atrial fibrillation, heart failure, lung disease, kidney failure.
CHRONIC_CATEGORIES = ("E03", "E10", "E11", "G40", "I10", "I48", "I50", "J44", "N18")
#: Primary tumours: C00 to C75 and C81 to C96.
PRIMARY_TUMOUR = r"^C([0-6]\d|7[0-5]|8[1-9]|9[0-6])$"
CHEMOTHERAPY_CODES = ("Z51.1", "Z511")
SPREAD_CATEGORIES = ("C77", "C78", "C79")
MALNUTRITION_CATEGORIES = ("E40", "E41", "E42", "E43", "E44", "E45", "E46")
#: A weight in a sentence, such as "62,5 kg" but not "2 mg/kg" or "5 kg/m2".
WEIGHT = r"(?<![\p{L}\p{N}.,])(\d+(?:[.,]\d+)?)[\s\p{Z}]*[kK][gG](?![\p{L}\p{N}/])"


def _of_one_person(rows: DataFrame, patient: str = "patient_ipp") -> DataFrame:
    return rows.where(F.col(patient) != PLACEHOLDER_IPP)  # a null patient is dropped as well


def stay_diagnoses(docs: DataFrame) -> DataFrame:
    """Distinct (patient_ipp, code_visite, code) of the current billing documents,
    codes as written."""
    return (stay_documents(version(docs))
            .select(F.col("ipp").alias("patient_ipp"), strip_namespace("id", STAY_ID_PREFIX).alias("code_visite"),
                    F.explode(diagnosis_codes("diagnostics")).alias("code"))
            .where(F.col("code").isNotNull()).distinct())


def chronic_code_gaps(docs: DataFrame, start: str, end: str, categories: Sequence[str] = CHRONIC_CATEGORIES) -> DataFrame:
    """Chronic diagnoses that an eligible stay of the period lacks although an
    earlier stay of the patient has them.

    Columns: patient_ipp, code_visite, entreele, category, codes (as written on the
    earlier stays, ascending), earlier_stays, last_day (their latest discharge)."""
    coded = (_of_one_person(stay_diagnoses(docs)).withColumn("category", code_category("code"))
             .where(F.col("category").isin(list(categories)))
             .groupBy("patient_ipp", "code_visite", "category").agg(F.collect_set("code").alias("codes")))
    coded = materialize(coded, "chronic-diagnoses")
    left = dated_stays(extract_stays(version(docs))).select("patient_ipp", "code_visite", "sortie").distinct()
    earlier = coded.join(left, ["patient_ipp", "code_visite"]).withColumnRenamed("code_visite", "earlier")
    stays = _of_one_person(eligible_stays(version(docs), start, end)).select("patient_ipp", "code_visite", "entreele").distinct()
    return (stays.join(earlier, "patient_ipp").where("sortie <= entreele and earlier <> code_visite")
            .join(coded.select("patient_ipp", "code_visite", "category"), ["patient_ipp", "code_visite", "category"], "left_anti")
            .groupBy("patient_ipp", "code_visite", "entreele", "category")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("codes")))).alias("codes"),
                 F.count_distinct("earlier").alias("earlier_stays"), F.max("sortie").alias("last_day")))


def cancer_registry(docs: DataFrame) -> DataFrame:
    """Each patient's primary tumours with the first stay that names them, the first
    chemotherapy, radiotherapy and spread from then on, the days until treatment,
    and the day of the patient's first tumour record."""
    items = F.split("diagcodes", ",")
    has = lambda codes: F.arrays_overlap(items, F.array(*map(F.lit, codes)))
    stays = _of_one_person(extract_stays(version(docs))).withColumn("day", day_as_written("entreele")).where(F.col("day").isNotNull())
    stays = materialize(stays.select(
        "patient_ipp", "code_visite", "day", F.array_distinct(F.filter(items, lambda c: c.rlike(PRIMARY_TUMOUR))).alias("tumours"),
        has(CHEMOTHERAPY_CODES).alias("chemo"), radiotherapy().alias("radio"), has(SPREAD_CATEGORIES).alias("spread")), "tumour-stays")
    tumours = (stays.select("patient_ipp", "code_visite", "day", F.explode("tumours").alias("category"))
               .groupBy("patient_ipp", "category").agg(F.min("day").alias("first_day"), F.count_distinct("code_visite").alias("stays")))
    events = stays.where("chemo or radio or spread").select("patient_ipp", "day", "chemo", "radio", "spread").distinct()
    first = lambda kind: F.min(F.when(F.col(kind) & (F.col("day") >= F.col("first_day")), F.col("day"))).alias(f"{kind}_day")
    records = (version(docs).where(F.col("source") == "Fiche tumeur").groupBy(F.col("ipp").alias("patient_ipp"))
               .agg(F.min(day_as_written("dateDebut")).alias("record_day")))
    return (tumours.join(events, "patient_ipp", "left").groupBy("patient_ipp", "category", "first_day", "stays")
            .agg(first("chemo"), first("radio"), first("spread")).join(records, "patient_ipp", "left")
            .select("patient_ipp", "category", "first_day", "stays", "chemo_day", "radio_day", "spread_day",
                    F.datediff(F.least("chemo_day", "radio_day"), "first_day").alias("delay_days"), "record_day"))


def patient_weights(docs: DataFrame, lowest: int = 20, highest: int = 400) -> DataFrame:
    """Distinct (patient_ipp, day, kg) that current reports state: sentences with the
    word "poids" and exactly one weight between ``lowest`` and ``highest``."""
    read = F.transform(F.regexp_extract_all("sentence", F.lit(WEIGHT), F.lit(1)),
                       lambda w: F.replace(w, F.lit(","), F.lit(".")).try_cast("decimal(18,6)"))
    hits = search_sentences(docs, ["poids"]).select("patient_ipp", day_as_written("dateDebut").alias("day"), read.alias("read"))
    weights = F.filter("read", lambda kg: kg.between(lowest, highest))
    return (_of_one_person(hits).where(F.col("day").isNotNull()).withColumn("weights", weights)
            .where(F.size("weights") == 1).select("patient_ipp", "day", F.col("weights")[0].alias("kg")).distinct())


def weight_loss_audit(docs: DataFrame, start: str, end: str, least_pct: int = 10, within_days: int = 180,
                      categories: Sequence[str] = MALNUTRITION_CATEGORIES) -> DataFrame:
    """Eligible stays of the period without a malnutrition code during which a report
    shows a weight at least ``least_pct`` percent below one of the ``within_days``
    days before.

    One row per stay with its greatest loss; of equal ones the latest. Columns:
    patient_ipp, code_visite, from_day, from_kg, to_day, to_kg, loss_pct."""
    weights = materialize(patient_weights(docs), "patient-weights")
    coded = F.arrays_overlap(F.split("diagcodes", ","), F.array(*map(F.lit, categories)))
    stays = eligible_stays(version(docs), start, end).where(~coded).select("patient_ipp", "code_visite", "entreele", "sortie").distinct()
    during = (stays.join(weights, "patient_ipp").where(F.col("day").between(F.col("entreele"), F.col("sortie")))
              .select("patient_ipp", "code_visite", F.col("day").alias("to_day"), F.col("kg").alias("to_kg")).distinct())
    before = weights.select("patient_ipp", F.col("day").alias("from_day"), F.col("kg").alias("from_kg"))
    lost = F.col("from_kg") - F.col("to_kg")
    # Whole millionths divide to equal shares for equal losses, so that ties are ties.
    pct = (100_000_000 * lost).cast("double") / (1_000_000 * F.col("from_kg")).cast("double")
    return (during.join(before, "patient_ipp")
            .where(F.datediff("to_day", "from_day").between(1, within_days) & (100 * lost >= least_pct * F.col("from_kg")))
            .groupBy("patient_ipp", "code_visite")
            .agg(F.max(F.struct(pct.alias("loss_pct"), "to_day", "from_day", "from_kg", "to_kg")).alias("most"))
            .select("patient_ipp", "code_visite", "most.from_day", F.col("most.from_kg").cast("double").alias("from_kg"),
                    "most.to_day", F.col("most.to_kg").cast("double").alias("to_kg"), "most.loss_pct"))


def study_prescreening(docs: DataFrame, patients: DataFrame, category: str, keyword: str, excluded: str, least_age: int,
                       tags: Sequence[str] = ("SANS_NEGATION", "SANS_HYPOTHESE", "SANS_FAMILIAL")) -> DataFrame:
    """Patients with a dated stay coded with ``category``, and whether they may fit a
    study: patient_ipp, first_day, age (that year; null if unknown), mentions
    (sentences with ``keyword`` that are free of ``tags``), excluded (a stay has the
    ``excluded`` category) and fits."""
    coded = lambda name: F.array_contains(F.split("diagcodes", ","), name)
    people = (_of_one_person(extract_stays(version(docs))).groupBy("patient_ipp")
              .agg(F.min(F.when(coded(category), day_as_written("entreele"))).alias("first_day"), F.max(coded(excluded)).alias("excluded"))
              .where(F.col("first_day").isNotNull()))
    people = materialize(people, "study-patients")
    mentions = (search_sentences(docs, [keyword], patients=people.select(F.col("patient_ipp").alias("ipp")), tag_free_of=tags)
                .groupBy("patient_ipp").agg(F.count("*").alias("mentions")))
    born = (version(patients).groupBy(F.col("ipp").alias("patient_ipp")).agg(F.max("identite.anneeNaissance").alias("born")))
    old_enough = F.coalesce(F.col("age") >= least_age, F.lit(False))
    return (people.join(born, "patient_ipp", "left").join(mentions, "patient_ipp", "left").fillna(0, ["mentions"])
            .withColumn("age", F.year("first_day") - F.col("born"))
            .select("patient_ipp", "first_day", "age", "mentions", "excluded",
                    (old_enough & (F.col("mentions") > 0) & ~F.col("excluded")).alias("fits")))
