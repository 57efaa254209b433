"""Patient-level views: timelines, overlapping stays, care episodes,
reports outside every stay, report coverage of stays, and identity groups
of patient ids that share documents.

The placeholder patient holds a large share of rows, so nothing here runs
one window task per patient (see :mod:`..operators.sequences`) or pairs all
of a patient's rows (overlaps use the day each pair starts sharing).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartaudit.functions.dates import day_as_written
from chartaudit.operators.documents import drop_copies
from chartaudit.operators.intervals import LOOKBACK_DAYS, LOOKBACK_TYPE, place_in_stays
from chartaudit.operators.sequences import prefix_within
from chartaudit.operators.stays import extract_stays
from chartaudit.plans.analytics import current_stays
from chartaudit.session import checkpoint_root, materialize
from chartaudit.sources.tables import version

#: Patient id that collects documents of unknown patients.
PLACEHOLDER_IPP = "000000000X"


def distinct_stays(docs: DataFrame) -> DataFrame:
    """Current dated stays, one row per (ipp, stay, dates)."""
    return (current_stays(docs).select(F.col("patient_ipp").alias("ipp"), "code_visite", "entreele", "sortie")
            .distinct())


def reports(docs: DataFrame, sources: Sequence[str] = ("CR",)) -> DataFrame:
    """Current reports (copies dropped) with a readable day and type label."""
    rows = drop_copies(version(docs).where(F.col("source").isin(list(sources)))
                       .select("context", "id", "ipp", "indexed_at", "dateDebut", "type"))
    return (rows.select("id", "ipp", day_as_written("dateDebut").alias("day"),
                        F.col("type.libelle").alias("type"))
            .where(F.col("day").isNotNull()))


def patient_timeline(docs: DataFrame) -> DataFrame:
    """Stays and reports of each patient in date order, numbered, with the
    days since the previous event."""
    stays = distinct_stays(docs).select("ipp", F.col("entreele").alias("day"), F.lit("stay").alias("kind"),
                                        F.col("code_visite").alias("event_id"))
    docs_ = reports(docs, ("CR", "Fiche tumeur")).select("ipp", "day", F.lit("report").alias("kind"),
                                                         F.col("id").alias("event_id"))
    events = stays.unionByName(docs_).where(F.col("ipp").isNotNull() & F.col("day").isNotNull())
    out = prefix_within(events, ["ipp"], ["day", "kind", "event_id"],
                        {"seq": ("count", None, True), "_prev_day": ("lag", "day", None)})
    return out.select("ipp", F.col("seq").cast("int").alias("seq"), "day", "kind", "event_id",
                      F.datediff("day", "_prev_day").alias("gap_days"))


def overlapping_stays(docs: DataFrame) -> DataFrame:
    """Pairs of distinct stays of one patient sharing at least one day.

    Each pair is found once, on the admission day of its later stay: that
    stay starts there and the other covers it. Work is proportional to stay
    days plus output pairs."""
    stays = distinct_stays(docs).where(F.col("sortie") >= F.col("entreele"))
    covers = stays.select("ipp", F.explode(F.sequence("entreele", "sortie")).alias("day"),
                          F.col("code_visite").alias("a"), F.col("entreele").alias("a_in"),
                          F.col("sortie").alias("a_out"))
    starts = stays.select("ipp", F.col("entreele").alias("day"), F.col("code_visite").alias("b"),
                          F.col("sortie").alias("b_out"))
    pairs = covers.join(starts, ["ipp", "day"]).where(
        (F.col("a") != F.col("b")) & ((F.col("a_in") < F.col("day"))
                                      | ((F.col("a_in") == F.col("day")) & (F.col("a") < F.col("b")))))
    return pairs.select(
        "ipp", F.least("a", "b").alias("code_visite_a"), F.greatest("a", "b").alias("code_visite_b"),
        (F.datediff(F.least("a_out", "b_out"), "day") + 1).alias("overlap_days"))


def stay_episode_chains(docs: DataFrame, gap_days: int = 1) -> DataFrame:
    """Care episodes: chains of a patient's stays where each admission is at
    most ``gap_days`` after the latest discharge so far."""
    stays = distinct_stays(docs)
    order = ["entreele", "code_visite"]
    step1 = prefix_within(stays, ["ipp"], order, {"_prev_out": ("max", "sortie", False)})
    flagged = step1.withColumn("_new", (F.col("_prev_out").isNull()
                                        | (F.col("entreele") > F.date_add("_prev_out", gap_days))).cast("long"))
    step2 = prefix_within(flagged, ["ipp"], order, {"_episode": ("sum", "_new", True)})
    episodes = step2.groupBy("ipp", "_episode").agg(
        F.min("entreele").alias("episode_start"), F.max("sortie").alias("episode_end"),
        F.count_distinct("code_visite").cast("int").alias("episode_stays"))
    return step2.join(episodes, ["ipp", "_episode"]).select(
        "code_visite", "ipp", "episode_start", "episode_end", "episode_stays")


def orphan_reports(docs: DataFrame, lookback_type: str = LOOKBACK_TYPE,
                   lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Reports in no stay of their patient, even with the look-back, with
    the fewest days to any of the patient's stays (null without stays)."""
    stays = distinct_stays(docs)
    reps = reports(docs)
    placed = place_in_stays(stays.withColumnRenamed("ipp", "patient_ipp"), reps,
                            lookback_type=lookback_type, lookback_days=lookback_days)
    orphans = reps.join(placed.select("id", "ipp").distinct(), ["id", "ipp"], "left_anti")
    # Nearest stay: latest discharge among stays admitted on or before the
    # day, earliest admission among stays admitted after it.
    events = (stays.select("ipp", F.col("entreele").alias("_at"), F.lit(0).alias("_kind"),
                           F.col("code_visite").alias("_rid"), "entreele", "sortie")
              .unionByName(orphans.select("ipp", F.col("day").alias("_at"), F.lit(1).alias("_kind"),
                                          F.concat_ws("|", "id", "ipp").alias("_rid"),
                                          F.lit(None).cast("date").alias("entreele"),
                                          F.lit(None).cast("date").alias("sortie"))))
    events = events.where(F.col("ipp").isNotNull())
    fwd = prefix_within(events, ["ipp"], ["_at", "_kind", "_rid"], {"_before": ("max", "sortie", True)})
    bwd = prefix_within(fwd, ["ipp"], [F.col("_at").desc(), F.col("_kind").asc(), F.col("_rid").asc()],
                        {"_after": ("min", "entreele", True)})
    gaps = bwd.where(F.col("_kind") == 1).select(
        "ipp", "_rid", F.least(F.datediff("_at", "_before"), F.datediff("_after", "_at")).alias("gap"))
    out = orphans.withColumn("_rid", F.concat_ws("|", "id", "ipp")).join(gaps, ["ipp", "_rid"], "left")
    return out.select("id", "ipp", "day", "type", F.col("gap").cast("int").alias("nearest_gap_days"))


def stay_document_coverage(docs: DataFrame, lookback_type: str = LOOKBACK_TYPE,
                           lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per current stay: reports within its dates, and anaesthesia reports
    reaching it only through the look-back."""
    stays = distinct_stays(docs)
    placed = place_in_stays(stays.withColumnRenamed("ipp", "patient_ipp"), reports(docs),
                            lookback_type=lookback_type, lookback_days=lookback_days)
    counts = placed.groupBy("code_visite", "patient_ipp").agg(
        F.sum((~F.col("lookback_only")).cast("long")).alias("reports"),
        F.sum(F.col("lookback_only").cast("long")).alias("lookback_reports"))
    base = stays.select("code_visite", F.col("ipp").alias("patient_ipp")).distinct()
    return base.join(counts, ["code_visite", "patient_ipp"], "left").select(
        "code_visite", F.col("patient_ipp").alias("ipp"),
        F.coalesce("reports", F.lit(0)).cast("long").alias("reports"),
        F.coalesce("lookback_reports", F.lit(0)).cast("long").alias("lookback_reports"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as (src, dst)
    string pairs: (node, label) with label the smallest node of the component.

    Each round has two steps. First every node links its larger neighbours to the
    smallest node it knows, then its smaller ones. Long chains fold up, so the
    number of rounds grows with the logarithm of the longest chain. Each round is
    stored, so the lineage stays short."""
    checkpoint_root(edges.sparkSession)
    links = edges.where("src <> dst").select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("label"))
    links = materialize(links.distinct(), "graph-links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("label").alias("node"), F.col("node").alias("label")))
        smallest = both.groupBy("node").agg(F.least("node", F.min("label")).alias("_least"))
        links = (both.where("label > node").join(smallest, "node")
                 .select(F.col("label").alias("node"), F.col("_least").alias("label")).distinct())
        smallest = links.groupBy("node").agg(F.min("label").alias("_least"))
        links = (links.join(smallest, "node").where("label <> _least").select(F.col("label").alias("node"), F.col("_least").alias("label"))
                 .unionByName(smallest.withColumnRenamed("_least", "label")).distinct())
        links = materialize(links, "graph-links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "label").cast("decimal(38,0)"))).first()
        if now == before:
            return links.unionByName(links.select(F.col("label").alias("node"), "label").distinct())
        before = now


def patient_identity_groups(docs: DataFrame, ignored: Sequence[str] = (PLACEHOLDER_IPP,)) -> DataFrame:
    """Patient ids linked (transitively) by sharing a document id, in groups
    of two or more: each ipp with the group's smallest ipp and size."""
    links = (docs.select("id", "ipp").where(F.col("ipp").isNotNull() & ~F.col("ipp").isin(list(ignored)))
             .distinct())
    hub = links.groupBy("id").agg(F.min("ipp").alias("_hub"))
    edges = (links.join(hub, "id").where(F.col("ipp") != F.col("_hub"))
             .select(F.col("ipp").alias("src"), F.col("_hub").alias("dst")).distinct())
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("group_size"))
    return (labels.join(sizes, "label").where(F.col("group_size") >= 2)
            .select(F.col("node").alias("ipp"), F.col("label").alias("group_ipp"), "group_size"))


def patient_record_rebuild(docs: DataFrame) -> DataFrame:
    """Each patient's nested record from the current documents: ipp, ``sejours``
    (stays by admission day, each with the ids of its documents) and
    ``autres_documents`` (ids of documents in no stay).

    Reports and tumour records are placed in stays by date, anaesthesia reports
    also before admission. Unreadable days are null; such stays have no documents.
    Stays meet the days of their patient's documents, each with the ids of that day,
    so no row is made for each document in each stay. The record itself lists them
    all: for the placeholder patient it grows with stays times documents, and a row
    of Spark ends at 2 GB."""
    stay = ["ipp", "code_visite", "entreele", "sortie"]
    stays = (extract_stays(version(docs)).where(F.col("patient_ipp").isNotNull())
             .select(F.col("patient_ipp").alias("ipp"), "code_visite", day_as_written("entreele").alias("entreele"),
                     day_as_written("sortie").alias("sortie")).distinct())
    # Of the types, only the one with the look-back matters to the placing.
    kind = F.when(F.col("type.libelle") == LOOKBACK_TYPE, LOOKBACK_TYPE).otherwise("").alias("type")
    files = (version(docs).where(F.col("source").isin("CR", "Fiche tumeur") & F.col("ipp").isNotNull())
             .select("id", "ipp", day_as_written("dateDebut").alias("day"), kind).distinct())
    stays, files = materialize(stays, "patient-stays"), materialize(files, "patient-documents")
    dated = stays.where(F.col("entreele").isNotNull() & F.col("sortie").isNotNull()).withColumnRenamed("ipp", "patient_ipp")
    place = ["ipp", "day", "type"]
    days = (files.where(F.col("day").isNotNull()).groupBy(*place).agg(F.collect_list("id").alias("ids"))
            .withColumn("id", F.col("day").cast("string")))
    placed = materialize(place_in_stays(dated, days, crowded_shares=1).select(*stay, "day", "type", "ids"), "placed-days")

    no_id = F.lit(None).cast("string").alias("id")
    # A document with several dates may reach a stay by more than one of them.
    filled = (stays.select(*stay).unionByName(placed.select(*stay, "ids"), allowMissingColumns=True).groupBy(*stay)
              .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("documents")))
    in_stays = files.join(placed.select(*place).distinct(), place, "left_semi")
    rest = files.select("ipp", "id").distinct().join(in_stays.select("ipp", "id"), ["ipp", "id"], "left_anti")
    record = F.struct("code_visite", "entreele", "sortie", "documents")
    # Nulls come last by a leading flag.
    entry = F.struct(F.col("entreele").isNull().alias("undated"), "entreele", "code_visite", F.col("sortie").isNull().alias("open"),
                     "sortie", record.alias("stay"))
    parts = filled.select("ipp", entry.alias("entry"), no_id).unionByName(rest.select("ipp", "id"), allowMissingColumns=True)
    return (parts.groupBy("ipp").agg(F.sort_array(F.collect_list("entry")).alias("entries"), F.sort_array(F.collect_list("id")).alias("autres_documents"))
            .select("ipp", F.transform("entries", lambda x: x["stay"]).alias("sejours"), "autres_documents"))
