"""Sentence search: which sentences of which reports match which keywords.

The search scans the documents once for all keywords: document filters
first (pushed to the scan), then sentence unnesting with only the needed
fields, tag filters, and the anchor-token match of :mod:`..operators.matching`.
Exact copies of a document are merged after matching, on the small set of
hits rather than on the whole collection.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chartaudit.functions.dates import day_as_written
from chartaudit.operators.documents import cohort_filter, source_filter, type_id_filter
from chartaudit.operators.matching import keyword_matches
from chartaudit.operators.rules import rule_clauses
from chartaudit.operators.sentences import explode_sentences, free_of_tags, with_tags
from chartaudit.session import materialize, spread
from chartaudit.sources.tables import CURRENT, version

#: Default sources of a sentence search.
SEARCH_SOURCES = ("CR",)

#: Columns of a search result, in order.
HIT_COLUMNS = ("providerOrganisation", "dateDebut", "titre", "service", "ipp", "sousType",
               "source", "id", "type", "keyword", "patient_ipp", "sentence", "tagSans",
               "sentence_order", "offset")

#: Columns that identify one hit: copies of a document give the same values.
HIT_KEY = ("keyword", "id", "ipp", "indexed_at", "offset")


def keyword_frame(spark: SparkSession, keywords: DataFrame | Iterable[str]) -> DataFrame:
    """Distinct keywords as a one-column DataFrame."""
    if isinstance(keywords, DataFrame):
        return keywords.select("keyword").where(F.col("keyword").isNotNull()).distinct()
    schema = StructType([StructField("keyword", StringType())])
    return spark.createDataFrame([(k,) for k in dict.fromkeys(keywords)], schema)


def search_sentences(docs: DataFrame, keywords: DataFrame | Iterable[str], *,
                     patients: Iterable[str] | DataFrame | None = None,
                     patient_low: str | None = None, patient_high: str | None = None,
                     sources: Sequence[str] | None = SEARCH_SOURCES,
                     types: Sequence[str] | None = None, ids: Sequence[str] | None = None,
                     tag_with: Sequence[str] = (), tag_free_of: Sequence[str] = (),
                     context: str | None = CURRENT, spans: DataFrame | None = None,
                     carried_tags: bool = False) -> DataFrame:
    """Sentences of a cohort's documents matching keywords and carrying the
    required context tags, with their document's fields.

    One row per (keyword, document, sentence); all matching sentences are
    returned. An id list replaces the type list. ``docs`` is the document
    table as read. ``spans`` (patient_ipp, _lo, _hi) optionally keeps only
    documents whose day (as written) falls in their patient's span; it is
    applied as a semi join before any sentence is unnested. ``context=None``
    searches every collection version and adds its name to the hits;
    ``carried_tags`` adds the tags that each sentence carries, ``tagAvec``."""
    spark = docs.sparkSession
    own = ["context"] if context is None else []
    fields = ["id", "ipp", "indexed_at", "source", "dateDebut", "titre", "service", "providerOrganisation", *own]
    d = docs if context is None else version(docs, context)
    d = source_filter(d, sources)
    d = type_id_filter(d, types, ids)
    if not isinstance(patients, DataFrame):
        d = cohort_filter(d, patients, patient_low, patient_high)
    d = spread(d.select(*fields, "type", "sousType", "phrases"))
    if isinstance(patients, DataFrame):
        d = cohort_filter(d, patients, patient_low, patient_high)
    if spans is not None:
        day = day_as_written("dateDebut")
        d = d.join(spans, (F.col("ipp") == F.col("patient_ipp")) & day.between(F.col("_lo"), F.col("_hi")),
                   "left_semi")
    needed = ["sentence", "sentence_order", "tagSans"] + (["tagAvec"] if tag_with or carried_tags else [])
    sentences = explode_sentences(d, fields=fields, subfields=needed)
    sentences = free_of_tags(with_tags(sentences, tag_with), tag_free_of)
    sentences = sentences.drop("sentence_type", *([] if carried_tags else ["tagAvec"]))
    clauses = rule_clauses(keyword_frame(spark, keywords))
    hits = keyword_matches(sentences, clauses, distinct_on=["id", "ipp", "indexed_at", "offset", *own])
    return hits.select(*HIT_COLUMNS[:10], F.col("ipp").alias("patient_ipp"), *HIT_COLUMNS[11:], "indexed_at", *own,
                       *(["tagAvec"] if carried_tags else []))


def search_result(hits: DataFrame) -> DataFrame:
    """The public columns of a search, in order."""
    return hits.select(*HIT_COLUMNS)


def matches_over_all_sources(docs: DataFrame, keywords: DataFrame | Iterable[str],
                             context: str = CURRENT) -> DataFrame:
    """Every keyword against every sentence of one version, all sources, no
    tag or cohort filter: (keyword, id, ipp, offset, sentence)."""
    hits = search_sentences(docs, keywords, sources=None, context=context)
    return hits.select("keyword", "id", "ipp", "offset", "sentence")


def hit_count(docs: DataFrame, keywords: DataFrame | Iterable[str], **search) -> DataFrame:
    """Distinct matching document ids per keyword, zeros included."""
    spark = docs.sparkSession
    kw = keyword_frame(spark, keywords)
    hits = search_sentences(docs, kw, **search)
    counts = hits.groupBy("keyword").agg(F.count_distinct("id").alias("documents"))
    return (kw.join(counts, "keyword", "left")
            .select("keyword", F.coalesce("documents", F.lit(0)).cast("long").alias("documents")))


def nested_match(docs: DataFrame, keywords: DataFrame | Iterable[str], **search) -> DataFrame:
    """(keyword, document) pairs where one single sentence matches the
    keyword and holds the required tags; ``sentences`` counts them."""
    hits = search_sentences(docs, keywords, **search)
    return (hits.groupBy("keyword", "id", "ipp")
            .agg(F.count(F.lit(1)).cast("int").alias("sentences")))


def top_sentences_per_doc(hits: DataFrame, k: int = 3) -> DataFrame:
    """At most ``k`` hits per (keyword, id, ipp), smallest offsets first."""
    w = Window.partitionBy("keyword", "id", "ipp").orderBy("offset")
    return (hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("keyword", "id", "ipp", "offset", F.col("rank").cast("int"), "sentence"))


def keyword_limit(hits: DataFrame, n: int = 1_000_000) -> DataFrame:
    """Keep the hits of the first ``n`` distinct document ids per keyword (ids
    in ascending order); ``n = 0`` keeps everything. Documents are numbered
    per keyword over range-partitioned chunks, so a keyword matching a large
    share of the collection is not ranked by a single task."""
    from chartaudit.operators.sequences import prefix_within

    if n == 0:
        return hits
    docs = hits.select("keyword", "id").distinct()
    ranked = prefix_within(docs, ["keyword"], ["id"], {"_r": ("count", None, True)})
    kept = ranked.where(F.col("_r") <= n).drop("_r")
    return hits.join(kept, ["keyword", "id"], "left_semi")


def hit_order(hits: DataFrame) -> DataFrame:
    """Hits numbered 1..n by patient_ipp, keyword, dateDebut, id, offset
    (nulls first). The global order uses a range-partitioned sort, and
    positions are offsets of per-partition counts, so no single task holds
    the whole result."""
    keys = ["patient_ipp", "keyword", "dateDebut", "id", "offset"]
    ordered = hits.select(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in keys])
    indexed = ordered.withColumn("_part", F.spark_partition_id()) \
        .withColumn("_mono", F.monotonically_increasing_id())
    # Planned a second time, the ranges would come from another sample.
    indexed = materialize(indexed, "ordered-hits")
    sizes = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.withColumn("_start", F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).fillna(0, ["_start"])
    local = Window.partitionBy("_part").orderBy("_mono")
    return (indexed.join(F.broadcast(starts.select("_part", "_start")), "_part")
            .withColumn("position", (F.col("_start") + F.row_number().over(local)).cast("long"))
            .select("position", *keys))


def hit_union(labelled: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Append labelled searches, keeping repeats."""
    out = None
    for label, hits in labelled:
        part = hits.select(F.lit(label).alias("search"), "keyword", "id", "ipp", "offset")
        out = part if out is None else out.unionByName(part)
    return out


def approx_patients_per_keyword(matches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null patients per keyword (HyperLogLog++)."""
    return (matches.groupBy("keyword")
            .agg(F.approx_count_distinct("ipp", rsd).cast("long").alias("patients")))


def monthly_mention_trend(hits: DataFrame) -> DataFrame:
    """Patients and sentences per (keyword, month of the report day)."""
    day = F.try_to_date(F.substring("dateDebut", 1, 10), "yyyy-MM-dd")
    return (hits.withColumn("_day", day).where(F.col("_day").isNotNull())
            .groupBy("keyword", F.date_format("_day", "yyyy-MM").alias("month"))
            .agg(F.count_distinct("ipp").alias("patients"), F.count(F.lit(1)).alias("sentences")))
