"""Ingestion and maintenance jobs: validated document and patient tables,
version merges, the stay table and the rule sheet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartaudit.operators.rules import rule_validation


def validate_rules(rules: DataFrame, out_dir: str) -> DataFrame:
    """Write usable rules to ``out_dir/clean`` and the others, with their
    problem, to ``out_dir/quarantine``; return the validation table."""
    checked = rule_validation(rules)
    checked.where(F.col("problem").isNull()).drop("problem").write.mode("overwrite").parquet(f"{out_dir}/clean")
    checked.where(F.col("problem").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    spark = rules.sparkSession
    clean = spark.read.parquet(f"{out_dir}/clean").withColumn("problem", F.lit(None).cast("string"))
    return clean.unionByName(spark.read.parquet(f"{out_dir}/quarantine"))


# ------------------------------------------------------------- documents

def _read_back(spark, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def document_ingest(docs: DataFrame, out_dir: str) -> DataFrame:
    """Validate a document export and write it.

    Rows without a patient (``no_patient``) or with an unreadable start day
    (``bad_date``) go to ``out_dir/quarantine`` with their reason. The other
    rows, copies written once, go to ``out_dir/documents`` partitioned by
    context and source, with ``doc_day`` and ``end_day`` (days as written).
    A rerun replaces both tables."""
    from chartaudit.functions.dates import day_as_written
    from chartaudit.operators.documents import drop_copies

    reason = (F.when(F.col("ipp").isNull() | (F.trim("ipp") == ""), "no_patient")
              .when(day_as_written("dateDebut").isNull(), "bad_date"))
    tagged = docs.withColumn("reason", reason)
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    clean = (drop_copies(tagged.where(F.col("reason").isNull()).drop("reason"))
             .withColumn("doc_day", day_as_written("dateDebut"))
             .withColumn("end_day", day_as_written("dateFin")))
    clean.write.mode("overwrite").partitionBy("context", "source").parquet(f"{out_dir}/documents")
    stored = _read_back(docs.sparkSession, f"{out_dir}/documents", clean.schema)
    return stored.select("id", "ipp", "source", "context", "doc_day", "end_day", "indexed_at")


def patient_ingest(patients: DataFrame, out_dir: str) -> DataFrame:
    """Validate patient records and write one clean table per version.

    A record is set aside (``bad_stay_date``) when a stay's admission or
    discharge does not start with a valid date. Copies are written once.
    Returned: per record, its stay, linked-document and exam counts."""
    from chartaudit.functions.dates import day_as_written
    from chartaudit.operators.documents import drop_copies

    bad = F.exists(F.coalesce("sejours", F.array().cast(patients.schema["sejours"].dataType)),
                   lambda s: day_as_written(s["entreele"]).isNull() | day_as_written(s["sortie"]).isNull())
    tagged = drop_copies(patients, ("context", "ipp")).withColumn(
        "reason", F.when(bad, "bad_stay_date"))
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    clean.write.mode("overwrite").partitionBy("context").parquet(f"{out_dir}/patients")
    stored = _read_back(patients.sparkSession, f"{out_dir}/patients", clean.schema)

    def total(field: str) -> F.Column:
        return F.aggregate(F.coalesce("sejours", F.array().cast(patients.schema["sejours"].dataType)),
                           F.lit(0), lambda acc, s: acc + F.coalesce(F.size(s[field]), F.lit(0)))

    return stored.select("ipp", "context", F.coalesce(F.size("sejours"), F.lit(0)).cast("int").alias("stays"),
                         total("documents").cast("int").alias("documents"),
                         total("ecartsExamen").cast("int").alias("exams"), "updated_at")


# --------------------------------------------------------- latest tables

#: Fewest and most parts of a merged table by the hash of its key, and the rows that a
#: part and a file should have. A merge rewrites only the parts it touches.
MIN_BUCKETS, MAX_BUCKETS = 64, 1 << 16
BUCKET_ROWS, FILE_ROWS = 1_000_000, 100_000
#: A table is dealt anew when it should have this many times its parts.
REGROW = 4


def _versions(spark, target_dir: str) -> tuple[int, int, dict[int, str]]:
    """The highest version number in use, the number of buckets, and for each
    bucket its folder in the latest version that was written to the end.

    A version is stored as ``v<number>/_buckets=<n>/_key_hash=<bucket>``. One
    with another number of buckets than before holds the whole table."""
    jvm = spark.sparkContext._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    path = Path(target_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return 0, 0, {}

    def parts(folder: str, key: str) -> dict[int, str]:
        names = [s.getPath().getName() for s in fs.listStatus(Path(folder))]
        return {int(n.removeprefix(key)): f"{folder}/{n}" for n in names if n.startswith(key) and n.removeprefix(key).isdigit()}

    versions, buckets, latest = parts(target_dir, "v"), 0, {}
    for _, folder in sorted(versions.items()):
        if fs.exists(Path(folder, "_SUCCESS")):
            for count, dealt in parts(folder, "_buckets=").items():
                latest = (latest if count == buckets else {}) | parts(dealt, "_key_hash=")
                buckets = count
    return max(versions, default=0), buckets, latest


def current_version(spark, target_dir: str) -> DataFrame | None:
    """The table that :func:`merge_latest` keeps; None before the first merge
    that was written to the end."""
    *_, latest = _versions(spark, target_dir)
    return spark.read.parquet(*latest.values()) if latest else None


def _bucket_count(rows: int, bucket_rows: int) -> int:
    """The power of two that gives a bucket about ``bucket_rows`` rows or fewer."""
    return min(MAX_BUCKETS, max(MIN_BUCKETS, 1 << (rows // bucket_rows).bit_length()))


def merge_latest(batch: DataFrame, target_dir: str, key: list[str], rank: F.Column,
                 fingerprint: F.Column, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Upsert ``batch`` into the table at ``target_dir``, keeping per key the
    row with the greatest ``rank`` and the set of distinct source-row
    ``fingerprint`` values seen.

    A merge writes the buckets it touches to a new numbered folder and changes
    no other. The number of buckets follows the rows of the table: once it should
    be ``REGROW`` times what it is, the merge deals the whole table anew. Large
    buckets are written by several tasks. What an interrupted merge left is
    ignored. The result does not depend on batch order or repetition."""
    spark = batch.sparkSession
    payload = batch.columns
    number, buckets, latest = _versions(spark, target_dir)
    hashed = F.xxhash64(*key)
    incoming = batch.select(*payload, rank.alias("_rank"), F.array(fingerprint).alias("_seen"))
    stored = spark.read.parquet(*latest.values()).count() if latest else 0  # from the files' footers
    # Counted by the finest parts, since coarser ones follow from them.
    arrived = {row[0]: row[1] for row in batch.groupBy(F.pmod(hashed, F.lit(MAX_BUCKETS)).cast("int")).count().collect()}
    total = stored + sum(arrived.values())
    if (wanted := _bucket_count(total, bucket_rows)) >= max(1, buckets) * REGROW:
        buckets, earlier = wanted, list(latest.values())
    else:
        touched = {part % buckets for part in arrived}
        earlier = [path for bucket, path in latest.items() if bucket in touched]
    rows = spark.read.parquet(*earlier).unionByName(incoming) if earlier else incoming
    merged = rows.groupBy(*key).agg(
        F.max_by(F.struct(*[c for c in payload if c not in key]), "_rank").alias("_row"),
        F.max("_rank").alias("_rank"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_seen")))).alias("_seen"))
    out = merged.select(*key, "_row.*", "_rank", "_seen").select(*payload, "_rank", "_seen")
    if arrived or not latest:
        files = 1 + total // buckets // FILE_ROWS
        (out.withColumns({"_buckets": F.lit(buckets), "_key_hash": F.pmod(hashed, F.lit(buckets)).cast("int")})
         .repartition("_key_hash", F.pmod(F.hash(*key), F.lit(files))).write.mode("errorifexists")
         .partitionBy("_buckets", "_key_hash").parquet(f"{target_dir}/v{number + 1:06d}"))
    table = current_version(spark, target_dir)
    return out if table is None else table


def _context_rank() -> F.Column:
    return F.struct(F.col("indexed_at"), (F.col("context") == "current").alias("_is_current"),
                    F.col("context"))


def _contexts(docs: DataFrame) -> list[str | None]:
    """The collection versions in ``docs``: a handful, one per export."""
    return [row[0] for row in docs.select("context").distinct().orderBy("context").collect()] or [None]


def document_version_merge(docs: DataFrame, target_dir: str,
                           order: Sequence[str] | None = None) -> DataFrame:
    """Merge every collection version into the latest-document table keyed by
    (id, ipp); ``versions`` counts the distinct rows seen for the key."""
    from chartaudit.operators.documents import drop_copies

    table = None
    fp = F.sha2(F.to_json(F.struct(*[F.col(c) for c in docs.columns])), 256)
    for context in order or _contexts(docs):
        batch = drop_copies(docs.where(F.col("context").eqNullSafe(context)))
        table = merge_latest(batch, target_dir, ["id", "ipp"], _context_rank(), fp)
    return table.select("id", "ipp", "context", "indexed_at", F.size("_seen").cast("int").alias("versions"))


def stay_table_upsert(docs: DataFrame, target_dir: str,
                      order: Sequence[str] | None = None) -> DataFrame:
    """Maintain the stay table keyed by code_visite from billing documents of
    every version, applied batch by batch; the latest indexed row wins."""
    from chartaudit.operators.stays import flatten_stays, stay_documents

    cols = ["patient_ipp", "code_visite", "entreele", "sortie", "diagcodes", "actes", "indexed_at"]
    fp = F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)
    table = None
    for context in order or _contexts(docs):
        rows = flatten_stays(stay_documents(docs.where(F.col("context").eqNullSafe(context))),
                             keep=["indexed_at", "context"])
        table = merge_latest(rows, target_dir, ["code_visite"], _context_rank(), fp)
    return table.select("code_visite", "patient_ipp", "entreele", "sortie", "diagcodes", "actes", "indexed_at",
                        F.size("_seen").cast("int").alias("versions"))
