"""Removing patients whose records have been kept long enough."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartaudit.functions.codes import STAY_ID_PREFIX, strip_namespace
from chartaudit.functions.dates import day_as_written
from chartaudit.operators.stays import STAY_SOURCE
from chartaudit.plans.patients import PLACEHOLDER_IPP
from chartaudit.session import broadcast_if_small, materialize


def _last_seen(docs: DataFrame, patients: DataFrame) -> DataFrame:
    """For each ipp its rows in both tables and the latest readable day in them."""
    no_rows = F.lit(0).cast("long")
    latest = lambda a, b: F.greatest(day_as_written(a), day_as_written(b))  # nulls are skipped
    stay_days = F.array_max(F.transform("sejours", lambda s: latest(s["entreele"], s["sortie"])))
    seen = (docs.groupBy("ipp").agg(F.max(latest("dateDebut", "dateFin")).alias("last_day"),
                                    F.count("*").alias("documents")).withColumn("records", no_rows)
            .unionByName(patients.groupBy("ipp").agg(F.max(stay_days).alias("last_day"), F.count("*").alias("records"))
                         .withColumn("documents", no_rows)))
    return seen.where(F.col("ipp").isNotNull()).groupBy("ipp").agg(
        F.max("last_day").alias("last_day"), F.sum("documents").alias("documents"), F.sum("records").alias("records"))


def _outdated(cut_off: str) -> Column:
    return F.coalesce(F.col("last_day") < F.to_date(F.lit(cut_off)), F.lit(False)) & (F.col("ipp") != PLACEHOLDER_IPP)


def retention_purge(docs: DataFrame, patients: DataFrame, billing_groups: DataFrame, cut_off: str, out_dir: str) -> DataFrame:
    """Write the three tables to ``out_dir`` without the patients last seen before
    ``cut_off``, and a log of those patients to ``out_dir/purged``; return the log:
    ipp, last_day and the rows removed from each table.

    A patient's last day is the latest readable one in any version of their documents
    and stays. Patients without any, rows without a patient and the placeholder patient
    are kept. Billing rows go with a stay that belongs to purged patients alone. The
    given tables are not changed; a purge of the written ones removes nothing."""
    people = materialize(_last_seen(docs, patients).withColumn("purged", _outdated(cut_off)), "last-seen")
    purged = people.where("purged").drop("purged")
    owners = (docs.where(F.col("source") == STAY_SOURCE).select("ipp", strip_namespace("id", STAY_ID_PREFIX).alias("code_visite"))
              .unionByName(patients.select("ipp", F.explode("sejours.code_visite").alias("code_visite")))
              .where("ipp is not null and code_visite is not null").distinct())
    stays = materialize(owners.join(people.select("ipp", "purged"), "ipp"), "stay-owners")
    removed_stays = stays.groupBy("code_visite").agg(F.every("purged").alias("purged")).where("purged").select("code_visite")
    removed_stays = materialize(removed_stays, "purged-stays")

    gone = broadcast_if_small(purged.select("ipp"))
    docs.join(gone, "ipp", "left_anti").select(docs.columns).write.mode("overwrite").parquet(f"{out_dir}/clinical_docs.parquet")
    patients.join(gone, "ipp", "left_anti").select(patients.columns).write.mode("overwrite").parquet(f"{out_dir}/patient_records.parquet")
    (billing_groups.join(broadcast_if_small(removed_stays), "code_visite", "left_anti").select(billing_groups.columns)
     .write.mode("overwrite").parquet(f"{out_dir}/billing_groups.parquet"))

    billed = billing_groups.join(removed_stays, "code_visite", "left_semi").groupBy("code_visite").agg(F.count("*").alias("billing_rows"))
    rows = stays.join(billed, "code_visite").groupBy("ipp").agg(F.sum("billing_rows").alias("billing_rows"))
    log = purged.join(rows, "ipp", "left").fillna(0, ["billing_rows"]).select("ipp", "last_day", "documents", "records", "billing_rows")
    log.write.mode("overwrite").parquet(f"{out_dir}/purged")
    return docs.sparkSession.read.parquet(f"{out_dir}/purged")
