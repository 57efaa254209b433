"""Placing dated events (report sentences) in the stays of their patient.

A patient can have many stays and many reports, and one placeholder patient
holds a large share of all rows. Joining on the patient alone would pair
every report with every stay of that patient before the date test. Instead
each stay is spread over the fixed-width day buckets its window touches and
each event falls in exactly one bucket; the equi-join runs on (patient,
bucket), so work grows with the pairs that can actually match and every
matching pair is produced exactly once. The events of the placeholder patient
are split into shares by their id, and its stays are repeated for each share, so
that no task gets all events of a bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Report type whose date may precede the admission, and by how many days.
LOOKBACK_TYPE = "CR d'anesthésie"
LOOKBACK_DAYS = 90
#: Width of the day buckets of the range join.
BUCKET_DAYS = 30
#: Patient ids that collect documents of many patients, and the shares that the
#: events of such a patient are split into within a bucket.
CROWDED_PATIENTS = ("000000000X",)
CROWDED_SHARES = 32


def place_in_stays(stays: DataFrame, events: DataFrame, *, stay_patient: str = "patient_ipp",
                   event_patient: str = "ipp", day: str = "day", type_col: str = "type",
                   lookback_type: str | None = LOOKBACK_TYPE, lookback_days: int = LOOKBACK_DAYS,
                   bucket_days: int = BUCKET_DAYS, crowded_shares: int = CROWDED_SHARES) -> DataFrame:
    """Pairs (stay, event) of one patient with entreele <= day <= sortie,
    or, for events of ``lookback_type``, entreele - lookback_days <= day <=
    sortie. Adds ``lookback_only`` (day before admission). Events with a
    null day pair with nothing. Events have an ``id``. Where they are whole days,
    a bucket holds few of them, and one crowded share spares repeating the stays."""
    lookback = lookback_days if lookback_type is not None else 0
    first = F.floor((F.unix_date("entreele") - lookback) / bucket_days).cast("int")
    last = F.floor(F.unix_date("sortie") / bucket_days).cast("int")
    shares = F.when(F.col(stay_patient).isin(*CROWDED_PATIENTS), F.sequence(F.lit(0), F.lit(crowded_shares - 1))).otherwise(F.array(F.lit(0)))
    share = F.when(F.col(event_patient).isin(*CROWDED_PATIENTS), F.pmod(F.hash("id"), F.lit(crowded_shares))).otherwise(0)
    s = (stays.withColumn("_bucket", F.explode(F.sequence(first, F.greatest(first, last))))
         .withColumn("_share", F.explode(shares)))
    e = (events.where(F.col(day).isNotNull())
         .withColumn("_bucket", F.floor(F.unix_date(day) / bucket_days).cast("int")).withColumn("_share", share))
    in_stay = F.col(day).between(F.col("entreele"), F.col("sortie"))
    cond = in_stay
    if lookback_type is not None:
        cond = cond | ((F.col(type_col) == lookback_type)
                       & F.col(day).between(F.date_sub("entreele", lookback_days), F.col("sortie")))
    joined = s.join(e, (s[stay_patient] == e[event_patient]) & (s["_bucket"] == e["_bucket"]) & (s["_share"] == e["_share"]))
    return (joined.where(cond).drop("_bucket", "_share")
            .withColumn("lookback_only", F.col(day) < F.col("entreele")))
