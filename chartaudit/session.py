"""Session helpers: a configured SparkSession, shared work folders and
size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most bytes, written as JSON, that a side may have to be broadcast explicitly.
BROADCAST_MAX_BYTES = 64 << 20


def build_session(app_name: str = "chartaudit", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC days, adaptive
    execution with skew handling, Arrow transfer for pandas functions."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a fresh folder is created and registered. On a cluster an absent setting
    is an error: a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    folder = tempfile.mkdtemp(prefix="chartaudit-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for the tables one run of ``job`` writes, under the
    shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/chartaudit-output/{job}/{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after measuring it.

    Use for control tables (rules, parsed clauses) whose size is not bounded
    by construction; above ``max_bytes`` the planner keeps a shuffle join.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Redistribute ``df`` round-robin when it has fewer partitions than the
    cluster has cores, so text-heavy work that follows is not confined to a
    few tasks. Large inputs already arrive in many splits and pass through
    unchanged (the check only plans the scan; it runs no job)."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def materialize(df: DataFrame, label: str = "table", single_file: bool = False) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and
    return the stored table.

    This cuts the lineage like a reliable checkpoint, but computes the input
    once (an eager checkpoint of an unpersisted plan computes it twice), and
    the stored files give the planner exact sizes for its join choices.
    ``single_file`` is for control tables derived from the rules, which
    stay small whatever the size of the collection."""
    spark = df.sparkSession
    if single_file:
        df = df.coalesce(1)
    path = f"{checkpoint_root(spark).rstrip('/')}/chartaudit-tables/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
