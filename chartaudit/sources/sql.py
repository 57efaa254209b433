"""SQL sources: stored query files run with bound parameters, and queries
against an external database read in parallel over JDBC."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

#: Folder of the stored queries shipped with the library.
STORED_DIR = os.path.join(os.path.dirname(__file__), "stored")


def stored_query_path(name: str) -> str:
    return os.path.join(STORED_DIR, f"{name}.sql")


def run_stored_query(spark: SparkSession, path: str, params: Mapping[str, object] | None = None,
                     tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run the SQL file at ``path`` with named parameters bound (never
    interpolated), after registering ``tables`` as temporary views."""
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    with open(path, encoding="utf-8") as handle:
        text = handle.read()
    return spark.sql(text, args=dict(params or {}))


def jdbc_query(spark: SparkSession, url: str, query: str, *, user: str | None = None,
               password: str | None = None, driver: str | None = None,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None,
               fetch_size: int = 10_000) -> DataFrame:
    """A SQL query of an external database as a typed DataFrame.

    With a numeric ``partition_column`` and bounds, Spark issues
    ``num_partitions`` range queries in parallel; filters and projections
    applied afterwards are pushed into them."""
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", f"({query}) AS q").option("fetchsize", fetch_size))
    for key, value in (("user", user), ("password", password), ("driver", driver)):
        if value is not None:
            reader = reader.option(key, value)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partition column needs bounds and a partition count")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()
