"""Access to the clinical tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartaudit.sources.schemas import TABLE_SCHEMAS

CURRENT = "current"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one clinical table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


class ClinicalTables:
    """The five tables of one collection folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def documents(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "clinical_docs")

    def patients(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "patient_records")

    def billing_groups(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "billing_groups")

    def rules(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "keyword_rules")

    def files(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "source_files")


def version(docs: DataFrame, context: str = CURRENT) -> DataFrame:
    """Rows of one collection version; the filter reaches the Parquet scan."""
    return docs.filter(F.col("context") == F.lit(context))
