"""Versioned state tables for micro-batch jobs.

Every micro-batch writes its outputs below ``<dir>/batch=<id>`` with overwrite, so a
batch that is re-run after a failure replaces exactly what it wrote before; a
later batch reads the newest version written by an earlier batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_version(df: DataFrame, table_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")


def read_all(spark: SparkSession, table_dir: str, schema: StructType, before: int | None = None) -> DataFrame:
    """Every version of a table (with its ``batch`` column), or an empty table."""
    try:
        df = spark.read.schema(schema.add("batch", "long")).parquet(table_dir)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    if before is not None:
        df = df.filter(F.col("batch") < before)
    return df


def read_latest(spark: SparkSession, table_dir: str, schema: StructType, before: int) -> DataFrame:
    """The newest version of a snapshot table written by a batch before ``before``."""
    versions = read_all(spark, table_dir, StructType(list(schema.fields)), before)
    if "batch" not in versions.columns:
        return versions
    latest = versions.agg(F.max("batch")).first()[0]
    if latest is None:
        return spark.createDataFrame([], schema)
    return versions.filter(F.col("batch") == latest).select(*schema.fieldNames())
