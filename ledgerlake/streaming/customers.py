"""Customer master over time: per-file merges and a versioned change history."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.parse import parse_flag
from ledgerlake.operators.dedup import keep_first
from ledgerlake.operators.sequence import change_versions
from ledgerlake.plans import silver
from ledgerlake.session import fresh_path
from ledgerlake.sources.tables import read_csv_feed


def _customer_feeds(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_csv_feed(spark, base_dir, "clienta_customers"),
            read_csv_feed(spark, base_dir, "clientc_customers"))


def customer_change_history(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Versions of each customer's e-mail, tier and active flag across the files that
    carried it (a new version whenever one of them changes, NULL equal to NULL).

    Written to ``output`` (a new folder by default) and read back.
    """
    a, c = _customer_feeds(spark, base_dir)
    rows = silver.customer_rows(a, c).filter(F.col("customer_id").isNotNull() & (F.col("customer_id") != ""))
    rows = rows.dropDuplicates(["source_client", "customer_id", "src_file", "src_line"]).select(
        "source_client", "customer_id", "email", "tier", parse_flag(F.col("active_text")).alias("is_active"),
        "src_file", "src_line")
    rows = change_versions(rows, ["source_client", "customer_id"], ["src_file", "src_line"],
                           ["email", "tier", "is_active"])
    versions = rows.groupBy("source_client", "customer_id", "version").agg(
        F.min(F.struct("src_file", "src_line", "email", "tier", "is_active")).alias("first"),
        F.count("*").alias("rows"))
    latest = versions.groupBy(F.col("source_client").alias("_c"), F.col("customer_id").alias("_k")).agg(
        F.max("version").alias("_last"))
    versions = versions.join(latest, (F.col("source_client") == F.col("_c")) & (F.col("customer_id") == F.col("_k")))
    out = versions.select(
        "source_client", "customer_id", F.col("version").cast("int"), F.col("first.email").alias("email"),
        F.col("first.tier").alias("tier"), F.col("first.is_active").cast("int").alias("is_active"),
        F.col("first.src_file").alias("from_file"), F.col("first.src_line").cast("bigint").alias("from_line"),
        F.col("rows").cast("bigint"), (F.col("version") == F.col("_last")).alias("is_current"))
    path = output or fresh_path(spark, "customer_history")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def merge_customer_files(spark: SparkSession, base_dir: str, state_dir: str) -> DataFrame:
    """Add landed customer files that are not yet in the customer master kept in ``state_dir``.

    Each file has a folder with its first row per customer, which appears as a whole or not
    at all; a file with a folder has been applied.  A run that was stopped resumes with the
    files that are missing, in whatever order they landed.  Returns the master as it stands.
    """
    rows = silver.customer_rows(*_customer_feeds(spark, base_dir))
    merged = _merged_rows(spark, state_dir, rows)
    new = rows.join(merged.select("src_file").distinct(), "src_file", "left_anti") if merged else rows
    keep_first(new, ["src_file", "source_client", "customer_id"], ["src_line"]).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("src_file").parquet(f"{state_dir}/customers")
    return silver.master_of(_merged_rows(spark, state_dir, rows))


def _merged_rows(spark: SparkSession, state_dir: str, like: DataFrame) -> DataFrame | None:
    try:
        return spark.read.schema(like.schema).parquet(f"{state_dir}/customers").select(*like.columns)
    except AnalysisException:  # nothing merged yet
        return None


def incremental_customer_merge(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge every landed customer file into the master (see :func:`merge_customer_files`)."""
    return merge_customer_files(spark, base_dir, state_dir or fresh_path(spark, "customer_merge"))
