"""Read the raw feed tables from a folder of Parquet files, one file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.text import is_footer
from ledgerlake.schemas import CSV_FEEDS


def read_feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The raw table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_csv_feed(spark: SparkSession, base_dir: str, name: str, *,
                  drop_footers: bool = True) -> DataFrame:
    """A raw all-string CSV table, optionally without its footer rows.

    Footer rows carry 'end of file' (any case) in the first source column.
    """
    df = read_feed(spark, base_dir, name)
    if drop_footers:
        first = CSV_FEEDS[name][0]
        df = df.filter(~is_footer(F.col(first)))
    return df


def read_documents(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A landed whole-file table: ``file_name, landed_at, raw_text``."""
    return read_feed(spark, base_dir, name).select("file_name", "landed_at", "raw_text")
