"""Streaming ingestion of landed XML fragments and JSON documents: entry points.

Landed files arrive in a landing folder (``xml/`` and ``json/`` sub-folders of
Parquet files with ``file_name, landed_at, raw_text``).  The streaming query in
:mod:`ledgerlake.streaming.assemble` turns them into bronze records; its
checkpoint records which files were processed and holds unfinished XML records,
so a stop and restart loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LANDED_SCHEMA = StructType().add("file_name", "string").add("landed_at", "timestamp").add("raw_text", "string")

#: ``landed_at`` is that of the record's first file; ``complete_at`` and ``complete_file``
#: tell which file completed it.  Feeds: ``xml``, ``json``, and ``xml_unclosed`` for records
#: that another one follows before they close.
RECORD_SCHEMA = (StructType().add("feed", "string").add("file_name", "string").add("position", "integer")
                 .add("record_text", "string").add("landed_at", "timestamp")
                 .add("complete_at", "timestamp").add("complete_file", "string"))


def fragment_number(file_name: Column) -> Column:
    """The fragment number: digits after the last underscore, before the extension."""
    return F.regexp_extract(file_name, r"_(\d+)(\.[^./_]*)?$", 1).cast("long")


def run_file_ingest(spark: SparkSession, landing_dir: str, state_dir: str,
                    files_per_trigger: int = 8) -> DataFrame:
    """Process every file now in ``landing_dir`` that earlier runs did not, then stop.

    Returns the bronze records gathered so far by all runs using ``state_dir``:
    ``feed, file_name, position, record_text`` and when they landed.
    """
    from ledgerlake.streaming import assemble
    return assemble.run_ingest(spark, landing_dir, state_dir, files_per_trigger)


def ingested_records(spark: SparkSession, state_dir: str) -> DataFrame:
    """Records written so far."""
    return spark.read.parquet(f"{state_dir}/records")


def run_transaction_append(spark: SparkSession, landing_dir: str, state_dir: str,
                           files_per_trigger: int = 8) -> None:
    """Ingest newly landed files, append their silver transaction rows and update the
    running revenue reports; every step resumes from its checkpoint in ``state_dir``."""
    from ledgerlake.streaming import stateful

    run_file_ingest(spark, landing_dir, state_dir, files_per_trigger)
    stateful.run_silver_stream(spark, state_dir)
    stateful.run_revenue_stream(spark, state_dir)
    stateful.run_watermarked_stream(spark, state_dir)
