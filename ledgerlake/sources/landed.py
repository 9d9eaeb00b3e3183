"""Landed files on a Hadoop-compatible file system: listings and whole-file loads."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def relative_to(path: Column, root: str) -> Column:
    """``path`` below the folder ``root``, whatever scheme and host either is written with."""
    scheme = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"
    base = re.sub(scheme, "", root).rstrip("/")
    return F.substr(F.regexp_replace(path, scheme, ""), F.lit(len(base) + 2))


def file_inventory(spark: SparkSession, landing_dir: str, names: str = "*") -> DataFrame:
    """The files ``names`` (a shell pattern on the last part of the path) below ``landing_dir``: ``relative_path, size, last_modified``.

    Only file metadata is read (the content column is never selected), ordered by path.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", names).load(landing_dir)
             .select("path", "length", "modificationTime"))
    rel = relative_to(F.col("path"), landing_dir)
    return files.select(rel.alias("relative_path"), F.col("length").alias("size"),
                        F.col("modificationTime").alias("last_modified")).orderBy("relative_path")


def load_files(spark: SparkSession, landing_dir: str, names: str = "*") -> DataFrame:
    """One row per file ``names`` below ``landing_dir``: ``file_name, landed_at, raw_text``.

    ``file_name`` is the path relative to ``landing_dir``; ``landed_at`` is the file's
    modification time.
    """
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", names).text(landing_dir, wholetext=True)
    return files.select(relative_to(F.col("_metadata.file_path"), landing_dir).alias("file_name"),
                        F.col("_metadata.file_modification_time").alias("landed_at"), F.col("value").alias("raw_text"))
