"""Helpers for adding columns to tables whose own column names are unknown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores appended until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def bounded_sample(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """At most ``size`` rows, picked by a hash of ``keys``: the same ones on every run.

    Rows far from being picked are dropped where they are read, so few travel.
    """
    picked = F.xxhash64(*keys)
    share = 1.5 * size / max(1, rows.count())
    near = rows.filter(picked < int((2 * share - 1) * 2**63)) if share < 1 else rows
    return near.orderBy(picked, *keys).limit(size)
