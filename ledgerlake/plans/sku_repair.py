"""Suggest which catalog SKU a sold but unknown SKU misspells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.near_text import nearest_texts
from ledgerlake.plans import silver


def sku_repair_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sold SKU that its client's catalog lacks, with the items sold under it and the
    one catalog SKU within two edits that is nearest.  Ties give no suggestion.
    """
    keys = ["source_client", "sku"]
    catalog = silver.stored(spark, base_dir, "products").filter("sku != ''").select(*keys).distinct()
    sold = silver.stored(spark, base_dir, "transaction_item").filter("sku != ''").groupBy(*keys).agg(F.count("*").alias("items"))
    unknown = sold.join(catalog, keys, "left_anti")
    near = nearest_texts(unknown.select(*keys), catalog, *keys)
    return unknown.join(near, keys, "left").select(
        *keys, "items", "distance", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("nearest")).alias("suggested_sku"))
