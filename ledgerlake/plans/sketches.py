"""Approximate summaries with bounded error, computed by mergeable sketches.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (Greenwald-
Khanna summaries) both combine partial states map-side, so their cost per group is
bounded by the sketch size, not by the number of rows in the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.parse import valid_email
from ledgerlake.plans import silver
from ledgerlake.sources.tables import read_csv_feed

#: Relative standard deviation asked of the distinct-count sketches.
DISTINCT_RSD = 0.005
#: Accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _ascii_lower(col: F.Column) -> F.Column:
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def approx_distinct_customers_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct purchasing customers per client and month (valid transactions)."""
    valid = silver.stored(spark, base_dir, "transactions").filter(F.col("is_valid") == 1)
    return valid.groupBy("source_client", F.trunc("transaction_date", "month").alias("month")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("customers_estimate"))


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of valid amounts per client."""
    valid = silver.stored(spark, base_dir, "transactions").filter(
        (F.col("is_valid") == 1) & F.col("payment_amount").isNotNull())
    q = F.percentile_approx("payment_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = valid.groupBy("source_client").agg(F.count("*").alias("n"), q.alias("q"))
    return agg.select("source_client", F.col("n").cast("bigint"),
                      *[F.col("q")[i].cast("decimal(12,1)").alias(n) for i, n in
                        enumerate(("p50", "p90", "p99"))])


def approx_distinct_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct valid e-mail addresses per client, case ignored."""
    a = read_csv_feed(spark, base_dir, "clienta_customers").select(F.lit("A").alias("source_client"), "email")
    c = read_csv_feed(spark, base_dir, "clientc_customers").select(F.lit("C").alias("source_client"), "email")
    rows = a.unionByName(c).filter(valid_email(F.col("email")))
    return rows.groupBy("source_client").agg(
        F.approx_count_distinct(_ascii_lower(F.col("email")), DISTINCT_RSD).cast("double")
        .alias("emails_estimate"))


def heavy_hitter_skus(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """SKUs holding at least ``share`` of a client's units sold.

    Units per SKU are a combinable sum (one partial row per SKU and map task), so the
    count is exact at no more cost than a sketch; the threshold then needs only the
    client totals.
    """
    items = silver.stored(spark, base_dir, "transaction_item").filter(
        (F.col("is_valid") == 1) & F.col("sku").isNotNull() & (F.col("quantity") > 0))
    per = items.groupBy("source_client", "sku").agg(F.sum("quantity").alias("units"))
    tot = per.groupBy("source_client").agg(F.sum("units").alias("u"))
    j = per.join(F.broadcast(tot), "source_client")
    return j.filter(F.col("units") >= F.lit(share) * F.col("u")).select(
        "source_client", "sku", F.col("units").cast("double").alias("est_units"))
