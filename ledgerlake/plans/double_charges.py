"""Customers charged more than once for one basket, which checks of transaction ids miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans import silver

#: What two charges for the same purchase share, besides the basket.
SAME = ["source_client", "customer_id", "transaction_date", "payment_amount"]
PLACE = ["source_client", "ord_file", "ord_pos"]


def repeated_charges(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Groups of valid ``transactions`` with equal client, customer, date, amount and basket.

    A basket is the record's ``items`` (SKU, quantity, price) in any order; both inputs carry
    the record's place.  Only records that share all the rest with another have their
    items gathered; they are few.
    """
    valid = transactions.filter("is_valid = 1").select("transaction_id", *SAME, "ord_file", "ord_pos")
    again = valid.groupBy(*SAME).agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    # Valid rows have a value in each of these columns, so plain equality finds them all.
    suspects = valid.join(again, SAME, "left_semi")
    baskets = items.join(suspects.select(*PLACE), PLACE, "left_semi").groupBy(*PLACE).agg(
        F.sort_array(F.collect_list(F.struct("sku", "quantity", "unit_price"))).alias("basket"))
    charges = suspects.join(baskets, PLACE, "left").groupBy(*SAME, "basket").agg(
        F.min("transaction_id").alias("first_transaction_id"), F.count("*").alias("charges")).filter("charges > 1")
    return charges.select(
        "source_client", "first_transaction_id", "customer_id", "transaction_date", "payment_amount", "charges",
        (F.col("payment_amount") * (F.col("charges") - 1)).cast("decimal(22,1)").alias("excess_amount"))


def suspected_double_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases that a customer seems to have paid for twice or more, and the amount in excess."""
    return repeated_charges(silver.transactions_detail(spark, base_dir), silver.transaction_items_detail(spark, base_dir))
