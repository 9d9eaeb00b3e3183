"""Prices over time and revenue in one currency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.plans import silver
from ledgerlake.sources.tables import read_feed


def _record_key() -> Column:
    """Identifies the record that a stored transaction or item came from."""
    return F.concat_ws("#", "ord_file", "ord_pos").alias("record")


def item_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per SKU and month, the spread of sold unit prices against the catalog price.

    Items are first counted per price, so a best-seller is a few rows when its quartiles
    are taken.  A quartile is a price that was paid, never a value between two.
    """
    items = silver.transaction_items_detail(spark, base_dir).filter("is_valid = 1").select("source_client", _record_key(), "sku", "unit_price")
    dates = silver.transactions_detail(spark, base_dir).select("source_client", _record_key(), F.trunc("transaction_date", "month").alias("month"))
    key = ["source_client", "sku", "month"]
    prices = items.join(dates, ["source_client", "record"]).groupBy(*key, "unit_price").agg(F.count("*").alias("n"))
    upto = Window.partitionBy(*key).orderBy("unit_price")
    prices = prices.withColumn("upto", F.sum("n").over(upto)).withColumn("items", F.sum("n").over(Window.partitionBy(*key)))

    def quartile(quarter: int, name: str) -> Column:
        return F.min(F.when(4 * F.col("upto") >= quarter * F.col("items"), F.col("unit_price"))).alias(name)

    catalog = silver.stored(spark, base_dir, "products").select("source_client", "sku", F.col("unit_price").alias("catalog_price"))
    return prices.join(catalog, ["source_client", "sku"], "left").groupBy(*key).agg(
        F.sum("n").alias("items"), F.min("unit_price").alias("min_price"), quartile(1, "lower_quartile"), quartile(2, "median_price"),
        quartile(3, "upper_quartile"), F.max("unit_price").alias("max_price"), F.first("catalog_price").alias("catalog_price"),
        F.sum(F.when(F.col("catalog_price").isNotNull(), F.when(F.col("unit_price") < F.col("catalog_price"), F.col("n")).otherwise(0))).alias("below_catalog"),
        F.sum(F.when(F.col("catalog_price").isNotNull(), F.when(F.col("unit_price") > F.col("catalog_price"), F.col("n")).otherwise(0))).alias("above_catalog"))


def _currency() -> Column:
    """The currency that a transaction record names; US dollars if none."""
    record = F.try_variant_get("extra_attributes", "$.raw_xml", "string")
    amount = F.from_xml(record, "Payment array<struct<Amount: array<struct<_currency: string, _VALUE: string>>>>", {"mode": "PERMISSIVE"})
    xml = F.get(F.get(amount["Payment"], 0)["Amount"], 0)["_currency"]
    items = F.transform(F.try_variant_get("extra_attributes", "$.items", "array<variant>"), lambda i: F.try_variant_get(i, "$.price.currency", "string"))
    json = F.get(F.filter(items, lambda c: c.rlike(r"\S")), 0)
    code = F.upper(F.regexp_replace(F.when(F.col("source_client") == "A", xml).otherwise(json), r"^\s+|\s+$", ""))
    return F.coalesce(F.nullif(code, F.lit("")), F.lit("USD")).alias("currency")


def revenue_in_reporting_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue per client in US dollars, at the rate of each transaction's date.

    Amounts are summed per day and currency first; each day then takes the latest rate on
    or before it.
    """
    valid = silver.stored(spark, base_dir, "transactions").filter("is_valid = 1")
    days = valid.select("source_client", "transaction_date", "payment_amount", _currency()).groupBy(
        "source_client", "currency", F.col("transaction_date").alias("day")).agg(
        F.count("*").alias("transactions"), F.sum("payment_amount").alias("amount"))
    rates = read_feed(spark, base_dir, "exchange_rates").select("currency", F.col("rate_date").alias("day"), "usd_rate").distinct()
    so_far = Window.partitionBy("currency").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)  # a row a day
    dated = days.select("currency", "day").distinct().join(rates, ["currency", "day"], "full").withColumn(
        "rate", F.when(F.col("currency") == "USD", F.lit(1).cast("decimal(12,6)")).otherwise(F.last("usd_rate", ignorenulls=True).over(so_far)))
    dollars = F.coalesce(F.round(F.sum(F.col("amount") * F.col("rate")), 1), F.lit(0))
    return days.join(dated.drop("usd_rate"), ["currency", "day"]).groupBy("source_client", F.trunc("day", "month").alias("month")).agg(
        F.sum("transactions").alias("transaction_count"),
        F.sum(F.when(F.col("rate").isNull(), F.col("transactions")).otherwise(0)).alias("unconverted"),
        dollars.cast("decimal(22,1)").alias("revenue_usd"))


def price_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold and their average price per client, customer tier, SKU and month."""
    records = silver.transactions_detail(spark, base_dir).filter("is_valid = 1").select(
        "source_client", _record_key(), "customer_id", F.trunc("transaction_date", "month").alias("month"))
    sold = silver.transaction_items_detail(spark, base_dir).filter("is_valid = 1 AND quantity > 0 AND unit_price > 0").groupBy(
        "source_client", _record_key(), "sku").agg(F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"))
    # Summed per customer first, so that one large account meets the master as few rows.
    per_customer = sold.join(records, ["source_client", "record"]).groupBy("source_client", "customer_id", "sku", "month").agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    tiers = silver.stored(spark, base_dir, "customers").select("source_client", "customer_id", "tier")
    return per_customer.join(tiers, ["source_client", "customer_id"], "left").groupBy("source_client", "tier", "sku", "month").agg(
        F.sum("units").alias("units"), F.round(F.sum("revenue").cast("decimal(38,10)") / F.sum("units").cast("decimal(27,0)"), 4).alias("price"))


def elasticities(observations: DataFrame) -> DataFrame:
    """Per client and tier, the slope of log units over log price within each SKU.

    ``observations``: ``source_client, tier, sku, units, price``.  Each SKU adds its
    covariance and variance, which Spark combines from partial sums.
    """
    x, y = F.log(F.col("price").cast("double")), F.log(F.col("units").cast("double"))
    per_sku = observations.groupBy("source_client", "tier", "sku").agg(
        F.count("*").alias("n"), (F.min("price") != F.max("price")).alias("moved"), F.covar_pop(x, y).alias("xy"), F.var_pop(x).alias("xx"))

    def total(name: str) -> Column:
        return F.sum(F.when(F.col("moved"), F.col("n") * F.col(name)))

    return per_sku.groupBy("source_client", "tier").agg(
        F.count_if("moved").alias("skus"), F.coalesce(F.sum(F.when(F.col("moved"), F.col("n"))), F.lit(0)).alias("observations"),
        (total("xy") / total("xx")).alias("elasticity"))


def customer_price_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly the customers of each tier react when a SKU's price changes.

    An elasticity of -2 means that a price 1 % higher goes with about 2 % fewer units.
    """
    return elasticities(price_observations(spark, base_dir))
