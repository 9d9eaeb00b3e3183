"""Basket mining and identity resolution over the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.parse import valid_email
from ledgerlake.operators.graph import connected_components
from ledgerlake.plans import silver
from ledgerlake.session import fresh_path
from ledgerlake.sources.tables import read_csv_feed

#: Minimum basket count of a frequent set: max(MIN_BASKETS, ceil(n / BASKETS_PER_SUPPORT)).
MIN_BASKETS = 20
BASKETS_PER_SUPPORT = 10_000


def _record_key() -> F.Column:
    return F.concat_ws("#", "ord_file", "ord_pos")


def baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SKUs of each basket: ``source_client, basket, skus`` (distinct, in text order).

    A basket is one valid transaction record; its SKUs are the non-empty SKUs of
    the record's valid items.  Records without any are left out.
    """
    txns = silver.transactions_detail(spark, base_dir).filter(F.col("is_valid") == 1).select(
        "source_client", _record_key().alias("basket"))
    items = silver.transaction_items_detail(spark, base_dir).filter(
        (F.col("is_valid") == 1) & F.col("sku").isNotNull() & (F.col("sku") != ""))
    skus = items.groupBy("source_client", _record_key().alias("basket")).agg(F.sort_array(F.collect_set("sku")).alias("skus"))
    return skus.join(txns, ["source_client", "basket"], "left_semi")


def basket_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct SKUs per basket, one row each: ``source_client, basket, sku``."""
    return baskets(spark, base_dir).select("source_client", "basket", F.explode("skus").alias("sku"))


def _thresholds(found: DataFrame) -> DataFrame:
    n = found.groupBy("source_client").agg(F.count("*").alias("n"))
    return n.withColumn("s", F.greatest(F.lit(MIN_BASKETS),
                                        F.ceil(F.col("n") / F.lit(BASKETS_PER_SUPPORT))))


def _frequent_levels(spark: SparkSession, base_dir: str, max_size: int):
    """Apriori: frequent singletons, then pairs and triples built only from frequent
    subsets (a set is never more frequent than any of its subsets, so nothing is lost).

    Sets are formed within the row of their basket, so only counts are shuffled."""
    path = fresh_path(spark, "baskets")
    baskets(spark, base_dir).select("source_client", "skus").write.parquet(path)
    found = spark.read.parquet(path)  # every level reads it
    th = F.broadcast(_thresholds(found))  # one row per client
    client = "source_client"
    singles = found.select(client, F.explode("skus").alias("sku")).groupBy(client, "sku").agg(F.count("*").alias("baskets"))
    singles = singles.join(th, client).filter(F.col("baskets") >= F.col("s")).checkpoint()
    # Each is in one of BASKETS_PER_SUPPORT baskets or more, so their number doesn't grow with the baskets.
    frequent = singles.select(client, "sku")
    a = found.select(client, "skus", F.posexplode("skus").alias("i", "a")).join(
        F.broadcast(frequent.withColumnRenamed("sku", "a")), [client, "a"], "left_semi")
    after_a = a.select(client, "a", F.slice("skus", F.col("i") + 2, F.size("skus")).alias("after_a"))
    pairs_in = after_a.select(client, "a", "after_a", F.posexplode("after_a").alias("j", "b")).join(
        F.broadcast(frequent.withColumnRenamed("sku", "b")), [client, "b"], "left_semi")
    pairs = pairs_in.groupBy(client, "a", "b").agg(F.count("*").alias("baskets")).join(
        th, client).filter(F.col("baskets") >= F.col("s")).checkpoint()
    levels = {"singles": singles, "pairs": pairs, "th": th}
    if max_size >= 3:
        known = pairs.select(client, "a", "b")
        tri = pairs_in.join(known, [client, "a", "b"], "left_semi").select(
            client, "a", "b", F.explode(F.slice("after_a", F.col("j") + 2, F.size("after_a"))).alias("c"))
        tri = tri.join(known.withColumnRenamed("b", "c"), [client, "a", "c"], "left_semi").join(
            known.toDF(client, "b", "c"), [client, "b", "c"], "left_semi")
        levels["triples"] = tri.groupBy(client, "a", "b", "c").agg(F.count("*").alias("baskets")).join(
            th, client).filter(F.col("baskets") >= F.col("s"))
    return levels


def product_pair_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    """SKU pairs bought together in at least max(20, ceil(n/10000)) baskets, with
    support and lift, per client."""
    lv = _frequent_levels(spark, base_dir, 2)
    s = lv["singles"].select("source_client", "sku", F.col("baskets").alias("nb"))
    sa, sb = s.alias("sa"), s.alias("sb")
    p = lv["pairs"]
    j = p.join(sa, (p["source_client"] == F.col("sa.source_client")) & (p["a"] == F.col("sa.sku"))).join(
        sb, (p["source_client"] == F.col("sb.source_client")) & (p["b"] == F.col("sb.sku")))
    return j.select(
        p["source_client"], F.col("a").alias("sku_a"), F.col("b").alias("sku_b"),
        F.col("baskets").cast("bigint").alias("together"),
        (F.col("baskets") / F.col("n")).cast("double").alias("support"),
        (F.col("baskets").cast("double") * F.col("n").cast("double")
         / (F.col("sa.nb").cast("double") * F.col("sb.nb").cast("double"))).alias("lift"))


def frequent_sku_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """All sets of one to three SKUs found together in at least max(20, ceil(n/10000))
    baskets, per client."""
    lv = _frequent_levels(spark, base_dir, 3)
    one = lv["singles"].select("source_client", F.array("sku").alias("items"), "baskets", "n")
    two = lv["pairs"].select("source_client", F.array("a", "b").alias("items"), "baskets", "n")
    three = lv["triples"].select("source_client", F.array("a", "b", "c").alias("items"), "baskets", "n")
    out = one.unionByName(two).unionByName(three)
    return out.select("source_client", "items", F.size("items").cast("int").alias("size"),
                      F.col("baskets").cast("bigint"),
                      (F.col("baskets") / F.col("n")).cast("double").alias("support"))


def customer_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers of both clients linked by shared valid e-mails (case ignored), directly
    or through chains, as identity clusters."""
    a = read_csv_feed(spark, base_dir, "clienta_customers").select(
        F.lit("A").alias("source_client"), "customer_id", "email")
    c = read_csv_feed(spark, base_dir, "clientc_customers").select(
        F.lit("C").alias("source_client"), "customer_id", "email")
    rows = a.unionByName(c).filter(F.col("customer_id").isNotNull() & (F.col("customer_id") != ""))
    rows = rows.withColumn("node", F.concat_ws("|", "source_client", "customer_id"))
    nodes = rows.select("node", "source_client", "customer_id").distinct()
    lower = F.translate(F.col("email"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    edges = rows.filter(valid_email(F.col("email"))).select("node", lower.alias("key"))
    comp = connected_components(nodes.select("node"), edges)
    labelled = nodes.join(comp, "node")
    stats = labelled.groupBy("component").agg(
        F.count("*").alias("cluster_size"), F.countDistinct("source_client").alias("clients"))
    return labelled.join(stats, "component").select(
        "source_client", "customer_id", F.col("component").alias("cluster_id"),
        F.col("cluster_size").cast("bigint"), F.col("clients").cast("int"))


__all__ = ["basket_items", "baskets", "customer_identity_clusters", "frequent_sku_sets", "product_pair_affinity"]
