"""Business reports over the silver tables.

Fact rows are aggregated to the grain of the join key *before* joining to master
data, so a hot key (a reseller account, a wholesale customer) contributes one
pre-combined row per map task instead of a skewed join partition.  Master tables
are unique on their keys, so joins never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators import shred
from ledgerlake.plans import bronze, gold, silver

MONEY_SUM = "decimal(22,1)"


def _zero() -> F.Column:
    return F.lit(0).cast("decimal(12,1)")


def _valid(df: DataFrame) -> DataFrame:
    return df.filter(F.col("is_valid") == 1)


def _month(col: str) -> F.Column:
    return F.trunc(F.col(col), "month")


def _ratio(num, den) -> F.Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


# ------------------------------------------------------------ revenue ---

def monthly_net_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue per client net of valid refunds, each refund placed in the month
    of its (dated, known) order."""
    gross = gold.revenue_overview(spark, base_dir).select(
        "source_client", "month", F.col("total_revenue").alias("gross"))
    refunds = _valid(silver.stored(spark, base_dir, "payments")).filter(F.col("status") == "REFUNDED")
    per_order = refunds.groupBy("source_client", "order_id").agg(F.sum("amount").alias("refunded"))
    orders = silver.stored(spark, base_dir, "orders").filter(F.col("order_date").isNotNull()).select(
        "source_client", "order_id", _month("order_date").alias("month"))
    ref_month = per_order.join(orders, ["source_client", "order_id"]).groupBy(
        "source_client", "month").agg(F.sum("refunded").alias("refunds"))
    joined = gross.join(ref_month, ["source_client", "month"], "full")
    g = F.coalesce(F.col("gross"), _zero()).cast(MONEY_SUM)
    r = F.coalesce(F.col("refunds"), _zero()).cast(MONEY_SUM)
    return joined.select("source_client", "month", g.alias("gross"), r.alias("refunds"),
                         (g + r).cast("decimal(23,1)").alias("net"))


def monthly_revenue_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue with one column per client and their total."""
    ov = gold.revenue_overview(spark, base_dir)
    wide = ov.groupBy("month").pivot("source_client", ["A", "C"]).agg(F.first("total_revenue"))
    a, c = F.col("A").cast(MONEY_SUM), F.col("C").cast(MONEY_SUM)
    total = F.when(a.isNull() & c.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, _zero()) + F.coalesce(c, _zero()))
    return wide.select("month", a.alias("revenue_a"), c.alias("revenue_c"),
                       total.cast("decimal(23,1)").alias("total")).orderBy("month")


def revenue_growth_mom(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-over-month revenue change per client (previous calendar month only)."""
    ov = gold.revenue_overview(spark, base_dir).select("source_client", "month", "total_revenue")
    prev = ov.select("source_client", F.add_months("month", 1).alias("month"),
                     F.col("total_revenue").alias("prev_revenue"))
    j = ov.join(prev, ["source_client", "month"], "left")
    change = (F.col("total_revenue") - F.col("prev_revenue")).cast("decimal(23,1)")
    return j.select("source_client", "month", "total_revenue", "prev_revenue",
                    change.alias("change"),
                    F.when(F.col("prev_revenue") != 0,
                           change.cast("double") / F.col("prev_revenue").cast("double")).alias("growth"))


def rolling_revenue_7d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily valid revenue per client, every day between its first and last
    transaction, with a trailing seven-day total."""
    valid = _valid(silver.stored(spark, base_dir, "transactions"))
    daily = valid.groupBy("source_client", F.col("transaction_date").alias("day")).agg(
        F.count("*").alias("transactions"), F.sum("payment_amount").alias("revenue"))
    span = daily.groupBy("source_client").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select("source_client", F.explode(F.sequence("lo", "hi")).alias("day"))
    full = days.join(daily, ["source_client", "day"], "left").select(
        "source_client", "day", F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce("revenue", _zero()).cast(MONEY_SUM).alias("revenue"))
    w = Window.partitionBy("source_client").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return full.withColumn("revenue_7d", F.sum("revenue").over(w).cast(MONEY_SUM))


def revenue_by_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid revenue per client and customer tier (NULL tier: none or no master row)."""
    valid = _valid(silver.stored(spark, base_dir, "transactions"))
    per_cust = valid.groupBy("source_client", "customer_id").agg(
        F.count("*").alias("n"), F.sum("payment_amount").alias("rev"))
    cust = silver.stored(spark, base_dir, "customers").select("source_client", "customer_id", "tier")
    j = per_cust.join(cust, ["source_client", "customer_id"], "left")
    return j.groupBy("source_client", "tier").agg(
        F.sum("n").cast("bigint").alias("transactions"), F.sum("rev").cast(MONEY_SUM).alias("revenue"),
        F.count("customer_id").cast("bigint").alias("customers"))


def revenue_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client A monthly valid revenue by the order's sales channel."""
    valid = _valid(silver.stored(spark, base_dir, "transactions")).filter(F.col("source_client") == "A")
    per_order = valid.groupBy("order_id", _month("transaction_date").alias("month")).agg(
        F.count("*").alias("n"), F.sum("payment_amount").alias("rev"))
    orders = silver.stored(spark, base_dir, "orders").filter(F.col("source_client") == "A").select(
        "order_id", F.col("order_channel").alias("channel"))
    j = per_order.join(orders, "order_id", "left")
    return j.groupBy("month", "channel").agg(
        F.sum("n").cast("bigint").alias("transactions"), F.sum("rev").cast(MONEY_SUM).alias("revenue"))


def payment_method_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly valid transactions and revenue per client and payment method."""
    valid = _valid(silver.stored(spark, base_dir, "transactions"))
    per = valid.groupBy("source_client", _month("transaction_date").alias("month"),
                        F.col("payment_method").alias("method")).agg(
        F.count("*").alias("transactions"), F.sum("payment_amount").cast(MONEY_SUM).alias("revenue"))
    w = Window.partitionBy("source_client", "month")
    return per.withColumn("share", F.col("transactions") / F.sum("transactions").over(w)).select(
        "source_client", "month", "method", F.col("transactions").cast("bigint"), "revenue",
        F.col("share").cast("double"))


def category_revenue_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product sales rolled up from SKU to category to client to a grand total."""
    pss = gold.product_sales_summary(spark, base_dir)
    r = pss.rollup("source_client", "category", "sku").agg(
        F.sum("units_sold").alias("units_sold"), F.sum("total_revenue").alias("total_revenue"),
        F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, "sku").when(F.col("gid") == 1, "category")
             .when(F.col("gid") == 3, "client").otherwise("all"))
    return r.select(level.alias("level"), "source_client", "category", "sku",
                    F.col("units_sold").cast("decimal(38,0)"),
                    F.col("total_revenue").cast("decimal(38,1)"))


def top_customers_by_revenue(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest valid revenue per client."""
    valid = _valid(silver.stored(spark, base_dir, "transactions")).filter(F.col("customer_id").isNotNull())
    per = valid.groupBy("source_client", "customer_id").agg(
        F.sum("payment_amount").cast(MONEY_SUM).alias("revenue"), F.count("*").alias("transactions"))
    w = Window.partitionBy("source_client").orderBy(F.col("revenue").desc(), F.col("customer_id").asc())
    return per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "source_client", F.col("rank").cast("int"), "customer_id", "revenue",
        F.col("transactions").cast("bigint"))


def top_products_per_month(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` best-selling SKUs by item revenue per client and month."""
    items = _valid(silver.stored(spark, base_dir, "transaction_item"))
    per_txn = items.groupBy("source_client", "transaction_id", "sku").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("rev"), F.sum("quantity").alias("units"))
    txns = silver.stored(spark, base_dir, "transactions").filter(
        ~F.array_contains("anomaly_reason", "duplicate_transaction_id")
        & F.col("transaction_date").isNotNull()).select(
        "source_client", "transaction_id", _month("transaction_date").alias("month"))
    j = per_txn.join(txns, ["source_client", "transaction_id"])
    per = j.groupBy("source_client", "month", "sku").agg(
        F.sum("rev").cast("decimal(38,1)").alias("revenue"),
        F.sum("units").cast("decimal(38,0)").alias("units"))
    w = Window.partitionBy("source_client", "month").orderBy(F.col("revenue").desc(), F.col("sku").asc())
    return per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "source_client", "month", F.col("rank").cast("int"), "sku", "revenue", "units")


def high_value_transactions(spark: SparkSession, base_dir: str, q: float = 0.99) -> DataFrame:
    """Valid transactions at or above their client's nearest-rank ``q`` percentile amount.

    The percentile is exact: amounts are counted per distinct value (a pre-combined
    histogram), and a running count over the distinct values of each client finds
    the first value whose cumulative count reaches ``ceil(q * n)``.
    """
    valid = _valid(silver.stored(spark, base_dir, "transactions")).filter(F.col("payment_amount").isNotNull())
    hist = valid.groupBy("source_client", "payment_amount").agg(F.count("*").alias("c"))
    w = Window.partitionBy("source_client").orderBy("payment_amount").rowsBetween(
        Window.unboundedPreceding, 0)
    tot = Window.partitionBy("source_client")
    cum = hist.select("source_client", "payment_amount", F.sum("c").over(w).alias("cum"),
                      F.sum("c").over(tot).alias("n"))
    p = cum.filter(F.col("cum") >= F.ceil(F.lit(q) * F.col("n"))).groupBy("source_client").agg(
        F.min("payment_amount").alias("p99"))
    j = valid.join(F.broadcast(p), "source_client").filter(F.col("payment_amount") >= F.col("p99"))
    return j.select("source_client", "transaction_id", "customer_id", "transaction_date",
                    "payment_amount", F.col("p99").cast("decimal(12,1)"))


# ----------------------------------------------------------- customers ---

def customer_360(spark: SparkSession, base_dir: str) -> DataFrame:
    """One profile row per master customer: attributes, orders, valid spend, refunds."""
    cust = silver.stored(spark, base_dir, "customers")
    orders = silver.stored(spark, base_dir, "orders")
    n_orders = orders.groupBy("source_client", "customer_id").agg(F.count("*").alias("orders"))
    valid = _valid(silver.stored(spark, base_dir, "transactions"))
    spend = valid.groupBy("source_client", "customer_id").agg(
        F.count("*").alias("transactions"), F.sum("payment_amount").alias("revenue"),
        F.min("transaction_date").alias("first_purchase"), F.max("transaction_date").alias("last_purchase"))
    refunds = _valid(silver.stored(spark, base_dir, "payments")).filter(F.col("status") == "REFUNDED")
    ref_order = refunds.groupBy("source_client", "order_id").agg(F.sum("amount").alias("r"))
    ref_cust = ref_order.join(orders.select("source_client", "order_id", "customer_id"),
                              ["source_client", "order_id"]).groupBy("source_client", "customer_id").agg(
        F.sum("r").alias("refunds"))
    keys = ["source_client", "customer_id"]
    j = cust.join(n_orders, keys, "left").join(spend, keys, "left").join(ref_cust, keys, "left")
    return j.select(
        "source_client", "customer_id", "tier", "is_email_valid", "is_active", "is_valid",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        F.col("revenue").cast(MONEY_SUM), "first_purchase", "last_purchase",
        F.col("refunds").cast(MONEY_SUM))


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers by first purchase month, counted as active in each later month."""
    valid = _valid(silver.stored(spark, base_dir, "transactions")).filter(F.col("customer_id").isNotNull())
    active = valid.select("source_client", "customer_id", _month("transaction_date").alias("m")).distinct()
    cohort = active.groupBy("source_client", "customer_id").agg(F.min("m").alias("cohort"))
    j = active.join(cohort, ["source_client", "customer_id"])
    j = j.withColumn("month_offset", F.months_between("m", "cohort").cast("int"))
    per = j.groupBy("source_client", "cohort", "month_offset").agg(F.count("*").alias("active"))
    sizes = cohort.groupBy("source_client", "cohort").agg(F.count("*").alias("cohort_size"))
    return per.join(sizes, ["source_client", "cohort"]).select(
        "source_client", "cohort", "month_offset", F.col("cohort_size").cast("bigint"),
        F.col("active").cast("bigint"), (F.col("active") / F.col("cohort_size")).cast("double").alias("retention"))


def repeat_purchase_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of buyers with two or more valid transactions, and the top buyer's share."""
    valid = _valid(silver.stored(spark, base_dir, "transactions")).filter(F.col("customer_id").isNotNull())
    per = valid.groupBy("source_client", "customer_id").agg(F.count("*").alias("n"))
    agg = per.groupBy("source_client").agg(
        F.count("*").alias("buyers"), F.sum(F.when(F.col("n") >= 2, 1).otherwise(0)).alias("repeat_buyers"),
        F.sum("n").alias("rows"), F.max("n").alias("top"))
    return agg.select("source_client", F.col("buyers").cast("bigint"), F.col("repeat_buyers").cast("bigint"),
                      (F.col("repeat_buyers") / F.col("buyers")).cast("double").alias("rate"),
                      (F.col("top") / F.col("rows")).cast("double").alias("top_share"))


def inactive_customer_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers flagged inactive in the master who still have valid transactions."""
    cust = silver.stored(spark, base_dir, "customers").filter(
        (F.col("is_active") == 0) & F.col("customer_id").isNotNull()).select("source_client", "customer_id")
    valid = _valid(silver.stored(spark, base_dir, "transactions"))
    per = valid.groupBy("source_client", "customer_id").agg(
        F.count("*").cast("bigint").alias("transactions"),
        F.sum("payment_amount").cast(MONEY_SUM).alias("revenue"),
        F.max("transaction_date").alias("last_purchase"))
    return cust.join(per, ["source_client", "customer_id"])


def _ascii_lower(col: F.Column) -> F.Column:
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def email_domain_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail validity per client and (lower-cased) domain in the customer master."""
    cust = silver.stored(spark, base_dir, "customers").filter(
        F.col("email").isNotNull() & (F.col("email") != ""))
    domain = F.when(F.instr("email", "@") > 0, _ascii_lower(F.substring_index("email", "@", -1)))
    per = cust.groupBy("source_client", domain.alias("domain")).agg(
        F.count("*").alias("customers"),
        F.sum(F.when(F.col("is_email_valid"), 1).otherwise(0)).alias("valid"))
    return per.select("source_client", "domain", F.col("customers").cast("bigint"),
                      F.col("valid").cast("bigint"), (F.col("customers") - F.col("valid")).cast("bigint")
                      .alias("invalid"))


def cross_client_email_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of an A and a C customer sharing a valid e-mail, case ignored."""
    cust = silver.stored(spark, base_dir, "customers").filter(F.col("is_email_valid"))
    keyed = cust.select("source_client", "customer_id", _ascii_lower(F.col("email")).alias("email_key"))
    a = keyed.filter(F.col("source_client") == "A").select("email_key", F.col("customer_id").alias("customer_id_a"))
    c = keyed.filter(F.col("source_client") == "C").select("email_key", F.col("customer_id").alias("customer_id_c"))
    return a.join(c, "email_key")


# -------------------------------------------------------- items, baskets ---

def transaction_item_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid transaction's amount against the sum of its items' quantity x price."""
    txns = _valid(silver.stored(spark, base_dir, "transactions")).select(
        "source_client", "transaction_id", "payment_amount")
    items = silver.stored(spark, base_dir, "transaction_item")
    line = F.when(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull(),
                  F.col("quantity") * F.col("unit_price"))
    per = items.groupBy("source_client", "transaction_id").agg(
        F.count("*").alias("items"), F.sum(line).alias("item_total"))
    j = txns.join(per, ["source_client", "transaction_id"], "left")
    n = F.coalesce("items", F.lit(0)).cast("bigint")
    diff = (F.col("payment_amount") - F.col("item_total")).cast("decimal(38,1)")
    result = F.when(n == 0, "no_items").when(diff == 0, "match").otherwise("mismatch")
    return j.select("source_client", "transaction_id", "payment_amount", n.alias("items"),
                    F.col("item_total").cast("decimal(38,1)"), diff.alias("difference"),
                    result.alias("result"))


def basket_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of transaction records per client by item lines produced."""
    a = shred.shred_xml(bronze.xml_records(spark, base_dir)).select(
        F.lit("A").alias("source_client"), F.coalesce(F.size("items"), F.lit(0)).alias("lines"))
    c = shred.shred_json(bronze.json_records(spark, base_dir)).select(
        F.lit("C").alias("source_client"), F.coalesce(F.size("items"), F.lit(0)).alias("lines"))
    lines = a.unionByName(c).withColumn("lines", F.greatest(F.col("lines"), F.lit(0)))
    return lines.groupBy("source_client", F.col("lines").cast("int").alias("lines")).agg(
        F.count("*").cast("bigint").alias("records"))


def catalog_price_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per SKU, how often and how far sold unit prices differ from the catalog price."""
    items = _valid(silver.stored(spark, base_dir, "transaction_item"))
    per_price = items.groupBy("source_client", "sku", "unit_price").agg(F.count("*").alias("c"))
    prods = silver.stored(spark, base_dir, "products").filter(F.col("unit_price").isNotNull()).select(
        "source_client", "sku", F.col("unit_price").alias("catalog_price"))
    j = per_price.join(prods, ["source_client", "sku"])
    ratio = F.when(F.col("catalog_price") != 0,
                   F.col("unit_price").cast("double") / F.col("catalog_price").cast("double"))
    agg = j.groupBy("source_client", "sku", "catalog_price").agg(
        F.sum("c").alias("items"),
        F.sum(F.when(F.col("unit_price") != F.col("catalog_price"), F.col("c")).otherwise(0)).alias("off_price"),
        F.min("unit_price").alias("min_price"), F.max("unit_price").alias("max_price"),
        F.sum(ratio * F.col("c")).alias("ratio_sum"),
        F.sum(F.when(ratio.isNotNull(), F.col("c"))).alias("ratio_n"))
    return agg.select("source_client", "sku", F.col("catalog_price").cast("decimal(12,1)"),
                      F.col("items").cast("bigint"), F.col("off_price").cast("bigint"),
                      F.col("min_price").cast("decimal(12,1)"), F.col("max_price").cast("decimal(12,1)"),
                      (F.col("ratio_sum") / F.col("ratio_n")).cast("double").alias("avg_ratio"))


# ------------------------------------------------------------ payments ---

def order_payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client C order: valid transaction amount against settled and refunded payments."""
    txns = _valid(silver.stored(spark, base_dir, "transactions")).filter(F.col("source_client") == "C")
    t = txns.groupBy("order_id").agg(F.sum("payment_amount").alias("transaction_amount"))
    pays = _valid(silver.stored(spark, base_dir, "payments"))
    p = pays.groupBy("order_id").agg(
        F.sum(F.when(F.col("status") == "SETTLED", F.col("amount"))).alias("settled"),
        F.sum(F.when(F.col("status") == "REFUNDED", F.col("amount"))).alias("refunded"),
        F.count("*").alias("payments"))
    j = t.join(p, "order_id", "full").filter(F.col("order_id").isNotNull() & (F.col("order_id") != ""))
    result = (F.when(F.col("transaction_amount").isNull(), "no_transaction")
              .when(F.col("settled").isNull(), "no_payment")
              .when(F.col("settled") == F.col("transaction_amount"), "match").otherwise("mismatch"))
    return j.select("order_id", F.col("transaction_amount").cast(MONEY_SUM),
                    F.col("settled").cast(MONEY_SUM), F.col("refunded").cast(MONEY_SUM),
                    F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
                    result.alias("result"))


def refund_rate_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client C monthly share of paid orders with a refund, by order month."""
    orders = _valid(silver.stored(spark, base_dir, "orders")).filter(
        (F.col("source_client") == "C") & F.col("order_date").isNotNull()).select(
        "order_id", _month("order_date").alias("month"))
    pays = _valid(silver.stored(spark, base_dir, "payments"))
    p = pays.groupBy("order_id").agg(
        F.count("*").alias("n"),
        F.sum(F.when(F.col("status") == "REFUNDED", 1).otherwise(0)).alias("n_ref"),
        F.sum(F.when(F.col("status") == "REFUNDED", F.col("amount"))).alias("ref_amount"))
    j = orders.join(p, "order_id", "left")
    agg = j.groupBy("month").agg(
        F.count("*").alias("orders"),
        F.sum(F.when(F.col("n") > 0, 1).otherwise(0)).alias("paid_orders"),
        F.sum(F.when(F.col("n_ref") > 0, 1).otherwise(0)).alias("refunded_orders"),
        F.coalesce(F.sum("ref_amount"), _zero()).alias("refunded_amount"))
    return agg.select("month", F.col("orders").cast("bigint"), F.col("paid_orders").cast("bigint"),
                      F.col("refunded_orders").cast("bigint"),
                      F.col("refunded_amount").cast(MONEY_SUM),
                      _ratio(F.col("refunded_orders"), F.col("paid_orders")).alias("refund_rate"))


def currency_mix_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment and catalog amounts per client and currency code."""
    pays = _valid(silver.stored(spark, base_dir, "payments")).groupBy("source_client", "currency").agg(
        F.count("*").alias("rows"), F.sum("amount").alias("amount")).withColumn("source", F.lit("payments"))
    prods = silver.stored(spark, base_dir, "products").groupBy("source_client", "currency").agg(
        F.count("*").alias("rows"), F.sum("unit_price").alias("amount")).withColumn("source", F.lit("products"))
    return pays.unionByName(prods).select("source", "source_client", "currency",
                                          F.col("rows").cast("bigint"), F.col("amount").cast(MONEY_SUM))


def order_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per client and cleaned status, with flagged and dated counts."""
    o = silver.stored(spark, base_dir, "orders")
    return o.groupBy("source_client", "order_status").agg(
        F.count("*").cast("bigint").alias("orders"),
        F.sum(F.when(F.col("is_valid") == 0, 1).otherwise(0)).cast("bigint").alias("flagged"),
        F.count("order_date").cast("bigint").alias("dated"))


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction records landed long after (or before) their transaction date."""
    t = silver.transactions_detail(spark, base_dir).filter(F.col("transaction_date").isNotNull())
    # The landing day in UTC, independent of the session time zone.
    landed_day = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int"))
    lag = F.datediff(landed_day, F.col("transaction_date"))
    return t.groupBy("source_client", _month("transaction_date").alias("month")).agg(
        F.count("*").cast("bigint").alias("records"),
        F.sum(F.when(lag > 30, 1).otherwise(0)).cast("bigint").alias("late"),
        F.sum(F.when(lag < 0, 1).otherwise(0)).cast("bigint").alias("early"),
        F.max(lag).cast("int").alias("max_lag_days"))


def shared_email_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail addresses (valid, case ignored) held by more than one customer id within
    one client: candidates for merging master records.

    Per (client, e-mail): the number of customer ids and the smallest and largest id,
    so an address shared by very many customers stays one bounded row.
    """
    cust = silver.stored(spark, base_dir, "customers").filter(
        F.col("is_email_valid") & F.col("customer_id").isNotNull())
    keyed = cust.select("source_client", "customer_id", _ascii_lower(F.col("email")).alias("email_key"))
    per = keyed.groupBy("source_client", "email_key").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.min("customer_id").alias("first_customer_id"), F.max("customer_id").alias("last_customer_id"))
    return per.filter(F.col("customers") > 1).select(
        "source_client", "email_key", F.col("customers").cast("bigint"), "first_customer_id", "last_customer_id")
