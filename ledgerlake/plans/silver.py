"""Silver: conform both clients' feeds into six typed tables with anomaly flags.

Master data (customers, products, orders) keeps the first row per key by landed
position; facts (transactions, items, payments) keep every row and flag the suspect
ones.  Each builder takes bronze DataFrames and ends in the table's fixed schema.  A
``silver_*`` job reads the raw tables from ``base_dir`` and replaces the stored table;
reports read it through :func:`stored`.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.parse import parse_date, parse_flag, parse_plain_decimal, valid_email
from ledgerlake.functions.rules import anomaly_array, blank, is_valid_from
from ledgerlake.functions.text import strip_annotation
from ledgerlake.operators import shred
from ledgerlake.operators.dedup import flag_later_copies, keep_first
from ledgerlake.operators.xml_records import delivery_of
from ledgerlake.plans import bronze, store
from ledgerlake.schemas import SILVER_SCHEMAS, conform
from ledgerlake.sources.tables import read_csv_feed

SOURCE_ORDER = ["src_file", "src_line"]

#: The raw tables that each silver table is built from.
FEEDS = {
    "customers": ("clienta_customers", "clientc_customers"),
    "products": ("clienta_products", "clientc_products"),
    "orders": ("clienta_orders", "clientc_orders"),
    "transactions": ("clienta_xml_fragments", "clientc_json_raw"),
    "transaction_item": ("clienta_xml_fragments", "clientc_json_raw"),
    "payments": ("clientc_payments",),
}


def source_stamp(spark: SparkSession, base_dir: str, table: str) -> str:
    """A digest of the raw files that silver ``table`` is built from."""
    files = [bronze.source_files(spark, base_dir, feed) for feed in FEEDS[table]]
    return hashlib.sha256("\n".join(files).encode()).hexdigest()[:24]


#: Facts are stored by the files that brought them, so that these can be replaced alone.
PARTITIONS = {"transactions": "delivery", "transaction_item": "delivery", "payments": "src_file"}


def replace(spark: SparkSession, base_dir: str, table: str, rows: DataFrame) -> DataFrame:
    """Replace stored silver ``table`` with ``rows``; columns beyond its schema stay beside it."""
    schema = SILVER_SCHEMAS[table]
    more = [c for c in rows.columns if c not in schema.fieldNames()]
    rows = rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields), *more)
    return store.replace_table(rows, f"silver.{table}", source_stamp(spark, base_dir, table), schema, PARTITIONS.get(table))


def stored(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Silver ``table`` as stored; built first if the stored one belongs to other landed files."""
    if store.source_of(spark, f"silver.{table}") == source_stamp(spark, base_dir, table):
        return spark.table(f"silver.{table}")
    return JOBS[table](spark, base_dir)


def _flagged(df: DataFrame, rules) -> DataFrame:
    reasons = anomaly_array(rules)
    return df.withColumn("anomaly_reason", reasons).withColumn(
        "is_valid", is_valid_from(F.col("anomaly_reason")))


# ----------------------------------------------------------- customers ---

def customer_rows(a: DataFrame, c: DataFrame) -> DataFrame:
    """Both clients' customer rows in one layout (before dedup), with source position."""
    a_rows = a.select(
        "customer_id", F.lit("A").alias("source_client"), "first_name", "last_name", "email",
        F.col("loyalty_tier").alias("tier"), "signup_source", F.col("is_active").alias("active_text"),
        *SOURCE_ORDER)
    name = F.col("customer_name")
    space = F.instr(name, " ")
    c_rows = c.select(
        "customer_id", F.lit("C").alias("source_client"),
        F.substring_index(name, " ", 1).alias("first_name"),
        F.when(space > 0, F.nullif(F.trim(F.substr(name, space + F.lit(1))), F.lit("")))
        .alias("last_name"),
        "email", F.col("segment").alias("tier"), F.lit(None).cast("string").alias("signup_source"),
        F.col("is_active").alias("active_text"), *SOURCE_ORDER)
    return a_rows.unionByName(c_rows)


def build_customers(a: DataFrame, c: DataFrame, *more: str) -> DataFrame:
    """One customer per (source_client, customer_id): the first landed row, with split
    names (client C), checked e-mail, parsed active flag and anomaly flags.  As in the
    other builders, ``more`` names source columns to keep beside those of the table."""
    return master_of(customer_rows(a, c), *more)


def master_of(rows: DataFrame, *more: str) -> DataFrame:
    """The customer master of :func:`customer_rows` gathered from any files."""
    first = keep_first(rows, ["source_client", "customer_id"], SOURCE_ORDER)
    email = F.col("email")
    out = first.select(
        "customer_id", "source_client", "first_name", "last_name", "email",
        valid_email(email).alias("is_email_valid"), "tier", "signup_source",
        parse_flag(F.col("active_text")).alias("is_active"),
        F.lit(None).cast("variant").alias("extra_attributes"), *more)
    out = _flagged(out, [
        (blank(F.col("customer_id")), "missing_customer_id"),
        (blank(F.col("first_name")), "missing_first_name"),
        (blank(email), "missing_email"),
        (~blank(email) & ~F.col("is_email_valid"), "invalid_email"),
    ])
    return conform(out, "customers", *more)


def silver_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated, validated customer master of both clients."""
    return replace(spark, base_dir, "customers", build_customers(*(read_csv_feed(spark, base_dir, feed) for feed in FEEDS["customers"]), *SOURCE_ORDER))


# ------------------------------------------------------------ products ---

def product_rows(a: DataFrame, c: DataFrame) -> DataFrame:
    cols = ["sku", "product_name", "category", "unit_price", "currency", "is_active", *SOURCE_ORDER]
    return a.select(*cols, F.lit("A").alias("source_client")).unionByName(
        c.select(*cols, F.lit("C").alias("source_client")))


def build_products(a: DataFrame, c: DataFrame, *more: str) -> DataFrame:
    """One product per (source_client, sku) with a one-place price and flags."""
    first = keep_first(product_rows(a, c), ["source_client", "sku"], SOURCE_ORDER)
    price_text = F.col("unit_price")
    out = first.select(
        "sku", "source_client", "product_name", "category",
        parse_plain_decimal(price_text, 12, 1, trim=True).alias("unit_price"),
        parse_plain_decimal(price_text, 12, 2, trim=True).alias("price_2dp"),
        "currency", parse_flag(F.col("is_active")).alias("is_active"), *more)
    out = _flagged(out, [
        (blank(F.col("sku")), "missing_sku"),
        (F.col("price_2dp") < 0, "negative_price"),
    ])
    return conform(out, "products", *more)


def silver_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated, priced product list of both clients."""
    return replace(spark, base_dir, "products", build_products(*(read_csv_feed(spark, base_dir, feed) for feed in FEEDS["products"]), *SOURCE_ORDER))


# -------------------------------------------------------------- orders ---

def order_rows(a: DataFrame, c: DataFrame) -> DataFrame:
    cols = ["order_id", "customer_id", "order_date", "order_status", *SOURCE_ORDER]
    return a.select(*cols, "channel", F.lit("A").alias("source_client")).unionByName(
        c.select(*cols, F.lit(None).cast("string").alias("channel"), F.lit("C").alias("source_client")))


def build_orders(a: DataFrame, c: DataFrame, *more: str) -> DataFrame:
    """One order per (source_client, order_id) with parsed date, cleaned status and channel."""
    first = keep_first(order_rows(a, c), ["source_client", "order_id"], SOURCE_ORDER)
    raw_date = F.col("order_date")
    out = first.select(
        "order_id", "source_client", "customer_id",
        parse_date(raw_date).alias("order_date_parsed"), raw_date.alias("order_date_text"),
        strip_annotation(F.col("order_status")).alias("order_status"),
        strip_annotation(F.col("channel")).alias("order_channel"), *more)
    out = _flagged(out, [
        (blank(F.col("order_id")), "missing_order_id"),
        (blank(F.col("customer_id")), "missing_customer_id"),
        (blank(F.col("order_date_text")), "missing_order_date"),
        (~blank(F.col("order_date_text")) & F.col("order_date_parsed").isNull(),
         "invalid_order_date_format"),
    ]).withColumn("order_date", F.col("order_date_parsed"))
    return conform(out, "orders", *more)


def silver_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated order list of both clients with parsed dates."""
    return replace(spark, base_dir, "orders", build_orders(*(read_csv_feed(spark, base_dir, feed) for feed in FEEDS["orders"]), *SOURCE_ORDER))


# ------------------------------------------------------------ payments ---

def build_payments(c: DataFrame, *more: str) -> DataFrame:
    """Every client C payment row, flagged; refunds may be negative."""
    ranked = flag_later_copies(c, ["payment_id"], SOURCE_ORDER, flag="is_dup",
                               copy_keys=SOURCE_ORDER)
    amount2 = parse_plain_decimal(F.col("amount"), 12, 2)
    out = ranked.select(
        "payment_id", F.lit("C").alias("source_client"), "order_id", "payment_method",
        amount2.alias("amount_2dp"), "currency",
        strip_annotation(F.col("status")).alias("status"), "is_dup", *more)
    out = out.withColumn("amount", F.col("amount_2dp").cast("decimal(12,1)"))
    out = _flagged(out, [
        (blank(F.col("payment_id")), "missing_payment_id"),
        (blank(F.col("order_id")), "missing_order_id"),
        (F.col("amount_2dp").isNull(), "invalid_amount"),
        ((F.col("amount_2dp") < 0) & (F.col("status") != F.lit("REFUNDED")),
         "unexpected_negative_amount"),
        (F.col("is_dup"), "duplicate_payment_id"),
    ])
    return conform(out, "payments", *more)


def silver_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """All client C payments with duplicate, amount and refund-sign flags."""
    return replace(spark, base_dir, "payments", build_payments(read_csv_feed(spark, base_dir, "clientc_payments"), *SOURCE_ORDER))


# -------------------------------------------------------- transactions ---

def transaction_headers(xml_records: DataFrame, json_records: DataFrame) -> DataFrame:
    """Both clients' transaction headers with parsed amount and date, the record's place
    (``ord_file``, ``ord_pos``), the landing time of its file and the raw date text.  No
    duplicate flags yet."""
    heads = list(shred.HEADER_COLUMNS)
    a = shred.shred_xml(xml_records).select(
        *heads, "transaction_xml", F.col("start_file").alias("ord_file"), F.col("file_pos").cast("int").alias("ord_pos"),
        "landed_at")
    a = a.select(
        "transaction_id", F.lit("A").alias("source_client"), "order_id", "customer_id",
        "payment_method", "date_text",
        parse_plain_decimal(F.col("amount_text"), 12, 2).alias("amount_first"),
        F.expr("to_variant_object(named_struct('raw_xml', transaction_xml))").alias("extra_attributes"),
        "ord_file", "ord_pos", "landed_at")
    c = shred.shred_json(json_records).select(
        *heads, F.col("transaction_json").alias("extra_attributes"), F.col("file_name").alias("ord_file"),
        (F.col("element_no") + 1).cast("int").alias("ord_pos"), "landed_at")
    c = c.select(
        "transaction_id", F.lit("C").alias("source_client"), "order_id", "customer_id",
        "payment_method", "date_text",
        parse_plain_decimal(F.col("amount_text"), 12, 1).alias("amount_first"),
        "extra_attributes", "ord_file", "ord_pos", "landed_at")
    out = a.unionByName(c)
    return out.withColumn("payment_amount", F.col("amount_first").cast("decimal(12,1)")).withColumn(
        "transaction_date", parse_date(F.col("date_text")))


def transaction_rules(ranked: DataFrame) -> DataFrame:
    """Apply the transaction anomaly rules to headers that already carry ``is_dup``."""
    return _flagged(ranked, [
        (blank(F.col("transaction_id")), "missing_transaction_id"),
        (blank(F.col("order_id")), "missing_order_id"),
        (blank(F.col("customer_id")), "missing_customer_id"),
        (blank(F.col("payment_method")), "missing_payment_method"),
        (F.col("payment_amount").isNull(), "missing_payment_amount"),
        (F.col("amount_first") < 0, "negative_amount"),
        (F.col("transaction_date").isNull(), "missing_transaction_date"),
        (F.col("is_dup"), "duplicate_transaction_id"),
    ]).drop("is_dup")


def flag_transactions(headers: DataFrame, order=("ord_file", "ord_pos")) -> DataFrame:
    """Add the duplicate flag and the anomaly rules to :func:`transaction_headers` rows."""
    ranked = flag_later_copies(headers, ["source_client", "transaction_id"], list(order),
                               flag="is_dup")
    return transaction_rules(ranked)


def build_transactions(xml_records: DataFrame, json_records: DataFrame) -> DataFrame:
    """One header row per source record of both clients, every record kept."""
    return conform(flag_transactions(transaction_headers(xml_records, json_records)), "transactions")


def with_delivery(rows: DataFrame) -> DataFrame:
    """Add the delivery that a transaction record came with: an XML delivery or a JSON file."""
    return rows.withColumn("delivery", F.when(F.col("source_client") == "A", delivery_of(F.col("ord_file"))).otherwise(F.col("ord_file")))


def silver_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction headers of both clients, duplicates and gaps flagged.

    Stored by delivery, so that one delivery can be replaced.
    """
    headers = transaction_headers(bronze.xml_records(spark, base_dir), bronze.json_records(spark, base_dir))
    return replace(spark, base_dir, "transactions", with_delivery(flag_transactions(headers)))


def transactions_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored transactions with their record's place, raw date text and landing time."""
    stored(spark, base_dir, "transactions")
    return store.stored_columns(spark, "silver.transactions")


# ---------------------------------------------------------------- items ---

def item_rows(xml_records: DataFrame, json_records: DataFrame) -> DataFrame:
    """Both clients' items as raw text with the parent transaction id and the record's place."""
    fields = [F.col(f"item.{f}").alias(f) for f in shred.ITEM_FIELDS]
    a = shred.shred_xml(xml_records).select(
        "transaction_id", "start_file", "file_pos", F.explode("items").alias("item"))
    a = a.select("transaction_id", F.lit("A").alias("source_client"), *fields,
                 F.col("start_file").alias("ord_file"), F.col("file_pos").cast("int").alias("ord_pos"))
    c = shred.shred_json(json_records).select(
        "transaction_id", "file_name", "element_no", F.explode("items").alias("item"))
    c = c.select("transaction_id", F.lit("C").alias("source_client"), *fields,
                 F.col("file_name").alias("ord_file"), (F.col("element_no") + 1).cast("int").alias("ord_pos"))
    return a.unionByName(c)


def build_transaction_items(xml_records: DataFrame, json_records: DataFrame,
                            keep_keys: bool = False) -> DataFrame:
    """One row per purchased item with parsed quantity and price and item flags."""
    items = item_rows(xml_records, json_records).select(
        "transaction_id", "source_client", "sku", "description",
        parse_plain_decimal(F.col("quantity_text"), 38, 0).alias("quantity"),
        parse_plain_decimal(F.col("unit_price_text"), 12, 1).alias("unit_price"),
        "ord_file", "ord_pos")
    out = _flagged(items, [
        (blank(F.col("sku")), "missing_sku"),
        (F.col("quantity").isNull(), "missing_quantity"),
        (F.col("quantity") < 0, "negative_quantity"),
        (F.col("unit_price").isNull(), "missing_unit_price"),
        (F.col("unit_price") < 0, "negative_unit_price"),
    ])
    if keep_keys:
        return out
    return conform(out, "transaction_item")


def silver_transaction_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items of both clients' transaction records, one row each, flagged."""
    return replace(spark, base_dir, "transaction_item", with_delivery(build_transaction_items(
        bronze.xml_records(spark, base_dir), bronze.json_records(spark, base_dir), keep_keys=True)))


def transaction_items_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored items with the place of their parent record."""
    stored(spark, base_dir, "transaction_item")
    return store.stored_columns(spark, "silver.transaction_item")


#: The job that replaces each silver table.
JOBS = {
    "customers": silver_customers,
    "products": silver_products,
    "orders": silver_orders,
    "transactions": silver_transactions,
    "transaction_item": silver_transaction_items,
    "payments": silver_payments,
}
