"""Feed layouts and the fixed silver schemas.

Client layouts are data: a new client needs a new entry here, not a new operator.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType, IntegerType,
                               StringType, StructField, StructType, VariantType)

#: Raw CSV tables: source columns in file order (every table also carries
#: ``src_file`` and ``src_line``).  The last source column is the one that may
#: carry a glued ``<-- note``.
CSV_FEEDS: dict[str, list[str]] = {
    "clienta_customers": ["customer_id", "first_name", "last_name", "email", "loyalty_tier",
                          "signup_source", "is_active"],
    "clientc_customers": ["customer_id", "customer_name", "email", "segment", "is_active"],
    "clienta_products": ["sku", "product_name", "category", "unit_price", "currency", "is_active"],
    "clientc_products": ["sku", "product_name", "category", "unit_price", "currency", "is_active"],
    "clienta_orders": ["order_id", "customer_id", "order_date", "order_status", "channel"],
    "clientc_orders": ["order_id", "customer_id", "order_date", "order_status"],
    "clientc_payments": ["payment_id", "order_id", "payment_method", "amount", "currency", "status"],
}

#: Landed whole-file tables: one row per file.
DOCUMENT_FEEDS = ("clienta_xml_fragments", "clientc_json_raw")

#: Names of the landed files of each raw table, as shell patterns on the last part of the
#: path; case matters.
LANDED_FILES = {
    "clienta_xml_fragments": "*ClientA_Transactions_*",
    "clientc_json_raw": "*transactions.json",
    "clienta_customers": "Customer.csv",
    "clienta_orders": "Orders.csv",
    "clienta_products": "Products.csv",
    "clientc_customers": "Customer.CSV",
    "clientc_orders": "Order.csv",
    "clientc_payments": "Payments.csv",
    "clientc_products": "Product.csv",
}

MONEY = DecimalType(12, 1)
QUANTITY = DecimalType(38, 0)
REASONS = ArrayType(StringType())

SILVER_SCHEMAS: dict[str, StructType] = {
    "customers": StructType([
        StructField("customer_id", StringType()), StructField("source_client", StringType()),
        StructField("first_name", StringType()), StructField("last_name", StringType()),
        StructField("email", StringType()), StructField("is_email_valid", BooleanType()),
        StructField("tier", StringType()), StructField("signup_source", StringType()),
        StructField("is_active", IntegerType()), StructField("extra_attributes", VariantType()),
        StructField("is_valid", IntegerType()), StructField("anomaly_reason", REASONS)]),
    "products": StructType([
        StructField("sku", StringType()), StructField("source_client", StringType()),
        StructField("product_name", StringType()), StructField("category", StringType()),
        StructField("unit_price", MONEY), StructField("currency", StringType()),
        StructField("is_active", IntegerType()), StructField("is_valid", IntegerType()),
        StructField("anomaly_reason", REASONS)]),
    "orders": StructType([
        StructField("order_id", StringType()), StructField("source_client", StringType()),
        StructField("customer_id", StringType()), StructField("order_date", DateType()),
        StructField("order_status", StringType()), StructField("order_channel", StringType()),
        StructField("is_valid", IntegerType()), StructField("anomaly_reason", REASONS)]),
    "transactions": StructType([
        StructField("transaction_id", StringType()), StructField("source_client", StringType()),
        StructField("order_id", StringType()), StructField("customer_id", StringType()),
        StructField("payment_method", StringType()), StructField("payment_amount", MONEY),
        StructField("transaction_date", DateType()), StructField("extra_attributes", VariantType()),
        StructField("is_valid", IntegerType()), StructField("anomaly_reason", REASONS)]),
    "transaction_item": StructType([
        StructField("transaction_id", StringType()), StructField("source_client", StringType()),
        StructField("sku", StringType()), StructField("description", StringType()),
        StructField("quantity", QUANTITY), StructField("unit_price", MONEY),
        StructField("is_valid", IntegerType()), StructField("anomaly_reason", REASONS)]),
    "payments": StructType([
        StructField("payment_id", StringType()), StructField("source_client", StringType()),
        StructField("order_id", StringType()), StructField("payment_method", StringType()),
        StructField("amount", MONEY), StructField("currency", StringType()),
        StructField("status", StringType()), StructField("is_valid", IntegerType()),
        StructField("anomaly_reason", REASONS)]),
}

#: Silver table names in reporting order, with the column that identifies a row.
SILVER_TABLES: dict[str, str] = {
    "customers": "customer_id",
    "products": "sku",
    "orders": "order_id",
    "transactions": "transaction_id",
    "transaction_item": "transaction_id",
    "payments": "payment_id",
}


def conform(df, table: str, *more: str):
    """Select and cast ``df`` to the fixed schema of silver ``table``, in order, then the columns ``more``."""
    schema = SILVER_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *more)
