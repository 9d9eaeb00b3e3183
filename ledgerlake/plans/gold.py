"""Gold: the four reporting views over the stored silver tables.

Each report is one SQL text.  Its job makes sure that the silver tables it reads are
stored for the given source, and publishes it as a catalog view.  Money sums keep the
stored scale; averages divide the exact sum by the count before rounding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans import silver, store
from ledgerlake.schemas import SILVER_TABLES

#: Report name -> SQL, with the silver tables it reads in braces.
REPORTS = {
    "revenue_overview": """
        SELECT source_client, trunc(transaction_date, 'month') AS month,
               count(*) AS transaction_count,
               CAST(sum(payment_amount) AS DECIMAL(22,1)) AS total_revenue,
               CAST(round(CAST(sum(payment_amount) AS DECIMAL(38,6)) / count(*), 2) AS DECIMAL(14,2)) AS avg_order_value
        FROM {transactions} WHERE is_valid = 1
        GROUP BY source_client, trunc(transaction_date, 'month')
        ORDER BY month, source_client""",
    # Items are summed per SKU first, so the join meets one row per SKU on each side.
    "product_sales_summary": """
        SELECT i.source_client, i.sku, p.product_name, p.category,
               CAST(i.units_sold AS DECIMAL(38,0)) AS units_sold, CAST(i.total_revenue AS DECIMAL(38,1)) AS total_revenue
        FROM (SELECT source_client, sku, sum(quantity) AS units_sold, sum(quantity * unit_price) AS total_revenue
              FROM {transaction_item} WHERE is_valid = 1 GROUP BY source_client, sku) i
        LEFT JOIN {products} p ON i.source_client = p.source_client AND i.sku = p.sku""",
    "refund_summary": """
        SELECT source_client, count(*) AS total_payments, count_if(status = 'REFUNDED') AS refunded_payments,
               CAST(coalesce(sum(amount) FILTER (WHERE status = 'REFUNDED'), 0) AS DECIMAL(22,1)) AS total_refunded_amount
        FROM {payments} WHERE is_valid = 1 GROUP BY source_client""",
    "data_quality_summary": " UNION ALL ".join(f"""
        SELECT '{t}' AS table_name, count(*) AS total_rows,
               CAST(sum(CASE WHEN is_valid = 1 THEN 0 ELSE 1 END) AS BIGINT) AS flagged_rows
        FROM {{{t}}}""" for t in SILVER_TABLES),
}


def report_over(spark: SparkSession, name: str, **tables: DataFrame) -> DataFrame:
    """Report ``name`` over given silver tables instead of the stored ones."""
    return spark.sql(REPORTS[name], **tables)


def publish(spark: SparkSession, name: str) -> DataFrame:
    """Publish report ``name`` as a view over the stored silver tables and return it."""
    return store.publish_view(spark, f"gold.{name}", REPORTS[name].format(**{t: f"silver.{t}" for t in SILVER_TABLES}))


def _report(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    for table in SILVER_TABLES:
        if f"{{{table}}}" in REPORTS[name]:
            silver.stored(spark, base_dir, table)
    return publish(spark, name)


def revenue_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly transaction count, revenue and average order value per client."""
    return _report(spark, base_dir, "revenue_overview")


def product_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold and revenue per client and SKU, with catalog names."""
    return _report(spark, base_dir, "product_sales_summary")


def refund_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid payments and refunds per client."""
    return _report(spark, base_dir, "refund_summary")


def data_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total and flagged rows of the six silver tables."""
    return _report(spark, base_dir, "data_quality_summary")
