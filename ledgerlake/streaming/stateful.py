"""Streaming silver transactions and revenue.

The file ingest (:mod:`ledgerlake.streaming.assemble`) appends bronze records to a
Parquet sink.  Three further streaming queries build on them, each with its own
checkpoint, so each resumes where it stopped:

* **silver**: every micro-batch of records becomes silver rows in a folder of its own,
  which a repeated batch overwrites.  A row is a duplicate if an earlier arrival has its
  transaction id, in the batch or in the stored table of ids seen before.  Records arrive
  when the file that completes them lands.
* **revenue**: a streaming aggregation of valid silver rows per client and month in
  complete mode; each micro-batch publishes a snapshot version.
* **watermarked revenue**: per landed file, rows dated more than 30 days before the
  latest valid date of files landed strictly earlier are dropped and counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.operators.dedup import flag_positions, later_positions
from ledgerlake.plans import silver
from ledgerlake.streaming import state
from ledgerlake.streaming import transactions as tx
from ledgerlake.streaming.ingest import RECORD_SCHEMA

KEY = ("source_client", "transaction_id")
ARRIVAL = ("complete_at", "complete_file", "ord_file", "ord_pos")
SEEN_SCHEMA = StructType().add("source_client", "string").add("transaction_id", "string")


def append_silver(records: DataFrame, batch_id: int, state_dir: str) -> None:
    """Write the silver rows of one batch of records, and the transaction ids it adds."""
    spark = records.sparkSession
    # Parsing the records takes most of the time, and every step below reads the headers.
    state.write_version(tx.headers_from_records(records).drop("extra_attributes"), f"{state_dir}/headers", batch_id)
    heads = spark.read.parquet(f"{state_dir}/headers/batch={batch_id}")
    seen = state.read_all(spark, f"{state_dir}/seen_ids", SEEN_SCHEMA, batch_id).select(*KEY).distinct()
    later = f"{state_dir}/later_copies"
    state.write_version(later_positions(heads, KEY, ARRIVAL, seen), later, batch_id)
    ranked = flag_positions(heads, spark.read.parquet(f"{later}/batch={batch_id}"), ARRIVAL, "is_dup")
    state.write_version(silver.transaction_rules(ranked).select(
        "transaction_id", "source_client", "order_id", "customer_id", "payment_method", "payment_amount", "transaction_date",
        "is_valid", "anomaly_reason", "landed_at", F.col("ord_file").alias("arrival_file"), F.col("ord_pos").alias("arrival_pos")),
        f"{state_dir}/silver_transactions", batch_id)
    state.write_version(heads.select(*KEY).distinct(), f"{state_dir}/seen_ids", batch_id)


def run_silver_stream(spark: SparkSession, state_dir: str) -> None:
    """Process every bronze record batch not yet turned into silver rows, then stop."""
    records = spark.readStream.schema(RECORD_SCHEMA).parquet(f"{state_dir}/records")
    query = (records.writeStream.foreachBatch(lambda df, batch_id: append_silver(df, batch_id, state_dir))
             .option("checkpointLocation", f"{state_dir}/checkpoint_silver").trigger(availableNow=True).start())
    query.awaitTermination()


def _silver_rows_stream(spark: SparkSession, state_dir: str) -> DataFrame:
    schema = spark.read.parquet(f"{state_dir}/silver_transactions").schema
    return spark.readStream.schema(schema).parquet(f"{state_dir}/silver_transactions")


def run_revenue_stream(spark: SparkSession, state_dir: str) -> None:
    """Fold new valid silver rows into the monthly revenue totals kept in the state store."""
    rows = _silver_rows_stream(spark, state_dir).filter(F.col("is_valid") == 1)
    totals = rows.groupBy("source_client", F.trunc("transaction_date", "month").alias("month")).agg(
        F.count("*").alias("transaction_count"), F.sum("payment_amount").alias("total_revenue"))

    def publish(snapshot: DataFrame, batch_id: int) -> None:
        state.write_version(snapshot.select(
            "source_client", "month", F.col("transaction_count").cast("long"),
            F.col("total_revenue").cast("decimal(22,1)")), f"{state_dir}/revenue", batch_id)

    query = (totals.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", f"{state_dir}/checkpoint_revenue")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_watermarked_stream(spark: SparkSession, state_dir: str) -> None:
    """Fold new valid silver rows into the watermarked revenue totals."""
    rows = _silver_rows_stream(spark, state_dir)
    query = (rows.writeStream.foreachBatch(lambda df, bid: tx.update_watermarked(df, bid, state_dir))
             .option("checkpointLocation", f"{state_dir}/checkpoint_watermarked")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def streamed_transactions(spark: SparkSession, state_dir: str) -> DataFrame:
    """Silver rows appended so far, in the silver transaction columns."""
    return spark.read.parquet(f"{state_dir}/silver_transactions").select(
        "transaction_id", "source_client", "order_id", "customer_id", "payment_method", "payment_amount",
        "transaction_date", "is_valid", "anomaly_reason")
