"""How reported revenue grew as later deliveries arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators.xml_records import delivery_of
from ledgerlake.plans import bronze, silver
from ledgerlake.sources.tables import read_feed

PLACE = ("ord_file", "ord_pos")
ARRIVAL = ("complete_at", "complete_file", *PLACE)


def _completed(spark: SparkSession, base_dir: str) -> DataFrame:
    """``ord_file, ord_pos, arrived``: for XML records cut across files, the part that landed last."""
    cut = bronze.xml_records(spark, base_dir).filter("start_file != end_file").select(
        F.col("start_file").alias("ord_file"), F.col("file_pos").cast("int").alias("ord_pos"), "start_file", "end_file", delivery_of(F.col("start_file")).alias("delivery"))
    files = read_feed(spark, base_dir, "clienta_xml_fragments").select("file_name", "landed_at", delivery_of(F.col("file_name")).alias("delivery"))
    return cut.join(files, "delivery").filter("file_name between start_file and end_file").groupBy(*PLACE).agg(
        F.max(F.struct("landed_at", "file_name")).alias("arrived"))


def arrived_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver transactions ranked by arrival: a record arrives with the last of its files to land."""
    headers = silver.transaction_headers(bronze.xml_records(spark, base_dir), bronze.json_records(spark, base_dir)).drop("extra_attributes")
    headers = headers.join(_completed(spark, base_dir), list(PLACE), "left").select(
        *headers.columns, F.coalesce("arrived.landed_at", "landed_at").alias("complete_at"), F.coalesce("arrived.file_name", "ord_file").alias("complete_file"))
    return silver.flag_transactions(headers, ARRIVAL)


def revenue_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's revenue per client by the month in which its records arrived, and the
    revenue known by then.  Later deliveries never change earlier rows."""
    by_arrival = arrived_transactions(spark, base_dir).filter("is_valid = 1").groupBy(
        "source_client", F.trunc("transaction_date", "month").alias("month"), F.trunc(F.to_utc_timestamp("complete_at", F.current_timezone()), "month").alias("landed_month")).agg(
        F.count("*").alias("transactions"), F.sum("payment_amount").cast("decimal(22,1)").alias("revenue"))
    so_far = Window.partitionBy("source_client", "month").orderBy("landed_month")  # a row per landing month
    return by_arrival.withColumn("revenue_to_date", F.sum("revenue").over(so_far).cast("decimal(22,1)"))
