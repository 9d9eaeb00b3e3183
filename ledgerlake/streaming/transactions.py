"""Helpers of the streaming transaction jobs: headers from ingested records, the
per-file watermarked revenue fold, and readers of the published totals.

The watermarked fold keeps one row per (client, month) and one per landing time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.plans import silver
from ledgerlake.streaming import state

TOTALS_SCHEMA = (StructType().add("source_client", "string").add("month", "date")
                 .add("transaction_count", "long").add("total_revenue", "decimal(22,1)"))
WM_TOTALS_SCHEMA = (StructType().add("source_client", "string").add("month", "date")
                    .add("transaction_count", "long").add("total_revenue", "decimal(22,1)")
                    .add("dropped_late", "long"))
WM_DATES_SCHEMA = StructType().add("landed_at", "timestamp").add("latest", "date")

LATE_DAYS = 30


def headers_from_records(records: DataFrame) -> DataFrame:
    """Silver header columns (unflagged) for ingested records of both feeds, with the
    record's place ``ord_file, ord_pos`` and when it was complete.

    Records are spread out before they are parsed, as few tasks may read them all."""
    spread = records.repartition(int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file_name", "position")
    xml = spread.filter(F.col("feed") == "xml").select(
        F.col("file_name").alias("start_file"),
        F.col("position").alias("file_pos"), "landed_at", F.col("record_text").alias("transaction_xml"))
    js = spread.filter(F.col("feed") == "json").select(
        "file_name", "landed_at", (F.col("position") - 1).alias("element_no"),
        F.parse_json("record_text").alias("transaction_json"))
    completed = records.select(F.col("file_name").alias("ord_file"), F.col("position").alias("ord_pos"), "complete_at", "complete_file")
    return silver.transaction_headers(xml, js).join(completed, ["ord_file", "ord_pos"])


def _merge_totals(old: DataFrame, delta: DataFrame, keys, measures) -> DataFrame:
    j = old.alias("o").join(delta.alias("d"), keys, "full")
    return j.select(*keys, *[(F.coalesce(F.col(f"o.{m}"), F.lit(0)) + F.coalesce(F.col(f"d.{m}"), F.lit(0)))
                             .alias(m) for m in measures])


def _latest_before(files: DataFrame, dates: DataFrame) -> DataFrame:
    """``files (landed_at)`` with ``latest``: the greatest date of ``dates (landed_at, latest)``
    that landed strictly earlier.  Whole days are compared by their maxima."""
    day = F.to_date("landed_at").alias("day")
    days = dates.groupBy(day).agg(F.max("latest").alias("of_day"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row a day
    every = days.join(files.select(day).distinct(), "day", "full").withColumn("earlier_days", F.max("of_day").over(before))
    same = dates.select(day, F.col("landed_at").alias("at"), "latest")
    return (files.select("landed_at", day).distinct().join(every, "day")
            .join(same, "day", "left").groupBy("landed_at").agg(
                F.greatest(F.max("earlier_days"), F.max(F.when(F.col("at") < F.col("landed_at"), F.col("latest")))).alias("latest")))


def update_watermarked(rows: DataFrame, batch_id: int, state_dir: str) -> None:
    """Fold one batch into the watermarked revenue totals, dropping late rows.

    The state holds the latest valid date per landing time, so a record that was completed
    late is still judged by the files that landed before its own.
    """
    spark = rows.sparkSession
    valid = rows.filter(F.col("is_valid") == 1)
    old_dates = state.read_latest(spark, f"{state_dir}/wm_dates", WM_DATES_SCHEMA, batch_id)
    dates = old_dates.unionByName(valid.select("landed_at", F.col("transaction_date").alias("latest"))).groupBy(
        "landed_at").agg(F.max("latest").alias("latest"))
    state.write_version(dates, f"{state_dir}/wm_dates", batch_id)
    dates = spark.read.parquet(f"{state_dir}/wm_dates/batch={batch_id}")
    marks = _latest_before(valid.select("landed_at").distinct(), dates)
    late = F.coalesce(F.col("transaction_date") < F.date_sub("latest", LATE_DAYS), F.lit(False))
    tagged = valid.join(marks, "landed_at", "left").withColumn("late", late)
    delta = tagged.groupBy("source_client", F.trunc("transaction_date", "month").alias("month")).agg(
        F.sum(F.when(~F.col("late"), 1).otherwise(0)).alias("transaction_count"),
        F.sum(F.when(~F.col("late"), F.col("payment_amount"))).alias("total_revenue"),
        F.sum(F.when(F.col("late"), 1).otherwise(0)).alias("dropped_late"))
    old = state.read_latest(spark, f"{state_dir}/wm_revenue", WM_TOTALS_SCHEMA, batch_id)
    new = _merge_totals(old, delta, ["source_client", "month"],
                        ["transaction_count", "total_revenue", "dropped_late"])
    new = new.select("source_client", "month", F.col("transaction_count").cast("long"),
                     F.col("total_revenue").cast("decimal(22,1)"), F.col("dropped_late").cast("long"))
    state.write_version(new, f"{state_dir}/wm_revenue", batch_id)


def revenue_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current monthly revenue overview from the running totals."""
    latest = spark.read.parquet(f"{state_dir}/revenue")
    top = latest.agg(F.max("batch")).first()[0]
    cur = latest.filter(F.col("batch") == top)
    avg = F.round(F.col("total_revenue").cast("decimal(38,6)") / F.col("transaction_count"), 2)
    return cur.select("source_client", "month", F.col("transaction_count").cast("bigint"),
                      F.col("total_revenue").cast("decimal(22,1)"),
                      avg.cast("decimal(14,2)").alias("avg_order_value"))


def watermarked_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    latest = spark.read.parquet(f"{state_dir}/wm_revenue")
    top = latest.agg(F.max("batch")).first()[0]
    cur = latest.filter(F.col("batch") == top)
    return cur.select("source_client", "month", F.col("transaction_count").cast("bigint"),
                      F.coalesce("total_revenue", F.lit(0).cast("decimal(22,1)")).alias("total_revenue"),
                      F.col("dropped_late").cast("bigint"))
