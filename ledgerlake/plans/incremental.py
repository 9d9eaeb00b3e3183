"""Bring the stored silver tables up to date with newly landed files alone.

Each silver table knows which landed files it holds, and in which version.  A run reads
only files that a table lacks and merges their rows:

* A master table stores the landed position of each row it kept.  A new row replaces the
  kept one only if it comes from an earlier position, so files may arrive in any order.
* Facts are stored by the delivery or file that brought them.  New rows get partitions of
  their own.  A new row can also take the place of a stored one as the first of its id;
  only partitions in which such a duplicate flag changes are written again.

The list of files is replaced last.  A run that stops earlier leaves a table that the next
run brings to the same contents, because merging a file twice changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.rules import is_valid_from
from ledgerlake.operators import json_records as jr
from ledgerlake.operators import shred
from ledgerlake.operators import xml_records as xr
from ledgerlake.operators.dedup import keep_first
from ledgerlake.plans import gold, silver, store
from ledgerlake.schemas import CSV_FEEDS, SILVER_SCHEMAS, SILVER_TABLES
from ledgerlake.session import fresh_path, shared_dir
from ledgerlake.sources.tables import read_csv_feed, read_documents, read_feed

MASTERS = {"customers": silver.build_customers, "products": silver.build_products, "orders": silver.build_orders}

#: Silver tables, those that share their feeds together.
TOGETHER = (("customers",), ("products",), ("orders",), ("payments",), ("transactions", "transaction_item"))

#: Facts with duplicate flags: what identifies a fact, its landed position, and the flag's code.
REPEATS = {
    "transactions": (("source_client", "transaction_id"), ("ord_file", "ord_pos"), "duplicate_transaction_id"),
    "payments": (("source_client", "payment_id"), ("src_file", "src_line"), "duplicate_payment_id"),
}


def landed_files(spark: SparkSession, base_dir: str, table: str, versions: bool = False) -> DataFrame:
    """``feed, file_name, version`` of the landed files that silver ``table`` is built from.

    A version is a digest of a document's text; it is null for CSV files, and for all
    files unless ``versions`` are asked for, so that no text is read.
    """
    def files(feed: str) -> DataFrame:
        rows = read_feed(spark, base_dir, feed)
        if feed in CSV_FEEDS:
            return rows.select(F.lit(feed).alias("feed"), F.col("src_file").alias("file_name"), F.lit(None).cast("long").alias("version")).distinct()
        return rows.select(F.lit(feed).alias("feed"), "file_name", (F.xxhash64("raw_text") if versions else F.lit(None)).cast("long").alias("version"))

    return reduce(DataFrame.unionByName, (files(feed) for feed in silver.FEEDS[table]))


def held_files(spark: SparkSession, base_dir: str, table: str) -> DataFrame | None:
    """The landed files in stored silver ``table``; None if it isn't known, empty or from another folder."""
    path = store.files_of(spark, f"silver.{table}")
    if path is None or spark.table(f"silver.{table}").isEmpty():
        return None
    files = spark.read.parquet(path)
    return None if files.filter(F.col("base_dir") != base_dir).limit(1).count() else files.drop("base_dir")


def remember_files(spark: SparkSession, base_dir: str, table: str, files: DataFrame, stamp: str) -> None:
    """Note that stored silver ``table`` holds exactly ``files``, and finish its replacement."""
    path = f"{store.location(spark, f'silver.{table}').rstrip('/')}_files_{uuid.uuid4().hex}"
    files.withColumn("base_dir", F.lit(base_dir)).coalesce(1).write.parquet(path)
    store.set_source(spark, f"silver.{table}", stamp, path)


def _of(rows: DataFrame, files: DataFrame, feed: str, name: str) -> DataFrame:
    """Those ``rows`` of a feed whose file is among ``files``."""
    wanted = files.filter(F.col("feed") == feed).select(F.col("file_name").alias("_file")).distinct()
    return rows.join(wanted, F.col(name) == F.col("_file"), "left_semi")


# -------------------------------------------------------------- masters ---

def merge_master(spark: SparkSession, base_dir: str, table: str, new: DataFrame) -> None:
    """Merge the rows of ``new`` files into a stored master table."""
    feeds = (_of(read_csv_feed(spark, base_dir, feed), new, feed, "src_file") for feed in silver.FEEDS[table])
    rows = MASTERS[table](*feeds, *silver.SOURCE_ORDER)
    kept = store.stored_columns(spark, f"silver.{table}")
    empty = [c for c in rows.columns if c == "extra_attributes"]  # not filled for masters
    both = kept.select(rows.columns).unionByName(rows).drop(*empty)
    first = keep_first(both, ["source_client", SILVER_TABLES[table]], silver.SOURCE_ORDER)
    for c in empty:
        first = first.withColumn(c, F.lit(None).cast("variant"))
    silver.replace(spark, base_dir, table, first)


# ---------------------------------------------------------------- facts ---

def _equal(a: DataFrame, b: DataFrame, columns: Sequence[str]) -> Column:
    return reduce(Column.__and__, (a[c].eqNullSafe(b[f"_{c}"]) for c in columns))


def _renamed(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*(F.col(c).alias(f"_{c}") if c in columns else F.col(c) for c in df.columns))


def flags_after(stored: DataFrame, new: DataFrame, replaced: DataFrame, table: str) -> DataFrame:
    """The rows that must be written when ``new`` rows take the place of partitions ``replaced``.

    These are the new ones, and all rows of partitions in which a duplicate flag changes.
    Positions and flags of stored rows are compared; their other columns are read only
    for partitions that are written again.
    """
    part = silver.PARTITIONS[table]
    if table not in REPEATS:
        return new
    keys, order, code = REPEATS[table]
    marks = [*keys, F.struct(*order).alias("at"), F.array_contains("anomaly_reason", code).alias("again"), part]
    rest = stored.join(replaced, part, "left_anti")
    touched = _renamed(new.select(*keys).unionByName(stored.join(replaced, part, "left_semi").select(*keys)).distinct(), keys)
    old = rest.select(*marks)
    old = old.join(touched, _equal(old, touched, keys), "left_semi")
    positions = old.select(*keys, "at").unionByName(new.select(*keys, F.struct(*order).alias("at")))
    firsts = _renamed(positions.groupBy(*keys).agg(F.min("at").alias("first")), keys)
    firsts.write.parquet(path := fresh_path(stored.sparkSession, "first_positions"))
    firsts = stored.sparkSession.read.parquet(path)
    # Copies of one line share a position; exactly one of them is not flagged.
    places = old.join(firsts, _equal(old, firsts, keys)).groupBy(*keys, "at", part).agg(
        F.min("again").alias("all_again"), F.first(F.col("at") != F.col("first")).alias("later"))
    changed = places.filter("all_again != later").select(part).distinct()
    rows = new.unionByName(rest.join(changed, part, "left_semi").select(new.columns))
    rows = rows.join(firsts, _equal(rows, firsts, keys), "left")
    copy = F.row_number().over(Window.partitionBy(*keys, *order).orderBy(F.lit(1)))
    again = F.when(F.col("first").isNull(), F.array_contains("anomaly_reason", code)).otherwise((F.struct(*order) != F.col("first")) | (F.col("_copy") > 1))
    others = F.array_remove("anomaly_reason", code)
    reasons = F.when(again, F.array_append(others, code)).otherwise(others)
    flagged = rows.withColumn("_copy", copy).withColumn("anomaly_reason", reasons)
    return flagged.withColumn("is_valid", is_valid_from(F.col("anomaly_reason"))).select(new.columns)


def merge_facts(spark: SparkSession, table: str, new: DataFrame, replaced: DataFrame) -> None:
    """Put ``new`` rows in the place of the partitions ``replaced`` of a stored fact table."""
    name, part = f"silver.{table}", silver.PARTITIONS[table]
    stored = store.stored_columns(spark, name)
    types = {f.name: f.dataType for f in stored.schema.fields}
    new = new.select(*(F.col(c).cast(types[c]).alias(c) for c in stored.columns))
    staged = fresh_path(spark, f"merged_{table}")
    flags_after(stored, new, replaced.distinct(), table).write.parquet(staged)
    rows = spark.read.schema(stored.schema).parquet(staged)
    emptied = replaced.distinct().join(rows, part, "left_anti").join(stored, part, "left_semi")
    if emptied.isEmpty():
        store.replace_partitions(rows, name, part)
        return
    # A delivery without any row left can't be overwritten by rows: write the table anew.
    gone = rows.select(part).unionByName(replaced.select(part)).distinct()
    store.replace_table(stored.join(gone, part, "left_anti").select(stored.columns).unionByName(rows), name, "", SILVER_SCHEMAS[table], part)


def document_facts(spark: SparkSession, base_dir: str, deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Transactions and items of the ``deliveries`` (XML deliveries or JSON files)."""
    xml = read_documents(spark, base_dir, "clienta_xml_fragments").withColumn("delivery", xr.delivery_of(F.col("file_name")))
    js = read_documents(spark, base_dir, "clientc_json_raw").withColumn("delivery", F.col("file_name"))
    xml, js = (docs.join(deliveries, "delivery", "left_semi").drop("delivery") for docs in (xml, js))
    records = []
    for kind, rows in (("xml", lambda: xr.scan_fragments(xml, stage_path=fresh_path(spark, "new_xml_split"), read=shred.shred_xml)[0]),
                       ("json", lambda: shred.shred_json(jr.explode_records(jr.parse_documents(js))))):
        path = fresh_path(spark, f"new_{kind}")
        rows().write.parquet(path)
        records.append(spark.read.parquet(path))
    return (silver.with_delivery(silver.transaction_rules(silver.transaction_headers(*records).withColumn("is_dup", F.lit(False)))),
            silver.with_delivery(silver.build_transaction_items(*records, keep_keys=True)))


def _with_delivery(files: DataFrame) -> DataFrame:
    return files.withColumn("delivery", F.when(F.col("feed") == "clienta_xml_fragments", xr.delivery_of(F.col("file_name"))).otherwise(F.col("file_name")))


def new_files(files: DataFrame, held: DataFrame) -> DataFrame:
    return files.join(held, ["feed", "file_name"], "left_anti")


def rebuild(spark: SparkSession, base_dir: str, tables: Sequence[str], anew: bool = True) -> None:
    """Build ``tables``, which share their feeds, from all landed files.

    Unless ``anew``, a stored table that already belongs to these files stays as it is.
    """
    stamp = silver.source_stamp(spark, base_dir, tables[0])
    files = landed_files(spark, base_dir, tables[0], versions=True).checkpoint()
    for table in tables:
        if anew or store.source_of(spark, f"silver.{table}") != stamp:
            silver.JOBS[table](spark, base_dir)
        remember_files(spark, base_dir, table, files, stamp)


def update_table(spark: SparkSession, base_dir: str, tables: Sequence[str]) -> None:
    """Merge the files that the ``tables``, which share their feeds, don't hold yet."""
    held = [held_files(spark, base_dir, t) for t in tables]
    if any(h is None for h in held):  # nothing to build on
        rebuild(spark, base_dir, tables, anew=False)
        return
    stamp = silver.source_stamp(spark, base_dir, tables[0])
    files = landed_files(spark, base_dir, tables[0])
    new = reduce(DataFrame.unionByName, (new_files(files, h) for h in held)).distinct().checkpoint()
    if new.isEmpty():
        return
    if tables[0] in MASTERS:
        merge_master(spark, base_dir, tables[0], new)
    elif tables[0] == "payments":
        rows = silver.build_payments(_of(read_csv_feed(spark, base_dir, "clientc_payments"), new, "clientc_payments", "src_file"), *silver.SOURCE_ORDER)
        merge_facts(spark, "payments", rows, new.select(F.col("file_name").alias("src_file")))
    else:
        deliveries = _with_delivery(new).select("delivery").distinct().checkpoint()
        for table, rows in zip(tables, document_facts(spark, base_dir, deliveries), strict=True):
            merge_facts(spark, table, rows, deliveries)
    with_versions = _with_versions(spark, base_dir, tables[0], new)
    for table, before in zip(tables, held, strict=True):
        remember_files(spark, base_dir, table, new_files(before, with_versions).unionByName(with_versions), stamp)


def _with_versions(spark: SparkSession, base_dir: str, table: str, files: DataFrame) -> DataFrame:
    return landed_files(spark, base_dir, table, versions=True).join(files.select("feed", "file_name"), ["feed", "file_name"], "left_semi").checkpoint()


def incremental_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring all silver tables and gold views up to date with newly landed files.

    Files may be spread over runs in any way; once all are applied, the tables equal those
    of a full refresh.  Landed files are taken to stay as they are; a delivery that was sent
    again is renewed by :func:`reload_single_delivery`.  Returns ``table_name,
    files_applied, rows_written, flagged_rows`` for each whole silver table.
    """
    shared_dir(spark)
    for tables in TOGETHER:
        update_table(spark, base_dir, tables)
    for name in gold.REPORTS:
        gold.publish(spark, name)
    rows = [(t, spark.read.parquet(store.files_of(spark, f"silver.{t}")).count(), *store.count_flagged(spark.table(f"silver.{t}"))) for t in SILVER_TABLES]
    return spark.createDataFrame(rows, "table_name string, files_applied bigint, rows_written bigint, flagged_rows bigint")


def reload_single_delivery(spark: SparkSession, base_dir: str, delivery: str | None = None) -> DataFrame:
    """Reprocess one landed delivery and replace only its rows in the stored silver transactions.

    ``delivery`` is an XML delivery (file name up to the last underscore) or a JSON file
    name; by default the first XML delivery.  Other deliveries' rows change only where a
    record's duplicate rank does.  The table then counts as current if it holds every landed
    file as it is now; otherwise reports still renew it.  Returns the delivery's rows;
    running it again writes the same rows again.
    """
    table = "transactions"
    shared_dir(spark)
    stamp = silver.source_stamp(spark, base_dir, table)
    landed = landed_files(spark, base_dir, table, versions=True).checkpoint()
    held = held_files(spark, base_dir, table)
    if held is None:
        rebuild(spark, base_dir, (table,), anew=False)
        held = held_files(spark, base_dir, table)
    if delivery is None:
        delivery = landed.filter("feed = 'clienta_xml_fragments'").agg(F.min(xr.delivery_of(F.col("file_name")))).first()[0]
    one = spark.createDataFrame([(delivery,)], "delivery string")
    merge_facts(spark, table, document_facts(spark, base_dir, one)[0], one)
    of_one = _with_delivery(landed).filter(F.col("delivery").eqNullSafe(delivery)).drop("delivery")
    now = _with_delivery(held).filter(~F.col("delivery").eqNullSafe(delivery)).drop("delivery").unionByName(of_one).checkpoint()
    current = now.exceptAll(landed).isEmpty() and landed.exceptAll(now).isEmpty()
    remember_files(spark, base_dir, table, now, stamp if current else "")
    return store.stored_columns(spark, "silver.transactions").filter(F.col("delivery") == delivery).select(
        *(c for c in SILVER_SCHEMAS[table].fieldNames() if c != "extra_attributes"))
