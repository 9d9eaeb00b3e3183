"""Bronze: turn landed documents into one row per record, with load audits."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import json_records as jr
from ledgerlake.operators import shred
from ledgerlake.operators import xml_records as xr
from ledgerlake.schemas import CSV_FEEDS
from ledgerlake.session import fresh_path
from ledgerlake.sources.tables import read_documents, read_feed


class MalformedInputError(RuntimeError):
    """Landed documents that cannot be turned into records."""


# ------------------------------------------------------- stored bronze ---

#: Bronze record tables already written in this application, by (app id, source, kind).
_STORED: dict[tuple[str, str, str], str] = {}
#: Opening record tags counted while the XML of a source was split, by (app id, source).
_OPEN_TAGS: dict[tuple[str, str], int] = {}


def source_files(spark: SparkSession, base_dir: str, name: str) -> str:
    """Identify a source table by path and by a listing of its files (count, total
    size, latest modification time), so a rewritten source is shredded again.

    Local paths are listed with ``os``; other file systems with a metadata-only
    ``binaryFile`` listing (file contents are not read).
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.exists(local):
        files = [local] if os.path.isfile(local) else [
            os.path.join(d, f) for d, _, fs in os.walk(local) for f in fs if f.endswith(".parquet")]
        stats = [os.stat(f) for f in files]
        stamp = f"{len(stats)}:{sum(st.st_size for st in stats)}:{max((st.st_mtime_ns for st in stats), default=0)}"
    else:
        listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                   .option("pathGlobFilter", "*.parquet").load(path)
                   .agg(F.count("*"), F.sum("length"), F.max("modificationTime")).first())
        stamp = f"{listing[0]}:{listing[1]}:{listing[2]}"
    return f"{path}@{stamp}"


def _source_key(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str]:
    return spark.sparkContext.applicationId, source_files(spark, base_dir, name)


def _stored(spark: SparkSession, key: tuple[str, str], kind: str, build) -> DataFrame:
    """Read the bronze table ``kind`` for ``key``, writing it first if this
    application has not written it yet.  Shredding then happens once per source, and
    later jobs read plain Parquet with column pruning."""
    slot = (*key, kind)
    if slot not in _STORED:
        path = fresh_path(spark, f"bronze_{kind}")
        build(path)
        _STORED[slot] = path
    return spark.read.parquet(_STORED[slot])


# ---------------------------------------------------------------- XML ---

def xml_scan(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(records, problems)`` of client A's fragmented XML, written once per source.

    ``records``: ``record_no, start_file, file_pos, landed_at, end_file, span,
    transaction_xml``; ``problems``: ``file_name, reason, detail, pos``.
    """
    key = _source_key(spark, base_dir, "clienta_xml_fragments")
    split, found = (*key, "xml_split"), (*key, "xml_problems")
    if found not in _STORED:
        stage, path = fresh_path(spark, "bronze_xml_split"), fresh_path(spark, "bronze_xml_problems")
        _, problems = xr.scan_fragments(read_documents(spark, base_dir, "clienta_xml_fragments"), stage_path=stage, read=shred.shred_xml)
        problems.write.parquet(path)
        # Opening tags, from the stored split: the count check of the ingest job.
        _OPEN_TAGS[key] = spark.read.parquet(stage).filter("is_record").count()
        _STORED[split], _STORED[found] = stage, path
    return xr.staged_records(spark, _STORED[split]), spark.read.parquet(_STORED[found])


def xml_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """XML records without the strictness checks of the ingest job."""
    return xml_scan(spark, base_dir)[0]


def xml_open_tags(spark: SparkSession, base_dir: str) -> int:
    """Number of opening Transaction tags in the cleaned landed XML."""
    key = _source_key(spark, base_dir, "clienta_xml_fragments")
    if key in _OPEN_TAGS:
        return _OPEN_TAGS[key]
    fragments = read_documents(spark, base_dir, "clienta_xml_fragments")
    opens = fragments.select(F.size(F.regexp_extract_all(
        xr.clean_fragment_text(F.col("raw_text")), F.lit(r"<Transaction(?:\s[^>]*)?>"), 0)).alias("n"))
    return opens.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def ingest_xml_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reassemble client A's XML deliveries into one bronze row per Transaction record.

    Fails when text other than white space lies outside records, when a record never
    closes, or when the record count differs from the number of opening tags.  The
    records are the stored bronze table (written once per source and application).
    """
    records, problems = xml_scan(spark, base_dir)
    found = problems.limit(5).collect()
    if found:
        raise MalformedInputError(
            "XML text outside records or unclosed records: "
            + "; ".join(f"{r.file_name}: {r.reason}" for r in found))
    got, expected = records.count(), xml_open_tags(spark, base_dir)
    if got != expected:
        raise MalformedInputError(f"{got} XML records stored but {expected} opening tags found")
    return records.select("record_no", "start_file", "file_pos", "transaction_xml")


def xml_delivery_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reassembled XML delivery: fragments, head and tail text, length, record count."""
    return xr.delivery_profile(read_documents(spark, base_dir, "clienta_xml_fragments"))


def xml_cross_fragment_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per XML delivery: files, records opening in it, records cut across files and
    the largest number of files one record touches."""
    fragments = read_documents(spark, base_dir, "clienta_xml_fragments")
    files = fragments.groupBy(xr.delivery_of(F.col("file_name")).alias("delivery")).agg(
        F.count("*").alias("files"))
    records = xml_records(spark, base_dir)
    per = records.groupBy(xr.delivery_of(F.col("start_file")).alias("delivery")).agg(
        F.count("*").alias("records"),
        F.sum(F.when(F.col("start_file") != F.col("end_file"), 1).otherwise(0)).alias("spanning_records"),
        F.max("span").alias("max_span"))
    return files.join(per, "delivery", "left").select(
        "delivery", F.col("files").cast("bigint"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("spanning_records", F.lit(0)).cast("bigint").alias("spanning_records"),
        F.coalesce("max_span", F.lit(1)).cast("int").alias("max_span"))


# --------------------------------------------------------------- JSON ---

def json_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lazy parse of every client C document (see :func:`jr.parse_documents`)."""
    return jr.parse_documents(read_documents(spark, base_dir, "clientc_json_raw"))


def json_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON records (``file_name, landed_at, element_no, transaction_json``), written
    once per source."""
    key = _source_key(spark, base_dir, "clientc_json_raw")
    return _stored(spark, key, "json_records", lambda path: shred.shred_json(jr.explode_records(
        json_documents(spark, base_dir))).write.mode("overwrite").parquet(path))


def ingest_json_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean client C's commented JSON and return the stored bronze table of one row
    per transaction element.  Documents that do not parse give no rows;
    :func:`json_parse_check` lists them."""
    return json_records(spark, base_dir).select(
        "file_name", F.col("element_no").cast("int"), "transaction_json")


def json_parse_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per JSON file: does the cleaned text parse, how many transactions does it hold,
    and how many ``//`` inside strings had to survive the comment removal."""
    docs = json_documents(spark, base_dir)
    return docs.select(
        "file_name", "parses", F.size("records").cast("int").alias("transactions"),
        F.col("stray_slashes").cast("bigint"))


# -------------------------------------------------------------- audits ---

def _csv_load_counts(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    first = CSV_FEEDS[name][0]
    df = read_feed(spark, base_dir, name)
    per_line = df.groupBy("src_file", "src_line").agg(
        F.count("*").alias("n"),
        F.sum(F.when(F.lower(F.col(first)).contains("end of file"), 1).otherwise(0)).alias("footers"))
    return per_line.agg(
        F.lit(name).alias("source"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("footers"), F.lit(0)).alias("footer_rows"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_rows"))


def bronze_load_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per bronze source, with footer rows and repeated loads of a line."""
    xml = xml_records(spark, base_dir).agg(F.count("*").alias("rows")).select(
        F.lit("xml_transactions").alias("source"), "rows",
        F.lit(0).alias("footer_rows"), F.lit(0).alias("repeated_rows"))
    js = json_records(spark, base_dir).agg(F.count("*").alias("rows")).select(
        F.lit("json_transactions").alias("source"), "rows",
        F.lit(0).alias("footer_rows"), F.lit(0).alias("repeated_rows"))
    parts = [xml, js] + [_csv_load_counts(spark, base_dir, n) for n in CSV_FEEDS]
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "source", F.col("rows").cast("bigint"), F.col("footer_rows").cast("bigint"),
        F.col("repeated_rows").cast("bigint"),
        (F.col("rows") - F.col("footer_rows")).cast("bigint").alias("kept_rows"))


def landing_file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed path of both clients with feed, arrival, size and loaded rows."""
    parts = []
    for name, feed in (("clienta_xml_fragments", "xml"), ("clientc_json_raw", "json")):
        parts.append(read_documents(spark, base_dir, name).select(
            F.col("file_name").alias("file_path"), F.lit(feed).alias("feed"),
            F.lit(None).cast("string").alias("csv_table"), "landed_at",
            F.length("raw_text").cast("bigint").alias("chars"),
            F.lit(None).cast("bigint").alias("csv_rows")))
    for name in CSV_FEEDS:
        parts.append(read_feed(spark, base_dir, name).groupBy("src_file").agg(
            F.count("*").alias("csv_rows")).select(
            F.col("src_file").alias("file_path"), F.lit("csv").alias("feed"),
            F.lit(name).alias("csv_table"), F.lit(None).cast("timestamp").alias("landed_at"),
            F.lit(None).cast("bigint").alias("chars"), F.col("csv_rows").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def malformed_input_quarantine(spark: SparkSession, base_dir: str,
                               output: str | None = None) -> DataFrame:
    """Landed documents that cannot become records, with the reason.

    JSON files that do not parse, or parse without a transactions array; XML
    deliveries with text outside records or a record that never closes.  The
    quarantine is written to ``output`` (a new folder by default) and read back.
    """
    docs = json_documents(spark, base_dir)
    js = docs.filter(~F.col("parses") | F.col("records").isNull()).select(
        F.lit("json").alias("feed"), F.col("file_name").alias("source"),
        F.when(~F.col("parses"), F.lit("json_unparseable"))
        .otherwise(F.lit("json_no_transactions")).alias("reason"),
        F.lit(None).cast("string").alias("detail"))
    _, problems = xml_scan(spark, base_dir)
    xml = problems.select(
        F.lit("xml").alias("feed"), xr.delivery_of(F.col("file_name")).alias("source"),
        "reason", "detail", "file_name", "pos")
    # One row per (delivery, reason): the first problem in file order.
    xml = xml.groupBy("feed", "source", "reason").agg(
        F.min(F.struct("file_name", "pos", "detail")).alias("first")).select(
        "feed", "source", "reason", F.col("first.detail").alias("detail"))
    out = js.unionByName(xml)
    path = output or fresh_path(spark, "quarantine_documents")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
