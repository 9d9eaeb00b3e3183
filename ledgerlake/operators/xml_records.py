"""Reassemble fragmented XML deliveries into one row per record, in parallel.

The landed files, in name order, form one text once the START/END banners and all
root tags are deleted.  Concatenating that text into a single value would put the
whole feed through one task, so instead:

1. Each file is split before every opening record tag.  The piece before the first
   opening tag is the file's *lead*; every other piece starts a record.
2. A record piece that holds its closing tag is a finished record, extracted where
   it lies.  Only the last record piece of a file may stay open.
3. Running totals over file names (see :mod:`ledgerlake.operators.sequence`) give
   every file the number of opening tags before it (for record numbers) and the
   number of files with an opening tag up to it (a seam id).  An open last piece
   and the leads that follow it, up to the next file with an opening tag, share
   a seam id; only those small seam groups are shuffled and concatenated.
4. Anything but white space outside records, and records that never close, are
   reported as problems rather than dropped.

Limits: one file must fit in a task; record tags must not nest or appear in CDATA
or comments; a seam holds one record, so one record must fit in a task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.text import ROOT_TAG, strip_markers
from ledgerlake.operators.sequence import running_totals

#: Characters of problem text kept as detail.
DETAIL_CHARS = 200


def _patterns(tag: str) -> dict[str, str]:
    open_tag = rf"<{tag}(?:\s[^>]*)?>"
    return {
        "open": open_tag,
        "starts_open": rf"^{open_tag}",
        "split": rf"(?={open_tag})",
        "close": rf"</{tag}\s*>",
        "record": rf"(?s)^({open_tag}.*?</{tag}\s*>)",
    }


def clean_fragment_text(raw: Column) -> Column:
    """Delete banners and root tags from one file's text."""
    return F.regexp_replace(strip_markers(raw), ROOT_TAG, "")


def delivery_of(file_name: Column) -> Column:
    """The delivery a fragment belongs to: its file name up to the last underscore."""
    prefix = F.regexp_extract(file_name, r"^(.*)_", 1)
    return F.when(prefix == "", file_name).otherwise(prefix)


def _blank(col: Column) -> Column:
    return col.rlike(r"^\s*\z")


def _first_text(col: Column) -> Column:
    """First DETAIL_CHARS characters of a text, from its first non-blank character."""
    return F.substring(F.regexp_replace(col, r"^\s+", ""), 1, DETAIL_CHARS)


def _opened_records(pieces: DataFrame, fields: Sequence[str]) -> DataFrame:
    """The record pieces of split files that know their file's totals, with their place in the file."""
    return pieces.filter("is_record").select(
        "file_name", "landed_at", "opens_before", "seam", "transaction_xml", "closed", "rest", *fields,
        (F.col("pos") + F.when(F.col("has_lead"), 0).otherwise(1)).alias("file_pos"),
        (F.col("pos") == F.col("n_pieces") - 1).alias("is_last"))


def _finished_records(opened: DataFrame, fields: Sequence[str]) -> DataFrame:
    """The records that close in the file in which they open."""
    return opened.filter("closed").select(
        (F.col("opens_before") + F.col("file_pos")).alias("record_no"),
        F.col("file_name").alias("start_file"), "file_pos", "landed_at",
        F.col("file_name").alias("end_file"), F.lit(1).alias("span"),
        "transaction_xml", *fields)


def staged_records(spark: SparkSession, stage_path: str) -> DataFrame:
    """The records that :func:`scan_fragments` found, from what it wrote at ``stage_path``.

    The texts are read where they were split, so no second copy of them is stored.
    """
    across = spark.read.parquet(f"{stage_path}_across")
    pieces = spark.read.parquet(stage_path).join(spark.read.parquet(f"{stage_path}_totals"), "file_name")
    fields = across.columns[across.columns.index("transaction_xml") + 1:]
    return _finished_records(_opened_records(pieces, fields), fields).unionByName(across)


def scan_fragments(fragments: DataFrame, record_tag: str = "Transaction",
                   stage_path: str | None = None,
                   read: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> tuple[DataFrame, DataFrame]:
    """Split landed XML fragments into records and problems.

    ``fragments`` needs ``file_name``, ``landed_at`` and ``raw_text``.

    Returns ``(records, problems)``.  ``records`` has ``record_no`` (1-based position
    of the opening tag in the whole text), ``start_file``, ``file_pos`` (position among
    records opening in that file), ``landed_at`` (of ``start_file``), ``end_file``,
    ``span`` (files the record touches) and ``transaction_xml``.  ``problems`` has
    ``file_name``, ``reason`` (``xml_stray_text`` or ``xml_unclosed_record``),
    ``detail`` and ``pos``, which orders the problems of a file.

    With ``stage_path`` the pieces of the files are written there once as Parquet and
    read back, so the file texts are parsed once however many branches read them; records
    that span files are written beside them, see :func:`staged_records`.
    ``read`` may add columns to rows with a ``transaction_xml``, which is NULL where no
    record is; this happens where a file is split, in as many tasks.
    """
    p = _patterns(record_tag)
    # Documents are large and few per Parquet row group; spread out before they are split,
    # they are not shuffled again. The outer explode below adds no filter on the pieces, which
    # Spark would move before the spread: few tasks would then split all documents.
    spread = fragments.repartition(int(fragments.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file_name")
    files = spread.select(
        "file_name", "landed_at",
        F.split(clean_fragment_text(F.col("raw_text")), p["split"], -1).alias("pieces"))
    pieces = files.select(
        "file_name", "landed_at", (~F.get(F.col("pieces"), 0).rlike(p["starts_open"])).alias("has_lead"),
        F.size("pieces").alias("n_pieces"), F.posexplode_outer("pieces").alias("pos", "piece")).filter("pos IS NOT NULL")
    pieces = pieces.withColumn("is_record", F.col("piece").rlike(p["starts_open"]))
    pieces = pieces.withColumn("rec_text", F.when(F.col("is_record"), F.regexp_extract("piece", p["record"], 1)))
    # What a finished record leaves of its piece is short, so those who look for the rest read little.
    pieces = pieces.withColumn("rest", F.when(
        F.col("rec_text") != "", F.substr(F.col("piece"), F.length("rec_text") + F.lit(1))).otherwise(F.col("piece"))).drop("piece")
    pieces = pieces.withColumn("closed", F.coalesce(F.col("rec_text") != "", F.lit(False)))
    pieces = pieces.withColumn("transaction_xml", F.nullif("rec_text", F.lit(""))).drop("rec_text")
    own = pieces.columns
    pieces = read(pieces)
    if stage_path:
        pieces.write.mode("overwrite").parquet(stage_path)
        pieces = fragments.sparkSession.read.parquet(stage_path)
    fields = [c for c in pieces.columns if c not in own]

    # Per-file counts, then running totals in file-name order.
    meta = pieces.groupBy("file_name").agg(
        F.sum(F.col("is_record").cast("long")).alias("n_open"))
    meta = meta.withColumn("has_open", (F.col("n_open") > 0).cast("long"))
    meta = running_totals(meta, ["file_name"], ["n_open", "has_open"])
    meta = meta.select("file_name", "n_open", F.col("before_n_open").alias("opens_before"),
                       F.col("before_has_open").alias("seam"))
    if stage_path:  # stored, its size tells Spark whether it can go to the texts instead of the reverse
        meta.write.mode("overwrite").parquet(f"{stage_path}_totals")
        meta = fragments.sparkSession.read.parquet(f"{stage_path}_totals")

    pieces = pieces.join(meta, "file_name")

    rec = _opened_records(pieces, fields)

    local_stray = rec.filter(F.col("closed") & ~_blank(F.col("rest"))).select(
        "file_name", F.lit("xml_stray_text").alias("reason"), _first_text(F.col("rest")).alias("detail"), F.col("file_pos").alias("pos"))
    inner_unclosed = rec.filter(~F.col("closed") & ~F.col("is_last")).select(
        "file_name", F.lit("xml_unclosed_record").alias("reason"),
        F.substring("rest", 1, DETAIL_CHARS).alias("detail"), F.col("file_pos").alias("pos"))

    # Seams: an open last piece (tail) plus the leads that follow it.
    tails = rec.filter(~F.col("closed") & F.col("is_last")).select(
        (F.col("seam") + 1).alias("seam_id"), "file_name", F.lit(True).alias("is_tail"),
        F.col("rest").alias("text"),
        (F.col("opens_before") + F.col("file_pos")).alias("record_no"), "file_pos", "landed_at")
    leads = pieces.filter(~F.col("is_record")).select(
        F.col("seam").alias("seam_id"), "file_name", F.lit(False).alias("is_tail"),
        F.col("rest").alias("text"), F.lit(None).cast("bigint").alias("record_no"),
        F.lit(None).cast("int").alias("file_pos"), F.lit(None).cast("timestamp").alias("landed_at"))
    seam_parts = tails.unionByName(leads)
    seams = seam_parts.groupBy("seam_id").agg(
        F.array_sort(F.collect_list(F.struct(
            "file_name", "is_tail", "text",
            F.col("text").rlike(p["close"]).alias("has_close"),
            "record_no", "file_pos", "landed_at"))).alias("parts"))
    seams = seams.select(
        "seam_id", "parts",
        F.array_join(F.transform("parts", lambda x: x["text"]), "").alias("text"),
        F.get(F.col("parts"), 0).alias("head"))
    seams = seams.withColumn("rec_text", F.when(F.col("head.is_tail"),
                                                F.regexp_extract("text", p["record"], 1)))
    seams = seams.withColumn("rest", F.when(
        F.col("rec_text").isNull(), F.col("text")).otherwise(
        F.substr(F.col("text"), F.length("rec_text") + F.lit(1))))
    # Files a spanning record touches: its own, then up to the first part with a closing tag.
    continuation = F.slice("parts", F.lit(2), F.greatest(F.size("parts") - 1, F.lit(0)))
    closes = F.transform(continuation, lambda x: x["has_close"])
    seam_records = seams.filter(F.col("head.is_tail") & (F.col("rec_text") != "")).select(
        F.col("head.record_no").alias("record_no"), F.col("head.file_name").alias("start_file"),
        F.col("head.file_pos").alias("file_pos"), F.col("head.landed_at").alias("landed_at"),
        F.get(F.col("parts"), F.array_position(closes, True).cast("int")).getField("file_name")
        .alias("end_file"),
        (F.array_position(closes, True) + 1).cast("int").alias("span"),
        F.col("rec_text").alias("transaction_xml"))
    seam_unclosed = seams.filter(F.col("head.is_tail") & (F.col("rec_text") == "")).select(
        F.col("head.file_name").alias("file_name"), F.lit("xml_unclosed_record").alias("reason"),
        F.substring("text", 1, DETAIL_CHARS).alias("detail"), F.col("head.file_pos").alias("pos"))
    # Stray text in a seam: name the part in which it begins.
    begins = F.length("text") - F.length(F.regexp_replace("rest", r"^\s+", ""))
    ends = F.aggregate("parts", F.array(F.lit(0)), lambda out, x: F.concat(out, F.array(F.element_at(out, -1) + F.length(x["text"]))))
    seam_stray = seams.filter(
        (F.col("rec_text").isNull() | (F.col("rec_text") != "")) & ~_blank(F.col("rest"))).select(
        F.get("parts", F.size(F.filter(ends, lambda e: e <= begins)) - 1).getField("file_name").alias("file_name"),
        F.lit("xml_stray_text").alias("reason"), _first_text(F.col("rest")).alias("detail"), F.lit(0).alias("pos"))

    across = read(seam_records)
    if stage_path:
        across.write.mode("overwrite").parquet(f"{stage_path}_across")
        records = staged_records(fragments.sparkSession, stage_path)
    else:
        records = _finished_records(rec, fields).unionByName(across)
    problems = local_stray.unionByName(inner_unclosed).unionByName(seam_unclosed).unionByName(seam_stray)
    return records, problems


def delivery_profile(fragments: DataFrame, record_tag: str = "Transaction") -> DataFrame:
    """Per delivery: fragment count, first and last 200 characters of the reassembled
    text, its length and its number of opening record tags.

    The text of a delivery is ``<SalesData>`` + its cleaned files in name order +
    ``</SalesData>``; only each file's first and last 200 characters travel.
    """
    p = _patterns(record_tag)
    per_file = fragments.select(
        delivery_of(F.col("file_name")).alias("delivery"), "file_name",
        clean_fragment_text(F.col("raw_text")).alias("clean"))
    per_file = per_file.select(
        "delivery", "file_name", F.length("clean").alias("chars"),
        F.substring("clean", 1, DETAIL_CHARS).alias("head"),
        F.substring("clean", -DETAIL_CHARS, DETAIL_CHARS).alias("tail"),
        F.size(F.regexp_extract_all("clean", F.lit(p["open"]), 0)).alias("opens"))
    agg = per_file.groupBy("delivery").agg(
        F.count("*").alias("fragments"),
        F.sum("chars").alias("chars"),
        F.sum("opens").alias("records"),
        F.array_sort(F.collect_list(F.struct("file_name", "head", "tail"))).alias("parts"))
    heads = F.concat(F.lit("<SalesData>"), F.array_join(F.transform("parts", lambda x: x["head"]), ""))
    tails = F.concat(F.array_join(F.transform("parts", lambda x: x["tail"]), ""), F.lit("</SalesData>"))
    return agg.select(
        "delivery", "fragments",
        F.substring(heads, 1, DETAIL_CHARS).alias("start_text"),
        F.substring(tails, -DETAIL_CHARS, DETAIL_CHARS).alias("end_text"),
        (F.col("chars") + len("<SalesData>") + len("</SalesData>")).cast("bigint").alias("total_chars"),
        F.col("records").cast("bigint").alias("records"))
