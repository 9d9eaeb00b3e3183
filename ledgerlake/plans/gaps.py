"""What is missing from XML deliveries, so that the client can be asked to send it again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators.xml_records import delivery_of
from ledgerlake.sources.tables import read_feed

#: Tables of landed XML files; no delivery is spread over both.
XML_FEEDS = ("clienta_xml_fragments", "clienta_xml_inbox")
RECORD_TAG = r"<Transaction(?:\s[^>]*)?>|</Transaction\s*>"
END_MARKER = r"-{5}\s*END\s+OF\s+FILE[^\n]*-{5}"


def file_marks(files: DataFrame) -> DataFrame:
    """Per XML file: ``delivery, number, ended`` and its record tags as a text of ``O`` and ``C``.

    Only this summary of each file is shuffled later, never its text.
    """
    tags = F.transform(F.regexp_extract_all("raw_text", F.lit(RECORD_TAG), 0), lambda t: F.when(t.startswith("</"), "C").otherwise("O"))
    return files.select(
        delivery_of(F.col("file_name")).alias("delivery"), F.regexp_extract("file_name", r"_(\d+)[^_]*$", 1).try_cast("bigint").alias("number"),
        F.col("raw_text").rlike(END_MARKER).alias("ended"), F.array_join(tags, "").alias("tags"))


def missing_files(marks: DataFrame) -> DataFrame:
    """Each unbroken range of file numbers that a delivery lacks below its highest one."""
    before = F.coalesce(F.lag("number").over(Window.partitionBy("delivery").orderBy("number")), F.lit(0))
    return marks.withColumn("before", before).filter("number > before + 1").select(
        "delivery", F.lit("missing_files").alias("problem"), (F.col("before") + 1).alias("first_file"), (F.col("number") - 1).alias("last_file"),
        F.lit(None).cast("bigint").alias("record_pos"))


def unfinished_records(marks: DataFrame) -> DataFrame:
    """Each opening record tag whose closing tag doesn't follow.

    A record may close in a later file, if no file between is missing or cut short and the
    next record tag there is the closing one.
    """
    files = Window.partitionBy("delivery").orderBy("number")
    whole = F.coalesce(F.lag("ended").over(files) & (F.lag("number").over(files) == F.col("number") - 1), F.lit(False))
    run = F.sum(F.when(whole, 0).otherwise(1)).over(files)
    later = Window.partitionBy("delivery", "run").orderBy("number").rowsBetween(1, Window.unboundedFollowing)
    next_tag = F.first(F.nullif(F.substring("tags", 1, 1), F.lit("")), ignorenulls=True).over(later)
    placed = marks.withColumn("run", run).withColumn("closes", F.coalesce(next_tag == "C", F.lit(False)))
    # Each opening tag with its closing tag, if that comes next; the last one may close in a later file.
    opened = F.regexp_extract_all(F.concat("tags", F.when(F.col("closes"), "C").otherwise("")), F.lit("OC?"), 0)
    return placed.select("delivery", "number", F.posexplode(opened).alias("place", "pair")).filter("pair = 'O'").select(
        "delivery", F.lit("unfinished_record").alias("problem"), F.col("number").alias("first_file"), F.col("number").alias("last_file"),
        (F.col("place") + 1).cast("bigint").alias("record_pos"))


def landed_file_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing files and unfinished records of every XML delivery, landed or still in the transfer folder."""
    first, second = (read_feed(spark, base_dir, feed).select("file_name", "raw_text") for feed in XML_FEEDS)
    marks = file_marks(first.unionByName(second))
    return missing_files(marks.select("delivery", "number")).unionByName(unfinished_records(marks))
