"""Clean commented JSON documents and explode their record arrays.

A document is one landed file.  Banners are deleted, then ``//`` comments, but only
where ``//`` stands outside a string literal: the pattern below matches a whole
string literal (kept through ``$1``) or a comment (replaced by nothing), so URLs in
strings survive.  Spark's JSON reader makes one variant of each array element, so that
only an element, not the document, must fit in a variant.  Each document is one task, so
parallelism comes from the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import strip_markers

#: A JSON string literal (group 1) or a // comment running to the end of its line.
STRING_OR_COMMENT = r'("(?:[^"\\]++|\\.)*+")|//[^\n]*'

#: Ends the array that a document is wrapped in to be parsed.
END_OF_TEXT = "-- end of this document --"

#: A text of more characters may not fit in one variant.
VARIANT_CHARS = 1 << 24


def clean_json_text(raw: Column) -> Column:
    """Delete banners and ``//`` comments that stand outside string literals."""
    return F.regexp_replace(strip_markers(raw), STRING_OR_COMMENT, "$1")


def parse_whole_json(text: Column) -> Column:
    """The one JSON value that makes up ``text``, or NULL.

    The parser stops after a first value, so the text is read as the first element of an
    array that must end with a marker: anything else around the value breaks the array.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f'\n,"{END_OF_TEXT}"]')))
    alone = (F.try_variant_get(wrapped, "$[1]", "string") == END_OF_TEXT) & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(wrapped, "$[0]", "variant"))


def stray_slashes(raw: Column) -> Column:
    """Number of ``//`` sequences inside string literals of the raw text."""
    strings = F.regexp_extract_all(raw, F.lit(STRING_OR_COMMENT), 1)
    counts = F.transform(strings, lambda s: F.floor(
        (F.length(s) - F.length(F.replace(s, F.lit("//"), F.lit("")))) / 2))
    return F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def parse_documents(docs: DataFrame, array_key: str = "transactions") -> DataFrame:
    """Per document: ``file_name``, ``landed_at``, ``parses``, ``records`` (its elements
    of the top-level array ``array_key`` as variants, or NULL) and ``stray_slashes``.

    Documents are large and few per Parquet row group, so they are first spread
    over the shuffle partitions; each document is still parsed by one task.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.repartition(n, "file_name").select(
        "file_name", "landed_at", clean_json_text(F.col("raw_text")).alias("text"), stray_slashes(F.col("raw_text")).alias("stray_slashes"))
    # As in parse_whole_json, an array with a last element of ours admits nothing else around the value.
    wrapped = F.concat(F.lit("["), "text", F.lit(f'\n,{{"end_of_text":"{END_OF_TEXT}"}}]'))
    read = texts.withColumn("read", F.from_json(wrapped, f"array<struct<`{array_key}`: array<variant>, end_of_text: string>>"))
    whole = (F.size("read") == 2) & (F.get("read", 1)["end_of_text"] == END_OF_TEXT)
    found = read.withColumn("records", F.when(whole, F.get("read", 0)[array_key]))
    # Without records, the document may hold something else, or something that no variant can hold.
    valid = F.when(F.length("text") > VARIANT_CHARS, F.coalesce(whole, F.lit(False))).otherwise(parse_whole_json(F.col("text")).isNotNull())
    return found.select("file_name", "landed_at", F.when(F.col("records").isNotNull(), True).otherwise(valid).alias("parses"), "records", "stray_slashes")


def explode_records(parsed: DataFrame) -> DataFrame:
    """One row per element of each document's record array:
    ``file_name``, ``landed_at``, ``element_no`` (0-based) and ``transaction_json``."""
    # The outer form adds no filter on the records, which Spark would move before the documents
    # are spread out: few tasks would then parse them all.
    return parsed.select(
        "file_name", "landed_at",
        F.posexplode_outer("records").alias("element_no", "transaction_json")).filter("element_no IS NOT NULL")
