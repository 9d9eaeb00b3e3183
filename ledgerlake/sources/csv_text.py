"""Load landed CSV text files into an all-string bronze table.

Each file starts with a banner line and a header line, which are skipped; blank
lines are skipped too.  Fields may be quoted (a doubled quote escapes a quote);
unquoted fields are trimmed and an empty unquoted field is NULL, while a quoted
empty field is ''.  Short lines are padded with NULL and surplus fields dropped.
Every row keeps its file (relative to the landing root) and its line number.

Line numbers survive file splits: lines are numbered in read order, and each split is
shifted by the line count of the earlier splits of its file (one row per split).  Spark
may cut a file differently at each read, so the lines are stored with their split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.session import fresh_path
from ledgerlake.sources.landed import relative_to

#: Reader options that give the field semantics above.  The NULL marker is a
#: control character that never occurs in the feeds, so only an empty unquoted
#: field (which the parser reports as the NULL marker) becomes NULL.
CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "nullValue": "\u0001",
    "emptyValue": "",
}


def numbered_lines(spark: SparkSession, root: str, names: str = "*", line_break: str | None = None) -> DataFrame:
    """Every line of the files ``names`` (a shell pattern) below ``root`` with ``src_file`` (relative path) and ``src_line`` (1-based).

    Lines end at any usual line break, or only at ``line_break``.
    """
    raw = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", names).text(root, lineSep=line_break).select(
        "value", F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("mid"))
    stored = fresh_path(spark, "text_lines")
    raw.write.parquet(stored)
    raw = spark.read.parquet(stored)
    # One row per split; stored, its size tells Spark whether the lines must be shuffled to meet it.
    blocks = raw.groupBy("path", "block").agg(F.min("mid").alias("first"), F.count("*").alias("n"))
    per_file = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    table = fresh_path(spark, "csv_splits")
    blocks.select("path", "block", (F.coalesce(F.sum("n").over(per_file), F.lit(0)) - F.col("first") + 1).alias("shift")).write.parquet(table)
    lines = raw.join(spark.read.parquet(table), ["path", "block"])
    return lines.select(relative_to(F.col("path"), root).alias("src_file"), (F.col("mid") + F.col("shift")).alias("src_line"), "value")


def load_csv_text(spark: SparkSession, root: str, columns: Sequence[str], skip_lines: int = 2, names: str = "*") -> DataFrame:
    """Load the CSV files ``names`` below ``root`` as string ``columns`` plus ``src_file, src_line``."""
    lines = numbered_lines(spark, root, names).filter(
        (F.col("src_line") > skip_lines) & (F.trim(F.col("value")) != ""))
    schema = ", ".join(f"`{c}` string" for c in columns)
    parsed = lines.select(F.from_csv("value", schema, CSV_OPTIONS).alias("r"), "src_file", "src_line")
    return parsed.select(*[F.col(f"r.`{c}`").alias(c) for c in columns], "src_file", "src_line")

