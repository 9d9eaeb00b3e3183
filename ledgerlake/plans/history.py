"""Load a transaction history that a client sends as one very large JSON document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.large_json import split_document
from ledgerlake.plans import store
from ledgerlake.sources.csv_text import numbered_lines


def ingest_json_history(spark: SparkSession, path: str) -> DataFrame:
    """Replace ``bronze.json_history`` with the transactions of the document in file ``path``.

    One row ``element_no, transaction_json`` for each element, read by as many tasks as the
    file has splits.  A document that isn't valid JSON leaves the table as it was.
    """
    lines = numbered_lines(spark, path, line_break="\n").select("src_line", "value")
    return store.replace_table(split_document(lines).withColumnRenamed("record", "transaction_json"), "bronze.json_history", path)
