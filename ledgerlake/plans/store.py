"""Catalog tables that are replaced as a whole, safely at any point of failure.

New contents go to a folder of their own; only then does the catalog entry point to it.
A run that stops half-way leaves the old table, and data without a catalog entry are in
nobody's way.  The entry names the landed files that the table was built from, so
reports can tell whether it belongs to their source.  Earlier contents stay on disk for
readers that still use them; the warehouse's own clean-up may remove them later.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SOURCE = "landed.source"
#: Folder that lists the landed files in a table's contents.
FILES = "landed.files"


def location(spark: SparkSession, name: str) -> str:
    """The folder that holds the current contents of table ``name``."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").first().data_type


def _property(spark: SparkSession, name: str, key: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}.get(key) or None


def source_of(spark: SparkSession, name: str) -> str | None:
    """What the table was built from; None if there is no finished table."""
    return _property(spark, name, SOURCE)


def set_source(spark: SparkSession, name: str, source: str, files: str = "") -> None:
    """Note what table ``name`` was built from, and the folder that lists its landed files, if known."""
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{SOURCE}' = '{source}', '{FILES}' = '{files}')")


def files_of(spark: SparkSession, name: str) -> str | None:
    """The folder that lists the landed files in the table; None if that isn't known."""
    return _property(spark, name, FILES)


def replace_table(df: DataFrame, name: str, source: str = "", schema: StructType | None = None,
                  partition_by: str | None = None) -> DataFrame:
    """Replace table ``name`` (``layer.table``) with ``df`` and return it.

    ``schema`` may leave out columns: they are stored beside the table's own, for readers
    of :func:`stored_columns`.  ``partition_by`` names one such column.
    """
    spark = df.sparkSession
    layer, table = name.split(".")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    path = f"{spark.catalog.getDatabase(layer).locationUri.rstrip('/')}/{table}/{uuid.uuid4().hex}"
    # Gathered by partition, and a large one still spread over several files.
    (df.hint("rebalance", F.col(partition_by)).write.partitionBy(partition_by) if partition_by else df.write).parquet(path)
    if partition_by and spark.read.schema(df.schema).parquet(path).isEmpty():
        df.limit(0).write.mode("append").parquet(path)  # no partition has told the columns
    schema = schema or df.schema
    if spark.catalog.tableExists(name):
        if spark.table(name).schema.simpleString() == schema.simpleString():
            set_source(spark, name, "")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        else:
            spark.sql(f"DROP TABLE {name}")
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema, recursiveFileLookup="true")
    spark.catalog.refreshTable(name)
    set_source(spark, name, source)
    return spark.table(name)


def replace_partitions(rows: DataFrame, name: str, partition_by: str) -> None:
    """Replace those partitions of table ``name`` that ``rows`` has rows of.

    The table counts as unfinished until :func:`set_source` is called.  Doing the same
    again after a stop gives the same contents.
    """
    spark = rows.sparkSession
    set_source(spark, name, "", files_of(spark, name) or "")
    rows.hint("rebalance", F.col(partition_by)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_by).parquet(location(spark, name))
    spark.catalog.refreshTable(name)


def stored_columns(spark: SparkSession, name: str) -> DataFrame:
    """Table ``name`` with all columns that were stored with it."""
    return spark.read.parquet(location(spark, name))


def publish_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Create or replace the catalog view ``name`` (``layer.view``) over ``sql`` and return it."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return spark.table(name)


def count_flagged(table: DataFrame) -> tuple[int, int]:
    """All rows of a silver table, and those that are not valid."""
    return tuple(table.agg(F.count("*"), F.count(F.when(F.col("is_valid") == 0, 1))).first())
