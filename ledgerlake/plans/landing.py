"""Load a folder of landed files into the bronze tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans import store
from ledgerlake.schemas import CSV_FEEDS, LANDED_FILES
from ledgerlake.sources.csv_text import load_csv_text
from ledgerlake.sources.landed import file_inventory, load_files


def load_landing_folder(spark: SparkSession, landing_dir: str, tables: Sequence[str] = tuple(LANDED_FILES)) -> DataFrame:
    """Replace the bronze ``tables`` with the files below ``landing_dir`` that belong to them.

    A file's name decides its table, see ``LANDED_FILES``.  A file that can't be read stops
    the load before its table is touched.  Returns ``table_name, files, rows_loaded``.
    """
    loaded = []
    for table in tables:
        names = LANDED_FILES[table]
        rows = load_csv_text(spark, landing_dir, CSV_FEEDS[table], names=names) if table in CSV_FEEDS else load_files(spark, landing_dir, names)
        loaded.append((table, file_inventory(spark, landing_dir, names).count(), store.replace_table(rows, f"bronze.{table}").count()))
    return spark.createDataFrame(loaded, "table_name string, files bigint, rows_loaded bigint")
