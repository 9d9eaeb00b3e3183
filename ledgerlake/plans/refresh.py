"""Entry points that rebuild all stored tables; :mod:`ledgerlake.plans.incremental` has those that update them.

Every table is replaced as a whole (see :mod:`ledgerlake.plans.store`) with contents that
depend on the landed files alone, so a run that was stopped can simply be started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans import bronze, gold, incremental, silver, store
from ledgerlake.session import shared_dir


def silver_full_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild all six silver tables from the raw feeds, replacing earlier contents.

    Returns ``table_name, rows_written, flagged_rows`` per table.
    """
    shared_dir(spark)
    for tables in incremental.TOGETHER:
        incremental.rebuild(spark, base_dir, tables)
    rows = [(name, *store.count_flagged(spark.table(f"silver.{name}"))) for name in silver.JOBS]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, flagged_rows bigint")


def medallion_full_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole refresh: bronze records, six silver tables and four gold views.

    Returns ``layer, object_name, rows`` per object written.
    """
    out = []
    for name, job in (("xml_transactions", bronze.ingest_xml_transactions), ("json_transactions", bronze.ingest_json_transactions)):
        out.append(("bronze", name, store.replace_table(job(spark, base_dir), f"bronze.{name}").count()))
    out += [("silver", r.table_name, r.rows_written) for r in silver_full_refresh(spark, base_dir).collect()]
    out += [("gold", name, gold.publish(spark, name).count()) for name in gold.REPORTS]
    return spark.createDataFrame(out, "layer string, object_name string, rows bigint")
