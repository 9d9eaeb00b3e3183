"""Documents are spread over the tasks before they are split."""

import datetime
import re

from ledgerlake.operators.xml_records import scan_fragments
from ledgerlake.streaming import assemble
from ledgerlake.streaming.ingest import LANDED_SCHEMA

DAY = datetime.datetime(2024, 1, 1)
#: A made-up record.
RECORD = "<Transaction><TransactionID>7</TransactionID></Transaction>"


def below_spread(df) -> list[str]:
    """What each plan branch does between reading the documents and spreading them out."""
    return re.findall(r"REPARTITION_BY_NUM.*?Scan", df._jdf.queryExecution().executedPlan().toString(), re.S)


def landed(spark, folder):
    path = str(folder / "landed")
    spark.createDataFrame([("X_1.xml", DAY, f"<SalesData>{RECORD}{RECORD}</SalesData>"), ("X_2.xml", DAY, None)], LANDED_SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def test_fragments_are_split_after_they_are_spread_out(spark, tmp_path):
    records, _ = scan_fragments(landed(spark, tmp_path))
    branches = below_spread(records)
    assert branches and not any("split(" in b for b in branches)
    assert [r.file_pos for r in records.orderBy("file_pos").collect()] == [1, 2]


def test_streamed_fragments_are_split_after_they_are_spread_out(spark, tmp_path):
    closed, _ = assemble.xml_split(landed(spark, tmp_path).repartition(4, "file_name"))
    branches = below_spread(closed)
    assert branches and not any("split(" in b for b in branches)
    assert [(r.position, r.record_text) for r in closed.orderBy("position").collect()] == [(1, RECORD), (2, RECORD)]
