"""The silver step of the stream parses each record once."""

import datetime

from ledgerlake.streaming import stateful
from ledgerlake.streaming import transactions as tx
from ledgerlake.streaming.ingest import RECORD_SCHEMA

DAY = datetime.datetime(2024, 1, 1)
#: A made-up record.
RECORD = "<Transaction><TransactionID>7</TransactionID></Transaction>"


def test_a_batch_of_records_is_parsed_once(spark, tmp_path, monkeypatch):
    parsed = spark.sparkContext.accumulator(0)
    headers = tx.headers_from_records

    def counted(records):
        def count(parts):
            for part in parts:
                parsed.add(len(part))
                yield part
        heads = headers(records).drop("extra_attributes")
        return heads.mapInPandas(count, heads.schema)

    monkeypatch.setattr(tx, "headers_from_records", counted)
    rows = [("xml", "X_1.xml", n, RECORD, DAY, DAY, "X_1.xml") for n in (1, 2, 3)]
    stateful.append_silver(spark.createDataFrame(rows, RECORD_SCHEMA), 0, str(tmp_path))
    assert parsed.value == 3
    flagged = stateful.streamed_transactions(spark, str(tmp_path)).filter("array_contains(anomaly_reason, 'duplicate_transaction_id')")
    assert flagged.count() == 2
