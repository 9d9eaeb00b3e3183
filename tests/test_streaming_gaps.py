"""Records cut across fragments: gaps are reported and filled, records that never close are kept apart."""

import datetime

from ledgerlake.streaming import assemble, ingest, stateful


def land(spark, folder, name, minute, text):
    rows = [(f"x/ClientA_Transactions_{name}.xml", datetime.datetime(2024, 1, 1, 0, minute), text)]
    spark.createDataFrame(rows, ingest.LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/xml")


def test_missing_fragment_and_unclosed_record(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    spark.createDataFrame([], ingest.LANDED_SCHEMA).write.parquet(f"{landing}/json")
    # Made up for the test: delivery 1 lacks its second fragment; in delivery 2 a record never closes.
    land(spark, landing, "000001_01", 1, "<SalesData><Transaction><TransactionID>1</TransactionID>\n")
    land(spark, landing, "000001_03", 3, "</Transaction><Transaction><TransactionID>2</TransactionID></Transaction></SalesData>\n")
    land(spark, landing, "000002_01", 4, "<SalesData><Transaction><TransactionID>3</TransactionID>\n")
    land(spark, landing, "000002_02", 5, "<Transaction><TransactionID>4</TransactionID></Transaction></SalesData>\n")
    records = assemble.run_ingest(spark, landing, state)
    assert {(r.feed, r.file_name[-13:-4], r.position) for r in records.collect()} == {
        ("xml", "000001_03", 1), ("xml", "000002_02", 1), ("xml_unclosed", "000002_01", 1)}
    waiting = assemble.unfinished_deliveries(spark, state).collect()
    assert [(r.delivery, r.last_fragment, r.open_file, r.waiting_files) for r in waiting] == [
        ("x/ClientA_Transactions_000001", 1, "x/ClientA_Transactions_000001_01.xml", ["x/ClientA_Transactions_000001_03.xml"])]

    land(spark, landing, "000001_02", 9, "<Order><OrderID>A</OrderID></Order>\n")
    done = {(r.file_name[-13:-4], r.position): r for r in assemble.run_ingest(spark, landing, state).collect()}
    assert done["000001_01", 1].complete_file.endswith("000001_02.xml") and "<OrderID>A</OrderID>" in done["000001_01", 1].record_text
    assert assemble.unfinished_deliveries(spark, state).count() == 0
    stateful.run_silver_stream(spark, state)
    assert {r.transaction_id for r in stateful.streamed_transactions(spark, state).collect()} == {"1", "2", "4"}


def test_landed_documents_are_spread_out_before_they_are_split(spark, tmp_path):
    for feed in ("xml", "json"):
        (tmp_path / feed).mkdir()
    plan = assemble.ingest_stream(spark, str(tmp_path), 1)._jdf.queryExecution().analyzed().toString()
    assert plan.count("RepartitionByExpression [file_name") == plan.count("StreamingRelation") == 3
