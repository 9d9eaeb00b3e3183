"""Malformed landed documents are set aside with their reason."""

import datetime
import tempfile

from ledgerlake.plans import bronze


def test_quarantine_reasons(spark):
    base = tempfile.mkdtemp(prefix="landed-")
    t = datetime.datetime(2024, 1, 1)
    # Made-up broken feeds: stray text, an unclosed record, unparseable JSON and JSON
    # without a transactions array.
    xml = [
        ("x/ClientA_Transactions_000001_01.xml", t, "<SalesData>\n<Transaction><TransactionID>1</TransactionID></Transaction>\nstray words\n"),
        ("x/ClientA_Transactions_000001_02.xml", t, "<Transaction><TransactionID>2</TransactionID></Transaction></SalesData>\n"),
        ("x/ClientA_Transactions_000002_01.xml", t, "<SalesData><Transaction><TransactionID>3</TransactionID></SalesData>\n"),
        ("x/ClientA_Transactions_000003_01.xml", t, "<SalesData><Transaction><TransactionID>4</TransactionID></Transaction></SalesData>\n"),
        ("x/ClientA_Transactions_000004_01.xml", t, "<SalesData><Transaction><TransactionID>5</TransactionID>\n"),
        ("x/ClientA_Transactions_000004_02.xml", t, "</Transaction>\n </SalesData>\n"),
        ("x/ClientA_Transactions_000005_01.xml", t, "\n opening words <SalesData><Transaction><TransactionID>6</TransactionID></Transaction></SalesData>\n"),
    ]
    js = [
        ("c/batch-1/transactions.json", t, '{"transactions": [{"id": "a"}], }'),
        ("c/batch-2/transactions.json", t, '{"client": "ClientC", "rows": []} // no array'),
        ("c/batch-3/transactions.json", t, '{"transactions": [{"id": "b", "url": "http://x//y"}]} // fine'),
        ("c/batch-4/transactions.json", t, '{"transactions": []} trailing words'),
        ("c/batch-5/transactions.json", t, '{"transactions": []} {"transactions": []}'),
        ("c/batch-6/transactions.json", t, '{"transactions": []}, 2'),
        ("c/batch-7/transactions.json", t, '1][2'),
        ("c/batch-8/transactions.json", t, ' // nothing'),
    ]
    schema = "file_name string, landed_at timestamp, raw_text string"
    spark.createDataFrame(xml, schema).write.parquet(f"{base}/clienta_xml_fragments.parquet")
    spark.createDataFrame(js, schema).write.parquet(f"{base}/clientc_json_raw.parquet")
    got = {(r.feed, r.source, r.reason): r.detail for r in bronze.malformed_input_quarantine(spark, base).collect()}
    assert set(got) == {
        ("xml", "x/ClientA_Transactions_000001", "xml_stray_text"),
        ("xml", "x/ClientA_Transactions_000002", "xml_unclosed_record"),
        ("xml", "x/ClientA_Transactions_000005", "xml_stray_text"),
        *(("json", f"c/batch-{i}/transactions.json", "json_unparseable") for i in (1, 4, 5, 6, 7, 8)),
        ("json", "c/batch-2/transactions.json", "json_no_transactions"),
    }
    assert got[("xml", "x/ClientA_Transactions_000001", "xml_stray_text")].startswith("stray words")
    assert got[("xml", "x/ClientA_Transactions_000002", "xml_unclosed_record")].startswith("<Transaction>")
    check = {r.file_name: (r.parses, r.transactions) for r in bronze.json_parse_check(spark, base).collect()}
    assert check == {"c/batch-1/transactions.json": (False, None), "c/batch-2/transactions.json": (True, None),
                     "c/batch-3/transactions.json": (True, 1),
                     **{f"c/batch-{i}/transactions.json": (False, None) for i in (4, 5, 6, 7, 8)}}
