"""Fields of made-up records are counted by path, containers and empty values included."""

import datetime

from ledgerlake.plans import fields


def test_field_profile(spark, tmp_path):
    t = datetime.datetime(2024, 1, 1)
    xml = ["<SalesData><Transaction kind=' '><TransactionID>1</TransactionID><Payment><Amount currency='EUR'>2</Amount></Payment></Transaction>",
           "<Transaction><TransactionID/><Payment> </Payment><Payment><Amount>&amp; & &x;</Amount></Payment></Transaction><Transaction><a></b></Transaction></SalesData>"]
    js = ['{"transactions": [{"id": "a", "items": [{"sku": " "}, {"sku": "x", "n": 0}]}, {"id": null, "items": []}]}', '{"transactions": [{"Id": {}, "ok": false}]}']
    schema = "file_name string, landed_at timestamp, raw_text string"
    spark.createDataFrame([(f"x/D_1_0{i}.xml", t, x) for i, x in enumerate(xml, 1)], schema).write.parquet(f"{tmp_path}/clienta_xml_fragments.parquet")
    spark.createDataFrame([(f"c{i}.json", t, x) for i, x in enumerate(js, 1)], schema).write.parquet(f"{tmp_path}/clientc_json_raw.parquet")
    a, b = "x/D_1_01.xml", "x/D_1_02.xml"
    expected = {
        ("xml", "@kind", 1, 1, 1, a, a), ("xml", "TransactionID", 2, 2, 1, a, b), ("xml", "Payment", 2, 3, 1, a, b),
        ("xml", "Payment/Amount", 2, 2, 0, a, b), ("xml", "Payment/Amount/@currency", 1, 1, 0, a, a),
        ("xml", "(unreadable)", 1, 1, 0, b, b),
        ("json", "id", 2, 2, 1, "c1.json", "c1.json"), ("json", "items", 2, 2, 1, "c1.json", "c1.json"),
        ("json", "items[]", 1, 2, 0, "c1.json", "c1.json"), ("json", "items[].sku", 1, 2, 1, "c1.json", "c1.json"),
        ("json", "items[].n", 1, 1, 0, "c1.json", "c1.json"), ("json", "Id", 1, 1, 1, "c2.json", "c2.json"), ("json", "ok", 1, 1, 0, "c2.json", "c2.json")}
    assert {tuple(r) for r in fields.document_field_profile(spark, str(tmp_path)).collect()} == expected
