"""Landed-file listing and whole-file loading."""

import os
import tempfile

from pyspark.sql import functions as F

from ledgerlake.sources.landed import file_inventory, load_files, relative_to


def _landing():
    root = tempfile.mkdtemp(prefix="landing-")
    files = {
        "clientA/xml/ClientA_Transactions_000001_01.xml": "<SalesData>\n<Transaction/>\n",
        "clientA/xml/ClientA_Transactions_000001_02.txt": "</SalesData>\n",
        "clientC/batch-000001/transactions.json": '{"transactions": []}\n',
        "clientC/batch-000001/Customer.CSV": "banner\nheader\n",
        "clientA/batch-00001/Customer.csv": "banner\nheader\n",
    }
    for rel, text in files.items():
        os.makedirs(os.path.join(root, os.path.dirname(rel)), exist_ok=True)
        with open(os.path.join(root, rel), "w") as f:
            f.write(text)
    return root, files


def test_inventory_lists_every_file(spark):
    root, files = _landing()
    got = {(r.relative_path, r.size) for r in file_inventory(spark, root).collect()}
    assert got == {(k, len(v.encode())) for k, v in files.items()}


def test_load_files_by_pattern(spark):
    root, files = _landing()
    xml = {r.file_name: r.raw_text for r in load_files(spark, root, "*ClientA_Transactions_*").collect()}
    assert xml == {k: v for k, v in files.items() if "ClientA_Transactions_" in k}
    js = {r.file_name for r in load_files(spark, root, "*transactions.json").collect()}
    assert js == {"clientC/batch-000001/transactions.json"}
    upper = {r.file_name for r in load_files(spark, root, "Customer.CSV").collect()}
    assert upper == {"clientC/batch-000001/Customer.CSV"}


def test_paths_below_a_root_in_any_notation(spark):
    for path, root in (("file:///data/in/a/b.xml", "/data/in/"), ("file:/data/in/a/b.xml", "file:///data/in"),
                       ("s3a://bucket/in/a/b.xml", "s3a://bucket/in"), ("s3a://bucket/a/b.xml", "s3a://bucket"),
                       ("hdfs://host:8020/data/in/a/b.xml", "hdfs:///data/in"), ("hdfs://host:8020/data/in/a/b.xml", "/data/in")):
        assert spark.range(1).select(relative_to(F.lit(path), root)).first()[0] == "a/b.xml"
