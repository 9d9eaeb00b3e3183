"""Fragmented XML reassembly agrees with plain concatenation of every file."""

import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import xml_records as xr
from ledgerlake.plans import bronze

MARKER = re.compile(r"-{5}\s*(START|END)\s+OF\s+FILE[^\n]*-{5}")
ROOT = re.compile(r"</?SalesData[^>]*>")
OPEN = re.compile(r"<Transaction(?:\s[^>]*)?>")
CLOSE = re.compile(r"</Transaction\s*>")


def brute_force(files):
    """Concatenate cleaned files and cut records from each opening tag to the next close."""
    texts, owners = [], []
    for name, raw in sorted(files):
        clean = ROOT.sub("", MARKER.sub("", raw))
        texts.append(clean)
        owners.append((sum(len(t) for t in texts[:-1]), name))
    whole = "".join(texts)

    def owner(pos):
        name = None
        for start, n in owners:
            if start <= pos:
                name = n
        return name

    out, per_file = [], {}
    for i, m in enumerate(OPEN.finditer(whole), start=1):
        c = CLOSE.search(whole, m.end())
        f = owner(m.start())
        per_file[f] = per_file.get(f, 0) + 1
        out.append((i, f, per_file[f], whole[m.start():c.end()]))
    return out


def spark_records(spark, files):
    df = spark.createDataFrame(
        [(n, t) for n, t in files], "file_name string, raw_text string").withColumn(
        "landed_at", F.current_timestamp())
    records, problems = xr.scan_fragments(df)
    rows = sorted((r.record_no, r.start_file, r.file_pos, r.transaction_xml)
                  for r in records.collect())
    return rows, problems.collect()


def load_files(base):
    con = duckdb.connect()
    return con.execute(
        f"SELECT file_name, raw_text FROM read_parquet('{base}/clienta_xml_fragments.parquet')").fetchall()


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_landed_fragments(spark, request, which):
    base = request.getfixturevalue(which)
    files = load_files(base)
    rows, problems = spark_records(spark, files)
    assert not problems
    assert rows == brute_force(files)


def test_recut_fragments_span_many_files(spark, sf_tiny):
    """Cut deliveries again at random line breaks, so records span two or more files
    and some files hold no opening tag at all."""
    files = load_files(sf_tiny)
    whole = "".join(t for _, t in sorted(files))
    lines = whole.split("\n")
    rng = random.Random(7)
    cuts = sorted(rng.sample(range(1, len(lines)), 60))
    pieces, prev = [], 0
    for c in cuts + [len(lines)]:
        pieces.append("\n".join(lines[prev:c]) + ("\n" if c < len(lines) else ""))
        prev = c
    # Tiny pieces of one or two lines make records span three or more files.
    recut = [(f"x/ClientA_Transactions_000000_{i:04d}.xml", t) for i, t in enumerate(pieces)]
    rows, problems = spark_records(spark, recut)
    assert not problems
    expected = brute_force(recut)
    assert rows == expected
    assert len(rows) == len(OPEN.findall(ROOT.sub("", MARKER.sub("", whole))))


def test_problems_are_reported(spark):
    # Made-up fragments: stray text between records and a record that never closes.
    files = [
        ("d/ClientA_Transactions_000001_01.xml", "<SalesData>\n<Transaction><TransactionID>1</TransactionID>"),
        ("d/ClientA_Transactions_000001_02.xml", "</Transaction> junk here\n<Transaction><X/>"),
        ("d/ClientA_Transactions_000001_03.xml", "<Transaction><TransactionID>3</TransactionID></Transaction></SalesData>"),
    ]
    rows, problems = spark_records(spark, files)
    reasons = sorted(p.reason for p in problems)
    assert reasons == ["xml_stray_text", "xml_unclosed_record"]
    assert [r[0] for r in rows] == [1, 3]


def test_problems_are_found_without_reading_the_records(spark, tmp_path):
    # Made-up fragment with a finished record and stray text.
    files = spark.createDataFrame([("d/x_01.xml", "<Transaction>1</Transaction> junk")], "file_name string, raw_text string").withColumn(
        "landed_at", F.current_timestamp())
    _, problems = xr.scan_fragments(files, stage_path=str(tmp_path / "split"))
    assert [p.detail for p in problems.collect()] == ["junk"]
    plan = problems._jdf.queryExecution().sparkPlan().toString()
    assert "rest#" in plan and "piece#" not in plan and "transaction_xml#" not in plan


def test_delivery_profile_matches_concatenation(spark, sf_small):
    files = load_files(sf_small)
    got = {r.delivery: r for r in bronze.xml_delivery_profile(spark, sf_small).collect()}
    by_delivery = {}
    for name, raw in sorted(files):
        by_delivery.setdefault(name.rsplit("_", 1)[0], []).append(raw)
    assert set(got) == set(by_delivery)
    for d, raws in by_delivery.items():
        text = "<SalesData>" + ROOT.sub("", MARKER.sub("", "".join(raws))) + "</SalesData>"
        r = got[d]
        assert r.fragments == len(raws)
        assert r.total_chars == len(text)
        assert r.start_text == text[:200]
        assert r.end_text == text[-200:]
        assert r.records == len(OPEN.findall(text))


def test_record_texts_are_stored_once(spark, tmp_path, monkeypatch):
    # Made-up delivery of two files; its second record spans both.
    rows = [("d/x_01.xml", "<SalesData><Transaction>1</Transaction><Transaction>2"), ("d/x_02.xml", "</Transaction><Transaction>3</Transaction></SalesData>")]
    spark.createDataFrame(rows, "file_name string, raw_text string").withColumn("landed_at", F.current_timestamp()).write.parquet(
        str(tmp_path / "raw" / "clienta_xml_fragments.parquet"))
    monkeypatch.setattr(bronze, "fresh_path", lambda _, name: str(tmp_path / "stored" / name))
    records = bronze.xml_records(spark, str(tmp_path / "raw"))
    assert sorted((r.record_no, r.transaction_xml, r.span) for r in records.collect()) == [
        (n, f"<Transaction>{n}</Transaction>", 2 if n == 2 else 1) for n in (1, 2, 3)]
    stored = [spark.read.parquet(str(folder)) for folder in (tmp_path / "stored").iterdir()]
    assert sum(t.filter("transaction_xml IS NOT NULL").count() for t in stored if "transaction_xml" in t.columns) == 3
