"""Stored tables survive stopped runs and belong to their source; reports read them."""

import os
import re
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import gold, incremental, refresh, silver, store
from ledgerlake.schemas import CSV_FEEDS, SILVER_TABLES


def _snapshot(df):
    return sorted(map(repr, df.drop("extra_attributes").collect()))


def test_silver_refresh_is_rerunnable(spark, sf_tiny):
    first = refresh.silver_full_refresh(spark, sf_tiny).collect()
    tables = {name: _snapshot(spark.table(f"silver.{name}")) for name in SILVER_TABLES}
    for name in SILVER_TABLES:  # a new session that finds data but no catalog entries
        spark.sql(f"DROP TABLE silver.{name}")
    assert refresh.silver_full_refresh(spark, sf_tiny).collect() == first
    assert tables == {name: _snapshot(spark.table(f"silver.{name}")) for name in SILVER_TABLES}
    dq = {(r.table_name, r.total_rows, r.flagged_rows) for r in gold.data_quality_summary(spark, sf_tiny).collect()}
    assert dq == {tuple(r) for r in first}


def test_medallion_refresh_objects(spark, sf_tiny):
    out = {(r.layer, r.object_name): r.rows for r in refresh.medallion_full_refresh(spark, sf_tiny).collect()}
    assert {k for k in out if k[0] == "gold"} == {("gold", n) for n in gold.REPORTS}
    assert out == {(r.layer, r.object_name): r.rows for r in refresh.medallion_full_refresh(spark, sf_tiny).collect()}
    assert _snapshot(spark.table("gold.refund_summary")) == _snapshot(gold.refund_summary(spark, sf_tiny))


@pytest.mark.parametrize("stop_at", ["set_source", "refreshTable", "parquet"])
def test_a_stopped_replacement_can_be_repeated(spark, monkeypatch, stop_at):
    old, new = spark.range(5), spark.range(7)
    store.replace_table(old, "silver.stopped", "old")

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        owner = {"set_source": store, "refreshTable": type(spark.catalog), "parquet": type(new.write)}[stop_at]
        patched.setattr(owner, stop_at, stop)
        with pytest.raises(KeyboardInterrupt):
            store.replace_table(new, "silver.stopped", "new")
    assert spark.table("silver.stopped").count() in (5, 7)
    assert store.source_of(spark, "silver.stopped") != "new"
    assert store.replace_table(new, "silver.stopped", "new").count() == 7
    assert store.source_of(spark, "silver.stopped") == "new"


def test_reports_notice_another_source(spark, sf_tiny, odd_dir):
    silver.silver_payments(spark, sf_tiny)
    here = _snapshot(silver.stored(spark, sf_tiny, "payments"))
    there = _snapshot(silver.stored(spark, odd_dir, "payments"))
    assert here != there == _snapshot(silver.silver_payments(spark, odd_dir))


def test_reload_changes_one_delivery_of_the_stored_table(spark, sf_tiny, tmp_path):
    base = str(tmp_path / "landed")
    shutil.copytree(sf_tiny, base, copy_function=shutil.copy)
    os.chmod(base, 0o755)
    before = silver.transactions_detail(spark, base)
    target = before.filter("source_client = 'C'").agg(F.max("delivery")).first()[0]
    kept = _snapshot(before.filter(F.col("delivery") != target))
    # Made up for the test: the delivery is sent again with other payment methods.
    raw = spark.read.parquet(f"{base}/clientc_json_raw.parquet").withColumn("raw_text", F.when(
        F.col("file_name") == target, F.regexp_replace("raw_text", '"method": *"[^"]*"', '"method": "CHANGED"')).otherwise(F.col("raw_text")))
    raw.toPandas().to_parquet(f"{tmp_path}/changed.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)
    os.replace(f"{tmp_path}/changed.parquet", f"{base}/clientc_json_raw.parquet")
    first = _snapshot(incremental.reload_single_delivery(spark, base, target))
    assert any("CHANGED" in r for r in first)
    assert first == _snapshot(incremental.reload_single_delivery(spark, base, target))
    after = silver.transactions_detail(spark, base)
    assert _snapshot(after.filter(F.col("delivery") != target)) == kept
    assert spark.table("silver.transactions").filter("payment_method = 'CHANGED'").count() > 0
    assert silver.stored(spark, base, "transactions").filter("payment_method = 'CHANGED'").count() > 0


FILES = {"clienta_xml_fragments": "file_name", "clientc_json_raw": "file_name"} | dict.fromkeys(CSV_FEEDS, "src_file")


def _land(source, base, share):
    """Write those landed files of ``source`` below ``base`` for which ``share(number, name)`` is true."""
    os.makedirs(base, exist_ok=True)
    for table, column in FILES.items():
        rows = pq.read_table(f"{source}/{table}.parquet")
        names = {n: i for i, n in enumerate(sorted(set(rows[column].to_pylist())))}
        keep = [share(names[n], n) for n in rows[column].to_pylist()]
        pq.write_table(rows.filter(pa.array(keep, pa.bool_())), f"{base}/{table}.parquet")


def _contents(spark):
    tables = {t: _snapshot(spark.table(f"silver.{t}")) for t in SILVER_TABLES}
    return tables | {g: _snapshot(spark.table(f"gold.{g}")) for g in gold.REPORTS}


def test_incremental_runs_end_at_the_full_refresh(spark, odd_dir, tmp_path, monkeypatch):
    base = str(tmp_path / "landed")
    _land(odd_dir, base, lambda i, name: True)
    expected_counts = {tuple(r) for r in refresh.silver_full_refresh(spark, base).collect()}
    for name in gold.REPORTS:
        gold.publish(spark, name)
    expected = _contents(spark)
    for name in SILVER_TABLES:
        spark.sql(f"DROP TABLE silver.{name}")
    _land(odd_dir, base, lambda i, name: i % 3 == 1)  # later files first, deliveries cut in two
    incremental.incremental_refresh(spark, base)
    _land(odd_dir, base, lambda i, name: i % 3 > 0)
    with monkeypatch.context() as patched:  # a run that stops before a table's last step
        def stop(*args):
            raise KeyboardInterrupt

        patched.setattr(incremental, "_with_versions", stop)
        with pytest.raises(KeyboardInterrupt):
            incremental.incremental_refresh(spark, base)
    incremental.incremental_refresh(spark, base)
    _land(odd_dir, base, lambda i, name: True)
    for job in silver.JOBS:  # from here on nothing that holds rows may start from all files
        if spark.table(f"silver.{job}").count():
            monkeypatch.setitem(silver.JOBS, job, None)
    rows = incremental.incremental_refresh(spark, base).collect()
    assert _contents(spark) == expected
    assert {(r.table_name, r.rows_written, r.flagged_rows) for r in rows} == expected_counts
    places = {t: store.location(spark, f"silver.{t}") for t in SILVER_TABLES}
    assert incremental.incremental_refresh(spark, base).collect() == rows
    assert places == {t: store.location(spark, f"silver.{t}") for t in SILVER_TABLES}


def test_reload_leaves_other_changes_to_be_noticed(spark, sf_tiny, odd_dir, tmp_path):
    base = str(tmp_path / "landed")
    _land(odd_dir, base, lambda i, name: True)
    refresh.silver_full_refresh(spark, base)
    raw = pq.read_table(f"{base}/clientc_json_raw.parquet")
    names = sorted(raw["file_name"].to_pylist())
    # Made up for the test: one delivery is sent again without records, another with other payment methods.
    texts = ['{"transactions": []}' if n == names[0] else re.sub('"method": *"[^"]*"', '"method": "CHANGED"', t) if n == names[1] else t
             for n, t in zip(raw["file_name"].to_pylist(), raw["raw_text"].to_pylist(), strict=True)]
    pq.write_table(raw.set_column(raw.schema.get_field_index("raw_text"), "raw_text", pa.array(texts)), f"{base}/clientc_json_raw.parquet")
    assert incremental.reload_single_delivery(spark, base, names[0]).count() == 0
    assert spark.table("silver.transactions").filter("payment_method = 'CHANGED'").count() == 0
    assert silver.stored(spark, base, "transactions").filter("payment_method = 'CHANGED'").count() > 0
    after = _snapshot(silver.silver_transactions(spark, base))
    # A table that holds another folder's files isn't mixed with this one's.
    silver.silver_transactions(spark, sf_tiny)
    incremental.reload_single_delivery(spark, base, names[1])
    assert _snapshot(spark.table("silver.transactions")) == after
    assert store.source_of(spark, "silver.transactions") == silver.source_stamp(spark, base, "transactions")
