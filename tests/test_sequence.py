"""Running totals and change versions agree with plain Python, however rows are sliced."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.operators.sequence import change_versions, running_totals


@pytest.mark.parametrize("slices", [1, 3, 17])
def test_change_versions_across_slices(spark, slices):
    rng = random.Random(slices)
    # Made-up rows: one hot key holding most rows, several small keys, repeated states and NULLs.
    rows = []
    for i in range(600):
        key = "hot" if rng.random() < 0.6 else f"k{rng.randint(0, 9)}"
        state = rng.choice(["a", "b", None])
        rows.append((key, f"f{i // 50:02d}", i, state, rng.choice([0, 1])))
    df = spark.createDataFrame(rows, "key string, file string, line long, s string, flag int")
    got = {(r.key, r.file, r.line): r.version
           for r in change_versions(df, ["key"], ["file", "line"], ["s", "flag"], slices=slices).collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        version, prev = 0, object()
        for r in seq:
            if (r[3], r[4]) != prev:
                version += 1
                prev = (r[3], r[4])
            expected[(r[0], r[1], r[2])] = version
    assert got == expected


def test_running_totals(spark):
    rows = [(f"n{i:03d}", i % 4) for i in range(120)]
    df = spark.createDataFrame(rows, "name string, v long")
    got = {r.name: r.before_v for r in running_totals(df, ["name"], ["v"], slices=7).collect()}
    total, expected = 0, {}
    for name, v in sorted(rows):
        expected[name] = total
        total += v
    assert got == expected


def test_sampled_boundaries_lose_no_row(spark):
    """So many rows that range boundaries are drawn from a sample, read by several branches."""
    rows = spark.range(0, 200_000, 1, 7).select(
        (F.xxhash64("id") % 500).alias("key"), "id", (F.xxhash64(F.lit(1), "id") % 3).alias("state"))
    w = Window.partitionBy("key").orderBy("id")
    starts = F.lag("state").over(w).isNull() | (F.lag("state").over(w) != F.col("state"))
    plain = rows.withColumn("new", starts).withColumn("version", F.sum(F.col("new").cast("int")).over(w))
    digest = F.sum(F.xxhash64("key", "id", F.col("version").cast("int")).cast("decimal(38,0)"))
    before = F.sum(F.xxhash64("id", "before_state").cast("decimal(38,0)"))
    total = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.withColumn("before_state", F.coalesce(F.sum("state").over(total), F.lit(0)))
    old = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert change_versions(rows, ["key"], ["id"], ["state"]).agg(F.count("*"), digest).first() == plain.agg(F.count("*"), digest).first()
        assert running_totals(rows, ["id"], ["state"]).agg(F.count("*"), before).first() == sums.agg(F.count("*"), before).first()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", old)


def test_slices_stay_apart(spark):
    """Few bytes are shuffled for many rows, which must not bring all of them into one task."""
    rows = spark.range(20_000).withColumn("v", F.lit(1))
    totals = running_totals(rows, ["id"], ["v"], slices=16)
    per_task = totals.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert per_task <= 10_000
    assert totals.filter("before_v != id").count() == 0
