"""Global running totals over a sort order without funnelling rows into one task.

A window without ``partitionBy`` sorts every row in a single task.  Here the rows
are range-partitioned on the order key instead; each slice computes local running
sums, and only one total per slice (a table bounded by the slice count) is
combined across slices and broadcast back.

Range boundaries are drawn from a sample, so two reads of the same plan may cut the rows
differently.  The ranged rows are therefore stored before they are used more than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import shared_dir


def _sliced(df: DataFrame, order: Sequence[Column], slices: int | None) -> tuple[DataFrame, DataFrame]:
    """``df`` with the number of its range in ``_slice``, stored; and the same rows with each
    slice in one task, for windows.

    Positions and counts shrink so well in a shuffle that adaptive execution, which goes by
    the shuffled size, would gather all slices in a few tasks; a given number of partitions stays.
    """
    shared_dir(df.sparkSession)
    n = slices or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = df.repartitionByRange(n, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    return ranged, ranged.repartition(n, "_slice")


def running_totals(df: DataFrame, order_cols: Sequence[str], value_cols: Sequence[str],
                   *, prefix: str = "before_", slices: int | None = None) -> DataFrame:
    """Add ``prefix + v`` = sum of ``v`` over all rows that sort strictly before the row.

    ``order_cols`` must identify rows uniquely, so that "before" is well defined.
    """
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    ranged, by_slice = _sliced(df, order, slices)
    local_w = (Window.partitionBy("_slice").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = by_slice.select(
        "*", *[F.coalesce(F.sum(v).over(local_w), F.lit(0)).alias(f"_loc_{v}") for v in value_cols])
    totals = ranged.groupBy("_slice").agg(*[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    # One row per slice: a tiny table, so a single-task window and a broadcast are safe.
    slice_w = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_slice",
        *[F.coalesce(F.sum(f"_tot_{v}").over(slice_w), F.lit(0)).alias(f"_off_{v}")
          for v in value_cols])
    joined = local.join(F.broadcast(offsets), "_slice")
    out_cols = [c for c in df.columns]
    return joined.select(
        *out_cols,
        *[(F.col(f"_off_{v}") + F.col(f"_loc_{v}")).cast("bigint").alias(prefix + v)
          for v in value_cols])


def change_versions(df: DataFrame, keys: Sequence[str], order: Sequence[str], state_cols: Sequence[str],
                    *, slices: int | None = None) -> DataFrame:
    """Number the runs of equal state within each key: ``version`` starts at 1 and
    grows at every row whose ``state_cols`` differ (NULL equal to NULL) from the
    previous row in ``order``.  Adds ``version`` and ``starts_version``.

    Rows are range-partitioned on (keys, order), so one key may span several
    slices and no key is sorted in a single task.  The first row of a key in a
    slice compares with the last row of that key in the previous slice, and each
    slice's version numbers are offset by the versions the key started in earlier
    slices (a table with one row per slice and key).
    """
    _, by_slice = _sliced(df, [F.col(c).asc_nulls_first() for c in (*keys, *order)], slices)
    ranged = by_slice.withColumn(
        "_state", F.struct(*state_cols)).withColumn("_ord", F.struct(*order))
    w = Window.partitionBy("_slice", *keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    loc = ranged.withColumn("_prev", F.lag("_state").over(w)).withColumn("_idx", F.row_number().over(w))
    lasts = loc.groupBy("_slice", *keys).agg(F.max_by("_state", "_ord").alias("_last"))
    shifted = lasts.select((F.col("_slice") + 1).alias("_slice"), *keys, "_last")
    cond = [loc["_slice"] == shifted["_slice"]] + [loc[k].eqNullSafe(shifted[k]) for k in keys]
    loc = loc.join(shifted, cond, "left").select(loc["*"], shifted["_last"])
    prev = F.when(F.col("_idx") == 1, F.col("_last")).otherwise(F.col("_prev"))
    starts = prev.isNull() | ~F.col("_state").eqNullSafe(prev)
    loc = loc.withColumn("starts_version", starts).withColumn(
        "_loc", F.sum(starts.cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    totals = loc.groupBy("_slice", *keys).agg(F.sum(F.col("starts_version").cast("long")).alias("_tot"))
    per_key = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("_slice").alias("_os"), *[F.col(k).alias(f"_ok_{k}") for k in keys],
                            F.coalesce(F.sum("_tot").over(per_key), F.lit(0)).alias("_off"))
    cond = [F.col("_slice") == F.col("_os")] + [F.col(k).eqNullSafe(F.col(f"_ok_{k}")) for k in keys]
    out = loc.join(offsets, cond).withColumn("version", (F.col("_off") + F.col("_loc")).cast("int"))
    return out.select(*df.columns, "version", "starts_version")
