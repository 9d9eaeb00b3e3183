"""Skew-safe first-row selection and duplicate flags.

A ``row_number`` window sorts every row of a key in one task, and one key (a NULL
id, a reseller account) may hold a large share of all rows.  Both operators here
use a partial aggregate (``min`` over a struct, combined map-side) to find the
first row of each key, so a hot key costs one row per map task, not one task.
NULL keys form one group, as in SQL grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import fresh_path


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order``.

    Each column is its own ``min_by`` aggregate over the order position, so columns a
    later projection does not use are pruned from the scan.  Rows that tie on
    ``order`` must be identical copies (such as a line loaded twice).
    """
    position = F.struct(*[F.col(c) for c in order])
    rest = [c for c in df.columns if c not in keys and c not in order]
    firsts = df.groupBy(*keys).agg(
        F.min(position).alias("_first"), *[F.min_by(F.col(c), position).alias(c) for c in rest])
    return firsts.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order], *rest).select(*df.columns)


def flag_later_copies(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      flag: str = "is_later_copy", copy_keys: Sequence[str] | None = None) -> DataFrame:
    """Keep every row and add ``flag``: False for exactly one first row of each key,
    True for all later rows.

    ``order`` ranks rows within a key.  When several rows tie on ``order`` they must be
    identical copies (such as a line loaded twice); ``copy_keys`` names the columns
    that identify such copies so that only one of them counts as first.

    Without ``copy_keys``, the later rows are found from the keys and the order alone and
    stored; their size then tells Spark whether the wide rows must be shuffled to meet them.
    """
    if not copy_keys:
        return _flag_by_position(df, keys, order, flag)
    firsts = df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(
        F.min(F.struct(*order)).alias("_first_order"))
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    joined = df.join(firsts, cond, "left").select(
        *df.columns, (F.struct(*order) == F.col("_first_order")).alias("_at_first"))
    # Ties on the first position are copies of one line; the window spans only those copies.
    w = Window.partitionBy(*keys, *copy_keys).orderBy(F.lit(1))
    tie = F.when(F.col("_at_first"), F.row_number().over(w))
    joined = joined.withColumn("_tie", tie)
    first = F.col("_at_first") & (F.col("_tie") == 1)
    return joined.withColumn(flag, ~first).drop("_at_first", "_tie")


def _flag_by_position(df: DataFrame, keys: Sequence[str], order: Sequence[str], flag: str) -> DataFrame:
    later = later_positions(df, keys, order)
    path = fresh_path(df.sparkSession, "later_copies")
    later.write.parquet(path)
    return flag_positions(df, df.sparkSession.read.parquet(path), order, flag)


def later_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str], seen: DataFrame | None = None) -> DataFrame:
    """The distinct ``order`` values of all rows but the first of each key; of the first
    ones too where ``seen`` (columns ``keys``, distinct) has the key already."""
    narrow = df.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.struct(*order).alias("_at"))
    names = [f"_k{i}" for i in range(len(keys))]
    firsts = narrow.groupBy(*[F.col(k).alias(f"{k}f") for k in names]).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    again = firsts.filter("_n > 1")
    later = narrow.join(again, [F.col(k).eqNullSafe(F.col(f"{k}f")) for k in names]).filter("_at != _first").select("_at")
    if seen is not None:
        known = firsts.join(seen, [F.col(f"_k{i}f").eqNullSafe(seen[k]) for i, k in enumerate(keys)], "left_semi")
        later = later.unionByName(known.select(F.col("_first").alias("_at")))
    return later.select(*[F.col(f"_at.{c}").alias(c) for c in order]).distinct()


def flag_positions(df: DataFrame, positions: DataFrame, order: Sequence[str], flag: str) -> DataFrame:
    """Add ``flag``: whether the row's ``order`` values are among ``positions``."""
    marked = positions.select(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.lit(True).alias("_later"))
    cond = [F.col(c).eqNullSafe(F.col(f"_o{i}")) for i, c in enumerate(order)]
    return df.join(marked, cond, "left").select(*df.columns, F.coalesce("_later", F.lit(False)).alias(flag))
