"""Anomaly rules: ordered (condition, code) pairs collected into an array."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank(col: Column) -> Column:
    """NULL or the empty string (no trimming)."""
    return col.isNull() | (col == F.lit(""))


def anomaly_array(rules: Sequence[tuple[Column, str]]) -> Column:
    """Codes of the rules whose condition is TRUE, in rule order.

    A NULL condition does not fire.  The result is never NULL.
    """
    codes = F.array(*[F.when(cond, F.lit(code)) for cond, code in rules])
    return F.array_compact(codes)


def is_valid_from(reasons: Column) -> Column:
    """1 when no rule fired, else 0."""
    return F.when(F.size(reasons) == 0, F.lit(1)).otherwise(F.lit(0))
