"""Pairs of short texts that differ by at most two characters, without comparing all pairs.

Texts within two edits share what is left of them after at most two deletions each, so
both sides are joined on these remainders.  Their number grows with the square of the
length; longer texts are cut in three instead, as two edits leave one third untouched: it
stands in the other text at most two characters away.  Every pair that meets is measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
#: Texts of more characters are found by their thirds.
LONG = 32


def _without_one(text: Column) -> Column:
    """``text`` without its first, second, ... character."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))


def _remainders(text: Column) -> Column:
    once = F.array_distinct(_without_one(text))
    return F.array_distinct(F.concat(F.array(text), once, F.flatten(F.transform(once, _without_one))))


def _third(text: Column, length: Column, i: int, shift: int = 0) -> Column:
    """The ``i``-th third of a text of ``length`` characters, as a key; read ``shift`` characters away from its place."""
    start, end = F.floor(length * i / 3), F.floor(length * (i + 1) / 3)
    return F.struct(length.alias("length"), F.lit(i).alias("third"), F.substr(text, (start + shift + 1).cast("int"), (end - start).cast("int")).alias("part"))


def nearest_texts(texts: DataFrame, known: DataFrame, group: str, column: str) -> DataFrame:
    """For each of ``texts``, the ``known`` texts of its group at the smallest distance, if
    that is at most two edits: ``group, column, distance, candidates, nearest`` (the smallest of them).

    Both inputs have the columns ``group`` and ``column``, without NULL and in distinct rows.
    """
    text, length = F.col(column), F.length(column)
    short = texts.filter(length <= LONG + MAX_EDITS).select(group, column, F.explode(_remainders(text)).alias("key"))
    known_short = known.filter(length <= LONG).select(group, text.alias("known"), F.explode(_remainders(text)).alias("key"))
    # A text asks for the thirds of all lengths that its partner may have.
    asked = [_third(text, length + more, i, shift) for more in range(-MAX_EDITS, MAX_EDITS + 1) for i in range(3) for shift in range(-MAX_EDITS, MAX_EDITS + 1)]
    long = texts.filter(length > LONG - MAX_EDITS).select(group, column, F.explode(F.array_distinct(F.array(*asked))).alias("key"))
    known_long = known.filter(length > LONG).select(group, text.alias("known"), F.explode(F.array(*[_third(text, length, i) for i in range(3)])).alias("key"))
    met = short.join(known_short, [group, "key"]).drop("key").unionByName(long.join(known_long, [group, "key"]).drop("key"))
    near = met.withColumn("distance", F.levenshtein(column, "known", MAX_EDITS)).filter("distance >= 0").distinct()
    per_distance = near.groupBy(group, column, "distance").agg(F.count("*").alias("candidates"), F.min("known").alias("nearest"))
    best = F.min(F.struct("distance", "candidates", "nearest")).alias("best")
    return per_distance.groupBy(group, column).agg(best).select(group, column, "best.*")
