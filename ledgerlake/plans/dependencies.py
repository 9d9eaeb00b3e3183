"""Find which columns of a table determine others, to suggest new quality checks.

A rule ``X -> B`` says that rows equal in the columns X are equal in B.  Real data break
nearly every rule somewhere, so a rule counts if deleting a few rows makes it true.  Rules are
tried level by level, from no column in X to two: what a smaller X determines needs no
larger one.  Rows that break a rule within a part of the table break it in the whole table too,
so most rules are ruled out by small parts; only the others are counted over all rows.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans import silver
from ledgerlake.schemas import SILVER_SCHEMAS
from ledgerlake.session import fresh_path

#: Columns that say nothing about the business: the source record and the results of checks.
LEFT_OUT = ("extra_attributes", "is_valid", "anomaly_reason")
#: Share of rows, in percent, that may break a rule.
TOLERATED = 1
MOST_COLUMNS = 2
#: Rules are tried on one row in so many before they are counted over all rows ...
PARTS = (64, 16)
#: ... if that leaves this many rows.
LEAST_PART = 1000

Rule = tuple[tuple[str, ...], str]


def groups_of(rows: DataFrame, rules: list[Rule], share: int | None = None) -> DataFrame:
    """Each row once for every X of ``rules``: ``x`` (its number), ``way``, ``group`` (its values), ``asked``
    (places of its columns B) and ``values`` (those of all columns).

    With ``share``, only one row in so many: way 0 draws by a hash of the row, which tells enough
    where X has few groups, and way 1 draws whole groups, which does where it has many.  Hashes
    then stand for texts.
    """
    columns = sorted(rows.columns)
    hashed = {c: F.xxhash64(F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))) for c in columns}
    determined = defaultdict(list)
    for x, b in rules:
        determined[x].append(columns.index(b))
    members = []
    for number, (x, asked) in enumerate(determined.items()):
        group = F.xxhash64(F.lit(0), *[hashed[c] for c in x]) if share else F.array(*[F.col(c).cast("string") for c in x]).cast("array<string>")
        for way, drawn_by in enumerate([columns, x] if share and x else [columns]):
            member = F.struct(F.lit(number).alias("x"), F.lit(way).alias("way"), group.alias("group"), F.array(*map(F.lit, asked)).alias("asked"))
            members.append(F.when(F.pmod(F.xxhash64(*drawn_by), F.lit(share)) == 0, member) if share else member)
    values = F.array(*[hashed[c] if share else F.col(c).cast("string") for c in columns]).alias("values")
    return rows.select(values, F.inline(F.array_compact(F.array(*members))))


def count_broken(groups: DataFrame) -> dict[tuple[int, int], int]:
    """By number of X and place of B, how many rows of :func:`groups_of` must be deleted to make the rule true."""
    key = ["x", "way", "group", "b"]
    asked = groups.select("x", "way", "group", "values", F.explode("asked").alias("b"))
    counts = asked.groupBy(*key, F.get("values", "b").alias("value")).agg(F.count("*").alias("n"))
    broken = counts.groupBy(*key).agg((F.sum("n") - F.max("n")).alias("broken")).groupBy("x", "way", "b").agg(F.sum("broken").alias("broken"))
    return {(r.x, r.b): r.broken for r in broken.groupBy("x", "b").agg(F.max("broken").alias("broken")).collect()}


def measure_rules(rows: DataFrame, rules: list[Rule], most: int) -> dict[Rule, int]:
    """How many rows must be deleted to make each rule true, for the rules that need ``most`` at most.

    In nearly all groups of such a rule, B has one value, so that its least and greatest hash
    agree.  Values are counted in the other groups only.
    """
    if not rules:
        return {}
    columns, xs = sorted(rows.columns), list(dict.fromkeys(x for x, _ in rules))
    places = {(x, b): (xs.index(x), columns.index(b)) for x, b in rules}
    groups = groups_of(rows, rules)
    hashes = {i: F.when(F.array_contains("asked", i), F.xxhash64(F.get("values", i))) for i in sorted({i for _, i in places.values()})}
    mixed = groups.groupBy("x", "group").agg(F.array_compact(F.array(*[F.when(F.min(h) != F.max(h), i) for i, h in hashes.items()])).alias("mixed"))
    path = fresh_path(rows.sparkSession, "mixed_groups")
    mixed.filter(F.size("mixed") > 0).write.parquet(path)
    mixed = rows.sparkSession.read.parquet(path)
    # Every mixed group costs a row at least.
    least = {(r.x, r.b): r.n for r in mixed.select("x", F.explode("mixed").alias("b")).groupBy("x", "b").agg(F.count("*").alias("n")).collect()}
    left = [place for place, n in least.items() if n <= most]
    broken = {}
    if left:
        kept = F.filter("mixed", lambda b: F.struct("x", b).isin([F.struct(F.lit(x), F.lit(b)) for x, b in left]))
        broken = count_broken(groups.drop("asked").join(mixed.select("x", "group", kept.alias("asked")), ["x", "group"]))
    found = {rule: broken.get(place, least.get(place, 0)) for rule, place in places.items()}
    return {rule: n for rule, n in found.items() if n <= most}


def find_rules(rows: DataFrame) -> list[tuple[str, str, int]]:
    """``(columns of X joined by commas, B, rows to delete)`` for each rule that holds and needs all of its X."""
    columns, total = sorted(rows.columns), rows.count()
    most = total * TOLERATED // 100
    holding: dict[Rule, int] = {}
    for level in range(MOST_COLUMNS + 1 if total else 0):
        rules = []
        for x in combinations(columns, level):
            for b in columns:
                if b not in x and not any((part, b) in holding for n in range(level) for part in combinations(x, n)):
                    rules.append((x, b))
        for share in PARTS:
            if rules and total >= share * LEAST_PART:
                xs, broken = list(dict.fromkeys(x for x, _ in rules)), count_broken(groups_of(rows, rules, share))
                rules = [(x, b) for x, b in rules if broken.get((xs.index(x), columns.index(b)), 0) <= most]
        holding |= measure_rules(rows, rules, most)
    return [(",".join(x), b, broken) for (x, b), broken in holding.items()]


def column_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rules that hold in each silver table for at least 99 % of its rows, with the rows that break them."""
    found = []
    for table in silver.JOBS:
        columns = [c for c in SILVER_SCHEMAS[table].fieldNames() if c not in LEFT_OUT]
        found += [(table, *rule) for rule in find_rules(silver.stored(spark, base_dir, table).select(*columns))]
    return spark.createDataFrame(found, "table_name string, determinant string, dependent string, violations bigint")
