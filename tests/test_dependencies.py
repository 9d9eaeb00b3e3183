"""Rules between columns equal those of an exhaustive search."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from ledgerlake.plans import dependencies, silver
from ledgerlake.plans.dependencies import LEFT_OUT, column_dependencies, find_rules


def slow_rules(rows, columns):
    found = {}
    for size in range(3):
        for x in combinations(sorted(columns), size):
            for b in set(columns) - set(x):
                groups = defaultdict(Counter)
                for r in rows:
                    groups[tuple(r[c] for c in x)][r[b]] += 1
                broken = len(rows) - sum(max(g.values()) for g in groups.values())
                if 100 * broken <= len(rows) and not any((part, b) in found for n in range(size) for part in combinations(x, n)):
                    found[x, b] = broken
    return {(",".join(x), b, n) for (x, b), n in found.items()} if rows else set()


def test_made_up_table(spark):
    """``d`` follows from a and b, ``e`` from a but for two rows, ``f`` is nearly constant, ``k`` is a key."""
    rng = random.Random(3)
    rows = []
    for k in range(400):
        a, b = rng.choice([None, "", "x", "y"]), rng.choice([1, 2, None])
        rows.append((a, b, f"{a}{b}", "odd" if k in (5, 6) else a, k == 9, k, rng.random() < 0.5))
    table = spark.createDataFrame([*rows, rows[0]], "a string, b int, d string, e string, f boolean, k int, noise boolean")
    got = set(find_rules(table))
    assert got == slow_rules(table.collect(), table.columns)
    assert {("a,b", "d", 0), ("a", "e", 2), ("", "f", 1), ("k", "noise", 0)} <= got
    assert find_rules(table.limit(0)) == []


def test_only_likely_rules_are_counted_over_all_rows(spark, monkeypatch):
    """``b`` follows from ``key`` but for 40 rows, ``c`` from ``few``; nothing else holds."""
    rng = random.Random(5)
    rows = []
    for n in range(8000):
        key, few = n // 8, rng.randrange(5)
        rows.append((key, rng.randrange(10**6) if n % 200 == 0 else key * 7 % 90, few * 2 % 5, few, rng.randrange(40)))
    table = spark.createDataFrame(rows, "key int, b int, c int, few int, noise int").repartition(3)
    monkeypatch.setattr(dependencies, "LEAST_PART", 100)
    counted = []
    measure = dependencies.measure_rules
    monkeypatch.setattr(dependencies, "measure_rules", lambda rows, rules, most: counted.extend(rules) or measure(rows, rules, most))
    assert set(find_rules(table)) == slow_rules(table.collect(), table.columns)
    assert {(("key",), "b"), (("few",), "c")} <= set(counted) and len(counted) < 20


def test_silver_tables(spark, sf_tiny):
    got = column_dependencies(spark, sf_tiny).collect()
    for name in silver.JOBS:
        table = silver.stored(spark, sf_tiny, name).drop(*LEFT_OUT)
        assert {tuple(r)[1:] for r in got if r.table_name == name} == slow_rules(table.collect(), table.columns)
