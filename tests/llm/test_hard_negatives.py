"""Hard negatives are those of brute force in whole numbers."""

import math
import random

import pytest

from ledgerlake.llm import hard_negatives as hn


def slow_negatives(rows, every=50):
    table = {}
    for i, label, vector in rows:
        if label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        table[i] = (label, [math.floor(256 * x) for x in vector])
    out = []
    for a, (label, vector) in table.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), i, other == label)
                        for i, (other, v) in table.items() if i != a and len(v) == len(vector))
        for ps, p, _ in [s for s in scores if s[2]][:5]:
            fits = [(-s, i) for s, i, same in scores if not same and 50 * -ps <= 100 * -s <= 95 * -ps]
            out += [(a, p, rank, i, -ps, s) for rank, (s, i) in enumerate(fits[:3], 1)]
    return sorted(out)


def check(spark, rows, kind="array<double>"):
    table = spark.createDataFrame(rows, f"vec_id long, label int, embedding {kind}")
    assert sorted(map(tuple, hn.mined_negatives(table).collect())) == slow_negatives(rows)


@pytest.mark.parametrize("spread", [0.2, 0.8])
def test_negatives_match_brute_force(spark, spread):
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(6)]
    rows = [(i, rng.randrange(5), [c + rng.gauss(0, spread) for c in rng.choice(centres)]) for i in range(3000)]
    check(spark, rows)


def test_ties_and_equal_vectors(spark):
    rng = random.Random(6)
    rows = [(i, i % 3, [float(rng.choice((0, 1, 1, 2))), 1.0, 0.0]) for i in range(2500, 0, -1)]
    check(spark, rows)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    good = [(i, i % 2, [1 + i / 1000, 0.5, -0.25 * (i % 5)]) for i in range(1, 130)]
    odd = [(200, None, [1.0, 1.0, 1.0]), (250, 1, None), (300, 1, [1.0, None, 1.0]), (350, 0, [nan, 1.0, 1.0]), (400, 0, [inf, 1.0, 1.0]),
           (450, 0, [0.0, 0.0, 0.0]), (500, 0, []), (501, 0, []), (502, 1, []), (550, 1, [1e10, 1.0, 1.0]), (551, 1, [1e3, 2.0, 1.0]), (552, 0, [6e2, 2.0, 1.0]),
           (600, 9, [3.0, 1.0, 1.0]), (650, 1, [1.0, 2.0]), (651, 1, [1.0, 3.0]), (652, 0, [1.0, 1.5])]
    check(spark, good + odd)
    table = spark.createDataFrame(good, "vec_id long, label int, embedding array<double>")
    assert hn.mined_negatives(table.limit(0)).count() == 0
    # A row that comes twice counts once; clashing column names don't matter.
    twice = table.unionByName(table).withColumnRenamed("label", "kind").selectExpr("*", "1 AS label", "'x' AS vector", "2 AS shard")
    vectors = hn.whole_vectors(twice, label="kind")
    got = hn.hard_negatives(vectors, vectors.filter("vec_id % 50 = 0"))
    assert sorted(map(tuple, got.collect())) == slow_negatives(good)


def test_bounds_hold_every_score():
    import numpy as np
    rng = np.random.default_rng(2)
    vectors = rng.integers(-300, 300, (2000, 8))
    anchors = rng.integers(-300, 300, (50, 8))
    references = hn._units(rng.normal(size=(4, 8)))[0]
    angles = hn._angles(vectors, references)
    shard = hn._Shard(angles.argmin(axis=1), angles.min(axis=1), np.arange(2000), np.zeros(2000), vectors)
    low, high = shard.bounds(hn._angles(anchors, references), hn._units(anchors)[1])
    for w, (a, b) in enumerate(zip(shard.starts, shard.ends, strict=True)):
        scores = anchors @ shard.vectors[a:b].T
        assert (scores >= low[:, w, None]).all() and (scores <= high[:, w, None]).all()
    assert (high < np.linalg.norm(anchors, axis=1)[:, None] * shard.long).mean() > 0.5
