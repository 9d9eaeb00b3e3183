"""Graph search finds nearly all true neighbours, and ties and copies in exact order."""

import os

import numpy as np

from ledgerlake.llm import neighbours as nn


def exact(ids, vectors, queries, k=5):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    out = {}
    for q in queries:
        score = units @ units[q]
        order = [i for i in np.lexsort((ids, -score.round(12))) if i != q][:k]
        out[int(ids[q])] = [int(ids[i]) for i in order]
    return out


def test_recall_on_the_embeddings(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = spark.read.parquet(f"{base}/embeddings.parquet").orderBy("vec_id").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    expected = exact(ids, vectors, np.flatnonzero(ids % 50 == 0))
    got = {}
    for r in nn.embedding_neighbours(spark, base).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = sum(len(set(got[q]) & set(found)) for q, found in expected.items())
    assert hits >= 0.95 * 5 * len(expected)


def test_graph_recall():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(6000, 32)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    entry, layers = nn.build_graph(vectors)
    queries, at = vectors[::60], np.full(100, entry)
    for links in layers[::-1]:
        found, _ = nn.beam_search(vectors, links, queries, at, 2 * nn.BEAM)
        at = found[:, 0]
    true = np.argsort(-(queries @ vectors.T), axis=1)[:, :6]
    assert np.mean([len(set(a) & set(b)) / 6 for a, b in zip(found[:, :6], true, strict=True)]) > 0.9


def test_copies_ties_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0, 0.5]) for i in range(100, 0, -1)] + [(0, [1.0, 0.0, 0.0]), (200, [2.0, 0.0, 0.0]), (150, [0.0, 1.0, 0.0])]
    rows += [(250, None), (300, []), (350, [0.0, 0.0, 0.0]), (400, [1.0, None, 2.0]), (450, [1.0, nan, 2.0]), (500, [inf, 1.0, 2.0]), (550, [1.0, 1.0])]
    vectors = nn.usable_vectors(spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<float>, same int"))
    got = {}
    for r in nn.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {0: [200, 1, 2, 3, 4], 50: [1, 2, 3, 4, 5], 100: [1, 2, 3, 4, 5], 150: [1, 2, 3, 4, 5], 200: [0, 1, 2, 3, 4]}
    assert nn.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_many_different_vectors_tie(spark):
    """Vectors at one angle to the query, also more than a search keeps, and a query that comes twice."""
    for n in (30, 400):
        rows = [(0, [1.0, 0.0, 0.0]), (0, [1.0, 0.0, 0.0])]
        rows += [(i, [3.0, 4 * np.cos(0.01 * (i * 37 % n)), 4 * np.sin(0.01 * (i * 37 % n))]) for i in range(1, n)]
        vectors = nn.usable_vectors(spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows], "vec_id long, embedding array<double>"))
        got = nn.nearest_neighbours(vectors, vectors.filter("vec_id = 0")).orderBy("rank").collect()
        assert [(r.rank, r.vec_id) for r in got] == [(i, i) for i in range(1, 6)]
