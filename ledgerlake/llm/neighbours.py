"""Approximate nearest neighbours by hierarchical navigable small-world graphs.

Distinct vectors are dealt to shards of bounded size.  Each shard is a table row with a
graph in flat arrays: for every layer, a fixed number of neighbours a vector.  A query
starts at the top layer of each shard and keeps a beam of the closest vectors on the way
down; the shards' answers are merged.  Blocks of queries move through a graph in step, so
numpy does the work for all of them at once.

Equal vectors share one place in the graph and are told apart only in the answers, so a
vector that occurs a million times costs no more than another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.columns import read_table
from ledgerlake.session import shared_dir

SHARD_VECTORS = 8192
BLOCK_QUERIES = 512
#: Links a vector has in the upper layers; twice as many in the lowest.
LINKS = 16
BEAM = 64
NEAREST = 5
#: Cosines that agree in so many digits are tied.
TIE_DIGITS = 12
QUERY_EVERY = 50


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The closest vectors that each query reaches over ``links``, best first, and their cosines."""
    n = len(queries)
    seen = np.zeros((n, len(vectors)), bool)
    seen[np.arange(n), entry] = True
    found = np.full((n, beam), -1)
    near = np.full((n, beam), -np.inf, np.float32)
    open_ = np.zeros((n, beam), bool)
    found[:, 0], open_[:, 0] = entry, True
    near[:, 0] = np.einsum("nd,nd->n", queries, vectors[entry])
    while True:
        rows = np.flatnonzero(open_.any(axis=1))
        if not len(rows):
            order = np.argsort(-near, axis=1, kind="stable")
            return np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
        best = np.where(open_[rows], near[rows], -np.inf).argmax(axis=1)
        open_[rows, best] = False
        to = links[found[rows, best]]
        new = (to >= 0) & ~seen[rows[:, None], to]
        seen[np.broadcast_to(rows[:, None], to.shape)[new], to[new]] = True
        cosine = np.where(new, np.matmul(vectors[to], queries[rows][:, :, None])[:, :, 0], -np.inf)
        merged = np.concatenate([near[rows], cosine], axis=1)
        keep = np.argpartition(-merged, beam - 1, axis=1)[:, :beam]
        near[rows] = np.take_along_axis(merged, keep, 1)
        found[rows] = np.take_along_axis(np.concatenate([found[rows], to], axis=1), keep, 1)
        open_[rows] = np.take_along_axis(np.concatenate([open_[rows], new], axis=1), keep, 1)


def _select(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray, m: int) -> np.ndarray:
    """Up to ``m`` candidates a row: first those closer to the vector than to any chosen before."""
    order = np.argsort(-near, axis=1, kind="stable")[:, :4 * m]
    ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
    points = vectors[ids]
    between = np.matmul(points, points.transpose(0, 2, 1))
    blocked = np.full(ids.shape, -np.inf, np.float32)
    rank = np.where(np.isfinite(near), near, -np.inf)
    for j in range(ids.shape[1]):
        chosen = np.isfinite(near[:, j]) & (near[:, j] > blocked[:, j])
        rank[chosen, j] += 4
        blocked[chosen] = np.maximum(blocked[chosen], between[chosen, j])
    best = np.argsort(-rank, axis=1, kind="stable")[:, :m]
    out = np.where(np.isfinite(np.take_along_axis(rank, best, 1)), np.take_along_axis(ids, best, 1), -1)
    return np.pad(out, ((0, 0), (0, m - out.shape[1])), constant_values=-1)


def _connect(vectors: np.ndarray, links: np.ndarray, new: np.ndarray, found: np.ndarray, near: np.ndarray) -> None:
    """Link new vectors to what they found and to each other, and those back to them."""
    m = links.shape[1]
    among = vectors[new] @ vectors[new].T
    np.fill_diagonal(among, -np.inf)
    top = np.argsort(-among, axis=1)[:, :m]
    links[new] = _select(vectors, np.concatenate([found, new[top]], axis=1), np.concatenate([near, np.take_along_axis(among, top, 1)], axis=1), m)
    source, target = np.repeat(new, m), links[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    cosine = np.einsum("nd,nd->n", vectors[source], vectors[target])
    order = np.lexsort((-cosine, target))
    source, target = source[order], target[order]
    targets, start, count = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(start, count)
    back = np.full((len(targets), m), -1)
    few = place < m
    back[np.repeat(np.arange(len(targets)), count)[few], place[few]] = source[few]
    for a in range(0, len(targets), 512):
        part = targets[a:a + 512]
        old = links[part]
        again = (back[a:a + 512, :, None] == old[:, None, :]).any(axis=2)
        ids = np.concatenate([old, np.where(again, -1, back[a:a + 512])], axis=1)
        near = np.where(ids >= 0, np.matmul(vectors[ids], vectors[part][:, :, None])[:, :, 0], -np.inf)
        links[part] = _select(vectors, ids, near, m)


def build_graph(vectors: np.ndarray, seed: int = 1) -> tuple[int, list[np.ndarray]]:
    """Entry vector and the neighbour array of each layer, lowest first, for unit vectors."""
    rng = np.random.default_rng(seed)
    n = len(vectors)
    levels = (-np.log(1 - rng.random(n)) / np.log(LINKS)).astype(int)
    order = rng.permutation(n)
    order = np.r_[levels.argmax(), order[order != levels.argmax()]]
    layers = [np.full((n, 2 * LINKS if level == 0 else LINKS), -1, np.int32) for level in range(levels.max() + 1)]
    done = 1
    while done < n:
        batch = order[done:done + min(done, BLOCK_QUERIES)]
        at = np.full(len(batch), order[0])
        for level in reversed(range(len(layers))):
            found, near = beam_search(vectors, layers[level], vectors[batch], at, BEAM if level == 0 else LINKS)
            at = found[:, 0]
            here = levels[batch] >= level
            if here.any():
                _connect(vectors, layers[level], batch[here], found[here], near[here])
        done += len(batch)
    return int(order[0]), layers


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of huge or tiny parts stay finite
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def usable_vectors(table: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id, vector array<double>, dims, same``; equal vectors have equal ``same``.

    Left out: vectors that are null, empty or zero, or hold a null, NaN or infinity.
    """
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    return table.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector")).filter(
        F.coalesce(good, F.lit(False))).withColumn("dims", F.size("vector")).withColumn("same", F.xxhash64("vector"))


def _packed(rows: DataFrame, group: str, key: str) -> DataFrame:
    """One row for each group and dimension: keys and vectors as flat arrays of a bounded number of rows.

    They come in order of ``least``, if the rows have it, or else of their keys.
    """
    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("least" if "least" in table.column_names else key)
        vectors = np.concatenate([c.flatten().to_numpy() for c in table["vector"].chunks])
        return pa.table({group: table[group][:1], "dims": table["dims"][:1], "keys": pa.array([table[key].to_numpy().tobytes()], pa.binary()),
                         "vectors": pa.array([vectors.tobytes()], pa.binary())})

    return rows.select(group, "dims", "vector", *({key, "least"} & set(rows.columns))).groupBy(group, "dims").applyInArrow(pack, f"{group} long, dims int, keys binary, vectors binary")


def build_index(vectors: DataFrame, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """A row with a search graph for each shard of distinct vectors."""
    distinct = vectors.groupBy("same", "dims").agg(F.min_by("vector", "vec_id").alias("vector"), F.min("vec_id").alias("least"))
    shards = max(1, -(-distinct.count() // shard_vectors))

    def graphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                vectors = np.frombuffer(row.column(3)[0].as_py()).reshape(-1, row.column(1)[0].as_py())
                entry, layers = build_graph(_unit(vectors).astype(np.float32))
                yield pa.RecordBatch.from_arrays([*row.columns, pa.array([entry], pa.int32()), pa.array([[x.tobytes() for x in layers]], pa.list_(pa.binary()))],
                                                 ["shard", "dims", "keys", "vectors", "entry", "layers"])

    return _packed(distinct.withColumn("shard", F.pmod("same", F.lit(shards))), "shard", "same").mapInArrow(
        graphs, "shard long, dims int, keys binary, vectors binary, entry int, layers array<binary>")


def _closest(units: np.ndarray, asked: np.ndarray, found: np.ndarray, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """The best of the vectors found, and their cosines in double precision; ties in order of place.

    Where even the last vector found ties with the best ones, more may lie beyond it, so
    such queries are compared with the whole shard.
    """
    score = np.where(found >= 0, np.einsum("nd,nkd->nk", asked, units[found]), -np.inf)
    order = np.lexsort((found, -score.round(TIE_DIGITS)), axis=1)[:, :nearest]
    best, cosine = np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)
    for i in np.flatnonzero(score.min(axis=1) >= cosine[:, -1] - 1e-5):
        if found.shape[1] < len(units):
            every = units @ asked[i]
            top = np.argsort(-every.round(TIE_DIGITS), kind="stable")[:nearest]
            best[i], cosine[i] = top, every[top]
    return best, cosine


def search_index(index: DataFrame, queries: DataFrame, nearest: int) -> DataFrame:
    """``query_id, same, score``: the closest distinct vectors that each shard finds.

    Of equally close vectors, those with the smallest ids are returned.
    """
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    packed = _packed(queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))), "block", "vec_id")
    places = index.select("shard", "dims").distinct()  # each block visits every shard once
    visits = packed.select("dims", F.col("keys").alias("query_keys"), F.col("vectors").alias("query_vectors")).join(places, "dims")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                vectors, queries = (np.frombuffer(row[c]).reshape(-1, row["dims"]) for c in ("vectors", "query_vectors"))
                units, asked = _unit(vectors), _unit(queries)
                small, at = units.astype(np.float32), np.full(len(queries), row["entry"])
                for level in reversed(range(len(row["layers"]))):
                    links = np.frombuffer(row["layers"][level], np.int32).reshape(len(vectors), -1)
                    found, _ = beam_search(small, links, asked.astype(np.float32), at, 2 * BEAM if level == 0 else LINKS)
                    at = found[:, 0]
                found, score = _closest(units, asked, found, nearest)
                real = found >= 0
                ids = np.repeat(np.frombuffer(row["query_keys"], np.int64), real.sum(axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.frombuffer(row["keys"], np.int64)[found[real]]), pa.array(score[real])],
                                                 ["query_id", "same", "score"])

    return visits.join(index, ["shard", "dims"]).select("dims", "keys", "vectors", "entry", "layers", "query_keys", "query_vectors").mapInArrow(
        search, "query_id long, same long, score double")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the nearest vectors found for each query.

    Both tables come from ``usable_vectors``.  The score is the cosine; ties go to the
    smaller id, and a query never finds its own id.  Vectors of another length than the
    query's are not compared.  Of queries that repeat an id, one counts.
    """
    shared_dir(vectors.sparkSession)
    index = build_index(vectors).checkpoint()
    queries = queries.groupBy("vec_id").agg(F.min(F.struct("dims", "vector")).alias("query")).select("vec_id", "query.*")
    found = search_index(index, queries, nearest + 1)
    close = F.round("score", TIE_DIGITS)
    least = vectors.groupBy("same").agg(F.min("vec_id").alias("least"))
    best = Window.partitionBy("query_id").orderBy(close.desc(), "least")  # the query's own vector may be among them
    found = found.join(least, "same").withColumn("place", F.row_number().over(best)).filter(F.col("place") <= nearest + 1).drop("least")
    members = vectors.select("same", "vec_id").distinct().withColumn(
        "place", F.row_number().over(Window.partitionBy("same").orderBy("vec_id"))).filter(F.col("place") <= nearest + 1)
    each = found.drop("place").join(members.drop("place"), "same").filter(F.col("vec_id") != F.col("query_id"))
    order = Window.partitionBy("query_id").orderBy(close.desc(), "vec_id")
    return each.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = usable_vectors(read_table(spark, base_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0))
