"""Hard negatives for contrastive training by angular triangle filtering.

For every anchor vector the positives are its best rows of the same label, and each
positive gets the best rows of other labels whose score lies in a set range below the
positive's.  Scores are inner products of vectors rounded down to whole numbers.

Every vector is stored with its angle to the nearest of a few reference directions.  By
the triangle inequality, two angles to one direction bound the angle between two vectors,
and the cosines of these bounds times both lengths bound their score.  Vectors sorted by
angle are cut into windows; only windows whose bounds reach the range that an anchor asks
for are scored, in exact whole numbers.  The bounds are widened by more than rounding can
take from them, so filtering changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.columns import bounded_sample, read_table
from ledgerlake.session import shared_dir

#: Vectors that one task holds at once, and vectors of one window.
SHARD_VECTORS, WINDOW_VECTORS = 1 << 15, 128
#: Anchors scored together.
BLOCK_ANCHORS = 256
#: Reference directions, and the vectors that they are fitted on.  They decide the speed only.
REFERENCES, SAMPLE = 32, 4096
SCALE = 256
ANCHOR_EVERY = 50
POSITIVES, NEGATIVES = 5, 3
#: Range of a negative's score, in percent of the positive's.
LOW_PERCENT, HIGH_PERCENT = 50, 95

NOTHING = -(2**63) + 1


def whole_vectors(table: DataFrame, vec_id: str = "vec_id", label: str = "label", embedding: str = "embedding") -> DataFrame:
    """``vec_id, label, vector array<long>``: every component times 256, rounded down.

    Left out: rows with a null id, label or vector, or a null, NaN or infinite component.
    Of rows that repeat an id, the one with the smallest label and vector counts.
    """
    finite = F.forall("parts", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(embedding).cast("array<double>").alias("parts")).filter(
        F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite, F.lit(False)))
    rows = rows.select("vec_id", "label", F.transform("parts", lambda x: F.floor(x * SCALE)).alias("vector"))
    again = rows.groupBy("vec_id").agg(F.count("*").alias("n")).filter("n > 1").select("vec_id")
    first = rows.join(again, "vec_id", "left_semi").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return rows.join(again, "vec_id", "left_anti").unionByName(first.select("vec_id", "row.*"))


def _units(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors and lengths; a zero vector stays zero."""
    vectors = vectors.astype(float)
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(lengths, lengths, 1)[:, None], lengths


def reference_directions(vectors: DataFrame) -> dict[int, np.ndarray]:
    """A few unit vectors for each vector length, amid a bounded sample of the vectors."""
    sample: dict[int, list] = {}
    for row in bounded_sample(vectors.select("vec_id", "vector"), SAMPLE, "vec_id").collect():
        if any(row.vector):
            sample.setdefault(len(row.vector), []).append(row.vector)
    found = {}
    for size, rows in sample.items():
        units = _units(np.array(rows))[0]
        centres = units[:REFERENCES]
        for _ in range(5):
            nearest = (units @ centres.T).argmax(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, units)
            centres = _units(np.where(sums.any(axis=1)[:, None], sums, centres))[0]
        found[size] = centres
    return found


def _matrix(column: pa.Array, rows: np.ndarray, size: int) -> np.ndarray:
    """The listed rows of an array column whose rows there all have ``size`` parts."""
    return column.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), size)


def _angles(vectors: np.ndarray, references: np.ndarray | None) -> np.ndarray:
    """Angle of every vector to every reference direction."""
    units = _units(vectors)[0]
    if references is None:
        references = np.full((1, vectors.shape[1]), vectors.shape[1] ** -0.5 if vectors.shape[1] else 0)
    return np.arccos(np.clip(units @ references.T, -1, 1))


def sharded(vectors: DataFrame, references: dict[int, np.ndarray]) -> tuple[DataFrame, int]:
    """``shard, size, cell, angle, vec_id, label, vector`` and the number of shards.

    ``cell`` is the nearest reference direction.  Shards are ranges of cells and angles, so
    however many vectors are equal, they spread over as many shards as they need.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column(2)).to_numpy()
            cell, angle = np.zeros(len(sizes), np.int32), np.zeros(len(sizes))
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                angles = _angles(_matrix(batch.column(2), rows, size), references.get(int(size)))
                cell[rows], angle[rows] = angles.argmin(axis=1), angles.min(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes), pa.array(cell), pa.array(angle)],
                                             ["vec_id", "label", "vector", "size", "cell", "angle"])

    spark = vectors.sparkSession
    count = vectors.count()
    shards = max(1, -(-count // SHARD_VECTORS), min(spark.sparkContext.defaultParallelism, count // (8 * WINDOW_VECTORS)))
    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    placed = vectors.select("vec_id", "label", "vector").mapInArrow(
        place, f"vec_id {kinds['vec_id']}, label {kinds['label']}, vector array<long>, size int, cell int, angle double")
    ranged = placed.repartitionByRange(shards, "size", "cell", "angle", "vec_id").withColumn("shard", F.spark_partition_id())
    return ranged.checkpoint(), shards


class _Shard:
    """Vectors of one length, in windows of one cell each and similar angles."""

    def __init__(self, cell: np.ndarray, angle: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        order = np.lexsort((ids, angle, cell))
        cell, angle, self.ids, self.labels, self.vectors = (x[order] for x in (cell, angle, ids, labels, vectors))
        place = np.arange(len(cell))
        first = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        inside = place - np.repeat(first, np.diff(np.r_[first, len(cell)]))
        self.starts = np.flatnonzero(inside % WINDOW_VECTORS == 0)
        self.ends = np.r_[self.starts[1:], len(cell)]
        self.cell, self.near, self.far = cell[self.starts], angle[self.starts], angle[self.ends - 1]
        lengths = _units(self.vectors)[1]
        self.short, self.long = np.minimum.reduceat(lengths, self.starts), np.maximum.reduceat(lengths, self.starts)
        for a, b in zip(self.starts, self.ends, strict=True):  # equal scores are then found in order of ids
            by_id = a + np.argsort(self.ids[a:b], kind="stable")
            self.ids[a:b], self.labels[a:b], self.vectors[a:b] = self.ids[by_id], self.labels[by_id], self.vectors[by_id]

    def bounds(self, angles: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that each anchor can have in each window."""
        angle = angles[:, self.cell]
        least = np.maximum(0, np.maximum(self.near - angle, angle - self.far) - 1e-6)
        # Beyond a half turn the angle between two vectors shrinks again.
        ends = np.stack([angle + self.near, angle + self.far])
        most = np.where((ends[0] <= np.pi) & (ends[1] >= np.pi), np.pi, np.minimum(ends, 2 * np.pi - ends).max(axis=0))
        high, low = np.cos(least), np.cos(np.minimum(np.pi, most + 1e-6))
        slack = 1 + 1e-9 * lengths[:, None] * self.long
        return (lengths[:, None] * low * np.where(low > 0, self.short, self.long) - slack,
                lengths[:, None] * high * np.where(high > 0, self.long, self.short) + slack)

    def scores(self, anchors: np.ndarray, a: int, b: int, exact: bool) -> np.ndarray:
        if exact:  # every partial sum fits in a double
            return (anchors.astype(float) @ self.vectors[a:b].T.astype(float)).astype(np.int64)
        return np.clip(anchors.astype(object) @ self.vectors[a:b].T.astype(object), NOTHING + 1, -NOTHING).astype(np.int64)

    def best(self, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, angles: np.ndarray,
             low: np.ndarray, high: np.ndarray, same_label: bool, k: int) -> tuple[np.ndarray, ...]:
        """``anchor, range, vector, score`` of the ``k`` best vectors in each range of scores of each anchor."""
        lengths = _units(anchors)[1]
        least, most = self.bounds(angles, lengths)
        exact = lengths.max() * self.long.max() < 2**52
        low = low.copy()
        done = np.zeros(least.shape, bool)
        found = [np.empty(0, np.int64)] * 4
        # The most promising windows first: what they hold raises the bar for all others.
        for first in (True, False):
            reach = ((most[:, :, None] >= low[:, None]) & (least[:, :, None] <= high[:, None])).any(axis=2) & ~done
            if first:
                order = np.argsort(np.where(reach, -most, np.inf), axis=1)[:, :4]
                chosen = np.zeros_like(reach)
                np.put_along_axis(chosen, order, True, axis=1)
                reach &= chosen
            done |= reach
            parts = [found]
            for w in np.flatnonzero(reach.any(axis=0)):
                who = np.flatnonzero(reach[:, w])
                a, b = self.starts[w], self.ends[w]
                allowed = ((labels[who, None] == self.labels[a:b]) == same_label) & (ids[who, None] != self.ids[a:b])
                score = np.where(allowed, self.scores(anchors[who], a, b, exact), NOTHING)
                some = ((score[:, :, None] >= low[who, None]) & (score[:, :, None] <= high[who, None])).any(axis=(1, 2))
                who, score = who[some], score[some]
                if not len(who):
                    continue
                order = np.argsort(-score, axis=1, kind="stable")
                score = np.take_along_axis(score, order, 1)
                for j in range(low.shape[1]):
                    at = (score > high[who, j][:, None]).sum(axis=1)[:, None] + np.arange(k)
                    there = at < b - a
                    at = np.minimum(at, b - a - 1)
                    s = np.take_along_axis(score, at, 1)
                    there &= (s >= low[who, j][:, None]) & (s > NOTHING)
                    row = np.broadcast_to(who[:, None], at.shape)[there]
                    parts.append([row, np.full(len(row), j), a + np.take_along_axis(order, at, 1)[there], s[there]])
            found = [np.concatenate(x) for x in zip(*parts, strict=True)]
            order = np.lexsort((self.ids[found[2]], -found[3], found[1], found[0]))
            found = [x[order] for x in found]
            group = found[0] * low.shape[1] + found[1]
            start = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else np.empty(0, int)
            place = np.arange(len(group)) - np.repeat(start, np.diff(np.r_[start, len(group)]))
            last = place == k - 1
            low[found[0][last], found[1][last]] = found[3][last]
            found = [x[place < k] for x in found]
        return tuple(found)


def _search(shards: tuple[DataFrame, int], references: dict[int, np.ndarray], asked: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``anchor_id, asked_for, vec_id, score``: the best ``k`` rows of every shard in each range asked for.

    ``asked``: ``vec_id, label, vector, ranges array<struct<key, low, high>>``.
    """
    vectors, count = shards
    kind, label = (vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
    ranges = f"array<struct<key:{kind},low:bigint,high:bigint>>"
    held = vectors.select("shard", "size", F.lit(0).alias("part"), "cell", "angle", "vec_id", "label", "vector", F.lit(None).cast(ranges).alias("ranges"))
    places = vectors.groupBy("shard", "size").agg(F.count("*").alias("n")).select("shard", "size")  # an anchor visits each shard once
    visits = asked.withColumn("size", F.size("vector")).join(places, "size").select(
        "shard", "size", F.lit(1).alias("part"), F.lit(0).alias("cell"), F.lit(0.0).alias("angle"), "vec_id", "label", "vector", F.col("ranges").cast(ranges))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts, shard = None, [], None
        for batch in batches:
            groups = np.stack([batch.column(i).to_numpy() for i in range(3)])
            starts = np.flatnonzero(np.r_[True, (groups[:, 1:] != groups[:, :-1]).any(axis=0)])
            for a, b in zip(starts, np.r_[starts[1:], len(batch)], strict=True):
                rows = batch.slice(a, b - a)
                if groups[2, a] == 0:
                    if key != tuple(groups[:2, a]):
                        key, parts, shard = tuple(groups[:2, a]), [], None
                    parts.append(rows)
                    continue
                if shard is None:
                    table = pa.Table.from_batches(parts).combine_chunks()
                    columns = [table.column(i).to_numpy() for i in range(3, 7)]
                    flat = np.concatenate([c.flatten().to_numpy() for c in table.column(7).chunks])
                    shard, parts = _Shard(*columns, flat.reshape(len(table), key[1])), []
                for start in range(0, len(rows), BLOCK_ANCHORS):
                    yield _answers(shard, rows.slice(start, BLOCK_ANCHORS), references, same_label, k)

    both = held.unionByName(visits).repartitionById(count, F.col("shard")).sortWithinPartitions("shard", "size", "part")
    return both.mapInArrow(run, f"anchor_id {kind}, asked_for {kind}, vec_id {kind}, score long")


def _answers(shard: _Shard, rows: pa.RecordBatch, references: dict[int, np.ndarray], same_label: bool, k: int) -> pa.RecordBatch:
    ids, labels = (rows.column(i).to_numpy() for i in (5, 6))
    size = rows.column(1)[0].as_py()
    anchors = _matrix(rows.column(7), np.arange(len(rows)), size)
    ranges = rows.column(8)
    n = pc.list_value_length(ranges).to_numpy()
    row, place = np.repeat(np.arange(len(n)), n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    keys, low, high = (np.full((len(n), n.max()), empty) for empty in (0, 1, 0))
    flat = ranges.flatten()
    for target, field in ((keys, "key"), (low, "low"), (high, "high")):
        target[row, place] = flat.field(field).to_numpy()
    who, which, found, score = shard.best(ids, labels, anchors, _angles(anchors, references.get(size)), low, high, same_label, k)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[who], keys[who, which], shard.ids[found], score)],
                                      ["anchor_id", "asked_for", "vec_id", "score"])


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low_percent: int = LOW_PERCENT, high_percent: int = HIGH_PERCENT) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables come from :func:`whole_vectors`, with whole numbers as ids and labels.
    Higher scores come first, ties by smaller id.  A positive without a row in its range
    gives no rows; neither does an anchor alone with its label.  Equal vectors with
    different ids are different rows.  Vectors of another length than the anchor's are not
    compared.  Scores beyond the range of a long count as its end.
    """
    shared_dir(vectors.sparkSession)
    references = reference_directions(vectors)
    shards = sharded(vectors, references)
    anything = F.array(F.struct(F.col("vec_id").alias("key"), F.lit(NOTHING + 1).alias("low"), F.lit(-NOTHING).alias("high")))
    found = _search(shards, references, anchors.withColumn("ranges", anything), True, positives)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    pairs = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    # Whole percents of a score, without leaving the range of a long.
    hundreds, rest = F.floor(F.col("positive_score") / F.lit(100).cast("decimal(3,0)")), F.pmod("positive_score", F.lit(100))
    low = low_percent * hundreds + F.ceil(low_percent * rest / 100)
    high = high_percent * hundreds + F.floor(high_percent * rest / 100)
    ranges = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("key"), low.alias("low"), high.alias("high"))).alias("ranges"))
    found = _search(shards, references, anchors.join(ranges, "vec_id"), False, negatives)
    best = Window.partitionBy("anchor_id", "asked_for").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= negatives).select(
        "anchor_id", F.col("asked_for").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(pairs, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mined_negatives(table: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth vector of a table with ``vec_id, label, embedding``."""
    vectors = whole_vectors(table)
    return hard_negatives(vectors, vectors.filter(F.col("vec_id") % ANCHOR_EVERY == 0))


def embedding_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding."""
    return mined_negatives(read_table(spark, base_dir, "embeddings"))
