"""Quality scores from a naive Bayes support vector machine over n-gram indicators.

Features say which byte n-grams a text holds, and how its neighbouring words repeat each
other.  They are scaled by the log ratio of their frequency in good and bad texts, and a
linear hinge-loss model over the scaled features is fitted by dual coordinate descent.
A logistic curve turns margins into scores from 0 to 1; it is fitted on margins of texts
that the model behind them has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.columns import bounded_sample, read_table

#: Hashed feature slots, and the lengths of byte n-grams.
SLOTS = 1 << 18
NGRAMS = (3, 4)
#: Repeats of one word in a row that are told apart.
REPEATS = 64
#: Labelled texts that a model is fitted on at most; more hardly change it.
TRAINING_ROWS = 5000
#: Parts that the score curve is fitted over, each scored by a model of the others.
FOLDS = 4
EPOCHS = 8
PENALTY = 1.0
THRESHOLD = 0.3

_ORDER = np.zeros(SLOTS, np.int32)


def text_features(text: bytes) -> np.ndarray:
    """The distinct feature slots of a text."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    found = []
    for n in NGRAMS:
        if len(data) >= n:
            gram = np.zeros(len(data) - n + 1, np.uint32)
            for k in range(n):
                gram = (gram << np.uint32(8)) | data[k:k + len(gram)]
            found.append((gram * np.uint32(2654435761) + np.uint32(n * 40503)) >> np.uint32(14))
    words = text.split()
    other = np.array([True, *(a != b for a, b in zip(words, words[1:], strict=False)), True])
    changes = np.flatnonzero(other)
    longest = int(np.diff(changes).max()) if words else 0
    found.append(np.arange(1, min(longest, REPEATS) + 1, dtype=np.uint32))  # the same word once, twice, ... in a row
    if len(words) > 3:  # how four neighbouring words repeat each other
        found.append(np.unique(other[1:-3] * 4 + other[2:-2] * 2 + other[3:-1]).astype(np.uint32) + np.uint32(REPEATS + 1))
    slots = np.concatenate([np.zeros(1, np.uint32), *found]).astype(np.int32)
    index = np.arange(len(slots), dtype=np.int32)
    _ORDER[slots] = index
    return slots[_ORDER[slots] == index]


@dataclass
class QualityModel:
    weights: np.ndarray
    slope: float
    offset: float

    def score(self, text: str | None) -> float:
        slots = text_features((text or "").encode())
        margin = float(self.weights[slots].sum()) / len(slots) ** 0.5
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def fit(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit on the feature slots of texts; without both classes, every text scores their share."""
    good = good.astype(bool)
    share = (good.sum() + 1) / (len(good) + 2)
    if good.all() or not good.any():
        return QualityModel(np.zeros(SLOTS, np.float32), 0.0, float(np.log(share / (1 - share))))
    margins = np.zeros(len(rows))
    for fold in range(FOLDS):  # each row's margin comes from a model that has not seen it
        apart = np.arange(len(rows)) % FOLDS == fold
        weights = _fit_weights([rows[i] for i in np.flatnonzero(~apart)], good[~apart])
        margins[apart] = [weights[rows[i]].sum() / len(rows[i]) ** 0.5 for i in np.flatnonzero(apart)]
    return QualityModel(_fit_weights(rows, good).astype(np.float32), *_logistic(margins, good))


def _fit_weights(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Weights of the feature slots: log-count ratios times those of a hinge-loss model over them."""
    counts = {side: np.bincount(np.concatenate([r for r, g in zip(rows, good, strict=True) if g == side] or [np.empty(0, np.int32)]),
                                minlength=SLOTS) + 1.0 for side in (True, False)}
    ratio = np.log(counts[True] / counts[True].sum()) - np.log(counts[False] / counts[False].sum())
    weights, duals = np.zeros(SLOTS), np.zeros(len(rows))
    values = [ratio[r] / len(r) ** 0.5 for r in rows]
    norms = [float(v @ v) + 1e-12 for v in values]
    rng = np.random.default_rng(1)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            side = 1.0 if good[i] else -1.0
            slack = side * float(weights[rows[i]] @ values[i]) - 1
            new = min(max(duals[i] - slack / norms[i], 0.0), PENALTY)
            if new != duals[i]:
                weights[rows[i]] += (new - duals[i]) * side * values[i]
                duals[i] = new
    return weights * ratio


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve, with both classes weighing the same; smoothed
    targets keep separable data finite."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    weight = np.where(good, 1 / good.sum(), 1 / (~good).sum())
    x = np.stack([margins, np.ones_like(margins)], 1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (weight * (target - p)))
        beta += np.clip(step, -2, 2)
    return float(beta[0]), float(beta[1])


def fit_quality_model(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on ``docs (doc_id, text)`` and ``labels (doc_id, quality)``.

    At most ``training_rows`` labelled rows, picked by a hash of their id, are used; rows
    with a null id or label are not.
    """
    picked = bounded_sample(labels.filter("doc_id is not null and quality is not null").select("doc_id", "quality"), training_rows, "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [text_features((t.as_py() or "").encode()).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(slots, pa.binary()), batch.column(2)], ["doc_id", "slots", "quality"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("doc_id", pa.int64()), ("slots", pa.binary()), ("quality", pa.int64())]))
        table = table.sort_by("doc_id")
        model = fit([np.frombuffer(s.as_py(), np.int32) for s in table["slots"]], table["quality"].to_numpy() > 0)
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "slope": [model.slope], "offset": [model.offset]})

    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(
        F.col("doc_id").cast("long"), "text", F.col("quality").cast("long"))
    row = sample.mapInArrow(features, "doc_id long, slots binary, quality long").repartition(1).mapInArrow(
        learn, "weights binary, slope double, offset double").first()
    return QualityModel(np.frombuffer(bytes(row.weights), np.float32), row.slope, row.offset)


def score_texts(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score`` of every row; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(t.as_py()) for t in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {kind}, score double")


def held_out(doc_id: Column) -> Column:
    """One id in five, by a checksum of its decimal digits, is never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, from a model of the labelled ones not held out."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    model = fit_quality_model(docs, labels.filter(~held_out(F.col("doc_id"))))
    return score_texts(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
