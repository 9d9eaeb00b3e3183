"""The classifier tells held-out good documents from bad ones."""

import os
import zlib

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm import quality_classifier as qc


def test_held_out_accuracy(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = qc.document_quality_scores(spark, base)
    rows = scores.join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").filter("held_out").collect()
    good = [r.score for r in rows if r.quality == 1]
    bad = [r.score for r in rows if r.quality == 0]
    assert len(bad) > 20
    assert np.mean([s >= 0.3 for s in good]) > 0.98 and np.mean([s < 0.3 for s in bad]) > 0.9


def test_odd_texts_and_labels(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "a" * 300_000, 0), (3, "é", 0), (None, "x y z", 0)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    model = qc.fit_quality_model(docs, labels)
    rows = qc.score_texts(docs, model).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
    assert qc.score_texts(docs.limit(0), model).count() == 0
    assert 0 < qc.fit_quality_model(docs, labels.limit(0)).score("any") < 1


def test_features_are_distinct():
    slots = qc.text_features(b"the cat the cat the cat")
    assert len(slots) == len(set(slots.tolist()))
    assert set(qc.text_features(b"the cat the cat")) == set(slots)


def test_held_out_is_a_checksum_of_the_digits(spark):
    got = {r.id: r.h for r in spark.range(50).select("id", qc.held_out(F.col("id")).alias("h")).collect()}
    assert got == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(50)}
