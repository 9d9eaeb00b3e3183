"""Scores equal models kept in plain dictionaries, and tell unseen texts of the domain."""

import math
import random
from collections import Counter

import pytest

from ledgerlake.llm import domain_score as ds


def plain_scores(rows):
    """(id, text, is_target) -> mean target loss minus mean background loss, leaving the text out."""
    def grams(text):
        words = (text or "").split(" ") if text else []
        return Counter(words), Counter([None, *words[:-1]] if words else []), Counter(zip([None, *words], words, strict=False))

    def loss(text, others):
        models = [sum((g[k] for g in others), Counter()) for k in range(3)]
        total, words = sum(models[0].values()), text.split(" ")
        out = 0.0
        for v, w in zip([None, *words], words, strict=False):
            share = (models[0][w] + ds.ADDED) / (total + ds.ADDED * ds.WORDS)
            out -= math.log((models[2][v, w] + ds.BACKOFF * share) / (models[1][v] + ds.BACKOFF))
        return out / len(words)

    counted = [grams(t) for _, t, _ in rows]
    return {i: loss(t, [g for k, g in enumerate(counted) if k != n and rows[k][2]]) - loss(t, [g for k, g in enumerate(counted) if k != n])
            if t else 0.0 for n, (i, t, _) in enumerate(rows)}


def test_equals_dictionaries(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(["a", "b", "c", "dd", "é"]) for _ in range(rng.randint(1, 30))), i % 3 == 0) for i in range(40)]
    rows += [(50, None, True), (51, "", False), (52, "a b", True), (53, "a b", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, is_target boolean").repartition(3)
    got = {r.doc_id: r.score for r in ds.score_texts(docs).collect()}
    assert got == pytest.approx(plain_scores(rows), abs=1e-5)


def test_every_pair_has_its_own_count(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(f"w{rng.randrange(6000)}" for _ in range(300)), i % 2 == 0) for i in range(40)]
    got = {r.doc_id: r.score for r in ds.score_texts(spark.createDataFrame(rows, "doc_id long, text string, is_target boolean")).collect()}
    assert got == pytest.approx(plain_scores(rows), abs=1e-9)


def test_unlabelled_texts_of_the_domain_score_lower(spark):
    rng = random.Random(2)
    topics = [[f"{t}{i}" for i in range(200)] for t in "xy"]
    rows = [(i, " ".join(rng.choice(topics[i % 2]) for _ in range(200))) for i in range(200)] + [(None, "x1"), (7, "again"), (9, "z " * 90_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, is_target int")
    marked = ds.mark_target(docs, spark.createDataFrame([(i,) for i in range(0, 100, 2)] + [(None,), (0,)], "doc_id long"))
    scores = ds.score_texts(marked).collect()
    assert len(scores) == len(rows)
    unseen = {r.doc_id: r.score for r in scores if r.doc_id and 100 <= r.doc_id < 200}
    assert max(s for i, s in unseen.items() if i % 2 == 0) < min(s for i, s in unseen.items() if i % 2)
    empty = marked.limit(0)
    assert ds.score_texts(empty).count() == 0
