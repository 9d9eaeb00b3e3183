"""MinHash components agree with brute force over all pairs of shingle sets."""

import random
import re

import pytest

from ledgerlake.llm import minhash
from ledgerlake.llm.stars import star_components


def slow_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def slow_components(sets, percent=85):
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b]:
                both = len(sets[a] & sets[b])
                if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    x, y = root(a), root(b)
                    parent[max(x, y)] = min(x, y)
    return {i: root(i) for i in sets}


def check(spark, texts):
    docs = spark.createDataFrame([(i, "x", t) for i, t in enumerate(texts)], "doc_id long, node string, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicate_components(docs).collect()}
    sets = {i: slow_set(t) for i, t in enumerate(texts)}
    groups = slow_components(sets)
    assert got == {i: (len(sets[i]), groups[i]) for i in sets}


def changed(rng, words, n):
    words = list(words)
    for i in rng.sample(range(len(words)), n):
        words[i] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def test_documents_match_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\x0b", "one", "ONE", "one two", "two one", "a b c d e", "a b c d e f", "É x", "é x", "same " * 50]
    for length in (40, 90, 300):
        for _ in range(12):
            words = [rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(length)]
            texts += [" ".join(words), " ".join(words).upper()]
            texts += [changed(rng, words, n) for n in (1, 1, 2, 3, 5, 8)]
    texts.append("long story " * 40_000)
    rng.shuffle(texts)
    check(spark, texts)


@pytest.mark.parametrize("block", [minhash.BLOCK_SHINGLES, 2000])
def test_copies_that_only_their_original_links(spark, monkeypatch, block):
    """Each copy overlaps the original by over 85 percent, but hardly another copy."""
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", block)
    rng = random.Random(5)
    words = [f"w{rng.randrange(10**6)}" for _ in range(80)]
    texts = [changed(rng, words, 1) for _ in range(150)]
    texts.insert(97, " ".join(words))
    check(spark, texts)


def test_odd_rows(spark):
    long = "a b c d e f g h i j k l m n"
    rows = [(None, long), (None, None), (4, long), (4, long), (7, long), (9, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert minhash.near_duplicate_components(docs.limit(0)).count() == 0
    got = sorted(map(tuple, minhash.near_duplicate_components(docs).collect()), key=repr)
    assert got == sorted([(None, 10, 4), (None, 0, None), (4, 10, 4), (4, 10, 4), (7, 10, 4), (9, 1, 9)], key=repr)


def test_chains_and_rings_become_one_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 103), (103, 101), (101, 100), (7, 7), (None, 3)]
    got = {r.node: r.component for r in star_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {101: 100, 103: 100}
