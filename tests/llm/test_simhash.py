"""SimHash groups agree with brute force over all pairs."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from ledgerlake.llm import simhash


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(codes, bits=4):
    label = dict(codes)
    ids = sorted(codes)
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and (label[a] ^ label[b]).bit_count() <= bits:
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {i: root(i) for i in ids}


def test_documents_match_brute_force(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(120)) for _ in range(25)]
    texts = [None, "", "\n \x0b", "One", "one", "a b c", "É x Y z w", "nbsp word one two three"]
    for t in base:  # exact copies and copies with a changed word
        words = t.split()
        texts += [t, t, *(" ".join(words[:k] + ["changed"] + words[k + 1:]) for k in (5, 60, 119))]
    texts.append("long " * 40_000)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    got = {r.doc_id: (r.fingerprint & (2**64 - 1), r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    codes = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    groups = brute_components(codes)
    assert got == {i: (codes[i], groups[i]) for i in codes}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_hash_is_that_of_spark(spark):
    assert spark.range(1).select(F.xxhash64(F.lit("a b c d"))).first()[0] & (2**64 - 1) == xxhash.xxh64_intdigest(b"a b c d", 42)


def test_every_close_pair_is_connected(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    codes = {int(c) for c in centres}
    for c in centres:
        for flips in range(1, 7):
            codes.add(int(c) ^ sum(1 << int(b) for b in rng.choice(64, flips, replace=False)))
    table = spark.createDataFrame([(int(np.uint64(c).astype(np.int64)),) for c in codes], "fingerprint long")
    for segments in (2, 3):
        parent = {c: c for c in codes}

        def root(c):
            while parent[c] != c:
                c = parent[c]
            return c

        for r in simhash.close_fingerprints(table, segments=segments).collect():
            a, b = r.u & (2**64 - 1), r.v & (2**64 - 1)
            assert (a ^ b).bit_count() <= 4
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        expected = brute_components({c: c for c in codes})
        assert {c: root(c) for c in codes} == expected


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (None, "x y z v w u"), (4, "x y z v w u"), (4, "x y z v w u")], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0
    assert {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()} == {(None, None), (None, 4), (4, 4)}
