"""Passages are cut exactly where a brute-force search over all windows says so."""

import hashlib
import random
import re

import pytest

from ledgerlake.llm import repeated_passages as rp


def brute(rows):
    """Kept words of each (id, text), by looking at every window in corpus order."""
    seen, kept = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for s in range(len(words) - 19):
            window = tuple(words[s:s + 20])
            if window in seen:
                gone.update(range(s, s + 20))
            seen.add(window)
        kept[i] = (len(words), len(gone), [w for k, w in enumerate(words) if k not in gone])
    return kept


def corpus(seed):
    rng = random.Random(seed)

    def make(n):
        return [rng.choice(["the", "of", "é", "cat", "x1", "and"]) + str(rng.choice(["", 1, 2, 3])) for _ in range(n)]

    shared = [make(n) for n in (19, 20, 21, 25, 60, 200)]
    texts = [None, "", " \n", "a " * 19, "a " * 20, "a " * 21, "a " * 300, "word " * 30_000]
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            parts += make(rng.randint(0, 30)) + (rng.choice(shared) if rng.random() < 0.6 else [])
        texts.append(rng.choice([" ", "\n", " \t"]).join(parts))
    near = make(150)
    texts += [" ".join(near[:k] + ["changed"] + near[k + 1:]) for k in (0, 30, 75, 149)] * 2
    rng.shuffle(texts)
    return [(3 * i - 40, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("group_rows", [rp.GROUP_ROWS, 3])
def test_equals_brute_force(spark, tmp_path, monkeypatch, group_rows):
    monkeypatch.setattr(rp, "GROUP_ROWS", group_rows)
    rows = corpus(group_rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = brute(rows)
    for r in rp.documents_without_repeats(spark, str(tmp_path)).collect():
        n, gone, kept = expected.pop(r.doc_id)
        assert (r.n_words, r.n_removed) == (n, gone)
        assert r.kept_sha256 == hashlib.sha256(" ".join(kept).encode()).hexdigest()
    assert not expected


def test_columns_and_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    rows = [(1, f"first\n{passage}  end", "s", 1), (1, f"first\n{passage}  end", "s", 1), (None, passage, None, 2), (2, f"one\n two {passage} three\n\nfour", "r", 3), (5, None, "n", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key string, spans int")
    cut = rp.remove_repeated_passages(docs)
    assert cut.columns == docs.columns
    got = sorted(map(tuple, cut.collect()), key=lambda r: r[3])
    assert got == [(1, "first end", "s", 1), (1, "first end", "s", 1), (None, passage, None, 2), (2, "one\n two three\n\nfour", "r", 3), (5, None, "n", 4)]
    assert rp.remove_repeated_passages(docs.limit(0)).count() == 0
