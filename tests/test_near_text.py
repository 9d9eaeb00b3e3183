"""The nearest texts equal those of a comparison of all pairs."""

import random

from ledgerlake.operators.near_text import nearest_texts
from ledgerlake.plans import silver
from ledgerlake.plans.sku_repair import sku_repair_suggestions


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def slow_nearest(texts, known):
    out = set()
    for group, text in texts:
        found = {k: distance(text, k) for g, k in known if g == group and abs(len(k) - len(text)) <= 2}
        best = min(found.values(), default=3)
        if best <= 2:
            at = [k for k, d in found.items() if d == best]
            out.add((group, text, best, len(at), min(at)))
    return out


def edited(rng, text, edits):
    for _ in range(edits):
        i = rng.randrange(len(text) + 1)
        text = text[:i] + rng.choice(["", "a", "é", "😀"]) + text[i + rng.randrange(2):]
    return text


def test_made_up_texts(spark):
    rng = random.Random(7)
    known = {(g, "".join(rng.choices("abé😀 ", k=n))) for g in "AC" for n in [1, 2, 3, 4, 5, 8, 12, 30, 31, 32, 33, 34, 35, 36, 60, 90] for _ in range(4)}
    texts = {(rng.choice("AC"), edited(rng, k, rng.randrange(4))) for _, k in sorted(known) for _ in range(3)} | {("A", "x" * 3000), ("B", "a")}
    texts = {t for t in texts if t[1]}
    frame = [spark.createDataFrame(sorted(rows), "g string, t string") for rows in (texts, known)]
    got = {tuple(r) for r in nearest_texts(*frame, "g", "t").collect()}
    assert got == slow_nearest(texts, known)
    assert {d for _, _, d, _, _ in got} == {0, 1, 2}


def test_sku_repair(spark, sf_tiny):
    catalog = {tuple(r) for r in silver.stored(spark, sf_tiny, "products").filter("sku != ''").select("source_client", "sku").collect()}
    sold = [tuple(r) for r in silver.stored(spark, sf_tiny, "transaction_item").filter("sku != ''").select("source_client", "sku").collect()]
    unknown = set(sold) - catalog
    near = {(c, s): rest for c, s, *rest in slow_nearest(unknown, catalog)}
    expected = set()
    for key in unknown:
        best, n, text = near.get(key, (None, 0, None))
        expected.add((*key, sold.count(key), best, n, text if n == 1 else None))
    assert {tuple(r) for r in sku_repair_suggestions(spark, sf_tiny).collect()} == expected
    assert any(r[-1] for r in expected)
