"""The stages work on each other's output, and their decisions take effect."""

import random
from collections import defaultdict

import corpus_pipeline


def prose(rng, n):
    return " ".join(rng.choice(["river", "Stone", "étude", "walks", "under", "seven", "clear", "lamps"]) + str(rng.randint(1, 999)) for _ in range(n))


def test_stages(spark, tmp_path):
    rng = random.Random(6)
    texts = [prose(rng, 300) for _ in range(30)]
    shared = prose(rng, 60)
    # Made up for the test: junk, near copies, a shared passage, and keys.
    special = {100: "too short", 101: None, 102: "", 103: "buy now " * 200, 104: texts[3] + " end", 105: texts[3],
               106: f"{prose(rng, 100)} {shared} {prose(rng, 80)}", 107: f"{prose(rng, 90)} {shared} {prose(rng, 70)}",
               108: prose(rng, 90) + " password=7a6b5c4d3e2f1a0b9c " + prose(rng, 60)}
    rows = [*enumerate(texts), *special.items()]
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    docs, after = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, str(tmp_path))
        assert k == 4 or out.schema.simpleString() == docs.schema.simpleString()
        out.write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        after[name] = {r.doc_id: r for r in docs.collect()} if k < 4 else docs.collect()
    assert set(after["quality"]) == {*range(30), 104, 105, 106, 107, 108}
    assert set(after["near_duplicates"]) == {*range(30), 106, 107, 108}
    passages = after["repeated_passages"]
    assert shared in passages[106].text and shared not in passages[107].text and len(passages[107].text.split()) == 160
    assert passages[107].n_chars == len(passages[107].text)
    assert "password=[secret removed]" in after["secrets"][108].text
    tokens = defaultdict(int)
    for r in after["packing"]:
        tokens[r.doc_id] += r.length
    assert set(tokens) == set(after["near_duplicates"]) and all(r.doc_tokens == tokens[r.doc_id] for r in after["packing"])


def test_run_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
