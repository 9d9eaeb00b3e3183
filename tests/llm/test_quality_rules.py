"""The native counts and the cascade agree with a plain-Python reading of each text."""

import re

from pyspark.sql import functions as F

from ledgerlake.llm import quality_rules as q

PROSE = " ".join(f"word{i}" for i in range(60))
# Made up for the test: menus, shouting, stuttering, repeated lines, odd separators.
TEXTS = [None, "", " \n\t ", PROSE, PROSE + "\n" + PROSE, "a b a b a b a b", "x\n x\nx\n\n\nx ", "a b\x0bc\r\nd",
         " | ".join(PROSE.split()), PROSE.upper(), " ".join(w + " " + w for w in PROSE.split()), "one two", "a b c d a b c",
         "ab " * 3000, "é" * 5000, "<b>#*$%&|</b>"]


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in (i, i + 1, i + 2)} if len(words) < 1000 else set(range(len(words)))
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def test_counts_and_verdict(spark, tmp_path):
    rows = list(enumerate(TEXTS))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in q.quality_rule_report(spark, str(tmp_path)).collect()}
    for i, text in rows:
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(text), text
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert [i for i, r in sorted(got.items()) if r.kept] == [3]


def test_filter_keeps_columns_and_ignores_rule_order(spark):
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(TEXTS)], "doc_id long, text string, words string")
    kept = q.keep_good_texts(docs)
    assert kept.columns == docs.columns
    assert [tuple(r) for r in kept.collect()] == [(3, PROSE, "w")]
    words = q.words_of(F.col("text"))
    assert docs.filter(q.passes(list(reversed(q.RULES)), F.col("text"), words)).count() == 1
    assert q.keep_good_texts(docs.limit(0)).count() == 0
