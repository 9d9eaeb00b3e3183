"""Rule-based quality filter: a short-circuit cascade ordered by rejection per cost.

Every rule is a Spark expression over the text.  A small sample tells how long each
rule takes and how many texts it rejects; the cascade tries the rule with the most
rejections per second first, and later rules see only texts that earlier ones let
through.  The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.columns import read_table

#: Characters between words, and characters that mark menus, tables and mark-up.
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
#: Texts sampled to order the rules: the first ones, so that no more of the table is read.
SAMPLE_ROWS = 500


def words_of(text: Column) -> Column:
    """The words of a text; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+"), lambda w: w != "")


def symbol_count(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long")


def duplicate_line_count(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return F.aggregate(F.array(lines), F.lit(0).cast("long"),
                       lambda _, x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used.

    A plain column may be copied into each place that uses it, even into loops.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_word_count(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""
    def covered(starts: Column) -> Column:
        return F.aggregate(starts, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")), lambda a, i: F.struct(
            (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])

    def repeats(windows: Column) -> Column:
        return F.filter(windows, lambda x, k: (x["h"] == F.get(windows, k - 1)["h"]) | F.coalesce(
            x["h"] == F.get(windows, k + 1)["h"], F.lit(False)))

    def windows(w: Column) -> Column:
        return F.sort_array(F.transform(F.slice(w, 3, F.size(w)), lambda third, i: F.struct(
            F.xxhash64(F.get(w, i), F.get(w, i + 1), third).alias("h"), i.alias("i"))))

    return bound(words, lambda w: bound(windows(w), lambda x: covered(F.sort_array(F.transform(repeats(x), lambda r: r["i"])))))


@dataclass(frozen=True)
class Rule:
    """A named test of a text and its words; true rejects the text."""

    name: str
    rejects: Callable[[Column, Column], Column]


def _share(part: Column, whole: Column, limit: float) -> Column:
    return part > whole * F.lit(limit)


RULES = (
    Rule("too_few_words", lambda text, words: F.size(words) < MIN_WORDS),
    Rule("repeated_windows", lambda text, words: _share(repeated_word_count(words), F.size(words), 0.5)),
    Rule("symbols", lambda text, words: _share(symbol_count(text), F.size(words), 0.1)),
    Rule("shouting", lambda text, words: _share(F.regexp_count(text, F.lit(r"\p{Lu}")), F.length(text), 0.25)),
    Rule("stuttering", lambda text, words: _share(
        F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1))), F.size(words), 0.15)),
)


def order_rules(texts: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES,
                sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules by rejected texts per second, measured on a sample; ties keep the given order."""
    sample = texts.sparkSession.createDataFrame(texts.select(text).head(sample_rows), "text string")
    sample = sample.withColumn("words", words_of(F.col("text"))).persist()
    sample.count()
    gains = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.filter(rule.rejects(F.col("text"), F.col("words"))).count()
        gains[rule.name] = rejected / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(rules, key=lambda r: -gains[r.name])


def passes(rules: list[Rule], text: Column, words: Column) -> Column:
    """False as soon as one rule, tried in order, rejects the text."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(text, words), False).otherwise(verdict)
    return verdict


def keep_good_texts(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text no rule rejects, with their columns unchanged.

    Null and empty texts have no words and are rejected by the minimum length.
    Repeated rows are judged alike; any further columns pass through.
    """
    ordered = order_rules(docs, text, rules)
    return docs.filter(bound(words_of(F.col(text)), lambda words: passes(ordered, F.col(text), words)))


def quality_rule_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept.

    ``base_failed`` marks texts that are too short or mostly repeat themselves; the
    other rules are tried, in their measured order, only on texts that pass it.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    ordered = [r for r in order_rules(docs) if r.name not in ("too_few_words", "repeated_windows")]

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            symbol_count(F.col("text")).alias("n_symbols"), duplicate_line_count(F.col("text")).alias("n_dup_lines"),
            repeated_word_count(words).alias("n_repeat_words"))

    def verdict(words: Column, n: Column) -> Column:
        failed = (n["n_words"] < MIN_WORDS) | (100 * n["n_repeat_words"] > 50 * n["n_words"])
        return F.struct(n.alias("n"), failed.alias("base_failed"),
                        F.when(failed, False).otherwise(passes(ordered, F.col("text"), words)).alias("kept"))

    judged = bound(words_of(F.col("text")), lambda words: bound(counts(words), lambda n: verdict(words, n)))
    return docs.select("doc_id", judged.alias("judged")).select("doc_id", "judged.n.*", "judged.base_failed", "judged.kept")
