"""Personal data in texts: fixed formats, and more found through their contexts.

E-mail addresses, IP addresses, card numbers and phone numbers in known formats are the
seeds.  The words before a seed form a lexical pattern.  Patterns and the values they
introduce make a graph: a pattern scores by the share of its values known to be of one
kind, and values take over the score of their best pattern, in a few rounds.  Patterns
that keep a high score mark the other identifiers they introduce, such as a phone
number without a country code after "call me on".
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.columns import read_table
from ledgerlake.session import shared_dir

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:(\.[0-9]+)(\.[0-9]+)(\.[0-9]+))?")  # a run that fails is passed over at once
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Words with four digits or more may be identifiers in a format of their own.
CANDIDATE = re.compile(r"[A-Za-z0-9](?:[^\s,;:]*[A-Za-z0-9])?")
NOT_DIGIT = re.compile(r"[^0-9]+")
DIGIT = re.compile(r"[0-9]")

CONTEXT_WORDS = 2
CONTEXT_CHARS = 80
#: A pattern needs so many different known values, and this share of all its values.
MIN_KNOWN_VALUES = 5
MIN_CONFIDENCE = 0.8
ROUNDS = 3

_MENTIONS = "array<struct<kind:int,start:int,end:int,value:string,pattern:string>>"


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with the longest local part before it that no earlier address has used."""
    at, used = text.find("@"), 0
    while at >= 0:
        start = at
        while start > used and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            used = found.end()
            yield start, used
        at = text.find("@", max(at + 1, used))


def known_formats(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of everything in a known format, sorted; kinds count from 0."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if m.group(1) and all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in m.group().split(".")):
                spans.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            digits = NOT_DIGIT.sub("", m.group())
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((m.start(), 2, m.end()))
        for m in PHONE.finditer(text):
            if 10 <= len(NOT_DIGIT.sub("", m.group())) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def mentions(text: str) -> list[dict]:
    """Spans in known formats, and other words that may be identifiers (kind -1), with their patterns."""
    spans = known_formats(text)
    found = [(a, b, kind) for a, kind, b in spans]
    if DIGIT.search(text):
        taken = iter(spans)
        busy = next(taken, None)
        for m in CANDIDATE.finditer(text):
            while busy and busy[2] <= m.start():
                busy = next(taken, None)
            if len(NOT_DIGIT.sub("", m.group())) >= 4 and not (busy and busy[0] < m.end()):
                found.append((m.start(), m.end(), -1))
    out = []
    for a, b, kind in found:
        before = text[max(0, a - CONTEXT_CHARS):a].lower().split()[-CONTEXT_WORDS:]
        out.append({"kind": kind, "start": a, "end": b, "value": text[a:b], "pattern": DIGIT.sub("0", " ".join(before))})
    return out


def confident_patterns(mentioned: DataFrame) -> DataFrame:
    """``pattern, kind`` of the patterns that reliably introduce one kind of personal data.

    ``mentioned``: columns ``kind, value, pattern``; copies of a text count once.  All
    steps are combinable aggregates and joins to one row per pattern or value.  Those rows
    are checkpointed first: Spark can then split a frequent pattern's side of the join.
    """
    pairs = mentioned.filter(F.col("pattern") != "").select("pattern", "value", "kind").distinct()
    sizes = pairs.groupBy("pattern").agg(F.count_distinct("value").alias("values")).filter(F.col("values") >= MIN_KNOWN_VALUES).checkpoint()
    pairs = pairs.join(sizes, "pattern").checkpoint()
    known = pairs.filter("kind >= 0").select("value", F.col("kind").alias("as_kind"), F.lit(1.0).alias("belief")).distinct().checkpoint()
    scored = None
    for _ in range(ROUNDS):
        scored = pairs.select("pattern", "value", "values").distinct().join(known, "value").groupBy("pattern", "as_kind").agg(
            (F.sum("belief") / F.first("values")).alias("confidence"), F.count("*").alias("known")).filter(
            (F.col("known") >= MIN_KNOWN_VALUES) & (F.col("confidence") >= MIN_CONFIDENCE)).checkpoint()
        learnt = pairs.join(scored, "pattern").select("value", "as_kind", F.col("confidence").alias("belief"))
        known = known.unionByName(learnt).groupBy("value", "as_kind").agg(F.max("belief").alias("belief")).checkpoint()
    return scored.groupBy("pattern").agg(F.max_by("as_kind", F.struct("confidence", -F.col("as_kind"))).alias("found_kind")).checkpoint()


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, known, spans`` of every row: arrays of ``start, kind, end``, sorted.

    ``known`` holds the known formats; ``spans`` adds what confident patterns introduce.
    Offsets count code points, ends are exclusive, and kinds index ``KINDS``.  Null texts
    hold nothing; repeated rows each get their row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("pattern", pa.string())]))
        for batch in batches:
            found = pa.array([mentions(t.as_py() or "") for t in batch.column(1)], kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "mentions"])

    shared_dir(docs.sparkSession)
    kind = docs.schema[doc_id].dataType.simpleString()
    found = docs.select(doc_id, text).mapInArrow(run, f"doc_id {kind}, mentions {_MENTIONS}").withColumn(
        "row", F.monotonically_increasing_id()).checkpoint()
    each = found.select("row", F.inline("mentions"))
    added = each.filter("kind < 0").join(confident_patterns(each), "pattern").groupBy("row").agg(
        F.collect_list(F.struct("start", F.col("found_kind").alias("kind"), "end")).alias("added"))
    known = F.transform(F.filter("mentions", lambda m: m["kind"] >= 0), lambda m: F.struct(m["start"], m["kind"], m["end"]))
    return found.join(added, "row", "left").select("doc_id", known.alias("known"), F.sort_array(
        F.when(F.col("added").isNull(), known).otherwise(F.concat(known, "added"))).alias("spans"))


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, digest and positions of personal data in every document."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select("doc_id", *map(count, range(4)), F.sha2(_written(F.col("known")), 256).alias("base_sha256"),
                        _written(F.col("spans")).alias("spans"))
