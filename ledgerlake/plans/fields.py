"""Which fields transaction records carry, to notice when deliveries change."""

from __future__ import annotations

import contextlib
import json
import re
from collections import Counter
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans import bronze

_PROFILE = "feed string, path string, records long, occurrences long, empty long, first_file string, last_file string"


def xml_paths(element: ElementTree.Element, above: str = "") -> Iterator[tuple[str, bool]]:
    """Every element and attribute below ``element``, and whether it is without content."""
    for name, value in element.attrib.items():
        yield f"{above}@{name}", not value.strip()
    for child in element:
        yield above + child.tag, not len(child) and not (child.text or "").strip()
        yield from xml_paths(child, f"{above}{child.tag}/")


def read_xml(text: str) -> ElementTree.Element | None:
    """The record's root element; a bare ampersand is text, and None stands for what can't be read."""
    for attempt in (text, re.sub(r"&(?!(#[0-9]+|#x[0-9A-Fa-f]+|amp|lt|gt|quot|apos);)", "&amp;", text)):
        with contextlib.suppress(ElementTree.ParseError):
            return ElementTree.fromstring(attempt)
    return None


def json_paths(value: object, above: str = "") -> Iterator[tuple[str, bool]]:
    """Every key and array element within ``value``, and whether it is without content."""
    inner = [(f"{above}.{k}" if above else k, v) for k, v in value.items()] if isinstance(value, dict) else [
        (f"{above}[]", v) for v in value] if isinstance(value, list) else []
    for path, v in inner:
        yield path, v is None or v in ([], {}) or isinstance(v, str) and not v.strip()
        yield from json_paths(v, path)


def document_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field of the XML and JSON records: how often it occurs, how often without
    content, and the first and last file that carries it.  A record that no XML parser
    reads counts as one field ``(unreadable)``.

    Each task counts its own records, so only one row per task and field is shuffled.
    """
    records = bronze.xml_records(spark, base_dir).select(F.lit("xml").alias("feed"), F.col("start_file").alias("file"), F.col("transaction_xml").alias("record")).unionByName(
        bronze.json_records(spark, base_dir).select(F.lit("json").alias("feed"), F.col("file_name").alias("file"), F.to_json("transaction_json").alias("record")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, str], list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["feed"] == "json":
                    found = list(json_paths(json.loads(row["record"])))
                else:
                    root = read_xml(row["record"])
                    found = [("(unreadable)", False)] if root is None else list(xml_paths(root))
                empty = Counter(path for path, blank in found if blank)
                for path, n in Counter(path for path, _ in found).items():
                    t = totals.setdefault((row["feed"], path), [0, 0, 0, row["file"], row["file"]])
                    t[:] = t[0] + 1, t[1] + n, t[2] + empty[path], min(t[3], row["file"]), max(t[4], row["file"])
        if totals:
            columns = zip(*((*k, *t) for k, t in totals.items()), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in _PROFILE.split(", ")])

    return records.mapInArrow(count, _PROFILE).groupBy("feed", "path").agg(
        *(F.sum(c).alias(c) for c in ("records", "occurrences", "empty")), F.min("first_file").alias("first_file"), F.max("last_file").alias("last_file"))
