"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint takes the majority bit over the hashes of a text's word shingles.  To
find fingerprints a few bits apart, each is cut into segments; two close fingerprints
nearly agree in at least one of them.  Every fingerprint is filed under all values that
arise from a segment by setting a few more of its bits, so two segments meet at their
bitwise union.  Entries that meet are compared over all 64 bits.

A bucket returns links that span its groups, not all pairs: entries already linked are
not compared again, so a large group of close copies costs about one link each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.columns import read_table
from ledgerlake.operators.graph import component_labels
from ledgerlake.session import shared_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Segments a fingerprint is cut into.  Fewer, longer segments mean more entries a
#: fingerprint and smaller buckets; 2 suits more than a billion distinct fingerprints.
SEGMENTS = 3


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, 0 without words; A to Z count as lower case."""
    words = (text or "").encode().lower().split()  # of bytes: both know ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[shingle_words - 1:].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends, strict=False)], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 14):
        block = hashes[part:part + (1 << 14)]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (a signed long with the 64 bits) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _segments(n: int) -> list[tuple[int, int]]:
    """First bit and width of each segment."""
    cuts = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def _entries(batches: Iterator[pa.RecordBatch], max_bits: int, segments: int) -> Iterator[pa.RecordBatch]:
    """File each fingerprint under every value within the segment's share of the distance."""
    flips = max_bits // segments
    for batch in batches:
        codes = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for s, (first, width) in enumerate(_segments(segments)):
            value = (codes >> np.uint64(first)) & np.uint64((1 << width) - 1)
            for k in range(flips + 1):
                for bits in combinations(range(width), k):
                    mask = np.uint64(sum(1 << b for b in bits))
                    free = (value & mask) == 0
                    key = ((value[free] | mask) * np.uint64(segments) + np.uint64(s)).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(codes[free].view(np.int64))], ["key", "code"])


def spanning_links(codes: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links between distinct codes at most ``max_bits`` apart that connect all such codes."""
    links, rest = [], codes
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            code = queue.pop()
            near = np.bitwise_count(rest ^ code) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                links.append((np.full(len(found), code), found))
                queue.extend(found)
    return links


def _link_buckets(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Link the codes of each bucket; rows come sorted by key, and a bucket may span batches."""
    def linked(keys: np.ndarray, codes: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        pairs = starts[sizes == 2]
        near = pairs[np.bitwise_count(codes[pairs] ^ codes[pairs + 1]) <= max_bits]
        links = [(codes[near], codes[near + 1])]
        for a, n in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
            links += spanning_links(codes[a:a + n], max_bits)
        u, v = (np.concatenate(side).view(np.int64) for side in zip(*links, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])

    held: list[tuple[np.ndarray, np.ndarray]] = []  # the bucket that may go on in the next batch
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        codes = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
        if not len(keys):
            continue
        if held and keys[-1] == held[0][0][0]:
            held.append((keys, codes))
            continue
        cut = int(np.searchsorted(keys, keys[-1]))
        parts = [*held, (keys[:cut], codes[:cut])]
        held = [(keys[cut:], codes[cut:])]
        keys, codes = (np.concatenate(x) for x in zip(*parts, strict=True))
        if len(keys):
            yield from linked(keys, codes)
    if held:
        yield from linked(*(np.concatenate(x) for x in zip(*held, strict=True)))


def close_fingerprints(codes: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Links ``u, v`` that connect all distinct fingerprints at most ``max_bits`` bits apart."""
    entries = codes.select("fingerprint").distinct().mapInArrow(
        lambda it: _entries(it, max_bits, segments), "key long, code long")
    return entries.repartition("key").sortWithinPartitions("key").mapInArrow(
        lambda it: _link_buckets(it, max_bits), "u long, v long")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over fingerprints at most
    ``max_bits`` bits apart.  Null, empty and blank texts have fingerprint 0 and are
    linked like any other.  Repeated rows each get their row.  A null id never names a
    group unless no member has an id.
    """
    shared_dir(docs.sparkSession)
    codes = fingerprints(docs, doc_id, text, shingle_words).checkpoint()
    least = codes.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    labels = component_labels(close_fingerprints(codes, max_bits))
    grouped = least.join(labels, least["fingerprint"] == labels["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    named = grouped.join(grouped.groupBy("component").agg(F.min("least").alias("component_id")), "component")
    return codes.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Columns stay as they are.  Rows that repeat an id are the same document and stay
    together; so do rows without an id, if one of them has no near duplicate with one.
    """
    groups = near_duplicate_groups(docs, doc_id, text, **options)
    first = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_first")).distinct()
    return docs.join(first, docs[doc_id].eqNullSafe(first["_first"]), "left_semi")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint (hex) and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
