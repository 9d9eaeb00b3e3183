"""Near-duplicate documents by MinHash signatures, banding and exact verification.

A document's signature holds the minimum of many universal hash functions over its word
shingles; two documents agree in a minimum as often as their shingle sets overlap.
Minima are cut into bands, and documents that share a whole band may be near duplicates.

Sharing a band ties documents into neighbourhoods, which contain every group of near
duplicates whole.  The shingle sets of a neighbourhood meet in one task, or, if it is
large, in one task for every two of its blocks.  There one bit per minimum rejects most
chance meetings, and the full sets decide the rest.  A task returns links that span its
groups, never all pairs, so a million close copies cost about one link each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.columns import read_table
from ledgerlake.llm.stars import star_components
from ledgerlake.llm.words import Words, hash_words, mix
from ledgerlake.session import shared_dir

SHINGLE_WORDS = 5
#: Least overlap of linked documents: shared shingles in percent of all shingles of both.
PERCENT = 85
#: Two documents that overlap by 85 % miss each other in all bands once in four million times.
BANDS, BAND_ROWS = 48, 8
MINIMA = BANDS * BAND_ROWS
BIT_WORDS = -(-MINIMA // 64)
#: Shingles of a neighbourhood that are held in one block.
BLOCK_SHINGLES = 1 << 20
#: Standard deviations by which a signature may underrate an overlap.
MARGIN = 6

#: Columns that name the sets which one task compares.
GROUP = ("component", "block", "other")

_PAIRS = np.random.default_rng(11).integers(1, 1 << 63, (2, MINIMA), dtype=np.uint64)
_FACTORS, _SHIFTS = _PAIRS[0] * np.uint64(2) + np.uint64(1), _PAIRS[1]
_PLACES = np.random.default_rng(12).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _combine(columns: list[np.ndarray]) -> np.ndarray:
    """One hash for each row of some columns of hashes; order matters."""
    total = np.full(len(columns[0]), len(columns), np.uint64)
    for place, column in zip(_PLACES, columns, strict=False):
        total = total + mix(column + place) * place
    return mix(total)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, end to end, and where each text's begin.

    A text of fewer than ``size`` words has its whole sequence as one shingle, a text
    without words has none.
    """
    n, hashes = np.diff(words.bounds), words.hashes
    owner = words.owner()
    starts = max(0, len(hashes) - size + 1)
    full = _combine([hashes[i:i + starts] for i in range(size)]) if starts else np.empty(0, np.uint64)
    whole = np.flatnonzero(owner[:starts] == owner[size - 1:]) if starts else np.empty(0, int)
    sets, texts = [full[whole]], [owner[whole]]
    for length in range(1, size):
        short = np.flatnonzero(n == length)
        first = words.bounds[short]
        sets.append(_combine([hashes[first + i] for i in range(length)]))
        texts.append(short)
    values, texts = np.concatenate(sets), np.concatenate(texts)
    order = np.lexsort((values, texts))
    values, texts = values[order], texts[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (texts[1:] != texts[:-1])
    return values[new], np.searchsorted(texts[new], np.arange(len(n) + 1))


def minima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The least value of every hash function over each set; one row a function.  No set is empty."""
    out = np.empty((MINIMA, len(starts)), np.uint64)
    hashed = np.empty_like(values)
    for i in range(MINIMA):
        np.multiply(values, _FACTORS[i], out=hashed)
        hashed += _SHIFTS[i]
        out[i] = np.minimum.reduceat(hashed, starts)
    return out


def signatures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, same, bits, bands`` of every row.

    Equal shingle sets have equal ``same``.  ``bits`` holds a bit for each minimum,
    ``bands`` a hash for each band; both are null for texts without words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hash_words(batch.column(1), lower=True):
                values, bounds = shingle_sets(words, shingle_words)
                n = np.diff(bounds)
                some = n > 0
                same = np.zeros(len(n), np.uint64)
                columns = [np.zeros((len(n), BIT_WORDS), np.int64), np.zeros((len(n), BANDS), np.int64)]
                if some.any():
                    least = minima(values, bounds[:-1][some])
                    same[some] = mix(np.add.reduceat(mix(values), bounds[:-1][some]) + n[some].astype(np.uint64))
                    bits = np.zeros((some.sum(), 64 * BIT_WORDS), np.uint8)
                    bits[:, :MINIMA] = (mix(least) & np.uint64(1)).T
                    columns[0][some] = np.packbits(bits, axis=1).view(np.int64)
                    bands = [_combine([*least[i * BAND_ROWS:(i + 1) * BAND_ROWS], np.full(some.sum(), i, np.uint64)]) for i in range(BANDS)]
                    columns[1][some] = np.array(bands).T.view(np.int64)
                lists = [pa.FixedSizeListArray.from_arrays(pa.array(c.ravel()), c.shape[1]).cast(pa.list_(pa.int64())) for c in columns]
                lists = [pc.if_else(pa.array(some), x, pa.scalar(None, x.type)) for x in lists]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.first, len(n)), pa.array(n), pa.array(same.view(np.int64)), *lists],
                                                 ["doc_id", "n_shingles", "same", "bits", "bands"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {kind}, n_shingles long, same long, bits array<long>, bands array<long>")


def _full_sets(docs: DataFrame, doc_id: str, text: str, shingle_words: int) -> DataFrame:
    """``node, shingles``: the shingle set of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hash_words(batch.column(1), lower=True):
                values, bounds = shingle_sets(words, shingle_words)
                sets = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.first, len(sets)), sets], ["node", "shingles"])

    return docs.select(doc_id, text).mapInArrow(run, f"node {docs.schema[doc_id].dataType.simpleString()}, shingles array<long>")


def spanning_pairs(bits: np.ndarray, values: np.ndarray, starts: np.ndarray, percent: int) -> tuple[list[int], list[int]]:
    """Pairs of sets that overlap by ``percent`` or more and connect all such sets.

    ``bits``: a row for each set; ``values``: the sets' elements end to end.
    """
    share = (1 + percent / 100) / 2  # bits that agree: all shared minima, and half of the others by chance
    apart = int(MINIMA * (1 - share) + MARGIN * (MINIMA * share * (1 - share)) ** 0.5)
    known, numbers = np.unique(values, return_inverse=True)
    size = np.diff(starts)
    inside = np.zeros(len(known), bool)
    left, right, rest = [], [], np.arange(len(size))
    while len(rest) > 1:
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            close = (np.bitwise_count(bits[rest] ^ bits[at]).sum(axis=1) <= apart) & (
                100 * np.minimum(size[rest], size[at]) >= percent * np.maximum(size[rest], size[at]))
            near = rest[close]
            if not len(near):
                continue
            own = numbers[starts[at]:starts[at + 1]]
            inside[own] = True
            first = np.cumsum(size[near]) - size[near]
            where = np.arange(size[near].sum()) + np.repeat(starts[near] - first, size[near])
            shared = np.add.reduceat(inside[numbers[where]], first, dtype=np.int64)
            inside[own] = False
            found = 100 * shared >= percent * (size[near] + size[at] - shared)
            close[close] = found
            left += [at] * int(found.sum())
            right += near[found].tolist()
            queue += near[found].tolist()
            rest = rest[~close]
    return left, right


def _link_groups(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each group; rows come sorted by group, and a group may span batches."""
    def linked(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        nodes, bits, sets = (table[c].combine_chunks() for c in ("node", "bits", "shingles"))
        bits = bits.flatten().to_numpy().view(np.uint64).reshape(-1, BIT_WORDS)
        values, bounds = sets.flatten().to_numpy(), np.r_[0, np.cumsum(pc.list_value_length(sets).to_numpy())]
        ends: tuple[list[int], list[int]] = ([], [])
        changes = np.flatnonzero(np.any([table[c].to_numpy()[1:] != table[c].to_numpy()[:-1] for c in GROUP], axis=0)) + 1
        for a, b in zip(np.r_[0, changes], np.r_[changes, len(table)], strict=True):
            pairs = spanning_pairs(bits[a:b], values[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a], percent)
            for end, found in zip(ends, pairs, strict=True):
                end += [int(a) + i for i in found]
        return pa.RecordBatch.from_arrays([nodes.take(pa.array(end, pa.int64())) for end in ends], ["u", "v"])

    held: list[pa.RecordBatch] = []  # the group that may go on in the next batch
    for batch in batches:
        if not len(batch):
            continue
        same = np.all([batch[c].to_numpy(zero_copy_only=False) == batch[c][-1].as_py() for c in GROUP], axis=0)
        cut = len(batch) - int(same[::-1].argmin()) if not same.all() else 0
        if held and any(held[0][c][0] != batch[c][-1] for c in GROUP):
            yield linked(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        elif cut:
            yield linked(pa.Table.from_batches([batch.slice(0, cut)]))
        held.append(batch.slice(cut))
    if held:
        yield linked(pa.Table.from_batches(held))


def neighbourhoods(nodes: DataFrame) -> DataFrame:
    """``node, component`` for every node that shares a band, directly or through others, with another."""
    entries = nodes.select(F.explode("bands").alias("band"), F.col("node").alias("u"))
    shared = entries.groupBy("band").agg(F.min("u").alias("v"), F.max("u").alias("last")).filter("v != last").select("band", "v")
    labels = star_components(entries.join(shared, "band").select("u", "v"))
    return labels.unionByName(labels.select(F.col("component").alias("node"), "component").distinct())


def similar_nodes(nodes: DataFrame, near: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``u, v``: links that connect all nodes whose sets overlap by ``percent`` or more.

    ``near``: the :func:`neighbourhoods` of the nodes; ``sets``: ``node, shingles`` of at
    least the nodes there.  A neighbourhood of several blocks is judged by pairs of blocks.
    """
    placed = near.join(nodes.select("node", "n_shingles", "bits"), "node")
    blocks = placed.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block")))
    visits = placed.join(blocks, "component").withColumn("block", mine).withColumn("other", F.explode(others)).select(
        "node", "bits", "component", F.least("block", "other").alias("block"), F.greatest("block", "other").alias("other"))
    return visits.join(sets, "node").repartition(*GROUP).sortWithinPartitions(*GROUP).mapInArrow(
        lambda batches: _link_groups(batches, percent), f"u {nodes.schema['node'].dataType.simpleString()}, v {nodes.schema['node'].dataType.simpleString()}")


def near_duplicate_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                              shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``; other columns don't matter.

    ``component_id`` is the smallest id that can be reached over documents whose distinct
    shingles overlap by ``percent`` or more; A to Z count as lower case.  Null, empty and
    blank texts have no shingles and stand alone.  Repeated rows each get their row.  Rows
    without an id link nothing; their component is the one of equal texts, if any.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    rows = signatures(docs, doc_id, text, shingle_words).checkpoint()
    known = rows.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = known.groupBy("same", "n_shingles", "bits", "bands").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")).checkpoint()
    near = neighbourhoods(nodes).checkpoint()
    sets = _full_sets(docs.join(near.select("node"), docs[doc_id] == near["node"], "left_semi"), doc_id, text, shingle_words)
    components = star_components(similar_nodes(nodes, near, sets, percent))
    # Only copies and linked documents have another component than their own.
    named = nodes.join(components, "node", "left").filter("copies > 1 OR component IS NOT NULL").select("same", F.coalesce("component", "node").alias("component"))
    return rows.join(named, "same", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of the shingle set and near-duplicate group of every document; the first of each group is kept."""
    return near_duplicate_components(read_table(spark, base_dir, "documents")).select(
        "*", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
