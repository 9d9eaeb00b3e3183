"""Cross-entropy difference: how much better a target model predicts a text than a background model.

Two bigram models, one of chosen target texts and one of the whole corpus, share a
vocabulary and the same smoothing.  Each word of a text has a loss under both; the mean
difference is the text's score, lower for texts like the target.  A text's own counts are
taken out before it is scored, so target texts gain nothing from having been counted.

Counts cover every text, and every word and pair of words has a count of its own, however
many there are.  Tasks deal their texts out to blocks and add up the n-grams of each.  The
counts of all blocks meet by ranges of the n-grams' hashes; each range answers every block
with the sums for the n-grams that the block holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.columns import read_table
from ledgerlake.llm.words import hash_words, mix

#: Words that smoothing takes to exist.
WORDS = 1 << 18
#: A block is full when it has so many words.
BLOCK_WORDS = 1 << 22
#: Added to every word count, and the weight of word frequencies within pair frequencies.
ADDED, BACKOFF = 0.1, 4.0

_START = np.uint64(0x5851F42D4C957F2D)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte of their places."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data[8:], 8 * int.from_bytes(data[:8], "little"), "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").ravel()


def _pack_sorted(hashes: np.ndarray) -> bytes:
    return _packed(np.diff(hashes, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data), dtype=np.uint64)


class Block:
    """The distinct words and pairs of some texts, and where each text has them."""

    def __init__(self, vocabulary: np.ndarray, order: np.ndarray, sizes: np.ndarray) -> None:
        self.vocabulary, self.word, self.sizes = vocabulary, order, sizes
        self.text = np.repeat(np.arange(len(sizes)), sizes)
        self.first = np.r_[0, order[:-1]][:len(order)]
        self.first[(np.cumsum(sizes) - sizes)[sizes > 0]] = np.searchsorted(vocabulary, _START)
        self.pairs, self.pair = np.unique(mix(vocabulary[self.first] * _STEP + vocabulary[order]), return_inverse=True)

    def counts(self, target: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Of words, as a word and as the first of a pair, and of pairs: each in all texts and in target texts."""
        wanted = target[self.text]
        return ([np.bincount(x, minlength=len(self.vocabulary)) for at in (self.word, self.first) for x in (at, at[wanted])],
                [np.bincount(x, minlength=len(self.pairs)) for x in (self.pair, self.pair[wanted])])

    def own(self, at: np.ndarray) -> np.ndarray:
        """How often the text of each word has the n-gram ``at`` that place."""
        _, same, times = np.unique(self.text * (len(self.pairs) + len(self.vocabulary)) + at, return_inverse=True, return_counts=True)
        return times[same]


def _count_blocks(parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block, a row with its texts and one row of n-gram counts for each range of hashes."""
    edges = np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)
    block, held, words = TaskContext.get().partitionId() << 32, [], 0

    def rows() -> Iterator[pa.RecordBatch]:
        texts = pa.Table.from_batches([t for t, _, _ in held]).combine_chunks()
        sizes, target = np.concatenate([s for _, s, _ in held]), texts.column(1).to_numpy().astype(bool)
        vocabulary, order = np.unique(np.concatenate([np.array([_START]), *(h for _, _, h in held)]), return_inverse=True)
        found = Block(vocabulary, order[1:], sizes)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, texts.schema) as stream:
            stream.write_table(texts)
        frequent = np.argsort(-np.bincount(found.word, minlength=len(vocabulary)), kind="stable")  # small numbers for them pack better
        rank = np.empty_like(frequent)
        rank[frequent] = np.arange(len(frequent))
        yield _row(block % parts, block, True, [sink.getvalue().to_pybytes(), _packed(sizes), _packed(frequent), _packed(rank[found.word])])
        total = _packed(np.array([sizes.sum(), sizes[target].sum()]))
        cuts = [np.r_[0, np.searchsorted(hashes, edges), len(hashes)] for hashes in (vocabulary, found.pairs)]
        counts = found.counts(target)
        for part in range(parts):
            data = [total]
            for hashes, cut, each in zip((vocabulary, found.pairs), cuts, counts, strict=True):
                span = slice(cut[part], cut[part + 1])
                data += [_pack_sorted(hashes[span]), _packed(np.concatenate([c[span] for c in each]))]
            yield _row(part, block, False, data)

    for batch in batches:
        for found in hash_words(batch.column(1)):
            sizes = np.diff(found.bounds)
            held.append((batch.select([0, 2]).slice(found.first, len(sizes)), sizes, found.hashes))
            words += len(found.hashes)
            if words >= BLOCK_WORDS:
                yield from rows()
                block, held, words = block + 1, [], 0
    if held:
        yield from rows()


def _row(part: int, block: int, is_text: bool, data: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([block], pa.int64()), pa.array([is_text]), pa.array([data], pa.list_(pa.binary()))],
                                      ["part", "block", "is_text", "data"])


def _add_up(table: pa.Table) -> pa.Table:
    """Answer each block with its words and the sums over all blocks, for the n-grams of one range that it holds."""
    rows = table.to_pylist()
    out = [_row(-1, r["block"], True, r["data"]) for r in rows if r["is_text"]]
    rows = [r for r in rows if not r["is_text"]]
    answers = [[_packed(np.sum([_unpacked(r["data"][0]) for r in rows], axis=0))] for r in rows[:1]] * len(rows)
    for at, kinds in ((1, 4), (3, 2)):
        hashes = [_unpack_sorted(r["data"][at]) for r in rows]
        counts = [_unpacked(r["data"][at + 1]).reshape(kinds, -1) for r in rows]
        if not rows:
            break
        distinct, same = np.unique(np.concatenate(hashes), return_inverse=True)
        sums = np.stack([np.bincount(same, np.concatenate([c[k] for c in counts]), len(distinct)) for k in range(kinds)])
        ends = np.cumsum([0, *map(len, hashes)])
        answers = [[*a, _packed(sums[:, same[ends[i]:ends[i + 1]]].ravel())] for i, a in enumerate(answers)]
    return pa.Table.from_batches(out + [_row(r["part"], r["block"], False, [*a, r["data"][1]]) for r, a in zip(rows, answers, strict=True)])


def _score_block(table: pa.Table) -> pa.Table:
    texts, *answers = sorted(table.to_pylist(), key=lambda r: r["part"])
    ids, sizes, frequent, ranks = texts["data"]
    ids = pa.ipc.open_stream(ids).read_all()
    target, sizes = ids.column(1).to_numpy().astype(np.int64), _unpacked(sizes).astype(np.int64)
    vocabulary = np.concatenate([_unpack_sorted(r["data"][3]) for r in answers])
    block = Block(vocabulary, _unpacked(frequent).astype(np.int64)[_unpacked(ranks).astype(np.int64)], sizes)
    totals = _unpacked(answers[0]["data"][0]).astype(np.int64)
    words, pairs = (np.concatenate([_unpacked(r["data"][at]).reshape(kinds, -1) for r in answers], axis=1).astype(np.int64) for at, kinds in ((1, 4), (2, 2)))
    own_word, own_first, own_pair = map(block.own, (block.word, block.first, block.pair))
    means = []
    for m, counted in enumerate((np.ones_like(target), target)):
        left = counted[block.text]
        share = (words[m][block.word] - own_word * left + ADDED) / ((totals[m] - sizes * counted)[block.text] + ADDED * WORDS)
        each = -np.log((pairs[m][block.pair] - own_pair * left + BACKOFF * share) / (words[2 + m][block.first] - own_first * left + BACKOFF))
        means.append(np.bincount(block.text, each, len(sizes)) / np.maximum(sizes, 1))
    background, wanted = means
    return pa.table([ids.column(0), *map(pa.array, (sizes, wanted, background, wanted - background))],
                    ["doc_id", "n_words", "target_loss", "background_loss", "score"])


def score_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss, score`` of every row of ``docs``.

    ``docs``: columns ``doc_id, text, is_target``; both models are made from them.  Losses are
    means over words, in nats; null and empty texts have none and score 0.  There are as many
    ranges of n-grams as shuffle partitions.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = "part int, block long, is_text boolean, data array<binary>"
    counts = docs.select("doc_id", "text", "is_target").mapInArrow(lambda batches: _count_blocks(parts, batches), columns)
    return counts.groupBy("part").applyInArrow(_add_up, columns).groupBy("block").applyInArrow(
        _score_block, f"doc_id {kind}, n_words long, target_loss double, background_loss double, score double")


def mark_target(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id, text, is_target``: whether the id is in ``target (doc_id)``."""
    wanted = target.select("doc_id").distinct().withColumn("is_target", F.lit(True))
    return docs.select("doc_id", "text").join(wanted.hint("shuffle_hash"), "doc_id", "left").select(
        "doc_id", "text", F.coalesce("is_target", F.lit(False)).alias("is_target"))


def document_domain_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Losses and score of every document against those labelled as good."""
    return score_texts(mark_target(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels").filter("quality = 1")))
