"""Remove passages that occur earlier in the corpus, by prefix-partitioned suffix trees.

A passage repeats where two suffixes of the corpus share their first 20 words, that is,
below a suffix-tree node at least 20 words deep.  The tree is built in parts, each from
the suffixes that belong to one prefix:

* A suffix's prefix is the six-word phrase with the smallest hash among those in its
  first 20 words, so neighbouring suffixes share theirs and travel in one row.
* Phrases are counted over the corpus.  One that occurs once can't lie in a repeat, and
  its suffixes go no further.  One that occurs too often for the memory of a task is
  lengthened to the 20 words themselves, and only the first of each task's equal
  suffixes is sent on.
* A task sorts the suffixes of a prefix and compares neighbours.  Runs that agree over 20
  words are the leaves below a deep node; all but the earliest repeat it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.columns import free_name, read_table
from ledgerlake.llm.words import IS_WORD, hash_words, mix
from ledgerlake.session import shared_dir

REPEAT_WORDS = 20
PREFIX_WORDS = 6
#: Suffix rows of one prefix that a task holds in memory; beyond it, the prefix grows.
GROUP_ROWS = 10_000

_CHOICES = REPEAT_WORDS - PREFIX_WORDS + 1
_REST = REPEAT_WORDS - PREFIX_WORDS
_CODE_BYTES = 6  # of each word's hash, kept to compare suffixes
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _phrases(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words."""
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * _STEP + words[k:k + n]
    return mix(total)


@dataclass
class Bundles:
    """Neighbouring suffixes with one prefix; positions count words in the block of texts."""

    text: np.ndarray  #: index of the text in the batch
    origin: np.ndarray  #: first word of the text
    first: np.ndarray  #: start of the first suffix
    count: np.ndarray  #: number of suffixes
    prefix: np.ndarray  #: start of the prefix
    key: np.ndarray  #: hash of the prefix
    words: np.ndarray  #: hashes of the block's words


def bundles(texts: pa.Array) -> Iterator[Bundles]:
    for block in hash_words(texts):
        words = block.hashes
        n = len(words) - REPEAT_WORDS + 1
        if n <= 0:
            continue
        phrase = _phrases(words, PREFIX_WORDS)
        least, at = phrase[:n].copy(), np.zeros(n, np.int64)
        for k in range(1, _CHOICES):
            less = phrase[k:k + n] < least
            np.copyto(least, phrase[k:k + n], where=less)
            at[less] = k
        at += np.arange(n)
        owner = block.owner()
        whole = np.flatnonzero(owner[:n] == owner[REPEAT_WORDS - 1:])  # suffixes of 20 words within one text
        if not len(whole):
            continue
        new = np.flatnonzero(np.r_[True, (at[whole][1:] != at[whole][:-1]) | (np.diff(whole) != 1)])
        first = whole[new]
        yield Bundles(block.first + owner[first], block.bounds[owner[first]], first, np.diff(np.r_[new, len(whole)]),
                      at[first], phrase[at[first]], words)


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, row, at`` of each prefix that a suffix belongs to."""
    for batch in batches:
        rows = batch.column(0).to_numpy(zero_copy_only=False)
        for b in bundles(batch.column(1)):
            yield pa.RecordBatch.from_arrays([pa.array(b.key.view(np.int64)), pa.array(rows[b.text]), pa.array(b.first - b.origin, pa.int32())],
                                             ["key", "row", "at"])


_SUFFIXES = "key long, id {}, row long, first int, count int, lead int, words binary"


def _spread(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The values from each start on, as many as its size, in one array."""
    return values[np.repeat(starts - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())]


def _suffixes(batches: Iterator[pa.RecordBatch], places: list[int]) -> Iterator[pa.RecordBatch]:
    """Rows of suffixes whose prefix repeats, as ``_SUFFIXES``.

    ``places`` of the columns: id, row, text, and marks (2 * at + 1 if the prefix is too
    frequent, else 2 * at).

    ``lead`` is the start of the prefix after ``first``; ``words`` holds the codes of the
    other words.  With a prefix of full length, ``lead`` is 0 and there are none.  ``lead``
    is -1 where an earlier equal suffix is known already.
    """
    for batch in batches:
        ids, row_column, texts, marks = (batch.column(i) for i in places)
        rows = row_column.to_numpy(zero_copy_only=False)
        order = np.empty(len(batch), np.int64)
        order[pc.sort_indices(pa.table({"id": ids, "row": row_column}), sort_keys=[("id", "ascending"), ("row", "ascending")],
                              null_placement="at_start").to_numpy()] = np.arange(len(batch))
        marked = np.repeat(np.arange(len(batch)), pc.list_value_length(marks).to_numpy(zero_copy_only=False)) << 33
        marked = np.sort(marked | marks.flatten().to_numpy(zero_copy_only=False))
        frequent: list[tuple[np.ndarray, ...]] = []
        for b in bundles(texts):
            place = b.text << 33 | 2 * (b.first - b.origin)
            near = np.minimum(np.searchsorted(marked, place), len(marked) - 1)
            hit = marked[near] >> 1 == place >> 1
            often = hit & (marked[near] & 1 == 1)
            few = np.flatnonzero(hit & ~often)
            if len(few):
                first, count, lead = b.first[few], b.count[few], b.prefix[few] - b.first[few]
                sizes = count + REPEAT_WORDS - 1
                at = _spread(np.arange(len(b.words)), first, sizes)
                prefix = np.repeat(b.prefix[few], sizes)
                at = at[(at < prefix) | (at >= prefix + PREFIX_WORDS)]
                codes = np.ascontiguousarray(b.words[at].view(np.uint8).reshape(-1, 8)[:, :_CODE_BYTES])
                ends = np.r_[0, np.cumsum(sizes - PREFIX_WORDS)].astype(np.int32) * _CODE_BYTES
                yield _suffix_batch(ids, rows, b.text[few], b.key[few], first - b.origin[few], count, lead,
                                    pa.Array.from_buffers(pa.binary(), len(few), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(codes)]))
            if often.any():
                starts, sizes = b.first[often], b.count[often]
                each = _spread(np.arange(len(b.words)), starts, sizes)
                frequent.append((_phrases(b.words, REPEAT_WORDS)[each], np.repeat(b.text[often], sizes), each - np.repeat(b.origin[often], sizes)))
        if frequent:
            key, text, first = (np.concatenate(x) for x in zip(*frequent, strict=True))
            by = np.lexsort((first, order[text], key))
            key, text, first = key[by], text[by], first[by]
            lead = np.where(_repeats_head(np.r_[False, key[1:] == key[:-1]], rows[text], first), -1, 0)
            key = np.where(lead < 0, mix(rows[text].view(np.uint64) * _STEP + first.view(np.uint64)), key)
            empty = pa.array([b""], pa.binary()).take(pa.array(np.zeros(len(key), np.int32)))
            yield _suffix_batch(ids, rows, text, key, first, np.ones(len(key)), lead, empty)


def _repeats_head(same: np.ndarray, row: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether a suffix repeats the first of its run; ``same``: it equals the one before.

    A text that comes on several rows does not repeat itself.
    """
    head = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
    return same & ((row[head] != row) | (first[head] != first))


def _suffix_batch(ids: pa.Array, rows: np.ndarray, text: np.ndarray, key: np.ndarray, first: np.ndarray, count: np.ndarray,
                  lead: np.ndarray, words: pa.Array) -> pa.RecordBatch:
    numbers = (pa.array(x.astype(np.int32)) for x in (first, count, lead))
    return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), ids.take(pa.array(text)), pa.array(rows[text]), *numbers, words],
                                      ["key", "id", "row", "first", "count", "lead", "words"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``row, first, count`` of neighbouring suffixes that share 20 words with an earlier one.

    Rows come sorted by key, then from the earliest suffix on; batches are cut between keys.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        if not len(keys):
            continue
        cut = 0 if held and held[0].column(0)[0].as_py() == keys[-1] else int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[0].column(0)[0].as_py() != keys[-1]):
            yield _repeats_of(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield _repeats_of(pa.Table.from_batches(held))


def _repeats_of(table: pa.Table) -> pa.RecordBatch:
    """Sort the suffixes of whole prefixes and find those that agree with an earlier one."""
    key, row, first, count, lead = (table[c].to_numpy() for c in ("key", "row", "first", "count", "lead"))
    size = pc.binary_length(table["words"]).to_numpy() // _CODE_BYTES
    full = size == 0
    found = [(row[x], first[x], count[x]) for x in [full & ((lead < 0) | _repeats_head(np.r_[False, key[1:] == key[:-1]], row, first))]]
    part = np.flatnonzero(~full)
    if len(part):
        codes = np.zeros((size.sum(), 8), np.uint8)
        codes[:, :_CODE_BYTES] = np.frombuffer(b"".join(table["words"].to_pylist()), np.uint8).reshape(-1, _CODE_BYTES)
        n = count[part]
        of = np.repeat(part, n)  # the row of each suffix
        after = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)  # and its place in there
        start = np.repeat(np.cumsum(size[part]) - size[part], n) + after
        words = codes.view(np.uint64).ravel()[start[:, None] + np.arange(_REST)]
        columns = [key[of].view(np.uint64), (lead[of] - after).astype(np.uint64), *words.T]
        order = np.lexsort(columns[::-1])  # stable: equal suffixes stay in corpus order
        same = np.r_[False, np.ones(len(order) - 1, bool)]
        for column in columns:
            same[1:] &= column[order[1:]] == column[order[:-1]]
        repeats = np.zeros(len(order), bool)
        repeats[order] = _repeats_head(same, row[of][order], (first[of] + after)[order])
        opens = np.flatnonzero(repeats & ~np.r_[False, repeats[:-1] & (of[1:] == of[:-1])])
        closes = np.flatnonzero(repeats & ~np.r_[repeats[1:] & (of[1:] == of[:-1]), False])
        found.append((row[of[opens]], first[of[opens]] + after[opens], closes - opens + 1))
    row, first, count = (np.concatenate(x) for x in zip(*found, strict=True))
    return pa.RecordBatch.from_arrays([pa.array(row), pa.array(first.astype(np.int64) << 32 | count.astype(np.int64))], ["row", "span"])


def repeated_spans(docs: DataFrame, doc_id: str, row: str, text: str) -> DataFrame:
    """``row, spans`` for texts that repeat passages; the column ``row`` identifies a text.

    Each span is ``first * 2**32 + count``: so many suffixes from that word on share 20
    words with an earlier suffix, by id, row and position.
    """
    prefixes = docs.select(row, text).mapInArrow(_prefixes, "key long, row long, at int")
    counts = prefixes.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").checkpoint()
    marks = free_name(docs, "marks")
    marked = prefixes.join(counts, "key").groupBy(F.col("row").alias(row)).agg(
        F.collect_list(2 * F.col("at").cast("long") + (F.col("n") > GROUP_ROWS).cast("long")).alias(marks))
    # All columns go along, though not all are read: the texts are then shuffled once for this
    # join and for the caller's join of the result to the same table.
    joined = docs.join(marked, row).select(*docs.columns, marks)
    places = [joined.columns.index(c) for c in (doc_id, row, text, marks)]
    suffixes = joined.mapInArrow(lambda it: _suffixes(it, places), _SUFFIXES.format(docs.schema[doc_id].dataType.simpleString()))
    return suffixes.repartition("key").sortWithinPartitions("key", "id", "row", "first").mapInArrow(
        _repeats, "row long, span long").groupBy("row").agg(F.collect_list("span").alias("spans"))


def cut_words(text: str, spans: np.ndarray) -> tuple[str, int, int]:
    """The text without the words that the spans cover, its words, and how many went."""
    data = text.encode()
    if not len(spans):
        return text, len(data.split()), 0
    inside = np.r_[False, IS_WORD[np.frombuffer(data, np.uint8)], False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, spans >> 32, 1)
    np.add.at(cover, (spans >> 32) + (spans & 0xFFFFFFFF) + REPEAT_WORDS - 1, -1)
    kept = np.r_[False, np.cumsum(cover[:-1]) == 0, False]
    edges = np.flatnonzero(kept[1:] != kept[:-1])
    parts = [data[starts[a]:ends[b - 1]] for a, b in zip(edges[::2], edges[1::2], strict=True)]
    return b" ".join(parts).decode(), len(starts), len(starts) - int(kept.sum())


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             counts: tuple[str, str] | None = None) -> DataFrame:
    """``docs`` with every word cut from ``text`` that lies in 20 words which start earlier.

    "Earlier" means in a text with a smaller id, or before in the same text; null ids come
    first.  Passages are judged on the given texts, not on what is left of them.  What stays
    keeps its own white space.  Null texts stay null; repeated rows with one id and text
    are one document, and different texts under one id are ordered by a hash.  ``counts``
    names two more columns for the number of words before, and of those cut.
    """
    shared_dir(docs.sparkSession)
    row, spans = free_name(docs, "row_key"), free_name(docs, "spans")
    keyed = docs.withColumn(row, F.xxhash64(doc_id, text))
    found = repeated_spans(keyed, doc_id, row, text)
    joined = keyed.join(found.select(F.col("row").alias(row), F.col("spans").alias(spans)), row, "left").select(*docs.columns, spans)
    names = docs.columns
    place = names.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            none = np.empty(0, np.int64)
            cut = [(t.as_py(), 0, 0) if not t.is_valid else cut_words(t.as_py(), s.values.to_numpy() if s.is_valid else none)
                   for t, s in zip(batch.column(place), batch.column(len(names)), strict=True)]
            texts, before, gone = zip(*cut, strict=True) if cut else ((), (), ())
            arrays = [pa.array(texts, pa.string()) if i == place else batch.column(i) for i in range(len(names))]
            arrays += [pa.array(before, pa.int64()), pa.array(gone, pa.int64())] if counts else []
            yield pa.RecordBatch.from_arrays(arrays, [*names, *(counts or ())])

    schema = docs.schema
    for name in counts or ():
        schema = schema.add(name, "long")
    return joined.mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of every document, and a digest of the words left without repeats."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    cut = remove_repeated_passages(docs, counts=("n_words", "n_removed"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
