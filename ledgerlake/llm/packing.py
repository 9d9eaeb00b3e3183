"""Pack documents into token sequences of one length, with related texts side by side.

Documents are encoded once and stored.  All of them are then sorted by the telling terms
they hold, so that related ones from anywhere in the corpus come to lie together.  Each task
reads them in shards of bounded size and builds a BM25 index over the token ids of a shard,
with document frequencies from the whole corpus.  A seed document asks the index for its best unused neighbours,
which fill the rest of its window one after another; the last one is cut where the
window ends, and its rest opens the next window.  What does not fill a window goes on to
the next shard.  The end of a partition leaves in sequences of falling powers of two,
which need no padding.
"""

from __future__ import annotations

import json
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm.bpe_automaton import byte_letters, may_split_differently, vocabulary_path
from ledgerlake.llm.columns import read_table
from ledgerlake.session import fresh_path

VOCABULARY = "word_bpe_49k.json"
WINDOW = 4096
END_OF_DOCUMENT = 2
SHARD_TOKENS = 1 << 21
#: Terms of a seed that search the index: the rarest of the corpus.
QUERY_TERMS = 48
#: Terms of a document that decide its place among all documents.
SORT_TERMS = 3
K1, B = 1.2, 0.75
REMEMBERED_WORDS = 800_000


class WordEncoder:
    """Encodes texts with a lower-case vocabulary that marks word ends and drops white space.

    White space parts words for good, so each distinct word is encoded once.  Ordinary words
    skip the library's text handling: they are folded and split here, many at once, and only
    their parts go through its merges.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in model["added_tokens"]) or "(?!)")
        self.split = regex.compile(model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + r"|\n")  # \n ends a word of the list
        self.merges = Tokenizer.from_str(json.dumps(
            model | {"normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "WhitespaceSplit"}}))
        self.letters = {b: ord(c) for c, b in byte_letters().items()}
        self.ends_word = np.array([t.endswith("</w>") for t, _ in sorted(self.tokenizer.get_vocab().items(), key=lambda x: x[1])])
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {"\n": b""}

    def _learn(self, words: list[bytes]) -> None:
        text = b"\n".join(words).decode()
        if self.special.search(text) or may_split_differently(text):
            odd = [w for w in words if self.special.search(w.decode()) or may_split_differently(w.decode())]
            for word, found in zip(odd, self.tokenizer.encode_batch_fast([w.decode() for w in odd], add_special_tokens=False), strict=True):
                self.known[word] = np.array(found.ids, "<u4").tobytes()
            words = [w for w in words if w not in self.known]
            text = b"\n".join(words).decode()
        if not words:
            return
        text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()  # sigma is folded alike everywhere
        parts = self.split.findall(f"{text}\n")
        new = list(set(parts).difference(self.parts))
        if new:
            written = " ".join(new).encode().decode("latin-1").translate(self.letters | {32: 32})
            ids = np.array(self.merges.encode(written, add_special_tokens=False).ids, "<u4")
            cuts = [0, *(4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()]
            packed = ids.tobytes()
            self.parts.update(zip(new, (packed[a:b] for a, b in pairwise(cuts)), strict=True))
        found = list(map(self.parts.__getitem__, parts))
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))[[p == "\n" for p in parts]]
        packed = b"".join(found)
        self.known.update(zip(words, (packed[a:b] for a, b in pairwise([0, *ends.tolist()])), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, followed by the end of the document."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
            self.parts = {"\n": b""}
        split = [t.encode().split() for t in texts]
        words = list(chain.from_iterable(split))
        found = list(map(self.known.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        self._learn(list({words[i] for i in new}))
        for i in new:
            found[i] = self.known[words[i]]
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        return [np.frombuffer(b"".join(found[a:b]) + end, "<u4") for a, b in pairwise(accumulate(map(len, split), initial=0))]


@lru_cache(2)
def load_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


@dataclass
class Document:
    key: object
    ids: np.ndarray
    start: int = 0  #: ids before it are packed

    @property
    def left(self) -> int:
        return len(self.ids) - self.start


@dataclass
class Corpus:
    """How many documents there are and have each term, and their mean number of ids."""

    documents: int
    having: np.ndarray
    mean_size: float

    @property
    def idf(self) -> np.ndarray:
        return np.log1p((self.documents - self.having + 0.5) / (self.having + 0.5))

    def term_order(self) -> np.ndarray:
        """Rank of each term: drawn at random, rare ones first more often, those of a single document last.

        Two documents have the same first term as often as their weighted terms overlap.
        """
        weight = np.where(self.having > 1, self.idf ** 2, 1e-12)
        drawn = np.random.default_rng(1).exponential(size=len(weight)) / weight
        rank = np.empty(len(weight), np.int32)
        rank[np.argsort(drawn, kind="stable")] = np.arange(len(weight))
        return rank


class Neighbours:
    """BM25 index over what is left of the documents of one shard; without ``corpus``, they are all there are."""

    def __init__(self, docs: list[Document], corpus: Corpus | None = None) -> None:
        sizes = np.array([d.left for d in docs])
        terms = np.concatenate([d.ids[d.start:] for d in docs]).astype(np.uint64)
        pairs = np.sort(terms << np.uint64(32) | np.repeat(np.arange(len(docs), dtype=np.uint64), sizes))
        first = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]])
        count = np.diff(np.r_[first, len(pairs)])
        self.docs = (pairs[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        terms = (pairs[first] >> np.uint64(32)).astype(np.int64)
        self.bounds = np.searchsorted(terms, np.arange((len(corpus.having) if corpus else int(terms[-1]) + 1) + 1))
        having = np.diff(self.bounds)
        corpus = corpus or Corpus(len(docs), having, sizes.mean())
        self.idf = corpus.idf
        self.weights = self.idf[terms] * count * (K1 + 1) / (count + K1 * (1 - B + B * sizes[self.docs] / corpus.mean_size))
        self.unused = np.ones(len(docs), bool)

    def ranked(self, seed: np.ndarray) -> np.ndarray:
        """Unused documents that share a query term with the seed, best first."""
        terms = np.unique(seed)
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argsort(-self.idf[terms], kind="stable")[:4 * QUERY_TERMS]]
            terms = terms[self.bounds[terms + 1] - self.bounds[terms] > 1][:QUERY_TERMS]  # others have them too
        spans = [slice(self.bounds[t], self.bounds[t + 1]) for t in terms]
        if not spans:
            return np.empty(0, np.int64)
        scores = np.bincount(np.concatenate([self.docs[s] for s in spans]), np.concatenate([self.weights[s] for s in spans]), len(self.unused))
        found = np.flatnonzero((scores > 0) & self.unused)
        return found[np.argsort(-scores[found], kind="stable")]


Piece = tuple[Document, int, int]  # document, first id, number of ids


def fill_windows(docs: list[Document], window: int = WINDOW, corpus: Corpus | None = None) -> Iterator[list[Piece]]:
    """Full windows over all documents; the last one may be shorter."""
    def take(doc: Document, room: int) -> Piece:
        piece = (doc, doc.start, min(room, doc.left))
        doc.start += piece[2]
        return piece

    for doc in docs:
        while doc.left >= window:
            yield [take(doc, window)]
    docs = [d for d in docs if d.left]
    if not docs:
        return
    index, following, opened = Neighbours(docs, corpus), 0, None
    while True:
        if opened is None:
            while following < len(docs) and not index.unused[following]:
                following += 1
            if following == len(docs):
                return
            opened = following
        index.unused[opened] = False
        ranked = iter(index.ranked(docs[opened].ids[docs[opened].start:]))
        pieces, room, at = [], window, opened
        while True:
            pieces.append(take(docs[at], room))
            room -= pieces[-1][2]
            opened = at if docs[at].left else None
            if not room:
                break
            at = next(ranked, None)
            if at is None:  # no related text is left: go on with the next in order
                while following < len(docs) and not index.unused[following]:
                    following += 1
                if following == len(docs):
                    break
                at = following
            index.unused[at] = False
        yield pieces


def cut_to_powers(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Deal pieces out to sequences whose lengths are falling powers of two."""
    total = sum(n for _, _, n in pieces)
    pieces = pieces[::-1]
    for bit in reversed(range(total.bit_length())):
        room, part = total & 1 << bit, []
        while room:
            doc, start, n = pieces.pop()
            part.append((doc, start, min(n, room)))
            if n > room:
                pieces.append((doc, start + room, n - room))
            room -= part[-1][2]
        if part:
            yield part


def encode_documents(docs: DataFrame, path: str, vocabulary: str, folder: str | None) -> tuple[DataFrame, Corpus]:
    """Store ``doc_id, ids`` of ``docs (doc_id, text)`` in ``path``; ids take two bytes each if the vocabulary allows it."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary_path(vocabulary, folder))
        terms = len(encoder.ends_word)
        having, documents, tokens, key_type = np.zeros(terms, np.int64), 0, 0, None
        names = ["doc_id", "ids", "counts"]
        for batch in batches:
            key_type = batch.column(0).type
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                found = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                for ids in found:
                    seen = np.zeros(terms, bool)
                    seen[ids] = True
                    having += seen
                documents, tokens = documents + len(found), tokens + sum(map(len, found))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([x.astype(id_type(terms)).tobytes() for x in found], pa.binary()),
                                                  pa.nulls(len(found), pa.list_(pa.int64()))], names)
        if documents:
            yield pa.RecordBatch.from_arrays([pa.nulls(1, key_type), pa.nulls(1, pa.binary()), pa.array([[documents, tokens, *having.tolist()]], pa.list_(pa.int64()))], names)

    docs.mapInArrow(run, f"doc_id {kind}, ids binary, counts array<long>").write.option("compression", "zstd").parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    sums = stored.filter("counts is not null").select(F.posexplode("counts").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n"))
    counts = np.array([r.n for r in sorted(sums.collect())] or [0, 0], np.int64)  # a row a term
    return stored.filter("ids is not null").select("doc_id", "ids"), Corpus(int(counts[0]), counts[2:], counts[1] / max(1, counts[0]))


def id_type(terms: int) -> str:
    return "<u2" if terms <= 1 << 16 else "<u4"


def bring_together(encoded: DataFrame, corpus: Corpus) -> DataFrame:
    """Sort all documents by their first terms in the order of the corpus; equal ones are spread by a hash."""
    order = encoded.sparkSession.sparkContext.broadcast(corpus.term_order())
    names = [f"term{k}" for k in range(SORT_TERMS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = order.value
        for batch in batches:
            found = [rank[np.frombuffer(x, id_type(len(rank)))] for x in batch.column(1).to_pylist()]
            firsts = np.full((SORT_TERMS, len(found)), len(rank), np.int32)
            for i, ranks in enumerate(found):
                for k in range(SORT_TERMS):
                    if not len(ranks):
                        break
                    firsts[k, i] = ranks.min()
                    ranks = ranks[ranks > firsts[k, i]]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, firsts)], ["doc_id", "ids", *names])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    placed = encoded.mapInArrow(run, f"doc_id {kind}, ids binary, " + ", ".join(f"{n} int" for n in names)).withColumn("spread", F.xxhash64("doc_id"))
    return placed.repartitionByRange(*names, "spread").sortWithinPartitions(*names, "spread").select("doc_id", "ids")


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", vocabulary: str = VOCABULARY,
                   folder: str | None = None, with_ids: bool = True) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence.

    ``start`` counts the document's ids before the piece and ``offset`` those before it in
    the sequence.  ``ids`` holds the piece's token ids, unless ``with_ids`` is false.  Null
    and empty texts are packed as a lone end-of-document id; repeated rows are packed each.
    The vocabulary file must lie in ``folder`` (default: TOKENIZER_DIR) on every executor.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    encoded, corpus = encode_documents(texts, fresh_path(docs.sparkSession, "encoded"), vocabulary, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        key_type = pa.int64()

        def table(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for pieces in windows:
                offset = 0
                for doc, start, n in pieces:
                    ids = doc.ids[start:start + n]
                    rows.append((doc.key, start, n, zlib.crc32(ids.tobytes()), len(doc.ids), sequence, offset, ids))
                    offset += n
                sequence += 1
            columns = list(zip(*rows, strict=True))
            arrays = [pa.array(columns[0], key_type), *(pa.array(c, pa.int64()) for c in columns[1:7])]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            if with_ids:
                ends = np.cumsum([0, *columns[2]]).astype(np.int32)
                arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(columns[7]).astype(np.int32))))
                names.append("ids")
            return pa.RecordBatch.from_arrays(arrays, names)

        shard: list[Document] = []
        size = 0
        for batch in batches:
            key_type = batch.column(0).type
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                ids = [np.frombuffer(x, id_type(len(corpus.having))).astype("<u4") for x in part.column(1).to_pylist()]
                shard += map(Document, part.column(0).to_pylist(), ids)
                size += sum(map(len, ids))
                if size >= SHARD_TOKENS:
                    windows = list(fill_windows(shard, corpus=corpus))
                    last = windows.pop()
                    yield table(windows)
                    shard = []
                    for doc, start, _ in last:  # the rest of each, from where this window began
                        doc.start = start
                        shard.append(doc)
                    size = sum(d.left for d in shard)
        if shard:
            *windows, last = fill_windows(shard, corpus=corpus)
            yield table([*windows, *cut_to_powers(last)])

    columns = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return bring_together(encoded, corpus).mapInArrow(run, columns + ", ids array<int>" * with_ids)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack_documents(read_table(spark, base_dir, "documents"), with_ids=False)
