"""Byte-pair encoding with a deterministic automaton compiled from the merge list.

The automaton reads tokens and accepts exactly the sequences that byte-pair encoding
produces.  It starts with a state and an arc for every byte, all combinations allowed.
Each merge (a, b) -> c then adds one gadget: arc c leaves every state that arc a leaves;
the new state c has the arcs of b; and state a loses arc b.  Tens of thousands of states
with as many arcs are not copied out: a gadget stores its parts and its step, and
``_closed_at`` reads from them at which step an arc was taken away.

Every prefix of a word has one accepted sequence, so encoding follows the longest token
first and goes on from there; a place that leads nowhere is never entered again.
Decoding joins the labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from ledgerlake.llm.columns import read_table

VOCABULARY = "byte_bpe_50k.json"
#: The published split pattern of byte-level vocabularies.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Encoded words that a process remembers before it starts afresh.
REMEMBERED_WORDS = 300_000

_NEVER, _ALWAYS = -1, 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


#: All characters up to here are assigned in every Unicode version in use.
SETTLED = regex.compile(r"[^\u0000-\u0377]")


@lru_cache(1)
def _newer_letters() -> regex.Pattern:
    """Characters that one Unicode version assigns and another may not yet."""
    ranges, first = [], None
    for c in range(0x110001):
        unassigned = c < 0x110000 and unicodedata.category(chr(c)) == "Cn"
        if unassigned and first is None:
            first = c
        elif not unassigned and first is not None:
            ranges.append(f"\\U{first:08X}-\\U{c - 1:08X}")
            first = None
    return regex.compile(f"[{''.join(ranges)}]")


def may_split_differently(text: str) -> bool:
    """Whether a character of the text may be a letter to one library and not to another."""
    try:
        text.encode("latin-1")  # much faster than a search
        return False
    except UnicodeEncodeError:
        return bool(SETTLED.search(text) and _newer_letters().search(text))


class MergeAutomaton:
    """States and arcs are token ids; ``labels`` holds the bytes of each."""

    def __init__(self, labels: dict[int, bytes], merges: list[tuple[int, int, int]]) -> None:
        """``merges``: left, right and merged token, in order."""
        self.labels = labels
        self.parts: dict[int, tuple[int, int, int]] = {}
        self.cut: dict[tuple[int, int], int] = {}
        for step, (left, right, merged) in enumerate(merges):
            self.parts.setdefault(merged, (left, right, step))
            self.cut[left, right] = step
        known = {labels[t]: t for t in labels if len(labels[t]) == 1 or t in self.parts}
        #: For each start of a token's label, the longest token that it starts with.
        self.longest: dict[bytes, int] = {}
        #: The longest token that another one starts with, to fall back on.
        self.shorter: dict[int, int | None] = {}
        for label in sorted(known, key=len):
            best = None
            for n in range(1, len(label)):
                best = known.get(label[:n], best)
                self.longest.setdefault(label[:n], best)
            self.shorter[known[label]] = best
            self.longest[label] = known[label]
        self.closed: dict[tuple[int, int], int] = {}

    def _closed_at(self, state: int, arc: int) -> int:
        """The step that took the arc away from the state; never there, or never taken."""
        found = self.closed.get((state, arc))
        if found is None:
            a, b = self.parts.get(state), self.parts.get(arc)
            if b and (not a or b[2] >= a[2]):
                there = self._closed_at(state, b[0]) > b[2]
            elif a:  # a merge of equal tokens takes the left pair, so a third one may follow
                there = self._closed_at(a[1], arc) >= a[2]
            else:
                there = True
            found = self.closed[state, arc] = self.cut.get((state, arc), _ALWAYS) if there else _NEVER
        return found

    def follows(self, state: int, arc: int) -> bool:
        return self._closed_at(state, arc) == _ALWAYS

    def encode(self, word: bytes) -> list[int]:
        """The tokens of one pre-split word."""
        path: list[int] = []
        at, arc, dead = 0, self._match(word, 0), set()
        while at < len(word):
            if arc is None:  # nothing may follow here
                dead.add(at)
                arc = path.pop()
                at -= len(self.labels[arc])
                arc = self.shorter[arc]
                continue
            end = at + len(self.labels[arc])
            if end not in dead and (not path or self.follows(path[-1], arc)):
                path.append(arc)
                at, arc = end, self._match(word, end)
            else:
                arc = self.shorter[arc]
        return path

    def _match(self, word: bytes, at: int) -> int | None:
        best, end = None, at + 1
        while end <= len(word) and (found := self.longest.get(word[at:end])) is not None:
            best, end = found, end + 1
        return best

    def decode(self, tokens: list[int]) -> str:
        return b"".join(map(self.labels.__getitem__, tokens)).decode(errors="replace")


class ByteEncoder(dict):
    """Encodes whole texts; as a dict, it remembers the ids of words as packed integers."""

    def __init__(self, path: str) -> None:
        super().__init__()
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        letters, vocab = byte_letters(), model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        labels = {i: bytes(map(letters.__getitem__, t)) for t, i in vocab.items() if t not in self.special}
        labels |= {i: t.encode() for t, i in self.special.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"])
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self.automaton = MergeAutomaton(labels, merges)
        self.by_special = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")
        self.library_split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self.automaton.closed.clear()
        ids = self[word] = np.array(self.automaton.encode(word.encode()), "<u4").tobytes()
        return ids

    def _plain(self, text: str) -> bytes:
        if may_split_differently(text):
            words = [text[a:b] for _, (a, b) in self.library_split(text)]
        else:
            words = SPLIT.findall(text)
        return b"".join(map(self.__getitem__, words))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; special tokens written in it get their own id."""
        parts, at = [], 0
        for m in self.by_special.finditer(text):
            parts += [self._plain(text[at:m.start()]), np.array([self.special[m.group()]], "<u4").tobytes()]
            at = m.end()
        return np.frombuffer(b"".join([*parts, self._plain(text[at:])]), "<u4")


@lru_cache(2)
def load_encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or in the one that TOKENIZER_DIR names on this machine."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", vocabulary: str = VOCABULARY,
                 folder: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids array<int>`` of every row; a null text counts as empty.

    The vocabulary file must lie in ``folder`` (default: TOKENIZER_DIR) on every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary_path(vocabulary, folder))
        for batch in batches:
            for i, t in enumerate(batch.column(1)):
                ids = pa.array(encoder.encode(t.as_py() or "").astype(np.int32))
                ids = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1), ids], ["doc_id", "ids"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {kind}, ids array<int>")


def token_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", vocabulary: str = VOCABULARY,
                  folder: str | None = None) -> DataFrame:
    """Token count of every row, with digests of its ids and of the text decoded from them.

    Two copies of a corpus can be compared by these without moving ids or texts.
    Null texts count as empty; repeated rows each get their row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary_path(vocabulary, folder))
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for t in batch.column(1):
                ids = encoder.encode(t.as_py() or "")
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(ids.tobytes()).hexdigest())
                text_digests.append(hashlib.sha256(encoder.automaton.decode(ids.tolist()).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(read_table(spark, base_dir, "documents"))
