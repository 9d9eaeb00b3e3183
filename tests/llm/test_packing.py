"""Every token is packed once, in gapless sequences, next to related texts."""

import random
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlake.llm import packing
from ledgerlake.llm.bpe_automaton import vocabulary_path
from ledgerlake.session import fresh_path

PATH = vocabulary_path(packing.VOCABULARY)
LIBRARY = Tokenizer.from_file(PATH)


def check(texts, rows):
    placed, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        placed[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = [*LIBRARY.encode(text or "", add_special_tokens=False).ids, 2]
        at = 0
        for r in sorted(placed[i], key=lambda r: r.start):
            part = ids[at:at + r.length]
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.length > 0
            assert list(r.ids) == part and r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.WINDOW and end & (end - 1) == 0


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"]), max_size=30), max_size=5))
def test_ids_are_those_of_the_library(texts):
    for text, ids in zip(texts, packing.load_encoder(PATH).encode(texts), strict=True):
        assert ids.tolist() == [*LIBRARY.encode(text, add_special_tokens=False).ids, 2]


def test_every_character_encodes_as_in_the_library():
    encoder = packing.load_encoder(PATH)
    letters = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    texts = [" ".join(f"a{x}B1{x}." for x in letters[i:i + 500]) for i in range(0, len(letters), 500)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == [*LIBRARY.encode(text, add_special_tokens=False).ids, 2], hex(ord(text[1]))


def test_whole_texts_are_packed_once(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "<|endoftext|> <|ENDOFTEXT|>", "É Σίσυφος ΣΑΣ\x1cx\x85y z", "é ́a", "don't I'LL 's", "x" * 50_000, "a b " * 20_000]
    texts += [" ".join(rng.choice(["alpha", "beta", "Gamma", "12", "x9", "..."]) for _ in range(rng.randint(1, 3000))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    check(texts, packing.pack_documents(docs).collect())
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_small_shards_carry_their_last_window_on():
    docs = [packing.Document(i, np.arange(5, 5 + 300, dtype="<u4")) for i in range(100)]
    windows = list(packing.fill_windows(docs))
    assert [sum(n for _, _, n in w) for w in windows[:-1]] == [packing.WINDOW] * (len(windows) - 1)
    assert sum(n for w in windows for _, _, n in w) == 30_000
    assert [sum(n for _, _, n in s) for s in packing.cut_to_powers(windows[-1])] == [1024, 256, 32, 16]


def test_related_texts_meet():
    rng = np.random.default_rng(1)
    topics = [rng.integers(1000 * t + 10, 1000 * t + 400, (40, 500)).astype("<u4") for t in range(5)]
    docs = [packing.Document((t, i), topics[t][i]) for i in range(40) for t in range(5)]
    windows = list(packing.fill_windows(docs))
    pure = [len({d.key[0] for d, _, _ in w}) == 1 for w in windows]
    assert sum(pure) > 0.7 * len(windows)


def test_related_texts_meet_from_far_apart(spark):
    rng = random.Random(5)
    letters = "bcdfghjklmnpqrstvwxz"
    rows = []
    for topic in range(40):  # two documents each, at either end of the table
        words = [f"{rng.choice(letters)}{rng.choice('aeiou')}{rng.choice(letters)}{topic}" for _ in range(60)]
        rows += [(topic + 100 * half, " ".join(rng.choice(words) for _ in range(500))) for half in range(2)]
    docs = spark.createDataFrame(sorted(rows), "doc_id long, text string").repartitionByRange(4, "doc_id")
    encoded, corpus = packing.encode_documents(docs, fresh_path(spark, "test"), packing.VOCABULARY, None)
    parts = packing.bring_together(encoded, corpus).selectExpr("doc_id", "spark_partition_id() AS part").collect()
    where = {r.doc_id: r.part for r in parts}
    assert len(where) == 80 and sum(where[t] == where[t + 100] for t in range(40)) > 20
