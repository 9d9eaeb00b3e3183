"""The merge automaton encodes and decodes as the tokenizers library does."""

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlake.llm import bpe_automaton as bpe

PATH = bpe.vocabulary_path(bpe.VOCABULARY)
LIBRARY = Tokenizer.from_file(PATH)
ODD = ["", " ", "aaaaaaaaaaaaaaaa", "  a  b\n\n\tc ", "it's we'LL I'd", "<|endoftext|>", "x <|endoftext|> y<|endoftext|>", "՘a1₏.",
       "日本語テキスト", "😀👍🏽", "é  　x", "0123456789" * 30, "-" * 400, "ab" * 5000, "\x00\x01\r\n", "Ġ Ċ"]


def check(text):
    ids = bpe.load_encoder(PATH).encode(text)
    expected = LIBRARY.encode(text, add_special_tokens=False).ids
    assert ids.tolist() == expected
    assert bpe.load_encoder(PATH).automaton.decode(expected) == LIBRARY.decode(expected, skip_special_tokens=False)


def test_odd_texts():
    for text in ODD:
        check(text)


@settings(max_examples=300, deadline=None)
@given(st.text())
def test_any_text(text):
    check(text)


def test_every_character_splits_as_in_the_library():
    letters = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    for i in range(0, len(letters), 500):
        check(" ".join(f"a{x}1{x}." for x in letters[i:i + 500]))


def test_random_words():
    rng = random.Random(1)
    for alphabet in ("ab", "the in", "aeinrst", "=-_*", "0123"):
        for _ in range(800):
            check("".join(rng.choice(alphabet) for _ in range(rng.randint(1, 40))))


def test_follows_is_the_library_rule_for_pairs():
    encoder = bpe.load_encoder(PATH)
    rng = random.Random(2)
    tokens = [t for t, label in encoder.automaton.labels.items() if label.isalpha() and label.isascii()]
    for _ in range(5000):
        a, b = rng.choice(tokens[:3000]), rng.choice(tokens[:3000])
        word = (encoder.automaton.labels[a] + encoder.automaton.labels[b]).decode()
        assert encoder.automaton.follows(a, b) == (LIBRARY.encode(word).ids == [a, b]), word


def test_tables(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate([None, *ODD])], "doc_id long, text string, n_tokens int")
    ids = {r.doc_id: r.ids for r in bpe.encode_texts(docs).collect()}
    for r in bpe.token_digests(docs).collect():
        text = [None, *ODD][r.doc_id] or ""
        assert ids[r.doc_id] == LIBRARY.encode(text, add_special_tokens=False).ids and r.n_tokens == len(ids[r.doc_id])
        assert r.ids_sha256 == hashlib.sha256(np.array(ids[r.doc_id], "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert bpe.token_digests(docs.limit(0)).count() == 0
