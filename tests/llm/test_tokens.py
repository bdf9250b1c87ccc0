"""Encoding, decoding and counting against the tokenizers library."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from atmpulse.llm.byte_bpe import BacktrackingEncoder, OffsetDecoder, decode_ids, encode_text
from atmpulse.llm.token_counts import MergeCounter, count_tokens
from atmpulse.llm.vocabulary import load_vocabulary

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)
ENCODER = BacktrackingEncoder(load_vocabulary(PATH))
DECODER = OffsetDecoder(load_vocabulary(PATH))
COUNTER = MergeCounter(load_vocabulary(PATH))

ODD_TEXTS = [
    "", " ", "\n", "a  b", " a ", "a\n \n b\n\n  c \t", "It's we'll 'tis DON'T", "x" * 3000, "ab" * 2000, " " * 500 + "z",
    "a b   c\x85d\x1ce​f", "naïve Straße Ελλάδα 東京 😀👩‍👩‍👧 é", "<|endoftext|>", "a <|endoftext|><|endoftext|> b<|endoftext",
    "1234567890 ½ ² 3.14", "!!!???...---", "\x00\x01\ufffd\ufeff",
]


def check(text):
    expected = LIBRARY.encode(text, add_special_tokens=False).ids
    ids = ENCODER.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == expected
    assert DECODER.decode(ids) == LIBRARY.decode(expected, skip_special_tokens=False)
    assert COUNTER.count(text) == len(expected)


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_odd_texts(text):
    check(text)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("aabeinorst  \n\t'.,!0é<|>"), st.characters(max_codepoint=0x2FFF, categories=["L", "N", "P", "S", "Z", "M"])), max_size=80))
def test_any_text(text):
    check(text)


def test_decoding_broken_utf8():
    ids = np.array([10263, 222, 50256, 64], "<u4")
    assert DECODER.decode(ids.tobytes()) == LIBRARY.decode(ids.tolist(), skip_special_tokens=False)


def test_columns(spark):
    """Null and empty texts have no tokens; other columns, also of like names, stay as they are."""
    rows = [(1, None, "kept"), (2, "", "kept"), (3, "Some words, twice.", "kept"), (3, "Some words, twice.", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = docs.withColumn("tokens", encode_text("text", PATH)).withColumn("back", decode_ids("tokens", PATH)) \
              .withColumn("n", count_tokens("text", PATH)).orderBy("doc_id").collect()
    assert [(r.back, r.n, len(r.tokens), r.ids) for r in out] == [
        ("", 0, 0, "kept"), ("", 0, 0, "kept"), ("Some words, twice.", 5, 20, "kept"), ("Some words, twice.", 5, 20, "kept")]
    assert docs.limit(0).withColumn("n", count_tokens("text", PATH)).count() == 0
