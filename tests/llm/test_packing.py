"""Pieces against the tokenizers library, and packings against their bounds."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from atmpulse.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("text", [
    "", " \n", "It's THE End, isn't it?", "a b c\x85d\x1ce", "J̌ é İ ΣΣ ΌΣΟΣ", "<|endoftext|> <|ENDOFTEXT|> x<|startoftext|>y", "12 345!?) (…) 東京 😀",
    "ÉCOLE Straße ÀÉ̀", "word " * 50 + "\t\tX"])
def test_ids(text):
    expected = Tokenizer.from_file(PATH).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packing.WordTokenizer(PATH).encode(text), "<u4").tolist() == expected


def least_sequences(lengths, capacity):
    """Exact least number by search, for few pieces."""
    lengths, best = sorted(lengths, reverse=True), [len(lengths)]

    def place(i, loads):
        if len(loads) >= best[0]:
            return
        if i == len(lengths):
            best[0] = len(loads)
            return
        for j in {load: j for j, load in enumerate(loads) if load + lengths[i] <= capacity}.values():
            place(i + 1, [*loads[:j], loads[j] + lengths[i], *loads[j + 1:]])
        place(i + 1, [*loads, lengths[i]])
    place(0, [])
    return best[0]


def check(rows, capacity):
    """Gapless from 0 and never over capacity; returns the number of sequences."""
    sequences = defaultdict(list)
    for sequence, offset, length in rows:
        sequences[sequence].append((offset, length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_few_pieces_need_next_to_the_least():
    rng = random.Random(2)
    for _ in range(60):
        lengths = [rng.choice([rng.randint(1, 12), rng.randint(12, 30)]) for _ in range(9)]
        used = check(zip(*packing.fill_sequences(np.array(lengths), 30), lengths), 30)
        assert used <= least_sequences(lengths, 30) + (min(lengths) * 3 <= 30)


def test_many_pieces_fill_sequences():
    lengths = np.random.default_rng(1).integers(1, 4097, 5000)
    small = np.random.default_rng(2).integers(1, 300, 30_000)
    every = np.concatenate((lengths, small))
    used = check(zip(*packing.fill_sequences(every, 4096), every), 4096)
    assert used <= -(-every.sum() // 4096) * 1.001 + 1


def test_documents(spark, monkeypatch):
    """Null and empty texts are one end token; long ones are cut; repeated rows are packed twice."""
    monkeypatch.setattr(packing, "TASK_SEQUENCES", 4)
    texts = [None, "", "one two", "one two", "word " * 100, "a b c d e f g"] * 5
    docs = spark.createDataFrame([(i % 7, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, offset string")
    pieces = docs.select("*", F.inline(packing.token_pieces("text", PATH, 32, 1))).drop("text")
    rows = packing.pack(pieces, 32).collect()
    assert sum(r.length for r in rows) == 5 * (1 + 1 + 3 + 3 + 101 + 8)
    assert all(len(r.ids) == 4 * r.length and r.start == 32 * r.piece for r in rows)
    check([(r.sequence_id, r.offset, r.length) for r in rows], 32)
    assert packing.pack(pieces.limit(0), 32).count() == 0
