"""Conversations read back from packed prefix trees. All chat turns are made up for the test."""

import os
import random

import numpy as np

from atmpulse.llm import chat_tree
from atmpulse.llm.byte_bpe import decoder, encoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_escaping():
    rng = random.Random(1)
    texts = ["<|end|>", r"<\|end|>", r"<\\|", "<||>", "</s>[INST] ok [/INST]", *("".join(rng.choice("<\\|x") for _ in range(9)) for _ in range(3000))]
    for text in texts:
        assert "<|" not in chat_tree.escape(text) and chat_tree.unescape(chat_tree.escape(text)) == text


def test_shared_turns_and_attention():
    """Shared turns are written once, and following the intervals gives each conversation's own tokens."""
    a, b, c, d = ("system", "be kind"), ("user", "hi"), ("assistant", "hello"), ("user", "bye")
    conversations = [(1, [a, b]), (2, [a, b]), (3, [a, b, c]), (4, [a, b, c, d]), (5, [a, d]), (6, [d]), (7, [])]
    [pack] = chat_tree.build_packs(conversations, encoder(PATH).encode)
    assert len(pack["turns"]) == 6
    ids = np.frombuffer(pack["ids"], "<u4")
    for (_, turns), conversation in zip(conversations, pack["conversations"]):
        if turns:
            last = pack["turns"][conversation["turns"][-1]]
            spans = [*last["attends"], last]
            seen = np.concatenate([ids[s["start"]:s["end"]] for s in spans])
            assert decoder(PATH).decode(seen.tobytes()) == "".join(f"<|turn|>{r}<|text|>{t}<|end|>" for r, t in turns)
            assert last["position"] == len(seen) - (last["end"] - last["start"])
    assert len(list(chat_tree.build_packs(conversations, encoder(PATH).encode, tokens=20))) > 1


def test_round_trip(spark):
    """Null, empty, repeated and odd turns; a first turn and a whole conversation shared by many."""
    rows = [(1, 0, "user", "<|end|> </s>[INST] x"), (1, 1, "assistant", "é <|text|>\n<|endoftext|>"), (2, 0, None, None), (2, 1, "assistant", ""),
            (3, 1, "assistant", "b"), (3, 0, "user\n", "a"), (3, 1, "assistant", "b"), (None, 0, "assistant", "<"), (None, 1, "assistant", "|")]
    rows += [(i, t, r, x) for i in range(10, 60) for t, r, x in ((0, "user", "same"), (1, "assistant", str(i // 30)))]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    packs = chat_tree.pack_conversations(table, PATH, 200)
    out = {r.conv_id: r for r in chat_tree.read_conversations(packs, PATH).collect()}
    for conv_id in {r[0] for r in rows}:
        turns = sorted(((t, r or "", x or "") for i, t, r, x in rows if i == conv_id))
        row = out.pop(conv_id)
        assert [(t.role, t.text) for t in row.turns] == [t[1:] for t in turns]
        assert "".join(row.trained_texts) == "".join(x for _, r, x in turns if r == "assistant")
        assert row.formatted_chars == sum(len(f"<|turn|>{chat_tree.escape(r)}<|text|>{chat_tree.escape(x)}<|end|>") for _, r, x in turns)
    assert not out
    assert chat_tree.read_conversations(chat_tree.pack_conversations(table.limit(0), PATH), PATH).count() == 0
