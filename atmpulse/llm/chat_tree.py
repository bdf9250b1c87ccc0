"""Chat conversations as prefix trees packed into training sequences.

Conversations are sorted by their turns, so those that begin alike are
neighbours and a walk over them goes through their prefix tree depth first.
A turn that several conversations share is written once. Every turn carries
the position its first token has within its conversation, and the intervals
of the sequence that hold its ancestors: a token attends to those and to the
tokens before it in its own turn.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. In roles and texts
``<|`` becomes ``<\\|``, and what already looks so gains another backslash,
so the template can be read back. The loss mask covers assistants' texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from atmpulse.llm.byte_bpe import decoder, encoder

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"
PACK_TOKENS = 32_768

_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
PACKS = pa.schema([
    ("ids", pa.binary()),
    ("turns", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("position", pa.int32()), ("loss", _SPAN),
                                  ("attends", pa.list_(_SPAN))]))),
    ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("turns", pa.list_(pa.int32()))]))),
])


def escape(text: str) -> str:
    """``text`` without any control string."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undoes ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class _Pack:
    """One sequence under construction."""

    def __init__(self):
        self.ids: list[bytes] = []
        self.length = 0
        self.turns: list[dict] = []
        self.conversations: list[dict] = []

    def add_turn(self, role: str, text: str, parent: int | None, encode) -> int:
        head, body, end = encode(TURN + escape(role) + TEXT), encode(escape(text)), encode(END)
        start, loss = self.length, self.length + len(head) // 4
        self.ids += [head, body, end]
        self.length += (len(head) + len(body) + len(end)) // 4
        position, attends = 0, []
        if parent is not None:
            above = self.turns[parent]
            position = above["position"] + above["end"] - above["start"]
            attends = [*above["attends"], {"start": above["start"], "end": above["end"]}]
            if len(attends) > 1 and attends[-2]["end"] == above["start"]:
                attends[-2:] = [{"start": attends[-2]["start"], "end": above["end"]}]
        trained = len(body) // 4 if role == TRAINED_ROLE else 0
        self.turns.append({"start": start, "end": self.length, "position": position, "attends": attends,
                           "loss": {"start": loss, "end": loss + trained}})
        return len(self.turns) - 1

    def row(self) -> dict:
        return {"ids": b"".join(self.ids), "turns": self.turns, "conversations": self.conversations}


def build_packs(conversations: Iterable[tuple[int | None, list[tuple[str, str]]]], encode, tokens: int = PACK_TOKENS) -> Iterator[dict]:
    """Rows of ``PACKS`` from (id, turns) in sorted order.

    A pack closes once it holds ``tokens`` tokens or as many conversations;
    the next one writes shared turns anew.
    """
    pack, before, path = _Pack(), [], []
    for conv_id, turns in conversations:
        if max(pack.length, len(pack.conversations)) >= tokens:
            yield pack.row()
            pack, before, path = _Pack(), [], []
        shared = next((i for i, (a, b) in enumerate(zip(before, turns)) if a != b), min(len(before), len(turns)))
        path = path[:shared]
        for role, text in turns[shared:]:
            path.append(pack.add_turn(role, text, path[-1] if path else None, encode))
        before = turns
        pack.conversations.append({"conv_id": conv_id, "turns": list(path)})
    if pack.conversations:
        yield pack.row()


def pack_conversations(rows: DataFrame, vocabulary_path: str, tokens: int = PACK_TOKENS) -> DataFrame:
    """Packs of all conversations in ``rows`` (conv_id, turn, role, text).

    Turns are taken in order of turn, then role, then text; repeated rows
    stay. A null role or text is empty. Rows with a null id form one
    conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"),
        F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])).alias("path"))

    def packed(batches):
        def conversations():
            for batch in batches:
                for conv_id, turns in zip(batch["conv_id"].to_pylist(), batch["turns"].to_pylist()):
                    yield conv_id, [tuple(t.values()) for t in turns]
        for row in build_packs(conversations(), encoder(vocabulary_path).encode, tokens):
            yield pa.RecordBatch.from_pylist([row], PACKS)
    # The id as second key lets many equal conversations spread over several tasks.
    return whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id") \
        .select("conv_id", "turns").mapInArrow(packed, from_arrow_schema(PACKS))


CONVERSATIONS = pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                           ("trained_texts", pa.list_(pa.string())), ("formatted_chars", pa.int64())])


def read_conversations(packs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Every conversation read back from its tokens: its turns, the texts under the loss mask, and its formatted length."""
    template = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)

    def read(batches):
        decode = decoder(vocabulary_path).decode
        for batch in batches:
            for pack in batch.to_pylist():
                ids = np.frombuffer(pack["ids"], "<u4")
                text = [decode(ids[t["start"]:t["end"]].tobytes()) for t in pack["turns"]]
                loss = [unescape(decode(ids[t["loss"]["start"]:t["loss"]["end"]].tobytes())) for t in pack["turns"]]
                rows = []
                for conversation in pack["conversations"]:
                    formatted = "".join(text[t] for t in conversation["turns"])
                    rows.append({"conv_id": conversation["conv_id"], "formatted_chars": len(formatted),
                                 "turns": [{"role": unescape(r), "text": unescape(t)} for r, t in template.findall(formatted)],
                                 "trained_texts": [loss[t] for t in conversation["turns"] if loss[t]]})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, CONVERSATIONS)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, CONVERSATIONS)
    return packs.mapInArrow(read, from_arrow_schema(CONVERSATIONS))
