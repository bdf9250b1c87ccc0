"""Packing of documents into training sequences of one length.

Documents are tokenised and cut only where they are longer than a sequence.
The pieces are then dealt evenly to tasks that each fill many sequences.
Pieces longer than a third of a sequence fit at most twice into one, so they
are matched greedily: the longest with the longest that still fits beside it.
Shorter pieces go, longest first, where the least room is left over.

A task leaves only its last few sequences partly filled, and it fills
thousands, so the total stays next to what one task over all pieces would need.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType
from tokenizers import Tokenizer

from atmpulse.llm.vocabulary import CACHED_WORDS, BoundedCache
from atmpulse.session import materialize

# What one task packs: about so many sequences, and no more than so many pieces.
TASK_SEQUENCES = 4_000
TASK_PIECES = 1_000_000


class WordTokenizer:
    """Token ids by a vocabulary that drops white space, so words can be encoded one by one and kept."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = list(self.tokenizer.get_added_tokens_decoder().values())
        self.word_ids = BoundedCache(lambda word: self._encode_words([word])[0], CACHED_WORDS)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Each word's ids. One call for all costs far less than one for each."""
        texts = [word.decode("utf-8") for word in words]
        encoded = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4").tobytes()
        starts = np.fromiter((start for start, _ in encoded.offsets), np.int64, len(encoded))
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        cuts = (4 * np.searchsorted(starts, ends)).tolist()
        return [ids[a:b] for a, b in zip([0, *cuts], cuts)]

    def encode(self, text: str) -> bytes:
        """Ids as unsigned 32-bit integers, little-endian."""
        data = text.encode("utf-8")
        # The vocabulary has lower case only. Lowering A-Z first saves encodings; it is safe where no special
        # string could appear by it and no letter could combine with a following mark.
        if "<|" not in text and _is_latin(text):
            data = data.lower()
        words = data.split()
        self.word_ids.learn(words, self._encode_words)
        return b"".join(map(self.word_ids.__getitem__, words))


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(text: Column | str, tokenizer_path: str, capacity: int, end_token: int) -> Column:
    """Array column of a text's pieces: struct<piece:int, start:long, length:long, ids:binary>.

    The ids of the text and ``end_token``, cut every ``capacity`` tokens. A
    null text is empty: one piece with the end token.
    """
    end = np.array([end_token], "<u4").tobytes()

    @F.arrow_udf("array<struct<piece:int,start:bigint,length:bigint,ids:binary>>")
    def cut(texts: pa.Array) -> pa.Array:
        encode = _tokenizer(tokenizer_path).encode
        rows, pieces, ids = [0], [], []
        for text in texts:
            tokens = encode(text.as_py() or "") + end
            parts = [tokens[at:at + 4 * capacity] for at in range(0, len(tokens), 4 * capacity)]
            pieces += range(len(parts))
            ids += parts
            rows.append(len(ids))
        number = pa.array(pieces, pa.int32())
        start = pa.array(np.array(pieces, np.int64) * capacity)
        length = pa.array([len(part) // 4 for part in ids], pa.int64())
        items = pa.StructArray.from_arrays([number, start, length, pa.array(ids, pa.binary())], ["piece", "start", "length", "ids"])
        return pa.ListArray.from_arrays(pa.array(rows, pa.int32()), items)
    return cut(text)


def fill_sequences(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) for every piece; sequences are numbered from 0."""
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    large = int(np.count_nonzero(3 * lengths > capacity))
    # By length: the pieces to match, and later the sequences with that much room. Bits mark what is there.
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    present = free = 0
    sizes = lengths.tolist()
    for piece in order[:large].tolist():
        waiting[sizes[piece]].append(piece)
        present |= 1 << sizes[piece]

    def take(limit: int) -> int | None:
        nonlocal present
        size = (present & (1 << limit + 1) - 1).bit_length() - 1
        if size < 0:
            return None
        piece = waiting[size].pop()
        if not waiting[size]:
            present ^= 1 << size
        return piece

    used = 0
    while (piece := take(capacity)) is not None:
        sequence[piece], offset[piece] = used, 0
        left = capacity - sizes[piece]
        if (partner := take(left)) is not None:
            sequence[partner], offset[partner] = used, sizes[piece]
            left -= sizes[partner]
        room[left].append(used)
        free |= 1 << left
        used += 1
    for piece in order[large:].tolist():
        size = sizes[piece]
        enough = free >> size
        if enough:
            left = size + (enough & -enough).bit_length() - 1
            target = room[left].pop()
            if not room[left]:
                free ^= 1 << left
        else:
            left, target = capacity, used
            used += 1
        sequence[piece], offset[piece] = target, capacity - left
        room[left - size].append(target)
        free |= 1 << left - size
    return sequence, offset


def pack(pieces: DataFrame, capacity: int, length_column: str = "length") -> DataFrame:
    """``pieces`` with sequence_id and offset (columns of these names are replaced).

    Lengths lie between 0 and ``capacity``; null counts as 0. Sequences are
    gapless from offset 0, and a piece is never split. Sequence ids are unique
    but not consecutive.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    total = pieces.agg(F.count("*").alias("pieces"), F.coalesce(F.sum(length_column), F.lit(0)).alias("tokens")).first()
    tasks = int(max(1, -(-total["tokens"] // (TASK_SEQUENCES * capacity)), -(-total["pieces"] // TASK_PIECES)))
    schema = StructType([*pieces.schema.fields]).add("sequence_id", LongType()).add("offset", LongType())

    def packed(batches):
        held = pa.Table.from_batches(held_batches) if (held_batches := list(batches)) else None
        if held is None or not held.num_rows:
            return
        lengths = held[length_column].fill_null(0).to_numpy().astype(np.int64)
        sequence, offset = fill_sequences(lengths, capacity)
        first = TaskContext.get().partitionId() << 40
        yield from held.append_column("sequence_id", pa.array(sequence + first)).append_column(
            "offset", pa.array(offset)).to_batches(max_chunksize=10_000)
    return pieces.repartition(tasks).mapInArrow(packed, schema)
