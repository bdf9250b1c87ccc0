"""Byte-pair encoding of text columns and decoding back to text.

Encoding walks each piece of text once. An Aho-Corasick automaton finds the
longest token at each position; it is taken if it may stand after the token
before it, and the walk steps back to shorter tokens when none fits. Two
tokens may stand side by side when merging their joined bytes would not cross
the border between them. A sequence in which all neighbours may do so is the
one that rank-ordered merging gives.

Token ids are held as binary: unsigned 32-bit integers, little-endian.
Null texts encode to empty ids, null ids decode to an empty text.
"""

from __future__ import annotations

from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from atmpulse.llm.splitting import byte_string, pieces, special_pattern, units
from atmpulse.llm.vocabulary import CACHED_WORDS, BoundedCache, Vocabulary, load_vocabulary

NEVER = 1 << 60


class BacktrackingEncoder:
    """Exact byte-pair encoding in time linear in the text."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.automaton = ahocorasick.Automaton()
        # The longest token that each beginning of a token starts with.
        self.starts: dict[str, int | None] = {"": None}
        for token, token_id in vocabulary.symbols.items():
            self.automaton.add_word(token, token_id)
            for end in range(1, len(token) + 1):
                part = token[:end]
                if part not in self.starts:
                    self.starts[part] = vocabulary.symbols.get(part, self.starts[part[:-1]])
        self.automaton.make_automaton()
        self.lengths = {i: len(token) for i, token in vocabulary.tokens.items()}
        self.longest = max(self.lengths.values())
        self.shorter = {i: self.starts[token[:-1]] for i, token in vocabulary.tokens.items()}
        self.edge = lru_cache(maxsize=None)(self._edge)
        self.fitting = lru_cache(maxsize=1 << 19)(self._fitting)
        self.unit_ids = BoundedCache(self._encode_unit, CACHED_WORDS)
        self.split_special = special_pattern(vocabulary.special).split

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens that touch one edge of ``token`` while it is built, with the merge rank that ends each."""
        found, ends = [], NEVER
        while True:
            found.append((token, ends))
            if token not in self.vocabulary.halves:
                return found
            ends = self.vocabulary.rank[token]
            token = self.vocabulary.halves[token][side]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging never joins the two tokens across their border.

        Of equal ranks the leftmost merge goes first: a merge inside the left
        token wins against one across the border, and loses inside the right.
        """
        merges = self.vocabulary.merges
        starts = self.edge(right, 0)
        for a, a_ends in self.edge(left, 1):
            for b, b_ends in starts:
                merge = merges.get((a, b))
                if merge and merge[0] < a_ends and merge[0] <= b_ends:
                    return False
        return True

    def _fitting(self, left: int, right: int | None) -> int | None:
        """The longest token that may follow ``left``, of ``right`` and the tokens it starts with."""
        while right is not None and not self.may_follow(left, right):
            right = self.shorter[right]
        return right

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece (one character per byte)."""
        # Mostly the longest tokens from the left may all stand together.
        longest = [token for _, token in self.automaton.iter_long(piece)]
        fits = list(map(self.fitting, longest, longest[1:]))
        if fits == longest[1:]:
            return longest
        # Else the walk goes on from the first that may not, with the next shorter token that may.
        stay = next(i for i, fit in enumerate(fits, 1) if fit != longest[i])
        tokens, token = longest[:stay], fits[stay - 1]
        lengths, shorter, fitting = self.lengths, self.shorter, self.fitting
        at = sum(map(lengths.__getitem__, tokens))
        fails = bytearray(len(piece) + 1)
        while True:
            if token is None:
                # What comes before a position has one encoding, so a position that failed once always does.
                fails[at] = 1
                last = tokens.pop()
                at, token = at - lengths[last], shorter[last]
            elif fails[at + lengths[token]]:
                token = shorter[token]
            else:
                tokens.append(token)
                at += lengths[token]
                if at == len(piece):
                    return tokens
                part = piece[at:at + self.longest]
                token = self.starts[part[:self.automaton.longest_prefix(part)]]
            if tokens:
                token = fitting(tokens[-1], token)

    def _encode_unit(self, unit: str) -> bytes:
        parts = pieces(unit)
        if len(parts) > 1:
            return b"".join(map(self.unit_ids.__getitem__, parts))
        ids = self.encode_piece(byte_string(unit))
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; special strings become their own tokens."""
        ids = self.unit_ids
        if not any(special in text for special in self.vocabulary.special):
            return b"".join(map(ids.__getitem__, units(text)))
        out = []
        for i, part in enumerate(self.split_special(text)):
            if i % 2:
                out.append(pack("<I", self.vocabulary.special[part]))
            else:
                out.extend(map(ids.__getitem__, units(part)))
        return b"".join(out)


class OffsetDecoder:
    """All tokens' bytes in one array, with the offset at which each token starts."""

    SLICE = 1 << 20

    def __init__(self, vocabulary: Vocabulary):
        texts = {i: t.encode("latin-1") for i, t in vocabulary.tokens.items()}
        texts |= {i: s.encode("utf-8") for s, i in vocabulary.special.items()}
        ordered = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.data = np.frombuffer(b"".join(ordered), np.uint8)
        self.lengths = np.array([len(t) for t in ordered])
        self.offsets = np.cumsum(self.lengths) - self.lengths

    def decode(self, ids: bytes) -> str:
        """The text of the ids; bytes that are not UTF-8 become replacement characters."""
        all_ids = np.frombuffer(ids, "<u4")
        parts = []
        for start in range(0, len(all_ids), self.SLICE):
            some = all_ids[start:start + self.SLICE]
            lengths = self.lengths[some]
            shift = self.offsets[some] - (np.cumsum(lengths) - lengths)
            parts.append(self.data[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes())
        return b"".join(parts).decode("utf-8", errors="replace")


@lru_cache(maxsize=4)
def encoder(path: str) -> BacktrackingEncoder:
    return BacktrackingEncoder(load_vocabulary(path))


@lru_cache(maxsize=4)
def decoder(path: str) -> OffsetDecoder:
    return OffsetDecoder(load_vocabulary(path))


def encode_text(text: Column | str, vocabulary_path: str) -> Column:
    """Binary column with the token ids of a text column."""
    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        encode = encoder(vocabulary_path).encode
        return pa.array([encode(t.as_py() or "") for t in texts], pa.binary())
    return encoded(text)


def decode_ids(ids: Column | str, vocabulary_path: str) -> Column:
    """String column with the text of a column of token ids."""
    @F.arrow_udf("string")
    def decoded(batch: pa.Array) -> pa.Array:
        decode = decoder(vocabulary_path).decode
        return pa.array([decode(i.as_py() or b"") for i in batch], pa.string())
    return decoded(ids)
