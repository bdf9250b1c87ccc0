"""Token counts of text columns, without making any token ids.

Each piece of text starts as its single bytes. The adjacent pair of lowest
rank (leftmost of equals) is joined again and again; a heap yields that pair
and a linked list keeps the neighbours. The count is the number of initial
symbols less the number of merges. Null texts count 0 tokens.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from atmpulse.llm.splitting import byte_string, pieces, special_pattern, units
from atmpulse.llm.vocabulary import CACHED_WORDS, BoundedCache, Vocabulary, load_vocabulary


class MergeCounter:
    """Counts the tokens of texts under one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.symbols, self.merges = vocabulary.symbols, vocabulary.merges
        self.special = list(vocabulary.special)
        self.split_special = special_pattern(vocabulary.special).split
        self.unit_counts = BoundedCache(self._count_unit, CACHED_WORDS)

    def count_piece(self, piece: str) -> int:
        """Tokens of one piece (one character per byte)."""
        merges = self.merges
        symbols = [self.symbols[c] for c in piece]
        size = len(symbols)
        following, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(merge[0], i, merge[1]) for i in range(size - 1)
                if (merge := merges.get((symbols[i], symbols[i + 1])))]
        heapify(heap)
        merged = 0
        while heap:
            rank, left, joined = heappop(heap)
            right = following[left]
            # An entry is stale when either of its symbols has been joined to another since.
            if right >= size or merges.get((symbols[left], symbols[right]), (None, None)) != (rank, joined):
                continue
            merged += 1
            symbols[left], symbols[right] = joined, -1
            after = following[left] = following[right]
            if after < size:
                before[after] = left
                if merge := merges.get((joined, symbols[after])):
                    heappush(heap, (merge[0], left, merge[1]))
            if before[left] >= 0 and (merge := merges.get((symbols[before[left]], joined))):
                heappush(heap, (merge[0], before[left], merge[1]))
        return size - merged

    def _count_unit(self, unit: str) -> int:
        parts = pieces(unit)
        return sum(map(self.unit_counts.__getitem__, parts)) if len(parts) > 1 else self.count_piece(byte_string(unit))

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special string counts as one."""
        counts = self.unit_counts.__getitem__
        if not any(special in text for special in self.special):
            return sum(map(counts, units(text)))
        parts = self.split_special(text)
        return len(parts) // 2 + sum(sum(map(counts, units(part))) for part in parts[::2])


@lru_cache(maxsize=4)
def _counter(path: str) -> MergeCounter:
    return MergeCounter(load_vocabulary(path))


def count_tokens(text: Column | str, vocabulary_path: str) -> Column:
    """Long column with the number of tokens of a text column."""
    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        count = _counter(vocabulary_path).count
        return pa.array([count(t.as_py() or "") for t in texts], pa.int64())
    return counted(text)
