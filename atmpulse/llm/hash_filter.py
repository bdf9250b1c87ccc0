"""A set of 64-bit hashes in a fixed number of bits, small enough for every task.

It answers "certainly not in the set" or "perhaps", so it may only thin out
rows that an exact step looks at later. The more hashes it holds the less it
removes; its size and the results of its users stay the same.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 27  # 16 MB


class HashFilter:
    """Tests arrays of unsigned 64-bit hashes."""

    def __init__(self, slots: np.ndarray, bits: np.ndarray):
        self.words = np.zeros(1 << FILTER_BITS - 6, np.uint64)
        self.words[slots] = bits

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """False where a hash is certainly not in the set."""
        slot = (hashes & np.uint64((1 << FILTER_BITS) - 1)) >> np.uint64(6)
        return (self.words[slot.astype(np.int64)] >> (hashes & np.uint64(63))) & np.uint64(1) > 0


def broadcast_filter(hashes: DataFrame, column: str) -> Broadcast:
    """The filter of a long column, sent to all executors. The driver gets 2 million rows at most."""
    place = F.col(column).bitwiseAND((1 << FILTER_BITS) - 1)
    bits = hashes.select(F.shiftright(place, 6).alias("slot"), F.expr(f"shiftleft(1L, cast({column} & 63 AS int))").alias("bit")) \
        .groupBy("slot").agg(F.bit_or("bit").alias("bits")).toArrow()
    found = HashFilter(bits["slot"].to_numpy(), bits["bits"].to_numpy().view(np.uint64))
    return hashes.sparkSession.sparkContext.broadcast(found)
