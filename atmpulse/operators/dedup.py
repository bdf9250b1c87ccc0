"""Keep one copy of every transaction.

The switch log holds exact repeats and re-sent copies of a transaction (same
``trx_id``, later ``ingested_at``). Every count is made over the *first copy*
of each ``trx_id``: the one with the earliest ``ingested_at``.

The first copy is ``min(struct(ingested_at, ...))`` per id: structs compare
field by field, so the minimum is the earliest copy, and equal arrival times
(exact repeats by contract) are settled by the remaining fields, never by
file order. The aggregate is partial: every map task keeps one row per id
before the shuffle, so an id repeated any number of times (even a third of
the log) reaches the shuffle once per task, and ids are near-unique, so no
reducer gets a hot key. Callers pass the columns they need so only those
travel through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEATED_BITS = 27  # 2 million rows of 64 bits


def first_copies(df: DataFrame, columns: Sequence[str] | None = None,
                 key: str = "trx_id", order: str = "ingested_at") -> DataFrame:
    """One row per ``key``: the copy with the smallest ``order``.

    ``columns`` limits the output (and the shuffled data) to those columns;
    the key is always kept, first.
    """
    if columns is None:
        columns = list(df.columns)
    keep = [c for c in columns if c != key]
    fields = [order] + [c for c in keep if c != order]
    first = F.min(F.struct(*[F.col(c) for c in fields])).alias("_first")
    return (df.groupBy(key).agg(first)
              .select(key, *[F.col(f"_first.{c}").alias(c) for c in keep]))


def first_copies_of_wide_rows(df: DataFrame, columns: Sequence[str] | None = None,
                              key: str = "trx_id", order: str = "ingested_at") -> DataFrame:
    """The rows of ``first_copies``, moving only those whose ``key`` may occur again.

    The keys alone are counted first. Those that repeat mark their bits in a
    table of at most ``2 ** (REPEATED_BITS - 6)`` rows, small enough for every task. A row
    whose bit is clear is the only one of its key and stays where it is. The
    others, a few single ones among them, are compared as usual. ``df`` is
    read three times, so it should be a stored table.
    """
    hashed = F.xxhash64(key)
    slot = F.shiftright(hashed.bitwiseAND((1 << REPEATED_BITS) - 1), 6)
    bit = F.expr(f"shiftleft(1L, cast(xxhash64(`{key}`) & 63 AS int))")
    repeated = df.groupBy(key).agg(F.count("*").alias("copies")).where(F.col("copies") > 1)
    marked = repeated.select(slot.alias("_slot"), bit.alias("_bit")).groupBy("_slot").agg(F.bit_or("_bit").alias("_bits"))
    columns = list(dict.fromkeys([key, *(df.columns if columns is None else columns)]))
    rows = df.select(*dict.fromkeys([*columns, order]), slot.alias("_slot")).join(F.broadcast(marked), "_slot", "left")
    may_repeat = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return rows.where(~may_repeat).select(*columns).unionByName(first_copies(rows.where(may_repeat), columns, key, order).select(*columns))
