"""Split ordered items into ``n`` contiguous chunks of near-equal size.

With ``N`` items, the first ``N mod n`` chunks hold ``N div n + 1`` items and
the rest ``N div n``; when ``N < n`` the last chunks are empty and give no
rows.

Each item needs its global position. Rather than a window over the whole
table (which runs in a single task), the items are range-partitioned and
sorted within partitions, every row takes its position inside its partition
from ``monotonically_increasing_id``, and each partition's offset comes from
a running sum over the per-partition counts: one small row per partition,
joined back by broadcast. The ranked rows are written to the shared folder first so the
positions and the counts are read from the same materialised partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atmpulse.session import materialize

_LOCAL_BITS = 33


def global_positions(items: DataFrame, order_col: str, partitions: int | None = None) -> DataFrame:
    """``items`` with a 0-based ``pos`` in ascending ``order_col`` order."""
    spark = items.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = (items.repartitionByRange(parts, F.col(order_col))
                   .sortWithinPartitions(order_col)
                   .withColumn("_mid", F.monotonically_increasing_id()))
    ranked = materialize(ranked, "chunk-positions")
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid") - F.shiftleft(part, _LOCAL_BITS)
    counts = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    return (ranked.withColumn("_part", part).withColumn("_local", local)
                  .join(F.broadcast(offsets), "_part")
                  .withColumn("pos", F.col("_offset") + F.col("_local"))
                  .drop("_mid", "_part", "_local", "_offset"))


def chunk_of(pos, total, n: int):
    """1-based chunk of the item at 0-based ``pos`` among ``total`` items."""
    q = F.floor(total / F.lit(n))
    rem = total - q * F.lit(n)
    big = (q + 1) * rem
    return F.when(pos < big, F.floor(pos / (q + 1)) + 1) \
            .otherwise(rem + F.floor((pos - big) / q) + 1).cast("int")


def balanced_chunks(items: DataFrame, order_col: str, n: int = 16) -> DataFrame:
    """``(order_col, chunk)`` for every item, chunks numbered 1 to ``n``."""
    if int(n) < 1:
        raise ValueError("the number of chunks must be at least 1")
    positioned = global_positions(items.select(order_col), order_col)
    total = positioned.select(F.count(F.lit(1))).scalar()
    return positioned.select(order_col, chunk_of(F.col("pos"), total, int(n)).alias("chunk"))
