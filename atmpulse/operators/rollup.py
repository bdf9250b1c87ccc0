"""The half-hour rollup of transactions.

Groups transactions by bucket, transaction type (``fitur``), message type
(``isocode``) and response code, counting rows and summing amounts, and
labels each group with the outcome class of its code. NULL is a group value
in every key; empty buckets give no row.

Spark plans this as a partial hash aggregate on the map side, one shuffle of
the (small) partial groups and a final aggregate, so the shuffle is bounded
by the number of groups, not the number of transactions. The outcome class
depends only on the response code, a group key, so it is computed once per
group after the aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atmpulse.config import (BUCKET_MINUTES, SUCCESS_CODES,
                             SYSTEM_FAILURE_CODES)
from atmpulse.functions.buckets import floor_to_bucket
from atmpulse.functions.outcome import classify_outcome

ROLLUP_COLUMNS = ["trx_date", "fitur", "isocode", "responcode", "total_trx",
                  "total_amount", "is_success"]
ROLLUP_KEY = ["trx_date", "fitur", "isocode", "responcode"]
TRX_COLUMNS = ["tanggal", "fitur", "isocode", "responcode", "amount"]


def rollup_30m(trx: DataFrame, width: int = BUCKET_MINUTES,
               success_codes: Sequence[str] = SUCCESS_CODES,
               system_codes: Sequence[str] = SYSTEM_FAILURE_CODES,
               more: dict[str, Column] | None = None) -> DataFrame:
    """Roll transactions (``tanggal, fitur, isocode, responcode, amount``) up.

    ``more`` names further aggregates of every group, to append.

    Rows without a time are skipped. ``total_amount`` skips NULL amounts and
    is NULL when every amount of the group is NULL.
    """
    return (trx.where(F.col("tanggal").isNotNull())
               .groupBy(floor_to_bucket("tanggal", width).alias("trx_date"),
                        "fitur", "isocode", "responcode")
               .agg(F.count(F.lit(1)).alias("total_trx"),
                    F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
                    *[column.alias(name) for name, column in (more or {}).items()])
               .withColumn("is_success",
                           classify_outcome("responcode", success_codes, system_codes))
               .select(*ROLLUP_COLUMNS, *(more or {})))


def rollup_with_edges(trx: DataFrame, width: int = BUCKET_MINUTES) -> DataFrame:
    """The rollup plus, per group, the rows timed exactly at the bucket start.

    ``edge_trx`` and ``edge_amount`` count and sum the rows whose time equals
    their bucket's start. A window ending exactly on a bucket start (an
    intraday cutoff) includes those rows of its last bucket and no others,
    so one rollup of the log answers every such window without going back to
    the rows.
    """
    at_start = F.col("tanggal") == F.col("trx_date")
    return (trx.where(F.col("tanggal").isNotNull())
               .withColumn("trx_date", floor_to_bucket("tanggal", width))
               .groupBy("trx_date", "fitur", "isocode", "responcode")
               .agg(F.count(F.lit(1)).alias("total_trx"),
                    F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
                    F.count_if(at_start).alias("edge_trx"),
                    F.sum(F.when(at_start, F.col("amount"))).cast("decimal(28,2)").alias("edge_amount"))
               .withColumn("is_success", classify_outcome("responcode")))


def filter_message_type(trx: DataFrame, isocode: int | None) -> DataFrame:
    """Keep one message type; ``None`` keeps every type, NULL included."""
    if isocode is None:
        return trx
    return trx.where(F.col("isocode") == F.lit(int(isocode)))
