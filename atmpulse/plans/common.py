"""Shared first steps of the jobs: load the log and keep first copies."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmpulse.config import FINANCIAL_RESPONSE
from atmpulse.functions.buckets import floor_to_bucket, ntz_literal
from atmpulse.functions.outcome import classify_outcome
from atmpulse.operators.dedup import first_copies
from atmpulse.sources.tables import load_table


def transactions(spark: SparkSession, source_dir: str, columns: Sequence[str],
                 since: _dt.datetime | None = None, until: _dt.datetime | None = None,
                 clean_path: str | None = None) -> DataFrame:
    """First copies of the log, limited to ``columns`` (plus ``trx_id``).

    From the loaded log at ``clean_path`` only the partitions of the days
    from ``since`` to ``until`` are read, without any shuffle. Otherwise the
    raw log under ``source_dir`` is deduplicated.

    With ``since`` and ``until`` (inclusive) only ids with a copy in that
    time are shuffled. All their copies are compared, so a first copy may
    still lie outside; callers filter the result by time.
    """
    if clean_path is not None:
        return clean_transactions(spark, clean_path, columns, since and since.date(), until and until.date())
    log = load_table(spark, source_dir, "atm_trx")
    if since is not None and until is not None:
        inside = log.where(F.col("tanggal").between(ntz_literal(since), ntz_literal(until)))
        log = log.join(inside.select("trx_id").distinct(), "trx_id", "left_semi")
    return first_copies(log, columns)


def financial_rows(spark: SparkSession, source_dir: str, columns: Sequence[str],
                   isocode: int | None = FINANCIAL_RESPONSE,
                   since: _dt.datetime | None = None, until: _dt.datetime | None = None,
                   clean_path: str | None = None) -> DataFrame:
    """First copies with a time and (unless ``isocode`` is None) that message type.

    Adds ``trx_date`` (half-hour bucket), ``trx_day`` (calendar date) and
    ``is_success`` (outcome class).
    """
    cols = list(dict.fromkeys(list(columns) + ["tanggal", "isocode", "responcode"]))
    df = transactions(spark, source_dir, cols, since, until, clean_path).where(F.col("tanggal").isNotNull())
    if isocode is not None:
        df = df.where(F.col("isocode") == F.lit(int(isocode)))
    return with_labels(df)


def with_labels(df: DataFrame) -> DataFrame:
    return (df.withColumn("trx_date", floor_to_bucket("tanggal"))
              .withColumn("trx_day", F.to_date("tanggal"))
              .withColumn("is_success", classify_outcome("responcode")))


def clean_transactions(spark: SparkSession, clean_path: str, columns: Sequence[str],
                       first_day=None, last_day=None, exclude_days: Sequence = ()) -> DataFrame:
    """Rows of the clean table that ``ingest_atm_trx`` writes, for a range of days.

    That table already holds one first copy per transaction with a time and
    a message type, partitioned by ``trx_day``, so the day filters prune
    whole partitions and no deduplication is needed. It lacks only the rows
    the load quarantines (no time or no message type), which no
    message-type-filtered rollup counts.
    """
    df = spark.read.parquet(clean_path)
    if first_day is not None:
        df = df.where(F.col("trx_day") >= F.lit(first_day))
    if last_day is not None:
        df = df.where(F.col("trx_day") <= F.lit(last_day))
    if exclude_days:
        df = df.where(~F.col("trx_day").isin(list(exclude_days)))
    return df.select("trx_id", *[c for c in columns if c != "trx_id"])
