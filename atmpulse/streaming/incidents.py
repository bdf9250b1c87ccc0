"""Incidents of system failures, kept current while transactions stream in.

The stream keeps one row per half hour and transaction type: its counts, and
the earliest moment at which they were alarming. ``read_failure_incidents``
joins neighbouring alarming half hours whenever the table is read, so a late
row that extends, joins or ends an incident leaves nothing else to repair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from atmpulse.config import BUCKET_MINUTES, FINANCIAL_RESPONSE, GAGAL_SISTEM
from atmpulse.functions.buckets import floor_to_bucket
from atmpulse.functions.outcome import classify_outcome
from atmpulse.operators.sinks import null_safe_equal, read_or_empty
from atmpulse.plans.incidents import join_buckets
from atmpulse.streaming.kept import upsert_kept

KEYS = ["trx_date", "fitur"]
# Counts up to the latest moment, and those before it: more rows of that moment may follow in the next micro-batch.
_STATE = ("struct<total:bigint,failed:bigint,known_at:timestamp_ntz,last_at:timestamp_ntz,"
          "earlier_total:bigint,earlier_failed:bigint,earlier_known_at:timestamp_ntz>")
HALF_HOURS = f"trx_date timestamp_ntz, fitur string, state {_STATE}, before {_STATE}, batch_id bigint, trx_day date"


def alarming(total: Column, failed: Column, min_volume: int, min_share: float) -> Column:
    """Whether a half hour has enough traffic and a share of system failures to worry about."""
    return (total >= F.lit(int(min_volume))) & (F.try_divide(failed, total) >= F.lit(float(min_share)))


def newly_arrived(stream: DataFrame, isocode: int = FINANCIAL_RESPONSE) -> DataFrame:
    """The first copy of every transaction id, in the micro-batch that brings it.

    All copies inside a micro-batch are compared, so neither files nor splits
    need an order. The clock stands still during a micro-batch: an id whose
    first and last clock readings agree has not been seen before.
    """
    counts = F.coalesce(F.col("isocode") == F.lit(int(isocode)), F.lit(False))
    copy = F.struct("ingested_at", F.when(counts, floor_to_bucket("tanggal")).alias("trx_date"), "fitur",
                    (classify_outcome("responcode") == GAGAL_SISTEM).alias("failed"))
    return stream.select("trx_id", copy.alias("copy"), F.current_timestamp().alias("clock")).groupBy("trx_id").agg(
        F.min("copy").alias("copy"), F.min("clock").alias("first_clock"), F.max("clock").alias("last_clock"))


def add_arrivals(held: DataFrame, arrived: DataFrame, batch_id: int, min_volume: int, min_share: float) -> DataFrame:
    """The half hours that ``arrived`` (trx_date, fitur, ingested_at, failed) changes, with their new state.

    ``held`` are the half hours so far. A row that this very micro-batch
    wrote before a stop starts again from its state before it. Counts are
    summed per moment first; the running total then covers the moments of one
    half hour, type and micro-batch.
    """
    new = arrived.groupBy(*KEYS, F.col("ingested_at").alias("at")).agg(
        F.count("*").alias("total"), F.count_if("failed").alias("failed"))
    changed = arrived.select(*KEYS).distinct()
    begun = held.join(changed, null_safe_equal(held, changed, KEYS), "left_semi").select(
        *KEYS, F.when(F.col("batch_id") == batch_id, F.col("before")).otherwise(F.col("state")).alias("s")).where("s is not null")
    # What is held counts as two moments: all before the latest one (at NULL, which sorts first), and the latest.
    earlier = begun.select(*KEYS, F.lit(None).cast("timestamp_ntz").alias("at"), F.col("s.earlier_total").alias("total"),
                           F.col("s.earlier_failed").alias("failed"), F.col("s.earlier_known_at").alias("known_at"), F.col("s").alias("before"))
    latest = begun.select(*KEYS, F.col("s.last_at").alias("at"), (F.col("s.total") - F.col("s.earlier_total")).alias("total"),
                          (F.col("s.failed") - F.col("s.earlier_failed")).alias("failed"))
    moments = new.unionByName(latest).unionByName(earlier, allowMissingColumns=True).groupBy(*KEYS, "at").agg(
        F.sum("total").alias("n"), F.sum("failed").alias("n_failed"), F.min("known_at").alias("known_at"), F.first("before", True).alias("before"))

    so_far = Window.partitionBy(*KEYS).orderBy("at")
    running = moments.withColumn("total", F.sum("n").over(so_far)).withColumn("failed", F.sum("n_failed").over(so_far)).withColumn(
        "known_at", F.coalesce("known_at", F.when(alarming(F.col("total"), F.col("failed"), min_volume, min_share), F.col("at")))).withColumn(
        "known_at", F.min("known_at").over(so_far))
    fields = ["total", "failed", "known_at"]
    with_earlier = running.withColumn("earlier_known_at", F.lag("known_at").over(so_far))
    last = F.max_by(F.struct(*fields, F.col("at").alias("last_at"), (F.col("total") - F.col("n")).alias("earlier_total"),
                             (F.col("failed") - F.col("n_failed")).alias("earlier_failed"), "earlier_known_at"), "at")
    return with_earlier.groupBy(*KEYS).agg(last.cast(_STATE).alias("state"), F.first("before", True).alias("before")).select(
        *KEYS, "state", "before", F.lit(batch_id).cast("bigint").alias("batch_id"), F.to_date("trx_date").alias("trx_day"))


def keep_half_hours(arrived: DataFrame, path: str, batch_id: int, min_volume: int, min_share: float) -> None:
    """Bring the half hours at ``path`` up to date; repeating the latest micro-batch changes nothing."""
    arrived = arrived.persist()
    try:
        days = [row["day"] for row in arrived.select(F.to_date("trx_date").alias("day")).distinct().collect()]
        held = read_or_empty(arrived.sparkSession, path, HALF_HOURS).where(F.col("trx_day").isin(days))
        upsert_kept(add_arrivals(held, arrived, batch_id, min_volume, min_share), path, KEYS, "trx_day")
    finally:
        arrived.unpersist()


def start_failure_incidents(stream: DataFrame, half_hours_path: str, checkpoint: str, min_volume: int = 20,
                            min_share: float = 0.10, trigger: dict | None = None) -> StreamingQuery:
    """Keep the half hours that ``read_failure_incidents`` reads, with the same parameters.

    Micro-batches must follow each other in ``ingested_at`` order; where one
    ends and the next begins makes no difference.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.where("first_clock = last_clock").select("copy.*").where("trx_date is not null")
        keep_half_hours(arrived, half_hours_path, batch_id, min_volume, min_share)

    writer = (newly_arrived(stream).writeStream.queryName("failure_incidents").outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_failure_incidents(spark: SparkSession, half_hours_path: str, min_volume: int = 20, min_share: float = 0.10) -> DataFrame:
    """One row per run of alarming half hours of a type, with the earliest moment it could be known."""
    rows = read_or_empty(spark, half_hours_path, HALF_HOURS).select(*KEYS, "state.total", "state.failed", "state.known_at")
    spikes = rows.where(alarming(F.col("total"), F.col("failed"), min_volume, min_share))
    return join_buckets(spikes, ["fitur"]).groupBy("fitur", "started_at").agg(
        (F.max("trx_date") + F.make_dt_interval(mins=F.lit(BUCKET_MINUTES))).alias("ended_at"),
        F.sum("total").alias("total"), F.sum("failed").alias(GAGAL_SISTEM),
        F.max(F.col("failed") / F.col("total")).alias("peak_share"), F.min("known_at").alias("known_at"))
