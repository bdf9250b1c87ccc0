"""What went wrong and how it ended: incidents, and failures that customers repaired.

* ``failure_recovery`` - how many transactions lost to system failures were
  completed soon afterwards with the same card, and whether at the same terminal.
* ``anomaly_incidents`` - neighbouring anomalous half hours joined into
  incidents, with the response code and terminal most involved.

Both work on ``common.financial_rows``: each transaction once, with its bucket
and outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atmpulse.config import BUCKET_MINUTES, GAGAL_SISTEM, SUKSES
from atmpulse.plans.common import financial_rows
from atmpulse.plans.monitoring import flag_against_forecast, stored_forecasts
from atmpulse.session import materialize
from atmpulse.sources.tables import load_table


def failure_recovery(rows: DataFrame, within_minutes: int = 15) -> DataFrame:
    """Per bucket and type: failures, those recovered, and those recovered at the same terminal.

    A failure is recovered by a success of the same card and type that comes
    later, by ``within_minutes`` at most. Rows meet in cells as long as that
    time: a success goes to its own cell and to the one before, so a failure
    finds all that may count in its cell, and no task needs a card's whole
    history. Rows without card or type match nothing and stay by themselves.
    """
    width = within_minutes * 60_000_000
    known = F.col("card_token").isNotNull() & F.col("fitur").isNotNull()
    success, failure = F.col("is_success") == SUKSES, F.col("is_success") == GAGAL_SISTEM
    timed = rows.where(failure | (success & known)).select(
        "trx_date", "fitur", "card_token", "terminal_id", success.alias("success"), F.when(~known, F.col("trx_id")).alias("alone"),
        F.expr("timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01 00:00:00', tanggal)").alias("micros"))
    cell = F.floor(F.col("micros") / width)
    dealt = timed.withColumn("cell", F.explode(F.when(F.col("success"), F.array(cell, cell - 1)).otherwise(F.array(cell))))
    card = ["card_token", "fitur", "cell", "alone"]

    def soon(keys: list[str], counts) -> F.Column:
        """Whether the next success among the later rows of the group comes in time."""
        later = Window.partitionBy(*keys).orderBy(F.desc("micros")).rangeBetween(Window.unboundedPreceding, -1)
        following = F.min(F.when(counts, F.col("micros"))).over(later)
        return F.coalesce(following - F.col("micros") <= width, F.lit(False))
    judged = dealt.withColumn("recovered", soon(card, F.col("success"))).withColumn(
        "recovered_here", soon([*card, "terminal_id"], F.col("success") & F.col("terminal_id").isNotNull()))
    return judged.where(~F.col("success")).groupBy("trx_date", "fitur").agg(
        F.count("*").alias("failures"), F.count_if("recovered").alias("recovered"), F.count_if("recovered_here").alias("recovered_here")
    ).withColumn("recovery_rate", F.col("recovered") / F.col("failures"))


def run_failure_recovery(spark: SparkSession, source_dir: str, within_minutes: int = 15) -> DataFrame:
    return failure_recovery(financial_rows(spark, source_dir, ["fitur", "terminal_id", "card_token"]), within_minutes)


def join_buckets(flags: DataFrame, keys: list[str]) -> DataFrame:
    """``flags`` with ``started_at``: the first of the neighbouring buckets with equal ``keys``.

    Works on one row per bucket and key, so a window never holds more than
    the calendar has half hours.
    """
    order = Window.partitionBy(*keys).orderBy("trx_date")
    follows = F.lag("trx_date").over(order) + F.make_dt_interval(mins=F.lit(BUCKET_MINUTES)) == F.col("trx_date")
    return flags.withColumn("_begins", F.when(~F.coalesce(follows, F.lit(False)), F.col("trx_date"))).withColumn(
        "started_at", F.max("_begins").over(order)).drop("_begins")


def most_frequent(counted: DataFrame, incident: list[str], column: str) -> DataFrame:
    """Per incident the non-null value of ``column`` with most transactions, ties to the lowest, with its count.

    The result has ``main`` (value and n) and ``values``, how many there are.
    """
    per_value = counted.where(F.col(column).isNotNull()).groupBy(*incident, column).agg(F.sum("n").alias("n"))
    return per_value.groupBy(*incident).agg(
        F.min(F.struct((-F.col("n")).alias("less"), F.col(column).alias("value"))).alias("main"), F.count("*").alias("values"))


def anomaly_incidents(rows: DataFrame, store: DataFrame, ratio: float = 1.5) -> DataFrame:
    """Incidents of half hours whose volume runs above (high) or below (low) the stored forecast.

    Covers the time that the forecasts in ``store`` span. The log is
    aggregated once, to counts per bucket, terminal and code; all else is
    taken from those.
    """
    span = store.agg(F.min("trx_date").alias("first"), F.max("trx_date").alias("last"))
    bucket = ["trx_date", "fitur", "is_success"]
    counted = materialize(rows.join(F.broadcast(span), F.col("trx_date").between(F.col("first"), F.col("last"))).groupBy(
        *bucket, "terminal_id", "responcode").agg(F.count("*").alias("n")), "bucket-counts")
    actual = counted.groupBy(*bucket).agg(F.sum("n").alias("actual_trx"))
    flags = flag_against_forecast(actual, stored_forecasts(store), ratio).where(F.col("flag").isin("high", "low"))
    buckets = materialize(join_buckets(flags, ["fitur", "is_success", "flag"]), "incident-buckets")

    incident = ["fitur", "is_success", "started_at"]
    involved = counted.join(buckets.select(*bucket, "started_at"), bucket)
    codes = most_frequent(involved, incident, "responcode").select(*incident, F.col("main.value").alias("main_responcode"))
    terminals = most_frequent(involved, incident, "terminal_id").select(
        *incident, F.col("values").alias("terminals"), F.col("main.value").alias("main_terminal"), (-F.col("main.less")).alias("main_terminal_trx"))
    return buckets.groupBy(*incident, "flag").agg(
        (F.max("trx_date") + F.make_dt_interval(mins=F.lit(BUCKET_MINUTES))).alias("ended_at"),
        F.sum("actual_trx").alias("actual_trx"), F.sum("forecast_trx").alias("forecast_trx")
    ).join(codes, incident, "left").join(terminals, incident, "left").select(
        "fitur", "is_success", "flag", "started_at", "ended_at", "actual_trx", "forecast_trx", F.coalesce("terminals", F.lit(0)).alias("terminals"),
        "main_responcode", "main_terminal", F.coalesce("main_terminal_trx", F.lit(0)).alias("main_terminal_trx"))


def run_anomaly_incidents(spark: SparkSession, source_dir: str, ratio: float = 1.5) -> DataFrame:
    return anomaly_incidents(financial_rows(spark, source_dir, ["fitur", "terminal_id"]), load_table(spark, source_dir, "forecast_store"), ratio)
