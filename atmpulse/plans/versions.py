"""Every version of the half-hour summary, as late transactions changed it.

A report is made at every half hour from what has arrived by then. Keeping
when each summary row held makes any past report reproducible: its rows are
those with ``valid_from <= run`` and ``valid_to > run`` (or none yet).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atmpulse.config import BUCKET_MINUTES
from atmpulse.functions.buckets import floor_to_bucket
from atmpulse.operators.rollup import ROLLUP_KEY
from atmpulse.plans.common import financial_rows


def summary_versions(rows: DataFrame) -> DataFrame:
    """All versions of the rollup of ``rows``, which have each transaction once, with its first arrival.

    Transactions are added up per group and first run that saw them, and the
    sums run on from there. A group changes at most once per half hour until
    its last late row, so it stays small whatever the traffic.
    """
    floor = floor_to_bucket("ingested_at")
    run = F.when(floor == F.col("ingested_at"), floor).otherwise(floor + F.make_dt_interval(mins=F.lit(BUCKET_MINUTES)))
    changes = rows.groupBy(*ROLLUP_KEY, "is_success", run.alias("valid_from")).agg(F.count("*").alias("trx"), F.sum("amount").alias("amount"))
    order = Window.partitionBy(*ROLLUP_KEY).orderBy("valid_from")
    return changes.select(
        *ROLLUP_KEY, "valid_from", F.lead("valid_from").over(order).alias("valid_to"), F.sum("trx").over(order).alias("total_trx"),
        F.sum("amount").over(order).cast("decimal(28,2)").alias("total_amount"), "is_success")


def run_summary_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return summary_versions(financial_rows(spark, source_dir, ["fitur", "amount", "ingested_at"]))
