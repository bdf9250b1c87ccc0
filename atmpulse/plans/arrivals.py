"""Keeping the loaded log and the long-term summary current as transactions arrive.

One run takes one window of arrival times. Late transactions belong to days
that were summarised before, so the run summarises every day that got a new
row again, from the loaded log's partitions of those days alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmpulse.operators.rollup import ROLLUP_COLUMNS, rollup_30m
from atmpulse.operators.sinks import replace_partitions, table_exists
from atmpulse.plans.ingest import LOG_TABLE, load_arrivals, read_log
from atmpulse.plans.rollups import SUMMARY_TABLE, seed_summary
from atmpulse.session import materialize, run_dir
from atmpulse.sources.tables import load_table


def refresh_summary(spark: SparkSession, log_path: str, summary_path: str, load: str) -> DataFrame:
    """Summarise the days that ``load`` brought rows for and replace them in the summary.

    Returns the new summary rows with ``new_trx``, how many of each group's
    transactions the load brought. Days, and their rows, that it did not
    touch stay as they are.
    """
    log = read_log(spark, log_path)
    touched = log.where(F.col("loaded") == load).select("trx_day").distinct()
    rows = log.join(touched, "trx_day", "left_semi")
    restated = materialize(rollup_30m(rows, more={"new_trx": F.count_if(F.col("loaded") == load)}), "restated-days")
    replace_partitions(restated.select(*ROLLUP_COLUMNS, F.to_date("trx_date").alias("trx_day")), summary_path, "trx_day")
    return restated


def incremental_refresh(raw: DataFrame, log_path: str, summary_path: str, from_time: str, to_time: str) -> DataFrame:
    """Load one window of arrivals and restate the summary of the days it touches.

    A run that stopped midway is finished by running the same window again.
    """
    load = load_arrivals(raw, log_path, from_time, to_time)
    return refresh_summary(raw.sparkSession, log_path, summary_path, load)


def run_incremental_refresh(spark: SparkSession, source_dir: str, from_time: str = "2026-02-27 00:00:00",
                            to_time: str = "2026-02-28 00:00:00", tables_dir: str | None = None) -> DataFrame:
    """One window's refresh of the tables under ``tables_dir``.

    Where there are none yet, the log starts with all earlier arrivals and
    the summary with the one under ``source_dir``.
    """
    tables_dir = tables_dir or run_dir(spark, source_dir, "incremental_refresh")
    log_path, summary_path = os.path.join(tables_dir, LOG_TABLE), os.path.join(tables_dir, SUMMARY_TABLE)
    raw = load_table(spark, source_dir, "atm_trx")
    if not table_exists(spark, log_path):
        load_arrivals(raw, log_path, None, from_time)
    seed_summary(spark, load_table(spark, source_dir, "summary_30m"), summary_path)
    return incremental_refresh(raw, log_path, summary_path, from_time, to_time)
