"""Publishing forecasts and the full refresh cycle.

* ``upsert_forecasts`` replaces stored forecasts by bucket, type and outcome
  (the message type is not part of the key) and leaves every other stored
  row alone; when two new rows share a key, the higher job id wins.
* ``publish_forecasts`` applies that upsert to the store at a path, day by day.
* ``refresh_cycle`` is one run at a point in time: snapshot today, backfill
  yesterday if no summary covers it, forecast every active job and publish.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atmpulse.config import DEFAULT_AS_OF
from atmpulse.functions.buckets import RunWindow
from atmpulse.operators.rollup import ROLLUP_COLUMNS, TRX_COLUMNS, rollup_with_edges
from atmpulse.operators.sinks import (overwrite_table, read_or_empty,
                                      read_table, replace_snapshot, table_exists, upsert)
from atmpulse.plans.common import clean_transactions, transactions
from atmpulse.plans.forecast import STATUS_TABLE, forecast_jobs
from atmpulse.plans.jobs import active_jobs, history_rollup, job_series, templated_history
from atmpulse.plans.rollups import (SNAPSHOT_TABLE, STOPGAP_TABLE, coverage_counts,
                                    previous_day_from_rollup, snapshot_from_rollup,
                                    write_stopgap)
from atmpulse.session import materialize
from atmpulse.sources.tables import FORECAST_STORE, ROLLUP, load_table
from atmpulse.streaming.kept import upsert_kept

STORE_KEY = ["trx_date", "fitur", "is_success"]
STORE_COLUMNS = [f.name for f in FORECAST_STORE.fields]


def winning_rows(new_rows: DataFrame) -> DataFrame:
    """One new row per store key: the one of the highest job id, if job ids are given."""
    if "job_id" not in new_rows.columns:
        return new_rows.select(*STORE_COLUMNS).dropDuplicates()
    w = Window.partitionBy(*STORE_KEY).orderBy(F.col("job_id").desc())
    return (new_rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
                    .select(*STORE_COLUMNS))


def upsert_forecasts(store: DataFrame, new_rows: DataFrame) -> DataFrame:
    return upsert(store.select(*STORE_COLUMNS), winning_rows(new_rows), STORE_KEY)


def publish_forecasts(spark: SparkSession, store_path: str, new_rows: DataFrame) -> DataFrame:
    """Upsert ``new_rows`` into the store at ``store_path``; return the store afterwards.

    The store is partitioned by ``trx_day``, and only the days of the new
    rows are read and written. A store without that column is first laid out
    by day. A rerun with the same new rows writes the same store.
    """
    def by_day(rows: DataFrame) -> DataFrame:
        return rows.withColumn("trx_day", F.to_date("trx_date"))

    if table_exists(spark, store_path):
        store = read_table(spark, store_path, FORECAST_STORE)
        if "trx_day" not in store.columns:
            overwrite_table(by_day(store).repartition("trx_day"), store_path, ["trx_day"])
    upsert_kept(by_day(winning_rows(new_rows)), store_path, STORE_KEY, "trx_day")
    return read_or_empty(spark, store_path, FORECAST_STORE).select(*STORE_COLUMNS)


def covered_days(summary: DataFrame, isocode: int = 210) -> list:
    """Days the long-term summary covers (one small row per day reaches the driver)."""
    days = [r[0] for r in summary.where(F.col("isocode") == F.lit(isocode))
                                 .select(F.to_date("trx_date").alias("d")).distinct().collect()]
    return sorted(days)


def refresh_cycle(spark: SparkSession, source_dir: str, tables_dir: str, store_path: str,
                  as_of: str = DEFAULT_AS_OF, clean_path: str | None = None,
                  use_templates: bool = False) -> DataFrame:
    """One full run at ``as_of``; returns the forecast store afterwards.

    The status of every series goes to the table ``series_status`` under
    ``tables_dir``. With ``use_templates`` the jobs' stored SQL templates
    give the training history.

    The job table is read once. The coverage counts are taken before the
    backfill. The log is deduplicated and rolled up once
    (``rollup_with_edges``, materialised in the shared folder); the
    snapshot, the backfill and the forecast history are all cut from that
    rollup, whose size is the number of groups, not of transactions.
    Without ``clean_path`` the raw log is deduplicated whole. With
    ``clean_path`` (the day-partitioned table of ``ingest_atm_trx``) only
    today, yesterday and the days no summary covers are read, by partition
    pruning.
    """
    window = RunWindow(as_of)
    job_table = materialize(load_table(spark, source_dir, "prediction_jobs"), "job-table")
    summary = load_table(spark, source_dir, "summary_30m")
    if clean_path is not None:
        covered = [d for d in covered_days(summary) if d < window.previous_day.date()]
        trx = clean_transactions(spark, clean_path, TRX_COLUMNS, last_day=window.day_start.date(),
                                 exclude_days=covered)
    else:
        trx = transactions(spark, source_dir, TRX_COLUMNS)
    rolled = materialize(rollup_with_edges(trx), "raw-rollup")

    replace_snapshot(snapshot_from_rollup(rolled, window).sortWithinPartitions("trx_date"),
                     os.path.join(tables_dir, SNAPSHOT_TABLE))

    stopgap_path = os.path.join(tables_dir, STOPGAP_TABLE)
    counts = coverage_counts(summary, read_or_empty(spark, stopgap_path, ROLLUP), window).first()
    coverage = (counts["total_in_summary_daily"], counts["total_in_summary_h1"])
    write_stopgap(spark, previous_day_from_rollup(rolled, window), stopgap_path, coverage)

    jobs = active_jobs(job_table)
    raw = rolled.select(*ROLLUP_COLUMNS)
    if use_templates:
        series = templated_history(job_table, summary, raw, window, coverage)
    else:
        series = job_series(history_rollup(summary, raw, window), jobs)
    rows, status = forecast_jobs(series, jobs, window)
    replace_snapshot(status, os.path.join(tables_dir, STATUS_TABLE))
    return publish_forecasts(spark, store_path, rows)
