"""Half-hour rollups and the tables built from them.

* ``rollup_30m`` - the rollup over the whole log.
* ``intraday_snapshot`` - today so far, replacing the realtime snapshot table.
* ``coverage_report`` / ``backfill_previous_day`` - whether yesterday is in a
  summary yet, and if not, a stopgap rollup of yesterday.
* ``daily_summary_append`` / ``summary_backfill_range`` - maintain the
  long-term summary by replacing whole days.
* ``snapshot_history_append`` - keep every run's snapshot, stamped.
* ``configured_rollup`` - the rollup driven by the settings table.
* ``outcome_labels`` / ``bucket_labels`` - per-transaction labels.

Each job has a DataFrame-level function and a ``run_*`` function that reads
the tables under a source folder and, where the job maintains a table, writes
it under a tables folder.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmpulse.config import (BUCKET_MINUTES, DEFAULT_AS_OF, FINANCIAL_RESPONSE,
                             SUCCESS_CODES, SYSTEM_FAILURE_CODES)
from atmpulse.functions.buckets import (RunWindow, bucket_label, check_width,
                                        floor_to_bucket, ntz_literal, parse_day)
from atmpulse.functions.outcome import classify_outcome
from atmpulse.operators.rollup import (ROLLUP_COLUMNS, TRX_COLUMNS,
                                       filter_message_type, rollup_30m)
from atmpulse.operators.settings import lookup_settings
from atmpulse.operators.sinks import (append_rows, overwrite_table, read_or_empty, read_table,
                                      replace_partitions, replace_snapshot,
                                      table_exists)
from atmpulse.plans.common import transactions
from atmpulse.session import materialize, run_dir
from atmpulse.sources.tables import ROLLUP, load_table

# Tables the jobs maintain, relative to a tables folder.
SNAPSHOT_TABLE = "realtime_snapshot"
STOPGAP_TABLE = "summary_previous_day"
HISTORY_TABLE = "snapshot_history"
SUMMARY_TABLE = "summary_30m"


# --------------------------------------------------------------------------
# DataFrame-level jobs


def intraday_rows(trx: DataFrame, window: RunWindow,
                  isocode: int = FINANCIAL_RESPONSE) -> DataFrame:
    """Rows of today up to the cutoff, both ends inclusive."""
    return (filter_message_type(trx, isocode)
            .where(F.col("tanggal").between(ntz_literal(window.day_start),
                                            ntz_literal(window.cutoff))))


def previous_day_rows(trx: DataFrame, window: RunWindow,
                      isocode: int = FINANCIAL_RESPONSE) -> DataFrame:
    """Rows of yesterday, half-open ``[midnight - 1 day, midnight)``."""
    return (filter_message_type(trx, isocode)
            .where((F.col("tanggal") >= ntz_literal(window.previous_day))
                   & (F.col("tanggal") < ntz_literal(window.day_start))))


def day_rows(trx: DataFrame, first_day: _dt.date, last_day: _dt.date) -> DataFrame:
    """Rows whose time falls on ``first_day`` to ``last_day`` inclusive."""
    lo = _dt.datetime.combine(first_day, _dt.time())
    hi = _dt.datetime.combine(last_day + _dt.timedelta(days=1), _dt.time())
    return trx.where((F.col("tanggal") >= ntz_literal(lo)) & (F.col("tanggal") < ntz_literal(hi)))


def snapshot_from_rollup(rolled: DataFrame, window: RunWindow,
                         isocode: int = FINANCIAL_RESPONSE) -> DataFrame:
    """Today's snapshot from a ``rollup_with_edges`` of the log.

    Buckets from midnight up to the cutoff bucket hold only rows inside the
    window; of the cutoff bucket only the rows exactly at the cutoff count.
    """
    mine = rolled.where(F.col("isocode") == F.lit(int(isocode)))
    whole = mine.where((F.col("trx_date") >= ntz_literal(window.day_start))
                       & (F.col("trx_date") < ntz_literal(window.cutoff))).select(*ROLLUP_COLUMNS)
    edge = (mine.where((F.col("trx_date") == ntz_literal(window.cutoff)) & (F.col("edge_trx") > 0))
                .select("trx_date", "fitur", "isocode", "responcode", F.col("edge_trx").alias("total_trx"),
                        F.col("edge_amount").alias("total_amount"), "is_success"))
    return whole.unionByName(edge)


def previous_day_from_rollup(rolled: DataFrame, window: RunWindow,
                             isocode: int = FINANCIAL_RESPONSE) -> DataFrame:
    """Yesterday's rollup rows (yesterday's bounds fall on bucket starts)."""
    return (rolled.where((F.col("isocode") == F.lit(int(isocode)))
                         & (F.col("trx_date") >= ntz_literal(window.previous_day))
                         & (F.col("trx_date") < ntz_literal(window.day_start)))
                  .select(*ROLLUP_COLUMNS))


def coverage_counts(summary: DataFrame, stopgap: DataFrame, window: RunWindow,
                    isocode: int = FINANCIAL_RESPONSE) -> DataFrame:
    """One row: summary rows of yesterday in the long-term and stopgap tables.

    Both tables are scanned with the day filter pushed down and counted in a
    single aggregate over their union, so no join is needed.
    """
    def rows_of_yesterday(df: DataFrame, tag: str) -> DataFrame:
        return (df.where((F.col("trx_date") >= ntz_literal(window.previous_day))
                         & (F.col("trx_date") < ntz_literal(window.day_start))
                         & (F.col("isocode") == F.lit(int(isocode))))
                  .select(F.lit(tag).alias("src")))

    both = rows_of_yesterday(summary, "daily").unionByName(rows_of_yesterday(stopgap, "h1"))
    return both.agg(F.count_if(F.col("src") == "daily").cast("bigint").alias("total_in_summary_daily"),
                    F.count_if(F.col("src") == "h1").cast("bigint").alias("total_in_summary_h1"))


def snapshot_rows(snapshot: DataFrame, as_of: _dt.datetime) -> DataFrame:
    return snapshot.select(ntz_literal(as_of).alias("snapshot_at"), *ROLLUP_COLUMNS)


def configured_rollup_params(settings: DataFrame, group: str = "rollup") -> dict:
    """Bucket width, message type and code lists from the settings table.

    Only the one folded group row reaches the driver.
    """
    rows = lookup_settings(settings).where(F.col("key_group") == F.lit(group)).collect()
    conf = dict(rows[0]["settings"]) if rows else {}

    def codes(name: str, default) -> tuple[str, ...]:
        text = conf.get(name)
        if text is None:
            return tuple(default)
        return tuple(c for c in text.split(",") if c != "")

    width = int(conf["bucket_minutes"]) if conf.get("bucket_minutes") else BUCKET_MINUTES
    iso = conf.get("isocode")
    return {
        "width": check_width(width),
        "isocode": int(iso) if iso not in (None, "") else FINANCIAL_RESPONSE,
        "success_codes": codes("success_codes", SUCCESS_CODES),
        "system_codes": codes("system_codes", SYSTEM_FAILURE_CODES),
    }


# --------------------------------------------------------------------------
# Jobs over a source folder


def run_rollup_30m(spark: SparkSession, source_dir: str,
                   isocode: int | None = FINANCIAL_RESPONSE) -> DataFrame:
    """Half-hour rollup of the whole log for one message type (None: all)."""
    trx = transactions(spark, source_dir, TRX_COLUMNS)
    return rollup_30m(filter_message_type(trx, isocode))


def run_intraday_snapshot(spark: SparkSession, source_dir: str,
                          as_of: str = DEFAULT_AS_OF, tables_dir: str | None = None,
                          clean_path: str | None = None) -> DataFrame:
    """Roll today up to the cutoff and replace the realtime snapshot with it.

    An empty result keeps the previous snapshot. Returns today's rows in
    bucket order. With ``clean_path`` (the table ``ingest_atm_trx`` writes)
    only today's partition is read; otherwise the raw log is deduplicated.
    """
    window = RunWindow(as_of)
    tables_dir = tables_dir or run_dir(spark, source_dir, "intraday_snapshot")
    path = os.path.join(tables_dir, SNAPSHOT_TABLE)
    trx = transactions(spark, source_dir, TRX_COLUMNS, window.day_start, window.cutoff, clean_path)
    rows = rollup_30m(intraday_rows(trx, window))
    written = replace_snapshot(rows.sortWithinPartitions("trx_date"), path)
    if written == 0:
        return rows.orderBy("trx_date")
    return read_table(spark, path, ROLLUP).orderBy("trx_date")


def run_coverage_report(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                        tables_dir: str | None = None) -> DataFrame:
    """How many summary rows of yesterday the long-term and stopgap tables hold."""
    window = RunWindow(as_of)
    tables_dir = tables_dir or run_dir(spark, source_dir, "coverage_report")
    summary = load_table(spark, source_dir, "summary_30m")
    stopgap = read_or_empty(spark, os.path.join(tables_dir, STOPGAP_TABLE), ROLLUP)
    return coverage_counts(summary, stopgap, window)


def write_stopgap(spark: SparkSession, rows: DataFrame, stopgap_path: str,
                  coverage: tuple[int, int]) -> DataFrame:
    """Replace the stopgap table with yesterday's rollup ``rows`` when the gate is open.

    The gate is open when both coverage counts are 0. Returns the rows
    written (empty when the gate is closed or there are no rows).
    """
    empty = spark.createDataFrame([], ROLLUP)
    if coverage[0] != 0 or coverage[1] != 0:
        return empty
    if replace_snapshot(rows, stopgap_path) == 0:
        return empty
    return read_table(spark, stopgap_path, ROLLUP)


def backfill_previous_day(spark: SparkSession, trx: DataFrame, summary: DataFrame,
                          stopgap_path: str, window: RunWindow,
                          coverage: tuple[int, int] | None = None) -> DataFrame:
    """Write yesterday's rollup to the stopgap table when no summary covers it.

    ``coverage`` is the pair of counts of ``coverage_counts``; it is computed
    when not given. Returns the rows written (empty when the gate is closed).
    """
    if coverage is None:
        stopgap = read_or_empty(spark, stopgap_path, ROLLUP)
        row = coverage_counts(summary, stopgap, window).first()
        coverage = (row["total_in_summary_daily"], row["total_in_summary_h1"])
    return write_stopgap(spark, rollup_30m(previous_day_rows(trx, window)), stopgap_path, coverage)


def run_backfill_previous_day(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                              tables_dir: str | None = None, clean_path: str | None = None) -> DataFrame:
    window = RunWindow(as_of)
    tables_dir = tables_dir or run_dir(spark, source_dir, "backfill_previous_day")
    last_moment = window.day_start - _dt.timedelta(microseconds=1)
    trx = transactions(spark, source_dir, TRX_COLUMNS, window.previous_day, last_moment, clean_path)
    return backfill_previous_day(spark, trx,
                                 load_table(spark, source_dir, "summary_30m"),
                                 os.path.join(tables_dir, STOPGAP_TABLE), window)


def summary_days_rollup(trx: DataFrame, first_day, last_day) -> DataFrame:
    """Rollup of closed days for the long-term summary (every non-NULL message type)."""
    rows = day_rows(trx, parse_day(first_day), parse_day(last_day))
    return rollup_30m(rows.where(F.col("isocode").isNotNull()))


def replace_summary_days(spark: SparkSession, summary_path: str, trx: DataFrame,
                         first_day, last_day) -> DataFrame:
    """Rebuild the summary days ``first_day..last_day`` from the log.

    The summary is partitioned by ``trx_day``. The range is rolled up in one
    pass over the log (materialised in the shared folder), and each day's
    partition is then replaced by a dynamic partition overwrite, so other
    days stay as they are. A stop midway leaves every day either old or
    rebuilt, and a rerun rebuilds the range again without duplicates. Days
    the log has nothing for are cleared. Returns the rows now held for the
    range.
    """
    first, last = parse_day(first_day), parse_day(last_day)
    rows = materialize(summary_days_rollup(trx, first, last).withColumn("trx_day", F.to_date("trx_date")),
                       "summary-days")
    span = (last - first).days + 1
    filled = {r[0] for r in rows.select("trx_day").distinct().collect()}
    empty = [first + _dt.timedelta(days=i) for i in range(span)
             if first + _dt.timedelta(days=i) not in filled]
    if empty:
        _clear_summary_days(spark, summary_path, empty)
    if filled:
        replace_partitions(rows, summary_path, "trx_day")
    held = read_table(spark, summary_path)
    return (held.where((F.col("trx_day") >= F.lit(first)) & (F.col("trx_day") <= F.lit(last)))
                .select(*ROLLUP_COLUMNS))


def _clear_summary_days(spark: SparkSession, summary_path: str, days: list) -> None:
    """Drop the rows of ``days`` from the summary (days the log has nothing for).

    Rare, so the table is simply rewritten without those days.
    """
    held = read_table(spark, summary_path)
    if held.where(F.col("trx_day").isin(days)).isEmpty():
        return
    overwrite_table(held.where(~F.col("trx_day").isin(days)), summary_path, ["trx_day"])


def seed_summary(spark: SparkSession, summary: DataFrame, summary_path: str) -> None:
    """Create the maintained summary table from an existing summary, partitioned by day."""
    if table_exists(spark, summary_path):
        return
    (summary.select(*ROLLUP_COLUMNS).withColumn("trx_day", F.to_date("trx_date"))
            .repartition("trx_day")
            .write.mode("overwrite").partitionBy("trx_day").parquet(summary_path))


def append_snapshot_history(spark: SparkSession, snapshot: DataFrame, history_path: str,
                            as_of) -> tuple[DataFrame, int]:
    """Append a run's snapshot stamped with ``as_of``, once per ``as_of``.

    Returns the history rows of that run and the number of rows appended now
    (0 when the run was already in the history).
    """
    stamp = RunWindow(as_of).as_of
    appended = 0
    history_schema = snapshot_rows(snapshot, stamp).schema
    existing = read_or_empty(spark, history_path, history_schema)
    if existing.where(F.col("snapshot_at") == ntz_literal(stamp)).isEmpty():
        appended = append_rows(snapshot_rows(snapshot, stamp), history_path)
    history = read_or_empty(spark, history_path, history_schema)
    return history.where(F.col("snapshot_at") == ntz_literal(stamp)), appended


def run_snapshot_history_append(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                                tables_dir: str | None = None, clean_path: str | None = None) -> DataFrame:
    window = RunWindow(as_of)
    tables_dir = tables_dir or run_dir(spark, source_dir, "snapshot_history_append")
    snapshot = rollup_30m(intraday_rows(
        transactions(spark, source_dir, TRX_COLUMNS, window.day_start, window.cutoff, clean_path), window))
    rows, _ = append_snapshot_history(spark, snapshot, os.path.join(tables_dir, HISTORY_TABLE), window.as_of)
    return rows


def run_configured_rollup(spark: SparkSession, source_dir: str, group: str = "rollup") -> DataFrame:
    """The whole-log rollup with width, message type and codes from the settings."""
    params = configured_rollup_params(load_table(spark, source_dir, "app_settings"), group)
    trx = transactions(spark, source_dir, TRX_COLUMNS)
    return rollup_30m(filter_message_type(trx, params["isocode"]), width=params["width"],
                      success_codes=params["success_codes"], system_codes=params["system_codes"])


def run_outcome_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every transaction (first copy) with its response code and outcome class."""
    trx = transactions(spark, source_dir, ["responcode"])
    return trx.select("trx_id", "responcode", classify_outcome("responcode").alias("is_success"))


def run_bucket_labels(spark: SparkSession, source_dir: str, width: int = BUCKET_MINUTES) -> DataFrame:
    """Every timed transaction with its bucket as a timestamp and as text."""
    trx = transactions(spark, source_dir, ["tanggal"]).where(F.col("tanggal").isNotNull())
    bucket = floor_to_bucket("tanggal", width)
    return trx.select("trx_id", "tanggal", bucket.alias("trx_date"),
                      bucket_label(bucket).alias("trx_label"))
