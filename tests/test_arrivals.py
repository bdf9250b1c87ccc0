"""Loading arrivals window by window equals loading the whole log, through stops and repeats."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from atmpulse.operators import sinks
from atmpulse.operators.rollup import ROLLUP_COLUMNS
from atmpulse.operators.sinks import overwrite_table, table_exists
from atmpulse.plans import arrivals, cycle, ingest
from atmpulse.session import run_dir
from atmpulse.sources.tables import FORECAST_STORE
from conftest import data_dir, normalised_rows

WINDOWS = [None, "2026-02-10 00:00:00", "2026-02-10 09:30:00", "2026-02-27 00:00:00", "2026-03-09 00:00:00"]


@pytest.fixture
def raw(spark):
    return spark.read.parquet(f"{data_dir('odd')}/atm_trx.parquet")


def held(spark, log_path):
    accepted = ingest.read_log(spark, log_path).select(*ingest.ATM_COLUMNS, "trx_day")
    rejected = ingest.read_log(spark, log_path, "rejected").select("trx_id", "reject_reason", "ingested_at")
    return normalised_rows(accepted.collect()), normalised_rows(rejected.collect())


def test_window_after_window_equals_one_load(spark, raw, tmp_path):
    whole, log = str(tmp_path / "whole"), str(tmp_path / "log")
    ingest.ingest_atm_trx(raw, whole)
    for from_time, to_time in zip(WINDOWS, WINDOWS[1:]):
        ingest.load_arrivals(raw, log, from_time, to_time)
    assert held(spark, log) == held(spark, whole)
    for from_time, to_time in zip(WINDOWS[1:3], WINDOWS[2:4]):
        ingest.load_arrivals(raw, log, from_time, to_time)
    assert held(spark, log) == held(spark, whole)


def test_stopped_refresh_is_finished_by_a_rerun(spark, monkeypatch):
    """The stop comes between loading the log and replacing the summary's days."""
    folder, other = run_dir(spark, "test", "stopped"), run_dir(spark, "test", "unstopped")

    def stop(*_):
        raise KeyboardInterrupt
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(arrivals, "replace_partitions", stop)
        arrivals.run_incremental_refresh(spark, data_dir("odd"), tables_dir=folder)
    expected = arrivals.run_incremental_refresh(spark, data_dir("odd"), tables_dir=other).collect()
    for _ in range(2):  # the second run is a repeat of a finished one
        rows = arrivals.run_incremental_refresh(spark, data_dir("odd"), tables_dir=folder)
        assert normalised_rows(rows.collect()) == normalised_rows(expected)
        summaries = [spark.read.parquet(os.path.join(f, "summary_30m")).select(*ROLLUP_COLUMNS).collect() for f in (folder, other)]
        assert normalised_rows(summaries[0]) == normalised_rows(summaries[1])
    assert held(spark, os.path.join(folder, ingest.LOG_TABLE)) == held(spark, os.path.join(other, ingest.LOG_TABLE))
    # Days without new rows are as they were, repeated rows included.
    before = spark.read.parquet(f"{data_dir('odd')}/summary_30m.parquet").select(*ROLLUP_COLUMNS)
    touched = [row[0] for row in rows.select(F.to_date("trx_date")).distinct().collect()]
    untouched = normalised_rows(before.where(~F.to_date("trx_date").isin(touched)).collect())
    after = spark.read.parquet(os.path.join(folder, "summary_30m")).where(~F.col("trx_day").isin(touched)).select(*ROLLUP_COLUMNS)
    assert normalised_rows(after.collect()) == untouched


def test_one_day_job_reads_only_its_day(spark, raw, tmp_path):
    from atmpulse.plans.common import clean_transactions
    ingest.ingest_atm_trx(raw, str(tmp_path / "log"))
    day = "2026-03-01"
    one_day = clean_transactions(spark, ingest.accepted_path(str(tmp_path / "log")), ["tanggal"], F.lit(day).cast("date"), F.lit(day).cast("date"))
    files = {row[0].split("trx_day=")[1][:10] for row in one_day.select(F.input_file_name()).distinct().collect()}
    assert files == {day}
    assert "Exchange" not in one_day._jdf.queryExecution().executedPlan().toString()


def test_table_survives_a_stop_between_the_renames(spark, tmp_path, monkeypatch):
    """The process dies when the old store has moved aside and the new one is not yet in its place."""
    path = str(tmp_path / "store")
    store = spark.createDataFrame([(f"2026-02-0{day}", "WD", 210, "sukses", 5.0, None) for day in (1, 2, 3)],
                                  "trx_date string, fitur string, isocode int, is_success string, total_trx double, total_amount double")
    store = store.withColumn("trx_date", F.col("trx_date").cast("timestamp_ntz")).select(*FORECAST_STORE.names)
    store.write.parquet(path)
    new = store.limit(1).withColumn("total_trx", F.lit(9.0)).withColumn("trx_date", F.lit("2026-02-09").cast("timestamp_ntz"))
    found = sinks._hadoop_path

    class Dying:
        """A file system that ends the process at the second rename."""

        def __init__(self, fs):
            self.fs, self.renames = fs, 0

        def __getattr__(self, name):
            return getattr(self.fs, name)

        def rename(self, *paths):
            self.renames += 1
            if self.renames == 2:
                raise KeyboardInterrupt
            return self.fs.rename(*paths)
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(sinks, "_hadoop_path", lambda spark, path: (Dying(found(spark, path)[0]), found(spark, path)[1]))
        overwrite_table(store.union(new), path)
    assert not os.path.exists(path)
    assert table_exists(spark, path)
    out = cycle.publish_forecasts(spark, path, new)
    assert sorted(row["total_trx"] for row in out.collect()) == [5, 5, 5, 9]
