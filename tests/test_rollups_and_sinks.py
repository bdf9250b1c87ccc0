"""Rollup boundaries, snapshot and summary writes, upserts, on small built rows."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from atmpulse.functions.buckets import RunWindow
from atmpulse.operators.rollup import TRX_COLUMNS, rollup_30m
from atmpulse.operators.sinks import overwrite_table, read_table, replace_snapshot, table_exists, upsert
from atmpulse.plans import cycle, rollups
from atmpulse.session import checkpoint_root
from atmpulse.sources.tables import ATM_TRX, FORECAST_STORE, ROLLUP

T = dt.datetime


def trx_rows(spark, rows):
    """Transactions from (tanggal, fitur, isocode, responcode, amount) tuples.

    Terminal, card, bank and trace values are made up for the test.
    """
    full = []
    for i, (ts, fitur, iso, code, amount) in enumerate(rows):
        full.append((i + 1, ts, "T0000001", fitur, iso, code,
                     None if amount is None else Decimal(str(amount)), "abcd", "B01", "000001",
                     "000000000001", ts or T(2024, 1, 1), None))
    return spark.createDataFrame(full, ATM_TRX)


# Made-up transactions on the edges of the day, bucket and cutoff.
BOUNDARY = [
    (T(2024, 1, 28, 23, 59, 59), "WD", 210, "00", 1.00),
    (T(2024, 1, 29, 0, 0, 0), "WD", 210, "00", 10.00),
    (T(2024, 1, 29, 23, 59, 59), "WD", 210, "91", 20.00),
    (T(2024, 1, 30, 0, 0, 0), "WD", 210, "00", 100.00),
    (T(2024, 1, 30, 0, 29, 59), "WD", 210, "00", 50.00),
    (T(2024, 1, 30, 0, 30, 0), "WD", 210, "Q1", 30.00),
    (T(2024, 1, 30, 0, 31, 0), "WD", 210, "Q3", 40.00),
    (T(2024, 1, 30, 0, 32, 0), "TRF", 210, None, None),
    (T(2024, 1, 30, 0, 33, 0), "WD", 200, "00", 999.00),
    (T(2024, 1, 30, 14, 30, 0), "TRF", 210, "00", 5.00),
    (T(2024, 1, 30, 14, 30, 1), "TRF", 210, "00", 7.00),
]


def as_tuples(df):
    return sorted(((r["trx_date"], r["fitur"], r["responcode"], r["total_trx"],
                    None if r["total_amount"] is None else float(r["total_amount"]), r["is_success"])
                   for r in df.collect()), key=str)


def test_intraday_boundaries(spark):
    w = RunWindow("2024-01-30 14:47:13")
    got = as_tuples(rollup_30m(rollups.intraday_rows(trx_rows(spark, BOUNDARY), w)))
    assert got == sorted([
        (T(2024, 1, 30, 0, 0), "WD", "00", 2, 150.0, "sukses"),
        (T(2024, 1, 30, 0, 30), "WD", "Q1", 1, 30.0, "gagal_sistem"),
        (T(2024, 1, 30, 0, 30), "WD", "Q3", 1, 40.0, "gagal_bisnis"),
        (T(2024, 1, 30, 0, 30), "TRF", None, 1, None, "gagal_bisnis"),
        (T(2024, 1, 30, 14, 30), "TRF", "00", 1, 5.0, "sukses"),
    ], key=str)


def test_previous_day_boundaries(spark):
    w = RunWindow("2024-01-30 14:47:13")
    got = as_tuples(rollup_30m(rollups.previous_day_rows(trx_rows(spark, BOUNDARY), w)))
    assert got == sorted([
        (T(2024, 1, 29, 0, 0), "WD", "00", 1, 10.0, "sukses"),
        (T(2024, 1, 29, 23, 30), "WD", "91", 1, 20.0, "gagal_sistem"),
    ], key=str)


def _folder(spark, name):
    return os.path.join(checkpoint_root(spark), "tests", f"{name}-{uuid.uuid4().hex[:8]}")


def test_snapshot_keeps_old_rows_when_result_is_empty(spark):
    path = _folder(spark, "snapshot")
    w = RunWindow("2024-01-30 14:47:13")
    rows = rollup_30m(rollups.intraday_rows(trx_rows(spark, BOUNDARY), w))
    assert replace_snapshot(rows, path) == 5
    assert replace_snapshot(rows, path) == 5
    assert read_table(spark, path).count() == 5
    empty = rollup_30m(rollups.intraday_rows(trx_rows(spark, BOUNDARY), RunWindow("2024-02-05 01:00:00")))
    assert replace_snapshot(empty, path) == 0
    assert read_table(spark, path).count() == 5


def test_backfill_gate(spark):
    w = RunWindow("2024-01-30 14:47:13")
    trx = trx_rows(spark, BOUNDARY)
    empty_summary = spark.createDataFrame([], ROLLUP)
    path = _folder(spark, "stopgap")
    written = rollups.backfill_previous_day(spark, trx, empty_summary, path, w)
    assert as_tuples(written) == sorted([
        (T(2024, 1, 29, 0, 0), "WD", "00", 1, 10.0, "sukses"),
        (T(2024, 1, 29, 23, 30), "WD", "91", 1, 20.0, "gagal_sistem")], key=str)
    # The stopgap now covers yesterday, so a second run does nothing.
    again = rollups.backfill_previous_day(spark, trx, empty_summary, path, w)
    assert again.count() == 0
    for coverage in [(1, 0), (0, 1), (1, 1)]:
        other = _folder(spark, "stopgap")
        assert rollups.backfill_previous_day(spark, trx, empty_summary, other, w, coverage).count() == 0
        assert not table_exists(spark, other)


def test_daily_summary_replace_is_idempotent(spark):
    trx = trx_rows(spark, BOUNDARY)
    old = spark.createDataFrame(
        [(T(2024, 1, 29, 0, 0), "WD", 210, "00", 99, Decimal("1.00"), "sukses"),
         (T(2024, 1, 28, 0, 0), "WD", 210, "00", 5, Decimal("2.00"), "sukses"),
         (T(2024, 1, 28, 0, 0), "WD", 210, "00", 5, Decimal("2.00"), "sukses")], ROLLUP)
    path = _folder(spark, "summary")
    rollups.seed_summary(spark, old, path)
    first = as_tuples(rollups.replace_summary_days(spark, path, trx, "2024-01-29", "2024-01-29"))
    second = as_tuples(rollups.replace_summary_days(spark, path, trx, "2024-01-29", "2024-01-29"))
    assert first == second == sorted([
        (T(2024, 1, 29, 0, 0), "WD", "00", 1, 10.0, "sukses"),
        (T(2024, 1, 29, 23, 30), "WD", "91", 1, 20.0, "gagal_sistem")], key=str)
    held = read_table(spark, path)
    assert held.where(F.col("trx_day") == F.lit(dt.date(2024, 1, 28))).count() == 2


def test_snapshot_history_appends_once(spark):
    w = RunWindow("2024-01-30 14:47:13")
    snap = rollup_30m(rollups.intraday_rows(trx_rows(spark, BOUNDARY), w))
    path = _folder(spark, "history")
    rows, n = rollups.append_snapshot_history(spark, snap, path, w.as_of)
    assert n == 5 and rows.count() == 5
    rows, n = rollups.append_snapshot_history(spark, snap, path, w.as_of)
    assert n == 0 and rows.count() == 5
    assert read_table(spark, path).count() == 5


def test_forecast_upsert_semantics(spark):
    store = spark.createDataFrame([
        (T(2024, 1, 30, 0, 0), "WD", 200, "sukses", 1.0, 1.0),
        (T(2024, 1, 30, 0, 30), "WD", 210, "sukses", 2.0, 2.0),
        (T(2024, 1, 30, 0, 0), "TRF", 210, "sukses", 3.0, None),
        (T(2024, 1, 30, 0, 0), "TRF", 210, "sukses", 3.0, None),
    ], FORECAST_STORE)
    new = spark.createDataFrame([
        (1, T(2024, 1, 30, 0, 0), "WD", 210, "sukses", 3.2, 120.0),
        (2, T(2024, 1, 30, 0, 0), "WD", 210, "sukses", 4.0, 130.0),
    ], "job_id bigint, trx_date timestamp_ntz, fitur string, isocode int, is_success string, "
       "total_trx double, total_amount double")
    out = sorted(tuple(r) for r in cycle.upsert_forecasts(store, new).collect())
    assert out == sorted([
        (T(2024, 1, 30, 0, 0), "WD", 210, "sukses", 4.0, 130.0),
        (T(2024, 1, 30, 0, 30), "WD", 210, "sukses", 2.0, 2.0),
        (T(2024, 1, 30, 0, 0), "TRF", 210, "sukses", 3.0, None),
        (T(2024, 1, 30, 0, 0), "TRF", 210, "sukses", 3.0, None),
    ], key=str)


def test_publish_rerun_changes_nothing(spark):
    path = _folder(spark, "store")
    store = spark.createDataFrame([(T(2024, 1, 30, 0, 0), "WD", 210, "sukses", 1.0, 1.0)], FORECAST_STORE)
    store.write.parquet(path)
    new = spark.createDataFrame([(T(2024, 1, 30, 0, 30), "WD", 210, "sukses", 2.0, None)] * 2, FORECAST_STORE)
    first = sorted(tuple(r) for r in cycle.publish_forecasts(spark, path, new).collect())
    second = sorted(tuple(r) for r in cycle.publish_forecasts(spark, path, new).collect())
    assert first == second and len(first) == 2


def test_publishing_touches_only_the_days_of_new_rows(spark):
    path = os.path.join(_folder(spark, "store_days"), "store")
    row = "timestamp_ntz'2026-03-0{} 10:00:00' trx_date, 'WD' fitur, 210 isocode, 'sukses' is_success, {}D total_trx, 1D total_amount"
    stored = spark.sql(" UNION ALL ".join(f"SELECT {row.format(day, day)}" for day in (1, 2, 5)))
    undated = spark.sql("SELECT " + row.format(3, 7)).withColumn("trx_date", F.lit(None).cast("timestamp_ntz"))
    stored.unionByName(undated).write.parquet(path)  # not laid out by day yet
    cycle.publish_forecasts(spark, path, spark.sql("SELECT " + row.format(2, 20)))

    def files():
        return {f for f in spark.read.parquet(path).inputFiles() if "trx_day=2026-03-02" not in f}
    before = files()
    new = spark.sql(f"SELECT {row.format(2, 22)}").unionByName(undated.withColumn("fitur", F.lit("TF")))
    out = cycle.publish_forecasts(spark, path, new)
    assert sorted(r["total_trx"] for r in out.collect()) == [1, 5, 7, 7, 22]
    assert {f for f in before if "trx_day=2026" in f} <= files()


def test_upsert_keys_are_null_safe(spark):
    old = spark.createDataFrame([(None, 1), ("a", 2)], "k string, v int")
    new = spark.createDataFrame([(None, 9)], "k string, v int")
    assert sorted((tuple(r) for r in upsert(old, new, ["k"]).collect()), key=str) == [("a", 2), (None, 9)]


def test_clean_table_path_gives_the_same_results(spark):
    """Jobs reading the day-partitioned clean log match the ones deduplicating the raw log."""
    from atmpulse.plans import ingest
    from conftest import data_dir
    path = data_dir("odd")
    tables = _folder(spark, "clean")
    ingest.ingest_atm_trx(spark.read.parquet(f"{path}/atm_trx.parquet"), tables)
    clean = ingest.accepted_path(tables)
    raw_snapshot = rollups.run_intraday_snapshot(spark, path, tables_dir=_folder(spark, "a")).collect()
    clean_snapshot = rollups.run_intraday_snapshot(spark, path, tables_dir=_folder(spark, "b"),
                                                   clean_path=clean).collect()
    assert sorted(map(str, raw_snapshot)) == sorted(map(str, clean_snapshot))
    raw_backfill = rollups.run_backfill_previous_day(spark, path, tables_dir=_folder(spark, "c")).collect()
    clean_backfill = rollups.run_backfill_previous_day(spark, path, tables_dir=_folder(spark, "d"),
                                                       clean_path=clean).collect()
    assert sorted(map(str, raw_backfill)) == sorted(map(str, clean_backfill))
    store = spark.read.parquet(f"{path}/forecast_store.parquet")
    outs = []
    for clean_path in (None, clean):
        folder = _folder(spark, "cycle")
        store.write.parquet(os.path.join(folder, "store"))
        out = cycle.refresh_cycle(spark, path, folder, os.path.join(folder, "store"), clean_path=clean_path)
        outs.append(sorted((str(r["trx_date"]), r["fitur"], r["isocode"], r["is_success"],
                            round(r["total_trx"], 6)) for r in out.collect()))
    assert outs[0] == outs[1]


def test_snapshot_and_backfill_cut_from_one_rollup(spark):
    """The edge-aware rollup reproduces the row-level windows, on built rows and odd data."""
    from atmpulse.operators.rollup import rollup_with_edges
    from atmpulse.plans.common import transactions
    from conftest import data_dir
    w = RunWindow("2024-01-30 14:47:13")
    trx = trx_rows(spark, BOUNDARY)
    rolled = rollup_with_edges(trx)
    assert as_tuples(rollups.snapshot_from_rollup(rolled, w)) == as_tuples(rollup_30m(rollups.intraday_rows(trx, w)))
    assert as_tuples(rollups.previous_day_from_rollup(rolled, w)) == \
        as_tuples(rollup_30m(rollups.previous_day_rows(trx, w)))
    odd = transactions(spark, data_dir("odd"), TRX_COLUMNS)
    for as_of in ("2026-03-01 14:47:13", "2026-02-10 10:30:00", "2026-02-15 00:00:00"):
        w = RunWindow(as_of)
        rolled = rollup_with_edges(odd)
        assert as_tuples(rollups.snapshot_from_rollup(rolled, w)) == \
            as_tuples(rollup_30m(rollups.intraday_rows(odd, w)))


def test_failed_write_keeps_the_table(spark, tmp_path):
    """A task that fails during the write leaves the old rows; a rerun replaces them."""
    path = str(tmp_path / "store")
    overwrite_table(spark.range(3), path)
    broken = spark.range(5).withColumn("id", F.when(F.col("id") == 4, F.raise_error(F.lit("lost"))).otherwise(F.col("id")).cast("bigint"))
    for replace in (overwrite_table, replace_snapshot):
        with pytest.raises(Exception, match="lost"):
            replace(broken, path)
        assert spark.read.parquet(path).count() == 3
    overwrite_table(spark.read.parquet(path).where("id > 0"), path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 2]
