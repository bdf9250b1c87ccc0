"""Adjusted forecasts compared with a plain least-squares projection, on made-up numbers."""

from __future__ import annotations

import datetime as dt

import numpy as np

from atmpulse.plans import consistency

DAY = dt.datetime(2026, 2, 28)


def test_adjusted_values_are_the_nearest_that_add_up(spark):
    rng = np.random.default_rng(4)
    parts = [("WD", "sukses"), ("WD", "gagal_sistem"), ("WD", "gagal_bisnis"), ("TRF", "sukses"), ("INQ", "sukses"), ("INQ", "gagal_sistem")]
    levels = [*parts, ("WD", None), ("TRF", None), ("INQ", None), (None, None)]
    sums = np.array([[float(t in (None, f) and o in (None, r)) for f, r in parts] for t, o in levels])
    rows, expected = [], {}
    for i in range(3):
        forecast = rng.normal(50, 40, len(levels)) if i else sums @ rng.normal(50, 40, len(parts))  # the first add up already
        nearest = sums @ np.linalg.lstsq(sums, forecast, rcond=None)[0]
        at = DAY + dt.timedelta(minutes=30 * i)
        rows += [(*level, at, float(value)) for level, value in zip(levels, forecast)]
        expected |= {(*level, at): value for level, value in zip(levels, forecast if not i else nearest)}
    found = consistency.adjust(spark.createDataFrame(rows, "fitur string, is_success string, ds timestamp_ntz, forecast double")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert abs(row["adjusted"] - expected[row["fitur"], row["is_success"], row["ds"]]) < 1e-6


def test_forecasts_a_day_from_its_past(spark):
    """Two jobs of one outcome are one part; a job with a single earlier point and other message types have none."""
    hours = [DAY - dt.timedelta(days=2) + dt.timedelta(minutes=30 * i) for i in range(144)]
    series = [(job, "total_trx", at, level) for job, level in ((1, 30.0), (2, 30.0), (3, 12.0), (5, 7.0)) for at in hours]
    series += [(4, "total_trx", hours[95], 5.0), (4, "total_trx", hours[96], 5.0), (1, "total_amount", hours[0], 1.0)]
    jobs = [(1, "WD", 210, "sukses"), (2, "WD", 210, "sukses"), (3, "WD", 210, "gagal_sistem"), (4, "TRF", 210, "sukses"), (5, "TRF", 200, "sukses")]
    found = consistency.consistent_forecasts(
        spark.createDataFrame(series, "job_id long, measure string, ds timestamp_ntz, y double"),
        spark.createDataFrame(jobs, "job_id long, fitur string, isocode int, is_success string"), DAY.date())
    rows = {(r["fitur"], r["is_success"], round(r["forecast"], 6), round(r["adjusted"], 6), r["actual"]) for r in found.collect()}
    assert rows == {("WD", "sukses", 30, 30, 30), ("WD", "gagal_sistem", 12, 12, 12), ("WD", None, 42, 42, 42), (None, None, 42, 42, 42)}
    assert found.count() == 4 * 48
    assert [tuple(r) for r in consistency.adjustment_errors(found).collect()] == [(0.0, 0.0)]
