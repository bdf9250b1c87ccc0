"""The chosen model is the one that would have done best; series are made up for the test."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from atmpulse.plans import forecast, selection
from conftest import data_dir

DAYS = (dt.date(2026, 2, 15), dt.date(2026, 2, 16))


def test_candidates_and_ties(spark):
    """A constant series is forecast by all alike, so the first is chosen; a repeated odd week only by the week before."""
    half_hours = [dt.datetime(2026, 1, 25) + dt.timedelta(minutes=30 * i) for i in range(48 * 23)]

    def odd_week(at):
        return 100.0 * (hash((at.weekday() * 31 + at.hour * 7 + at.minute) * 2654435761 % 1009) % 7)
    rows = [(1, "total_trx", at, 5.0) for at in half_hours] + [(2, "total_trx", at, odd_week(at)) for at in half_hours]
    rows += [(3, "total_trx", half_hours[0], 4.0), (3, "total_trx", half_hours[-1], 4.0)]
    series = spark.createDataFrame(rows, "job_id long, measure string, ds timestamp_ntz, y double")
    found = {(r["job_id"], r["candidate"]): (r["mae"], r["chosen"]) for r in selection.candidate_errors(series, *DAYS).collect()}
    assert {job for job, _ in found} == {1, 2}  # job 3 has one point before the first day
    assert [found[1, c] for c in selection.CANDIDATES] == [(0.0, c == "full") for c in selection.CANDIDATES]
    assert found[2, "week_before"] == (0.0, True) and not any(found[2, c][1] for c in ("full", "straight", "daily"))
    assert all(found[2, c][0] > 10 for c in ("full", "straight", "daily"))


@pytest.mark.parametrize("folder", ["odd"])
def test_full_model_has_the_backtest_error(spark, folder):
    found = selection.run_forecast_selection(spark, data_dir(folder), "2026-02-27", "2026-02-28")
    rows = found.collect()
    assert all(sum(r["chosen"] for r in rows if r["job_id"] == job and r["measure"] == m) == 1 for job, m in {(r["job_id"], r["measure"]) for r in rows})
    tests = [forecast.run_forecast_backtest(spark, data_dir(folder), day) for day in ("2026-02-27", "2026-02-28")]
    mean = {(r["job_id"], r["measure"]): r["mae"] for r in tests[0].union(tests[1]).groupBy("job_id", "measure").agg(F.avg("mae").alias("mae")).collect()}
    full = {(r["job_id"], r["measure"]): r["mae"] for r in rows if r["candidate"] == "full"}
    assert full and all(math.isclose(mae, mean[key], rel_tol=1e-6, abs_tol=1e-9) for key, mae in full.items())
