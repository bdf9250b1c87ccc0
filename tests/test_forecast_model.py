"""The trend and seasonality model recovers known signals, on NumPy and on Spark."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from atmpulse.functions import additive_model as model
from atmpulse.functions.buckets import RunWindow
from atmpulse.plans import forecast


def synthetic(days: int = 28, extra: int = 31, seed: int = 42):
    """Half-hour series with a trend change, daily and weekly cycles and noise."""
    rng = np.random.default_rng(seed)
    n = days * 48
    d = np.arange(n + extra) / 48.0
    signal = (100 + 0.5 * d + 2 * np.maximum(d - 14, 0) + 20 * np.sin(2 * np.pi * d)
              + 8 * np.cos(2 * np.pi * d / 7))
    y = signal[:n] + rng.normal(0, 2, n)
    start = dt.datetime(2026, 1, 1)
    times = [start + dt.timedelta(minutes=30 * i) for i in range(n + extra)]
    return times, y, signal, n


def test_lasso_matches_brute_force_on_small_problem():
    rng = np.random.default_rng(1)
    A = rng.normal(size=(30, 4))
    S = A.T @ A
    c = rng.normal(size=4) * 5
    mu = 1.5
    x = model.lasso_quadratic(S, c, mu)
    # Optimality: gradient + mu * sign = 0 on the support, |gradient| <= mu off it.
    g = S @ x - c
    for i in range(4):
        if x[i] != 0:
            assert abs(g[i] + mu * np.sign(x[i])) < 1e-6
        else:
            assert abs(g[i]) <= mu + 1e-6


def test_noise_variance_solves_its_equation():
    s2 = model.noise_variance(12.0, 100)
    a = 1 / model.SIGMA_PRIOR_SD ** 2
    assert math.isclose(a * s2 * s2 + 100 * s2 - 12.0, 0.0, abs_tol=1e-9)


def test_spark_fit_recovers_signal(spark):
    times, y, signal, n = synthetic()
    rows = [(1, "total_trx", times[i], float(y[i])) for i in range(n)]
    series = spark.createDataFrame(rows, "job_id bigint, measure string, ds timestamp_ntz, y double")
    models = forecast.fit_models(series)
    future = times[n:]
    pred = forecast.predict_models(models, future).orderBy("ds").collect()
    assert len(pred) == len(future)
    err = max(abs(r["yhat"] - signal[n + i]) for i, r in enumerate(pred))
    assert err < 1.0
    m = models.collect()[0]
    assert m["status"] == "ok" and m["daily_order"] == 4 and m["weekly_order"] == 3
    assert abs(m["sigma"] * m["y_scale"] - 2.0) < 0.2


def test_degenerate_series(spark):
    start = dt.datetime(2026, 1, 1)
    rows = [(1, "total_trx", start + dt.timedelta(minutes=30 * i), 7.5) for i in range(50)]
    rows += [(2, "total_trx", start, 3.0)]
    rows += [(3, "total_trx", start + dt.timedelta(minutes=30 * i), None) for i in range(5)]
    rows += [(3, "total_trx", start + dt.timedelta(minutes=30 * i), float("nan")) for i in range(5, 8)]
    rows += [(3, "total_trx", start + dt.timedelta(minutes=30 * i), float(i)) for i in range(8, 20)]
    series = spark.createDataFrame(rows, "job_id bigint, measure string, ds timestamp_ntz, y double")
    models = {r["job_id"]: r for r in forecast.fit_models(series).collect()}
    assert models[1]["status"] == "constant"
    assert models[2]["status"] == "too_few_points"
    assert models[3]["status"] == "ok" and models[3]["n"] == 12
    grid = [start + dt.timedelta(days=1, minutes=30 * i) for i in range(3)]
    pred = forecast.predict_models(forecast.fit_models(series), grid).collect()
    const = [r["yhat"] for r in pred if r["job_id"] == 1]
    assert const == [7.5, 7.5, 7.5]
    assert not [r for r in pred if r["job_id"] == 2]


def test_falling_line_is_suppressed_where_non_positive(spark):
    start = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(40):
        t = start + dt.timedelta(minutes=30 * i)
        rows.append((5, "total_trx", t, 40.0 - i))
        rows.append((5, "total_amount", t, 400.0 - 10 * i))
    series = spark.createDataFrame(rows, "job_id bigint, measure string, ds timestamp_ntz, y double")
    jobs = spark.createDataFrame([(5, "WD", 210, "sukses", ["total_trx", "total_amount"])],
                                 "job_id bigint, fitur string, isocode int, is_success string, measures array<string>")
    lines = forecast.fit_trend_linear(series)
    grid = [start + dt.timedelta(minutes=30 * i) for i in range(36, 44)]
    out = forecast.keep_positive_buckets(forecast.predict_trend_linear(lines, grid), jobs).collect()
    # total_trx reaches 0 at i = 40; buckets from there on are dropped.
    assert sorted(r["trx_date"] for r in out) == grid[:4]
    assert all(r["total_trx"] > 0 and r["total_amount"] > 0 for r in out)


def test_grid_bounds():
    assert len(forecast.grid_points(RunWindow("2024-01-30 00:10:00"))) == 2
    pts = forecast.grid_points(RunWindow("2024-01-30 23:45:00"))
    assert len(pts) == 49 and pts[-1] == dt.datetime(2024, 1, 31)
    assert len(forecast.grid_points(RunWindow("2024-01-30 14:47:13"))) == 31


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_forecast_jobs_rows_are_positive_and_aligned(spark, folder):
    from conftest import data_dir
    path = data_dir(folder)
    rows = forecast.run_forecast_jobs(spark, path)
    bad = rows.where(~((F.col("total_trx") > 0) & ((F.col("total_amount") > 0) | F.col("total_amount").isNull())))
    assert bad.count() == 0
    assert rows.select("job_id", "trx_date").distinct().count() == rows.count()


def test_status_and_interval_flags(spark):
    from conftest import data_dir
    path = data_dir("sf0.01")
    status = {(r["job_id"], r["measure"]): r["status"] for r in forecast.run_series_status(spark, path).collect()}
    # Every measure of every active job is reported; a job type with no data is empty.
    assert status[(123, "total_trx")] == "empty"
    assert all(s in {"ok", "not_converged", "constant", "too_few_points", "failed", "empty"} for s in status.values())
    flags = forecast.run_interval_anomaly_flags(spark, path).collect()
    assert flags
    for r in flags:
        if r["yhat"] is None:
            assert r["flag"] is None
        else:
            assert r["yhat_lower"] <= r["yhat"] <= r["yhat_upper"]
            expected = "high" if r["actual"] > r["yhat_upper"] else "low" if r["actual"] < r["yhat_lower"] else "ok"
            assert r["flag"] == expected


def test_stored_template_matches_job_history(spark):
    """The stored template, run per job with bound parameters, gives job_history's series."""
    from atmpulse.plans import jobs
    from conftest import assert_same_rows, data_dir
    path = data_dir("sf0.01")
    assert_same_rows(jobs.run_templated_history(spark, path).collect(),
                     jobs.run_job_history(spark, path).collect())


def test_unsettled_fit_says_so():
    _, y, _, n = synthetic()
    t = np.arange(n) * 1800.0
    X = model.design(t, 0.0, t[-1], np.array([0.5]), 4, 3)
    moments = X.T @ X, X.T @ y / 200, float(y @ y) / 200 ** 2, n, 1, 4, 3
    assert not model.solve_map(*moments, max_rounds=1)[2]
    assert model.solve_map(*moments)[2]


def test_silent_half_hour_is_flagged_low(spark, tmp_path):
    """All transactions of one half hour are left out, as if the switch had been down."""
    from conftest import data_dir
    silent = dt.datetime(2026, 3, 1, 10)
    for name in ("atm_trx", "summary_30m", "prediction_jobs"):
        table = spark.read.parquet(f"{data_dir('sf0.01')}/{name}.parquet")
        if name == "atm_trx":
            table = table.where("tanggal is null or tanggal < timestamp_ntz'2026-03-01 10:00:00'"
                                " or tanggal >= timestamp_ntz'2026-03-01 10:30:00'")
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    flags = [r for r in forecast.run_interval_anomaly_flags(spark, str(tmp_path)).collect() if r["trx_date"] == silent]
    assert flags and all(r["actual"] == 0 for r in flags)
    assert "low" in {r["flag"] for r in flags}


def test_forecast_jobs_writes_the_status_of_every_series(spark, tmp_path):
    from conftest import data_dir
    forecast.run_forecast_jobs(spark, data_dir("sf0.01"), status_path=f"{tmp_path}/status")
    status = {(r["job_id"], r["measure"]): r["status"] for r in spark.read.parquet(f"{tmp_path}/status").collect()}
    assert status[(123, "total_trx")] == "empty" and "ok" in status.values()


def test_templates_take_job_fields_and_fail_alone(spark):
    """Made-up templates: one reads a job field and the coverage counts, the others are broken before or while running."""
    from atmpulse.plans import jobs
    from atmpulse.sources.tables import ROLLUP
    good = "SELECT timestamp_ntz'2026-01-01 00:00:00' AS t, length(:predict_desc) + :total_in_summary_h1 AS total_trx"
    failing = "SELECT timestamp_ntz'2026-01-01 00:00:00' AS t, raise_error('x') AS total_trx"
    table = spark.createDataFrame(
        [(i, "Y", "four", query, "t", "['total_trx','total_trx']", "WD", 210, "sukses")
         for i, query in enumerate([good, "SELEC 1", failing, None, good])],
        "job_id long, is_active string, predict_desc string, query string, column_ds string, column_to_predict string,"
        "fitur string, isocode int, is_success string")
    empty = spark.createDataFrame([], ROLLUP)
    out = jobs.templated_history(table, empty, empty, RunWindow("2026-03-01 10:00:00"), coverage=(0, 3))
    assert sorted((r["job_id"], r["y"]) for r in out.collect()) == [(0, 7.0), (4, 7.0)]
