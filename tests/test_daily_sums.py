"""Forecasts from stored daily sums equal a fit over all rows with the same changepoints."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from atmpulse.functions import additive_model as model
from atmpulse.plans import daily_sums

START = dt.datetime(2026, 1, 1)


def _made_up_series(days):
    """An invented busy series, a constant one and one with a single value."""
    rows = []
    for i in range(48 * days):
        at = START + dt.timedelta(minutes=30 * i)
        rows += [(1, "total_trx", at, 50 + i / 40 + 20 * math.sin(i * math.pi / 24) + i * 7919 % 13), (2, "total_trx", at, 4.0)]
    return rows + [(3, "total_trx", START, 9.0), (3, "total_trx", START + dt.timedelta(days=1), float("nan"))]


def test_added_days_give_the_full_fit(spark, tmp_path):
    schema, path, rows = "job_id bigint, measure string, ds timestamp_ntz, y double", f"{tmp_path}/sums", _made_up_series(30)
    # The first run ends in the middle of a day, which the second completes.
    first = [r for r in rows if r[2] < START + dt.timedelta(days=20, hours=7)]
    daily_sums.refresh_daily_sums(spark.createDataFrame(first, schema), path)
    # Days before the last stored one are not read again: their values here are spoilt on purpose.
    later = [r if r[2] >= START + dt.timedelta(days=20) else (*r[:3], -1000.0) for r in rows]
    for _ in range(2):
        daily_sums.refresh_daily_sums(spark.createDataFrame(later, schema), path)
    fitted = {r["job_id"]: r for r in daily_sums.fit_from_sums(spark.read.parquet(path)).collect()}

    busy = [(r[2], r[3]) for r in rows if r[0] == 1]
    seconds = np.array([(at - dt.datetime(1970, 1, 1)).total_seconds() for at, _ in busy])
    y = np.array([value for _, value in busy])
    span = (first[-3][2] - START).total_seconds()
    X = model.design(seconds, seconds[0], span, daily_sums.CHANGEPOINTS, *daily_sums.ORDERS)
    coef, sigma, _ = model.solve_map(X.T @ X, X.T @ y / y.max(), float(y @ y) / y.max() ** 2, len(y), 25, *daily_sums.ORDERS)
    assert fitted[1]["status"] in ("ok", "not_converged") and fitted[1]["n"] == len(y)
    assert np.allclose(X @ np.array(fitted[1]["coef"]), X @ coef, atol=1e-5)
    assert abs(fitted[1]["sigma"] - sigma) < 1e-6
    assert (fitted[2]["status"], fitted[2]["constant"]) == ("constant", 4.0)
    assert fitted[3]["status"] == "too_few_points"
