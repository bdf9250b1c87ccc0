"""Streams reach the batch result, with late rows, copies across micro-batches and a restart."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F
from atmpulse.plans.sql import stream_reference_sql
from conftest import data_dir

STREAM_SQL = stream_reference_sql()


def _land(df, folder, column, parts):
    """Land ``df`` as ``parts`` files in arrival order; return the file groups' cut points."""
    secs = F.unix_micros(F.col(column).cast("timestamp"))
    cuts = df.select(F.percentile_approx(secs, [i / parts for i in range(1, parts)], 10_000)).first()[0]
    bounds = [None] + sorted(set(cuts)) + [None]
    slices = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (secs > F.lit(lo))
        if hi is not None:
            cond = cond & (secs <= F.lit(hi))
        slices.append(df.where(cond))
    return slices


def test_backtest_scores_match_a_direct_computation(spark):
    import datetime as dt

    from atmpulse.functions.buckets import RunWindow
    from atmpulse.plans import forecast
    path = data_dir("sf0.01")
    day = "2026-02-27"
    got = {(r["job_id"], r["measure"]): r for r in forecast.run_forecast_backtest(spark, path, day).collect()}
    start = dt.datetime(2026, 2, 27)
    series, _ = forecast.history_and_jobs(spark, path, RunWindow(start))
    points = [start + dt.timedelta(minutes=30 * i) for i in range(48)]
    pred = forecast.predict_models(forecast.fit_models(series), points).toPandas()
    after, _ = forecast.history_and_jobs(spark, path, RunWindow(start + dt.timedelta(days=1)))
    actual = after.where(F.col("ds") >= F.lit("2026-02-27 00:00:00").cast("timestamp_ntz")).toPandas()
    merged = pred.merge(actual, on=["job_id", "measure", "ds"], how="outer").fillna({"yhat": 0.0, "y": 0.0})
    for (job, measure), g in merged.groupby(["job_id", "measure"]):
        r = got[(job, measure)]
        err = (g["y"] - g["yhat"]).abs()
        assert r["n"] == len(g)
        assert abs(r["mae"] - err.mean()) < 1e-6 * max(1.0, err.mean())
        if g["y"].sum() != 0:
            assert abs(r["wape"] - err.sum() / g["y"].sum()) < 1e-6
