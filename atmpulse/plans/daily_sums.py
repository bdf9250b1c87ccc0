"""Forecast models fitted from stored daily sums, so that a run reads only new days.

The model is linear in its coefficients: a fit needs a series only through
sums of products, and those of days add up. One row per series and day keeps
them. They add up only on one time scale with the same trend changepoints, so
the first run fixes both for all series; start a new table once much more
time has passed than it began with.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmpulse.config import DEFAULT_AS_OF
from atmpulse.functions import additive_model as model
from atmpulse.functions.buckets import RunWindow, ntz_literal
from atmpulse.operators.sinks import read_table, replace_partitions, table_exists
from atmpulse.plans.forecast import KEY, MODEL_SCHEMA, clean_series, epoch_seconds, grid_points, history_and_jobs, predict_models
from atmpulse.session import materialize, run_dir

CHANGEPOINTS = model.CHANGEPOINT_RANGE * np.arange(1, model.N_CHANGEPOINTS + 1) / model.N_CHANGEPOINTS
ORDERS = model.DAILY_ORDER, model.WEEKLY_ORDER
SUMS = ("job_id bigint, measure string, n bigint, xtx array<double>, xty array<double>, yty double, least double, most double,"
        "t0 double, span double, day date")


def sums_by_day(series: DataFrame, t0: float, span: float) -> DataFrame:
    """One row per series and day with what a fit needs of it; ``t0`` and ``span`` (seconds) set the time scale."""
    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for day, part in rows.groupby("day"):
            y = part["y"].to_numpy(float)
            X = model.design(part["seconds"].to_numpy(float), t0, span, CHANGEPOINTS, *ORDERS)
            out.append((part["job_id"].iloc[0], part["measure"].iloc[0], len(y), (X.T @ X).ravel(), X.T @ y, y @ y, y.min(), y.max(), t0, span, day))
        return pd.DataFrame(out, columns=["job_id", "measure", "n", "xtx", "xty", "yty", "least", "most", "t0", "span", "day"])
    return clean_series(series).select(*KEY, F.to_date("ds").alias("day"), epoch_seconds("ds").alias("seconds"), "y").groupBy(
        *KEY).applyInPandas(add_up, SUMS)


def refresh_daily_sums(series: DataFrame, path: str, since=None) -> None:
    """Store the sums of the days of ``series`` from ``since`` on, by default from the last stored day.

    That day is read again because it may not have been over. Name an
    earlier day when late transactions have changed one. A refresh that
    stopped can be repeated.
    """
    spark = series.sparkSession
    scale = None
    if table_exists(spark, path):
        scale = read_table(spark, path).agg(F.min("t0").alias("t0"), F.min("span").alias("span"), F.max("day").alias("last")).first()
        since = since or scale["last"]
        series = series.where(F.col("ds") >= ntz_literal(pd.Timestamp(since).to_pydatetime()))
    else:
        scale = clean_series(series).agg(F.min(epoch_seconds("ds")).alias("t0"),
                                         (F.max(epoch_seconds("ds")) - F.min(epoch_seconds("ds"))).alias("span")).first()
    if scale["t0"] is not None:
        replace_partitions(sums_by_day(series, scale["t0"], scale["span"] or model.DAY_SECONDS), path, "day")


def _fit(days: pd.DataFrame) -> pd.DataFrame:
    n, y_scale = int(days["n"].sum()), float(max(abs(days["least"].min()), abs(days["most"].max())))
    out = {"job_id": days["job_id"].iloc[0], "measure": days["measure"].iloc[0], "status": "too_few_points", "n": n, "t0": days["t0"].iloc[0],
           "span": days["span"].iloc[0], "y_scale": y_scale, "constant": None, "changepoints": [], "daily_order": ORDERS[0],
           "weekly_order": ORDERS[1], "coef": None, "sigma": None}
    if n > 1 and days["least"].min() == days["most"].max():
        out |= {"status": "constant", "constant": days["most"].max()}
    elif n > 1:
        xty = np.sum(np.stack(days["xty"]), axis=0) / y_scale
        xtx = np.sum(np.stack(days["xtx"]), axis=0).reshape(len(xty), -1)
        out |= model.solved(xtx, xty, float(days["yty"].sum()) / y_scale ** 2, n, CHANGEPOINTS, *ORDERS)
    return pd.DataFrame([out])


def fit_from_sums(sums: DataFrame) -> DataFrame:
    """One model row per series, like ``forecast.fit_models``."""
    return sums.groupBy(*KEY).applyInPandas(_fit, MODEL_SCHEMA)


def run_forecast_from_daily_sums(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, sums_path: str | None = None) -> DataFrame:
    """Point forecasts of every job series; give the same ``sums_path`` to later runs to add only new days."""
    window = RunWindow(as_of)
    path = sums_path or os.path.join(run_dir(spark, source_dir, "daily-sums"), "sums")
    refresh_daily_sums(history_and_jobs(spark, source_dir, window)[0], path)
    sums = read_table(spark, path, spark.createDataFrame([], SUMS).schema) if table_exists(spark, path) else spark.createDataFrame([], SUMS)
    return predict_models(materialize(fit_from_sums(sums), "forecast-models"), grid_points(window))
