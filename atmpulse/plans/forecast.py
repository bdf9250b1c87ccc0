"""Forecasting every job series at once.

A run forecasts from today's midnight to one bucket past the cutoff (the
*grid*, 2 to 49 points). All series share one Spark plan keyed by
``(job_id, measure)``:

1. *Fit* each series in one group (``applyInPandas``). A series has one row
   per half hour, a few hundred kilobytes for ten years, so no group grows
   with the traffic.
2. *Predict* with column expressions over the model table and the grid.

``forecast_trend_linear`` is the exact baseline: an ordinary least-squares
line per series from Spark's ``regr_slope`` / ``regr_intercept`` aggregates.

The grid is a literal array exploded per series, so no join is needed to
pair models with grid points.
"""

from __future__ import annotations

import datetime as _dt
import math
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atmpulse.config import DEFAULT_AS_OF, KNOWN_MEASURES
from atmpulse.functions import additive_model as model
from atmpulse.functions.buckets import RunWindow, ntz_literal
from atmpulse.operators.sinks import replace_snapshot
from atmpulse.plans.jobs import active_jobs, history_rollup, job_series, raw_rollup
from atmpulse.session import materialize, run_dir
from atmpulse.sources.tables import load_table

KEY = ["job_id", "measure"]
STATUS_TABLE = "series_status"
FORECAST_COLUMNS = ["job_id", "trx_date", "fitur", "isocode", "is_success", "total_trx", "total_amount"]

MODEL_SCHEMA = T.StructType([
    T.StructField("job_id", T.LongType()),
    T.StructField("measure", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("t0", T.DoubleType()),
    T.StructField("span", T.DoubleType()),
    T.StructField("y_scale", T.DoubleType()),
    T.StructField("constant", T.DoubleType()),
    T.StructField("changepoints", T.ArrayType(T.DoubleType())),
    T.StructField("daily_order", T.IntegerType()),
    T.StructField("weekly_order", T.IntegerType()),
    T.StructField("coef", T.ArrayType(T.DoubleType())),
    T.StructField("sigma", T.DoubleType()),
])

def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 of a wall-clock time, as a double."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts) / F.lit(1e6)


def grid_points(window: RunWindow) -> list[_dt.datetime]:
    """Every bucket from today's midnight to one bucket past the cutoff."""
    step = _dt.timedelta(minutes=window.width)
    return [window.day_start + i * step for i in range(window.grid_points())]


def grid_column(points: list[_dt.datetime]) -> Column:
    return F.array(*[ntz_literal(p) for p in points]).cast("array<timestamp_ntz>")


def clean_series(series: DataFrame) -> DataFrame:
    return series.where(F.col("y").isNotNull() & ~F.isnan("y"))


# --------------------------------------------------------------------------
# The straight-line baseline


def fit_trend_linear(series: DataFrame) -> DataFrame:
    """Least-squares line per series with at least two distinct times."""
    x = epoch_seconds("ds") / F.lit(3600.0)
    return (clean_series(series).groupBy(*KEY)
            .agg(F.count_distinct("ds").alias("_times"),
                 F.regr_slope("y", x).alias("slope"),
                 F.regr_intercept("y", x).alias("intercept"))
            .where(F.col("_times") >= 2).drop("_times"))


def predict_trend_linear(models: DataFrame, points: list[_dt.datetime]) -> DataFrame:
    g = models.select(*KEY, "slope", "intercept", F.explode(grid_column(points)).alias("ds"))
    x = epoch_seconds("ds") / F.lit(3600.0)
    return g.select(*KEY, "ds", (F.col("intercept") + F.col("slope") * x).alias("yhat"))


# --------------------------------------------------------------------------
# The trend and seasonality model


def _fit_group(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("seconds")
    fitted = model.fit_series(rows["seconds"].to_numpy(dtype=float), rows["y"].to_numpy(dtype=float))
    return pd.DataFrame([{"job_id": rows["job_id"].iloc[0], "measure": rows["measure"].iloc[0], **fitted}])


def fit_models(series: DataFrame) -> DataFrame:
    """One model row per series, with the status of its fit.

    Fitting costs far more than moving the rows, so the series are dealt over
    all shuffle partitions instead of being gathered into few by their size.
    """
    partitions = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (clean_series(series).select(*KEY, epoch_seconds("ds").alias("seconds"), "y")
            .repartition(partitions, *KEY).groupBy(*KEY).applyInPandas(_fit_group, MODEL_SCHEMA))


def _fourier(coef: Column, start: Column, order: Column, period_days: float, days: Column) -> Column:
    return F.aggregate(
        F.sequence(F.lit(1), F.greatest(order, F.lit(1))), F.lit(0.0),
        lambda acc, i: acc + F.when(order > 0,
                                    coef[start + 2 * (i - 1)] * F.sin(2 * math.pi * i * days / period_days)
                                    + coef[start + 2 * (i - 1) + 1] * F.cos(2 * math.pi * i * days / period_days))
                               .otherwise(F.lit(0.0)))


def predict_models(models: DataFrame, points: list[_dt.datetime]) -> DataFrame:
    """Point forecasts of every usable model on the grid (not clipped)."""
    usable = models.where(F.col("status").isin("ok", "not_converged", "constant"))
    g = usable.select("*", F.explode(grid_column(points)).alias("ds"))
    es = epoch_seconds("ds")
    t = (es - F.col("t0")) / F.col("span")
    coef = F.col("coef")
    n_cp = F.size("changepoints")
    trend = coef[0] + coef[1] * t + F.aggregate(
        F.zip_with("changepoints", F.slice(coef, 3, F.greatest(n_cp, F.lit(1))),
                   lambda s, d: F.coalesce(d, F.lit(0.0)) * F.greatest(t - s, F.lit(0.0))),
        F.lit(0.0), lambda acc, v: acc + F.coalesce(v, F.lit(0.0)))
    days = es / F.lit(model.DAY_SECONDS)
    daily_start = 2 + n_cp
    weekly_start = daily_start + 2 * F.col("daily_order")
    seasonal = (_fourier(coef, daily_start, F.col("daily_order"), 1.0, days)
                + _fourier(coef, weekly_start, F.col("weekly_order"), 7.0, days))
    yhat = F.when(F.col("status") == "constant", F.col("constant")) \
            .otherwise(F.col("y_scale") * (trend + seasonal))
    return g.select(*KEY, "ds", yhat.alias("yhat"))


# --------------------------------------------------------------------------
# From forecasts to publishable rows


def keep_positive_buckets(forecasts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Buckets where every measure of the job has a forecast above 0 (not NaN).

    Measures are aligned per job and bucket in one aggregate (a pivot)
    rather than one join per measure; values stay unrounded.
    """
    good = forecasts.where((F.col("yhat") > 0) & ~F.isnan("yhat"))
    wide = (good.groupBy("job_id", "ds")
                .agg(F.count(F.lit(1)).alias("_measures"),
                     *[F.max(F.when(F.col("measure") == m, F.col("yhat"))).alias(m) for m in KNOWN_MEASURES]))
    j = jobs.select("job_id", "fitur", "isocode", "is_success", "measures")
    return (wide.join(j, "job_id")
                .where(F.col("_measures") == F.size(F.array_distinct("measures")))
                .select("job_id", F.col("ds").alias("trx_date"), "fitur", "isocode", "is_success",
                        *[F.col(m).cast("double").alias(m) for m in KNOWN_MEASURES]))


def series_status(jobs: DataFrame, models: DataFrame) -> DataFrame:
    """Status of every (active job, measure): the model's status or 'empty'."""
    wanted = jobs.select("job_id", F.explode("measures").alias("measure"))
    return (wanted.join(models.select(*KEY, "status", "n"), KEY, "left")
                  .select(*KEY, F.coalesce("status", F.lit("empty")).alias("status"),
                          F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def history_and_jobs(spark: SparkSession, source_dir: str, window: RunWindow,
                     jobs_table: DataFrame | None = None,
                     raw: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Every active job's series at ``window``, and the active jobs."""
    jobs_table = jobs_table if jobs_table is not None else load_table(spark, source_dir, "prediction_jobs")
    jobs = active_jobs(jobs_table)
    summary = load_table(spark, source_dir, "summary_30m")
    raw = raw if raw is not None else raw_rollup(spark, source_dir, summary)
    history = history_rollup(summary, raw, window)
    return job_series(history, jobs), jobs


def forecast_jobs(series: DataFrame, jobs: DataFrame, window: RunWindow) -> tuple[DataFrame, DataFrame]:
    """Publishable forecast rows and the status of every series.

    The model table is written to the shared folder: it is read twice
    (forecasts and statuses) and must not be refitted in between.
    """
    models = materialize(fit_models(series), "forecast-models")
    rows = keep_positive_buckets(predict_models(models, grid_points(window)), jobs)
    return rows.select(*FORECAST_COLUMNS), series_status(jobs, models)


# --------------------------------------------------------------------------
# Jobs over a source folder


def run_forecast_trend_linear(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    window = RunWindow(as_of)
    series, _ = history_and_jobs(spark, source_dir, window)
    return predict_trend_linear(fit_trend_linear(series), grid_points(window))


def run_forecast_jobs_linear(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    window = RunWindow(as_of)
    series, jobs = history_and_jobs(spark, source_dir, window)
    forecasts = predict_trend_linear(fit_trend_linear(series), grid_points(window))
    return keep_positive_buckets(forecasts, jobs).select(*FORECAST_COLUMNS)


def run_forecast_fit(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One fitted model per job series, with its status."""
    window = RunWindow(as_of)
    series, _ = history_and_jobs(spark, source_dir, window)
    return fit_models(series)


def run_forecast_predict(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    window = RunWindow(as_of)
    series, _ = history_and_jobs(spark, source_dir, window)
    return predict_models(materialize(fit_models(series), "forecast-models"), grid_points(window))


def run_forecast_jobs(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                      status_path: str | None = None) -> DataFrame:
    """Publishable forecasts of every active job.

    The status of every series is written to ``status_path``, by default the
    table ``series_status`` in a new run folder.
    """
    window = RunWindow(as_of)
    series, jobs = history_and_jobs(spark, source_dir, window)
    rows, status = forecast_jobs(series, jobs, window)
    replace_snapshot(status, status_path or os.path.join(run_dir(spark, source_dir, "forecast_jobs"), STATUS_TABLE))
    return rows


def forecast_intervals(models: DataFrame, points: list[_dt.datetime], z: float = 1.96) -> DataFrame:
    """Point forecasts with a band of ``z`` noise standard deviations.

    The band reflects the fitted observation noise only (not trend or
    seasonality uncertainty); a constant series has a zero-width band.
    """
    point = predict_models(models, points)
    noise = models.select(*KEY, (F.coalesce("sigma", F.lit(0.0)) * F.col("y_scale")).alias("_sd"))
    return (point.join(noise, KEY)
                 .select(*KEY, "ds", "yhat",
                         (F.col("yhat") - F.lit(float(z)) * F.col("_sd")).alias("yhat_lower"),
                         (F.col("yhat") + F.lit(float(z)) * F.col("_sd")).alias("yhat_upper")))


def run_forecast_intervals(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                           z: float = 1.96) -> DataFrame:
    """Forecast bands per job series on the grid, for comparing actuals with an interval."""
    window = RunWindow(as_of)
    series, _ = history_and_jobs(spark, source_dir, window)
    return forecast_intervals(materialize(fit_models(series), "forecast-models"), grid_points(window), z)


def run_interval_anomaly_flags(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                               z: float = 1.96, measure: str = "total_trx") -> DataFrame:
    """Every bucket of today before the cutoff, actual volume per job against its forecast band.

    The band comes from models fitted on the days before today, so what is
    judged has no part in it. A bucket without transactions counts as 0.
    ``flag`` is 'high' above the band, 'low' below it, 'ok' inside, NULL
    where the series has no forecast.
    """
    window = RunWindow(as_of)
    raw = materialize(raw_rollup(spark, source_dir), "raw-rollup")
    series, jobs = history_and_jobs(spark, source_dir, window, raw=raw)
    before_today = series.where((F.col("measure") == measure) & (F.col("ds") < ntz_literal(window.day_start)))
    points = [p for p in grid_points(window) if p < window.cutoff]
    bands = forecast_intervals(materialize(fit_models(before_today), "forecast-models"), points, z)
    today = raw.where((F.col("trx_date") >= ntz_literal(window.day_start))
                      & (F.col("trx_date") < ntz_literal(window.cutoff)))
    actual = (today.join(jobs, ["fitur", "isocode", "is_success"])
                   .groupBy("job_id", "trx_date").agg(F.sum(measure).cast("double").alias("actual")))
    joined = (jobs.select("job_id", F.explode(grid_column(points)).alias("trx_date"))
                  .join(actual, ["job_id", "trx_date"], "left")
                  .join(bands.select("job_id", F.col("ds").alias("trx_date"), "yhat", "yhat_lower", "yhat_upper"),
                        ["job_id", "trx_date"], "left")
                  .withColumn("actual", F.coalesce("actual", F.lit(0.0))))
    flag = (F.when(F.col("yhat").isNull(), F.lit(None).cast("string"))
             .when(F.col("actual") > F.col("yhat_upper"), "high")
             .when(F.col("actual") < F.col("yhat_lower"), "low").otherwise("ok"))
    return joined.select("job_id", "trx_date", "actual", "yhat", "yhat_lower", "yhat_upper", flag.alias("flag"))


def run_series_status(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Status of every active job's series: ok, not_converged, constant, too_few_points, failed or empty."""
    window = RunWindow(as_of)
    series, jobs = history_and_jobs(spark, source_dir, window)
    return series_status(jobs, materialize(fit_models(series), "forecast-models"))


def run_forecast_backtest(spark: SparkSession, source_dir: str, day: str = "2026-02-28") -> DataFrame:
    """Fit on the history before ``day``, forecast the whole day, score against it.

    Per job and measure: buckets scored, mean absolute error, bias and WAPE
    (NULL when the actual total is 0). Actual buckets without a forecast
    count with a forecast of 0, and so do negative forecasts.
    """
    start = _dt.datetime.combine(_dt.date.fromisoformat(day), _dt.time())
    window = RunWindow(start)
    raw = materialize(raw_rollup(spark, source_dir), "raw-rollup")
    series, jobs = history_and_jobs(spark, source_dir, window, raw=raw)
    models = materialize(fit_models(series), "forecast-models")
    points = [start + _dt.timedelta(minutes=window.width * i) for i in range(24 * 60 // window.width)]
    forecasts = predict_models(models, points)
    after = RunWindow(start + _dt.timedelta(days=1))
    actual_history, _ = history_and_jobs(spark, source_dir, after, raw=raw)
    actual = actual_history.where((F.col("ds") >= ntz_literal(start)) & (F.col("ds") < ntz_literal(after.day_start)))
    both = forecasts.join(actual, [*KEY, "ds"], "full_outer")
    a = F.coalesce("y", F.lit(0.0))
    f = F.greatest(F.coalesce("yhat", F.lit(0.0)), F.lit(0.0))
    return (both.groupBy(*KEY)
                .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(a - f)).alias("mae"),
                     F.avg(f - a).alias("bias"), F.sum(F.abs(a - f)).alias("_err"), F.sum(a).alias("_act"))
                .select(*KEY, "n", "mae", "bias",
                        F.when(F.col("_act") == 0, F.lit(None).cast("double"))
                         .otherwise(F.col("_err") / F.col("_act")).alias("wape")))
