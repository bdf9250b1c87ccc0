"""Choosing a forecast model for every job series by how well it would have done.

Each candidate forecasts every day of a past period from the points before
that day. The one with the smallest mean error over all half hours is chosen.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atmpulse.functions import additive_model as model
from atmpulse.functions.buckets import RunWindow, date_literal, parse_day
from atmpulse.plans.forecast import KEY, clean_series, epoch_seconds, history_and_jobs
from atmpulse.session import materialize

HALF_HOUR = 1800.0
# In the order that settles ties: settings of the trend and seasonality model; None repeats the week before.
CANDIDATES = {"full": {}, "straight": {"most_changepoints": 0}, "daily": {"weekly_terms": False}, "week_before": None}


def day_errors(seconds: np.ndarray, values: np.ndarray, start: float) -> dict[str, float]:
    """Every candidate's summed absolute error over the 48 half hours from ``start``, forecast from what lies before.

    Times ascend. A missing value counts as 0, as does a missing or negative forecast.
    """
    half_hours = start + HALF_HOUR * np.arange(48)

    def at(times: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(seconds, times), len(seconds) - 1)
        return np.where(seconds[place] == times, values[place], 0.0)
    known = int(np.searchsorted(seconds, start))
    errors = {}
    for name, settings in CANDIDATES.items():
        if settings is None:
            found = at(half_hours - 7 * model.DAY_SECONDS)
        else:
            found = model.forecast(model.fit_series(seconds[:known], values[:known], **settings), half_hours)
        errors[name] = float(np.abs(np.maximum(0.0 if found is None else found, 0.0) - at(half_hours)).sum())
    return errors


def candidate_errors(series: DataFrame, first_day: _dt.date, last_day: _dt.date) -> DataFrame:
    """(job_id, measure, candidate, mae, chosen) of every series with at least two points before ``first_day``.

    A series and a day make one group, so the days of a few long series are
    worked on side by side.
    """
    def errors(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("seconds")
        found = day_errors(rows["seconds"].to_numpy(float), rows["y"].to_numpy(float), float(rows["start"].iloc[0]))
        return pd.DataFrame({"job_id": rows["job_id"].iloc[0], "measure": rows["measure"].iloc[0], "candidate": list(found), "error": list(found.values())})
    series = clean_series(series)
    start = epoch_seconds(date_literal(first_day).cast("timestamp_ntz"))
    known = series.where(epoch_seconds("ds") < start).groupBy(*KEY).count().where("count >= 2").select(*KEY)
    days = F.sequence(date_literal(first_day), date_literal(last_day))
    dealt = series.join(known, KEY).select(*KEY, "y", epoch_seconds("ds").alias("seconds"), F.explode(days).alias("day")).withColumn(
        "start", F.unix_date("day") * model.DAY_SECONDS).where(F.col("seconds") < F.col("start") + model.DAY_SECONDS)
    partitions = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    daily = dealt.repartition(partitions, *KEY, "day").groupBy(*KEY, "day").applyInPandas(errors, "job_id long, measure string, candidate string, error double")
    mean = daily.groupBy(*KEY, "candidate").agg((F.sum("error") / (48 * ((last_day - first_day).days + 1))).alias("mae"))
    rank = F.array_position(F.array(*map(F.lit, CANDIDATES)), F.col("candidate"))
    return mean.withColumn("chosen", F.row_number().over(Window.partitionBy(*KEY).orderBy("mae", rank)) == 1)


def run_forecast_selection(spark: SparkSession, source_dir: str, first_day: str = "2026-02-15", last_day: str = "2026-02-28") -> DataFrame:
    """Every candidate's error over the days from ``first_day`` to ``last_day`` and the one chosen, per job series."""
    last = parse_day(last_day)
    series, _ = history_and_jobs(spark, source_dir, RunWindow(_dt.datetime.combine(last, _dt.time()) + _dt.timedelta(days=1)))
    return candidate_errors(materialize(series, "job-series"), parse_day(first_day), last)
