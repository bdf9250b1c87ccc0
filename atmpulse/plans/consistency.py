"""Forecasts that add up: outcomes to their type's total, types to the bank's.

Every outcome of a type, every type and the bank as a whole are forecast by
themselves, each from its own history. The forecasts are then moved by as
little as possible (least squares) to values for which every total is the sum
of its parts.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atmpulse.config import FINANCIAL_RESPONSE
from atmpulse.functions.buckets import RunWindow, ntz_literal, parse_day
from atmpulse.operators.sinks import null_safe_equal, replace_snapshot
from atmpulse.plans.forecast import fit_models, history_and_jobs, predict_models
from atmpulse.session import materialize, run_dir

MEASURE = "total_trx"
LEVEL = ["fitur", "is_success"]  # a type's total has no outcome, the bank's has neither
REPORT_TABLE = "adjustment_errors"


def with_totals(parts: DataFrame, value: str) -> DataFrame:
    """``parts`` (fitur, is_success, ds, ``value``) with the sums per type and over all."""
    return parts.select(*LEVEL, "ds", value).unionByName(
        parts.groupBy("fitur", "ds").agg(F.sum(value).alias(value)).withColumn("is_success", F.lit(None).cast("string"))).unionByName(
        parts.groupBy("ds").agg(F.sum(value).alias(value)).withColumns({c: F.lit(None).cast("string") for c in LEVEL}))


def adjust(forecasts: DataFrame) -> DataFrame:
    """``forecasts`` (fitur, is_success, ds, forecast) with ``adjusted``, the nearest values that add up.

    Setting the derivatives of the squared changes to zero moves each part by
    one amount for its type and one for the bank. Both follow from what
    the totals' forecasts exceed the sums of their parts by, per ``ds``.
    """
    part, overall = F.col("is_success").isNotNull(), F.col("fitur").isNull()
    types = forecasts.where(F.col("fitur").isNotNull()).groupBy("ds", "fitur").agg(
        F.count_if(part).alias("parts"), F.sum(F.when(part, F.col("forecast"))).alias("sum"), F.max(F.when(~part, F.col("forecast"))).alias("total"))
    bank = forecasts.where(overall).select("ds", F.col("forecast").alias("bank"))
    gap = (F.col("total") - F.col("sum")) / (1 + F.col("parts"))
    weight = F.col("parts") / (1 + F.col("parts"))
    by_bank = types.groupBy("ds").agg(F.sum("total").alias("totals"), F.sum(gap).alias("gaps"), F.sum(weight).alias("weights")).join(bank, "ds").select(
        "ds", ((F.col("bank") - F.col("totals") + F.col("gaps")) / (1 + F.col("weights"))).alias("bank_move"))
    by_type = types.join(by_bank, "ds").select("ds", "fitur", "bank_move", (gap - weight * F.col("bank_move")).alias("type_move"))
    parts = forecasts.where(part).join(by_type, ["ds", "fitur"]).withColumn("adjusted", F.col("forecast") + F.col("type_move") + F.col("bank_move"))
    adjusted = with_totals(parts, "adjusted")
    return forecasts.join(adjusted, null_safe_equal(forecasts, adjusted, [*LEVEL, "ds"])).select(forecasts["*"], "adjusted")


def adjustment_errors(rows: DataFrame) -> DataFrame:
    """One row: the mean absolute error of the forecasts before and after the adjustment."""
    return rows.agg(F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae_before"), F.avg(F.abs(F.col("adjusted") - F.col("actual"))).alias("mae_after"))


def consistent_forecasts(series: DataFrame, jobs: DataFrame, day: _dt.date) -> DataFrame:
    """Forecasts of all half hours of ``day`` for parts and totals, before and after adjusting, with what happened.

    ``series`` is the jobs' history to the end of ``day``. Jobs of one type
    and outcome are one part; parts need two points before the day.
    """
    start = _dt.datetime.combine(day, _dt.time())
    before = F.col("ds") < ntz_literal(start)
    named = jobs.where(F.col("isocode") == FINANCIAL_RESPONSE).select("job_id", *LEVEL)
    points = series.where(F.col("measure") == MEASURE).join(named, "job_id").groupBy(*LEVEL, "ds").agg(F.max("y").alias("y"))
    known = points.where(before).groupBy(*LEVEL).count().where("count >= 2").drop("count")
    values = materialize(with_totals(points.join(known, LEVEL), "y"), "level-values")

    levels = materialize(values.select(*LEVEL).distinct().withColumn("job_id", F.row_number().over(Window.orderBy(*LEVEL)).cast("long")), "levels")
    history = values.where(before).join(levels, null_safe_equal(values, levels, LEVEL)).select("job_id", F.lit(MEASURE).alias("measure"), "ds", "y")
    half_hours = [start + _dt.timedelta(minutes=30 * i) for i in range(48)]
    forecasts = predict_models(materialize(fit_models(history), "level-models"), half_hours).join(levels, "job_id").select(
        *LEVEL, "ds", F.col("yhat").alias("forecast"))
    adjusted = adjust(materialize(forecasts, "level-forecasts"))
    return adjusted.join(values, null_safe_equal(adjusted, values, [*LEVEL, "ds"]), "left").select(
        adjusted["*"], F.coalesce("y", F.lit(0.0)).alias("actual"))


def run_consistent_forecasts(spark: SparkSession, source_dir: str, day: str = "2026-02-28", tables_dir: str | None = None) -> DataFrame:
    """Consistent forecasts of ``day``; their errors before and after go to the table ``adjustment_errors``."""
    date = parse_day(day)
    series, jobs = history_and_jobs(spark, source_dir, RunWindow(_dt.datetime.combine(date, _dt.time()) + _dt.timedelta(days=1)))
    rows = materialize(consistent_forecasts(series, jobs, date), "consistent-forecasts")
    replace_snapshot(adjustment_errors(rows), os.path.join(tables_dir or run_dir(spark, source_dir, "consistent_forecasts"), REPORT_TABLE))
    return rows
