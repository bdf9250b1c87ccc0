"""Planning cash for the terminals: how much each will pay out, and when it runs dry.

Withdrawals are summed per terminal and day before anything else, so the
series that a model sees has one number a day, however busy the terminal is.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmpulse.functions import additive_model as model
from atmpulse.functions.buckets import date_literal, parse_day
from atmpulse.plans.common import financial_rows
from atmpulse.plans.monitoring import MONEY, approved_withdrawal
from atmpulse.sources.tables import load_table

PLANNED_DAYS = 7


def forecast_days(first: int, values: np.ndarray, days: int) -> list[float] | None:
    """Forecasts for the ``days`` after a daily series that starts on day number ``first``; None if no model fits.

    With one value a day the model has a trend and a weekly pattern only.
    """
    seconds = model.DAY_SECONDS * np.arange(first, first + len(values) + days)
    found = model.forecast(model.fit_series(seconds[:len(values)], values), seconds[len(values):])
    return None if found is None else found.tolist()


def cash_series(rows: DataFrame, terminals: DataFrame, first_day: _dt.date) -> DataFrame:
    """(terminal_id, cash_capacity, began, cash): what each terminal paid out on every day before ``first_day``.

    ``began`` is the terminal's first day with any transaction, ``cash`` an
    array from that day on with 0 for days without withdrawals. Amounts above
    the terminal's capacity are errors and left out. Rows are added up per
    amount before they meet the terminals, so a hot terminal is never moved whole.
    """
    paid = rows.where(F.col("trx_day") < date_literal(first_day)).groupBy(
        "terminal_id", "trx_day", F.when(approved_withdrawal(), F.col("amount")).alias("amount")).agg(F.count("*").alias("n"))
    cash = F.when(F.col("amount") <= F.col("cash_capacity"), F.col("amount") * F.col("n"))
    daily = paid.join(terminals.where("cash_capacity > 0").select("terminal_id", "cash_capacity"), "terminal_id").groupBy(
        "terminal_id", "cash_capacity", "trx_day").agg(F.coalesce(F.sum(cash), F.lit(0)).cast(MONEY).alias("cash"))
    per_terminal = daily.groupBy("terminal_id", "cash_capacity").agg(
        F.min("trx_day").alias("began"), F.map_from_entries(F.collect_list(F.struct("trx_day", "cash"))).alias("paid"))
    days = F.sequence("began", date_literal(first_day - _dt.timedelta(days=1)))
    return per_terminal.select("terminal_id", "cash_capacity", "began", F.transform(
        days, lambda day: F.coalesce(F.try_element_at("paid", day), F.lit(0).cast(MONEY))).alias("cash"))


def cash_demand_plan(series: DataFrame, first_day: _dt.date) -> DataFrame:
    """Per terminal and day of the week from ``first_day`` on: forecast cash, its running sum, and whether the capacity lasts."""
    @F.arrow_udf("array<double>")
    def demand(first: pa.Array, cash: pa.Array) -> pa.Array:
        found = [forecast_days(day, np.array(values), PLANNED_DAYS) for day, values in zip(first.to_pylist(), cash.to_pylist())]
        return pa.array([days and [max(value, 0.0) for value in days] for days in found], pa.list_(pa.float64()))
    # The models cost far more than the rows, so terminals are dealt over all shuffle partitions.
    partitions = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    planned = series.where(F.size("cash") >= 2).repartition(partitions, "terminal_id").withColumn(
        "demand", demand(F.unix_date("began"), F.col("cash").cast("array<double>")))
    i = F.col("i")
    needed = F.aggregate(F.slice("demand", 1, i + 1), F.lit(0.0), lambda total, value: total + value)
    return planned.select("*", F.explode(F.sequence(F.lit(0), F.lit(PLANNED_DAYS - 1))).alias("i")).select(
        "terminal_id", F.date_add(date_literal(first_day), i).alias("day"), F.get("demand", i).alias("cash_demand"),
        F.get("cash", F.size("cash") - 7 + i).alias("week_before"), needed.alias("cash_needed"), "cash_capacity",
        (needed > F.col("cash_capacity")).alias("runs_out"))


def run_cash_demand_plan(spark: SparkSession, source_dir: str, first_day: str = "2026-03-01") -> DataFrame:
    day = parse_day(first_day)
    rows = financial_rows(spark, source_dir, ["terminal_id", "fitur", "amount"])
    return cash_demand_plan(cash_series(rows, load_table(spark, source_dir, "terminals"), day), day)
