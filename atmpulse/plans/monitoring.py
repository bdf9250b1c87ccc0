"""Operational reports over the transaction log.

Every report counts each transaction once (its first copy) and is planned so
the raw rows are aggregated before any join or window: joins with the
terminal table and per-terminal windows run on pre-aggregated rows, so a hot
terminal (one terminal may carry a large share of all traffic) is combined on
the map side instead of landing whole in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atmpulse.config import (DEFAULT_AS_OF, FINANCIAL_RESPONSE, GAGAL_BISNIS,
                             GAGAL_SISTEM, SUKSES)
from atmpulse.functions.buckets import RunWindow, ntz_literal, parse_day
from atmpulse.functions.outcome import outcome_counts
from atmpulse.plans.common import financial_rows, transactions
from atmpulse.sources.tables import load_table

MONEY = "decimal(28,2)"


def approved_withdrawal():
    """True for an approved withdrawal (type exactly 'WD', code exactly '00')."""
    return F.coalesce((F.col("fitur") == "WD") & (F.col("responcode") == "00"), F.lit(False))


def _approved():
    return F.coalesce(F.col("responcode") == "00", F.lit(False))


def _micros_between(start: str, end: str):
    """Microseconds from ``start`` to ``end`` (wall-clock, no time zone)."""
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")


# --------------------------------------------------------------------------
# Success and failure rates


def success_rate(rows: DataFrame) -> DataFrame:
    """Per bucket and type: counts per outcome class and the success rate."""
    return (rows.groupBy("trx_date", "fitur")
                .agg(F.count(F.lit(1)).alias("total"), *outcome_counts("is_success"))
                .withColumn("success_rate", F.col(SUKSES) / F.col("total"))
                .select("trx_date", "fitur", "total", SUKSES, GAGAL_SISTEM, GAGAL_BISNIS,
                        "success_rate"))


def failure_spikes(rates: DataFrame, min_volume: int = 20, min_share: float = 0.10) -> DataFrame:
    """Buckets with enough traffic where system failures reach ``min_share``."""
    share = F.col(GAGAL_SISTEM) / F.col("total")
    return (rates.where((F.col("total") >= F.lit(int(min_volume))) & (share >= F.lit(float(min_share))))
                 .select("trx_date", "fitur", "total", GAGAL_SISTEM, share.alias("system_share")))


def run_success_rate_30m(spark: SparkSession, source_dir: str) -> DataFrame:
    return success_rate(financial_rows(spark, source_dir, ["fitur"]))


def run_system_failure_spikes(spark: SparkSession, source_dir: str, min_volume: int = 20,
                              min_share: float = 0.10) -> DataFrame:
    return failure_spikes(run_success_rate_30m(spark, source_dir), min_volume, min_share)


# --------------------------------------------------------------------------
# Actuals against forecasts


def stored_forecasts(store: DataFrame, isocode: int = FINANCIAL_RESPONSE) -> DataFrame:
    """Stored forecasts of one message type, exact repeats once."""
    return (store.where(F.col("isocode") == F.lit(int(isocode)))
                 .select("trx_date", "fitur", "is_success", "total_trx")
                 .dropDuplicates(["trx_date", "fitur", "is_success"]))


def actual_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("trx_date", "fitur", "is_success").agg(F.count(F.lit(1)).alias("actual_trx"))


def flag_against_forecast(actual: DataFrame, forecast: DataFrame, ratio: float = 1.5) -> DataFrame:
    """Full outer join of actual counts and forecasts on bucket, type and outcome."""
    keys = ["trx_date", "fitur", "is_success"]
    f = forecast.select(*[F.col(k).alias(f"f_{k}") for k in keys],
                        F.col("total_trx").alias("forecast_trx"))
    cond = (actual["trx_date"].eqNullSafe(f["f_trx_date"]) & actual["fitur"].eqNullSafe(f["f_fitur"])
            & actual["is_success"].eqNullSafe(f["f_is_success"]))
    joined = actual.join(f, cond, "full_outer")
    a = F.coalesce(F.col("actual_trx"), F.lit(0)).cast("bigint")
    fc = F.col("forecast_trx")
    flag = (F.when(fc.isNull(), F.lit(None).cast("string"))
             .when(a > F.lit(float(ratio)) * fc, F.lit("high"))
             .when(a < fc / F.lit(float(ratio)), F.lit("low"))
             .otherwise(F.lit("ok")))
    return joined.select(
        F.coalesce("trx_date", "f_trx_date").alias("trx_date"),
        F.coalesce("fitur", "f_fitur").alias("fitur"),
        F.coalesce("is_success", "f_is_success").alias("is_success"),
        a.alias("actual_trx"), fc.alias("forecast_trx"), flag.alias("flag"))


def run_anomaly_flags(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                      ratio: float = 1.5, clean_path: str | None = None) -> DataFrame:
    """Today's buckets before the cutoff, actual volume against the stored forecast."""
    window = RunWindow(as_of)
    lo, hi = ntz_literal(window.day_start), ntz_literal(window.cutoff)
    in_day = (F.col("trx_date") >= lo) & (F.col("trx_date") < hi)
    actual = actual_counts(financial_rows(spark, source_dir, ["fitur"], since=window.day_start, until=window.cutoff,
                                          clean_path=clean_path).where(in_day))
    forecast = stored_forecasts(load_table(spark, source_dir, "forecast_store").where(in_day))
    return flag_against_forecast(actual, forecast, ratio)


def forecast_errors(actual: DataFrame, forecast: DataFrame) -> DataFrame:
    """Per type and outcome: n, mean absolute error, bias and WAPE of forecasts."""
    keys = ["trx_date", "fitur", "is_success"]
    joined = forecast.join(actual, keys, "left")
    a = F.coalesce(F.col("actual_trx"), F.lit(0)).cast("double")
    err = F.abs(a - F.col("total_trx"))
    return (joined.groupBy("fitur", "is_success")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.avg(err).alias("mae"),
                       F.avg(F.col("total_trx") - a).alias("bias"),
                       F.sum(err).alias("_abs"), F.sum(a).alias("_act"))
                  .withColumn("wape", F.when(F.col("_act") == 0, F.lit(None).cast("double"))
                                       .otherwise(F.col("_abs") / F.col("_act")))
                  .drop("_abs", "_act"))


def run_forecast_accuracy(spark: SparkSession, source_dir: str, first_day: str = "2026-02-22",
                          last_day: str = "2026-02-28", clean_path: str | None = None) -> DataFrame:
    lo = _dt.datetime.combine(parse_day(first_day), _dt.time())
    hi = _dt.datetime.combine(parse_day(last_day) + _dt.timedelta(days=1), _dt.time())
    in_range = (F.col("trx_date") >= ntz_literal(lo)) & (F.col("trx_date") < ntz_literal(hi))
    forecast = (load_table(spark, source_dir, "forecast_store")
                .where((F.col("isocode") == F.lit(FINANCIAL_RESPONSE)) & in_range)
                .select("trx_date", "fitur", "is_success", "total_trx").dropDuplicates())
    actual = actual_counts(financial_rows(spark, source_dir, ["fitur"], since=lo, until=hi, clean_path=clean_path).where(in_range))
    return forecast_errors(actual, forecast)


# --------------------------------------------------------------------------
# Terminals


def terminal_daily(rows: DataFrame) -> DataFrame:
    """Per terminal and day: counts per outcome and cash of approved withdrawals."""
    wd = F.when(approved_withdrawal(), F.col("amount"))
    return (rows.groupBy("terminal_id", "trx_day")
                .agg(F.count(F.lit(1)).alias("total"), *outcome_counts("is_success"),
                     F.coalesce(F.sum(wd), F.lit(0)).cast(MONEY).alias("wd_amount")))


def run_terminal_rollup_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = financial_rows(spark, source_dir, ["terminal_id", "fitur", "amount"])
    return terminal_daily(rows)


def run_terminal_silence(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                         quiet_minutes: int = 180) -> DataFrame:
    """Every terminal with its last transaction before ``as_of`` and how long ago."""
    stamp = RunWindow(as_of).as_of
    rows = transactions(spark, source_dir, ["terminal_id", "tanggal"])
    last = (rows.where(F.col("tanggal") <= ntz_literal(stamp))
                .groupBy("terminal_id").agg(F.max("tanggal").alias("last_seen")))
    terminals = load_table(spark, source_dir, "terminals").select("terminal_id")
    joined = terminals.join(last, "terminal_id", "left")
    minutes = F.floor(_micros_between("last_seen", f"timestamp_ntz'{stamp.isoformat(sep=' ')}'")
                      / F.lit(60_000_000)).cast("bigint")
    return joined.select(
        "terminal_id", "last_seen", minutes.alias("silent_minutes"),
        (F.col("last_seen").isNull() | (minutes >= F.lit(int(quiet_minutes)))).alias("silent"))


def run_region_rollup_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily totals and approvals per province of the terminal."""
    rows = financial_rows(spark, source_dir, ["terminal_id", "amount"])
    per_terminal = (rows.groupBy("trx_day", "terminal_id")
                        .agg(F.count(F.lit(1)).alias("total_trx"),
                             F.count_if(_approved()).alias("approved_trx"),
                             F.sum(F.when(_approved(), F.col("amount"))).alias("approved_amount")))
    terminals = load_table(spark, source_dir, "terminals").select("terminal_id", "province")
    joined = per_terminal.join(terminals, "terminal_id", "left")
    return (joined.groupBy("trx_day", "province")
                  .agg(F.sum("total_trx").cast("bigint").alias("total_trx"),
                       F.sum("approved_trx").cast("bigint").alias("approved_trx"),
                       F.coalesce(F.sum("approved_amount"), F.lit(0)).cast(MONEY).alias("approved_amount")))


def withdrawals_per_terminal_day(rows: DataFrame) -> DataFrame:
    """Cash of approved withdrawals per terminal and day (NULL amounts skipped)."""
    return (rows.where(approved_withdrawal() & F.col("amount").isNotNull() & F.col("terminal_id").isNotNull())
                .groupBy("terminal_id", "trx_day")
                .agg(F.sum("amount").cast(MONEY).alias("wd_amount")))


def run_top_terminals_daily(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """Per day, the ``top`` terminals by cash paid out (ties by terminal id)."""
    rows = financial_rows(spark, source_dir, ["terminal_id", "fitur", "amount"])
    per_day = withdrawals_per_terminal_day(rows)
    w = Window.partitionBy("trx_day").orderBy(F.col("wd_amount").desc(), F.col("terminal_id").asc())
    return (per_day.withColumn("rank", F.row_number().over(w))
                   .where(F.col("rank") <= F.lit(int(top)))
                   .select("trx_day", F.col("rank").cast("int"), "terminal_id", "wd_amount"))


def run_cash_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each terminal's cash capacity paid out per day."""
    rows = financial_rows(spark, source_dir, ["terminal_id", "fitur", "amount"])
    per_day = withdrawals_per_terminal_day(rows)
    terminals = (load_table(spark, source_dir, "terminals")
                 .where(F.col("cash_capacity") > 0).select("terminal_id", "cash_capacity"))
    return (per_day.join(terminals, "terminal_id", "inner")
                   .select("terminal_id", "trx_day", "wd_amount", "cash_capacity",
                           (F.col("wd_amount").cast("double") / F.col("cash_capacity")).alias("utilization")))


def run_issuer_rollup_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily volumes per issuing bank, split by whether the bank owns the terminal."""
    rows = financial_rows(spark, source_dir, ["terminal_id", "issuer_bank", "amount"])
    per_terminal = (rows.groupBy("trx_day", "terminal_id", "issuer_bank")
                        .agg(F.count(F.lit(1)).alias("total_trx"),
                             F.count_if(_approved()).alias("approved_trx"),
                             F.sum(F.when(_approved(), F.col("amount"))).alias("approved_amount")))
    terminals = load_table(spark, source_dir, "terminals").select("terminal_id", "bank_code")
    joined = per_terminal.join(terminals, "terminal_id", "left")
    on_us = F.when(F.col("bank_code").isNull(), F.lit(None).cast("boolean")) \
             .otherwise(F.col("issuer_bank") == F.col("bank_code"))
    return (joined.withColumn("on_us", on_us)
                  .groupBy("trx_day", "issuer_bank", "on_us")
                  .agg(F.sum("total_trx").cast("bigint").alias("total_trx"),
                       F.sum("approved_trx").cast("bigint").alias("approved_trx"),
                       F.coalesce(F.sum("approved_amount"), F.lit(0)).cast(MONEY).alias("approved_amount")))


def terminal_gaps(rows: DataFrame, gap_minutes: int = 120) -> DataFrame:
    """Gaps longer than ``gap_minutes`` between consecutive transactions per terminal.

    Rows are first reduced to the earliest and latest time per terminal and
    time slot of ``gap_minutes`` width: no gap inside one slot can exceed the
    threshold, so every long gap runs from one slot's latest time to the next
    non-empty slot's earliest. The window then runs over one row per
    terminal and slot, never over the raw rows of a busy terminal.
    """
    gap_us = int(gap_minutes) * 60_000_000
    rows = rows.where(F.col("terminal_id").isNotNull() & F.col("tanggal").isNotNull())
    if gap_us <= 0:
        slots = rows.select("terminal_id", F.col("tanggal").alias("first_t"),
                            F.col("tanggal").alias("last_t"), F.col("tanggal").alias("slot"))
    else:
        epoch = _micros_between("timestamp_ntz'1970-01-01 00:00:00'", "tanggal")
        slots = (rows.groupBy("terminal_id", F.floor(epoch / F.lit(gap_us)).alias("slot"))
                     .agg(F.min("tanggal").alias("first_t"), F.max("tanggal").alias("last_t")))
    w = Window.partitionBy("terminal_id").orderBy("slot", "first_t")
    nxt = slots.withColumn("gap_end", F.lead("first_t").over(w))
    length = _micros_between("last_t", "gap_end")
    return (nxt.where(F.col("gap_end").isNotNull() & (length > F.lit(gap_us)))
               .select("terminal_id", F.col("last_t").alias("gap_start"), "gap_end",
                       F.floor(length / F.lit(60_000_000)).cast("bigint").alias("gap_minutes")))


def run_terminal_outages(spark: SparkSession, source_dir: str, gap_minutes: int = 120) -> DataFrame:
    rows = transactions(spark, source_dir, ["terminal_id", "tanggal"])
    return terminal_gaps(rows, gap_minutes)


# --------------------------------------------------------------------------
# Mix, peaks and profiles


def run_response_code_mix_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of every response code within its day and transaction type."""
    rows = financial_rows(spark, source_dir, ["fitur"])
    counts = rows.groupBy("trx_day", "fitur", "responcode").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("trx_day", "fitur")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(w))


def run_peak_bucket_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Busiest half hour per day and type (earliest on ties)."""
    rows = financial_rows(spark, source_dir, ["fitur"])
    counts = rows.groupBy("trx_day", "fitur", "trx_date").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("trx_day", "fitur").orderBy(F.col("n").desc(), F.col("trx_date").asc())
    return (counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
                  .select("trx_day", "fitur", F.col("trx_date").alias("peak_bucket"),
                          F.col("n").alias("peak_trx")))


def run_seasonal_profile(spark: SparkSession, source_dir: str, first_day: str = "2026-02-02",
                         last_day: str = "2026-03-01", clean_path: str | None = None) -> DataFrame:
    """Average volume per weekday, half-hour slot and type over a range of days."""
    first, last = parse_day(first_day), parse_day(last_day)
    days_per_weekday: dict[int, int] = {}
    day = first
    while day <= last:
        days_per_weekday[day.isoweekday()] = days_per_weekday.get(day.isoweekday(), 0) + 1
        day += _dt.timedelta(days=1)
    lo = _dt.datetime.combine(first, _dt.time())
    hi = _dt.datetime.combine(last + _dt.timedelta(days=1), _dt.time())
    rows = (financial_rows(spark, source_dir, ["fitur"], since=clean_path and lo, until=clean_path and hi, clean_path=clean_path)
            .where((F.col("tanggal") >= ntz_literal(lo)) & (F.col("tanggal") < ntz_literal(hi))))
    weekday = (F.weekday("tanggal") + 1).cast("int")
    slot = (F.hour("tanggal") * 2 + F.when(F.minute("tanggal") >= 30, 1).otherwise(0)).cast("int")
    counts = rows.groupBy(weekday.alias("weekday"), slot.alias("slot"), "fitur").agg(F.count(F.lit(1)).alias("n"))
    day_count = F.create_map(*[x for k, v in sorted(days_per_weekday.items()) for x in (F.lit(k), F.lit(v))])
    return counts.select("weekday", "slot", "fitur",
                         (F.col("n") / day_count[F.col("weekday")]).alias("avg_trx"))


# --------------------------------------------------------------------------
# Log quality


def run_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions logged more than once, and whether their copies agree.

    Copies agree when they share a 128-bit digest of all columns but the
    arrival time, so only a few numbers per row are shuffled, however wide it is.
    """
    raw = load_table(spark, source_dir, "atm_trx")
    content = [F.col(c) for c in raw.columns if c not in ("trx_id", "ingested_at")]
    # The hash skips nulls, so which columns are null is hashed as well.
    content += [c.isNull() for c in content]
    digests = [F.xxhash64(F.lit(half), *content) for half in (1, 2)]
    same = [F.min(d) == F.max(d) for d in digests]
    return (raw.groupBy("trx_id")
               .agg(F.count(F.lit(1)).alias("copies"),
                    F.min("ingested_at").alias("first_ingested"),
                    F.max("ingested_at").alias("last_ingested"),
                    (same[0] & same[1]).alias("identical"))
               .where(F.col("copies") > 1))


def run_late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per transaction day: arrivals later than 30 minutes, after the day closed, worst lag."""
    rows = transactions(spark, source_dir, ["tanggal", "ingested_at"]).where(F.col("tanggal").isNotNull())
    lag = _micros_between("tanggal", "ingested_at")
    day = F.to_date("tanggal")
    next_midnight = F.date_add(day, 1).cast("timestamp_ntz")
    return (rows.groupBy(day.alias("trx_day"))
                .agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(lag > F.lit(30 * 60_000_000)).alias("late"),
                     F.count_if(F.col("ingested_at") >= next_midnight).alias("after_day"),
                     F.max(lag).alias("_max_lag"))
                .select("trx_day", "n", "late", "after_day",
                        F.expr("floor(_max_lag / 1000000D)").cast("bigint").alias("max_lag_seconds")))


def run_summary_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every calendar day of the long-term summary's span: rows, repeats, status."""
    summary = load_table(spark, source_dir, "summary_30m")
    distinct_rows = summary.groupBy(*summary.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_day = (distinct_rows.groupBy(F.to_date("trx_date").alias("day"))
                            .agg(F.sum("_copies").cast("bigint").alias("rows"),
                                 (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("repeated")))
    span = summary.agg(F.to_date(F.min("trx_date")).alias("lo"), F.to_date(F.max("trx_date")).alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    joined = days.join(per_day, "day", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    repeated = F.coalesce(F.col("repeated"), F.lit(0)).cast("bigint")
    status = F.when(rows == 0, "missing").when(repeated > 0, "repeated").otherwise("ok")
    return joined.select("day", rows.alias("rows"), repeated.alias("repeated"), status.alias("status"))


# --------------------------------------------------------------------------
# Approximate reports


def run_approx_distinct_cards(spark: SparkSession, source_dir: str, log2_buckets: int = 12) -> DataFrame:
    """Estimated distinct cards per terminal and day, by sketches that stay small for few cards."""
    rows = transactions(spark, source_dir, ["terminal_id", "tanggal", "card_token"])
    rows = rows.where(F.col("tanggal").isNotNull() & F.col("terminal_id").isNotNull())
    return (rows.groupBy("terminal_id", F.to_date("tanggal").alias("trx_day"))
                .agg(F.hll_sketch_estimate(F.hll_sketch_agg("card_token", log2_buckets)).alias("cards")))


def run_approx_amount_quantiles(spark: SparkSession, source_dir: str,
                                accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of approved amounts per type."""
    rows = financial_rows(spark, source_dir, ["fitur", "amount"])
    rows = rows.where(_approved() & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.95, 0.99], accuracy)
    return (rows.groupBy("fitur").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
                .select("fitur", "n", *[F.col("_q")[i].cast("decimal(18,2)").alias(name)
                                        for i, name in enumerate(["p50", "p95", "p99"])]))


def run_approx_top_terminals(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Terminals carrying at least ``share`` of all transactions.

    Counting per terminal is a map-side combined aggregate whose output has
    one row per terminal, so the counts are exact at the cost of an
    approximate sketch; the total is a scalar subquery over those counts.
    """
    rows = transactions(spark, source_dir, ["terminal_id", "tanggal"])
    rows = rows.where(F.col("tanggal").isNotNull() & F.col("terminal_id").isNotNull())
    counts = rows.groupBy("terminal_id").agg(F.count(F.lit(1)).alias("est_trx"))
    total = counts.select(F.sum("est_trx")).scalar()
    return counts.where(F.col("est_trx") >= F.lit(float(share)) * total)
