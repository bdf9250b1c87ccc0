"""Failure recovery, incidents and cash plans on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from atmpulse.plans import cash, incidents, jobs
from atmpulse.plans.common import with_labels

T = dt.datetime(2026, 2, 10, 23, 50)
COLUMNS = "trx_id long, tanggal timestamp_ntz, fitur string, terminal_id string, card_token string, responcode string, amount decimal(18,2)"


def labelled(spark, rows):
    """Transactions from (seconds after T, type, terminal, card, code) tuples."""
    full = [(i, T + dt.timedelta(seconds=s), fitur, terminal, card, code, None) for i, (s, fitur, terminal, card, code) in enumerate(rows)]
    return with_labels(spark.createDataFrame(full, COLUMNS))


def test_recovery_needs_a_later_success_of_the_same_card_and_type(spark):
    rows = [(0, "WD", "A", "c1", "91"), (0, "WD", "A", "c1", "00"),  # at the same moment: not later
            (0, "TRF", "A", "c1", "68"), (900, "TRF", "B", "c1", "00"),  # just in time, elsewhere, after midnight
            (0, "PAY", "A", "c1", "68"), (900.000001, "PAY", "A", "c1", "00"),  # too late
            (0, "INQ", None, "c2", "Q1"), (1, "INQ", None, "c2", "00"),  # an unknown terminal is never the same
            (0, "PIN", "A", None, "Q1"), (1, "PIN", "A", None, "00"), (0, None, "A", "c1", "Q1"), (1, None, "A", "c1", "00")]
    found = {r["fitur"]: (r["failures"], r["recovered"], r["recovered_here"]) for r in incidents.failure_recovery(labelled(spark, rows)).collect()}
    assert found == {"WD": (1, 0, 0), "TRF": (1, 1, 0), "PAY": (1, 0, 0), "INQ": (1, 1, 0), "PIN": (1, 0, 0), None: (1, 0, 0)}


def test_busy_card_equals_comparing_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = [(int(rng.integers(0, 40_000)), "WD", f"T{rng.integers(3)}", "hot" if rng.random() < 0.5 else f"c{rng.integers(40)}",
             str(rng.choice(["00", "91", "05"], p=[0.3, 0.3, 0.4]))) for _ in range(1500)]
    fixed = [[sum(1 for a in rows if a[4] == "91"), 0, 0]]
    for a in rows:
        hits = [b for b in rows if a[4] == "91" and b[4] == "00" and b[3] == a[3] and 0 < b[0] - a[0] <= 900]
        fixed[0][1] += bool(hits)
        fixed[0][2] += any(b[2] == a[2] for b in hits)
    sums = incidents.failure_recovery(labelled(spark, rows)).agg(F.sum("failures"), F.sum("recovered"), F.sum("recovered_here"))
    assert [list(row) for row in sums.collect()] == fixed


def test_incidents_run_across_midnight_and_break_at_gaps(spark):
    """23:30, 00:00 and 00:30 run high; 01:30 does again after a normal half hour."""
    bucket = [dt.datetime(2026, 2, 10, 23, 30) + dt.timedelta(minutes=30 * i) for i in range(6)]
    volume = [4, 5, 6, 1, 7, 0]
    rows = [((start - T).total_seconds() + 60 + i, "WD", "B" if i % 2 else "A", "c", "00") for start, n in zip(bucket, volume) for i in range(n)]
    store = spark.createDataFrame([(start, "WD", 210, "sukses", 1.0) for start in bucket],
                                  "trx_date timestamp_ntz, fitur string, isocode int, is_success string, total_trx double")
    found = {tuple(r) for r in incidents.anomaly_incidents(labelled(spark, rows), store).collect()}
    half = dt.timedelta(minutes=30)
    assert found == {("WD", "sukses", "high", bucket[0], bucket[2] + half, 15, 3.0, 2, "00", "A", 8),
                     ("WD", "sukses", "high", bucket[4], bucket[5], 7, 1.0, 1 + 1, "00", "A", 4),
                     ("WD", "sukses", "low", bucket[5], bucket[5] + half, 0, 1.0, 0, None, None, 0)}


def test_cash_plan(spark):
    first = dt.date(2026, 2, 9)

    def on(day, hour, terminal, amount, code="00", fitur="WD"):
        return (day * 100 + hour, dt.datetime(2026, 2, day, hour), fitur, terminal, "c", code, None if amount is None else Decimal(amount))
    rows = with_labels(spark.createDataFrame(
        [on(d, 9, "A", 100) for d in range(1, 9)] + [on(d, 10, "A", 100) for d in range(1, 9)]
        + [on(3, 11, "A", 5000), on(4, 11, "A", None), on(5, 11, "A", 50, "91"), on(9, 9, "A", 900), on(8, 9, "B", 10), on(1, 9, "X", 10)]
        + [on(7, 9, "C", None, "05"), on(8, 9, "C", 30)], COLUMNS))
    terminals = spark.createDataFrame([("A", 1000), ("B", 1000), ("C", 1000), ("D", 1000), ("X", None)], "terminal_id string, cash_capacity long")
    series = cash.cash_series(rows, terminals, first)
    assert {r["terminal_id"]: list(map(int, r["cash"])) for r in series.collect()} == {"A": [200] * 8, "B": [10], "C": [0, 30]}
    plan = sorted(r for r in cash.cash_demand_plan(series, first).collect() if r["terminal_id"] == "A")
    assert [(r["day"], r["cash_demand"], r["cash_needed"], r["runs_out"]) for r in plan] == [
        (first + dt.timedelta(days=i), 200.0, 200.0 * (i + 1), i >= 5) for i in range(7)]
    assert [int(r["week_before"]) for r in plan] == [200] * 7
    assert {r["terminal_id"] for r in cash.cash_demand_plan(series, first).collect()} == {"A", "C"}
    early = [r["week_before"] for r in sorted(r for r in cash.cash_demand_plan(series, first).collect() if r["terminal_id"] == "C")]
    assert early[:5] == [None] * 5 and list(map(int, early[5:])) == [0, 30]


def test_cash_forecasts_stay_near_the_noiseless_series():
    """27 days of trend and weekly pattern with noise: nine in ten forecasts lie within three standard deviations."""
    rng = np.random.default_rng(7)
    near = total = 0
    for _ in range(200):
        day = 20_000 + np.arange(34)
        level = 1000 + rng.normal(0, 5) * np.arange(34)
        wave = sum(rng.normal(0, 80) * f(2 * math.pi * k * day / 7) for k in (1, 2, 3) for f in (np.sin, np.cos))
        noise = rng.uniform(10, 60)
        found = cash.forecast_days(20_000, (level + wave)[:27] + rng.normal(0, noise, 27), 7)
        near += int(np.sum(np.abs(np.array(found) - (level + wave)[27:]) <= 3 * noise))
        total += 7
    assert near >= 0.9 * total


def test_measure_lists_end_names_at_their_own_quote(spark):
    texts = ["""["total_trx'x"]""", """['total_trx',"total_amount'"]""", "['total_trx']", """["total_trx", 'total_amount']"""]
    table = spark.createDataFrame([(i, "Y", text, "WD", 210, "sukses", "ds") for i, text in enumerate(texts)],
                                  "job_id int, is_active string, column_to_predict string, fitur string, isocode int, is_success string, column_ds string")
    found = {r["job_id"]: (r["status"], r["measures"]) for r in jobs.parse_jobs(table).collect()}
    assert found == {0: ("unknown_measure", ["total_trx'x"]), 1: ("unknown_measure", ["total_trx", "total_amount'"]),
                     2: ("active", ["total_trx"]), 3: ("active", ["total_trx", "total_amount"])}
