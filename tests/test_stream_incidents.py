"""Failure incidents of a stream: the same however the stream is cut, stopped or repeated."""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid

import pytest
from atmpulse.session import checkpoint_root
from atmpulse.streaming import incidents
from conftest import assert_same_rows

DAY = dt.datetime(2026, 1, 1, 22)


def _folder(spark):
    return os.path.join(checkpoint_root(spark), "tests", f"incidents-{uuid.uuid4().hex[:8]}")


def _made_up_arrivals(seed=5):
    """Invented transactions around midnight as (trx_date, fitur, ingested_at, failed), many at the same moment."""
    rng, rows = random.Random(seed), []
    for _ in range(400):
        bucket = DAY + dt.timedelta(minutes=30 * rng.randrange(8))
        at = bucket + dt.timedelta(minutes=rng.choice([1, 5, 5, 9, 20, 29, 200]))
        rows.append((bucket, rng.choice(["WD", "TRF", None]), at, rng.random() < 0.3))
    return sorted(rows, key=lambda r: r[2])


def _expected(rows, min_volume, min_share):
    """Counts every half hour again at every moment, then walks along the alarming ones."""
    halves = {}
    for bucket, fitur, at, failed in rows:
        halves.setdefault((fitur, bucket), []).append((at, failed))

    def alarming(seen):
        return len(seen) >= min_volume and sum(f for _, f in seen) / len(seen) >= min_share
    spikes = {key: min(at for at, _ in seen if alarming([s for s in seen if s[0] <= at]))
              for key, seen in halves.items() if alarming(seen)}
    out = []
    for fitur, bucket in spikes:
        if (fitur, bucket - dt.timedelta(minutes=30)) in spikes:
            continue
        run = []
        while (fitur, bucket) in spikes:
            run.append((fitur, bucket))
            bucket += dt.timedelta(minutes=30)
        parts = [(len(halves[k]), sum(f for _, f in halves[k])) for k in run]
        out.append((fitur, run[0][1], bucket, sum(n for n, _ in parts), sum(f for _, f in parts),
                    max(f / n for n, f in parts), min(spikes[k] for k in run)))
    return out


@pytest.mark.parametrize("cuts", [[], [137, 138, 290]])
def test_cuts_and_repeated_batches_change_nothing(spark, cuts):
    rows, path = _made_up_arrivals(), _folder(spark)
    schema = "trx_date timestamp_ntz, fitur string, ingested_at timestamp_ntz, failed boolean"
    for number, (start, end) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        batch = spark.createDataFrame(rows[start:end], schema)
        for _ in range(2):  # the second time as after a stop before the batch was marked as done
            incidents.keep_half_hours(batch, path, number, 8, 0.3)
    want = _expected(rows, 8, 0.3)
    assert want and any(r[2] - r[1] > dt.timedelta(minutes=30) for r in want)
    assert_same_rows(incidents.read_failure_incidents(spark, path, 8, 0.3).collect(), want)


def test_no_transactions_give_no_incidents(spark):
    assert incidents.read_failure_incidents(spark, _folder(spark)).count() == 0
