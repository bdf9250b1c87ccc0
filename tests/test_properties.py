"""Laws the jobs keep: conserved totals, stable reruns, partitioning independence."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from atmpulse.config import SYSTEM_FAILURE_CODES
from atmpulse.functions.buckets import floor_to_bucket, bucket_label
from atmpulse.functions.outcome import classify_outcome
from atmpulse.operators.dedup import first_copies
from atmpulse.operators.rollup import TRX_COLUMNS, rollup_30m
from atmpulse.plans import rollups
from atmpulse.sources.tables import load_table
from conftest import assert_same_rows, data_dir


def test_rollup_total_equals_distinct_ids(spark):
    for folder in ("sf0.01", "odd"):
        path = data_dir(folder)
        total = rollups.run_rollup_30m(spark, path).agg(F.sum("total_trx")).first()[0]
        raw = load_table(spark, path, "atm_trx")
        counted = (first_copies(raw, TRX_COLUMNS)
                   .where((F.col("isocode") == 210) & F.col("tanggal").isNotNull()).count())
        assert total == counted


def test_rollup_independent_of_partitioning(spark):
    path = data_dir("odd")
    raw = load_table(spark, path, "atm_trx")
    a = rollup_30m(first_copies(raw.repartition(1), TRX_COLUMNS)).collect()
    b = rollup_30m(first_copies(raw.repartition(13, "fitur"), TRX_COLUMNS)).collect()
    assert_same_rows(a, b)


def test_rerun_gives_same_rows(spark):
    path = data_dir("odd")
    assert_same_rows(rollups.run_intraday_snapshot(spark, path).collect(),
                     rollups.run_intraday_snapshot(spark, path).collect())


@settings(max_examples=25, deadline=None)
@given(st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2200, 12, 31)),
       st.sampled_from([1, 2, 3, 5, 10, 15, 20, 30, 60]))
def test_bucket_floor_matches_python(spark_session_for_properties, ts, width):
    spark = spark_session_for_properties
    df = spark.createDataFrame([(ts,)], "t timestamp_ntz")
    row = df.select(floor_to_bucket("t", width).alias("b"), bucket_label(floor_to_bucket("t", width)).alias("l")).first()
    want = ts.replace(minute=ts.minute - ts.minute % width, second=0, microsecond=0)
    assert row["b"] == want
    assert row["l"] == want.strftime("%Y-%m-%d %H:%M:%S")


@settings(max_examples=25, deadline=None)
@given(st.one_of(st.none(), st.text(alphabet="0Q12456789 qabx", min_size=0, max_size=3)))
def test_outcome_depends_only_on_exact_code(spark_session_for_properties, code):
    spark = spark_session_for_properties
    got = spark.createDataFrame([(code,)], "c string").select(classify_outcome("c")).first()[0]
    if code == "00":
        assert got == "sukses"
    elif code in SYSTEM_FAILURE_CODES:
        assert got == "gagal_sistem"
    else:
        assert got == "gagal_bisnis"
