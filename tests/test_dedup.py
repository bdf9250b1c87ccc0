"""First copies of wide rows: those of ``first_copies``, without moving the rows that come once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from atmpulse.operators import dedup
from conftest import assert_same_rows


@pytest.mark.parametrize("bits", [7, 27])  # with 7, ids that come once share bits with others
def test_single_rows_stay_and_repeated_ones_are_compared(spark, monkeypatch, tmp_path, bits):
    monkeypatch.setattr(dedup, "REPEATED_BITS", bits)
    once = [(i, i % 7, f"r{i}", None) for i in range(1, 401)]
    repeated = [(i, at, text, "x") for i in range(1000, 1010) for at, text in [(5, "b"), (3, "c"), (3, "a"), (3, "a"), (9, None)]]
    no_id = [(None, 2, "n", None), (None, 1, None, "n")]
    spark.createDataFrame(once + repeated + no_id, "trx_id long, ingested_at int, remark string, stan string").write.parquet(f"{tmp_path}/log")
    log, compared = spark.read.parquet(f"{tmp_path}/log"), []
    plain = dedup.first_copies
    monkeypatch.setattr(dedup, "first_copies", lambda df, *args: compared.append(df) or plain(df, *args))
    for columns in (None, ["remark"], ["remark", "trx_id"]):
        found, want = dedup.first_copies_of_wide_rows(log, columns), plain(log, columns)
        assert found.columns == want.columns
        assert_same_rows(found.collect(), want.collect())
    counts = compared[0].agg(F.count_if(F.col("trx_id") < 1000), F.count("*")).first()
    assert counts[1] - counts[0] == len(repeated) + len(no_id)
    assert counts[0] == 0 if bits == 27 else counts[0] < len(once)


def test_an_empty_log_has_no_copies(spark):
    empty = spark.createDataFrame([], "trx_id long, ingested_at int, remark string")
    assert dedup.first_copies_of_wide_rows(empty).collect() == []
