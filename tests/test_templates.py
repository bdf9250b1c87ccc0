"""Stored job templates: jobs that share one run as one query, with the rows of running each job alone."""

from __future__ import annotations

from pyspark.errors import PySparkException

from atmpulse.functions.buckets import RunWindow
from atmpulse.plans import jobs
from conftest import assert_same_rows, data_dir

WINDOW = RunWindow("2026-03-01 10:00:00")


def _tables(spark):
    summary = spark.read.parquet(f"{data_dir('sf0.01')}/summary_30m.parquet")
    return summary, summary.where("isocode <> 210 or trx_date >= timestamp_ntz'2026-02-20 00:00:00'")


def test_shared_templates_give_the_rows_of_single_runs(spark):
    table = spark.read.parquet(f"{data_dir('sf0.01')}/template_jobs.parquet")
    summary, raw = _tables(spark)
    got = jobs.templated_history(table, summary, raw, WINDOW, (1, 2)).collect()
    want = []
    for row in table.join(jobs.active_jobs(table).select("job_id", "measures"), "job_id").collect():
        try:
            want += jobs.templated_series(spark, row.asDict(), WINDOW, (1, 2)).collect()
        except PySparkException:  # some stored templates are broken
            pass
    assert want
    assert_same_rows(got, want)


def test_jobs_with_one_template_run_as_one_query(spark, monkeypatch):
    """Made-up jobs whose template also compares times and holds text that only looks like a marker."""
    summary, raw = _tables(spark)
    template = """SELECT trx_date, SUM(total_trx) AS total_trx -- not a marker: :fitur
        FROM summary_30m WHERE fitur = :fitur AND isocode = :isocode AND trx_date >= :since AND trx_date < :day_start
        AND is_success <> ':fitur' GROUP BY trx_date"""
    rows = [(i, "Y", template, "trx_date", "['total_trx']", fitur, 210, "sukses", f"2026-02-{1 + i % 28:02d} 00:00:00")
            for i, fitur in enumerate(["WD", "INQ", "TRF", None] * 50)]
    table = spark.createDataFrame(rows, "job_id long, is_active string, query string, column_ds string, column_to_predict string,"
                                        "fitur string, isocode int, is_success string, since string")
    monkeypatch.setattr(jobs, "templated_series", None)  # running a job alone would fail
    got = jobs.templated_history(table, summary, raw, WINDOW).collect()
    totals = {}
    for r in summary.where("isocode = 210 and trx_date < timestamp_ntz'2026-03-01 00:00:00'").collect():
        totals[r["fitur"], r["trx_date"]] = totals.get((r["fitur"], r["trx_date"]), 0) + r["total_trx"]
    want = [(job[0], "total_trx", at, float(n)) for job in rows for (fitur, at), n in totals.items()
            if fitur is not None and fitur == job[5] and str(at) >= job[8]]
    assert want
    assert_same_rows(got, want)
