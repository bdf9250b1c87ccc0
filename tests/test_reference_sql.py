"""Every job with reference SQL returns the same rows as that SQL.

Runs each job on the sf0.01 tables and on the odd tables (nulls, repeated
rows and keys) and compares with DuckDB running the job's SQL file.
"""

from __future__ import annotations

import pytest

from atmpulse.plans import arrivals, forecast, incidents, ingest, jobs, loading, monitoring, outages, rollups, versions
from atmpulse.plans.sql import reference_sql
from conftest import assert_same_rows, data_dir, duckdb_rows

JOBS = {
    "rollup_30m": rollups.run_rollup_30m,
    "intraday_snapshot": rollups.run_intraday_snapshot,
    "backfill_previous_day": rollups.run_backfill_previous_day,
    "coverage_report": rollups.run_coverage_report,
    "outcome_labels": rollups.run_outcome_labels,
    "bucket_labels": rollups.run_bucket_labels,
    "snapshot_history_append": rollups.run_snapshot_history_append,
    "configured_rollup": rollups.run_configured_rollup,
    "success_rate_30m": monitoring.run_success_rate_30m,
    "system_failure_spikes": monitoring.run_system_failure_spikes,
    "anomaly_flags": monitoring.run_anomaly_flags,
    "forecast_accuracy": monitoring.run_forecast_accuracy,
    "terminal_rollup_daily": monitoring.run_terminal_rollup_daily,
    "terminal_silence": monitoring.run_terminal_silence,
    "region_rollup_daily": monitoring.run_region_rollup_daily,
    "top_terminals_daily": monitoring.run_top_terminals_daily,
    "cash_utilization": monitoring.run_cash_utilization,
    "response_code_mix_daily": monitoring.run_response_code_mix_daily,
    "duplicate_report": monitoring.run_duplicate_report,
    "late_arrivals": monitoring.run_late_arrivals,
    "summary_quality": monitoring.run_summary_quality,
    "seasonal_profile": monitoring.run_seasonal_profile,
    "peak_bucket_daily": monitoring.run_peak_bucket_daily,
    "terminal_outages": monitoring.run_terminal_outages,
    "issuer_rollup_daily": monitoring.run_issuer_rollup_daily,
    "conform_to_target": loading.run_conform_to_target,
    "sanitize_values": loading.run_sanitize_values,
    "balanced_chunks": loading.run_balanced_chunks,
    "lookup_settings": loading.run_lookup_settings,
    "source_sql_query": loading.run_source_sql_query,
    "source_sql_script": loading.run_source_sql_script,
    "quarantine_atm_trx": ingest.run_quarantine_atm_trx,
    "ingest_atm_trx": ingest.run_ingest_atm_trx,
    "ingest_switch_messages": ingest.run_ingest_switch_messages,
    "flatten_json": ingest.run_flatten_json,
    "quarantine_switch_messages": ingest.run_quarantine_switch_messages,
    "combined_rollup_30m": ingest.run_combined_rollup_30m,
    "node_latency": ingest.run_node_latency,
    "select_active_jobs": jobs.run_select_active_jobs,
    "job_history": jobs.run_job_history,
    "forecast_trend_linear": forecast.run_forecast_trend_linear,
    "forecast_jobs_linear": forecast.run_forecast_jobs_linear,
    "incremental_refresh": arrivals.run_incremental_refresh,
    "failure_recovery": incidents.run_failure_recovery,
    "anomaly_incidents": incidents.run_anomaly_incidents,
    "summary_versions": versions.run_summary_versions,
    "concurrent_outages": outages.run_concurrent_outages,
    "terminal_failure_excess": outages.run_terminal_failure_excess,
}

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(n for n in JOBS if n in SQL))
def test_job_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    got = JOBS[name](spark, path).collect()
    want = duckdb_rows(path, SQL[name])
    assert_same_rows(got, want)
