"""Each job equals its independent DuckDB statement on the sf0.01 tables."""

from __future__ import annotations

import pytest

from runwatch.operators import registry, reports, worklist
from runwatch.plans import jobs

from sql_compare import assert_same

CASES = {
    "runs_report": (jobs.runs_report, reports.RUNS_REPORT_SQL),
    "long_running_flag": (jobs.long_running_flag, reports.LONG_RUNNING_FLAG_SQL),
    "duration_minutes": (jobs.duration_minutes, reports.DURATION_MINUTES_SQL),
    "local_times": (jobs.local_times, reports.LOCAL_TIMES_SQL),
    "local_slot": (jobs.local_slot, reports.LOCAL_SLOT_SQL),
    "failures_report": (jobs.failures_report, reports.FAILURES_REPORT_SQL),
    "jobs_report": (jobs.jobs_report, reports.JOBS_REPORT_SQL),
    "status_dimension": (jobs.status_dimension, reports.STATUS_DIMENSION_SQL),
    "tracked_jobs": (jobs.tracked_jobs, registry.TRACKED_JOBS_SQL),
    "schedule_slots": (jobs.schedule_slots, registry.SCHEDULE_SLOTS_SQL),
    "unify_jobs": (jobs.unify_jobs, registry.UNIFY_JOBS_SQL),
    "duplicate_registrations": (jobs.duplicate_registrations, registry.DUPLICATE_REGISTRATIONS_SQL),
    "adf_due_slots": (jobs.adf_due_slots, worklist.ADF_DUE_SLOTS_SQL),
    "databricks_due_slots": (jobs.databricks_due_slots, worklist.DATABRICKS_DUE_SLOTS_SQL),
    "adf_active_runs": (jobs.adf_active_runs, worklist.ADF_ACTIVE_RUNS_SQL),
    "databricks_active_runs": (jobs.databricks_active_runs, worklist.DATABRICKS_ACTIVE_RUNS_SQL),
    "adf_work_list": (jobs.adf_work_list, worklist.ADF_WORK_LIST_SQL),
    "databricks_work_list": (jobs.databricks_work_list, worklist.DATABRICKS_WORK_LIST_SQL),
    "missed_slots": (jobs.missed_slots, worklist.MISSED_SLOTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_its_sql(spark, sf001, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf001), sf001, sql)


from runwatch.operators import feeds, matching, oversight

FEED_CASES = {
    "adf_status_map": (jobs.adf_status_map, feeds.ADF_STATUS_MAP_SQL),
    "iso_time_parse": (jobs.iso_time_parse, feeds.ISO_TIME_PARSE_SQL),
    "adf_error_message": (jobs.adf_error_message, feeds.ADF_ERROR_MESSAGE_SQL),
    "adf_run_url": (jobs.adf_run_url, feeds.ADF_RUN_URL_SQL),
    "mask_parameters": (jobs.mask_parameters, feeds.MASK_PARAMETERS_SQL),
    "epoch_time_parse": (jobs.epoch_time_parse, feeds.EPOCH_TIME_PARSE_SQL),
    "owner_escalations": (jobs.owner_escalations, oversight.OWNER_ESCALATIONS_SQL),
    "latest_adf_observation": (jobs.latest_adf_observation, feeds.LATEST_ADF_OBSERVATION_SQL),
    "databricks_status_object": (jobs.databricks_status_object, feeds.DATABRICKS_STATUS_OBJECT_SQL),
    "databricks_outcome": (jobs.databricks_outcome, feeds.DATABRICKS_OUTCOME_SQL),
    "databricks_status_map": (jobs.databricks_status_map, feeds.DATABRICKS_STATUS_MAP_SQL),
    "run_error_code": (jobs.run_error_code, feeds.RUN_ERROR_CODE_SQL),
    "task_error_summary": (jobs.task_error_summary, feeds.TASK_ERROR_SUMMARY_SQL),
    "databricks_error_message": (jobs.databricks_error_message, feeds.DATABRICKS_ERROR_MESSAGE_SQL),
    "latest_databricks_observation": (jobs.latest_databricks_observation, feeds.LATEST_DATABRICKS_OBSERVATION_SQL),
    "feed_quality_report": (jobs.feed_quality_report, feeds.FEED_QUALITY_REPORT_SQL),
    "parameters_json": (jobs.parameters_json, feeds.PARAMETERS_JSON_SQL),
    "ingest_adf_runs": (jobs.ingest_adf_runs, feeds.INGEST_ADF_RUNS_SQL),
    "match_adf_slot_runs": (jobs.match_adf_slot_runs, matching.MATCH_ADF_SLOT_RUNS_SQL),
}


@pytest.mark.parametrize("name", sorted(FEED_CASES))
def test_feed_matches_its_sql(spark, sf001, name):
    fn, sql = FEED_CASES[name]
    assert_same(fn(spark, sf001), sf001, sql)


from runwatch.operators import dashboard

DASHBOARD_CASES = {
    "run_details": (jobs.run_details, dashboard.RUN_DETAILS_SQL),
    "daily_trends": (jobs.daily_trends, dashboard.DAILY_TRENDS_SQL),
    "status_kpis": (jobs.status_kpis, dashboard.STATUS_KPIS_SQL),
    "long_running_panel": (jobs.long_running_panel, dashboard.LONG_RUNNING_PANEL_SQL),
    "failure_rate_by_owner": (jobs.failure_rate_by_owner, dashboard.FAILURE_RATE_BY_OWNER_SQL),
    "job_health_scorecard": (jobs.job_health_scorecard, dashboard.JOB_HEALTH_SCORECARD_SQL),
    "error_signature_summary": (jobs.error_signature_summary, dashboard.ERROR_SIGNATURE_SUMMARY_SQL),
}


@pytest.mark.parametrize("name", sorted(DASHBOARD_CASES))
def test_dashboard_matches_its_sql(spark, sf001, name):
    fn, sql = DASHBOARD_CASES[name]
    assert_same(fn(spark, sf001), sf001, sql)


from runwatch.operators import audits, healing

STATE_CASES = {
    "registry_audit": (jobs.registry_audit, registry.REGISTRY_AUDIT_SQL),
    "slot_in_window": (jobs.slot_in_window, worklist.SLOT_IN_WINDOW_SQL),
    "slot_anchor": (jobs.slot_anchor, worklist.SLOT_ANCHOR_SQL),
    "open_failures": (jobs.open_failures, healing.OPEN_FAILURES_SQL),
    "state_integrity_report": (jobs.state_integrity_report, audits.STATE_INTEGRITY_REPORT_SQL),
    "state_drift": (jobs.state_drift, audits.STATE_DRIFT_SQL),
}


@pytest.mark.parametrize("name", sorted(STATE_CASES))
def test_state_matches_its_sql(spark, sf001, name):
    fn, sql = STATE_CASES[name]
    assert_same(fn(spark, sf001), sf001, sql)
