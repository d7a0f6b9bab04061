"""Every job plans to JVM-side operators only: no Python evaluation, no cross products."""

from __future__ import annotations

import contextlib
import io

import pytest

from runwatch.plans import jobs

PURE_JOBS = [
    "adf_status_map", "iso_time_parse", "adf_error_message", "adf_run_url", "mask_parameters", "parameters_json",
    "latest_adf_observation", "feed_quality_report", "databricks_status_object", "databricks_outcome",
    "databricks_status_map", "epoch_time_parse", "databricks_error_message", "task_error_summary", "run_error_code",
    "normalize_parameters", "latest_databricks_observation", "tracked_jobs", "schedule_slots", "unify_jobs",
    "registry_audit", "duplicate_registrations", "slot_in_window", "slot_anchor", "adf_due_slots",
    "databricks_due_slots", "adf_active_runs", "databricks_active_runs", "adf_work_list", "databricks_work_list",
    "missed_slots", "local_times", "local_slot", "duration_minutes", "long_running_flag", "runs_report",
    "failures_report", "jobs_report", "status_dimension", "run_details", "status_kpis", "long_running_panel",
    "daily_trends", "failure_rate_by_owner", "job_health_scorecard", "error_signature_summary",
    "match_adf_slot_runs", "match_databricks_slot_runs", "refresh_active_runs", "new_adf_failures",
    "incident_policy", "route_owner", "decide_incidents", "incident_payloads", "adf_alerts", "databricks_alerts",
    "open_failures", "adf_retrigger_matches", "databricks_retrigger_matches", "unresolved_failures", "state_drift",
    "state_integrity_report",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("name", PURE_JOBS)
def test_plan_stays_in_the_jvm(spark, sf0001, name):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        getattr(jobs, name)(spark, sf0001).explain(mode="formatted")
    plan = buffer.getvalue()
    assert "Physical Plan" in plan or "AdaptiveSparkPlan" in plan
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plans {word}"
