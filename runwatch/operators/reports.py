"""Reporting views: runs, failures and jobs in India time for the dashboard.

Durations count minute boundaries crossed and the long-running test is exact
integer arithmetic, so 340 minutes with a 15% tolerance never rounds the
wrong way.  Live and history rows are unioned first and joined to the job
list once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.config import DEFAULT_POLICY, Policy
from runwatch.functions import schedule, statuses, times
from runwatch.operators import registry as reg
from runwatch.sources.tables import date_lit, ts_lit

LIVE_ACTIVE = ["RUNNING", "InProgress", "QUEUED"]


def ist(c: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    return times.shift_minutes(c, policy.report_offset_minutes)


def live_duration(status: Column, start: Column, end: Column, now: dt.datetime) -> Column:
    """Active live runs (or those without an end) count up to now."""
    running = status.isin(*LIVE_ACTIVE) | end.isNull()
    return F.when(F.coalesce(running, F.lit(False)), times.minute_boundaries(start, ts_lit(now))).otherwise(
        times.minute_boundaries(start, end)
    )


def long_running(duration: Column, estimate: Column) -> Column:
    """'Y' when duration exceeds 150% / 130% / 115% of the estimate
    (estimate < 120, 120..240, > 240), in exact integer arithmetic."""
    est = estimate.cast("bigint")
    pct = F.when(est < 120, F.lit(150)).when(est <= 240, F.lit(130)).otherwise(F.lit(115))
    flagged = duration.cast("bigint") * 100 > est * pct
    return F.when(F.coalesce(flagged, F.lit(False)), F.lit("Y")).otherwise(F.lit("N"))


def history_since(run_history: DataFrame, now: dt.datetime, policy: Policy) -> DataFrame:
    return run_history.filter(F.col("as_of_date") >= date_lit(now.date() - dt.timedelta(days=policy.history_days)))


def local_times(job_runs: DataFrame, failure_logs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    def view(df: DataFrame, source: str, failed: Column) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"), "job_run_id",
            F.to_date(ist(F.col("start_time"), policy)).alias("report_date"),
            ist(F.col("start_time"), policy).alias("start_time_ist"),
            ist(F.col("end_time"), policy).alias("end_time_ist"),
            ist(failed, policy).alias("failed_time_ist"),
        )

    return view(failure_logs, "failure_logs", F.col("failed_time")).unionByName(
        view(job_runs, "job_runs", F.lit(None).cast("timestamp_ntz"))
    )


def local_slot(job_runs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return job_runs.select("schedule").distinct().select(
        "schedule", schedule.local_slot(F.col("schedule"), policy.report_offset_minutes).alias("schedule_ist")
    )


def duration_minutes(job_runs: DataFrame, run_history: DataFrame, now: dt.datetime) -> DataFrame:
    live = job_runs.select(
        F.lit("live").alias("source"), "job_run_id",
        live_duration(F.col("status"), F.col("start_time"), F.col("end_time"), now).alias("duration_mins"),
    )
    hist = run_history.select(
        F.lit("history").alias("source"), "job_run_id",
        times.minute_boundaries(F.col("start_time"), F.col("end_time")).alias("duration_mins"),
    )
    return live.unionByName(hist)


def report_runs(job_runs: DataFrame, run_history: DataFrame, now: dt.datetime, policy: Policy) -> DataFrame:
    """Live runs plus the reporting week of history, with duration and local slot."""
    live = job_runs.select(
        "job_id", "job_run_id", "status", "start_time", "end_time", "run_page_url", "as_of_date",
        schedule.local_slot(F.col("schedule"), policy.report_offset_minutes).alias("schedule_ist"),
        live_duration(F.col("status"), F.col("start_time"), F.col("end_time"), now).alias("duration_mins"),
    )
    hist = history_since(run_history, now, policy).select(
        "job_id", "job_run_id", "status", "start_time", "end_time", "run_page_url", "as_of_date",
        F.lit(None).cast("string").alias("schedule_ist"),
        times.minute_boundaries(F.col("start_time"), F.col("end_time")).alias("duration_mins"),
    )
    return live.unionByName(hist)


def runs_with_estimates(job_runs: DataFrame, run_history: DataFrame, adf_jobs: DataFrame,
                        databricks_jobs: DataFrame, now: dt.datetime, policy: Policy) -> DataFrame:
    runs = report_runs(job_runs, run_history, now, policy)
    jobs = reg.unify_jobs(adf_jobs, databricks_jobs).select(
        F.col("job_id").alias("_u_job"), F.col("estimated_duration")
    )
    return runs.join(jobs, runs["job_id"] == jobs["_u_job"], "left").drop("_u_job")


def runs_report(job_runs: DataFrame, run_history: DataFrame, adf_jobs: DataFrame, databricks_jobs: DataFrame,
                now: dt.datetime, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    joined = runs_with_estimates(job_runs, run_history, adf_jobs, databricks_jobs, now, policy)
    return joined.select(
        F.trim("job_id").alias("job_id"), "job_run_id", "status",
        F.to_date(ist(F.col("start_time"), policy)).alias("report_date"),
        ist(F.col("start_time"), policy).alias("start_time_ist"),
        ist(F.col("end_time"), policy).alias("end_time_ist"),
        "schedule_ist", "duration_mins", "run_page_url", "as_of_date",
        long_running(F.col("duration_mins"), F.col("estimated_duration")).alias("long_running_flag"),
    )


def long_running_flag(job_runs: DataFrame, run_history: DataFrame, adf_jobs: DataFrame, databricks_jobs: DataFrame,
                      now: dt.datetime, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    joined = runs_with_estimates(job_runs, run_history, adf_jobs, databricks_jobs, now, policy)
    return joined.select(
        "job_run_id", "as_of_date", "estimated_duration", "duration_mins",
        long_running(F.col("duration_mins"), F.col("estimated_duration")).alias("long_running_flag"),
    )


def failures_report(failure_logs: DataFrame, run_history: DataFrame, now: dt.datetime,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    end = F.col("end_time")
    live = failure_logs.select(
        F.trim("job_id").alias("job_id"), "job_run_id", "error_message",
        F.to_date(ist(F.col("start_time"), policy)).alias("report_date"),
        ist(F.col("start_time"), policy).alias("start_time_ist"),
        ist(end, policy).alias("end_time_ist"),
        ist(F.col("failed_time"), policy).alias("failed_time_ist"),
        schedule.local_slot(F.col("schedule"), policy.report_offset_minutes).alias("schedule_ist"),
        F.when(end.isNull() | (F.to_date(end) == F.lit("1970-01-01").cast("date")), F.lit(-1).cast("bigint"))
        .otherwise(times.minute_boundaries(F.col("start_time"), end)).alias("duration_mins"),
        "run_page_url", "as_of_date",
        F.col("schedule").alias("schedule_utc"),
    )
    hist = history_since(run_history, now, policy).filter(F.col("status").isin("FAILURE", "FAILED", "Failed")).select(
        F.trim("job_id").alias("job_id"), "job_run_id", "error_message",
        F.to_date(ist(F.col("start_time"), policy)).alias("report_date"),
        ist(F.col("start_time"), policy).alias("start_time_ist"),
        ist(end, policy).alias("end_time_ist"),
        ist(end, policy).alias("failed_time_ist"),
        F.lit(None).cast("string").alias("schedule_ist"),
        times.minute_boundaries(F.col("start_time"), end).alias("duration_mins"),
        "run_page_url", "as_of_date",
        F.lit(None).cast("string").alias("schedule_utc"),
    )
    return live.unionByName(hist)


def started_job_ids(job_runs: DataFrame, now: dt.datetime, policy: Policy, with_instance: bool = False) -> DataFrame:
    """Job ids (optionally with instance) that have a run in the current reporting day."""
    today = date_lit(now.date())
    yesterday = date_lit(now.date() - dt.timedelta(days=1))
    cond = (F.col("as_of_date") == today) | (
        (F.col("as_of_date") == yesterday)
        & (times.minute_of_day(F.col("start_time")) >= policy.carry_over_report_minute)
    )
    cols = ["job_id", "instance_name"] if with_instance else ["job_id"]
    return job_runs.filter(cond).select(*cols).distinct()


def jobs_report(adf_jobs: DataFrame, databricks_jobs: DataFrame, job_runs: DataFrame, now: dt.datetime,
                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    jobs = reg.unify_jobs(adf_jobs, databricks_jobs)
    started = started_job_ids(job_runs, now, policy).select(
        F.col("job_id").alias("_s_job"), F.lit(True).alias("_started")
    )
    joined = jobs.join(started, jobs["job_id"] == started["_s_job"], "left")
    return joined.select(
        "job_id", "job_platform", "instance_name", "job_url", "job_name", "data_product", "is_tracking", "schedule",
        F.when(F.col("_started"), F.lit("N")).otherwise(F.lit("Y")).alias("not_started_flag"),
        "estimated_duration",
    )


def status_dimension(job_statuses: DataFrame) -> DataFrame:
    return job_statuses.select("status", "status_desc")



# Independent SQL statement (DuckDB, tables as views, default clock 2026-11-30 19:55:00):
# independent statements of what the reports return, used by the tests.
_NOW = "TIMESTAMP '2026-11-30 19:55:00'"
_LIVE_DURATION_SQL = (
    f"CASE WHEN status IN ('RUNNING', 'InProgress', 'QUEUED') OR end_time IS NULL "
    f"THEN date_diff('minute', start_time, {_NOW}) ELSE date_diff('minute', start_time, end_time) END"
)
_FLAG_SQL = """CASE WHEN estimated_duration IS NULL OR duration_mins IS NULL THEN 'N'
    WHEN estimated_duration < 120 AND duration_mins * 100 > estimated_duration * 150 THEN 'Y'
    WHEN estimated_duration BETWEEN 120 AND 240 AND duration_mins * 100 > estimated_duration * 130 THEN 'Y'
    WHEN estimated_duration > 240 AND duration_mins * 100 > estimated_duration * 115 THEN 'Y'
    ELSE 'N' END"""

_REPORT_ROWS_SQL = f"""
WITH registered AS (
    SELECT trim(job_id) AS reg_job, estimated_duration FROM databricks_jobs
    UNION ALL SELECT trim(pipeline_name), estimated_duration FROM adf_jobs
), rows AS (
    SELECT job_id, job_run_id, status, start_time, end_time, run_page_url, as_of_date,
           {schedule.local_slot_sql('schedule')} AS schedule_ist, {_LIVE_DURATION_SQL} AS duration_mins
    FROM job_runs
    UNION ALL
    SELECT job_id, job_run_id, status, start_time, end_time, run_page_url, as_of_date, NULL,
           date_diff('minute', start_time, end_time)
    FROM run_history WHERE as_of_date >= DATE '2026-11-23'
), joined AS (
    SELECT r.*, g.estimated_duration FROM rows r LEFT JOIN registered g ON r.job_id = g.reg_job
)"""

RUNS_REPORT_SQL = _REPORT_ROWS_SQL + f"""
SELECT trim(job_id) AS job_id, job_run_id, status,
       CAST(start_time + INTERVAL 330 MINUTE AS DATE) AS report_date,
       start_time + INTERVAL 330 MINUTE AS start_time_ist,
       end_time + INTERVAL 330 MINUTE AS end_time_ist,
       schedule_ist, duration_mins, run_page_url, as_of_date, {_FLAG_SQL} AS long_running_flag
FROM joined"""

LONG_RUNNING_FLAG_SQL = _REPORT_ROWS_SQL + f"""
SELECT job_run_id, as_of_date, estimated_duration, duration_mins, {_FLAG_SQL} AS long_running_flag FROM joined"""

DURATION_MINUTES_SQL = f"""
SELECT 'live' AS source, job_run_id, {_LIVE_DURATION_SQL} AS duration_mins FROM job_runs
UNION ALL
SELECT 'history', job_run_id, date_diff('minute', start_time, end_time) FROM run_history"""

LOCAL_TIMES_SQL = """
SELECT 'failure_logs' AS source, job_run_id, CAST(start_time + INTERVAL 330 MINUTE AS DATE) AS report_date,
       start_time + INTERVAL 330 MINUTE AS start_time_ist, end_time + INTERVAL 330 MINUTE AS end_time_ist,
       failed_time + INTERVAL 330 MINUTE AS failed_time_ist
FROM failure_logs
UNION ALL
SELECT 'job_runs', job_run_id, CAST(start_time + INTERVAL 330 MINUTE AS DATE),
       start_time + INTERVAL 330 MINUTE, end_time + INTERVAL 330 MINUTE, NULL
FROM job_runs"""

LOCAL_SLOT_SQL = f"SELECT DISTINCT schedule, {schedule.local_slot_sql('schedule')} AS schedule_ist FROM job_runs"

FAILURES_REPORT_SQL = f"""
SELECT trim(job_id) AS job_id, job_run_id, error_message,
       CAST(start_time + INTERVAL 330 MINUTE AS DATE) AS report_date,
       start_time + INTERVAL 330 MINUTE AS start_time_ist, end_time + INTERVAL 330 MINUTE AS end_time_ist,
       failed_time + INTERVAL 330 MINUTE AS failed_time_ist,
       {schedule.local_slot_sql('schedule')} AS schedule_ist,
       CASE WHEN end_time IS NULL OR CAST(end_time AS DATE) = DATE '1970-01-01' THEN -1
            ELSE date_diff('minute', start_time, end_time) END AS duration_mins,
       run_page_url, as_of_date, schedule AS schedule_utc
FROM failure_logs
UNION ALL
SELECT trim(job_id), job_run_id, error_message, CAST(start_time + INTERVAL 330 MINUTE AS DATE),
       start_time + INTERVAL 330 MINUTE, end_time + INTERVAL 330 MINUTE, end_time + INTERVAL 330 MINUTE,
       NULL, date_diff('minute', start_time, end_time), run_page_url, as_of_date, NULL
FROM run_history
WHERE status IN ('FAILURE', 'FAILED', 'Failed') AND as_of_date >= DATE '2026-11-23'"""

JOBS_REPORT_SQL = """
WITH jobs AS (
    SELECT trim(job_id) AS job_id, job_type AS job_platform, workspace_id AS instance_name, job_url, job_name,
           data_product, is_tracking, schedule, estimated_duration FROM databricks_jobs
    UNION ALL
    SELECT trim(pipeline_name), job_type, data_factory, job_url, pipeline_name, data_product, is_tracking, schedule,
           estimated_duration FROM adf_jobs
)
SELECT job_id, job_platform, instance_name, job_url, job_name, data_product, is_tracking, schedule,
       CASE WHEN EXISTS (
           SELECT 1 FROM job_runs r WHERE r.job_id = jobs.job_id AND (r.as_of_date = DATE '2026-11-30'
               OR (r.as_of_date = DATE '2026-11-29' AND hour(r.start_time) * 60 + minute(r.start_time) >= 1110))
       ) THEN 'N' ELSE 'Y' END AS not_started_flag,
       estimated_duration
FROM jobs"""

STATUS_DIMENSION_SQL = "SELECT status, status_desc FROM job_statuses"
