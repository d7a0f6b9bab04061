"""The poll work list: schedule slots that are due now and runs still active.

Instead of polling every job in a loop, the work list is one
set-based plan: the registry is exploded to slots, filtered by the window
(pure arithmetic on the clock literal), and anti-joined against today's
logged runs.  The registry side is small and bounded by the number of
registrations times their slots, so AQE may broadcast it, but nothing here
forces that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.config import DEFAULT_POLICY, Policy
from runwatch.functions import schedule, statuses, times
from runwatch.operators import registry as reg
from runwatch.sources.tables import date_lit



def slot_in_window(slots: DataFrame, now: dt.datetime, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    valid = slots.filter(F.col("slot_ms").isNotNull()).select("platform", "slot_ms").distinct()
    window = F.when(F.col("platform") == "ADF", F.lit(policy.adf_window_minutes)).otherwise(
        F.lit(policy.databricks_window_minutes)
    )
    now_us = F.lit(times.now_micros_of_day(now)).cast("bigint")
    open_now = F.pmod(now_us - F.col("slot_ms").cast("bigint") * 1000, F.lit(schedule.DAY_MS * 1000)) <= (
        window.cast("bigint") * 60_000_000
    )
    return valid.select("platform", "slot_ms", open_now.alias("in_window"))


def slot_anchor(slots: DataFrame, now: dt.datetime) -> DataFrame:
    valid = slots.filter(F.col("slot_ms").isNotNull()).select("slot", "slot_ms", "hm_form").distinct()
    return valid.select("slot", schedule.anchor(F.col("slot_ms"), F.col("hm_form"), now).alias("anchor"))


def _open_slots(registry: DataFrame, platform: str, now: dt.datetime, policy: Policy) -> DataFrame:
    tokens = reg.slot_tokens(reg.tracked_rows(registry, platform))
    return tokens.filter(
        F.col("slot_ms").isNotNull()
        & schedule.in_window(F.col("slot_ms"), now, policy.window_minutes(platform))
    )


def _logged_today(job_runs: DataFrame, now: dt.datetime) -> DataFrame:
    return job_runs.filter(F.col("as_of_date") == date_lit(now.date())).select(
        F.col("job_id").alias("_r_job"), F.col("instance_name").alias("_r_inst"), F.col("schedule").alias("_r_slot")
    )


def adf_due_slots(adf_jobs: DataFrame, job_runs: DataFrame, now: dt.datetime,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """ADF slots open now with no run logged today for (pipeline, factory, slot)."""
    slots = _open_slots(adf_jobs, "ADF", now, policy).withColumn("pipeline_name", F.trim("pipeline_name"))
    logged = _logged_today(job_runs, now)
    due = slots.join(
        logged,
        (slots["pipeline_name"] == logged["_r_job"]) & (slots["data_factory"] == logged["_r_inst"])
        & (slots["slot"] == logged["_r_slot"]),
        "left_anti",
    )
    return due.select(
        "subscription_id", "tenant_id", "resource_group", "data_factory", "pipeline_name", "data_product",
        F.lit("NOT STARTED").alias("status"), F.lit("0").alias("run_id"), F.col("slot").alias("schedule"),
    )


def databricks_due_slots(databricks_jobs: DataFrame, job_runs: DataFrame, now: dt.datetime,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    slots = _open_slots(databricks_jobs, "Databricks", now, policy).withColumn("job_id", F.trim("job_id"))
    logged = _logged_today(job_runs, now)
    due = slots.join(
        logged,
        (slots["job_id"] == logged["_r_job"]) & (slots["workspace_id"] == logged["_r_inst"])
        & (slots["slot"] == logged["_r_slot"]),
        "left_anti",
    )
    return due.select(
        "job_id", "workspace_id", "data_product",
        F.lit("NOT STARTED").alias("status"), F.lit("0").alias("run_id"), F.col("slot").alias("schedule"),
    )


def _active(job_runs: DataFrame, active: list[str], now: dt.datetime, policy: Policy) -> DataFrame:
    today = date_lit(now.date())
    yesterday = date_lit(now.date() - dt.timedelta(days=1))
    carried = (F.col("as_of_date") == yesterday) & (
        times.minute_of_day(F.col("start_time")) >= policy.carry_over_poll_minute
    )
    return job_runs.filter(F.col("status").isin(*active) & ((F.col("as_of_date") == today) | carried)).select(
        F.col("job_id").alias("_r_job"), F.col("instance_name").alias("_r_inst"),
        F.col("status").alias("_r_status"), F.col("job_run_id").alias("_r_run"),
    )


def adf_active_runs(adf_jobs: DataFrame, job_runs: DataFrame, now: dt.datetime,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Logged ADF runs still queued or running, with their tracked registration."""
    runs = _active(job_runs, statuses.ADF_ACTIVE, now, policy)
    jobs = reg.tracked_rows(adf_jobs, "ADF").withColumn("pipeline_name", F.trim("pipeline_name"))
    joined = runs.join(
        jobs, (jobs["pipeline_name"] == runs["_r_job"]) & (jobs["data_factory"] == runs["_r_inst"]), "inner"
    )
    return joined.select(
        "subscription_id", "tenant_id", "resource_group", "data_factory", "pipeline_name", "data_product",
        F.col("_r_status").alias("status"), F.col("_r_run").alias("run_id"), F.lit("").alias("schedule"),
    )


def databricks_active_runs(databricks_jobs: DataFrame, job_runs: DataFrame, now: dt.datetime,
                           policy: Policy = DEFAULT_POLICY) -> DataFrame:
    runs = _active(job_runs, statuses.DATABRICKS_ACTIVE, now, policy)
    jobs = reg.tracked_rows(databricks_jobs, "Databricks").withColumn("job_id", F.trim("job_id"))
    joined = runs.join(
        jobs, (jobs["job_id"] == runs["_r_job"]) & (jobs["workspace_id"] == runs["_r_inst"]), "inner"
    )
    return joined.select(
        "job_id", "workspace_id", "data_product",
        F.col("_r_status").alias("status"), F.col("_r_run").alias("run_id"), F.lit("").alias("schedule"),
    )


def adf_work_list(adf_jobs: DataFrame, job_runs: DataFrame, now: dt.datetime,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return adf_due_slots(adf_jobs, job_runs, now, policy).unionByName(
        adf_active_runs(adf_jobs, job_runs, now, policy)
    )


def databricks_work_list(databricks_jobs: DataFrame, job_runs: DataFrame, now: dt.datetime,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return databricks_due_slots(databricks_jobs, job_runs, now, policy).unionByName(
        databricks_active_runs(databricks_jobs, job_runs, now, policy)
    )


def missed_slots(adf_jobs: DataFrame, databricks_jobs: DataFrame, job_runs: DataFrame, now: dt.datetime,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Yesterday's valid slots of tracked jobs that never got a run logged."""
    slots = (
        reg.schedule_slots(adf_jobs, databricks_jobs)
        .filter(F.col("slot_ms").isNotNull())
        .select("platform", "instance", "job_id", "slot")
        .distinct()
    )
    yesterday = job_runs.filter(F.col("as_of_date") == date_lit(now.date() - dt.timedelta(days=1))).select(
        F.col("job_id").alias("_r_job"), F.col("instance_name").alias("_r_inst"), F.col("schedule").alias("_r_slot")
    )
    missed = slots.join(
        yesterday,
        (slots["job_id"] == yesterday["_r_job"]) & (slots["instance"] == yesterday["_r_inst"])
        & (slots["slot"] == yesterday["_r_slot"]),
        "left_anti",
    )
    products = reg.tracked_jobs(adf_jobs, databricks_jobs).groupBy("platform", "instance", "job_id").agg(
        F.min("data_product").alias("data_product")
    )
    return missed.join(products, ["platform", "instance", "job_id"], "left").select(
        "platform", "instance", "job_id", "slot",
        schedule.local_slot(F.col("slot"), policy.report_offset_minutes).alias("slot_ist"),
        "data_product",
    )


# Independent SQL statement (DuckDB, tables as views, clock 2026-11-30 19:55:00, that is
# 71,700,000 ms after midnight): independent statements used by the tests.
_NOW_MS = 71_700_000


def _due_sql(platform: str) -> str:
    if platform == "ADF":
        table, inst, job, window = "adf_jobs", "data_factory", "pipeline_name", 180
        cols = "subscription_id, tenant_id, resource_group, data_factory, trim(pipeline_name) AS pipeline_name, data_product"
    else:
        table, inst, job, window = "databricks_jobs", "workspace_id", "job_id", 30
        cols = "trim(job_id) AS job_id, workspace_id, data_product"
    return f"""
WITH tokens AS (
    SELECT *, trim(unnest(string_split(schedule, ','))) AS slot FROM {table}
    WHERE is_tracking = 'Y' AND job_type = '{platform}'
)
SELECT {cols}, 'NOT STARTED' AS status, '0' AS run_id, slot AS schedule
FROM tokens t
WHERE {schedule.slot_ms_sql('slot')} IS NOT NULL
  AND (({_NOW_MS} - {schedule.slot_ms_sql('slot')}) % 86400000 + 86400000) % 86400000 <= {window} * 60000
  AND NOT EXISTS (
      SELECT 1 FROM job_runs r
      WHERE r.job_id = trim(t.{job}) AND r.instance_name = t.{inst} AND r.as_of_date = DATE '2026-11-30'
        AND r.schedule = t.slot)"""


def _active_sql(platform: str) -> str:
    if platform == "ADF":
        table, inst, job, active = "adf_jobs", "data_factory", "pipeline_name", "('RUNNING', 'QUEUED', 'InProgress')"
        cols = ("j.subscription_id, j.tenant_id, j.resource_group, j.data_factory, trim(j.pipeline_name) AS pipeline_name, "
                "j.data_product")
    else:
        table, inst, job, active = "databricks_jobs", "workspace_id", "job_id", "('RUNNING', 'QUEUED')"
        cols = "trim(j.job_id) AS job_id, j.workspace_id, j.data_product"
    return f"""
SELECT {cols}, r.status, r.job_run_id AS run_id, '' AS schedule
FROM job_runs r JOIN {table} j ON trim(j.{job}) = r.job_id AND j.{inst} = r.instance_name
WHERE j.is_tracking = 'Y' AND j.job_type = '{platform}' AND r.status IN {active}
  AND (r.as_of_date = DATE '2026-11-30' OR (r.as_of_date = DATE '2026-11-29' AND hour(r.start_time) >= 18))"""


ADF_DUE_SLOTS_SQL = _due_sql("ADF")
DATABRICKS_DUE_SLOTS_SQL = _due_sql("Databricks")
ADF_ACTIVE_RUNS_SQL = _active_sql("ADF")
DATABRICKS_ACTIVE_RUNS_SQL = _active_sql("Databricks")
ADF_WORK_LIST_SQL = ADF_DUE_SLOTS_SQL + "\nUNION ALL" + ADF_ACTIVE_RUNS_SQL
DATABRICKS_WORK_LIST_SQL = DATABRICKS_DUE_SLOTS_SQL + "\nUNION ALL" + DATABRICKS_ACTIVE_RUNS_SQL

MISSED_SLOTS_SQL = f"""
WITH tracked AS ({reg.TRACKED_JOBS_SQL}
), slots AS (
    SELECT DISTINCT platform, instance, job_id, trim(unnest(string_split(schedule, ','))) AS slot FROM tracked
), products AS (
    SELECT platform, instance, job_id, min(data_product) AS data_product FROM tracked GROUP BY ALL
)
SELECT s.platform, s.instance, s.job_id, s.slot, {schedule.local_slot_sql('s.slot')} AS slot_ist, p.data_product
FROM slots s LEFT JOIN products p USING (platform, instance, job_id)
WHERE {schedule.slot_ms_sql('s.slot')} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM job_runs r WHERE r.job_id = s.job_id AND r.instance_name = s.instance
                  AND r.schedule = s.slot AND r.as_of_date = DATE '2026-11-29')"""

SLOT_IN_WINDOW_SQL = f"""
WITH slots AS ({reg.SCHEDULE_SLOTS_SQL})
SELECT DISTINCT platform, slot_ms,
       (({_NOW_MS} - slot_ms) % 86400000 + 86400000) % 86400000
           <= CASE platform WHEN 'ADF' THEN 180 ELSE 30 END * 60000 AS in_window
FROM slots WHERE slot_ms IS NOT NULL"""

SLOT_ANCHOR_SQL = f"""
WITH slots AS ({reg.SCHEDULE_SLOTS_SQL})
SELECT DISTINCT slot,
       CASE WHEN hm_form THEN
           CASE WHEN TIMESTAMP '2026-11-30 00:00:00' + to_milliseconds(slot_ms) <= TIMESTAMP '2026-11-30 19:55:00'
                THEN TIMESTAMP '2026-11-30 00:00:00' + to_milliseconds(slot_ms)
                ELSE TIMESTAMP '2026-11-29 00:00:00' + to_milliseconds(slot_ms) END END AS anchor
FROM slots WHERE slot_ms IS NOT NULL"""
