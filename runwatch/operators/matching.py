"""Matching work-list items to upstream runs.

* ADF slots take, among the pipeline's runs updated in the lookback, the
  latest-updated one that started at or after the slot's last occurrence.
* Databricks slots take the job's single most recent run first and only
  then test it against the slot's last occurrence.
* Active runs are refreshed from the newest observation of their run id.

The due and active lists are bounded by the registry (jobs x slots), while
the newest-observation frames grow with the feed; the joins keep the job
equi-key, so even a job that owns a large share of the feed only meets its
own few open slots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.config import DEFAULT_POLICY, Policy
from runwatch.functions import schedule
from runwatch.sources.tables import ts_lit

OBSERVED_COLUMNS = [
    "platform", "instance", "job_id", "schedule", "anchor", "run_id", "status", "start_time", "end_time",
    "error_code", "error_message", "parameters", "run_url",
]
# Carried along for alerts and healing, dropped from public outputs.
EXTRA_COLUMNS = ["run_name", "raw_status"]
RUN_VALUE_COLUMNS = ["run_id", "status", "start_time", "end_time", "error_code", "error_message", "parameters",
                     "run_url", "run_name", "raw_status"]


def _with_anchor(due: DataFrame, now: dt.datetime) -> DataFrame:
    with_ms = due.withColumn("_ms", schedule.slot_ms(F.col("schedule")))
    hm = schedule.hm_form(F.col("schedule"), F.col("_ms"))
    return with_ms.withColumn("anchor", schedule.anchor(F.col("_ms"), hm, now)).drop("_ms")


def _run_values(latest: DataFrame) -> DataFrame:
    if "run_name" not in latest.columns:
        latest = latest.withColumn("run_name", F.lit(None).cast("string"))
    return latest


def match_adf_slot_runs(adf_due: DataFrame, latest_adf: DataFrame, now: dt.datetime,
                        policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per distinct due ADF slot, the latest-updated run started since its anchor."""
    due = _with_anchor(
        adf_due.select(F.col("data_factory").alias("instance"), F.col("pipeline_name").alias("job_id"), "schedule")
        .distinct(),
        now,
    )
    since = now - dt.timedelta(days=policy.adf_lookback_days)
    lu = F.col("last_updated")
    candidates = _run_values(latest_adf).filter((lu >= ts_lit(since)) & (lu <= ts_lit(now))).select(
        F.col("instance").alias("_c_inst"), F.col("job_id").alias("_c_job"), "last_updated", *RUN_VALUE_COLUMNS
    )
    joined = due.join(
        candidates, (due["instance"] == candidates["_c_inst"]) & (due["job_id"] == candidates["_c_job"]), "inner"
    ).filter(F.col("anchor").isNull() | (F.col("start_time").isNotNull() & (F.col("start_time") >= F.col("anchor"))))
    picked = joined.groupBy("instance", "job_id", "schedule", "anchor").agg(
        F.max_by(F.struct(*RUN_VALUE_COLUMNS), F.struct(F.col("last_updated"), F.col("run_id"))).alias("r")
    )
    return picked.select(F.lit("ADF").alias("platform"), "instance", "job_id", "schedule", "anchor", "r.*").select(
        *OBSERVED_COLUMNS, *EXTRA_COLUMNS
    )


def match_databricks_slot_runs(dbx_due: DataFrame, latest_dbx: DataFrame, now: dt.datetime) -> DataFrame:
    """Per distinct due Databricks slot, the job's most recent run unless it
    started before the slot's anchor (a missing start is accepted)."""
    due = _with_anchor(
        dbx_due.select(F.col("workspace_id").alias("instance"), "job_id", "schedule").distinct(), now
    )
    jobs = due.select("instance", "job_id").distinct()
    runs = _run_values(latest_dbx).join(jobs, ["instance", "job_id"], "left_semi")
    start = F.col("start_time")
    newest = runs.groupBy("instance", "job_id").agg(
        F.max_by(
            F.struct(*RUN_VALUE_COLUMNS), F.struct(start.isNull(), start, F.col("run_id").cast("bigint"))
        ).alias("r")
    ).select(F.col("instance").alias("_n_inst"), F.col("job_id").alias("_n_job"), "r.*")
    joined = due.join(
        newest, (due["instance"] == newest["_n_inst"]) & (due["job_id"] == newest["_n_job"]), "inner"
    ).filter(F.col("anchor").isNull() | start.isNull() | (start >= F.col("anchor")))
    return joined.select(F.lit("Databricks").alias("platform"), *OBSERVED_COLUMNS[1:], *EXTRA_COLUMNS)


def refresh_active_runs(active: DataFrame, latest: DataFrame, platform: str) -> DataFrame:
    """Newest observation of each active run, keyed by run id only.

    ``active`` has (instance, job_id, run_id); runs with no observation are
    absent, so their stored rows stay untouched.
    """
    runs = active.select("instance", "job_id", "run_id").distinct()
    obs = _run_values(latest).select(*RUN_VALUE_COLUMNS).withColumnRenamed("run_id", "_o_run")
    joined = runs.join(obs, runs["run_id"] == obs["_o_run"], "inner").drop("_o_run")
    return joined.select(
        F.lit(platform).alias("platform"), "instance", "job_id", F.lit("").alias("schedule"),
        F.lit(None).cast("timestamp_ntz").alias("anchor"), *RUN_VALUE_COLUMNS,
    ).select(*OBSERVED_COLUMNS, *EXTRA_COLUMNS)


def observed_runs(*parts: DataFrame) -> DataFrame:
    """One observation per run id: the earliest anchor (NULL last), then the smallest slot."""
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    values = [c for c in rows.columns if c != "run_id"]
    picked = rows.groupBy("run_id").agg(
        F.min_by(
            F.struct(*values), F.struct(F.col("anchor").isNull(), F.col("anchor"), F.col("schedule"), F.col("platform"))
        ).alias("r")
    )
    return picked.select("run_id", "r.*").select(*OBSERVED_COLUMNS, *EXTRA_COLUMNS)


def _match_adf_slot_runs_sql() -> str:
    """Independent SQL statement (DuckDB, clock 2026-11-30 19:55:00) for ADF slot matching."""
    from runwatch.operators import feeds, worklist

    now = "TIMESTAMP '2026-11-30 19:55:00'"
    observed = feeds._adf_rows_sql(f"SELECT * FROM adf_runs WHERE observed_at <= {now}")
    return f"""
WITH obs AS ({observed}
), latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id
        ORDER BY last_updated DESC NULLS LAST, observed_at DESC, raw_status DESC) AS rn FROM obs) WHERE rn = 1
), due AS (
    SELECT DISTINCT data_factory AS instance, pipeline_name AS job_id, schedule FROM ({worklist.ADF_DUE_SLOTS_SQL})
), anchored AS (
    SELECT *, CASE WHEN len(string_split(schedule, ':')) = 2 THEN
        CASE WHEN TIMESTAMP '2026-11-30 00:00:00' + to_milliseconds({schedule.slot_ms_sql('schedule')}) <= {now}
             THEN TIMESTAMP '2026-11-30 00:00:00' + to_milliseconds({schedule.slot_ms_sql('schedule')})
             ELSE TIMESTAMP '2026-11-29 00:00:00' + to_milliseconds({schedule.slot_ms_sql('schedule')}) END END AS anchor
    FROM due
), candidates AS (
    SELECT a.instance, a.job_id, a.schedule, a.anchor, l.run_id, l.status, l.start_time, l.end_time, l.error_code,
           l.error_message, l.parameters, l.run_url, l.last_updated
    FROM anchored a JOIN latest l ON l.instance = a.instance AND l.job_id = a.job_id
    WHERE l.last_updated BETWEEN {now} - INTERVAL 2 DAY AND {now}
      AND (a.anchor IS NULL OR (l.start_time IS NOT NULL AND l.start_time >= a.anchor))
), picked AS (
    SELECT *, row_number() OVER (PARTITION BY instance, job_id, schedule ORDER BY last_updated DESC, run_id DESC) AS k
    FROM candidates
)
SELECT 'ADF' AS platform, instance, job_id, schedule, anchor, run_id, status, start_time, end_time, error_code,
       error_message, parameters, run_url
FROM picked WHERE k = 1"""


MATCH_ADF_SLOT_RUNS_SQL = _match_adf_slot_runs_sql()
