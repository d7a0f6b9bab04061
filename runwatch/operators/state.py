"""Maintenance of the live run table, the failure log and the run history.

Parquet has no MERGE, so an upsert is expressed as joins that leave the big
live table in place: the live rows are left-joined to the cycle's observed
runs (bounded by the work list, so AQE can broadcast them) and new runs are
found by anti-joining the observations against the ids they matched.  The
live table is never shuffled just to find the few rows a cycle touches.  It
holds each run once, which :mod:`runwatch.operators.audits` checks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.config import DEFAULT_POLICY, Policy
from runwatch.sources.tables import column_names, date_lit, ts_lit

JOB_RUNS_COLUMNS = column_names("job_runs")
FAILURE_COLUMNS = column_names("failure_logs")
HISTORY_COLUMNS = column_names("run_history")


def _touched_ids(job_runs: DataFrame, observed: DataFrame) -> DataFrame:
    ids = observed.select(F.col("run_id").alias("_t_run"))
    return job_runs.join(ids, job_runs["job_run_id"] == ids["_t_run"], "left_semi").select(
        F.col("job_run_id").alias("_t_run")
    )


def upsert_runs(job_runs: DataFrame, observed: DataFrame, now: dt.datetime) -> DataFrame:
    """Merge one cycle's observations into the live table by run id.

    Known ids get status, end time (a NULL overwrites), parameters and
    modified time; everything else stays.  New ids are inserted with
    created = modified = now and as_of_date = today.
    """
    obs = observed.select(
        F.col("run_id").alias("_o_run"), F.col("status").alias("_o_status"), F.col("end_time").alias("_o_end"),
        F.col("parameters").alias("_o_params"),
    )
    hit = F.col("_o_run").isNotNull()
    updated = job_runs.join(obs, job_runs["job_run_id"] == obs["_o_run"], "left").select(
        "job_id", "job_run_id",
        F.when(hit, F.col("_o_status")).otherwise(F.col("status")).alias("status"),
        "start_time",
        F.when(hit, F.col("_o_end")).otherwise(F.col("end_time")).alias("end_time"),
        "created_datetime",
        F.when(hit, ts_lit(now)).otherwise(F.col("modified_datetime")).alias("modified_datetime"),
        "as_of_date", "run_page_url", "instance_name",
        F.when(hit, F.col("_o_params")).otherwise(F.col("job_parameters")).alias("job_parameters"),
        "schedule",
    )
    touched = _touched_ids(job_runs, observed)
    fresh = observed.join(touched, observed["run_id"] == touched["_t_run"], "left_anti").select(
        "job_id", F.col("run_id").alias("job_run_id"), "status", "start_time", "end_time",
        ts_lit(now).alias("created_datetime"), ts_lit(now).alias("modified_datetime"),
        date_lit(now.date()).alias("as_of_date"), F.col("run_url").alias("run_page_url"),
        F.col("instance").alias("instance_name"), F.col("parameters").alias("job_parameters"), "schedule",
    )
    return updated.unionByName(fresh).select(*JOB_RUNS_COLUMNS)


def log_failures(failure_logs: DataFrame, observed: DataFrame, now: dt.datetime) -> DataFrame:
    """Append each newly seen FAILURE once; the first record of a run wins."""
    failed = observed.filter(F.col("status") == "FAILURE")
    known = failure_logs.join(
        failed.select(F.col("run_id").alias("_k_run")), failure_logs["job_run_id"] == F.col("_k_run"), "left_semi"
    ).select(F.col("job_run_id").alias("_k_run"))
    fresh = failed.join(known, failed["run_id"] == known["_k_run"], "left_anti").select(
        "job_id", F.col("run_id").alias("job_run_id"), "error_code", "error_message", "start_time", "end_time",
        ts_lit(now).alias("failed_time"), ts_lit(now).alias("created_datetime"), ts_lit(now).alias("modified_datetime"),
        date_lit(now.date()).alias("as_of_date"), F.col("run_url").alias("run_page_url"),
        F.col("instance").alias("instance_name"), "schedule", F.col("parameters").alias("job_parameters"),
    )
    return failure_logs.select(*FAILURE_COLUMNS).unionByName(fresh)


def new_failures(observed: DataFrame, job_runs_before: DataFrame) -> DataFrame:
    """Observed FAILUREs that the run table did not already hold as FAILURE."""
    stored = job_runs_before.filter(F.col("status") == "FAILURE").select(F.col("job_run_id").alias("_s_run"))
    failed = observed.filter(F.col("status") == "FAILURE")
    return failed.join(stored, failed["run_id"] == stored["_s_run"], "left_anti")


def archive_runs(job_runs: DataFrame, failure_logs: DataFrame, run_history: DataFrame, now: dt.datetime,
                 policy: Policy = DEFAULT_POLICY) -> tuple[DataFrame, DataFrame]:
    """Rows to append to the history and the live table that remains.

    Runs logged before yesterday move to history with the error message of
    their earliest failure record; rows already archived under the same id
    and date are not appended again.
    """
    cutoff = date_lit(now.date() - dt.timedelta(days=1))
    old = job_runs.filter(F.col("as_of_date") < cutoff)
    remaining = job_runs.filter(~F.coalesce(F.col("as_of_date") < cutoff, F.lit(False)))
    messages = failure_logs.groupBy(F.col("job_run_id").alias("_f_run")).agg(
        F.min_by(
            F.col("error_message"),
            F.struct(F.col("failed_time").isNull(), F.col("failed_time"), F.col("created_datetime").isNull(),
                     F.col("created_datetime"), F.col("error_message").isNull(), F.col("error_message")),
        ).alias("error_message")
    )
    moved = old.join(messages, old["job_run_id"] == messages["_f_run"], "left").select(*HISTORY_COLUMNS)
    archived = run_history.select(F.col("job_run_id").alias("_h_run"), F.col("as_of_date").alias("_h_date")).distinct()
    appended = moved.join(
        archived, (moved["job_run_id"] == archived["_h_run"]) & (moved["as_of_date"] == archived["_h_date"]), "left_anti"
    )
    return appended, remaining
