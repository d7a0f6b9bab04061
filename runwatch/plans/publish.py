"""Publishing the work lists, reports and dashboard datasets from one snapshot.

All datasets of a publication are built from one :class:`Snapshot`, so their
counts agree with each other.  Views are registered for SQL and BI clients;
written datasets go to a new version folder whose manifest is written last,
so readers switch from the previous datasets to the new ones only when every
dataset is complete.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.config import DEFAULT_POLICY, Policy
from runwatch.operators import dashboard, reports, worklist
from runwatch.sources.state_store import StateStore
from runwatch.sources.tables import Snapshot


def report_views(snap: Snapshot, policy: Policy = DEFAULT_POLICY) -> dict[str, DataFrame]:
    now = snap.now
    return {
        "adf_work_list": worklist.adf_work_list(snap.adf_jobs, snap.job_runs, now, policy),
        "databricks_work_list": worklist.databricks_work_list(snap.databricks_jobs, snap.job_runs, now, policy),
        "jobs_report": reports.jobs_report(snap.adf_jobs, snap.databricks_jobs, snap.job_runs, now, policy),
        "runs_report": reports.runs_report(snap.job_runs, snap.run_history, snap.adf_jobs, snap.databricks_jobs,
                                           now, policy),
        "failures_report": reports.failures_report(snap.failure_logs, snap.run_history, now, policy),
        "status_dimension": reports.status_dimension(snap.job_statuses),
    }


def dashboard_datasets(snap: Snapshot, policy: Policy = DEFAULT_POLICY) -> dict[str, DataFrame]:
    now = snap.now
    runs = (snap.job_runs, snap.run_history, snap.adf_jobs, snap.databricks_jobs)
    views = report_views(snap, policy)
    return {
        "jobs_report": views["jobs_report"],
        "runs_report": views["runs_report"],
        "failures_report": views["failures_report"],
        "status_dimension": views["status_dimension"],
        "run_details": dashboard.run_details(*runs, now, policy),
        "status_kpis": dashboard.status_kpis(*runs, now, policy=policy),
        "long_running_panel": dashboard.long_running_panel(*runs, now, policy=policy),
        "daily_trends": dashboard.daily_trends(*runs, now, policy),
    }


def publish_report_views(snap: Snapshot, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Register the six views as temporary views; returns each view's row count.

    The counts are taken through the registered names, in one Spark job.
    """
    names = []
    for name, df in report_views(snap, policy).items():
        df.createOrReplaceTempView(name)
        names.append(name)
    spark = snap.spark
    counts = [spark.table(n).select(F.lit(n).alias("view_name"), F.lit(1).alias("_one")) for n in names]
    stacked = counts[0]
    for c in counts[1:]:
        stacked = stacked.unionByName(c)
    present = stacked.groupBy("view_name").agg(F.count("_one").cast("bigint").alias("rows"))
    every = spark.createDataFrame([(n,) for n in names], "view_name string")
    return every.join(present, "view_name", "left").select(
        "view_name", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def refresh_dashboard(snap: Snapshot, store: StateStore, version: int, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Write every dashboard dataset as version ``version``; (dataset, rows)."""
    manifest = store.commit(version, dashboard_datasets(snap, policy))
    return manifest.select(F.col("table_name").alias("dataset"), "rows")


def refresh_version(now: dt.datetime) -> int:
    """Dataset versions are named by the refresh clock (minutes since 1970)."""
    return int((now - dt.datetime(1970, 1, 1)).total_seconds() // 60)
