"""Self-healing: clearing failures that a later manual re-run fixed.

A re-run heals at most one failure, and failures of a job are served in
order of (failure time, run id).  No failure is ever paired with every run of
its job:

* ADF takes the earliest candidate, a run that both started and was last
  updated after the failure.  Serving the candidates in order of their start
  gives the same pairs: each takes the first failure still waiting, unless
  even that one is later than the candidate allows.  So one pass over a job's
  sorted failures and candidates is enough, holding only its failures.
* Databricks takes the newest candidate among the job's ten most recent
  runs.  With candidates numbered by descending start, failure ``i`` takes
  candidate ``i`` if that one starts at or after the failure.
"""

from __future__ import annotations

import datetime as dt
from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runwatch.config import DEFAULT_POLICY, Policy
from runwatch.operators import registry as reg
from runwatch.sources.tables import date_lit, ts_lit

GROUP = ["instance", "job_id"]


def open_failures(job_runs: DataFrame, adf_jobs: DataFrame, databricks_jobs: DataFrame,
                  now: dt.datetime) -> DataFrame:
    """Today's FAILURE rows of tracked jobs, with their failure time."""
    failed = job_runs.filter((F.col("status") == "FAILURE") & (F.col("as_of_date") == date_lit(now.date())))
    failed = failed.withColumn("failure_time", F.coalesce(F.col("end_time"), F.col("start_time"))).filter(
        F.col("failure_time").isNotNull()
    )
    jobs = reg.tracked_jobs(adf_jobs, databricks_jobs).select(
        F.col("platform"), F.col("instance").alias("_t_inst"), F.col("job_id").alias("_t_job")
    ).distinct()
    joined = failed.join(
        jobs, (failed["instance_name"] == jobs["_t_inst"]) & (failed["job_id"] == jobs["_t_job"]), "inner"
    )
    picked = joined.groupBy("job_run_id").agg(
        F.min_by(F.struct("platform", "instance_name", "job_id", "failure_time"),
                 F.struct("platform", "failure_time", "instance_name", "job_id")).alias("r")
    )
    return picked.select(
        F.col("r.platform").alias("platform"), F.col("r.instance_name").alias("instance"),
        F.col("r.job_id").alias("job_id"), "job_run_id", F.col("r.failure_time").alias("failure_time"),
    )


def first_failures(failures: DataFrame, platform: str) -> DataFrame:
    """Since when each job of the platform has an open failure: no run that started earlier can heal one."""
    return failures.filter(F.col("platform") == platform).groupBy(*GROUP).agg(F.min("failure_time").alias("since"))


def _numbered_failures(failures: DataFrame) -> DataFrame:
    w = Window.partitionBy(*GROUP).orderBy("failure_time", "job_run_id")
    return failures.withColumn("i", F.row_number().over(w))


def adf_retrigger_matches(failures: DataFrame, latest_adf: DataFrame, job_runs: DataFrame,
                          now: dt.datetime) -> DataFrame:
    """Earliest successful re-run per open ADF failure, one re-run per failure.

    Only runs since a job's first open failure are shuffled, once, by job.
    """
    def serve(batches):
        """Gives each candidate to the first failure of its job that still waits, if it allows one so late.

        Rows come sorted by job, failures before candidates.  Returns the
        candidates that were given to a failure, with that failure.
        """
        job, waiting = None, deque()
        for batch in batches:
            taken, served = [], []
            for i, (of, failed, time, run) in enumerate(zip(
                    zip(*(batch[c].to_pylist() for c in GROUP)), *(batch[c].to_pylist() for c in ("failed", "latest", "failed_run_id")))):
                if of != job:
                    job, waiting = of, deque()
                if failed:
                    waiting.append((time, run))
                elif waiting and waiting[0][0] <= time:
                    taken.append(i)
                    served.append(waiting.popleft())
            given = batch.take(pa.array(taken, pa.int64()))
            for column, values in zip(("latest", "failed_run_id"), zip(*served)):
                at = given.schema.get_field_index(column)
                given = given.set_column(at, given.schema.field(at), pa.array(values, given.schema.field(at).type))
            yield given

    failures = failures.filter(F.col("platform") == "ADF")
    known = job_runs.select(F.col("job_run_id").alias("_k_run"))
    latest = F.least("start_time", "last_updated")  # of the failures that a run can heal
    candidates = (
        latest_adf.filter((F.col("raw_status") == "Succeeded") & F.col("start_time").isNotNull()
                          & (F.col("last_updated") <= ts_lit(now)))
        .join(first_failures(failures, "ADF"), GROUP, "inner")
        .filter(latest >= F.col("since"))
        .join(known, F.col("run_id") == known["_k_run"], "left_anti")
        .select(*GROUP, F.lit(False).alias("failed"), latest.alias("latest"), F.lit(None).cast("string").alias("failed_run_id"),
                F.col("run_id").alias("new_run_id"), F.col("start_time").alias("new_start_time"),
                F.col("end_time").alias("new_end_time"), F.col("run_url").alias("new_run_url"))
    )
    rows = failures.select(*GROUP, F.lit(True).alias("failed"), F.col("failure_time").alias("latest"),
                           F.col("job_run_id").alias("failed_run_id")).unionByName(candidates, allowMissingColumns=True)
    in_turn = rows.repartition(*GROUP).sortWithinPartitions(
        *GROUP, F.desc("failed"), F.coalesce("new_start_time", "latest"), F.coalesce("new_run_id", "failed_run_id"))
    return in_turn.mapInArrow(serve, rows.schema).select(
        F.lit("ADF").alias("platform"), *GROUP, "failed_run_id", F.col("latest").alias("failure_time"),
        "new_run_id", "new_start_time", "new_end_time", "new_run_url",
    )


def databricks_retrigger_matches(failures: DataFrame, latest_dbx: DataFrame, job_runs: DataFrame,
                                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Newest successful re-run among the job's ten most recent runs."""
    failures = _numbered_failures(failures.filter(F.col("platform") == "Databricks"))
    jobs = failures.select(*GROUP).distinct()
    order = [F.coalesce(F.col("start_time"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).desc(),
             F.col("run_id").cast("bigint").desc()]
    recent = (
        latest_dbx.join(jobs, GROUP, "left_semi")
        .withColumn("_rank", F.row_number().over(Window.partitionBy(*GROUP).orderBy(*order)))
        .filter(F.col("_rank") <= policy.databricks_recheck_runs)
    )
    known = job_runs.select(F.col("job_run_id").alias("_k_run"))
    candidates = (
        recent.filter(F.col("raw_status") == "SUCCESS")
        .join(known, F.col("run_id") == known["_k_run"], "left_anti")
        .withColumn("k", F.row_number().over(Window.partitionBy(*GROUP).orderBy(*order)))
        .select(*GROUP, "k", F.col("run_id").alias("new_run_id"), F.col("start_time").alias("new_start_time"),
                F.col("end_time").alias("new_end_time"), F.col("run_url").alias("new_run_url"))
    )
    matched = failures.join(candidates, (failures["instance"] == candidates["instance"])
                            & (failures["job_id"] == candidates["job_id"]) & (failures["i"] == candidates["k"]), "inner")
    return matched.filter(F.col("new_start_time") >= F.col("failure_time")).select(
        F.lit("Databricks").alias("platform"), failures["instance"], failures["job_id"],
        F.col("job_run_id").alias("failed_run_id"), "failure_time",
        "new_run_id", "new_start_time", "new_end_time", "new_run_url",
    )


def heal_runs(job_runs: DataFrame, matches: DataFrame, now: dt.datetime) -> DataFrame:
    """Rewrite healed failures as successes under the re-run's id and times."""
    m = matches.select(
        F.col("failed_run_id").alias("_m_failed"), "new_run_id", "new_start_time", "new_end_time", "new_run_url"
    )
    joined = job_runs.join(m, job_runs["job_run_id"] == m["_m_failed"], "left")
    hit = F.col("_m_failed").isNotNull()
    return joined.select(
        "job_id",
        F.when(hit, F.col("new_run_id")).otherwise(F.col("job_run_id")).alias("job_run_id"),
        F.when(hit, F.lit("SUCCESS")).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.col("new_start_time")).otherwise(F.col("start_time")).alias("start_time"),
        F.when(hit, F.col("new_end_time")).otherwise(F.col("end_time")).alias("end_time"),
        "created_datetime",
        F.when(hit, ts_lit(now)).otherwise(F.col("modified_datetime")).alias("modified_datetime"),
        "as_of_date",
        F.when(hit, F.col("new_run_url")).otherwise(F.col("run_page_url")).alias("run_page_url"),
        "instance_name", "job_parameters", "schedule",
    )


def clear_failures(failure_logs: DataFrame, matches: DataFrame) -> DataFrame:
    healed = matches.select(F.col("failed_run_id").alias("_m_failed"))
    return failure_logs.join(healed, failure_logs["job_run_id"] == healed["_m_failed"], "left_anti")


def healed_counts(matches: DataFrame) -> DataFrame:
    """Healed failures per platform and in total (platform NULL)."""
    counts = matches.groupBy("platform").agg(F.count(F.lit(1)).alias("healed"))
    platforms = matches.sparkSession.createDataFrame([("ADF",), ("Databricks",)], "platform string")
    per_platform = platforms.join(counts, "platform", "left").select(
        "platform", F.coalesce(F.col("healed"), F.lit(0)).cast("bigint").alias("healed")
    )
    total = per_platform.agg(F.sum("healed").cast("bigint").alias("healed")).select(
        F.lit(None).cast("string").alias("platform"), "healed"
    )
    return per_platform.unionByName(total)


def unresolved_failures(failures: DataFrame, matches: DataFrame, adf_jobs: DataFrame, databricks_jobs: DataFrame,
                        now: dt.datetime) -> DataFrame:
    healed = matches.select(F.col("failed_run_id").alias("_m_failed"))
    left = failures.join(healed, failures["job_run_id"] == healed["_m_failed"], "left_anti")
    products = reg.tracked_jobs(adf_jobs, databricks_jobs).groupBy("platform", "instance", "job_id").agg(
        F.min("data_product").alias("data_product")
    )
    joined = left.join(products, ["platform", "instance", "job_id"], "left")
    minutes = F.floor(F.timestamp_diff("MICROSECOND", F.col("failure_time"), ts_lit(now)) / 60_000_000)
    return joined.select(
        "platform", "instance", "job_id", "job_run_id", "failure_time", "data_product",
        minutes.cast("bigint").alias("minutes_open"),
    )


# Independent SQL statement (DuckDB, tables as views, clock 2026-11-30 19:55:00).
OPEN_FAILURES_SQL = """
WITH tracked AS (
    SELECT 'ADF' AS platform, trim(data_factory) AS instance, trim(pipeline_name) AS job_id
    FROM adf_jobs WHERE is_tracking = 'Y' AND job_type = 'ADF'
    UNION ALL
    SELECT 'Databricks', trim(workspace_id), trim(job_id) FROM databricks_jobs
    WHERE is_tracking = 'Y' AND job_type = 'Databricks'
)
SELECT DISTINCT t.platform, t.instance, t.job_id, r.job_run_id, coalesce(r.end_time, r.start_time) AS failure_time
FROM job_runs r JOIN tracked t ON t.instance = r.instance_name AND t.job_id = r.job_id
WHERE r.status = 'FAILURE' AND r.as_of_date = DATE '2026-11-30' AND coalesce(r.end_time, r.start_time) IS NOT NULL"""
