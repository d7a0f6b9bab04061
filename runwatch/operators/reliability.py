"""Reports on how reliably jobs run: their outages, and how well their registered durations fit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runwatch.functions import times
from runwatch.operators import feeds, reports
from runwatch.sources.tables import ts_lit

JOB = ["platform", "instance", "job_id"]
RUN = [*JOB, "run_id", "status", "start_time", "end_time"]


def outages(latest_adf: DataFrame, latest_databricks: DataFrame, now: dt.datetime) -> DataFrame:
    """Every outage of every job: its failed runs in a row, and the success that ended it.

    An outage is named by the number of successes before it, so its runs are a
    group and its recovery is the next success.  Successes are counted per
    day first and then over the days of a job: no task sorts all runs of a busy one.
    """
    runs = latest_adf.select(F.lit("ADF").alias("platform"), *RUN[1:]).unionByName(
        latest_databricks.select(F.lit("Databricks").alias("platform"), *RUN[1:]))
    real = lambda name: F.when(F.year(name) > 1, F.col(name))  # year 1 stands for an unset time
    runs = (
        runs.filter(F.col("status").isin("SUCCESS", "FAILURE")).withColumn("run_id", F.col("run_id").cast("string"))
        .withColumn("start_time", real("start_time")).withColumn("end_time", real("end_time")).filter("start_time is not null")
        .select(*JOB, "run_id", (F.col("status") == "SUCCESS").alias("good"), "start_time", F.to_date("start_time").alias("day"),
                F.coalesce("end_time", "start_time").alias("finish"))
    )
    good = F.col("good").cast("long")
    earlier = Window.unboundedPreceding, -1
    days = runs.groupBy(*JOB, "day").agg(F.sum(good).alias("n")).select(
        *JOB, "day", F.coalesce(F.sum("n").over(Window.partitionBy(*JOB).orderBy("day").rowsBetween(*earlier)), F.lit(0)).alias("before"))
    in_day = F.coalesce(F.sum(good).over(Window.partitionBy(*JOB, "day").orderBy("start_time", "run_id").rowsBetween(*earlier)), F.lit(0))
    counted = runs.withColumn("in_day", in_day).join(days, [*JOB, "day"]).withColumn("successes", F.col("in_day") + F.col("before"))

    first = F.min_by(F.struct("run_id", "finish"), F.struct("start_time", "run_id"))
    down = counted.filter(~F.col("good")).groupBy(*JOB, "successes").agg(first.alias("first"), F.count("*").alias("failed_runs"))
    up = counted.filter("good").select(*JOB, "successes", F.col("run_id").alias("recovered_by"), F.col("finish").alias("recovered_at"))
    minutes = F.timestamp_diff("MINUTE", F.col("down_since"), F.coalesce("recovered_at", ts_lit(now)))
    return (
        down.join(up, [*JOB, "successes"], "left")
        .select(*JOB, F.col("first.run_id").alias("first_run_id"), "failed_runs", F.col("first.finish").alias("down_since"),
                "recovered_by", "recovered_at")
        .withColumn("minutes_down", F.greatest(minutes, F.lit(0)))
    )


def estimate_calibration(job_runs: DataFrame, run_history: DataFrame, adf_jobs: DataFrame, databricks_jobs: DataFrame) -> DataFrame:
    """Each job's registered duration estimate beside the duration that half of its successful runs don't exceed.

    Runs are counted by duration first, so the median is found among the
    different durations of a job, however often it ran.
    """
    columns = [F.col("instance_name").alias("instance"), F.trim("job_id").alias("job_id"), "job_run_id", "start_time", "end_time", "status"]
    runs = (
        job_runs.select(*columns).unionByName(run_history.select(*columns))
        .filter((F.col("status") == "SUCCESS") & (F.col("end_time") >= F.col("start_time"))).drop("status").distinct()
        .groupBy("instance", "job_id", times.minute_boundaries(F.col("start_time"), F.col("end_time")).cast("long").alias("minutes"))
        .agg(F.count("*").alias("n"))
    )
    estimate = F.min("estimated_duration").cast("int").alias("registered_estimate")
    jobs = adf_jobs.select(F.lit("ADF").alias("platform"), F.col("data_factory").alias("instance"), F.trim("pipeline_name").alias("job_id"), "estimated_duration").unionByName(
        databricks_jobs.select(F.lit("Databricks").alias("platform"), F.col("workspace_id").alias("instance"), F.trim("job_id").alias("job_id"), "estimated_duration")
    ).groupBy(*JOB).agg(estimate)
    job = Window.partitionBy(*JOB)
    so_far = F.sum("n").over(job.orderBy("minutes").rowsBetween(Window.unboundedPreceding, 0))
    half = F.when(2 * F.col("so_far") >= F.col("runs"), F.greatest("minutes", F.lit(1)))
    counted = (
        runs.join(jobs, ["instance", "job_id"]).withColumn("runs", F.sum("n").over(job)).withColumn("so_far", so_far)
        .withColumn("suggested_estimate", F.min(half).over(job).cast("long"))
    )
    flagged = lambda estimate: F.sum(F.when(reports.long_running(F.col("minutes"), F.col(estimate)) == "Y", F.col("n")).otherwise(0)).cast("long")
    return counted.groupBy(*JOB, "runs", "registered_estimate", "suggested_estimate").agg(
        flagged("registered_estimate").alias("flagged_registered"), flagged("suggested_estimate").alias("flagged_suggested")
    ).select(*JOB, "runs", "registered_estimate", "suggested_estimate", "flagged_registered", "flagged_suggested")


# Independent DuckDB statements, with the tables as views and the clock at 2026-11-30 19:55:00.
OUTAGE_REPORT_SQL = f"""
WITH runs AS (
    SELECT platform, instance, job_id, CAST(run_id AS VARCHAR) AS run_id, status, CASE WHEN year(start_time) > 1 THEN start_time END AS s,
           CASE WHEN year(end_time) > 1 THEN end_time END AS e
    FROM (SELECT 'ADF' AS platform, instance, job_id, CAST(run_id AS VARCHAR) AS run_id, status, start_time, end_time FROM ({feeds.LATEST_ADF_OBSERVATION_SQL})
          UNION ALL SELECT 'Databricks', instance, job_id, CAST(run_id AS VARCHAR), status, start_time, end_time FROM ({feeds.LATEST_DATABRICKS_OBSERVATION_SQL}))
    WHERE status IN ('SUCCESS', 'FAILURE')
), after AS (
    SELECT *, coalesce(e, s) AS finish, min(CASE WHEN status = 'SUCCESS' THEN (s, run_id, coalesce(e, s)) END) OVER (
        PARTITION BY platform, instance, job_id ORDER BY s, run_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS up
    FROM runs WHERE s IS NOT NULL
)
SELECT platform, instance, job_id, arg_min(run_id, (s, run_id)) AS first_run_id, count(*) AS failed_runs, arg_min(finish, (s, run_id)) AS down_since,
       up[2] AS recovered_by, up[3] AS recovered_at,
       greatest(0, CAST(floor(epoch_us(coalesce(up[3], TIMESTAMP '2026-11-30 19:55:00') - arg_min(finish, (s, run_id))) / 60e6) AS BIGINT)) AS minutes_down
FROM after WHERE status = 'FAILURE' GROUP BY platform, instance, job_id, up"""

ESTIMATE_CALIBRATION_SQL = """
WITH jobs AS (
    SELECT 'ADF' AS platform, data_factory AS instance, trim(pipeline_name) AS job_id, min(estimated_duration) AS registered FROM adf_jobs GROUP BY ALL
    UNION ALL SELECT 'Databricks', workspace_id, trim(job_id), min(estimated_duration) FROM databricks_jobs GROUP BY ALL
), runs AS (
    SELECT DISTINCT instance_name AS instance, trim(job_id) AS job_id, job_run_id, start_time, end_time FROM (
        SELECT instance_name, job_id, job_run_id, start_time, end_time, status FROM job_runs
        UNION ALL SELECT instance_name, job_id, job_run_id, start_time, end_time, status FROM run_history)
    WHERE status = 'SUCCESS' AND end_time >= start_time
), m AS (
    SELECT platform, instance, job_id, registered, date_diff('minute', start_time, end_time) AS minutes,
           count(*) OVER w AS runs, greatest(1, quantile_disc(date_diff('minute', start_time, end_time), 0.5) OVER w) AS suggested
    FROM runs JOIN jobs USING (instance, job_id) WINDOW w AS (PARTITION BY platform, instance, job_id)
)
SELECT platform, instance, job_id, any_value(runs) AS runs, any_value(registered) AS registered_estimate, any_value(suggested) AS suggested_estimate,
       count(*) FILTER (minutes * 100 > registered * CASE WHEN registered < 120 THEN 150 WHEN registered <= 240 THEN 130 ELSE 115 END) AS flagged_registered,
       count(*) FILTER (minutes * 100 > suggested * CASE WHEN suggested < 120 THEN 150 WHEN suggested <= 240 THEN 130 ELSE 115 END) AS flagged_suggested
FROM m GROUP BY platform, instance, job_id"""
