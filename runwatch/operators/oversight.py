"""Reports on how well failures are followed up: overdue, unannounced and unlogged ones, and how late they were stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.config import DEFAULT_POLICY, Policy
from runwatch.functions import times
from runwatch.operators import feeds, incidents, registry
from runwatch.sources.tables import ts_lit

ACTIVE = ("RUNNING", "QUEUED", "INPROGRESS")


def owner_escalations(failure_logs: DataFrame, adf_jobs: DataFrame, databricks_jobs: DataFrame, data_products: DataFrame,
                      now: dt.datetime, threshold_minutes: int = 240, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Failures logged for longer than ``threshold_minutes``, per data product and local day, with the owner to escalate to.

    Healing deletes a failure's record, so whatever is still logged is
    unresolved.
    """
    failures = (
        failure_logs.groupBy(F.col("instance_name").alias("instance"), F.trim("job_id").alias("job_id"), "job_run_id")
        .agg(F.min("failed_time").alias("failed_time"))
        .filter(F.col("failed_time") < ts_lit(now - dt.timedelta(minutes=threshold_minutes)))
    )
    products = (
        registry.job_products(adf_jobs, databricks_jobs, tracked_only=False)
        .groupBy("instance", "job_id").agg(F.min("data_product").alias("data_product"))
    )
    overdue = (
        failures.join(products, ["instance", "job_id"], "left")
        .groupBy("data_product", F.to_date(times.shift_minutes(F.col("failed_time"), policy.report_offset_minutes)).alias("local_date"))
        .agg(
            F.count("*").alias("failures"), F.count_distinct(F.struct("instance", "job_id")).alias("jobs"),
            F.timestamp_diff("MINUTE", F.min("failed_time"), ts_lit(now)).alias("oldest_minutes"))
    )
    asked = overdue.select(F.col("data_product").alias("run_id"), "data_product").distinct()
    owners = incidents.route_owner(asked, data_products, policy).withColumnRenamed("run_id", "product")
    return overdue.join(owners, F.col("data_product").eqNullSafe(F.col("product")), "left").select(
        "data_product", "local_date", "failures", "jobs", "oldest_minutes", "assigned_to", "cmdb_ci", "contact")


def monitor_latency(job_runs: DataFrame, run_history: DataFrame, failure_logs: DataFrame, latest_adf: DataFrame,
                    latest_databricks: DataFrame) -> DataFrame:
    """Minutes between a run's last change upstream and the poll cycle that first stored its final state."""
    columns = ["job_run_id", "status", "modified_datetime"]
    final = (
        job_runs.select(*columns).unionByName(run_history.select(*columns))
        .filter(F.col("job_run_id").isNotNull() & F.col("status").isNotNull() & ~F.upper("status").isin(*ACTIVE))
        .groupBy("job_run_id").agg(F.min("modified_datetime").alias("modified"))
    )
    failed = failure_logs.groupBy("job_run_id").agg(F.min("failed_time").alias("failed_time"))
    updates = latest_adf.select(F.lit("ADF").alias("platform"), "run_id", F.col("last_updated").alias("updated_at")).unionByName(
        latest_databricks.select(F.lit("Databricks").alias("platform"), F.col("run_id").cast("string").alias("run_id"),
                                 F.col("end_time").alias("updated_at")))
    stored = (
        final.join(failed, "job_run_id", "left").withColumn("stored_at", F.coalesce("failed_time", "modified"))
        .join(updates, F.col("job_run_id") == F.col("run_id"))
        .filter(F.col("stored_at").isNotNull() & (F.year("updated_at") > 1))
    )
    seconds = times.epoch_seconds(F.col("stored_at"))
    late = F.timestamp_diff("MICROSECOND", F.col("updated_at"), F.col("stored_at")) / 60e6
    return stored.groupBy(
        "platform", F.timestamp_add("SECOND", F.floor(seconds / 300) * 300, F.expr(times.EPOCH_NTZ)).cast("timestamp_ntz").alias("cycle_start")
    ).agg(F.count("*").alias("runs"), F.count("failed_time").alias("failures"), F.avg(late).alias("avg_minutes"), F.max(late).alias("max_minutes"))


def notification_gaps(failure_logs: DataFrame, incident_log: DataFrame, alert_log: DataFrame, ticket_replies: DataFrame,
                      adf_jobs: DataFrame, databricks_jobs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Logged failures that nobody was told about.

    These are the local days on which a pipeline that asks for incidents
    failed without a ticket in the log, with the ticket that was raised but
    never logged, if any; and the failed Databricks runs without an alert.
    """
    def local_date(time: str):
        return F.to_date(times.shift_minutes(F.col(time), policy.report_offset_minutes)).alias("local_date")

    day = ["instance", "job_id", "local_date"]
    failures = (
        failure_logs.groupBy(F.col("instance_name").alias("instance"), F.trim("job_id").alias("job_id"), "job_run_id")
        .agg(F.min("failed_time").alias("failed_time")).dropna().select("*", local_date("failed_time"))
    )
    jobs = failures.select(F.lit(None).alias("run_id"), "instance", "job_id").distinct()
    with_incidents = incidents.incident_policy(jobs, adf_jobs).filter("incident_creation = 1").select("instance", "job_id")
    logged = incident_log.select("instance", F.col("pipeline").alias("job_id"), local_date("created_dt"))
    raised = (
        ticket_replies.filter("http_status = 201")
        .select(F.col("data_factory").alias("instance"), F.col("pipeline_name").alias("job_id"), local_date("received_at"),
                F.nullif(F.get_json_object("body", "$.result.number"), F.lit("")).alias("ticket"))
        .groupBy(*day).agg(F.min("ticket").alias("ticket"))
    )
    days = (
        failures.join(with_incidents, ["instance", "job_id"], "left_semi")
        .groupBy(*day).agg(F.min_by("job_run_id", F.struct("failed_time", "job_run_id")).alias("job_run_id"), F.count("*").alias("failures"))
        .join(logged, day, "left_anti").join(raised, day, "left")
        .select(F.lit("incident").alias("kind"), *day, "job_run_id", "failures", "ticket")
    )
    alerted = databricks_jobs.select(F.col("workspace_id").alias("instance"), F.trim("job_id").alias("job_id"))
    runs = (
        failures.join(alerted, ["instance", "job_id"], "left_semi")
        .join(alert_log.select(F.col("run_id").alias("job_run_id")), "job_run_id", "left_anti")
        .select(F.lit("alert").alias("kind"), *day, "job_run_id", F.lit(1).cast("long").alias("failures"), F.lit(None).cast("string").alias("ticket"))
    )
    return days.unionByName(runs)


def unlogged_failures(latest: DataFrame, logs: list[DataFrame], adf_jobs: DataFrame, databricks_jobs: DataFrame) -> DataFrame:
    """Failed runs among the ``latest`` states upstream that none of ``logs`` holds, why, and whether the job has recovered.

    A job has recovered if its last successful start is not before the
    failure, so one time per job is compared, not its runs.
    """
    def real(time: str):
        return F.when(F.year(time) > 1, F.col(time))  # year 1 stands for an unset time

    job = ["platform", "instance", "job_id"]
    registered = registry.canonical(adf_jobs, "ADF").unionByName(registry.canonical(databricks_jobs, "Databricks"))
    tracked = registry.tracked_jobs(adf_jobs, databricks_jobs)
    known = registered.select(*job, F.lit(False).alias("tracked")).unionByName(tracked.select(*job, F.lit(True).alias("tracked"))).groupBy(
        F.col("platform").alias("_platform"), F.col("instance").alias("_instance"), F.col("job_id").alias("_job")).agg(F.max("tracked").alias("tracked"))
    successes = latest.filter("status = 'SUCCESS'").groupBy(*job).agg(F.max(real("start_time")).alias("last_success"))
    failures = latest.filter("status = 'FAILURE'")
    for table in logs:
        failures = failures.join(table.select(F.col("job_run_id").alias("run_id")), "run_id", "left_anti")
    return (
        failures.join(successes, job, "left")
        .join(known, (F.col("platform") == F.col("_platform")) & (F.trim("instance") == F.col("_instance"))
              & (F.trim("job_id") == F.col("_job")), "left")
        .select(*job, "run_id", "start_time", "end_time", "error_message",
                F.when(F.col("tracked"), "missed").when(~F.col("tracked"), "untracked").otherwise("unregistered").alias("cause"),
                F.coalesce(F.col("last_success") >= F.coalesce(real("end_time"), real("start_time")), F.lit(False)).alias("recovered"))
    )


# Independent DuckDB statements, with the tables as views and the clock at 2026-11-30 19:55:00.
OWNER_ESCALATIONS_SQL = """
WITH f AS (
    SELECT instance_name AS i, trim(job_id) AS j, min(failed_time) AS t FROM failure_logs
    GROUP BY instance_name, trim(job_id), job_run_id HAVING min(failed_time) < TIMESTAMP '2026-11-30 15:55:00'
), p AS (
    SELECT i, j, min(data_product) AS data_product FROM (
        SELECT data_factory AS i, trim(pipeline_name) AS j, data_product FROM adf_jobs
        UNION ALL SELECT workspace_id, trim(job_id), data_product FROM databricks_jobs) GROUP BY i, j
), g AS (
    SELECT data_product, CAST(t + INTERVAL 330 MINUTE AS DATE) AS local_date, count(*) AS failures, count(DISTINCT (f.i, f.j)) AS jobs,
           CAST(floor(epoch(TIMESTAMP '2026-11-30 19:55:00' - min(t)) / 60) AS BIGINT) AS oldest_minutes
    FROM f LEFT JOIN p ON f.i = p.i AND f.j = p.j GROUP BY 1, 2
)
SELECT g.*, o.poc_mudid AS assigned_to, o.cmdb_ci, coalesce(nullif(o.poc, ''), '{contact}') AS contact
FROM g LEFT JOIN data_products o ON o.data_product = coalesce(
    (SELECT x.data_product FROM data_products x WHERE x.data_product = g.data_product), 'Default')""".format(contact=DEFAULT_POLICY.default_contact)

NOTIFICATION_GAPS_SQL = """
WITH f AS (
    SELECT instance_name AS i, trim(job_id) AS j, job_run_id AS r, min(failed_time) AS t, CAST(min(failed_time) + INTERVAL 330 MINUTE AS DATE) AS d
    FROM failure_logs WHERE instance_name IS NOT NULL AND job_id IS NOT NULL AND job_run_id IS NOT NULL
    GROUP BY instance_name, trim(job_id), job_run_id HAVING min(failed_time) IS NOT NULL
)
SELECT 'incident' AS kind, i AS instance, j AS job_id, d AS local_date, arg_min(r, (t, r)) AS job_run_id, count(*) AS failures,
       (SELECT min(nullif(json_extract_string(body, '$.result.number'), '')) FROM ticket_replies
        WHERE http_status = 201 AND data_factory = i AND pipeline_name = j AND CAST(received_at + INTERVAL 330 MINUTE AS DATE) = d) AS ticket
FROM f WHERE (SELECT max(incident_creation) FROM adf_jobs WHERE data_factory = i AND trim(pipeline_name) = j) = 1
  AND NOT EXISTS (SELECT 1 FROM incident_log WHERE instance = i AND pipeline = j AND CAST(created_dt + INTERVAL 330 MINUTE AS DATE) = d)
GROUP BY i, j, d
UNION ALL
SELECT 'alert', i, j, d, r, 1, NULL FROM f
WHERE EXISTS (SELECT 1 FROM databricks_jobs WHERE workspace_id = i AND trim(job_id) = j) AND NOT EXISTS (SELECT 1 FROM alert_log WHERE run_id = r)"""

UNLOGGED_FAILURES_SQL = f"""
WITH runs AS (
    SELECT 'ADF' AS platform, instance, job_id, CAST(run_id AS VARCHAR) AS run_id, status, start_time, end_time, error_message FROM ({feeds.LATEST_ADF_OBSERVATION_SQL})
    UNION ALL SELECT 'Databricks', instance, job_id, CAST(run_id AS VARCHAR), status, start_time, end_time, error_message FROM ({feeds.LATEST_DATABRICKS_OBSERVATION_SQL})
), known AS (
    SELECT 'ADF' AS p, trim(data_factory) AS i, trim(pipeline_name) AS j, coalesce(is_tracking = 'Y' AND job_type = 'ADF', FALSE) AS tracked FROM adf_jobs
    UNION ALL SELECT 'Databricks', trim(workspace_id), trim(job_id), coalesce(is_tracking = 'Y' AND job_type = 'Databricks', FALSE) FROM databricks_jobs
)
SELECT platform, instance, job_id, run_id, start_time, end_time, error_message,
       coalesce((SELECT CASE WHEN bool_or(tracked) THEN 'missed' WHEN count(*) > 0 THEN 'untracked' END FROM known
                 WHERE p = platform AND i = instance AND j = job_id), 'unregistered') AS cause,
       EXISTS (SELECT 1 FROM runs s WHERE s.status = 'SUCCESS' AND s.platform = r.platform AND s.instance = r.instance AND s.job_id = r.job_id
               AND year(s.start_time) > 1 AND s.start_time >= CASE WHEN year(r.end_time) > 1 THEN r.end_time WHEN year(r.start_time) > 1 THEN r.start_time END) AS recovered
FROM runs r WHERE status = 'FAILURE' AND run_id NOT IN (
    SELECT job_run_id FROM (SELECT job_run_id FROM job_runs UNION ALL SELECT job_run_id FROM run_history UNION ALL SELECT job_run_id FROM failure_logs)
    WHERE job_run_id IS NOT NULL)"""
