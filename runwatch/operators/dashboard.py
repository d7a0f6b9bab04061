"""Dashboard measures: run details, status counts, long runs, trends and scores.

Every measure starts from :func:`run_details_all`, one row per run id over
the reporting week, so the panels of one refresh agree with each other.
Grouped measures are hash aggregations (partial aggregation before the
shuffle); the top-k panel uses ``orderBy().limit()``, which Spark plans as a
per-partition top-k merge, never a global sort of all runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runwatch.config import DEFAULT_POLICY, Policy
from runwatch.functions import statuses, times
from runwatch.operators import registry as reg
from runwatch.operators import reports
from runwatch.sources.tables import date_lit

RUN_DETAIL_COLUMNS = [
    "platform", "instance", "job_id", "job_run_id", "data_product", "status", "report_date", "start_time_ist",
    "end_time_ist", "duration_mins", "estimated_duration", "long_running_flag", "run_page_url",
]


def run_details_all(job_runs: DataFrame, run_history: DataFrame, adf_jobs: DataFrame, databricks_jobs: DataFrame,
                    now: dt.datetime, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per run id of the live table and of the week's history, unfiltered.

    A live row wins over history, then the newest modification.  Platform,
    product and estimate come from the registry with the same instance and
    trimmed job id (ADF first), else the run is 'Unregistered'.
    """
    since = date_lit(now.date() - dt.timedelta(days=policy.history_days))
    cols = ["job_id", "status", "start_time", "end_time", "modified_datetime", "run_page_url", "instance_name"]
    live = job_runs.select(
        "job_run_id", *cols, F.lit(True).alias("is_live"),
        reports.live_duration(F.col("status"), F.col("start_time"), F.col("end_time"), now).alias("duration_mins"),
    )
    hist = run_history.filter(F.col("as_of_date") >= since).select(
        "job_run_id", *cols, F.lit(False).alias("is_live"),
        times.minute_boundaries(F.col("start_time"), F.col("end_time")).alias("duration_mins"),
    )
    rows = live.unionByName(hist)
    value_cols = [c for c in rows.columns if c != "job_run_id"]
    mod = F.col("modified_datetime")
    picked = rows.groupBy("job_run_id").agg(
        F.max_by(
            F.struct(*value_cols),
            F.struct(F.col("is_live"), mod.isNotNull(), mod, F.col("start_time"), F.col("status"), F.col("instance_name"),
                     F.col("job_id")),
        ).alias("r")
    ).select("job_run_id", "r.*")

    products = reg.job_products(adf_jobs, databricks_jobs, tracked_only=False)
    adf = products.filter(F.col("platform") == "ADF").select(
        F.col("instance").alias("_a_inst"), F.col("job_id").alias("_a_job"),
        F.col("data_product").alias("_a_prod"), F.col("estimated_duration").alias("_a_est"),
    )
    dbx = products.filter(F.col("platform") == "Databricks").select(
        F.col("instance").alias("_d_inst"), F.col("job_id").alias("_d_job"),
        F.col("data_product").alias("_d_prod"), F.col("estimated_duration").alias("_d_est"),
    )
    joined = (
        picked.join(adf, (picked["instance_name"] == adf["_a_inst"]) & (picked["job_id"] == adf["_a_job"]), "left")
        .join(dbx, (picked["instance_name"] == dbx["_d_inst"]) & (picked["job_id"] == dbx["_d_job"]), "left")
    )
    is_adf = F.col("_a_job").isNotNull()
    is_dbx = F.col("_d_job").isNotNull()
    estimate = F.when(is_adf, F.col("_a_est")).when(is_dbx, F.col("_d_est"))
    start_ist = reports.ist(F.col("start_time"), policy)
    return joined.select(
        F.when(is_adf, F.lit("ADF")).when(is_dbx, F.lit("Databricks")).otherwise(F.lit("Unregistered")).alias("platform"),
        F.col("instance_name").alias("instance"),
        "job_id", "job_run_id",
        F.when(is_adf, F.col("_a_prod")).when(is_dbx, F.col("_d_prod")).alias("data_product"),
        statuses.report_status(F.col("status")).alias("status"),
        F.to_date(start_ist).alias("report_date"),
        start_ist.alias("start_time_ist"),
        reports.ist(F.col("end_time"), policy).alias("end_time_ist"),
        "duration_mins",
        estimate.cast("int").alias("estimated_duration"),
        reports.long_running(F.col("duration_mins"), estimate).alias("long_running_flag"),
        "run_page_url",
    )


def report_days(now: dt.datetime, policy: Policy = DEFAULT_POLICY) -> list[dt.date]:
    local = times.local_date(now, policy.report_offset_minutes)
    return [local, local - dt.timedelta(days=1)]


def run_details(job_runs: DataFrame, run_history: DataFrame, adf_jobs: DataFrame, databricks_jobs: DataFrame,
                now: dt.datetime, policy: Policy = DEFAULT_POLICY, platforms: Sequence[str] | None = None,
                data_products: Sequence[str] | None = None, status: Sequence[str] | None = None,
                days: Sequence[dt.date] | None = None) -> DataFrame:
    """Run rows sliced by platform, product, status and report day.

    Without ``days`` the local date and the day before are shown.
    """
    df = run_details_all(job_runs, run_history, adf_jobs, databricks_jobs, now, policy)
    if platforms is not None:
        df = df.filter(F.col("platform").isin(*platforms))
    if data_products is not None:
        df = df.filter(F.col("data_product").isin(*data_products))
    if status is not None:
        df = df.filter(F.col("status").isin(*status))
    chosen = list(days) if days is not None else report_days(now, policy)
    return df.filter(F.col("report_date").isin(*[date_lit(d) for d in chosen])).select(*RUN_DETAIL_COLUMNS)


def status_kpis(job_runs: DataFrame, run_history: DataFrame, adf_jobs: DataFrame, databricks_jobs: DataFrame,
                now: dt.datetime, day: dt.date | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Running, completed and failed runs of one report day and not-started
    tracked jobs, by platform and product, with subtotals and a grand total."""
    day = day or times.local_date(now, policy.report_offset_minutes)
    runs = run_details_all(job_runs, run_history, adf_jobs, databricks_jobs, now, policy).filter(
        F.col("report_date") == date_lit(day)
    ).select(
        "platform", "data_product",
        F.col("status").isin("RUNNING", "QUEUED", "InProgress").cast("int").alias("running"),
        (F.col("status") == "SUCCESS").cast("int").alias("completed"),
        (F.col("status") == "FAILURE").cast("int").alias("failed"),
        F.lit(0).alias("not_started"),
    )
    jobs = reg.tracked_jobs(adf_jobs, databricks_jobs).groupBy("platform", "instance", "job_id").agg(
        F.min("data_product").alias("data_product")
    )
    started = reports.started_job_ids(job_runs, now, policy, with_instance=True).select(
        F.col("job_id").alias("_s_job"), F.col("instance_name").alias("_s_inst")
    )
    idle = jobs.join(
        started, (jobs["job_id"] == started["_s_job"]) & (jobs["instance"] == started["_s_inst"]), "left_anti"
    ).select(
        "platform", "data_product", F.lit(0).alias("running"), F.lit(0).alias("completed"),
        F.lit(0).alias("failed"), F.lit(1).alias("not_started"),
    )
    counts = runs.unionByName(idle).cube("platform", "data_product").agg(
        F.grouping_id().cast("int").alias("level"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("running", "completed", "failed", "not_started")],
    )
    return counts.filter(
        (F.col("running") + F.col("completed") + F.col("failed") + F.col("not_started")) > 0
    ).select("level", "platform", "data_product", "running", "completed", "failed", "not_started")


def long_running_panel(job_runs: DataFrame, run_history: DataFrame, adf_jobs: DataFrame,
                       databricks_jobs: DataFrame, now: dt.datetime, k: int = 20,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The ``k`` flagged runs with the largest overrun against their estimate."""
    flagged = run_details(job_runs, run_history, adf_jobs, databricks_jobs, now, policy).filter(
        F.col("long_running_flag") == "Y"
    ).withColumn(
        "overrun_pct",
        ((F.col("duration_mins") - F.col("estimated_duration")) * 100 / F.col("estimated_duration")).cast("double"),
    )
    top = flagged.orderBy(F.col("overrun_pct").desc(), F.col("job_run_id").asc()).limit(k)
    # The window sorts at most k rows.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("overrun_pct").desc(), F.col("job_run_id").asc())).cast("int")
    )
    return ranked.select(
        "rank", "job_run_id", "platform", "job_id", "data_product", "status", "duration_mins",
        "estimated_duration", "overrun_pct", "run_page_url",
    )


def daily_trends(job_runs: DataFrame, run_history: DataFrame, adf_jobs: DataFrame, databricks_jobs: DataFrame,
                 now: dt.datetime, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    df = run_details_all(job_runs, run_history, adf_jobs, databricks_jobs, now, policy).filter(
        F.col("report_date").isNotNull()
    )
    return df.groupBy("report_date", "platform", "data_product").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "FAILURE").alias("failures"),
        F.count_if(F.col("long_running_flag") == "Y").alias("long_running"),
    ).withColumn("failure_rate", (F.col("failures") / F.col("runs")).cast("double"))


def failure_rate_by_owner(job_runs: DataFrame, run_history: DataFrame, adf_jobs: DataFrame,
                          databricks_jobs: DataFrame, data_products: DataFrame, now: dt.datetime,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    df = run_details_all(job_runs, run_history, adf_jobs, databricks_jobs, now, policy)
    failed_job = F.when(F.col("status") == "FAILURE", F.struct("platform", "instance", "job_id"))
    per_product = df.groupBy("data_product").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "FAILURE").alias("failures"),
        F.count_distinct(failed_job).alias("failed_jobs"),
    )
    owners = data_products.select(F.col("data_product").alias("_o_prod"), F.col("poc").alias("_o_poc"))
    # Where a product has no row, the 'Default' one counts: one row at most, as products are unique.
    default = F.broadcast(data_products.filter("data_product = 'Default'").select(F.col("data_product").alias("_d_prod"), F.col("poc").alias("_d_poc")))
    joined = (
        per_product.join(owners, per_product["data_product"] == owners["_o_prod"], "left")
        .withColumn("_fallback", F.when(F.col("_o_prod").isNull(), F.lit("Default")))
        .join(default, F.col("_fallback") == default["_d_prod"], "left")
    )
    owner = F.when(F.col("_o_prod").isNotNull(), F.col("_o_poc")).otherwise(F.col("_d_poc"))
    return joined.select(
        "data_product",
        F.nullif(owner, F.lit("")).alias("owner"),
        F.col("runs").cast("bigint").alias("runs"),
        F.col("failures").cast("bigint").alias("failures"),
        F.col("failed_jobs").cast("bigint").alias("failed_jobs"),
        (F.col("failures") / F.col("runs")).cast("double").alias("failure_rate"),
    )


def job_health_scorecard(job_runs: DataFrame, run_history: DataFrame, adf_jobs: DataFrame,
                         databricks_jobs: DataFrame, now: dt.datetime, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    df = run_details_all(job_runs, run_history, adf_jobs, databricks_jobs, now, policy)
    finished = ~F.coalesce(F.col("status").isin("RUNNING", "QUEUED", "InProgress"), F.lit(False))
    start = F.col("start_time_ist")
    out = df.groupBy("platform", "instance", "job_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "SUCCESS").alias("successes"),
        F.count_if(F.col("status") == "FAILURE").alias("failures"),
        F.avg(F.when(finished & F.col("duration_mins").isNotNull(), F.col("duration_mins"))).alias("avg_duration_mins"),
        F.count_if(F.col("long_running_flag") == "Y").alias("long_running"),
        F.max_by(F.col("status"), F.struct(start.isNotNull(), start, F.col("job_run_id"))).alias("last_status"),
    )
    return out.select(
        "platform", "instance", "job_id", "runs", "successes", "failures",
        (F.col("successes") / F.col("runs")).cast("double").alias("success_rate"),
        F.col("avg_duration_mins").cast("double").alias("avg_duration_mins"),
        "long_running", "last_status",
    )


def error_signature(message) -> object:
    """First line of a message, digit runs as '#', trimmed; '(none)' when blank."""
    first_line = F.regexp_extract(message, r"^([^\r\n]*)", 1)
    sig = F.trim(F.regexp_replace(first_line, r"[0-9]+", "#"))
    return F.when(F.coalesce(sig, F.lit("")) == "", F.lit("(none)")).otherwise(sig)


def error_signature_summary(failure_logs: DataFrame, run_history: DataFrame, now: dt.datetime,
                            policy: Policy = DEFAULT_POLICY) -> DataFrame:
    df = reports.failures_report(failure_logs, run_history, now, policy)
    return df.groupBy(error_signature(F.col("error_message")).alias("signature")).agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("job_id").alias("jobs"),
        F.min("failed_time_ist").alias("first_seen"),
        F.max("failed_time_ist").alias("last_seen"),
    )


# Independent SQL statement (DuckDB, tables as views, clock 2026-11-30 19:55:00, local
# date 2026-12-01): independent statements of the dashboard measures.
_RUN_DETAILS_ALL_SQL = f"""
WITH rows AS (
    SELECT job_run_id, job_id, status, start_time, end_time, modified_datetime, run_page_url, instance_name,
           TRUE AS is_live, {reports._LIVE_DURATION_SQL} AS duration_mins
    FROM job_runs
    UNION ALL
    SELECT job_run_id, job_id, status, start_time, end_time, modified_datetime, run_page_url, instance_name,
           FALSE, date_diff('minute', start_time, end_time)
    FROM run_history WHERE as_of_date >= DATE '2026-11-23'
), picked AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY job_run_id ORDER BY is_live DESC, modified_datetime DESC NULLS LAST,
            start_time DESC NULLS LAST, status DESC NULLS LAST, instance_name DESC NULLS LAST,
            job_id DESC NULLS LAST) AS rn
        FROM rows) WHERE rn = 1
), adf AS (
    SELECT data_factory AS inst, trim(pipeline_name) AS job, min(data_product) AS prod,
           min(estimated_duration) AS est FROM adf_jobs GROUP BY ALL
), dbx AS (
    SELECT workspace_id AS inst, trim(job_id) AS job, min(data_product) AS prod,
           min(estimated_duration) AS est FROM databricks_jobs GROUP BY ALL
), details AS (
    SELECT CASE WHEN a.job IS NOT NULL THEN 'ADF' WHEN d.job IS NOT NULL THEN 'Databricks' ELSE 'Unregistered' END
               AS platform,
           p.instance_name AS instance, p.job_id, p.job_run_id,
           CASE WHEN a.job IS NOT NULL THEN a.prod ELSE d.prod END AS data_product,
           CASE WHEN p.status IN ('FAILED', 'Failed') THEN 'FAILURE' ELSE p.status END AS status,
           CAST(p.start_time + INTERVAL 330 MINUTE AS DATE) AS report_date,
           p.start_time + INTERVAL 330 MINUTE AS start_time_ist, p.end_time + INTERVAL 330 MINUTE AS end_time_ist,
           p.duration_mins,
           CAST(CASE WHEN a.job IS NOT NULL THEN a.est ELSE d.est END AS INTEGER) AS estimated_duration,
           p.run_page_url
    FROM picked p
    LEFT JOIN adf a ON a.inst = p.instance_name AND a.job = p.job_id
    LEFT JOIN dbx d ON d.inst = p.instance_name AND d.job = p.job_id
), all_details AS (
    SELECT platform, instance, job_id, job_run_id, data_product, status, report_date, start_time_ist, end_time_ist,
           duration_mins, estimated_duration, {reports._FLAG_SQL} AS long_running_flag, run_page_url
    FROM details
)"""

RUN_DETAILS_SQL = _RUN_DETAILS_ALL_SQL + """
SELECT * FROM all_details WHERE report_date IN (DATE '2026-12-01', DATE '2026-11-30')"""

DAILY_TRENDS_SQL = _RUN_DETAILS_ALL_SQL + """
SELECT report_date, platform, data_product, count(*) AS runs,
       count(*) FILTER (WHERE status = 'FAILURE') AS failures,
       count(*) FILTER (WHERE long_running_flag = 'Y') AS long_running,
       CAST(count(*) FILTER (WHERE status = 'FAILURE') AS DOUBLE) / count(*) AS failure_rate
FROM all_details WHERE report_date IS NOT NULL GROUP BY report_date, platform, data_product"""

STATUS_KPIS_SQL = _RUN_DETAILS_ALL_SQL + """
, tracked AS (
    SELECT 'ADF' AS platform, trim(data_factory) AS instance, trim(pipeline_name) AS job_id, data_product
    FROM adf_jobs WHERE is_tracking = 'Y' AND job_type = 'ADF'
    UNION ALL
    SELECT 'Databricks', trim(workspace_id), trim(job_id), data_product
    FROM databricks_jobs WHERE is_tracking = 'Y' AND job_type = 'Databricks'
), jobs AS (SELECT platform, instance, job_id, min(data_product) AS data_product FROM tracked GROUP BY ALL),
idle AS (
    SELECT platform, data_product, 0 AS running, 0 AS completed, 0 AS failed, 1 AS not_started FROM jobs j
    WHERE NOT EXISTS (SELECT 1 FROM job_runs r WHERE r.job_id = j.job_id AND r.instance_name = j.instance
        AND (r.as_of_date = DATE '2026-11-30' OR (r.as_of_date = DATE '2026-11-29'
             AND hour(r.start_time) * 60 + minute(r.start_time) >= 1110)))
), runs AS (
    SELECT platform, data_product, CASE WHEN status IN ('RUNNING', 'QUEUED', 'InProgress') THEN 1 ELSE 0 END AS running,
           CASE WHEN status = 'SUCCESS' THEN 1 ELSE 0 END AS completed,
           CASE WHEN status = 'FAILURE' THEN 1 ELSE 0 END AS failed, 0 AS not_started
    FROM all_details WHERE report_date = DATE '2026-12-01'
), facts AS (SELECT * FROM runs UNION ALL BY NAME SELECT * FROM idle)
SELECT * FROM (
    SELECT CAST(GROUPING(platform, data_product) AS INTEGER) AS level, platform, data_product,
           CAST(sum(running) AS BIGINT) AS running, CAST(sum(completed) AS BIGINT) AS completed,
           CAST(sum(failed) AS BIGINT) AS failed, CAST(sum(not_started) AS BIGINT) AS not_started
    FROM facts GROUP BY CUBE (platform, data_product))
WHERE running + completed + failed + not_started > 0"""

LONG_RUNNING_PANEL_SQL = _RUN_DETAILS_ALL_SQL + """
, flagged AS (
    SELECT *, CAST((duration_mins - estimated_duration) * 100 AS DOUBLE) / estimated_duration AS overrun_pct
    FROM all_details
    WHERE long_running_flag = 'Y' AND report_date IN (DATE '2026-12-01', DATE '2026-11-30')
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY overrun_pct DESC, job_run_id ASC) AS INTEGER) AS rank, job_run_id,
           platform, job_id, data_product, status, duration_mins, estimated_duration, overrun_pct, run_page_url
    FROM flagged)
WHERE rank <= 20"""

FAILURE_RATE_BY_OWNER_SQL = _RUN_DETAILS_ALL_SQL + """
, per_product AS (
    SELECT data_product, count(*) AS runs, count(*) FILTER (WHERE status = 'FAILURE') AS failures,
           count(DISTINCT CASE WHEN status = 'FAILURE' THEN platform || chr(1) || coalesce(instance, '') || chr(1)
                 || coalesce(job_id, '') END) AS failed_jobs
    FROM all_details GROUP BY data_product
)
SELECT p.data_product,
       nullif(CASE WHEN o.data_product IS NOT NULL THEN o.poc
                   ELSE (SELECT poc FROM data_products WHERE data_product = 'Default') END, '') AS owner,
       p.runs, p.failures, p.failed_jobs, CAST(p.failures AS DOUBLE) / p.runs AS failure_rate
FROM per_product p LEFT JOIN data_products o ON o.data_product = p.data_product"""

JOB_HEALTH_SCORECARD_SQL = _RUN_DETAILS_ALL_SQL + """
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY platform, instance, job_id
                                 ORDER BY start_time_ist DESC NULLS LAST, job_run_id DESC) AS recent
    FROM all_details
)
SELECT platform, instance, job_id, count(*) AS runs,
       count(*) FILTER (WHERE status = 'SUCCESS') AS successes,
       count(*) FILTER (WHERE status = 'FAILURE') AS failures,
       CAST(count(*) FILTER (WHERE status = 'SUCCESS') AS DOUBLE) / count(*) AS success_rate,
       avg(duration_mins) FILTER (WHERE coalesce(status NOT IN ('RUNNING', 'QUEUED', 'InProgress'), TRUE)
                                  AND duration_mins IS NOT NULL) AS avg_duration_mins,
       count(*) FILTER (WHERE long_running_flag = 'Y') AS long_running,
       max(CASE WHEN recent = 1 THEN status END) AS last_status
FROM ranked GROUP BY platform, instance, job_id"""

ERROR_SIGNATURE_SUMMARY_SQL = f"""
WITH failures AS ({reports.FAILURES_REPORT_SQL}
), signed AS (
    SELECT *, trim(regexp_replace(regexp_extract(coalesce(error_message, ''), '^([^\\r\\n]*)', 1), '[0-9]+', '#', 'g'))
        AS sig FROM failures
)
SELECT CASE WHEN sig = '' THEN '(none)' ELSE sig END AS signature, count(*) AS failures,
       count(DISTINCT job_id) AS jobs, min(failed_time_ist) AS first_seen, max(failed_time_ist) AS last_seen
FROM signed GROUP BY 1"""
