"""Consistency checks of the monitoring state against itself and the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.operators.feeds import row_hash


def state_drift(job_runs: DataFrame, latest_adf: DataFrame, latest_dbx: DataFrame) -> DataFrame:
    """Logged runs whose stored status or end time disagrees with the newest observation."""
    runs = job_runs.dropDuplicates(["job_run_id"]).select("job_run_id", "status", "end_time")
    observed = latest_adf.select(
        F.lit("ADF").alias("platform"), F.col("run_id").alias("_o_run"), F.col("status").alias("observed_status"),
        F.col("end_time").alias("observed_end_time"),
    ).unionByName(latest_dbx.select(
        F.lit("Databricks").alias("platform"), F.col("run_id").alias("_o_run"), F.col("status").alias("observed_status"),
        F.col("end_time").alias("observed_end_time"),
    ))
    joined = runs.join(observed, runs["job_run_id"] == observed["_o_run"], "inner")
    differs = ~F.col("status").eqNullSafe(F.col("observed_status")) | ~F.col("end_time").eqNullSafe(
        F.col("observed_end_time")
    )
    return joined.filter(differs).select(
        "platform", "job_run_id", F.col("status").alias("stored_status"), "observed_status",
        F.col("end_time").alias("stored_end_time"), "observed_end_time",
    )


def _beyond_first(df: DataFrame, *keys: str) -> DataFrame:
    """Rows beyond the first per key (NULL keys count as one value)."""
    return df.groupBy(*keys).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("v"))


def _count_semi(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    keys = right.select(F.col(right_key).alias("_r_key")).distinct()
    return left.join(keys, left[left_key].eqNullSafe(keys["_r_key"]), "left_semi").agg(F.count(F.lit(1)).alias("v"))


def state_integrity(job_runs: DataFrame, run_history: DataFrame, failure_logs: DataFrame, incident_log: DataFrame,
                    alert_log: DataFrame, offset_minutes: int = 330) -> DataFrame:
    """Violation counts of every state check, zero included.

    All checks are aggregations or semi/anti joins on the key; each is one
    small frame and the union is evaluated as one Spark job.
    """
    known = job_runs.select(F.col("job_run_id").alias("_k")).unionByName(
        run_history.select(F.col("job_run_id").alias("_k"))
    ).distinct()
    not_failed = job_runs.filter(~F.col("status").eqNullSafe(F.lit("FAILURE")))
    checks: list[tuple[str, str, DataFrame]] = [
        ("job_runs", "duplicate_run_id", _beyond_first(job_runs, "job_run_id")),
        ("job_runs", "null_run_id", job_runs.agg(F.count_if(F.col("job_run_id").isNull()).alias("v"))),
        ("job_runs", "also_in_history", _count_semi(job_runs, run_history, "job_run_id", "job_run_id")),
        ("run_history", "exact_repeat", _beyond_first(run_history.select(row_hash(run_history).alias("_h")), "_h")),
        ("failure_logs", "repeat_run_id", _beyond_first(failure_logs, "job_run_id")),
        ("failure_logs", "orphan", failure_logs.join(known, failure_logs["job_run_id"].eqNullSafe(known["_k"]),
                                                     "left_anti").agg(F.count(F.lit(1)).alias("v"))),
        ("failure_logs", "healed_or_not_failed", _count_semi(failure_logs, not_failed, "job_run_id", "job_run_id")),
        ("incident_log", "second_same_day", _beyond_first(
            incident_log.withColumn("_day", F.to_date(F.timestamp_add("MINUTE", F.lit(offset_minutes), F.col("created_dt")))),
            "instance", "pipeline", "_day")),
        ("alert_log", "repeat_run_id", _beyond_first(alert_log, "run_id")),
    ]
    frames = [df.select(F.lit(t).alias("table_name"), F.lit(c).alias("check"), F.col("v").cast("bigint").alias("violations"))
              for t, c, df in checks]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Independent SQL statement (DuckDB, tables as views): the integrity checks stated directly.
STATE_INTEGRITY_REPORT_SQL = """
SELECT 'job_runs' AS table_name, 'duplicate_run_id' AS "check",
       (SELECT count(*) - count(DISTINCT coalesce(job_run_id, chr(0))) FROM job_runs) AS violations
UNION ALL SELECT 'job_runs', 'null_run_id', (SELECT count(*) FROM job_runs WHERE job_run_id IS NULL)
UNION ALL SELECT 'job_runs', 'also_in_history',
       (SELECT count(*) FROM job_runs j WHERE EXISTS (
            SELECT 1 FROM run_history h WHERE h.job_run_id IS NOT DISTINCT FROM j.job_run_id))
UNION ALL SELECT 'run_history', 'exact_repeat',
       (SELECT count(*) FROM run_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM run_history))
UNION ALL SELECT 'failure_logs', 'repeat_run_id',
       (SELECT count(*) - count(DISTINCT coalesce(job_run_id, chr(0))) FROM failure_logs)
UNION ALL SELECT 'failure_logs', 'orphan',
       (SELECT count(*) FROM failure_logs f WHERE NOT EXISTS (
            SELECT 1 FROM job_runs j WHERE j.job_run_id IS NOT DISTINCT FROM f.job_run_id)
        AND NOT EXISTS (SELECT 1 FROM run_history h WHERE h.job_run_id IS NOT DISTINCT FROM f.job_run_id))
UNION ALL SELECT 'failure_logs', 'healed_or_not_failed',
       (SELECT count(*) FROM failure_logs f WHERE EXISTS (
            SELECT 1 FROM job_runs j WHERE j.job_run_id IS NOT DISTINCT FROM f.job_run_id
            AND j.status IS DISTINCT FROM 'FAILURE'))
UNION ALL SELECT 'incident_log', 'second_same_day',
       (SELECT count(*) FROM incident_log) - (SELECT count(*) FROM (
            SELECT DISTINCT instance, pipeline, CAST(created_dt + INTERVAL 330 MINUTE AS DATE) FROM incident_log))
UNION ALL SELECT 'alert_log', 'repeat_run_id',
       (SELECT count(*) - count(DISTINCT coalesce(run_id, chr(0))) FROM alert_log)"""


def _as_of_now(sql: str, table: str) -> str:
    return sql.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE observed_at <= TIMESTAMP '2026-11-30 19:55:00')")


def _state_drift_sql() -> str:
    from runwatch.operators import feeds

    adf = _as_of_now(feeds.LATEST_ADF_OBSERVATION_SQL, "adf_runs")
    dbx = _as_of_now(feeds.LATEST_DATABRICKS_OBSERVATION_SQL, "databricks_runs")
    return f"""
WITH adf AS ({adf}
), dbx AS ({dbx}
), observed AS (
    SELECT 'ADF' AS platform, run_id, status, end_time FROM adf
    UNION ALL SELECT 'Databricks', run_id, status, end_time FROM dbx
), runs AS (SELECT DISTINCT ON (job_run_id) job_run_id, status, end_time FROM job_runs)
SELECT o.platform, r.job_run_id, r.status AS stored_status, o.status AS observed_status,
       r.end_time AS stored_end_time, o.end_time AS observed_end_time
FROM runs r JOIN observed o ON o.run_id = r.job_run_id
WHERE r.status IS DISTINCT FROM o.status OR r.end_time IS DISTINCT FROM o.end_time"""


STATE_DRIFT_SQL = _state_drift_sql()
