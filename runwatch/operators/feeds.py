"""Run feeds: landed upstream responses normalised to one run-feed shape.

Both orchestrators' observations become rows of the common run feed::

    platform, instance, job_id, run_id, raw_status, status, start_time,
    end_time, last_updated, observed_at, error_code, error_message,
    parameters, run_url

Reductions to the newest observation per run are hash aggregations with
``max_by`` on an explicit ranking struct, so they combine map-side and never
need a window over a whole job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.functions import errors, params, statuses, times
from runwatch.sources.tables import ts_lit

FEED_COLUMNS = [
    "platform", "instance", "job_id", "run_id", "raw_status", "status", "start_time", "end_time",
    "last_updated", "observed_at", "error_code", "error_message", "parameters", "run_url",
]

ADF_PORTAL = "https://adf.azure.com/monitoring/pipelineruns/"


# ---------------------------------------------------------------------------
# ADF
# ---------------------------------------------------------------------------

def adf_url_parts(adf_jobs: DataFrame) -> DataFrame:
    """One (subscription, resource group) per (factory, trimmed pipeline).

    Among several registrations the smallest pair in code-point order wins,
    NULLs last.  The result is bounded by the registry size.
    """
    sub, rg = F.col("subscription_id"), F.col("resource_group")
    return (
        adf_jobs.groupBy(F.col("data_factory").alias("url_factory"), F.trim("pipeline_name").alias("url_pipeline"))
        .agg(
            F.min_by(F.struct(sub.alias("sub"), rg.alias("rg")), F.struct(sub.isNull(), sub, rg.isNull(), rg)).alias("parts")
        )
    )


def adf_run_url(run_id: Column, factory: Column, parts: Column) -> Column:
    sub, rg = parts["sub"], parts["rg"]
    return F.when(
        sub.isNotNull() & rg.isNotNull(),
        F.concat(
            F.lit(ADF_PORTAL), run_id, F.lit("?factory=/subscriptions/"), sub,
            F.lit("/resourceGroups/"), rg, F.lit("/providers/Microsoft.DataFactory/factories/"), factory,
        ),
    )


def with_adf_run_urls(df: DataFrame, adf_jobs: DataFrame, factory: str, pipeline: str, run_id: str,
                      out: str = "run_url") -> DataFrame:
    parts = adf_url_parts(adf_jobs)
    joined = df.join(
        parts,
        (F.col(factory) == parts["url_factory"]) & (F.col(pipeline) == parts["url_pipeline"]),
        "left",
    )
    return joined.withColumn(out, adf_run_url(F.col(run_id), F.col(factory), F.col("parts"))).drop(
        "url_factory", "url_pipeline", "parts"
    )


def normalize_adf(raw: DataFrame, adf_jobs: DataFrame) -> DataFrame:
    """Run-feed rows of raw ADF observations (one per input row)."""
    return with_adf_run_urls(_adf_fields(raw), adf_jobs, "instance", "job_id", "run_id").select(*FEED_COLUMNS)


def ingest_adf(raw: DataFrame, adf_jobs: DataFrame) -> DataFrame:
    """Every landed ADF row once, normalised; see :func:`usable` and :func:`rejected`.

    Rows without a usable last_updated get a ``reason`` and keep their ``record`` as landed.
    """
    updated = F.col("last_updated")
    reason = F.when(updated.isNull(), F.lit("last_updated is NULL")).when(
        times.iso_time(updated).isNull(), F.lit("last_updated is not an ISO-8601 time"))
    rows = _adf_fields(raw, *_as_landed(raw, reason)).distinct()
    return with_adf_run_urls(rows, adf_jobs, "instance", "job_id", "run_id").select(*FEED_COLUMNS, "reason", "record")


def _as_landed(raw: DataFrame, reason: Column) -> list[Column]:
    """What tells a landed row from others once it is normalised, and why and how it is rejected.

    Repeats are dropped after normalising: that leaves less to shuffle than whole landed rows.
    """
    record = F.when(reason.isNotNull(), F.to_json(F.struct(*raw.columns)))
    return [reason.alias("reason"), record.alias("record"), row_hash(raw).alias("_row")]


def usable(ingested: DataFrame) -> DataFrame:
    """The normalised run feed among ingested rows."""
    return ingested.filter("reason is null").select(*FEED_COLUMNS)


def rejected(ingested: DataFrame) -> DataFrame:
    """The quarantine among ingested rows: what could not be used, and why."""
    return ingested.filter("reason is not null").select("platform", "run_id", "observed_at", "reason", "record")


def _adf_fields(raw: DataFrame, *more: Column) -> DataFrame:
    """Normalised ADF fields of every row, without the registry lookup, and ``more`` columns."""
    return raw.select(
        F.lit("ADF").alias("platform"),
        F.col("data_factory").alias("instance"),
        F.col("pipeline_name").alias("job_id"),
        "run_id",
        F.col("status").alias("raw_status"),
        statuses.adf_status(F.col("status")).alias("status"),
        times.iso_time(F.col("run_start")).alias("start_time"),
        times.iso_time(F.col("run_end")).alias("end_time"),
        times.iso_time(F.col("last_updated")).alias("last_updated"),
        "observed_at",
        F.lit("").alias("error_code"),
        errors.adf_error(F.col("status"), F.col("message")).alias("error_message"),
        params.adf_parameters_json(F.col("parameters")).alias("parameters"),
        *more,
    )


def of_runs(raw: DataFrame, run_ids: DataFrame) -> DataFrame:
    """Observations of the runs that the one column of ``run_ids`` names."""
    wanted = run_ids.select(F.col(run_ids.columns[0]).cast("string").alias("_w_run")).distinct()
    return raw.join(wanted, raw["run_id"].cast("string").eqNullSafe(wanted["_w_run"]), "left_semi")


def runs_of_jobs(raw: DataFrame, jobs: DataFrame, instance: str, job: str) -> DataFrame:
    """Ids of the runs that were ever seen under one of ``jobs`` (instance, job_id).

    With all observations of these runs (:func:`of_runs`), the newest one of each
    stays the same as in the whole feed even if a run changed its job.
    """
    wanted = jobs.select(F.col("instance").alias("_w_inst"), F.col("job_id").alias("_w_job")).distinct()
    seen = raw.join(
        wanted, (raw[instance] == wanted["_w_inst"]) & (raw[job].cast("string") == wanted["_w_job"]), "left_semi")
    return seen.select("run_id").distinct()


def started_since(raw: DataFrame, jobs: DataFrame, instance: str, job: str, start: Column) -> DataFrame:
    """Ids of the runs seen under one of ``jobs`` (instance, job_id, since) with a ``start`` not before its ``since``."""
    wanted = jobs.select(F.col("instance").alias("_w_inst"), F.col("job_id").alias("_w_job"), F.col("since").alias("_since"))
    seen = raw.join(wanted, (raw[instance] == wanted["_w_inst"]) & (raw[job].cast("string") == wanted["_w_job"]))
    return seen.filter(start >= F.col("_since")).select("run_id").distinct()


def updated_since(raw: DataFrame, since: dt.datetime) -> DataFrame:
    """ADF observations updated at ``since`` or later: the newest one of every run updated since is among them."""
    return raw.filter(times.iso_time(F.col("last_updated")) >= ts_lit(since))


def latest_adf(raw: DataFrame, adf_jobs: DataFrame) -> DataFrame:
    """Newest observation of every ADF run, normalised.

    Rank: greatest parsed last_updated (NULL lowest), then observed_at, then
    the raw status text.  A late-landed older state never wins.  Rows are
    normalised before the reduction, so only compact fields are shuffled
    (failure texts survive only on failed observations).
    """
    rows = _adf_fields(raw)
    lu = F.col("last_updated")
    values = [c for c in rows.columns if c != "run_id"]
    picked = rows.groupBy("run_id").agg(
        F.max_by(F.struct(*values), F.struct(lu.isNotNull(), lu, F.col("observed_at"), F.col("raw_status"))).alias("r")
    ).select("run_id", "r.*")
    return with_adf_run_urls(picked, adf_jobs, "instance", "job_id", "run_id").select(*FEED_COLUMNS)


def merge_latest_adf(previous: DataFrame, raw: DataFrame, adf_jobs: DataFrame) -> DataFrame:
    """``latest_adf`` of (the rows behind ``previous``) plus ``raw``.

    The newest observation is a maximum over a rank, so it can be maintained
    incrementally: only the new rows are normalised, and the reduction runs
    over one row per known run plus the new rows.
    """
    rows = previous.select(*[c for c in FEED_COLUMNS if c != "run_url"]).unionByName(_adf_fields(raw))
    lu = F.col("last_updated")
    values = [c for c in rows.columns if c != "run_id"]
    picked = rows.groupBy("run_id").agg(
        F.max_by(F.struct(*values), F.struct(lu.isNotNull(), lu, F.col("observed_at"), F.col("raw_status"))).alias("r")
    ).select("run_id", "r.*")
    return with_adf_run_urls(picked, adf_jobs, "instance", "job_id", "run_id").select(*FEED_COLUMNS)


# ---------------------------------------------------------------------------
# Databricks
# ---------------------------------------------------------------------------

def with_databricks_state(raw: DataFrame) -> DataFrame:
    obj = statuses.status_object(F.col("status"), F.col("state"))
    return raw.withColumn("_obj", obj).withColumn("_outcome", statuses.databricks_outcome(F.col("_obj")))


def _databricks_fields(raw: DataFrame, *more: Column) -> DataFrame:
    """Normalised Databricks fields of every row, parameters still raw text, and ``more`` columns."""
    return with_databricks_state(raw).select(
        F.lit("Databricks").alias("platform"),
        F.col("workspace_id").alias("instance"),
        F.col("job_id").cast("string").alias("job_id"),
        F.col("run_id").cast("string").alias("run_id"),
        F.col("_outcome").alias("raw_status"),
        statuses.databricks_status(F.col("_outcome")).alias("status"),
        times.epoch_time(F.col("start_time")).alias("start_time"),
        times.epoch_time(F.col("end_time")).alias("end_time"),
        F.lit(None).cast("timestamp_ntz").alias("last_updated"),
        "observed_at",
        errors.databricks_error_code(F.col("_obj"), F.col("_outcome")).alias("error_code"),
        errors.databricks_error(F.col("_obj"), F.col("tasks")).alias("error_message"),
        "job_parameters",
        F.col("run_page_url").alias("run_url"),
        "run_name",
        *more,
    )


def _finish_databricks(df: DataFrame, *more: str) -> DataFrame:
    return params.with_databricks_parameters_json(df, "job_parameters", "parameters").select(*FEED_COLUMNS, *more)


def normalize_databricks(raw: DataFrame, keep_run_name: bool = False) -> DataFrame:
    """Run-feed rows of raw Databricks observations with a job id."""
    return _finish_databricks(_databricks_fields(raw.filter("job_id is not null")), *["run_name"] * keep_run_name)


def ingest_databricks(raw: DataFrame) -> DataFrame:
    """Every landed Databricks row once, normalised; rows without a job id get a ``reason`` and keep their ``record``."""
    reason = F.when(F.col("job_id").isNull(), F.lit("job_id is NULL"))
    return _finish_databricks(_databricks_fields(raw, *_as_landed(raw, reason)).distinct(), "reason", "record")


def latest_databricks(raw: DataFrame) -> DataFrame:
    """Newest known state of every Databricks run (rows with a job id).

    Ended observations (end_time > 0) rank above all others, then the latest
    landing; so a late-landed running state never replaces an ended one.
    Documents are reduced to compact fields before the shuffle (task arrays
    and state objects never move); parameter JSON is parsed for the winning
    observation only.
    """
    rows = _databricks_fields(raw.filter("job_id is not null"))
    values = [c for c in rows.columns if c != "run_id"]
    picked = rows.groupBy("run_id").agg(
        F.max_by(F.struct(*values), F.struct(F.col("end_time").isNotNull(), F.col("observed_at"))).alias("r")
    )
    return _finish_databricks(picked.select("run_id", "r.*"), "run_name")


def merge_latest_databricks(previous: DataFrame, raw: DataFrame) -> DataFrame:
    """``latest_databricks`` of (the rows behind ``previous``) plus ``raw``."""
    new = normalize_databricks(raw, keep_run_name=True)
    rows = previous.select(*FEED_COLUMNS, "run_name").unionByName(new)
    values = [c for c in rows.columns if c != "run_id"]
    picked = rows.groupBy("run_id").agg(
        F.max_by(F.struct(*values), F.struct(F.col("end_time").isNotNull(), F.col("observed_at"))).alias("r")
    )
    return picked.select("run_id", "r.*").select(*FEED_COLUMNS, "run_name")


# ---------------------------------------------------------------------------
# Feed quality
# ---------------------------------------------------------------------------

def row_hash(df: DataFrame) -> Column:
    """SHA-256 of a whole row in canonical form (map entries in key order).

    Grouping on it finds exact repeats while shuffling 32-byte keys instead
    of whole rows with their long failure texts.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() == "map":
            c = F.array_sort(F.map_entries(c))
        cols.append(c.alias(field.name))
    return F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}), 256)


def feed_quality(adf_runs: DataFrame, databricks_runs: DataFrame) -> DataFrame:
    """Defect counts of both raw feeds, with their share of the feed's rows.

    Per-row defects are flags summed in one aggregation; repeats are the
    rows minus the distinct row hashes, so only hashes are shuffled.
    """
    start = times.iso_time(F.col("run_start"))
    lu = times.iso_time(F.col("last_updated"))

    def flag(cond) -> Column:
        return F.sum(F.coalesce(cond, F.lit(False)).cast("bigint"))

    adf_defects = adf_runs.withColumn("_h", row_hash(adf_runs)).agg(
        F.count(F.lit(1)).alias("total"),
        (F.count(F.lit(1)) - F.count_distinct("_h")).alias("repeat"),
        flag(F.col("run_start").isNotNull() & start.isNull()).alias("bad_start"),
        flag(lu.isNull()).alias("bad_last_updated"),
        flag(F.col("observed_at") > F.timestamp_add("MINUTE", F.lit(60), lu)).alias("late"),
        flag(F.col("parameters").isNull()).alias("null_parameters"),
    )
    dbx = with_databricks_state(databricks_runs.withColumn("_h", row_hash(databricks_runs)))
    dbx_defects = dbx.agg(
        F.count(F.lit(1)).alias("total"),
        (F.count(F.lit(1)) - F.count_distinct("_h")).alias("repeat"),
        flag(F.col("job_id").isNull()).alias("null_job_id"),
        flag(F.coalesce(F.col("_obj")["life_cycle_state"], F.lit("")) == "").alias("no_state"),
        flag(F.coalesce(F.col("start_time"), F.lit(0)) <= 0).alias("bad_start"),
        flag(F.col("job_parameters").isNotNull() & F.try_parse_json(F.col("job_parameters")).isNull()
             & F.from_json(F.col("job_parameters"), "map<string,string>").isNull())
        .alias("bad_parameters"),
    )

    def unpivot(df: DataFrame, feed: str, names: list[str]) -> DataFrame:
        stacked = df.select(
            F.col("total"),
            F.explode(F.array(*[F.struct(F.lit(x).alias("defect"), F.col(x).alias("rows")) for x in names])).alias("d"),
        )
        return stacked.select(
            F.lit(feed).alias("feed"),
            F.col("d.defect").alias("defect"),
            F.col("d.rows").cast("bigint").alias("rows"),
            (F.col("d.rows") / F.col("total")).cast("double").alias("share"),
        ).filter(F.col("rows") > 0)

    return unpivot(adf_defects, "adf_runs", ["repeat", "bad_start", "bad_last_updated", "late", "null_parameters"]).unionByName(
        unpivot(dbx_defects, "databricks_runs", ["repeat", "null_job_id", "no_state", "bad_start", "bad_parameters"])
    )


# Independent SQL statement (DuckDB, tables as views): independent statements of the
# feed queries, used by the tests.
_ISO = times.iso_time_sql

ADF_STATUS_MAP_SQL = """
SELECT DISTINCT status AS raw_status,
       CASE status WHEN 'Succeeded' THEN 'SUCCESS' WHEN 'Failed' THEN 'FAILURE'
                   WHEN 'InProgress' THEN 'RUNNING' WHEN 'In progress' THEN 'RUNNING' ELSE upper(status) END AS status
FROM adf_runs"""

ISO_TIME_PARSE_SQL = f"""
WITH texts AS (
    SELECT run_start AS text FROM adf_runs UNION SELECT run_end FROM adf_runs UNION SELECT last_updated FROM adf_runs
)
SELECT text, {_ISO('text')} AS parsed FROM texts WHERE text IS NOT NULL"""

ADF_ERROR_MESSAGE_SQL = """
SELECT DISTINCT run_id,
       CASE WHEN message IS NULL THEN 'Error message not provided by ADF.' WHEN message = '' THEN NULL
            ELSE message END AS error_message
FROM adf_runs WHERE status = 'Failed'"""

ADF_RUN_URL_SQL = """
WITH runs AS (SELECT DISTINCT data_factory AS instance, pipeline_name AS job_id, run_id FROM adf_runs),
parts AS (
    SELECT data_factory, trim(pipeline_name) AS pipeline, subscription_id, resource_group,
           row_number() OVER (PARTITION BY data_factory, trim(pipeline_name)
                              ORDER BY subscription_id ASC NULLS LAST, resource_group ASC NULLS LAST) AS rn
    FROM adf_jobs
)
SELECT r.instance, r.job_id, r.run_id,
       'https://adf.azure.com/monitoring/pipelineruns/' || r.run_id || '?factory=/subscriptions/' || p.subscription_id
       || '/resourceGroups/' || p.resource_group || '/providers/Microsoft.DataFactory/factories/' || r.instance AS run_url
FROM runs r LEFT JOIN parts p ON p.data_factory = r.instance AND p.pipeline = r.job_id AND p.rn = 1"""

MASK_PARAMETERS_SQL = """
WITH entries AS (
    SELECT DISTINCT run_id, unnest(map_keys(parameters)) AS param_key, unnest(map_values(parameters)) AS value
    FROM adf_runs WHERE parameters IS NOT NULL
)
SELECT run_id, param_key,
       CASE WHEN regexp_matches(lower(param_key), 'password|secret|token|api_key|apikey|auth|credential')
            THEN '***MASKED***' ELSE value END AS param_value
FROM entries"""

EPOCH_TIME_PARSE_SQL = f"""
WITH v AS (SELECT start_time AS epoch_ms FROM databricks_runs UNION SELECT end_time FROM databricks_runs)
SELECT epoch_ms, {times.epoch_time_sql('epoch_ms')} AS parsed
FROM v WHERE epoch_ms IS NOT NULL"""

LATEST_ADF_OBSERVATION_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_id ORDER BY {_ISO('last_updated')} DESC NULLS LAST, observed_at DESC, status DESC) AS rn
    FROM adf_runs
)
SELECT run_id, data_factory AS instance, pipeline_name AS job_id,
       CASE status WHEN 'Succeeded' THEN 'SUCCESS' WHEN 'Failed' THEN 'FAILURE'
                   WHEN 'InProgress' THEN 'RUNNING' WHEN 'In progress' THEN 'RUNNING' ELSE upper(status) END AS status,
       {_ISO('run_start')} AS start_time, {_ISO('run_end')} AS end_time, {_ISO('last_updated')} AS last_updated,
       observed_at,
       CASE WHEN status = 'Failed' THEN
           CASE WHEN message IS NULL THEN 'Error message not provided by ADF.' WHEN message = '' THEN NULL
                ELSE message END END AS error_message
FROM ranked WHERE rn = 1"""

_OBJ_SQL = """CASE WHEN status IS NOT NULL AND coalesce(status.life_cycle_state, '') <> '' THEN status
         WHEN state IS NOT NULL THEN state WHEN status IS NOT NULL THEN status END"""
_SOURCE_SQL = """CASE WHEN status IS NOT NULL AND coalesce(status.life_cycle_state, '') <> '' THEN 'status'
         WHEN state IS NOT NULL THEN 'state' WHEN status IS NOT NULL THEN 'status' ELSE 'none' END"""
_OUTCOME_SQL = """CASE WHEN obj.life_cycle_state IN ('RUNNING', 'PENDING', 'QUEUED', 'TERMINATING', 'SKIPPED')
              THEN obj.life_cycle_state
         WHEN obj.life_cycle_state = 'TERMINATED' THEN coalesce(obj.result_state, 'UNKNOWN')
         WHEN obj.life_cycle_state = 'INTERNAL_ERROR' THEN 'FAILED' ELSE 'UNKNOWN' END"""
_TASKS_SQL = """(SELECT CASE WHEN len(entries) > 0 THEN array_to_string(list_slice(entries, 1, 3), '; ') END
     FROM (SELECT list_transform(
                list_filter(
                    list_transform(tasks, lambda t: {'k': coalesce(t.task_key, 'unknown_task'),
                        'o': CASE WHEN t.status IS NOT NULL AND coalesce(t.status.life_cycle_state, '') <> '' THEN t.status
                                  WHEN t.state IS NOT NULL THEN t.state WHEN t.status IS NOT NULL THEN t.status END}),
                    lambda e: e.o.result_state IN ('FAILED', 'TIMEDOUT')
                        AND coalesce(nullif(e.o.state_message, ''), nullif(e.o.termination_details.message, '')) IS NOT NULL),
                lambda e: e.k || ': ' || coalesce(nullif(e.o.state_message, ''), nullif(e.o.termination_details.message, '')))
            AS entries))"""

_DBX_ROWS_SQL = f"""
WITH docs AS (SELECT DISTINCT * FROM databricks_runs),
chosen AS (SELECT *, {_OBJ_SQL} AS obj, {_SOURCE_SQL} AS source FROM docs),
outcomes AS (SELECT *, {_OUTCOME_SQL} AS outcome FROM chosen)"""

DATABRICKS_STATUS_OBJECT_SQL = _DBX_ROWS_SQL + """
SELECT run_id, observed_at, source, obj.life_cycle_state AS life_cycle_state, obj.result_state AS result_state,
       obj.state_message AS state_message, obj.termination_details.code AS term_code,
       obj.termination_details.message AS term_message
FROM outcomes"""

DATABRICKS_OUTCOME_SQL = _DBX_ROWS_SQL + "\nSELECT run_id, observed_at, outcome FROM outcomes"

DATABRICKS_STATUS_MAP_SQL = _DBX_ROWS_SQL + """
SELECT DISTINCT outcome,
       CASE WHEN outcome IN ('FAILED', 'TIMEDOUT', 'INTERNAL_ERROR') THEN 'FAILURE' WHEN outcome = 'PENDING' THEN 'QUEUED'
            WHEN outcome = 'TERMINATING' THEN 'RUNNING' ELSE upper(outcome) END AS status
FROM outcomes"""

RUN_ERROR_CODE_SQL = _DBX_ROWS_SQL + """
SELECT run_id, observed_at,
       CASE WHEN outcome IN ('FAILED', 'TIMEDOUT') THEN coalesce(obj.termination_details.code, '') ELSE '' END AS error_code
FROM outcomes"""

TASK_ERROR_SUMMARY_SQL = _DBX_ROWS_SQL + f"""
SELECT run_id, observed_at, summary FROM (SELECT run_id, observed_at, {_TASKS_SQL} AS summary FROM outcomes)
WHERE summary IS NOT NULL"""

DATABRICKS_ERROR_MESSAGE_SQL = _DBX_ROWS_SQL + f"""
SELECT run_id, observed_at,
       coalesce(nullif(obj.state_message, ''), nullif(obj.termination_details.message, ''), {_TASKS_SQL},
                'No failure message available') AS error_message
FROM outcomes
WHERE obj.result_state IN ('FAILED', 'TIMEDOUT') OR obj.life_cycle_state = 'INTERNAL_ERROR'"""

LATEST_DATABRICKS_OBSERVATION_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY coalesce(end_time > 0, FALSE) DESC NULLS LAST, observed_at DESC) AS rn
    FROM databricks_runs WHERE job_id IS NOT NULL
), chosen AS (SELECT *, {_OBJ_SQL} AS obj FROM ranked WHERE rn = 1),
outcomes AS (SELECT *, {_OUTCOME_SQL} AS outcome FROM chosen)
SELECT CAST(run_id AS VARCHAR) AS run_id, CAST(job_id AS VARCHAR) AS job_id, workspace_id AS instance,
       CASE WHEN outcome IN ('FAILED', 'TIMEDOUT', 'INTERNAL_ERROR') THEN 'FAILURE' WHEN outcome = 'PENDING' THEN 'QUEUED'
            WHEN outcome = 'TERMINATING' THEN 'RUNNING' ELSE upper(outcome) END AS status,
       {times.epoch_time_sql('start_time')} AS start_time, {times.epoch_time_sql('end_time')} AS end_time,
       CASE WHEN outcome IN ('FAILED', 'TIMEDOUT') THEN coalesce(obj.termination_details.code, '') ELSE '' END AS error_code,
       CASE WHEN obj.result_state IN ('FAILED', 'TIMEDOUT') OR obj.life_cycle_state = 'INTERNAL_ERROR' THEN
           coalesce(nullif(obj.state_message, ''), nullif(obj.termination_details.message, ''), {_TASKS_SQL},
                    'No failure message available') END AS error_message,
       run_page_url AS run_url, observed_at
FROM outcomes"""

FEED_QUALITY_REPORT_SQL = f"""
WITH a AS (SELECT *, {_ISO('run_start')} AS s, {_ISO('last_updated')} AS lu FROM adf_runs),
adf AS (
    SELECT 'repeat' AS defect, (SELECT count(*) FROM adf_runs)
        - (SELECT count(*) FROM (SELECT DISTINCT * FROM adf_runs)) AS rows
    UNION ALL SELECT 'bad_start', count(*) FILTER (WHERE run_start IS NOT NULL AND s IS NULL) FROM a
    UNION ALL SELECT 'bad_last_updated', count(*) FILTER (WHERE lu IS NULL) FROM a
    UNION ALL SELECT 'late', count(*) FILTER (WHERE observed_at > lu + INTERVAL 60 MINUTE) FROM a
    UNION ALL SELECT 'null_parameters', count(*) FILTER (WHERE parameters IS NULL) FROM a
), d AS (SELECT *, {_OBJ_SQL} AS obj FROM databricks_runs),
dbx AS (
    SELECT 'repeat' AS defect, (SELECT count(*) FROM databricks_runs)
        - (SELECT count(*) FROM (SELECT DISTINCT * FROM databricks_runs)) AS rows
    UNION ALL SELECT 'null_job_id', count(*) FILTER (WHERE job_id IS NULL) FROM d
    UNION ALL SELECT 'no_state', count(*) FILTER (WHERE coalesce(obj.life_cycle_state, '') = '') FROM d
    UNION ALL SELECT 'bad_start', count(*) FILTER (WHERE coalesce(start_time, 0) <= 0) FROM d
    UNION ALL SELECT 'bad_parameters', count(*) FILTER (WHERE job_parameters IS NOT NULL
        AND NOT coalesce(json_valid(job_parameters), FALSE)) FROM d
)
SELECT 'adf_runs' AS feed, defect, CAST(rows AS BIGINT) AS rows,
       CAST(rows AS DOUBLE) / (SELECT count(*) FROM adf_runs) AS share FROM adf WHERE rows > 0
UNION ALL
SELECT 'databricks_runs', defect, CAST(rows AS BIGINT),
       CAST(rows AS DOUBLE) / (SELECT count(*) FROM databricks_runs) FROM dbx WHERE rows > 0"""

_MASKED_JSON_SQL = """CASE WHEN parameters IS NULL OR cardinality(parameters) = 0 THEN '{}' ELSE
    CAST(to_json(map_from_entries(list_sort(list_transform(map_entries(parameters), lambda e: {'key': e.key,
        'value': CASE WHEN regexp_matches(lower(e.key), 'password|secret|token|api_key|apikey|auth|credential')
                      THEN '***MASKED***' ELSE e.value END})))) AS VARCHAR) END"""

PARAMETERS_JSON_SQL = f"""
SELECT run_id, {_MASKED_JSON_SQL} AS parameters
FROM (SELECT DISTINCT ON (run_id, list_sort(map_entries(parameters))) run_id, parameters FROM adf_runs)"""

def _adf_rows_sql(source: str, where: str = "TRUE") -> str:
    """Normalised ADF rows of ``source`` (a relation with the adf_runs columns), in SQL."""
    return f"""
WITH rows AS ({source}),
parts AS (
    SELECT data_factory, trim(pipeline_name) AS pipeline, subscription_id, resource_group,
           row_number() OVER (PARTITION BY data_factory, trim(pipeline_name)
                              ORDER BY subscription_id ASC NULLS LAST, resource_group ASC NULLS LAST) AS rn
    FROM adf_jobs
)
SELECT 'ADF' AS platform, r.data_factory AS instance, r.pipeline_name AS job_id, r.run_id, r.status AS raw_status,
       CASE r.status WHEN 'Succeeded' THEN 'SUCCESS' WHEN 'Failed' THEN 'FAILURE'
                     WHEN 'InProgress' THEN 'RUNNING' WHEN 'In progress' THEN 'RUNNING' ELSE upper(r.status) END AS status,
       {_ISO('r.run_start')} AS start_time, {_ISO('r.run_end')} AS end_time, {_ISO('r.last_updated')} AS last_updated,
       r.observed_at, '' AS error_code,
       CASE WHEN r.status = 'Failed' THEN
           CASE WHEN r.message IS NULL THEN 'Error message not provided by ADF.' WHEN r.message = '' THEN NULL
                ELSE r.message END END AS error_message,
       {_MASKED_JSON_SQL.replace('parameters', 'r.parameters')} AS parameters,
       'https://adf.azure.com/monitoring/pipelineruns/' || r.run_id || '?factory=/subscriptions/' || p.subscription_id
       || '/resourceGroups/' || p.resource_group || '/providers/Microsoft.DataFactory/factories/' || r.data_factory
           AS run_url
FROM rows r LEFT JOIN parts p ON p.data_factory = r.data_factory AND p.pipeline = r.pipeline_name AND p.rn = 1
WHERE {where}"""


INGEST_ADF_RUNS_SQL = _adf_rows_sql("SELECT DISTINCT * FROM adf_runs", f"{_ISO('r.last_updated')} IS NOT NULL")
