"""Job registries: tracking, canonical job list, schedule slots and audits.

Registries are user-maintained and small next to the run feeds, but they are
never assumed unique: a job may be registered twice, exactly or with another
schedule, and every operator here keeps such repeats visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.functions import schedule

REGISTRY_KEYS = {
    "ADF": ("data_factory", "pipeline_name", "adf_jobs"),
    "Databricks": ("workspace_id", "job_id", "databricks_jobs"),
}


def tracked_rows(registry: DataFrame, platform: str) -> DataFrame:
    """Registry rows monitored on their platform (flag and type exactly 'Y' and the platform)."""
    return registry.filter((F.col("is_tracking") == "Y") & (F.col("job_type") == platform))


def canonical(registry: DataFrame, platform: str) -> DataFrame:
    """Registry rows as (platform, instance, job_id, ...) with trimmed ids."""
    instance, job, _ = REGISTRY_KEYS[platform]
    return registry.select(
        F.lit(platform).alias("platform"),
        F.trim(F.col(instance)).alias("instance"),
        F.trim(F.col(job)).alias("job_id"),
        "data_product",
        "schedule",
    )


def tracked_jobs(adf_jobs: DataFrame, databricks_jobs: DataFrame) -> DataFrame:
    return canonical(tracked_rows(adf_jobs, "ADF"), "ADF").unionByName(
        canonical(tracked_rows(databricks_jobs, "Databricks"), "Databricks")
    )


def slot_tokens(registry: DataFrame) -> DataFrame:
    """One row per schedule token of each registry row, all registry columns kept.

    ``position`` counts from 1, ``slot`` is the token trimmed of blanks,
    ``slot_ms`` its time of day (NULL when invalid) and ``hm_form`` whether
    it is written H:M.
    """
    exploded = registry.select("*", F.posexplode(schedule.tokens(F.col("schedule"))).alias("_pos", "_token"))
    return (
        exploded.withColumn("position", (F.col("_pos") + 1).cast("int"))
        .withColumn("slot", F.trim(F.col("_token")))
        .withColumn("slot_ms", schedule.slot_ms(F.col("slot")))
        .withColumn("hm_form", schedule.hm_form(F.col("slot"), F.col("slot_ms")))
        .drop("_pos", "_token")
    )


def schedule_slots(adf_jobs: DataFrame, databricks_jobs: DataFrame) -> DataFrame:
    cols = ["platform", "instance", "job_id", "position", "slot", "slot_ms", "hm_form"]
    parts = []
    for platform, registry in (("ADF", adf_jobs), ("Databricks", databricks_jobs)):
        instance, job, _ = REGISTRY_KEYS[platform]
        parts.append(
            slot_tokens(tracked_rows(registry, platform)).select(
                F.lit(platform).alias("platform"),
                F.trim(F.col(instance)).alias("instance"),
                F.trim(F.col(job)).alias("job_id"),
                "position", "slot", "slot_ms", "hm_form",
            )
        )
    return parts[0].unionByName(parts[1]).select(*cols)


def unify_jobs(adf_jobs: DataFrame, databricks_jobs: DataFrame) -> DataFrame:
    """Both registries as one job list; credentials never leave the ADF registry."""
    dbx = databricks_jobs.select(
        F.trim("job_id").alias("job_id"),
        F.col("job_type").alias("job_platform"),
        F.col("workspace_id").alias("instance_name"),
        "job_url", "job_name", "data_product", "is_tracking", "schedule", "estimated_duration",
    )
    adf = adf_jobs.select(
        F.trim("pipeline_name").alias("job_id"),
        F.col("job_type").alias("job_platform"),
        F.col("data_factory").alias("instance_name"),
        "job_url",
        F.col("pipeline_name").alias("job_name"),
        "data_product", "is_tracking", "schedule", "estimated_duration",
    )
    return dbx.unionByName(adf)


def job_products(adf_jobs: DataFrame, databricks_jobs: DataFrame, tracked_only: bool) -> DataFrame:
    """Smallest non-NULL data product per (platform, instance, trimmed job id)."""
    parts = []
    for platform, registry in (("ADF", adf_jobs), ("Databricks", databricks_jobs)):
        rows = tracked_rows(registry, platform) if tracked_only else registry
        instance, job, _ = REGISTRY_KEYS[platform]
        parts.append(rows.select(
            F.lit(platform).alias("platform"), F.col(instance).alias("instance"),
            F.trim(F.col(job)).alias("job_id"), "data_product", "estimated_duration",
        ))
    return (
        parts[0].unionByName(parts[1])
        .groupBy("platform", "instance", "job_id")
        .agg(F.min("data_product").alias("data_product"), F.min("estimated_duration").alias("estimated_duration"))
    )


def registry_audit(adf_jobs: DataFrame, databricks_jobs: DataFrame, products: DataFrame) -> DataFrame:
    """Registration defects that silently stop monitoring or routing."""
    known = products.select(F.col("data_product").alias("_known")).distinct()
    parts = []
    for platform, registry in (("ADF", adf_jobs), ("Databricks", databricks_jobs)):
        instance, job, _ = REGISTRY_KEYS[platform]
        rows = registry.join(known, registry["data_product"] == known["_known"], "left")
        tracked = (F.col("is_tracking") == "Y") & (F.col("job_type") == platform)
        bad_slot = F.coalesce(tracked, F.lit(False)) & F.exists(
            schedule.tokens(F.col("schedule")), lambda t: schedule.slot_ms(F.trim(t)).isNull()
        )
        checks = [
            ("no_schedule", F.coalesce(F.col("schedule"), F.lit("")) == ""),
            ("bad_slot", F.coalesce(bad_slot, F.lit(False))),
            ("unknown_product", F.col("_known").isNull()),
            ("untrimmed_id", F.col(job) != F.trim(F.col(job))),
            ("odd_tracking", ~F.coalesce(F.col("is_tracking").isin("Y", "N"), F.lit(False))),
            ("odd_type", ~F.coalesce(F.col("job_type") == platform, F.lit(False))),
            ("no_estimate", F.col("estimated_duration").isNull()),
        ]
        if platform == "ADF":
            checks.append(("incident_flag_unset", F.col("incident_creation").isNull()))
        issues = F.filter(
            F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
        )
        parts.append(rows.select(
            F.lit(platform).alias("platform"), F.col(instance).alias("instance"),
            F.col(job).alias("job_id"), F.explode(issues).alias("issue"),
        ))
    return (
        parts[0].unionByName(parts[1])
        .groupBy("platform", "instance", "job_id", "issue")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def duplicate_registrations(adf_jobs: DataFrame, databricks_jobs: DataFrame) -> DataFrame:
    """Jobs registered more than once, with how their copies differ."""
    parts = []
    for platform, registry in (("ADF", adf_jobs), ("Databricks", databricks_jobs)):
        instance, job, _ = REGISTRY_KEYS[platform]
        per_row = registry.groupBy(*registry.columns).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(per_row.select(
            F.lit(platform).alias("platform"), F.col(instance).alias("instance"),
            F.trim(F.col(job)).alias("job_id"), "schedule", "data_product", "copies",
        ))
    rows = parts[0].unionByName(parts[1])

    def distinct_with_null(c: str):
        return F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))

    return (
        rows.groupBy("platform", "instance", "job_id")
        .agg(
            F.sum("copies").alias("registrations"),
            F.sum(F.col("copies") - 1).alias("exact_copies"),
            distinct_with_null("schedule").alias("schedules"),
            distinct_with_null("data_product").alias("products"),
        )
        .filter(F.col("registrations") >= 2)
        .select(
            "platform", "instance", "job_id",
            F.col("registrations").cast("bigint").alias("registrations"),
            F.col("exact_copies").cast("bigint").alias("exact_copies"),
            F.col("schedules").cast("bigint").alias("schedules"),
            F.col("products").cast("bigint").alias("products"),
            ((F.col("schedules") > 1) | (F.col("products") > 1)).alias("conflicting"),
        )
    )


# Defaults of omitted registration columns.
ADF_DEFAULTS = {"job_type": "ADF", "is_tracking": "Y", "incident_creation": 1}
DATABRICKS_DEFAULTS = {"job_type": "Databricks", "is_tracking": "Y"}


def requested_rows(requests: DataFrame, registry: DataFrame, names: dict[str, str], keys: list[str]) -> DataFrame:
    """Registrations asked for and not yet in ``registry``, one per key.

    ``names`` maps the registry's columns to those of the requests.  Ids are
    compared and stored without blanks around them; of several requests for
    one id the smallest row counts.
    """
    rows = requests.select(*(F.trim(F.col(old)).alias(new) if new in keys else F.col(old).alias(new) for new, old in names.items()))
    known = registry.select(*(F.trim(F.col(k)).alias(k) for k in keys))
    others = [c for c in rows.columns if c not in keys]
    return (
        rows.dropna(subset=keys).join(known, keys, "left_anti")
        .groupBy(*keys).agg(F.min(F.struct(*others)).alias("row")).select(*keys, "row.*")
    )


def register_jobs(registry: DataFrame, new: DataFrame, defaults: dict) -> DataFrame:
    """Registry with new registrations appended; omitted columns take the defaults."""
    filled = new
    for name, field in ((f.name, f) for f in registry.schema.fields):
        if name not in new.columns:
            value = defaults.get(name)
            filled = filled.withColumn(name, F.lit(value).cast(field.dataType))
        elif name in defaults:
            filled = filled.withColumn(name, F.coalesce(F.col(name), F.lit(defaults[name])).cast(field.dataType))
        else:
            filled = filled.withColumn(name, F.col(name).cast(field.dataType))
    return registry.unionByName(filled.select(*registry.columns))


# Independent SQL statement (DuckDB, tables as views): independent statements of the
# registry queries, used by the tests.
TRACKED_JOBS_SQL = """
SELECT 'ADF' AS platform, trim(data_factory) AS instance, trim(pipeline_name) AS job_id, data_product, schedule
FROM adf_jobs WHERE is_tracking = 'Y' AND job_type = 'ADF'
UNION ALL
SELECT 'Databricks', trim(workspace_id), trim(job_id), data_product, schedule
FROM databricks_jobs WHERE is_tracking = 'Y' AND job_type = 'Databricks'"""

SCHEDULE_SLOTS_SQL = f"""
WITH tracked AS ({TRACKED_JOBS_SQL}
), tokens AS (
    SELECT platform, instance, job_id, unnest(string_split(schedule, ',')) AS token,
           unnest(range(1, len(string_split(schedule, ',')) + 1)) AS position
    FROM tracked WHERE schedule IS NOT NULL
)
SELECT platform, instance, job_id, CAST(position AS INTEGER) AS position, trim(token) AS slot,
       {schedule.slot_ms_sql('trim(token)')} AS slot_ms,
       coalesce({schedule.slot_ms_sql('trim(token)')} IS NOT NULL AND len(string_split(trim(token), ':')) = 2, FALSE)
           AS hm_form
FROM tokens"""

UNIFY_JOBS_SQL = """
SELECT trim(job_id) AS job_id, job_type AS job_platform, workspace_id AS instance_name, job_url, job_name,
       data_product, is_tracking, schedule, estimated_duration FROM databricks_jobs
UNION ALL
SELECT trim(pipeline_name), job_type, data_factory, job_url, pipeline_name, data_product, is_tracking, schedule,
       estimated_duration FROM adf_jobs"""

DUPLICATE_REGISTRATIONS_SQL = """
WITH per_row AS (
    SELECT 'ADF' AS platform, data_factory AS instance, trim(pipeline_name) AS job_id, schedule, data_product,
           count(*) AS copies
    FROM adf_jobs
    GROUP BY pipeline_name, data_factory, subscription_id, tenant_id, ciid, client_secret, resource_group,
             data_product, schedule, job_type, is_tracking, job_url, job_name, estimated_duration, incident_creation
    UNION ALL
    SELECT 'Databricks', workspace_id, trim(job_id), schedule, data_product, count(*)
    FROM databricks_jobs
    GROUP BY job_id, workspace_id, data_product, schedule, job_type, is_tracking, job_url, job_name,
             estimated_duration
), per_job AS (
    SELECT platform, instance, job_id, sum(copies) AS registrations, sum(copies - 1) AS exact_copies,
           count(DISTINCT schedule) + max(CASE WHEN schedule IS NULL THEN 1 ELSE 0 END) AS schedules,
           count(DISTINCT data_product) + max(CASE WHEN data_product IS NULL THEN 1 ELSE 0 END) AS products
    FROM per_row GROUP BY platform, instance, job_id
)
SELECT platform, instance, job_id, CAST(registrations AS BIGINT) AS registrations,
       CAST(exact_copies AS BIGINT) AS exact_copies, schedules, products, schedules > 1 OR products > 1 AS conflicting
FROM per_job WHERE registrations >= 2"""

REGISTRY_AUDIT_SQL = f"""
WITH regs AS (
    SELECT 'ADF' AS platform, data_factory AS instance, pipeline_name AS job_id, schedule, data_product, is_tracking,
           job_type, estimated_duration, incident_creation, job_type = 'ADF' AS type_ok FROM adf_jobs
    UNION ALL
    SELECT 'Databricks', workspace_id, job_id, schedule, data_product, is_tracking, job_type, estimated_duration,
           1, job_type = 'Databricks' FROM databricks_jobs
), flagged AS (
    SELECT platform, instance, job_id, issue FROM regs, LATERAL (
        SELECT 'no_schedule' AS issue WHERE coalesce(schedule, '') = ''
        UNION ALL SELECT 'bad_slot' WHERE is_tracking = 'Y' AND coalesce(type_ok, FALSE)
            AND list_bool_or(list_transform(string_split(schedule, ','),
                lambda t: {schedule.slot_ms_sql('trim(t)')} IS NULL))
        UNION ALL SELECT 'unknown_product' WHERE data_product IS NULL
            OR data_product NOT IN (SELECT data_product FROM data_products)
        UNION ALL SELECT 'untrimmed_id' WHERE job_id <> trim(job_id)
        UNION ALL SELECT 'odd_tracking' WHERE is_tracking IS NULL OR is_tracking NOT IN ('Y', 'N')
        UNION ALL SELECT 'odd_type' WHERE NOT coalesce(type_ok, FALSE)
        UNION ALL SELECT 'no_estimate' WHERE estimated_duration IS NULL
        UNION ALL SELECT 'incident_flag_unset' WHERE incident_creation IS NULL
    )
)
SELECT platform, instance, job_id, issue, count(*) AS rows FROM flagged GROUP BY ALL"""
