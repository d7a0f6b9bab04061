"""Incident and alert decisions for failed runs, and the outbox rows that carry them.

Outbound messages are rows, not HTTP calls: each has a deterministic id, so
a replayed cycle appends nothing new.  Product routing joins the product
table with an explicit fallback to its 'Default' row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.config import DEFAULT_POLICY, Policy
from runwatch.functions import times
from runwatch.sources.tables import date_lit, ts_lit

DEFAULT_PRODUCT = "Default"
DISABLED_LABEL = "Incident creation is disabled"
DUPLICATE_LABEL = "Incident already created today - "
PENDING_LABEL = "Incident creation pending"
UNKNOWN_PRODUCT = "Unknown"

NEW_FAILURE_COLUMNS = ["instance", "job_id", "run_id", "start_time", "end_time", "error_message", "run_url"]
ALERT_COLUMNS = ["run_id", "incidentNumber", "source", "adfName", "pipelineName", "errorMessage", "dataProduct",
                 "pocName", "runUrl"]
DATABRICKS_ALERT_COLUMNS = ["run_id", "workspace_id", "dataProduct", "jobName", "jobId", "failureReason", "runUrl"]
TICKET_COLUMNS = ["run_id", "caller_id", "short_description", "description", "contact_type", "category",
                  "subcategory", "business_service", "cmdb_ci", "assignment_group", "assigned_to", "work_notes",
                  "urgency", "impact"]


def incident_policy(failures: DataFrame, adf_jobs: DataFrame) -> DataFrame:
    """Incident flag and product of each new failure's registration.

    Unregistered pipelines drop out; the tracking flag is not checked.  With
    several registrations the greatest flag wins, then the smallest product.
    """
    ic, dp = F.col("incident_creation"), F.col("data_product")
    regs = adf_jobs.groupBy(F.col("data_factory").alias("_r_inst"), F.trim("pipeline_name").alias("_r_job")).agg(
        F.min_by(F.struct(ic.alias("incident_creation"), dp.alias("data_product")),
                 F.struct(ic.isNull(), -ic, dp.isNull(), dp)).alias("reg")
    )
    joined = failures.join(
        regs, (failures["instance"] == regs["_r_inst"]) & (failures["job_id"] == regs["_r_job"]), "inner"
    )
    return joined.select(
        "run_id", "instance", "job_id",
        F.col("reg.incident_creation").alias("incident_creation"), F.col("reg.data_product").alias("data_product"),
    )


def route_owner(policy_rows: DataFrame, data_products: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Assignee, configuration item and contact from the product row, else the
    'Default' row, else configured defaults.  NULLs in a found row are kept."""
    exact = data_products.select(
        F.col("data_product").alias("_p_prod"), F.col("poc").alias("_p_poc"),
        F.col("poc_mudid").alias("_p_mudid"), F.col("cmdb_ci").alias("_p_ci"),
    )
    # One row at most, as products are unique.
    fallback = F.broadcast(data_products.filter(F.col("data_product") == DEFAULT_PRODUCT).select(
        F.col("data_product").alias("_d_prod"), F.col("poc").alias("_d_poc"),
        F.col("poc_mudid").alias("_d_mudid"), F.col("cmdb_ci").alias("_d_ci"),
    ))
    joined = (
        policy_rows.join(exact, policy_rows["data_product"] == exact["_p_prod"], "left")
        .withColumn("_fallback_key", F.when(F.col("_p_prod").isNull(), F.lit(DEFAULT_PRODUCT)))
        .join(fallback, F.col("_fallback_key") == fallback["_d_prod"], "left")
    )
    found = F.col("_p_prod").isNotNull()
    used = F.when(found, F.col("_p_prod")).otherwise(F.col("_d_prod"))
    poc = F.when(found, F.col("_p_poc")).otherwise(F.col("_d_poc"))
    return joined.select(
        "run_id",
        used.alias("used_row"),
        F.when(found, F.col("_p_mudid")).otherwise(F.col("_d_mudid")).alias("assigned_to"),
        F.when(found, F.col("_p_ci")).when(F.col("_d_prod").isNotNull(), F.col("_d_ci"))
        .otherwise(F.lit(policy.default_cmdb_ci)).alias("cmdb_ci"),
        F.coalesce(F.nullif(poc, F.lit("")), F.lit(policy.default_contact)).alias("contact"),
    )


def decide_incidents(policy_rows: DataFrame, failures: DataFrame, incident_log: DataFrame, now: dt.datetime,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """disabled / duplicate / create per new failure, one incident per
    pipeline per local day.  The first failure of a pipeline in the batch (by
    end time, NULL last, then run id) creates; the rest are duplicates."""
    local = times.local_date(now, policy.report_offset_minutes)
    existing = incident_log.filter(
        F.to_date(times.shift_minutes(F.col("created_dt"), policy.report_offset_minutes)) == date_lit(local)
    ).groupBy(F.col("instance").alias("_e_inst"), F.col("pipeline").alias("_e_job")).agg(
        F.min("incident").alias("existing")
    )
    rows = policy_rows.join(failures.select("run_id", "end_time"), "run_id", "left")
    end = F.col("end_time")
    # The first failure per pipeline, found by aggregation rather than a
    # window, so a pipeline with many failures is combined map-side.
    first = rows.groupBy(F.col("instance").alias("_f_inst"), F.col("job_id").alias("_f_job")).agg(
        F.min_by(F.col("run_id"), F.struct(end.isNull(), end, F.col("run_id"))).alias("_first_run")
    )
    joined = (
        rows.join(existing, (rows["instance"] == existing["_e_inst"]) & (rows["job_id"] == existing["_e_job"]), "left")
        .join(first, (rows["instance"] == first["_f_inst"]) & (rows["job_id"] == first["_f_job"]), "left")
    )
    enabled = F.coalesce(F.col("incident_creation") == 1, F.lit(False))
    decision = (
        F.when(~enabled, F.lit("disabled"))
        .when(F.col("_e_inst").isNotNull(), F.lit("duplicate"))  # also while its ticket number is pending
        .when(F.col("run_id") == F.col("_first_run"), F.lit("create"))
        .otherwise(F.lit("duplicate"))
    )
    return joined.select(
        "run_id", "instance", "job_id", decision.alias("decision"),
        F.when(enabled, F.col("existing")).alias("existing_incident"),
        date_lit(local).alias("local_date"),
    )


def incident_payloads(decisions: DataFrame, policy_rows: DataFrame, routed: DataFrame, failures: DataFrame,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Ticket requests of the failures that create an incident."""
    creates = decisions.filter(F.col("decision") == "create").select("run_id", "instance", "job_id", "local_date")
    rows = (
        creates.join(policy_rows.select("run_id", "data_product"), "run_id", "left")
        .join(routed.select("run_id", "cmdb_ci", "assigned_to"), "run_id", "left")
        .join(failures.select("run_id", "error_message", "run_url"), "run_id", "left")
    )
    day = F.date_format(F.col("local_date"), "dd-MMM-yyyy")
    product = F.coalesce(F.col("data_product"), F.lit(""))
    short = F.concat(product, F.lit(" | "), F.col("job_id"), F.lit(" has failed on "), day, F.lit(". Please take action."))
    description = F.concat(
        F.lit("Data Product: "), product, F.lit("\nPipeline: "), F.col("job_id"),
        F.lit("\nADF Instance: "), F.col("instance"), F.lit("\nFailed On: "), day,
        F.lit("\n\nError Message:\n"), F.coalesce(F.col("error_message"), F.lit("")),
        F.lit("\n\nRun URL: "), F.coalesce(F.col("run_url"), F.lit("")),
    )
    fixed = policy.ticket_fields
    return rows.select(
        "run_id",
        F.lit(fixed["caller_id"]).alias("caller_id"),
        short.alias("short_description"),
        description.alias("description"),
        F.lit(fixed["contact_type"]).alias("contact_type"),
        F.lit(fixed["category"]).alias("category"),
        F.lit(fixed["subcategory"]).alias("subcategory"),
        F.lit(fixed["business_service"]).alias("business_service"),
        "cmdb_ci",
        F.lit(fixed["assignment_group"]).alias("assignment_group"),
        F.nullif(F.col("assigned_to"), F.lit("")).alias("assigned_to"),
        F.lit(fixed["work_notes"]).alias("work_notes"),
        F.lit(fixed["urgency"]).alias("urgency"),
        F.lit(fixed["impact"]).alias("impact"),
    )


def adf_alerts(decisions: DataFrame, policy_rows: DataFrame, routed: DataFrame, failures: DataFrame) -> DataFrame:
    """One chat alert per new registered failure, duplicates and disabled included."""
    rows = (
        decisions.join(policy_rows.select("run_id", "data_product"), "run_id", "left")
        .join(routed.select("run_id", "contact"), "run_id", "left")
        .join(failures.select("run_id", "error_message", "run_url"), "run_id", "left")
    )
    label = (
        F.when(F.col("decision") == "disabled", F.lit(DISABLED_LABEL))
        .when((F.col("decision") == "duplicate") & F.col("existing_incident").isNotNull(),
              F.concat(F.lit(DUPLICATE_LABEL), F.col("existing_incident")))
        .otherwise(F.lit(PENDING_LABEL))
    )
    return rows.select(
        "run_id", label.alias("incidentNumber"), F.lit("ADF").alias("source"),
        F.col("instance").alias("adfName"), F.col("job_id").alias("pipelineName"),
        F.col("error_message").alias("errorMessage"), F.col("data_product").alias("dataProduct"),
        F.col("contact").alias("pocName"), F.col("run_url").alias("runUrl"),
    )


def databricks_alerts(observed: DataFrame, databricks_jobs: DataFrame, alert_log: DataFrame) -> DataFrame:
    """One alert per failed Databricks run not yet in the alert log."""
    failed = observed.filter((F.col("platform") == "Databricks") & (F.col("status") == "FAILURE"))
    logged = alert_log.select(F.col("run_id").alias("_l_run")).distinct()
    fresh = failed.join(logged, failed["run_id"] == logged["_l_run"], "left_anti")
    products = databricks_jobs.groupBy(F.col("workspace_id").alias("_j_inst"), F.trim("job_id").alias("_j_job")).agg(
        F.min(F.nullif(F.col("data_product"), F.lit(""))).alias("_j_prod")
    )
    joined = fresh.join(
        products, (fresh["instance"] == products["_j_inst"]) & (fresh["job_id"] == products["_j_job"]), "left"
    )
    name = F.nullif(F.col("run_name"), F.lit(""))
    return joined.select(
        "run_id", F.col("instance").alias("workspace_id"),
        F.coalesce(F.col("_j_prod"), F.lit(UNKNOWN_PRODUCT)).alias("dataProduct"),
        F.coalesce(name, F.concat(F.lit("Job "), F.col("job_id"))).alias("jobName"),
        F.col("job_id").alias("jobId"),
        F.coalesce(F.nullif(F.col("error_message"), F.lit("")), F.lit("No failure message available")).alias("failureReason"),
        F.col("run_url").alias("runUrl"),
    )


def record_alerts(alert_log: DataFrame, alerts: DataFrame, now: dt.datetime) -> DataFrame:
    """The alert log with this cycle's alerts appended."""
    fresh = alerts.select(
        F.col("jobId").alias("job_id"), "run_id", "workspace_id", ts_lit(now).alias("created_dt")
    )
    return alert_log.select("job_id", "run_id", "workspace_id", "created_dt").unionByName(fresh)


def _payload(fields: list[str], omit_when_null: str | None = None):
    full = F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})
    if omit_when_null is None:
        return full
    rest = F.to_json(F.struct(*[F.col(c) for c in fields if c != omit_when_null]), {"ignoreNullFields": "false"})
    return F.when(F.col(omit_when_null).isNull(), rest).otherwise(full)


def message_id(kind, run_id):
    return F.sha2(F.concat_ws("|", kind, run_id), 256)


def outbox_messages(tickets: DataFrame, adf_alert_rows: DataFrame, dbx_alert_rows: DataFrame,
                    failures: DataFrame, observed: DataFrame, now: dt.datetime,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """All messages of a cycle as outbox rows with replay-stable ids."""
    local = date_lit(times.local_date(now, policy.report_offset_minutes))
    keys = failures.select("run_id", "instance", "job_id")
    ticket_rows = tickets.join(keys, "run_id", "left").select(
        F.lit("incident").alias("kind"), F.lit("ADF").alias("platform"), "instance", "job_id", "run_id",
        _payload(TICKET_COLUMNS[1:], "assigned_to").alias("payload"),
    )
    adf_rows = adf_alert_rows.select(
        F.lit("adf_alert").alias("kind"), F.lit("ADF").alias("platform"), F.col("adfName").alias("instance"),
        F.col("pipelineName").alias("job_id"), "run_id", _payload(ALERT_COLUMNS[1:]).alias("payload"),
    )
    dbx_rows = dbx_alert_rows.select(
        F.lit("databricks_alert").alias("kind"), F.lit("Databricks").alias("platform"),
        F.col("workspace_id").alias("instance"), F.col("jobId").alias("job_id"), "run_id",
        _payload(DATABRICKS_ALERT_COLUMNS[1:]).alias("payload"),
    )
    rows = ticket_rows.unionByName(adf_rows).unionByName(dbx_rows)
    return rows.select(
        message_id(F.col("kind"), F.col("run_id")).alias("message_id"), "kind", "platform", "instance", "job_id",
        "run_id", local.alias("local_date"), "payload", ts_lit(now).alias("created_at"),
    )


def record_incidents(incident_log: DataFrame, requests: DataFrame, receipts: DataFrame) -> DataFrame:
    """The incident log with the tickets the ticketing system confirmed.

    A request counts as raised when its receipt has HTTP status 201 and a
    ``result.number`` in its body; the log row carries that number and the
    receipt time.  Tickets already logged are not added again, so replaying
    receipts changes nothing.
    """
    confirmed = receipts.filter(F.col("http_status") == 201).select(
        "message_id",
        F.get_json_object(F.col("body"), "$.result.number").alias("incident"),
        F.col("received_at").alias("created_dt"),
    ).filter(F.col("incident").isNotNull())
    rows = requests.select("message_id", "instance", F.col("job_id").alias("pipeline")).join(
        confirmed, "message_id", "inner"
    ).select("instance", "pipeline", "incident", "created_dt")
    logged = incident_log.select(
        F.col("instance").alias("_l_inst"), F.col("pipeline").alias("_l_pipe"), F.col("incident").alias("_l_inc")
    )
    fresh = rows.join(
        logged,
        rows["instance"].eqNullSafe(logged["_l_inst"]) & rows["pipeline"].eqNullSafe(logged["_l_pipe"])
        & rows["incident"].eqNullSafe(logged["_l_inc"]),
        "left_anti",
    ).groupBy("instance", "pipeline", "incident").agg(F.min("created_dt").alias("created_dt"))
    return incident_log.select("instance", "pipeline", "incident", "created_dt").unionByName(fresh)
