"""Typed scans of the registries, raw run feeds and monitoring state tables.

Every table is read with a declared schema, so a drifted file fails loudly
instead of silently changing types, and Catalyst can prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_STATE_OBJECT = (
    "struct<life_cycle_state:string,result_state:string,state_message:string,"
    "termination_details:struct<code:string,message:string>>"
)

SCHEMAS: dict[str, str] = {
    "adf_jobs": (
        "pipeline_name string, data_factory string, subscription_id string, tenant_id string, "
        "ciid string, client_secret string, resource_group string, data_product string, "
        "schedule string, job_type string, is_tracking string, job_url string, job_name string, "
        "estimated_duration int, incident_creation int"
    ),
    "databricks_jobs": (
        "job_id string, workspace_id string, data_product string, schedule string, job_type string, "
        "is_tracking string, job_url string, job_name string, estimated_duration int"
    ),
    "data_products": "data_product string, poc string, poc_mudid string, cmdb_ci string",
    "job_statuses": "status string, status_desc string",
    "adf_runs": (
        "run_id string, pipeline_name string, data_factory string, status string, run_start string, "
        "run_end string, last_updated string, message string, parameters map<string,string>, "
        "observed_at timestamp_ntz"
    ),
    "databricks_runs": (
        f"run_id bigint, job_id bigint, workspace_id string, run_name string, run_page_url string, "
        f"start_time bigint, end_time bigint, status {_STATE_OBJECT}, state {_STATE_OBJECT}, "
        f"tasks array<struct<task_key:string,status:{_STATE_OBJECT},state:{_STATE_OBJECT}>>, "
        f"job_parameters string, observed_at timestamp_ntz"
    ),
    "job_runs": (
        "job_id string, job_run_id string, status string, start_time timestamp_ntz, "
        "end_time timestamp_ntz, created_datetime timestamp_ntz, modified_datetime timestamp_ntz, "
        "as_of_date date, run_page_url string, instance_name string, job_parameters string, "
        "schedule string"
    ),
    "run_history": (
        "job_id string, job_run_id string, status string, start_time timestamp_ntz, "
        "end_time timestamp_ntz, error_message string, created_datetime timestamp_ntz, "
        "modified_datetime timestamp_ntz, as_of_date date, run_page_url string, instance_name string"
    ),
    "failure_logs": (
        "job_id string, job_run_id string, error_code string, error_message string, "
        "start_time timestamp_ntz, end_time timestamp_ntz, failed_time timestamp_ntz, "
        "created_datetime timestamp_ntz, modified_datetime timestamp_ntz, as_of_date date, "
        "run_page_url string, instance_name string, schedule string, job_parameters string"
    ),
    "incident_log": "instance string, pipeline string, incident string, created_dt timestamp_ntz",
    "alert_log": "job_id string, run_id string, workspace_id string, created_dt timestamp_ntz",
    "ticket_replies": (
        "message_id string, data_factory string, pipeline_name string, run_id string, http_status int, "
        "body string, received_at timestamp_ntz"
    ),
    "new_registrations": (
        "kind string, instance_name string, job_id string, job_name string, data_product string, schedule string, "
        "job_type string, is_tracking string, estimated_duration int, incident_creation int, subscription_id string, "
        "tenant_id string, resource_group string, poc string, poc_mudid string, cmdb_ci string"
    ),
}

TABLES = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one monitoring table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def column_names(name: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in _split_top_level(SCHEMAS[name])]


def _split_top_level(ddl: str) -> list[str]:
    parts, depth, cur = [], 0, []
    for ch in ddl:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    parts.append("".join(cur))
    return parts


@dataclass
class Snapshot:
    """One consistent view of all monitoring tables at a clock value ``now``.

    The DataFrames are created once per snapshot: Spark lists the files of a
    Parquet source when the DataFrame is built, so every query derived from a
    snapshot reads the same files even if a writer adds a version meanwhile.
    ``overrides`` replaces tables (for example the state a previous cycle
    left) without touching the rest.
    """

    spark: SparkSession
    root: str | None
    now: dt.datetime
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name not in self._cache:
            if self.root is None:
                raise KeyError(f"table {name} is neither given nor under a root folder")
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def with_tables(self, now: dt.datetime | None = None, **tables: DataFrame) -> "Snapshot":
        merged = {**self._cache, **self.overrides, **tables}
        return Snapshot(self.spark, self.root, now or self.now, merged)

    def feed(self, name: str) -> DataFrame:
        """A raw feed cut at the clock: only observations landed by ``now``."""
        return self.table(name).filter(F.col("observed_at") <= ts_lit(self.now))


def ts_lit(value: dt.datetime):
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value: dt.date):
    return F.lit(value.isoformat()).cast("date")
