"""Status vocabulary: upstream states to the stored statuses.

Stored statuses are shared by both platforms: SUCCESS, FAILURE, RUNNING,
QUEUED, CANCELED, SKIPPED, UNKNOWN, and any other upstream value upper-cased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Databricks life cycle states that are reported as they are.
PASS_THROUGH_LIFE_CYCLES = ["RUNNING", "PENDING", "QUEUED", "TERMINATING", "SKIPPED"]
# Outcomes stored as FAILURE.
FAILED_OUTCOMES = ["FAILED", "TIMEDOUT", "INTERNAL_ERROR"]
# Stored statuses of runs that are still in progress and get polled again.
ADF_ACTIVE = ["RUNNING", "QUEUED", "InProgress"]
DATABRICKS_ACTIVE = ["RUNNING", "QUEUED"]


def adf_status(raw: Column) -> Column:
    """Succeeded -> SUCCESS, Failed -> FAILURE, InProgress / In progress -> RUNNING,
    anything else upper-cased.  The three names match exactly."""
    return (
        F.when(raw == "Succeeded", F.lit("SUCCESS"))
        .when(raw == "Failed", F.lit("FAILURE"))
        .when(raw.isin("InProgress", "In progress"), F.lit("RUNNING"))
        .otherwise(F.upper(raw))
    )


def status_source(status: Column, state: Column) -> Column:
    """Which state object of a Databricks run document holds its state.

    The newer ``status`` object when it has a non-empty life cycle, else the
    legacy ``state`` object, else ``status`` as it is, else none.
    """
    usable_status = status.isNotNull() & (F.coalesce(status["life_cycle_state"], F.lit("")) != "")
    return (
        F.when(usable_status, F.lit("status"))
        .when(state.isNotNull(), F.lit("state"))
        .when(status.isNotNull(), F.lit("status"))
        .otherwise(F.lit("none"))
    )


def status_object(status: Column, state: Column) -> Column:
    """The whole chosen state object (never mixed field by field)."""
    source = status_source(status, state)
    return F.when(source == "status", status).when(source == "state", state)


def databricks_outcome(obj: Column) -> Column:
    """Collapse life cycle and result state into one upstream outcome."""
    life = obj["life_cycle_state"]
    result = obj["result_state"]
    return (
        F.when(life.isin(*PASS_THROUGH_LIFE_CYCLES), life)
        .when(life == "TERMINATED", F.coalesce(result, F.lit("UNKNOWN")))
        .when(life == "INTERNAL_ERROR", F.lit("FAILED"))
        .otherwise(F.lit("UNKNOWN"))
    )


def databricks_status(outcome: Column) -> Column:
    return (
        F.when(outcome.isin(*FAILED_OUTCOMES), F.lit("FAILURE"))
        .when(outcome == "PENDING", F.lit("QUEUED"))
        .when(outcome == "TERMINATING", F.lit("RUNNING"))
        .otherwise(F.upper(outcome))
    )


def report_status(status: Column) -> Column:
    """History spells failures three ways; reports read them as FAILURE."""
    return F.when(status.isin("FAILED", "Failed"), F.lit("FAILURE")).otherwise(status)
