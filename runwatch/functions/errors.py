"""Failure texts and codes of run observations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runwatch.functions.statuses import status_object

ADF_MISSING_MESSAGE = "Error message not provided by ADF."
NO_FAILURE_MESSAGE = "No failure message available"
# Failed tasks quoted in a run's failure text.
TASK_MESSAGE_LIMIT = 3


def _non_empty(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def adf_error(raw_status: Column, message: Column) -> Column:
    """Stored error of an ADF observation: only for 'Failed'.

    NULL message -> a fixed text; empty message -> NULL; otherwise the text
    exactly as given (no trimming, escaping or cutting).
    """
    return F.when(
        raw_status == "Failed",
        F.when(message.isNull(), F.lit(ADF_MISSING_MESSAGE)).otherwise(_non_empty(message)),
    )


def object_message(obj: Column) -> Column:
    """First non-empty of a state object's message and termination message."""
    return F.coalesce(
        _non_empty(obj["state_message"]), _non_empty(obj["termination_details"]["message"])
    )


def task_errors(tasks: Column, limit: int = TASK_MESSAGE_LIMIT) -> Column:
    """'task: message' of the first failed tasks that carry a message, '; '-joined.

    NULL when no task qualifies.
    """
    entries = F.transform(
        tasks,
        lambda t: F.struct(
            F.coalesce(t["task_key"], F.lit("unknown_task")).alias("key"),
            status_object(t["status"], t["state"]).alias("obj"),
        ),
    )
    failed = F.filter(
        entries,
        lambda e: e["obj"]["result_state"].isin("FAILED", "TIMEDOUT")
        & object_message(e["obj"]).isNotNull(),
    )
    texts = F.transform(
        F.slice(failed, 1, limit), lambda e: F.concat(e["key"], F.lit(": "), object_message(e["obj"]))
    )
    return F.when(F.size(texts) > 0, F.array_join(texts, "; "))


def is_databricks_failure(obj: Column) -> Column:
    return F.coalesce(
        obj["result_state"].isin("FAILED", "TIMEDOUT") | (obj["life_cycle_state"] == "INTERNAL_ERROR"),
        F.lit(False),
    )


def databricks_error(obj: Column, tasks: Column) -> Column:
    """Best failure text of a failed Databricks observation, NULL otherwise."""
    return F.when(
        is_databricks_failure(obj),
        F.coalesce(object_message(obj), task_errors(tasks), F.lit(NO_FAILURE_MESSAGE)),
    )


def databricks_error_code(obj: Column, outcome: Column) -> Column:
    """Termination code of FAILED or TIMEDOUT outcomes, else ''."""
    return F.when(
        outcome.isin("FAILED", "TIMEDOUT"), F.coalesce(obj["termination_details"]["code"], F.lit(""))
    ).otherwise(F.lit(""))
