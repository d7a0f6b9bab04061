"""Runnable jobs: each reads the monitoring tables under ``root`` and returns a DataFrame.

Every function has the signature ``(spark, root, now=DEFAULT_NOW, ...)``.
Tables are scanned with their declared schemas from ``<root>/<name>.parquet``;
only feed rows landed by ``now`` are seen where the clock matters.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from runwatch.config import DEFAULT_NOW, DEFAULT_POLICY, Policy
from runwatch.functions import errors, params, statuses, times
from runwatch.operators import audits, dashboard, feeds, healing, incidents, matching, oversight, registry, reliability, reports, state, worklist
from runwatch.plans import publish
from runwatch.plans.cycle import Cycle, monitor_cycle
from runwatch.plans.cycle import recheck as plan_recheck
from runwatch.sources.state_store import StateStore, append_new, fresh_folder, write_aside
from runwatch.sources.tables import Snapshot, read_table
from runwatch.streaming import alerts as streaming_alerts
from runwatch.streaming import feeds as streaming_feeds
from runwatch.streaming import monitor as streaming_monitor

log = logging.getLogger("runwatch.jobs")

# ---------------------------------------------------------------------------
# Feed normalisation
# ---------------------------------------------------------------------------


def adf_status_map(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw ADF status and the stored status it maps to."""
    runs = Snapshot(spark, root, DEFAULT_NOW).adf_runs
    return runs.select(F.col("status").alias("raw_status")).distinct().select(
        "raw_status", statuses.adf_status(F.col("raw_status")).alias("status")
    )


def iso_time_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct time text of the ADF feed and the UTC instant it denotes."""
    runs = Snapshot(spark, root, DEFAULT_NOW).adf_runs
    texts = runs.select(F.explode(F.array("run_start", "run_end", "last_updated")).alias("text"))
    return texts.filter(F.col("text").isNotNull()).distinct().select(
        "text", times.iso_time(F.col("text")).alias("parsed")
    )


def adf_error_message(spark: SparkSession, root: str) -> DataFrame:
    """Stored error message of failed ADF observations."""
    runs = Snapshot(spark, root, DEFAULT_NOW).adf_runs
    return runs.filter(F.col("status") == "Failed").select("run_id", "message").distinct().select(
        "run_id", errors.adf_error(F.lit("Failed"), F.col("message")).alias("error_message")
    )


def adf_run_url(spark: SparkSession, root: str) -> DataFrame:
    """Portal link of every observed ADF run, from its registration."""
    snap = Snapshot(spark, root, DEFAULT_NOW)
    runs = snap.adf_runs.select(
        F.col("data_factory").alias("instance"), F.col("pipeline_name").alias("job_id"), "run_id"
    ).distinct()
    return feeds.with_adf_run_urls(runs, snap.adf_jobs, "instance", "job_id", "run_id").select(
        "instance", "job_id", "run_id", "run_url"
    )


def mask_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Every parameter entry of the ADF feed with secret-looking values hidden."""
    runs = Snapshot(spark, root, DEFAULT_NOW).adf_runs
    entries = runs.select("run_id", F.explode("parameters").alias("param_key", "value")).distinct()
    return entries.select(
        "run_id", "param_key", params.mask_value(F.col("param_key"), F.col("value")).alias("param_value")
    )


def parameters_json(spark: SparkSession, root: str) -> DataFrame:
    """Canonical masked JSON text of each ADF run's parameters."""
    runs = Snapshot(spark, root, DEFAULT_NOW).adf_runs
    pairs = runs.select("run_id", params.sorted_entries(F.col("parameters")).alias("entries")).distinct()
    return pairs.select("run_id", params.masked_json(F.col("entries"), "{}").alias("parameters"))


def latest_adf_observation(spark: SparkSession, root: str) -> DataFrame:
    """Newest observation of every ADF run, the state later steps rely on."""
    snap = Snapshot(spark, root, DEFAULT_NOW)
    return feeds.latest_adf(snap.adf_runs, snap.adf_jobs).select(
        "run_id", "instance", "job_id", "status", "start_time", "end_time", "last_updated", "observed_at",
        "error_message",
    )


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Defect counts of both raw feeds (repeats, bad times, late rows, missing ids, broken JSON)."""
    snap = Snapshot(spark, root, DEFAULT_NOW)
    return feeds.feed_quality(snap.adf_runs, snap.databricks_runs)


def _per_document(spark: SparkSession, root: str, *outputs) -> DataFrame:
    """One row of ``outputs`` per distinct Databricks document.

    The outputs are projected first and de-duplicated on the document's row
    hash, so only the small projected columns are shuffled.
    """
    runs = Snapshot(spark, root, DEFAULT_NOW).databricks_runs
    state = feeds.with_databricks_state(runs.withColumn("_h", feeds.row_hash(runs)))
    return state.select("_h", *outputs).dropDuplicates(["_h"]).drop("_h")


def databricks_status_object(spark: SparkSession, root: str) -> DataFrame:
    """Which state object each Databricks document uses, and its fields."""
    obj = F.col("_obj")
    return _per_document(
        spark, root, "run_id", "observed_at",
        statuses.status_source(F.col("status"), F.col("state")).alias("source"),
        obj["life_cycle_state"].alias("life_cycle_state"),
        obj["result_state"].alias("result_state"),
        obj["state_message"].alias("state_message"),
        obj["termination_details"]["code"].alias("term_code"),
        obj["termination_details"]["message"].alias("term_message"),
    )


def databricks_outcome(spark: SparkSession, root: str) -> DataFrame:
    """One upstream outcome per Databricks observation from life cycle and result state."""
    return _per_document(spark, root, "run_id", "observed_at", F.col("_outcome").alias("outcome"))


def databricks_status_map(spark: SparkSession, root: str) -> DataFrame:
    """Each Databricks outcome and the stored status it maps to."""
    runs = feeds.with_databricks_state(Snapshot(spark, root, DEFAULT_NOW).databricks_runs)
    df = runs.select(F.col("_outcome").alias("outcome")).distinct()
    return df.select("outcome", statuses.databricks_status(F.col("outcome")).alias("status"))


def epoch_time_parse(spark: SparkSession, root: str, unit: str = "us") -> DataFrame:
    """Every distinct Databricks epoch value and the UTC time it denotes."""
    runs = Snapshot(spark, root, DEFAULT_NOW).databricks_runs
    values = runs.select(F.explode(F.array("start_time", "end_time")).alias("epoch_ms"))
    return values.filter(F.col("epoch_ms").isNotNull()).distinct().select(
        "epoch_ms", times.epoch_time(F.col("epoch_ms"), unit).alias("parsed")
    )


def databricks_error_message(spark: SparkSession, root: str) -> DataFrame:
    """Best failure text of each failed Databricks observation."""
    failed = errors.is_databricks_failure(F.col("_obj"))
    rows = _per_document(spark, root, "run_id", "observed_at", failed.alias("_failed"),
                         errors.databricks_error(F.col("_obj"), F.col("tasks")).alias("error_message"))
    return rows.filter(F.col("_failed")).drop("_failed")


def task_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """The first three failed task messages of each multi-task Databricks observation."""
    rows = _per_document(spark, root, "run_id", "observed_at", errors.task_errors(F.col("tasks")).alias("summary"))
    return rows.filter(F.col("summary").isNotNull())


def run_error_code(spark: SparkSession, root: str) -> DataFrame:
    """Termination code of failed or timed-out Databricks observations, else ''."""
    return _per_document(
        spark, root, "run_id", "observed_at",
        errors.databricks_error_code(F.col("_obj"), F.col("_outcome")).alias("error_code"),
    )


def normalize_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Databricks job parameters of any JSON shape as masked name/value rows."""
    runs = Snapshot(spark, root, DEFAULT_NOW).databricks_runs
    texts = runs.select("job_parameters").filter(F.col("job_parameters").isNotNull()).distinct()
    entries = params.with_parameter_entries(texts, "job_parameters", "entries").select(
        "job_parameters", F.explode("entries").alias("e"))
    return entries.select(
        "job_parameters",
        F.col("e.key").alias("param_key"),
        params.mask_value(F.col("e.key"), F.col("e.value")).alias("param_value"),
    )


def latest_databricks_observation(spark: SparkSession, root: str) -> DataFrame:
    """Newest known state of every Databricks run."""
    snap = Snapshot(spark, root, DEFAULT_NOW)
    return feeds.latest_databricks(snap.databricks_runs).select(
        "run_id", "job_id", "instance", "status", "start_time", "end_time", "error_code", "error_message",
        "run_url", "observed_at",
    )


# ---------------------------------------------------------------------------
# Registries and the work list
# ---------------------------------------------------------------------------


def tracked_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Registrations actively monitored on their platform."""
    snap = Snapshot(spark, root, DEFAULT_NOW)
    return registry.tracked_jobs(snap.adf_jobs, snap.databricks_jobs)


def schedule_slots(spark: SparkSession, root: str) -> DataFrame:
    """Each tracked job's schedule split into daily UTC slots, with validity."""
    snap = Snapshot(spark, root, DEFAULT_NOW)
    return registry.schedule_slots(snap.adf_jobs, snap.databricks_jobs)


def unify_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Both registries as one job list with trimmed ids."""
    snap = Snapshot(spark, root, DEFAULT_NOW)
    return registry.unify_jobs(snap.adf_jobs, snap.databricks_jobs)


def registry_audit(spark: SparkSession, root: str) -> DataFrame:
    """Registration defects that silently stop monitoring or routing."""
    snap = Snapshot(spark, root, DEFAULT_NOW)
    return registry.registry_audit(snap.adf_jobs, snap.databricks_jobs, snap.data_products)


def duplicate_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Jobs registered more than once, and how their copies differ."""
    snap = Snapshot(spark, root, DEFAULT_NOW)
    return registry.duplicate_registrations(snap.adf_jobs, snap.databricks_jobs)


def slot_in_window(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Whether each valid slot time is open at ``now``."""
    snap = Snapshot(spark, root, now)
    return worklist.slot_in_window(registry.schedule_slots(snap.adf_jobs, snap.databricks_jobs), now, policy)


def slot_anchor(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The latest occurrence of each slot at or before ``now``."""
    snap = Snapshot(spark, root, now)
    return worklist.slot_anchor(registry.schedule_slots(snap.adf_jobs, snap.databricks_jobs), now)


def adf_due_slots(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """ADF slots open now with no run logged for them today."""
    snap = Snapshot(spark, root, now)
    return worklist.adf_due_slots(snap.adf_jobs, snap.job_runs, now)


def databricks_due_slots(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Databricks slots open now with no run logged for them today."""
    snap = Snapshot(spark, root, now)
    return worklist.databricks_due_slots(snap.databricks_jobs, snap.job_runs, now)


def adf_active_runs(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Logged ADF runs still queued or running that must be polled again."""
    snap = Snapshot(spark, root, now)
    return worklist.adf_active_runs(snap.adf_jobs, snap.job_runs, now)


def databricks_active_runs(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Logged Databricks runs still queued or running that must be polled again."""
    snap = Snapshot(spark, root, now)
    return worklist.databricks_active_runs(snap.databricks_jobs, snap.job_runs, now)


def adf_work_list(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The ADF poll work list: due slots and active runs."""
    snap = Snapshot(spark, root, now)
    return worklist.adf_work_list(snap.adf_jobs, snap.job_runs, now)


def databricks_work_list(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The Databricks poll work list: due slots and active runs."""
    snap = Snapshot(spark, root, now)
    return worklist.databricks_work_list(snap.databricks_jobs, snap.job_runs, now)


def missed_slots(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Yesterday's slots of tracked jobs that never got a run logged."""
    snap = Snapshot(spark, root, now)
    return worklist.missed_slots(snap.adf_jobs, snap.databricks_jobs, snap.job_runs, now)


# ---------------------------------------------------------------------------
# Reports and dashboard
# ---------------------------------------------------------------------------


def local_times(spark: SparkSession, root: str) -> DataFrame:
    """Start, end and failure times of logged runs in India time, with the report date."""
    snap = Snapshot(spark, root, DEFAULT_NOW)
    return reports.local_times(snap.job_runs, snap.failure_logs)


def local_slot(spark: SparkSession, root: str) -> DataFrame:
    """Each logged schedule slot as an India time of day."""
    return reports.local_slot(Snapshot(spark, root, DEFAULT_NOW).job_runs)


def duration_minutes(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Duration of every live and archived run in minutes, active runs up to ``now``."""
    snap = Snapshot(spark, root, now)
    return reports.duration_minutes(snap.job_runs, snap.run_history, now)


def long_running_flag(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Long-running flag of every report row against its registered estimate."""
    snap = Snapshot(spark, root, now)
    return reports.long_running_flag(snap.job_runs, snap.run_history, snap.adf_jobs, snap.databricks_jobs, now)


def runs_report(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Live runs and the last week's history in India time, with long-run flags."""
    snap = Snapshot(spark, root, now)
    return reports.runs_report(snap.job_runs, snap.run_history, snap.adf_jobs, snap.databricks_jobs, now)


def failures_report(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Logged failures and the week's failed history in India time, with durations."""
    snap = Snapshot(spark, root, now)
    return reports.failures_report(snap.failure_logs, snap.run_history, now)


def jobs_report(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Every registered job with a flag telling whether it has not started today."""
    snap = Snapshot(spark, root, now)
    return reports.jobs_report(snap.adf_jobs, snap.databricks_jobs, snap.job_runs, now)


def status_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The status vocabulary and its labels."""
    return reports.status_dimension(Snapshot(spark, root, DEFAULT_NOW).job_statuses)


def _runs_and_jobs(spark: SparkSession, root: str, now: dt.datetime):
    snap = Snapshot(spark, root, now)
    return snap.job_runs, snap.run_history, snap.adf_jobs, snap.databricks_jobs


def run_details(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW, platforms=None,
                data_products=None, status=None, days=None) -> DataFrame:
    """One row per run of the week with platform, product, local times, duration and flag."""
    return dashboard.run_details(*_runs_and_jobs(spark, root, now), now, platforms=platforms,
                                 data_products=data_products, status=status, days=days)


def status_kpis(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW, day: dt.date | None = None) -> DataFrame:
    """Running, completed, failed and not-started counts of one day, with subtotals."""
    return dashboard.status_kpis(*_runs_and_jobs(spark, root, now), now, day=day)


def long_running_panel(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW, k: int = 20) -> DataFrame:
    """The ``k`` flagged runs with the largest overrun against their estimate."""
    return dashboard.long_running_panel(*_runs_and_jobs(spark, root, now), now, k=k)


def daily_trends(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Runs, failures and failure rate per report date, platform and product."""
    return dashboard.daily_trends(*_runs_and_jobs(spark, root, now), now)


def failure_rate_by_owner(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Failures and failure rate per data product and its owner."""
    snap = Snapshot(spark, root, now)
    return dashboard.failure_rate_by_owner(snap.job_runs, snap.run_history, snap.adf_jobs, snap.databricks_jobs,
                                           snap.data_products, now)


def job_health_scorecard(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Per job: runs, success rate, mean duration, long runs and latest status."""
    return dashboard.job_health_scorecard(*_runs_and_jobs(spark, root, now), now)


def error_signature_summary(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The week's failures grouped by error signature."""
    snap = Snapshot(spark, root, now)
    return dashboard.error_signature_summary(snap.failure_logs, snap.run_history, now)


# ---------------------------------------------------------------------------
# Ingestion with a quarantine
# ---------------------------------------------------------------------------


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _ingest(raw: DataFrame, normalise: Callable[[DataFrame], DataFrame], path: str) -> DataFrame:
    """Write the normalised feed and its quarantine in one pass, which also counts the rows; returns the feed as written."""
    landed, kept = Observation(), Observation()
    rows = normalise(raw.observe(landed, F.count("*").alias("rows")))
    used = F.col("reason").isNull()
    rows = rows.withColumn("table", F.when(used, "run_feed").otherwise("quarantine")).observe(
        kept, F.count_if(used).alias("written"), F.count_if(~used).alias("quarantined"))
    rows.write.partitionBy("table").parquet(path)
    counts = [0, 0, 0] if raw.isEmpty() else [landed.get["rows"], kept.get["written"], kept.get["quarantined"]]  # Spark skips observing nothing
    log.info("%s: read %d, written %d, quarantined %d", path, *counts)
    return feeds.usable(raw.sparkSession.read.schema(rows.schema).parquet(path).filter(F.col("table") == "run_feed"))


def ingest_adf_runs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Normalise the landed ADF feed; unusable rows go to a quarantine table.

    Writes ``<out>/adf_runs/table=run_feed`` and ``.../table=quarantine``, logs
    the rows read, written and quarantined, and returns the feed as written.
    ``out`` defaults to a new folder under the shared checkpoint dir.
    """
    snap = Snapshot(spark, root, DEFAULT_NOW)
    out = out or fresh_folder(spark, "ingest_adf_runs")
    return _ingest(snap.adf_runs, lambda raw: feeds.ingest_adf(raw, snap.adf_jobs), f"{out}/adf_runs")


def ingest_databricks_runs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Normalise the landed Databricks feed, as ``ingest_adf_runs`` does; rows without a job id are quarantined."""
    out = out or fresh_folder(spark, "ingest_databricks_runs")
    return _ingest(Snapshot(spark, root, DEFAULT_NOW).databricks_runs, feeds.ingest_databricks, f"{out}/databricks_runs")


# ---------------------------------------------------------------------------
# Matching, state and messages of a cycle
# ---------------------------------------------------------------------------


def _cycle(spark: SparkSession, root: str, now: dt.datetime) -> Cycle:
    return Cycle(Snapshot(spark, root, now))


def match_adf_slot_runs(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The upstream ADF run answering each due slot."""
    return _cycle(spark, root, now).matched_adf.select(*matching.OBSERVED_COLUMNS)


def match_databricks_slot_runs(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The upstream Databricks run answering each due slot."""
    return _cycle(spark, root, now).matched_databricks.select(*matching.OBSERVED_COLUMNS)


def refresh_active_runs(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The current upstream state of every logged run still queued or running."""
    c = _cycle(spark, root, now)
    return c.refreshed_adf.unionByName(c.refreshed_databricks).select(*matching.OBSERVED_COLUMNS)


def upsert_runs(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW, out: str | None = None) -> DataFrame:
    """The new live run table after merging the cycle's observations; written to ``out``."""
    c = _cycle(spark, root, now)
    observed = _write(c.observed_all, f"{fresh_folder(spark, 'upsert_runs')}/observed")  # used more than once below
    new_runs = state.upsert_runs(c.snap.job_runs, observed, now)
    return _write(new_runs, out or f"{fresh_folder(spark, 'upsert_runs')}/job_runs")


def log_failures(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW, out: str | None = None) -> DataFrame:
    """The failure log with the cycle's newly seen failures; written to ``out``."""
    c = _cycle(spark, root, now)
    new_log = state.log_failures(c.snap.failure_logs, c.observed_all, now)
    return _write(new_log, out or f"{fresh_folder(spark, 'log_failures')}/failure_logs")


def new_adf_failures(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """ADF runs seen failed in this cycle that the run table did not hold as failed."""
    return _cycle(spark, root, now).new_adf_failures


def incident_policy(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Incident setting and product of each new ADF failure's registration."""
    return _cycle(spark, root, now).incident_policy


def route_owner(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Owner routing (assignee, configuration item, contact) of each new ADF failure."""
    return _cycle(spark, root, now).routed


def decide_incidents(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Per new ADF failure: disabled, duplicate or create, one incident per pipeline per day."""
    return _cycle(spark, root, now).decisions


def incident_payloads(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Ticket requests of the failures that create an incident."""
    return _cycle(spark, root, now).incident_payloads


def adf_alerts(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The chat alert of every new registered ADF failure."""
    return _cycle(spark, root, now).adf_alerts


def databricks_alerts(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """One chat alert per failed Databricks run not yet alerted."""
    return _cycle(spark, root, now).databricks_alerts


def record_alerts(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW, out: str | None = None) -> DataFrame:
    """The alert log with the cycle's Databricks alerts appended; written to ``out``."""
    c = _cycle(spark, root, now)
    new_log = incidents.record_alerts(c.snap.alert_log, c.databricks_alerts, now)
    return _write(new_log, out or f"{fresh_folder(spark, 'record_alerts')}/alert_log")


def outbox_messages(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW, out: str | None = None,
                    batch_id: int = 1) -> DataFrame:
    """Append the cycle's incident requests and alerts to the outbox at ``out``.

    Messages whose id is already in the outbox are skipped, so a replay adds
    nothing; returns the rows this batch appended.
    """
    out = out or f"{fresh_folder(spark, 'outbox_messages')}/outbox"
    rows = _cycle(spark, root, now).outbox
    return append_new(spark, out, rows, "message_id", batch_id).select(*OUTBOX_COLUMNS)


OUTBOX_COLUMNS = ["message_id", "kind", "platform", "instance", "job_id", "run_id", "local_date", "payload",
                  "created_at"]


# ---------------------------------------------------------------------------
# Self-healing
# ---------------------------------------------------------------------------


def open_failures(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Today's failed runs of tracked jobs that a re-run might have fixed."""
    return _cycle(spark, root, now).open_failures


def adf_retrigger_matches(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The earliest later successful re-run of each open ADF failure, one per failure."""
    return _cycle(spark, root, now).adf_retriggers


def databricks_retrigger_matches(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The newest successful re-run among each job's ten newest runs, one per failure."""
    return _cycle(spark, root, now).databricks_retriggers


def heal_runs(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW, out: str | None = None) -> DataFrame:
    """The live run table with healed failures rewritten as successes; written to ``out``."""
    c = _cycle(spark, root, now)
    healed = healing.heal_runs(c.snap.job_runs, write_aside(c.retriggers, "matches"), now)
    return _write(healed, out or f"{fresh_folder(spark, 'heal_runs')}/job_runs")


def clear_failures(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW, out: str | None = None) -> DataFrame:
    """The failure log without the healed failures; written to ``out``."""
    c = _cycle(spark, root, now)
    cleared = healing.clear_failures(c.snap.failure_logs, write_aside(c.retriggers, "matches"))
    return _write(cleared, out or f"{fresh_folder(spark, 'clear_failures')}/failure_logs")


def recheck_cycle(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW, out: str | None = None,
                  batch_id: int = 1) -> DataFrame:
    """Heal both platforms and commit job_runs and failure_logs together; returns healed counts."""
    store = StateStore(spark, out or fresh_folder(spark, "recheck_cycle"))
    return plan_recheck(Snapshot(spark, root, now), store, batch_id)


def unresolved_failures(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Today's failures no re-run fixed, with owner product and age in minutes."""
    c = _cycle(spark, root, now)
    return healing.unresolved_failures(c.waiting_failures, c.retriggers, c.snap.adf_jobs, c.snap.databricks_jobs, now)


# ---------------------------------------------------------------------------
# Table maintenance and whole cycles
# ---------------------------------------------------------------------------

ARCHIVE_NOW = dt.datetime(2026, 12, 1, 0, 10, 0)


def archive_runs(spark: SparkSession, root: str, now: dt.datetime = ARCHIVE_NOW, out: str | None = None) -> DataFrame:
    """Move runs logged before yesterday into the history.

    Writes the appended rows, the history that holds them and the remaining
    live table as one version under ``out``; returns the appended rows.
    """
    snap = Snapshot(spark, root, now)
    appended, remaining = state.archive_runs(snap.job_runs, snap.failure_logs, snap.run_history, now)
    store = StateStore(spark, out or fresh_folder(spark, "archive_runs"))
    store.commit(1, {
        "run_history_appended": appended, "job_runs": remaining,
        "run_history": lambda w: snap.run_history.unionByName(w["run_history_appended"].select(*snap.run_history.columns)),
    })
    return store.table("run_history_appended", 1)


def write_cycle_state(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW, batch_id: int = 1,
                      out: str | None = None) -> DataFrame:
    """Commit the cycle's job_runs and failure_logs as one version; row counts per table."""
    c = _cycle(spark, root, now)
    store = StateStore(spark, out or fresh_folder(spark, "write_cycle_state"))
    manifest = store.commit(batch_id, {
        "observed": c.observed_all,
        "job_runs": lambda w: state.upsert_runs(c.snap.job_runs, w["observed"], now),
        "failure_logs": lambda w: state.log_failures(c.snap.failure_logs, w["observed"], now),
    })
    return manifest.filter(F.col("table_name").isin("job_runs", "failure_logs")).select("table_name", "rows")


def adf_monitor_cycle(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW, out: str | None = None,
                      batch_id: int = 1) -> DataFrame:
    """One committed ADF poll cycle; returns the new live run table."""
    out = out or fresh_folder(spark, "adf_monitor_cycle")
    runs, _ = monitor_cycle(Snapshot(spark, root, now), "ADF", StateStore(spark, f"{out}/state"), f"{out}/outbox",
                            batch_id)
    return runs


def databricks_monitor_cycle(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW, out: str | None = None,
                             batch_id: int = 1) -> DataFrame:
    """One committed Databricks poll cycle; returns the new live run table."""
    out = out or fresh_folder(spark, "databricks_monitor_cycle")
    runs, _ = monitor_cycle(Snapshot(spark, root, now), "Databricks", StateStore(spark, f"{out}/state"),
                            f"{out}/outbox", batch_id)
    return runs


def state_drift(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Logged runs whose stored status or end time disagrees with the newest observation."""
    c = _cycle(spark, root, now)
    return audits.state_drift(c.snap.job_runs, *c.newest_of_runs(c.snap.job_runs.select("job_run_id")))


def state_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of key, repeat and overlap checks of the state tables."""
    snap = Snapshot(spark, root, DEFAULT_NOW)
    return audits.state_integrity(snap.job_runs, snap.run_history, snap.failure_logs, snap.incident_log,
                                  snap.alert_log)


# ---------------------------------------------------------------------------
# Streams (run to completion over the landed files; see runwatch.streaming)
# ---------------------------------------------------------------------------


def feed_ingest_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream both feeds into the normalised run feed (rejects to a quarantine)."""
    return streaming_feeds.feed_ingest_stream(spark, root, out)


def current_run_state_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Maintain the newest state of every run from the feed streams."""
    return streaming_feeds.current_run_state_stream(spark, root, out)


def dedupe_alerts_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Alert once per failed Databricks run straight from the feed stream."""
    return streaming_alerts.dedupe_alerts_stream(spark, root, out)


def dedupe_incidents_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """At most one incident request per ADF pipeline per local day from the stream."""
    return streaming_alerts.dedupe_incidents_stream(spark, root, out)


def monitor_stream(spark: SparkSession, root: str, start: dt.datetime = streaming_monitor.DEFAULT_START,
                   end: dt.datetime = streaming_monitor.DEFAULT_END, out: str | None = None) -> DataFrame:
    """Poll cycles every five minutes over the feed streams; the final run table."""
    return streaming_monitor.monitor_stream(spark, root, start, end, out)


def recheck_stream(spark: SparkSession, root: str, start: dt.datetime = streaming_monitor.DEFAULT_START,
                   end: dt.datetime = streaming_monitor.DEFAULT_END, out: str | None = None) -> DataFrame:
    """The monitoring stream with healing every fifteen minutes; healed totals."""
    return streaming_monitor.recheck_stream(spark, root, start, end, out)


def retire_state_versions(spark: SparkSession, root: str, start: dt.datetime = streaming_monitor.DEFAULT_START,
                          end: dt.datetime = streaming_monitor.DEFAULT_END, keep: int = 3, out: str | None = None) -> DataFrame:
    """Poll cycles that delete outdated versions of the state as they go; the versions that remain."""
    return streaming_monitor.retire_state_versions(spark, root, start, end, keep, out)


# ---------------------------------------------------------------------------
# Publication of views and dashboard datasets
# ---------------------------------------------------------------------------


def publish_report_views(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Register the work lists and reports as views at one snapshot; rows per view."""
    return publish.publish_report_views(Snapshot(spark, root, now))


def dashboard_refresh(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW, out: str | None = None) -> DataFrame:
    """Write every dashboard dataset from one snapshot as a new version; rows per dataset."""
    store = StateStore(spark, out or fresh_folder(spark, "dashboard_refresh"))
    return publish.refresh_dashboard(Snapshot(spark, root, now), store, publish.refresh_version(now))


# ---------------------------------------------------------------------------
# Follow-up of failures, confirmed tickets and new registrations
# ---------------------------------------------------------------------------


def owner_escalations(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW, threshold_minutes: int = 240) -> DataFrame:
    """Failures unresolved for too long, per data product and local day, with their owner."""
    snap = Snapshot(spark, root, now)
    return oversight.owner_escalations(snap.failure_logs, snap.adf_jobs, snap.databricks_jobs, snap.data_products, now, threshold_minutes)


def notification_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Logged failures that nobody was told about: pipeline days without a ticket, Databricks runs without an alert."""
    snap = Snapshot(spark, root, DEFAULT_NOW)
    return oversight.notification_gaps(snap.failure_logs, snap.incident_log, snap.alert_log, snap.ticket_replies,
                                       snap.adf_jobs, snap.databricks_jobs)


def unlogged_failures(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Upstream failures that monitoring never logged, with the cause and whether the job has recovered since."""
    snap = Snapshot(spark, root, now)
    columns = ["platform", "instance", "job_id", "run_id", "status", "start_time", "end_time", "error_message"]
    latest = feeds.latest_adf(snap.feed("adf_runs"), snap.adf_jobs).select(*columns).unionByName(
        feeds.latest_databricks(snap.feed("databricks_runs")).select(*columns))
    latest = _write(latest, f"{fresh_folder(spark, 'unlogged_failures')}/latest")  # read for failures and for successes
    return oversight.unlogged_failures(latest, [snap.job_runs, snap.run_history, snap.failure_logs], snap.adf_jobs, snap.databricks_jobs)


def scrub_stored_secrets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Mask the secrets that the run table and the failure log hold in clear text.

    Writes both tables anew as one version under ``out``, all other values
    unchanged, and returns the masked rows.
    """
    store = StateStore(spark, out or fresh_folder(spark, "scrub_stored_secrets"))
    masked = {name: params.with_secrets_masked(read_table(spark, root, name), "job_parameters", "masked_keys") for name in ("job_runs", "failure_logs")}
    changed = [df.filter("masked_keys > 0").select(F.lit(name).alias("table_name"), "job_run_id", "job_parameters", "masked_keys")
               for name, df in masked.items()]
    store.commit(1, {name: df.drop("masked_keys") for name, df in masked.items()} | {"masked_rows": changed[0].unionByName(changed[1])})
    return store.table("masked_rows", 1)


def outage_report(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Every outage of every job upstream, from its first failed run to the next success."""
    snap = Snapshot(spark, root, now)
    return reliability.outages(feeds.latest_adf(snap.feed("adf_runs"), snap.adf_jobs), feeds.latest_databricks(snap.feed("databricks_runs")), now)


def estimate_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Registered duration estimates beside the durations that jobs really have, and how many runs either flags."""
    snap = Snapshot(spark, root, DEFAULT_NOW)
    return reliability.estimate_calibration(snap.job_runs, snap.run_history, snap.adf_jobs, snap.databricks_jobs)


def monitor_latency_report(spark: SparkSession, root: str) -> DataFrame:
    """Per poll cycle, how stale final run states were when first stored."""
    snap = Snapshot(spark, root, DEFAULT_NOW)
    return oversight.monitor_latency(snap.job_runs, snap.run_history, snap.failure_logs,
                                     latest_adf_observation(spark, root), latest_databricks_observation(spark, root))


def record_incidents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the tickets that the ticketing system confirmed to the incident log; written to ``out``."""
    replies = read_table(spark, root, "ticket_replies")
    requests = replies.select("message_id", F.col("data_factory").alias("instance"), F.col("pipeline_name").alias("job_id")).distinct()
    new_log = incidents.record_incidents(read_table(spark, root, "incident_log"), requests, replies)
    return _write(new_log, out or f"{fresh_folder(spark, 'record_incidents')}/incident_log")


def register_jobs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add the requested jobs and products that are not registered yet, with the registry's defaults.

    Writes the three registries as one version under ``out`` and returns the
    pipelines' one, without its credentials.
    """
    asked = read_table(spark, root, "new_registrations")
    same = {c: c for c in ("job_name", "data_product", "schedule", "job_type", "is_tracking", "estimated_duration")}
    plans = {
        "adf_jobs": ("adf_job", ["data_factory", "pipeline_name"], registry.ADF_DEFAULTS, {
            "data_factory": "instance_name", "pipeline_name": "job_id", **same,
            **{c: c for c in ("incident_creation", "subscription_id", "tenant_id", "resource_group")}}),
        "databricks_jobs": ("databricks_job", ["workspace_id", "job_id"], registry.DATABRICKS_DEFAULTS, {
            "workspace_id": "instance_name", "job_id": "job_id", **same}),
        "data_products": ("data_product", ["data_product"], {}, {c: c for c in ("data_product", "poc", "poc_mudid", "cmdb_ci")}),
    }
    tables = {}
    for name, (kind, keys, defaults, names) in plans.items():
        known = read_table(spark, root, name)
        new = registry.requested_rows(asked.filter(F.col("kind") == kind), known, names, keys)
        tables[name] = registry.register_jobs(known, new, defaults)
    store = StateStore(spark, out or fresh_folder(spark, "register_jobs"))
    store.commit(1, tables)
    return store.table("adf_jobs", 1).drop("ciid", "client_secret")
