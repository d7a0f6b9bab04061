"""One poll cycle over a snapshot: work list -> run matching -> state changes -> messages.

:class:`Cycle` derives, lazily and once per snapshot, every intermediate
frame of a cycle, so the run table, the failure log and the messages of a
cycle all come from the same matched observations and the same state
before the cycle.  Nothing is collected; each output is one Spark plan, but
the open failures and the ids of the runs that may heal them or answer a
Databricks slot are written first, as they are few and tell which part of the
feeds matters.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.config import DEFAULT_POLICY, Policy
from runwatch.functions import times
from runwatch.operators import feeds, healing, incidents, matching, state, worklist
from runwatch.sources.state_store import StateStore, append_new, write_aside
from runwatch.sources.tables import Snapshot

log = logging.getLogger("runwatch.cycle")


class Cycle:
    """Derived frames of one cycle at ``snap.now``."""

    def __init__(self, snap: Snapshot, policy: Policy = DEFAULT_POLICY, observed: DataFrame | None = None,
                 latest: dict[str, DataFrame] | None = None):
        self.snap = snap
        self.now = snap.now
        self.policy = policy
        # Observations already matched and written by this cycle, if any.
        self._observed = observed
        # Newest observations maintained incrementally by the caller, if any.
        self._latest = latest or {}

    # -- newest observations as of now ------------------------------------
    # Each step reduces only the part of the feed that it can use, unless the
    # caller maintains the newest observations.
    def newest_adf(self, part: Callable[[DataFrame], DataFrame]) -> DataFrame:
        if "adf" in self._latest:
            return self._latest["adf"]
        return feeds.latest_adf(part(self.snap.feed("adf_runs")), self.snap.adf_jobs)

    def newest_databricks(self, part: Callable[[DataFrame], DataFrame]) -> DataFrame:
        if "databricks" in self._latest:
            return self._latest["databricks"]
        return feeds.latest_databricks(part(self.snap.feed("databricks_runs")))

    def newest_of_runs(self, run_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Newest ADF and Databricks observations of the runs that the one column of ``run_ids`` names."""
        return (self.newest_adf(lambda feed: feeds.of_runs(feed, run_ids)),
                self.newest_databricks(lambda feed: feeds.of_runs(feed, run_ids)))

    # -- work list --------------------------------------------------------
    @cached_property
    def adf_due(self) -> DataFrame:
        return worklist.adf_due_slots(self.snap.adf_jobs, self.snap.job_runs, self.now, self.policy)

    @cached_property
    def databricks_due(self) -> DataFrame:
        return worklist.databricks_due_slots(self.snap.databricks_jobs, self.snap.job_runs, self.now, self.policy)

    @cached_property
    def adf_active(self) -> DataFrame:
        return worklist.adf_active_runs(self.snap.adf_jobs, self.snap.job_runs, self.now, self.policy)

    @cached_property
    def databricks_active(self) -> DataFrame:
        return worklist.databricks_active_runs(self.snap.databricks_jobs, self.snap.job_runs, self.now, self.policy)

    # -- matching ---------------------------------------------------------
    @cached_property
    def matched_adf(self) -> DataFrame:
        since = self.now - dt.timedelta(days=self.policy.adf_lookback_days)
        latest = self.newest_adf(lambda feed: feeds.updated_since(feed, since))
        return matching.match_adf_slot_runs(self.adf_due, latest, self.now, self.policy)

    @cached_property
    def matched_databricks(self) -> DataFrame:
        jobs = self.databricks_due.select(F.col("workspace_id").alias("instance"), "job_id")
        latest = self.newest_databricks(lambda feed: feeds.of_runs(
            feed, write_aside(feeds.runs_of_jobs(feed, jobs, "workspace_id", "job_id"), "due_runs")))
        return matching.match_databricks_slot_runs(self.databricks_due, latest, self.now)

    @cached_property
    def refreshed_adf(self) -> DataFrame:
        active = self.adf_active.select(
            F.col("data_factory").alias("instance"), F.col("pipeline_name").alias("job_id"), "run_id"
        )
        latest = self.newest_adf(lambda feed: feeds.of_runs(feed, active.select("run_id")))
        return matching.refresh_active_runs(active, latest, "ADF")

    @cached_property
    def refreshed_databricks(self) -> DataFrame:
        active = self.databricks_active.select(F.col("workspace_id").alias("instance"), "job_id", "run_id")
        latest = self.newest_databricks(lambda feed: feeds.of_runs(feed, active.select("run_id")))
        return matching.refresh_active_runs(active, latest, "Databricks")

    def observed(self, platforms: tuple[str, ...] = ("ADF", "Databricks")) -> DataFrame:
        if self._observed is not None:
            return self._observed.filter(F.col("platform").isin(*platforms))
        parts = []
        if "ADF" in platforms:
            parts += [self.matched_adf, self.refreshed_adf]
        if "Databricks" in platforms:
            parts += [self.matched_databricks, self.refreshed_databricks]
        return matching.observed_runs(*parts)

    @cached_property
    def observed_all(self) -> DataFrame:
        return self.observed()

    @cached_property
    def observed_adf(self) -> DataFrame:
        return self.observed(("ADF",))

    @cached_property
    def observed_databricks(self) -> DataFrame:
        return self.observed(("Databricks",))

    # -- incidents and alerts ---------------------------------------------
    @cached_property
    def new_adf_failures(self) -> DataFrame:
        return state.new_failures(self.observed_adf, self.snap.job_runs).select(*incidents.NEW_FAILURE_COLUMNS)

    @cached_property
    def incident_policy(self) -> DataFrame:
        return incidents.incident_policy(self.new_adf_failures, self.snap.adf_jobs)

    @cached_property
    def routed(self) -> DataFrame:
        return incidents.route_owner(self.incident_policy, self.snap.data_products, self.policy)

    @cached_property
    def decisions(self) -> DataFrame:
        return incidents.decide_incidents(self.incident_policy, self.new_adf_failures, self.snap.incident_log,
                                          self.now, self.policy)

    @cached_property
    def incident_payloads(self) -> DataFrame:
        return incidents.incident_payloads(self.decisions, self.incident_policy, self.routed, self.new_adf_failures,
                                           self.policy)

    @cached_property
    def adf_alerts(self) -> DataFrame:
        return incidents.adf_alerts(self.decisions, self.incident_policy, self.routed, self.new_adf_failures)

    @cached_property
    def databricks_alerts(self) -> DataFrame:
        return incidents.databricks_alerts(self.observed_databricks, self.snap.databricks_jobs, self.snap.alert_log)

    @cached_property
    def outbox(self) -> DataFrame:
        return incidents.outbox_messages(self.incident_payloads, self.adf_alerts, self.databricks_alerts,
                                         self.new_adf_failures, self.observed_all, self.now, self.policy)

    # -- self-healing -----------------------------------------------------
    @cached_property
    def open_failures(self) -> DataFrame:
        return healing.open_failures(self.snap.job_runs, self.snap.adf_jobs, self.snap.databricks_jobs, self.now)

    @cached_property
    def waiting_failures(self) -> DataFrame:
        """The open failures, written once if the feeds must be searched for their re-runs."""
        return self.open_failures if self._latest else write_aside(self.open_failures, "open_failures")

    @cached_property
    def adf_retriggers(self) -> DataFrame:
        def since_failure(feed: DataFrame) -> DataFrame:
            first = healing.first_failures(self.waiting_failures, "ADF")
            runs = feeds.started_since(feed.filter(F.col("status") == "Succeeded"), first, "data_factory", "pipeline_name",
                                       times.iso_time(F.col("run_start")))
            return feeds.of_runs(feed, write_aside(runs, "adf_reruns"))

        return healing.adf_retrigger_matches(self.waiting_failures, self.newest_adf(since_failure), self.snap.job_runs, self.now)

    @cached_property
    def databricks_retriggers(self) -> DataFrame:
        def since_failure(feed: DataFrame) -> DataFrame:
            # Older runs rank below all that can heal, so the job's ten most recent runs need none of them.
            first = healing.first_failures(self.waiting_failures, "Databricks")
            runs = feeds.started_since(feed, first, "workspace_id", "job_id", times.epoch_time(F.col("start_time")))
            return feeds.of_runs(feed, write_aside(runs, "databricks_reruns"))

        return healing.databricks_retrigger_matches(self.waiting_failures, self.newest_databricks(since_failure),
                                                    self.snap.job_runs, self.policy)

    @cached_property
    def retriggers(self) -> DataFrame:
        return self.adf_retriggers.unionByName(self.databricks_retriggers)


def monitor_cycle(snap: Snapshot, platform: str | tuple[str, ...], store: StateStore, outbox_root: str, batch_id: int,
                  policy: Policy = DEFAULT_POLICY, pending: DataFrame | None = None,
                  latest: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """One committed poll cycle of one platform, or of both at once.

    The cycle's matched observations are written first; the new run table,
    the failure log (and with Databricks the alert log) are derived from that
    written table and committed together as version ``batch_id``.  Incident
    requests and alerts are then appended to the outbox with replay-stable
    ids.  Decisions use the state before the cycle.  ``pending`` are
    incident requests already in the outbox, which count as raised.  The two
    platforms touch disjoint runs, so committing both in one version gives
    the same rows as an ADF cycle followed by a Databricks cycle.
    Returns the committed (job_runs, failure_logs).
    """
    platforms = (platform,) if isinstance(platform, str) else tuple(platform)
    started = time.monotonic()
    latest = latest or {}
    tables: dict = {f"latest_{k}": v for k, v in latest.items()}

    def planned(written: dict) -> DataFrame:
        known = {k: written[f"latest_{k}"] for k in latest}
        return Cycle(snap, policy, latest=known).observed(platforms)

    def derived(written: dict) -> Cycle:
        return Cycle(snap.with_tables(incident_log=_with_pending(snap.incident_log, pending)), policy,
                     observed=written["observed"])

    tables.update({
        "observed": planned,
        "job_runs": lambda w: state.upsert_runs(snap.job_runs, w["observed"], snap.now),
        "failure_logs": lambda w: state.log_failures(snap.failure_logs, w["observed"], snap.now),
    })
    if "Databricks" in platforms:
        tables["alert_log"] = lambda w: incidents.record_alerts(
            snap.alert_log, derived(w).databricks_alerts, snap.now)
    tables["messages"] = lambda w: derived(w).outbox.filter(F.col("platform").isin(*platforms))
    manifest = store.commit(batch_id, tables)
    append_new(snap.spark, outbox_root, store.table("messages", batch_id), "message_id", batch_id)
    counts = {r["table_name"]: r["rows"] for r in manifest.collect()}
    log.info("%s cycle at %s: %s in %.1fs", "+".join(platforms), snap.now, counts, time.monotonic() - started)
    return store.table("job_runs", batch_id), store.table("failure_logs", batch_id)


def _with_pending(incident_log: DataFrame, pending: DataFrame | None) -> DataFrame:
    if pending is None:
        return incident_log
    return incident_log.select("instance", "pipeline", "incident", "created_dt").unionByName(pending.select(
        F.col("instance"), F.col("job_id").alias("pipeline"), F.lit(None).cast("string").alias("incident"),
        F.col("created_at").alias("created_dt"),
    ))


def recheck(snap: Snapshot, store: StateStore, batch_id: int, policy: Policy = DEFAULT_POLICY,
            latest: dict[str, DataFrame] | None = None) -> DataFrame:
    """The self-healing pass, committed as version ``batch_id``; returns the healed counts.

    ``latest`` optionally gives the newest observations (``adf`` /
    ``databricks``) already maintained by the caller.
    """
    cycle = Cycle(snap, policy, latest=latest)
    store_tables = {
        "matches": cycle.retriggers,
        "job_runs": lambda w: healing.heal_runs(snap.job_runs, w["matches"], snap.now),
        "failure_logs": lambda w: healing.clear_failures(snap.failure_logs, w["matches"]),
        "healed": lambda w: healing.healed_counts(w["matches"]),
        # Carried unchanged so the version holds the whole state.
        "alert_log": snap.alert_log,
    }
    store.commit(batch_id, store_tables)
    counts = store.table("healed", batch_id)
    log.info("recheck at %s: %s", snap.now, counts.collect())
    return counts
