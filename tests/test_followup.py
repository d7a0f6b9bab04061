"""Sent alerts are logged once, and what no re-run healed stays on the list with its product and age."""

from __future__ import annotations

from runwatch.config import DEFAULT_NOW
from runwatch.plans import jobs
from runwatch.plans.cycle import Cycle
from runwatch.sources.tables import Snapshot
from sql_compare import bag


def test_recorded_alerts_are_not_sent_again(spark, sf001):
    snap = Snapshot(spark, sf001, DEFAULT_NOW)
    sent = [(r["jobId"], r["run_id"], r["workspace_id"], DEFAULT_NOW) for r in Cycle(snap).databricks_alerts.collect()]
    log = jobs.record_alerts(spark, sf001)
    assert sent and bag(log.collect()) == bag(snap.alert_log.select(*log.columns).collect()) + bag(sent)
    assert Cycle(snap.with_tables(alert_log=log)).databricks_alerts.isEmpty()


def test_unresolved_failures_are_the_open_ones_without_a_rerun(spark, sf001):
    cycle = Cycle(Snapshot(spark, sf001, DEFAULT_NOW))
    healed = {r["failed_run_id"] for r in cycle.retriggers.collect()}
    products = {}
    for job in jobs.tracked_jobs(spark, sf001).collect():
        products.setdefault((job["platform"], job["instance"], job["job_id"]), []).append(job["data_product"])
    expected = []
    for r in cycle.open_failures.collect():
        if r["job_run_id"] not in healed:
            product = min((p for p in products[r["platform"], r["instance"], r["job_id"]] if p is not None), default=None)
            expected.append((*r, product, (DEFAULT_NOW - r["failure_time"]).total_seconds() // 60))
    assert healed and expected and bag(jobs.unresolved_failures(spark, sf001).collect()) == bag(expected)
