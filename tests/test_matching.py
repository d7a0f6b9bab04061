"""Slot matching, refresh and the cycle's state changes equal plain Python models.

The inputs (due slots, active runs, newest observations) come from the
operators checked against independent SQL; the models below restate the
matching rules row by row.
"""

from __future__ import annotations

import datetime as dt

import pytest

from table_folders import data_dir
from runwatch.operators import feeds, matching, state
from runwatch.plans.cycle import Cycle
from runwatch.sources.tables import Snapshot

CLOCKS = [dt.datetime(2026, 11, 30, 19, 55), dt.datetime(2026, 11, 30, 12, 0), dt.datetime(2026, 11, 30, 0, 10)]


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _anchor(slot, now):
    parts = slot.split(":")
    if len(parts) != 2:
        return None
    at = dt.datetime(now.year, now.month, now.day, int(parts[0]), int(parts[1]))
    return at if at <= now else at - dt.timedelta(days=1)


def model_adf(due, latest, now):
    out = {}
    for d in {(r["data_factory"], r["pipeline_name"], r["schedule"]) for r in due}:
        anchor = _anchor(d[2], now)
        cands = [c for c in latest if c["instance"] == d[0] and c["job_id"] == d[1] and c["last_updated"] is not None
                 and now - dt.timedelta(days=2) <= c["last_updated"] <= now
                 and (anchor is None or (c["start_time"] is not None and c["start_time"] >= anchor))]
        if cands:
            out[d] = max(cands, key=lambda c: (c["last_updated"], c["run_id"]))["run_id"]
    return out


def model_databricks(due, latest, now):
    out = {}
    for d in {(r["workspace_id"], r["job_id"], r["schedule"]) for r in due}:
        runs = [c for c in latest if c["instance"] == d[0] and c["job_id"] == d[1]]
        if not runs:
            continue
        newest = max(runs, key=lambda c: (c["start_time"] is None, c["start_time"] or dt.datetime.min, int(c["run_id"])))
        anchor = _anchor(d[2], now)
        if anchor is None or newest["start_time"] is None or newest["start_time"] >= anchor:
            out[d] = newest["run_id"]
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("now", CLOCKS, ids=lambda t: t.strftime("%H%M"))
def test_cycle_matches_models(spark, scale, now):
    snap = Snapshot(spark, data_dir(scale), now)
    c = Cycle(snap)
    # The cycle reduces parts of the feeds only; the models see every run.
    latest_adf = _rows(feeds.latest_adf(snap.feed("adf_runs"), snap.adf_jobs))
    latest_dbx = _rows(feeds.latest_databricks(snap.feed("databricks_runs")))

    got = {(r["instance"], r["job_id"], r["schedule"]): r["run_id"] for r in _rows(c.matched_adf)}
    assert got == model_adf(_rows(c.adf_due), latest_adf, now)
    got = {(r["instance"], r["job_id"], r["schedule"]): r["run_id"] for r in _rows(c.matched_databricks)}
    assert got == model_databricks(_rows(c.databricks_due), latest_dbx, now)

    by_id = {("ADF", r["run_id"]): r for r in latest_adf} | {("Databricks", r["run_id"]): r for r in latest_dbx}
    active = {("ADF", r["data_factory"], r["pipeline_name"], r["run_id"]) for r in _rows(c.adf_active)} | {
        ("Databricks", r["workspace_id"], r["job_id"], r["run_id"]) for r in _rows(c.databricks_active)}
    refreshed = _rows(c.refreshed_adf) + _rows(c.refreshed_databricks)
    assert {(r["platform"], r["instance"], r["job_id"], r["run_id"]) for r in refreshed} == {
        a for a in active if (a[0], a[3]) in by_id}
    for r in refreshed:
        obs = by_id[(r["platform"], r["run_id"])]
        assert (r["status"], r["end_time"], r["schedule"], r["anchor"]) == (obs["status"], obs["end_time"], "", None)

    observed = _rows(c.observed_all)
    candidates = {}
    for r in _rows(c.matched_adf) + _rows(c.matched_databricks) + refreshed:
        candidates.setdefault(r["run_id"], []).append(r)
    assert len(observed) == len(candidates)
    for r in observed:
        best = min(candidates[r["run_id"]], key=lambda x: (x["anchor"] is None, x["anchor"] or dt.datetime.min,
                                                           x["schedule"]))
        assert (r["schedule"], r["anchor"]) == (best["schedule"], best["anchor"])

    old = {r["job_run_id"]: r for r in _rows(snap.job_runs)}
    new = {r["job_run_id"]: r for r in _rows(state.upsert_runs(snap.job_runs, c.observed_all, now))}
    obs_by_id = {r["run_id"]: r for r in observed}
    assert set(new) == set(old) | set(obs_by_id)
    for run_id, row in new.items():
        o = obs_by_id.get(run_id)
        if run_id in old and o is None:
            assert row == old[run_id]
        elif run_id in old:
            assert (row["status"], row["end_time"], row["job_parameters"], row["modified_datetime"]) == (
                o["status"], o["end_time"], o["parameters"], now)
            assert row["start_time"] == old[run_id]["start_time"] and row["schedule"] == old[run_id]["schedule"]
        else:
            assert (row["created_datetime"], row["as_of_date"], row["schedule"]) == (now, now.date(), o["schedule"])

    logged = {r["job_run_id"] for r in _rows(snap.failure_logs)}
    new_log = _rows(state.log_failures(snap.failure_logs, c.observed_all, now))
    added = [r for r in new_log if r["failed_time"] == now and r["created_datetime"] == now]
    assert sorted(r["job_run_id"] for r in added) == sorted(
        i for i, o in obs_by_id.items() if o["status"] == "FAILURE" and i not in logged)

    stored_failed = {i for i, r in old.items() if r["status"] == "FAILURE"}
    new_failed = {r["run_id"] for r in _rows(c.new_adf_failures)}
    assert new_failed == {i for i, o in obs_by_id.items()
                          if o["platform"] == "ADF" and o["status"] == "FAILURE" and i not in stored_failed}
    alert_log = {r["run_id"] for r in _rows(snap.alert_log)}
    alerted = {r["run_id"] for r in _rows(c.databricks_alerts)}
    assert alerted == {i for i, o in obs_by_id.items()
                       if o["platform"] == "Databricks" and o["status"] == "FAILURE" and i not in alert_log}
