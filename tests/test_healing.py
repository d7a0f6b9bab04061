"""Self-healing equals a sequential model that serves failures one at a time."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from table_folders import data_dir
from runwatch.config import DEFAULT_NOW
from runwatch.operators import feeds, healing
from runwatch.plans.cycle import Cycle, recheck
from runwatch.sources.state_store import StateStore
from runwatch.sources.tables import SCHEMAS, Snapshot, column_names


def greedy_adf(failures, latest, known_ids, now):
    taken, out = set(), {}
    for f in sorted(failures, key=lambda r: (r["failure_time"], r["job_run_id"])):
        cands = [
            c for c in latest
            if c["instance"] == f["instance"] and c["job_id"] == f["job_id"] and c["raw_status"] == "Succeeded"
            and c["last_updated"] is not None and f["failure_time"] <= c["last_updated"] <= now
            and c["start_time"] is not None and c["start_time"] >= f["failure_time"]
            and c["run_id"] not in known_ids and c["run_id"] != f["job_run_id"] and c["run_id"] not in taken
        ]
        if cands:
            pick = min(cands, key=lambda c: (c["start_time"], c["run_id"]))
            taken.add(pick["run_id"])
            out[f["job_run_id"]] = pick["run_id"]
    return out


def greedy_databricks(failures, latest, known_ids, cap=10):
    epoch = dt.datetime(1970, 1, 1)
    by_job = {}
    for c in latest:
        by_job.setdefault((c["instance"], c["job_id"]), []).append(c)
    recent = {
        k: sorted(v, key=lambda c: (c["start_time"] or epoch, int(c["run_id"])), reverse=True)[:cap]
        for k, v in by_job.items()
    }
    taken, out = set(), {}
    for f in sorted(failures, key=lambda r: (r["failure_time"], r["job_run_id"])):
        for c in recent.get((f["instance"], f["job_id"]), []):
            if (c["run_id"] not in known_ids and c["run_id"] != f["job_run_id"] and c["run_id"] not in taken
                    and c["raw_status"] == "SUCCESS" and c["start_time"] is not None
                    and c["start_time"] >= f["failure_time"]):
                taken.add(c["run_id"])
                out[f["job_run_id"]] = c["run_id"]
                break
    return out


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_retriggers_equal_sequential_model(spark, scale):
    now = DEFAULT_NOW
    snap = Snapshot(spark, data_dir(scale), now)
    latest_adf = feeds.latest_adf(snap.feed("adf_runs"), snap.adf_jobs)
    latest_dbx = feeds.latest_databricks(snap.feed("databricks_runs"))
    failures = healing.open_failures(snap.job_runs, snap.adf_jobs, snap.databricks_jobs, now)
    known = {r[0] for r in snap.job_runs.select("job_run_id").collect()}
    fails = _rows(failures)

    cycle = Cycle(snap)  # reduces only the feeds of jobs with an open failure; the models see every run
    adf = cycle.adf_retriggers
    got_adf = {r["failed_run_id"]: r["new_run_id"] for r in _rows(adf)}
    want_adf = greedy_adf([f for f in fails if f["platform"] == "ADF"], _rows(latest_adf), known, now)
    assert got_adf == want_adf

    dbx = cycle.databricks_retriggers
    got_dbx = {r["failed_run_id"]: r["new_run_id"] for r in _rows(dbx)}
    want_dbx = greedy_databricks([f for f in fails if f["platform"] == "Databricks"], _rows(latest_dbx), known)
    assert got_dbx == want_dbx


def _t(hhmm: str) -> dt.datetime:
    return dt.datetime(2026, 11, 30, int(hhmm[:2]), int(hhmm[3:]))


def _frames(spark, failures, candidates):
    f = spark.createDataFrame(
        [(p, "i1", "j1", rid, _t(ft)) for p, rid, ft in failures],
        "platform string, instance string, job_id string, job_run_id string, failure_time timestamp_ntz",
    )
    c = spark.createDataFrame(
        [("i1", "j1", rid, raw, _t(st), _t(st), _t(lu), f"url-{rid}") for rid, raw, st, lu in candidates],
        "instance string, job_id string, run_id string, raw_status string, start_time timestamp_ntz, "
        "end_time timestamp_ntz, last_updated timestamp_ntz, run_url string",
    )
    runs = spark.createDataFrame([(rid,) for _, rid, _ in failures], "job_run_id string")
    return f, c, runs


def test_adf_takes_earliest_and_databricks_newest(spark):
    failures = [("ADF", "f1", "10:00")]
    cands = [("r1", "Succeeded", "10:00", "10:05"), ("r2", "Succeeded", "11:00", "11:05")]
    f, c, runs = _frames(spark, failures, cands)
    adf = healing.adf_retrigger_matches(f, c, runs, DEFAULT_NOW).collect()
    assert [(r.failed_run_id, r.new_run_id) for r in adf] == [("f1", "r1")]

    f2 = f.withColumn("platform", F.lit("Databricks"))
    c2 = c.withColumn("raw_status", F.lit("SUCCESS")).withColumn("run_id", F.concat(F.lit("9"), F.col("run_id").substr(2, 1)))
    dbx = healing.databricks_retrigger_matches(f2, c2, runs).collect()
    assert [(r.failed_run_id, r.new_run_id) for r in dbx] == [("f1", "92")]


def test_one_rerun_heals_only_the_earlier_failure(spark):
    failures = [("ADF", "f1", "09:00"), ("ADF", "f2", "09:30")]
    cands = [("r1", "Succeeded", "10:00", "10:05")]
    f, c, runs = _frames(spark, failures, cands)
    got = {r.failed_run_id: r.new_run_id for r in healing.adf_retrigger_matches(f, c, runs, DEFAULT_NOW).collect()}
    assert got == {"f1": "r1"}


def test_a_run_updated_before_it_started_takes_no_place(spark):
    # r1 was last updated before either failure and r2 before f2, though both start later.
    failures = [("ADF", "f1", "08:00"), ("ADF", "f2", "09:00")]
    f, c, runs = _frames(spark, failures, [("r1", "Succeeded", "10:00", "07:00"), ("r2", "Succeeded", "10:30", "08:30"),
                                           ("r3", "Succeeded", "11:00", "11:05")])
    got = {r.failed_run_id: r.new_run_id for r in healing.adf_retrigger_matches(f, c, runs, DEFAULT_NOW).collect()}
    assert got == {"f1": "r2", "f2": "r3"}


def test_earliest_matching_skips_taken_runs(spark):
    # f1 and f2 both precede r1 and r2; f3 comes after r1 only.
    failures = [("ADF", "f1", "08:00"), ("ADF", "f2", "08:30"), ("ADF", "f3", "10:30")]
    cands = [("r1", "Succeeded", "09:00", "09:10"), ("r2", "Succeeded", "11:00", "11:10"),
             ("r3", "Failed", "12:00", "12:10"), ("r4", "Succeeded", "13:00", "13:10")]
    f, c, runs = _frames(spark, failures, cands)
    got = {r.failed_run_id: r.new_run_id for r in healing.adf_retrigger_matches(f, c, runs, DEFAULT_NOW).collect()}
    rows = [dict(instance="i1", job_id="j1", run_id=r, raw_status=s, start_time=_t(st), last_updated=_t(lu))
            for r, s, st, lu in cands]
    want = greedy_adf([dict(instance="i1", job_id="j1", job_run_id=rid, failure_time=_t(ft)) for _, rid, ft in failures],
                      rows, {"f1", "f2", "f3"}, DEFAULT_NOW)
    assert got == want == {"f1": "r1", "f2": "r2", "f3": "r4"}


def test_eleventh_newest_success_heals_nothing(spark):
    f = spark.createDataFrame([("Databricks", "w", "1", "100", _t("08:00"))],
                              "platform string, instance string, job_id string, job_run_id string, failure_time timestamp_ntz")
    rows = [("w", "1", str(200 + k), "FAILED" if k < 10 else "SUCCESS", _t(f"{19 - k:02d}:00"), None, None, "u")
            for k in range(11)]
    c = spark.createDataFrame(rows, "instance string, job_id string, run_id string, raw_status string, "
                                    "start_time timestamp_ntz, end_time timestamp_ntz, last_updated timestamp_ntz, run_url string")
    runs = spark.createDataFrame([("100",)], "job_run_id string")
    assert healing.databricks_retrigger_matches(f, c, runs).count() == 0


@pytest.mark.parametrize("seed", range(8))
def test_random_cases_equal_sequential_model(spark, seed):
    import random

    rng = random.Random(seed)
    base = dt.datetime(2026, 11, 30, 9, 0)
    fail_rows, cand_rows, model_fails, model_cands = [], [], [], []
    for job in range(6):
        jid = f"p{job}"
        for k in range(rng.randint(1, 6)):
            ft = base + dt.timedelta(seconds=rng.randint(0, 600))
            fail_rows.append(("ADF", "f", jid, f"F{job}-{k}", ft))
            model_fails.append(dict(instance="f", job_id=jid, job_run_id=f"F{job}-{k}", failure_time=ft))
        for k in range(rng.randint(0, 12)):
            st = base + dt.timedelta(seconds=rng.choice([rng.randint(0, 900), 120, 300]))
            status = rng.choice(["Succeeded", "Succeeded", "Failed"])
            updated = st + dt.timedelta(seconds=rng.choice([60, 60, -200, -400]))  # some before they started
            cand_rows.append(("f", jid, f"R{job}-{k:02d}", status, st, st, updated, "u"))
            model_cands.append(dict(instance="f", job_id=jid, run_id=f"R{job}-{k:02d}", raw_status=status,
                                    start_time=st, last_updated=updated))
    f = spark.createDataFrame(fail_rows, "platform string, instance string, job_id string, job_run_id string, "
                                         "failure_time timestamp_ntz")
    c = spark.createDataFrame(cand_rows, "instance string, job_id string, run_id string, raw_status string, "
                                         "start_time timestamp_ntz, end_time timestamp_ntz, last_updated timestamp_ntz, "
                                         "run_url string")
    runs = spark.createDataFrame([(r[3],) for r in fail_rows], "job_run_id string")
    got = {r.failed_run_id: r.new_run_id for r in healing.adf_retrigger_matches(f, c, runs, DEFAULT_NOW).collect()}
    want = greedy_adf(model_fails, model_cands, {r[3] for r in fail_rows}, DEFAULT_NOW)
    assert got == want and len(want) > 0


def _table(spark, name, *rows):
    return spark.createDataFrame([tuple(row.get(c) for c in column_names(name)) for row in rows], SCHEMAS[name])


def _snapshot_with_reruns(spark):
    """One failure per platform, each healed by one run."""
    def adf(run, pipeline, status, at):
        return {"run_id": run, "pipeline_name": pipeline, "data_factory": "f", "status": status, "run_start": f"2026-11-30T{at}:00Z",
                "last_updated": f"2026-11-30T{at}:30Z", "message": "long text", "observed_at": _t(at)}

    def databricks(run, result, at):
        start = int(_t(at).replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
        return {"run_id": run, "job_id": 7, "workspace_id": "w", "start_time": start, "end_time": start + 1, "observed_at": _t(at),
                "status": ("TERMINATED", result, None, None)}

    def failed(run, instance, job):
        return {"job_run_id": run, "instance_name": instance, "job_id": job, "status": "FAILURE", "as_of_date": DEFAULT_NOW.date(),
                "end_time": _t("09:00")}

    # r1 ran again under p but was last seen under q; r0 and 99 came before the failures.
    tables = {
        "adf_jobs": [{"pipeline_name": "p", "data_factory": "f", "job_type": "ADF", "is_tracking": "Y"}],
        "databricks_jobs": [{"job_id": "7", "workspace_id": "w", "job_type": "Databricks", "is_tracking": "Y"}],
        "job_runs": [failed("f1", "f", "p"), failed("100", "w", "7")],
        "adf_runs": [adf("r0", "p", "Succeeded", "08:00"), adf("f1", "p", "Failed", "08:30"), adf("r1", "p", "Succeeded", "10:00"),
                     adf("r1", "q", "Succeeded", "10:30"), adf("r2", "p", "Succeeded", "11:00")],
        "databricks_runs": [databricks(99, "SUCCESS", "08:00"), databricks(100, "FAILED", "08:30"), databricks(101, "SUCCESS", "10:00")],
    }
    return Snapshot(spark, None, DEFAULT_NOW, {name: _table(spark, name, *tables.get(name, [])) for name in SCHEMAS})


def test_whole_observations_are_not_shuffled_to_find_reruns(spark):
    matches = Cycle(_snapshot_with_reruns(spark)).retriggers
    assert {r["failed_run_id"]: r["new_run_id"] for r in matches.collect()} == {"f1": "r2", "100": "101"}

    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        matches.explain(mode="formatted")
    shuffled = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan.getvalue())
    assert shuffled and not [columns for columns in shuffled if re.search(r"\b(message|parameters|tasks|job_parameters)#", columns)]


def test_recheck_heals_the_same_from_the_feeds_and_from_maintained_observations(spark, scratch):
    snap = _snapshot_with_reruns(spark)
    latest = {"adf": feeds.latest_adf(snap.feed("adf_runs"), snap.adf_jobs), "databricks": feeds.latest_databricks(snap.feed("databricks_runs"))}
    store = StateStore(spark, scratch)
    for version, known in enumerate([None, latest], 1):
        assert {r["platform"]: r["healed"] for r in recheck(snap, store, version, latest=known).collect()} == {"ADF": 1, "Databricks": 1, None: 2}
        assert {r["job_run_id"]: r["status"] for r in store.table("job_runs", version).collect()} == {"r2": "SUCCESS", "101": "SUCCESS"}
