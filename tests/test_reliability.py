"""Outages and duration estimates against independent SQL, and outages against a walk through each job's runs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from runwatch.functions import params
from runwatch.operators import dashboard, reliability
from runwatch.plans import jobs
from sql_compare import assert_same
from table_folders import data_dir

NOW = dt.datetime(2026, 11, 30, 12, 0)
RUNS = "instance string, job_id string, run_id string, status string, start_time timestamp_ntz, end_time timestamp_ntz"


# In the odd tables two different observations of one run are equally new, so its state there is open.
@pytest.mark.parametrize("job, sql, scale", [
    (jobs.outage_report, reliability.OUTAGE_REPORT_SQL, "sf0.01"),
    *((job, sql, scale) for scale in ("sf0.01", "odd") for job, sql in (
        (jobs.estimate_calibration, reliability.ESTIMATE_CALIBRATION_SQL), (jobs.run_details, dashboard.RUN_DETAILS_SQL)))])
def test_reports_equal_their_sql(spark, job, sql, scale):
    assert_same(job(spark, data_dir(scale)), data_dir(scale), sql)


def test_outages_equal_a_walk_through_the_runs(spark):
    # Made up for the test: two jobs with many runs at the same time, over several days.
    choose = random.Random(1)
    rows = [("f", f"p{choose.randint(0, 1)}", f"r{i:03d}", choose.choice(["SUCCESS", "FAILURE", "FAILURE", "RUNNING"]),
             NOW - dt.timedelta(hours=choose.randint(0, 60)), choose.choice([None, NOW, dt.datetime(1, 1, 1)])) for i in range(200)]
    expected, down = [], {}
    for instance, job, run, status, start, end in sorted(rows, key=lambda r: (r[4], r[2])):
        finish = end if end and end.year > 1 else start
        if status == "FAILURE":
            down[job] = (*down[job][:2], down[job][2] + 1) if job in down else (run, finish, 1)
        elif status == "SUCCESS" and job in down:
            expected.append((job, *down.pop(job), run, finish))
    expected += [(job, *found, None, None) for job, found in down.items()]
    table = spark.createDataFrame(rows, RUNS)
    found = reliability.outages(table, table.limit(0), NOW).collect()
    assert sorted((r["job_id"], r["first_run_id"], r["down_since"], r["failed_runs"], r["recovered_by"], r["recovered_at"]) for r in found) == sorted(expected)
    assert all(r["minutes_down"] == max(0, int(((r["recovered_at"] or NOW) - r["down_since"]).total_seconds() // 60)) for r in found)


def test_only_whole_json_texts_have_parameters(spark):
    texts = ["{'a': 1}", '{"a":1} x', '{"a":1},{"b":2}', "1,2]", '{"a":1}}', '{"a":1}', "7"]
    found = params.with_parameter_entries(spark.createDataFrame([(t,) for t in texts], "t string"), "t", "e").collect()
    assert [[tuple(e) for e in r["e"]] for r in found] == [[]] * 5 + [[("a", "1")], [("value", "7")]]
