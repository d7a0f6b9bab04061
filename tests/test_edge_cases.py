"""Edge cases of the column functions and operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from runwatch.functions import params, schedule, times
from runwatch.operators import incidents, reports, state

NOW = dt.datetime(2026, 11, 30, 19, 55)


def _one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(col(F.col("v")).alias("r")).first()["r"]


def test_slot_parsing(spark):
    assert _one(spark, schedule.slot_ms, "9:05") == (9 * 60 + 5) * 60_000
    assert _one(spark, schedule.slot_ms, "09:00:30") == (9 * 3600 + 30) * 1000
    for bad in ["24:00", "9h30", "tbd", "", " 09:00", "09:60", "1:2:3:4"]:
        assert _one(spark, schedule.slot_ms, bad) is None, bad


def test_schedule_tokens(spark):
    df = spark.createDataFrame([("09:00, 14:00,",), (None,)], "s string")
    tokens = df.select(F.posexplode(schedule.tokens(F.col("s")))).collect()
    assert [t[1] for t in tokens] == ["09:00", " 14:00", ""]


def test_window_ends_are_inclusive(spark):
    def open_at(slot, when, minutes):
        return _one(spark, lambda c: schedule.in_window(schedule.slot_ms(c), when, minutes), slot)

    day = dt.datetime(2026, 11, 30)
    assert not open_at("09:00", day.replace(hour=8, minute=59, second=59), 180)
    assert open_at("09:00", day.replace(hour=9), 180)
    assert open_at("09:00", day.replace(hour=12), 180)
    assert not open_at("09:00", day.replace(hour=12, second=1), 180)
    assert open_at("23:45", day.replace(hour=0, minute=15), 30)
    assert not open_at("23:45", day.replace(hour=0, minute=15, second=1), 30)


def test_anchor_and_local_slot(spark):
    at = dt.datetime(2026, 11, 30, 2, 30)
    anchor = _one(spark, lambda c: schedule.anchor(schedule.slot_ms(c), schedule.hm_form(c), at), "22:00")
    assert anchor == dt.datetime(2026, 11, 29, 22, 0)
    assert _one(spark, lambda c: schedule.anchor(schedule.slot_ms(c), schedule.hm_form(c), at), "09:00:00") is None
    assert _one(spark, lambda c: schedule.local_slot(c, 330), "22:00") == "03:30:00"
    assert _one(spark, lambda c: schedule.local_slot(c, 330), "09:00") == "14:30:00"


def test_times(spark):
    assert _one(spark, times.iso_time, "2026-11-30T06:00:00.000+05:30") == dt.datetime(2026, 11, 30, 0, 30)
    assert _one(spark, times.iso_time, "2026-11-30 06:00:00.123999") == dt.datetime(2026, 11, 30, 6, 0, 0, 123000)
    for bad in ["", "N/A", "2026-13-01T00:00:00Z", "2026-11-31T00:00:00Z", "2026-11-30T25:00:00Z",
                "2026-11-30T10:61:00Z", " 2026-11-30T06:00:00Z"]:
        assert _one(spark, times.iso_time, bad) is None, bad
    assert _one(spark, lambda c: times.epoch_time(c, "ms"), 1714567890123, "bigint") == dt.datetime(2024, 5, 1, 12, 51, 30, 123000)
    assert _one(spark, times.epoch_time, 1714567890123000, "bigint") == dt.datetime(2024, 5, 1, 12, 51, 30, 123000)
    assert _one(spark, times.epoch_time, 0, "bigint") is None
    assert _one(spark, times.epoch_time, -1, "bigint") is None


def test_minute_boundaries_and_long_running(spark):
    rows = [(dt.datetime(2026, 1, 1, 10, 0, 59), dt.datetime(2026, 1, 1, 10, 1, 0)),
            (dt.datetime(2026, 1, 1, 10, 0, 0), dt.datetime(2026, 1, 1, 10, 0, 59))]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    assert [r[0] for r in df.select(times.minute_boundaries(F.col("s"), F.col("e"))).collect()] == [1, 0]
    cases = [(100, 150), (120, 156), (240, 312), (340, 391)]
    flags = spark.createDataFrame(cases + [(e, d + 1) for e, d in cases] + [(None, 500), (100, None)],
                                  "e int, d bigint").select(reports.long_running(F.col("d"), F.col("e"))).collect()
    assert [f[0] for f in flags] == ["N"] * 4 + ["Y"] * 4 + ["N", "N"]


def _entries(spark, text):
    row = params.with_parameter_entries(spark.createDataFrame([(text,)], "t string"), "t", "e").first()
    return {e["key"]: e["value"] for e in row["e"]}


def test_parameter_shapes(spark):
    assert _entries(spark, '[{"name":"a","default":"1"},{"x":"y"},7,{"name":"n"}]') == {
        "a": "1", "param_1": "y", "param_2": "7", "n": "n"}
    assert _entries(spark, '[{"name":"a","value":"1"},{"name":"a","value":""}]') == {"a": ""}
    assert _entries(spark, '[{"key":"k","value":"v"},{"parameterKey":"p","value":2}]') == {"k": "v", "p": "2"}
    assert _entries(spark, '"abc"') == {"value": "abc"}
    for empty in [None, "null", "[]", "{}", "broken{"]:
        assert _entries(spark, empty) == {}, empty


def test_masking_and_json(spark):
    keys = spark.createDataFrame([("DB_Password", "s3"), ("author", "me"), ("env", "prod"), ("api_token", None)],
                                 "k string, v string")
    masked = {r[0]: r[1] for r in keys.select("k", params.mask_value(F.col("k"), F.col("v"))).collect()}
    assert masked == {"DB_Password": params.MASK, "author": params.MASK, "env": "prod", "api_token": params.MASK}
    maps = spark.createDataFrame([({"b": 'say "hi"', "a": None, "Token": "x"},), (None,), ({},)],
                                 "p map<string,string>")
    texts = [r[0] for r in maps.select(params.adf_parameters_json(F.col("p"))).collect()]
    assert json.loads(texts[0]) == {"Token": params.MASK, "a": None, "b": 'say "hi"'}
    assert texts[0].index('"Token"') < texts[0].index('"a"') < texts[0].index('"b"')
    assert texts[1:] == ["{}", "{}"]


RUNS = ("job_id string, job_run_id string, status string, start_time timestamp_ntz, end_time timestamp_ntz, "
        "created_datetime timestamp_ntz, modified_datetime timestamp_ntz, as_of_date date, run_page_url string, "
        "instance_name string, job_parameters string, schedule string")
OBS = ("platform string, instance string, job_id string, schedule string, anchor timestamp_ntz, run_id string, "
       "status string, start_time timestamp_ntz, end_time timestamp_ntz, error_code string, error_message string, "
       "parameters string, run_url string")


def test_upsert_changes_only_mutable_fields(spark):
    t0 = dt.datetime(2026, 11, 30, 9, 0)
    runs = spark.createDataFrame([("p", "r1", "RUNNING", t0, t0, t0, t0, t0.date(), "u", "f", "{}", "09:00")], RUNS)
    obs = spark.createDataFrame([
        ("ADF", "f", "p", "10:00", None, "r1", "SUCCESS", t0.replace(hour=10), None, "", None, '{"a":"1"}', "u2"),
        ("ADF", "f", "p", "10:00", None, "r2", "FAILURE", t0, t0, "", "boom", "{}", "u3"),
    ], OBS)
    out = {r["job_run_id"]: r for r in state.upsert_runs(runs, obs, NOW).collect()}
    r1 = out["r1"]
    assert (r1.status, r1.end_time, r1.job_parameters, r1.modified_datetime) == ("SUCCESS", None, '{"a":"1"}', NOW)
    assert (r1.start_time, r1.schedule, r1.run_page_url, r1.created_datetime) == (t0, "09:00", "u", t0)
    r2 = out["r2"]
    assert (r2.created_datetime, r2.modified_datetime, r2.as_of_date, r2.run_page_url) == (NOW, NOW, NOW.date(), "u3")
    failures = state.log_failures(spark.createDataFrame([], state_schema("failure_logs")), obs, NOW)
    again = state.log_failures(failures, obs, NOW + dt.timedelta(minutes=5))
    assert [r.job_run_id for r in again.collect()] == ["r2"]
    assert again.first().failed_time == NOW


def state_schema(name):
    from runwatch.sources.tables import SCHEMAS
    return SCHEMAS[name]


def test_two_failures_of_one_pipeline_make_one_incident_two_alerts(spark):
    end = dt.datetime(2026, 11, 30, 19, 0)
    failures = spark.createDataFrame([
        ("f", "p", "r2", end, end, "second", "u2"), ("f", "p", "r1", end, end, "first", "u1"),
        ("f", "q", "r3", end, None, "other", "u3"),
    ], "instance string, job_id string, run_id string, start_time timestamp_ntz, end_time timestamp_ntz, "
       "error_message string, run_url string")
    adf_jobs = spark.createDataFrame([
        ("p", "f", "Sales", 1), ("p", "f", "Other", None), ("q", "f", None, None),
    ], "pipeline_name string, data_factory string, data_product string, incident_creation int")
    products = spark.createDataFrame([("Sales", None, None, "CI-1"), ("Default", "Ops", "ops1", "CI-D")],
                                     "data_product string, poc string, poc_mudid string, cmdb_ci string")
    log = spark.createDataFrame([], "instance string, pipeline string, incident string, created_dt timestamp_ntz")
    policy = incidents.incident_policy(failures, adf_jobs)
    decisions = {r.run_id: r.decision for r in incidents.decide_incidents(policy, failures, log, NOW).collect()}
    assert decisions == {"r1": "create", "r2": "duplicate", "r3": "disabled"}
    routed = {r.run_id: r for r in incidents.route_owner(policy, products).collect()}
    assert (routed["r1"].used_row, routed["r1"].assigned_to, routed["r1"].cmdb_ci) == ("Sales", None, "CI-1")
    assert routed["r1"].contact == "Data platform on-call"
    assert (routed["r3"].used_row, routed["r3"].assigned_to, routed["r3"].contact) == ("Default", "ops1", "Ops")
    d = incidents.decide_incidents(policy, failures, log, NOW)
    tickets = incidents.incident_payloads(d, policy, incidents.route_owner(policy, products), failures).collect()
    assert [t.run_id for t in tickets] == ["r1"] and tickets[0].assigned_to is None
    assert tickets[0].short_description == "Sales | p has failed on 01-Dec-2026. Please take action."
    alerts = {a.run_id: a.incidentNumber for a in
              incidents.adf_alerts(d, policy, incidents.route_owner(policy, products), failures).collect()}
    assert alerts == {"r1": incidents.PENDING_LABEL, "r2": incidents.PENDING_LABEL, "r3": incidents.DISABLED_LABEL}


def test_incident_day_follows_india_time(spark):
    failures = spark.createDataFrame([("f", "p", "r1", None, None, "x", "u")],
                                     "instance string, job_id string, run_id string, start_time timestamp_ntz, "
                                     "end_time timestamp_ntz, error_message string, run_url string")
    policy = spark.createDataFrame([("r1", "f", "p", 1, "Sales")],
                                   "run_id string, instance string, job_id string, incident_creation int, data_product string")
    log = spark.createDataFrame([("f", "p", "INC0000000001", dt.datetime(2026, 11, 30, 18, 29))],
                                "instance string, pipeline string, incident string, created_dt timestamp_ntz")
    at_1831 = incidents.decide_incidents(policy, failures, log, dt.datetime(2026, 11, 30, 18, 31)).first()
    at_1828 = incidents.decide_incidents(policy, failures, log, dt.datetime(2026, 11, 30, 18, 28)).first()
    assert at_1831.decision == "create"
    assert (at_1828.decision, at_1828.existing_incident) == ("duplicate", "INC0000000001")
