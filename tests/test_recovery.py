"""Late rows, crashed commits and exact values. All runs, tickets and parameters built here are made up for the tests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from runwatch.functions import params
from runwatch.operators import feeds, incidents
from runwatch.plans import jobs
from runwatch.sources.state_store import StateStore, append_new
from runwatch.sources.tables import SCHEMAS, read_table

NOW = dt.datetime(2026, 11, 30, 12, 0)


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_commit_after_a_crash_left_an_empty_manifest(spark, scratch):
    spark.createDataFrame([], "batch_id bigint, table_name string, rows bigint, path string").write.parquet(f"{scratch}/v=000000000001/_manifest")
    store = StateStore(spark, scratch)
    assert store.latest_batch() is None and not store.is_committed(1)
    store.commit(1, {"t": spark.range(3)})
    assert StateStore(spark, scratch).table("t").count() == 3


def test_manifest_is_read_whatever_an_earlier_crash_left_beside_it(spark, scratch):
    manifest = Path(scratch, "v=000000000001", "_manifest")
    manifest.mkdir(parents=True)
    left = pa.schema([("batch_id", pa.int64()), ("table_name", pa.string()), ("rows", pa.int64())])
    pq.write_table(left.empty_table(), manifest / "part-0.parquet")  # sorts before all that Spark writes
    StateStore(spark, scratch).commit(1, {"t": spark.range(3)})
    assert StateStore(spark, scratch).table("t").count() == 3


def test_outbox_after_a_crash_holds_each_message_once(spark, scratch):
    messages = spark.range(10).select(F.col("id").cast("string").alias("message_id"))
    messages.limit(4).write.parquet(f"{scratch}/batch=000000000001")
    spark.createDataFrame([], messages.schema).write.parquet(f"{scratch}/batch=000000000002")
    for batch in (1, 2, 1):
        append_new(spark, scratch, messages, "message_id", batch)
    assert rows_of(spark.read.parquet(scratch).select("message_id")) == rows_of(messages)


def test_a_pending_ticket_makes_later_failures_duplicates(spark):
    policy = spark.createDataFrame([("r1", "f", "p", 1, "x")], "run_id string, instance string, job_id string, incident_creation int, data_product string")
    failures = spark.createDataFrame([("r1", NOW)], "run_id string, end_time timestamp_ntz")
    log = spark.createDataFrame([("f", "p", None, NOW)], SCHEMAS["incident_log"])
    assert incidents.decide_incidents(policy, failures, log, NOW).first()["decision"] == "duplicate"
    assert incidents.decide_incidents(policy, failures, log.limit(0), NOW).first()["decision"] == "create"


def test_registrations_are_added_once_and_without_credentials(spark, sf0001):
    registry = jobs.register_jobs(spark, sf0001)
    assert not {"ciid", "client_secret"} & set(registry.columns)
    known = read_table(spark, sf0001, "adf_jobs")
    keys = ["data_factory", "pipeline_name"]
    asked = read_table(spark, sf0001, "new_registrations").filter("kind = 'adf_job'").select(
        F.col("instance_name").alias(keys[0]), F.trim("job_id").alias(keys[1])).distinct()
    new = asked.join(known.select(F.trim(keys[0]).alias(keys[0]), F.trim(keys[1]).alias(keys[1])), keys, "left_anti").count()
    assert registry.count() == known.count() + new


def test_confirmed_tickets_are_logged_once(spark, sf0001):
    log, old = jobs.record_incidents(spark, sf0001), read_table(spark, sf0001, "incident_log")
    replies = read_table(spark, sf0001, "ticket_replies").select("message_id", F.col("data_factory").alias("instance"), F.col("pipeline_name").alias("job_id"))
    assert log.count() >= old.count()
    assert incidents.record_incidents(log, replies.distinct(), read_table(spark, sf0001, "ticket_replies")).count() == log.count()


def test_rows_less_than_a_millisecond_apart_are_different(spark):
    times = [(dt.datetime(2026, 1, 1, 0, 0, 0, 100),), (dt.datetime(2026, 1, 1, 0, 0, 0, 600),)]
    table = spark.createDataFrame(times, "t timestamp_ntz")
    assert table.select(feeds.row_hash(table)).distinct().count() == 2


def test_a_repeated_parameter_keeps_its_last_value(spark):
    texts = spark.createDataFrame([('{"a":1,"b":{"z":1,"y":2},"a":"x"}',), ('{"a":',)], "text string")
    found = [r["e"] for r in params.with_parameter_entries(texts, "text", "e").collect()]
    assert sorted(map(tuple, found[0])) == [("a", "x"), ("b", '{"z":1,"y":2}')] and found[1] == []


def test_archived_rows_are_in_the_new_history(spark, sf0001, scratch):
    moved = jobs.archive_runs(spark, sf0001, out=scratch)
    assert StateStore(spark, scratch).table("run_history").count() == read_table(spark, sf0001, "run_history").count() + moved.count()


def test_monitor_latency_counts_each_final_run_once(spark, sf0001):
    report = jobs.monitor_latency_report(spark, sf0001).collect()
    assert report and all(r["failures"] <= r["runs"] and r["avg_minutes"] <= r["max_minutes"] for r in report)
    assert all(r["cycle_start"].minute % 5 == 0 and r["cycle_start"].second == 0 for r in report)
