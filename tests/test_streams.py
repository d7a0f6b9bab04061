"""Streams equal their batch counterparts, whatever the batch sizes, across restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from table_folders import data_dir
from sql_compare import bag, spark_rows
from runwatch.operators import feeds
from runwatch.sources.state_store import fresh_folder
from runwatch.sources.tables import Snapshot, read_table
from runwatch.streaming import monitor


@pytest.fixture(scope="module")
def landing(spark):
    """The sf0.001 feeds split into four files each, in landing order, plus a
    repeated copy of the first file's rows in a later file."""
    root = data_dir("sf0.001")
    folder = fresh_folder(spark, "landing")
    sources = {}
    for name in ("adf_runs", "databricks_runs"):
        df = read_table(spark, root, name)
        ordered = df.withColumn("_part", F.ntile(4).over(Window.orderBy("observed_at", F.col("run_id").cast("string"))))
        for k in range(1, 5):
            ordered.filter(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(f"{folder}/{name}/part{k}")
        ordered.filter(F.col("_part") == 1).drop("_part").limit(5).coalesce(1).write.parquet(f"{folder}/{name}/part5")
        sources[name] = f"{folder}/{name}/*"
    return root, sources


def _same(a, b):
    assert a.columns == b.columns
    assert bag(spark_rows(a)) == bag(spark_rows(b))


def test_monitor_stream_resumes_to_the_same_state(spark):
    root = data_dir("sf0.001")
    start, end = dt.datetime(2026, 11, 30, 19, 40), dt.datetime(2026, 11, 30, 19, 50)
    whole_out = fresh_folder(spark, "whole")
    whole = monitor.monitor_stream(spark, root, start, end, out=whole_out)
    out = fresh_folder(spark, "resume")
    monitor.monitor_stream(spark, root, start, dt.datetime(2026, 11, 30, 19, 45), out=out)
    resumed = monitor.monitor_stream(spark, root, start, end, out=out)
    _same(whole.drop("created_datetime", "modified_datetime"), resumed.drop("created_datetime", "modified_datetime"))
    # The newest observations kept from tick to tick equal a full reduction.
    from runwatch.sources.state_store import StateStore

    store = StateStore(spark, f"{whole_out}/state")
    snap = Snapshot(spark, root, end)
    _same(store.table("latest_adf", 20), feeds.latest_adf(snap.feed("adf_runs"), snap.adf_jobs))
    _same(store.table("latest_databricks", 20), feeds.latest_databricks(snap.feed("databricks_runs")))


def test_monitor_stream_equals_separate_platform_cycles(spark):
    from runwatch.plans.cycle import monitor_cycle
    from runwatch.sources.state_store import StateStore

    root = data_dir("sf0.01")
    start, end = dt.datetime(2026, 11, 30, 19, 45), dt.datetime(2026, 11, 30, 19, 55)
    streamed = monitor.monitor_stream(spark, root, start, end)
    store = StateStore(spark, fresh_folder(spark, "separate"))
    snap = Snapshot(spark, root, start)
    version = 0
    for k in (1, 2):
        snap = snap.with_tables(now=start + dt.timedelta(minutes=5 * k))
        for platform in ("ADF", "Databricks"):
            version += 1
            runs, failures = monitor_cycle(snap, platform, store, fresh_folder(spark, "outbox"), version)
            snap = snap.with_tables(job_runs=runs, failure_logs=failures,
                                    alert_log=store.table("alert_log", version) if platform == "Databricks"
                                    else snap.alert_log)
    _same(streamed, snap.job_runs)
