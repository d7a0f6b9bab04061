"""State in buckets, its old versions, and monitoring that keeps running. All rows built here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from runwatch.sources.state_store import Merged, StateStore, _below, fresh_folder
from runwatch.streaming import monitor
from sql_compare import bag, spark_rows
from table_folders import data_dir


def newest(old, rows):
    return (rows if old is None else old.unionByName(rows)).groupBy("id").agg(F.max("n").alias("n"))


def changed(spark, rows, before):
    return {"t": Merged("id", spark.createDataFrame(rows, "id long, n long"), newest, before)}


def content(store, version):
    return {r["id"]: r["n"] for r in store.table("t", version).collect()}


def test_a_version_writes_only_the_buckets_that_change(spark, scratch):
    store = StateStore(spark, scratch)
    store.commit(1, changed(spark, [(i, 1) for i in range(1000)], None))
    store.commit(2, changed(spark, [(7, 2), (8, 2), (2000, 2)], 1))
    store.commit(3, changed(spark, [], 2))
    own = [f for f in store.folders("t", 2) if "v=000000000002" in f]
    assert 0 < len(own) <= 3 and len(store.folders("t", 2)) == 64 and store.folders("t", 3) == StateStore(spark, scratch).folders("t", 2)
    expected = {i: 1 for i in range(1000)} | {7: 2, 8: 2, 2000: 2}
    assert content(store, 3) == expected and content(store, 1) == {i: 1 for i in range(1000)}


def test_retired_versions_leave_the_others_whole(spark, scratch):
    store = StateStore(spark, scratch)
    for version in range(1, 8):
        before = version - 1 or None
        store.commit(version, changed(spark, [(i, version) for i in (range(300) if version == 1 else [version])], before) | {"u": spark.range(version)})
        store.retire(2)
    expected = {i: 1 for i in range(300)} | {i: i for i in range(2, 8)}
    again = StateStore(spark, scratch)
    assert sorted(again.versions()) == [6, 7] and content(again, 7) == expected and content(again, 6) == expected | {7: 1}
    assert store.retire(2) == [] and again.table("u", 6).count() == 6
    # Of the retired versions only buckets remain that newer ones need.
    needed = {f for v in (6, 7) for f in again.folders("t", v)}
    for version in range(1, 6):
        for attempt in _below(spark, again.version_path(version)):
            assert all(f in needed for table in _below(spark, attempt) for f in _below(spark, table))
    assert StateStore(spark, scratch).retire(1) == [] and sorted(again.versions()) == [6, 7]  # it wrote none of them


def test_an_empty_table_in_buckets_has_its_columns(spark, scratch):
    store = StateStore(spark, scratch)
    store.commit(1, changed(spark, [], None))
    store.commit(2, changed(spark, [(1, 1)], 1))
    assert store.table("t", 1).columns == ["id", "n"] and content(store, 1) == {} and content(store, 2) == {1: 1}


def test_monitoring_runs_until_stopped_and_goes_on(spark):
    root, start = data_dir("sf0.001"), dt.datetime(2026, 11, 30, 19, 45)
    out = fresh_folder(spark, "running")
    now = [start + dt.timedelta(minutes=6)]
    for tick in (1, 2):
        query = monitor.keep_monitoring(spark, root, out, start, every="1 second", clock=lambda: now[0], keep=1, with_recheck=False)
        store = StateStore(spark, f"{out}/state")
        patience = time.monotonic() + 300
        while not store.is_committed(10 * tick) and query.isActive and time.monotonic() < patience:
            time.sleep(1)
        query.stop()  # perhaps in the middle of the next round
        assert store.is_committed(10 * tick)
        now[0] += dt.timedelta(minutes=5)
    once = monitor.monitor_stream(spark, root, start, start + dt.timedelta(minutes=10))
    assert bag(spark_rows(StateStore(spark, f"{out}/state").table("job_runs", 20))) == bag(spark_rows(once))
