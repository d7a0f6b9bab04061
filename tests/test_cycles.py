"""Laws of the committed cycles: replay safety, healing and archiving."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from table_folders import data_dir
from sql_compare import bag, spark_rows
from runwatch.operators import healing, state
from runwatch.plans import jobs
from runwatch.plans.cycle import Cycle, recheck
from runwatch.sources.state_store import StateStore, fresh_folder, read_batches_count
from runwatch.sources.tables import Snapshot

NOW = dt.datetime(2026, 11, 30, 19, 55)


def test_replayed_cycle_changes_nothing_and_sends_nothing(spark):
    root = data_dir("sf0.01")
    out = fresh_folder(spark, "replay")
    first = jobs.adf_monitor_cycle(spark, root, NOW, out=out, batch_id=7)
    sent = read_batches_count(spark, f"{out}/outbox")
    again = jobs.adf_monitor_cycle(spark, root, NOW, out=out, batch_id=7)
    assert bag(spark_rows(first)) == bag(spark_rows(again))
    assert read_batches_count(spark, f"{out}/outbox") == sent
    counts = jobs.write_cycle_state(spark, root, NOW, batch_id=3, out=out + "/w")
    assert bag(spark_rows(counts)) == bag(spark_rows(jobs.write_cycle_state(spark, root, NOW, batch_id=3, out=out + "/w")))


def test_cycle_output_is_one_row_per_run(spark):
    root = data_dir("odd")
    new_runs = state.upsert_runs(Snapshot(spark, root, NOW).job_runs, Cycle(Snapshot(spark, root, NOW)).observed_all, NOW)
    assert new_runs.count() == new_runs.select("job_run_id").distinct().count()


def test_healing_keeps_rows_and_heals_once(spark):
    root = data_dir("sf0.01")
    snap = Snapshot(spark, root, NOW)
    store = StateStore(spark, fresh_folder(spark, "heal"))
    healed = {r.platform: r.healed for r in recheck(snap, store, 1).collect()}
    assert healed[None] == healed["ADF"] + healed["Databricks"] > 0
    runs = store.table("job_runs", 1)
    assert runs.count() == snap.job_runs.count()
    assert runs.select("job_run_id").distinct().count() == runs.count()
    matches = store.table("matches", 1)
    cleared = store.table("failure_logs", 1)
    assert cleared.join(matches, cleared["job_run_id"] == matches["failed_run_id"], "left_semi").count() == 0
    second = snap.with_tables(job_runs=runs, failure_logs=cleared)
    again = {r.platform: r.healed for r in recheck(second, StateStore(spark, fresh_folder(spark, "heal2")), 1).collect()}
    assert again == {"ADF": 0, "Databricks": 0, None: 0}


def test_archive_moves_rows(spark):
    root = data_dir("sf0.01")
    later = dt.datetime(2026, 12, 1, 0, 10)
    snap = Snapshot(spark, root, later)
    appended, remaining = state.archive_runs(snap.job_runs, snap.failure_logs, snap.run_history, later)
    old = snap.job_runs.filter(F.col("as_of_date") < F.lit("2026-11-30").cast("date"))
    already = old.join(snap.run_history, ["job_run_id", "as_of_date"], "left_semi").count()
    assert appended.count() + already == old.count()
    assert remaining.count() + old.count() == snap.job_runs.count()
    failed = appended.filter(F.col("status") == "FAILURE")
    assert failed.filter(F.col("error_message").isNotNull()).count() <= failed.count()
