"""Laws: replays change nothing, secrets never leave, publications agree with queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from table_folders import data_dir
from sql_compare import bag, spark_rows
from runwatch.functions import params
from runwatch.operators import state
from runwatch.plans import jobs
from runwatch.plans.cycle import Cycle
from runwatch.sources.state_store import fresh_folder, read_batches_count
from runwatch.sources.tables import Snapshot

NOW = dt.datetime(2026, 11, 30, 19, 55)


def test_replaying_an_upsert_changes_only_modified_times(spark):
    snap = Snapshot(spark, data_dir("sf0.01"), NOW)
    observed = Cycle(snap).observed_all
    once = state.upsert_runs(snap.job_runs, observed, NOW)
    later = NOW + dt.timedelta(minutes=5)
    twice = state.upsert_runs(once, observed, later)
    assert bag(spark_rows(once.drop("modified_datetime"))) == bag(spark_rows(twice.drop("modified_datetime")))


def test_replayed_outbox_adds_nothing(spark):
    root = data_dir("sf0.1")
    out = fresh_folder(spark, "outbox") + "/outbox"
    first = jobs.outbox_messages(spark, root, NOW, out=out, batch_id=1)
    assert first.count() > 0
    assert first.count() == first.select("kind", "run_id").distinct().count()
    jobs.outbox_messages(spark, root, NOW, out=out, batch_id=1)
    jobs.outbox_messages(spark, root, NOW, out=out, batch_id=2)
    assert read_batches_count(spark, out) == first.count()


def test_no_secret_value_reaches_the_run_feed(spark):
    root = data_dir("sf0.01")
    snap = Snapshot(spark, root, NOW)
    secrets = snap.adf_runs.select(F.explode("parameters").alias("k", "v")).filter(
        params.is_secret_key(F.col("k")) & F.col("v").isNotNull() & (F.length("v") >= 6)
        & (F.col("v") != params.MASK)
    ).select("v").distinct()
    assert secrets.count() > 0
    feed = jobs.ingest_adf_runs(spark, root).select("parameters")
    leaked = feed.join(secrets, F.col("parameters").contains(F.col("v")), "left_semi")
    assert leaked.count() == 0
    entries = jobs.normalize_parameters(spark, root)
    secret_rows = entries.filter(params.is_secret_key(F.col("param_key")))
    assert secret_rows.count() > 0
    assert secret_rows.filter(~F.col("param_value").eqNullSafe(F.lit(params.MASK))).count() == 0


def test_publications_agree_with_their_queries(spark):
    root = data_dir("sf0.01")
    views = {r.view_name: r.rows for r in jobs.publish_report_views(spark, root, NOW).collect()}
    for name, count in views.items():
        assert spark.table(name).count() == count
    assert views["runs_report"] == jobs.runs_report(spark, root, NOW).count()
    datasets = {r.dataset: r.rows for r in jobs.dashboard_refresh(spark, root, NOW).collect()}
    assert datasets["run_details"] == jobs.run_details(spark, root, NOW).count()
    assert datasets["status_kpis"] == jobs.status_kpis(spark, root, NOW).count()
    assert datasets["daily_trends"] == jobs.daily_trends(spark, root, NOW).count()
    assert datasets["long_running_panel"] == jobs.long_running_panel(spark, root, NOW).count()
