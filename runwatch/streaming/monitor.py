"""The monitoring stream: poll cycles every five minutes over the landing feeds.

Both feeds are read as streams and landed batch by batch.  Cycles run at
fixed clock ticks ``start + 5 min * k``; each tick's cycles see the landed
observations up to their ``now`` and the state the previous tick committed.
A tick's state version id is derived from ``k``, so a replayed or resumed
run recomputes nothing that was committed and never commits a tick twice.
A tick with no new observations still runs, since slots open and runs age
with the clock.  The newest observation per run is kept in hash buckets from tick to
tick: a tick reads and rewrites only the buckets of runs that landed since the
previous one, so its cost follows the changes and not the runs ever seen.  Old
versions can be retired as new ones come.  The self-healing pass runs every third tick (15 minutes),
after that tick's cycles, as the single writer of the same state.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runwatch.config import DEFAULT_POLICY, Policy
from runwatch.operators import feeds
from runwatch.plans.cycle import monitor_cycle, recheck
from runwatch.sources.state_store import Merged, StateStore, fresh_folder
from runwatch.sources.tables import SCHEMAS, Snapshot, column_names, ts_lit
from runwatch.streaming.feeds import _run, _start
from runwatch.streaming.sources import feed_stream, read_batches, write_batch

log = logging.getLogger("runwatch.monitor")

DEFAULT_START = dt.datetime(2026, 11, 30, 19, 10, 0)
DEFAULT_END = dt.datetime(2026, 11, 30, 19, 55, 0)
POLL = dt.timedelta(minutes=5)
RECHECK_EVERY = 3  # ticks: fifteen minutes
STEP_CYCLES, STEP_RECHECK = 0, 2


def ticks(start: dt.datetime, end: dt.datetime) -> list[tuple[int, dt.datetime]]:
    out, k = [], 1
    while start + POLL * k <= end:
        out.append((k, start + POLL * k))
        k += 1
    return out


def land_feeds(spark: SparkSession, root: str, out: str, sources: dict | None = None, max_files: int | None = None,
               trigger: dict | None = None) -> None:
    """Read both feeds as streams and land their rows under ``<out>/landed``."""
    sources = sources or {}
    for name in ("adf_runs", "databricks_runs"):
        def sink(batch: DataFrame, batch_id: int, name: str = name) -> None:
            write_batch(batch, f"{out}/landed/{name}", batch_id)

        _run(_start(feed_stream(spark, root, name, sources.get(name), max_files), sink,
                    f"{out}/_checkpoints/{name}", trigger))


def landed(spark: SparkSession, out: str, name: str) -> DataFrame:
    table = read_batches(spark, f"{out}/landed/{name}")
    if table is None:
        return spark.createDataFrame([], SCHEMAS[name])
    return table.select(*column_names(name))


def run_ticks(spark: SparkSession, root: str, out: str, start: dt.datetime, end: dt.datetime, with_recheck: bool,
              clock: Callable[[], dt.datetime] | None = None, policy: Policy = DEFAULT_POLICY, keep: int | None = None,
              store: StateStore | None = None) -> int | None:
    """Run every tick up to ``min(end, clock())``; returns the last committed version.

    Ticks committed by an earlier run are passed over, but for the last,
    whose outbox or recheck may be missing.  The first new tick then reduces
    all landed rows again, as some may have landed late in the meantime.
    With ``keep``, only that many of the newest versions stay (those that
    ``store``, which may outlive this call, did not write stay as well).
    """
    store = store or StateStore(spark, f"{out}/state")
    base = Snapshot(spark, root, start, overrides={
        "adf_runs": landed(spark, out, "adf_runs"), "databricks_runs": landed(spark, out, "databricks_runs"),
    })
    limit = min(end, clock()) if clock else end
    previous: int | None = None
    latest_version: int | None = None
    last_now: dt.datetime | None = None
    done = (store.latest_batch() or 0) // 10
    for k, now in ticks(start, end):
        if now > limit:
            break
        if k < done:
            continue
        landed_adf = base.table("adf_runs").filter(_landed_between(last_now, now))
        landed_dbx = base.table("databricks_runs").filter(_landed_between(last_now, now))
        latest = {
            "adf": Merged("run_id", landed_adf, before=latest_version, merge=lambda old, rows: feeds.latest_adf(
                rows, base.adf_jobs) if old is None else feeds.merge_latest_adf(old, rows, base.adf_jobs)),
            "databricks": Merged("run_id", landed_dbx, before=latest_version, merge=lambda old, rows: feeds.latest_databricks(
                rows) if old is None else feeds.merge_latest_databricks(old, rows)),
        }
        last_now = now
        state = {} if previous is None else {
            t: store.table(t, previous) for t in ("job_runs", "failure_logs", "alert_log")
            if _has(store, t, previous)
        }
        snap = base.with_tables(now=now, **state)
        outbox = read_batches(spark, f"{out}/outbox")
        pending = None if outbox is None else outbox.filter(F.col("kind") == "incident")
        # The ADF and Databricks cycles of a tick touch disjoint runs, so they
        # are committed as one version.
        cycle_version = k * 10 + STEP_CYCLES
        monitor_cycle(snap, ("ADF", "Databricks"), store, f"{out}/outbox", cycle_version, policy, pending=pending,
                      latest=latest)
        previous = latest_version = cycle_version
        if with_recheck and k % RECHECK_EVERY == 0:
            snap = snap.with_tables(**{t: store.table(t, cycle_version)
                                       for t in ("job_runs", "failure_logs", "alert_log")})
            recheck(snap, store, k * 10 + STEP_RECHECK, policy, latest={
                "adf": store.table("latest_adf", cycle_version),
                "databricks": store.table("latest_databricks", cycle_version)})
            previous = k * 10 + STEP_RECHECK
        if k == done:
            latest_version = last_now = None
        log.info("tick %d at %s committed as version %d", k, now, previous)
        if keep:
            store.retire(max(keep, 2) if with_recheck else keep)  # a recheck's version needs its cycle's
    return previous


def _landed_between(after: dt.datetime | None, until: dt.datetime):
    """Rows landed in (after, until]: each tick merges only what landed since the last."""
    cond = F.col("observed_at") <= ts_lit(until)
    return cond if after is None else cond & (F.col("observed_at") > ts_lit(after))


def _has(store: StateStore, table: str, version: int) -> bool:
    try:
        store.table(table, version)
        return True
    except KeyError:
        return False


def monitor_stream(spark: SparkSession, root: str, start: dt.datetime = DEFAULT_START,
                   end: dt.datetime = DEFAULT_END, out: str | None = None, sources: dict | None = None,
                   max_files: int | None = None, clock: Callable[[], dt.datetime] | None = None) -> DataFrame:
    """ADF then Databricks poll cycles every five minutes; returns the final job_runs."""
    out = out or fresh_folder(spark, "monitor_stream")
    land_feeds(spark, root, out, sources, max_files)
    last = run_ticks(spark, root, out, start, end, with_recheck=False, clock=clock)
    if last is None:
        return Snapshot(spark, root, end).job_runs
    return StateStore(spark, f"{out}/state").table("job_runs", last)


def recheck_stream(spark: SparkSession, root: str, start: dt.datetime = DEFAULT_START,
                   end: dt.datetime = DEFAULT_END, out: str | None = None, sources: dict | None = None,
                   max_files: int | None = None, clock: Callable[[], dt.datetime] | None = None) -> DataFrame:
    """The monitoring stream with the healing pass every fifteen minutes; healed totals."""
    out = out or fresh_folder(spark, "recheck_stream")
    land_feeds(spark, root, out, sources, max_files)
    run_ticks(spark, root, out, start, end, with_recheck=True, clock=clock)
    store = StateStore(spark, f"{out}/state")
    passes = [store.table("healed", k * 10 + STEP_RECHECK) for k, _ in ticks(start, end)
              if k % RECHECK_EVERY == 0 and store.is_committed(k * 10 + STEP_RECHECK)]
    healed = spark.createDataFrame([("ADF", 0), ("Databricks", 0), (None, 0)], "platform string, healed bigint")
    for p in passes:
        healed = healed.unionByName(p.select("platform", "healed"))
    return healed.groupBy("platform").agg(F.sum("healed").cast("bigint").alias("healed"))


def keep_monitoring(spark: SparkSession, root: str, out: str, start: dt.datetime, every: str = "5 minutes", sources: dict | None = None,
                    clock: Callable[[], dt.datetime] = lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                    keep: int = 12, with_recheck: bool = True) -> StreamingQuery:
    """Monitor until the returned query is stopped.

    A timed trigger lands what the feeds brought and runs the ticks that are due by ``clock``,
    whether or not anything landed.  Started again with the same ``out`` and ``start``, it goes on
    after the last committed tick and makes up for those missed.  The newest ``keep`` versions stay.
    """
    store = StateStore(spark, f"{out}/state")

    def tick(_: DataFrame, __: int) -> None:
        land_feeds(spark, root, out, sources)
        run_ticks(spark, root, out, start, clock(), with_recheck, keep=keep, store=store)

    timer = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return timer.writeStream.foreachBatch(tick).option("checkpointLocation", f"{out}/_checkpoints/clock").trigger(processingTime=every).start()


def retire_state_versions(spark: SparkSession, root: str, start: dt.datetime = DEFAULT_START, end: dt.datetime = DEFAULT_END,
                          keep: int = 3, out: str | None = None) -> DataFrame:
    """Poll cycles every five minutes that leave only the ``keep`` newest versions of the state.

    Returns a row for each table of each remaining version: version, table_name, cycle_time, rows.
    """
    out = out or fresh_folder(spark, "retire_state_versions")
    land_feeds(spark, root, out)
    run_ticks(spark, root, out, start, end, with_recheck=False, keep=keep)
    store = StateStore(spark, f"{out}/state")
    found = spark.createDataFrame([], "version long, table_name string, cycle_time timestamp_ntz, rows long")
    for batch in store.versions():
        found = found.unionByName(store.manifest(batch).filter(F.col("table_name").isin("job_runs", "failure_logs")).select(
            F.lit(batch // 10).cast("long").alias("version"), "table_name", ts_lit(start + POLL * (batch // 10)).alias("cycle_time"), "rows"))
    return found
