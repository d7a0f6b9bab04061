"""Versioned, replay-safe storage of the monitoring state on Parquet.

Parquet tables cannot be updated in place, so each committed cycle writes
its tables to a new version folder ``<root>/v=<batch_id>/<table>`` and marks
the version complete last by writing a small manifest (table name, row
count, batch id).  Readers resolve the newest version that has a manifest,
so they see either the old set of tables or the new one, never a mix.
Committing a batch id that already has a manifest is a no-op, which makes a
replayed cycle idempotent.

A large table of which each version changes few rows is kept in hash buckets:
a version writes the buckets that changed, and its manifest names the folders of
the others where earlier versions left them.  ``retire`` deletes old versions
and what no newer one needs.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("runwatch.state")

MANIFEST = "_manifest"
MANIFEST_SCHEMA = "batch_id bigint, table_name string, rows bigint"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        sc_dir = spark.sparkContext.getCheckpointDir()
        configured = sc_dir
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; runwatch writes its tables under it")
    return str(configured).rstrip("/")


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared checkpoint root for one run of ``job``."""
    return f"{shared_root(spark)}/runwatch/{job}/{uuid.uuid4().hex}"


def write_aside(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of ``job`` and read from there.

    It is computed once for all its uses, and joins know its real size: a large
    table need not be shuffled to meet a small one.
    """
    path = fresh_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str, schema: str | None = None) -> bool:
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        reader.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


@dataclass(frozen=True)
class Merged:
    """A table in hash buckets of ``key``, given by what changes since version ``before`` (None: since nothing).

    ``merge`` makes the new rows out of earlier ones and ``changes``, which need only have ``key``
    in common with them; rows of one key must not depend on others.
    """

    key: str
    changes: DataFrame
    merge: Callable[[DataFrame | None, DataFrame], DataFrame]
    before: int | None = None
    buckets: int = 64

    def bucket(self, df: DataFrame) -> Column:
        return F.pmod(F.xxhash64(df[self.key].cast("string")), F.lit(self.buckets)).cast("int")


class StateStore:
    """Versions of a set of tables under ``root``, one per committed batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Folders of each table of versions already resolved; a committed version
        # never changes, so they can be remembered.
        self._paths: dict[int, dict[str, list[str]]] = {}
        # Versions and folders that this store wrote and may delete again.
        self._made: dict[int, str] = {}

    def version_path(self, batch_id: int) -> str:
        return f"{self.root}/v={batch_id:012d}"

    def manifest(self, batch_id: int) -> DataFrame | None:
        path = f"{self.version_path(batch_id)}/{MANIFEST}"
        if not path_exists(self.spark, path, MANIFEST_SCHEMA):
            return None
        manifest = self.spark.read.schema(MANIFEST_SCHEMA).parquet(path)
        # A crash while the manifest was written leaves a folder without rows.
        return None if manifest.isEmpty() else manifest

    def is_committed(self, batch_id: int) -> bool:
        return self.manifest(batch_id) is not None

    def commit(self, batch_id: int, tables: dict) -> DataFrame:
        """Write ``tables`` as version ``batch_id`` and return its manifest.

        A batch already committed is left as it is.  Tables are written in
        order; a value may be a function of the tables written before it
        (read back from their files), so later tables never recompute the
        plans of earlier ones.  A ``Merged`` value writes only the buckets
        that its changes touch.  Each table is counted from its written
        files; the manifest goes last.
        """
        existing = self.manifest(batch_id)
        if existing is not None:
            return existing
        # A crashed attempt may have left partial table folders; every
        # attempt writes into its own folder so they are never mixed.
        attempt = f"{self.version_path(batch_id)}/attempt={uuid.uuid4().hex}"
        written_frames: dict[str, DataFrame] = {}
        folders: dict[str, list[str]] = {}
        for name, value in tables.items():
            started = time.monotonic()
            df = value(written_frames) if callable(value) else value
            if isinstance(df, Merged):
                folders[name] = self._write_buckets(name, df, f"{attempt}/{name}")
            else:
                df.write.mode("errorifexists").parquet(f"{attempt}/{name}")
                folders[name] = [f"{attempt}/{name}"]
            written_frames[name] = self.spark.read.parquet(*folders[name])
            log.info("version %d: %s written in %.2fs", batch_id, name, time.monotonic() - started)
        # One job counts every written table.
        counted = None
        for name, df in written_frames.items():
            part = df.select(F.lit(name).alias("table_name"))
            counted = part if counted is None else counted.unionByName(part)
        counts = {r[0]: r[1] for r in counted.groupBy("table_name").count().collect()}
        rows = [(batch_id, name, counts.get(name, 0), folders[name]) for name in written_frames]
        manifest = self.spark.createDataFrame(rows, MANIFEST_SCHEMA + ", paths array<string>")
        manifest.coalesce(1).write.mode("append").parquet(f"{self.version_path(batch_id)}/{MANIFEST}")
        self._paths[batch_id] = folders
        self._made[batch_id] = attempt
        return self.spark.createDataFrame([r[:3] for r in rows], MANIFEST_SCHEMA)

    def _write_buckets(self, name: str, table: Merged, path: str) -> list[str]:
        """Write the buckets that change under ``path``; returns the folders of all buckets of the table."""
        changes = table.changes.withColumn("_bucket", table.bucket(table.changes))
        touched = {r[0] for r in changes.select("_bucket").distinct().collect()}  # bucket numbers
        known = {} if table.before is None else {_bucket_of(folder): folder for folder in self.folders(name, table.before)}
        old = [known[b] for b in touched if b in known]
        merged = table.merge(self.spark.read.parquet(*old) if old else None, table.changes)
        found = [folder for b, folder in known.items() if b not in touched]
        if touched:
            merged.withColumn("_bucket", table.bucket(merged)).hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(path)
            found += _below(self.spark, path)
        if not found:  # an empty table still has its columns
            merged.limit(0).write.parquet(f"{path}/empty")
            found = [f"{path}/empty"]
        return found

    def retire(self, keep: int) -> list[int]:
        """Delete all but the ``keep`` newest versions, and the folders that none of those needs.

        Only versions that this store wrote are deleted.  A version's manifest
        goes first, so no reader finds a version without its tables, and a
        stop in between leaves folders that nothing refers to.  Returns the
        deleted versions.
        """
        if keep < 1:
            raise ValueError("at least one version must stay")
        versions = sorted(self.versions())
        needed = {folder for v in versions[-keep:] for name in self.tables(v) for folder in self.folders(name, v)}
        retired = [v for v in versions[:-keep] if v in self._made]
        for v in retired:
            _delete(self.spark, f"{self.version_path(v)}/{MANIFEST}")
            self._paths.pop(v, None)
        for v, attempt in list(self._made.items()):
            if v in versions[-keep:]:
                continue
            left = [folder for folder in needed if folder.startswith(f"{attempt}/")]
            for folder in _below(self.spark, attempt) if left else [attempt]:
                if not any(n == folder or n.startswith(f"{folder}/") for n in left):
                    _delete(self.spark, folder)
                elif folder not in left:  # a table in buckets, some of them still needed
                    for bucket in _below(self.spark, folder):
                        if bucket not in left:
                            _delete(self.spark, bucket)
            if not left:
                del self._made[v]
        return retired

    def versions(self) -> list[int]:
        """All committed versions."""
        pattern = f"{self.root}/v=*/{MANIFEST}"
        if not path_exists(self.spark, pattern, MANIFEST_SCHEMA):
            return []
        return [r[0] for r in self.spark.read.schema(MANIFEST_SCHEMA).parquet(pattern).select("batch_id").distinct().collect()]

    def tables(self, batch_id: int) -> list[str]:
        """Names of the tables of a version."""
        self._resolve(batch_id)
        return list(self._paths[batch_id])

    def folders(self, name: str, batch_id: int) -> list[str]:
        """Folders that hold a table of a version."""
        self._resolve(batch_id)
        if name not in self._paths[batch_id]:
            raise KeyError(f"table {name} is not in version {batch_id}")
        return self._paths[batch_id][name]

    def _resolve(self, batch_id: int) -> None:
        if batch_id not in self._paths:
            # Not inferred: a crash may have left a file with other columns.
            manifest = self.spark.read.schema(MANIFEST_SCHEMA + ", paths array<string>").parquet(f"{self.version_path(batch_id)}/{MANIFEST}")
            self._paths[batch_id] = {r["table_name"]: r["paths"] for r in manifest.select("table_name", "paths").collect()}

    def latest_batch(self) -> int | None:
        pattern = f"{self.root}/v=*/{MANIFEST}"
        if not path_exists(self.spark, pattern, MANIFEST_SCHEMA):
            return None
        row = self.spark.read.schema(MANIFEST_SCHEMA).parquet(pattern).agg(F.max("batch_id")).first()
        return None if row is None else row[0]

    def table(self, name: str, batch_id: int | None = None) -> DataFrame:
        batch_id = self.latest_batch() if batch_id is None else batch_id
        if batch_id is None:
            raise KeyError(f"no committed version under {self.root}")
        return self.spark.read.parquet(*self.folders(name, batch_id))


def _bucket_of(folder: str) -> int:
    tail = folder.rsplit("/", 1)[1]
    return int(tail.removeprefix("_bucket=")) if tail.startswith("_bucket=") else -1


def _hadoop_path(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def _delete(spark: SparkSession, path: str) -> None:
    files, path = _hadoop_path(spark, path)
    files.delete(path, True)


def _below(spark: SparkSession, path: str) -> list[str]:
    """Folders directly below ``path``, written as ``path`` is."""
    files, folder = _hadoop_path(spark, path)
    return [f"{path}/{s.getPath().getName()}" for s in files.listStatus(folder) if s.isDirectory()]


def append_new(spark: SparkSession, path: str, rows: DataFrame, key: str, batch_id: int) -> DataFrame:
    """Append ``rows`` to the table at ``path`` skipping keys already there.

    Each batch writes into its own folder ``batch=<id>``.  After a crash the
    batch is given again: rows that were written then are skipped like all
    others, so each key arrives once.
    """
    target = f"{path.rstrip('/')}/batch={batch_id:012d}"
    if path_exists(spark, path):
        known = spark.read.parquet(path).select(F.col(key).alias("_known"))
        rows = rows.join(known, rows[key] == known["_known"], "left_anti")
    rows.write.mode("append").parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def read_batches_count(spark: SparkSession, path: str) -> int:
    """Rows appended under ``path`` so far (0 when nothing was written)."""
    return spark.read.parquet(path).count() if path_exists(spark, path) else 0
