"""Ingestion puts every landed row, once, into the run feed or the quarantine, and reports how many."""

from __future__ import annotations

import json
import logging
import re

import pytest
from pyspark.sql import functions as F

from runwatch.operators import feeds
from runwatch.plans import jobs
from runwatch.sources.tables import read_table
from table_folders import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name, ingest", [("adf_runs", jobs.ingest_adf_runs), ("databricks_runs", jobs.ingest_databricks_runs)])
def test_every_row_is_written_or_quarantined(spark, scratch, caplog, scale, name, ingest):
    raw = read_table(spark, data_dir(scale), name)
    with caplog.at_level(logging.INFO, "runwatch.jobs"):
        feed = ingest(spark, data_dir(scale), scratch)
    landed, written, quarantined = map(int, re.search(r"read (\d+), written (\d+), quarantined (\d+)", caplog.text).groups())
    rejects = feeds.rejected(spark.read.parquet(f"{scratch}/{name}")).collect()
    assert (landed, written, quarantined) == (raw.count(), feed.count(), len(rejects))
    assert written + quarantined == raw.select(feeds.row_hash(raw)).distinct().count()
    for row in rejects:  # the record is kept as it landed
        assert row["reason"].startswith("last_updated is" if name == "adf_runs" else "job_id is NULL")
        assert str(json.loads(row["record"])["run_id"]) == row["run_id"]


def test_an_empty_feed_gives_an_empty_table(spark, scratch, tmp_path):
    for name in ("adf_runs", "adf_jobs"):
        read_table(spark, data_dir("sf0.001"), name).filter(F.lit(False)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.ingest_adf_runs(spark, str(tmp_path), scratch).count() == 0
