"""Unannounced and unlogged failures against independent SQL; stored secrets against a plain walk through the JSON."""

from __future__ import annotations

import json

import pytest

from runwatch.functions import params
from runwatch.operators import oversight
from runwatch.plans import jobs
from runwatch.sources.state_store import StateStore
from runwatch.sources.tables import read_table
from sql_compare import assert_same, bag
from table_folders import data_dir


# In the odd tables two different observations of one run are equally new, so its state there is open.
@pytest.mark.parametrize("job, sql, scale", [
    (jobs.notification_gaps, oversight.NOTIFICATION_GAPS_SQL, "sf0.01"), (jobs.notification_gaps, oversight.NOTIFICATION_GAPS_SQL, "odd"),
    (jobs.unlogged_failures, oversight.UNLOGGED_FAILURES_SQL, "sf0.01")])
def test_reports_equal_their_sql(spark, job, sql, scale):
    assert_same(job(spark, data_dir(scale)), data_dir(scale), sql)


def _is_secret(key: str) -> bool:
    return any(part in key.lower() for part in params.SECRET_KEY_PARTS)


def _scrubbed(text: str | None) -> tuple[dict | None, int]:
    try:
        found = json.loads(text)
    except (TypeError, ValueError):
        return None, 0
    secrets = [k for k, v in found.items() if _is_secret(k) and v != params.MASK] if isinstance(found, dict) else []
    return (found | dict.fromkeys(secrets, params.MASK), len(secrets)) if secrets else (None, 0)


def test_secrets_in_any_json_text(spark):
    # Made up for the test: no real credentials.
    texts = ['{"a":"5","b":5,"token":null,"n":{"token":"x","l":[1,2.5,true,null]}}', '{"token":"a","token":"***MASKED***"}', '{"token":"***MASKED***","token":7}',
             '{"token":"a"} x', '[{"token":"a"}]', "{'token':1}", '{"pass\\u0077ord":1, "f":0.1}', "", None, "{}", ' {"Auth":{"a":1}} ', '{"a":"b"}', '{"SECRET":"***masked***"}']
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    for i, text, n in params.with_secrets_masked(table, "t", "n").collect():
        expected, count = _scrubbed(texts[i])
        assert n == count and (json.loads(text) == expected if count else text == texts[i])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scrubbing_changes_only_secrets_and_only_once(spark, scratch, tmp_path, scale):
    masked = jobs.scrub_stored_secrets(spark, data_dir(scale), scratch)
    assert masked.count() > 0
    store, expected = StateStore(spark, scratch), []
    for name in ("job_runs", "failure_logs"):
        before, after = read_table(spark, data_dir(scale), name), store.table(name)
        others = [c for c in before.columns if c != "job_parameters"]
        assert after.columns == before.columns and bag(after.select(*others).collect()) == bag(before.select(*others).collect())
        expected += [(name, r[0], json.dumps(text, sort_keys=True), n) for r in before.select("job_run_id", "job_parameters").collect()
                     for text, n in [_scrubbed(r[1])] if n]
        after.write.parquet(f"{tmp_path}/{name}.parquet")
    assert bag((t, r, json.dumps(json.loads(p), sort_keys=True), n) for t, r, p, n in masked.collect()) == bag(expected)
    assert jobs.scrub_stored_secrets(spark, str(tmp_path)).count() == 0
