"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

from runwatch.sources.tables import TABLES, table_path


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Rows of ``sql``, timestamps as epoch microseconds (years past 9999 included)."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    exprs = [
        f'epoch_us("{c}") AS "{c}"' if str(t).startswith("TIMESTAMP") else f'"{c}"'
        for c, t in zip(cols, rel.types)
    ]
    rows = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return cols, rows


def spark_rows(df) -> list[tuple]:
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampNTZType, TimestampType

    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    exprs = [
        F.timestamp_diff("MICROSECOND", epoch, F.col(f.name).cast("timestamp_ntz")).alias(f.name)
        if isinstance(f.dataType, (TimestampNTZType, TimestampType)) else F.col(f.name)
        for f in df.schema.fields
    ]
    return [tuple(r) for r in df.select(*exprs).collect()]


def assert_same(spark_df, root: str, sql: str) -> None:
    cols, expected = duckdb_rows(root, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = bag(spark_rows(spark_df))
    want = bag(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
