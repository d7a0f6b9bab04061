"""Schedule slots: daily UTC times given as comma-separated text.

A slot is valid when it is H:M or H:M:S with one or two digits per part,
hours 0-23 and minutes and seconds 0-59.  Slots are handled as integer
milliseconds after midnight, so the polling window and the local-time view
are plain modular arithmetic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from runwatch.functions.times import now_micros_of_day
from runwatch.sources.tables import ts_lit

SLOT_PATTERN = r"^(\d{1,2}):(\d{1,2})(?::(\d{1,2}))?\z"
DAY_MS = 86_400_000


def slot_ms(slot: Column) -> Column:
    """Milliseconds after midnight of a valid slot text, else NULL."""
    parts = F.split(slot, ":", -1)
    h = F.try_element_at(parts, F.lit(1)).try_cast("int")
    m = F.try_element_at(parts, F.lit(2)).try_cast("int")
    s = F.coalesce(F.try_element_at(parts, F.lit(3)).try_cast("int"), F.lit(0))
    valid = slot.rlike(SLOT_PATTERN) & (h <= 23) & (m <= 59) & (s <= 59)
    return F.when(valid, ((h * 60 + m) * 60 + s) * 1000).cast("int")


def hm_form(slot: Column, ms: Column | None = None) -> Column:
    """True only for a valid slot written as H:M (no seconds)."""
    ms = slot_ms(slot) if ms is None else ms
    return F.coalesce(ms.isNotNull() & (F.size(F.split(slot, ":", -1)) == 2), F.lit(False))


def in_window(ms: Column, now: dt.datetime, window_minutes: int) -> Column:
    """Open from the slot to ``window_minutes`` after it, both ends inclusive,
    wrapping past midnight; ``now`` keeps its full precision."""
    now_us = F.lit(now_micros_of_day(now)).cast("bigint")
    return F.pmod(now_us - ms.cast("bigint") * 1000, F.lit(DAY_MS * 1000)) <= F.lit(
        window_minutes * 60_000_000
    ).cast("bigint")


def anchor(ms: Column, hm: Column, now: dt.datetime) -> Column:
    """Latest occurrence of the slot at or before ``now`` (H:M slots only)."""
    midnight = dt.datetime(now.year, now.month, now.day)
    today_at = F.timestamp_add("MILLISECOND", ms, ts_lit(midnight))
    yesterday_at = F.timestamp_add("DAY", F.lit(-1), today_at)
    chosen = F.when(today_at <= ts_lit(now), today_at).otherwise(yesterday_at)
    return F.when(hm & ms.isNotNull(), chosen).cast("timestamp_ntz")


def local_slot(slot: Column, offset_minutes: int) -> Column:
    """Slot as a local 'HH:mm:ss' time of day, wrapping; NULL when invalid."""
    ms = slot_ms(slot)
    local = F.pmod(ms + F.lit(offset_minutes * 60_000), F.lit(DAY_MS))
    seconds = F.floor(local / 1000).cast("int")
    return F.when(
        ms.isNotNull(),
        F.format_string(
            "%02d:%02d:%02d", F.floor(seconds / 3600).cast("int"), F.floor(seconds / 60).cast("int") % 60, seconds % 60
        ),
    )


def tokens(schedule: Column) -> Column:
    """The pieces between commas; NULL schedule gives NULL, '' one empty token."""
    return F.split(schedule, ",", -1)


def slot_ms_sql(slot: str) -> str:
    """The slot rule of :func:`slot_ms` as a DuckDB SQL expression."""
    parts = f"string_split({slot}, ':')"
    h, m = f"CAST({parts}[1] AS INTEGER)", f"CAST({parts}[2] AS INTEGER)"
    s = f"coalesce(CAST({parts}[3] AS INTEGER), 0)"
    return (
        f"(CASE WHEN regexp_full_match({slot}, '[0-9]{{1,2}}:[0-9]{{1,2}}(:[0-9]{{1,2}})?') "
        f"AND {h} <= 23 AND {m} <= 59 AND {s} <= 59 THEN CAST((({h} * 60 + {m}) * 60 + {s}) * 1000 AS INTEGER) END)"
    )


def local_slot_sql(slot: str, offset_minutes: int = 330) -> str:
    """The local 'HH:mm:ss' view of a slot, as a DuckDB SQL expression."""
    ms = slot_ms_sql(slot)
    return (
        f"strftime(TIMESTAMP '2000-01-01 00:00:00' + to_milliseconds({ms} + {offset_minutes * 60_000}), '%H:%M:%S')"
    )
