"""Time parsing and arithmetic as built-in column expressions.

All results are ``timestamp_ntz`` values in UTC.  Nothing here depends on the
session time zone: zone offsets are applied with ``timestampadd`` and epoch
values are added to the NTZ epoch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, 'T' or one space, HH:mm:ss, optional 1-9 digit fraction,
# optional zone 'Z' or +HH:mm / -HH:mm; nothing before or after.
ISO_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?\z"
)

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def iso_time(text: Column) -> Column:
    """ISO-8601 text to a UTC timestamp cut to milliseconds; NULL when unparsable.

    The text is validated once against ``ISO_PATTERN``; after that every part
    sits at a fixed position from the start (date, time, fraction) or the end
    (zone), so no further pattern matching is needed.  The fraction is cut to
    three digits before the cast, so the result is truncated, never rounded.
    Impossible dates (31 November, hour 25) fail the cast and give NULL.
    """
    n = F.length(text)
    ends_z = F.substring(text, -1, 1) == "Z"
    sign = F.substring(text, -6, 1)
    has_offset = sign.isin("+", "-") & (n >= 25)
    zone_len = F.when(ends_z, F.lit(1)).when(has_offset, F.lit(6)).otherwise(F.lit(0))
    fraction_len = F.least(F.lit(3), n - zone_len - F.lit(20))
    fraction = F.when(F.substring(text, 20, 1) == ".", text.substr(F.lit(21), fraction_len)).otherwise(F.lit(""))
    local_text = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8), F.lit("."),
                          F.rpad(fraction, 3, "0"))
    local = local_text.try_cast("timestamp_ntz")
    offset_minutes = F.when(
        has_offset,
        F.when(sign == "-", F.lit(-1)).otherwise(F.lit(1))
        * (F.substring(text, -5, 2).cast("int") * 60 + F.substring(text, -2, 2).cast("int")),
    ).otherwise(F.lit(0))
    parsed = F.timestamp_add("MINUTE", -offset_minutes, local)
    return F.when(text.rlike(ISO_PATTERN), parsed).cast("timestamp_ntz")


# Units in a millisecond.
EPOCH_UNITS = {"us": 1000, "ms": 1}


def epoch_time(value: Column, unit: str = "us") -> Column:
    """Epoch time in ``unit`` to a UTC timestamp, cut to whole milliseconds.

    Landed run documents carry microseconds (``us``), the jobs API sends
    milliseconds (``ms``).  Zero, negative or NULL give NULL.
    """
    millis = F.floor(value.cast("decimal(20,0)") / EPOCH_UNITS[unit]).cast("bigint")
    return F.when(value > 0, F.timestamp_add("MILLISECOND", millis, F.expr(EPOCH_NTZ))).cast("timestamp_ntz")


def epoch_time_sql(value: str) -> str:
    """The rule of :func:`epoch_time` for microseconds as a DuckDB SQL expression."""
    return f"(CASE WHEN {value} > 0 THEN make_timestamp({value} // 1000 * 1000) END)"



def shift_minutes(ts: Column, minutes: int) -> Column:
    return F.timestamp_add("MINUTE", F.lit(minutes), ts)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 of an NTZ timestamp (sub-seconds dropped)."""
    return F.timestamp_diff("SECOND", F.expr(EPOCH_NTZ), ts)


def minute_boundaries(start: Column, end: Column) -> Column:
    """Minutes between two times each cut down to the minute.

    10:00:59 to 10:01:00 is 1 and 10:00:00 to 10:00:59 is 0; NULL when a time
    is NULL.
    """
    return (F.floor(epoch_seconds(end) / 60) - F.floor(epoch_seconds(start) / 60)).cast("bigint")


def minute_of_day(ts: Column) -> Column:
    return F.hour(ts) * 60 + F.minute(ts)


def now_micros_of_day(now: dt.datetime) -> int:
    return ((now.hour * 60 + now.minute) * 60 + now.second) * 1_000_000 + now.microsecond


def local_date(now: dt.datetime, offset_minutes: int) -> dt.date:
    return (now + dt.timedelta(minutes=offset_minutes)).date()


def iso_time_sql(text: str) -> str:
    """The same ISO-8601 rule as :func:`iso_time`, as a DuckDB SQL expression."""
    zone = f"regexp_extract({text}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', 1)"
    offset = (
        f"(CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE "
        f"(CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(substr({zone}, 5, 2) AS INTEGER)) END)"
    )
    local = (
        f"try_cast(substr({text}, 1, 10) || ' ' || substr({text}, 12, 8) || '.' || "
        f"rpad(substr(regexp_extract({text}, '^.{{19}}[.]([0-9]+)', 1), 1, 3), 3, '0') AS TIMESTAMP)"
    )
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?"
    return (
        f"(CASE WHEN regexp_full_match({text}, '{pattern}') AND CAST(substr({text}, 12, 2) AS INTEGER) < 24 "
        f"THEN {local} - to_minutes({offset}) END)"
    )
