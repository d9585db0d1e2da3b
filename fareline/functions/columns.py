"""Column-level building blocks.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and work unchanged on streaming DataFrames.  Time functions
assume the session time zone is UTC (see ``fareline.session.use_utc``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire format of event times in JSON messages: UTC, milliseconds, 'Z' suffix.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_timestamp(value: dt.datetime | dt.date) -> Column:
    """A timestamp literal; naive values and dates are taken as UTC.

    PySpark reads a naive ``datetime`` in the Python process's local time
    zone, which need not be UTC on the machine that builds the plan.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in the session time zone (UTC)."""
    return F.to_date(_col(ts))


def seconds_since_midnight(ts: str | Column) -> Column:
    """hour*3600 + minute*60 + second of a timestamp; fractions dropped."""
    c = _col(ts)
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 UTC (fractions dropped) as a long."""
    return F.unix_timestamp(_col(ts))


def zone_label(zone: str | Column = "Zone", borough: str | Column = "Borough") -> Column:
    """'Zone,Borough' with no blank after the comma; a null part is skipped."""
    return F.concat_ws(",", _col(zone), _col(borough))


def tip_ratio(tip: str | Column = "tip_amount", total: str | Column = "total_amount") -> Column:
    """Tip as a fraction of the amount paid before the tip.

    Null when the divisor is zero or an operand is null (``try_divide`` keeps
    ANSI mode from raising on a zero divisor).
    """
    t = _col(tip)
    return F.try_divide(t, _col(total) - t)


def is_tipped(tip: str | Column = "tip_amount") -> Column:
    """1 unless the tip is exactly zero; null and negative tips count as tipped."""
    return F.when(_col(tip) == 0.0, F.lit(0)).otherwise(F.lit(1))


def event_json(event_type: str | Column = "event_type",
               event_time: str | Column = "event_time",
               location_id: str | Column = "location_id",
               uuid: str | Column = "uuid") -> Column:
    """The JSON payload of an event message.

    Fields in the order event_type, event_time, location_id, uuid; the time
    as UTC text cut to milliseconds; null fields are omitted.
    """
    return F.to_json(
        F.struct(_col(event_type).alias("event_type"),
                 _col(event_time).alias("event_time"),
                 _col(location_id).alias("location_id"),
                 _col(uuid).alias("uuid")),
        {"timestampFormat": EVENT_TIME_FORMAT, "ignoreNullFields": "true"})
