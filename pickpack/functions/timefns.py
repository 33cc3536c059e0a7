"""Time arithmetic on zone-less wall-clock timestamps.

Stored times are ``timestamp_ntz`` values holding the source zone's wall clock.
Nothing here reads the session time zone, so results do not depend on it.
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from pickpack import config


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal from text such as ``'2024-06-17 00:00:00'``
    or from a naive ``datetime``."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def date_lit(value) -> Column:
    """A ``date`` literal from text or a date."""
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.strftime("%Y-%m-%d")
    return F.lit(str(value)[:10]).cast("date")


def resolve_as_of(as_of=None, tz: str = config.SOURCE_TZ) -> str:
    """The reporting instant as wall-clock text in the source zone.

    ``None`` means now, read once when the plan is built so that every row of
    one run sees the same instant.
    """
    if as_of is None:
        now = _dt.datetime.now(ZoneInfo(tz)).replace(tzinfo=None)
        return now.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(as_of, _dt.datetime):
        return as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return str(as_of)


def minutes_between(start, end) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``: the difference of
    both times truncated to the minute. NULL when either is NULL."""
    a, b = _c(start), _c(end)
    return (
        F.datediff(b.cast("date"), a.cast("date")).cast("long") * 1440
        + (F.hour(b) - F.hour(a)) * 60
        + (F.minute(b) - F.minute(a))
    )


def micros_between(start, end) -> Column:
    """Wall-clock microseconds from ``start`` to ``end``; NULL when either is NULL."""
    def in_day(x):
        seconds = F.date_part(F.lit("SECOND"), x) * 1_000_000
        return (F.hour(x) * 3600 + F.minute(x) * 60).cast("long") * 1_000_000 + seconds.cast("long")

    a, b = _c(start), _c(end)
    return F.datediff(b.cast("date"), a.cast("date")).cast("long") * 86_400_000_000 + in_day(b) - in_day(a)


def weekday0(ts) -> Column:
    """Day of week with 0 for Sunday through 6 for Saturday."""
    return F.dayofweek(_c(ts)) - 1


def store_local_time(ts, zone, source_tz: str = config.SOURCE_TZ) -> Column:
    """Convert a source-zone wall-clock time to the wall clock of ``zone``
    (a column of zone ids, one per row). NULL when the zone or time is NULL."""
    return F.convert_timezone(F.lit(source_tz), _c(zone), _c(ts))


def dispatch_due(local_sent, cutoff_hour: int = config.DISPATCH_CUTOFF_HOUR,
                 due_hour: int = config.DISPATCH_DUE_HOUR) -> Column:
    """Dispatch due time for a consignment sent at store-local ``local_sent``.

    From ``cutoff_hour`` on, a consignment counts as sent the next day. It is
    due at ``due_hour`` of that day, or of Monday if the day is on a weekend.
    Public holidays are ignored.
    """
    sent = _c(local_sent)
    day = F.date_add(sent.cast("date"), (F.hour(sent) >= cutoff_hour).cast("int"))
    to_monday = F.when(weekday0(day) == 6, 2).when(weekday0(day) == 0, 1).otherwise(0)
    return F.date_add(day, to_monday).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(due_hour))


def dispatch_breach(local_packed, local_cancelled, due) -> Column:
    """1 when the store let go of the consignment, by cancelling or else by
    packing it, after its due time; 0 otherwise, also when times are NULL."""
    return F.coalesce((F.coalesce(_c(local_cancelled), _c(local_packed)) > _c(due)).cast("int"), F.lit(0))
