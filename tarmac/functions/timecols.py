"""Time expressions that do not depend on the session time zone.

All mart timestamps are `timestamp_ntz` in local airport time.  `date_trunc`
would turn them into zoned timestamps and shift them in a session with
daylight saving, and `timestampdiff(MINUTE, ...)` truncates, so the helpers
below work on NTZ values directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Signed, fractional minutes from `start` to `end` (NULL if either is NULL)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(60_000_000.0)


def hour_slot(ts: ColumnOrName) -> Column:
    """`ts` truncated to the start of its hour, kept as `timestamp_ntz`."""
    ts = _col(ts)
    return F.timestamp_add("HOUR", F.hour(ts), F.to_date(ts).cast("timestamp_ntz"))


def epoch_hours(ts: ColumnOrName) -> Column:
    """Whole hours since 1970-01-01 00:00 of an NTZ timestamp."""
    ts = _col(ts)
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(ts)


def hour_slots_covering(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Hour slots that the half-open interval [start, end) touches, as an array.

    NULL when a bound is NULL or the interval is empty, so `explode` drops the row.
    """
    start, end = _col(start), _col(end)
    last = hour_slot(F.timestamp_add("MICROSECOND", F.lit(-1), end))
    return F.when(
        start.isNotNull() & end.isNotNull() & (end > start),
        F.sequence(hour_slot(start), last, F.expr("INTERVAL 1 HOUR")),
    )
