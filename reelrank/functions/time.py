"""Time expressions.  Times are epoch seconds; calendar fields are UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_month(ts: Column | str) -> Column:
    """The UTC calendar month of an epoch-seconds value, written ``yyyyMM``.

    Formats the day number rather than a timestamp, so the result does not
    depend on the session time zone.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    day = F.date_from_unix_date(F.floor(ts / 86400).cast("int"))
    return F.date_format(day, "yyyyMM")
