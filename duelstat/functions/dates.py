"""UTC calendar helpers computed from Unix seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a Unix-seconds column (floor division, so negative times work).

    Times that no date can hold, such as microseconds taken for seconds, give NULL.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(col / SECONDS_PER_DAY).try_cast("int"))


def unix_day(ts: Column | str) -> Column:
    """Days since 1970-01-01 of a Unix-seconds column."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(col / SECONDS_PER_DAY).cast("long")
