"""Calendar helpers that read timestamps in UTC whatever the session's
time zone, so that days and hours of the same instant never depend on where
a job runs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp (null stays null)."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts) -> Column:
    """Timestamp of the start of the UTC hour holding ``ts``."""
    secs = F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    return F.timestamp_seconds(secs)
