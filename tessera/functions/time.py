"""Calendar months of timestamps, in UTC whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_month(timestamp: Column | str) -> Column:
    """First day of the UTC calendar month, as a date."""
    day = F.floor(F.unix_seconds(timestamp) / 86400).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month")
