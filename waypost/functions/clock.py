"""Date and time helpers for timestamps without a time zone.

Spark's ``date_trunc`` and ``unix_timestamp`` use the session time zone, so they shift timestamps
that fall into a daylight-saving gap. These helpers do not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_date(timestamp_col: str) -> Column:
    """Return the calendar date of ``timestamp_col``."""
    return F.col(timestamp_col).cast("date")


def epoch_hour(timestamp_col: str) -> Column:
    """Return the number of whole wall-clock hours from 1970-01-01 00:00 to ``timestamp_col``."""
    return F.unix_date(calendar_date(timestamp_col)).cast("bigint") * 24 + F.hour(
        timestamp_col
    )


def hour_start(hours_since_epoch: Column) -> Column:
    """Convert an ``epoch_hour`` value to the TIMESTAMP_NTZ at the start of that hour."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + hours_since_epoch * F.expr(
        "INTERVAL 1 HOUR"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(20, 6)").cast("double")
