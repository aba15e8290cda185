"""Date and time arithmetic in UTC.

Spark's casts between timestamps and dates depend on the session time zone. These functions use epoch
offsets instead, so a transaction falls in the same month regardless of the session configuration.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def periods_since_epoch(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate the timestamp to the start of its fixed-length UTC period."""
    return F.timestamp_seconds(
        periods_since_epoch(timestamp, period_seconds) * period_seconds
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        periods_since_epoch(timestamp, SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return month_start(utc_date(timestamp))


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of the date."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def month_start(date: Column | str) -> Column:
    return F.trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return an integer index that increases by one each calendar month."""
    return F.year(date) * 12 + F.month(date)


def trailing_months(last_month: Column, num_months: int) -> Column:
    """Return the ``num_months`` months up to and including ``last_month``, oldest first, or null if it is null."""
    offsets = F.sequence(F.lit(1 - num_months), F.lit(0))
    return F.when(
        last_month.isNotNull(),
        F.transform(offsets, lambda offset: F.add_months(last_month, offset)),
    )
