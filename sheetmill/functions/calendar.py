"""Date and time helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, unix_seconds

SECONDS_PER_DAY = 86_400
GRAINS = ("week", "month", "year")


def truncate_date(grain: str, date_col: Column | str) -> Column:
    """Truncate a date to the start of its week (Monday), month or year."""
    return trunc(date_col, grain)


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def get_run_date(run_time: datetime) -> date:
    """Return the UTC date of a run."""
    return as_utc(run_time).date()
