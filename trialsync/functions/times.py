"""Strict parsers for the date and timestamp strings in the feeds.

All functions are independent of the session time zone.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_PATTERN = r"\d{4}-\d\d-\d\d"
CLOCK_PATTERN = r"\d\d:\d\d:\d\d"


def strict_date(text: Column) -> Column:
    """Parse a date formatted exactly as YYYY-MM-DD; otherwise return null."""
    return F.when(text.rlike(rf"\A{DAY_PATTERN}\z"), text.try_cast("date"))


def strict_time(text: Column) -> Column:
    """Parse a UTC timestamp formatted exactly as YYYY-MM-DDTHH:MM:SS.mmmZ; otherwise return null."""
    is_well_formed = text.rlike(rf"\A{DAY_PATTERN}T{CLOCK_PATTERN}\.\d{{3}}Z\z")
    return F.when(is_well_formed, F.substring(text, 1, 23).try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two ``timestamp_ntz`` values as a decimal."""
    return (end - start).cast("decimal(18,6)")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, the convention for all table timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
