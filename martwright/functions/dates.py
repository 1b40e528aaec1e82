"""Calendar arithmetic on dates and TIMESTAMP_NTZ values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    hour,
    month,
    timestamp_add,
    to_date,
    trunc,
    year,
)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference in calendar days: 23:59 to the next midnight is 1, and 00:00 to 23:59 is 0."""
    return datediff(to_date(end), to_date(start)).cast("bigint")


def month_start(date: Column | str) -> Column:
    return trunc(date, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate to the hour. `date_trunc` would shift times that fall in a daylight-saving gap."""
    return timestamp_add(
        "HOUR", hour(timestamp), to_date(timestamp).cast("timestamp_ntz")
    )
