"""Recode raw appointment values into dashboard categories."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Inclusive upper bound of each age group, and the default label.
AGE_GROUPS = {"Children": 17, "Youth": 30, "Adults": 59}
OLDEST_AGE_GROUP = "Senior Citizens"

# Inclusive upper bound of each waiting-time band, in days, and the label for longer waits.
WAIT_BANDS = {"negative": -1, "same_day": 0, "1_to_7": 7, "8_to_30": 30}
LONGEST_WAIT_BAND = "over_30"

YES, NO = "Yes", "No"
MISSED, VISITED = "Missed", "Visited"


def bucketize(value: Column, upper_bounds: dict[str, int], default: str) -> Column:
    """Return the first label whose upper bound is at least `value`, or `default` if none is or `value` is null."""
    return coalesce(
        *[when(value <= bound, label) for label, bound in upper_bounds.items()],
        lit(default)
    )


def age_group(age: Column) -> Column:
    """Bucket ages into groups. Negative ages map to children and nulls to seniors; the quality report counts both."""
    return bucketize(age, AGE_GROUPS, OLDEST_AGE_GROUP)


def wait_band(days: Column) -> Column:
    return when(days.isNull(), "unknown").otherwise(
        bucketize(days, WAIT_BANDS, LONGEST_WAIT_BAND)
    )


def yes_no(condition: Column) -> Column:
    """Return 'Yes' where the condition is true and 'No' where it is false or null."""
    return when(condition, YES).otherwise(NO)


def attendance_status(no_show: Column) -> Column:
    """Label a visit as missed only if `no_show` is exactly 'Yes'; 'YES', 'Yes ' and null count as visited."""
    return when(no_show == YES, MISSED).otherwise(VISITED)
