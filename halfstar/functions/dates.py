"""Convert epoch seconds to dates, using plain arithmetic to stay independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
FIRST_SUNDAY_EPOCH_DAY = 3

_EPOCH = date(1970, 1, 1)
_EPOCH_DAY_RANGE = ((date.min - _EPOCH).days, (date.max - _EPOCH).days)


def _date_from_epoch_days(days: Column) -> Column:
    """Convert epoch days to a date, or null outside years 1 to 9999, as raw timestamps can be any 64-bit value."""
    return F.when(
        days.between(*_EPOCH_DAY_RANGE), F.date_from_unix_date(days.try_cast("int"))
    )


def utc_day(seconds: Column) -> Column:
    """Return the UTC date of a Unix timestamp."""
    return _date_from_epoch_days(F.floor(seconds / SECONDS_PER_DAY))


def nearest_sunday(seconds: Column) -> Column:
    """Round a Unix timestamp to the nearest Sunday 00:00 UTC and return the date. Wednesday noon rounds up."""
    weeks = F.floor(
        (seconds + (SECONDS_PER_WEEK / 2 - FIRST_SUNDAY_EPOCH_DAY * SECONDS_PER_DAY))
        / SECONDS_PER_WEEK
    )
    return _date_from_epoch_days(weeks * 7 + FIRST_SUNDAY_EPOCH_DAY)
