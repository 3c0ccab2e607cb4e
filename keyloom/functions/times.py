"""Date and time helpers. Times are epoch seconds, and days are UTC dates in yyyyMMdd format."""

import re
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.functions.numbers import integer_divide

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def parse_day_start(day: str) -> int:
    """Parse a yyyyMMdd job parameter to epoch seconds at midnight UTC. Raise `ValueError` for an invalid date."""
    if not re.fullmatch(r"[0-9]{8}", day):
        raise ValueError(f"a day must be written yyyyMMdd, got {day!r}")
    return int(datetime.strptime(day, "%Y%m%d").replace(tzinfo=UTC).timestamp())


def day_start(day: Column) -> Column:
    """Convert a yyyyMMdd column to epoch seconds at midnight UTC, or null for an invalid date."""
    iso_date = F.concat_ws("-", day.substr(1, 4), day.substr(5, 2), day.substr(7, 2))
    epoch_days = F.unix_date(iso_date.try_cast("date")).cast("bigint")
    return F.when(day.rlike(r"\A(?!0000)[0-9]{8}\z"), epoch_days * SECONDS_PER_DAY)


def hour_start(time: Column) -> Column:
    return time - F.pmod(time, F.lit(SECONDS_PER_HOUR))


def epoch_seconds(moment: Column) -> Column:
    """Convert a timestamp to epoch seconds, truncating epoch milliseconds toward zero (-500 ms gives 0, not -1)."""
    return integer_divide(F.unix_millis(moment.cast("timestamp")), 1000)
