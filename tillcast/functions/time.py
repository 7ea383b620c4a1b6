"""Column expressions for bill open times and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid open time, once surrounding white space is trimmed: YYYY-MM-DD, a
# space or 'T', HH:MM:SS and optionally '.' with 1 to 6 fraction digits.
OPEN_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?\z"
# The white-space characters trimmed around an open time (those of the regex class \s).
WHITE_SPACE = " \t\n\r\f\u000b"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_open_time(c) -> Column:
    """Wall-clock ``timestamp_ntz`` of an open-time text, or null when it is not valid.

    The layout is checked with one regular expression; the cast then rejects
    impossible dates and times (February 30, hour 24, minute 60). No
    time-zone shift is applied.
    """
    text = F.btrim(_col(c).cast("string"), F.lit(WHITE_SPACE))
    canonical = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 15))
    return F.when(text.rlike(OPEN_TIME_PATTERN), canonical.try_cast("timestamp_ntz"))


def day_of_week(c) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(_col(c))


def calendar_columns(date_col: str = "date") -> list[Column]:
    """day_of_week, month, day_of_month and ISO week of a date column."""
    d = F.col(date_col)
    return [
        day_of_week(d).alias("day_of_week"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        F.weekofyear(d).alias("week_of_year"),
    ]
