"""Local time helpers. All timestamps are ``timestamp_ntz``, so the session time zone never shifts a reading."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from calima.functions.columns import ColumnLike, as_column

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_ts(text: ColumnLike) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm[:ss]``, with ``T`` or a space as the separator. Return null for anything else.

    A plain cast also accepts single-digit fields, padding and time zones. Appending fractional seconds
    makes the cast reject any trailing characters, and given a four-digit year, the length check then
    enforces two digits in every other field. This is about twice as fast as a regular expression.
    """
    length = F.octet_length(text)
    suffix = F.when(length == 16, ":00.0").when(length == 19, ".0")
    starts_with_year = (F.instr(text, "-") == 5) & (as_column(text) >= "0001")
    return F.when(starts_with_year, F.concat(text, suffix).try_cast("timestamp_ntz"))


def to_day(ts: ColumnLike) -> Column:
    return as_column(ts).cast("date")


def day_literal(day: date) -> Column:
    """Build a date literal that, unlike ``lit``, bypasses the JVM's time zone and legacy calendar."""
    return to_day(F.lit(day.isoformat()))


def is_weekend(day: ColumnLike) -> Column:
    return F.weekday(day) >= 5


def is_whole_hour(ts: ColumnLike) -> Column:
    return (F.minute(ts) == 0) & (F.second(ts) == 0)


def to_epoch_seconds(ts: ColumnLike) -> Column:
    """Return wall-clock seconds since the epoch, treating every day as 24 hours."""
    return (as_column(ts) - F.expr(_EPOCH)).cast("bigint")


def to_epoch_hours(ts: ColumnLike) -> Column:
    """Return whole wall-clock hours since the epoch."""
    return day_to_epoch_hours(to_day(ts)) + F.hour(ts)


def day_to_epoch_hours(day: ColumnLike) -> Column:
    return F.unix_date(day).cast("bigint") * HOURS_PER_DAY


def add_hours(ts: ColumnLike, hours: ColumnLike) -> Column:
    return as_column(ts) + as_column(hours) * F.expr("INTERVAL 1 HOUR")


def from_epoch_hours(epoch_hours: ColumnLike) -> Column:
    """Convert epoch hours to a timestamp. Inverse of :func:`to_epoch_hours`."""
    return add_hours(F.expr(_EPOCH), epoch_hours)


def day_session_key(day: ColumnLike, max_step_days: int) -> Column:
    """Return a session window that groups successive dates at most ``max_step_days`` apart."""
    return F.session_window(
        as_column(day).cast("timestamp_ntz"), f"{max_step_days} days"
    ).alias("chain")
