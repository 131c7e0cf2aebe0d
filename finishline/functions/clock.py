"""Date and time expressions for Unix timestamps, always in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from finishline.schema import DAY

MICROS_PER_SECOND = 1_000_000
# Bounds of the SQL timestamp range: 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _null_if_out_of_range(seconds_col: str) -> Column:
    return F.when(
        F.col(seconds_col).between(_FIRST_SECOND, _LAST_SECOND), F.col(seconds_col)
    )


def period_number(seconds_col: str, period_seconds: int) -> Column:
    """Return the number of whole periods of length ``period_seconds`` since the epoch."""
    return F.floor(F.col(seconds_col) / period_seconds)


def period_start(seconds_col: str, period_seconds: int) -> Column:
    """Round Unix seconds down to a multiple of ``period_seconds``."""
    return F.col(seconds_col) - F.pmod(seconds_col, F.lit(period_seconds))


def to_timestamp_ntz(seconds_col: str) -> Column:
    """Convert Unix seconds to a UTC ``timestamp_ntz``, or null if out of range."""
    return F.timestamp_add("SECOND", _null_if_out_of_range(seconds_col), _epoch())


def to_utc_date(seconds_col: str) -> Column:
    """Convert Unix seconds to a UTC date, or null if out of range."""
    return F.date_from_unix_date(
        F.floor(_null_if_out_of_range(seconds_col) / DAY).cast("int")
    )


def epoch_micros(timestamp_col: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to microseconds since the epoch."""
    return F.timestamp_diff("MICROSECOND", _epoch(), F.col(timestamp_col))


def calendar_parts(seconds_col: str = "timestamp") -> dict[str, Column]:
    """Extract the day of month, month, weekday (Monday is 0) and a weekend flag."""
    date = to_utc_date(seconds_col)
    return {
        "day_of_month": F.dayofmonth(date),
        "month": F.month(date),
        "weekday": F.weekday(date),
        "is_weekend": F.weekday(date) >= 5,
    }


def time_to_cutoff(
    seconds_col: str = "timestamp", cutoff_col: str = "cutoff"
) -> dict[str, Column]:
    """Return the time from a row's timestamp to its cutoff in seconds and whole elapsed days (not calendar days)."""
    elapsed = F.col(cutoff_col) - F.col(seconds_col)
    return {"time_since": elapsed, "days_since": F.floor(elapsed / DAY).cast("int")}
