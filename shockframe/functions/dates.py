"""Date parsing and calendar arithmetic, independent of the session time zone. Malformed input returns null."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat_ws,
    lit,
    make_interval,
    sequence,
    trunc,
    when,
)

ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}"
ISO_TIME_PATTERN = r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d{2}:\d{2})?"
COMPACT_DATE_PATTERN = r"^(?!0000)\d{8}(T|\z)"


def parse_iso_date(text: Column) -> Column:
    """Parse the first ten characters as a ``yyyy-MM-dd`` date, ignoring the rest."""
    return when(text.rlike(ISO_DATE_PATTERN), text.substr(1, 10).try_cast("date"))


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse an ISO date or timestamp as ``timestamp_ntz``. Any UTC offset is dropped, not applied."""
    is_well_formed = text.rlike(rf"{ISO_DATE_PATTERN}({ISO_TIME_PATTERN})?\z")
    return when(is_well_formed, text.substr(1, 19).try_cast("timestamp_ntz"))


def parse_compact_date(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` date that is either the whole string or followed by ``T``."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(COMPACT_DATE_PATTERN), iso_date.try_cast("date"))


def timestamp_ntz_literal(value: datetime.date | str) -> Column:
    """Convert a date, datetime or ISO string to a ``timestamp_ntz`` literal."""
    return lit(str(value)).cast("timestamp_ntz")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to seconds since the epoch, preserving sort order."""
    return (
        (timestamp - timestamp_ntz_literal("1970-01-01"))
        .cast("decimal(20,6)")
        .cast("double")
    )


def period_start(date: Column, grain: str) -> Column:
    """Truncate a date to the ``day``, ``week`` (starting Monday), ``month``, ``quarter`` or ``year``."""
    return date if grain == "day" else trunc(date, grain)


def year_before(date: Column) -> Column:
    """Return the date twelve calendar months earlier; 29 February maps to 28 February."""
    return add_months(date, -12)


def date_range(start: Column, end: Column, step_days: int = 1) -> Column:
    """Return dates from ``start`` to ``end`` inclusive, ``step_days`` apart, or null if ``start > end``."""
    return when(start <= end, sequence(start, end, make_interval(days=lit(step_days))))
