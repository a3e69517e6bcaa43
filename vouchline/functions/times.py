"""UTC date and time arithmetic that is independent of the session time zone.

Trials are matched to subscriptions by calendar day, so a different session time zone would
otherwise change who gets paid. These expressions operate on epoch microseconds instead.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    month,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def instant(moment: datetime) -> Column:
    """Return ``moment`` as a timestamp literal."""
    return lit(as_utc(moment))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def shift_to_utc(local_time: Column, hours: int) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` that is ``hours`` behind UTC to a UTC timestamp."""
    since_epoch = local_time - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return add_hours(timestamp_seconds(since_epoch.cast("decimal(18,6)")), lit(hours))


def add_hours(timestamp: Column, hours: Column) -> Column:
    """Add a whole number of hours to a timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + hours.cast("long") * MICROS_PER_HOUR
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def descending_time_key(timestamp: Column) -> Column:
    """Return an ascending sort key that orders timestamps newest first, with nulls last."""
    return coalesce(-unix_micros(timestamp), lit(2**63 - 1))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(MICROS_PER_HOUR)))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / SECONDS_PER_DAY))


def month_index(timestamp: Column) -> Column:
    """Return a sequential index of the timestamp's UTC month, for month arithmetic."""
    day = utc_day(timestamp)
    return year(day) * 12 + month(day) - 1


def format_month(index: Column) -> Column:
    """Format a :func:`month_index` as ``yyyy-MM``."""
    return concat(
        _zero_pad(floor_div(index, 12), 4), lit("-"), _zero_pad(index % 12 + 1, 2)
    )


def utc_month(timestamp: Column) -> Column:
    """Return the UTC month of a timestamp as ``yyyy-MM``."""
    return format_month(month_index(timestamp))


def utc_text(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC."""
    micros = pmod(unix_micros(timestamp), lit(MICROS_PER_DAY))
    time_of_day = concat_ws(
        ":",
        _zero_pad(floor_div(micros, MICROS_PER_HOUR), 2),
        _zero_pad(floor_div(micros, MICROS_PER_MINUTE) % 60, 2),
        _zero_pad(floor_div(micros, MICROS_PER_SECOND) % 60, 2),
    )
    fraction = _zero_pad(micros % MICROS_PER_SECOND, 6)
    return concat(
        utc_day(timestamp).cast("string"), lit(" "), time_of_day, lit("."), fraction
    )


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")
