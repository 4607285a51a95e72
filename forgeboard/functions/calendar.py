"""Date and time helpers for TIMESTAMP_NTZ. String arguments are column names or SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr


def hours_between(start: str, end: str) -> Column:
    """Return the signed number of hour boundaries crossed, e.g. 1 from 10:59 to 11:01."""
    return expr(hours_between_sql(start, end))


def hours_between_sql(start: str, end: str) -> str:
    """Return ``hours_between`` as a SQL string for use in view definitions."""
    return f"datediff({end}, {start}) * 24L + hour({end}) - hour({start})"


def weekday(time: str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return expr(f"dayofweek({time}) - 1L")


def date_key(day: str) -> Column:
    """Return the date as a yyyyMMdd integer key."""
    return expr(f"year({day}) * 10000 + month({day}) * 100 + day({day})")


def month_start(time: str) -> Column:
    """Return the first day of the month."""
    return expr(f"trunc(date({time}), 'month')")


def epoch_micros(time: str) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00."""
    return expr(
        f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {time})"
    )


def timedelta_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a TIMESTAMP_NTZ literal."""
    return expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def date_array(days: Iterable[date]) -> Column:
    """Return an array literal of dates, typed as ``array<date>`` even when empty."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return expr(f"CAST(array({literals}) AS array<date>)")
