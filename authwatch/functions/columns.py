"""Column expressions: event time, time ranges, severity grading and bands."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from authwatch.functions.schema import HIGH_ABOVE, SEVERITY_SCALE

_MICROS = 1_000_000


def event_time(ts: Column | str = "ts") -> Column:
    """Epoch seconds to a timestamp, truncated toward zero to microseconds.

    ``try_cast`` keeps NaN, infinities and values beyond the timestamp range as
    NULL instead of failing the query under ANSI mode.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return c.try_cast("timestamp")


def to_micros(value: str | dt.datetime | dt.date | int | None) -> int | None:
    """A range bound as UTC epoch microseconds; naive values are taken as UTC."""
    if value is None:
        return None
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * _MICROS + delta.microseconds


def trailing_range(end, hours: float = 1.0) -> tuple[dt.datetime, dt.datetime]:
    """The ``hours`` ending at ``end`` as (start, end), both UTC; the dashboard's default is
    the last hour. Pass the end explicitly (for example the refresh time) so that
    a result never depends on when it happens to run."""
    end_us = to_micros(end)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    stop = epoch + dt.timedelta(microseconds=end_us)
    return stop - dt.timedelta(hours=hours), stop


def ts_literal(value) -> Column:
    """A timestamp literal for a range bound, independent of the session zone."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def in_range(column: str, start=None, end=None) -> Column:
    """``column BETWEEN start AND end``, both ends included; NULL never matches.

    A missing bound leaves that side open. Bounds become literals, so the
    predicate reaches the Parquet scan as pushed filters.
    """
    c = F.col(column)
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= ts_literal(start))
    if end is not None:
        cond = cond & (c <= ts_literal(end))
    return cond


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    # Whole seconds keep the division exact even for far-future times.
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86_400).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the UTC hour, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / 3_600) * 3_600)


def window_start_micros(micros: Column, window_micros: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``micros``, in exact integer arithmetic."""
    return micros - F.pmod(micros, F.lit(window_micros))


def grade(count: Column | str = "count", high_above: int = HIGH_ABOVE) -> Column:
    """Burst severity: ``high`` above ``high_above`` events, else ``medium``."""
    c = F.col(count) if isinstance(count, str) else count
    return F.when(c > high_above, F.lit("high")).otherwise(F.lit("medium"))


def severity_score(severity: Column | str = "severity") -> Column:
    """Higher is more severe: critical 4, high 3, medium 2, low 1, anything else 0."""
    c = F.col(severity) if isinstance(severity, str) else severity
    expr = F.lit(0)
    for score, name in zip(range(len(SEVERITY_SCALE), 0, -1), SEVERITY_SCALE):
        expr = F.when(c == name, F.lit(score)).otherwise(expr)
    return expr


def band(value: Column | str, steps: Sequence[tuple[int, str]], base: str = "green") -> Column:
    """Colour of the last step whose threshold is at or below ``value``.

    ``steps`` are ``(threshold, colour)`` pairs in rising order; below the
    first threshold, and for NULL, the colour is ``base``.
    """
    c = F.col(value) if isinstance(value, str) else value
    expr = F.lit(base)
    for threshold, colour in steps:
        expr = F.when(c >= threshold, F.lit(colour)).otherwise(expr)
    return F.when(c.isNull(), F.lit(base)).otherwise(expr)
