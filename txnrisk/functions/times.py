"""Durations and day names for TIMESTAMP_NTZ values, independent of the session time zone."""

from __future__ import annotations

from txnrisk.functions.sql import array_of, literal

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed seconds with microsecond precision.

    Subtraction ignores time zones, whereas `timestampdiff` would shift times that fall in a daylight-saving gap.
    """
    return f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) AS DOUBLE)"


def lifetime_days(start: str, end: str) -> str:
    """Return the duration in fractional days, at least 1 so it is a safe divisor. Null timestamps yield 1."""
    return f"greatest({seconds_between(start, end)} / 86400, 1D)"


def day_name(weekday: str) -> str:
    """Return the English name for a weekday index, where Monday is 0."""
    return f"get({array_of(map(literal, DAY_NAMES))}, {weekday})"
