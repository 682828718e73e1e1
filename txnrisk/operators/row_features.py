"""Row-level purchase features. They are pure projections, so they also work on streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txnrisk.functions.numeric import bucketize, flag, round_half_even
from txnrisk.functions.sql import with_columns
from txnrisk.functions.times import day_name, seconds_between

# Upper bin edges in hours, and the bin labels.
TIME_OF_DAY_BANDS = ((6, 12, 18), ("Night", "Morning", "Afternoon", "Evening"))
SIGNUP_BANDS = ((1, 24, 168), ("Immediate", "Same Day", "Same Week", "Long Term"))

_HOUR = "hour(purchase_time)"
_WEEKDAY = "weekday(purchase_time)"
_SECONDS_SINCE_SIGNUP = seconds_between("signup_time", "purchase_time")

# Expression and period of each cyclically encoded calendar field.
CYCLES = {
    "hour": (_HOUR, 24),
    "day_of_week": (_WEEKDAY, 7),
    "month": ("month(purchase_time)", 12),
    "day_of_month": ("day(purchase_time)", 31),
    "week_of_year": ("weekofyear(purchase_time)", 53),
}

CALENDAR_FEATURES = {
    "hour_of_day": _HOUR,
    "day_of_week": _WEEKDAY,
    "day_of_week_name": day_name(_WEEKDAY),
    "month": "month(purchase_time)",
    "year": "year(purchase_time)",
    "day_of_month": "day(purchase_time)",
    "week_of_year": "weekofyear(purchase_time)",
    "is_weekend": flag(f"{_WEEKDAY} >= 5"),
    "is_business_hours": flag(f"{_HOUR} >= 9 AND {_HOUR} <= 17"),
    "is_night_hours": flag(f"{_HOUR} >= 22 OR {_HOUR} <= 6"),
    "time_of_day": bucketize(_HOUR, *TIME_OF_DAY_BANDS),
}

SIGNUP_FEATURES = {
    "time_since_signup_seconds": _SECONDS_SINCE_SIGNUP,
    "time_since_signup_minutes": f"{_SECONDS_SINCE_SIGNUP} / 60",
    "time_since_signup_hours": f"{_SECONDS_SINCE_SIGNUP} / 3600",
    "time_since_signup_days": f"{_SECONDS_SINCE_SIGNUP} / 86400",
    "time_since_signup_category": bucketize(
        f"{_SECONDS_SINCE_SIGNUP} / 3600", *SIGNUP_BANDS
    ),
    "is_immediate_transaction": flag(f"{_SECONDS_SINCE_SIGNUP} <= 3600"),
    "is_same_day_transaction": flag(f"{_SECONDS_SINCE_SIGNUP} <= 86400"),
}

# Round to nine decimal places so that equivalent angles produce identical values.
CYCLICAL_FEATURES = {
    f"{name}_{trig_func}": round_half_even(
        f"{trig_func}(2 * pi() * {expr} / {period})", 9
    )
    for name, (expr, period) in CYCLES.items()
    for trig_func in ("sin", "cos")
}


def with_calendar_features(purchases: DataFrame) -> DataFrame:
    """Add calendar fields (Monday as day 0, ISO weeks), weekend and hour flags, and the time-of-day category."""
    return with_columns(purchases, **CALENDAR_FEATURES)


def with_signup_features(purchases: DataFrame) -> DataFrame:
    """Add time-since-signup features. A purchase made before signup gets a null category, but both flags are set."""
    return with_columns(purchases, **SIGNUP_FEATURES)


def with_cyclical_features(purchases: DataFrame) -> DataFrame:
    """Add sine and cosine encodings of the calendar fields, so that the end of a period is adjacent to its start."""
    return with_columns(purchases, **CYCLICAL_FEATURES)
