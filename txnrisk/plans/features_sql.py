"""DuckDB reference queries for the feature jobs, run against views named after the input tables."""

from txnrisk.plans.cleaning_sql import PROCESSED_PURCHASES
from txnrisk.plans.geolocation_sql import GEOLOCATED_PURCHASES, PURCHASES


def elapsed_seconds_sql(start: str, end: str) -> str:
    """Build a SQL expression for the seconds between two timestamps, with microsecond precision."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def _with_base_cte(base_sql: str, features_sql: str) -> str:
    return f"WITH base AS MATERIALIZED ({base_sql}) SELECT * FROM ({features_sql})"


_CALENDAR = """
SELECT txn_id, hour(purchase_time)::INT AS hour_of_day, (isodow(purchase_time) - 1)::INT AS day_of_week,
       dayname(purchase_time) AS day_of_week_name, month(purchase_time)::INT AS month,
       year(purchase_time)::INT AS year, day(purchase_time)::INT AS day_of_month,
       week(purchase_time)::INT AS week_of_year,
       if(day_of_week IN (5, 6), 1, 0) AS is_weekend,
       if(hour_of_day BETWEEN 9 AND 17, 1, 0) AS is_business_hours,
       if(hour_of_day NOT BETWEEN 7 AND 21, 1, 0) AS is_night_hours,
       CASE WHEN hour_of_day < 7 THEN 'Night' WHEN hour_of_day < 13 THEN 'Morning'
            WHEN hour_of_day < 19 THEN 'Afternoon' WHEN hour_of_day < 24 THEN 'Evening' END AS time_of_day
FROM base"""

_SIGNUP = f"""
SELECT txn_id, wait AS time_since_signup_seconds, wait / 60 AS time_since_signup_minutes,
       wait / 3600 AS time_since_signup_hours, wait / 86400 AS time_since_signup_days,
       CASE WHEN wait > 604800 THEN 'Long Term' WHEN wait > 86400 THEN 'Same Week'
            WHEN wait > 3600 THEN 'Same Day' WHEN wait >= 0 THEN 'Immediate' END AS time_since_signup_category,
       if(wait <= 3600, 1, 0) AS is_immediate_transaction, if(wait <= 86400, 1, 0) AS is_same_day_transaction
FROM (SELECT txn_id, {elapsed_seconds_sql("signup_time", "purchase_time")} AS wait FROM base)"""

_SIN_COS_COLUMNS = ", ".join(
    f"round({trig_func}(2 * pi() * {column} / {period}), 9) + 0e0 AS {prefix}_{trig_func}"
    for prefix, column, period in [
        ("hour", "hour_of_day", 24),
        ("day_of_week", "day_of_week", 7),
        ("month", "month", 12),
        ("day_of_month", "day_of_month", 31),
        ("week_of_year", "week_of_year", 53),
    ]
    for trig_func in ("sin", "cos")
)
_CYCLICAL = f"SELECT txn_id, {_SIN_COS_COLUMNS} FROM ({_CALENDAR})"

_FREQUENCY = f"""
SELECT txn_id, users.* EXCLUDE (user_id) FROM base LEFT JOIN (
    SELECT user_id, count(*) AS total_transactions,
           min(purchase_time) AS first_transaction, max(purchase_time) AS last_transaction,
           greatest({elapsed_seconds_sql("first_transaction", "last_transaction")} / 86400, 1) AS user_lifetime_days,
           total_transactions / user_lifetime_days AS transactions_per_day,
           CASE WHEN transactions_per_day > 10 THEN 'High' WHEN transactions_per_day > 1 THEN 'Medium'
                WHEN transactions_per_day > 0.1 THEN 'Low' ELSE 'Very Low' END AS transaction_frequency_category
    FROM base GROUP BY user_id) AS users USING (user_id)"""

_VELOCITY = f"""
WITH gaps AS MATERIALIZED (
    SELECT txn_id, user_id, epoch_us(purchase_time)
               - lag(epoch_us(purchase_time)) OVER (PARTITION BY user_id ORDER BY purchase_time, txn_id) AS gap
    FROM base WHERE user_id IS NOT NULL AND purchase_time IS NOT NULL),
pace AS (
    SELECT user_id, avg(gap) AS mean, stddev_samp(gap) AS deviation, min(gap) AS shortest, max(gap) AS longest
    FROM gaps GROUP BY user_id)
SELECT base.txn_id, gap / 1e6 AS time_since_previous_transaction_seconds,
       gap / 60e6 AS time_since_previous_transaction_minutes, gap / 3600e6 AS time_since_previous_transaction_hours,
       mean / 60e6 AS avg_time_between_transactions_min, deviation / 60e6 AS std_time_between_transactions_min,
       shortest / 60e6 AS min_time_between_transactions_min, longest / 60e6 AS max_time_between_transactions_min,
       CASE WHEN mean > 86400e6 THEN 'Slow' WHEN mean > 3600e6 THEN 'Normal'
            WHEN mean > 60e6 THEN 'Fast' WHEN mean >= 0 THEN 'Very Fast' END AS transaction_velocity_category,
       if(gap <= 60e6, 1, 0) AS is_rapid_transaction, if(gap <= 300e6, 1, 0) AS is_burst_transaction
FROM base LEFT JOIN gaps USING (txn_id) LEFT JOIN pace ON pace.user_id = base.user_id"""

_BEHAVIOR = """
WITH users AS (
    SELECT user_id, count(DISTINCT hour(purchase_time)) AS user_activity_hours,
           count(DISTINCT isodow(purchase_time)) AS user_activity_days,
           count(DISTINCT device_id) AS user_device_count, count(DISTINCT browser) AS user_browser_count,
           count(DISTINCT source) AS user_source_count, count(DISTINCT country) AS user_country_count,
           count(DISTINCT ip_address) AS user_ip_count,
           avg(purchase_value::DECIMAL(28, 4)) AS avg_purchase_value, stddev_samp(purchase_value) AS std_purchase_value,
           min(purchase_value) AS min_purchase_value, max(purchase_value) AS max_purchase_value,
           coalesce(sum(purchase_value::DECIMAL(28, 4)), 0)::DOUBLE AS total_purchase_value
    FROM base GROUP BY user_id),
joined AS MATERIALIZED (SELECT txn_id, users.* EXCLUDE (user_id) FROM base LEFT JOIN users USING (user_id))
SELECT *,
       if(total_purchase_value - (SELECT quantile_cont(total_purchase_value, 0.95) FROM joined) > 1e-6, 1, 0)
           AS is_high_value_user,
       if(user_device_count > 1, 1, 0) AS is_multi_device_user,
       if(user_country_count > 1, 1, 0) AS is_multi_country_user, if(user_ip_count > 1, 1, 0) AS is_multi_ip_user
FROM joined"""

CALENDAR_FEATURES = _with_base_cte(PURCHASES, _CALENDAR)
SIGNUP_FEATURES = _with_base_cte(PURCHASES, _SIGNUP)
CYCLICAL_FEATURES = _with_base_cte(PURCHASES, _CYCLICAL)
FREQUENCY_FEATURES = _with_base_cte(PURCHASES, _FREQUENCY)
VELOCITY_FEATURES = _with_base_cte(PURCHASES, _VELOCITY)
BEHAVIOR_FEATURES = _with_base_cte(GEOLOCATED_PURCHASES, _BEHAVIOR)

USER_PROFILES = _with_base_cte(
    GEOLOCATED_PURCHASES,
    f"""
SELECT * EXCLUDE (txn_id) FROM (SELECT user_id, min(txn_id) AS txn_id FROM base WHERE user_id IS NOT NULL GROUP BY 1)
JOIN ({_FREQUENCY}) USING (txn_id) JOIN ({_BEHAVIOR}) USING (txn_id)""",
)

FEATURE_TABLE = _with_base_cte(
    PROCESSED_PURCHASES,
    "SELECT * FROM base "
    + " ".join(
        f"JOIN ({query}) USING (txn_id)"
        for query in (_CALENDAR, _SIGNUP, _FREQUENCY, _VELOCITY, _BEHAVIOR, _CYCLICAL)
    ),
)

POINT_IN_TIME_FEATURES = f"""
SELECT txn_id, user_id, count(*) OVER history AS transactions_so_far,
       greatest({elapsed_seconds_sql("min(purchase_time) OVER history", "purchase_time")} / 86400, 1) AS lifetime_days_so_far,
       coalesce(sum(purchase_value::DECIMAL(28, 4)) OVER history, 0)::DOUBLE AS total_value_so_far,
       avg(purchase_value::DECIMAL(28, 4)) OVER history AS avg_value_so_far,
       count(DISTINCT device_id) OVER history AS devices_so_far,
       count(DISTINCT ip_address) OVER history AS ips_so_far,
       count(DISTINCT country) OVER history AS countries_so_far
FROM ({GEOLOCATED_PURCHASES}) WHERE user_id IS NOT NULL AND purchase_time IS NOT NULL
WINDOW history AS (PARTITION BY user_id ORDER BY purchase_time, txn_id ROWS UNBOUNDED PRECEDING)"""

LINKED_ACCOUNT_GROUPS = """
WITH RECURSIVE
uses AS (SELECT DISTINCT user_id, device_id FROM purchases WHERE user_id IS NOT NULL AND device_id <> ''),
spokes AS (SELECT user_id, min(user_id) OVER (PARTITION BY device_id) AS hub FROM uses),
links AS MATERIALIZED (SELECT user_id AS here, hub AS there FROM spokes UNION SELECT hub, user_id FROM spokes),
reached(user_id, origin) AS (
    SELECT DISTINCT user_id, user_id FROM purchases WHERE user_id IS NOT NULL
    UNION SELECT there, origin FROM reached JOIN links ON here = user_id WHERE origin < there),
members AS MATERIALIZED (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id)
SELECT user_id, totals.* FROM members JOIN (
    SELECT group_id, count(DISTINCT user_id) AS group_users, count(DISTINCT nullif(device_id, '')) AS group_devices,
           count(*) AS group_purchases, count(*) FILTER (class = 1) AS group_frauds,
           group_frauds / nullif(count(class), 0) AS group_fraud_rate
    FROM purchases JOIN members USING (user_id) GROUP BY group_id) AS totals USING (group_id)"""
