"""DuckDB reference queries for the streaming jobs' final output, over views named after the input tables."""

from txnrisk.plans.cleaning_sql import CARDS
from txnrisk.plans.features_sql import (
    CALENDAR_FEATURES,
    SIGNUP_FEATURES,
    elapsed_seconds_sql,
)
from txnrisk.plans.geolocation_sql import (
    GEOLOCATED_PURCHASES,
    PURCHASES,
    round_half_even_sql,
)
from txnrisk.plans.ingestion_sql import PARSED_PURCHASE_LINES
from txnrisk.plans.modelling_sql import SAVED_MODEL_SCORES

STORED_PURCHASES = f"""
SELECT DISTINCT * EXCLUDE (line_id, file_name, status) FROM ({PARSED_PURCHASE_LINES}) WHERE status = 'ok'"""

ENRICHED_PURCHASES = f"""
SELECT * FROM (SELECT txn_id, user_id, purchase_time, ip_integer, country FROM ({GEOLOCATED_PURCHASES}))
JOIN ({CALENDAR_FEATURES}) USING (txn_id) JOIN ({SIGNUP_FEATURES}) USING (txn_id)"""

DAILY_COUNTRY_RISK = f"""
SELECT purchase_time::DATE AS purchase_date, country, count(*) AS total_transactions,
       count(*) FILTER (class = 1) AS fraud_count, {round_half_even_sql("fraud_count / total_transactions", 4)} AS fraud_rate,
       fraud_rate > 0.10 AS is_high_risk
FROM ({GEOLOCATED_PURCHASES}) WHERE class IS NOT NULL AND purchase_time IS NOT NULL GROUP BY 1, 2"""

RUNNING_USER_PROFILES = f"""
SELECT user_id, count(*) AS total_transactions,
       min(purchase_time) AS first_transaction, max(purchase_time) AS last_transaction,
       count(*) / greatest({elapsed_seconds_sql("first_transaction", "last_transaction")} / 86400, 1) AS transactions_per_day,
       coalesce(sum(purchase_value::DECIMAL(28, 4)), 0)::DOUBLE AS total_purchase_value,
       avg(purchase_value::DECIMAL(28, 4)) AS avg_purchase_value, stddev_samp(purchase_value) AS std_purchase_value,
       count(DISTINCT device_id) AS user_device_count, if(user_device_count > 1, 1, 0) AS is_multi_device_user
FROM ({PURCHASES}) WHERE user_id IS NOT NULL GROUP BY user_id"""

BURST_ALERTS = f"""
SELECT txn_id, user_id, purchase_time, lag(txn_id) OVER history AS previous_txn_id,
       {elapsed_seconds_sql("lag(purchase_time) OVER history", "purchase_time")} AS gap_seconds,
       if(gap_seconds <= 60, 1, 0) AS is_rapid_transaction
FROM purchases WHERE user_id IS NOT NULL AND purchase_time IS NOT NULL
WINDOW history AS (PARTITION BY user_id ORDER BY purchase_time, txn_id) QUALIFY gap_seconds <= 300"""

CARD_ALERTS = f"""
SELECT txn_id, time_seconds, amount, probability
FROM ({SAVED_MODEL_SCORES}) JOIN ({CARDS}) USING (txn_id) WHERE model = 'forest' AND predicted_class = 1"""
