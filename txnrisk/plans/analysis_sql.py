"""DuckDB reference queries for the analysis jobs, run against views named after the input tables."""

from txnrisk.plans.cleaning_sql import CARDS, PROCESSED_CARDS, PROCESSED_PURCHASES
from txnrisk.plans.features_sql import FEATURE_TABLE
from txnrisk.plans.geolocation_sql import (
    PURCHASES,
    country_rates_sql,
    round_half_even_sql,
)

TIME_COLUMNS = "signup_time, purchase_time, first_transaction, last_transaction"
TEXT_COLUMNS = (
    "device_id, source, browser, sex, ip_address, country, day_of_week_name, time_of_day, "
    "time_since_signup_category, transaction_frequency_category, transaction_velocity_category"
)

_FRAUD_RATE_AGGREGATES = """count(*) AS total_transactions, count(*) FILTER (class = 1) AS fraud_count,
       100 * fraud_count / total_transactions AS fraud_rate"""
_TIMESTAMPED_PURCHASES = (
    "purchases WHERE class IS NOT NULL AND purchase_time IS NOT NULL"
)

CLASS_DISTRIBUTION = " UNION ALL ".join(
    f"""
SELECT '{dataset}' AS dataset, count(*) AS total_samples,
       count(*) FILTER (class = 1) AS fraud_count, count(*) FILTER (class = 0) AS legitimate_count,
       100 * fraud_count / nullif(total_samples, 0) AS fraud_percentage,
       100 * legitimate_count / nullif(total_samples, 0) AS legitimate_percentage,
       if(legitimate_count < fraud_count, 0, 1) AS minority_class, 1 - minority_class AS majority_class,
       least(fraud_count, legitimate_count) / nullif(greatest(fraud_count, legitimate_count), 0)
           AS minority_to_majority,
       greatest(fraud_count, legitimate_count) / nullif(least(fraud_count, legitimate_count), 0)
           AS majority_to_minority
FROM {table}"""
    for dataset, table in {"purchases": "purchases", "cards": "card_payments"}.items()
)

FRAUD_BY_HOUR = f"""
SELECT *, CASE WHEN row_number() OVER peaks <= 3 THEN row_number() OVER peaks END::INT AS peak_rank
FROM (SELECT hour(purchase_time)::INT AS hour_of_day, {_FRAUD_RATE_AGGREGATES} FROM {_TIMESTAMPED_PURCHASES} GROUP BY 1)
WINDOW peaks AS (ORDER BY fraud_rate DESC, hour_of_day)"""

FRAUD_BY_WEEKDAY = f"""
SELECT *, CASE WHEN row_number() OVER peaks <= 3 THEN row_number() OVER peaks END::INT AS peak_rank
FROM (SELECT (isodow(purchase_time) - 1)::INT AS day_order, dayname(purchase_time) AS day_of_week, {_FRAUD_RATE_AGGREGATES}
      FROM {_TIMESTAMPED_PURCHASES} GROUP BY 1, 2)
WINDOW peaks AS (ORDER BY fraud_rate DESC, day_order)"""

FRAUD_BY_MONTH = f"""
SELECT year(purchase_time)::INT AS year, month(purchase_time)::INT AS month, {_FRAUD_RATE_AGGREGATES} FROM {_TIMESTAMPED_PURCHASES} GROUP BY 1, 2"""

FRAUD_BY_AMOUNT_BAND = f"""
SELECT band_no, amount_category, count(class) AS total_transactions, count(*) FILTER (class = 1) AS fraud_count,
       {round_half_even_sql("fraud_count / nullif(total_transactions, 0)", 4)} AS fraud_rate
FROM (VALUES (1, 'Very Low', 0, 10), (2, 'Low', 10, 50), (3, 'Medium', 50, 100), (4, 'High', 100, 500),
             (5, 'Very High', 500, 1000), (6, 'Extreme', 1000, 'inf'::DOUBLE))
    AS bands(band_no, amount_category, low, high)
LEFT JOIN ({CARDS}) ON amount > low AND amount <= high GROUP BY 1, 2"""

FRAUD_BY_RISK_FLAG = f"""
WITH flags AS MATERIALIZED (SELECT class, COLUMNS('^is_') FROM ({FEATURE_TABLE}) WHERE class IS NOT NULL)
SELECT flag, flag_value, {_FRAUD_RATE_AGGREGATES},
       100 * fraud_count / nullif((SELECT count(*) FROM flags WHERE class = 1), 0) AS share_of_frauds
FROM flags UNPIVOT (flag_value FOR flag IN (COLUMNS('^is_'))) GROUP BY 1, 2"""

_AMOUNTS_CTE = f"""amounts AS MATERIALIZED (
    SELECT txn_id, class, purchase_value AS amount FROM ({PURCHASES}) WHERE class IS NOT NULL AND amount IS NOT NULL)"""
_QUARTILES = "quantile_cont(amount, 0.25) AS q25, median(amount) AS median_amount, quantile_cont(amount, 0.75) AS q75"
_SUMMARY_AGGREGATES = f"""count(amount) AS value_count, avg(amount) AS mean_amount, stddev_samp(amount) AS std_amount,
       min(amount) AS min_amount, {_QUARTILES}, max(amount) AS max_amount"""


def _class_difference(agg_expr: str) -> str:
    return f"{agg_expr} FILTER (class = 1) - {agg_expr} FILTER (class = 0)"


CARD_AMOUNT_SUMMARY = f"SELECT {_SUMMARY_AGGREGATES} FROM ({CARDS})"

AMOUNT_BY_CLASS = f"""
WITH {_AMOUNTS_CTE}
SELECT class, {_SUMMARY_AGGREGATES}, (SELECT {_class_difference("avg(amount)")} FROM amounts) AS mean_diff,
       (SELECT {_class_difference("median(amount)")} FROM amounts) AS median_diff
FROM amounts GROUP BY class"""

# Scale amounts by 10,000 so that every bin edge is an integer.
AMOUNT_HISTOGRAM = f"""
WITH {_AMOUNTS_CTE},
units AS (SELECT class, round(amount * 100)::HUGEINT * 100 AS unit FROM amounts),
spans AS (
    SELECT class, if(min(unit) = max(unit), 5000, 0) AS margin, min(unit) - margin AS low, max(unit) + margin AS high
    FROM units GROUP BY class),
bins AS (
    SELECT class, bin_no, low + bin_no * (high - low) // 50 AS start, start + (high - low) // 50 AS stop
    FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM spans))
SELECT bins.class, bin_no, start / 1e4 AS bin_start, stop / 1e4 AS bin_end, count(unit) AS value_count
FROM bins LEFT JOIN units ON units.class = bins.class AND unit >= start AND unit < stop + if(bin_no = 49, 1, 0)
GROUP BY ALL"""

# Use integer cents so that the quartiles and Tukey fences are exact in floating point.
_OUTLIER_CTES = f"""{_AMOUNTS_CTE},
fenced AS (
    SELECT *, CASE WHEN round(amount * 100) < low - 1.5 * (high - low) THEN 'low'
                   WHEN round(amount * 100) > high + 1.5 * (high - low) THEN 'high' END AS side
    FROM amounts JOIN (
        SELECT class, quantile_cont(round(amount * 100), 0.25) AS low, quantile_cont(round(amount * 100), 0.75) AS high
        FROM amounts GROUP BY class) USING (class))"""

AMOUNT_BOX_STATS = f"""
WITH {_OUTLIER_CTES}
SELECT class, count(*) AS value_count, {_QUARTILES},
       least(min(amount) FILTER (side IS NULL), q25) AS whisker_low,
       greatest(max(amount) FILTER (side IS NULL), q75) AS whisker_high,
       count(*) FILTER (side = 'low') AS low_outliers, count(*) FILTER (side = 'high') AS high_outliers
FROM fenced GROUP BY class"""

AMOUNT_OUTLIERS = f"""
WITH {_OUTLIER_CTES}
SELECT txn_id, class, amount AS purchase_value, side FROM fenced WHERE side IS NOT NULL"""

AMOUNT_DENSITY = f"""
WITH {_AMOUNTS_CTE},
fits AS (
    SELECT class, stddev_samp(amount) * pow(count(*), -0.2) AS bandwidth, min(amount) AS low, max(amount) AS high
    FROM amounts GROUP BY class HAVING low < high),
grid AS (
    SELECT *, low - 2 * bandwidth + point_no * (high - low + 4 * bandwidth) / 99 AS grid_value
    FROM (SELECT *, unnest(range(100))::INT AS point_no FROM fits))
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM (
    SELECT class, point_no, bandwidth, grid_value,
           avg(exp(-pow((grid_value - amount) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density
    FROM grid JOIN amounts USING (class) GROUP BY 1, 2, 3, 4)"""

AMOUNT_ECDF = f"""
WITH {_AMOUNTS_CTE}
SELECT *, (sum(value_count) OVER (PARTITION BY class ORDER BY purchase_value))::BIGINT AS cumulative_count,
       cumulative_count / sum(value_count) OVER (PARTITION BY class) AS cumulative_share
FROM (SELECT class, amount AS purchase_value, count(*) AS value_count FROM amounts GROUP BY 1, 2)"""


def pearson(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate over non-null pairs; null if either input is constant across them."""
    not_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"CASE WHEN min({x}) {not_null_filter} < max({x}) {not_null_filter} AND min({y}) {not_null_filter} < max({y}) {not_null_filter} THEN corr({x}, {y}) END"


def unpivot_features_sql(source_sql: str, excluded_columns: str) -> str:
    """Build SQL that unpivots all non-excluded columns into (`txn_id`, `feature`, `value`) rows, keeping nulls."""
    return f"""
SELECT * FROM (SELECT txn_id, COLUMNS(* EXCLUDE ({excluded_columns}))::DOUBLE FROM ({source_sql}))
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (txn_id))))"""


def _correlations_sql(unpivoted_sql: str, pair_condition: str) -> str:
    return f"""
WITH cells AS MATERIALIZED ({unpivoted_sql})
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS pair_count,
       {pearson("a.value", "b.value")} AS correlation
FROM cells AS a JOIN cells AS b USING (txn_id) WHERE {pair_condition} GROUP BY 1, 2"""


_FEATURE_CELLS = unpivot_features_sql(
    FEATURE_TABLE, f"txn_id, user_id, {TIME_COLUMNS}, {TEXT_COLUMNS}"
)

FEATURE_CORRELATIONS = _correlations_sql(_FEATURE_CELLS, "a.feature < b.feature")
CARD_CORRELATIONS = _correlations_sql(
    unpivot_features_sql(CARDS, "txn_id"), "a.feature < b.feature"
)

LABEL_CORRELATIONS = f"""
SELECT feature_a AS feature, pair_count, correlation,
       CASE WHEN correlation IS NOT NULL
            THEN row_number() OVER (ORDER BY round(correlation, 9) DESC NULLS LAST, feature_a) END::INT AS rank,
       coalesce(rank <= 10, false) AS is_top_ten,
       coalesce(rank > count(correlation) OVER () - 10, false) AS is_bottom_ten
FROM ({_correlations_sql(_FEATURE_CELLS, "a.feature <> 'class' AND b.feature = 'class'")})"""

COMBINED_SUMMARY = f"""
WITH bought AS MATERIALIZED ({PROCESSED_PURCHASES}),
paid AS MATERIALIZED ({PROCESSED_CARDS}),
risky AS (SELECT * FROM ({country_rates_sql("FROM bought")}) WHERE fraud_rate > 0.10)
SELECT purchase_records, purchase_frauds, card_records, card_frauds,
       purchase_records + card_records AS total_transactions, purchase_frauds + card_frauds AS total_fraud_records,
       purchase_frauds / nullif(purchase_records, 0) AS fraud_dataset_fraud_rate,
       card_frauds / nullif(card_records, 0) AS credit_dataset_fraud_rate,
       total_fraud_records / nullif(total_transactions, 0) AS overall_fraud_rate,
       (SELECT count(DISTINCT country) FROM bought) AS country_count,
       (SELECT country FROM bought GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_country,
       (SELECT count(*) FROM risky) AS high_risk_count,
       (SELECT country FROM risky ORDER BY fraud_rate DESC, country LIMIT 1) AS worst_country,
       (SELECT avg(amount) FROM paid) AS mean_card_amount
FROM (SELECT count(*) AS purchase_records, count(*) FILTER (class = 1) AS purchase_frauds FROM bought)
POSITIONAL JOIN (SELECT count(*) AS card_records, count(*) FILTER (class = 1) AS card_frauds FROM paid)"""


def _profile_sql(
    dataset: str, source_sql: str, amount_column: str, numbers: int, texts: int
) -> str:
    is_purchases = dataset == "purchases"
    peak_hour_sql = """SELECT hour(purchase_time) FROM processed WHERE purchase_time IS NOT NULL AND class IS NOT NULL
        GROUP BY 1 ORDER BY avg(class) DESC, 1 LIMIT 1"""
    return f"""(
WITH processed AS MATERIALIZED ({source_sql})
SELECT '{dataset}' AS dataset, count(*) AS total_transactions, count(*) FILTER (class = 1) AS fraud_transactions,
       count(*) FILTER (class = 0) AS legitimate_transactions,
       100 * fraud_transactions / nullif(total_transactions, 0) AS fraud_percentage,
       {numbers} AS numerical_features, {texts} AS categorical_features, {is_purchases} AS has_time_features,
       true AS has_amount_features, {is_purchases} AS has_geographic_features,
       {_class_difference(f"avg({amount_column})")} AS mean_diff, {_class_difference(f"median({amount_column})")} AS median_diff,
       ({peak_hour_sql if is_purchases else "NULL"})::INT AS peak_hour
FROM processed)"""


DATASET_PROFILES = (
    _profile_sql("purchases", PROCESSED_PURCHASES, "purchase_value", numbers=5, texts=6)
    + " UNION ALL "
    + _profile_sql("cards", PROCESSED_CARDS, "amount", numbers=31, texts=0)
)


def _top_fraud_rates_sql(
    section: str, key_expr: str, subject_expr: str, top_n: int
) -> str:
    return f"""
SELECT '{section}', row_number() OVER (ORDER BY fraud_rate DESC, key)::INT AS rank, subject, fraud_rate, NULL
FROM (SELECT {key_expr} AS key, {subject_expr} AS subject, {_FRAUD_RATE_AGGREGATES} FROM processed WHERE key IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= {top_n}"""


RISK_FINDINGS = f"""
WITH processed AS MATERIALIZED (SELECT * FROM ({PROCESSED_PURCHASES}) WHERE class IS NOT NULL)
SELECT * FROM (
    SELECT 'imbalance' AS section, 1 AS rank, 'class' AS subject,
           least(sum(class), sum(1 - class)) / greatest(sum(class), sum(1 - class)) AS figure,
           CASE WHEN figure < 0.1 THEN 'severe' WHEN figure < 0.3 THEN 'moderate' ELSE 'balanced' END AS verdict
    FROM processed
    UNION ALL
    SELECT 'amount', 1, 'purchase_value', {_class_difference("avg(purchase_value)")} AS figure,
           CASE sign(figure) WHEN 1 THEN 'higher' WHEN -1 THEN 'lower' ELSE 'equal' END
    FROM processed
    UNION ALL {_top_fraud_rates_sql("peak_hour", "hour(purchase_time)", "strftime(purchase_time, '%H')", 3)}
    UNION ALL {_top_fraud_rates_sql("peak_day", "isodow(purchase_time)", "dayname(purchase_time)", 3)}
    UNION ALL {_top_fraud_rates_sql("country", "country", "country", 5)}
    UNION ALL
    SELECT 'correlation', row_number() OVER (ORDER BY figure DESC NULLS LAST, subject)::INT, subject, figure,
           if(abs(figure) > 0.3, 'strong', 'weak')
    FROM (SELECT subject, {pearson("value", "class")} AS figure
          FROM (SELECT class, purchase_value, age, ip_integer::DOUBLE AS ip_integer FROM processed)
          UNPIVOT (value FOR subject IN (purchase_value, age, ip_integer)) GROUP BY subject))
WHERE figure IS NOT NULL"""
