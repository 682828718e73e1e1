"""DuckDB reference queries for the cleaning jobs, run against views named after the input tables."""

from txnrisk.plans.geolocation_sql import PURCHASES, geolocate_sql, join_ip_ranges_sql
from txnrisk.sources.schemas import (
    CARD_CSV_SCHEMA,
    CARD_PREDICTORS,
    PURCHASE_CSV_SCHEMA,
    TABLE_SCHEMAS,
)

CARDS = f"""
SELECT txn_id, {", ".join(f"if(isfinite({name}), {name}, NULL) AS {name}" for name in CARD_PREDICTORS)}, class
FROM card_payments"""


def _impute_median_sql(column: str) -> str:
    return f"coalesce({column}, (SELECT median({column}::DOUBLE) FROM raw)) AS {column}"


def _impute_mode_sql(column: str) -> str:
    mode_sql = f"SELECT {column} FROM raw WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
    return f"coalesce({column}, ({mode_sql})) AS {column}"


def _any_null_sql(columns: list[str]) -> str:
    return "(" + " OR ".join(f"{name} IS NULL" for name in columns) + ")"


def _deduplicate_sql(source_sql: str, columns: list[str]) -> str:
    return f"SELECT min(txn_id) AS txn_id, {', '.join(columns)} FROM ({source_sql}) GROUP BY ALL"


_FILLED_CLASS = (
    "coalesce(class, (SELECT floor(median(class::DOUBLE))::INT FROM raw)) AS class"
)
_FILLED_PURCHASES = f"""
WITH raw AS MATERIALIZED ({PURCHASES})
SELECT txn_id, user_id, {_impute_mode_sql("signup_time")}, {_impute_mode_sql("purchase_time")}, {_impute_median_sql("purchase_value")},
       {_impute_mode_sql("device_id")}, {_impute_mode_sql("source")}, {_impute_mode_sql("browser")}, {_impute_mode_sql("sex")},
       {_impute_median_sql("age")}, {_impute_mode_sql("ip_address")}, {_FILLED_CLASS}
FROM raw"""
_FILLED_CARDS = f"""
WITH raw AS MATERIALIZED ({CARDS})
SELECT txn_id, {", ".join(map(_impute_median_sql, CARD_PREDICTORS))}, {_FILLED_CLASS} FROM raw"""

PROCESSED_PURCHASES = geolocate_sql(
    _deduplicate_sql(_FILLED_PURCHASES, PURCHASE_CSV_SCHEMA.names)
)
PROCESSED_CARDS = _deduplicate_sql(_FILLED_CARDS, CARD_CSV_SCHEMA.names)

COMPLETE_PURCHASES = geolocate_sql(
    _deduplicate_sql(
        f"SELECT * FROM ({PURCHASES}) WHERE NOT {_any_null_sql(PURCHASE_CSV_SCHEMA.names)}",
        PURCHASE_CSV_SCHEMA.names,
    )
)
COMPLETE_CARDS = _deduplicate_sql(
    f"SELECT * FROM ({CARDS}) WHERE NOT {_any_null_sql(CARD_CSV_SCHEMA.names)}",
    CARD_CSV_SCHEMA.names,
)

DISTINCT_PURCHASES = f"""
SELECT min(txn_id) AS txn_id, {", ".join(PURCHASE_CSV_SCHEMA.names)}, count(*) AS copies FROM ({PURCHASES}) GROUP BY ALL"""

MISSING_VALUE_COUNTS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS missing_count,
       missing_count > 0 AS any_missing, missing_count = row_count AS all_missing
FROM ({source_sql})"""
    for table, source_sql in {
        "purchases": PURCHASES,
        "ip_ranges": "FROM ip_ranges",
        "card_payments": CARDS,
    }.items()
    for column in TABLE_SCHEMAS[table].names
)

CLEANING_AUDIT = " UNION ALL ".join(
    f"""
SELECT '{dataset}' AS dataset, '{strategy}' AS strategy, rows_in, rows_incomplete,
       {"rows_incomplete" if strategy == "drop" else "0::BIGINT"} AS dropped_missing,
       rows_in - dropped_missing - rows_out AS removed_duplicates, rows_out, fraud_out, countries_found
FROM (SELECT count(*) AS rows_in, count(*) FILTER ({_any_null_sql(schema.names)}) AS rows_incomplete FROM ({raw_sql}))
POSITIONAL JOIN (
    SELECT count(*) AS rows_out, count(*) FILTER (class = 1) AS fraud_out,
           {"count(DISTINCT country)" if dataset == "purchases" else "NULL::BIGINT"} AS countries_found
    FROM ({cleaned_sql}))"""
    for dataset, strategy, schema, raw_sql, cleaned_sql in [
        ("purchases", "impute", PURCHASE_CSV_SCHEMA, PURCHASES, PROCESSED_PURCHASES),
        ("purchases", "drop", PURCHASE_CSV_SCHEMA, PURCHASES, COMPLETE_PURCHASES),
        ("cards", "impute", CARD_CSV_SCHEMA, CARDS, PROCESSED_CARDS),
        ("cards", "drop", CARD_CSV_SCHEMA, CARDS, COMPLETE_CARDS),
    ]
)

PURCHASE_PROBLEMS = f"""
WITH checked AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY {", ".join(PURCHASE_CSV_SCHEMA.names)} ORDER BY txn_id) AS copy_no
    FROM ({join_ip_ranges_sql(PURCHASES)}))
SELECT txn_id, 'missing_value' AS problem FROM checked WHERE {_any_null_sql(PURCHASE_CSV_SCHEMA.names)}
UNION ALL SELECT txn_id, 'duplicate' FROM checked WHERE copy_no > 1
UNION ALL SELECT txn_id, 'unreadable_ip' FROM checked WHERE ip_address IS NOT NULL AND ip_number IS NULL
UNION ALL SELECT txn_id, 'unlocated_ip' FROM checked WHERE ip_number IS NOT NULL AND range_id IS NULL
UNION ALL SELECT txn_id, 'purchase_before_signup' FROM checked WHERE purchase_time < signup_time
UNION ALL SELECT txn_id, 'nonpositive_value' FROM checked WHERE purchase_value <= 0"""
