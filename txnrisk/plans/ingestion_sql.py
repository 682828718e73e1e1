"""What the ingestion jobs return, in DuckDB SQL over views named after the input tables."""

from pyspark.sql.types import StructField, StructType

from txnrisk.plans.cleaning_sql import DISTINCT_PURCHASES
from txnrisk.plans.geolocation_sql import GEOLOCATED_PURCHASES
from txnrisk.sources.schemas import CARD_CSV_SCHEMA, PURCHASE_CSV_SCHEMA

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'
# How a value of each type is written, and what DuckDB calls the type.
_TYPE_FORMATS = {
    "bigint": ("-?[0-9]+", "BIGINT"),
    "int": ("-?[0-9]+", "INT"),
    "double": ("[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", "DOUBLE"),
    "timestamp_ntz": (
        "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?",
        "TIMESTAMP",
    ),
}


def _safe_cast_sql(text: str, field: StructField) -> str:
    if field.dataType.simpleString() == "string":
        return text
    pattern, sql_type = (
        ("[01]", "INT")
        if field.name == "class"
        else _TYPE_FORMATS[field.dataType.simpleString()]
    )
    value = f"try_cast({text} AS {sql_type})"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


def _build_csv_parse_sql(table: str, schema: StructType) -> str:
    values = {
        place: _safe_cast_sql(f"fields[{place}]", field)
        for place, field in enumerate(schema, start=1)
    }
    broken = " OR ".join(
        f"(fields[{place}] IS NOT NULL AND {value} IS NULL)"
        for place, value in values.items()
    )
    typed = ", ".join(
        f"CASE WHEN status = 'ok' THEN {value} END AS {name}"
        for value, name in zip(values.values(), schema.names)
    )
    return f"""
WITH split AS MATERIALIZED (
    SELECT line_id, file_name, regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') AS is_csv,
           [nullif(nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, ''), 'NaN')
            FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)] AS fields
    FROM (SELECT DISTINCT * FROM {table}) WHERE line_no <> 1 AND line_text <> ''),
checked AS MATERIALIZED (
    SELECT *, CASE WHEN NOT is_csv OR len(fields) <> {len(schema)} THEN 'bad_shape'
                   WHEN {broken} THEN 'bad_value' ELSE 'ok' END AS status
    FROM split)
SELECT line_id, file_name, status, {typed} FROM checked"""


PARSED_PURCHASE_LINES = _build_csv_parse_sql("purchase_csv_lines", PURCHASE_CSV_SCHEMA)
PARSED_CARD_LINES = _build_csv_parse_sql("card_csv_lines", CARD_CSV_SCHEMA)

_STRING_COLUMNS = ("device_id", "source", "browser", "sex", "ip_address", "country")
EXPORTED_PURCHASES = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _STRING_COLUMNS)}) FROM ({GEOLOCATED_PURCHASES})"""

_DATA_COLUMNS = ", ".join(PURCHASE_CSV_SCHEMA.names)
MERGED_PURCHASES = f"""
SELECT * FROM (
    SELECT 'stored' AS origin, txn_id AS source_id, {_DATA_COLUMNS} FROM ({DISTINCT_PURCHASES})
    UNION ALL SELECT 'export', line_id, {_DATA_COLUMNS} FROM ({PARSED_PURCHASE_LINES}) WHERE status = 'ok')
QUALIFY row_number() OVER (PARTITION BY {_DATA_COLUMNS} ORDER BY origin DESC, source_id) = 1"""

REFRESHED_PROFILES = f"""
SELECT user_id, count(*) AS total_transactions,
       min(purchase_time) AS first_transaction, max(purchase_time) AS last_transaction,
       coalesce(sum(purchase_value::DECIMAL(28, 4)), 0)::DOUBLE AS total_purchase_value,
       total_purchase_value / nullif(count(purchase_value), 0) AS avg_purchase_value,
       count(DISTINCT device_id) AS user_device_count, count(DISTINCT ip_address) AS user_ip_count,
       CASE WHEN bool_and(origin = 'export') THEN 'inserted'
            WHEN bool_or(origin = 'export') THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM ({MERGED_PURCHASES}) WHERE user_id IS NOT NULL GROUP BY user_id"""
