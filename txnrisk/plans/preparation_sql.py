"""DuckDB reference queries for the preparation jobs, run against views named after the input tables."""

from txnrisk.plans.analysis_sql import TEXT_COLUMNS, TIME_COLUMNS, unpivot_features_sql
from txnrisk.plans.features_sql import FEATURE_TABLE
from txnrisk.plans.geolocation_sql import PURCHASES

_IS_FIT = "coalesce(purchase_time < TIMESTAMP '2020-11-01', false)"
_FIT_FLAGGED_CTE = (
    f"marked AS MATERIALIZED (SELECT *, {_IS_FIT} AS is_fit FROM ({PURCHASES}))"
)

BALANCED_SAMPLE = f"""
WITH frauds AS MATERIALIZED (SELECT txn_id FROM purchases WHERE class = 1 ORDER BY txn_id LIMIT 250),
others AS (
    SELECT txn_id FROM purchases WHERE class = 0
    QUALIFY row_number() OVER (ORDER BY txn_id) <= 500 - (SELECT count(*) FROM frauds))
SELECT * FROM ({PURCHASES})
WHERE (SELECT count(*) FROM purchases) <= 500 OR txn_id IN (FROM frauds UNION ALL FROM others)"""


def _build_standard_scale_sql(column: str) -> str:
    stddev_expr = f"if(min({column}) = max({column}), 1, stddev_pop({column}))"
    return f"""({column} - (SELECT avg({column}) FROM marked WHERE is_fit))
           / (SELECT {stddev_expr} FROM marked WHERE is_fit) AS {column}_scaled"""


SCALED_PURCHASES = f"WITH {_FIT_FLAGGED_CTE} SELECT txn_id, is_fit, {_build_standard_scale_sql('purchase_value')}, {_build_standard_scale_sql('age')} FROM marked"

ACTIVE_INDICATORS = f"""
WITH {_FIT_FLAGGED_CTE},
cells AS (SELECT txn_id, is_fit, feature, level FROM marked UNPIVOT (level FOR feature IN (source, browser, sex))),
levels AS (
    SELECT * FROM (SELECT DISTINCT feature, level FROM cells WHERE is_fit)
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY level) > 1),
indicators AS (
    SELECT *, row_number() OVER (ORDER BY list_position(['source', 'browser', 'sex'], feature), level) AS position
    FROM levels)
SELECT txn_id, (position - 1)::INT AS indicator_no, feature || '_' || level AS indicator_name
FROM cells JOIN indicators USING (feature, level)"""


def _build_label_encoding_join_sql(column: str, alias: str) -> str:
    return f"""
LEFT JOIN (SELECT word, row_number() OVER (ORDER BY word) - 1 AS code
           FROM (SELECT DISTINCT coalesce({column}, 'missing') AS word FROM marked WHERE is_fit)) AS {alias}
ON {alias}.word = coalesce({column}, 'missing')"""


DEVICE_AND_IP_CODES = f"""
WITH {_FIT_FLAGGED_CTE}
SELECT txn_id, is_fit, coalesce(devices.code, -1) AS device_code, coalesce(addresses.code, -1) AS ip_code
FROM marked {_build_label_encoding_join_sql("device_id", "devices")} {_build_label_encoding_join_sql("ip_address", "addresses")}"""

_UNPIVOTED_FEATURE_CTES = f"""engineered AS MATERIALIZED ({FEATURE_TABLE}),
labels AS MATERIALIZED (SELECT txn_id, {_IS_FIT} AS is_fit, class FROM engineered),
places AS (
    SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS place
    FROM (SELECT list_value(UNPACK(alias(COLUMNS(*)))) AS names FROM engineered LIMIT 1)),
numbers AS MATERIALIZED (
    SELECT * FROM ({unpivot_features_sql("FROM engineered", f"txn_id, user_id, class, {TIME_COLUMNS}, {TEXT_COLUMNS}")})
    JOIN labels USING (txn_id)),
texts AS MATERIALIZED (
    SELECT * FROM (FROM (SELECT txn_id, {TEXT_COLUMNS} FROM engineered)
                   UNPIVOT INCLUDE NULLS (value FOR feature IN ({TEXT_COLUMNS})))
    JOIN labels USING (txn_id))"""


def _build_feature_kinds_sql(predicate: str) -> str:
    return f"""
SELECT feature, count(DISTINCT value) FILTER ({predicate}) AS levels,
       if(levels <= 10 AND feature NOT IN ('age', 'purchase_value'), 'categorical', 'numerical') AS kind
FROM numbers GROUP BY feature
UNION ALL
SELECT feature, count(DISTINCT value) FILTER ({predicate}) AS levels, if(levels <= 100, 'categorical', 'high_cardinality')
FROM texts GROUP BY feature"""


FEATURE_KINDS = f"""
WITH {_UNPIVOTED_FEATURE_CTES}
SELECT feature, kind, CASE WHEN kind = 'categorical' THEN levels END::INT AS level_count FROM ({_build_feature_kinds_sql("true")})"""


def _build_one_hot_sql(source_cte: str) -> str:
    return f"""
SELECT txn_id, 2, feature, level_no, if(value = level, 1e0, 0e0) FROM {source_cte} JOIN (
    SELECT *, row_number() OVER (PARTITION BY feature ORDER BY level) AS level_no
    FROM (SELECT DISTINCT feature, value AS level FROM {source_cte} JOIN kinds USING (feature)
          WHERE is_fit AND kind = 'categorical' AND value IS NOT NULL)
    QUALIFY level_no > 1) USING (feature)"""


ENCODED_FEATURES = f"""
WITH {_UNPIVOTED_FEATURE_CTES},
kinds AS MATERIALIZED ({_build_feature_kinds_sql("is_fit")}),
filled AS (
    SELECT txn_id, is_fit, feature, coalesce(value, fill, 0) AS value
    FROM numbers JOIN kinds USING (feature)
    JOIN (SELECT feature, median(value) FILTER (is_fit) AS fill FROM numbers GROUP BY feature) USING (feature)
    WHERE kind = 'numerical'),
scales AS (
    SELECT feature, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS deviation
    FROM filled WHERE is_fit GROUP BY feature),
words AS (
    SELECT txn_id, is_fit, feature, coalesce(value, 'missing') AS word
    FROM texts JOIN kinds USING (feature) WHERE kind = 'high_cardinality'),
codes AS (
    SELECT *, row_number() OVER (PARTITION BY feature ORDER BY word) - 1 AS code
    FROM (SELECT DISTINCT feature, word FROM words WHERE is_fit)),
entries AS (
    SELECT txn_id, 1 AS part, feature, 0 AS level_no, (value - mean) / deviation AS entry
    FROM filled JOIN scales USING (feature)
    UNION ALL {_build_one_hot_sql("numbers")}
    UNION ALL {_build_one_hot_sql("texts")}
    UNION ALL SELECT txn_id, 3, feature, 0, coalesce(code, -1) FROM words LEFT JOIN codes USING (feature, word))
SELECT txn_id, is_fit, class, list(entry ORDER BY part, place, level_no) AS features
FROM entries JOIN places USING (feature) JOIN labels USING (txn_id) GROUP BY ALL"""

MODEL_MATRIX = f"""
WITH {_UNPIVOTED_FEATURE_CTES},
medians AS (SELECT feature, median(value) AS fill FROM numbers WHERE is_fit GROUP BY feature HAVING fill IS NOT NULL),
weights AS (
    SELECT is_fit, class, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS class_weight
    FROM labels WHERE is_fit GROUP BY is_fit, class)
SELECT txn_id, is_fit, class, class_weight, list(coalesce(value, fill) ORDER BY place) AS features
FROM numbers JOIN medians USING (feature) JOIN places USING (feature) LEFT JOIN weights USING (is_fit, class)
GROUP BY ALL"""
