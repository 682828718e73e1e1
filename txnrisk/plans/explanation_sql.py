"""DuckDB reference queries for the forest explanation jobs, run against views named after the input tables.

Shapley values are computed from their definition by enumerating every subset of the features on each leaf's path.
Feature sets are encoded as bitmasks; `passed` holds the features whose split conditions on that path the payment meets.
"""

from txnrisk.plans.analysis_sql import pearson
from txnrisk.plans.modelling_sql import MODEL_INPUTS

TREE_ATTRIBUTIONS = f"""
WITH RECURSIVE inputs AS MATERIALIZED ({MODEL_INPUTS}),
edges AS MATERIALIZED (
    SELECT child.node_id, parent.node_id AS parent_id, parent.feature, child.cover / parent.cover AS share,
           if(child.node_id = parent.left_id, '-inf'::DOUBLE, parent.threshold) AS low,
           if(child.node_id = parent.left_id, parent.threshold, 'inf'::DOUBLE) AS high
    FROM (SELECT *, unnest([left_id, right_id]) AS child_id FROM forest_nodes WHERE NOT is_leaf) AS parent
    JOIN forest_nodes AS child ON child.node_id = child_id),
paths(leaf, node_id) AS (
    SELECT node_id, node_id FROM forest_nodes WHERE is_leaf
    UNION ALL SELECT leaf, parent_id FROM paths JOIN edges USING (node_id)),
conditions AS MATERIALIZED (
    SELECT leaf, feature, product(share) AS share, max(low) AS low, min(high) AS high,
           1 << (row_number() OVER (PARTITION BY leaf ORDER BY feature) - 1) AS bit
    FROM paths JOIN edges USING (node_id) GROUP BY leaf, feature),
leaves AS MATERIALIZED (
    SELECT node_id AS leaf, count(bit)::INT AS width, coalesce(product(share), 1) AS reach,
           fraud_share / (SELECT count(*) FROM forest_nodes WHERE node_depth = 0) AS vote
    FROM forest_nodes LEFT JOIN conditions ON leaf = node_id WHERE is_leaf GROUP BY node_id, fraud_share),
subsets AS MATERIALIZED (SELECT *, unnest(range(1 << width)) AS known FROM leaves),
worths AS (
    SELECT leaf, width, known, bit_count(known)::INT AS size, vote * product(if(known & bit = 0, share, 1)) AS worth
    FROM subsets JOIN conditions USING (leaf) GROUP BY leaf, width, known, vote),
credits AS MATERIALIZED (
    SELECT leaf, passed, feature,
           sum(factorial(size) * factorial(width - size - 1) / factorial(width)
               * worth * (if(passed & bit = 0, 0, 1 / share) - 1)) AS credit
    FROM (SELECT leaf, known AS passed FROM subsets) JOIN worths USING (leaf) JOIN conditions USING (leaf)
    WHERE known & passed = known AND known & bit = 0 GROUP BY ALL),
patterns AS (
    SELECT txn_id, leaf, sum(if(feature_value > low AND feature_value <= high, bit, 0))::BIGINT AS passed
    FROM inputs JOIN conditions USING (feature) GROUP BY ALL),
totals AS (SELECT txn_id, feature, sum(credit) AS credit FROM patterns JOIN credits USING (leaf, passed) GROUP BY ALL)
SELECT txn_id, feature, feature_value, coalesce(credit, 0) AS shap_value,
       (SELECT sum(reach * vote) FROM leaves) AS base_value
FROM inputs LEFT JOIN totals USING (txn_id, feature)"""

_ATTRIBUTIONS_CTE = f"attributions AS MATERIALIZED (FROM ({TREE_ATTRIBUTIONS}) JOIN model_features USING (feature))"
_IMPORTANCE_RANK = "row_number() OVER (ORDER BY avg(abs(shap_value)) DESC, min(feature_no))::INT AS rank"

FEATURE_IMPORTANCE = f"""
WITH {_ATTRIBUTIONS_CTE}
SELECT {_IMPORTANCE_RANK}, feature, avg(abs(shap_value)) AS mean_abs_shap
FROM attributions GROUP BY feature QUALIFY rank <= 20"""

CONTRIBUTION_WATERFALL = f"""
WITH {_ATTRIBUTIONS_CTE}
SELECT txn_id, (row_number() OVER steps)::INT AS rank, feature, shap_value, base_value,
       base_value + sum(shap_value) OVER steps AS running_total, rank <= 10 AS is_top_ten
FROM attributions
WINDOW steps AS (PARTITION BY txn_id ORDER BY round(abs(shap_value), 12) DESC, feature_no) QUALIFY rank <= 15"""

AMOUNT_DEPENDENCE = f"""
SELECT txn_id, feature_value, shap_value, class::DOUBLE AS interaction_value
FROM ({TREE_ATTRIBUTIONS}) JOIN card_payments USING (txn_id) WHERE feature = 'amount'"""

ATTRIBUTION_DISTRIBUTION = f"""
WITH {_ATTRIBUTIONS_CTE}
SELECT feature, {_IMPORTANCE_RANK}, count(*) AS payment_count, min(shap_value) AS min_shap,
       quantile_cont(shap_value, 0.25) AS q25_shap, median(shap_value) AS median_shap,
       quantile_cont(shap_value, 0.75) AS q75_shap, max(shap_value) AS max_shap,
       {pearson("feature_value", "shap_value")} AS value_correlation
FROM attributions GROUP BY feature QUALIFY rank <= 20"""


def _reason_codes_sql(comparison_op: str) -> str:
    reasons_expr = "list(printf('%s: %.4f', feature, shap_value) ORDER BY abs(shap_value) DESC, feature_no)"
    return f"coalesce(array_to_string(({reasons_expr} FILTER (shap_value {comparison_op} 0))[1:5], '; '), '')"


FRAUD_REASON_CODES = f"""
WITH {_ATTRIBUTIONS_CTE},
frauds AS (
    SELECT txn_id, min(base_value) + sum(shap_value) AS fraud_probability, {_reason_codes_sql(">")} AS top_positive_features,
           {_reason_codes_sql("<")} AS top_negative_features, sum(shap_value) AS total_contribution
    FROM attributions JOIN card_payments USING (txn_id) WHERE class = 1 GROUP BY txn_id)
SELECT txn_id, row_number() OVER (ORDER BY round(fraud_probability, 9) DESC, txn_id)::INT AS rank, * EXCLUDE (txn_id)
FROM frauds QUALIFY rank <= 5"""
