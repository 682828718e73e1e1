"""DuckDB reference queries for the scoring and evaluation jobs, run against views named after the input tables."""

from txnrisk.plans.analysis_sql import unpivot_features_sql
from txnrisk.plans.cleaning_sql import CARDS

MODEL_INPUTS = f"""
SELECT txn_id, feature, feature_no, coalesce(value, fill_value) AS feature_value
FROM ({unpivot_features_sql(CARDS, "txn_id, class")}) JOIN model_features USING (feature)"""

SAVED_MODEL_SCORES = f"""
WITH RECURSIVE inputs AS MATERIALIZED ({MODEL_INPUTS}),
walk(txn_id, node_id) AS (
    SELECT txn_id, unnest((SELECT list(node_id) FROM forest_nodes WHERE node_depth = 0)) FROM card_payments
    UNION ALL
    SELECT txn_id, if(feature_value <= threshold, left_id, right_id)
    FROM walk JOIN forest_nodes USING (node_id) JOIN inputs USING (txn_id, feature) WHERE NOT is_leaf),
votes AS (
    SELECT txn_id, 'forest' AS model, avg(fraud_share) AS probability
    FROM walk JOIN forest_nodes USING (node_id) WHERE is_leaf GROUP BY txn_id
    UNION ALL
    SELECT txn_id, 'logistic',
           1 / (1 + exp(-sum(weight * feature_value) - (SELECT weight FROM logistic_weights WHERE term = 'intercept')))
    FROM inputs JOIN logistic_weights ON term = feature GROUP BY txn_id)
SELECT txn_id, model, class, probability, if(probability > 0.5, 1, 0) AS predicted_class
FROM votes JOIN card_payments USING (txn_id)"""

_LABELLED_CTE = f"labelled AS MATERIALIZED (SELECT * FROM ({SAVED_MODEL_SCORES}) WHERE class IS NOT NULL)"

_CONFUSION_METRICS_SELECT = """
SELECT model, count(*) FILTER (class = 0 AND predicted_class = 0) AS tn,
       count(*) FILTER (class = 0 AND predicted_class = 1) AS fp,
       count(*) FILTER (class = 1 AND predicted_class = 0) AS fn,
       count(*) FILTER (class = 1 AND predicted_class = 1) AS tp,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score, coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
       (tp + tn) / count(*) AS accuracy, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM labelled GROUP BY model"""

_CURVE_POINTS_SELECT = """
SELECT model, row_number() OVER falling AS point_no, threshold,
       (sum(size) OVER falling)::BIGINT AS flagged, (sum(frauds) OVER falling)::BIGINT AS tp,
       tp / flagged AS precision_score, tp / nullif(sum(frauds) OVER (PARTITION BY model), 0) AS recall_score
FROM (SELECT model, round(probability, 9) AS threshold, count(*) AS size, sum(class) AS frauds
      FROM labelled GROUP BY 1, 2)
WINDOW falling AS (PARTITION BY model ORDER BY threshold DESC)"""

CONFUSION_METRICS = f"WITH {_LABELLED_CTE} {_CONFUSION_METRICS_SELECT}"

PRECISION_RECALL_CURVE = f"""
WITH {_LABELLED_CTE} {_CURVE_POINTS_SELECT}
UNION ALL SELECT DISTINCT model, 0, NULL, 0, 0, 1, 0 FROM labelled"""

MODEL_LEADERBOARD = f"""
WITH {_LABELLED_CTE},
gains AS (
    SELECT *, recall_score - lag(recall_score, 1, 0) OVER (PARTITION BY model ORDER BY point_no) AS gain
    FROM ({_CURVE_POINTS_SELECT})),
areas AS (
    SELECT model, max(flagged) AS scored_rows, max(tp) AS fraud_rows, sum(gain * precision_score) AS average_precision
    FROM gains GROUP BY model)
SELECT areas.*, f1, row_number() OVER (ORDER BY coalesce(average_precision, 0) DESC, f1 DESC, model DESC)::INT AS rank,
       rank = 1 AS is_best
FROM areas JOIN ({_CONFUSION_METRICS_SELECT}) USING (model)"""
