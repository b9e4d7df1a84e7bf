"""Queries that apply, evaluate and describe all saved models."""

from pyspark.sql import DataFrame, SparkSession

from hangarcast.models.saved import SavedModels, load_models, get_reachable_nodes
from hangarcast.operators import evaluation, inspection
from hangarcast.operators.matrix import as_examples
from hangarcast.operators.text_matrix import get_usable_rows
from hangarcast.plans.matrix import FEATURE_MATRIX_SQL, USABLE_ROWS_SQL, current_matrix
from hangarcast.sources.lake import Lake


def _load_stored_examples_and_models(
    spark: SparkSession, lake_path: str
) -> tuple[DataFrame, SavedModels]:
    lake = Lake(spark, lake_path)
    return get_usable_rows(lake.text_matrix()), load_models(lake.model_nodes())


def _load_current_examples_and_models(
    spark: SparkSession, lake_path: str
) -> tuple[DataFrame, SavedModels]:
    models = load_models(Lake(spark, lake_path).model_nodes())
    return as_examples(current_matrix(spark, lake_path)), models


REACHABLE_NODES_SQL = """
WITH RECURSIVE judged AS (
    SELECT *, coalesce(feature IN ('fh', 'fc', 'dm', 'sensoravg') AND threshold IS NOT NULL AND (
               SELECT count(*) = 2 FROM model_nodes child
               WHERE child.model_name = node.model_name AND child.node_no // 2 = node.node_no
           ), false) AS is_split,
           coalesce(n_maintenance / nullif(n_maintenance + n_nonmaintenance, 0), 0) AS risk,
           (n_maintenance > n_nonmaintenance)::INTEGER AS prediction
    FROM model_nodes node),
reached AS (
    SELECT * FROM judged WHERE node_no = 1
    UNION ALL
    SELECT child.* FROM reached parent JOIN judged child
      ON child.model_name = parent.model_name AND child.node_no // 2 = parent.node_no
    WHERE parent.is_split)
SELECT * FROM reached
"""

# SQL template: returns the decision path of each row of subquery {0} through every saved model.
NODE_VISITS_SQL = f"""
WITH RECURSIVE nodes AS MATERIALIZED ({REACHABLE_NODES_SQL}),
visits AS (
    SELECT *, unnest((SELECT list(model_name) FROM nodes WHERE node_no = 1)) AS model_name,
           1::BIGINT AS node_no
    FROM ({{0}})
    UNION ALL
    SELECT visits.* REPLACE (2 * node_no + (CASE feature WHEN 'fh' THEN fh WHEN 'fc' THEN fc
        WHEN 'dm' THEN dm ELSE sensoravg END > threshold)::INTEGER AS node_no)
    FROM visits JOIN nodes USING (model_name, node_no) WHERE is_split)
SELECT * FROM visits JOIN nodes USING (model_name, node_no)
"""

STORED_LEAVES_SQL = (
    f"FROM ({NODE_VISITS_SQL.format(USABLE_ROWS_SQL)}) WHERE NOT is_split"
)
CURRENT_LEAVES_SQL = (
    f"FROM ({NODE_VISITS_SQL.format(FEATURE_MATRIX_SQL)}) WHERE NOT is_split"
)


def saved_model_predictions(spark: SparkSession, lake_path: str) -> DataFrame:
    """Score the stored matrix with every saved model, returning leaf, risk and predicted class."""
    examples_df, models = _load_stored_examples_and_models(spark, lake_path)
    predictions_df = models.predict_with_each(examples_df)
    return predictions_df.select(
        "model_name", "row_id", "label_index", "leaf", "risk", "prediction"
    )


SAVED_MODEL_PREDICTIONS_SQL = f"""
SELECT model_name, row_id, label_index, node_no AS leaf, risk, prediction FROM ({STORED_LEAVES_SQL})
"""


def eval_metrics(spark: SparkSession, lake_path: str) -> DataFrame:
    """Compute accuracy, recall and precision for each saved model on the stored matrix."""
    return evaluation.compute_model_metrics(
        *_load_stored_examples_and_models(spark, lake_path)
    )


CONFUSION_COUNTS_SQL = """
count(*) FILTER (prediction = 1 AND label_index = 1) AS tp,
count(*) FILTER (prediction = 1 AND label_index = 0) AS fp,
count(*) FILTER (prediction = 0 AND label_index = 1) AS fn,
count(*) FILTER (prediction = 0 AND label_index = 0) AS tn,
(tp + tn) / count(*) AS accuracy,
tp / greatest(tp + fn, 1) AS maintenance_recall,
tp / greatest(tp + fp, 1) AS maintenance_precision
"""

EVAL_METRICS_SQL = f"""
SELECT model_name, tp, fp, fn, tn, accuracy,
       weight * maintenance_recall + (1 - weight) * tn / greatest(tn + fp, 1) AS weighted_recall,
       weight * maintenance_precision + (1 - weight) * tn / greatest(tn + fn, 1)
           AS weighted_precision,
       maintenance_recall, maintenance_precision
FROM (SELECT model_name, avg(label_index) AS weight, {CONFUSION_COUNTS_SQL}
      FROM ({STORED_LEAVES_SQL}) GROUP BY model_name)
"""


def risk_threshold_curve(spark: SparkSession, lake_path: str) -> DataFrame:
    """Compute precision, recall and false positive rate per model and alert threshold."""
    return evaluation.compute_threshold_curve(
        *_load_stored_examples_and_models(spark, lake_path)
    )


RISK_THRESHOLD_CURVE_SQL = f"""
WITH leaves AS (
    SELECT model_name, risk, label_index, count(*) AS n,
           100 * n_maintenance // greatest(n_maintenance + n_nonmaintenance, 1) AS whole_pct
    FROM ({STORED_LEAVES_SQL}) GROUP BY ALL),
areas AS (
    SELECT model_name, sum(p.n * q.n * (1 + sign(p.risk - q.risk)) / 2) / sum(p.n * q.n) AS roc_auc
    FROM leaves p JOIN leaves q USING (model_name)
    WHERE p.label_index = 1 AND q.label_index = 0 GROUP BY model_name)
SELECT model_name, threshold_pct,
       coalesce(sum(n * label_index) FILTER (whole_pct >= threshold_pct), 0)::BIGINT AS tp,
       coalesce(sum(n * (1 - label_index)) FILTER (whole_pct >= threshold_pct), 0)::BIGINT AS fp,
       tp / greatest(tp + fp, 1) AS maintenance_precision,
       tp / greatest(sum(n * label_index), 1) AS maintenance_recall,
       fp / greatest(sum(n * (1 - label_index)), 1) AS false_alarm_rate,
       roc_auc
FROM (SELECT *, unnest(range(0, 101, 5))::INTEGER AS threshold_pct FROM leaves)
LEFT JOIN areas USING (model_name) GROUP BY model_name, threshold_pct, roc_auc
"""


def leaf_calibration(spark: SparkSession, lake_path: str) -> DataFrame:
    """Compare each leaf's predicted risk with its observed positive rate in current fleet data."""
    return evaluation.compute_leaf_calibration(
        *_load_current_examples_and_models(spark, lake_path)
    )


LEAF_CALIBRATION_SQL = f"""
SELECT model_name, node_no AS leaf, nodes.risk, count(label) AS n_rows,
       count(*) FILTER (label = 'Maintenance') AS n_observed,
       n_observed / nullif(n_rows, 0) AS observed_rate
FROM ({REACHABLE_NODES_SQL}) nodes LEFT JOIN ({CURRENT_LEAVES_SQL}) USING (model_name, node_no)
WHERE NOT nodes.is_split GROUP BY 1, 2, 3
"""


def model_comparison(spark: SparkSession, lake_path: str) -> DataFrame:
    """Compare each challenger with the default model on the same days to decide on promotion."""
    return evaluation.compare_with_default(
        *_load_current_examples_and_models(spark, lake_path)
    )


MODEL_COMPARISON_SQL = f"""
WITH judged AS (
    SELECT model_name, aircraftid, timeid, (prediction = 1) = (label = 'Maintenance') AS hit
    FROM ({CURRENT_LEAVES_SQL}))
SELECT c.model_name, count(*) FILTER (d.hit AND c.hit) AS both_right,
       count(*) FILTER (d.hit AND NOT c.hit) AS only_default_right,
       count(*) FILTER (NOT d.hit AND c.hit) AS only_challenger_right,
       count(*) FILTER (NOT d.hit AND NOT c.hit) AS both_wrong,
       (only_challenger_right - only_default_right) / count(*) AS accuracy_gain
FROM judged d JOIN judged c USING (aircraftid, timeid)
WHERE d.model_name = 'model' AND c.model_name <> 'model' GROUP BY c.model_name
"""


def model_summary(spark: SparkSession, lake_path: str) -> DataFrame:
    """Return the depth, size and feature importances of each saved tree."""
    return inspection.summarise_trees(
        get_reachable_nodes(Lake(spark, lake_path).model_nodes())
    )


MODEL_SUMMARY_SQL = f"""
WITH weighed AS (
    SELECT *, 2 * n_maintenance * n_nonmaintenance / greatest(n_maintenance + n_nonmaintenance, 1)
              AS mass
    FROM ({REACHABLE_NODES_SQL})),
gains AS (
    SELECT *, mass - (SELECT sum(mass) FROM weighed child WHERE child.model_name = node.model_name
                      AND child.node_no // 2 = node.node_no) AS gain
    FROM weighed node),
parts AS (SELECT *, gain / nullif(sum(gain) OVER (PARTITION BY model_name), 0) AS part FROM gains)
SELECT model_name, (length(bin(max(node_no))) - 1)::INTEGER AS depth, count(*) AS n_nodes,
       count(*) FILTER (NOT is_split) AS n_leaves,
       coalesce(sum(part) FILTER (feature = 'fh'), 0) AS importance_fh,
       coalesce(sum(part) FILTER (feature = 'fc'), 0) AS importance_fc,
       coalesce(sum(part) FILTER (feature = 'dm'), 0) AS importance_dm,
       coalesce(sum(part) FILTER (feature = 'sensoravg'), 0) AS importance_sensoravg
FROM parts GROUP BY model_name
"""


def tree_pruning(spark: SparkSession, lake_path: str) -> DataFrame:
    """Apply reduced-error pruning to the saved trees using the stored matrix."""
    return inspection.prune_trees(*_load_stored_examples_and_models(spark, lake_path))
