"""Tests for applying, storing and pruning saved decision trees."""

import pytest
from pyspark.sql import functions as F

from hangarcast.models.saved import InlinedModels, JoinedModels, load_models
from hangarcast.models.store import ModelNotFoundError, ModelStore
from hangarcast.models.tree import Node, Tree
from hangarcast.operators import alerts, evaluation, inspection
from hangarcast.operators.matrix import build_fleet_features
from hangarcast.operators.requests import score_requests
from hangarcast.operators.text_matrix import get_usable_rows
from hangarcast.plans.alerts import ALERT_EXPLANATIONS_SQL
from hangarcast.plans.matrix import USABLE_ROWS_SQL
from hangarcast.plans.models import (
    REACHABLE_NODES_SQL,
    RISK_THRESHOLD_CURVE_SQL,
    SAVED_MODEL_PREDICTIONS_SQL,
    NODE_VISITS_SQL,
    saved_model_predictions,
    tree_pruning,
)
from hangarcast.plans.requests import SCORE_REQUESTS_SQL
from tests.compare import assert_matches_sql, assert_rows, fetch_sql_rows


def prune_recursively(folder):
    node_stats_sql = f"""
        SELECT model_name, node_no, nodes.is_split, count(row_id),
               count(*) FILTER (label_index <> nodes.prediction)
        FROM ({REACHABLE_NODES_SQL}) nodes
        LEFT JOIN ({NODE_VISITS_SQL.format(USABLE_ROWS_SQL)}) USING (model_name, node_no) GROUP BY ALL
    """
    node_stats = {
        (model, node_no): stats
        for model, node_no, *stats in fetch_sql_rows(folder, node_stats_sql)
    }

    def prune(model, node_no):
        is_split, n_rows, leaf_errors = node_stats[model, node_no]
        if is_split:
            left = prune(model, 2 * node_no)
            right = prune(model, 2 * node_no + 1)
            subtree_errors = left[0][-1] + right[0][-1]
            if subtree_errors < leaf_errors:
                return [(model, node_no, False, n_rows, subtree_errors), *left, *right]
        return [(model, node_no, True, n_rows, leaf_errors)]

    return [
        row for model, node_no in node_stats if node_no == 1 for row in prune(model, 1)
    ]


@pytest.mark.parametrize("lake_name", ["medium_lake", "awkward_lake", "empty_lake"])
def test_pruning_matches_recursive_reference(request, lake_name):
    lake = request.getfixturevalue(lake_name)
    assert_rows(tree_pruning(lake.spark, lake.folder), prune_recursively(lake.folder))


def test_joined_models_match_inlined_models(awkward_lake):
    lake = awkward_lake
    examples_df = get_usable_rows(awkward_lake.text_matrix())
    inlined = load_models(lake.model_nodes())
    joined = load_models(lake.model_nodes(), None, 10)
    assert isinstance(inlined, InlinedModels) and isinstance(joined, JoinedModels)
    assert (joined.names, joined.depth) == (inlined.names, inlined.depth)
    assert_rows(joined.nodes, inlined.nodes.collect())
    assert_rows(
        joined.predict_with_each(examples_df),
        inlined.predict_with_each(examples_df).collect(),
    )
    assert_rows(
        inspection.prune_trees(examples_df, joined), prune_recursively(lake.folder)
    )

    scores_df = joined.predict_with(build_fleet_features(lake.usage(), lake.readings()))
    responses_df = score_requests(
        lake.requests(), lake.usage(), lake.readings(), joined
    )
    for actual_df, sql in (
        (
            evaluation.compute_threshold_curve(examples_df, joined),
            RISK_THRESHOLD_CURVE_SQL,
        ),
        (alerts.explain_warnings(scores_df, joined), ALERT_EXPLANATIONS_SQL),
        (responses_df, SCORE_REQUESTS_SQL),
    ):
        assert_matches_sql(actual_df, lake.folder, sql)


def test_very_deep_tree_supports_prediction_and_filtering(spark, make_lake):
    split_nodes = [("model", 2**level, "fh", 60.0 - level, 1, 1) for level in range(60)]
    leaf_nodes = [
        ("model", 2**level + 1, None, None, level % 2, 0) for level in range(1, 61)
    ]
    lake = make_lake(
        model_nodes=[*split_nodes, *leaf_nodes, ("model", 2**60, None, None, 5, 0)],
        training_matrix=[
            (hours, str(hours), "0", "0", "0", "Maintenance") for hours in range(63)
        ],
    )
    warnings_df = saved_model_predictions(spark, lake.folder).filter(
        F.col("prediction") == 1
    )
    expected_sql = f"FROM ({SAVED_MODEL_PREDICTIONS_SQL}) WHERE prediction = 1"
    assert_matches_sql(warnings_df, lake.folder, expected_sql)


def test_save_fully_overwrites_only_target_model(spark, awkward_lake, output):
    store = ModelStore(spark, output)
    store.save_nodes(awkward_lake.model_nodes())
    store.save(Tree({1: Node(None, None, 3, 4)}))
    other_model_nodes = (
        awkward_lake.model_nodes().filter("model_name != 'model'").collect()
    )
    assert_rows(store.nodes(), [*other_model_nodes, ("model", 1, None, None, 3, 4)])
    assert store.load("").names == [""]


@pytest.mark.parametrize("name", ["Model", "rootless"])
def test_loading_missing_model_raises_model_not_found(
    spark, awkward_lake, output, name
):
    store = ModelStore(spark, output)
    with pytest.raises(ModelNotFoundError):
        store.load()
    store.save_nodes(awkward_lake.model_nodes())
    with pytest.raises(ModelNotFoundError, match=name):
        store.load(name)
