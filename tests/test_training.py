"""Test the invariants and validation accuracy of trained models."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from hangarcast.domain import DAY_KEY, FEATURES
from hangarcast.jobs import training
from hangarcast.jobs.chain import run_pipeline
from hangarcast.models.fitting import TreeSettings, fit_tree
from hangarcast.models.saved import apply_tree
from hangarcast.models.store import ModelStore
from hangarcast.operators.evaluation import compute_risk_metrics
from hangarcast.operators.experiments import tune_depth, run_walk_forward_validation
from hangarcast.operators.matrix import build_feature_matrix
from hangarcast.plans import training as plans
from hangarcast.plans.labels import DAYS_TO_NEXT_EVENT_SQL
from hangarcast.plans.matrix import FEATURE_MATRIX_SQL, USABLE_ROWS_SQL
from hangarcast.plans.models import NODE_VISITS_SQL
from hangarcast.plans.requests import CHECKED_REQUESTS_SQL
from tests.compare import assert_rows, open_lake, fetch_sql_rows
from tests.lakes import flight_rows, decision_stump_rows, usage_row
from tests.lakes import request as request_row


def table(lake, sql):
    with open_lake(lake.folder) as connection:
        result = connection.sql(sql)
        return pd.DataFrame(result.fetchall(), columns=result.columns)


def enumerate_splits(df):
    """Generate a boolean mask for every single-feature threshold split."""
    return (
        df[feature].to_numpy() > threshold
        for feature in FEATURES
        for threshold in df[feature].unique()
    )


def best_threshold_accuracy(df, labels, weights=None):
    accuracies = [
        np.average(mask == labels.to_numpy(), weights=weights)
        for mask in enumerate_splits(df)
    ]
    return max(max(accuracies), 1 - min(accuracies))


def assert_meets_threshold_baseline(df, labels, weights=None, slack=0.02):
    accuracy = np.average(df.prediction == labels, weights=weights)
    assert len(df) >= 500
    assert (
        accuracy
        >= best_threshold_accuracy(df, labels, weights) - slack - len(df) ** -0.5
    )


def roc_auc(scores, labels):
    n_positive = (labels == 1).sum()
    n_negative = (labels == 0).sum()
    u_statistic = scores.rank()[labels == 1].sum() - n_positive * (n_positive + 1) / 2
    return u_statistic / (n_positive * n_negative)


def class_weights(df):
    return 1 / df.groupby("label_index").label_index.transform("size")


@pytest.fixture(scope="module", params=["medium_lake", "wearing_lake"])
def lake(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def stored(lake):
    return table(lake, USABLE_ROWS_SQL)


@pytest.fixture(scope="module")
def matrix(lake):
    return table(lake, FEATURE_MATRIX_SQL)


@pytest.mark.parametrize("balanced", [False, True])
def test_trains_and_saves_tree_from_stored_matrix(
    spark, lake, stored, output, balanced
):
    result = training.train_tree(lake.text_matrix(), output, balance_classes=balanced)
    scored = result.rows.toPandas().merge(stored, validate="one_to_one")
    train = scored[scored.subset == "train"]
    validation = scored[scored.subset == "validation"]
    assert len(train) + len(validation) == len(stored)
    assert abs(len(train) - 0.7 * len(scored)) <= 2 * len(scored) ** 0.5 + 1

    votes = (2 * train.label_index - 1) * (class_weights(train) if balanced else 1)
    margin = scored.leaf.map(votes.groupby(train.leaf).sum())
    assert (margin * (2 * scored.prediction - 1) >= -1e-12).all()
    leaf_bounds = [
        (leaf[FEATURES].min(), leaf[FEATURES].max())
        for _, leaf in scored.groupby("leaf")
    ]
    assert len(leaf_bounds) <= 32
    for (low, high), (other_low, other_high) in combinations(leaf_bounds, 2):
        assert (high < other_low).any() or (other_high < low).any()
    weights = class_weights(validation) if balanced else None
    assert_meets_threshold_baseline(validation, validation.label_index, weights)

    report = result.report
    assert report["unusable_rows"] == lake.text_matrix().count() - len(stored)
    assert (
        report["validation"]["accuracy"]
        == (validation.prediction == validation.label_index).mean()
    )
    assert (len(report["examples"]), report["n_nodes"]) == (5, 2 * len(leaf_bounds) - 1)
    examples = training.prepare_examples(lake.text_matrix())
    reloaded_predictions = ModelStore(spark, output).load().predict_with(examples)
    assert_rows(reloaded_predictions.select(result.rows.columns), result.rows.collect())
    root = ModelStore(spark, output).nodes().where("node_no = 1").first()
    assert (
        root.n_maintenance
        == train.label_index.sum()
        == len(train) - root.n_nonmaintenance
    )
    pipeline_predictions = PipelineModel.load(
        training.pipeline_folder(output)
    ).transform(examples)
    expected = result.rows.select("row_id", "prediction").collect()
    assert_rows(pipeline_predictions.selectExpr("row_id", "int(prediction)"), expected)


def test_validation_labels_do_not_leak_into_training(medium_lake):
    examples = training.prepare_examples(medium_lake.text_matrix())
    flipped_label = F.expr("if(subset = 'validation', 1 - label_index, label_index)")
    perturbed_model = training.ValidatedTree.fit(
        examples.withColumn("label_index", flipped_label)
    )
    assert perturbed_model.tree.nodes == training.ValidatedTree.fit(examples).tree.nodes


def test_predictions_and_metrics_match_mllib(medium_lake):
    examples = training.prepare_examples(medium_lake.text_matrix())
    model = training.ValidatedTree.fit(examples)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        examples
    )
    classifier = DecisionTreeClassifier(
        labelCol="label_index", seed=TreeSettings().seed
    )
    mllib_predictions = classifier.fit(vectors.where("subset = 'train'")).transform(
        vectors
    )
    assert_rows(
        model.predictions.select("row_id", "prediction"),
        mllib_predictions.selectExpr("row_id", "int(prediction)").collect(),
    )
    metrics = model.report()["validation"]
    for metric, mllib_metric in (
        ("accuracy", "accuracy"),
        ("weighted_recall", "weightedRecall"),
        ("weighted_precision", "weightedPrecision"),
    ):
        evaluator = MulticlassClassificationEvaluator(
            labelCol="label_index", metricName=mllib_metric
        )
        assert metrics[metric] == pytest.approx(
            evaluator.evaluate(mllib_predictions.where("subset != 'train'"))
        )


def test_pruned_tree_predictions_match_shallow_tree(medium_lake):
    examples = training.prepare_examples(medium_lake.text_matrix())
    pruned = fit_tree(examples, TreeSettings(max_depth=8)).cut_at(3)
    shallow = fit_tree(examples, TreeSettings(max_depth=3))
    actual, expected = (
        apply_tree(tree, examples).drop("leaf", "risk") for tree in (pruned, shallow)
    )
    assert_rows(actual, expected.collect())


def test_preview_returns_first_five_validation_predictions(spark, awkward_lake):
    validation = plans.train_validate(spark, awkward_lake.folder).where(
        "subset = 'validation'"
    )
    columns = ["row_id", "label_index", "prediction"]
    preview = plans.prediction_preview(spark, awkward_lake.folder)
    assert_rows(
        preview.select(columns), sorted(validation.select(columns).collect())[:5]
    )


@pytest.mark.parametrize(
    ("label", "index"), [("Maintenance", 1), ("NonMaintenance", 0)]
)
def test_models_trained_on_single_class_predict_that_class(
    spark, make_lake, label, index
):
    lake = make_lake(
        training_matrix=[(n, str(n), "1", "0", "60", label) for n in range(20)]
    )
    for query in (plans.train_class_weighted, plans.train_ensemble_challenger):
        assert [row.prediction for row in query(spark, lake.folder).collect()] == [
            index
        ] * 20


@pytest.mark.parametrize("lake_name", ["medium_lake", "awkward_lake"])
def test_publish_writes_exact_node_counts_and_preserves_other_models(
    request, make_lake, lake_name
):
    lake = request.getfixturevalue(lake_name)
    all_nodes = plans.model_publish(lake.spark, lake.folder)
    other_models_filter = "model_name != 'model'"
    assert_rows(
        all_nodes.where(other_models_filter),
        lake.model_nodes().where(other_models_filter).collect(),
    )

    published_nodes = all_nodes.where("model_name = 'model'")
    reference_lake = make_lake(
        model_nodes=published_nodes.collect(),
        training_matrix=lake.text_matrix().collect(),
    )
    node_counts_sql = f"""
        SELECT node_no, count(*) FILTER (label_index = 1), count(*) FILTER (label_index = 0)
        FROM ({NODE_VISITS_SQL.format(USABLE_ROWS_SQL)}) GROUP BY node_no
    """
    node_counts = published_nodes.select("node_no", "n_maintenance", "n_nonmaintenance")
    assert_rows(node_counts, fetch_sql_rows(reference_lake.folder, node_counts_sql))
    assert 1 < node_counts.count() < 64


def test_publish_is_skipped_without_usable_rows(spark, make_lake):
    lake = make_lake(
        model_nodes=decision_stump_rows(),
        training_matrix=[(1, "x", "1", "1", "1", "Maintenance")],
    )
    assert_rows(plans.model_publish(spark, lake.folder), decision_stump_rows())


def test_forest_auc_meets_single_feature_baseline(lake, stored, output):
    result = training.train_challenger(lake.text_matrix(), output)
    scored = result.rows.toPandas().merge(stored, validate="one_to_one")
    validation = scored[scored.subset == "validation"]
    tolerance = len(validation) ** -0.5
    auc = roc_auc(validation.risk, validation.label_index)
    assert (
        len(scored) == len(stored) and (scored.prediction == (scored.risk > 0.5)).all()
    )
    assert (
        auc
        >= max(roc_auc(validation[f], validation.label_index) for f in FEATURES)
        - 0.02
        - tolerance
    )
    assert validation.risk.mean() == pytest.approx(
        validation.label_index.mean(), abs=0.05 + tolerance
    )

    assert set(result.report["validation"]) == {"forest", "single_tree"}
    assert result.report["validation"]["forest"]["roc_auc"] == pytest.approx(
        auc, abs=1e-3
    )
    assert PipelineModel.load(f"{output}/forest").stages[-1].getNumTrees >= 20


def test_training_report_is_consistent_with_feature_matrix(spark, lake, matrix):
    [report] = plans.train_report(spark, lake.folder).collect()
    n_validation = report.tp + report.fp + report.fn + report.tn
    assert report.n_rows == len(matrix) == report.n_train + n_validation
    assert 2 * report.depth + 1 <= report.n_nodes < 2 ** (report.depth + 1) <= 64
    baseline = best_threshold_accuracy(matrix, matrix.label == "Maintenance")
    assert report.accuracy >= baseline - 0.02 - n_validation**-0.5


def test_walk_forward_trains_only_on_closed_label_windows(lake, matrix):
    feature_matrix = build_feature_matrix(lake.feeds())
    predictions = run_walk_forward_validation(feature_matrix)
    scored = predictions.toPandas().merge(matrix, validate="one_to_one")
    month_starts = matrix.timeid.map(lambda day: day.replace(day=1))
    n_train_by_month = {
        start: sum((start - day).days >= 8 for day in matrix.timeid)
        for start in set(month_starts)
    }
    assert len(scored) == (month_starts.map(n_train_by_month) > 0).sum()
    assert (
        scored.n_train
        == scored.timeid.map(lambda day: n_train_by_month[day.replace(day=1)])
    ).all()
    eval_set = scored[scored.n_train >= 500]
    assert_meets_threshold_baseline(
        eval_set, eval_set.label == "Maintenance", slack=0.03
    )

    perturbed_label = F.expr("if(timeid > DATE '2024-02-22', 'Maintenance', label)")
    perturbed_predictions = run_walk_forward_validation(
        feature_matrix.withColumn("label", perturbed_label)
    )
    assert_rows(
        perturbed_predictions.drop("label"), predictions.drop("label").collect()
    )


def test_cross_validation_selects_most_accurate_depth(spark, lake, matrix):
    trials = plans.tune_depth_by_aircraft_folds(spark, lake.folder).toPandas()
    totals_by_depth = trials.groupby("max_depth").sum()
    assert len(trials) == 12 and list(totals_by_depth.index) == [2, 3, 5, 8]
    assert set(totals_by_depth.n_rows) == set(trials.n_total) == {len(matrix)}
    assert set(totals_by_depth.n_aircraft) == {matrix.aircraftid.nunique()}
    assert (
        trials.chosen == (trials.max_depth == totals_by_depth.n_correct.idxmax())
    ).all()
    baseline = best_threshold_accuracy(matrix, matrix.label == "Maintenance")
    assert (
        totals_by_depth.n_correct.max() / len(matrix)
        >= baseline - 0.02 - len(matrix) ** -0.5
    )


@pytest.mark.parametrize(("n_aircraft", "fold_sizes"), [(2, []), (3, [1] * 12)])
def test_cross_validation_has_no_empty_folds(lake, matrix, n_aircraft, fold_sizes):
    aircraft_filter = F.col("aircraftid").isin(
        sorted(set(matrix.aircraftid))[:n_aircraft]
    )
    trials = tune_depth(
        build_feature_matrix(lake.feeds()).where(aircraft_filter)
    ).collect()
    assert [trial.n_aircraft for trial in trials] == fold_sizes


def test_days_to_event_rmse_meets_single_split_baseline(lake, matrix, output):
    result = training.train_days_to_event(lake.feeds(), output)
    scored = (
        result.rows.toPandas().merge(matrix).merge(table(lake, DAYS_TO_NEXT_EVENT_SQL))
    )
    assert len(scored) == len(matrix) and scored.predicted_days.between(0, 14).all()
    assert (scored.target_days == scored.days_to_event.fillna(14).clip(upper=14)).all()

    validation = scored[scored.subset == "validation"]
    target = validation.target_days
    rmse = ((validation.predicted_days - target) ** 2).mean() ** 0.5
    stump_errors = (
        (target - target.groupby(mask).transform("mean")) ** 2
        for mask in enumerate_splits(validation)
    )
    assert (
        rmse
        <= 1.15 * min(squared_errors.mean() for squared_errors in stump_errors) ** 0.5
    )
    assert result.report["validation"]["root_mean_squared_error"] == pytest.approx(rmse)
    assert PipelineModel.load(f"{output}/days_to_event").stages[-1].depth <= 5


def test_pipeline_end_to_end(spark, lake, matrix, output):
    result = run_pipeline(lake.feeds(), lake.requests(), output)
    expected = table(lake, CHECKED_REQUESTS_SQL).set_index("request_id").sort_index()
    responses = result.rows.toPandas().set_index("request_id").sort_index()
    has_model = expected.status != "no_model"
    is_scored = responses.status == "ok"
    assert (responses.status == expected.status)[has_model].all()
    assert (is_scored == expected[FEATURES].notna().all(axis=1)).all()
    assert np.allclose(responses[is_scored][FEATURES], expected[is_scored][FEATURES])
    assert responses[~is_scored].drop(columns="status").isna().all(axis=None)

    scored_days = (
        expected[DAY_KEY]
        .join(responses.prediction)[is_scored]
        .drop_duplicates()
        .merge(matrix)
    )
    assert not scored_days.duplicated(DAY_KEY).any()
    assert_meets_threshold_baseline(scored_days, scored_days.label == "Maintenance")
    assert result.report["rows_per_label"] == matrix.label.value_counts().to_dict()
    assert ModelStore(spark, output).load().depth == result.report["depth"] <= 5


@pytest.mark.parametrize(
    "query",
    [
        plans.train_validate,
        plans.prediction_preview,
        plans.train_ensemble_challenger,
        plans.train_report,
        plans.retrain_walk_forward,
        plans.tune_depth_by_aircraft_folds,
        plans.days_to_event_regression,
        plans.end_to_end,
    ],
)
def test_query_handles_edge_case_and_empty_input(
    spark, awkward_lake, empty_lake, query
):
    edge_case_result = query(spark, awkward_lake.folder)
    empty_result = query(spark, empty_lake.folder)
    assert edge_case_result.collect() and not empty_result.collect()
    assert edge_case_result.dtypes == empty_result.dtypes


def test_auc_distinguishes_nearly_equal_risk_scores(spark):
    columns = (
        "'m' AS model_name",
        "0.3 + id * 1e-9 AS risk",
        "int(id >= 6) AS label_index",
    )
    predictions = spark.range(10).selectExpr(*columns, "0 AS prediction")
    assert compute_risk_metrics(predictions).first().roc_auc == 1


def test_pipeline_falls_back_to_saved_model_without_training_data(
    spark, make_lake, output
):
    undated_readings = [(*row[:2], "no time", *row[3:]) for row in flight_rows([70])]
    lake = make_lake(
        aircraft_utilization=[usage_row()],
        sensor_readings=undated_readings,
        prediction_requests=[request_row(1)],
        model_nodes=decision_stump_rows(),
    )
    ModelStore(spark, output).save_nodes(lake.model_nodes())
    result = run_pipeline(lake.feeds(), lake.requests(), output)
    assert not result.report["trained"] and result.rows.first().verdict == "Maintenance"
    assert_rows(ModelStore(spark, output).nodes(), decision_stump_rows())
