"""Model training queries. They have no SQL equivalent, so tests check properties of the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.jobs import training
from hangarcast.jobs.chain import run_pipeline, run_pipeline_for_day
from hangarcast.jobs.model_exchange import (
    export_pipeline,
    train_and_verify_export,
    import_pipeline,
)
from hangarcast.models.saved import load_models
from hangarcast.models.store import ModelStore
from hangarcast.operators import experiments
from hangarcast.plans.matrix import current_matrix, usage_sensor_join
from hangarcast.sources.lake import Lake
from hangarcast.sources.workspace import new_scratch_path


def train_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Train a tree on 70% of the stored matrix, validate and save it; return row predictions."""
    return training.train_tree(
        Lake(spark, folder).text_matrix(), new_scratch_path(spark, "model")
    ).rows


def prediction_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Train a tree on the stored matrix and preview its predictions for five held-out rows."""
    examples = training.prepare_examples(Lake(spark, folder).text_matrix())
    return training.ValidatedTree.fit(examples).examples("row_id")


def train_class_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Train as in ``train_validate``, with balanced class weights to reduce false negatives."""
    text_matrix = Lake(spark, folder).text_matrix()
    model_folder = new_scratch_path(spark, "model")
    return training.train_tree(text_matrix, model_folder, balance_classes=True).rows


def train_ensemble_challenger(spark: SparkSession, folder: str) -> DataFrame:
    """Train a random forest on the stored matrix for finer-grained risk scores than one tree."""
    text_matrix = Lake(spark, folder).text_matrix()
    return training.train_challenger(text_matrix, new_scratch_path(spark, "model")).rows


def model_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the tree on the full stored matrix and overwrite the default in a model store copy."""
    lake = Lake(spark, folder)
    model_folder = new_scratch_path(spark, "model")
    ModelStore(spark, model_folder).save_nodes(lake.model_nodes())
    return training.publish_model(lake.text_matrix(), model_folder).rows


def model_reload_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Export a tree fit on the stored matrix as an MLlib pipeline, reload it, score the fleet."""
    model_folder = new_scratch_path(spark, "model")
    pipeline_folder = export_pipeline(Lake(spark, folder).text_matrix(), model_folder)
    if pipeline_folder:
        import_pipeline(spark, pipeline_folder, model_folder)
    imported_models = load_models(ModelStore(spark, model_folder).nodes())
    return imported_models.predict_with(usage_sensor_join(spark, folder))


def train_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the validation metrics and structure of a tree fit on the current fleet matrix."""
    return training.training_report(current_matrix(spark, folder))


def retrain_walk_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each month from earlier data only, simulating monthly retraining in production."""
    return experiments.run_walk_forward_validation(current_matrix(spark, folder))


def tune_depth_by_aircraft_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Compare tree depths using cross-validation with folds grouped by aircraft."""
    return experiments.tune_depth(current_matrix(spark, folder))


def days_to_event_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Predict days until maintenance for each matrix row, to schedule aircraft by urgency."""
    feeds = Lake(spark, folder).feeds()
    return training.train_days_to_event(feeds, new_scratch_path(spark, "model")).rows


def end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Build the matrix, train and validate a tree, and score all requests with it."""
    lake = Lake(spark, folder)
    return run_pipeline(
        lake.feeds(), lake.requests(), new_scratch_path(spark, "chain")
    ).rows


def chain_for_aircraft_day(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline for one request: the first aircraft on the matrix's latest day."""
    aircraft_days = usage_sensor_join(spark, folder).orderBy(
        F.desc("timeid"), "aircraftid"
    )
    request = aircraft_days.select(
        "aircraftid", F.date_format("timeid", "dd-MM-yy")
    ).first() or ("", "")
    feeds = Lake(spark, folder).feeds()
    return run_pipeline_for_day(*feeds, *request, new_scratch_path(spark, "chain")).rows


def validated_model_handover(spark: SparkSession, folder: str) -> DataFrame:
    """Export the validated tree for other Spark applications and score each row with the export."""
    return train_and_verify_export(
        Lake(spark, folder).text_matrix(), new_scratch_path(spark, "model")
    ).rows
