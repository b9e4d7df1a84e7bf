"""Export and import decision trees as MLlib pipelines shared with other Spark applications."""

from pyspark.sql import DataFrame, SparkSession

from hangarcast.domain import DEFAULT_MODEL, FEATURES
from hangarcast.jobs.result import JobResult, finish_job
from hangarcast.jobs.training import pipeline_folder, train_tree
from hangarcast.models.fitting import DEFAULT_SETTINGS, TreeSettings, fit_tree_pipeline
from hangarcast.models.pipelines import load_pipeline_tree, predict_from_folder
from hangarcast.models.store import ModelStore
from hangarcast.operators.text_matrix import get_usable_rows
from hangarcast.sources.storage import create_small_dataframe
from hangarcast.sources.workspace import pinned


def train_and_verify_export(
    text_matrix: DataFrame,
    model_folder: str,
    model_name: str = DEFAULT_MODEL,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> JobResult:
    """Run ``train_tree``, then score the same rows, unlabelled, using only the exported pipeline.

    Each usable row has its pre-export ``validated_prediction`` alongside the prediction another
    Spark application would get. If the training set is empty, the result is empty and any existing
    model is left unchanged.
    """
    training_result = train_tree(text_matrix, model_folder, model_name, settings)
    if (
        training_result.report["train_maintenance"]
        or training_result.report["train_nonmaintenance"]
    ):
        unlabelled_df = get_usable_rows(text_matrix).select("row_id", *FEATURES)
        export_predictions = predict_from_folder(
            unlabelled_df, pipeline_folder(model_folder, model_name)
        )
    else:
        schema = "row_id bigint, leaf bigint, risk double, prediction int"
        export_predictions = create_small_dataframe(
            text_matrix.sparkSession, [], schema
        )
    validated_df = training_result.rows.drop("leaf").withColumnRenamed(
        "prediction", "validated_prediction"
    )
    return JobResult(
        validated_df.join(export_predictions.drop(*FEATURES), "row_id"),
        training_result.report,
    )


def export_pipeline(
    text_matrix: DataFrame, model_folder: str, settings: TreeSettings = DEFAULT_SETTINGS
) -> str | None:
    """Fit a tree on all usable rows and overwrite ``<model_folder>/pipeline`` with it.

    Returns the path for ``PipelineModel.load``, or ``None`` without saving if no rows are usable.
    """
    examples = pinned(get_usable_rows(text_matrix))
    if examples.isEmpty():
        return None
    pipeline_path = f"{model_folder}/pipeline"
    fit_tree_pipeline(examples, settings).write().overwrite().save(pipeline_path)
    return pipeline_path


def import_pipeline(
    spark: SparkSession,
    pipeline_path: str,
    model_folder: str,
    model_name: str = DEFAULT_MODEL,
) -> JobResult:
    """Import a saved pipeline's tree into the model store for use by the scoring jobs.

    As with all stored trees, leaves with tied classes predict NonMaintenance.
    """
    tree = load_pipeline_tree(spark, pipeline_path)
    store = ModelStore(spark, model_folder)
    store.save(tree, model_name)
    return finish_job(store.nodes(), model_folder, model_name=model_name, **tree.shape)
