"""Load and apply trees saved as MLlib pipelines, the format other Spark applications use."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.domain import CLASSES, FEATURES
from hangarcast.models.store import ModelNotFoundError
from hangarcast.models.tree import Tree
from hangarcast.sources.storage import exists


class UnsupportedPipelineError(ValueError):
    """Raised when a saved pipeline is not a decision tree on the supported features and classes."""


def load_pipeline(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the pipeline saved in ``folder``, or raise ``ModelNotFoundError``."""
    if not exists(spark, f"{folder}/metadata"):
        raise ModelNotFoundError(f"No MLlib pipeline is saved in {folder}")
    return PipelineModel.load(folder)


def predict_from_folder(df: DataFrame, folder: str) -> DataFrame:
    """Add ``leaf``, ``risk`` and ``prediction`` using only MLlib and a tree this library saved."""
    pipeline = load_pipeline(df.sparkSession, folder)
    pipeline.stages[-1].setLeafCol("leaf")
    return pipeline.transform(df).select(
        *df.columns,
        F.col("leaf").cast("bigint"),
        vector_to_array("probability")[1].alias("risk"),
        F.col("prediction").cast("int"),
    )


def load_pipeline_tree(spark: SparkSession, folder: str) -> Tree:
    """Load the tree from a pipeline, which may start with a label indexer and a vector assembler.

    An indexer orders classes by frequency, so index 1 is not necessarily Maintenance. Class and
    feature indexes are resolved from the indexer's labels and the assembler's input columns. If
    those stages are missing, this library's default order is assumed.
    """
    *preprocessing_stages, model = load_pipeline(spark, folder).stages
    classes, features = CLASSES, FEATURES
    for stage in preprocessing_stages:
        if isinstance(stage, StringIndexerModel):
            classes = stage.labelsArray[0]
        elif isinstance(stage, VectorAssembler):
            features = [column.lower() for column in stage.getInputCols()]
        else:
            raise UnsupportedPipelineError(
                f"{folder} has the unknown stage {stage.uid}"
            )
    if not isinstance(model, DecisionTreeClassificationModel):
        raise UnsupportedPipelineError(
            f"{folder} ends in {model.uid}, not in a decision tree"
        )
    if not set(classes) <= set(CLASSES):
        raise UnsupportedPipelineError(f"{folder} predicts the classes {list(classes)}")
    if not set(features) <= set(FEATURES) or model.numFeatures != len(features):
        raise UnsupportedPipelineError(f"{folder} needs other features than {FEATURES}")
    return Tree.from_mllib(model, classes, features)
