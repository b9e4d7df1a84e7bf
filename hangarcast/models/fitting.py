"""Fit models on the four features with MLlib, which builds trees from distributed histograms.

MLlib scans its input several times, so callers should pass a materialised DataFrame.
"""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from hangarcast.domain import FEATURES
from hangarcast.models.tree import Tree

FOREST_TREES = 20
PARALLEL_FITS = 4

# Declaring two classes saves MLlib a pass and keeps both even if the data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

Case = TypeVar("Case")
Result = TypeVar("Result")


@dataclass(frozen=True)
class TreeSettings:
    """Tree hyperparameters. ``seed`` controls the sample used to choose split thresholds."""

    max_depth: int = 5
    max_bins: int = 32
    min_rows_per_node: int = 1
    seed: int = 7

    def as_params(self) -> dict[str, int]:
        """Return the settings keyed by MLlib parameter name."""
        return {
            "maxDepth": self.max_depth,
            "maxBins": self.max_bins,
            "minInstancesPerNode": self.min_rows_per_node,
            "seed": self.seed,
        }


DEFAULT_SETTINGS = TreeSettings()


def fit_tree(examples: DataFrame, settings: TreeSettings = DEFAULT_SETTINGS) -> Tree:
    """Fit a decision tree for ``label_index`` using Gini impurity."""
    if examples.isEmpty():
        return Tree.untrained()
    return Tree.from_mllib(fit_tree_pipeline(examples, settings).stages[-1])


def fit_tree_pipeline(
    examples: DataFrame,
    settings: TreeSettings = DEFAULT_SETTINGS,
    maintenance_weight: float = 1.0,
) -> PipelineModel:
    """Fit a decision tree pipeline that needs only the four features and adds ``prediction``."""
    weight = F.when(F.col("label") == 1, maintenance_weight).otherwise(1.0)
    tree = DecisionTreeClassifier(
        impurity="gini", weightCol="weight", **settings.as_params()
    )
    weighted = _select_training_columns(examples).withColumn("weight", weight)
    return Pipeline(stages=[_build_assembler(), tree]).fit(weighted)


def fit_forest(
    examples: DataFrame,
    settings: TreeSettings = DEFAULT_SETTINGS,
    n_trees: int = FOREST_TREES,
) -> PipelineModel:
    """Fit a random forest for ``label_index``. The model adds the class ``probability`` vector."""
    # With only four features, the default sqrt subset would omit the best one from half the splits.
    forest = RandomForestClassifier(
        numTrees=n_trees,
        featureSubsetStrategy=str(len(FEATURES) - 1),
        **settings.as_params()
    )
    # Copy the model to drop its training summary. The summary references the session, which
    # Spark 4.1 cannot serialise for a task once any Observation has been used in it.
    return (
        Pipeline(stages=[_build_assembler(), forest])
        .fit(_select_training_columns(examples))
        .copy()
    )


def fit_regression_tree(
    examples: DataFrame, target_col: str, settings: TreeSettings = DEFAULT_SETTINGS
) -> PipelineModel:
    """Fit a regression tree for ``target_col``. The model adds ``prediction``."""
    regressor = DecisionTreeRegressor(labelCol=target_col, **settings.as_params())
    return Pipeline(stages=[_build_assembler(), regressor]).fit(
        examples.select(*FEATURES, target_col)
    )


def fit_in_parallel(
    spark: SparkSession, fit: Callable[[Case], Result], cases: Iterable[Case]
) -> dict[Case, Result]:
    """Run fits concurrently, since one fit is a series of short jobs that leaves executors idle."""
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        futures = {
            case: pool.submit(inheritable_thread_target(spark)(fit), case)
            for case in cases
        }
        return {case: future.result() for case, future in futures.items()}


def _build_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURES, outputCol="features")


def _select_training_columns(examples: DataFrame) -> DataFrame:
    label = (
        F.col("label_index")
        .cast("double")
        .alias("label", metadata=_BINARY_LABEL_METADATA)
    )
    return examples.select(*FEATURES, label)
