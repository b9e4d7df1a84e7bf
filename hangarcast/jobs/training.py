"""Train models, validate them on held-out rows and save them.

A model folder contains ``nodes``, the decision tree store read by all scoring jobs, and MLlib
pipelines. Pipelines for validated trees are under ``pipelines``; other model types each have their
own subfolder.
"""

from dataclasses import dataclass
from typing import Any
from urllib.parse import quote

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarcast.domain import (
    DAY_KEY,
    DEFAULT_MODEL,
    DEFAULT_TARGET,
    FEATURES,
    TRAIN,
    VALIDATION,
    Target,
)
from hangarcast.functions.classes import TRAIN_FRACTION, assign_split
from hangarcast.functions.metrics import confusion_counts, classification_metrics
from hangarcast.jobs.result import JobResult, finish_job
from hangarcast.models.fitting import (
    DEFAULT_SETTINGS,
    FOREST_TREES,
    TreeSettings,
    fit_forest,
    fit_regression_tree,
    fit_tree,
    fit_tree_pipeline,
)
from hangarcast.models.saved import apply_tree
from hangarcast.models.store import ModelStore
from hangarcast.models.tree import Tree
from hangarcast.operators.evaluation import compute_risk_metrics
from hangarcast.operators.labels import add_days_to_next_event
from hangarcast.operators.matrix import as_examples, build_fleet_features
from hangarcast.operators.text_matrix import parse_text_matrix, get_usable_rows
from hangarcast.sources.lake import Feeds
from hangarcast.sources.workspace import Scratch, pinned

EXAMPLE_PREDICTIONS = 5
MAX_TARGET_DAYS = 14


@dataclass(frozen=True)
class ValidatedTree:
    """A tree fitted on the training split, its predictions for both splits, and its pipeline."""

    tree: Tree
    predictions: DataFrame
    pipeline: PipelineModel | None

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        settings: TreeSettings = DEFAULT_SETTINGS,
        maintenance_weight: float = 1.0,
    ) -> "ValidatedTree":
        """Fit on stored or ``pinned`` rows with feature, ``label_index`` and ``subset`` columns."""
        train_df = _subset(examples, TRAIN)
        tree = Tree.untrained()
        pipeline = None
        if not train_df.isEmpty():
            pipeline = fit_tree_pipeline(train_df, settings, maintenance_weight)
            tree = Tree.from_mllib(
                pipeline.stages[-1], maintenance_weight=maintenance_weight
            )
        return cls(tree, apply_tree(tree, examples), pipeline)

    def validation_figures(self) -> DataFrame:
        """Return one row of confusion counts and derived metrics for the validation split."""
        counts = _subset(self.predictions, VALIDATION).agg(*confusion_counts())
        return counts.select("*", *classification_metrics())

    def summary(self) -> DataFrame:
        """Return one row of sizes, confusion counts and metrics, or no rows if a split is empty."""
        n_train = F.lit(self.tree.n_rows).cast("bigint")
        n_validation = F.expr("tp + fp + fn + tn")
        return (
            self.validation_figures()
            .filter((n_train > 0) & (n_validation > 0))
            .select(
                (n_train + n_validation).alias("n_rows"),
                n_train.alias("n_train"),
                *(
                    "tp",
                    "fp",
                    "fn",
                    "tn",
                    "accuracy",
                    "weighted_recall",
                    "weighted_precision",
                ),
            )
        )

    def examples(self, *key_cols: str) -> DataFrame:
        """Return predictions for the first few validation rows, ordered by ``key_cols``."""
        preview_df = (
            _subset(self.predictions, VALIDATION)
            .orderBy(*key_cols)
            .limit(EXAMPLE_PREDICTIONS)
        )
        return preview_df.select(*key_cols, *FEATURES, "label_index", "prediction")

    def report(self) -> dict[str, Any]:
        """Return the validation metrics and the tree's shape."""
        return {
            "validation": self.validation_figures().first().asDict(),
            **self.tree.shape,
        }


def prepare_examples(
    text_matrix: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Parse a stored matrix's usable rows once and assign each to a split in ``subset``."""
    split_col = assign_split("row_id", train_share=train_fraction)
    return pinned(get_usable_rows(text_matrix)).withColumn("subset", split_col)


def pipeline_folder(model_folder: str, model_name: str = DEFAULT_MODEL) -> str:
    """Return the path where ``train_tree`` saves a pipeline for ``PipelineModel.load``."""
    return f"{model_folder}/pipelines/name={quote(model_name, safe='')}"


def train_tree(
    text_matrix: DataFrame,
    model_folder: str,
    model_name: str = DEFAULT_MODEL,
    settings: TreeSettings = DEFAULT_SETTINGS,
    train_fraction: float = TRAIN_FRACTION,
    balance_classes: bool = False,
) -> JobResult:
    """Train and validate a tree on a stored matrix, overwriting any model with the same name.

    ``balance_classes`` gives each class the same total weight to improve recall on the minority
    Maintenance class; the weight is saved alongside the unweighted counts. The tree is saved to the
    model store and exported to its ``pipeline_folder`` for other Spark applications. If the
    training set is empty, any existing model is left unchanged.
    """
    split_col = assign_split("row_id", train_share=train_fraction)
    parsed_df = pinned(parse_text_matrix(text_matrix)).withColumn("subset", split_col)
    is_train_row = F.col("usable") & (F.col("subset") == TRAIN)
    counts = parsed_df.agg(
        F.count_if(~F.col("usable")).alias("unusable_rows"),
        F.count_if(is_train_row & (F.col("label_index") == 1)).alias(
            "train_maintenance"
        ),
        F.count_if(is_train_row & (F.col("label_index") == 0)).alias(
            "train_nonmaintenance"
        ),
    ).first()
    _, n_positive, n_negative = counts
    maintenance_weight = (
        n_negative / n_positive
        if balance_classes and n_positive and n_negative
        else 1.0
    )

    fitted = ValidatedTree.fit(parsed_df.filter("usable"), settings, maintenance_weight)
    if fitted.pipeline:
        ModelStore(text_matrix.sparkSession, model_folder).save(fitted.tree, model_name)
        fitted.pipeline.write().overwrite().save(
            pipeline_folder(model_folder, model_name)
        )
    return finish_job(
        fitted.predictions.select(
            "row_id", "subset", "label_index", "leaf", "prediction"
        ),
        model_folder,
        model_name=model_name,
        **counts.asDict(),
        **fitted.report(),
        examples=[row.asDict() for row in fitted.examples("row_id").collect()],
    )


def training_report(
    matrix: DataFrame, settings: TreeSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a tree on a labelled matrix; return one metrics row, or no rows if a split is empty."""
    fitted = ValidatedTree.fit(pinned(as_examples(matrix)), settings)
    shape_cols = {name: F.lit(size) for name, size in fitted.tree.shape.items()}
    return fitted.summary().withColumns(shape_cols)


def publish_model(
    text_matrix: DataFrame,
    model_folder: str,
    model_name: str = DEFAULT_MODEL,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> JobResult:
    """Fit a tree on all usable rows and publish it after verifying a staged copy's predictions.

    Returns the model store's nodes. If no rows are usable, the store is left unchanged.
    """
    store = ModelStore(text_matrix.sparkSession, model_folder)
    examples = pinned(get_usable_rows(text_matrix))
    tree = fit_tree(examples, settings)
    if not tree.n_rows:
        return finish_job(
            store.nodes(), model_folder, model_name=model_name, published=False
        )

    prediction_struct = F.struct("leaf", "risk", "prediction")
    expected_df = apply_tree(tree, examples.select(FEATURES)).select(
        *FEATURES, prediction_struct.alias("fitted")
    )
    with Scratch(text_matrix.sparkSession) as scratch:
        staging_store = ModelStore(text_matrix.sparkSession, scratch.folder)
        staging_store.save(tree, model_name)
        staged_predictions = staging_store.load(model_name).predict_with(
            expected_df, model_name
        )
        if not staged_predictions.filter(
            prediction_struct != F.col("fitted")
        ).isEmpty():
            raise RuntimeError(
                f"A saved copy of {model_name!r} does not predict like the fitted tree"
            )
    store.save(tree, model_name)
    return finish_job(
        store.nodes(), model_folder, model_name=model_name, published=True, **tree.shape
    )


def train_challenger(
    text_matrix: DataFrame,
    model_folder: str,
    settings: TreeSettings = DEFAULT_SETTINGS,
    n_trees: int = FOREST_TREES,
) -> JobResult:
    """Train a random forest, save it to ``<model_folder>/forest`` and compare it to a single tree.

    Both models use the same train/validation split.
    """
    examples = prepare_examples(text_matrix)
    train_df = _subset(examples, TRAIN)
    tree = fit_tree(train_df, settings)
    tree_predictions = apply_tree(tree, examples)
    columns = ["row_id", "subset", "label_index", "risk", "prediction"]
    if not tree.n_rows:
        return finish_job(tree_predictions.select(columns), model_folder, validation={})

    forest = fit_forest(train_df, settings, n_trees)
    forest.write().overwrite().save(f"{model_folder}/forest")
    forest_predictions = (
        forest.transform(examples)
        .withColumn("risk", vector_to_array(F.col("probability"))[1])
        .withColumn("prediction", (F.col("risk") > 0.5).cast("int"))
    )
    prediction_dfs = [
        df.select(*columns, F.lit(model_name).alias("model_name"))
        for model_name, df in (
            ("forest", forest_predictions),
            ("single_tree", tree_predictions),
        )
    ]
    metric_rows = compute_risk_metrics(
        _subset(prediction_dfs[0].union(prediction_dfs[1]), VALIDATION)
    ).collect()
    validation_metrics = {row.model_name: row.asDict() for row in metric_rows}
    return finish_job(
        forest_predictions.select(columns), model_folder, validation=validation_metrics
    )


def train_days_to_event(
    feeds: Feeds,
    model_folder: str,
    target: Target = DEFAULT_TARGET,
    settings: TreeSettings = DEFAULT_SETTINGS,
    max_days: int = MAX_TARGET_DAYS,
) -> JobResult:
    """Train a regression tree to predict days until the next event, capped at ``max_days``.

    The model is saved to ``<model_folder>/days_to_event``.
    """
    labelled_df = add_days_to_next_event(
        build_fleet_features(feeds.usage, feeds.readings), feeds.events, target
    )
    target_days = F.least("days_to_event", F.lit(max_days)).alias("target_days")
    split_col = assign_split(*DAY_KEY).alias("subset")
    examples = pinned(labelled_df.select(*DAY_KEY, *FEATURES, target_days, split_col))
    train_df = _subset(examples, TRAIN)
    if train_df.isEmpty():
        predictions = examples.withColumn("prediction", F.lit(float(max_days)))
    else:
        model = fit_regression_tree(train_df, "target_days", settings)
        model.write().overwrite().save(f"{model_folder}/days_to_event")
        predictions = model.transform(examples)
    error = F.col("prediction") - F.col("target_days")
    validation_metrics = _subset(predictions, VALIDATION).agg(
        F.count("*").alias("n_rows"),
        F.sqrt(F.avg(error * error)).alias("root_mean_squared_error"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
    )
    result_df = predictions.selectExpr(
        *DAY_KEY, "target_days", "subset", "prediction AS predicted_days"
    )
    return finish_job(
        result_df, model_folder, validation=validation_metrics.first().asDict()
    )


def _subset(examples: DataFrame, split_name: str) -> DataFrame:
    return examples.filter(F.col("subset") == split_name)
