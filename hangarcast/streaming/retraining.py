"""Retrain the default model monthly without stopping the request stream."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarcast.domain import DEFAULT_MODEL, FEATURES
from hangarcast.functions.columns import month_of
from hangarcast.models.fitting import (
    DEFAULT_SETTINGS,
    TreeSettings,
    fit_tree,
    fit_in_parallel,
)
from hangarcast.models.saved import SavedModels, load_models, build_node_table
from hangarcast.models.store import ModelStore
from hangarcast.models.tree import ROOT, Tree
from hangarcast.operators.matrix import as_examples
from hangarcast.sources.workspace import Scratch

VERSION_PREFIX = f"{DEFAULT_MODEL}@"
_VERSION_NAME_PATTERN = rf"^{VERSION_PREFIX}(19|20)\d\d-(0[1-9]|1[0-2])\z"


@dataclass(frozen=True)
class MonthlyRetraining:
    """A ``ModelSelector`` that routes requests for the default model to ``model@yyyy-MM``.

    Each version is trained when the month's first request arrives, using ``matrix_as_of`` for the
    first day of that month. In production, pass a function that applies ``filter_mature_labels`` to
    the stored matrix. For historical replay, pass ``FeedHistory.matrix_as_of`` so that training is
    point-in-time correct and independent of batch boundaries. Scoring features are supplied by the
    caller and may be newer.

    A request may also name the version for its own or an earlier month; later ones are rejected.
    A version trained on fewer than ``min_training_rows`` is not used, and its month falls back to
    the saved default model. Versions are persisted in ``versions`` and survive a restart.
    """

    matrix_as_of: Callable[[date], DataFrame]
    model_nodes: DataFrame
    versions: ModelStore
    settings: TreeSettings = DEFAULT_SETTINGS
    min_training_rows: int = 1

    def __call__(
        self, requests: DataFrame, months: list[str]
    ) -> tuple[DataFrame, SavedModels]:
        spark = requests.sparkSession
        model_name = F.col("model_name")
        version = F.concat(F.lit(VERSION_PREFIX), month_of("requested_at"))
        is_version = model_name.rlike(_VERSION_NAME_PATTERN)
        explicit_versions_df = requests.filter(
            is_version & (model_name <= version)
        ).agg(F.collect_set(model_name))
        required = sorted(
            {
                *explicit_versions_df.first()[0],
                *(VERSION_PREFIX + month for month in months),
            }
        )
        row_counts = self._training_rows(required)
        fitted = fit_in_parallel(
            spark, self._fit, [name for name in required if name not in row_counts]
        )
        if fitted:
            self.versions.save_nodes(build_node_table(spark, fitted))
            row_counts |= {name: tree.n_rows for name, tree in fitted.items()}

        eligible = [
            name for name in required if row_counts[name] >= self.min_training_rows
        ]
        serving_model = (
            F.when((model_name == DEFAULT_MODEL) & version.isin(eligible), version)
            .when(
                is_version & (model_name > version),
                F.concat(model_name, F.lit(" (too early)")),
            )
            .otherwise(model_name)
        )
        nodes = self.model_nodes.filter(~model_name.isin(eligible)).unionByName(
            self.versions.nodes().filter(model_name.isin(eligible)),
            allowMissingColumns=True,
        )
        return requests.withColumn("model_name", serving_model), load_models(nodes)

    def _training_rows(self, names: list[str]) -> dict[str, int]:
        """Return the training row count for each named version that exists in the store."""
        is_requested_root = F.col("model_name").isin(names) & (F.col("node_no") == ROOT)
        roots = self.versions.nodes().filter(is_requested_root)
        return dict(
            roots.selectExpr("model_name", "n_maintenance + n_nonmaintenance").collect()
        )

    def _fit(self, version: str) -> Tree:
        month_start = date.fromisoformat(f"{version.removeprefix(VERSION_PREFIX)}-01")
        examples = as_examples(self.matrix_as_of(month_start))
        with Scratch(examples.sparkSession) as scratch:
            return fit_tree(
                scratch.keep(examples.select(*FEATURES, "label_index")), self.settings
            )
