"""The model store: a Parquet table of tree nodes, with one partition per model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.domain import DEFAULT_MODEL
from hangarcast.models.saved import WEIGHT, SavedModels, load_models, build_node_table
from hangarcast.models.tree import Tree
from hangarcast.sources.partitioned import KeyedTable
from hangarcast.sources.schemas import LAKE_SCHEMAS


class ModelNotFoundError(LookupError):
    """Raised when the requested model does not exist."""


class ModelStore:
    """Stores trees by name. Saving overwrites that model's nodes and leaves other models intact."""

    def __init__(self, spark: SparkSession, model_folder: str):
        path = f"{model_folder}/nodes"
        schema = f"{LAKE_SCHEMAS['model_nodes']}, {WEIGHT} double"
        # Model names are case-sensitive free text, so partition by a hash of the name.
        self._table = KeyedTable(
            spark, path, schema, F.md5("model_name"), "name_digest"
        )

    def nodes(self) -> DataFrame:
        """Return all nodes with their per-class training row counts."""
        return self.weighted_nodes().drop(WEIGHT)

    def weighted_nodes(self) -> DataFrame:
        """Return all nodes with their model's class weight. Use this for scoring jobs."""
        return self._table.read()

    def save_nodes(self, model_nodes: DataFrame) -> None:
        """Save every model in a node table, such as one read from another store."""
        self._table.write(model_nodes)

    def save(self, tree: Tree, name: str = DEFAULT_MODEL) -> None:
        """Save a tree under the given name."""
        self.save_nodes(build_node_table(self._table.spark, {name: tree}))

    def load(self, name: str = DEFAULT_MODEL) -> SavedModels:
        """Load one model, or raise ``ModelNotFoundError``."""
        models = load_models(self.weighted_nodes(), only=name)
        if not models.has(name):
            raise ModelNotFoundError(
                f"No model named {name!r} is saved in {self._table.path}"
            )
        return models
