"""Score DataFrames with saved decision trees.

Each row can specify its own model. Trees are traversed one level at a time for all rows at once.
A store within the size limit is inlined into the query plan, avoiding joins and shuffles. A larger
store remains a table and is joined at each level.
"""

import math
from abc import ABC, abstractmethod
from collections import Counter, defaultdict
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.domain import DEFAULT_MODEL, FEATURES
from hangarcast.functions.columns import with_pushdown_barrier, array_literal
from hangarcast.functions.metrics import safe_divide
from hangarcast.models.tree import ROOT, Node, Tree
from hangarcast.operators.joins import replicated_left_join
from hangarcast.sources.schemas import LAKE_SCHEMAS
from hangarcast.sources.storage import create_small_dataframe, write_table
from hangarcast.sources.workspace import new_scratch_path

NODE_KEY = ["model_name", "node_no"]
INLINE_NODE_LIMIT = 5_000
# Optional node table column: the Maintenance class weight in a leaf's majority vote. Null means 1.
WEIGHT = "maintenance_weight"


class SavedModels(ABC):
    """A collection of named trees. ``depth`` is the maximum tree depth."""

    names: list[str]
    depth: int

    @property
    @abstractmethod
    def nodes(self) -> DataFrame:
        """The reachable nodes in the store's schema. A node is a leaf iff its feature is null."""

    @abstractmethod
    def as_lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Prepare a table with a few rows per node for a join: broadcast if known to be small."""

    @abstractmethod
    def mark_saved(self, df: DataFrame) -> DataFrame:
        """Add ``is_saved``, indicating whether a model exists for the row's ``model_name``."""

    @abstractmethod
    def _descend(self, df: DataFrame) -> DataFrame:
        """Traverse the trees on ``_values``, adding ``leaf``, its class counts and ``WEIGHT``."""

    def has(self, name: str) -> bool:
        """Return whether a model with the given name exists."""
        return name in self.names

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``leaf``, ``risk`` and ``prediction`` using each row's ``model_name``.

        All three are null for an unknown model. The risk is the leaf's fraction of Maintenance
        rows. The prediction is 1 only for a strict majority, after applying the model's class
        weight if it has one. Features must not be null.
        """
        n_maintenance = F.col("n_maintenance")
        n_nonmaintenance = F.col("n_nonmaintenance")
        weight = F.nullif(F.col(WEIGHT), F.lit(1.0))
        is_majority = F.coalesce(
            n_maintenance * weight > n_nonmaintenance, n_maintenance > n_nonmaintenance
        )
        feature_values = F.array(*FEATURES).cast("array<double>")
        return self._descend(df.withColumn("_values", feature_values)).select(
            *df.columns,
            F.when(n_maintenance.isNotNull(), F.col("leaf")).alias("leaf"),
            F.when(n_maintenance.isNotNull(), node_risk()).alias("risk"),
            is_majority.cast("int").alias("prediction"),
        )

    def predict_with(self, df: DataFrame, name: str = DEFAULT_MODEL) -> DataFrame:
        """Score all rows with one model. Return no rows if the model does not exist."""
        with_model = df.withColumn("model_name", F.lit(name)).filter(
            F.lit(self.has(name))
        )
        return self.predict(with_model).drop("model_name")

    def predict_with_each(self, df: DataFrame) -> DataFrame:
        """Score every row once per model, in a single pass over the input."""
        return self.predict(df.withColumn("model_name", F.explode(self._name_array())))

    def _name_array(self) -> Column:
        return F.lit(self.names).cast("array<string>")


class InlinedModels(SavedModels):
    """Trees encoded as array literals. Each level takes three lookups, regardless of tree size."""

    def __init__(self, spark: SparkSession, trees: Mapping[str, Tree]):
        self._spark = spark
        self._slots = [
            (name, node_no, node)
            for name in trees
            for node_no, node in trees[name].nodes.items()
        ]
        self._weights = {name: tree.maintenance_weight for name, tree in trees.items()}
        self.names = sorted(trees)
        self.depth = max((tree.depth for tree in trees.values()), default=0)

    @cached_property
    def nodes(self) -> DataFrame:
        rows = ((name, node_no, *node) for name, node_no, node in self._slots)
        return create_small_dataframe(self._spark, rows, LAKE_SCHEMAS["model_nodes"])

    def as_lookup(self, lookup_df: DataFrame) -> DataFrame:
        return F.broadcast(lookup_df)

    def mark_saved(self, df: DataFrame) -> DataFrame:
        return df.withColumn("is_saved", F.col("model_name").isin(self.names))

    def _descend(self, df: DataFrame) -> DataFrame:
        slot_by_key = {
            (name, node_no): slot for slot, (name, node_no, _) in enumerate(self._slots)
        }
        # A leaf points to itself: Spark sorts NaN last, so no value exceeds its threshold.
        transitions = [
            (
                (0, math.nan, slot_by_key[name, node_no])
                if node.is_leaf
                else (
                    FEATURES.index(node.feature),
                    node.threshold,
                    slot_by_key[name, 2 * node_no],
                )
            )
            for name, node_no, node in self._slots
        ]

        def get_at_slot(values: list, element_type: str) -> Column:
            return F.get(array_literal(values, element_type), "_slot")

        feature_index = get_at_slot(
            [transition[0] for transition in transitions], "int"
        )
        threshold = get_at_slot([transition[1] for transition in transitions], "double")
        left_child = get_at_slot([transition[2] for transition in transitions], "int")
        next_slot = left_child + (F.get("_values", feature_index) > threshold).cast(
            "int"
        )

        root_slots = array_literal(
            [slot_by_key[name, ROOT] for name in self.names], "int"
        )
        model_index = (
            F.array_position(self._name_array(), F.col("model_name")) - 1
        ).cast("int")
        traversed = df.withColumn("_slot", F.get(root_slots, model_index))
        for _ in range(self.depth):
            traversed = traversed.withColumn("_slot", next_slot)
        nodes = [node for _, _, node in self._slots]
        leaf_columns = with_pushdown_barrier(
            leaf=get_at_slot([node_no for _, node_no, _ in self._slots], "bigint"),
            n_maintenance=get_at_slot([node.n_maintenance for node in nodes], "bigint"),
            n_nonmaintenance=get_at_slot(
                [node.n_nonmaintenance for node in nodes], "bigint"
            ),
            **{
                WEIGHT: get_at_slot(
                    [self._weights[name] for name, _, _ in self._slots], "double"
                )
            },
        )
        return traversed.select("*", leaf_columns)


class JoinedModels(SavedModels):
    """Trees stored in a node table and traversed with joins.

    Each step joins only the nodes at that level. Levels are counted up front, and small ones are
    broadcast. Otherwise the join is salted, because rows may be skewed towards one model or node.
    """

    def __init__(self, model_nodes: DataFrame):
        self._nodes = write_table(
            get_reachable_nodes(ensure_weight_column(model_nodes)).withColumn(
                "level", node_depth()
            ),
            new_scratch_path(model_nodes.sparkSession, "model-levels"),
            partition_by=["level"],
        )
        self._roots = self._nodes.filter("level = 0").select("model_name")
        self._level_sizes = Counter(
            dict(self._nodes.groupBy("level").count().collect())
        )
        self.depth = max(self._level_sizes, default=0)

    @cached_property
    def names(self) -> list[str]:
        """Model names, collected only for ``predict_with_each``, which repeats rows per model."""
        return sorted(row.model_name for row in self._roots.collect())

    def has(self, name: str) -> bool:
        return not self._roots.filter(F.col("model_name") == name).isEmpty()

    @property
    def nodes(self) -> DataFrame:
        return self._nodes.drop("level", WEIGHT)

    def as_lookup(self, lookup_df: DataFrame) -> DataFrame:
        return lookup_df

    def mark_saved(self, df: DataFrame) -> DataFrame:
        saved_models = self._roots.withColumn("is_saved", F.lit(True))
        joined = replicated_left_join(
            df, saved_models, ["model_name"], self._level_sizes[0]
        )
        return joined.fillna({"is_saved": False})

    def _descend(self, df: DataFrame) -> DataFrame:
        join_keys = ["model_name", "leaf"]
        nodes = self._nodes.withColumnRenamed("node_no", "leaf")
        feature_index = (F.array_position(F.lit(FEATURES), F.col("feature")) - 1).cast(
            "int"
        )
        goes_right = F.get("_values", feature_index) > F.col("threshold")
        next_node = F.coalesce(F.shiftleft("leaf", 1) + goes_right.cast("int"), "leaf")
        traversed = df.withColumn("leaf", F.lit(ROOT).cast("bigint"))
        for level in range(self.depth):
            splits = nodes.filter(F.col("level") == level).select(
                *join_keys, "feature", "threshold"
            )
            traversed = (
                replicated_left_join(
                    traversed, splits, join_keys, self._level_sizes[level]
                )
                .withColumn("leaf", next_node)
                .drop("feature", "threshold")
            )
        class_counts = nodes.select(
            *join_keys, "n_maintenance", "n_nonmaintenance", WEIGHT
        )
        return replicated_left_join(
            traversed, class_counts, join_keys, self._level_sizes.total()
        )


def load_models(
    model_nodes: DataFrame,
    only: str | None = None,
    inline_limit: int = INLINE_NODE_LIMIT,
) -> SavedModels:
    """Load all models from a node table, or ``only`` one. Models without a root are ignored."""
    if only is not None:
        model_nodes = model_nodes.filter(F.col("model_name") == only)
    rows = (
        ensure_weight_column(model_nodes)
        .select(*NODE_KEY, *Node._fields, WEIGHT)
        .take(inline_limit + 1)
    )
    if len(rows) > inline_limit:
        return JoinedModels(model_nodes)
    nodes_by_model: dict[str, dict[int, Node]] = defaultdict(dict)
    for name, node_no, *fields, _ in rows:
        nodes_by_model[name][node_no] = Node(*fields)
    weights = {
        row.model_name: row[WEIGHT] or 1.0 for row in rows if row.node_no == ROOT
    }
    trees = {
        name: Tree(nodes_by_model[name], weight) for name, weight in weights.items()
    }
    return InlinedModels(model_nodes.sparkSession, trees)


def build_saved_models(
    spark: SparkSession,
    trees: Mapping[str, Tree],
    inline_limit: int = INLINE_NODE_LIMIT,
) -> SavedModels:
    """Wrap fitted trees as ``SavedModels``, using the same size check as ``load_models``."""
    if sum(len(tree.nodes) for tree in trees.values()) > inline_limit:
        return JoinedModels(build_node_table(spark, trees))
    return InlinedModels(spark, trees)


def build_node_table(spark: SparkSession, trees: Mapping[str, Tree]) -> DataFrame:
    """Convert trees to a DataFrame with the model store's schema, including ``WEIGHT``."""
    rows = (
        (name, node_no, *node, tree.maintenance_weight)
        for name, tree in trees.items()
        for node_no, node in tree.nodes.items()
    )
    return create_small_dataframe(
        spark, rows, f"{LAKE_SCHEMAS['model_nodes']}, {WEIGHT} double"
    )


def ensure_weight_column(model_nodes: DataFrame) -> DataFrame:
    """Add a null ``WEIGHT`` column if it is missing."""
    if WEIGHT in model_nodes.columns:
        return model_nodes
    return model_nodes.withColumn(WEIGHT, F.lit(None).cast("double"))


def apply_tree(tree: Tree, df: DataFrame) -> DataFrame:
    """Add ``leaf``, ``risk`` and ``prediction`` from one tree, exactly as if it had been saved."""
    return build_saved_models(df.sparkSession, {DEFAULT_MODEL: tree}).predict_with(df)


def get_reachable_nodes(model_nodes: DataFrame) -> DataFrame:
    """Return nodes whose ancestors are all splits, with feature and threshold null for leaves."""
    valid_nodes = model_nodes.filter(F.col("node_no") >= ROOT)
    child_counts = valid_nodes.groupBy(
        "model_name", F.shiftright("node_no", 1).alias("node_no")
    ).count()
    is_split = F.col("feature").isin(FEATURES) & F.expr(
        "threshold IS NOT NULL AND count = 2"
    )
    nodes = (
        valid_nodes.join(child_counts, NODE_KEY, "left")
        .withColumns(
            {name: F.when(is_split, F.col(name)) for name in ("feature", "threshold")}
        )
        .drop("count")
    )
    splits = nodes.filter("feature IS NOT NULL").selectExpr(
        "model_name", "node_no AS ancestor"
    )
    unreachable = (
        explode_ancestors(valid_nodes)
        .filter("levels_up > 0")
        .join(splits, ["model_name", "ancestor"], "left_anti")
    )
    return nodes.join(unreachable, NODE_KEY, "left_anti")


def explode_ancestors(df: DataFrame) -> DataFrame:
    """Repeat each row per ``ancestor`` of its node, including the node itself (``levels_up`` 0)."""
    exploded = df.withColumn("levels_up", F.explode(F.sequence(F.lit(0), node_depth())))
    return exploded.withColumn("ancestor", F.expr("shiftright(node_no, levels_up)"))


def node_depth() -> Column:
    """Return the depth of ``node_no``, where the root has depth 0."""
    return F.length(F.bin("node_no")) - 1


def node_risk() -> Column:
    """Return the fraction of a node's training rows labelled Maintenance, or 0 if it is empty."""
    return safe_divide(
        F.col("n_maintenance"), F.expr("double(n_maintenance) + n_nonmaintenance")
    )
