"""Fit binary classification trees and forests with MLlib, and apply them as column expressions.

Expressions also work on array elements, so a page's blocks or a document's findings can be
classified in place, avoiding an explode and the shuffle needed to regroup them.
"""

from collections.abc import Mapping
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarcast.sources.workspace import pinned


class Split(NamedTuple):
    """An internal node. A leaf is a float: the fraction of its examples that are positive."""

    feature: str
    threshold: float
    at_most: "Split | float"
    above: "Split | float"


Tree = Split | float


def fit_tree(
    examples: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    max_rows: int,
    **settings
) -> Tree:
    """Fit a decision tree on at most ``max_rows`` examples, passing ``settings`` to MLlib."""
    model = DecisionTreeClassifier(seed=0, **settings).fit(
        _training_rows(examples, features, label, max_rows)
    )
    return _convert_mllib_node(model._call_java("rootNode"), list(features))


def fit_forest(
    examples: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    max_rows: int,
    **settings
) -> list[Tree]:
    """Fit a random forest on at most ``max_rows`` examples, passing ``settings`` to MLlib."""
    model = RandomForestClassifier(seed=0, **settings).fit(
        _training_rows(examples, features, label, max_rows)
    )
    return [
        _convert_mllib_node(tree._call_java("rootNode"), list(features))
        for tree in model.trees
    ]


def tree_probability(tree: Tree, features: Mapping[str, Column]) -> Column:
    """Return the positive-class probability of the leaf that the features map to."""
    if not isinstance(tree, Split):
        return F.lit(tree)
    left, right = (
        tree_probability(child, features) for child in (tree.at_most, tree.above)
    )
    return F.when(features[tree.feature] <= tree.threshold, left).otherwise(right)


def forest_probability(trees: list[Tree], features: Mapping[str, Column]) -> Column:
    """Return the mean positive-class probability across the trees."""
    return sum(tree_probability(tree, features) for tree in trees) / len(trees)


def _training_rows(
    examples: DataFrame, features: Mapping[str, Column], label: Column, max_rows: int
) -> DataFrame:
    """Sample the labelled rows with the smallest hashes, so a fit is independent of partitioning."""
    features_df = examples.select(
        *(value.cast("double").alias(name) for name, value in features.items()),
        label.cast("double").alias("label"),
    ).dropna()
    sample = pinned(
        features_df.orderBy(F.xxhash64(*features_df.columns)).limit(max_rows)
    )
    if tuple(sample.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        raise ValueError("The labelled rows must hold examples of both classes")
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        sample
    )


def _convert_mllib_node(node: JavaObject, feature_names: list[str]) -> Tree:
    if not node.numDescendants():
        return node.impurityStats().prob(1.0)
    split = node.split()
    children = _convert_mllib_node(
        node.leftChild(), feature_names
    ), _convert_mllib_node(node.rightChild(), feature_names)
    return Split(feature_names[split.featureIndex()], split.threshold(), *children)
