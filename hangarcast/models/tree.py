"""An in-memory decision tree that uses the model store's node numbering.

Node 1 is the root. A row moves from split ``n`` to ``2n`` if its feature value is less than or
equal to the threshold, and to ``2n + 1`` otherwise.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.classification import DecisionTreeClassificationModel

from hangarcast.domain import CLASSES, FEATURES, MAINTENANCE, NON_MAINTENANCE

ROOT = 1


class Node(NamedTuple):
    """A split or leaf node with its per-class training row counts."""

    feature: str | None
    threshold: float | None
    n_maintenance: int
    n_nonmaintenance: int

    @property
    def is_leaf(self) -> bool:
        return self.feature not in FEATURES or self.threshold is None

    def as_leaf(self) -> "Node":
        return self._replace(feature=None, threshold=None)


class Tree:
    """The nodes reachable from the root, stored in breadth-first order with siblings adjacent.

    A node missing a known feature, a threshold or either child is treated as a leaf.
    ``maintenance_weight`` is the Maintenance class weight in a leaf's majority vote.
    """

    def __init__(self, nodes: Mapping[int, Node], maintenance_weight: float = 1.0):
        self.maintenance_weight = maintenance_weight
        self.nodes: dict[int, Node] = {}
        queue = [ROOT]
        for node_no in queue:
            node, children = nodes[node_no], (2 * node_no, 2 * node_no + 1)
            if node.is_leaf or any(child not in nodes for child in children):
                self.nodes[node_no] = node.as_leaf()
            else:
                self.nodes[node_no] = node
                queue.extend(children)

    @classmethod
    def untrained(cls) -> "Tree":
        """Return the tree for an empty training set: a single leaf that predicts NonMaintenance."""
        return cls({ROOT: Node(None, None, 0, 0)})

    @classmethod
    def from_mllib(
        cls,
        model: DecisionTreeClassificationModel,
        classes: Sequence[str] = CLASSES,
        features: Sequence[str] = FEATURES,
        maintenance_weight: float = 1.0,
    ) -> "Tree":
        """Convert an MLlib tree, given its class and feature names in index order."""
        nodes = {}
        # Use the JVM nodes: PySpark only exposes them as a debug string without class counts.
        queue = [(ROOT, model._call_java("rootNode"))]
        for node_no, java_node in queue:
            weighted_counts = dict(zip(classes, java_node.impurityStats().stats()))
            feature = threshold = None
            if java_node.numDescendants():
                split = java_node.split()
                feature = features[split.featureIndex()]
                threshold = split.threshold()
                queue += [
                    (2 * node_no, java_node.leftChild()),
                    (2 * node_no + 1, java_node.rightChild()),
                ]
            n_maintenance = round(
                weighted_counts.get(MAINTENANCE, 0) / maintenance_weight
            )
            n_nonmaintenance = round(weighted_counts.get(NON_MAINTENANCE, 0))
            nodes[node_no] = Node(feature, threshold, n_maintenance, n_nonmaintenance)
        return cls(nodes, maintenance_weight)

    @property
    def depth(self) -> int:
        """The maximum number of splits on any root-to-leaf path."""
        return max(self.nodes).bit_length() - 1

    @property
    def shape(self) -> dict[str, int]:
        """Depth and node count, for reports."""
        return {"depth": self.depth, "n_nodes": len(self.nodes)}

    @property
    def n_rows(self) -> int:
        """The number of training rows."""
        return self.nodes[ROOT].n_maintenance + self.nodes[ROOT].n_nonmaintenance

    def cut_at(self, depth: int) -> "Tree":
        """Prune to ``depth``. Trees grow greedily, so this matches a fit limited to that depth."""
        pruned = {
            node_no: node
            for node_no, node in self.nodes.items()
            if node_no.bit_length() - 1 <= depth
        }
        return Tree(pruned, self.maintenance_weight)

    def limits_around(
        self, feature_values: Mapping[str, float]
    ) -> tuple[list[float | None], list[float | None]]:
        """Return each feature's exclusive lower and inclusive upper bound in the matching leaf."""
        lower, upper, node_no = {}, {}, ROOT
        while not self.nodes[node_no].is_leaf:
            feature, threshold, *_ = self.nodes[node_no]
            goes_left = feature_values[feature] <= threshold
            bounds, tighten = (upper, min) if goes_left else (lower, max)
            bounds[feature] = tighten(bounds.get(feature, threshold), threshold)
            node_no = 2 * node_no + (not goes_left)
        return [lower.get(name) for name in FEATURES], [
            upper.get(name) for name in FEATURES
        ]
