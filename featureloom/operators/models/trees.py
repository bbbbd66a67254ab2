"""Node-level profiling of fitted decision trees."""

import re
from collections import Counter
from typing import NamedTuple

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.plans.storage import local_frame

_PROFILE_COLUMNS = (
    "path string, feature string, threshold double, n_rows bigint, n_positive bigint, "
    "prediction int, node_count int, depth int"
)

# Matches the start of each node in toDebugString, which lists nodes in pre-order, left first.
_NODE_PATTERN = re.compile(
    r"If \(feature (?P<slot>\d+) <= (?P<threshold>[^)]+)\)|Predict:"
)


class TreeNode(NamedTuple):
    """A tree node, identified by its ``path`` of L/R steps from the root. Leaves have no split."""

    path: str
    slot: int | None = None
    threshold: float | None = None


def tree_nodes(model: DecisionTreeClassificationModel) -> list[TreeNode]:
    """Parse the nodes of a tree with continuous splits. Values <= the threshold go left."""
    matches = list(_NODE_PATTERN.finditer(model.toDebugString))
    if len(matches) != model.numNodes:
        raise ValueError(
            "Only trees that split on continuous features can be described."
        )
    nodes, path_stack = [], [""]
    for match in matches:
        path = path_stack.pop()
        if match["slot"] is None:
            nodes.append(TreeNode(path))
        else:
            nodes.append(TreeNode(path, int(match["slot"]), float(match["threshold"])))
            path_stack += [path + "R", path + "L"]
    return nodes


def profile_tree(
    model: DecisionTreeClassificationModel, df: DataFrame, feature_names: list[str]
) -> DataFrame:
    """Return one row per node with its split and its total and positive row counts in ``df``.

    Counts are aggregated once per leaf, then rolled up to the internal nodes.
    """
    nodes = tree_nodes(model)
    leaf_paths = [node.path for node in nodes if node.slot is None]
    leaf_counts = (
        model.transform(df, {model.leafCol: "leaf"})
        .groupBy("leaf")
        .agg(F.count("*"), F.count_if(F.col("label") == 1))
    )
    row_counts, positive_counts = Counter(), Counter()
    for leaf, n_rows, n_positive in leaf_counts.collect():
        path = leaf_paths[int(leaf)]
        for level in range(len(path) + 1):
            row_counts[path[:level]] += n_rows
            positive_counts[path[:level]] += n_positive

    def describe_node(node: TreeNode) -> tuple:
        feature = None if node.slot is None else feature_names[node.slot]
        n_rows = row_counts[node.path]
        n_positive = positive_counts[node.path]
        prediction = int(2 * n_positive > n_rows)
        return (
            node.path,
            feature,
            node.threshold,
            n_rows,
            n_positive,
            prediction,
            len(nodes),
            depth,
        )

    depth = max(map(len, leaf_paths))
    return local_frame(df.sparkSession, map(describe_node, nodes), _PROFILE_COLUMNS)
