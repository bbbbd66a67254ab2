"""Connected components of an edge list, computed by iterative graph contraction.

Each task runs union-find on a bounded partition of edges and labels each local component with one
member, its root. A node assigned several roots connects them, and those edges form the next,
smaller graph. Each round picks roots by a new random ranking, which removes a constant fraction of
the nodes regardless of graph topology (Bögeholz, Brand and Todor, 2020).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureloom.plans.joins import lookup_join
from featureloom.plans.storage import SizedTable, materialize, store
from featureloom.settings import ROWS_PER_TASK


def connected_components(edges: DataFrame, seed: int = 0) -> SizedTable:
    """Map each ``node`` connected to another node to ``root``, its component's representative.

    ``edges`` must have non-null ``left`` and ``right`` columns of the same type. Edge direction
    and duplicate edges are ignored.
    """
    endpoints = (
        F.struct(F.xxhash64(F.lit(seed), side).alias("rank"), F.col(side).alias("node"))
        for side in ("left", "right")
    )
    ranked = edges.filter("left <> right").select(
        F.sort_array(F.array(*endpoints)).alias("ends")
    )
    edge_table = store(
        ranked.selectExpr("ends[0] AS low", "ends[1] AS high").distinct(), "links"
    )
    node_type = edges.schema["left"].dataType.simpleString()
    schema = f"node {node_type}, root {node_type}"

    n_partitions = math.ceil(edge_table.n_rows / ROWS_PER_TASK.of(edges.sparkSession))
    if n_partitions <= 1:
        return store(
            edge_table.df.coalesce(1).mapInArrow(_find_block_components, schema),
            "components",
        )

    # Range partitioning co-locates a node's edges, unless they exceed one partition.
    partitioned = edge_table.df.repartitionByRange(
        n_partitions, "high.rank", "low.rank"
    )
    local_components = partitioned.mapInArrow(_find_block_components, schema)
    parent = F.min("root").over(Window.partitionBy("node"))
    roots = materialize(local_components.withColumn("parent", parent), "roots")
    merged = connected_components(
        roots.selectExpr("root AS left", "parent AS right"), seed + 1
    )
    root_by_parent = merged.narrowed(merged.df.withColumnRenamed("node", "parent"))
    resolved = lookup_join(
        roots.select("node", "parent").distinct(), root_by_parent, ["parent"]
    )
    return store(
        resolved.select("node", F.coalesce("root", "parent").alias("root")),
        "components",
    )


def propagate_component_min(
    nodes: DataFrame, components: SizedTable, column: str
) -> DataFrame:
    """Replace ``column`` with its per-component minimum. Expects one row per ``node``."""
    with_roots = nodes.join(components.df, "node", "left")
    by_root = with_roots.filter(F.col("root").isNotNull()).groupBy("root")
    stats = store(
        by_root.agg(F.min(column).alias("_least"), F.count("*").alias("n")), "classes"
    )
    # Make isolated nodes their own root to avoid skew on a null join key.
    keyed = with_roots.withColumn("root", F.coalesce("root", "node"))
    joined = lookup_join(
        keyed, stats.narrowed(stats.df.drop("n")), ["root"], row_counts=stats.df
    )
    return joined.withColumn(column, F.coalesce("_least", column)).select(
        *nodes.columns
    )


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each node from 0 to ``n_nodes - 1``."""
    roots = np.arange(n_nodes)
    while True:
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        if not is_unmerged.any():
            return roots
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents


def _find_block_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition = list(batches)
    if not partition:
        return
    endpoints = pa.concat_arrays(
        [batch[side] for side in ("low", "high") for batch in partition]
    )
    nodes = (
        endpoints.field("node").take(pc.sort_indices(endpoints.field("rank"))).unique()
    )
    low, high = pc.index_in(endpoints.field("node"), nodes).to_numpy().reshape(2, -1)
    yield pa.record_batch(
        {"node": nodes, "root": nodes.take(find_local_roots(len(nodes), low, high))}
    )
