"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Identical vectors are deduplicated into one node. Nodes are hash-partitioned into bounded shards,
so dense clusters cause no skew, and each shard's graph is built in one task (``hnsw``). Every shard
then queries every shard, with each pair handled by one task (``shard_links``). Regardless of
density, a task returns only a count and one edge per node, and those edges are merged into
connected components.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from featureloom.llm.components import connected_components, propagate_component_min
from featureloom.llm.hnsw import HnswGraph
from featureloom.llm.rows import named, restore, stash_input_columns
from featureloom.llm.shard_links import (
    NeighborSearchConfig,
    ShardLinks,
    scaled,
    normalize_rows,
)
from featureloom.llm.vector_arrays import as_matrix, is_finite_vector
from featureloom.plans.joins import lookup_join
from featureloom.plans.partitions import shuffle_partitions
from featureloom.plans.storage import materialize, store

_GRAPH_COLUMNS = (
    "shard int, node binary, n long, vector array<double>, links array<int>"
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "node": pa.binary(),
        "root": pa.binary(),
        "n_links": pa.int64(),
        "beam": pa.int32(),
        "recall": pa.float64(),
    }
)


@dataclass(frozen=True)
class NearDuplicates:
    """The labeled ``rows``, plus the ``beam`` and ``recall`` of each shard-to-shard audit."""

    rows: DataFrame
    audits: DataFrame


def find_near_duplicates(
    embeddings: DataFrame,
    config: NeighborSearchConfig = NeighborSearchConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_values: int = 2**22,
    min_shards: int = 3,
    degree: int = 16,
    build_beam: int = 48,
) -> NearDuplicates:
    """Cluster rows whose cosine similarity meets the threshold, and mark one to keep per cluster.

    Adds ``n_links`` (the number of other rows matched directly), ``component_id`` (the smallest id
    in the row's connected component, including its own) and ``kept`` (whether that is the row's
    id). Matches are verified in double precision, so there are no false positives. The threshold
    is inclusive.

    Null, empty and zero vectors, and those containing null, NaN or infinity, never match. Shorter
    vectors are zero-padded. Ids are only labels: duplicate rows match each other and get the same
    ``kept`` value, and ``component_id`` is null only if every id in the component is null.

    Each shard holds at most roughly ``shard_values`` vector elements. Each node gets ``degree``
    neighbors, selected by a beam search of width ``build_beam``.
    """
    if not 0 < config.threshold <= 1 or not 2 <= degree <= build_beam:
        raise ValueError(
            "The threshold must lie in (0, 1], the degree between 2 and the build beam."
        )
    vector = named(vector_column).cast("array<double>")
    is_valid = is_finite_vector(vector) & F.exists(vector, lambda value: value != 0)
    vector_hash = F.format_string(
        "%016x%016x", F.xxhash64(vector), F.xxhash64(F.lit(1), vector)
    )
    df = stash_input_columns(
        embeddings,
        id=id_column,
        vector=vector,
        node=F.when(is_valid, F.unhex(vector_hash)),
    )
    by_vector = df.where(F.col("node").isNotNull()).groupBy("node", "vector")
    nodes = materialize(
        by_vector.agg(F.min("id").alias("first"), F.count("*").alias("n")), "nodes"
    )

    (n_values,) = nodes.agg(
        F.sum(F.greatest(F.size("vector"), F.lit(2 * degree)))
    ).first()
    n_shards = max(min_shards, math.ceil((n_values or 0) / shard_values))
    graphs = materialize(_build_graphs(nodes, n_shards, degree, build_beam), "graphs")
    results = materialize(
        _query_all_shards(graphs, n_shards, degree, config), "findings"
    )

    edges = results.where(F.col("node").isNotNull())
    components = connected_components(edges.selectExpr("node AS left", "root AS right"))
    match_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_others"))
    with_counts = nodes.join(match_counts, "node", "left").selectExpr(
        "node", "first", "n - 1 + zeroifnull(n_others) AS n_links"
    )
    clusters = store(
        propagate_component_min(with_counts.where("n_links > 0"), components, "first"),
        "classes",
    )
    component_id = F.coalesce("first", "id")
    rows = restore(
        lookup_join(df.drop("vector"), clusters, ["node"]),
        embeddings,
        n_links=F.zeroifnull("n_links"),
        component_id=component_id,
        kept=component_id.eqNullSafe(F.col("id")),
    )
    return NearDuplicates(
        rows, results.where(F.col("node").isNull()).select("beam", "recall")
    )


def _group_round_robin(df: DataFrame, column: str, n_groups: int) -> GroupedData:
    """Group by a zero-based index column, assigning groups to partitions round-robin."""
    n_partitions = min(n_groups, 4 * shuffle_partitions(df.sparkSession))
    with_partition_id = df.withColumn(
        "task", (F.col(column) % n_partitions).cast("int")
    )
    return with_partition_id.repartitionById(n_partitions, "task").groupBy(
        "task", column
    )


def _build_graphs(nodes: DataFrame, n_shards: int, degree: int, beam: int) -> DataFrame:
    """Build a graph per ``shard``. ``links`` concatenates a node's adjacency lists, bottom-up."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        sorted_nodes = shard.sort_by("node").select(["shard", "node", "n", "vector"])
        graph = HnswGraph.build(
            normalize_rows(scaled(as_matrix(sorted_nodes["vector"]))), degree, beam
        )
        links = [
            np.concatenate([layer[node] for layer in graph.layers if node < len(layer)])
            for node in range(len(sorted_nodes))
        ]
        return sorted_nodes.append_column("links", pa.array(links))

    sharded = nodes.withColumn(
        "shard", F.pmod(F.xxhash64("node"), F.lit(n_shards)).cast("int")
    )
    return _group_round_robin(sharded, "shard", n_shards).applyInArrow(
        build_shard_graph, _GRAPH_COLUMNS
    )


def _split_layers(links: pa.ChunkedArray, degree: int) -> list[np.ndarray]:
    """Split the adjacency lists concatenated by ``_build_graphs`` into one array per layer."""
    matrix = as_matrix(links)
    lengths = pc.list_value_length(links).to_numpy()
    offsets = [0, *range(2 * degree, matrix.shape[1] + 1, degree)]
    return [matrix[lengths >= end, start:end] for start, end in pairwise(offsets)]


def _query_all_shards(
    graphs: DataFrame, n_shards: int, degree: int, config: NeighborSearchConfig
) -> DataFrame:
    """Search each shard pair, returning a row per matched ``node`` and a null-node row per audit."""

    def search_shard_pair(pair: pa.Table) -> pa.Table:
        sorted_nodes = pair.sort_by([("shard", "ascending"), ("node", "ascending")])
        shard_ids = sorted_nodes["shard"].to_numpy()
        shard_rows = [
            np.flatnonzero(shard_ids == shard_id) for shard_id in np.unique(shard_ids)
        ]
        layers = (
            _split_layers(sorted_nodes["links"].take(rows), degree)
            for rows in shard_rows
        )
        links = ShardLinks(
            as_matrix(sorted_nodes["vector"]), sorted_nodes["n"].to_numpy(), config
        )
        audits = links.find(list(zip(reversed(shard_rows), shard_rows, layers)))

        matched_idx = np.flatnonzero(links.n_links)
        nodes = sorted_nodes["node"]
        matches = {
            "node": nodes.take(matched_idx),
            "root": nodes.take(links.roots[matched_idx]),
            "n_links": links.n_links[matched_idx],
        }
        audit_table = pa.Table.from_pylist(
            [audit._asdict() for audit in audits], _SEARCH_RESULT_SCHEMA
        )
        return pa.concat_tables(
            [audit_table, pa.table(matches)], promote_options="default"
        )

    low, high = (fn("shard", "other").cast("bigint") for fn in (F.least, F.greatest))
    pairs = graphs.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    )
    with_pair_id = pairs.withColumn("pair", F.shiftright(high * (high + 1), 1) + low)
    n_pairs = n_shards * (n_shards + 1) // 2
    return _group_round_robin(with_pair_id, "pair", n_pairs).applyInArrow(
        search_shard_pair, from_arrow_schema(_SEARCH_RESULT_SCHEMA)
    )
