"""Exact Jaccard similarity self-join on word n-gram sets, using prefix trees.

Documents with identical sets are collapsed into one node. Nodes are bucketed so that every similar
pair shares a bucket (``ngram_buckets``), and buckets are split into tiles of bounded size. Each
tile's sets are indexed in a trie and joined by traversing it (``prefix_tree``). Only texts with a
candidate match are shuffled to the tiles.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import cached_property
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.llm.components import (
    connected_components,
    propagate_component_min,
    find_local_roots,
)
from featureloom.llm.ngram_buckets import assign_buckets, build_shingle_order
from featureloom.llm.prefix_tree import PrefixTree
from featureloom.llm.rows import restore, row_key, stash_input_columns
from featureloom.llm.shingles import (
    ShingleOrder,
    fingerprint,
    shingle_sets,
    truncate_fingerprint,
)
from featureloom.llm.text_arrays import text_chunks
from featureloom.plans.joins import lookup_join
from featureloom.plans.partitions import shuffle_partitions
from featureloom.plans.storage import SizedTable, materialize, store

# Approximate cap on the number of sets in a bucket slice, however small the sets are.
_MAX_SETS_PER_SLICE = 512


class _Member(NamedTuple):
    tile: dict
    node: bytes
    group: bytes
    shingles: np.ndarray


Links = Iterator[tuple[int, np.ndarray, np.ndarray]]
Report = Callable[[list[_Member], Links], Iterator[dict]]


class NgramJoin:
    """Links documents whose ``width``-word shingle sets meet a Jaccard similarity ``threshold``.

    Full texts are compared and no link is missed; shingles are identified by 63-bit hashes. The
    threshold is inclusive. A null or blank text has an empty set and matches nothing, including
    other empty sets. Ids are only labels: rows with null or duplicate ids are compared like any
    other, and identical rows count as duplicates of each other.

    ``slice_shingles`` (half the capacity of one trie) and ``n_common`` (the number of shingles
    ranked by frequency and broadcast) control how work is partitioned and never affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        width: int = 5,
        threshold: float = 0.8,
        id_column: str = "doc_id",
        text_column: str = "text",
        slice_shingles: int = 2**18,
        n_common: int = 2**19,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0, 1]."
            )
        self._docs = docs
        self._width = width
        self._slice_shingles = slice_shingles
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._rows = stash_input_columns(
            docs,
            doc_id=id_column,
            text=text_column,
            row=row_key(id_column, text_column),
        )
        shingle_order = build_shingle_order(self._rows, width, n_common)
        self._order = docs.sparkSession.sparkContext.broadcast(tuple(shingle_order))
        self._sets = materialize(_compute_set_metadata(self._rows, width), "sets")
        first_row = F.min(
            F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "row")
        )
        grouped_sets = self._sets.filter("n_shingles > 0").groupBy(
            "node", "key", "n_shingles"
        )
        self._nodes = materialize(
            grouped_sets.agg(first_row.alias("first"), F.count("*").alias("n")), "nodes"
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

        ``component_id`` is the smallest id in the row's connected component, including its own.
        It is null only if every id in the component is null.
        """
        component_id = F.coalesce("first.doc_id", "doc_id").alias("component_id")
        return self._classified().select("doc_id", "n_shingles", component_id)

    def deduplicated(self) -> DataFrame:
        """Return one input row per connected component, choosing the smallest id (nulls last)."""
        linked = self._classified().filter(F.col("first").isNotNull())
        grouped = linked.groupBy(
            "row", (F.col("row") == F.col("first.row")).alias("is_first")
        )
        dupes = store(
            grouped.agg(F.count("*").alias("n")).filter("NOT is_first OR n > 1"),
            "extras",
        )
        keep_flags = dupes.narrowed(dupes.df.select("row", "is_first"))
        flagged = lookup_join(self._rows, keep_flags, ["row"], row_counts=dupes.df)
        deduped = flagged.filter(F.col("is_first").isNull())
        if not dupes.df.filter("is_first").isEmpty():
            deduped = deduped.unionByName(
                flagged.filter("is_first").dropDuplicates(["row"])
            )
        return restore(deduped, self._docs)

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``jaccard`` once per linked pair of distinct sets.

        Each set is identified by its smallest id. The number of pairs is quadratic in the size of
        a near-duplicate cluster; ``classes`` and ``deduplicated`` avoid enumerating them.
        """
        ids = store(self._nodes.select("node", "first.doc_id"), "ids")
        links = self._all_links
        for side in ("left", "right"):
            links = lookup_join(
                links, ids.narrowed(ids.df.toDF(side, f"{side}_id")), [side], "inner"
            )
        id_pair = F.array_sort(F.array("left_id", "right_id"))
        return links.select(
            id_pair[0].alias("left_id"), id_pair[1].alias("right_id"), "jaccard"
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id``, ``set_id`` in ``pairs`` and match count ``n_links``."""
        symmetric = self._all_links.selectExpr(
            "stack(2, left, right, right, left) AS (own, node)"
        )
        node_sizes = store(self._nodes.select("node", "n"), "copies")
        neighbors = lookup_join(symmetric, node_sizes, ["node"], "inner").select(
            "own", "n"
        )
        totals = neighbors.groupBy(F.col("own").alias("node")).agg(
            F.sum("n").alias("n_others")
        )
        counts = self._nodes.join(totals, "node", "left").selectExpr(
            "node", "first.doc_id AS set_id", "n - 1 + zeroifnull(n_others) AS n_links"
        )
        joined = lookup_join(self._sets, store(counts, "counts"), ["node"])
        return joined.selectExpr(
            "doc_id",
            "coalesce(set_id, doc_id) AS set_id",
            "zeroifnull(n_links) AS n_links",
        )

    def _classified(self) -> DataFrame:
        """Join each row's set metadata to its component's ``first`` row (null for singletons)."""
        node_sizes = self._sets.groupBy("node").agg(F.count("*").alias("n"))
        return lookup_join(self._sets, self._firsts, ["node"], row_counts=node_sizes)

    @cached_property
    def _firsts(self) -> SizedTable:
        """The ``first`` row of the component for each ``node`` with duplicates or links.

        Adjacent bucket slices are joined first, which takes linear work and already connects a
        large cluster. Only the members outside that cluster are then compared with the full bucket.
        """
        links = materialize(
            self._spanning_links(_add_adjacent_tiles(self._members)), "links"
        )
        components = connected_components(links)
        large_buckets = self._members.filter("n_slices > 2")
        if not large_buckets.isEmpty():
            with_roots = large_buckets.drop("group").join(components.df, "node", "left")
            tiled = _add_remaining_tiles(
                with_roots.withColumn("group", F.coalesce("root", "node"))
            )
            components = connected_components(links.union(self._spanning_links(tiled)))
        linked = self._nodes.join(components.df, "node", "left").filter(
            "n > 1 OR root IS NOT NULL"
        )
        representatives = propagate_component_min(
            linked.select("node", "first"), components, "first"
        )
        return store(representatives, "firsts")

    @cached_property
    def _all_links(self) -> DataFrame:
        schema = "left binary, right binary, jaccard double"
        links = self._join_tiles(
            _add_remaining_tiles(self._members), _emit_all_links, schema
        )
        return materialize(links.distinct(), "links")

    @cached_property
    def _members(self) -> DataFrame:
        """The nodes of each multi-node ``bucket``, with their slice capacity share as ``load``."""
        shingle_load = F.least(F.col("n_shingles") / self._slice_shingles, F.lit(0.5))
        load = F.greatest(shingle_load, F.lit(1 / _MAX_SETS_PER_SLICE))
        nodes = self._nodes.select("key", "node", "first.row", load.alias("load"))
        buckets = assign_buckets(self._rows, self._width, self._threshold, self._order)
        members = materialize(buckets.join(nodes, "key").drop("key"), "members")
        bucket_sizes = members.groupBy("bucket").agg(
            F.count("*").alias("n"), F.ceil(F.sum("load")).alias("n_slices")
        )
        multi_node = store(bucket_sizes.filter("n > 1"), "buckets")
        joined = lookup_join(
            members, multi_node, ["bucket"], "inner", row_counts=multi_node.df
        )
        return joined.drop("n").withColumn("group", F.col("node"))

    def _spanning_links(self, tiled: DataFrame) -> DataFrame:
        return self._join_tiles(tiled, _spanning_forest, "left binary, right binary")

    def _join_tiles(
        self, tiled: DataFrame, emit_links: Report, schema: str
    ) -> DataFrame:
        """Shuffle each member's text to its ``tiles`` and call ``emit_links`` once per tile."""
        width = self._width
        threshold = self._threshold
        order = self._order

        def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[_Member]:
            for chunk in text_chunks(batches):
                metadata = (
                    chunk[name].to_pylist() for name in ("tile", "node", "group")
                )
                sets = map(
                    ShingleOrder(*order.value).arrange,
                    shingle_sets(chunk["text"], width),
                )
                yield from map(_Member, *metadata, sets)

        def iter_links(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for _, tile_members in groupby(
                iter_members(batches), lambda member: member.tile
            ):
                tile = list(tile_members)
                group_ids = np.unique(
                    [member.group for member in tile], return_inverse=True
                )[1]
                tree = PrefixTree([member.shingles for member in tile], threshold)
                yield from emit_links(tile, tree.links(group_ids))

        def join_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(
                pa.RecordBatch.from_pylist,
                map(list, batched(iter_links(batches), 10_000)),
            )

        route = F.struct("bucket", "node", "group", "tiles")
        routes = store(
            tiled.groupBy("row").agg(F.collect_list(route).alias("stops")), "routes"
        )
        texts = lookup_join(self._rows.select("row", "text"), routes, ["row"], "inner")
        exploded = (
            texts.dropDuplicates(["row"])
            .select("text", F.inline("stops"))
            .select(
                "text", "node", "group", "bucket", F.explode("tiles").alias("place")
            )
            .select(F.struct("bucket", "place").alias("tile"), "node", "group", "text")
        )
        partitioned = exploded.repartition(
            shuffle_partitions(exploded.sparkSession), "tile"
        )
        return partitioned.sortWithinPartitions("tile").mapInArrow(
            join_partition, schema
        )


def _compute_set_metadata(df: DataFrame, width: int) -> DataFrame:
    """Compute each row's set size (``n_shingles``) and set fingerprints (``node`` and ``key``)."""

    def compute_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            sets = list(shingle_sets(chunk["text"], width))
            nodes = [fingerprint(shingles) for shingles in sets]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "row": chunk["row"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "node": nodes,
                    "key": [truncate_fingerprint(node) for node in nodes],
                }
            )

    id_type = df.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, row long, n_shingles long, node binary, key long"
    return df.select("doc_id", "row", "text").mapInArrow(compute_metadata, schema)


def _slice_id(n_slices: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_slices)


def _add_adjacent_tiles(members: DataFrame) -> DataFrame:
    """Add ``tiles`` that pair each slice of a bucket with the next slice."""
    slice_id = _slice_id(F.col("n_slices"))
    last_tile = F.greatest(F.col("n_slices") - 2, F.lit(0))
    tiles = F.sequence(F.greatest(slice_id - 1, F.lit(0)), F.least(slice_id, last_tile))
    return members.withColumn("tiles", tiles)


def _add_remaining_tiles(members: DataFrame) -> DataFrame:
    """Add ``tiles`` covering all pairs in a bucket, except those within its largest ``group``."""
    group_stats = members.groupBy("bucket", "group").agg(
        F.sum("load").alias("load"), F.count("*").alias("n")
    )
    layout = group_stats.groupBy("bucket").agg(
        F.max_by("group", "load").alias("core"),
        F.ceil(F.max("load")).alias("n_core_slices"),
        F.ceil(F.sum("load") - F.max("load")).alias("n_open_slices"),
        F.sum("n").alias("n"),
    )
    multi_group = store(layout.filter("n_open_slices > 0"), "layout")
    joined = lookup_join(
        members, multi_group, ["bucket"], "inner", row_counts=multi_group.df
    )

    n_open = F.col("n_open_slices")
    n_core = F.col("n_core_slices")
    in_core = F.col("group") == F.col("core")
    n_total = n_open + n_core
    slice_id = F.when(in_core, n_open + _slice_id(n_core)).otherwise(_slice_id(n_open))
    peers = F.array_remove(
        F.sequence(F.lit(0), F.when(in_core, n_open).otherwise(n_total) - 1), slice_id
    )
    tiles = F.transform(
        peers,
        lambda peer: F.least(slice_id, peer) * n_total + F.greatest(slice_id, peer),
    )
    return joined.withColumn("tiles", tiles)


def _spanning_forest(tile: list[_Member], links: Links) -> Iterator[dict]:
    """Yield at most one link per member, preserving the connected components of ``links``."""
    edges = [
        (np.full(len(neighbors), index), neighbors) for index, neighbors, _ in links
    ]
    if edges:
        roots = find_local_roots(len(tile), *map(np.concatenate, zip(*edges)))
        for child in np.flatnonzero(roots != np.arange(len(tile))):
            yield {"left": tile[roots[child]].node, "right": tile[child].node}


def _emit_all_links(tile: list[_Member], links: Links) -> Iterator[dict]:
    for index, neighbors, overlaps in links:
        for neighbor, overlap in zip(neighbors, overlaps):
            left, right = sorted((tile[index].node, tile[neighbor].node))
            union_size = (
                len(tile[index].shingles) + len(tile[neighbor].shingles) - overlap
            )
            yield {"left": left, "right": right, "jaccard": overlap / union_size}
