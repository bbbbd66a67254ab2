"""Exact top-k search by inner product on a pivot-distance index (Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot, and the keys are range
partitioned into pages of bounded size. A query first searches its home page, the one its own key
maps to. The k-th score there is a lower bound, and any other page whose triangle-inequality upper
bound falls below it is pruned. Within a page, the search expands annulus by annulus (``annuli``).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from featureloom.functions.names import ColumnOrName
from featureloom.llm.annuli import NO_SCORE, OVERFLOW, score_upper_bound, search_page
from featureloom.llm.rows import sample_by_lowest_draw, named, uniform_draw
from featureloom.llm.vector_arrays import as_matrix, inner_products, is_finite_vector
from featureloom.operators.storable import Storable
from featureloom.plans.joins import lookup_join, pair_join
from featureloom.plans.ordering import top_k
from featureloom.plans.storage import SizedTable, materialize, store

_LLOYD_STEPS = 8


def quantize(vector: ColumnOrName, scale: float) -> Column:
    """Multiply each component by ``scale`` and round down; return null for a non-finite vector.

    Raises an error if a scaled component of a finite vector overflows 64 bits.
    """

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        message = F.format_string(
            "The component %s does not fit 64 bits when quantized.", value
        )
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled)).otherwise(
            F.raise_error(message)
        )

    return F.when(
        is_finite_vector(named(vector)), F.transform(named(vector), quantize_component)
    )


@dataclass(frozen=True)
class PivotIndex(Storable):
    """A vector index holding the pivots, all rows with page and key, and each page's key range.

    Ids are integers and vectors are integer arrays; see ``quantize``. Rows with a null id, vector
    or vector component are ignored, both when indexing and when querying. Shorter vectors are
    zero-padded.
    """

    pivots: np.ndarray
    rows: SizedTable
    directory: SizedTable

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_column: str,
        vector: ColumnOrName,
        *,
        n_pivots: int = 64,
        sample_rows: int = 4096,
        page_rows: int = 16_384,
    ) -> Self:
        """Index all valid rows.

        Pivots are k-means centroids of up to ``sample_rows`` sampled rows and affect only speed.
        """
        valid_vectors = _select_valid_vectors(vectors, id_column, vector)
        with_draw = valid_vectors.withColumn("draw", uniform_draw(0, "id", "vector"))
        sample = sample_by_lowest_draw(with_draw, sample_rows).toArrow()
        pivots = _choose_pivots(as_matrix(sample["vector"]).astype(float), n_pivots)
        distance = F.array_min("distances")
        pivot = (F.array_position("distances", distance) - 1).cast("int")
        with_nearest_pivot = _add_pivot_distances(valid_vectors, pivots).withColumns(
            {"pivot": pivot, "distance": distance}
        )
        keyed = materialize(with_nearest_pivot.drop("distances"), "keys")

        # Use the source partition id as a tiebreaker so identical rows can be split across pages.
        n_pages = max(math.ceil(keyed.count() / page_rows), 1)
        partitioned = keyed.withColumn(
            "page", F.spark_partition_id()
        ).repartitionByRange(n_pages, "pivot", "distance", "id", "page")
        rows = store(partitioned.withColumn("page", F.spark_partition_id()), "pages")
        directory = rows.df.groupBy("page", "pivot").agg(
            F.min("distance").alias("near"),
            F.max("distance").alias("far"),
            F.max("norm").alias("longest"),
        )
        return cls(pivots, rows, store(directory, "directory"))

    def search(
        self,
        queries: DataFrame,
        id_column: str,
        vector: ColumnOrName,
        k: int,
        *,
        block_queries: int = 4096,
    ) -> DataFrame:
        """Return up to ``k`` highest-scoring candidates for each query.

        The columns are ``query_id``, ``rank`` (1-based), ``id`` and ``score``. Ties go to the
        smaller id. Rows with the query's own id are excluded. Duplicate candidates are retained,
        while queries are deduplicated. The number of queries is unbounded: each task searches one
        page for about ``block_queries`` of them.

        Vectors may have any norm. An error is raised only if a returned score overflows 64 bits.
        """
        if k < 1:
            raise ValueError(f"At least one neighbour must be asked for, got {k}.")
        distinct_queries = _select_valid_vectors(queries, id_column, vector).distinct()
        with_distances = _add_pivot_distances(distinct_queries, self.pivots)
        with_query_key = with_distances.withColumn(
            "query", F.monotonically_increasing_id()
        )
        query_df = materialize(with_query_key, "queries")

        pivot_distances = F.posexplode("distances").alias("pivot", "distance")
        query_pages = pair_join(
            query_df.select("query", "norm", pivot_distances), self.directory, "pivot"
        )
        bound_inputs = map(F.col, ("norm", "distance", "near", "far", "longest"))
        upper_bound = score_upper_bound(*bound_inputs, F.greatest, F.least)
        home_page = F.min_by("page", F.struct("distance", -upper_bound, "page")).alias(
            "page"
        )
        home_pages = materialize(query_pages.groupBy("query").agg(home_page), "homes")
        home_visits = home_pages.withColumn("floor", F.lit(NO_SCORE))
        home_hits = materialize(
            self._visit(home_visits, query_df, k, block_queries), "nearby"
        )

        kth_scores = home_hits.groupBy("query").agg(
            F.when(F.count("*") == k, F.min("score")).alias("floor")
        )
        lower_bounds = home_pages.withColumnRenamed("page", "home").join(
            kth_scores, "query", "left"
        )
        lower_bound = F.coalesce("floor", F.lit(NO_SCORE)).alias("floor")
        with_bounds = query_df.join(lower_bounds, "query").select(
            "query", "norm", "home", lower_bound, pivot_distances
        )
        candidate_pages = pair_join(with_bounds, self.directory, "pivot").filter(
            upper_bound >= F.col("floor")
        )
        visits = (
            candidate_pages.filter("page <> home")
            .select("query", "page", "floor")
            .distinct()
        )
        other_hits = self._visit(
            materialize(visits, "visits"), query_df, k, block_queries
        )

        top_hits = top_k(
            home_hits.union(other_hits), ["query"], [F.desc("score"), "id"], k, "rank"
        )
        message = F.format_string(
            "The score of %d and %d does not fit 64 bits.", "query_id", "id"
        )
        score = F.when(F.abs("score") < OVERFLOW, F.col("score")).otherwise(
            F.raise_error(message)
        )
        return top_hits.select("query_id", "rank", "id", score.alias("score"))

    def _visit(
        self, visits: DataFrame, query_df: DataFrame, k: int, block_queries: int
    ) -> DataFrame:
        """Search each ``page`` for its queries, replicating the page once per block of queries."""
        query_counts = visits.groupBy("page").agg(F.count("*").alias("n"))
        block_counts = store(
            query_counts.withColumn("n_blocks", F.ceil(F.col("n") / block_queries)),
            "blocks",
        )
        with_counts = lookup_join(
            visits, block_counts, ["page"], "inner", row_counts=block_counts.df
        )
        block_id = F.pmod(F.xxhash64("query"), "n_blocks")
        probes = with_counts.withColumn("block", block_id).join(query_df, "query")
        visited_rows = lookup_join(self.rows.df, block_counts, ["page"], "inner")
        pages = visited_rows.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        )
        pages, probes = (
            df.drop("n", "n_blocks").groupBy("page", "block") for df in (pages, probes)
        )

        def search_block(page: pa.Table, queries: pa.Table) -> pa.Table:
            return search_page(page, queries, k) if len(queries) else pa.table({})

        schema = "query long, query_id long, id long, score long"
        return pages.cogroup(probes).applyInArrow(search_block, schema)


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector: ColumnOrName
) -> DataFrame:
    rows = df.select(
        named(id_column).cast("bigint").alias("id"), named(vector).alias("vector")
    )
    if not isinstance(rows.schema["vector"].dataType.elementType, IntegralType):
        raise TypeError("Vectors must hold integers; quantize them first.")
    valid_rows = rows.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda value: value.isNotNull())
    )
    return valid_rows.withColumn("vector", F.col("vector").cast("array<bigint>"))


def _compute_pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_norm_sums = np.vecdot(vectors, vectors)[:, None] + np.vecdot(pivots, pivots)
    return np.sqrt(
        np.maximum(squared_norm_sums - 2 * inner_products(vectors, pivots), 0)
    )


def _choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    if not len(sample):
        return np.zeros((1, 1))
    pivots = sample[:n_pivots]
    for _ in range(_LLOYD_STEPS):
        nearest = _compute_pivot_distances(sample, pivots).argmin(1)
        pivots = np.array(
            [sample[nearest == cluster].mean(0) for cluster in np.unique(nearest)]
        )
    return pivots


def _add_pivot_distances(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's ``norm`` and its ``distances`` from all pivots."""

    def append_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = as_matrix(batch["vector"]).astype(float)
            norms = np.linalg.norm(vectors, axis=1)
            offsets = np.arange(len(batch) + 1) * len(pivots)
            distances = pa.ListArray.from_arrays(
                offsets, _compute_pivot_distances(vectors, pivots).ravel()
            )
            yield batch.append_column("norm", norms).append_column(
                "distances", distances
            )

    return df.mapInArrow(
        append_distances,
        "id long, vector array<long>, norm double, distances array<double>",
    )
