"""Exact similarity joins and nearest-neighbor search by Jaccard distance.

A set is the distinct non-null elements of an array, or the non-zero indices of a vector. Null and
empty sets never match. Candidate pairs are generated by an equi-join on the keys from ``set_keys``
and then verified against the full sets.
"""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureloom.functions.sets import as_set, jaccard_distance
from featureloom.functions.vectors import nonzero_slots
from featureloom.operators.features.vectors import is_vector
from featureloom.operators.similarity.candidates import find_candidates, keep_close
from featureloom.operators.similarity.copies import collapse_duplicates
from featureloom.operators.similarity.set_keys import (
    extract_frequent_cores,
    encode_sets,
    join_keys,
    partition_keys,
    rare_keys,
)
from featureloom.plans.joins import lookup_join
from featureloom.plans.ordering import global_top_k, top_k
from featureloom.plans.partitions import with_column_no_pushdown, spread
from featureloom.plans.storage import SizedTable, materialize, store

# Encoded sets with equal values in these columns are equidistant from any set in the other table.
_CONTENT_COLUMNS = ("size", "members")

# Exclusive upper bounds on the number of differing members, one per expanding search round.
_DIFFERENCE_THRESHOLDS = (1, 3, 5, 9, 17)


def members_of(df: DataFrame, column: str) -> Column:
    """Convert an array or vector column of ``df`` to a set."""
    return nonzero_slots(df[column]) if is_vector(df, column) else as_set(df[column])


def jaccard_join(
    a: DataFrame, b: DataFrame, key: str, column: str, max_distance: float
) -> DataFrame:
    """Return all pairs of sets from ``a`` and ``b`` strictly closer than ``max_distance``."""
    check_max_distance(max_distance)
    sets = encode_sets(_sets(a, key, column), _sets(b, key, column))
    distinct_a, duplicates_a = collapse_duplicates(
        sets.df.filter("in_a"), _CONTENT_COLUMNS
    )
    distinct_b, duplicates_b = collapse_duplicates(
        sets.df.filter("NOT in_a"), _CONTENT_COLUMNS
    )
    pairs = _find_close_pairs(
        sets.narrowed(distinct_a), sets.narrowed(distinct_b), max_distance
    )
    return duplicates_b.expand(duplicates_a.expand(pairs, "id_a"), "id_b")


def nearest_sets(
    a: DataFrame, b: DataFrame, key: str, column: str, k: int, max_distance: float
) -> DataFrame:
    """For each set in ``b``, find the ``k`` nearest in ``a`` strictly closer than ``max_distance``.

    Avoids all-pairs comparison within large clusters of near-duplicates. Among indexed sets that
    are equivalent with respect to ``b``, only the ``k`` lowest IDs can be returned. The members
    common to a cluster are frequent, and neighbors that share only frequent members are computed
    once per distinct core (a set's frequent members).
    """
    check_max_distance(max_distance)
    sets = encode_sets(_sets(a, key, column), _sets(b, key, column))
    indexed = _limit_duplicates(sets.df.filter("in_a"), k)
    queries = sets.df.filter("NOT in_a")
    keys = rare_keys(indexed.df, max_distance), rare_keys(spread(queries), max_distance)
    candidates = find_candidates(*keys, max_distance)

    cores = extract_frequent_cores(sets.df, max_distance)
    if not cores.isEmpty():
        candidates = candidates.unionByName(_nearest_by_core(cores, k, max_distance))
    pairs = keep_close(candidates, indexed, sets.narrowed(queries), max_distance)
    return _top_k_neighbors(pairs, k)


def nearest_to_set(
    df: DataFrame, key: str, column: str, target: Collection, k: int
) -> DataFrame:
    """Return ``distance``, ``key`` and ``neighbor_rank`` for the ``k`` rows nearest to ``target``.

    Only sets that overlap ``target`` are considered. The result is exact and takes a single scan,
    with no hashing or shuffle.
    """
    target_set = F.lit(sorted(set(target)))
    sets = with_column_no_pushdown(df, "_set", members_of(df, column)).filter(
        F.arrays_overlap("_set", target_set)
    )
    n_shared = F.array_size(F.array_intersect("_set", target_set))
    distance = jaccard_distance(
        n_shared, F.array_size("_set"), F.array_size(target_set)
    )
    return global_top_k(
        sets.select(distance.alias("distance"), key), k, "neighbor_rank"
    )


def check_max_distance(max_distance: float) -> None:
    """Raise ``ValueError`` if the threshold would match nothing or would match disjoint sets."""
    if not 0 < max_distance <= 1:
        raise ValueError(
            f"max_distance must lie above 0 and at most at 1, got {max_distance}."
        )


def _sets(df: DataFrame, key: str, column: str) -> DataFrame:
    return df.select(F.col(key).alias("id"), members_of(df, column).alias("members"))


def _find_close_pairs(a: SizedTable, b: SizedTable, max_distance: float) -> DataFrame:
    keys = join_keys(a.df, max_distance), join_keys(spread(b.df), max_distance)
    return keep_close(find_candidates(*keys, max_distance), a, b, max_distance)


def _limit_duplicates(sets: DataFrame, k: int) -> SizedTable:
    return store(
        top_k(sets, _CONTENT_COLUMNS, ["id"], k, "_copy").drop("_copy"), "sets"
    )


def _top_k_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    return top_k(pairs, ["id_b"], ["distance", "id_a"], k, "neighbor_rank")


def _nearest_by_core(cores: DataFrame, k: int, max_distance: float) -> DataFrame:
    """Find the ``k`` nearest ``id_a`` per ``id_b``, counting only frequent members as overlap.

    Additional shared members can only reduce the distance, so these neighbors outrank every other
    indexed set that shares no rare member with the query.
    """
    queries = cores.filter("NOT in_a")
    distinct_queries = _limit_duplicates(queries, 1)
    nearest = _nearest_by_expanding_search(
        _limit_duplicates(cores.filter("in_a"), k), distinct_queries, k, max_distance
    )
    by_query = nearest.groupBy(F.col("id_b").alias("id"))
    neighbors = by_query.agg(F.collect_list("id_a").alias("found")).join(
        distinct_queries.df.hint("merge"), "id"
    )
    by_core = store(neighbors.select(*_CONTENT_COLUMNS, "found"), "nearest-by-core")
    matched = lookup_join(queries, by_core, _CONTENT_COLUMNS, "inner")
    return matched.select(F.explode("found").alias("id_a"), F.col("id").alias("id_b"))


def _nearest_by_expanding_search(
    indexed: SizedTable, queries: SizedTable, k: int, max_distance: float
) -> DataFrame:
    """Find the ``k`` nearest ``id_a`` per ``id_b`` by iteratively increasing the search radius.

    Each round finds every set within its radius, so queries with ``k`` neighbors skip later rounds.
    Queries in denser clusters finish in earlier rounds, whose join keys are far more selective.
    """
    results = []
    for n_parts in _DIFFERENCE_THRESHOLDS:
        probes = partition_keys(spread(queries.df), n_parts).filter(
            F.col("n_keys") == n_parts
        )
        if probes.isEmpty():
            break
        # The closest possible set with n_parts differences is a superset with n_parts more members.
        distance_bound = jaccard_distance(
            "n_members_b", F.col("n_members_b") + n_parts, "size_b"
        )
        radius = F.least(distance_bound, F.lit(max_distance))
        candidates = find_candidates(
            partition_keys(indexed.df, n_parts), probes, radius
        )
        neighbors = _top_k_neighbors(
            keep_close(candidates, indexed, queries, radius, ["n_members"]), k
        )
        n_found = F.count("*").over(Window.partitionBy("id_b"))
        complete = neighbors.withColumn("n_found", n_found).filter(
            F.col("n_found") == k
        )
        results.append(materialize(complete.select("id_a", "id_b"), "neighbours"))
        pending = queries.df.join(results[-1].selectExpr("id_b AS id"), "id", "anti")
        queries = queries.narrowed(materialize(pending, "searches"))
    remaining_pairs = _top_k_neighbors(
        _find_close_pairs(indexed, queries, max_distance), k
    ).select("id_a", "id_b")
    return reduce(DataFrame.union, results, remaining_pairs)
