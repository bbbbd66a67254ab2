"""MinHash signatures (Broder, 1997) for approximate similarity joins and neighbor search."""

import math
from collections.abc import Collection
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.arrays import posexplode_once, let
from featureloom.operators.similarity import candidates
from featureloom.operators.similarity.copies import collapse_duplicates
from featureloom.operators.similarity.jaccard import (
    check_max_distance,
    jaccard_join,
    members_of,
    nearest_sets,
    nearest_to_set,
)
from featureloom.operators.split import DEFAULT_SEED
from featureloom.plans.joins import lookup_join
from featureloom.plans.ordering import top_k
from featureloom.plans.partitions import with_column_no_pushdown, spread
from featureloom.plans.storage import SizedTable, gather, materialize, store

SIGNATURE = "signature"
_METADATA_KEY = "min_hash"

# Hash of a set member, salted per hash table.
_HASH_SQL = "xxhash64(salt, member)"


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH: each hash table randomly permutes the members and keeps each set's minimum.

    Two sets collide in a hash table with probability equal to their Jaccard similarity.
    """

    n_tables: int
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.n_tables < 1:
            raise ValueError(
                f"There must be at least one hash table, got {self.n_tables}."
            )

    @classmethod
    def of_table(cls, df: DataFrame) -> "MinHash | None":
        """Restore the MinHash from column metadata, if present. Parquet preserves this metadata."""
        if (
            SIGNATURE not in df.columns
            or _METADATA_KEY not in df.schema[SIGNATURE].metadata
        ):
            return None
        return cls(**df.schema[SIGNATURE].metadata[_METADATA_KEY])

    def transform(self, df: DataFrame, column: str) -> DataFrame:
        """Add a ``signature`` column with each set's minimum member hash per hash table.

        Null and empty sets have no signature and are dropped. A DataFrame already hashed with the
        same parameters is returned unchanged.
        """
        if self.of_table(df) == self:
            return df
        return (
            with_column_no_pushdown(df, "_set", members_of(df, column))
            .filter(F.array_size("_set") > 0)
            .withColumn(SIGNATURE, self._signature())
            .withMetadata(SIGNATURE, {_METADATA_KEY: asdict(self)})
            .drop("_set")
        )

    def describe(self, df: DataFrame, key: str, column: str) -> DataFrame:
        """Return the ``min_hash`` and its ``min_member`` for each ``key`` and ``hash_table``."""
        hashed = self.transform(df, column)
        exploded = hashed.select(
            key,
            members_of(hashed, column).alias("members"),
            posexplode_once(SIGNATURE).alias("hash_table", "min_hash"),
        ).withColumn("salt", F.expr(f"{self._salts()}[hash_table]"))
        min_member = F.expr(
            f"array_min(filter(members, member -> {_HASH_SQL} = min_hash))"
        )
        return exploded.select(
            key, "hash_table", "min_hash", min_member.alias("min_member")
        )

    def recall(self, distance: float, band_size: int = 1) -> float:
        """Return the probability that ``join`` finds a pair at the given distance."""
        return 1 - (1 - (1 - distance) ** band_size) ** (self.n_tables // band_size)

    def join(
        self,
        a: DataFrame,
        b: DataFrame,
        key: str,
        column: str,
        max_distance: float,
        band_size: int = 1,
        max_partners: int = 1_000,
    ) -> DataFrame:
        """Return pairs strictly closer than ``max_distance`` that collide in at least one LSH band.

        False negatives are possible (see ``recall``), but false positives are not. Unlike the exact
        ``jaccard_join``, this needs no member statistics, so signatures can be precomputed. Larger
        bands compare fewer distant sets but need more hash tables for the same recall.

        Frequent members cause band collisions between unrelated sets. Hot buckets, whose mean join
        fan-out exceeds ``max_partners``, fall back to the exact join instead of generating all
        pairs. The result is the same either way.
        """
        check_max_distance(max_distance)
        if not 1 <= band_size <= self.n_tables:
            raise ValueError(
                f"band_size must lie between 1 and {self.n_tables}, got {band_size}."
            )
        banded = [self._banded(side, key, column, band_size) for side in (a, b)]
        distinct_dfs, (duplicates_a, duplicates_b) = zip(
            *(collapse_duplicates(side.df, ["members"]) for side in banded)
        )
        sets = [
            side.narrowed(distinct_df)
            for side, distinct_df in zip(banded, distinct_dfs)
        ]
        regular_dfs, hot_dfs = _split_hot_buckets(*sets, max_partners)

        candidate_pairs = candidates.find_candidates(*regular_dfs, max_distance)
        if hot_dfs:
            hot_sets = (
                materialize(df.select("id", "members").distinct(), "sets")
                for df in hot_dfs
            )
            candidate_pairs = candidate_pairs.union(
                jaccard_join(*hot_sets, "id", "members", max_distance).select(
                    *candidate_pairs.columns
                )
            )
        verified = candidates.keep_close(
            candidate_pairs, *sets, max_distance, ["bands"]
        )
        pairs = verified.filter(F.arrays_overlap("bands_a", "bands_b")).drop(
            "bands_a", "bands_b"
        )
        return duplicates_b.expand(duplicates_a.expand(pairs, "id_a"), "id_b")

    def nearest(
        self,
        a: DataFrame,
        b: DataFrame,
        key: str,
        column: str,
        k: int,
        exact_below: float = 0.6,
        max_partners: int = 1_000,
    ) -> DataFrame:
        """For each set in ``b``, find the ``k`` nearest sets in ``a`` that share a hash with it.

        Returns ``id_a``, ``id_b``, the exact ``distance``, ``shared_hashes`` and ``neighbor_rank``.
        Queries with too few candidates closer than ``exact_below`` are padded up to ``k`` with more
        distant candidates, if available. These are not always the nearest, because ranking all sets
        that share one frequent member would be quadratic. Existing signatures are reused.
        """
        check_max_distance(exact_below)
        sets = [self._banded(side, key, column, band_size=1) for side in (a, b)]
        regular_dfs, hot_dfs = _split_hot_buckets(*sets, max_partners)
        candidate_pairs = candidates.find_candidates(*regular_dfs, exact_below)
        if hot_dfs:
            # Salt each member with the bucket key so that sets only match within the same bucket.
            salted_members = F.transform(
                "members", lambda member: F.xxhash64("key", member)
            )
            salted_dfs = (
                df.select(F.struct("id", "key"), salted_members) for df in hot_dfs
            )
            hot_sets = (
                materialize(df.toDF("id", "members"), "sets") for df in salted_dfs
            )
            hot_neighbors = nearest_sets(*hot_sets, "id", "members", k, exact_below)
            candidate_pairs = candidate_pairs.union(
                hot_neighbors.select("id_a.id", "id_b.id")
            )
        verified = candidates.keep_close(candidate_pairs, *sets, exact_below, ["bands"])
        neighbors = materialize(
            _top_k_neighbors(_select_pair_scores(verified), k), "neighbours"
        )

        # Distant candidates only matter for queries with fewer than k close neighbors.
        complete_ids = neighbors.filter(F.col("neighbor_rank") == k).selectExpr(
            "id_b AS id"
        )
        pending = store(sets[1].df.join(complete_ids, "id", "anti"), "searches")
        bucket_top_k = top_k(
            _explode_bands(sets[0].df, in_a=True), ["key"], ["id"], k, "_place"
        )
        fallback_ids = store(
            bucket_top_k.groupBy("key").agg(F.collect_list("id").alias("ids")), "firsts"
        )
        matched = lookup_join(
            _explode_bands(pending.df, in_a=False), fallback_ids, ["key"], "inner"
        )
        fallback_pairs = matched.select(
            F.explode("ids").alias("id_a"), F.col("id").alias("id_b")
        )
        scored = candidates.keep_close(
            fallback_pairs, sets[0], pending, math.inf, ["bands"]
        )
        fallback_neighbors = _select_pair_scores(
            scored.filter(F.col("distance") >= exact_below)
        )
        return _top_k_neighbors(
            neighbors.drop("neighbor_rank").union(fallback_neighbors), k
        )

    def nearest_to_set(
        self, df: DataFrame, key: str, column: str, target: Collection, k: int
    ) -> DataFrame:
        """Find the ``k`` nearest rows that share a hash with ``target``, in a single scan."""
        hashed = self.transform(df, column)
        set_type = hashed.select(members_of(hashed, column)).schema[0].dataType
        target_df = hashed.withColumn(
            "_set", F.lit(sorted(set(target) - {None})).cast(set_type)
        )
        (target_hashes,) = target_df.select(self._signature()).first() or ([],)
        hash_matches = F.zip_with(SIGNATURE, F.lit(target_hashes), lambda x, y: x == y)
        matched = hashed.filter(F.array_contains(hash_matches, True))
        return nearest_to_set(matched, key, column, set(target) - {None}, k)

    def _signature(self) -> Column:
        min_hash = f"array_min(transform(_set, member -> {_HASH_SQL}))"
        return F.expr(f"transform({self._salts()}, salt -> {min_hash})")

    def _salts(self) -> str:
        salts = (f"xxhash64({self.seed}L, {table})" for table in range(self.n_tables))
        return f"array({', '.join(salts)})"

    def _banded(
        self, df: DataFrame, key: str, column: str, band_size: int
    ) -> SizedTable:
        starts = f"sequence(1, {self.n_tables - band_size + 1}, {band_size})"
        bands = f"transform({starts}, start -> xxhash64(start, slice(hashes, start, {band_size})))"
        hashed = self.transform(df, column)
        sets = hashed.select(
            F.col(key).alias("id"),
            F.sort_array(members_of(hashed, column)).alias("members"),
            F.expr(let("hashes", SIGNATURE, bands)).alias("bands"),
        ).withColumn("size", F.array_size("members"))
        return store(candidates.summarize_sets(sets), "signed-sets")


def _select_pair_scores(pairs: DataFrame) -> DataFrame:
    n_shared = F.array_size(F.array_intersect("bands_a", "bands_b")).alias(
        "shared_hashes"
    )
    return pairs.select("id_a", "id_b", "distance", n_shared)


def _top_k_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    return top_k(pairs, ["id_b"], ["distance", "id_a"], k, "neighbor_rank")


def _explode_bands(sets: DataFrame, in_a: bool) -> DataFrame:
    """Explode each set into one row per band, with the band hash as the join key."""
    return sets.selectExpr("*", "posexplode(bands) AS (place, key)").selectExpr(
        f"{in_a} AS in_a",
        "members",
        "key",
        "size AS n_left",
        "get(bands, place - 1) AS previous",
        *candidates.SUMMARY_COLUMNS,
    )


def _split_hot_buckets(
    a: SizedTable, b: SizedTable, max_partners: int
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split both tables' band rows into regular buckets and hot buckets (an empty list if none)."""
    sides = _explode_bands(a.df, in_a=True), _explode_bands(spread(b.df), in_a=False)
    bucket_stats = (
        DataFrame.unionByName(*sides)
        .groupBy("key")
        .agg(
            F.count("*").alias("n"),
            candidates.mean_join_fanout("in_a").alias("partners"),
        )
    )
    hot_keys = gather(
        bucket_stats.filter(F.col("partners") > max_partners), "crowded-buckets"
    )

    def join_hot_keys(how: str) -> list[DataFrame]:
        return [
            lookup_join(side, hot_keys, ["key"], how, row_counts=hot_keys.df)
            for side in sides
        ]

    regular_dfs = [side.drop("in_a", "members") for side in join_hot_keys("anti")]
    return regular_dfs, join_hot_keys("semi") if hot_keys.n_rows else []
