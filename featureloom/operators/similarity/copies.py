"""Deduplication of large groups of identical rows before a join, and expansion of the results."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.operators.storable import Storable
from featureloom.plans.joins import estimate_counts, lookup_join, tiled_join
from featureloom.plans.storage import SizedTable, gather, materialize, store
from featureloom.settings import COPIES_PER_GROUP


@dataclass(frozen=True)
class DuplicateGroups(Storable):
    """A mapping from representative rows to the duplicates removed by ``collapse_duplicates``.

    ``leaders`` lists the representative ids (``leader``) and ``followers`` maps them to the removed
    ids (``follower``). Both are None if no rows were removed.
    """

    leaders: SizedTable | None = None
    followers: SizedTable | None = None

    def expand(self, pairs: DataFrame, id_column: str) -> DataFrame:
        """Replicate the pairs of each representative in ``id_column`` for all of its duplicates."""
        if self.followers is None:
            return pairs
        base_pairs = materialize(pairs, "pairs")
        keyed_pairs = base_pairs.withColumnRenamed(id_column, "leader")
        leader_pairs = lookup_join(keyed_pairs, self.leaders, ["leader"], "semi")
        expanded_pairs = tiled_join(leader_pairs, self.followers, "leader").drop(
            "leader"
        )
        return base_pairs.unionByName(
            expanded_pairs.withColumnRenamed("follower", id_column)
        )


def collapse_duplicates(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DuplicateGroups]:
    """Deduplicate large groups of rows that are equal in ``columns``, keeping one row per group.

    ``df`` must have a unique ``id``. Large groups are detected by sampling and matched on a 128-bit
    fingerprint, so a table without any costs one scan and is returned unchanged.
    """
    hash_columns = {
        f"_fingerprint_{seed}": F.xxhash64(F.lit(seed), *columns) for seed in (0, 1)
    }
    hashed_df = df.withColumns(hash_columns)
    threshold = COPIES_PER_GROUP.of(df.sparkSession)
    sizes = estimate_counts(
        hashed_df, list(hash_columns), threshold, F.min("id").alias("leader")
    )
    groups = gather(sizes.filter(F.col("n") > threshold), "copy-groups")
    if groups.n_rows == 0:
        return df, DuplicateGroups()

    lookup = groups.narrowed(groups.df.drop("n"))
    joined_df = lookup_join(hashed_df, lookup, list(hash_columns), row_counts=groups.df)
    is_representative = F.isnull("leader") | (F.col("leader") == F.col("id"))
    duplicates = joined_df.filter(~is_representative).select(
        "leader", F.col("id").alias("follower")
    )
    deduped_df = materialize(
        joined_df.filter(is_representative).select(*df.columns), "leaders"
    )
    return deduped_df, DuplicateGroups(
        groups.narrowed(groups.df.select("leader")), store(duplicates, "followers")
    )
