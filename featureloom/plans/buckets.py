"""Bucketed tables that are written once and joined repeatedly without being shuffled."""

import math
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.plans.joins import estimate_counts, lookup_join
from featureloom.plans.partitions import shuffle_partitions
from featureloom.plans.storage import SizedTable, gather, scratch_path
from featureloom.settings import INLINE_ROWS, PAIRS_PER_TASK


@dataclass(frozen=True)
class Blocks:
    """Ascending IDs (``labels``) for a bigint ``block`` column, each hashing to its own partition.

    Tables partitioned or bucketed by the same blocks can be grouped together without a shuffle.
    """

    labels: tuple[int, ...]
    n_buckets: int

    @classmethod
    def at_least(cls, spark: SparkSession, n_blocks: int) -> "Blocks":
        """Create ``n_blocks`` blocks or one per core, whichever is greater."""
        n_buckets = max(n_blocks, spark.sparkContext.defaultParallelism)
        by_bucket = (
            spark.range(32 * n_buckets)
            .coalesce(1)
            .groupBy(F.pmod(F.hash("id"), n_buckets))
        )
        return cls(
            tuple(sorted(label for _, label in by_bucket.min("id").collect())),
            n_buckets,
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by ``block``."""
        return df.repartition(self.n_buckets, "block")

    def store(self, df: DataFrame, purpose: str) -> DataFrame:
        """Save block-partitioned rows as a bucketed external table in the scratch directory."""
        spark = df.sparkSession
        table_name = f"featureloom_{uuid4().hex}"
        writer = df.write.bucketBy(self.n_buckets, "block")
        writer.saveAsTable(table_name, "parquet", path=scratch_path(spark, purpose))
        # A union loses the bucketing if the columns are still qualified by their table names.
        return spark.table(table_name).toDF(*df.columns)


@dataclass(frozen=True)
class BucketedTable:
    """Rows bucketed and sorted by ``_slot``, a key hash that is salted for hot keys (``heavy``)."""

    rows: DataFrame
    heavy: SizedTable
    key: str

    @classmethod
    def lay_out(cls, df: DataFrame, key: str) -> "BucketedTable":
        """Save ``df`` as a bucketed external table in the scratch directory."""
        spark = df.sparkSession
        rows_per_salt = math.isqrt(PAIRS_PER_TASK.of(spark))
        salt_counts = estimate_counts(df, [key], rows_per_salt).select(
            key, F.ceil(F.col("n") / rows_per_salt).alias("_n_pieces")
        )
        hot_keys = gather(salt_counts.filter("_n_pieces > 1"), "heavy-keys")
        salt = F.zeroifnull(F.pmod(F.xxhash64(*df.columns), "_n_pieces"))
        salted = lookup_join(df, hot_keys, [key]).withColumn(
            "_slot", F.xxhash64(key, salt)
        )

        table_name = f"featureloom_{uuid4().hex}"
        n_buckets = shuffle_partitions(spark)
        writer = salted.drop("_n_pieces").repartition(n_buckets, "_slot").write
        bucketed_writer = writer.bucketBy(n_buckets, "_slot").sortBy("_slot")
        bucketed_writer.saveAsTable(
            table_name, "parquet", path=scratch_path(spark, "buckets")
        )
        return cls(spark.table(table_name), hot_keys, key)

    def join(self, probe_df: DataFrame) -> DataFrame:
        """Inner join on the key, shuffling only ``probe_df``.

        A small set of probe keys is also pushed down as a filter to prune buckets and pages.
        """
        salts = F.sequence(F.lit(0), F.coalesce("_n_pieces", F.lit(1)) - 1)
        salted = (
            lookup_join(probe_df, self.heavy, [self.key])
            .withColumn("_piece", F.explode(salts))
            .withColumn("_slot", F.xxhash64(self.key, "_piece"))
            .withColumnRenamed(self.key, "_key")
        )
        limit = INLINE_ROWS.of(probe_df.sparkSession)
        bucketed = self.rows
        hashes = [
            f"{value}L"
            for (value,) in salted.select("_slot").distinct().take(limit + 1)
        ]
        if len(hashes) <= limit:
            bucketed = bucketed.filter(
                f"_slot IN ({', '.join(hashes)})" if hashes else "false"
            )
        joined = salted.join(bucketed.hint("merge"), "_slot")
        # An equality predicate would become a second join key, which the bucketing does not cover.
        keys_match = F.col("_key").between(F.col(self.key), F.col(self.key))
        return joined.filter(keys_match).drop("_slot", "_piece", "_n_pieces", "_key")
