"""Equi-joins that broadcast only tables of known size and otherwise salt their hot keys.

Hot keys are detected by sampling. The sample only affects partitioning: every row is joined
whether or not its key was sampled.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.plans.partitions import shuffle_partitions
from featureloom.plans.storage import SizedTable, store
from featureloom.settings import BROADCAST_BYTES, PAIRS_PER_TASK, ROWS_PER_TASK

# Column holding the ID of the task that joins a row.
TASK = "_task"

# Only this many of the hottest keys are salted. Any other key is safe to join unsalted because it
# accounts for less than 1 / _MAX_SPLIT_KEYS of the total load.
_MAX_SPLIT_KEYS = 10_000

# Expected number of sampled rows from the smallest group that needs to be detected.
_SAMPLED_ROWS_PER_GROUP = 50


def lookup_join(
    df: DataFrame,
    table: SizedTable,
    on: Sequence[str],
    how: str = "left",
    *,
    row_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` that has at most one row per join key.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. A small table is broadcast; a large one
    falls back to ``salted_join``.
    """
    if table.fits_broadcast:
        return df.join(F.broadcast(table.df), list(on), how)
    return salted_join(df, table, on, how, row_counts=row_counts)


def salted_join(
    df: DataFrame,
    table: SizedTable,
    on: Sequence[str],
    how: str = "left",
    *,
    row_counts: DataFrame | None = None,
) -> DataFrame:
    """Perform a ``lookup_join`` as a shuffle join, regardless of the size of ``table``.

    Rows with a hot key are salted across tasks, and the matching lookup row is replicated to each.
    Detecting hot keys takes a pass over ``df``, unless ``row_counts`` supplies an approximate row
    count ``n`` per key.
    """
    on, spark = list(on), df.sparkSession
    max_rows = ROWS_PER_TASK.of(spark)
    key_hash = _key_hash(table, on)
    if row_counts is None:
        row_counts = estimate_counts(df, on, max_rows)
    hot_keys = (
        row_counts.filter(F.col("n") > max_rows)
        .orderBy(F.desc("n"))
        .limit(_MAX_SPLIT_KEYS)
    )
    hot_key_counts = dict(hot_keys.select(key_hash, "n").collect())
    if not hot_key_counts:
        return df.join(table.df.hint(_choose_join_strategy(table)), on, how)

    # Salt by input partition ID: unlike a row hash it can separate identical rows, and unlike a
    # random number it is stable across task retries.
    n_salts = _n_pieces(spark, hot_key_counts, max_rows)
    salt = _pick_salt(n_salts, F.spark_partition_id())
    salted = df.withColumn("_key", key_hash).withColumn("_salt", salt)
    replicated = table.df.withColumn("_key", key_hash).withColumn(
        "_salt", _explode_salts(n_salts)
    )
    lookup = replicated.drop("_key").hint(_choose_join_strategy(table))
    return salted.drop("_key").join(lookup, [*on, "_salt"], how).drop("_salt")


def task_id_for(spark: SparkSession, *columns: Column | str) -> Column:
    """Hash ``columns`` to a ``TASK`` ID for ``local_lookups``, co-locating equal values."""
    return _pick_salt(F.lit(shuffle_partitions(spark)), F.hash(*columns))


def local_lookups(
    df: DataFrame,
    tables: Mapping[str, SizedTable],
    expand: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Inner join ``expand(df)`` to each of ``tables``, a mapping of join key to lookup table.

    Rows are shuffled once, by ``TASK``, and expanded within their partition. Each task then fetches
    every lookup row it needs only once, which avoids hot keys. This works best when rows with the
    same keys share a task.
    """
    n_tasks = shuffle_partitions(df.sparkSession)
    joined = expanded = expand(df.repartitionById(n_tasks, TASK))
    for on, table in tables.items():
        lookup = (
            expanded.select(on, TASK)
            .distinct()
            .join(table.df.hint(_choose_join_strategy(table)), on)
        )
        joined = joined.join(
            lookup.repartitionById(n_tasks, TASK).hint("merge"), [on, TASK]
        )
    return joined


def pair_join(left: DataFrame, right: SizedTable, on: str) -> DataFrame:
    """Perform a many-to-many inner join.

    If either side is small it is broadcast; otherwise this uses ``tiled_join``. That samples both
    sides before joining, so ``left`` is materialized and ``right`` should be cheap to rescan.
    """
    if right.fits_broadcast:
        return left.join(F.broadcast(right.df), on)
    stored_left = store(left, "join-keys")
    if stored_left.fits_broadcast:
        return right.df.join(F.broadcast(stored_left.df), on)
    return tiled_join(stored_left.df, right, on)


def tiled_join(left: DataFrame, right: SizedTable, on: str) -> DataFrame:
    """Inner join, splitting each hot key's cross product into a grid of tiles for separate tasks.

    Every pair belongs to exactly one tile. Rows are assigned to tiles by content hash, so rows with
    the same key should be distinct, for example by including an ID column.
    """
    spark = left.sparkSession
    key_hash = _key_hash(right, [on])
    hot_keys = (
        _find_skewed_keys(left, right.df, on)
        .select(key_hash.alias("key"), "n_left", "n_right")
        .collect()
    )
    if not hot_keys:
        return left.join(right.df.hint(_choose_join_strategy(right)), on)

    tile_size = math.isqrt(PAIRS_PER_TASK.of(spark))
    n_tiles = {
        "_left_tile": _n_pieces(
            spark, {row.key: row.n_left for row in hot_keys}, tile_size
        ),
        "_right_tile": _n_pieces(
            spark, {row.key: row.n_right for row in hot_keys}, tile_size
        ),
    }

    def assign_tiles(df: DataFrame, salted_col: str, replicated_col: str) -> DataFrame:
        # Tiles are small in bytes but yield many pairs, so Spark must not coalesce the partitions.
        return (
            df.withColumn("_key", key_hash)
            .withColumn(
                salted_col, _pick_salt(n_tiles[salted_col], F.xxhash64(*df.columns))
            )
            .withColumn(replicated_col, _explode_salts(n_tiles[replicated_col]))
            .drop("_key")
            .repartition(shuffle_partitions(spark), on, *n_tiles)
        )

    left_tiles = assign_tiles(left, "_left_tile", "_right_tile")
    right_tiles = assign_tiles(right.df, "_right_tile", "_left_tile").hint("merge")
    return left_tiles.join(right_tiles, [on, *n_tiles]).drop(*n_tiles)


def zoned_join(
    probe_df: DataFrame,
    expand: Callable[[DataFrame], DataFrame],
    table: SizedTable,
    on: str,
) -> DataFrame:
    """Inner join ``expand(probe_df)`` to ``table`` without shuffling the expanded rows.

    Both inputs have a bigint ``zone`` column, and a probe row must expand only to keys in its zone.
    A zone's table rows must fit in one task. If a zone has many probe rows and they outnumber its
    table rows, they are salted across several tasks and the table rows are replicated to each.
    """
    spark = probe_df.sparkSession
    n_tasks = max(shuffle_partitions(spark), table.n_rows // ROWS_PER_TASK.default)
    max_probes = math.isqrt(PAIRS_PER_TASK.of(spark))
    table_counts = estimate_counts(table.df, ["zone"], max_probes).withColumnRenamed(
        "n", "n_held"
    )
    counts = estimate_counts(probe_df, ["zone"], max_probes).join(
        table_counts, "zone", "left"
    )
    load = (F.col("n") / F.greatest("n_held", F.lit(max_probes))).alias("load")
    hot_zones = counts.select("zone", load).filter("load > 1").orderBy(F.desc("load"))
    hot_zone_loads = dict(hot_zones.limit(_MAX_SPLIT_KEYS).collect())
    n_salts = _n_pieces(spark, hot_zone_loads, 1) if hot_zone_loads else F.lit(1)

    def partition_by_zone(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            df.withColumn("_key", F.col("zone")).withColumn("_salt", salt).drop("_key")
        )
        with_task_id = salted.withColumn(
            TASK, _pick_salt(F.lit(n_tasks), F.hash("zone", "_salt"))
        )
        return with_task_id.repartitionById(n_tasks, TASK)

    left = expand(
        partition_by_zone(probe_df, _pick_salt(n_salts, F.xxhash64(*probe_df.columns)))
    )
    right = (
        partition_by_zone(table.df, _explode_salts(n_salts))
        .drop("zone")
        .hint("shuffle_hash")
    )
    return left.join(right, [on, "_salt", TASK]).drop("_salt", TASK)


def estimate_counts(
    df: DataFrame, by: Sequence[str], min_group_size: int, *aggs: Column
) -> DataFrame:
    """Estimate the row count ``n`` of each group from a sample.

    Groups much smaller than ``min_group_size`` may be missing from the result.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_GROUP / min_group_size)
    return (
        df.sample(fraction, seed=0)
        .groupBy(*by)
        .agg((F.count("*") / fraction).alias("n"), *aggs)
    )


def _find_skewed_keys(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Return keys with too many rows or pairs for one task, with ``n_left`` and ``n_right``."""
    spark = left.sparkSession
    max_rows = ROWS_PER_TASK.of(spark)
    max_pairs = PAIRS_PER_TASK.of(spark)
    keys = left.select(on, F.lit(True).alias("is_left")).union(
        right.select(on, F.lit(False))
    )
    n_left, n_right = (
        F.expr(f"sum(IF(is_left = {side}, n, 0)) + 1") for side in (True, False)
    )
    return (
        estimate_counts(keys, [on, "is_left"], min(math.isqrt(max_pairs), max_rows))
        .groupBy(on)
        .agg(
            n_left.alias("n_left"),
            n_right.alias("n_right"),
            (n_left * n_right).alias("n_pairs"),
        )
        .filter(
            (F.col("n_pairs") > max_pairs)
            | (F.greatest("n_left", "n_right") > max_rows)
        )
        .orderBy(F.desc("n_pairs"))
        .limit(_MAX_SPLIT_KEYS)
    )


def _n_pieces(
    spark: SparkSession, row_counts: Mapping[int, float], rows_per_salt: int
) -> Column:
    """Build an expression for the number of salts per ``_key``, defaulting to 1 for unlisted keys.

    Salt counts are powers of two, so a few set lookups suffice regardless of the number of keys.
    """
    keys_by_n_salts = defaultdict(list)
    for key, n_rows in row_counts.items():
        n_salts = min(math.ceil(n_rows / rows_per_salt), 4 * shuffle_partitions(spark))
        keys_by_n_salts[1 << (n_salts - 1).bit_length()].append(f"{key}L")
    cases = (
        f"WHEN _key IN ({', '.join(keys)}) THEN {n}"
        for n, keys in keys_by_n_salts.items()
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")


def _pick_salt(n_salts: Column, salt_source: Column) -> Column:
    # If the salt were nullable, the join would add a not-null filter that recomputes the key.
    return F.coalesce(F.pmod(salt_source, n_salts).cast("int"), F.lit(0))


def _explode_salts(n_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_salts - 1))


def _choose_join_strategy(table: SizedTable) -> str:
    """Choose shuffle hash join if an average partition fits the broadcast limit, else sort-merge."""
    spark = table.df.sparkSession
    partition_fits = table.n_bytes / shuffle_partitions(spark) <= BROADCAST_BYTES.of(
        spark
    )
    return "shuffle_hash" if partition_fits else "merge"


def _key_hash(table: SizedTable, on: Sequence[str]) -> Column:
    """Hash the join key, casting to ``table``'s column types so that both sides hash equally."""
    return F.xxhash64(
        *(F.col(name).cast(table.df.schema[name].dataType) for name in on)
    )
