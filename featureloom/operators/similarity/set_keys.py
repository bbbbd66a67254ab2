"""Join keys that similar sets are guaranteed to share and dissimilar sets rarely do.

Prefix filtering (Bayardo et al., 2007; Xiao et al., 2008): similar sets must share one of their
rarest members, so only those are used as join keys. A very frequent member, such as one in a fifth
of all sets, then generates no candidates.

This loses selectivity when even a set's rarest members are frequent, as all become once the tables
are large relative to the number of distinct members. Frequent members therefore only form keys in
pairs. To limit the number of pairs, members are hashed into m classes and paired within each class:
among any m + 1 shared members, two must be in the same class (Wang et al., 2016).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.functions.arrays import explode_once, transform_runs_sql, let
from featureloom.functions.sets import jaccard_distance
from featureloom.operators.similarity.candidates import (
    SUMMARY_COLUMNS,
    mean_join_fanout,
    summarize_sets,
)
from featureloom.plans.joins import (
    TASK,
    estimate_counts,
    local_lookups,
    lookup_join,
    task_id_for,
)
from featureloom.plans.partitions import with_column_no_pushdown
from featureloom.plans.storage import SizedTable, gather, store
from featureloom.settings import COPIES_PER_GROUP, PARTNERS_PER_MEMBER

# A member code has a unique ID in this many low bits and log2 of its join fan-out in the high bits.
_SERIAL_BITS = 56

# Class counts grow geometrically by this factor, far enough to cover any array size.
_CLASS_GROWTH = 4
_CLASS_COUNTS = tuple(_CLASS_GROWTH**n for n in range(15))

# Frequent members sort last, so a member is rare if the suffix starting at it is longer than the
# number of frequent members.
_IS_RARE = "n_left > n_crowded"


def encode_sets(a: DataFrame, b: DataFrame) -> SizedTable:
    """Union and encode two ``(id, members)`` tables for ``join_keys``; ``in_a`` marks the source.

    A member found in only one table cannot be in an intersection, so it counts towards the set's
    ``size`` and is then dropped. The rest are replaced with 64-bit codes that sort rarest first.
    """
    sets = a.withColumn("in_a", F.lit(True)).unionByName(
        b.withColumn("in_a", F.lit(False))
    )
    codes = store(_member_codes(_entries(sets)), "member-codes")
    if codes.fits_broadcast:
        with_codes = lookup_join(_entries(sets), codes, ["member"], "inner")
    else:
        # Keep each set within a single task and shuffle the member codes to that task.
        with_codes = local_lookups(
            _colocate_similar_sets(sets), {"member": codes}, _entries
        )
    sorted_codes = F.sort_array(F.collect_list("code")).alias("members")
    encoded = (
        with_codes.groupBy(*with_codes.drop("member", "code").columns)
        .agg(sorted_codes)
        .drop(TASK)
    )

    min_frequent_code = (
        PARTNERS_PER_MEMBER.of(a.sparkSession).bit_length() << _SERIAL_BITS
    )
    n_frequent = F.expr(
        f"array_size(filter(members, code -> code >= {min_frequent_code}))"
    )
    return store(summarize_sets(encoded).withColumn("n_crowded", n_frequent), "sets")


def join_keys(sets: DataFrame, max_distance: float) -> DataFrame:
    """Generate join keys such that encoded sets closer than ``max_distance`` share at least one."""
    sets = _with_min_overlap(sets, max_distance)
    # Very small sets can match on one shared member, so their frequent members are keys too.
    single_keys = _prefix_keys(sets, f"{_IS_RARE} OR min_shared = 1")
    return single_keys.unionByName(_member_pair_keys(sets))


def rare_keys(sets: DataFrame, max_distance: float) -> DataFrame:
    """Generate the subset of ``join_keys`` that matches similar sets sharing a rare member."""
    return _prefix_keys(_with_min_overlap(sets, max_distance), _IS_RARE)


def partition_keys(sets: DataFrame, n_parts: int) -> DataFrame:
    """Split each encoded set into ``n_parts`` parts; emit a key per part with two or more members.

    If a set has all ``n_parts`` keys, any set that differs from it in fewer than ``n_parts``
    members matches it exactly on at least one part (Arasu et al., 2006). ``n_keys`` is the set's
    key count.
    """
    part_members = f"filter(members, code -> pmod(code, {n_parts}) = part)"
    parts = f"transform(sequence(0, {n_parts - 1}), part -> {part_members})"
    keys = (
        f"transform(filter({parts}, own -> array_size(own) >= 2), own -> xxhash64(own))"
    )
    keyed = with_column_no_pushdown(sets, "keys", F.expr(keys))
    return keyed.selectExpr("*", "posexplode(keys) AS (place, key)").selectExpr(
        "key",
        "n_members AS n_left",
        "get(keys, place - 1) AS previous",
        "array_size(keys) AS n_keys",
        *SUMMARY_COLUMNS,
    )


def extract_frequent_cores(sets: DataFrame, max_distance: float) -> DataFrame:
    """Reduce encoded sets to their frequent members, dropping sets with too few to match."""
    core = "slice(members, n_members - n_crowded + 1, n_crowded) AS members"
    eligible = _with_min_overlap(sets, max_distance).filter("n_crowded >= min_shared")
    return summarize_sets(eligible.selectExpr("id", "in_a", "size", "n_crowded", core))


def _with_min_overlap(sets: DataFrame, max_distance: float) -> DataFrame:
    """Add ``min_shared``, the minimum overlap required for a distance below ``max_distance``."""
    estimate = F.floor(F.col("size") * (1 - max_distance)).cast("int")
    is_too_low = jaccard_distance(estimate, "size", estimate) >= max_distance
    return sets.withColumn("min_shared", estimate + is_too_low.cast("int"))


def _colocate_similar_sets(sets: DataFrame) -> DataFrame:
    """Assign ``TASK`` by minimum hash to colocate similar sets, or by ID for skewed hashes."""
    spark = sets.sparkSession
    min_hash = F.array_min(F.transform("members", lambda member: F.xxhash64(member)))
    hashed = sets.withColumn("least", F.zeroifnull(min_hash))
    limit = COPIES_PER_GROUP.of(spark)
    hash_counts = estimate_counts(hashed, ["least"], limit)
    hot_hashes = gather(hash_counts.filter(F.col("n") > limit), "common-hashes")
    task = F.when(F.isnull("n"), task_id_for(spark, "least")).otherwise(
        task_id_for(spark, "id")
    )
    with_counts = lookup_join(hashed, hot_hashes, ["least"], row_counts=hot_hashes.df)
    return with_counts.select(*sets.columns, task.alias(TASK))


def _entries(sets: DataFrame) -> DataFrame:
    """Explode each set into one row per ``member``, with the set's ``size``."""
    with_size = sets.withColumn("size", F.array_size("members"))
    return with_size.withColumn("member", explode_once("members")).drop("members")


def _member_codes(entries: DataFrame) -> DataFrame:
    """Assign a ``code`` to each member that occurs in both tables."""
    fanouts = entries.groupBy("member").agg(mean_join_fanout("in_a").alias("partners"))
    fanout_bits = F.shiftleft(F.floor(F.log2("partners")), _SERIAL_BITS)
    code = fanout_bits + F.monotonically_increasing_id()
    return fanouts.filter("partners > 0").select("member", code.alias("code"))


def _prefix_keys(sets: DataFrame, predicate: str) -> DataFrame:
    """Generate a join key for each member of a set's prefix that satisfies ``predicate``.

    The prefix contains every member that could be the rarest one shared with a matching set.
    """
    return (
        sets.selectExpr("*", "posexplode(members) AS (place, key)")
        .withColumn("n_left", F.expr("n_members - place"))
        .filter(f"n_left >= min_shared AND ({predicate})")
        .selectExpr(
            "key", "n_left", "get(members, place - 1) AS previous", *SUMMARY_COLUMNS
        )
    )


def _member_pair_keys(sets: DataFrame) -> DataFrame:
    """Generate member-pair join keys to match sets that share only frequent members.

    Two sets match on the largest class count that their overlap is guaranteed to exceed. That
    depends on the larger set, so each set also emits keys for the higher class counts that a
    matching set could require.
    """
    overlap = "greatest(min_shared, n_classes + 1)"
    prefix = f"slice(members, n_members - n_crowded + 1, n_crowded - {overlap} + n_classes + 1)"
    with_class = f"transform({prefix}, code -> struct(pmod(hash(code), n_classes) AS class, code))"
    runs = transform_runs_sql("classes", "slice(codes, {start} + 1, {length})")
    by_class = let("classes", "sorted.class", let("codes", "sorted.code", runs))
    return (
        sets.filter("n_crowded >= 2 AND n_crowded >= min_shared")
        .withColumn("n_classes", F.explode(F.expr(f"array{_CLASS_COUNTS}")))
        .filter(f"n_classes < n_crowded AND min_shared <= {_CLASS_GROWTH} * n_classes")
        .withColumn(
            "mates",
            F.explode(F.expr(let("sorted", f"sort_array({with_class})", by_class))),
        )
        .selectExpr("*", "posexplode(mates) AS (place, first)")
        .withColumn("second", F.explode("mates"))
        .filter("first < second")
        .withColumn("key", F.xxhash64("n_classes", "first", "second"))
        .selectExpr(
            "key",
            "n_crowded AS n_left",
            "get(mates, place - 1) AS previous",
            *SUMMARY_COLUMNS,
        )
    )
