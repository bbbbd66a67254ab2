"""Repeatable random splits.

A row's part is a function of its key and the seed alone. It survives reruns, repartitioning and
task retries, and copies of a row can never land on both sides, none of which holds for
``DataFrame.randomSplit``.
"""

import math
from collections.abc import Mapping
from itertools import accumulate
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"
DEFAULT_SEED = 100
DEFAULT_WEIGHTS = MappingProxyType({TRAIN: 0.7, TEST: 0.3})

_N_HASH_VALUES = 2**32


def assign_split(
    df: DataFrame,
    key: str,
    weights: Mapping[str, float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column that names each row's part, drawn in proportion to ``weights``.

    The draw is the first eight hex digits of the MD5 of ``<seed>:<key>``, so any other tool can
    reproduce it.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError(f"Weights must be positive, got {dict(weights)}.")
    draw = _split_hash(key, seed)
    total = sum(weights.values())
    *bounded, (last_part, _) = zip(weights, accumulate(weights.values()))
    part = F.lit(last_part)
    for name, share in reversed(bounded):
        highest_draw = math.ceil(share / total * _N_HASH_VALUES) - 1
        part = F.when(draw <= f"{highest_draw:08x}", name).otherwise(part)
    return df.withColumn("split", part)


def assign_fold(
    df: DataFrame, key: str, n_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``fold`` for cross-validation: the draw of ``assign_split`` modulo ``n_folds``."""
    if n_folds < 2:
        raise ValueError(f"There must be at least two folds, got {n_folds}.")
    number = F.conv(_split_hash(key, seed), 16, 10).cast("bigint")
    return df.withColumn("fold", (number % n_folds).cast("int"))


def filter_split(df: DataFrame, part: str) -> DataFrame:
    """The rows that ``assign_split`` gave to ``part``."""
    return df.filter(F.col("split") == part)


def split_sizes(df: DataFrame) -> DataFrame:
    """The number of rows in each part, counted in one pass."""
    return df.groupBy("split").agg(F.count("*").alias("n_rows"))


def _split_hash(key: str, seed: int) -> Column:
    return F.md5(F.concat_ws(":", F.lit(seed), F.col(key))).substr(1, 8)
