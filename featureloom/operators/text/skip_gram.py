"""Distributed skip-gram training with negative sampling (Mikolov et al., 2013) on DataFrames.

Word-context pairs are counted once and stay partitioned by block. In each epoch, a block receives
the vectors its pairs need and sends back one gradient per vector, then all vectors are updated
synchronously. Word and context embeddings are shared. Updates are preconditioned by the inverse
covariance of the vectors, approximating Newton steps (Tong, Ma and Chi, 2021), so a few epochs
suffice. No task ever holds the full vocabulary.
"""

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from featureloom.operators.text.word_pairs import WordPairs, arrays_by_row

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of noise words sampled per epoch. Each pair uses one as its negative sample.
_N_NOISE_SAMPLES = 2048

# Ridge regularization keeps updates finite in directions where the vectors have no variance yet.
_RIDGE = 1e-3

# Half a Newton step, since both words of a pair are updated. The second derivative of the
# logistic loss is at most 1/4.
_STEP_SIZE = 2.0

_XXH64_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)

_LONG = pa.int64()
_DOUBLES = pa.list_(pa.float64())
_WORD_SCHEMA = pa.schema(
    {"block": _LONG, "key": _LONG, "mass": _LONG, "vector": _DOUBLES}
)
_MESSAGE_SCHEMA = pa.schema(
    {"block": _LONG, "sender": _LONG, "vectors": _DOUBLES, "gradients": _DOUBLES}
)


def train(
    df: DataFrame, tokens_col: str, width: int, window: int, n_epochs: int, seed: int
) -> DataFrame:
    """Train a ``vector`` for each word that has a context. ``key`` is the word's ``xxhash64``."""
    pairs = WordPairs.count(df, tokens_col, window)
    masses_df = pairs.loans.selectExpr(
        "block", "inline(arrays_zip(keys, masses)) AS (key, mass)"
    )
    totals_df = masses_df.groupBy("block", "key").agg(F.sum("mass").alias("mass"))
    initial_vector = F.array(*init_word_vector(F.col("key"), width, seed))
    vectors_df = pairs.blocks.store(
        totals_df.withColumn("vector", initial_vector), "word-vectors"
    )
    (total_mass,) = vectors_df.agg(F.sum("mass")).first()
    for epoch in range(n_epochs if total_mass else 0):
        noise = _sample_noise_vectors(vectors_df, total_mass, seed + epoch)
        updated_df = _train_epoch(pairs, vectors_df, noise, seed + epoch)
        vectors_df = pairs.blocks.store(updated_df, "word-vectors")
    return vectors_df.select("key", "vector")


def init_word_vector(key: Column, width: int, seed: int) -> list[Column]:
    """Return small random initial values for a word's vector."""
    return [
        (_uniform(seed, F.lit(slot), key) - 0.5) / math.sqrt(width)
        for slot in range(width)
    ]


def _uniform(seed: int, *values: Column) -> Column:
    return F.xxhash64(F.lit(seed), *values) / 2.0**64 + 0.5


def _sample_noise_vectors(
    vectors_df: DataFrame, total_mass: int, seed: int
) -> np.ndarray:
    """Sample word vectors in proportion to each word's share of the total pair weight."""
    n_draws = F.floor(
        F.col("mass") * (_N_NOISE_SAMPLES / total_mass) + _uniform(seed, F.col("key"))
    )
    sampled_df = vectors_df.select("key", n_draws.alias("n_draws"), "vector").where(
        "n_draws > 0"
    )
    _, counts, vectors = zip(*sorted(sampled_df.collect()))
    return np.repeat(vectors, counts, axis=0)


def _train_epoch(
    pairs: WordPairs, vectors_df: DataFrame, noise: np.ndarray, seed: int
) -> DataFrame:
    """Update each vector towards its contexts and away from negatives, clipping steps to norm 1."""
    blocks = pairs.blocks
    schema = from_arrow_schema(_MESSAGE_SCHEMA)
    (salt,) = vectors_df.sparkSession.sql(f"VALUES xxhash64({seed})").first()
    # Arrow is slow on many rows with null lists, so a block's words are packed into 64 rows.
    buckets = vectors_df.groupBy("block", F.shiftright("key", 58).alias("pack"))
    packed_df = buckets.agg(
        F.collect_list(F.struct(*_WORD_SCHEMA.names)).alias("words")
    ).drop("pack")
    words_df = packed_df.unionByName(
        pairs.loans.drop("masses"), allowMissingColumns=True
    )
    by_block = words_df.unionByName(pairs.pairs, allowMissingColumns=True).groupBy(
        "block"
    )

    sent_df = blocks.deal(
        words_df.groupBy("block").applyInArrow(lambda rows: _send_vectors(rows), schema)
    )
    gradients_df = by_block.cogroup(sent_df.groupBy("block")).applyInArrow(
        lambda rows, messages: _send_gradients(rows, messages, noise, salt), schema
    )
    return by_block.cogroup(
        sent_df.union(blocks.deal(gradients_df)).groupBy("block")
    ).applyInArrow(
        lambda rows, messages: _update_vectors(rows, messages, noise, salt),
        from_arrow_schema(_WORD_SCHEMA),
    )


class _Block:
    """One block's words sorted by key, with the indices of the words each block requests."""

    def __init__(self, rows: pa.Table) -> None:
        self.label = rows["block"][0].as_py()
        self.words = pa.Table.from_struct_array(pc.list_flatten(rows["words"])).sort_by(
            "key"
        )
        self.keys = self.words["key"].to_numpy()
        self.vectors = (
            pc.list_flatten(self.words["vector"]).to_numpy().reshape(len(self.keys), -1)
        )
        requests = arrays_by_row(rows, "borrower", "keys")
        self.loans = {
            requester: np.searchsorted(self.keys, keys) for requester, keys in requests
        }

    def borrowed(self, messages: pa.Table) -> dict[int, np.ndarray]:
        """Return the vectors this block's pairs use, keyed by source block in ascending order."""
        by_source = dict(arrays_by_row(messages, "sender", "vectors"))
        if self.label in self.loans:
            by_source[self.label] = self.vectors[self.loans[self.label]]
        return {
            src: by_source[src].reshape(-1, self.vectors.shape[1])
            for src in sorted(by_source)
        }

    def mail(self, column: str, payloads: dict[int, np.ndarray]) -> pa.Table:
        """Build a message table with one row per destination block."""
        rows = [
            {"block": b, "sender": self.label, column: v.ravel()}
            for b, v in payloads.items()
        ]
        return pa.Table.from_pylist(rows, _MESSAGE_SCHEMA)


def _send_vectors(rows: pa.Table) -> pa.Table:
    block = _Block(rows)
    payloads = {
        b: block.vectors[indices]
        for b, indices in block.loans.items()
        if b != block.label
    }
    return block.mail("vectors", payloads)


def _send_gradients(
    rows: pa.Table, messages: pa.Table, noise: np.ndarray, salt: int
) -> pa.Table:
    """Emit partial gradients for each pair's more frequent word, one message per owning block."""
    block = _Block(rows)
    if not (vectors_by_block := block.borrowed(messages)):
        return block.mail("gradients", {})
    gradients = _compute_gradients(
        rows, "commoner", "rarer", vectors_by_block, noise, salt
    )
    return block.mail("gradients", gradients)


def _update_vectors(
    rows: pa.Table, messages: pa.Table, noise: np.ndarray, salt: int
) -> pa.Table:
    """Apply one gradient step to a block's vectors. The block owns the rarer word of each pair."""
    block = _Block(rows)
    partials = sorted(
        arrays_by_row(messages, "sender", "gradients"), key=lambda item: item[0]
    )
    if vectors_by_block := block.borrowed(messages):
        local_grads = _compute_gradients(
            rows, "rarer", "commoner", vectors_by_block, noise, salt
        )
        partials.append([block.label, local_grads[block.label]])
    width = noise.shape[1]
    gradients = np.zeros(block.vectors.shape)
    for sender, partial in partials:
        gradients[block.loans[sender]] += partial.reshape(-1, width)

    # A negative sample's sigmoid coefficient is 1/2 plus a small residual. Applying the 1/2 to the
    # mean noise vector removes most of the sampling variance for rare words with few samples.
    gradients = (
        gradients / block.words["mass"].to_numpy()[:, None] - noise.mean(axis=0) / 2
    )
    scaling = _STEP_SIZE * np.linalg.inv(
        noise.T @ noise / len(noise) + _RIDGE * np.eye(width)
    )
    steps = np.einsum("ij,kj->ik", gradients, scaling)
    updated = block.vectors + steps / np.maximum(
        np.linalg.norm(steps, axis=1, keepdims=True), 1
    )
    vectors = pa.FixedSizeListArray.from_arrays(updated.ravel(), width).cast(_DOUBLES)
    return block.words.drop_columns("vector").append_column("vector", vectors)


def _compute_gradients(
    rows: pa.Table,
    target_col: str,
    context_col: str,
    vectors_by_block: dict[int, np.ndarray],
    noise: np.ndarray,
    salt: int,
) -> dict[int, np.ndarray]:
    """Sum positive and negative sample gradients per ``target_col`` word, keyed by owning block."""
    keys_by_block = dict(arrays_by_row(rows, "home", "borrowed"))
    keys = np.concatenate([keys_by_block[block_id] for block_id in vectors_by_block])
    salted_keys = _xxhash64(keys, np.array([salt], np.int64))
    vectors = np.vstack(list(vectors_by_block.values()))
    gradients = np.zeros(vectors.T.shape)
    for targets, contexts, weights in arrays_by_row(
        rows, target_col, context_col, "weights"
    ):
        target = vectors.take(targets, axis=0)
        context = vectors.take(contexts, axis=0)
        negative = noise.take(
            _xxhash64(keys[contexts], salted_keys[targets]) % len(noise), axis=0
        )
        pos_coef = weights / (1 + np.exp(np.einsum("ij,ij->i", target, context)))
        neg_coef = weights * (
            1 / (1 + np.exp(-np.einsum("ij,ij->i", target, negative))) - 0.5
        )
        for gradient_slot, context_slot, negative_slot in zip(
            gradients, context.T, negative.T
        ):
            np.add.at(
                gradient_slot,
                targets,
                pos_coef * context_slot - neg_coef * negative_slot,
            )
    split_indices = np.cumsum(
        [len(block_vectors) for block_vectors in vectors_by_block.values()]
    )
    return dict(zip(vectors_by_block, np.split(gradients.T, split_indices)))


def _xxhash64(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Hash int64 values with XXH64. Hashing b with seed ``xxhash64(a)`` is ``xxhash64(a, b)``."""
    p1, p2, p3, p4, p5 = _XXH64_PRIMES
    lane = values.view(np.uint64) * p2
    state = (seeds.view(np.uint64) + p5 + 8) ^ ((lane << 31 | lane >> 33) * p1)
    state = (state << 27 | state >> 37) * p1 + p4
    state = (state ^ state >> 33) * p2
    state = (state ^ state >> 29) * p3
    return (state ^ state >> 32).view(np.int64)
