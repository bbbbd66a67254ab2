"""Word co-occurrence counts, computed once and partitioned into blocks.

Each word has an owner block, and a pair is stored in the block that owns its less frequent word
(Xie et al., 2014). Most words are rare, so a block references few words from other blocks, and
frequent words do not become hot keys.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from featureloom.functions.arrays import explode_once
from featureloom.plans.buckets import Blocks
from featureloom.plans.joins import estimate_counts
from featureloom.settings import PAIRS_PER_TASK

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Words occurring less than once per this many tokens are treated as equally rare, which keeps the
# frequent-word table below this many rows.
_RARE_WORD_INVERSE_FREQUENCY = 2**20

_WORDS_PER_CHUNK = 2**19
_PAIRS_PER_ROW = 2**15

_PLACES = pa.list_(pa.int32())
_LONGS = pa.list_(pa.int64())
_PAIR_FIELDS = {
    "block": pa.int64(),
    "rarer": _PLACES,
    "commoner": _PLACES,
    "weights": _LONGS,
}
_COUNTED_SCHEMA = pa.schema({**_PAIR_FIELDS, "keys": _LONGS})
_MERGED_SCHEMA = pa.schema(
    {**_PAIR_FIELDS, "home": pa.int64(), "keys": _LONGS, "masses": _LONGS}
)


@dataclass(frozen=True)
class WordPairs:
    """Co-occurrence and routing tables, bucketed by ``block``. A word's key is its ``xxhash64``.

    ``loans`` is the routing table. It lists the ``keys`` owned by a block that are referenced by
    the pairs in a ``borrower`` block (possibly the same block), and each word's total weight in
    those pairs (``masses``). ``pairs`` holds parallel arrays of ``weights`` and of ``rarer`` and
    ``commoner`` word indices. These index into the concatenated ``borrowed`` keys, which are listed
    in additional rows, one per owner block (``home``).
    """

    blocks: Blocks
    pairs: DataFrame
    loans: DataFrame

    @classmethod
    def count(cls, df: DataFrame, words_col: str, window: int) -> "WordPairs":
        """Count word pairs at most ``window`` tokens apart, giving closer pairs more weight."""
        spark = df.sparkSession
        n_tokens = df.agg(F.sum(F.array_size(words_col))).first()[0] or 0
        blocks = Blocks.at_least(
            spark, math.ceil(n_tokens * window / PAIRS_PER_TASK.of(spark))
        )
        block_ids = np.array(blocks.labels)

        docs = df.select(
            F.transform(words_col, lambda word: F.xxhash64(word)).alias("keys")
        )
        cutoff = max(n_tokens // _RARE_WORD_INVERSE_FREQUENCY, 1)
        counts = estimate_counts(
            docs.select(explode_once("keys").alias("key")), ["key"], cutoff
        )
        frequent_words = counts.where(F.col("n") > cutoff).toArrow()

        partial_counts = docs.mapInArrow(
            lambda batches: _count_cooccurrences(
                batches, window, frequent_words, block_ids
            ),
            from_arrow_schema(_COUNTED_SCHEMA),
        )
        grouped = blocks.deal(partial_counts).groupBy("block")
        merged = grouped.applyInArrow(
            lambda group: _merge_pair_counts(group, block_ids),
            from_arrow_schema(_MERGED_SCHEMA),
        )
        stored = blocks.store(merged, "word-pairs")
        routing = stored.where("home IS NOT NULL").selectExpr(
            "home AS block", "block AS borrower", "keys", "masses"
        )
        pairs = stored.selectExpr(*_PAIR_FIELDS, "home", "keys AS borrowed")
        return cls(blocks, pairs, blocks.store(blocks.deal(routing), "word-loans"))


def arrays_by_row(table: pa.Table, *columns: str) -> Iterator[list]:
    """Yield the values of ``columns`` for each row, converting lists to NumPy arrays.

    Rows in which the last requested column is null are skipped.
    """
    for row_index in np.flatnonzero(table[columns[-1]].is_valid()):
        scalars = (table[name][row_index] for name in columns)
        yield [
            s.values.to_numpy() if isinstance(s, pa.ListScalar) else s.as_py()
            for s in scalars
        ]


def _count_cooccurrences(
    batches: Iterator[pa.RecordBatch],
    window: int,
    frequent_words: pa.Table,
    block_ids: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield one row of weighted pairs per token chunk and block, indexed into its own ``keys``."""
    word_counts = np.append(frequent_words["n"].to_numpy(), 0)
    for batch in batches:
        tokens = batch["keys"].flatten().to_numpy()
        doc_ids = batch["keys"].value_parent_indices().to_numpy()
        for start in range(0, len(tokens), _WORDS_PER_CHUNK):
            chunk = slice(start, start + _WORDS_PER_CHUNK + window)
            keys, word_ids = np.unique(tokens[chunk], return_inverse=True)
            count_indices = (
                pc.index_in(keys, frequent_words["key"]).fill_null(-1).to_numpy()
            )
            frequency_order = np.argsort(word_counts[count_indices], kind="stable")
            keys = keys[frequency_order]
            word_ids = np.argsort(frequency_order)[word_ids]
            rarer, commoner, weights = _find_cooccurrences(
                word_ids, doc_ids[chunk], window
            )

            for owner, idx in _group_by_owner_block(keys[rarer], block_ids):
                used_ids, local_ids = np.unique(
                    np.append(rarer[idx], commoner[idx]), return_inverse=True
                )
                row = owner, *np.split(local_ids, 2), weights[idx], keys[used_ids]
                yield pa.record_batch([[value] for value in row], _COUNTED_SCHEMA)


def _find_cooccurrences(
    word_ids: np.ndarray, doc_ids: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the lower word ID, higher word ID and total weight of each pair starting in a chunk."""
    pair_codes, weights = [], []
    for distance in range(1, window + 1):
        starts = np.flatnonzero(
            (doc_ids[:-distance] == doc_ids[distance:])[:_WORDS_PER_CHUNK]
        )
        left = word_ids[starts]
        right = word_ids[starts + distance]
        pair_codes.append(np.minimum(left, right) << 32 | np.maximum(left, right))
        weights.append(np.full(len(starts), window + 1 - distance))
    return _sum_weights_by_code(np.concatenate(pair_codes), np.concatenate(weights))


def _merge_pair_counts(partial_counts: pa.Table, block_ids: np.ndarray) -> pa.Table:
    """Sum a block's weights by pair and add one row of referenced words per owner block."""
    keys = np.sort(pc.unique(pc.list_flatten(partial_counts["keys"])).to_numpy())
    by_owner = dict(_group_by_owner_block(keys, block_ids))
    local_ids = np.argsort(np.concatenate(list(by_owner.values())))

    def encode_pairs(
        row_keys: np.ndarray, rarer: np.ndarray, commoner: np.ndarray
    ) -> np.ndarray:
        remapped_ids = local_ids[np.searchsorted(keys, row_keys)]
        return remapped_ids[rarer] << 32 | remapped_ids[commoner]

    rarer, commoner, weights = _sum_weights_by_code(
        np.hstack(
            [
                encode_pairs(*row)
                for row in arrays_by_row(partial_counts, "keys", "rarer", "commoner")
            ]
        ),
        pc.list_flatten(partial_counts["weights"]).to_numpy(),
    )
    word_weights = sum(
        np.bincount(ids, weights, len(keys)) for ids in (rarer, commoner)
    ).astype(np.int64)
    rows = [
        dict(home=owner, keys=keys[idx], masses=word_weights[local_ids[idx]])
        for owner, idx in by_owner.items()
    ]
    for start in range(0, len(weights), _PAIRS_PER_ROW):
        chunk = slice(start, start + _PAIRS_PER_ROW)
        rows.append(
            dict(rarer=rarer[chunk], commoner=commoner[chunk], weights=weights[chunk])
        )
    block_id = partial_counts["block"][0].as_py()
    return pa.Table.from_pylist(
        [{"block": block_id, **row} for row in rows], _MERGED_SCHEMA
    )


def _sum_weights_by_code(
    pair_codes: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the two unpacked word IDs and the total weight of each distinct pair code.

    Sorts ``pair_codes`` in place.
    """
    weights = weights[np.argsort(pair_codes)]
    pair_codes.sort()
    starts = np.flatnonzero(np.diff(pair_codes, prepend=-1))
    pair_codes = pair_codes[starts]
    weights = np.add.reduceat(weights, starts)
    return (pair_codes >> 32).astype(np.int32), pair_codes.astype(np.int32), weights


def _group_by_owner_block(
    keys: np.ndarray, block_ids: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Group ``keys`` by owner block, returning each block ID with its ascending key indices."""
    owners = block_ids[keys % len(block_ids)]
    order = np.argsort(owners, kind="stable")
    unique_owners, starts = np.unique(owners[order], return_index=True)
    return zip(unique_owners.tolist(), np.split(order, starts[1:]))
