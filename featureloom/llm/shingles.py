"""Word n-gram shingle sets and a global ordering that sorts rare shingles first."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from featureloom.llm.text_arrays import (
    GOLDEN_RATIO_64,
    find_words,
    hash_ranges,
    non_whitespace_mask,
    concat_text_bytes,
    mix64,
)

_SIGN_BIT = np.uint64(2**63)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct ``width``-word shingles as sorted, negative 64-bit hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than ``width``
    words yields a single shingle of all its words. A null text or one without words yields none.
    """
    data, offsets = concat_text_bytes(pc.ascii_lower(texts))
    words = find_words(non_whitespace_mask(data), offsets)
    n_words = np.diff(words.first)
    # Zero-pad each text so n-grams never cross text boundaries and short texts fill one n-gram.
    text_starts = words.first + width * np.arange(len(offsets))
    padded = np.zeros(text_starts[-1] + width, np.uint64)
    indices = np.arange(len(words.starts)) + np.repeat(
        text_starts[:-1] - words.first[:-1], n_words
    )
    padded[indices] = hash_ranges(data, words.starts, words.ends)

    rolling_hashes = np.zeros(text_starts[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    hashes = (mix64(rolling_hashes) | _SIGN_BIT).view(np.int64)
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    for start, length in zip(text_starts.tolist(), n_shingles.tolist()):
        shingles = np.sort(hashes[start : start + length])
        duplicate_indices = np.flatnonzero(shingles[1:] == shingles[:-1])
        yield (
            np.delete(shingles, duplicate_indices)
            if len(duplicate_indices)
            else shingles
        )


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 16-byte digest of a shingle set."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


def truncate_fingerprint(digest: bytes) -> int:
    """Truncate a ``fingerprint`` to 64 bits, for tables where a collision only adds a candidate."""
    return int.from_bytes(digest[:8], signed=True)


class ShingleOrder(NamedTuple):
    """A total order on shingles: rare ones by hash, then common ones by ascending frequency.

    ``common`` holds the sorted hashes of the common shingles and ``ranks`` their frequency ranks.
    ``holders[rank]`` is the ``truncate_fingerprint`` key of one set containing that shingle.
    """

    common: np.ndarray
    ranks: np.ndarray
    holders: np.ndarray

    def arrange(self, shingles: np.ndarray) -> np.ndarray:
        """Sort a set into this order: rare shingles as negative hashes, then common as ranks."""
        if not len(self.common):
            return shingles
        indices = self.common.searchsorted(shingles).clip(max=len(self.common) - 1)
        is_common = self.common[indices] == shingles
        return np.concatenate(
            [shingles[~is_common], np.sort(self.ranks[indices[is_common]])]
        )
