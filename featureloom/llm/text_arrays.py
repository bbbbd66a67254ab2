"""Vectorized word splitting and hashing for batches of texts within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. Temporary arrays need about twenty times as much memory.
CHUNK_BYTES = 2**20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class WordOffsets(NamedTuple):
    """Byte ranges of words. Text ``i`` has the words from ``first[i]`` up to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``CHUNK_BYTES`` of ``text`` each."""
    for batch in batches:
        n_bytes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk_ids = np.cumsum(n_bytes, dtype=np.int64) // CHUNK_BYTES
        boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
        yield from (
            batch.slice(start, end - start) for start, end in pairwise(boundaries)
        )


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, each newline-terminated, and their offsets.

    Null texts are treated as empty.
    """
    empty, line_feed = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    raw = texts.cast(pa.large_binary()).fill_null(empty)
    _, offsets, data = pc.binary_join_element_wise(raw, empty, line_feed).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (U+0009 to U+000D and U+0020)."""
    return (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)


def find_words(word_mask: np.ndarray, offsets: np.ndarray) -> WordOffsets:
    """Find the runs of ``concat_text_bytes`` output selected by ``word_mask``.

    The mask must exclude line feeds.
    """
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return WordOffsets(starts, ends, np.searchsorted(starts, offsets))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading it in eight-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(block_starts: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        # The remaining byte count distinguishes the blocks of a range and encodes its length.
        blocks = uint64_view[block_starts] & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)]
        return mix64(mix64(blocks) + n_remaining.view(np.uint64) * GOLDEN_RATIO_64)

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_ranges = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_ranges] - 1) // 8
    range_ids = np.repeat(long_ranges, n_extra)
    extra_starts = np.cumsum(n_extra) - n_extra
    byte_offsets = 8 * (
        np.arange(len(range_ids)) - np.repeat(extra_starts, n_extra) + 1
    )
    extra_hashes = hash_blocks(
        starts[range_ids] + byte_offsets, lengths[range_ids] - byte_offsets
    )
    hashes[long_ranges] += np.add.reduceat(extra_hashes, extra_starts)
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed
