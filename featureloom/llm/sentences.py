"""Vectorized sentence splitting and sliding-window hashing for a batch of texts within a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from featureloom.llm.text_arrays import (
    GOLDEN_RATIO_64,
    WordOffsets,
    find_words,
    hash_ranges,
    non_whitespace_mask,
    concat_text_bytes,
    mix64,
)

# Terminators that end a sentence before whitespace, closing punctuation that may follow them, and
# full-width CJK terminators, which need no trailing space.
_IS_TERMINATOR = np.isin(np.arange(256), list(b".!?"))
_IS_CLOSING_PUNCTUATION = np.isin(np.arange(256), list(b"\"')]"))
_CJK_TERMINATORS = [list(mark.encode()) for mark in "。！？"]

# In a run-on sentence, about one word in this many ends a clause, chosen by its length and its
# first and last bytes.
_WORDS_PER_CLAUSE = 4


class SentenceWindowConfig(NamedTuple):
    """Settings that determine which windows of consecutive sentences are compared.

    A window needs ``n_sentences`` sentences and ``min_bytes`` non-whitespace bytes, because very
    short sentences repeat by chance. A window of at least ``long_bytes`` may have fewer sentences.
    Sentences longer than ``max_words`` are split into clauses at content-defined boundaries, so
    passages without punctuation are also detected. Any ``passage_words`` consecutive words form a
    window too, regardless of sentence boundaries.
    """

    n_sentences: int = 3
    min_bytes: int = 100
    long_bytes: int = 160
    max_words: int = 40
    passage_words: int = 50


class HashedSpans(NamedTuple):
    """The text index, hash, and start and exclusive end code point offsets of each span."""

    text: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def find_sentence_windows(texts: pa.Array, config: SentenceWindowConfig) -> HashedSpans:
    """Return the shortest window starting at each sentence and the shortest ending at it, in order.

    Together they cover every passage of whole sentences that satisfies ``config``. A newline also
    ends a sentence. Hashes ignore whitespace, but a window's span includes trailing whitespace.
    """
    sentences, n_bytes = _split_sentences(texts, config.max_words)
    indices = np.arange(len(n_bytes))
    cumulative_bytes = np.concatenate([[0], np.cumsum(n_bytes)])

    def find_ends(min_bytes: int) -> np.ndarray:
        return cumulative_bytes.searchsorted(cumulative_bytes[:-1] + max(min_bytes, 1))

    def find_starts(min_bytes: int) -> np.ndarray:
        return (
            cumulative_bytes.searchsorted(
                cumulative_bytes[1:] - max(min_bytes, 1), "right"
            )
            - 1
        )

    forward_ends = np.maximum(indices + config.n_sentences, find_ends(config.min_bytes))
    backward_starts = np.minimum(
        indices + 1 - config.n_sentences, find_starts(config.min_bytes)
    )
    first = np.concatenate(
        [indices, np.maximum(backward_starts, find_starts(config.long_bytes))]
    )
    last = np.concatenate(
        [np.minimum(forward_ends, find_ends(config.long_bytes)) - 1, indices]
    )
    in_bounds = (first >= 0) & (last < len(indices))
    packed_ranges = np.sort(first[in_bounds] << 32 | last[in_bounds])
    first, last = np.divmod(
        packed_ranges[np.diff(packed_ranges, prepend=-1) > 0], 2**32
    )
    in_same_text = sentences.text[first] == sentences.text[last]
    first = first[in_same_text]
    last = last[in_same_text]

    hashes = np.zeros(len(first), np.uint64)
    active = np.arange(len(first))
    step = 0
    while len(active):
        hashes[active] = mix64(hashes[active]) + sentences.hashes[first[active] + step]
        step += 1
        active = active[first[active] + step <= last[active]]
    return HashedSpans(
        sentences.text[first], hashes, sentences.starts[first], sentences.ends[last]
    )


def find_word_spans(texts: pa.Array) -> HashedSpans:
    """Return one hashed span per word."""
    data, offsets = concat_text_bytes(texts)
    words, _ = _words(data, offsets)
    return _spans_from_byte_offsets(
        data, offsets, words.starts, hash_ranges(data, words.starts, words.ends)
    )


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[WordOffsets, np.ndarray]:
    """Return the offsets of words and of CJK terminators, which delimit words like whitespace."""
    lead_offsets = np.flatnonzero(data[:-2] >= 0xE0)
    byte_triples = data[lead_offsets[:, None] + np.arange(3)]
    terminator_offsets = lead_offsets[
        (byte_triples[:, None] == _CJK_TERMINATORS).all(2).any(1)
    ]
    in_word = non_whitespace_mask(data)
    in_word[terminator_offsets[:, None] + np.arange(3)] = False
    return find_words(in_word, offsets), terminator_offsets


def _split_sentences(texts: pa.Array, max_words: int) -> tuple[HashedSpans, np.ndarray]:
    """Return one hashed span per sentence, and each sentence's non-whitespace byte count."""
    data, offsets = concat_text_bytes(texts)
    words, terminator_offsets = _words(data, offsets)

    last_byte = data[words.ends - 1]
    prev_byte = data[words.ends - 2]
    ends_sentence = (
        _IS_TERMINATOR[last_byte]
        | _IS_CLOSING_PUNCTUATION[last_byte] & _IS_TERMINATOR[prev_byte]
    )
    break_offsets = np.concatenate(
        [np.flatnonzero(data == ord("\n")), terminator_offsets]
    )
    n_words_before = words.ends.searchsorted(break_offsets, "right")
    ends_sentence[n_words_before[n_words_before > 0] - 1] = True
    n_words = np.diff(np.flatnonzero(ends_sentence), prepend=-1)
    ends_clause = (
        data[words.starts] + last_byte + words.ends - words.starts
    ) % _WORDS_PER_CLAUSE == 0
    ends_sentence |= np.repeat(n_words > max_words, n_words) & ends_clause
    n_words = np.diff(np.flatnonzero(ends_sentence), prepend=-1)
    first_word = np.cumsum(n_words) - n_words

    positions = (np.arange(len(ends_sentence)) - np.repeat(first_word, n_words)).view(
        np.uint64
    )
    word_hashes = mix64(
        hash_ranges(data, words.starts, words.ends) + positions * GOLDEN_RATIO_64
    )
    hashes = np.add.reduceat(word_hashes, first_word)
    sentences = _spans_from_byte_offsets(
        data, offsets, words.starts[first_word], hashes
    )
    return sentences, np.add.reduceat(words.ends - words.starts, first_word)


def _spans_from_byte_offsets(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, hashes: np.ndarray
) -> HashedSpans:
    """Build code point spans from each byte offset in ``starts`` to the next, or its text's end."""
    text_index = offsets.searchsorted(starts, "right") - 1
    ends = np.minimum(np.append(starts, len(data))[1:], offsets[text_index + 1] - 1)

    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
    text_starts, starts, ends = (
        pos - continuation_offsets.searchsorted(pos)
        for pos in (offsets[text_index], starts, ends)
    )
    return HashedSpans(text_index, hashes, starts - text_starts, ends - text_starts)
