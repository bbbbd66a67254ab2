"""Sliding word windows grouped by minimizers (Roberts et al., 2004), computed within a task.

A window's anchor (its minimizer) is the minimum hash of its shorter n-grams, so equal windows have
equal anchors. Adjacent windows usually share an anchor and are merged into one span, a stretch.
"""

from collections.abc import Callable

import numpy as np

from featureloom.llm.sentences import HashedSpans
from featureloom.llm.text_arrays import mix64

# N-grams of this many words rarely repeat by chance. This value only affects performance.
_ANCHOR_WORDS = 16


def word_windows(words: HashedSpans, n_words: int) -> tuple[HashedSpans, np.ndarray]:
    """Return each text's sliding windows of ``n_words`` words, in order, and their anchors."""
    ngram_size = min(_ANCHOR_WORDS, n_words)
    ngrams = _rolling_reduce(words.hashes, ngram_size, _combine_hashes)
    n_ngrams = n_words - ngram_size + 1
    hashes = _rolling_reduce(ngrams, n_ngrams, _combine_hashes)
    anchors = _rolling_reduce(ngrams, n_ngrams, np.minimum)
    first = np.flatnonzero(words.text[: len(hashes)] == words.text[n_words - 1 :])
    ends = words.ends[first + n_words - 1]
    return (
        HashedSpans(words.text[first], hashes[first], words.starts[first], ends),
        anchors[first],
    )


def stretches(
    windows: HashedSpans, labels: np.ndarray
) -> tuple[HashedSpans, np.ndarray]:
    """Merge a text's adjacent windows that share a label, and return the spans and their labels."""
    is_run_start = np.ones(len(labels), bool)
    is_run_start[1:] = (labels[1:] != labels[:-1]) | (
        windows.text[1:] != windows.text[:-1]
    )
    first = np.flatnonzero(is_run_start)
    last = np.flatnonzero(np.roll(is_run_start, -1))
    hashes = np.add.reduceat(mix64(windows.hashes), first)
    merged = HashedSpans(
        windows.text[first], hashes, windows.starts[first], windows.ends[last]
    )
    return merged, labels[first]


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    return mix64(earlier) + later
