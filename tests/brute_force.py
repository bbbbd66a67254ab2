"""Single-machine reference implementations used to verify the library's results."""

import re
import struct

import numpy as np

_MASK = 2**32 - 1


def hash_bucket(text, n_buckets):
    """Return the signed MurmurHash3 (x86, 32-bit, seed 42) of ``text`` modulo ``n_buckets``."""

    def rotate_left(word, bits):
        return (word << bits | word >> 32 - bits) & _MASK

    def scramble(word):
        return rotate_left(word * 0xCC9E2D51 & _MASK, 15) * 0x1B873593 & _MASK

    data, state = text.encode(), 42
    aligned_length = len(data) - len(data) % 4
    for (word,) in struct.iter_unpack("<I", data[:aligned_length]):
        state = (rotate_left(state ^ scramble(word), 13) * 5 + 0xE6546B64) & _MASK
    state ^= scramble(int.from_bytes(data[aligned_length:], "little")) ^ len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & _MASK
    state = (state ^ state >> 13) * 0xC2B2AE35 & _MASK
    state ^= state >> 16
    return (state - 2**32 * (state >= 2**31)) % n_buckets


def whitespace_tokens(text):
    tokens = re.split(r"[\t-\r ]", text.lower())
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def words(text):
    return re.findall(r"[^\t-\r ]+", text)


def roc_auc(scores, labels):
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    positives = scores[labels == 1]
    negatives = np.sort(scores[labels == 0])
    n_below = (
        sum(np.searchsorted(negatives, positives, side) for side in ("left", "right"))
        / 2
    )
    return n_below.mean() / len(negatives)


def with_intercept(features):
    return np.column_stack([np.ones(len(features)), features])


def sigmoid(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))


def logistic_objective(weights, features, labels, reg_param):
    log_odds = with_intercept(features) @ weights
    penalty = reg_param / 2 * np.sum((weights[1:] * features.std(axis=0, ddof=1)) ** 2)
    return np.mean(np.logaddexp(0, log_odds) - labels * log_odds) + penalty


def fit_logistic_regression(features, labels, reg_param=0.0):
    """Fit a logistic regression with Newton's method and return the intercept and coefficients."""
    design = with_intercept(features)
    penalty = np.diag([0, *(reg_param * features.var(axis=0, ddof=1))])
    weights = np.zeros(design.shape[1])
    for _ in range(40):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (probs - labels) / len(labels) + penalty @ weights
        hessian = (design.T * probs * (1 - probs)) @ design / len(labels) + penalty
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def count_greedy_tree_errors(features, labels, depth):
    """Count the rows misclassified by a greedy Gini decision tree with unrestricted thresholds."""
    n_rows, n_positive = len(labels), labels.sum()
    splits = []
    for column in features.T if depth and 0 < n_positive < n_rows else ():
        order = np.argsort(column)
        n_left = np.flatnonzero(np.diff(column[order])) + 1
        if n_left.size:
            left = np.cumsum(labels[order])[n_left - 1]
            right = n_positive - left
            impurity = left * (1 - left / n_left) + right * (
                1 - right / (n_rows - n_left)
            )
            splits.append(
                (impurity.min(), column <= column[order][n_left[impurity.argmin()] - 1])
            )
    if not splits:
        return min(n_positive, n_rows - n_positive)
    _, left_mask = min(splits, key=lambda split: split[0])
    masks = left_mask, ~left_mask
    return sum(
        count_greedy_tree_errors(features[mask], labels[mask], depth - 1)
        for mask in masks
    )


def find_pairs_within_distance(a, b, distance_fn, max_distance):
    """Return all ``(id_a, id_b, distance)`` below ``max_distance`` for ``(id, value)`` rows."""
    pairs = ((id_a, id_b, distance_fn(x, y)) for id_a, x in a for id_b, y in b)
    return [pair for pair in pairs if pair[2] < max_distance]


def nearest(pairs, k):
    """Return the ``k`` nearest pairs per ``id_b`` with their rank, breaking ties by ``id_a``."""
    ranked, counts = [], {}
    for id_a, id_b, distance in sorted(pairs, key=lambda pair: (pair[2], pair[0])):
        counts[id_b] = counts.get(id_b, 0) + 1
        if counts[id_b] <= k:
            ranked.append((id_a, id_b, distance, counts[id_b]))
    return ranked


def jaccard_distance(a, b):
    a, b = (set(members or ()) - {None} for members in (a, b))
    return len(a ^ b) / len(a | b) if a and b else 1.0
