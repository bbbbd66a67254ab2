"""Toxicity scoring by positive-unlabelled (PU) learning from confirmed toxic texts and a corpus.

Unlabelled texts are never assumed to be non-toxic. The vocabulary consists of terms that are far
more frequent in the positive examples than in the corpus. The corpus is partitioned into blocks, a
task trains one classifier on each block plus the positives (``pu_learning``), and the classifiers
are averaged. This uses every unlabelled text while no task holds more than one block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.names import ColumnOrName
from featureloom.llm.pu_learning import SparseRows, fit_non_negative_pu, sigmoid
from featureloom.llm.rows import (
    sample_by_lowest_draw,
    named,
    restore,
    stash_input_columns,
    uniform_draw,
)
from featureloom.llm.text_arrays import (
    find_words,
    hash_ranges,
    concat_text_bytes,
    text_chunks,
)
from featureloom.operators.storable import Storable
from featureloom.plans.storage import materialize

# Words consist of ASCII letters and digits, plus any non-ASCII characters except these separators.
_IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte > 0x7F for byte in range(256)])
_UNICODE_SEPARATORS = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

# A word's prefix is also a term, so its inflected forms share a feature.
_STEM_BYTES = 6

# A term is a candidate if it occurs in this fraction of the examples, which bounds the number of
# terms counted. It is selected if its likelihood-ratio statistic reaches _MIN_EVIDENCE and its
# posterior probability closes at least _MIN_GAIN of the gap between the prior and 1.
_MIN_EXAMPLE_FRACTION = 0.001
_MAX_CANDIDATE_TERMS = 2**18
_MIN_EVIDENCE = 8.0
_MIN_GAIN = 0.1

# Term counts are normalized by the square root of the text length, smoothed by this many words.
_SMOOTHING_WORDS = 100


@dataclass(frozen=True)
class ToxicityModel(Storable):
    """A linear classifier: the selected term hashes, and their weights with the intercept last."""

    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        toxic: DataFrame,
        unlabelled: DataFrame,
        prior: float,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        max_examples: int = 20_000,
        max_terms: int = 32_768,
        block_rows: int = 32_768,
        block_entries: int = 2**20,
        seed: int = 0,
    ) -> Self:
        """Fit on confirmed ``toxic`` rows and an unlabelled corpus with toxic fraction ``prior``.

        The full corpus is used, in blocks limited to about ``block_rows`` texts or
        ``block_entries`` non-zero features. Confirmed rows are sampled down to ``max_examples``
        and must fit in one block. Ids only affect sampling and block assignment. Duplicate rows
        are all counted, and null texts are treated as empty. If there is no discriminative term,
        for example with an empty table, every text scores ``prior``.
        """
        if not 0 <= prior <= 1:
            raise ValueError(f"The prior must be a share, got {prior}.")
        prior = min(max(prior, 1e-6), 1 - 1e-6)
        draw = uniform_draw(seed, id_column, text_column).alias("draw")
        text = F.make_valid_utf8(named(text_column)).alias("text")
        corpus = unlabelled.select(draw, text)
        confirmed = materialize(toxic.select(draw, text), "toxic")
        sampled = sample_by_lowest_draw(confirmed.select("draw"), max_examples)
        examples = confirmed.filter(
            F.col("draw") <= (sampled.agg(F.max("draw")).first()[0] or 0)
        )

        counts = _select_discriminative_terms(
            _count_terms(examples, corpus), prior, max_terms
        )
        initial_weights = np.log(np.append(np.sqrt(counts.lifts), prior / (1 - prior)))
        if not len(counts.terms):
            return cls(counts.terms, initial_weights)

        block_capacity = math.ceil(
            counts.n_examples * block_entries / counts.in_examples.sum()
        )
        features = _with_features(examples, counts.terms).orderBy("draw")
        positives = _to_sparse_rows(
            features.limit(min(block_capacity, max_examples)).toArrow()
        )
        n_blocks = max(
            counts.n_texts / block_rows, counts.in_texts.sum() / block_entries
        )
        block_id = F.floor(F.col("draw") * math.ceil(n_blocks))
        blocks = _with_features(corpus, counts.terms).withColumn("block", block_id)
        return cls(
            counts.terms,
            _fit_averaged_weights(positives, blocks, prior, initial_weights),
        )

    def score(self, text: ColumnOrName) -> Column:
        """Score each text from 0 to 1. Null and empty texts score as having no known terms."""
        terms = self.terms.astype(np.int64)
        weights = self.weights

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            chunks = text_chunks([pa.record_batch({"text": texts})])
            margins = [
                _extract_features(chunk["text"], terms).margins(weights)
                for chunk in chunks
            ]
            return pa.array(sigmoid(np.concatenate([np.zeros(0), *margins])))

        return toxicity(F.make_valid_utf8(named(text)))

    def transform(
        self, docs: DataFrame, threshold: float = 0.7, text_column: str = "text"
    ) -> DataFrame:
        """Add ``score`` and ``predicted``, which is 1 if ``score >= threshold`` and 0 otherwise."""
        predicted = (F.col("score") >= threshold).cast("int")
        scored = stash_input_columns(docs, score=self.score(text_column))
        return restore(scored, docs, score="score", predicted=predicted)


class _TermCounts(NamedTuple):
    """Document frequency of each term in the positive examples and in the corpus."""

    terms: np.ndarray
    in_examples: np.ndarray
    in_texts: np.ndarray
    n_examples: int
    n_texts: int

    @property
    def lifts(self) -> np.ndarray:
        """Ratio of each term's rate in the positive examples to its rate in the corpus."""
        return (
            self.in_examples
            / np.maximum(self.in_texts, 1)
            * self.n_texts
            / self.n_examples
        )


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of each word and stem, and the word count of each text."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_SEPARATORS, " "
    )
    data, offsets = concat_text_bytes(normalized)
    starts, ends, first_word = find_words(_IS_WORD_BYTE[data], offsets)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(first_word))
    has_stem = ends - starts >= _STEM_BYTES
    stem_hashes = ~hash_ranges(data, starts[has_stem], starts[has_stem] + _STEM_BYTES)
    hashes = np.concatenate([hash_ranges(data, starts, ends), stem_hashes]).view(
        np.int64
    )
    return (
        np.concatenate([text_indices, text_indices[has_stem]]),
        hashes,
        np.diff(first_word),
    )


def _extract_features(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    """Return the length-normalized counts of ``terms`` in each text."""
    text_indices, hashes, n_words = _terms(texts)
    term_ids = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
    known = term_ids >= 0
    cells, counts = np.unique(
        text_indices[known] << 32 | term_ids[known], return_counts=True
    )
    rows, columns = np.divmod(cells, 2**32)
    values = counts / np.sqrt(1 + n_words[rows] / _SMOOTHING_WORDS)
    return SparseRows(len(texts), rows, columns, values)


def _with_features(texts: DataFrame, terms: np.ndarray) -> DataFrame:
    """Return each row's ``draw`` and its sparse features as ``columns`` and ``values``."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            features = _extract_features(chunk["text"], terms)
            offsets = features.rows.searchsorted(np.arange(len(chunk) + 1))
            columns = pa.ListArray.from_arrays(
                offsets, features.columns.astype(np.int32)
            )
            values = pa.ListArray.from_arrays(
                offsets, features.values.astype(np.float32)
            )
            yield pa.record_batch(
                {"draw": chunk["draw"], "columns": columns, "values": values}
            )

    return texts.mapInArrow(
        featurize, "draw double, columns array<int>, values array<float>"
    )


def _to_sparse_rows(features: pa.Table) -> SparseRows:
    ordered = features.sort_by("draw")
    rows = np.repeat(
        np.arange(len(ordered)), pc.list_value_length(ordered["columns"]).to_numpy()
    )
    columns, values = (
        pc.list_flatten(ordered[name]).to_numpy() for name in ("columns", "values")
    )
    return SparseRows(len(ordered), rows, columns.astype(np.intp), values.astype(float))


def _select_discriminative_terms(
    counts: _TermCounts, prior: float, max_terms: int
) -> _TermCounts:
    """Select the terms most significantly overrepresented in the positive examples."""
    lifts = counts.lifts
    evidence = 2 * counts.in_examples * (np.log(lifts) - 1 + 1 / lifts)
    eligible = (evidence >= _MIN_EVIDENCE) & (
        (lifts - 1) * prior >= _MIN_GAIN * (1 - prior)
    )
    selected = np.flatnonzero(eligible)[
        np.argsort(-evidence[eligible], kind="stable")[:max_terms]
    ]
    return counts._replace(
        terms=counts.terms[selected],
        in_examples=counts.in_examples[selected],
        in_texts=counts.in_texts[selected],
    )


def _count_terms(examples: DataFrame, corpus: DataFrame) -> _TermCounts:
    """Compute document frequencies for the terms that recur in the positive examples."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            text_indices, hashes, _ = _terms(chunk["text"])
            occurrences = pa.table({"owner": text_indices, "term": hashes})
            deduplicated = occurrences.group_by(
                ["owner", "term"], use_threads=False
            ).aggregate([])
            yield pa.record_batch(
                pc.value_counts(deduplicated["term"]).flatten(), ["term", "n"]
            )

    n_examples = examples.count()
    n_texts = corpus.count()
    counts = (
        examples.mapInArrow(count_partition, "term long, n long")
        .groupBy("term")
        .sum("n")
    )
    frequent_terms = counts.toDF("term", "n").filter(
        F.col("n") >= max(2, _MIN_EXAMPLE_FRACTION * n_examples)
    )
    candidates = (
        frequent_terms.orderBy(F.desc("n"), "term")
        .limit(_MAX_CANDIDATE_TERMS)
        .toArrow()
    )
    terms = candidates["term"].to_numpy()
    observed = candidates["n"].to_numpy()
    if not len(terms) or not n_texts:
        return _TermCounts(terms[:0], observed[:0], observed[:0], n_examples, n_texts)
    return _TermCounts(
        terms, observed, _count_document_frequencies(corpus, terms), n_examples, n_texts
    )


def _count_document_frequencies(corpus: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Count the texts in the full corpus that contain each term."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(terms), np.int64)
        for chunk in text_chunks(batches):
            totals += np.bincount(
                _extract_features(chunk["text"], terms).columns, minlength=len(terms)
            )
        yield pa.record_batch(
            {"column": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = corpus.select("text").mapInArrow(
        count_partition, "column long, n long"
    )
    totals = partial_counts.groupBy("column").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["column"].to_numpy(), totals["n"].to_numpy(), len(terms))


def _fit_averaged_weights(
    positives: SparseRows, blocks: DataFrame, prior: float, initial_weights: np.ndarray
) -> np.ndarray:
    """Train one classifier per ``block`` and average them, weighted by row count."""
    positives_bc = blocks.sparkSession.sparkContext.broadcast(tuple(positives))

    def train(block: pa.Table) -> pa.Table:
        weights = fit_non_negative_pu(
            SparseRows(*positives_bc.value),
            _to_sparse_rows(block),
            prior,
            initial_weights,
        )
        n_rows = np.full(len(weights), len(block))
        return pa.table(
            {"slot": np.arange(len(weights)), "weight": weights, "n_rows": n_rows}
        )

    trained = blocks.groupBy("block").applyInArrow(
        train, "slot long, weight double, n_rows long"
    )
    means = (
        trained.groupBy("slot")
        .agg(F.expr("sum(weight * n_rows) / sum(n_rows)"))
        .collect()
    )
    return np.array([weight for _, weight in sorted(means)])
