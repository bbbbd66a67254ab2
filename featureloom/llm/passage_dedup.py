"""Passage deduplication using sliding sentence windows (Raffel et al., 2020).

Each run of a few consecutive sentences is hashed. The hashes are joined across the corpus, and
every occurrence of a run after the first is removed. Only hashes and positions are grouped, with
map-side aggregation, so a passage shared by most documents does not cause skew.

Long passages may start or end mid-sentence, so word windows are compared too. Since there is one
window per word, they are shuffled as anchored segments (``word_windows``). Individual windows are
compared only where different segments share an anchor, such as at passage boundaries. This
optimization does not miss any duplicates.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.llm.rows import named, restore, row_key, stash_input_columns
from featureloom.llm.sentences import (
    SentenceWindowConfig,
    HashedSpans,
    find_sentence_windows,
    find_word_spans,
)
from featureloom.llm.spans import merge_spans, replace_spans, with_substrings
from featureloom.llm.text_arrays import GOLDEN_RATIO_64, text_chunks
from featureloom.llm.word_windows import stretches, word_windows
from featureloom.plans.joins import lookup_join, salted_join
from featureloom.plans.storage import materialize, store

_MAX_ORDER_KEY = 2**63 - 1

_RUN_COLUMNS = "run bigint, row bigint, turn bigint, start int, end int"


def remove_repeated_passages(
    docs: DataFrame,
    config: SentenceWindowConfig = SentenceWindowConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate runs of sentences or words from the texts, keeping the first occurrence.

    Occurrences are ordered by integer document id (nulls last), then by position in the document.
    Rows with the same id, including identical rows, are not deduplicated against each other. Runs
    are identified by 64-bit hashes.

    All rows are returned with the text rewritten and a new ``removed`` column, which holds the
    ``start`` and ``end`` of each removed span as code point offsets into the original text. A text
    with nothing removed is unchanged, a null text stays null, and a text with every sentence
    removed keeps only its leading whitespace.
    """
    if config.n_sentences < 1:
        raise ValueError(f"A run needs at least one sentence, got {config}.")
    if config.passage_words < 1:
        raise ValueError(f"A passage needs at least one word, got {config}.")
    prepared = stash_input_columns(
        docs,
        row=row_key(id_column, text_column),
        turn=F.coalesce(named(id_column).cast("bigint"), F.lit(_MAX_ORDER_KEY)),
        text=text_column,
    )
    texts = prepared.select("row", "turn", "text")
    dupes = _find_repeated_sentences(texts, config).union(
        _find_repeated_word_windows(texts, config.passage_words)
    )
    merged = _collect_spans_by_row(dupes).select(
        "row", merge_spans(F.col("spans")).alias("removed")
    )
    spans_to_remove = store(merged, "cuts")
    return restore(
        lookup_join(prepared, spans_to_remove, ["row"]),
        docs,
        **{text_column: replace_spans(F.col("text"), F.col("removed"), "")},
        removed=F.coalesce("removed", F.array()),
    )


def _find_repeated_sentences(
    texts: DataFrame, config: SentenceWindowConfig
) -> DataFrame:
    """Return ``row``, ``start`` and ``end`` for each sentence run that repeats an earlier one."""
    runs = materialize(_hash_sentence_runs(texts, config), "runs")
    cross_doc_dupes = _join_first_occurrence(runs.filter("NOT again"), "inner").filter(
        "turn > first"
    )
    return _select_spans(cross_doc_dupes).union(_select_spans(runs.filter("again")))


def _find_repeated_word_windows(texts: DataFrame, n_words: int) -> DataFrame:
    """Return ``row``, ``start`` and ``end`` for spans covered by previously seen word windows."""
    segments = materialize(_hash_anchored_segments(texts, n_words), "stretches")
    anchored = segments.filter("NOT again")
    anchor_counts = anchored.groupBy("anchor").agg(F.count("*").alias("n"))
    candidates = materialize(
        _filter_by_anchor(anchored, anchor_counts.filter("n > 1")), "shared"
    )
    is_duplicate = F.coalesce(F.col("turn") > F.col("first"), F.lit(False))
    flagged = materialize(
        _join_first_occurrence(candidates, "left").withColumn("late", is_duplicate),
        "judged",
    )

    # A duplicate segment is removed entirely; its first occurrence represents all of its windows.
    first_occurrences = flagged.filter("NOT late")
    hashes_differ = (F.min("run") < F.max("run")).alias("differ")
    anchor_stats = first_occurrences.groupBy("anchor").agg(
        F.count("*").alias("n"), hashes_differ
    )
    boundary_segments = _filter_by_anchor(
        first_occurrences, anchor_stats.filter("differ")
    )
    windows = materialize(
        _hash_word_windows(_extract_excerpts(texts, boundary_segments), n_words),
        "windows",
    )
    dupes = _join_first_occurrence(windows, "inner").filter("turn > first")
    return (
        _select_spans(dupes)
        .union(_select_spans(flagged.filter("late")))
        .union(_select_spans(segments.filter("again")))
    )


def _hash_sentence_runs(texts: DataFrame, config: SentenceWindowConfig) -> DataFrame:
    """Return one row per sentence ``run``, with ``again`` flagging repeats within the same text."""

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            runs = find_sentence_windows(chunk["text"], config)
            yield _to_record_batch(chunk, runs, again=_is_repeat_within_text(runs))

    return texts.mapInArrow(hash_runs, f"{_RUN_COLUMNS}, again boolean")


def _hash_anchored_segments(texts: DataFrame, n_words: int) -> DataFrame:
    """Return each segment with its ``anchor``, plus within-text repeats flagged as ``again``."""

    def hash_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            windows, anchors = word_windows(find_word_spans(chunk["text"]), n_words)
            anchored, anchors = stretches(windows, anchors.view(np.int64))
            yield _to_record_batch(
                chunk, anchored, anchor=anchors, again=np.zeros(len(anchors), bool)
            )
            segments, is_repeat = stretches(windows, _is_repeat_within_text(windows))
            zero_anchors = np.zeros(len(is_repeat), np.int64)
            yield _to_record_batch(
                chunk, segments, anchor=zero_anchors, again=is_repeat
            ).filter(is_repeat)

    return texts.mapInArrow(
        hash_segments, f"{_RUN_COLUMNS}, anchor bigint, again boolean"
    )


def _hash_word_windows(excerpts: DataFrame, n_words: int) -> DataFrame:
    """Return one row per word window in the excerpts, with offsets relative to the full text."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            windows, _ = word_windows(find_word_spans(chunk["text"]), n_words)
            offsets = chunk["origin"].to_numpy()[windows.text]
            shifted = windows._replace(
                starts=windows.starts + offsets, ends=windows.ends + offsets
            )
            yield _to_record_batch(chunk, shifted)

    return excerpts.mapInArrow(hash_windows, _RUN_COLUMNS)


def _extract_excerpts(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Extract the ``text`` of each span, with its start offset in the full text as ``origin``."""

    def extract_spans(substring: Callable[[Column, Column], Column]) -> Column:
        return F.transform(
            "spans", lambda span: F.struct(span.start, substring(span.start, span.end))
        )

    joined = lookup_join(
        texts, store(_collect_spans_by_row(spans), "excerpts"), ["row"], "inner"
    )
    excerpts = F.inline(with_substrings(F.col("text"), extract_spans)).alias(
        "origin", "text"
    )
    return joined.select("row", "turn", excerpts)


def _join_first_occurrence(runs: DataFrame, how: str) -> DataFrame:
    """Join each ``run`` that occurs more than once to its minimum ``turn``, as ``first``."""
    run_stats = runs.groupBy("run").agg(
        F.min("turn").alias("first"), F.count("*").alias("n")
    )
    repeated = store(run_stats.filter("n > 1"), "repeats")
    first_occurrences = repeated.narrowed(repeated.df.drop("n"))
    # The table of repeated runs grows linearly with the corpus, so it is not worth broadcasting.
    return salted_join(runs, first_occurrences, ["run"], how, row_counts=repeated.df)


def _filter_by_anchor(df: DataFrame, anchor_counts: DataFrame) -> DataFrame:
    """Keep rows whose ``anchor`` is in ``anchor_counts``, which must include a row count ``n``."""
    anchors = store(anchor_counts, "anchors")
    return salted_join(df, anchors, ["anchor"], "semi", row_counts=anchors.df)


def _select_spans(runs: DataFrame) -> DataFrame:
    return runs.select("row", "start", "end")


def _collect_spans_by_row(spans: DataFrame) -> DataFrame:
    return spans.groupBy("row").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def _is_repeat_within_text(runs: HashedSpans) -> np.ndarray:
    per_text_hashes = runs.hashes + runs.text.view(np.uint64) * GOLDEN_RATIO_64
    is_repeat = np.ones(len(per_text_hashes), bool)
    is_repeat[np.unique(per_text_hashes, return_index=True)[1]] = False
    return is_repeat


def _to_record_batch(
    chunk: pa.RecordBatch, runs: HashedSpans, **extra_columns: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "run": runs.hashes.view(np.int64),
            "row": chunk["row"].take(runs.text),
            "turn": chunk["turn"].take(runs.text),
            "start": runs.starts.astype(np.int32),
            "end": runs.ends.astype(np.int32),
            **extra_columns,
        }
    )
