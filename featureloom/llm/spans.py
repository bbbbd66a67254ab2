"""Column expressions for finding, merging and replacing text spans.

A span is a struct of ``start``, ``end`` and ``kind``. Offsets are zero-based code point indices,
and the end is exclusive. All operations are row-local, so no shuffle is needed. They take about
``n log n`` steps for ``n`` spans, so texts that are dense with spans remain cheap to process.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Big-endian UTF-32 byte order mark. Prepended so the decoder strips it instead of one in the text.
_BYTE_ORDER_MARK = bytes.fromhex("0000FEFF")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, even if ``body`` uses it for every array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def span(start: Column, end: Column, kind: Column) -> Column:
    """Build a span struct. Arrays of spans sort by start, then end."""
    return F.struct(start.alias("start"), end.alias("end"), kind.alias("kind"))


def regex_matches(text: Column, pattern: str, last_group: int = 0) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each leftmost non-overlapping match.

    If ``last_group`` is set, ``start`` refers to that capture group, which must end every match.
    The pattern must not match an empty string.

    Spark does not return match offsets, so they are derived from prefix sums of the match and gap
    lengths. Gaps are only computed for texts that contain a match.
    """

    def add_offsets(values: Column) -> Column:
        def match_bounds(end: Column, suffix: Column) -> Column:
            return F.struct((end - F.length(suffix)).alias("start"), end.alias("end"))

        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        suffixes = (
            F.regexp_extract_all(text, F.lit(pattern), last_group)
            if last_group
            else values
        )
        offsets = F.zip_with(let(lengths, _prefix_sums), suffixes, match_bounds)
        matches = F.zip_with(
            offsets, values, lambda match, value: match.withField("value", value)
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def regex_spans(
    text: Column,
    pattern: str,
    kind: str,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return spans for matches whose value passes ``predicate``. Rejected ones are not retried."""
    matches = regex_matches(text, pattern)
    if predicate is not None:
        matches = F.filter(matches, lambda match: predicate(match.value))
    return F.transform(matches, lambda match: span(match.start, match.end, F.lit(kind)))


def count_up_to(positions: Column, markers: Column) -> Column:
    """Count the ``markers`` at or before each of ``positions``. Neither array has to be sorted."""

    def entry(position: Column, source_index: Column) -> Column:
        return F.struct(position.alias("place"), source_index.alias("origin"))

    def count_entry(source_index: Column, n: Column) -> Column:
        return F.struct(source_index.alias("origin"), n.alias("n"))

    combined = F.concat(
        F.transform(markers, lambda marker: entry(marker, F.lit(-1))),
        F.transform(positions, entry),
    )
    ranked = F.transform(F.sort_array(combined), lambda x, n: count_entry(x.origin, n))
    ranked_positions = F.filter(ranked, lambda x: x.origin >= 0)
    marker_counts = F.transform(
        ranked_positions, lambda x, rank: count_entry(x.origin, x.n - rank)
    )
    return F.sort_array(marker_counts)["n"]


def count_overlapping(spans: Column, others: Column) -> Column:
    """Count the ``others`` that overlap each of ``spans``, using a sort-merge interval join.

    The count is the number that start before the span ends, minus those that end by its start.
    Both arguments are evaluated twice, so pass cheap expressions such as column references.
    """
    started = count_up_to(
        F.transform(spans["end"], lambda end: end - 1), others["start"]
    )
    ended = count_up_to(spans["start"], others["end"])
    return F.zip_with(started, ended, lambda n_started, n_ended: n_started - n_ended)


def filter_by_values(
    entries: Column, values: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Filter ``entries`` by applying ``predicate`` to the equal-length array ``values``."""
    masked = F.zip_with(
        entries, values, lambda entry, value: F.when(predicate(value), entry)
    )
    return F.filter(masked, lambda entry: entry.isNotNull())


def drop_overlapping_spans(spans: Column, others: Column) -> Column:
    """Return the spans that do not overlap any of ``others``."""
    return filter_by_values(spans, count_overlapping(spans, others), lambda n: n == 0)


def with_substrings(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call ``body`` with a function that slices ``text`` by start and end offset.

    Spark's ``substring`` scans UTF-8 text from the beginning on every call. This slices a
    fixed-width UTF-32 copy instead, so the cost depends only on the length of the slice.
    """

    def make_slicer(utf32: Column) -> Callable[[Column, Column], Column]:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        return slice_text

    return let(F.encode(text, "UTF-32"), lambda utf32: body(make_slicer(utf32)))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint ``start``/``end`` intervals."""

    def merge_intervals(starts: Column, ends: Column) -> Column:
        # With starts and ends sorted separately, a gap occurs where an end precedes the next start.
        lower = F.filter(
            starts, lambda pos, i: F.coalesce(F.get(ends, i - 1) < pos, F.lit(True))
        )
        upper = F.filter(
            ends, lambda pos, i: F.coalesce(pos < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            lower,
            upper,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    def sort_bounds(intervals: Column) -> Column:
        return F.struct(
            *(F.sort_array(intervals[name]).alias(name) for name in ("start", "end"))
        )

    return let(
        let(spans, sort_bounds),
        lambda bounds: merge_intervals(bounds.start, bounds.end),
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each merged span with ``replacement``. Null spans leave the text unchanged."""

    def join_segments(
        merged: Column, slice_text: Callable[[Column, Column], Column]
    ) -> Column:
        starts = F.array_prepend(merged["end"], 0)
        ends = F.array_append(merged["start"], F.length(text))
        return F.array_join(F.zip_with(starts, ends, slice_text), replacement)

    def apply_replacements(merged: Column) -> Column:
        replaced = with_substrings(
            text, lambda slice_text: join_segments(merged, slice_text)
        )
        return F.when(F.size(merged) > 0, replaced).otherwise(text)

    return let(merge_spans(spans), apply_replacements)


def _prefix_sums(steps: Column) -> Column:
    """Compute prefix sums by doubling: pass ``p`` adds the element ``2 ** p`` positions earlier."""

    def scan_pass(acc: Column, p: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), p)
        return F.transform(acc, lambda x, i: x + F.zeroifnull(F.get(acc, i - stride)))

    passes = F.sequence(F.lit(0), F.log2(F.size(steps)).cast("int"))
    return F.aggregate(passes, steps, scan_pass)
