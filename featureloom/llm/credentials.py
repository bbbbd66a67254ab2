"""Secret scanning with multi-part credential detection, using only built-in column functions.

Strong matches are secrets on their own. Other strings, such as a short password, a username or an
address, are sensitive only in combination. These are weak candidates: one is reported only if an
interval join finds a complementary span nearby and in the same scope. A scope is a paragraph or a
``[section]`` of a config file. Scopes never cross documents, so the join runs within each row and
the scan needs no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.llm.rows import named, restore, stash_input_columns
from featureloom.llm.spans import (
    drop_overlapping_spans,
    count_overlapping,
    count_up_to,
    filter_by_values,
    let,
    regex_matches,
    regex_spans,
    replace_spans,
    span,
)
from featureloom.plans.partitions import with_column_no_pushdown

# Strong kinds are always reported; linked kinds require a complementary span nearby.
STRONG_KINDS = ("assign", "access", "hex")
LINKED_KINDS = ("password", "key", "identifier", "endpoint")

# Patterns for the strong kinds.
_ASSIGNMENT_OPERATOR = r"""["']? *[:=] *["']?"""
_ASSIGNMENT = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_MIN_ASSIGNED_SECRET_LENGTH = 8
_ACCESS_KEY_ID = "AKIA[A-Z0-9]{12,}"
_LONG_HEX = "[0-9a-f]{32,}"

_SCOPE_BREAK = r"\n[ \t\r]*+(?:\n|\[[^\]\n]{1,80}\])"


@dataclass(frozen=True)
class _WeakFormat:
    """A regex ending in capture group 1 (the candidate) and a function that classifies a match."""

    pattern: str
    kind_of: Callable[[Column], Column]


# Config key names that indicate each weak kind.
_SETTING_NAMES = {
    "password": "password|passwd|passphrase|pwd|pass|secret|token|key|auth",
    "identifier": "username|user|uid|login|account|client_?id|key_?id",
    "endpoint": "hostname|host|server|endpoint",
}
_SETTING_VALUE = r"""(?![$<{*%]|\[REDACTED\])([^\s"',;]{3,}+)"""


def _classify_setting(match: Column) -> Column:
    kinds = (
        F.when(match.rlike(f"(?i)^(?:{names}){_ASSIGNMENT_OPERATOR}"), kind)
        for kind, names in _SETTING_NAMES.items()
    )
    return F.coalesce(*kinds)


def _classify_random_key(match: Column) -> Column:
    return F.when(
        match.rlike("[0-9]") & match.rlike("[a-z]") & match.rlike("[A-Z]"), "key"
    )


_WEAK_FORMATS = (
    _WeakFormat(
        rf"(?i)(?<![a-z])(?:{'|'.join(_SETTING_NAMES.values())}){_ASSIGNMENT_OPERATOR}{_SETTING_VALUE}",
        _classify_setting,
    ),
    # Random-looking strings, such as the 40-character secret paired with an access key id.
    _WeakFormat(r"(?<![\w+/.:-])([\w+/-]{24,}+={0,2})", _classify_random_key),
    _WeakFormat(r"(ASIA[A-Z0-9]{12,})", lambda _: F.lit("identifier")),
    # The three parts of scheme://user:password@host:port, and bare IPv4 addresses.
    _WeakFormat(r"://([^\s:/@]++)(?=:[^\s/@]++@)", lambda _: F.lit("identifier")),
    _WeakFormat(r"://[^\s:/@]*+:([^\s/@]++)(?=@)", lambda _: F.lit("password")),
    _WeakFormat(
        r"://(?:[^\s/@]++@)?+([\w.-]*\w(?::[0-9]{1,5})?)", lambda _: F.lit("endpoint")
    ),
    _WeakFormat(
        r"([0-9](?<![0-9.].)[0-9]{0,2}(?:\.[0-9]{1,3}){3}(?::[0-9]{1,5})?)(?!\.?[0-9])",
        lambda _: F.lit("endpoint"),
    ),
)

# The kinds that confirm each weak kind, in evaluation order. Secrets come first and can be
# confirmed by unreported candidates; identifiers and endpoints require a reported secret.
_COMPLEMENTS_BY_KIND = {
    "password": ("access", "identifier", "endpoint"),
    "key": ("access", "identifier"),
}
_SECRET_KINDS = ("assign", "hex", "password", "key")
_COMPANION_KINDS = ("identifier", "endpoint")


def scan_secrets(
    docs: DataFrame,
    *,
    text_column: str = "text",
    max_distance: int = 200,
    output: str = "secrets",
) -> DataFrame:
    """Scan each full text and add a column of secret spans, sorted by start, end and kind.

    Three kinds are always reported: ``assign`` (a password, secret, token or API key assigned a
    value of eight or more characters; the span includes the name), ``access`` (an access key id)
    and ``hex`` (32 or more hexadecimal digits). The following are also reported when the two spans
    are in the same scope and at most ``max_distance`` characters apart:

    - a ``password``, even a short one, near an identifier or endpoint;
    - a ``key`` (any random-looking string) near an identifier;
    - an ``identifier`` or ``endpoint`` near a reported secret.

    Spans of different kinds may overlap. Null or empty text yields no spans. Rows are scanned
    independently, so ids are not used and duplicate rows get identical results.
    """
    df = stash_input_columns(docs, text=F.coalesce(named(text_column), F.lit("")))
    return restore(_add_secret_spans(df, max_distance), docs, **{output: "secrets"})


def redact_secrets(
    docs: DataFrame,
    *,
    text_column: str = "text",
    max_distance: int = 200,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace ``scan_secrets`` spans with ``mask``. All rows are kept; null text stays null."""
    scanned = _add_secret_spans(
        stash_input_columns(docs, text=text_column), max_distance
    )
    redacted = replace_spans(F.col("text"), F.col("secrets"), mask)
    return restore(scanned, docs, **{text_column: redacted})


def _add_secret_spans(df: DataFrame, max_distance: int) -> DataFrame:
    text, strong, weak, candidates, confirmed = map(
        F.col, ("text", "strong", "weak", "parts", "sure")
    )
    weak_secrets = (
        _filter_by_nearby_complement(
            _filter_by_kind(candidates, (kind,)),
            _filter_by_kind(candidates, complements),
        )
        for kind, complements in _COMPLEMENTS_BY_KIND.items()
    )
    with_spans = (
        df.withColumns(
            {"strong": _find_strong_spans(text), "weak": _find_weak_spans(text)}
        )
        .withColumn("parts", F.concat(strong, drop_overlapping_spans(weak, strong)))
        .withColumn("parts", _add_scoped_intervals(text, candidates, max_distance))
        .withColumn(
            "sure", F.concat(_filter_by_kind(candidates, STRONG_KINDS), *weak_secrets)
        )
    )
    companions = _filter_by_nearby_complement(
        _filter_by_kind(candidates, _COMPANION_KINDS),
        _filter_by_kind(confirmed, _SECRET_KINDS),
    )
    return with_column_no_pushdown(
        with_spans, "secrets", F.sort_array(F.concat(confirmed, companions)["span"])
    )


def _find_strong_spans(text: Column) -> Column:
    def has_min_length(assignment: Column) -> Column:
        return (
            F.length(F.regexp_extract(assignment, _ASSIGNMENT, 2))
            >= _MIN_ASSIGNED_SECRET_LENGTH
        )

    return F.concat(
        regex_spans(text, _ASSIGNMENT, "assign", has_min_length),
        regex_spans(text, _ACCESS_KEY_ID, "access"),
        regex_spans(text, _LONG_HEX, "hex"),
    )


def _find_weak_spans(text: Column) -> Column:
    def find_candidates(weak_format: _WeakFormat) -> Column:
        matches = regex_matches(text, weak_format.pattern, last_group=1)
        return F.transform(
            matches, lambda m: span(m.start, m.end, weak_format.kind_of(m.value))
        )

    def deduplicate_sorted(spans: Column) -> Column:
        return F.filter(
            spans, lambda current, i: ~current.eqNullSafe(F.get(spans, i - 1))
        )

    candidates = F.concat(*map(find_candidates, _WEAK_FORMATS))
    sorted_spans = F.sort_array(
        F.filter(candidates, lambda candidate: candidate.kind.isNotNull())
    )
    return let(sorted_spans, deduplicate_sorted)


def _filter_by_nearby_complement(candidates: Column, complements: Column) -> Column:
    """Keep the candidates whose search window overlaps at least one of ``complements``."""
    overlap_counts = count_overlapping(candidates["reach"], complements["extent"])
    return filter_by_values(candidates, overlap_counts, lambda n: n > 0)


def _add_scoped_intervals(text: Column, spans: Column, max_distance: int) -> Column:
    """Add each ``span``'s interval (``extent``) and search window (``reach``), offset by scope.

    The offset prevents matches across scopes, so a single interval join handles all scopes.
    """

    def build_interval(text_span: Column, offset: Column, padding: int) -> Column:
        start = text_span.start + offset - padding
        end = text_span.end + offset + padding
        return F.struct(start.alias("start"), end.alias("end"))

    def add_intervals(text_span: Column, scope_id: Column) -> Column:
        offset = scope_id.cast("bigint") * (max_distance + 1)
        return F.struct(
            text_span.alias("span"),
            build_interval(text_span, offset, 0).alias("extent"),
            build_interval(text_span, offset, max_distance + 1).alias("reach"),
        )

    scope_ids = count_up_to(spans["start"], regex_matches(text, _SCOPE_BREAK)["start"])
    return F.when(
        F.size(spans) > 0, F.zip_with(spans, scope_ids, add_intervals)
    ).otherwise(F.array())


def _filter_by_kind(candidates: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(candidates, lambda candidate: candidate.span.kind.isin(*kinds))
