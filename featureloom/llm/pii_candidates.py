"""Strict PII pattern matching, candidate span generation and candidate feature extraction."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.llm.spans import (
    drop_overlapping_spans,
    let,
    regex_spans,
    with_substrings,
)

CERTAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN_KINDS, "ssn", "iban", "birthdate")

# Strict patterns. The possessive quantifiers and lookbehinds do not change what matches; they keep
# matching linear and prevent stack overflows on very long runs of matching characters.
_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

# Loose patterns. They favor recall, so they overlap and produce many false positives.
_CANDIDATE_PATTERNS = {
    "email": (
        r"(?<![\w.+-])[\w.+-]{1,64}+(?: ?\[at\] ?| ?\(at\) ?| at | @ )[\w-]{1,63}+"
        r"(?:(?: ?\[dot\] ?| ?\(dot\) ?| dot |\.)[\w-]{2,63}+){1,4}"
    ),
    "ip": r"(?<![\w:])[0-9a-fA-F]{1,4}+(?::[0-9a-fA-F]{0,4}){2,7}(?![\w:])",
    "card": r"[0-9](?<![0-9].)(?:[ .-]?[0-9]){12,18}(?![0-9])",
    "phone": r"[(0-9](?<![0-9].)[0-9]{0,4}\)?(?:[ ./-]?[0-9]{2,4}){2,4}(?![0-9])",
    "ssn": r"[0-9](?<![0-9].)[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])",
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
    "birthdate": r"[0-9](?<![0-9].)[0-9]{0,3}[./-][0-9]{1,2}[./-][0-9]{2,4}(?![0-9])",
}

# Context keywords for each PII kind in English, German, French and Spanish, followed by keywords
# that indicate a number is not PII.
CUES = {
    "email": ("email", "e-mail", "mail", "write to", "contact", "courriel", "correo"),
    "ip": ("ip", "ipv6", "address", "client", "logged in from", "adresse", "dirección"),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer", "seguro social"),
    "iban": ("iban", "account", "transfer to", "konto", "compte", "cuenta"),
    "birthdate": (
        "born",
        "birth",
        "birthday",
        "dob",
        "geboren",
        "naissance",
        "nacimiento",
    ),
}
NON_PII_CUES = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "part",
    "isbn",
    "version",
    "build",
    "ticket",
    "total",
    "price",
    "published",
    "updated",
    "bestellung",
    "rechnung",
    "commande",
    "pedido",
)

_CONTEXT_CHARS = 32

# Each pattern is a feature: a match count within the candidate, or a match before, in or after it.
_CHAR_COUNT_PATTERNS = (
    "(?s).",
    "[0-9]",
    "[A-Za-z]",
    " ",
    "-",
    r"\.",
    ":",
    "/",
    r"[(\[]",
)
_LEFT_CONTEXT_PATTERNS = (r"\w\z", r"[$€£#]\s?\z", r"[0-9][ .,/-]\z")
_VALUE_PATTERNS = (
    "::",
    r"\bdot\b",
    "@",
    r"\A\(?0",
    r"\A[3-6]",
    r"\W(?:com|org|net|edu|gov|[a-z]{2})\z",
)
_RIGHT_CONTEXT_PATTERNS = (r"\A\w", r"\A[ .,/-][0-9]")


def luhn_sum(number: Column) -> Column:
    """Compute the Luhn sum of the digits in a string. Valid numbers give a multiple of ten."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    digits = F.regexp_extract_all(F.reverse(number), F.lit("[0-9]"), 0)
    return F.aggregate(
        F.transform(digits, weight_digit), F.lit(0), lambda acc, x: acc + x
    )


def add_candidates(texts: DataFrame) -> DataFrame:
    """Add ``certain`` (strict matches) and ``candidates`` columns derived from ``text``.

    Candidates are loose matches that overlap no strict match. Each has a ``span`` and ``features``.
    """
    text = F.col("text")
    loose_spans = F.concat(
        *(
            regex_spans(text, pattern, kind)
            for kind, pattern in _CANDIDATE_PATTERNS.items()
        )
    )
    return (
        texts.withColumns(
            {"certain": _find_certain_spans(text), "candidates": loose_spans}
        )
        .withColumn(
            "candidates", drop_overlapping_spans(F.col("candidates"), F.col("certain"))
        )
        .withColumn("candidates", _featurize_spans(text, F.col("candidates")))
    )


def _find_certain_spans(text: Column) -> Column:
    """Find email addresses, IPv4 addresses, valid card numbers and international phone numbers."""

    def count_digits(value: Column) -> Column:
        return F.regexp_count(value, F.lit("[0-9]"))

    def has_valid_octets(address: Column) -> Column:
        return F.forall(
            F.split(address, r"\."), lambda octet: octet.try_cast("int") <= 255
        )

    def is_valid_card(number: Column) -> Column:
        return count_digits(number).between(16, 19) & (luhn_sum(number) % 10 == 0)

    return F.concat(
        regex_spans(text, _EMAIL, "email"),
        regex_spans(text, _IP, "ip", has_valid_octets),
        regex_spans(text, _CARD, "card", is_valid_card),
        regex_spans(
            text, _PHONE, "phone", lambda number: count_digits(number).between(8, 15)
        ),
    )


def _featurize_spans(text: Column, spans: Column) -> Column:
    def featurize_span(
        span: Column, substring: Callable[[Column, Column], Column]
    ) -> Column:
        before = substring(
            F.greatest(span.start - _CONTEXT_CHARS, F.lit(0)), span.start
        )
        context = F.struct(
            F.lower(before).alias("before"),
            substring(span.start, span.end).alias("value"),
            substring(span.end, span.end + _CONTEXT_CHARS).alias("after"),
        )
        features = let(
            context,
            lambda ctx: _extract_features(span.kind, ctx.before, ctx.value, ctx.after),
        )
        return F.struct(span.alias("span"), features.alias("features"))

    featurized = with_substrings(
        text,
        lambda substring: F.transform(
            spans, lambda span: featurize_span(span, substring)
        ),
    )
    return F.when(F.size(spans) > 0, featurized).otherwise(F.array())


def _extract_features(
    kind: Column, before: Column, value: Column, after: Column
) -> Column:
    def get_cue_distance(cues: tuple[str, ...]) -> Column:
        cue_prefix = F.regexp_substr(
            before, F.lit(rf"(?s).*(?<!\pL)(?:{'|'.join(cues)})(?!\pL)")
        )
        return F.coalesce(
            F.length(before) - F.length(cue_prefix), F.lit(_CONTEXT_CHARS)
        )

    pii_cue_distance = F.coalesce(
        *(F.when(kind == name, get_cue_distance(cues)) for name, cues in CUES.items())
    )
    features = (
        *(kind == name for name in KINDS),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in _CHAR_COUNT_PATTERNS),
        *(value.rlike(pattern) for pattern in _VALUE_PATTERNS),
        luhn_sum(value) % 10 == 0,
        *(before.rlike(pattern) for pattern in _LEFT_CONTEXT_PATTERNS),
        *(after.rlike(pattern) for pattern in _RIGHT_CONTEXT_PATTERNS),
        pii_cue_distance,
        get_cue_distance(NON_PII_CUES),
    )
    return F.array(*(feature.cast("double") for feature in features))
