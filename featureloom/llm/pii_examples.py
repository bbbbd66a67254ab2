"""Synthetic training data for the PII model, for corpora without annotations.

Random values in PII and non-PII formats are inserted into corpus excerpts, with and without
preceding cue words. This teaches the model which formats are PII on their own, which depend on
context, and what ordinary text in the corpus looks like. None of the values is real.
"""

import json
import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.llm.pii_candidates import CUES, NON_PII_CUES, luhn_sum
from featureloom.llm.rows import sample_by_lowest_draw, named, uniform_draw
from featureloom.llm.spans import let, span
from featureloom.plans.storage import materialize

# Format placeholders: each becomes a random character of its alphabet. ! is a Luhn check digit.
_ALPHABETS = {
    "#": "0123456789",
    "%": "0123456789abcdef",
    "*": "abcdefghijklmnopqrstuvwxyz",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
}

# Formats that are PII unless the context indicates otherwise.
_UNAMBIGUOUS_FORMATS = {
    "email": (
        "***** [at] ******* [dot] com",
        "***.******(at)*****.org",
        "****##[at]****[dot]de",
        "****** at ***** dot net",
        "*.***** at **** dot co dot uk",
        "***** @ *******.com",
    ),
    "ip": (
        "2001:%%%:%%%%::%%%%",
        "fe80::%%%:%%%%:%%%%:%%%%",
        "2%%%:%%%%:%%:%%%%:%%%%:%:%%%%:%%%%",
    ),
    "card": (
        "37## ###### ####!",
        "34############!",
        "4###.####.####.###!",
        "36##-######-###!",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "DE## #### #### #### #### ##",
        "GB## ^^^^ #### #### #### ##",
        "ES######################",
    ),
}

# Formats that are PII only when the context indicates it.
_AMBIGUOUS_FORMATS = {
    "email": ("***** at *******.com", "** at *****.org"),
    "card": ("#### #### #### ####", "################", "####-####-####-####"),
    "phone": ("##########", "###-####", "### ### ####", "0### #######", "########"),
    "ssn": ("#########", "### ## ####"),
    "birthdate": ("19##-0#-1#", "1#/0#/19##", "2#.0#.200#", "#/#/##"),
}

# Times, years, amounts, versions, ISBNs, coordinates and product codes.
_NON_PII_FORMATS = (
    "1#:3#:2#",
    "0#:1#:4#:##",
    "19##-20##",
    "20## 20## 20##",
    "$#######",
    "#####.##",
    "#####",
    "######",
    "## ### ###",
    "#.##.####",
    "978-#-###-#####-#",
    "##.######",
    "#############",
    "^^##########",
    "^^##^^^^####",
    "**########**",
    "## ## ##",
)

_CONNECTORS = (" ", ": ", " is ", " number ", " no. ", " me on ", " (new) ")
_EXCERPT_CHARS = 40


def generate_synthetic_examples(
    docs: DataFrame, *, text_column: str = "text", n_examples: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate about ``n_examples`` rows of ``text`` and PII ``spans`` for ``PiiModel.fit``.

    Excerpts are sampled from at most ``n_examples`` documents, and are empty if ``docs`` is empty.
    """
    text = F.coalesce(named(text_column), F.lit(""))
    excerpt_start = F.pmod(F.xxhash64(text), F.length(text) + 1).cast("int")
    excerpt = F.substring(text, excerpt_start, 2 * _EXCERPT_CHARS).alias("excerpt")
    excerpts = docs.select(excerpt, uniform_draw(seed, text).alias("draw"))
    sample = sample_by_lowest_draw(excerpts, n_examples - 1).drop("draw")
    contexts = materialize(
        sample.union(docs.sparkSession.sql("SELECT ''")).distinct(), "excerpts"
    )
    repeat_ids = F.sequence(
        F.lit(1), F.lit(math.ceil(n_examples / contexts.count() - 0.5))
    )

    def random_choice(
        options: Column, n_options: int | Column, *salt: Column
    ) -> Column:
        draw = F.xxhash64(F.lit(seed), "excerpt", "use", *salt)
        return options[F.pmod(draw, F.lit(n_options))]

    def fill_placeholder(symbol: Column, position: Column) -> Column:
        replacements = (
            F.when(
                symbol == key,
                random_choice(F.split(F.lit(chars), ""), len(chars), position),
            )
            for key, chars in _ALPHABETS.items()
        )
        return F.coalesce(*replacements, symbol)

    def fill_check_digit(value: Column) -> Column:
        check_digit = F.pmod(
            -luhn_sum(F.replace(value, F.lit("!"), F.lit("0"))), F.lit(10)
        )
        return F.replace(value, F.lit("!"), check_digit.cast("string"))

    templates = _build_templates()
    template_array = F.from_json(
        F.lit(json.dumps(templates)),
        "array<struct<kind: string, format: string, cues: array<string>>>",
    )
    repeated = contexts.withColumn("use", F.explode(repeat_ids))
    with_template = repeated.withColumn(
        "case", random_choice(template_array, len(templates))
    )
    cue = random_choice(F.col("case.cues"), F.size("case.cues"), F.lit("cue"))
    connector = random_choice(
        F.lit(list(_CONNECTORS)), len(_CONNECTORS), F.lit("connector")
    )
    cue_prefix = F.when(cue == "", "").otherwise(F.concat(cue, connector))
    random_value = F.array_join(
        F.transform(F.split("case.format", ""), fill_placeholder), ""
    )
    parts = with_template.select(
        "case.kind",
        F.concat(
            F.substring("excerpt", 1, _EXCERPT_CHARS), F.lit(" "), cue_prefix
        ).alias("before"),
        let(random_value, fill_check_digit).alias("value"),
        F.substring("excerpt", _EXCERPT_CHARS + 1, _EXCERPT_CHARS).alias("after"),
    )
    value_span = span(
        F.length("before"), F.length("before") + F.length("value"), F.col("kind")
    )
    return parts.select(
        F.concat("before", "value", F.lit(" "), "after").alias("text"),
        F.filter(
            F.array(value_span), lambda candidate: candidate.kind.isNotNull()
        ).alias("spans"),
    )


def _build_templates() -> list[dict]:
    """Combine each format with its possible cue words and resulting PII kind (None if not PII)."""
    no_cue, templates = ("",), []
    for kind, formats in _UNAMBIGUOUS_FORMATS.items():
        templates += product([kind], formats, [CUES[kind], no_cue])
        if kind in ("phone", "ssn"):
            templates += product([None], formats, [NON_PII_CUES])
    for kind, formats in _AMBIGUOUS_FORMATS.items():
        templates += product([kind], formats, [CUES[kind]])
        templates += product([None], formats, [NON_PII_CUES, no_cue])
    templates += product([None], _NON_PII_FORMATS, [NON_PII_CUES, no_cue])
    return [dict(zip(("kind", "format", "cues"), template)) for template in templates]
