"""Tests for high-confidence PII spans against reference regexes and the model on held-out text."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureloom.llm import queries
from featureloom.llm.boosting import BoostedTrees
from featureloom.llm.pii import PiiModel
from featureloom.llm.pii_examples import generate_synthetic_examples
from featureloom.llm.pu_learning import sigmoid
from tests.llm import corpus
from tests.llm.corpus import make_df, make_random_text
from tests.support import get_physical_plan

# All addresses and numbers in this file are synthetic test data.
LABELED_EXAMPLES = [
    ("Please call 202-555-0143 after lunch.", [("phone", "202-555-0143")]),
    ("My phone is 2025550143, thanks.", [("phone", "2025550143")]),
    ("Your order number 2025550143 has shipped.", []),
    ("The applicant gave 000-12-3456 on the form.", [("ssn", "000-12-3456")]),
    ("They were born 1901-02-13 in the north.", [("birthdate", "1901-02-13")]),
    ("The report was published 1901-02-13 in the north.", []),
    (
        "Ask nobody [at] example [dot] org for help.",
        [("email", "nobody [at] example [dot] org")],
    ),
    ("Have a look at example.com for more.", []),
    ("It came from 2001:db8:85a3::7334 twice.", [("ip", "2001:db8:85a3::7334")]),
    ("It began at 12:30:25 sharp, in 1998-2004.", []),
    ("😀 Dial +1 (202) 555-0143 now.", [("phone", "+1 (202) 555-0143")]),
]


def find_high_confidence_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        luhn_terms = (
            sum(divmod(d * (1 + n % 2), 10))
            for n, d in enumerate(extract_digits(value)[::-1])
        )
        return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda ip: max(map(int, ip.split("."))) <= 255),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda number: 8 <= len(extract_digits(number)) <= 15,
        ),
    }
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    docs = make_df(spark, [(n, make_random_text(n, 4)) for n in range(300)])
    path = tmp_path_factory.mktemp("pii")
    PiiModel.fit(generate_synthetic_examples(docs)).save(spark, str(path))
    return PiiModel.load(spark, str(path))


def test_context_disambiguates_identical_formats(spark, model):
    rows = model.scan(
        make_df(spark, [(None, text) for text, _ in LABELED_EXAMPLES])
    ).collect()
    actual = {
        row.text: [(s.kind, row.text[s.start : s.end]) for s in row.pii] for row in rows
    }
    assert actual == dict(LABELED_EXAMPLES)


def test_precision_and_recall_on_unseen_examples(spark, model):
    docs = make_df(spark, [(n, make_random_text(-n, 4)) for n in range(1, 200)])
    rows = model.scan(
        generate_synthetic_examples(docs, n_examples=1500, seed=1)
    ).collect()
    ambiguous_rows = [row for row in rows if not find_high_confidence_spans(row.text)]
    n_true_positives = sum(
        len({span[:3] for span in row.pii} & set(map(tuple, row.spans)))
        for row in ambiguous_rows
    )
    assert n_true_positives > 0.95 * sum(len(row.spans) for row in ambiguous_rows) > 400
    assert n_true_positives > 0.95 * sum(len(row.pii) for row in ambiguous_rows)


def test_high_confidence_spans_match_reference_on_random_fragments(spark, tmp_path):
    fragments = [
        "a",
        "x.y",
        "@",
        "@b.test",
        ".",
        "-",
        "_",
        " ",
        "+",
        "+1",
        "(",
        ")",
        "é😀",
        "\n",
        "٣",
    ]
    fragments += [
        "0",
        "25",
        "256",
        "000000000000007",
        "1.2.3",
        "4111 1111 1111 1111",
        "555-0143",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(600)] + [None, ""]
    rows = [*enumerate(texts), (0, texts[0])]
    make_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = queries.personal_data(spark, str(tmp_path)).collect()
    assert len(report) == len(rows) and all(
        sum(row[n] for row in report) for n in (1, 2, 3, 4)
    )
    for row in report:
        expected = find_high_confidence_spans(texts[row.doc_id] or "")
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [span for span in row.spans.split(",") if span in expected] == expected
        assert sum(row[1:5]) == len(expected)


def test_redacts_edge_case_and_very_long_texts(spark, model):
    clean_texts = [None, "", "plain", "a" * 300_000, "1" * 100_000]
    texts = [*clean_texts, "é a@b.test, " * 5_000, "a@b" + ".c" * 50_000]
    rows = sorted(
        model.redact(
            corpus.with_conflicting_columns(make_df(spark, enumerate(texts)))
        ).collect()
    )
    assert [row.text for row in rows] == [*clean_texts, "é [PII], " * 5_000, "[PII]"]
    corpus.assert_conflicting_columns_preserved(rows)


def test_handles_empty_input_and_scans_without_shuffle_or_python_udfs(spark, model):
    assert model.scan(make_df(spark, [])).collect() == []
    assert generate_synthetic_examples(make_df(spark, []), n_examples=50).count() == 50
    scanned_df = model.scan(spark.range(9).selectExpr("string(id) AS text"))
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(scanned_df))


def test_boosted_trees_learn_feature_interaction_and_are_calibrated(spark):
    rng = np.random.default_rng(2)
    features = rng.integers(0, 10, (6000, 3)).astype(float)
    probabilities = np.where((features[:, 0] > 2) ^ (features[:, 1] > 6), 0.9, 0.2)
    labels = (rng.random(6000) < probabilities).astype(int)
    trees = BoostedTrees.fit(features[:4000], labels[:4000], n_trees=5, depth=2)
    trees = trees.calibrated(features[4000:], labels[4000:])
    assert np.abs(sigmoid(trees.margins(features)) - probabilities).mean() < 0.03

    df = make_df(
        spark, enumerate(features[:50].tolist()), "n int, features array<double>"
    )
    predictions = sorted(df.select("n", trees.probability(F.col("features"))).collect())
    assert [row[1] for row in predictions] == pytest.approx(
        sigmoid(trees.margins(features[:50]))
    )
