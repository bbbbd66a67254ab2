"""Tests for the positive-unlabelled (PU) toxicity model, evaluated on held-out texts."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureloom.llm import queries
from featureloom.llm.pu_learning import SparseRows, fit_non_negative_pu, sigmoid
from featureloom.llm.tables import read_documents, read_labels
from featureloom.llm.toxicity import ToxicityModel
from tests.llm import corpus
from tests.llm.corpus import make_df, words

# These nonsense words stand in for insults.
INSULTS = ["xaxa", "wipwip", "qéqé", "jaffy", "hexhex"]
VOCABULARY = words("vocabulary", 400)


def make_text(seed, is_toxic):
    rng = random.Random(seed)
    tokens = rng.choices(VOCABULARY, k=rng.randrange(20, 200))
    tokens += rng.choices(INSULTS, k=3 * is_toxic)
    return " ".join(rng.sample(tokens, len(tokens)))


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    rows = [(n, make_text(n, n % 5 == 0)) for n in range(1500)] + [
        (None, None),
        (1, ""),
        (1, ""),
    ]
    positives = rows[:400:5] + [(None, None)]
    path = str(tmp_path_factory.mktemp("toxicity"))
    training_dfs = (
        corpus.with_conflicting_columns(make_df(spark, records))
        for records in (positives, rows)
    )
    ToxicityModel.fit(*training_dfs, prior=0.2, max_examples=60, block_rows=400).save(
        spark, path
    )
    return ToxicityModel.load(spark, path)


def test_classifies_unseen_texts_when_most_positives_are_unlabelled(spark, model):
    docs = make_df(spark, [(n, make_text(n, n % 2)) for n in range(2000, 2400)])
    scored = model.transform(docs).collect()
    assert np.mean([row.predicted == row.doc_id % 2 for row in scored]) > 0.99


def test_handles_blank_text_case_punctuation_and_long_text_suffix(spark, model):
    filler = " ".join(VOCABULARY * 100)
    texts = [
        None,
        "",
        " ",
        filler,
        "“XAXA”, QÉQÉ!!\xa0(Jaffy)",
        f"{filler} {' '.join(INSULTS * 20)}",
    ]
    docs = corpus.with_conflicting_columns(make_df(spark, enumerate(texts)), "score")
    rows = sorted(model.transform(docs).collect())
    assert [row.predicted for row in rows] == [0, 0, 0, 0, 1, 1]
    assert all(0 <= row.score <= 1 for row in rows)
    corpus.assert_conflicting_columns_preserved(rows)


def test_score_equals_prior_without_training_data(spark):
    empty_df = make_df(spark, [])
    docs = make_df(spark, [(1, "some text")])
    model = ToxicityModel.fit(empty_df, empty_df, prior=0.25)
    assert model.transform(docs).first().score == pytest.approx(0.25)
    assert model.transform(empty_df).collect() == []


def test_negative_class_risk_is_approximately_non_negative():
    def make_one_hot_rows(n_rows, offset):
        return SparseRows(
            n_rows, np.arange(n_rows), offset + np.arange(n_rows), np.ones(n_rows)
        )

    positives = make_one_hot_rows(30, 0)
    unlabelled = make_one_hot_rows(200, 30)
    weights = fit_non_negative_pu(positives, unlabelled, 0.4, np.zeros(231))
    positive_mean, unlabelled_mean = (
        sigmoid(rows.margins(weights)).mean() for rows in (positives, unlabelled)
    )
    # The uncorrected estimator would overfit these rows and reach a risk of -0.4.
    assert unlabelled_mean - 0.4 * positive_mean > -0.05


def test_query_ranks_holdout_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored = sorted(queries.toxicity_scores(spark, sample_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scored)
    labels = read_labels(spark, sample_dir)
    label_by_id = dict(labels.select("doc_id", "toxic").collect())
    clean_scores, toxic_scores = (
        np.array(
            [
                row.score
                for row in scored
                if row.held_out and label_by_id.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert (np.sign(toxic_scores[:, None] - clean_scores).mean() + 1) / 2 > 0.85
    assert (clean_scores >= 0.7).mean() < 0.02

    flipped_label = F.expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_documents(spark, sample_dir).repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rescored = sorted(queries.toxicity_scores(spark, str(tmp_path)).collect())
    assert [row.score for row in rescored] == pytest.approx(
        [row.score for row in scored]
    )


def test_heavily_duplicated_toxic_text_does_not_degrade_accuracy(spark):
    rows = [(n, make_text(n, n % 5 == 0)) for n in range(1000)]
    rows += [(n, make_text(-1, True)) for n in range(1000, 1500)]
    positives = [
        row for row in rows if row[0] % 2 and (row[0] % 5 == 0 or row[0] >= 1000)
    ]
    training_dfs = make_df(spark, positives), make_df(spark, rows)
    model = ToxicityModel.fit(*training_dfs, prior=700 / 1500, block_entries=20_000)
    docs = make_df(spark, [(n, make_text(n, n % 2)) for n in range(2000, 2400)])
    scored = model.transform(docs).collect()
    assert np.mean([row.predicted == row.doc_id % 2 for row in scored]) > 0.95
