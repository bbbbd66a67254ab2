"""Test saved pipelines, class probabilities and cross-validation against NumPy."""

import hashlib
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from featureloom.jobs import classification, clicks
from featureloom.operators.models.text import TextClassifier
from featureloom.sources.tables import read_table
from tests import brute_force
from tests.support import run_sql, write_tables


def test_saved_click_model_approximates_converged_model(spark, sample_dir, tmp_path):
    scored = clicks.stored_click_model(
        spark, sample_dir, model_path=f"{tmp_path}/model"
    ).toPandas()
    impressions = read_table(spark, sample_dir, "impressions")
    is_training = scored.clicked.isin([0, 1]).values
    numeric = scored[["bid_scaled", "hour_scaled"]]
    assert len(scored) == impressions.count() and numeric.notna().all(axis=None)
    assert numeric[is_training].agg(["min", "max"]).values.tolist() == [[0, 0], [1, 1]]

    one_hot = pd.get_dummies(scored[["country", "placement"]]).values
    features = np.hstack([numeric, one_hot[:, one_hot[is_training].any(0)]])
    fit_args = features[is_training], scored.clicked.values[is_training], 0.001
    weights = brute_force.fit_logistic_regression(*fit_args)
    expected = brute_force.sigmoid(brute_force.with_intercept(features) @ weights)
    assert np.abs(scored.probability - expected).mean() < 0.005
    predictions = PipelineModel.load(f"{tmp_path}/model").transform(
        impressions.drop("clicked")
    )
    assert predictions.where("prediction = 1").count() == scored.prediction.sum()


def test_click_model_handles_non_finite_values_and_null_categories(spark, tmp_path):
    records = [
        (n, None, 3, None, None, math.inf, None, None, None, None, n % 2)
        for n in range(6)
    ]
    scored = clicks.stored_click_model(
        spark, write_tables(tmp_path, impressions=records)
    ).toPandas()
    assert np.allclose(
        scored[["bid_scaled", "hour_scaled", "probability"]], np.full((6, 3), 0.5)
    )


def test_each_model_returns_probabilities_for_all_classes(spark, sample_dir):
    scored = classification.sensor_class_probabilities(spark, sample_dir).toPandas()
    columns = ["p_logistic", "p_tree", "p_forest"]
    classes = scored.time_of_day.value_counts().index
    assert set(scored.class_name) == set(classes) and (scored[columns] >= 0).all(
        axis=None
    )
    assert np.allclose(scored.groupby("reading_id")[columns].mean(), 1 / len(classes))
    for name in classes[:3]:
        held_out = scored[(scored.split == "test") & (scored.class_name == name)]
        is_class = (held_out.time_of_day == name).astype(int)
        assert np.allclose(held_out[columns].mean(), is_class.mean(), rtol=0, atol=0.03)
        assert all(
            brute_force.roc_auc(held_out[column], is_class) > 0.7 for column in columns
        )


def test_cross_validation_scores_each_fold_and_refits_best_model(
    spark, sample_dir, tmp_path
):
    report = classification.text_cross_validation(
        spark, sample_dir, model_path=str(tmp_path)
    )
    report = report.toPandas()
    query = """
        SELECT sample_id, text, label FROM text_samples WHERE text NOT NULL AND label IN (0, 1)"""
    ids, texts, labels = map(np.array, zip(*run_sql(sample_dir, query).fetchall()))
    folds = np.array(
        [int(hashlib.md5(b"100:%d" % n).hexdigest()[:8], 16) % 3 for n in ids]
    )
    buckets = (
        [brute_force.hash_bucket(t, 20) for t in brute_force.whitespace_tokens(x)]
        for x in texts
    )
    counts = np.array(
        [np.bincount(np.array(indices, int), minlength=20) for indices in buckets]
    )

    assert len(report) == 12
    for row in report[report.n_slots == 20].itertuples():
        is_test = folds == row.fold
        weights = brute_force.fit_logistic_regression(
            counts[~is_test], labels[~is_test], row.reg_param
        )
        expected_auc = brute_force.roc_auc(
            counts[is_test] @ weights[1:], labels[is_test]
        )
        assert (row.n_train, row.n_test) == (sum(~is_test), sum(is_test))
        assert row.auc == pytest.approx(expected_auc, abs=0.05)
    chosen = report[report.chosen]
    assert len(chosen) == 3 and chosen.auc.mean() == pytest.approx(
        report.mean_auc.max()
    )
    assert (
        len(TextClassifier.load(spark, str(tmp_path)).model.weights)
        == chosen.n_slots.iloc[0]
    )
