"""Every model finds a planted signal, skips unusable rows and learns nothing from held-out ones."""

import numpy as np
import pytest

from featureloom.jobs import classification, similarity, streams
from featureloom.jobs.inputs import SENSOR_FEATURES
from tests import brute_force
from tests.planted_tables import make_synthetic_tables
from tests.support import assert_same_rows, rows, write_tables

# Each job with its table, the ids that it must score, and what to turn a held-out row into.
HELD_OUT_JOBS = {
    classification.logistic_multiclass: (
        "sensor_readings",
        [0, *range(600)],
        {6: -1e4},
    ),
    classification.decision_tree: ("sensor_readings", [0, *range(600)], {6: -1e4}),
    classification.random_forest: ("sensor_readings", [0, *range(600)], {6: -1e4}),
    classification.hashed_click_model: (
        "impressions",
        [0, *range(600)],
        {8: "new", 10: 1.0},
    ),
    classification.text_holdout_evaluation: (
        "text_samples",
        [-3, *(n for n in range(300) if n % 3)],
        {1: "rain unheard words", 2: 1.0},
    ),
    classification.pca_classifier: (
        "feature_vectors",
        list(range(300)),
        {1: {"width": 12, "slots": [0], "vals": [1e3]}, 2: 1.0},
    ),
}


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("planted"), **make_synthetic_tables())


@pytest.mark.parametrize("job", HELD_OUT_JOBS, ids=lambda job: job.__name__)
def test_held_out_rows_are_predicted_well_but_not_fitted(
    spark, planted_dir, tmp_path, job
):
    table, usable_ids, changes = HELD_OUT_JOBS[job]
    scored = job(spark, planted_dir).toPandas()
    key = scored.columns[0]
    held_out = scored[scored.split == "test"]
    assert sorted(scored[key]) == usable_ids
    assert (held_out.prediction == held_out.label).mean() >= 0.8

    def tampered(row):
        changed = changes if row[0] in held_out[key].values else {}
        return [changed.get(place, value) for place, value in enumerate(row)]

    other_dir = write_tables(
        tmp_path, **{table: list(map(tampered, make_synthetic_tables()[table]))}
    )
    trained_alike = (
        job(spark, other_dir).where("split = 'train'").select(key, "probability")
    )
    before = scored[scored.split == "train"][[key, "probability"]].itertuples(
        index=False
    )
    assert_same_rows(rows(trained_alike), before)


def test_the_click_model_weighs_the_telling_feature_and_not_the_constant_one(
    spark, planted_dir
):
    usable = [row for row in make_synthetic_tables()["impressions"] if row[0] >= 0]
    varying = np.array(
        [[hour, mobile, *user[:2]] for _, _, hour, mobile, user, *_ in usable]
    )
    best = brute_force.fit_logistic_regression(
        varying, np.array([row[-1] for row in usable]), 0.001
    )
    weights = classification.logistic_binary(spark, planted_dir).toPandas().coefficient
    assert list(weights) == pytest.approx([*best, 0.0], abs=1e-3)
    assert weights.iloc[-1] == 0


def test_fitted_values_are_those_of_newtons_method(spark, planted_dir):
    scored = classification.model_residuals(spark, planted_dir).toPandas()
    features = scored[list(SENSOR_FEATURES)].values
    weights = brute_force.fit_logistic_regression(features, scored.label.values)
    exact = brute_force.sigmoid(brute_force.with_intercept(features) @ weights)
    assert len(scored) == 601 and np.abs(scored.fitted - exact).max() < 0.01


def test_arriving_texts_get_the_label_of_their_topic(spark, planted_dir):
    scored = streams.stream_text_scoring(spark, planted_dir).where("sample_id >= 0")
    expected = [(n, n % 2) for n in range(0, 300, 3)]
    assert_same_rows(rows(scored.select("sample_id", "prediction")), expected)


def test_the_texts_nearest_in_meaning_are_of_the_same_topic(spark, planted_dir):
    nearest = similarity.embedded_text_neighbors(spark, planted_dir)
    expected = [(n, rank, float(n % 2)) for n in range(0, 300, 3) for rank in (1, 2)]
    assert_same_rows(
        rows(nearest.select("unlabelled_id", "neighbor_rank", "label")), expected
    )
