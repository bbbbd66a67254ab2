"""Classifier tests: holdout metrics, agreement with reference solvers, and degenerate labels."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureloom.errors import NothingToLearnFrom
from featureloom.jobs import classification as jobs
from featureloom.jobs import streams
from featureloom.jobs.inputs import SENSOR_FEATURES, texts
from featureloom.jobs.inputs_sql import (
    LABELLED_READINGS,
    frequency_index_sql,
    is_finite_list_sql,
    train_test_split_sql,
)
from featureloom.jobs.streams_sql import COMPLETE_LOGGER_RECORDS
from featureloom.operators.features.vectors import assemble
from featureloom.operators.models import classification as models
from featureloom.operators.models import evaluation
from featureloom.operators.models.text import TextClassifier
from tests import brute_force
from tests.support import assert_same_rows, rows, run_sql, values, write_tables

FEATURES = list(SENSOR_FEATURES)


def holdout_auc(scored):
    test = scored[scored.split == "test"]
    return brute_force.roc_auc(test.probability, test.label)


def assert_valid_scores(scored, key):
    splits = scored.groupby(key).split.agg(["first", "nunique"])
    assert (splits["nunique"] == 1).all()
    assert abs((splits["first"] == "train").sum() - 0.7 * len(splits)) <= 2 * math.sqrt(
        len(splits)
    )
    assert scored.probability.between(0, 1).all()
    assert (scored.prediction == (scored.probability > 0.5)).all()


def test_classifier_comparison_reports_split_sizes_and_holdout_auc(spark, sample_dir):
    report = jobs.classifier_comparison(spark, sample_dir).toPandas()
    query = f"SELECT {train_test_split_sql('reading_id')}, count(*) FROM ({LABELLED_READINGS}) GROUP BY ALL"
    sizes = dict(run_sql(sample_dir, query).fetchall())
    assert list(report.model) == [
        "logistic_regression",
        "decision_tree",
        "random_forest",
    ]
    assert (report.n_train == sizes["train"]).all() and (
        report.n_test == sizes["test"]
    ).all()
    assert report.auc.between(0.8, 0.995).all()


def test_click_model_minimizes_logistic_objective(spark, sample_dir):
    query = f"""
        SELECT clicked, hour_of_day, mobile, user_features[1], user_features[2], user_features[3]
        FROM impressions WHERE clicked IN (0, 1) AND isfinite(hour_of_day + mobile)
        AND {is_finite_list_sql("user_features", 3)}"""
    table = np.array(run_sql(sample_dir, query).fetchall())
    fit_args = table[:, 1:], table[:, 0], 0.001
    report = jobs.logistic_binary(spark, sample_dir).toPandas()
    min_loss = brute_force.logistic_objective(
        brute_force.fit_logistic_regression(*fit_args), *fit_args
    )
    assert list(report.term) == [
        "intercept",
        "hour_of_day",
        "mobile",
        "user_0",
        "user_1",
        "user_2",
    ]
    assert (report.n_rows == len(table)).all()
    assert (
        brute_force.logistic_objective(report.coefficient.values, *fit_args)
        <= min_loss * 1.001
    )


def test_residuals_match_maximum_likelihood_model(spark, sample_dir):
    scored = jobs.model_residuals(spark, sample_dir).toPandas()
    features = scored[FEATURES].values
    weights = brute_force.fit_logistic_regression(features, scored.label.values)
    expected = brute_force.sigmoid(brute_force.with_intercept(features) @ weights)
    assert np.abs(scored.fitted - expected).max() < 0.01
    assert np.allclose(scored.residual, scored.label - scored.fitted)
    assert abs(scored.residual.mean()) < 0.001


def test_multiclass_model_beats_majority_class_baseline(spark, sample_dir):
    scored = jobs.logistic_multiclass(spark, sample_dir).toPandas()
    label_query = f"""
        WITH used AS ({LABELLED_READINGS}) SELECT reading_id, number
        FROM used JOIN ({frequency_index_sql("used", "time_of_day")}) ON time_of_day = category"""
    labels = scored[["reading_id", "label"]].values.tolist()
    assert_same_rows(labels, run_sql(sample_dir, label_query).fetchall())
    test = scored[scored.split == "test"]
    assert (test.prediction == test.label).mean() >= (test.label == 0).mean() + 0.15
    assert scored.probability.between(1 / scored.label.nunique(), 1).all()


def test_tree_probabilities_match_training_positive_rate_per_leaf(spark, sample_dir):
    scored = jobs.decision_tree(spark, sample_dir).toPandas()
    positive_rates = scored[scored.split == "train"].groupby("leaf").label.mean()
    assert_valid_scores(scored, "reading_id")
    assert len(positive_rates) <= 8
    assert np.allclose(scored.probability, scored.leaf.map(positive_rates))
    assert holdout_auc(scored) >= 0.85


def test_forest_is_accurate_and_calibrated(spark, sample_dir):
    scored = jobs.random_forest(spark, sample_dir).toPandas()
    training = scored[scored.split == "train"]
    assert_valid_scores(scored, "reading_id")
    assert holdout_auc(scored) >= 0.87
    assert abs(training.probability.mean() - training.label.mean()) <= 0.03


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_tree_profile_counts_rows_per_node(spark, request, data):
    data_dir = request.getfixturevalue(data)
    readings = run_sql(
        data_dir,
        f"SELECT {', '.join(FEATURES)}, time_of_day != mode(time_of_day) "
        f"OVER () FROM ({LABELLED_READINGS})",
    ).fetchall()
    features = np.array(readings)[:, :-1]
    labels = np.array(readings)[:, -1]
    nodes = {
        node.path: node for node in jobs.tree_leaf_profile(spark, data_dir).collect()
    }

    node_masks = {"": np.ones(len(labels), bool)}
    n_errors = 0
    for path, node in sorted(nodes.items()):
        mask = node_masks[path]
        assert (node.n_rows, node.n_positive) == (mask.sum(), labels[mask].sum())
        assert node.n_rows > 0 and node.prediction == (labels[mask].mean() > 0.5)
        assert (node.node_count, node.depth) == (len(nodes), max(map(len, nodes)))
        if node.feature is None:
            n_errors += (labels[mask] != node.prediction).sum()
        else:
            goes_left = features[:, FEATURES.index(node.feature)] <= node.threshold
            node_masks[path + "L"], node_masks[path + "R"] = (
                mask & goes_left,
                mask & ~goes_left,
            )
    assert node_masks.keys() == nodes.keys()
    assert n_errors <= brute_force.count_greedy_tree_errors(
        features, labels, 3
    ) + 0.02 * len(labels)


@pytest.mark.parametrize(
    ("job", "key", "least_area"),
    [
        (jobs.hashed_click_model, "impression_id", 0.58),
        (jobs.text_holdout_evaluation, "sample_id", 0.7),
        (jobs.pca_classifier, "vector_id", 0.8),
    ],
    ids=["clicks", "texts", "vectors"],
)
def test_holdout_auc_is_better_than_chance(spark, sample_dir, job, key, least_area):
    scored = job(spark, sample_dir).toPandas()
    assert_valid_scores(scored, key)
    assert holdout_auc(scored) >= least_area


def test_text_classifier_fits_labels_and_streaming_matches_batch(spark, sample_dir):
    scored = jobs.text_classification(spark, sample_dir)
    labelled = scored.where("label IS NOT NULL").toPandas()
    assert (labelled.prediction == labelled.label).mean() >= 0.9
    batch_rows = rows(scored.where("label IS NULL").drop("label"))
    assert_same_rows(
        rows(streams.stream_text_scoring(spark, sample_dir)), batch_rows, 1e-6
    )


def test_ten_iterations_approximate_converged_text_classifier(spark, sample_dir):
    samples = texts(spark, sample_dir)
    unlabelled = samples.where("label IS NULL")
    early, converged = (
        dict(rows(model.transform(unlabelled).select("sample_id", "prediction")))
        for model in (TextClassifier.fit(samples, max_iter=n) for n in (10, 300))
    )
    assert (
        np.mean([early[sample_id] == converged[sample_id] for sample_id in converged])
        >= 0.8
    )


def test_text_scores_ignore_case_word_order_and_invalid_labels(spark, tmp_path):
    samples = [
        ("sun warm", 1.0),
        ("sun bright", 1.0),
        ("rain cold", 0.0),
        ("rain dark", 0.0),
        ("WARM Sun", None),
        ("warm sun", math.nan),
        ("cold rain", 2.0),
        ("never seen", None),
        (None, 1.0),
    ]
    data_dir = write_tables(
        tmp_path, text_samples=[(n, *s, "en") for n, s in enumerate(samples)]
    )
    scored = jobs.text_classification(spark, data_dir).orderBy("sample_id")
    probabilities = values(scored, "probability")
    assert values(scored, "label") == [1, 1, 0, 0, None, None, None, None]
    assert values(scored, "prediction")[:7] == [1, 1, 0, 0, 1, 1, 0]
    assert probabilities[0] == probabilities[4] == probabilities[5]


@pytest.mark.parametrize(
    "job",
    [
        jobs.decision_tree,
        jobs.random_forest,
        jobs.logistic_multiclass,
        jobs.hashed_click_model,
        jobs.text_holdout_evaluation,
        jobs.pca_classifier,
    ],
    ids=lambda job: job.__name__,
)
def test_edge_case_rows_get_valid_probabilities(spark, awkward_dir, job):
    probabilities = values(job(spark, awkward_dir), "probability")
    assert probabilities and all(0 <= probability <= 1 for probability in probabilities)


def test_texts_without_shared_terms_get_identical_scores(spark, tmp_path):
    samples = [(n, f"word{n}", float(n % 2), "en") for n in range(20)]
    scored = jobs.text_holdout_evaluation(
        spark, write_tables(tmp_path, text_samples=samples)
    )
    probabilities = values(scored, "probability")
    assert len(probabilities) == 20 and len(set(probabilities)) == 1


@pytest.mark.parametrize("label", [0, 1])
@pytest.mark.parametrize(
    "estimator",
    [models.logistic_regression, models.decision_tree, models.random_forest],
)
def test_single_class_model_always_predicts_that_class(spark, estimator, label):
    examples = assemble(spark.range(10).withColumn("label", F.lit(label)), ["id"])
    scored = models.score_binary(models.train(estimator(), examples), examples)
    assert (
        set(values(scored, "probability"))
        == set(values(scored, "prediction"))
        == {label}
    )


def test_logistic_reports_require_both_classes(spark, tmp_path):
    impression = ("XA", 1, 1.0, [1.0, 2.0, 3.0], 1.0, True, "1", "site", None, 1.0)
    data_dir = write_tables(tmp_path, impressions=[(n, *impression) for n in range(5)])
    assert jobs.logistic_binary(spark, data_dir).isEmpty()
    assert rows(jobs.roc_auc(spark, data_dir)) == [(5, 0, None)]
    assert rows(jobs.roc_curve(spark, data_dir)) == [(1.0, 5, 0, 1.0, None)]


@pytest.mark.usefixtures("any_limits")
def test_grouped_roc_auc_gives_ties_half_weight(spark):
    rng = np.random.default_rng(0)
    table = np.column_stack([rng.integers(0, high, 300) for high in (3, 40, 2)])
    scored = spark.createDataFrame(table.tolist(), "model int, score int, label int")
    auc_df = evaluation.roc_auc(scored, "score", "label", by=["model"]).select(
        "model", "auc"
    )
    expected = [
        (n, float(brute_force.roc_auc(*table[table[:, 0] == n, 1:].T)))
        for n in range(3)
    ]
    assert_same_rows(rows(auc_df), expected)


def test_roc_auc_rejects_non_binary_labels(spark):
    with pytest.raises(Exception, match="A label must be 0 or 1, got 2"):
        evaluation.roc_auc(spark.range(3), "id", "id").collect()


def test_text_classification_raises_without_labelled_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, text_samples=[(n, "some text", None, "en") for n in range(5)]
    )
    with pytest.raises(NothingToLearnFrom):
        jobs.text_classification(spark, data_dir)


def test_forest_is_independent_of_row_order_and_partitioning(spark):
    df = spark.range(25_000).selectExpr(
        "sin(id % 20000) AS a",
        "cos(id % 400) AS b",
        "int(a + b + sin(7 * id) > 0) AS label",
    )
    examples = assemble(df, ["a", "b"])
    coalesced_scores, repartitioned_scores = (
        models.score_binary(models.train(models.random_forest(3), train_df), examples)
        for train_df in (examples.coalesce(1), examples.repartition(7, "b"))
    )
    assert values(coalesced_scores, "probability") == values(
        repartitioned_scores, "probability"
    )
