"""Jobs that train and evaluate time-of-day, click, text and vector classifiers.

Jobs with a ``split`` column fit their features and model on the training set only, then score all
rows, so the test set gives an unbiased estimate of model performance.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.errors import NotEnoughRows
from featureloom.functions.numeric import is_binary
from featureloom.functions.vectors import all_finite
from featureloom.jobs import inputs
from featureloom.jobs.base import fitting_for, job, log
from featureloom.jobs.inputs import (
    WEAK_REG_PARAM,
    N_COMPONENTS,
    SENSOR_FEATURES,
    VECTOR_WIDTH,
)
from featureloom.jobs.vectors import assemble_impressions
from featureloom.operators.features.categories import CategoryIndex
from featureloom.operators.features.hashing import hash_columns
from featureloom.operators.features.pca import PrincipalComponents
from featureloom.operators.features.tabular import TabularEncoder
from featureloom.operators.features.vectors import assemble
from featureloom.operators.models import classification as models
from featureloom.operators.models import evaluation, selection
from featureloom.operators.models.text import TextClassifier
from featureloom.operators.models.trees import profile_tree
from featureloom.operators.prepare import keep_finite
from featureloom.operators.split import TEST, TRAIN, assign_split, filter_split
from featureloom.operators.text.tokens import regex_tokenize
from featureloom.operators.text.vocabulary import Vocabulary
from featureloom.plans.storage import durable_path, local_frame, materialize

_READING_COLUMNS = "reading_id bigint, temperature double, solarpower double, rawdata double, pk double, label int"
_SCORE_COLUMNS = "split string, probability double, prediction int"


def _load_binary_period_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings as examples, labelled 0 for the most frequent time of day and 1 otherwise."""
    readings = inputs.load_labelled_readings(spark, data_dir)
    labelled = models.add_binary_label(readings, "time_of_day")
    return assemble(labelled, SENSOR_FEATURES)


def _load_multiclass_period_examples(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, CategoryIndex]:
    """Return train/test examples labelled by time of day, along with the fitted label index."""
    readings = inputs.load_labelled_readings(spark, data_dir)
    period_index = CategoryIndex.fit(readings, "time_of_day")
    labelled = period_index.number(readings, "time_of_day", "label")
    return assemble(assign_split(labelled, "reading_id"), SENSOR_FEATURES), period_index


def _train_and_score(estimator: Estimator, examples: DataFrame) -> DataFrame:
    """Fit a binary classifier on the training split and score all examples."""
    with fitting_for(examples):
        return models.score_binary(
            models.train(estimator, filter_split(examples, TRAIN)), examples
        )


def _fit_binary_classifier(
    estimator: Estimator, examples: DataFrame
) -> tuple[Model, int]:
    """Return the fitted model and row count. Both classes are required for meaningful weights."""
    with models.TrainingSet.cached(examples) as training_set:
        if training_set.has_one_class:
            raise NotEnoughRows("A logistic regression needs examples of both classes.")
        return estimator.fit(training_set.rows), training_set.n_rows


def _load_scored_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_finite(inputs.load_labelled_impressions(spark, data_dir), ["bid"])


@job("n_positive bigint, n_negative bigint, auc double")
def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC for click prediction, using the bid as the score."""
    return evaluation.roc_auc(_load_scored_bids(spark, data_dir), "bid", "clicked")


@job(
    "threshold double, true_positives bigint, false_positives bigint, tpr double, fpr double"
)
def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve for click prediction, using each distinct bid as a threshold."""
    return evaluation.roc_curve(_load_scored_bids(spark, data_dir), "bid", "clicked")


@job("term string, coefficient double, n_rows bigint")
def logistic_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate logistic regression coefficients for clicks from hour, device and user features."""
    impressions = keep_finite(
        inputs.load_labelled_impressions(spark, data_dir), ["mobile"]
    )
    impressions = impressions.filter(all_finite("user_features"))
    examples = assemble_impressions(impressions).withColumnRenamed("clicked", "label")
    model, n_rows = _fit_binary_classifier(
        models.logistic_regression(WEAK_REG_PARAM), examples
    )

    terms = ("intercept", "hour_of_day", "mobile", "user_0", "user_1", "user_2")
    weights = zip(terms, [model.intercept, *model.coefficients.toArray()], strict=True)
    return local_frame(
        spark, ((*pair, n_rows) for pair in weights), logistic_binary.columns
    )


@job(f"{_READING_COLUMNS}, split string, prediction int, probability double")
def logistic_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each reading's time of day from its numeric features with logistic regression."""
    examples, _ = _load_multiclass_period_examples(spark, data_dir)
    with fitting_for(examples):
        model = models.train(
            models.logistic_regression(), filter_split(examples, TRAIN)
        )
    return models.score_multiclass(model, examples)


@job(
    "reading_id bigint, temperature double, solarpower double, rawdata double, pk double, "
    "time_of_day string, split string, class_name string, p_logistic double, p_tree double, "
    "p_forest double"
)
def sensor_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict time-of-day class probabilities for each reading with three classifiers."""
    examples, period_index = _load_multiclass_period_examples(spark, data_dir)
    estimators = {
        "p_logistic": models.logistic_regression().setFamily("multinomial"),
        "p_tree": models.decision_tree(),
        "p_forest": models.random_forest(),
    }
    with models.TrainingSet.cached(filter_split(examples, TRAIN)) as training_set:
        if training_set.has_one_class:
            raise NotEnoughRows("The training rows are all from one period.")
        return models.class_probabilities(
            training_set.fit_each(estimators), examples, period_index
        )


@job(f"{_READING_COLUMNS}, split string, leaf int, probability double, prediction int")
def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the most frequent time of day vs. the rest with a depth-3 decision tree."""
    examples = assign_split(_load_binary_period_examples(spark, data_dir), "reading_id")
    return _train_and_score(models.decision_tree(), examples)


@job(f"{_READING_COLUMNS}, {_SCORE_COLUMNS}")
def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the most frequent time of day vs. the rest with a 20-tree random forest."""
    examples = assign_split(_load_binary_period_examples(spark, data_dir), "reading_id")
    return _train_and_score(models.random_forest(), examples)


@job(models.COMPARISON_COLUMNS)
def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test ROC AUC of three classifiers using sensor model and numeric features."""
    readings = assign_split(
        inputs.load_labelled_readings(spark, data_dir), "reading_id"
    )
    train_df = filter_split(readings, TRAIN)
    encoder = TabularEncoder.fit(
        train_df, "time_of_day", ["sensor_model"], SENSOR_FEATURES
    )
    is_other_period = ~F.col("label").eqNullSafe(0)
    examples = encoder.transform(readings).withColumn(
        "label", is_other_period.cast("int")
    )
    return models.compare_classifiers(models.standard_classifiers(), examples)


@job(f"{_READING_COLUMNS}, fitted double, residual double")
def model_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-reading residuals of a converged logistic regression for time of day."""
    examples = _load_binary_period_examples(spark, data_dir)
    model, _ = _fit_binary_classifier(
        models.logistic_regression(max_iter=100), examples
    )
    scored = models.score_binary(model, examples).withColumnRenamed(
        "probability", "fitted"
    )
    return scored.withColumn("residual", F.col("label") - F.col("fitted"))


@job(
    "path string, feature string, threshold double, n_rows bigint, n_positive bigint, "
    "prediction int, node_count int, depth int"
)
def tree_leaf_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the splits and per-node class distribution of a time-of-day decision tree."""
    examples = _load_binary_period_examples(spark, data_dir)
    return profile_tree(
        models.train(models.decision_tree(), examples), examples, SENSOR_FEATURES
    )


@job(f"impression_id bigint, label int, {_SCORE_COLUMNS}")
def hashed_click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict clicks using feature hashing, so unseen publishers need no new encoding."""
    impressions = inputs.load_labelled_impressions(spark, data_dir).withColumnRenamed(
        "clicked", "label"
    )
    hashed = hash_columns(impressions, inputs.HASHED_IMPRESSION_COLUMNS)
    examples = assign_split(hashed, "impression_id")
    return _train_and_score(models.logistic_regression(WEAK_REG_PARAM), examples)


@job("sample_id bigint, label int, probability double, prediction int")
def text_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the labelled texts and score all texts, including unlabelled ones."""
    samples = inputs.texts(spark, data_dir)
    with fitting_for(samples):
        scored = TextClassifier.fit(samples, WEAK_REG_PARAM).transform(samples)
    return scored.withColumn("label", F.when(is_binary("label"), F.col("label")))


@job(f"sample_id bigint, label int, {_SCORE_COLUMNS}")
def text_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score labelled texts with a vocabulary-based classifier and log its test ROC AUC."""
    scored = _score_texts(spark, data_dir)
    log.info(
        "ROC area on the held-out texts: %s.", _compute_test_auc(scored).first().auc
    )
    return scored


@job("n_positive bigint, n_negative bigint, auc double")
def text_holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test ROC AUC of the vocabulary-based text classifier."""
    return _compute_test_auc(_score_texts(spark, data_dir))


def _compute_test_auc(scored: DataFrame) -> DataFrame:
    return evaluation.roc_auc(filter_split(scored, TEST), "probability", "label")


def _score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = inputs.texts(spark, data_dir).filter(is_binary("label"))
    samples = assign_split(regex_tokenize(labelled, "text", "terms"), "sample_id")
    vocabulary = Vocabulary.fit(
        filter_split(samples, TRAIN), "terms", min_df=inputs.MIN_DOC_FREQUENCY
    )
    examples = vocabulary.transform(samples, "sample_id", "terms", "features")
    scored = _train_and_score(models.logistic_regression(WEAK_REG_PARAM), examples)

    columns = ["sample_id", "label", "split", "probability", "prediction"]
    return materialize(scored.select(*columns), "text-scores")


@job(selection.REPORT_COLUMNS)
def text_cross_validation(
    spark: SparkSession,
    data_dir: str,
    widths: Sequence[int] = (20, 2**18),
    reg_params: Sequence[float] = (WEAK_REG_PARAM, 100.0),
    model_path: str | None = None,
) -> DataFrame:
    """Tune the text classifier's feature width and regularization with 3-fold cross-validation.

    The best model is refit on all labelled texts and saved to ``model_path`` (default: warehouse).
    """
    samples = inputs.texts(spark, data_dir)
    cv_result = selection.cross_validate_text(samples, "sample_id", widths, reg_params)
    model_path = model_path or durable_path(spark, "text-model")
    cv_result.model.save(spark, model_path)
    log.info("The chosen text model is in %s.", model_path)
    return cv_result.report


@job(f"vector_id bigint, label int, {_SCORE_COLUMNS}")
def pca_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify feature vectors using their top three principal components."""
    labelled = inputs.load_feature_arrays(spark, data_dir, VECTOR_WIDTH).filter(
        is_binary("label")
    )
    vectors = assign_split(labelled, "vector_id")
    train_df = filter_split(vectors, TRAIN)
    with fitting_for(vectors):
        pca = PrincipalComponents.fit(train_df, "features", VECTOR_WIDTH, N_COMPONENTS)
    examples = pca.transform(vectors, "features", "features")
    return _train_and_score(models.logistic_regression(WEAK_REG_PARAM), examples)
