"""Classifiers over a ``features`` vector and a numeric ``label``.

Training is delegated to ``pyspark.ml``, whose solvers exchange only model-sized gradients and split
statistics. This module sets fixed seeds, caches the training data for as long as it is needed
and converts the scores to plain columns.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasSeed
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.errors import NotEnoughRows
from featureloom.functions.vectors import vector_element
from featureloom.operators.features.categories import CategoryIndex, most_frequent
from featureloom.operators.features.vectors import is_vector
from featureloom.operators.models.evaluation import roc_auc
from featureloom.operators.models.logistic import LogisticWeights
from featureloom.operators.split import DEFAULT_SEED, TEST, TRAIN, filter_split
from featureloom.plans.copies import repartition_by_content
from featureloom.plans.partitions import persisted
from featureloom.plans.storage import local_frame

COMPARISON_COLUMNS = (
    "model string, n_rows bigint, n_train bigint, n_test bigint, auc double"
)

# Each task sends a model-sized result on every iteration, so it needs at least this many rows to
# amortize the overhead.
_MIN_ROWS_PER_TASK = 20_000

# When repartitioning, create up to this many small tasks before growing them to the maximum size.
_N_SMALL_TASKS = 64
_MAX_ROWS_PER_TASK = 1_000_000


def logistic_regression(
    reg_param: float = 0.0, max_iter: int = 10
) -> LogisticRegression:
    """Create a logistic regression estimator with an L2 penalty on standardised features.

    The model is multinomial if there are more than two classes. Gradients use a tree aggregation of
    depth 3, so even a million tasks leave only about a hundred partial results for the final step.
    """
    return LogisticRegression(regParam=reg_param, maxIter=max_iter, aggregationDepth=3)


def decision_tree(
    max_depth: int = 3, seed: int = DEFAULT_SEED
) -> DecisionTreeClassifier:
    """Create a decision tree (Gini impurity, 32 bins per feature) that also outputs ``leaf``."""
    return DecisionTreeClassifier(maxDepth=max_depth, leafCol="leaf", seed=seed)


def random_forest(
    n_trees: int = 20, max_depth: int = 5, seed: int = DEFAULT_SEED
) -> RandomForestClassifier:
    """Create a random forest that averages class probabilities over bootstrapped Gini trees."""
    return RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=seed)


def standard_classifiers() -> dict[str, Estimator]:
    """Return the baseline estimators: logistic regression, a shallow tree and a random forest."""
    builders = logistic_regression, decision_tree, random_forest
    return {build.__name__: build() for build in builders}


def add_binary_label(df: DataFrame, column: str) -> DataFrame:
    """Add a binary ``label``: 0 for the most frequent value of ``column`` and 1 for all others."""
    return df.withColumn(
        "label", (F.col(column) != most_frequent(df, column)).cast("int")
    )


@dataclass(frozen=True)
class TrainingSet:
    """Cached ``features`` and ``label`` rows that can be reused to fit multiple models."""

    rows: DataFrame
    n_rows: int
    has_one_class: bool

    @classmethod
    @contextmanager
    def cached(cls, df: DataFrame) -> Iterator["TrainingSet"]:
        """Materialize and cache the training data for the duration of a ``with`` block."""
        with persisted(df.select("features", "label")) as train_df:
            n_rows, y_min, y_max = train_df.agg(
                F.count("*"), F.min("label"), F.max("label")
            ).first()
            if n_rows == 0:
                raise NotEnoughRows("There are no rows to train on.")
            # Setting the class count in the metadata saves each estimator a pass to infer it.
            label_metadata = {
                "ml_attr": {"type": "nominal", "num_vals": int(y_max) + 1}
            }
            coalesced_df = train_df.coalesce(n_rows // _MIN_ROWS_PER_TASK + 1)
            yield cls(
                coalesced_df.withMetadata("label", label_metadata),
                n_rows,
                y_min == y_max,
            )

    def fit_each(self, estimators: Mapping[str, Estimator]) -> dict[str, Model]:
        """Fit multiple models concurrently to improve cluster utilization.

        Trees sample per partition, so seeded estimators are fitted on data repartitioned by
        content. This makes their models reproducible across file layouts, clusters and retries.
        """
        spark = self.rows.sparkSession
        estimator_list = list(estimators.values())
        any_seeded = any(isinstance(estimator, HasSeed) for estimator in estimator_list)
        with (
            persisted(self._by_content()) if any_seeded else nullcontext()
        ) as repartitioned_df:

            def fit(estimator: Estimator) -> Model:
                return estimator.fit(
                    repartitioned_df if isinstance(estimator, HasSeed) else self.rows
                )

            return dict(zip(estimators, run_concurrently(spark, fit, estimator_list)))

    def _by_content(self) -> DataFrame:
        n_small = min(self.n_rows // _MIN_ROWS_PER_TASK, _N_SMALL_TASKS)
        return repartition_by_content(
            self.rows, max(n_small, self.n_rows // _MAX_ROWS_PER_TASK) + 1
        )


def run_concurrently[A, B](
    spark: SparkSession, func: Callable[[A], B], items: Sequence[A]
) -> list[B]:
    """Apply ``func`` to each item in a thread pool so that its Spark jobs run concurrently."""
    inherit_settings = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [pool.submit(inherit_settings(func), item) for item in items]
    return [future.result() for future in futures]


def train(estimator: Estimator, df: DataFrame) -> Model:
    """Fit a single classifier."""
    with TrainingSet.cached(df) as training_set:
        return training_set.fit_each({"model": estimator})["model"]


def score_binary(model: Model | LogisticWeights, df: DataFrame) -> DataFrame:
    """Add the ``probability`` of label 1 and a ``prediction`` that is 1 when it exceeds 0.5."""
    if isinstance(model, LogisticRegressionModel):
        model = LogisticWeights.of(model)
    scored_df = model.transform(df)
    if is_vector(scored_df, "probability"):
        # A tree trained only on label 0 has no probability entry for label 1.
        positive_prob = F.coalesce(vector_element("probability", 1), F.lit(0.0))
        scored_df = scored_df.withColumn("probability", positive_prob).drop(
            "rawPrediction"
        )
    return scored_df.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def score_multiclass(model: Model, df: DataFrame) -> DataFrame:
    """Add the ``probabilities`` of all classes, the ``prediction`` and its ``probability``."""
    return (
        model.transform(df)
        .withColumn("probabilities", vector_to_array(F.col("probability")))
        .withColumn("probability", F.array_max("probabilities"))
        .withColumn("prediction", F.col("prediction").cast("int"))
        .drop("rawPrediction")
    )


def score_models(
    models: Mapping[object, Model], df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Score ``df`` with every model in a single scan.

    Returns ``keep_cols`` and the ``probability`` of label 1 for each input row and ``model``.
    """
    scores = []
    for i, (name, model) in enumerate(models.items()):
        df = score_binary(model, df).select(
            *df.columns, F.col("probability").alias(f"_p{i}")
        )
        scores.append(
            F.struct(F.lit(name).alias("model"), F.col(f"_p{i}").alias("probability"))
        )
    return df.select(*keep_cols, F.inline(F.array(*scores)))


def class_probabilities(
    models: Mapping[str, Model], df: DataFrame, classes: CategoryIndex
) -> DataFrame:
    """Return one row per input row and ``class_name``, with one probability column per model.

    Classes with an index above the highest one a model saw in training get probability 0.
    """
    columns = df.columns
    for name, model in models.items():
        df = score_multiclass(model, df).select(
            *df.columns, F.col("probabilities").alias(name)
        )
    exploded_df = df.withColumn(
        "_class", F.explode(F.sequence(F.lit(0), F.lit(classes.size - 1)))
    )
    probs = (F.zeroifnull(F.get(name, "_class")).alias(name) for name in models)
    return classes.restore(exploded_df, "_class", "class_name").select(
        *columns, "class_name", *probs
    )


def compare_classifiers(
    estimators: Mapping[str, Estimator], df: DataFrame
) -> DataFrame:
    """Fit binary classifiers on the training split of ``df`` and evaluate them on the test split.

    Returns one row per ``model`` with ``n_rows``, ``n_train``, ``n_test`` and the held-out ``auc``.
    """
    with TrainingSet.cached(filter_split(df, TRAIN)) as training_set:
        models = training_set.fit_each(estimators)

    scores_df = score_models(models, filter_split(df, TEST), ["label"])
    auc_df = roc_auc(scores_df, "probability", "label", ["model"])
    results = {
        row.model: (row.n_positive + row.n_negative, row.auc)
        for row in auc_df.collect()
    }

    def build_report_row(name: str) -> tuple:
        n_test, auc = results.get(name, (0, None))
        return name, training_set.n_rows + n_test, training_set.n_rows, n_test, auc

    return local_frame(
        df.sparkSession, map(build_report_row, models), COMPARISON_COLUMNS
    )
