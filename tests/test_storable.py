"""Every fitted model gives the same results after it has been stored and loaded."""

import inspect
import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.linalg import Vectors

from featureloom.operators.features.categories import CategoryIndex, restore_labels
from featureloom.operators.features.discretize import QuantileBuckets
from featureloom.operators.features.impute import Imputer
from featureloom.operators.features.one_hot import OneHot
from featureloom.operators.features.pca import PrincipalComponents
from featureloom.operators.features.scale import MaxAbsScale, MinMaxScale
from featureloom.operators.features.tabular import FormulaEncoder, TabularEncoder
from featureloom.operators.models.regression import LinearModel
from featureloom.operators.models.text import TextClassifier
from featureloom.operators.similarity.euclidean import PointIndex
from featureloom.operators.stages import Stage
from featureloom.operators.stats.chi_square import ChiSquareSelector
from featureloom.operators.text.tf_idf import SlotWeights, TermWeights
from featureloom.operators.text.vocabulary import Vocabulary
from featureloom.operators.text.word_vectors import WordVectors

# Each model with the arguments of its fit, the method that applies it and that method's arguments.
MODELS = [
    (CategoryIndex, ["text"], "transform", ["text", "out"]),
    (QuantileBuckets, ["x", 2], "transform", ["x", "out"]),
    (Imputer, [["x"]], "transform", []),
    (OneHot, [["id"]], "transform", [["out"]]),
    (PrincipalComponents, ["v", 2, 1], "transform", ["v", "out"]),
    (MinMaxScale, ["v"], "transform", ["v", "out"]),
    (MaxAbsScale, ["v"], "transform", ["v", "out"]),
    (TabularEncoder, ["sky", ["text"], ["id"]], "transform", []),
    (FormulaEncoder, ["label ~ sky + id"], "transform", []),
    (ChiSquareSelector, ["v", "label", 1], "transform", ["v", "out"]),
    (SlotWeights, ["v"], "transform", ["v", "out"]),
    (TermWeights, ["words"], "transform", ["id", "words"]),
    (Vocabulary, ["words"], "transform", ["id", "words", "out"]),
    (WordVectors, ["words", 2], "embed", [["id"], "words", "out"]),
    (LinearModel, [["id"], "label"], "transform", []),
    (TextClassifier, [], "transform", []),
]


@pytest.fixture
def examples(spark):
    table = [
        (0, "sun sun", "dry", 1.0, 0.1, Vectors.dense(1.0, 0.0)),
        (1, "sun rain", "dry", 0.0, math.nan, Vectors.dense(1.0, 0.0)),
        (2, "rain", "wet", 0.0, 7.0, Vectors.sparse(2, {1: -3.0})),
    ]
    df = spark.createDataFrame(table, ["id", "text", "sky", "label", "x", "v"])
    return df.selectExpr("*", "split(text, ' ') AS words").coalesce(1)


def collect_sorted_rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize(
    ("kind", "fitting", "method", "applying"),
    MODELS,
    ids=[row[0].__name__ for row in MODELS],
)
def test_a_loaded_model_equals_the_fitted_one(
    spark, examples, tmp_path, kind, fitting, method, applying
):
    fitted = kind.fit(examples, *fitting)
    fitted.save(spark, str(tmp_path))
    loaded = kind.load(spark, str(tmp_path))
    before, after = (
        getattr(model, method)(examples, *applying) for model in (fitted, loaded)
    )
    assert collect_sorted_rows(after) == collect_sorted_rows(before)


@pytest.mark.usefixtures("tiny_limits")
def test_a_loaded_model_reads_nothing_but_its_own_folder(spark, examples, tmp_path):
    CategoryIndex.fit(examples, "sky").save(spark, str(tmp_path))
    indexed = CategoryIndex.load(spark, str(tmp_path)).transform(
        examples, "sky", "number"
    )
    restored = restore_labels(indexed.drop("sky"), "number", "sky")
    assert all(str(tmp_path) in file for file in restored.inputFiles())
    assert collect_sorted_rows(restored.select("id", "sky")) == collect_sorted_rows(
        examples.select("id", "sky")
    )


def test_a_point_index_serves_another_session(spark, examples, tmp_path):
    index = PointIndex.build(examples, "id", "v", width=2, max_distance=1.0)
    index.save(spark, str(tmp_path))
    loaded = PointIndex.load(spark.newSession(), str(tmp_path))
    assert collect_sorted_rows(loaded.join(examples, "id", "v")) == collect_sorted_rows(
        index.join(examples, "id", "v")
    )


def test_a_model_of_another_kind_is_refused(spark, tmp_path):
    OneHot({"id": 1}).save(spark, str(tmp_path))
    with pytest.raises(TypeError, match="holds a OneHot, not a LinearModel"):
        LinearModel.load(spark, str(tmp_path))


def test_fitted_operators_chain_in_a_spark_pipeline_that_is_saved_whole(
    spark, examples, tmp_path
):
    def by_name(method, arguments):
        names = [
            name
            for name in inspect.signature(method).parameters
            if name not in ("self", "df")
        ]
        return dict(zip(names, arguments))

    stages, expected = [], examples
    for kind, fitting, method, applying in MODELS:
        if method == "transform" and "out" in applying:
            applying = [
                kind.__name__ if value == "out" else value for value in applying
            ]
            stages.append(
                Stage(
                    kind, by_name(kind.fit, fitting), by_name(kind.transform, applying)
                )
            )
            expected = kind.fit(examples, *fitting).transform(expected, *applying)
    Pipeline(stages=stages).fit(examples).save(f"{tmp_path}/pipeline")
    result = PipelineModel.load(f"{tmp_path}/pipeline").transform(examples)
    assert len(stages) == 8 and collect_sorted_rows(result) == collect_sorted_rows(
        expected
    )
    assert all(f"{tmp_path}/pipeline" in file for file in result.inputFiles())
