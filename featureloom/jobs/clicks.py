"""A persisted ML pipeline that predicts click probability from raw impressions."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from featureloom.errors import NotEnoughRows
from featureloom.functions.vectors import vector_element
from featureloom.jobs.base import job, log
from featureloom.jobs.inputs import WEAK_REG_PARAM, load_labelled_impressions
from featureloom.operators.features.impute import Imputer
from featureloom.operators.features.scale import MinMaxScale
from featureloom.operators.features.tabular import FeatureEncoder
from featureloom.operators.models.classification import (
    logistic_regression,
    score_binary,
)
from featureloom.operators.stages import Stage
from featureloom.plans.storage import durable_path
from featureloom.sources.tables import read_table

_NUMERIC_COLUMNS = ["usable_bid", "usable_hour"]
_FINITE_FEATURES_SQL = """
SELECT *, IF(abs(bid) < double('inf'), bid, NULL) AS usable_bid, double(hour_of_day) AS usable_hour
FROM __THIS__
"""


def build_click_stages() -> list[Estimator | Transformer]:
    """Build the stages of the logistic regression click pipeline.

    Bid and hour are imputed and scaled; country and placement are one-hot encoded.
    """
    encoder_params = {
        "categorical": ["country", "placement"],
        "numeric": ["scaled"],
        "drop_last": False,
    }
    return [
        SQLTransformer(statement=_FINITE_FEATURES_SQL),
        Stage(Imputer, fit={"columns": _NUMERIC_COLUMNS, "default": 0.0}, transform={}),
        VectorAssembler(inputCols=_NUMERIC_COLUMNS, outputCol="numbers"),
        Stage(
            MinMaxScale,
            {"column": "numbers"},
            {"column": "numbers", "output": "scaled"},
        ),
        Stage(FeatureEncoder, fit=encoder_params, transform={}),
        logistic_regression(WEAK_REG_PARAM),
    ]


@job(
    "impression_id bigint, clicked double, country string, placement string, bid_scaled double, "
    "hour_scaled double, probability double, prediction int"
)
def stored_click_model(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[Estimator | Transformer] | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Fit and save the click pipeline, then reload it and score all impressions.

    Custom ``stages`` must output bid and hour in the ``scaled`` vector and end with a classifier
    for ``label``. The model is saved to ``model_path`` (default: warehouse), which must not exist.
    """
    train_df = load_labelled_impressions(spark, data_dir).withColumnRenamed(
        "clicked", "label"
    )
    if train_df.select("label").distinct().count() < 2:
        raise NotEnoughRows("A click model needs impressions with and without a click.")
    model_path = model_path or durable_path(spark, "click-model")
    Pipeline(stages=list(stages or build_click_stages())).fit(train_df).save(model_path)
    log.info("The click model is in %s.", model_path)

    impressions = read_table(spark, data_dir, "impressions")
    return score_binary(PipelineModel.load(model_path), impressions).withColumns(
        {
            "bid_scaled": vector_element("scaled", 0),
            "hour_scaled": vector_element("scaled", 1),
        }
    )
