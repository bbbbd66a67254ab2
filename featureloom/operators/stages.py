"""Adapters for using the library's operators as ``pyspark.ml.Pipeline`` stages."""

import json
from collections.abc import Mapping

from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from featureloom.operators.storable import Storable
from featureloom.plans.files import SharedPath


class Stage(Estimator):
    """Estimator wrapping an operator class and keyword arguments for its ``fit`` and ``transform``.

    The ``transform`` arguments are saved with the fitted pipeline and must be JSON-serializable.
    """

    def __init__(
        self,
        kind: type[Storable],
        fit: Mapping[str, object],
        transform: Mapping[str, object],
    ):
        super().__init__()
        self._kind = kind
        self._fit_options = fit
        self._transform_options = transform

    def _fit(self, dataset: DataFrame) -> "FittedStage":
        return FittedStage(
            self._kind.fit(dataset, **self._fit_options), self._transform_options
        )


class FittedStage(Model, MLReadable, MLWritable):
    """Model wrapping a fitted ``operator``. Its tables are saved in the pipeline directory."""

    def __init__(self, operator: Storable, options: Mapping[str, object]):
        super().__init__()
        self.operator = operator
        self.options = dict(options)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.operator.transform(dataset, **self.options)

    def write(self) -> MLWriter:
        """Return the writer used by ``PipelineModel.save``."""
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return the reader used by ``PipelineModel.load``."""
        return _StageReader()


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.operator.save(self.sparkSession, f"{path}/operator")
        options_path = SharedPath(self.sparkSession, f"{path}/options.json")
        options_path.publish_text(json.dumps(self.instance.options))


class _StageReader(MLReader):
    def load(self, path: str) -> FittedStage:
        options_json = SharedPath(self.sparkSession, f"{path}/options.json").read_text()
        return FittedStage(
            Storable.load(self.sparkSession, f"{path}/operator"),
            json.loads(options_json),
        )
