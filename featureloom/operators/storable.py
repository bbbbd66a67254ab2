"""Persistence for fitted models, so they can be reused across Spark sessions."""

import importlib
import json
import pkgutil
from dataclasses import fields
from typing import ClassVar, Self
from uuid import uuid4

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from featureloom import operators
from featureloom.plans.files import SharedPath
from featureloom.plans.storage import SizedTable, read_sized

_METADATA_FILE = "model.json"


class Storable:
    """Mixin that adds ``save`` and ``load`` to a dataclass.

    Fields may be plain values, arrays, tables, ``pyspark.ml`` models or other ``Storable`` objects.
    Tables are stored as Parquet, so they can be any size. The JSON metadata file is written last
    and acts as a commit marker, so a partial save is never treated as a model.
    """

    kinds: ClassVar[dict[str, type]] = {}

    def __init_subclass__(cls) -> None:
        Storable.kinds[cls.__name__] = cls

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a saved model exists at ``path``."""
        return SharedPath(spark, f"{path}/{_METADATA_FILE}").exists()

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory that does not already contain one."""
        if self.is_saved(spark, path):
            raise FileExistsError(path)
        SharedPath(spark, f"{path}/{_METADATA_FILE}").publish_text(
            json.dumps(_serialize(self, path))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        metadata = json.loads(SharedPath(spark, f"{path}/{_METADATA_FILE}").read_text())
        model = _read(metadata, spark, path)
        if not isinstance(model, cls):
            raise TypeError(
                f"{path} holds a {type(model).__name__}, not a {cls.__name__}."
            )
        return model


def _serialize(value: object, path: str) -> object:
    """Convert a value to JSON metadata, writing tables and ML models to new subdirectories."""
    subdir = f"part-{uuid4().hex}"
    match value:
        case Storable():
            field_values = {
                field.name: getattr(value, field.name) for field in fields(value)
            }
            return {
                "kind": type(value).__name__,
                "fields": _serialize(field_values, path),
            }
        case SizedTable():
            value.df.write.parquet(f"{path}/{subdir}")
            return {"table": subdir, "schema": value.df.schema.jsonValue()}
        case Transformer():
            # PipelineModel records the stage's class, so the loader does not need to know it.
            PipelineModel([value]).save(f"{path}/{subdir}")
            return {"stage": subdir}
        case np.ndarray():
            return {"array": value.tolist()}
        case dict():
            return {
                "entries": {
                    key: _serialize(entry, path) for key, entry in value.items()
                }
            }
    return value


def _read(metadata: object, spark: SparkSession, path: str) -> object:
    match metadata:
        case {"kind": class_name, "fields": field_values}:
            return _resolve_class(class_name)(**_read(field_values, spark, path))
        case {"table": subdir, "schema": schema}:
            return read_sized(spark, f"{path}/{subdir}", StructType.fromJson(schema))
        case {"stage": subdir}:
            return PipelineModel.load(f"{path}/{subdir}").stages[0]
        case {"array": entries}:
            return np.array(entries)
        case {"entries": entries}:
            return {key: _read(entry, spark, path) for key, entry in entries.items()}
        case list():
            return tuple(metadata)
    return metadata


def _resolve_class(class_name: str) -> type[Storable]:
    """Look up a ``Storable`` subclass, importing all operator modules if it is not registered."""
    if class_name not in Storable.kinds:
        for module in pkgutil.walk_packages(
            operators.__path__, f"{operators.__name__}."
        ):
            importlib.import_module(module.name)
    return Storable.kinds[class_name]
