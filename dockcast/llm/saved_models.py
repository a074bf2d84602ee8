"""Model persistence, so that a model fitted once on a labelled corpus can be reused on other corpora."""

from collections.abc import Callable
from dataclasses import fields
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from dockcast.llm.language import LanguageProfiles
from dockcast.llm.ordinal import OrdinalModel
from dockcast.stores.versions import VersionedFolder


def _to_json(value: Any) -> Any:
    if isinstance(value, np.ndarray):
        return {
            "type": value.dtype.name,
            "shape": value.shape,
            "values": value.ravel().tolist(),
        }
    return value


def _from_json(value: Any) -> Any:
    if isinstance(value, dict):
        return np.array(value["values"], value["type"]).reshape(value["shape"])
    return tuple(value) if isinstance(value, list) else value


def save_model(
    spark: SparkSession, model: LanguageProfiles | OrdinalModel, model_dir: str
) -> None:
    """Publish the model as a new version in ``model_dir``. It is stored as JSON, so loading it executes no code."""
    serialized = {
        field.name: _to_json(getattr(model, field.name)) for field in fields(model)
    }
    with VersionedFolder(spark, model_dir).publish(
        {"kind": type(model).__name__, "fields": serialized}
    ):
        pass


def load_model[Model](
    spark: SparkSession, model_class: type[Model], model_dir: str
) -> Model:
    """Load the latest model exactly as it was saved. Raise ``ValueError`` if it is not a ``model_class``."""
    versions = VersionedFolder(spark, model_dir)
    manifest = versions.manifest(versions.latest())
    if manifest.get("kind") != model_class.__name__:
        raise ValueError(f"{model_dir} holds no {model_class.__name__}")
    return model_class(
        **{name: _from_json(value) for name, value in manifest["fields"].items()}
    )


def load_or_fit[Model](
    spark: SparkSession,
    model_class: type[Model],
    model_dir: str | None,
    fit: Callable[[], Model],
) -> Model:
    """Load the model from ``model_dir``, or fit a new one and save it there unless it had no training data."""
    if model_dir and VersionedFolder(spark, model_dir).exists():
        return load_model(spark, model_class, model_dir)
    model = fit()
    if model_dir and not model.is_blank:
        save_model(spark, model, model_dir)
    return model
