"""JSON serialization of quality models, so a fitted model can be reviewed and reused across corpora."""

import json
from dataclasses import asdict
from typing import Any

from pyspark.sql import SparkSession

from halfstar.llm.statistics import FEATURES
from halfstar.sources.folders import resolve_hadoop_path, read_marker, write_marker


def write_model(spark: SparkSession, model: Any, path: str) -> None:
    """Write a dataclass model's fields and the names of the features it indexes to a new JSON file at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{path} exists; a model is written to a new file.")
    content = {
        "kind": type(model).__name__,
        "features": FEATURES,
        "fields": asdict(model),
    }
    write_marker(spark, path, json.dumps(content, default=lambda array: array.tolist()))


def read_model_fields(
    spark: SparkSession, model_class: type, path: str
) -> dict[str, Any]:
    """Read the fields saved by `write_model`. Raise `ValueError` if the model class or features do not match."""
    content = json.loads(read_marker(spark, path) or "{}")
    if content.get("kind") != model_class.__name__:
        raise ValueError(f"No {model_class.__name__} can be read from {path}.")
    if tuple(content["features"]) != FEATURES:
        raise ValueError(
            f"The model at {path} was fitted on other features; fit it again."
        )
    return content["fields"]
