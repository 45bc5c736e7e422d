"""Model persistence, so that every later batch of a corpus is scored by the same fitted model."""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from reviewlake.llm.pii.network import Weights
from reviewlake.llm.quality.classifier import QualityModel

Model = QualityModel | Weights

_MODEL_TYPES = (QualityModel, Weights)
_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "dtype": pa.string(),
        "shape": pa.list_(pa.int64()),
        "values": pa.list_(pa.float64()),
    }
)


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a quality classifier or PII tagger to a new directory as Parquet, one row per parameter."""
    arrays = {name: np.asarray(value) for name, value in model._asdict().items()}
    rows = [
        {
            "name": name,
            "dtype": array.dtype.name,
            "shape": array.shape,
            "values": array.astype(np.float64).ravel(),
        }
        for name, array in arrays.items()
    ]
    spark.createDataFrame(pa.Table.from_pylist(rows, _SCHEMA)).write.parquet(
        path, mode="errorifexists"
    )


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by `save_model`. It is bit-identical to the original and at most a few megabytes."""
    rows = spark.read.parquet(path).select(_SCHEMA.names).toArrow().to_pylist()
    parameters = {
        row["name"]: np.array(row["values"], row["dtype"]).reshape(row["shape"])[()]
        for row in rows
    }
    for model_type in _MODEL_TYPES:
        if parameters.keys() == set(model_type._fields):
            return model_type(**parameters)
    raise ValueError(
        f"{path} holds no whole model, only the parameters {sorted(parameters)}."
    )
