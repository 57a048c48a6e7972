"""Save and load model weights as a table with one row per tensor: `tensor`, `shape`, `weights`.

All models use this format, so the scoring jobs accept both externally supplied and newly trained
weights. Model size is independent of data volume, so the weights are safe to collect to the
driver.
"""

from collections.abc import Mapping
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.sources.tables import SCHEMAS
from wardflow.sources.workspace import store

Shapes = Mapping[str, tuple[int, ...]]
Tensors = dict[str, np.ndarray]


class TensorError(ValueError):
    """Raised when a stored tensor is missing or incompatible with the model."""


def load_tensors(weights_df: DataFrame, expected_shapes: Shapes) -> Tensors:
    """Load the named tensors as float64 arrays, validating them against the expected shapes."""
    rows = weights_df.filter(F.col("tensor").isin(*expected_shapes)).collect()
    tensors = {}
    for name, shape in expected_shapes.items():
        matches = [row for row in rows if row.tensor == name]
        if len(matches) != 1:
            raise TensorError(f"Expected one tensor {name}, found {len(matches)}")
        values = np.array(matches[0].weights, dtype=np.float64)
        if matches[0].shape != list(shape) or values.size != prod(shape):
            raise TensorError(
                f"Tensor {name} must have shape {list(shape)}, "
                f"but has shape {matches[0].shape} and {values.size} values"
            )
        if not np.isfinite(values).all():
            raise TensorError(f"Tensor {name} holds values that are not finite")
        tensors[name] = values.reshape(shape)
    return tensors


def save_tensors(spark: SparkSession, tensors: Tensors, path: str) -> DataFrame:
    """Write model weights, overwriting any existing model, and return the saved table."""
    table = pa.table(
        {
            "tensor": pa.array(list(tensors), pa.string()),
            "shape": pa.array(
                [t.shape for t in tensors.values()], pa.list_(pa.int32())
            ),
            "weights": pa.array(
                [t.ravel().astype(np.float64) for t in tensors.values()],
                pa.list_(pa.float64()),
            ),
        }
    )
    return store(
        spark.createDataFrame(table, SCHEMAS["model_weights"]).coalesce(1), path
    )
