"""Helpers for cleaning embedding columns in Spark and converting them to NumPy matrices within a task."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType


def is_finite(vector_col: str) -> Column:
    """Return whether a vector is non-null and contains only finite numbers."""
    return F.ifnull(
        F.forall(vector_col, lambda element: F.abs(element.cast("double")) < math.inf),
        F.lit(False),
    )


def has_integer_elements(df: DataFrame, vector_col: str) -> bool:
    return isinstance(df.schema[vector_col].dataType.elementType, IntegralType)


def filter_and_pad_vectors(df: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Keep rows with finite vectors and zero-pad each vector to the maximum length."""
    finite_df = df.filter(is_finite(vector_col))
    min_length, max_length = finite_df.agg(
        F.min(F.size(vector_col)), F.max(F.size(vector_col))
    ).first()
    if min_length == max_length:
        return finite_df
    zero = F.lit(0).cast(df.schema[vector_col].dataType.elementType)
    return finite_df.withColumn(
        vector_col,
        F.concat(vector_col, F.array_repeat(zero, max_length - F.size(vector_col))),
    )


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert one or more equal-length vectors to a matrix with one row per vector."""
    return pc.list_flatten(vectors).to_numpy().astype(dtype).reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row. Inverse of `to_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
