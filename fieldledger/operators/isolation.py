"""Apply a user-supplied Python function to every row, capturing per-row errors instead of failing the job."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

RowFunction = Callable[[dict[str, Any]], Any]


def map_rows_capturing_errors(
    df: DataFrame, key: str, func: RowFunction, result_type: str = "string"
) -> DataFrame:
    """Call `func` with each row as a dict, and return the key with `result`, `failed` and `error`.

    A row fails if the function raises or returns a value that does not match `result_type`. Its
    result is then null, and the other rows in its batch are unaffected.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)
    schema = (
        StructType([df.schema[key]])
        .add("result", spark_type)
        .add("failed", "boolean")
        .add("error", "string")
    )

    def process_row(row: dict[str, Any]) -> tuple[pa.Scalar | None, str | None]:
        try:
            return pa.scalar(func(row), arrow_type), None
        except Exception as error:
            return (
                None,
                f"{type(error).__name__}: {error}".encode(errors="replace").decode(),
            )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outcomes = [process_row(row) for row in batch.to_pylist()]
            results = pa.array([result for result, _ in outcomes], arrow_type)
            errors = pa.array([error for _, error in outcomes], pa.string())
            yield pa.record_batch(
                [batch.column(key), results, errors.is_valid(), errors],
                names=schema.names,
            )

    return df.mapInArrow(process_batches, schema)
