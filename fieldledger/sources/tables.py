"""Readers for the input directory, which holds one Parquet file or directory named `<table>.parquet` per table."""

import json
from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from fieldledger import files
from fieldledger.sources.schemas import SOURCE_SCHEMAS, struct_array_ddl, to_ddl

_MEGABYTES_PER_TASK = 1
_MAX_SHUFFLE_MEGABYTES = 512


class SchemaMismatchError(ValueError):
    """Raised when a declared field is missing from a table or has a different type."""


def table_path(input_dir: str, table_name: str) -> str:
    return f"{str(input_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read a source table with its declared schema, or a target table with an inferred schema."""
    reader = (
        spark.read.schema(to_ddl(SOURCE_SCHEMAS[table_name]))
        if table_name in SOURCE_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(input_dir, table_name))


def read_table_repartitioned(
    spark: SparkSession, input_dir: str, table_name: str
) -> DataFrame:
    """Read a table and, if it is small, repartition it to parallelize expensive per-row processing.

    A table of a few megabytes is often a single Parquet row group, so it runs as one task, and it is
    cheap to shuffle. Larger tables already have enough input splits.
    """
    df = read_table(spark, input_dir, table_name)
    size_mb = files.size(spark, table_path(input_dir, table_name)) >> 20
    num_partitions = min(
        size_mb // _MEGABYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_mb <= _MAX_SHUFFLE_MEGABYTES
        else df
    )


def create_literal_df(
    spark: SparkSession, fields: dict[str, str], rows: Sequence[dict]
) -> DataFrame:
    """Create a small DataFrame from dicts, such as log entries. Unlike `createDataFrame`, this needs no Python worker."""
    rows_array = F.from_json(
        F.lit(json.dumps(list(rows), default=datetime.isoformat)),
        struct_array_ddl(fields),
    )
    df = spark.range(1, numPartitions=1).select(F.inline(rows_array))
    return df if rows else df.limit(0)


def _find_schema_mismatches(
    path: str, expected: DataType, actual: DataType | None
) -> Iterator[str]:
    if actual is None:
        yield f"{path} is missing"
    elif isinstance(expected, StructType) and isinstance(actual, StructType):
        for field in expected:
            actual_field_type = (
                actual[field.name].dataType if field.name in actual.names else None
            )
            yield from _find_schema_mismatches(
                f"{path}.{field.name}", field.dataType, actual_field_type
            )
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from _find_schema_mismatches(
            f"{path}[]", expected.elementType, actual.elementType
        )
    elif expected != actual:
        yield f"{path} is {actual.simpleString()}, not {expected.simpleString()}"


def validate_schema(spark: SparkSession, input_dir: str, table_name: str) -> None:
    """Raise if the files do not match the declared schema, since a missing field would silently be read as null."""
    actual_schema = spark.read.parquet(table_path(input_dir, table_name)).schema
    if mismatches := list(
        _find_schema_mismatches(
            table_name,
            DataType.fromDDL(to_ddl(SOURCE_SCHEMAS[table_name])),
            actual_schema,
        )
    ):
        raise SchemaMismatchError("; ".join(mismatches))
