"""Materialize a DataFrame to storage so that multiple consumers and retried tasks see the same rows."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldledger.session import new_scratch_path

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Reader and writer options that let data round-trip in each format.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": _TIMESTAMP_OPTIONS
    | {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


@dataclass(frozen=True)
class WriteResult:
    """A written dataset, with its row count and the metrics (`figures`) observed during the write."""

    path: str
    count: int
    figures: dict[str, Any]
    read: Callable[[], DataFrame]

    @cached_property
    def rows(self) -> DataFrame:
        return self.read()


def read_folders(
    spark: SparkSession,
    paths: list[str],
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(**FORMAT_OPTIONS[file_format])
        .load(paths, file_format)
    )


def write_with_metrics(
    rows: DataFrame,
    figures: dict[str, Column] | None,
    write_fn: Callable[[DataFrame], None],
) -> tuple[int, dict[str, Any]]:
    """Write rows, and return the row count and the aggregate metrics in `figures`, computed without an extra pass."""
    figures = figures or {}
    observation = Observation()
    metrics = [
        metric.alias(f"_{index}")
        for index, metric in enumerate([F.count("*"), *figures.values()])
    ]
    write_fn(rows.observe(observation, *metrics))
    row_count, *values = observation.get.values()
    return row_count, dict(zip(figures, values, strict=True))


def write_folder(
    rows: DataFrame,
    path: str,
    figures: dict[str, Column] | None = None,
    file_format: str = "parquet",
) -> WriteResult:
    """Write rows to a folder that must not already exist."""
    write_stats = write_with_metrics(
        rows,
        figures,
        lambda rows: rows.write.save(path, file_format, **FORMAT_OPTIONS[file_format]),
    )
    return WriteResult(
        path,
        *write_stats,
        partial(read_folders, rows.sparkSession, [path], rows.schema, file_format),
    )


def stage(rows: DataFrame, figures: dict[str, Column] | None = None) -> WriteResult:
    """Write rows to the shared scratch folder. This truncates lineage and gives Spark accurate size statistics."""
    return write_folder(rows, new_scratch_path(rows.sparkSession), figures)


def build_count_metrics(column_name: str, *values: str) -> dict[str, Column]:
    """Build one metric per value that counts the rows where the column equals that value."""
    column = F.col(column_name)
    return {value: F.count_if(column == value) for value in values}
