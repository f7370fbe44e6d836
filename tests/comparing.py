"""Helpers for comparing a job's result with its reference SQL."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldledger.expected import load_expected_sql


def query_duckdb(folder: Path | str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables of an input folder."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, float):
        return float(f"{value:.11g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def to_row_multiset(table: DataFrame | pa.Table) -> Counter:
    """Return a table's rows as a multiset, with timestamps in UTC and floats rounded to 11 significant digits."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return Counter(_normalize_value(row) for row in arrow_table.to_pylist())


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"array<{_normalize_type(data_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    extra = sorted(actual_rows - expected_rows, key=repr)
    missing = sorted(expected_rows - actual_rows, key=repr)
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} extra rows: {extra[:3]}\n{len(missing)} missing rows: {missing[:3]}"
        )


def assert_matches_sql(result: DataFrame, name: str, folder: Path | str) -> int:
    """Check column names, types and rows against the job's reference SQL, and return the row count."""
    actual = result.toArrow()
    expected = query_duckdb(folder, load_expected_sql(name))
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    assert_same_rows(actual, expected)
    return actual.num_rows
