"""Deduplication and top-N selection per key.

Spark plans a filter on `row_number` as a window group limit that also runs before the shuffle. Each
task therefore emits only its local top rows per key, however skewed the key is. Unlike an aggregate
over a struct, this also lets the scan prune unused columns and nested fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.functions.values import Value

# Columns that sort landed rows by ingestion order.
ARRIVAL_ORDER = ("fetched_at", "row_id")


def descending(*names: str) -> list[Column]:
    return [F.desc(name) for name in names]


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Value],
    order_by: Sequence[Value],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows for each key, numbered from 1 in `rank_col`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[Value], order_by: Sequence[Value]
) -> DataFrame:
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def get_latest_records(df: DataFrame, *keys: Value) -> DataFrame:
    """Return the most recently ingested row for each key."""
    return first_per_key(df, keys, descending(*ARRIVAL_ORDER))


def drop_duplicates_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key, assuming that rows with the same key are exact duplicates."""
    return first_per_key(df, [key], [key])
