"""Cell-level search and column profiling for tables with any schema."""

from collections.abc import Callable, Sequence
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.values import (
    any_of,
    as_string,
    null_if_empty,
    quote_identifier,
)


def get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == "string"]


def _build_cell_array(columns: dict[str, Column]) -> Column:
    pairs = [
        F.struct(F.lit(name).alias("column_name"), value.alias("cell"))
        for name, value in columns.items()
    ]
    return F.array(*pairs)


def find_matching_cells(
    df: DataFrame, keep_columns: Sequence[str], predicate: Callable[[Column], Column]
) -> DataFrame:
    """Return `keep_columns`, `column_name` and `cell` for each string cell that satisfies `predicate`."""
    cells = _build_cell_array(
        {name: F.col(quote_identifier(name)) for name in get_string_columns(df)}
    )
    return df.select(*keep_columns, F.inline(cells)).filter(predicate(F.col("cell")))


def find_cells_containing(
    df: DataFrame, keep_columns: Sequence[str], substrings: Sequence[str]
) -> DataFrame:
    """Return the cells that contain any of `substrings`, in the format of `find_matching_cells`.

    A single search of the concatenated row filters out most rows first.
    """
    row_text = F.concat_ws("", *map(quote_identifier, get_string_columns(df)))
    candidates_df = df.filter(row_text.contains(commonprefix(list(substrings))))
    return find_matching_cells(
        candidates_df, keep_columns, lambda cell: any_of(map(cell.contains, substrings))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's fill rate, distinct value count and number of values that occur more than once."""
    cells_df = df.select(
        F.inline(
            _build_cell_array(
                {
                    name: null_if_empty(as_string(quote_identifier(name)))
                    for name in df.columns
                }
            )
        )
    )
    value_counts_df = cells_df.groupBy("column_name", "cell").agg(
        F.count("*").alias("records")
    )
    # Add a zero-count row per column so that an empty table still reports all of its columns.
    zero_counts_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name"), F.lit(0).alias("records")
    )
    is_filled = F.isnotnull("cell")
    stats_df = (
        value_counts_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("records").alias("row_count"),
            F.sum(F.when(is_filled, F.col("records")).otherwise(0)).alias("filled"),
            F.count("cell").alias("distinct_values"),
            F.count_if(is_filled & (F.col("records") > 1)).alias("repeated_values"),
        )
    )
    return stats_df.select(
        "column_name",
        "row_count",
        "filled",
        F.try_divide("filled", "row_count").alias("filled_share"),
        "distinct_values",
        "repeated_values",
        (
            (F.col("distinct_values") == F.col("row_count")) & (F.col("row_count") > 0)
        ).alias("is_identifier"),
    )
