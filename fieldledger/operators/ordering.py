"""Row numbering and ordered scans that avoid moving a whole table, or a hot key, into a single task."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fieldledger.functions.values import Value, false_if_null
from fieldledger.operators.lookup import join_lookup_adaptive
from fieldledger.operators.staging import stage

# Number of consecutive positions that `add_exclusive_prefix_sums` sums in one block.
BLOCK_SIZE = 4096
# `find_run_starts` splits a key with more rows than this across tasks.
HOT_KEY_ROWS = 1_000_000


def find_range_index(key: Column, bounds: Sequence[int] | Sequence[str]) -> Column:
    """Count the sorted bounds that are less than or equal to the key, using binary search. A null key gives 0."""
    element_type = "string" if bounds and isinstance(bounds[0], str) else "bigint"
    bounds_array = F.from_json(F.lit(json.dumps(bounds)), f"array<{element_type}>")
    steps = [1 << power for power in range(len(bounds).bit_length(), -1, -1)]
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda index, step: F.when(
            F.get(bounds_array, index + step - 1) <= key, index + step
        ).otherwise(index),
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _assign_range_chunks(
    rows: DataFrame, order_by: Sequence[Value], chunks: int | None
) -> DataFrame:
    """Range-partition rows into chunks of roughly equal size, numbered in `_chunk`.

    The boundaries are sampled, so the result must be staged before it is reused. The input partition
    id breaks ties, which lets a boundary fall inside a large group of equal rows.
    """
    tagged_df = rows.withColumn("_origin", F.spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(
        *([chunks] if chunks else []), *order_by, "_origin"
    )
    return partitioned_df.drop("_origin").withColumn("_chunk", F.spark_partition_id())


def add_global_row_number(
    rows: DataFrame, order_by: Sequence[Value], name: str, chunks: int | None = None
) -> tuple[DataFrame, int]:
    """Number all rows from 1 in the given order, and return them with the row count."""
    sorted_df = _assign_range_chunks(rows, order_by, chunks).sortWithinPartitions(
        *order_by
    )
    staged = stage(sorted_df.withColumn("_place", F.monotonically_increasing_id()))

    # One row per chunk, so the collect is bounded by the number of partitions.
    chunk_stats = sorted(
        staged.rows.groupBy("_chunk").agg(F.count("*"), F.min("_place")).collect()
    )
    offsets = [0] * (chunk_stats[-1][0] + 1 if chunk_stats else 0)
    rows_before = 0
    for chunk, size, first_id in chunk_stats:
        offsets[chunk] = rows_before - first_id + 1
        rows_before += size

    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), "_chunk")
    return (
        staged.rows.withColumn(name, F.col("_place") + offset).drop("_chunk", "_place"),
        staged.count,
    )


def compute_exact_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Compute the exact `median` of each key's non-null values.

    Unlike `percentile`, this does not need to hold all of a key's values in one task.
    """
    numbered_df, _ = add_global_row_number(
        rows.select(key, value).filter(F.isnotnull(value)), [key, value], "_number"
    )
    bounds_sum = F.min("_number") + F.max("_number")
    midpoints = [
        F.call_function("div", bounds_sum + offset, F.lit(2)) for offset in (0, 1)
    ]
    midpoints_df = numbered_df.groupBy(key).agg(F.array(*midpoints).alias("_middles"))
    median_positions_df = midpoints_df.select(F.explode("_middles").alias("_number"))
    return (
        numbered_df.join(median_positions_df, "_number")
        .groupBy(key)
        .agg(F.avg(value).alias("median"))
    )


def add_exclusive_prefix_sums(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    amounts: Mapping[str, Column],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add a column for each entry in `amounts` with its sum over the key's rows at lower positions.

    `position` must be an integer that is unique within a key. Sums are computed within blocks of positions
    and then across block totals, so no window partition exceeds the block size or the number of blocks.
    """
    blocked_df = rows.withColumns(
        {"_block": F.floor(F.col(position) / block_size), **amounts}
    )
    block_window = _preceding_rows_window(
        Window.partitionBy(*keys, "_block").orderBy(position)
    )
    key_window = _preceding_rows_window(Window.partitionBy(*keys).orderBy("_block"))

    block_totals_df = blocked_df.groupBy(*keys, "_block").agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    block_offsets_df = block_totals_df.select(
        *keys,
        "_block",
        F.struct(*(F.sum(name).over(key_window).alias(name) for name in amounts)).alias(
            "_carried"
        ),
    )
    prefix_sums = {
        name: F.zeroifnull(f"_carried.{name}")
        + F.zeroifnull(F.sum(name).over(block_window))
        for name in amounts
    }
    return (
        blocked_df.join(block_offsets_df, [*keys, "_block"])
        .withColumns(prefix_sums)
        .drop("_block", "_carried")
    )


def find_run_starts(
    rows: DataFrame, key: str, order_by: Sequence[str], value: str, period: Column
) -> DataFrame:
    """Return the first row of every run of consecutive equal values within each key.

    Adds `seq` (the run's number within its key, from 1), `previous_value`, and `next_start` (the
    first `order_by` column of the next run). The key, ordering and value columns must not be null.

    The rows are shuffled once. A hot key is split into chunks by `period`, an integer that must be
    non-decreasing in sort order, and runs are then reconciled across chunk boundaries.
    """
    start = order_by[0]
    hot_keys = stage(
        rows.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > HOT_KEY_ROWS)
    )
    chunked_df = rows.withColumn("_chunk", F.lit(None).cast("long"))
    if hot_keys.count:
        flagged_df = join_lookup_adaptive(rows, hot_keys.rows, key, spread_by=start)
        chunked_df = flagged_df.withColumn(
            "_chunk", F.when(F.isnotnull("_rows"), period)
        ).drop("_rows")

    chunk_window = Window.partitionBy("_chunk", key).orderBy(*order_by)
    chunk_runs_df = (
        chunked_df.withColumn("previous_value", F.lag(value).over(chunk_window))
        .filter(~F.equal_null("previous_value", value))
        .withColumns(
            {
                "seq": F.row_number().over(chunk_window),
                "next_start": F.lead(start).over(chunk_window),
            }
        )
    )
    if not hot_keys.count:
        return chunk_runs_df.select(
            *rows.columns, F.col("seq").cast("long"), "previous_value", "next_start"
        )

    chunk_runs_df = stage(chunk_runs_df).rows
    joined_df = chunk_runs_df.join(
        stage(_compute_chunk_boundary_context(chunk_runs_df, key, start, value)).rows,
        ["_chunk", key],
        "left",
    )
    return joined_df.filter((F.col("seq") > 1) | ~false_if_null("_continues")).select(
        *rows.columns,
        (F.col("seq") + F.zeroifnull("_shift")).alias("seq"),
        F.ifnull("previous_value", "_value_before").alias("previous_value"),
        F.ifnull("next_start", "_start_after").alias("next_start"),
    )


def _compute_chunk_boundary_context(
    chunk_runs_df: DataFrame, key: str, start: str, value: str
) -> DataFrame:
    """For each chunk of a hot key, compute the values needed to reconcile its runs with the other chunks."""
    chunk_stats_df = (
        chunk_runs_df.filter(F.isnotnull("_chunk"))
        .groupBy("_chunk", key)
        .agg(
            F.count("*").alias("runs"),
            F.min_by(F.struct(value, start, "next_start"), "seq").alias("head"),
            F.max_by(value, "seq").alias("last_value"),
        )
    )
    asc_window = Window.partitionBy(key).orderBy("_chunk")
    desc_window = Window.partitionBy(key).orderBy(F.desc("_chunk"))
    boundaries_df = chunk_stats_df.withColumn(
        "_value_before", F.lag("last_value").over(asc_window)
    ).withColumn("_continues", F.equal_null("_value_before", f"head.{value}"))
    new_run_count = F.col("runs") - F.col("_continues").cast("int")
    first_new_start = F.when(F.col("_continues"), F.col("head.next_start")).otherwise(
        F.col(f"head.{start}")
    )
    return boundaries_df.select(
        "_chunk",
        key,
        "_value_before",
        "_continues",
        (F.sum(new_run_count).over(asc_window) - F.col("runs")).alias("_shift"),
        F.min(first_new_start)
        .over(_preceding_rows_window(desc_window))
        .alias("_start_after"),
    )
