"""Compare operators with brute-force results, forcing more partitions than these small inputs would normally get."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from fieldledger.operators import components, lookup, ordering
from fieldledger.operators.isolation import map_rows_capturing_errors
from fieldledger.operators.merge import match_to_target, merge_changes
from fieldledger.operators.ordering import (
    add_global_row_number,
    find_run_starts,
    add_exclusive_prefix_sums,
)
from fieldledger.operators.place_names import find_longest_name_matches
from tests.building import collect_sorted_rows


def reference_connected_components(edges: list[tuple]) -> list[tuple]:
    groups = []
    for edge in edges:
        overlapping = [group for group in groups if group & set(edge)]
        groups = [group for group in groups if group not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    return sorted((node, min(group)) for group in groups for node in group)


def test_connected_components_handles_long_chains_hubs_and_isolated_nodes(spark):
    rng = random.Random(1)
    shuffled = rng.sample(range(1000, 1400), 400)
    edges = [
        *itertools.pairwise(range(400)),
        *itertools.pairwise(shuffled),
        (5000, 5000),
        (-3, -3),
        (7, 8),
        (8, 7),
    ]
    edges += [(2999, leaf) for leaf in range(2000, 2400)]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)
    ]
    result_df = components.connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), partitions=5
    )
    assert collect_sorted_rows(
        result_df, "node", "component"
    ) == reference_connected_components(edges)


def test_string_components_are_labeled_by_minimum_in_code_point_order(spark):
    edges = [("b", "é"), ("é", "Z"), ("🐕", "￮"), ("10", "9")]
    result_df = components.connected_components(
        spark.createDataFrame(edges, "a string, b string")
    )
    assert collect_sorted_rows(
        result_df, "node", "component"
    ) == reference_connected_components(edges)


@pytest.mark.parametrize("chunks", [3, 40])
def test_runs_are_merged_across_chunk_boundaries(spark, monkeypatch, chunks):
    monkeypatch.setattr(ordering, "HOT_KEY_ROWS", 5)
    rng = random.Random(chunks)
    rows = [
        (1, time, "a" if time < 150 else rng.choice("aaaab")) for time in range(300)
    ]
    rows += [
        (key, time, rng.choice("ab"))
        for key in range(2, 30)
        for time in range(rng.randrange(1, 8))
    ]
    rows += [(30, 1, "copied")] * 100

    expected = []
    for key, key_rows in itertools.groupby(rows, lambda row: row[0]):
        starts = [
            next(run) for _, run in itertools.groupby(key_rows, lambda row: row[2])
        ]
        prev_values, next_starts = [None] + [row[2] for row in starts], [
            row[1] for row in starts[1:]
        ] + [None]
        expected += [
            (key, i + 1, row[1], prev_values[i], next_starts[i])
            for i, row in enumerate(starts)
        ]

    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key int, time int, value string"
    )
    result_df = find_run_starts(
        df, "key", ["time"], "value", F.floor(F.col("time") * chunks / 300)
    )
    assert (
        collect_sorted_rows(
            result_df, "key", "seq", "time", "previous_value", "next_start"
        )
        == expected
    )


def test_global_row_numbers_are_consecutive_across_chunks(spark):
    values = random.Random(1).sample(range(10_000), 500)
    df = spark.createDataFrame([(value,) for value in values], "value int")
    numbered_df, count = add_global_row_number(df, [F.desc("value")], "seq", chunks=7)
    assert (collect_sorted_rows(numbered_df, "seq", "value"), count) == (
        list(enumerate(sorted(values, reverse=True), 1)),
        500,
    )


def test_prefix_sums_accumulate_across_blocks(spark):
    rows = [
        (key, position, position % 5 or None)
        for key in (1, 2)
        for position in range(key, 60, key * 2 - 1)
    ]
    df = spark.createDataFrame(rows, "key int, position int, amount int")
    result_df = add_exclusive_prefix_sums(
        df, ["key"], "position", {"before": F.col("amount")}, block_size=8
    )
    expected = [
        (k, p, sum(a or 0 for key, position, a in rows if key == k and position < p))
        for k, p, _ in rows
    ]
    assert collect_sorted_rows(result_df, "key", "position", "before") == expected


def test_lookup_join_balances_hot_and_null_keys_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = session.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = session.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = lookup.join_lookup(skewed_df, lookup_df, "key", spread_by="id")

    assert collect_sorted_rows(joined_df, "id", "value") == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left"), "id", "value"
    )
    partition_sizes = collect_sorted_rows(
        joined_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert len(partition_sizes) == 8 and partition_sizes[-1] < 1.5 * partition_sizes[0]


@pytest.mark.parametrize("broadcast_bytes", [0, lookup.BROADCAST_BYTES])
def test_finds_longest_name_matches_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab🐕\n", k=rng.randrange(14))) for _ in range(150)]
    names = {
        (rng.choice("xy"), "".join(rng.choices("ab🐕\n", k=rng.randint(1, 6))))
        for _ in range(60)
    }
    expected = [
        (key, kind, max(matches, key=lambda name: (len(name), text.rfind(name))))
        for key, text in enumerate(texts)
        for kind in "xy"
        if (
            matches := [
                name for name_kind, name in names if name_kind == kind and name in text
            ]
        )
    ]
    df = spark.createDataFrame(enumerate(texts), "key int, text string")
    result_df = find_longest_name_matches(
        df, "key", "text", spark.createDataFrame(names, "kind string, name string")
    )
    assert collect_sorted_rows(result_df, "key", "kind", "name") == expected


def test_merge_updates_lowest_record_id_and_ignores_unknown_columns(spark):
    target_rows = [
        (2, "a", "old", "old"),
        (1, "a", "old", "old"),
        (None, "b", "old", "old"),
        (3, "", "old", "old"),
    ]
    target_df = spark.createDataFrame(
        target_rows, "record_id bigint, key string, `Kept.Value` string, erased string"
    )
    source_rows = [("a", None, None, 0), ("b", "", "new", 0), ("c", "new", None, 0)]
    source_df = spark.createDataFrame(
        source_rows, "key string, `kept.value` string, erased string, unknown int"
    )
    merged_df = merge_changes(
        target_df,
        match_to_target(source_df, target_df, "key"),
        "key",
        erasable=["erased"],
    )
    assert merged_df.columns == [*target_df.columns, "outcome"]
    assert collect_sorted_rows(
        merged_df, "key", "record_id", "`Kept.Value`", "erased", "outcome"
    ) == [
        ("", 3, "old", "old", "untouched"),
        ("a", 1, "old", None, "updated"),
        ("a", 2, "old", "old", "untouched"),
        ("b", None, "", "new", "updated"),
        ("c", None, "new", None, "created"),
    ]


def test_exceptions_and_wrong_return_types_are_isolated_per_row(spark):
    def transform_row(row: dict) -> object:
        return {1: "text", 2: None}.get(row["id"], 12 // row["id"])

    result_df = map_rows_capturing_errors(
        spark.range(5, numPartitions=1), "id", transform_row, "int"
    )
    expected = [
        (0, None, True),
        (1, None, True),
        (2, None, False),
        (3, 4, False),
        (4, 3, False),
    ]
    assert collect_sorted_rows(result_df, "id", "result", "failed") == expected
    assert result_df.first().error.startswith("ZeroDivisionError")


def test_medians_are_exact_for_hot_keys_null_keys_and_odd_or_even_counts(spark):
    rows = [("hot", value % 7) for value in range(5000)] + [
        ("odd", 1),
        ("odd", 9),
        ("odd", 2),
        ("none", None),
    ]
    df = spark.createDataFrame([*rows, (None, 1), (None, 4)], "key string, value long")
    result_df = ordering.compute_exact_medians(df, "key", "value")
    assert dict(result_df.collect()) == {"hot": 3, "odd": 2, None: 2.5}
