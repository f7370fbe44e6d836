"""Test that the feed archive stores each row once and that queries for recent changes prune older partitions."""

import random
import re
from pathlib import Path

import fieldledger
from fieldledger.plans.jobs.archive import ARCHIVE_TABLE
from tests.awkward import generate_edge_case_tables
from tests.building import add_input_file, at, collect_sorted_rows
from tests.comparing import assert_matches_sql, assert_same_rows, query_duckdb


def corrupt_files(*directories: str) -> list[Path]:
    """Corrupt the Parquet files in the given directories so that any attempt to read them fails."""
    files = [
        file
        for directory in directories
        for file in Path(directory.removeprefix("file:")).glob("*.parquet")
    ]
    for file in files:
        file.write_bytes(b"not Parquet")
    return files


def test_archive_deduplicates_out_of_order_batches_and_preserves_full_rows(
    spark, make_input, output, store
):
    tables = generate_edge_case_tables(seed=3)
    rows = random.Random(1).sample(tables["job_feed"], len(tables["job_feed"]))
    for batch in (rows[0::2], rows[:10], rows[1::2]):
        folders_before = store().folders(ARCHIVE_TABLE)
        result_df = fieldledger.archive_feed_by_change_day(
            spark, make_input(**tables | {"job_feed": batch}), output
        )
        assert store().folders(ARCHIVE_TABLE)[: len(folders_before)] == folders_before

    full_input_dir = make_input(**tables)
    folders_before = store().folders(ARCHIVE_TABLE)
    assert_matches_sql(result_df, "archive_feed_by_change_day", full_input_dir)
    assert_same_rows(
        store().read(ARCHIVE_TABLE).drop("change_day"),
        query_duckdb(full_input_dir, "SELECT DISTINCT * FROM job_feed"),
    )
    fieldledger.archive_feed_by_change_day(spark, full_input_dir, output)
    assert store().folders(ARCHIVE_TABLE) == folders_before


def test_feed_changes_since_prunes_older_partitions(
    spark, make_input, output, store, capsys
):
    timestamps = [
        ("2025-06-01", "2025-05-01"),
        ("never", None),
        ("2025-06-30T05:59:59Z", "2025-06-01"),
        ("2025-06-30 18:00:00", "2025-06-01"),
        (None, "2025-06-30"),
        ("2025-07-02", ""),
    ]
    input_dir = make_input(
        job_feed=[
            {"date_last_modified": modified, "created_at": created}
            for modified, created in timestamps
        ]
    )
    fieldledger.archive_feed_by_change_day(spark, input_dir, output)
    old_partitions = store().partitions(
        ARCHIVE_TABLE, ["2025-06-01", "__HIVE_DEFAULT_PARTITION__"]
    )
    corrupted_files = corrupt_files(*old_partitions, f"{input_dir}/job_feed.parquet")

    changes_df = fieldledger.feed_changes_since(
        spark, input_dir, output, since=at(-18 * 60)
    )
    assert len(corrupted_files) == 3 and collect_sorted_rows(changes_df, "row_id") == [
        4,
        5,
        6,
    ]
    changes_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*change_day#\d+ >= 2025-06-30", capsys.readouterr().out
    )

    next_input_dir = make_input()
    add_input_file(
        next_input_dir,
        "job_feed",
        [{"row_id": 7, "date_last_modified": "2025-06-30T23:00:00Z"}],
    )
    fieldledger.stream_feed_archive(spark, next_input_dir, output)
    assert collect_sorted_rows(
        fieldledger.feed_changes_since(spark, next_input_dir, output), "row_id"
    ) == [3, 4, 5, 6, 7]


def test_incremental_sync_skips_old_files_and_excludes_superseded_changes(
    spark, make_input, output, store
):
    def make_feed_row(
        row_id: int, job_number: str, modified: str | None, minutes: int
    ) -> dict:
        return {
            "row_id": row_id,
            "internal_id": job_number,
            "date_last_modified": modified,
            "fetched_at": at(minutes),
        }

    modified_at = "2025-06-30T12:00:00Z"
    feed = [
        make_feed_row(1, "NW-old", "2025-06-01", -40_000),
        *(
            make_feed_row(row_id, f"NW-{row_id}", modified_at, -600)
            for row_id in (2, 3, 4)
        ),
        make_feed_row(5, "NW-3", "2025-06-01", -300),
        make_feed_row(6, "NW-4", None, -300),
    ]
    input_dir = make_input(job_feed=feed)
    fieldledger.stream_feed_archive(spark, input_dir, output)
    corrupt_files(
        f"{input_dir}/job_feed.parquet",
        *store().partitions(
            ARCHIVE_TABLE, ["2025-06-01", "__HIVE_DEFAULT_PARTITION__"]
        ),
    )
    add_input_file(input_dir, "job_feed", [make_feed_row(7, "NW-7", modified_at, -5)])

    assert collect_sorted_rows(
        fieldledger.sync_incremental_from_archive(spark, input_dir, output),
        "job_number",
    ) == ["NW-2", "NW-7"]
    assert fieldledger.sync_incremental_from_archive(
        spark, input_dir, output, at(15)
    ).isEmpty()
