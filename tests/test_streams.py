"""Test that a stream's final output is independent of arrival order, batching, restarts and replays."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

import fieldledger
from fieldledger import Pace, Store
from fieldledger.expected import load_expected_sql
from fieldledger.operators import ordering
from tests.awkward import generate_edge_case_tables
from tests.building import add_input_file, at, collect_sorted_rows
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    to_row_multiset,
    query_duckdb,
)

STREAM_SOURCES = {
    "stream_job_upsert": "job_feed",
    "stream_invoice_upsert": "invoice_feed",
    "stream_contact_backfill": "job_details",
    "stream_status_changes": "job_feed",
    "stream_lookback_windows": "job_feed",
    "stream_feed_archive": "job_feed",
}


@pytest.fixture
def run_roughly(spark, make_input, output, monkeypatch):
    """Run a stream over shuffled rows in three micro-batches, with a crash and restart after the first is published."""

    def run_with_restart(stream_name: str, source_table: str):
        run_stream = getattr(fieldledger, stream_name)
        tables = generate_edge_case_tables(seed=2)
        rows = random.Random(1).sample(tables[source_table], len(tables[source_table]))
        input_dir = make_input(**tables | {source_table: rows[0::3]})
        original_publish = Store.publish

        def publish_then_fail(*args: object) -> None:
            original_publish(*args)
            raise RuntimeError("made to stop")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made to stop"
        ):
            patch.setattr(Store, "publish", publish_then_fail)
            run_stream(spark, input_dir, output)
        add_input_file(input_dir, source_table, rows[1::3])
        add_input_file(input_dir, source_table, rows[2::3])
        return input_dir, run_stream(
            spark, input_dir, output, pace=Pace(files_per_batch=1)
        )

    return run_with_restart


@pytest.mark.parametrize("name", STREAM_SOURCES)
def test_stream_output_matches_batch_over_all_rows(
    run_roughly, store, monkeypatch, name
):
    # Lower the hot-key threshold so that jobs with several rows are split into chunks, as they would be at scale.
    monkeypatch.setattr(ordering, "HOT_KEY_ROWS", 4)
    input_dir, result_df = run_roughly(name, STREAM_SOURCES[name])
    assert assert_matches_sql(result_df, name, input_dir) > 0
    assert (
        store().read("run_log").filter("success AND step_name LIKE 'stream%'").count()
        == 3
    )


def test_each_version_is_emitted_exactly_once_with_all_columns(run_roughly, store):
    input_dir, result_df = run_roughly("stream_distinct_job_versions", "job_feed")
    modified_at_sql = load_expected_sql("instant").replace("$1", "date_last_modified")
    feed_sql = f"(SELECT *, ({modified_at_sql}) AS modified_at FROM job_feed)"
    has_version = "job_id IS NOT NULL AND modified_at IS NOT NULL"

    expected_versions = query_duckdb(
        input_dir,
        f"SELECT DISTINCT job_id, modified_at FROM {feed_sql} WHERE {has_version}",
    )
    assert_same_rows(result_df.drop("row_id"), expected_versions)
    assert to_row_multiset(store().read("job_versions")) <= to_row_multiset(
        query_duckdb(input_dir, f"FROM {feed_sql}")
    )
    assert_same_rows(
        store().read("job_rows_without_version"),
        query_duckdb(input_dir, f"FROM {feed_sql} WHERE NOT ({has_version})"),
    )


def test_continuous_stream_processes_files_as_they_arrive(
    spark, make_input, output, store
):
    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 300
        while (store().progress("stream-versions") or {}).get("batch_id") != batch_id:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    input_dir = make_input(job_feed=[{"job_id": 1, "date_last_modified": "2025-06-02"}])
    with ThreadPoolExecutor() as executor:
        future = executor.submit(
            fieldledger.stream_distinct_job_versions,
            spark,
            input_dir,
            output,
            pace=Pace(10, 1),
        )
        try:
            wait_for_batch(0)
            add_input_file(
                input_dir,
                "job_feed",
                [
                    {"job_id": 1, "date_last_modified": f"2025-06-0{day}"}
                    for day in (1, 2)
                ],
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().count() == 2


def test_only_late_rows_scan_history_and_only_affected_partitions_are_rewritten(
    spark, make_input, output, store, monkeypatch
):
    def make_status_row(day: int, status: str, job_id: int = 1) -> dict:
        return {
            "row_id": day,
            "job_id": job_id,
            "job_status": status,
            "date_last_modified": f"2025-06-0{day}",
        }

    def ingest_and_get_changes(*rows: dict) -> list:
        add_input_file(input_dir, "job_feed", list(rows))
        return collect_sorted_rows(
            fieldledger.stream_status_changes(spark, input_dir, output),
            "row_id",
            "previous_status",
        )

    def get_rewritten_days() -> list[str]:
        return [
            folder.rpartition("=")[2]
            for folder in store().unused_folders()
            if "/_day=" in folder
        ]

    input_dir = make_input()
    scanned_tables = []
    original_scan = Store.scan
    monkeypatch.setattr(
        Store,
        "scan",
        lambda self, table, paths: scanned_tables.append(table)
        or original_scan(self, table, paths),
    )
    assert (
        ingest_and_get_changes(make_status_row(1, "Won"), make_status_row(6, "Won", 2))
        == []
    )
    assert ingest_and_get_changes(
        make_status_row(5, "Paid"), make_status_row(7, "Paid", 2)
    ) == [(5, "Won"), (7, "Won")]
    assert ingest_and_get_changes(
        make_status_row(5, "Paid"), make_status_row(5, "Paid") | {"row_id": 9}
    ) == [(5, "Won"), (7, "Won")]
    assert "status_sightings" not in scanned_tables and get_rewritten_days() == []

    (oldest_partition,) = store().partitions("status_sightings", ["2025-06-01"])
    for file in Path(oldest_partition.removeprefix("file:")).glob("*.parquet"):
        # Corrupt the file to verify that a late row for a later day does not read this partition.
        file.write_bytes(b"not Parquet")
    assert ingest_and_get_changes(make_status_row(3, "Paid")) == [
        (3, "Won"),
        (7, "Won"),
    ]
    assert get_rewritten_days() == ["2025-06-05"]
    assert set(store().tables()) == {
        "run_log",
        "status_sightings",
        "streamed_status_changes",
    }


def test_state_stays_bounded_while_late_and_future_rows_are_emitted_once(
    spark, make_input, output, store
):
    def make_feed_row(job_id: int, modified_hour: float, fetched_hour: float) -> dict:
        modified_at = at(60 * modified_hour).isoformat()
        return {
            "job_id": job_id,
            "date_last_modified": modified_at,
            "fetched_at": at(60 * fetched_hour),
        }

    input_dir = make_input()
    expected_versions = set()
    batch_sizes = []
    for hour in range(20):
        polled_rows = [
            make_feed_row(job_id, hour - lag_hours, hour)
            for job_id in range(10)
            for lag_hours in (0, 1)
        ]
        outliers_by_hour = {
            3: [make_feed_row(50, 6, 3), make_feed_row(51, 10**6, 3)],
            6: [make_feed_row(50, 6, 6)],
            15: [make_feed_row(0, 2, 15), make_feed_row(52, -99, 15)],
        }
        rows = polled_rows + outliers_by_hour.get(hour, [])
        expected_versions |= {
            (row["job_id"], row["date_last_modified"]) for row in rows
        }
        add_input_file(input_dir, "job_feed", rows)
        batch_sizes.append(len(rows))
        if hour == 9:
            fieldledger.stream_version_progress(
                spark, input_dir, output, files_per_batch=1
            )
    metrics = (
        fieldledger.stream_version_progress(spark, input_dir, output, files_per_batch=1)
        .orderBy("batch_id")
        .collect()
    )

    emitted_versions = collect_sorted_rows(
        store().read("job_versions"), "job_id", "date_last_modified"
    )
    assert (
        emitted_versions == sorted(expected_versions)
        and store().progress("stream-versions")["checked_against_history"] == 0
    )
    state_sizes = [batch.state_rows for batch in metrics]
    assert (
        0 < state_sizes[-1] == state_sizes[5]
        and max(state_sizes) < len(expected_versions) / 3
    )

    # The input starts with one empty file.
    assert [batch.input_rows for batch in metrics] == [0, *batch_sizes] and len(
        metrics
    ) == store().read("run_log").count()
    assert (metrics[-1].rows_done, metrics[-1].rows_left, metrics[-1].seconds_left) == (
        sum(batch_sizes),
        0,
        0,
    )
    assert (
        metrics[12].rows_left == sum(batch_sizes[12:]) and metrics[12].seconds_left > 0
    )


def test_late_or_duplicate_rows_do_not_rewrite_target(spark, make_input, output, store):
    newer_row = {
        "row_id": 2,
        "internal_id": "NW-1",
        "job_status": "Paid",
        "date_last_modified": "2025-06-02",
    }
    input_dir = make_input(job_feed=[newer_row])
    fieldledger.stream_job_upsert(spark, input_dir, output)
    folders_before = store().folders("target_jobs")
    older_row = newer_row | {
        "row_id": 3,
        "job_status": "Won",
        "date_last_modified": "2025-06-01",
    }
    add_input_file(input_dir, "job_feed", [newer_row, older_row])
    jobs_df = fieldledger.stream_job_upsert(spark, input_dir, output)
    assert collect_sorted_rows(jobs_df, "job_status", "outcome") == [
        ("Paid", "created")
    ]
    assert store().folders("target_jobs") == folders_before
