"""Tests for the files and tables written by the export and ingestion jobs."""

import csv
import json
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import fieldledger
from fieldledger.sources.documents import get_latest_documents
from fieldledger.sources.tables import SchemaMismatchError, read_table
from tests.building import at, make_document, collect_sorted_rows
from tests.comparing import assert_same_rows, query_duckdb


def list_files(directories: list[str], suffix: str) -> list[Path]:
    return [
        file
        for directory in directories
        for file in Path(urlparse(directory).path).glob(f"*.{suffix}")
    ]


def test_customer_directory_round_trips_through_python_csv_reader(
    spark, make_input, output, store
):
    names = [
        'Say "hi", Ltd',
        " padded ",
        "line\nbreak",
        "a\r\nb",
        "cr\r",
        "#1",
        "back\\",
        '""',
        "null",
        "Ō 🐕",
        " ",
    ]
    feed = [
        {"job_id": key, "customer_id": key, "customer_name": name}
        for key, name in enumerate(names)
    ]
    result_df = fieldledger.export_customer_directory(
        spark, make_input(job_feed=feed), output
    )
    assert collect_sorted_rows(result_df, "customer_id", "customer_name") == list(
        enumerate(names)
    )

    exported_names = {}
    for file in list_files(store().folders("customer_directory"), "csv"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            exported_names |= {
                int(row["customer_id"]): row["customer_name"]
                for row in csv.DictReader(csv_file)
            }
    assert exported_names == dict(enumerate(names))


def test_snapshots_round_trip_and_overwrite_previous_export(
    spark, awkward_input, output, store
):
    for _ in range(2):
        fieldledger.export_job_snapshots(spark, awkward_input, output)
    jobs_df = get_latest_documents(
        read_table(spark, awkward_input, "job_details")
    ).select("job_id", "job")
    complete_jobs_df = jobs_df.filter(
        "job.site_address IS NOT NULL AND job.invoices IS NOT NULL"
    )
    snapshots_df = store().read("job_snapshots")
    assert snapshots_df.count() == jobs_df.count()
    assert_same_rows(
        snapshots_df.join(complete_jobs_df, "job_id", "semi"), complete_jobs_df
    )
    assert store().read("job_snapshots_sample").count() == 5


def test_followup_exports_are_retained_per_run_time(spark, make_input, output, store):
    published_at_by_job = {
        1: "2025-06-23T12:00:00Z",
        2: "2025-06-24T12:00:00Z",
        3: None,
    }
    input_dir = make_input(
        job_feed=[
            {"job_id": job_id, "job_status": "Quote Sent"} for job_id in (1, 2, 3, 4)
        ],
        job_cards=[
            {"job_id": job_id, "quote_id": 1, "quote_published_at": time}
            for job_id, time in published_at_by_job.items()
        ],
        quote_totals=[{"quote_id": 1}],
    )
    assert collect_sorted_rows(
        fieldledger.export_quote_followups(spark, input_dir, output), "job_id"
    ) == [1]
    all_dates_df = fieldledger.export_quote_followups(
        spark, input_dir, output, at(60), days_ago=0, link_base="/jobs/"
    )
    assert collect_sorted_rows(all_dates_df, "job_link") == ["/jobs/1", "/jobs/2"]

    (first_run_file,) = list_files(
        store().folders("quote_followups/2025-07-01T00-00-00Z"), "json"
    )
    assert json.loads(first_run_file.read_text())["contact_email"] == "No email"
    assert collect_sorted_rows(store().read("jobs_without_quote"), "job_id") == [4]


def test_validation_classifies_every_response_as_valid_superseded_or_quarantined(
    spark, make_input, output, store
):
    failed_doc = make_document(2, internal_id="NW-2") | {"api_result": "error"}
    details = [
        make_document(1, internal_id="NW-1"),
        make_document(1, internal_job_id=1),
        make_document(1, internal_job_id=0),
        failed_doc,
    ]
    result_df = fieldledger.validate_job_details(
        spark, make_input(job_details=details), output
    )
    assert collect_sorted_rows(result_df, "row_id", "verdict") == [
        (1, "superseded"),
        (2, "valid"),
        (3, "no_number"),
        (4, "failed"),
    ]
    assert collect_sorted_rows(store().read("valid_job_details"), "row_id") == [2]
    quarantined = dict(
        collect_sorted_rows(store().read("quarantine"), "reason", "record")
    )
    assert (
        json.loads(quarantined["failed"])["payload"] == failed_doc["payload"]
        and len(quarantined) == 2
    )


def test_job_details_schema_mismatch_raises(spark, tmp_path):
    pq.write_table(
        pa.table({"row_id": ["1"], "payload": [{"total_paid": 1}]}),
        tmp_path / "job_details.parquet",
    )
    with pytest.raises(
        SchemaMismatchError,
        match="row_id is string, not bigint.*payload.job_card is missing",
    ):
        fieldledger.validate_job_details(spark, str(tmp_path))


def test_row_transform_matches_sql_and_retains_failed_rows(
    spark, awkward_input, output, store
):
    expected_sql = """
        SELECT row_id, CASE WHEN NOT failed THEN array_to_string(list_sort(json_keys(body)), ',') END, failed
        FROM (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) <> 'OBJECT' ELSE true END AS failed
              FROM api_responses)"""
    result_df = fieldledger.isolated_row_transform(spark, awkward_input, output)
    assert_same_rows(
        result_df.filter("failed = (error IS NOT NULL)").drop("error"),
        query_duckdb(awkward_input, expected_sql),
    )
    failed_df = store().read("failed_rows").filter("error <> ''")
    assert failed_df.count() == store().progress("row-transform")["failed"] > 0
