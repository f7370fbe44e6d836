"""Tests for the target tables and side outputs written by the job syncs."""

import json
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import fieldledger
from tests.building import (
    add_input_file,
    at,
    board,
    make_contact,
    make_document,
    make_job_page,
    make_response,
    collect_sorted_rows,
)
from tests.comparing import assert_same_rows

SITE_CONTACT = make_contact(
    ("phone_mob", "021"),
    ("phone", "09"),
    first_name="Sam",
    last_name="Site",
    address_1="1 A St",
    address_suburb="Hill",
    address_city="Port",
)
FULL_JOB = {
    "internal_id": "NW-1",
    "status_name": "Paid",
    "long_description": "Long",
    "site_address": SITE_CONTACT,
    "main_contact": make_contact(
        ("email", "old@example.org"), ("email", "new@example.org"), first_name="Mo"
    ),
    "customer": {
        "customer_full_name": "Customer",
        "postal_address": {"address_1": "Box 1", "address_city": "Port"},
    },
}


def test_active_sync_logs_runs_quarantines_bad_records_and_is_idempotent(
    spark, make_input, output, store
):
    source_job = {
        "internal_id": "NW-1",
        "job_status": "Won",
        "site_address": "1 A St, Hill, Port 01",
        "created_at": "TBC",
    }
    existing_row = {
        "job_number": "NW-1",
        "job_status": "Quote Sent",
        "created_date": date.min,
        "main_contact_name": "Mo",
    }
    input_dir = make_input(
        api_responses=[
            make_job_page(source_job, {"internal_job_id": 2}, {"id": 3}),
            make_response("active_jobs", '{"value":['),
        ],
        target_jobs=[existing_row, existing_row],
    )
    fieldledger.sync_active_jobs(spark, input_dir, output)
    first_run_df = store().read("target_jobs")
    assert collect_sorted_rows(
        first_run_df,
        "record_id",
        "job_status",
        "suburb",
        "city",
        "created_date",
        "main_contact_name",
    ) == [
        (1, "Won", "Hill", "Port", None, "Mo"),
        (2, "Quote Sent", None, None, date.min, "Mo"),
        (None, "", "", "", date(2025, 7, 1), None),
    ]
    quarantined = dict(
        collect_sorted_rows(store().read("quarantine"), "reason", "record")
    )
    assert json.loads(quarantined["invalid_json"])["bad_body"] == '{"value":['
    assert json.loads(quarantined["no_job_number"])["job_id"] == 3

    fieldledger.sync_active_jobs(spark, input_dir, output)
    assert_same_rows(store().read("target_jobs"), first_run_df)
    changes = collect_sorted_rows(
        store().read("job_status_changes"),
        "job_number",
        "previous_status",
        "new_status",
        "changed_at",
    )
    assert changes == [("NW-1", "Quote Sent", "Won", at(0))]
    run_log = collect_sorted_rows(
        store().read("run_log"), "created", "updated", "errors", "success"
    )
    assert run_log == [(0, 2, 2, True), (1, 1, 2, True)]


def test_active_sync_accepts_site_address_as_json_object(
    spark, make_input, output, store
):
    source_job = {
        "internal_id": "NW-1",
        "site_address": SITE_CONTACT | {"address_2": "Unit 2"},
    }
    fieldledger.sync_active_jobs(
        spark, make_input(api_responses=[make_job_page(source_job)]), output
    )
    target_rows = collect_sorted_rows(
        store().read("target_jobs"), "site_address", "suburb", "city"
    )
    assert target_rows == [("1 A St, Unit 2, Hill, Port", "Hill", "Port")]


def test_board_sync_populates_addresses_and_contacts(spark, make_input, output, store):
    input_dir = make_input(
        api_responses=[
            board(job_ids=[1, 2]),
            make_response("status_board", {"result": "error"}),
        ],
        job_details=[
            make_document(1, **FULL_JOB),
            {"job_id": 2, "api_result": "error"},
        ],
    )
    fieldledger.sync_board_jobs(spark, input_dir, output)
    populated_fields = {
        name: value
        for name, value in store().read("target_jobs").first().asDict().items()
        if value
    }
    assert populated_fields == {
        "job_number": "NW-1",
        "customer_name": "Customer",
        "job_type": "Unknown",
        "job_status": "Paid",
        "site_address": "1 A St, Hill, Port",
        "created_date": date(2025, 7, 1),
        "suburb": "Hill",
        "city": "Port",
        "billing_address": "Box 1, Port",
        "site_contact_name": "Sam Site",
        "site_contact_phone": "09",
        "main_contact_name": "Mo",
        "main_contact_email": "new@example.org",
        "detailed_description": "Long",
    }
    assert collect_sorted_rows(
        store().read("board_job_places"), "job_id", "section"
    ) == [(1, "pending"), (2, "pending")]
    assert collect_sorted_rows(store().read("quarantine"), "source") == [
        "api_responses",
        "job_details",
    ]


def test_non_active_sync_preserves_fields_missing_from_source(
    spark, make_input, output, store
):
    existing_fields = dict.fromkeys(
        ("main_contact_name", "site_contact_name", "billing_address"), "stored"
    )
    input_dir = make_input(
        job_feed=[
            {"job_id": job_id, "internal_id": f"NW-{job_id}", "job_status": "DONE"}
            for job_id in (1, 2, None)
        ],
        job_details=[make_document(1, **FULL_JOB)],
        target_jobs=[
            {"job_number": "NW-1"} | existing_fields,
            {"job_number": "NW-2"} | existing_fields,
        ],
    )
    fieldledger.sync_non_active_jobs(spark, input_dir, output)
    assert collect_sorted_rows(store().read("target_jobs"), *existing_fields) == [
        ("stored", "Sam Site", "Box 1, Port"),
        ("stored",) * 3,
    ]
    assert collect_sorted_rows(store().read("quarantine"), "reason") == ["no_job_id"]


def test_user_added_columns_are_preserved_or_rejected_on_name_conflict(
    spark, tmp_path, output, store
):
    def make_input_with_column(column: str) -> str:
        add_input_file(
            tmp_path / column,
            "api_responses",
            [make_job_page({"internal_id": "NW-1", "job_status": "Won"})],
        )
        target_table = pa.table(
            {
                "record_id": [1],
                "job_number": ["NW-1"],
                "job_status": ["Active"],
                column: ["by hand"],
            }
        )
        pq.write_table(target_table, tmp_path / column / "target_jobs.parquet")
        return str(tmp_path / column)

    fieldledger.sync_active_jobs(spark, make_input_with_column("Position"), output)
    assert collect_sorted_rows(
        store().read("target_jobs"), "job_status", "Position"
    ) == [("Won", "by hand")]
    with pytest.raises(
        ValueError, match="Rename these columns of target_jobs: Outcome"
    ):
        fieldledger.sync_active_jobs(spark, make_input_with_column("Outcome"))


def test_slices_are_contiguous_and_cover_all_job_ids(spark, make_input, output, store):
    details = [
        make_document(job_id, internal_id=f"NW-{job_id}") for job_id in range(1, 6)
    ]
    input_dir = make_input(
        api_responses=[board(job_ids=[5, 3, 1, 2, 4, 3])], job_details=details
    )
    start, slices = 0, []
    for _ in range(3):
        slices.append(
            collect_sorted_rows(
                fieldledger.sync_job_slice(spark, input_dir, output, span=f"{start}:3"),
                "job_id",
            )
        )
        start = store().progress("slice-of-jobs")["end_index"]
    assert slices == [[1, 2, 3], [4, 5], []]
    assert store().read("target_jobs").count() == 5


@pytest.mark.parametrize("span", ["", "5", "-1:5", "1:0", "1:2:3", "a:b", "1.5:2"])
def test_malformed_slice_span_raises(spark, span):
    with pytest.raises(ValueError, match="start:count"):
        fieldledger.sync_job_slice(spark, "unused", span=span)
