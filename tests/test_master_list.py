"""Tests for the options and side effects of the jobs that write contacts."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import fieldledger
from tests.building import (
    add_input_file,
    at,
    make_contact,
    make_document,
    collect_sorted_rows,
)
from tests.comparing import assert_same_rows


def job(number: int) -> dict:
    return make_document(
        100 + number,
        {
            "site_contact": make_contact(
                first_name="Sam", address_1="1 A St", address_2=" ", address_city="Port"
            )
        },
        internal_job_id=number,
        main_contact=make_contact(
            ("email", "first@example.org"), ("email", "last@example.org")
        ),
        customer={
            "customer_full_name": f"Customer {number}",
            "postal_address": {"address_1": "Box 1"},
        },
    )


def test_backfill_writes_only_existing_columns_and_is_idempotent_across_overlapping_runs(
    spark, tmp_path, output, store
):
    input_dir = tmp_path / "input"
    add_input_file(input_dir, "job_details", [job(1), job(3)])
    blank_values = pa.array([" "] * 3)
    columns = {"record_id": [1, 2, 3], "job_number": ["NW-1", "NW-2", "NW-3"]}
    columns["last_modified"] = [at(-1), at(-1), at(-30)]
    columns |= dict.fromkeys(
        ("customer_name", "site_address", "Billing_Address", "site_contact_name"),
        blank_values,
    )
    pq.write_table(pa.table(columns), input_dir / "master_list.parquet")

    fieldledger.backfill_recent_contacts(spark, str(input_dir), output)
    first_run_df = store().read("master_list")
    assert first_run_df.columns == list(columns)
    assert collect_sorted_rows(
        first_run_df, "record_id", "site_address", "Billing_Address"
    ) == [
        (1, "1 A St Port", "Box 1"),
        (2, " ", " "),
        (3, " ", " "),
    ]
    fieldledger.backfill_recent_contacts(spark, str(input_dir), output, run_time=at(15))
    assert_same_rows(store().read("master_list"), first_run_df)
    assert store().progress("contact-backfill")["jobs"] == {
        "updated": 0,
        "skipped": 1,
        "failed": 1,
        "not_found": 0,
    }


def test_backfill_falls_back_to_job_feed(spark, make_input, output, store):
    feed = [
        {"internal_job_id": number, "date_last_modified": "2025-06-30T23:10:00Z"}
        for number in "12"
    ]
    input_dir = make_input(
        job_feed=feed, job_details=[job(1)], master_list=[{"job_number": "NW-1"}]
    )
    fieldledger.backfill_recent_contacts(spark, input_dir, output, lookback_minutes=50)
    assert collect_sorted_rows(store().read("master_list"), "main_contact_email") == [
        "first@example.org"
    ]
    assert store().progress("contact-backfill")["jobs"] == {
        "updated": 1,
        "skipped": 0,
        "failed": 0,
        "not_found": 1,
    }


@pytest.mark.parametrize(
    ("jobs", "known", "chosen"),
    [(10, ["NW-3"], "modified"), (11, ["NW-3"], "known"), (11, ["NW-4"], "highest")],
)
def test_polling_falls_back_when_timestamp_coverage_is_below_ten_percent(
    spark, make_input, jobs, known, chosen
):
    feed = [{"internal_id": f"NW-{number}"} for number in range(jobs)]
    feed[0]["date_last_modified"] = "2025-06-30T23:45:00Z"
    input_dir = make_input(job_feed=feed, master_list=[{"job_number": "NW-3"}])
    candidates_df = fieldledger.poll_candidates(spark, input_dir, known_numbers=known)
    assert set(collect_sorted_rows(candidates_df.filter("chosen"), "source")) == {
        chosen
    }


def test_refresh_limit_selects_first_job_numbers_in_sort_order(
    spark, make_input, output, store
):
    existing_rows = [
        {"job_number": number} for number in ("NW-3", None, "NW-2", "NW-1")
    ]
    input_dir = make_input(job_details=[job(2), job(3)], master_list=existing_rows)
    fieldledger.refresh_master_list(spark, input_dir, output, limit=2)
    refreshed_rows = collect_sorted_rows(
        store().read("master_list"), "record_id", "site_contact_name"
    )
    assert refreshed_rows == [(1, None), (2, None), (3, "Sam"), (4, None)]
    assert store().progress("master-refresh")["outcomes"] == {
        "updated": 1,
        "skipped": 0,
        "failed": 1,
    }


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (
            {"mode": "create-only", "job_numbers": ["NW-1", "NW-2"]},
            [("NW-1", "untouched"), ("NW-2", "created")],
        ),
        ({"mode": "update-only"}, [("NW-1", "updated")]),
    ],
)
def test_upsert_modes(spark, make_input, output, store, options, expected):
    input_dir = make_input(
        job_details=[job(1), job(2), job(3), make_document(9)],
        master_list=[{"job_number": "NW-1"}],
    )
    result_df = fieldledger.upsert_master_rows(spark, input_dir, output, **options)
    assert collect_sorted_rows(result_df, "job_number", "outcome") == expected
    assert collect_sorted_rows(store().read("quarantine"), "reason") == [
        "no_job_number"
    ]


def test_contact_fan_out_updates_only_selected_jobs(spark, make_input, output, store):
    existing_rows = [
        {"job_number": number, "description": "kept"}
        for number in ("NW-1", "NW-1", "NW-2")
    ]
    input_dir = make_input(job_details=[job(1), job(2)], target_invoices=existing_rows)
    fieldledger.fan_out_job_contacts(spark, input_dir, output, job_numbers=["NW-1"])
    target_rows = collect_sorted_rows(
        store().read("target_invoices"), "main_contact_email", "description"
    )
    assert target_rows == [
        ("last@example.org", "kept"),
        ("last@example.org", "kept"),
        (None, "kept"),
    ]
    assert store().progress("contact-fan-out")["jobs"]["updated"] == 1


def test_schema_tolerant_update_copies_nulls_and_reports_missing_columns(
    spark, make_input, output, store
):
    input_dir = make_input(
        target_jobs=[{"job_number": "NW-1", "site_address": "new"}],
        master_list=[
            {"job_number": number, "customer_name": "old"}
            for number in ("NW-1", "NW-2")
        ],
    )
    fieldledger.schema_tolerant_update(spark, input_dir, output)
    assert collect_sorted_rows(
        store().read("master_list"), "site_address", "customer_name"
    ) == [("new", None), (None, "old")]
    assert store().progress("master-from-jobs")["missing_columns"] == ["suburb", "city"]
