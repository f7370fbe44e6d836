"""Tests for adding columns, updating customers from a list, and the performance report. All contacts are fictional."""

from datetime import date
from pathlib import Path

import fieldledger
from tests.building import at, make_document, collect_sorted_rows
from tests.comparing import assert_same_rows


def test_adds_column_without_rewriting_data_files(spark, make_input, output, store):
    input_dir = make_input(
        master_list=[{"job_number": "NW-1"}],
        job_details=[make_document(2, internal_id="NW-2")],
    )
    for _ in range(2):
        result_df = fieldledger.add_columns(
            spark, input_dir, "master_list", ["suburb string", "JOB_NUMBER int"], output
        )
    assert collect_sorted_rows(result_df, "job_number", "suburb") == [("NW-1", None)]
    assert store().folders("master_list") == [f"file:{input_dir}/master_list.parquet"]
    assert not list(Path(output).rglob("*.parquet"))

    fieldledger.upsert_master_rows(spark, input_dir, output)
    assert collect_sorted_rows(store().read("master_list"), "job_number", "suburb") == [
        ("NW-1", None),
        ("NW-2", None),
    ]


def test_address_backfill_fills_only_missing_columns_and_is_idempotent(
    spark, make_input, output, store
):
    billing = {"billing_contact": {"address_1": "1 Hill Road"}}
    documents = [
        make_document(7, internal_job_id=100, site_address={"address_suburb": "Old"}),
        make_document(7, site_address={"address_suburb": "New"}, customer=billing),
    ]
    records = [
        {"job_number": job_number, "billing_address": "kept"}
        for job_number in (" nw-100 ", "7", "NW-9", None)
    ]
    targets = {
        "master_list": records,
        "target_jobs": records[:1],
        "target_invoices": records[:1],
    }
    input_dir = make_input(job_details=documents, **targets)
    first_run_df = fieldledger.add_missing_address_columns(spark, input_dir, output)
    assert collect_sorted_rows(first_run_df, *first_run_df.columns) == [
        ("master_list", 1, "New", "", "kept", "filled"),
        ("master_list", 2, "New", "", "kept", "filled"),
        ("master_list", 3, None, None, "kept", "unmatched"),
        ("master_list", 4, None, None, "kept", "unmatched"),
        ("target_invoices", 1, "New", "", "1 Hill Road", "filled"),
        ("target_jobs", 1, None, None, "kept", "unchanged"),
    ]
    assert store().tables() == ["master_list", "target_invoices"]
    assert store().progress("address-columns")["missing_columns"]["master_list"] == [
        "suburb",
        "city",
    ]
    original_df = spark.read.parquet(f"{input_dir}/master_list.parquet")
    assert_same_rows(store().read("master_list").drop("suburb", "city"), original_df)

    folders_before = store().folders("master_list")
    second_run_df = fieldledger.add_missing_address_columns(spark, input_dir, output)
    assert_same_rows(second_run_df.drop("outcome"), first_run_df.drop("outcome"))
    assert (
        set(collect_sorted_rows(second_run_df, "outcome")) == {"unchanged"}
        and store().folders("master_list") == folders_before
    )


def test_customer_update_is_idempotent_and_ignores_blank_values(
    spark, make_input, output, store
):
    def make_record(
        job_number: str,
        minutes: int | None,
        name: str | None = None,
        email: str | None = None,
    ) -> dict:
        modified_at = None if minutes is None else at(minutes)
        return {
            "job_number": job_number,
            "last_modified": modified_at,
            "customer_name": name,
            "billing_contact_email": email,
        }

    input_dir = make_input(
        job_feed=[
            {"job_id": n, "customer_id": 10 * n, "customer_name": f"Stored {n}"}
            for n in (1, 2)
        ],
        job_details=[
            make_document(n, internal_job_id=100 + n, customer_id=10 * n)
            for n in (1, 3)
        ],
        master_list=[
            make_record("NW-101", 5, " Ana ", "NW-101"),
            make_record("1", None, "ana", "a@example.org"),
            make_record("nw-101", 9, "  "),
            make_record("NW-103", 9, "Not stored"),
            make_record("NW-999", 9, "No job"),
        ],
    )
    first_run_df = fieldledger.update_customers_from_list(spark, input_dir, output)
    assert collect_sorted_rows(first_run_df, *first_run_df.columns) == [
        (
            10,
            "Ana",
            "a@example.org",
            None,
            3,
            ["customer_name", "email"],
            ["customer_name"],
        ),
        (20, "Stored 2", None, None, 0, [], []),
    ]
    second_run_df = fieldledger.update_customers_from_list(
        spark, input_dir, output, f"{input_dir}/master_list.parquet"
    )
    assert collect_sorted_rows(second_run_df, "customer_name", "changed_fields") == [
        ("Ana", []),
        ("Stored 2", []),
    ]
    changes_df = store().read("customer_changes")
    assert collect_sorted_rows(changes_df, *changes_df.columns) == [
        (10, "customer_name", "Stored 1", "Ana", 1),
        (10, "email", None, "a@example.org", 2),
    ]
    assert collect_sorted_rows(
        store().read("records_without_customer"), "record_id", "customer_id"
    ) == [(4, 30), (5, None)]
    assert collect_sorted_rows(
        store().read("customer_directory"), "customer_name", "job_count"
    ) == [("Ana", 1), ("Stored 2", 1)]


def test_performance_report_aggregates_and_filters_jobs(
    spark, make_input, output, store
):
    def make_feed_row(
        job_id: int,
        created: str,
        modified: str,
        claimed: int | None,
        **overrides: object,
    ) -> dict:
        timestamps = {"created_at": created, "date_last_modified": modified}
        return (
            {"job_id": job_id, "total_claimed": claimed, "job_type_name": " Repair"}
            | timestamps
            | overrides
        )

    feed = [
        make_feed_row(1, "2025-05-31T12:00:00Z", "2025-06-02", 50, customer_id=8),
        make_feed_row(1, "2025-05-31T12:00:00Z", "2025-06-09", None, customer_id=8),
        make_feed_row(2, "2025-06-10", "2025-06-09", 20, job_status="Paid"),
        make_feed_row(3, "never", "2025-06-09", 0, job_type_name=""),
    ]
    input_dir = make_input(job_feed=feed)
    report_df = fieldledger.job_performance_report(spark, input_dir, output)
    columns = (
        "level",
        "month",
        "job_type",
        "jobs",
        "billed_jobs",
        "claimed",
        "median_days_to_bill",
    )
    assert collect_sorted_rows(
        report_df.filter("level IN ('all', 'month_type')"), *columns
    ) == [
        ("all", None, None, 3, 2, 70, 0.25),
        ("month_type", date(2025, 6, 1), "repair", 2, 2, 70, 0.25),
        ("month_type", None, "unknown", 1, 0, 0, None),
    ]
    assert_same_rows(store().read("job_performance"), report_df)
    filter_cases = [
        ({"created_until": date(2025, 6, 1)}, 50),
        ({"statuses": "Paid"}, 20),
        ({"customer_ids": [8]}, 50),
    ]
    for filters, claimed in filter_cases:
        assert (
            collect_sorted_rows(
                fieldledger.job_performance_report(spark, input_dir, **filters),
                "claimed",
            )
            == [claimed] * 4
        )


def test_job_numbers_accepts_single_string(spark, make_input):
    invoices = [
        {"job_number": job_number, "invoice_number": "A"}
        for job_number in ("NW-12", "1")
    ]
    input_dir = make_input(
        job_details=[make_document(5, internal_job_id=12)], target_invoices=invoices
    )
    assert collect_sorted_rows(
        fieldledger.lookup_job_contacts(spark, input_dir, job_numbers="NW-12"), "job_id"
    ) == [5]
    for job in (
        fieldledger.fan_out_job_contacts,
        fieldledger.upsert_master_rows,
        fieldledger.lookup_invoice_records,
    ):
        assert collect_sorted_rows(
            job(spark, input_dir, job_numbers="NW-12"), "job_number"
        ) == ["NW-12"]
