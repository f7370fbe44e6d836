"""Tests for the side outputs and fallback behaviour of the invoice jobs."""

from datetime import date
from decimal import Decimal

import pytest

import fieldledger
from tests.building import board, make_document, collect_sorted_rows


def summary(job_id: int, status: str, **fields: object) -> dict:
    return {
        "job_id": job_id,
        "internal_id": f"NW-{job_id}",
        "job_status": status,
    } | fields


def test_rerun_does_not_duplicate_placeholder_invoices(
    spark, make_input, output, store
):
    input_dir = make_input(
        job_feed=[
            summary(1, "Ready to invoice"),
            summary(2, "Paid"),
            summary(3, "Active"),
        ],
        job_details=[
            make_document(1, brief_description="Gate"),
            make_document(
                2,
                {
                    "invoices": [
                        {"id": 7, "invoice_date": "2025-05-05"},
                        {"status": "Draft"},
                    ]
                },
            ),
        ],
    )
    for outcome in ("created", "updated"):
        assert (
            collect_sorted_rows(
                fieldledger.sync_job_invoices(spark, input_dir, output), "outcome"
            )
            == [outcome] * 2
        )
    target_rows = collect_sorted_rows(
        store().read("target_invoices"), "invoice_number", "invoice_date"
    )
    assert target_rows == [("7", date(2025, 5, 5)), ("WO-NW-1", date(2025, 7, 1))]
    assert collect_sorted_rows(store().read("job_status_counts"), "status") == [
        "Active",
        "Paid",
        "Ready to invoice",
    ]
    assert set(collect_sorted_rows(store().read("quarantine"), "reason")) == {
        "no_invoice_number"
    }


def test_candidate_sync_reports_missing_documents_and_invoices(
    spark, make_input, output, store
):
    input_dir = make_input(
        job_feed=[
            summary(1, "Paid"),
            summary(2, "Active", total_paid=Decimal(5)),
            summary(3, "Won"),
        ],
        job_details=[
            make_document(2),
            make_document(30, {"invoices": [{"doc_number": "A"}]}, internal_job_id=3),
        ],
    )
    result_df = fieldledger.sync_candidate_invoices(spark, input_dir, output)
    assert collect_sorted_rows(result_df, "invoice_number", "job_id", "tier") == [
        ("A", 3, 3)
    ]
    assert collect_sorted_rows(
        store().read("candidates_without_document"), "job_id"
    ) == [1]
    assert collect_sorted_rows(
        store().read("billed_jobs_without_invoices"), "job_id"
    ) == [2]


def test_placeholder_creation_respects_options_and_is_idempotent(
    spark, make_input, output, store
):
    input_dir = make_input(
        job_feed=[summary(1, "Won"), summary(2, "Won"), summary(3, "Active")],
        target_invoices=[{"job_number": "NW-2"}],
    )
    options = {"statuses": ["WON"], "days_until_due": 7, "amount": Decimal("2.50")}
    created_df = fieldledger.create_placeholder_invoices(
        spark, input_dir, output, **options
    )
    assert collect_sorted_rows(created_df, "invoice_number", "due_date", "total") == [
        ("WO-NW-1", date(2025, 7, 8), Decimal("2.50"))
    ]
    report = store().progress("placeholders")
    assert [
        report[metric]
        for metric in ("candidates", "created", "already_invoiced", "errors")
    ] == [2, 1, 1, 0]
    assert fieldledger.create_placeholder_invoices(
        spark, input_dir, output, **options
    ).isEmpty()
    assert store().read("target_invoices").count() == 2


def test_invoice_lookup_optionally_filters_by_job_or_invoice_number(spark, make_input):
    existing_rows = [
        {"job_number": job, "invoice_number": number}
        for job, number in [("1", "A"), ("1", None), ("2", "B")]
    ]
    input_dir = make_input(target_invoices=existing_rows)

    def run_lookup(**filters: list[str]) -> list:
        return collect_sorted_rows(
            fieldledger.lookup_invoices_by_job(spark, input_dir, **filters),
            "job_number",
            "invoice_numbers",
        )

    assert run_lookup() == [("1", ["A", None]), ("2", ["B"])]
    assert run_lookup(job_numbers=["2", "2", "9"]) == [("2", ["B"]), ("9", [])]
    assert run_lookup(invoice_numbers=["A"]) == [("1", ["A"])]


def test_quality_report_identifies_sync_key(spark, make_input, output, store):
    input_dir = make_input(
        target_invoices=[
            {"invoice_number": number, "job_number": "NW-1"} for number in "AB"
        ]
    )
    fieldledger.invoice_quality_report(spark, input_dir, output)
    assert store().progress("invoice-quality") == {
        "missing_key_columns": [],
        "sync_on": "invoice_number",
        "errors": 0,
    }
    assert collect_sorted_rows(
        store().read("multi_invoice_jobs"), "job_number", "record_count"
    ) == [("NW-1", 2)]
