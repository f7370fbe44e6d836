"""Test job results, auxiliary tables and reports against expected values calculated by hand from each job's rules.

All names, addresses and numbers are synthetic, and some response bodies are intentionally malformed.
"""

from datetime import date
from decimal import Decimal

import fieldledger
from fieldledger.plans.invoices import stored
from tests.building import (
    at,
    board,
    make_contact,
    make_document,
    make_job_page,
    make_response,
    collect_sorted_rows,
)


def collect_all_rows(df) -> list:
    return collect_sorted_rows(df, *df.columns)


def test_contact_lookup_by_prefixed_bare_and_unknown_numbers(
    spark, make_input, output, store
):
    site = make_contact(
        ("phone", "1"),
        ("phone_mob", "2"),
        ("email", ""),
        address_1="1 A St",
        address_country="NZ",
    )
    main = make_contact(
        ("phone_mob", "3"),
        ("email", "a@example.org"),
        ("email", "a@example.org"),
        last_name="Ex ",
    )
    details = [
        make_document(
            7,
            {"site_contact": site},
            internal_job_id=123,
            main_contact=main,
            billing_contact={"address_2": "x"},
        ),
        make_document(
            123,
            internal_id="NW-9",
            internal_job_id=9,
            status_name="Won",
            site_address_text="Hill",
        ),
    ]
    job_numbers = [" nw-123 ", "123", "NW-404", "123", ""]
    result = fieldledger.lookup_job_contacts(
        spark, make_input(job_details=details), output, job_numbers=job_numbers
    )
    assert collect_sorted_rows(result, *result.columns[:7]) == [
        (" nw-123 ", 7, "123", "Unknown", "Unknown", "1 A St", ""),
        ("123", 123, "NW-9", "Won", "Unknown", "Hill", ""),
        ("NW-404", *[None] * 6),
    ]
    assert collect_sorted_rows(
        result.filter(result.job_id == 7), *result.columns[7:13]
    ) == [("", [], ["1"], "Ex", ["a@example.org"] * 2, ["3"])]
    assert collect_sorted_rows(
        store().read("looked_up_jobs"), "asked_number", "job_id"
    ) == [(" nw-123 ", 7), ("123", 123)]
    assert collect_sorted_rows(store().read("unknown_job_numbers"), "asked_number") == [
        "NW-404"
    ]
    assert store().progress("job-contacts") == {"found": 2, "not_found": 1, "errors": 0}
    assert store().tables() == ["looked_up_jobs", "unknown_job_numbers"]


def test_refresh_progress_uses_custom_start_and_interval(spark, make_input):
    details = [
        make_document(job_id, internal_job_id=job_id) | {"fetched_at": at(-100)}
        for job_id in (1, 2, 3)
    ]
    details += [
        make_document(1) | {"fetched_at": at(20)},
        {"job_id": 2, "fetched_at": at(21)},
    ]
    details += [
        make_document(2) | {"fetched_at": at(22)},
        make_document(3) | {"fetched_at": at(99)},
    ]
    records = [
        {"job_number": number} for number in ("NW-1", "1", "2", "3", "404", None)
    ]
    input_dir = make_input(master_list=records, job_details=details)
    result = fieldledger.master_refresh_progress(
        spark, input_dir, run_time=at(35), start=at(0), interval_minutes=10
    )
    assert collect_all_rows(result) == [
        (at(10), 4, 2, 0, 0, 4, 10.0, None),
        (at(20), 4, 2, 2, 0, 2, 20.0, 20.0),
        (at(30), 4, 2, 3, 1, 1, 30.0, 10.0),
    ]


def test_receivables_deduplicate_invoices_and_age_by_run_date(spark, make_input):
    feed = [
        {"id": 1, "total": Decimal(999), "job_number": "NW-1"},
        {"id": 1, "invoice_number": "A"},
        {
            "doc_number": " A",
            "total": Decimal(50),
            "paid_amount": Decimal(20),
            "due_date": "2025-06-01",
        },
        {"id": 2, "amount": Decimal(7), "due_date": "soon", "job_number": "NW-1"},
        {"id": 3, "total": Decimal(9), "status": " Paid"},
        {"total": Decimal(11)},
    ]
    jobs = [{"internal_id": "NW-1", "customer_id": 5}, {"internal_id": "NW-1"}]
    input_dir = make_input(invoice_feed=feed, job_feed=jobs)
    assert collect_all_rows(fieldledger.aged_receivables(spark, input_dir)) == [
        (5, 1, 7, 0, 0, 0, 0, 0, 7),
        (None, 1, 30, 0, 30, 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(
        fieldledger.aged_receivables(spark, input_dir, at(24 * 60)), "overdue_31_60"
    ) == [0, 30]


def test_free_text_is_not_used_as_invoice_sync_key(spark, make_input, output, store):
    invoices = [
        {"invoice_number": number, "description": f"text {index}"}
        for index, number in enumerate("AAB")
    ]
    fieldledger.invoice_quality_report(
        spark, make_input(target_invoices=invoices), output
    )
    assert store().progress("invoice-quality")["sync_on"] == "invoice_number"


def test_invoice_lookup_merges_sorted_chunks_per_job(spark, make_input, monkeypatch):
    monkeypatch.setattr(stored, "RECORD_IDS_PER_PART", 4)
    invoices = [
        {
            "record_id": 37 * n % 30,
            "job_number": "J",
            "invoice_number": str(37 * n % 30),
        }
        for n in range(30)
    ]
    input_dir = make_input(
        target_invoices=[*invoices, {"job_number": "other"}],
        master_list=[{"job_number": "J"}, {"job_number": "K"}],
    )
    assert collect_all_rows(fieldledger.lookup_invoices_by_job(spark, input_dir)) == [
        ("J", 30, list(range(30)), list(map(str, range(30)))),
        ("K", 0, [], []),
    ]
    assert collect_all_rows(fieldledger.lookup_invoice_records(spark, input_dir)) == [
        ("J", n, str(n)) for n in range(30)
    ]


def test_counts_jobs_by_status_and_type(spark, make_input):
    jobs = [
        ("Won", "Repair"),
        ("Won", "Repair"),
        ("Won", ""),
        ("Won", "Build"),
        (None, "Repair"),
    ]
    input_dir = make_input(
        job_feed=[
            {"job_id": n, "job_status": s, "job_type_name": t}
            for n, (s, t) in enumerate(jobs)
        ]
    )
    assert collect_all_rows(fieldledger.job_types_by_status(spark, input_dir)) == [
        ("Unknown", "Repair", 1),
        ("Won", "Build", 1),
        ("Won", "Repair", 2),
        ("Won", None, 1),
    ]
    assert collect_all_rows(fieldledger.job_status_histogram(spark, input_dir)) == [
        ("Unknown", 1, ["Repair"], 2),
        ("Won", 4, ["Build", "Repair"], 1),
    ]


def test_writes_board_id_and_unreadable_body_tables(spark, make_input, output, store):
    boards = [
        board(
            "to_invoice",
            job_ids=[1, 1, None],
            works_order_ids=[2, "x"],
            customer_invoice_ids=[3, 4, 3],
        )
    ]
    input_dir = make_input(
        api_responses=[
            *boards,
            make_response("status_board", "<html>"),
            make_response("other", "[]"),
        ]
    )
    for job in (
        fieldledger.export_board_job_ids,
        fieldledger.board_invoice_ids,
        fieldledger.json_structure_profile,
    ):
        job(spark, input_dir, output)
    assert collect_sorted_rows(store().read("board_job_ids"), "job_id") == [1]
    assert collect_sorted_rows(store().read("waiting_works_order_ids"), "id") == [2]
    assert collect_sorted_rows(store().read("waiting_customer_invoice_ids"), "id") == [
        3,
        4,
    ]
    assert collect_all_rows(store().read("unreadable_bodies")) == [
        ("other", 1),
        ("status_board", 1),
    ]


def test_invoice_backfill_records_unmatched_job_numbers(
    spark, make_input, output, store
):
    invoices = [
        {"job_number": "NW-1"},
        {"job_number": "NW-2"},
        {"job_number": "NW-2"},
        {"job_number": ""},
    ]
    hits = [
        {"search_term": "nw-1", "customer_full_name": name} for name in ("Best", "Next")
    ]
    input_dir = make_input(target_invoices=invoices, job_search_hits=hits)
    result = fieldledger.backfill_invoice_job_fields(spark, input_dir, output)
    assert collect_sorted_rows(result, "record_id", "customer_name", "outcome") == [
        (1, "Best", "updated"),
        (2, None, "not_found"),
        (3, None, "not_found"),
        (4, None, "skipped"),
    ]
    assert collect_sorted_rows(store().read("job_numbers_not_found"), "job_number") == [
        "NW-2"
    ]


def test_reconciliation_search_and_date_scan_reports(spark, make_input, output, store):
    feed = [
        {
            "job_id": 1,
            "internal_id": "NW-1",
            "job_status": "Won",
            "description": "gate, due 2031-02-03",
        },
        {
            "job_id": 2,
            "internal_id": "NW-2",
            "job_status": "Paid",
            "brief_description": "Gate",
        },
        {"job_id": 3, "internal_id": "NW-3", "job_status": "Won"},
    ]
    jobs = [
        {"job_number": number, "job_status": "Won"}
        for number in ("NW-1", "NW-1", "NW-2", "NW-9")
    ]
    input_dir = make_input(job_feed=feed, target_jobs=jobs)

    fieldledger.reconcile_jobs(spark, input_dir, output)
    expected_counts = dict.fromkeys(
        ("new", "target_only", "status_changed", "same_status", "stored_twice"), 1
    )
    assert (
        store().progress("reconcile-jobs") == expected_counts | {"errors": 0}
        and "target_jobs" not in store().tables()
    )

    matched_df = fieldledger.search_jobs_by_terms(
        spark, input_dir, output, terms=["gate", "status:paid", "none"]
    )
    assert collect_sorted_rows(matched_df, "job_id", "matched_terms") == [
        (1, ["gate"]),
        (2, ["gate", "status:paid"]),
    ]
    report = store().progress("search-jobs")
    assert (report["hits"], report["distinct_jobs"]) == (
        {"gate": 2, "status:paid": 1, "none": 0},
        2,
    )

    fieldledger.scan_date_mentions(
        spark, input_dir, output, texts=["2031-02-03", "2040-01-01"]
    )
    assert collect_sorted_rows(
        store().read("date_mentions"), "internal_id", "column_name"
    ) == [("NW-1", "description")]

    for terms, expected_flags in [(["won"], [True, False, True]), ([], [True] * 3)]:
        flags_df = fieldledger.invoiceable_job_flags(spark, input_dir, terms)
        assert [
            flag
            for _, flag in collect_sorted_rows(flags_df, "job_id", "status_contains")
        ] == expected_flags


def test_search_hit_timestamps_are_parsed_in_given_time_zone(spark, make_input):
    input_dir = make_input(
        job_search_hits=[
            {"created_at": "2025-07-01 12:00:00", "job_id": "1.5", "on_hold": "1"}
        ]
    )
    assert collect_sorted_rows(
        fieldledger.typed_search_hits(spark, input_dir),
        "created_at",
        "on_hold",
        "bad_fields",
    ) == [(at(0), True, ["job_id"])]
    assert collect_sorted_rows(
        fieldledger.typed_search_hits(spark, input_dir, zone="UTC"), "created_at"
    ) == [at(12 * 60)]


def test_quote_followups_exclude_unsent_quotes(spark, make_input):
    published_at_by_job = {1: "2020-01-01", 2: None, 3: "TBC"}
    input_dir = make_input(
        job_feed=[
            {"job_id": job_id, "job_status": "Quote Sent"}
            for job_id in published_at_by_job
        ],
        job_cards=[
            {"job_id": job_id, "quote_id": 1, "quote_published_at": text}
            for job_id, text in published_at_by_job.items()
        ],
        quote_totals=[{"quote_id": 1}],
    )
    assert collect_sorted_rows(
        fieldledger.export_quote_followups(spark, input_dir, days_ago=0), "job_id"
    ) == [1]


def test_quotes_are_labelled_counted_and_reconciled(spark, make_input):
    statuses = {1: " Quote Rejected", 2: "Won", 3: "To Price", 5: "Paid"}
    cards = [
        {
            "job_id": job_id,
            "internal_id": f"NW-{job_id}",
            "quote_id": 1,
            "quote_published_at": "2025-05-31T12:00:00Z",
        }
        for job_id in (*statuses, 10)
    ]
    invoices = [("A", 30, 10), ("A", 99, 99), ("WO-2", 1, 1), ("B", -5, None)]
    input_dir = make_input(
        job_feed=[
            {"job_id": job_id, "job_status": status}
            for job_id, status in statuses.items()
        ],
        job_cards=cards,
        quote_totals=[
            {
                "quote_id": 1,
                "total": 100,
                "subtotal": 4,
                "line_items": [{"total": 4}, None],
            }
        ],
        target_invoices=[
            {
                "job_number": "NW-2",
                "invoice_number": number,
                "total": total,
                "amount_paid": paid,
            }
            for number, total, paid in invoices
        ],
    )
    assert collect_sorted_rows(
        fieldledger.learn_quote_acceptance(spark, input_dir), "job_id", "label", "split"
    ) == [
        (1, False, "train"),
        (2, True, "train"),
        (3, None, "open"),
        (5, True, "test"),
        (10, None, "open"),
    ]
    assert collect_all_rows(
        fieldledger.quote_conversion_by_month(spark, input_dir)
    ) == [(date(2025, 6, 1), 5, 2, 1, 2, 500, 200, 2 / 3)]
    assert collect_all_rows(fieldledger.job_billing_reconciliation(spark, input_dir))[
        1
    ] == (
        2,
        "NW-2",
        100,
        True,
        2,
        25,
        10,
        75,
        15,
    )


def test_status_history_handles_out_of_order_and_duplicate_polls(spark, make_input):
    polls = [
        ("06-05", "Paid"),
        ("06-01", "won "),
        ("06-02", "Won"),
        ("06-05", "Paid"),
        ("06-03", ""),
    ]
    feed = [
        {"job_id": 1, "date_last_modified": f"2025-{day}", "job_status": status}
        for day, status in polls
    ]
    input_dir = make_input(job_feed=feed)
    won_at = at(-30 * 24 * 60)
    paid_at = at(-26 * 24 * 60)
    assert collect_all_rows(fieldledger.job_status_history(spark, input_dir)) == [
        (1, 1, "won", None, won_at, paid_at),
        (1, 2, "paid", "won", paid_at, None),
    ]
    assert collect_all_rows(fieldledger.status_bottlenecks(spark, input_dir)) == [
        ("paid", 0, None, None, 1, paid_at),
        ("won", 1, 4.0, 4.0, 0, None),
    ]


def test_address_parsing_selection_and_comparison(spark, make_input):
    addresses = [
        "1 A St , Hill, Port Town 1",
        "1 A St, Dale",
        "Hill Bay by Dale and Hill",
        "hill",
        None,
    ]
    hits = [
        {"address_suburb": suburb, "address_city": city}
        for suburb, city in [(" Hill Bay", "Hill"), ("Hill", "Dale")]
    ]
    billing = {"address_2": " ", "address_suburb": ""}
    postal = {"address_1": "Box 1", "address_country": "NZ"}
    job = make_document(
        1,
        site_address_text="1 A St, Dale",
        customer={"billing_contact": billing, "postal_address": postal},
    )
    input_dir = make_input(
        job_feed=[
            {"job_id": job_id, "site_address": address}
            for job_id, address in enumerate(addresses)
        ],
        job_search_hits=hits,
        job_details=[job],
    )
    assert collect_all_rows(
        fieldledger.split_free_text_addresses(spark, input_dir)
    ) == [
        (0, "1 A St", "Hill", "Port"),
        (1, "1 A St", "Dale", "Dale"),
        (2, addresses[2], "Hill Bay", "Hill"),
        (3, "hill", "Unknown", "Unknown"),
        (4, "N/A", "N/A", "N/A"),
    ]
    billing_addresses_df = fieldledger.billing_address_choice(spark, input_dir)
    assert collect_all_rows(billing_addresses_df) == [
        (1, "Box 1, NZ", "Box 1", "Box 1", " ", "")
    ]
    assert collect_all_rows(fieldledger.site_vs_billing_address(spark, input_dir)) == [
        (1, "Dale", "Dale", "", "", True)
    ]


def test_contact_channels_bundle_and_overlap_flags(spark, make_input):
    channels = [
        ("email", "a"),
        ("phone_mob", "1"),
        ("email", "b"),
        ("email", ""),
        ("phone", "2"),
        ("fax", "3"),
    ]
    site = make_contact(*channels, first_name="ÁNA")
    main = make_contact(("email", "m"), id=4, first_name="ána", last_name="")
    input_dir = make_input(
        job_details=[
            make_document(
                1, site_address=site, main_contact=main, billing_contact={"id": 4}
            )
        ]
    )
    assert collect_all_rows(fieldledger.contact_channels(spark, input_dir)) == [
        (1, "billing", "", "", "", "", "", ""),
        (1, "main", "ána", "m", "m", "", "", ""),
        (1, "site", "ÁNA", "a", "b", "1, 2", "2", "2"),
    ]
    assert collect_all_rows(fieldledger.contact_bundle(spark, input_dir)) == [
        (1, "ÁNA", "b", "1, 2", *[""] * 6, True)
    ]
    assert collect_all_rows(fieldledger.contact_overlap_flags(spark, input_dir)) == [
        (1, True, True, False)
    ]


def test_jobs_are_merged_ranked_batched_and_resolved(spark, make_input):
    input_dir = make_input(
        job_feed=[
            {"job_id": 2, "internal_id": "NW-9", "created_at": "never"},
            {
                "job_id": 1,
                "internal_id": "NW-x",
                "created_at": "2020-01-01",
                "status_name": "Won",
            },
        ],
        job_details=[
            make_document(1, internal_job_id=3),
            make_document(3, internal_job_id=1, job_status="Paid"),
        ],
        job_search_hits=[
            {"job_id": "3"},
            {"job_id": "4", "internal_job_id": "44"},
            {"job_id": " 5"},
        ],
        master_list=[
            {"job_number": " nw-3"},
            {"job_number": "3"},
            {"job_number": "NW-", "site_address": "NW-9"},
        ],
    )
    assert collect_all_rows(fieldledger.merge_job_sources(spark, input_dir)) == [
        (1, "feed", 2, "NW-x", "Won", 2),
        (2, "feed", 1, "NW-9", "", 1),
        (3, "detail", 2, "1", "Paid", 2),
        (4, "search", 2, "44", "", 1),
    ]
    assert collect_sorted_rows(
        fieldledger.newest_jobs(spark, input_dir), "basis", "rank", "job_id"
    ) == [
        ("created", 1, 1),
        ("created", 2, 2),
        ("number", 1, 2),
        ("number", 2, 1),
    ]
    assert collect_all_rows(fieldledger.assign_write_batches(spark, input_dir)) == [
        (1, 2, 1, 2, 1),
        (2, 1, 1, 1, 1),
    ]
    assert collect_sorted_rows(
        fieldledger.resolve_job_numbers(spark, input_dir),
        "record_id",
        "job_id",
        "matched_by",
    ) == [
        (1, 1, "number"),
        (2, 3, "id"),
        (3, None, None),
    ]
    assert collect_all_rows(
        fieldledger.find_job_number_in_any_column(spark, input_dir)
    ) == [("NW-9", 3, ["site_address"], True)]


def test_placeholder_invoices_line_item_text_and_uninvoiced_orders(spark, make_input):
    invoices = [
        ("WO-a", " nw-1"),
        ("INV", "1"),
        ("WO-b", "NW-2"),
        ("WO-c", "3"),
        ("WO-d", "NW-3"),
        ("WO-e", "NW-"),
    ]
    line_items = [
        {
            "description": "Labour",
            "quantity": Decimal("0.25"),
            "unit_price": Decimal(120),
        },
        None,
    ]
    input_dir = make_input(
        target_invoices=[
            {"invoice_number": number, "job_number": job_number}
            for number, job_number in invoices
        ],
        invoice_feed=[
            {"job_number": "2", "description": "Gate", "line_items": line_items}
        ],
        works_orders=[
            {
                "works_order_id": 8,
                "total": Decimal(-1),
                "job_number": "NW-8",
                "customer": {"name": "Ana"},
            },
            {"works_order_id": 9, "invoices": []},
        ],
    )
    assert collect_sorted_rows(
        fieldledger.superseded_placeholders(spark, input_dir),
        "invoice_number",
        "verdict",
    ) == [
        ("WO-a", "superseded"),
        ("WO-b", "invoiced_at_source"),
        ("WO-c", "open"),
        ("WO-d", "duplicate"),
        ("WO-e", "no_job"),
    ]
    assert collect_all_rows(fieldledger.invoice_line_item_text(spark, input_dir)) == [
        (1, "Gate\n\nLabour: 0.25 × $120\nItem: 1 × $0", 2)
    ]
    cent = Decimal("0.01")
    dates = (date(2025, 7, 1), date(2025, 7, 31))
    assert collect_all_rows(fieldledger.works_orders_to_invoices(spark, input_dir)) == [
        (8, "8", cent, cent, "Ready to invoice", False, *dates, "NW-8", "Ana", "Ana")
    ]


def test_appending_jobs_preserves_existing_data_directories(
    spark, make_input, output, store
):
    page = make_job_page(
        {"internal_id": "NW-1"}, {"internal_id": "NW-1", "job_type_name": ""}
    )
    input_dir = make_input(
        api_responses=[page, make_response("active_jobs", "{")],
        target_jobs=[{"job_number": "NW-1"}],
    )
    fieldledger.append_active_jobs(spark, input_dir, output)
    existing_dirs = store().folders("target_jobs")
    result = fieldledger.append_active_jobs(spark, input_dir, output)
    assert collect_sorted_rows(result, "record_id", "job_type") == [
        (1, None),
        *[(None, "Unknown")] * 4,
    ]
    assert store().folders("target_jobs")[:-1] == existing_dirs
    assert (
        collect_sorted_rows(store().read("quarantine"), "reason")
        == ["invalid_json"] * 2
    )


def test_sync_falls_back_to_job_list_for_team_without_board(spark, make_input):
    responses = [
        board(job_ids=[1, 2, 3]),
        make_job_page({"id": 8, "internal_id": "NW-8"}),
        make_job_page({"id": 1}, {"id": 9, "internal_id": "NW-9"}, team_id=2),
    ]
    details = [make_document(job_id, internal_id="NW-1") for job_id in (1, 2)]
    input_dir = make_input(
        api_responses=responses,
        job_details=details,
        target_jobs=[{"job_number": "NW-9"}],
    )
    assert collect_sorted_rows(
        fieldledger.sync_all_board_ids(spark, input_dir), "job_id", "source", "outcome"
    ) == [
        (1, "board", "superseded"),
        (2, "board", "created"),
        (3, "board", "no_detail"),
        (9, "list", "updated"),
    ]


def test_missing_documents_fall_back_to_snapshots(spark, make_input):
    wrapped_body = {
        "value": {
            "jobCard": {
                "job": {
                    "id": 2,
                    "internal_job_id": 22,
                    "site_address": {"address_1": "1 A St"},
                }
            }
        }
    }
    bodies = [
        {"id": 1, "job_status": "Old"},
        wrapped_body,
        {"id": 3, "site_address": "Hill"},
        {"id": "4"},
    ]
    snapshots = [make_response("job_snapshot", body) for body in bodies]
    input_dir = make_input(
        api_responses=snapshots, job_details=[make_document(1, job_status="New")]
    )
    assert collect_all_rows(fieldledger.detail_snapshot_fallback(spark, input_dir)) == [
        (1, "fresh", "1", "New", "none"),
        (2, "wrapped", "22", "Unknown", "object"),
        (3, "bare", "3", "Unknown", "text"),
    ]
    assert collect_sorted_rows(
        fieldledger.restore_job_snapshots(spark, input_dir), "job_id", "site_address"
    ) == [
        (1, ""),
        (2, "1 A St"),
        (3, "Hill"),
    ]


def test_processes_invoices_from_documents_feed_and_reports(
    spark, make_input, output, store
):
    nested_invoices = {
        "invoices": [
            None,
            {"id": 5, "status": "Sent"},
            {"doc_number": "D", "is_final": True, "is_sent": True},
        ]
    }
    site = make_contact(
        ("email", None), ("email", "late@example.org"), first_name="Ana", last_name="Ex"
    )
    report = {
        "invoice_id": 1,
        "amount": 0.125,
        "in": [{"invoice_number": "X", "job_id": "7"}, {"invoice_id": 0}],
    }
    input_dir = make_input(
        job_details=[
            make_document(1, nested_invoices, internal_id="NW-1", site_address=site)
        ],
        invoice_feed=[
            {"id": 5, "public_id": "P", "status": "PAID", "total": -2, "amount": 3},
            {"status": "keyless"},
        ],
        api_responses=[make_response("financial_data", report)],
        target_invoices=[{"invoice_number": " P"}, {"invoice_number": "5"}],
    )
    assert collect_all_rows(fieldledger.enrich_job_invoices(spark, input_dir)) == [
        (1, 1, "5", "NW-1", "", "", "", "Ana Ex"),
        (1, 2, "D", "NW-1", "", "", "", "Ana Ex"),
    ]
    synced_df = fieldledger.sync_discovered_invoices(spark, input_dir)
    assert collect_sorted_rows(
        synced_df, "invoice_number", "source", "total", "done", "record_id"
    ) == [
        ("5", "feed", 3, True, 2),
        ("D", "job", Decimal("0.01"), True, None),
    ]
    assert collect_all_rows(
        fieldledger.normalise_invoices(spark, input_dir, output)
    ) == [(1, "5", "", "", "PAID", 3, 3, date(2025, 7, 1), None, None, True)]
    assert store().read("quarantine").count() == 1
    conflicts = collect_all_rows(
        fieldledger.invoice_mapping_conflicts(spark, input_dir)
    )
    assert conflicts[0] == (1, None, "5", "P", "5", -2, 3, 0, -2, 2, 5)
    assert collect_all_rows(fieldledger.link_invoice_aliases(spark, input_dir)) == [
        ("5", "5", 2, 2),
        ("P", "5", 2, 2),
    ]
    assert collect_all_rows(fieldledger.harvest_invoice_refs(spark, input_dir)) == [
        (1, 1, None, None, Decimal("0.13")),
        (1, None, "X", None, None),
    ]


def test_customers_are_linked_transitively_by_normalised_contacts(spark, make_input):
    channels_by_customer = {
        4: [("email", " A@example.org")],
        2: [("email", "a@example.org"), ("phone", "021 555-0100")],
        9: [("phone_mob", "0215550100"), ("phone", "555")],
        7: [("phone", "555"), ("email", "none")],
    }
    details = [
        make_document(n, customer_id=n, main_contact=make_contact(*channels))
        for n, channels in channels_by_customer.items()
    ]
    assert collect_all_rows(
        fieldledger.link_customers_by_contact(spark, make_input(job_details=details))
    ) == [
        (2, 2, 3),
        (4, 2, 3),
        (7, 7, 1),
        (9, 2, 3),
    ]


def test_incremental_sync_selects_billable_jobs_and_audit_flags_missed_jobs(
    spark, make_input
):
    jobs = [
        (1, "Paid", "2025-06-30"),
        (2, "paid", "2025-06-30"),
        (3, "Paid", "2025-06-29"),
    ]
    input_dir = make_input(
        job_feed=[
            {
                "job_id": n,
                "internal_id": f"NW-{n}",
                "job_status": status,
                "date_last_modified": day,
            }
            for n, status, day in jobs
        ],
        job_details=[
            make_document(n, {"invoices": [{"public_id": f"P{n}", "claim_amount": 4}]})
            for n, _, _ in jobs
        ],
    )
    synced_df = fieldledger.sync_incremental_invoices(spark, input_dir)
    assert collect_all_rows(synced_df) == [("P1", 1, 0, 4, "", None, None, "created")]
    assert collect_sorted_rows(
        fieldledger.change_detection_audit(spark, input_dir), "job_number", "missed"
    ) == [
        ("NW-1", False),
        ("NW-2", False),
        ("NW-3", True),
    ]
