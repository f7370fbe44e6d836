"""Spark jobs that transform raw field-service data into clean job, invoice and contact tables."""

import sys

from pyspark import cloudpickle

from fieldledger.plans.contacts.addresses import (
    billing_address_choice,
    site_address_text,
    site_vs_billing_address,
    split_free_text_addresses,
)
from fieldledger.plans.contacts.contact_list import update_customers_from_list
from fieldledger.plans.contacts.customers import (
    export_customer_directory,
    link_customers_by_contact,
)
from fieldledger.plans.contacts.job_references import (
    find_job_number_in_any_column,
    lookup_job_contacts,
    master_refresh_progress,
    resolve_job_numbers,
)
from fieldledger.plans.contacts.master_list import (
    backfill_recent_contacts,
    fan_out_job_contacts,
    refresh_master_list,
    schema_tolerant_update,
    upsert_master_rows,
)
from fieldledger.plans.contacts.new_columns import (
    add_columns,
    add_missing_address_columns,
)
from fieldledger.plans.contacts.people import (
    contact_bundle,
    contact_channels,
    contact_overlap_flags,
)
from fieldledger.plans.intake.board import (
    board_invoice_ids,
    board_section_counts,
    board_vocabulary,
    export_board_job_ids,
)
from fieldledger.plans.intake.drift import landing_schema_drift
from fieldledger.plans.intake.exploring import (
    harvest_invoice_refs,
    isolated_row_transform,
    json_structure_profile,
)
from fieldledger.plans.intake.job_documents import (
    detail_snapshot_fallback,
    export_job_snapshots,
    restore_job_snapshots,
    validate_job_details,
)
from fieldledger.plans.intake.search_hits import typed_search_hits
from fieldledger.plans.intake.web_pages import page_controls_inventory, page_outline
from fieldledger.plans.invoices.document_sync import (
    sync_candidate_invoices,
    sync_discovered_invoices,
    sync_job_invoices,
)
from fieldledger.plans.invoices.placeholders import (
    create_placeholder_invoices,
    superseded_placeholders,
)
from fieldledger.plans.invoices.records import (
    enrich_job_invoices,
    invoice_line_item_text,
    invoice_mapping_conflicts,
    normalise_invoices,
    works_orders_to_invoices,
)
from fieldledger.plans.invoices.stored import (
    aged_receivables,
    backfill_invoice_job_fields,
    invoice_quality_report,
    link_invoice_aliases,
    lookup_invoice_records,
    lookup_invoices_by_job,
    multi_invoice_jobs,
)
from fieldledger.plans.jobs.archive import (
    archive_feed_by_change_day,
    feed_changes_since,
)
from fieldledger.plans.jobs.feed_reports import (
    approx_daily_feed_reach,
    approx_sync_lag_quantiles,
    job_status_histogram,
    job_types_by_status,
    modification_date_coverage,
    scan_date_mentions,
)
from fieldledger.plans.jobs.history import job_status_history, status_bottlenecks
from fieldledger.plans.jobs.performance import job_performance_report
from fieldledger.plans.jobs.polling import poll_candidates
from fieldledger.plans.jobs.records import job_record, merge_job_sources, reconcile_jobs
from fieldledger.plans.jobs.search import search_jobs_by_term_table
from fieldledger.plans.jobs.selection import (
    assign_write_batches,
    invoice_likelihood_top50,
    invoiceable_job_flags,
    likely_invoiced_sample,
    newest_jobs,
    search_jobs_by_terms,
    tiered_invoice_candidates,
)
from fieldledger.plans.jobs.sync import (
    append_active_jobs,
    sync_active_jobs,
    sync_all_board_ids,
    sync_board_jobs,
    sync_feed_jobs,
    sync_job_slice,
    sync_non_active_jobs,
)
from fieldledger.plans.learning.priorities import (
    learn_invoice_likelihood,
    learn_quote_acceptance,
)
from fieldledger.plans.quotes.billing import job_billing_reconciliation
from fieldledger.plans.quotes.followups import (
    export_quote_followups,
    quote_conversion_by_month,
)
from fieldledger.plans.runs.full import fast_full_sync, full_sync_run, weekly_full_sync
from fieldledger.plans.runs.incremental import (
    change_detection_audit,
    sync_incremental_invoices,
    sync_incremental_jobs,
)
from fieldledger.plans.runs.inspection import compact_log, select_records
from fieldledger.plans.runs.log_reports import run_log_rollup, sync_time_estimate
from fieldledger.session import build_session, disposable_scratch
from fieldledger.sinks.store import Store
from fieldledger.streaming.archive import (
    stream_feed_archive,
    sync_incremental_from_archive,
)
from fieldledger.streaming.batches import Pace
from fieldledger.streaming.landing import collect_responses, land_responses
from fieldledger.streaming.statuses import stream_status_changes
from fieldledger.streaming.upserts import (
    stream_contact_backfill,
    stream_invoice_upsert,
    stream_job_upsert,
)
from fieldledger.streaming.versions import (
    stream_distinct_job_versions,
    stream_lookback_windows,
    stream_version_progress,
)

__all__ = [
    "Pace",
    "Store",
    "add_columns",
    "add_missing_address_columns",
    "aged_receivables",
    "append_active_jobs",
    "approx_daily_feed_reach",
    "approx_sync_lag_quantiles",
    "archive_feed_by_change_day",
    "assign_write_batches",
    "backfill_invoice_job_fields",
    "backfill_recent_contacts",
    "billing_address_choice",
    "board_invoice_ids",
    "board_section_counts",
    "board_vocabulary",
    "build_session",
    "change_detection_audit",
    "collect_responses",
    "compact_log",
    "contact_bundle",
    "contact_channels",
    "contact_overlap_flags",
    "create_placeholder_invoices",
    "detail_snapshot_fallback",
    "disposable_scratch",
    "enrich_job_invoices",
    "export_board_job_ids",
    "export_customer_directory",
    "export_job_snapshots",
    "export_quote_followups",
    "fan_out_job_contacts",
    "fast_full_sync",
    "feed_changes_since",
    "find_job_number_in_any_column",
    "full_sync_run",
    "harvest_invoice_refs",
    "invoice_likelihood_top50",
    "invoice_line_item_text",
    "invoice_mapping_conflicts",
    "invoice_quality_report",
    "invoiceable_job_flags",
    "isolated_row_transform",
    "job_billing_reconciliation",
    "job_performance_report",
    "job_record",
    "job_status_histogram",
    "job_status_history",
    "job_types_by_status",
    "json_structure_profile",
    "land_responses",
    "landing_schema_drift",
    "learn_invoice_likelihood",
    "learn_quote_acceptance",
    "likely_invoiced_sample",
    "link_customers_by_contact",
    "link_invoice_aliases",
    "lookup_invoice_records",
    "lookup_invoices_by_job",
    "lookup_job_contacts",
    "master_refresh_progress",
    "merge_job_sources",
    "modification_date_coverage",
    "multi_invoice_jobs",
    "newest_jobs",
    "normalise_invoices",
    "page_controls_inventory",
    "page_outline",
    "poll_candidates",
    "quote_conversion_by_month",
    "reconcile_jobs",
    "refresh_master_list",
    "resolve_job_numbers",
    "restore_job_snapshots",
    "run_log_rollup",
    "scan_date_mentions",
    "schema_tolerant_update",
    "search_jobs_by_term_table",
    "search_jobs_by_terms",
    "select_records",
    "site_address_text",
    "site_vs_billing_address",
    "split_free_text_addresses",
    "status_bottlenecks",
    "stream_contact_backfill",
    "stream_distinct_job_versions",
    "stream_feed_archive",
    "stream_invoice_upsert",
    "stream_job_upsert",
    "stream_lookback_windows",
    "stream_status_changes",
    "stream_version_progress",
    "superseded_placeholders",
    "sync_active_jobs",
    "sync_all_board_ids",
    "sync_board_jobs",
    "sync_candidate_invoices",
    "sync_discovered_invoices",
    "sync_feed_jobs",
    "sync_incremental_from_archive",
    "sync_incremental_invoices",
    "sync_incremental_jobs",
    "sync_job_invoices",
    "sync_job_slice",
    "sync_non_active_jobs",
    "sync_time_estimate",
    "tiered_invoice_candidates",
    "typed_search_hits",
    "update_customers_from_list",
    "upsert_master_rows",
    "validate_job_details",
    "weekly_full_sync",
    "works_orders_to_invoices",
]

# Pickle the few helpers that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
