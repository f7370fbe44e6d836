"""Incremental sync of the records that changed since the last successful sync.

The watermark is the start time of the latest successful 'incremental' entry in the run log. That
entry is committed atomically with both tables, so a failed run does not advance the watermark.
"""

from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions import invoice_fields
from fieldledger.functions.addresses import (
    format_full_address,
    site_address_format,
    format_site_address,
)
from fieldledger.functions.contacts import (
    BUNDLE_RULE,
    contact_columns,
    get_job_contacts,
)
from fieldledger.functions.job_fields import customer_name, required_job_columns
from fieldledger.functions.job_numbers import job_number
from fieldledger.functions.statuses import is_billable, job_status
from fieldledger.functions.times import parse_utc_date_or_default
from fieldledger.functions.values import (
    any_of,
    null_if_empty,
    false_if_null,
    alias_columns,
    empty_if_null,
)
from fieldledger.operators.dedupe import get_latest_records
from fieldledger.operators.lookup import join_lookup, prefilter_by_ids
from fieldledger.operators.merge import match_to_target
from fieldledger.operators.staging import stage
from fieldledger.plans.invoices.document_sync import upsert_from_documents
from fieldledger.settings import DEFAULT_RUN_TIME
from fieldledger.sinks.run import RUN_LOG_TABLE, Run, Step
from fieldledger.sinks.targets import JOBS, upsert
from fieldledger.sources.documents import (
    select_from_latest_documents,
    filter_successful,
)
from fieldledger.sources.feed import (
    change_reason,
    is_created_since,
    get_latest_jobs,
    get_latest_jobs_by_number,
    filter_from_first_change,
    is_modified_since,
)

STEP_NAME = "incremental"
INITIAL_LOOKBACK = timedelta(days=1)

_EPOCH = datetime.fromtimestamp(0, UTC)


class IncrementalSyncResult(NamedTuple):
    jobs: DataFrame
    invoices: DataFrame


def get_last_sync_time(run: Run) -> datetime:
    """Return the start time of the last successful incremental sync, defaulting to one day before the run time."""
    if run.store.describe(RUN_LOG_TABLE):
        successful_syncs_df = run.table(RUN_LOG_TABLE).filter(
            (F.col("step_name") == STEP_NAME) & F.col("success")
        )
        if (
            start_micros := successful_syncs_df.agg(
                F.max(F.unix_micros("start_time"))
            ).first()[0]
        ) is not None:
            return _EPOCH + timedelta(microseconds=start_micros)
    return run.time - INITIAL_LOOKBACK


def incremental_sync(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> IncrementalSyncResult:
    """Upsert changed jobs and their invoices, and advance the watermark to `run_time`."""
    run = Run(spark, input_dir, output_dir, run_time)
    return sync_changes(
        run, lambda since: filter_from_first_change(run.table("job_feed"), since)
    )


def sync_changes(
    run: Run, read_feed_since: Callable[[datetime], DataFrame]
) -> IncrementalSyncResult:
    """Run the incremental sync with the given feed reader.

    `read_feed_since` takes the watermark and returns the feed, starting at the first poll that shows a change since then.
    """
    with run.sync_step(STEP_NAME, start=run.time) as step:
        since = get_last_sync_time(run)
        step.report(since=since.isoformat())
        feed = read_feed_since(since)
        invoices_future = step.in_background(_write_invoices, step, feed, since)
        return IncrementalSyncResult(
            _write_jobs(step, feed, since), invoices_future.result()
        )


def sync_incremental_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the incremental sync, and return the jobs modified or created since the last sync."""
    return incremental_sync(spark, input_dir, output_dir, run_time).jobs


def sync_incremental_invoices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the incremental sync, and return the invoices of the changed jobs that have become billable."""
    return incremental_sync(spark, input_dir, output_dir, run_time).invoices


def change_detection_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Compare the change detection methods for every job number flagged by at least one of them.

    A job is `missed` if its stored status is stale but the incremental sync would skip it. These
    jobs are why a periodic full sync is still needed. The audit is read-only.
    """
    run = Run(spark, input_dir, output_dir, run_time)
    since = get_last_sync_time(run)
    change_flags = {
        "modified_since": false_if_null(is_modified_since(since)),
        "created_since": false_if_null(is_created_since(since)),
        "polled_since": F.col("fetched_at") >= F.lit(since),
    }
    summaries_df = get_latest_jobs_by_number(run.table("job_feed"))
    jobs_df = summaries_df.select(
        "job_number", job_status().alias("status"), *alias_columns(change_flags)
    )
    matched_df = match_to_target(
        jobs_df, run.table(JOBS.name), JOBS.key, {"stored_status": "job_status"}
    )
    is_stale = (F.col("outcome") == "created") | (
        empty_if_null("stored_status") != F.col("status")
    )
    audit_df = matched_df.select(
        "job_number", *change_flags, is_stale.alias("out_of_date")
    )
    flagged_df = audit_df.filter(any_of(map(F.col, [*change_flags, "out_of_date"])))
    return flagged_df.withColumn(
        "missed",
        F.col("out_of_date") & ~F.col("modified_since") & ~F.col("created_since"),
    )


def _build_document_columns(run_date: date) -> dict[str, Column]:
    """Build the columns that enrich a changed job from its document.

    An address or contact missing from the document is null, so the upsert preserves the stored value.
    """
    columns = {
        "customer_name": empty_if_null("job.customer_name"),
        "customer_id": F.col("job.customer_id"),
        "created_date": parse_utc_date_or_default("job.created_at", run_date),
        "detailed_description": null_if_empty("job.long_description"),
        "site_address": F.when(
            site_address_format("job") != "none", format_site_address("job")
        ),
        "billing_address": F.when(
            F.isnotnull("job.billing_contact"),
            format_full_address("job.billing_contact"),
        ),
    }
    for role, contact in get_job_contacts("job").items():
        for name, value in contact_columns({role: contact}, BUNDLE_RULE).items():
            columns[name] = F.when(F.isnotnull(contact), value)
    return columns


def _write_jobs(step: Step, feed: DataFrame, since: datetime) -> DataFrame:
    run, reason = step.run, change_reason(since)
    step.quarantine(
        feed.filter((job_number() == "") & reason.isNotNull()),
        "job_feed",
        "no_job_number",
    )

    jobs_df = get_latest_jobs_by_number(feed).select(
        "job_id", reason.alias("reason"), *alias_columns(required_job_columns())
    )
    staged_changes = stage(jobs_df.filter(F.isnotnull("reason")))
    details_df = prefilter_by_ids(
        run.table("job_details"),
        staged_changes.rows.select("job_id").distinct(),
        "job_id",
        staged_changes.count,
    )
    documents_df = select_from_latest_documents(
        details_df, *alias_columns(_build_document_columns(run.date))
    )
    upsert_result = upsert(
        step,
        JOBS,
        join_lookup(
            staged_changes.rows, documents_df, "job_id", spread_by="job_number"
        ),
        few=True,
    )

    upserted_df = upsert_result.table.result().rows.join(
        upsert_result.changes.select("job_number", "reason"), "job_number"
    )
    return upserted_df.select(
        "job_number",
        "reason",
        "job_status",
        "customer_name",
        "detailed_description",
        "record_id",
        "outcome",
    )


def _write_invoices(step: Step, feed: DataFrame, since: datetime) -> DataFrame:
    run = step.run
    billable_df = get_latest_jobs(feed).filter(
        is_billable() & change_reason(since).isNotNull()
    )
    job_columns = {
        "job_number": job_number(),
        "site_address": empty_if_null("site_address"),
        "customer_name": customer_name(),
    }
    staged_jobs = stage(billable_df.select("job_id", *alias_columns(job_columns)))

    responses_df = get_latest_records(
        filter_successful(
            prefilter_by_ids(
                run.table("job_details"), staged_jobs.rows, "job_id", staged_jobs.count
            )
        ),
        "job_id",
    )
    invoice_columns = {
        "invoice_number": invoice_fields.claim_number("invoice")
    } | invoice_fields.claim_columns("invoice")
    invoices_df = (
        staged_jobs.rows.join(
            responses_df.select("job_id", "payload.invoices"), "job_id"
        )
        .select("*", F.posexplode("invoices").alias("position", "invoice"))
        .select("job_id", "position", *job_columns, *alias_columns(invoice_columns))
    )
    return upsert_from_documents(
        step, invoices_df, erasable=["invoice_date", "due_date"], few=True
    ).select(
        "invoice_number",
        "job_id",
        "amount_paid",
        "total",
        "invoice_status",
        "invoice_date",
        "due_date",
        "outcome",
    )
