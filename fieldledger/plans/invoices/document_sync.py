"""Sync invoices from job documents.

Each sync upserts one record per invoice number and leaves other rows and columns unchanged.
Rerunning it on the same input inserts no new records.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions import invoice_fields as fields
from fieldledger.functions.job_fields import customer_name
from fieldledger.functions.job_numbers import job_number, strip_prefix
from fieldledger.functions.statuses import BILLING_TERMS, billing_indicators, job_status
from fieldledger.functions.values import (
    as_string,
    contains_any,
    first_positive,
    first_non_empty,
    false_if_null,
    alias_columns,
)
from fieldledger.operators.dedupe import (
    ARRIVAL_ORDER,
    descending,
    first_per_key,
    get_latest_records,
)
from fieldledger.operators.lookup import join_lookup
from fieldledger.operators.merge import deduplicate_source_records
from fieldledger.operators.staging import WriteResult, stage
from fieldledger.plans.invoices.records import (
    build_canonical_record,
    build_fallback_job_columns,
    build_job_columns,
)
from fieldledger.plans.jobs.selection import FALLBACK_JOB_LIMIT, creation_sort_key
from fieldledger.settings import DEFAULT_RUN_TIME
from fieldledger.sinks.run import Run, Step
from fieldledger.sinks.targets import INVOICES, upsert
from fieldledger.sources.documents import (
    JOB,
    get_invalid_responses,
    get_latest_documents,
    get_valid_documents,
    get_documents_by_digits,
    filter_successful,
)
from fieldledger.sources.feed import get_latest_jobs
from fieldledger.sources.schemas import INVOICE_FIELDS


def upsert_from_documents(
    step: Step, invoices: DataFrame, erasable: Sequence[str], few: bool = False
) -> DataFrame:
    """Upsert invoices from job documents, deduplicating by number and keeping the newest job's last entry."""
    records = deduplicate_source_records(invoices, INVOICES.key, ["job_id", "position"])
    return upsert(step, INVOICES, records, "job_details", erasable, few).changes


def sync_job_invoices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert the invoices of each job with a billing status, or a placeholder if the job has no invoices."""
    with Run(spark, input_dir, output_dir, run_time).sync_step("invoices") as step:
        return write_job_invoices(step)


def write_job_invoices(step: Step) -> DataFrame:
    jobs = stage_job_statuses(step.run)
    step.replace(
        "job_status_counts",
        jobs.rows.groupBy("status").agg(F.count("*").alias("job_count")),
    )
    step.report(jobs=jobs.count, **jobs.figures)
    return upsert_from_documents(
        step, get_billed_job_invoices(step.run, jobs), erasable=["due_date"]
    ).select(
        "invoice_number",
        "job_number",
        "total",
        "amount_paid",
        "invoice_status",
        "due_date",
        "outcome",
    )


def stage_job_statuses(run: Run) -> WriteResult:
    """Stage each job's number and status, and collect the `jobs_in_billing` count metric."""
    summaries = get_latest_jobs(run.table("job_feed")).select(
        "job_id",
        job_number().alias("job_number"),
        job_status(default="Unknown").alias("status"),
        "created_at",
    )
    return stage(
        summaries,
        {"jobs_in_billing": F.count_if(contains_any("status", BILLING_TERMS))},
    )


def get_billed_job_invoices(run: Run, jobs: WriteResult) -> DataFrame:
    """Return invoices or placeholders for jobs with a billing status, or for the newest jobs if none has one."""
    if jobs.figures["jobs_in_billing"]:
        selected_jobs = jobs.rows.filter(contains_any("status", BILLING_TERMS))
    else:
        selected_jobs = jobs.rows.orderBy(creation_sort_key().desc(), "job_id").limit(
            FALLBACK_JOB_LIMIT
        )
    responses = get_latest_records(
        filter_successful(run.table("job_details")), "job_id"
    ).select(
        "job_id",
        "payload.invoices",
        (F.col(f"{JOB}.brief_description") != "").alias("is_described"),
    )
    jobs_with_responses = selected_jobs.filter(F.col("job_number") != "").join(
        responses, "job_id"
    )
    exploded_invoices = jobs_with_responses.select(
        "*", F.posexplode_outer("invoices").alias("position", "invoice")
    )

    invoice_columns = {
        "invoice_number": fields.step_number("invoice")
    } | fields.step_columns("invoice", run.date)
    placeholder_columns = fields.placeholder_columns("job_number", run.date)
    output_columns = {
        name: F.nvl2("position", invoice_columns[name], placeholder_columns[name])
        for name in invoice_columns
    }
    return exploded_invoices.filter(
        F.isnotnull("position") | F.col("is_described")
    ).select("job_id", "position", "job_number", *alias_columns(output_columns))


def sync_discovered_invoices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert invoices from each job document's first non-empty invoice array and from the invoice feed.

    The feed takes precedence when both contain the same invoice number.
    """
    with Run(spark, input_dir, output_dir, run_time).sync_step(
        "discovered-invoices"
    ) as step:
        return write_discovered_invoices(step)


def write_discovered_invoices(step: Step) -> DataFrame:
    details = step.run.table("job_details")
    step.quarantine(get_invalid_responses(details), "job_details", F.col("problem"))

    invoice_paths = ("job.invoices", "payload.invoices", "payload.job_card.invoices")
    invoice_array = F.coalesce(
        *(F.when(F.array_size(path) > 0, F.col(path)) for path in invoice_paths)
    ).alias("invoices")
    job_columns = build_job_columns() | fields.payer_columns(
        "job", customer_name("job")
    )
    job_columns["job_number"] = first_non_empty(
        "job.internal_id", as_string(first_positive("job.internal_job_id"))
    )
    job_invoices = (
        get_latest_documents(details)
        .select(
            F.lit("job").alias("source"),
            "job_id",
            invoice_array,
            *alias_columns(job_columns),
        )
        .select("*", F.posexplode("invoices").alias("position", "invoice"))
        .drop("invoices")
    )
    feed_columns = {
        "source": F.lit("feed"),
        "invoice": F.struct(*INVOICE_FIELDS),
    } | build_fallback_job_columns(None)
    feed_invoices = step.run.table("invoice_feed").select(
        *ARRIVAL_ORDER, *alias_columns(feed_columns)
    )
    all_invoices = job_invoices.unionByName(feed_invoices, allowMissingColumns=True)
    records = all_invoices.withColumns(
        build_canonical_record("invoice", step.run.date)
    ).drop("invoice")

    # Only feed rows have the ARRIVAL_ORDER columns set, and nulls sort last, so the feed takes precedence.
    deduplicated = deduplicate_source_records(
        records, INVOICES.key, [*ARRIVAL_ORDER, "job_id", "position"]
    )
    return upsert(
        step, INVOICES, deduplicated, "job_details, invoice_feed"
    ).changes.select(
        "invoice_number",
        "source",
        "job_number",
        "customer_name",
        "amount_paid",
        "total",
        "invoice_status",
        "done",
        "record_id",
        "outcome",
    )


def sync_candidate_invoices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert the invoices of every job with a billing indicator, matching its document by job ID or job number.

    Also writes two tables for follow-up: candidates without a document, and jobs with a claimed
    or paid amount whose document has no invoices.
    """
    with Run(spark, input_dir, output_dir, run_time).sync_step(
        "candidate-invoices"
    ) as step:
        return write_candidate_invoices(step)


def write_candidate_invoices(step: Step) -> DataFrame:
    details = step.run.table("job_details")
    is_missing_document = F.isnull("row_id")
    is_missing_invoices = F.col("has_amounts") & ~F.col("has_invoices")
    quality_checks = {
        "candidates_without_document": is_missing_document,
        "billed_jobs_without_invoices": is_missing_invoices,
    }
    candidates = stage(
        _find_candidate_jobs(step.run.table("job_feed"), details),
        {name: F.count_if(condition) for name, condition in quality_checks.items()},
    )
    step.report(candidates=candidates.count, **candidates.figures)
    for name, condition in quality_checks.items():
        step.replace(
            name,
            candidates.rows.filter(condition).select("job_id", "job_number", "tier"),
        )

    # Join only the newest candidate per document, since deduplication would drop the others' invoices anyway.
    latest_candidates = first_per_key(
        candidates.rows.filter(F.col("has_invoices")), ["row_id"], descending("job_id")
    )
    documents = get_valid_documents(details).select(
        "row_id", "payload.invoices", *alias_columns(build_job_columns())
    )
    invoices = (
        latest_candidates.select("row_id", "job_id", "tier")
        .join(documents, "row_id")
        .select("*", F.posexplode("invoices").alias("position", "invoice"))
        .withColumns(
            {
                "invoice_number": fields.listed_number("invoice"),
                **fields.listed_columns("invoice"),
            }
        )
        .drop("invoices", "invoice")
    )
    return upsert_from_documents(step, invoices, erasable=["invoice_date"]).select(
        "invoice_number",
        "job_id",
        "tier",
        "amount_paid",
        "total",
        "invoice_status",
        "customer_name",
        "outcome",
    )


def _find_candidate_jobs(feed: DataFrame, details: DataFrame) -> DataFrame:
    """Return each job with a billing indicator, along with its document's `row_id` and `has_invoices` flag."""
    tier = F.coalesce(
        *(
            F.when(indicator, tier)
            for tier, indicator in enumerate(billing_indicators(), 1)
        )
    )
    jobs = get_latest_jobs(feed).filter(tier.isNotNull())
    jobs = jobs.withColumns(
        {"tier": tier, "job_number": job_number(), "digits": strip_prefix(job_number())}
    )

    summary = F.struct(
        "row_id",
        # Select one job field for nested schema pruning; otherwise Spark reads the whole struct to null-check it.
        "job.internal_job_id",
        false_if_null(F.array_size("payload.invoices.id") > 0).alias("has_invoices"),
        F.greatest("payload.total_claimed", "payload.total_paid").alias("amount"),
    )
    documents_by_id = get_latest_records(get_valid_documents(details), "job_id").select(
        "job_id", summary.alias("by_id")
    )
    documents_by_number = get_documents_by_digits(details).select(
        "digits", summary.alias("by_number")
    )
    candidates = jobs.select(
        "job_id", "job_number", "digits", "tier", "total_claimed", "total_paid"
    )
    joined_by_id = stage(candidates.join(documents_by_id, "job_id", "left")).rows
    with_documents = join_lookup(
        joined_by_id, documents_by_number, "digits", spread_by="job_id"
    ).withColumn("found", F.ifnull("by_id", "by_number"))
    has_amounts = false_if_null(
        F.greatest("total_claimed", "total_paid", "found.amount") > 0
    ).alias("has_amounts")
    return with_documents.select(
        "job_id",
        "job_number",
        "tier",
        "found.row_id",
        "found.has_invoices",
        has_amounts,
    )
