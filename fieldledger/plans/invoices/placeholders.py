"""Placeholder invoices, which give a job a row in the invoices table before it has been billed."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions import invoice_fields as fields
from fieldledger.functions.job_numbers import job_number, strip_prefix
from fieldledger.functions.statuses import OPEN_TERMS, job_status, status_matches
from fieldledger.functions.times import parse_timestamp
from fieldledger.functions.values import (
    null_if_empty,
    first_non_empty,
    alias_columns,
    empty_if_null,
)
from fieldledger.operators.lookup import join_lookup
from fieldledger.operators.staging import stage
from fieldledger.plans.jobs.selection import FALLBACK_JOB_LIMIT
from fieldledger.settings import DEFAULT_RUN_TIME
from fieldledger.sinks.run import Run
from fieldledger.sinks.targets import INVOICES, append_records
from fieldledger.sources.feed import get_latest_jobs_by_number


def create_placeholder_invoices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    statuses: Sequence[str] = OPEN_TERMS,
    days_until_due: int = fields.DAYS_UNTIL_DUE,
    amount: Decimal = fields.MIN_AMOUNT,
) -> DataFrame:
    """Insert a placeholder for each job that matches `statuses` and has no stored invoice, and return the new rows.

    Falls back to the newest jobs if no status matches. Idempotent: a rerun inserts nothing.
    """
    run = Run(spark, input_dir, output_dir, run_time)
    with run.sync_step("placeholders") as step:
        feed = run.table("job_feed")
        is_open = status_matches(job_status(), statuses)
        step.quarantine(
            feed.filter((job_number() == "") & is_open), "job_feed", "no_job_number"
        )

        placeholder_columns = fields.placeholder_columns(
            "job_number", run.date, amount, Decimal(0), days_until_due
        )
        output_columns = [
            placeholder_columns.pop("invoice_number").alias("invoice_number"),
            "job_number",
            *alias_columns(placeholder_columns),
            first_non_empty(
                "customer_full_name", "customer_name", default="Unknown Customer"
            ).alias("customer_name"),
            empty_if_null("brief_description").alias("description"),
            F.ifnull("site_address", F.lit("Unknown")).alias("site_address"),
        ]
        jobs = get_latest_jobs_by_number(feed)
        candidates = stage(jobs.filter(is_open).select(*output_columns))
        if not candidates.count:
            newest_jobs = jobs.orderBy(
                parse_timestamp("created_at").desc_nulls_last(), "row_id"
            ).limit(FALLBACK_JOB_LIMIT)
            candidates = stage(newest_jobs.select(*output_columns))

        invoiced_jobs = run.table(INVOICES.name).select("job_number").distinct()
        inserted = append_records(
            step, INVOICES, candidates.rows.join(invoiced_jobs, "job_number", "anti")
        )
        step.report(
            candidates=candidates.count,
            already_invoiced=candidates.count - inserted.count,
        )
    run.save_document("placeholder_summaries", step.summary())
    return inserted.rows.select(*candidates.rows.columns)


def superseded_placeholders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each stored placeholder by whether it is still needed.

    A placeholder is obsolete if its job has a real invoice in the invoices table or the feed, or an
    earlier placeholder. Job numbers are compared ignoring surrounding spaces, case and prefix.
    """
    run = Run(spark, input_dir, output_dir)
    job_key = null_if_empty(strip_prefix(F.upper(F.trim("job_number")))).alias(
        "job_key"
    )
    numbered_invoices = run.table(INVOICES.name).filter(F.col("invoice_number") != "")
    stored_invoices = numbered_invoices.select("record_id", "invoice_number", job_key)
    is_placeholder = F.col("invoice_number").startswith(fields.PLACEHOLDER_PREFIX)

    feed_invoices = run.table("invoice_feed").select(
        job_key, F.lit(True).alias("at_source")
    )
    job_summaries = (
        stored_invoices.unionByName(feed_invoices, allowMissingColumns=True)
        .groupBy("job_key")
        .agg(
            F.bool_or(~is_placeholder).alias("has_real"),
            F.bool_or("at_source").alias("at_source"),
            F.min(F.when(is_placeholder, F.col("record_id"))).alias(
                "first_placeholder"
            ),
        )
    )
    placeholder_status = (
        F.when(F.isnull("job_key"), "no_job")
        .when(F.col("has_real"), "superseded")
        .when(F.col("at_source"), "invoiced_at_source")
        .when(~F.equal_null("record_id", "first_placeholder"), "duplicate")
        .otherwise("open")
    )
    placeholders = join_lookup(
        stored_invoices.filter(is_placeholder),
        job_summaries,
        "job_key",
        spread_by="record_id",
    )
    return placeholders.select(
        "record_id", "invoice_number", "job_key", placeholder_status.alias("verdict")
    )
