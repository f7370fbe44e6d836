"""Build invoice records from the invoice feed, job documents and works orders."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions import invoice_fields as fields
from fieldledger.functions.addresses import format_site_address
from fieldledger.functions.job_fields import customer_name
from fieldledger.functions.job_numbers import job_number
from fieldledger.functions.times import parse_utc_date
from fieldledger.functions.values import (
    MONEY_SUM_TYPE,
    Record,
    as_string,
    null_if_empty,
    first_nonzero,
    first_positive,
    first_non_empty,
    money_literal,
    alias_columns,
)
from fieldledger.operators.lookup import join_lookup
from fieldledger.settings import DEFAULT_RUN_TIME
from fieldledger.sinks.run import Run
from fieldledger.sources.documents import (
    get_latest_documents,
    select_from_latest_documents,
)
from fieldledger.sources.tables import read_table
from fieldledger.sources.works_orders import get_uninvoiced_orders


def build_job_columns() -> dict[str, Column]:
    """Build the invoice columns derived from the `job` struct."""
    return {
        "job_number": job_number("job"),
        "site_address": format_site_address("job"),
        "customer_name": customer_name("job"),
    }


def build_canonical_record(invoice: Record, run_date: date) -> dict[str, Column]:
    """Map an invoice to the canonical schema. The invoice note is stored in the `credit_note` column."""
    return {
        "invoice_number": fields.canonical_number(invoice),
        **fields.canonical_columns(invoice, run_date),
        "credit_note": fields.format_invoice_note(invoice),
    }


def build_fallback_job_columns(invoice: Record) -> dict[str, Column]:
    """Build the job and payer columns from the invoice itself, for use when no job document is available."""
    fallback_columns = fields.fallback_job_columns(invoice)
    return fallback_columns | {"payer_label": fallback_columns["customer_name"]}


def normalise_invoices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Map invoice feed rows of any format to the canonical schema, quarantining those without an invoice number."""
    with Run(spark, input_dir, output_dir, run_time).step("normalise-invoices") as step:
        feed = step.run.table("invoice_feed")
        invoice_number = fields.canonical_number()
        step.quarantine(
            feed.filter(invoice_number.isNull()), "invoice_feed", "no_invoice_number"
        )
        canonical_columns = fields.canonical_columns(None, step.run.date)
        records = feed.filter(invoice_number.isNotNull()).select(
            "row_id",
            invoice_number.alias("invoice_number"),
            canonical_columns.pop("invoice_reference").alias("invoice_reference"),
            fields.fallback_job_columns()["customer_name"].alias("customer_name"),
            *alias_columns(canonical_columns),
        )
        return step.replace("normalised_invoices", records.distinct()).result().rows


def invoice_mapping_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the invoice number and total that the four invoice mappings produce for each feed row.

    If the numbers differ, running multiple syncs creates duplicate records for the same invoice.
    """
    keys = {
        "key_full": fields.listed_number(),
        "key_discovery": F.ifnull(
            fields.listed_number(), as_string(first_nonzero("id"))
        ),
        "key_incremental": fields.claim_number(),
        "key_step": fields.step_number(),
    }
    totals = {
        "total_full": fields.listed_amounts()["total"],
        "total_discovery": fields.canonical_amounts()["total"],
        "total_incremental": fields.claim_total(),
        "total_step": fields.step_total(),
    }
    mapped_invoices = (
        read_table(spark, input_dir, "invoice_feed")
        .select("row_id", *alias_columns(keys | totals))
        .distinct()
    )
    return mapped_invoices.withColumns(
        {
            "distinct_keys": F.size(F.array_distinct(F.array_compact(F.array(*keys)))),
            "total_spread": (F.greatest(*totals) - F.least(*totals)).cast(
                MONEY_SUM_TYPE
            ),
        }
    )


def enrich_job_invoices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode the invoices in each job's latest document and add the job number, customer, emails and payer label."""
    job_columns = build_job_columns() | fields.payer_columns(
        "job", customer_name("job")
    )
    output_columns = (
        "job_number",
        "customer_name",
        "site_contact_email",
        "customer_email",
        "payer_label",
    )
    invoice_array = F.coalesce(
        "payload.invoices", "payload.job_card.invoices", "job.invoices"
    ).alias("invoices")
    jobs = get_latest_documents(read_table(spark, input_dir, "job_details")).select(
        "job_id", invoice_array, *alias_columns(job_columns)
    )
    invoices = jobs.select(
        "*", F.posexplode("invoices").alias("position", "invoice")
    ).filter(F.isnotnull("invoice"))
    invoice_number = first_non_empty(
        "invoice.invoice_number", "invoice.doc_number", as_string("invoice.id")
    )
    return invoices.select(
        "job_id", "position", invoice_number.alias("invoice_number"), *output_columns
    )


def invoice_line_item_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format the note stored with each feed invoice: its description followed by one line per line item."""
    line_count = F.zeroifnull(F.array_size("line_items")).alias("line_count")
    feed = read_table(spark, input_dir, "invoice_feed")
    return feed.select(
        "row_id", fields.format_invoice_note().alias("note"), line_count
    ).distinct()


def build_order_records(
    orders: DataFrame, details: DataFrame, run_date: date
) -> DataFrame:
    """Build a ready-to-invoice record for each works order, enriched from its job document when available."""
    job_columns = (
        build_job_columns()
        | fields.payer_columns("job", F.lit(""))
        | {"creation_date": parse_utc_date("job.created_at")}
    )
    jobs = select_from_latest_documents(
        details, F.struct(*alias_columns(job_columns)).alias("found")
    )
    customer = first_non_empty("found.customer_name", "customer.name", "customer_name")
    return join_lookup(orders, jobs, "job_id", spread_by="works_order_id").select(
        "works_order_id",
        first_non_empty("order_number", as_string("works_order_id")).alias(
            "invoice_number"
        ),
        F.ifnull(first_positive("total"), money_literal(fields.MIN_AMOUNT)).alias(
            "total"
        ),
        money_literal(fields.MIN_AMOUNT).alias("amount_paid"),
        F.lit(fields.READY_TO_INVOICE).alias("invoice_status"),
        F.lit(False).alias("done"),
        F.ifnull(parse_utc_date("created_at"), F.lit(run_date)).alias("invoice_date"),
        F.lit(run_date + timedelta(days=fields.DAYS_UNTIL_DUE)).alias("due_date"),
        first_non_empty("found.job_number", "job_number").alias("job_number"),
        customer.alias("customer_name"),
        first_non_empty("found.payer_label", customer).alias("payer_label"),
        null_if_empty("long_description").alias("credit_note"),
        *(
            f"found.{name}"
            for name in job_columns
            if name not in ("job_number", "customer_name", "payer_label")
        ),
    )


def works_orders_to_invoices(
    spark: SparkSession, input_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Convert each uninvoiced works order into a ready-to-invoice record."""
    orders = get_uninvoiced_orders(read_table(spark, input_dir, "works_orders"))
    records = build_order_records(
        orders,
        read_table(spark, input_dir, "job_details"),
        run_time.astimezone(UTC).date(),
    )
    return records.select(
        "works_order_id",
        "invoice_number",
        "total",
        "amount_paid",
        "invoice_status",
        "done",
        "invoice_date",
        "due_date",
        "job_number",
        "customer_name",
        "payer_label",
    )
