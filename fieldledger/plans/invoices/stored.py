"""Completing, looking up and auditing the invoices that are already stored."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.job_numbers import search_term
from fieldledger.functions.times import parse_utc_date
from fieldledger.functions.values import (
    MONEY_SUM_TYPE,
    any_of,
    as_list,
    as_string,
    null_if_empty,
    first_nonzero,
    first_non_empty,
    false_if_null,
    alias_columns,
    empty_if_null,
)
from fieldledger.operators.cells import profile_columns
from fieldledger.operators.components import connected_components
from fieldledger.operators.dedupe import (
    ARRIVAL_ORDER,
    first_per_key,
    get_latest_records,
)
from fieldledger.operators.lookup import join_lookup
from fieldledger.operators.merge import missing_columns, select_existing_columns
from fieldledger.settings import DEFAULT_RUN_TIME
from fieldledger.sinks.run import Run
from fieldledger.sinks.targets import INVOICES, MASTER_LIST, update_in_place
from fieldledger.sources.tables import read_table

# The columns that could identify an invoice.
IDENTIFIER_COLUMNS = (
    "invoice_number",
    "invoice_id",
    "public_id",
    "invoice_reference",
    "id",
)
# A job's invoices are sorted in parts that span this many record ids.
RECORD_IDS_PER_PART = 100_000
# Each age band of a receivable, with the most days overdue that it takes.
AGING_BUCKETS = {
    "not_due": 0,
    "overdue_1_30": 30,
    "overdue_31_60": 60,
    "overdue_61_90": 90,
}


def backfill_invoice_job_fields(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Complete stored invoices that lack job details from the best hit of the last search for their job number."""
    with Run(spark, input_dir, output_dir, run_time).sync_step(
        "invoice-backfill"
    ) as step:
        best_hits = first_per_key(
            step.run.table("job_search_hits"),
            ["search_term"],
            [F.desc("fetched_at"), "row_id"],
        )
        found = F.struct(
            empty_if_null("customer_full_name").alias("customer_name"),
            empty_if_null("brief_description").alias("description"),
            empty_if_null("job_status_name").alias("job_status"),
            first_non_empty("site_visit_title", default="Unknown").alias(
                "site_address"
            ),
        )
        lacks_details = any_of(
            empty_if_null(name) == ""
            for name in ("description", "customer_name", "site_address")
        )
        term = F.when(lacks_details, search_term(null_if_empty("job_number")))
        invoices = INVOICES.read(step.run).withColumn("search_term", term)
        rows = join_lookup(
            invoices,
            best_hits.select("search_term", found.alias("found")),
            "search_term",
            "record_id",
        )

        outcome = (
            F.when(F.isnull("search_term"), "skipped")
            .when(F.isnull("found"), "not_found")
            .otherwise("updated")
        )
        written = update_in_place(
            step, INVOICES, rows, outcome, ["updated", "skipped", "not_found"]
        )
        not_found = (
            written.filter(F.col("outcome") == "not_found")
            .select("job_number")
            .distinct()
        )
        step.report(
            job_numbers_not_found=step.replace("job_numbers_not_found", not_found)
        )
        shown = ["customer_name", "description", "site_address", "job_status"]
        return select_existing_columns(
            written, "record_id", "job_number", *shown, "outcome"
        )


def invoice_quality_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile every column of the invoices table, to see which are filled and which could identify an invoice.

    The report names missing key columns and the column to sync on: of the identifier columns,
    the one with the most distinct values. Jobs with several invoices are listed in a table.
    """
    with Run(spark, input_dir, output_dir).step("invoice-quality") as step:
        invoices = step.run.table(INVOICES.name)
        missing = missing_columns(["invoice_number", "job_number"], invoices.columns)
        if not missing:
            step.replace(
                "multi_invoice_jobs", _find_jobs_with_multiple_invoices(invoices)
            )
        profile = (
            step.replace("invoice_profile", profile_columns(invoices)).result().rows
        )
        telling = profile.filter(
            F.lower("column_name").isin(*IDENTIFIER_COLUMNS)
            & (F.col("distinct_values") > 0)
        )
        best = telling.orderBy(
            F.desc("distinct_values"),
            F.col("column_name") != INVOICES.key,
            "column_name",
        ).first()
        step.report(missing_key_columns=missing, sync_on=best and best.column_name)
        return profile


def multi_invoice_jobs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Jobs with more than one stored invoice. Fewer distinct numbers than records point to repeated records."""
    return _find_jobs_with_multiple_invoices(
        Run(spark, input_dir, output_dir).table(INVOICES.name)
    )


def _find_jobs_with_multiple_invoices(invoices: DataFrame) -> DataFrame:
    age = F.struct(
        F.isnull("invoice_date"),
        "invoice_date",
        F.isnull("record_id"),
        "record_id",
        "invoice_number",
    )
    return (
        invoices.filter(F.col("job_number") != "")
        .groupBy("job_number")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct(null_if_empty("invoice_number")).alias(
                "distinct_invoices"
            ),
            F.min(age)["invoice_number"].alias("first_invoice_number"),
            F.sum("total").cast(MONEY_SUM_TYPE).alias("total_sum"),
        )
        .filter(F.col("record_count") > 1)
    )


def lookup_invoice_records(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    job_numbers: Sequence[str] = (),
    invoice_numbers: Sequence[str] = (),
) -> DataFrame:
    """The stored invoices of the wanted jobs, one row each, however many a job has.

    Wanted are the `job_numbers`, or the jobs holding the `invoice_numbers` with only those invoices,
    or else all jobs of the master list; if that is empty, all jobs that have an invoice.
    """
    return _get_requested_invoices(
        Run(spark, input_dir, output_dir), job_numbers, invoice_numbers
    )[1]


def lookup_invoices_by_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    job_numbers: Sequence[str] = (),
    invoice_numbers: Sequence[str] = (),
) -> DataFrame:
    """Like `lookup_invoice_records`, but one row per wanted job with complete lists in record order.

    A job's invoices are sorted in parts by many tasks, and the last task only joins the parts. The lists
    must still fit in one row.
    """
    wanted, invoices = _get_requested_invoices(
        Run(spark, input_dir, output_dir), job_numbers, invoice_numbers
    )
    parts = invoices.groupBy(
        "job_number", F.floor(F.col("record_id") / RECORD_IDS_PER_PART).alias("part")
    ).agg(
        F.sort_array(F.collect_list(F.struct("record_id", "invoice_number"))).alias(
            "records"
        )
    )
    in_order = F.sort_array(F.collect_list(F.struct("part", "records")))
    by_job = parts.groupBy("job_number").agg(
        F.flatten(in_order["records"]).alias("records")
    )
    return wanted.join(by_job, "job_number", "left").select(
        "job_number",
        F.zeroifnull(F.array_size("records")).cast("bigint").alias("record_count"),
        F.ifnull("records.record_id", F.array()).alias("record_ids"),
        F.ifnull("records.invoice_number", F.array()).alias("invoice_numbers"),
    )


def _get_requested_invoices(
    run: Run, job_numbers: Sequence[str], invoice_numbers: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """The distinct wanted job numbers, and their invoices."""
    numbered = F.col("job_number") != ""
    invoices = (
        run.table(INVOICES.name)
        .filter(numbered)
        .select("job_number", "record_id", "invoice_number")
    )
    if invoice_numbers:
        invoices = invoices.filter(
            F.col("invoice_number").isin(as_list(invoice_numbers))
        )
    if job_numbers := as_list(job_numbers):
        wanted = run.spark.createDataFrame(
            [(number,) for number in set(job_numbers)], "job_number string"
        )
        return wanted, invoices.filter(F.col("job_number").isin(*job_numbers))
    if (
        invoice_numbers
        or (listed := run.table(MASTER_LIST.name).filter(numbered)).isEmpty()
    ):
        return invoices.select("job_number").distinct(), invoices
    wanted = listed.select("job_number").distinct()
    return wanted, join_lookup(
        invoices, wanted, "job_number", spread_by="record_id", how="inner"
    )


def _extract_aliases() -> Column:
    """The identifiers of a feed row."""
    ids = [as_string(F.nullifzero(name)) for name in ("id", "invoice_id")]
    numbers = [
        null_if_empty(F.trim(name))
        for name in ("public_id", "invoice_number", "doc_number")
    ]
    return F.array_compact(F.array(*ids, *numbers))


def _resolve_invoice_keys(feed: DataFrame) -> DataFrame:
    """Every `alias` with its `invoice_key`, the smallest alias that a chain of feed rows links it to."""
    rows = feed.select(_extract_aliases().alias("aliases"))
    links = rows.select(
        F.explode("aliases").alias("alias"), F.array_min("aliases").alias("smallest")
    )
    return connected_components(links).toDF("alias", "invoice_key")


def link_invoice_aliases(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group the identifiers that stand for one invoice, and count the stored records that carry any of them.

    Identifiers on one feed row belong together, and so on through any chain of rows. More than one
    stored record means that different syncs stored the same invoice under different numbers.
    """
    run = Run(spark, input_dir, output_dir)
    aliases = _resolve_invoice_keys(run.table("invoice_feed"))
    stored = (
        run.table(INVOICES.name)
        .groupBy(F.trim("invoice_number").alias("alias"))
        .count()
    )
    groups = (
        aliases.join(stored, "alias", "left")
        .groupBy("invoice_key")
        .agg(
            F.count("*").alias("alias_count"),
            F.zeroifnull(F.sum("count")).alias("stored_records"),
        )
    )
    linked = join_lookup(aliases, groups, "invoice_key", spread_by="alias")
    return linked.select("alias", "invoice_key", "alias_count", "stored_records")


def aged_receivables(
    spark: SparkSession, input_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """What each customer still owes on the run's UTC date, by how long it is overdue.

    An invoice counts once, in its latest state, whatever identifiers it came under. Drafts and paid or
    voided invoices are not owed. Invoices whose job names no customer are summed under a null one.
    """
    feed = read_table(spark, input_dir, "invoice_feed")
    billed = F.zeroifnull(first_nonzero("total", "claim_amount_incl_tax", "amount"))
    states = feed.select(
        *ARRIVAL_ORDER,
        F.array_min(_extract_aliases()).alias("alias"),
        (billed - F.zeroifnull(first_nonzero("amount_paid", "paid_amount"))).alias(
            "balance"
        ),
        F.lower(F.trim("status")).isin("draft", "paid", "voided").alias("is_closed"),
        F.date_diff(
            F.lit(run_time.astimezone(UTC).date()), parse_utc_date("due_date")
        ).alias("days_overdue"),
        null_if_empty("job_number").alias("job_number"),
    )
    current = get_latest_records(
        get_latest_records(states, "alias").join(_resolve_invoice_keys(feed), "alias"),
        "invoice_key",
    )
    open_invoices = current.filter((F.col("balance") > 0) & ~false_if_null("is_closed"))

    jobs = read_table(spark, input_dir, "job_feed").filter(
        F.isnotnull("customer_id") & F.isnotnull("internal_id")
    )
    customers = get_latest_records(jobs, "internal_id").select(
        F.col("internal_id").alias("job_number"), "customer_id"
    )
    days = F.col("days_overdue")
    band = F.coalesce(
        F.when(days.isNull(), "undated"),
        *(F.when(days <= most, name) for name, most in AGING_BUCKETS.items()),
        F.lit("overdue_over_90"),
    )
    by_band = {
        name: F.sum(F.when(band == name, F.col("balance")).otherwise(0)).cast(
            MONEY_SUM_TYPE
        )
        for name in (*AGING_BUCKETS, "overdue_over_90", "undated")
    }
    return (
        join_lookup(open_invoices, customers, "job_number", spread_by="row_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("open_invoices"),
            *alias_columns(
                {"outstanding": F.sum("balance").cast(MONEY_SUM_TYPE)} | by_band
            ),
        )
    )
