"""Resolve manually entered job numbers to jobs and look up their details."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldledger.functions.contacts import (
    EMAIL_TYPES,
    JOB_RULE,
    channel_values,
    get_job_contacts,
)
from fieldledger.functions.job_numbers import (
    JOB_NUMBER_PREFIX,
    normalize_job_number,
    strip_prefix,
)
from fieldledger.functions.values import (
    as_list,
    as_string,
    column,
    null_if_empty,
    first_non_empty,
    join_non_empty,
    alias_columns,
    empty_if_null,
)
from fieldledger.operators.cells import find_matching_cells
from fieldledger.operators.dedupe import ARRIVAL_ORDER, first_per_key
from fieldledger.operators.lookup import join_lookup
from fieldledger.operators.staging import stage
from fieldledger.settings import DEFAULT_RUN_TIME
from fieldledger.sinks.run import Run
from fieldledger.sinks.targets import JOBS, MASTER_LIST
from fieldledger.sources.documents import lookup_documents, response_error

_ADDRESS_PARTS = (
    "address_1",
    "address_2",
    "address_suburb",
    "address_city",
    "address_region",
    "address_postcode",
)


def resolve_job_numbers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve master-list job numbers to job ids, accepting padding, lowercase, bare digits or the source id."""
    run = Run(spark, input_dir, output_dir)
    records = run.table(MASTER_LIST.name).select(
        "record_id", normalize_job_number("job_number").alias("spelling")
    )
    bare_number = null_if_empty(strip_prefix("spelling"))
    display_number = F.concat(F.lit(JOB_NUMBER_PREFIX), bare_number)
    return lookup_documents(
        records, "spelling", run.table("job_details"), F.col("job_id")
    ).select(
        "record_id",
        bare_number.alias("bare_number"),
        display_number.alias("display_number"),
        F.lower(display_number).alias("search_term"),
        F.col("found").alias("job_id"),
        "matched_by",
    )


def lookup_job_contacts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    job_numbers: Sequence[str] = (),
) -> DataFrame:
    """Return the status, addresses, emails and phones for `job_numbers`, or for every job in the jobs table.

    Target tables are not modified. Matched documents are written as JSON to `looked_up_jobs`, and unmatched
    job numbers to `unknown_job_numbers`.
    """
    with Run(spark, input_dir, output_dir).step("job-contacts") as step:
        if job_numbers:
            input_rows = spark.createDataFrame(
                [(number,) for number in as_list(job_numbers)], "job_number string"
            )
        else:
            input_rows = step.run.table(JOBS.name)
        requested_numbers = (
            input_rows.select(F.col("job_number").alias("asked_number"))
            .filter(F.col("asked_number") != "")
            .distinct()
        )
        details = step.run.table("job_details")
        document = F.struct("job_id", "payload")
        normalized_number = normalize_job_number("asked_number")
        lookup_results = stage(
            lookup_documents(
                requested_numbers,
                normalized_number,
                details,
                document,
                spread_by="asked_number",
            )
        ).rows

        is_found = F.isnotnull("found")
        matched_write = step.replace(
            "looked_up_jobs",
            lookup_results.filter(is_found).select("asked_number", "found.*"),
            None,
            "json",
        )
        unmatched_write = step.replace(
            "unknown_job_numbers",
            lookup_results.filter(~is_found).select("asked_number"),
        )
        step.report(found=matched_write, not_found=unmatched_write)

    job = F.col("found.payload.job_card.job")
    fallback_site_contact = F.when(
        empty_if_null(job.site_address_text) == "", F.col("found.payload.site_contact")
    )
    contacts = {
        role: column(contact) for role, contact in get_job_contacts(job).items()
    }
    contacts["site"] = F.ifnull(job.site_address, fallback_site_contact)
    addresses = {
        role: join_non_empty(", ", *(contact[part] for part in _ADDRESS_PARTS))
        for role, contact in contacts.items()
    }
    output_columns = {
        "job_id": F.col("found.job_id"),
        "job_number": first_non_empty(
            job.internal_id, as_string(job.internal_job_id), default="Unknown"
        ),
        "job_status": first_non_empty(
            job.job_status, job.status_name, default="Unknown"
        ),
        "customer_name": first_non_empty(
            job.customer_full_name, job.customer_name, default="Unknown"
        ),
        "site_address": F.nvl2(
            contacts["site"],
            addresses["site"],
            first_non_empty(job.site_address_text, default="Unknown"),
        ),
        "billing_address": F.when(
            contacts["billing"].address_1 != "", addresses["billing"]
        ).otherwise(""),
    }
    for role, contact in contacts.items():
        output_columns[f"{role}_name"] = F.trim(
            F.concat_ws(" ", contact.first_name, contact.last_name)
        )
        output_columns[f"{role}_emails"] = F.ifnull(
            channel_values(contact, EMAIL_TYPES), F.array()
        )
        output_columns[f"{role}_phones"] = F.ifnull(
            channel_values(contact, JOB_RULE.phone_kinds(role)), F.array()
        )
    return lookup_results.select(
        "asked_number",
        *alias_columns(
            {name: F.when(is_found, value) for name, value in output_columns.items()}
        ),
    )


def master_refresh_progress(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    start: datetime = DEFAULT_RUN_TIME - timedelta(days=1),
    interval_minutes: int = 15,
) -> DataFrame:
    """Return the progress and estimated remaining time of a master-list refresh at each interval since `start`.

    A record counts as processed at its job's first response since `start`, even a failed one. Records that match no
    job are `unresolved` and excluded from the total. The estimate extrapolates from the average rate so far.
    """
    if interval_minutes < 1:
        raise ValueError("interval_minutes must be at least 1")
    interval = timedelta(minutes=interval_minutes)
    num_ticks = max((run_time - start) // interval, 0)
    interval_micros = interval // timedelta(microseconds=1)
    start_micros = F.unix_micros(F.lit(start))

    record_counts = (
        resolve_job_numbers(spark, input_dir, output_dir)
        .groupBy("job_id")
        .agg(F.count("*").alias("records"))
    )
    responses = (
        Run(spark, input_dir, output_dir)
        .table("job_details")
        .filter(F.col("fetched_at") >= F.lit(start))
    )
    first_responses = first_per_key(responses, ["job_id"], ARRIVAL_ORDER).select(
        "job_id",
        F.greatest(
            F.ceil((F.unix_micros("fetched_at") - start_micros) / interval_micros),
            F.lit(1),
        ).alias("tick"),
        response_error().isNotNull().alias("has_failed"),
    )
    # Records still pending at the run time are assigned to tick 0.
    is_processed = F.col("tick") <= num_ticks
    counts = record_counts.join(first_responses, "job_id", "left").select(
        F.when(is_processed, F.col("tick")).otherwise(0).alias("tick"),
        F.when(F.isnotnull("job_id"), F.col("records")).alias("total"),
        F.when(F.isnull("job_id"), F.col("records")).alias("unresolved"),
        F.when(is_processed, F.col("records")).alias("processed"),
        F.when(is_processed & F.col("has_failed"), F.col("records")).alias("failed"),
    )
    by_tick = (
        counts.unionByName(
            spark.range(num_ticks + 1).toDF("tick"), allowMissingColumns=True
        )
        .groupBy("tick")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in counts.columns[1:]))
    )

    # Unpartitioned windows are safe here because there is only one row per tick.
    cumulative_window = Window.orderBy("tick")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_by_metric = {
        "total": full_window,
        "unresolved": full_window,
        "processed": cumulative_window,
        "failed": cumulative_window,
    }
    remaining = F.col("total") - F.col("processed")
    elapsed = (F.col("tick") * interval_minutes).cast("double")
    return (
        by_tick.withColumns(
            {
                name: F.sum(name).over(window)
                for name, window in window_by_metric.items()
            }
        )
        .filter(F.col("tick") > 0)
        .select(
            F.timestamp_micros(start_micros + F.col("tick") * interval_micros).alias(
                "as_of"
            ),
            *window_by_metric,
            remaining.alias("remaining"),
            elapsed.alias("elapsed_minutes"),
            F.try_divide(remaining * elapsed, "processed").alias("remaining_minutes"),
        )
    )


def find_job_number_in_any_column(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For each job number in the feed, find the master-list records that contain it in any column."""
    run = Run(spark, input_dir, output_dir)
    cells = find_matching_cells(
        run.table(MASTER_LIST.name), ["record_id"], lambda cell: cell != ""
    )
    feed_numbers = (
        run.table("job_feed").select(F.col("internal_id").alias("cell")).distinct()
    )
    first_matches = (
        cells.groupBy("cell")
        .agg(F.min("record_id").alias("first_record"))
        .join(feed_numbers, "cell")
    )
    return (
        join_lookup(cells, first_matches, "cell", spread_by="record_id", how="inner")
        .groupBy(F.col("cell").alias("job_number"), "record_id")
        .agg(
            F.sort_array(F.collect_set("column_name")).alias("columns_matched"),
            F.bool_or(F.equal_null("record_id", "first_record")).alias("is_first"),
        )
    )
