"""Update the master list and stored invoices with contacts from job documents."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.addresses import short_billing_address, format_short_address
from fieldledger.functions.contacts import (
    BACKFILL_RULE,
    JOB_RULE,
    MASTER_RULE,
    contact_columns,
    get_job_contacts,
)
from fieldledger.functions.job_numbers import JOB_NUMBER_PREFIX, strip_prefix
from fieldledger.functions.values import (
    Value,
    any_of,
    as_list,
    as_string,
    null_if_empty,
    is_blank,
    alias_columns,
    empty_if_null,
    quote_identifier,
)
from fieldledger.operators.dedupe import ARRIVAL_ORDER, get_latest_records
from fieldledger.operators.lookup import (
    join_lookup,
    join_lookup_adaptive,
    prefilter_by_ids,
)
from fieldledger.operators.merge import (
    get_canonical_target_records,
    missing_columns,
    build_updated_columns,
    select_existing_columns,
    match_column_names,
)
from fieldledger.operators.ordering import add_global_row_number
from fieldledger.operators.staging import WriteResult
from fieldledger.plans.jobs.polling import (
    EDIT_LOOKBACK_MINUTES,
    LOOKBACK_MINUTES,
    select_job_numbers,
)
from fieldledger.settings import DEFAULT_RUN_TIME
from fieldledger.sinks.run import Run
from fieldledger.sinks.targets import (
    INVOICES,
    JOBS,
    MASTER_LIST,
    update_in_place,
    upsert,
)
from fieldledger.sources.documents import (
    JOB,
    get_valid_documents,
    get_documents_by_digits,
    lookup_documents,
    site_contact,
)

# A master-list row is usable only when all of these columns are populated.
REQUIRED_COLUMNS = ("site_address", "site_contact_name", "customer_name")

_OUTCOMES = ("updated", "skipped", "failed")
_ALLOWED_OUTCOMES = {
    "upsert": ("created", "updated"),
    "create-only": ("created",),
    "update-only": ("updated",),
}


def _get_contacts_by_role() -> dict[str, Value]:
    return get_job_contacts("job") | {"site": site_contact()}


def is_missing_required_values() -> Column:
    return any_of(map(is_blank, REQUIRED_COLUMNS))


def build_backfill_values() -> Column:
    """Build a struct of backfill values from a job document. Every field is written, even when it is ''."""
    values = {
        "customer_name": empty_if_null("job.customer.customer_full_name"),
        "site_address": format_short_address(
            site_contact(), drop_blank_second_line=True
        ),
        "billing_address": format_short_address(
            "job.customer.postal_address", drop_blank_second_line=True
        ),
    }
    contacts = {
        role: contact
        for role, contact in _get_contacts_by_role().items()
        if role != "billing"
    }
    return F.struct(*alias_columns(values | contact_columns(contacts, BACKFILL_RULE)))


def _build_refresh_values() -> list[Column]:
    """Build the refresh columns from a job document. Empty values become null so they never overwrite stored ones."""
    invoice_numbers = F.ifnull(
        "job.invoices.invoice_number", "payload.invoices.invoice_number"
    )
    values = {
        "customer_name": "job.customer.customer_full_name",
        "site_address": format_short_address("job.site_contact.address"),
        "billing_address": short_billing_address("job.customer"),
        "invoice_number": F.get(invoice_numbers, 0),
        **contact_columns(_get_contacts_by_role(), MASTER_RULE),
    }
    return [null_if_empty(value).alias(name) for name, value in values.items()]


def _lookup_outcome() -> Column:
    return (
        F.when(empty_if_null("job_number") == "", "skipped")
        .when(F.isnull("found"), "failed")
        .otherwise("updated")
    )


def backfill_recent_contacts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    lookback_minutes: int = LOOKBACK_MINUTES,
    edit_minutes: int = EDIT_LOOKBACK_MINUTES,
    known_numbers: Sequence[str] = (),
) -> DataFrame:
    """Run one cycle of the rolling backfill, populating incomplete master-list rows of recently changed jobs.

    Returns the rows of those jobs. Rows that have all required values are skipped and `last_modified`
    is not updated, so cycles can safely overlap.
    """
    with Run(spark, input_dir, output_dir, run_time).sync_step(
        "contact-backfill"
    ) as step:
        selected_jobs = select_job_numbers(
            step.run, lookback_minutes, edit_minutes, known_numbers
        )
        rows = get_backfill_rows(step.run, selected_jobs)
        written_rows = update_in_place(
            step, MASTER_LIST, rows, backfill_outcome(), _OUTCOMES, few=True
        )
        counts = _count_jobs_by_outcome(written_rows)
        step.report(
            jobs=counts | {"not_found": selected_jobs.count - sum(counts.values())}
        )
        output_columns = [
            "customer_name",
            "site_address",
            "site_contact_name",
            "site_contact_email",
            "site_contact_phone",
        ]
        return select_existing_columns(
            written_rows, "record_id", "job_number", *output_columns, "outcome"
        )


def get_backfill_rows(run: Run, selected_jobs: WriteResult) -> DataFrame:
    """Return the master-list rows of the selected jobs, with the backfill values from their documents in `found`."""
    jobs = selected_jobs.rows.withColumn("digits", strip_prefix("job_number"))
    details = prefilter_by_ids(
        run.table("job_details").withColumn("number", F.col(f"{JOB}.internal_job_id")),
        jobs.select(F.col("digits").try_cast("bigint").alias("number")).distinct(),
        "number",
        selected_jobs.count,
    )
    backfill_values = get_documents_by_digits(details).select(
        "digits", build_backfill_values().alias("found")
    )
    existing_rows, updates = MASTER_LIST.read_near(
        run, jobs.join(backfill_values, "digits", "left").drop("digits")
    )
    return join_lookup_adaptive(
        existing_rows, updates, "job_number", "record_id", how="inner"
    )


def backfill_outcome() -> Column:
    return (
        F.when(~is_missing_required_values(), "skipped")
        .when(F.isnull("found"), "failed")
        .otherwise("updated")
    )


def _count_jobs_by_outcome(rows: DataFrame) -> dict[str, int]:
    """Count distinct job numbers per outcome. A job counts as skipped only if all of its rows were skipped."""
    non_skipped_outcome = F.max(F.nullif("outcome", F.lit("skipped")))
    jobs = (
        rows.filter(F.col("job_number") != "")
        .groupBy("job_number")
        .agg(F.ifnull(non_skipped_outcome, F.lit("skipped")))
    )
    return dict.fromkeys(_OUTCOMES, 0) | dict(
        jobs.toDF("job_number", "outcome").groupBy("outcome").count().collect()
    )


def refresh_master_list(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    limit: int | None = None,
) -> DataFrame:
    """Refresh every master-list row from its job's document, never overwriting a value with an empty one.

    If `limit` is set, only the first `limit` rows in job-number order are refreshed and returned.
    """
    with Run(spark, input_dir, output_dir, run_time).sync_step(
        "master-refresh"
    ) as step:
        existing_rows = MASTER_LIST.read(step.run)
        if limit is not None:
            numbered_rows, _ = add_global_row_number(
                existing_rows,
                [F.asc_nulls_last(null_if_empty("job_number")), "record_id"],
                "_seq",
            )
            existing_rows = numbered_rows.filter(F.col("_seq") <= limit).drop("_seq")
        rows = lookup_documents(
            existing_rows,
            "job_number",
            step.run.table("job_details"),
            F.struct(*_build_refresh_values()),
        )
        written_rows = update_in_place(
            step, MASTER_LIST, rows, _lookup_outcome(), _OUTCOMES, few=limit is not None
        )
        output_columns = [
            "customer_name",
            "site_address",
            "billing_address",
            "site_contact_phone",
            "main_contact_email",
        ]
        return select_existing_columns(
            written_rows,
            "record_id",
            "job_number",
            *output_columns,
            "invoice_number",
            "outcome",
        )


def upsert_master_rows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    job_numbers: Sequence[str] = (),
    mode: str = "upsert",
) -> DataFrame:
    """Upsert a master-list row for every job that has a document, writing only non-empty values. Returns the table.

    `job_numbers` restricts the upsert to the given jobs. `mode` is 'upsert', 'create-only' or 'update-only'.
    """
    if mode not in _ALLOWED_OUTCOMES:
        raise ValueError(
            f"mode must be one of {', '.join(_ALLOWED_OUTCOMES)}, not {mode!r}"
        )
    with Run(spark, input_dir, output_dir, run_time).sync_step("master-upsert") as step:
        job_number = F.ifnull(
            null_if_empty("job.internal_id"),
            F.concat(F.lit(JOB_NUMBER_PREFIX), as_string("job.internal_job_id")),
        )
        jobs = get_valid_documents(step.run.table("job_details")).withColumn(
            "job_number", job_number
        )
        jobs_without_number = jobs.filter(F.isnull("job_number")).select(
            *ARRIVAL_ORDER, "job_id", "job.brief_description"
        )
        step.quarantine(jobs_without_number, "job_details", "no_job_number")

        is_selected = (
            F.col("job_number").isin(as_list(job_numbers))
            if job_numbers
            else F.isnotnull("job_number")
        )
        records = get_latest_records(jobs.filter(is_selected), "job_number").select(
            "job_number", *_build_refresh_values()
        )
        table = (
            upsert(step, MASTER_LIST, records, only=_ALLOWED_OUTCOMES[mode])
            .table.result()
            .rows
        )
        output_columns = [
            "customer_name",
            "billing_contact_name",
            "billing_contact_email",
            "billing_contact_phone",
        ]
        return select_existing_columns(
            table, "record_id", "job_number", *output_columns, "outcome"
        )


def fan_out_job_contacts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    job_numbers: Sequence[str] = (),
) -> DataFrame:
    """Copy each job's site, main and billing contacts to all of its stored invoices, and return the invoices.

    If `job_numbers` is set, only the invoices of those jobs are written and returned.
    """
    with Run(spark, input_dir, output_dir, run_time).sync_step(
        "contact-fan-out"
    ) as step:
        invoices = INVOICES.read(step.run)
        if job_numbers:
            invoices = invoices.filter(F.col("job_number").isin(as_list(job_numbers)))
        contacts = contact_columns(_get_contacts_by_role(), JOB_RULE)
        rows = lookup_documents(
            invoices,
            "job_number",
            step.run.table("job_details"),
            F.struct(*alias_columns(contacts)),
        )
        written_rows = update_in_place(
            step, INVOICES, rows, _lookup_outcome(), _OUTCOMES, few=bool(job_numbers)
        )
        step.report(jobs=_count_jobs_by_outcome(written_rows))
        return select_existing_columns(
            written_rows, "record_id", "job_number", *contacts, "outcome"
        )


def schema_tolerant_update(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    expected_columns: Sequence[str] = ("suburb", "city", "billing_address"),
) -> DataFrame:
    """Update the master list from the jobs table, using only the columns present in both schemas.

    Returns the action taken and the number of changed rows for each column of either table. The step report
    lists the `expected_columns` that still need to be added to the master list.
    """
    with Run(spark, input_dir, output_dir).step("master-from-jobs") as step:
        source = step.run.table(JOBS.name)
        target = MASTER_LIST.read(step.run)
        key_columns = match_column_names(MASTER_LIST.identity, target.columns)
        update_columns = missing_columns(
            match_column_names(source.columns, target.columns), key_columns
        )
        table = (
            step.replace(
                MASTER_LIST.name,
                _copy_source_columns(source, target, update_columns),
                audit=["changed"],
            )
            .result()
            .rows
        )
        step.report(missing_columns=missing_columns(expected_columns, target.columns))

    dropped_columns = missing_columns(source.columns, target.columns)
    columns_by_action = {
        "dropped": dropped_columns,
        "kept": target.columns,
        "written": update_columns,
        "key": key_columns,
    }
    action_by_column = {
        name: action for action, names in columns_by_action.items() for name in names
    }
    column_summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(action).alias("action"),
            F.count_if(F.array_contains("changed", name)).alias("cells_changed"),
        )
        for name, action in action_by_column.items()
    ]
    return table.agg(F.array(*column_summaries).alias("lines")).select(
        F.inline("lines")
    )


def _copy_source_columns(
    source: DataFrame, target: DataFrame, column_names: list[str]
) -> DataFrame:
    """Copy the given columns from source to target by job number, listing the modified columns in `changed`."""
    values = F.struct(
        *alias_columns({name: quote_identifier(name) for name in column_names})
    ).alias("found")
    source_by_job = get_canonical_target_records(source, "job_number").select(
        "job_number", values
    )
    rows = join_lookup(target, source_by_job, "job_number", spread_by="record_id")
    new_values = build_updated_columns(
        rows, "found", target.schema, erasable=column_names
    )
    changed_columns = F.array(
        *(
            F.when(~F.equal_null(quote_identifier(name), new_values[name]), name)
            for name in column_names
        )
    )
    return rows.select(
        *alias_columns(new_values),
        F.array_compact(changed_columns.cast("array<string>")).alias("changed"),
    )
