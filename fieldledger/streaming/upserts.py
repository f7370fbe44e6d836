"""Streaming upserts into the target tables. A late row never overwrites newer state.

The state store holds the latest source row for each key. A batch only writes newer rows, so the result
is independent of arrival order and batch boundaries. Writes are recorded in an append-only change log.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions import invoice_fields
from fieldledger.functions.job_fields import customer_name, required_job_columns
from fieldledger.functions.job_numbers import ensure_prefix, strip_prefix
from fieldledger.functions.times import parse_utc_date
from fieldledger.functions.values import as_string, null_if_empty, alias_columns
from fieldledger.operators.dedupe import ARRIVAL_ORDER, first_per_key
from fieldledger.operators.lookup import join_lookup_adaptive
from fieldledger.operators.merge import join_changes
from fieldledger.operators.staging import stage
from fieldledger.plans.contacts.master_list import (
    build_backfill_values,
    is_missing_required_values,
)
from fieldledger.settings import DEFAULT_RUN_TIME
from fieldledger.sinks.run import Run, Step
from fieldledger.sinks.targets import (
    INVOICES,
    JOBS,
    MASTER_LIST,
    update_in_place,
    upsert,
)
from fieldledger.sources.documents import response_error, with_job
from fieldledger.sources.feed import EVENT_ORDER, event_time
from fieldledger.streaming.batches import (
    Pace,
    consume_stream,
    take,
    read_table_or_empty,
)
from fieldledger.streaming.state import running_max_per_key

_JOB_LOG_FIELDS = {
    "job_number": "string",
    "record_id": "bigint",
    "as_of": "timestamp_ltz",
    "outcome": "string",
}
_INVOICE_LOG_FIELDS = {
    "invoice_number": "string",
    "record_id": "bigint",
    "previous_status": "string",
    "run_id": "bigint",
}
_CONTACT_LOG_FIELDS = {"record_id": "bigint", "job_number": "string"}


def stream_job_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert the job feed into the jobs table. Return the table, with each written row's event time in `as_of`."""

    def track_latest_jobs(feed: DataFrame) -> DataFrame:
        columns = required_job_columns() | {"customer_name": customer_name()}
        keyed = feed.withColumns(
            {
                "job_number": null_if_empty(columns.pop("job_number")),
                "event_time": event_time(),
            }
        )
        return running_max_per_key(
            keyed, JOBS.key, {"newest": F.struct(*EVENT_ORDER, *alias_columns(columns))}
        )

    run = Run(spark, input_dir, output_dir, run_time)
    consume_stream(
        run, "stream-jobs", "job_feed", track_latest_jobs, _upsert_jobs, pace, "update"
    )
    # A job created by one batch and updated by a later one still counts as created: 'created' sorts first.
    history = read_table_or_empty(run, "streamed_jobs", _JOB_LOG_FIELDS).groupBy(
        *JOBS.identity
    )
    written = history.agg(
        F.max("as_of").alias("as_of"), F.min("outcome").alias("outcome")
    )
    return join_changes(run.table(JOBS.name), written, JOBS.key, "left").select(
        "record_id",
        "job_number",
        "job_status",
        "customer_name",
        "description",
        "job_type",
        "change.as_of",
        F.ifnull("change.outcome", F.lit("untouched")).alias("outcome"),
    )


def _filter_keyed_updates(
    step: Step, batch: DataFrame, key: str, source: str
) -> DataFrame:
    """Return the batch rows that update a key's state. Quarantine those with a null key."""
    staged = take(
        step,
        batch.filter(F.col("is_news")).drop("is_news"),
        {"keyless": F.count_if(F.isnull(key))},
    )
    if staged.figures["keyless"]:
        step.quarantine(
            staged.rows.filter(F.isnull(key)).select("newest.*"), source, f"no_{key}"
        )
    return staged.rows.filter(F.isnotnull(key))


def _upsert_jobs(step: Step, batch: DataFrame) -> None:
    records = _filter_keyed_updates(step, batch, JOBS.key, "job_feed").select(
        JOBS.key, "newest.*"
    )
    changes = upsert(step, JOBS, records, few=True).changes
    step.append(
        "streamed_jobs",
        changes.withColumnRenamed("event_time", "as_of").select(*_JOB_LOG_FIELDS),
    )


def stream_invoice_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert the invoice feed into the invoices table. Return the written invoices with their previous status."""

    def track_latest_invoices(feed: DataFrame) -> DataFrame:
        state_columns = {
            "invoice_status": invoice_fields.canonical_status()
        } | invoice_fields.canonical_amounts()
        # The due date is versioned separately because the latest row may not have a parseable one.
        versions = {
            "newest": F.struct(*ARRIVAL_ORDER, *alias_columns(state_columns)),
            "newest_due": F.when(
                F.isnotnull("due_date"), F.struct(*ARRIVAL_ORDER, "due_date")
            ),
        }
        parsed_columns = {
            "invoice_number": invoice_fields.canonical_number(),
            "due_date": parse_utc_date("due_date"),
        }
        return running_max_per_key(
            feed.withColumns(parsed_columns), INVOICES.key, versions
        )

    run = Run(spark, input_dir, output_dir, run_time)
    consume_stream(
        run,
        "stream-invoices",
        "invoice_feed",
        track_latest_invoices,
        _upsert_invoices,
        pace,
        "update",
    )
    first_writes = first_per_key(
        read_table_or_empty(run, "streamed_invoices", _INVOICE_LOG_FIELDS),
        [INVOICES.key],
        ["run_id"],
    )
    previous_status = F.ifnull("change.previous_status", F.lit(""))
    return join_changes(
        run.table(INVOICES.name), first_writes, INVOICES.key, "inner"
    ).select(
        "invoice_number",
        "record_id",
        "invoice_status",
        "change.previous_status",
        ((previous_status != "") & (previous_status != F.col("invoice_status"))).alias(
            "status_changed"
        ),
        "amount_paid",
        "total",
        "due_date",
    )


def _upsert_invoices(step: Step, batch: DataFrame) -> None:
    records = _filter_keyed_updates(step, batch, INVOICES.key, "invoice_feed").select(
        INVOICES.key,
        "newest.invoice_status",
        "newest.amount_paid",
        "newest.total",
        "newest_due.due_date",
    )
    changes = upsert(step, INVOICES, records, few=True).changes
    step.append(
        "streamed_invoices",
        changes.withColumn("run_id", F.lit(step.run.id)).select(*_INVOICE_LOG_FIELDS),
    )


def stream_contact_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    pace: Pace = Pace(),
) -> DataFrame:
    """Backfill master-list rows missing required contact data as their documents arrive. Return the master list.

    A backfilled row continues to be updated from newer documents. A row that was already complete
    is 'skipped', and one whose document has not arrived is 'waiting'.
    """

    def track_latest_backfill_values(details: DataFrame) -> DataFrame:
        error = response_error()
        keyed = with_job(details).withColumn(
            "digits", F.when(error.isNull(), as_string("job.internal_job_id"))
        )
        backfill_columns = {
            "problem": error,
            "found": F.when(error.isNull(), build_backfill_values()),
        }
        return running_max_per_key(
            keyed,
            "digits",
            {
                "newest": F.struct(
                    *ARRIVAL_ORDER,
                    "job_id",
                    "api_result",
                    *alias_columns(backfill_columns),
                )
            },
        )

    run = Run(spark, input_dir, output_dir, run_time)
    consume_stream(
        run,
        "stream-contacts",
        "job_details",
        track_latest_backfill_values,
        _backfill_contacts,
        pace,
        "update",
    )
    outcome = (
        F.when(F.isnotnull("change"), "updated")
        .when(is_missing_required_values(), "waiting")
        .otherwise("skipped")
    )
    return _join_previous_backfills(run, run.table(MASTER_LIST.name)).select(
        "record_id",
        "job_number",
        "customer_name",
        "site_contact_name",
        "site_address",
        outcome.alias("outcome"),
    )


def _join_previous_backfills(run: Run, records: DataFrame) -> DataFrame:
    """Left-join master-list rows to the backfill log. `change` is non-null for rows the stream has backfilled."""
    return join_changes(
        records,
        read_table_or_empty(run, "streamed_contacts", _CONTACT_LOG_FIELDS),
        MASTER_LIST.key,
        "left",
    )


def _backfill_contacts(step: Step, batch: DataFrame) -> None:
    staged = take(step, batch).rows.select("digits", "is_news", "newest.*")
    invalid = staged.filter(F.isnotnull("problem")).drop("digits", "is_news", "found")
    step.quarantine(invalid, "job_details", F.col("problem"))
    incoming = staged.filter(F.isnotnull("digits")).select(
        "digits", F.struct("is_news").alias("version"), "found"
    )

    key_variants = incoming.select(
        F.explode(F.array("digits", ensure_prefix("digits"))).alias("job_number")
    )
    stored, _ = MASTER_LIST.read_near(step.run, key_variants)
    stored = stored.withColumn("digits", strip_prefix("job_number"))
    matched = _join_previous_backfills(
        step.run,
        join_lookup_adaptive(
            stored, incoming, "digits", spread_by="record_id", how="inner"
        ),
    )
    updates = stage(
        matched.filter(
            F.nvl2("change", "version.is_news", is_missing_required_values())
        )
    ).rows
    step.append(
        "streamed_contacts",
        updates.filter(F.isnull("change")).select(*_CONTACT_LOG_FIELDS),
    )
    update_in_place(step, MASTER_LIST, updates, F.lit("updated"), ["updated"], few=True)
