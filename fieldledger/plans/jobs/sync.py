"""Sync the jobs table with the source system.

Each sync has a `write_*` function that runs inside a step, so multi-step runs can chain them,
and a standalone entry point. Syncs are idempotent: rerunning on the same input changes no stored value.
"""

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.job_fields import (
    SHARED_FIELDS,
    customer_name,
    document_columns,
    required_job_columns,
    merge_with_summary,
    summary_columns,
)
from fieldledger.functions.statuses import (
    NON_ACTIVE_SEARCHES,
    job_status,
    build_search_predicates,
)
from fieldledger.functions.values import (
    any_of,
    first_non_empty,
    alias_columns,
    empty_if_null,
)
from fieldledger.operators.bloom import apply_bloom_filter
from fieldledger.operators.dedupe import ARRIVAL_ORDER, descending, first_per_key
from fieldledger.operators.lookup import (
    BROADCAST_BYTES,
    join_lookup,
    join_lookup_adaptive,
    prefilter_by_ids,
)
from fieldledger.operators.merge import (
    deduplicate_source_records,
    select_existing_columns,
)
from fieldledger.operators.ordering import add_global_row_number
from fieldledger.operators.staging import WriteResult, build_count_metrics, stage
from fieldledger.settings import DEFAULT_RUN_TIME
from fieldledger.sinks.run import Run, Step
from fieldledger.sinks.targets import JOBS, append_records, ensure_bucketed, upsert
from fieldledger.sources.board import (
    extract_mentioned_job_ids,
    extract_job_ids_by_stage,
)
from fieldledger.sources.documents import (
    get_invalid_responses,
    get_latest_documents,
    select_from_latest_documents,
)
from fieldledger.sources.feed import get_latest_jobs
from fieldledger.sources.job_lists import extract_listed_jobs
from fieldledger.sources.responses import LISTING_ORDER, filter_by_endpoints

_LISTED_COLUMNS = (
    "customer_name",
    "description",
    "job_type",
    "job_status",
    "site_address",
    "created_date",
)


def sync_active_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert every job from the paginated active list. Returns the jobs table with each row's outcome."""
    with Run(spark, input_dir, output_dir, run_time).sync_step("active-jobs") as step:
        return write_active_jobs(step)


def write_active_jobs(step: Step) -> DataFrame:
    listings = extract_listed_jobs(step.run.table("api_responses"))
    source_records = listings.select(
        *LISTING_ORDER,
        "job_id",
        "problem",
        "bad_body",
        *alias_columns(summary_columns(step.run.date)),
    )
    records = deduplicate_source_records(source_records, JOBS.key, LISTING_ORDER)
    table = (
        upsert(step, JOBS, records, "api_responses", erasable=["created_date"])
        .table.result()
        .rows
    )
    return select_existing_columns(
        table, *JOBS.identity, *_LISTED_COLUMNS, "detailed_description", "outcome"
    )


def append_active_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Append every active job listing as a new row, without matching on keys. Returns the jobs table.

    Intended for the initial load of an empty table. Unlike the syncs, it is not idempotent: a rerun adds duplicates.
    """
    run = Run(spark, input_dir, output_dir, run_time)
    with run.sync_step("append-jobs") as step:
        records = step.screen(extract_listed_jobs(run.table("api_responses"))).select(
            F.col("internal_id").alias("job_number"),
            F.col("customer_full_name").alias("customer_name"),
            "description",
            first_non_empty("job_type_name", default="Unknown").alias("job_type"),
            "job_status",
            "site_address",
            F.lit(run.date).alias("created_date"),
            F.lit(False).alias("has_active_works_order"),
        )
        append_records(step, JOBS, records)
    return select_existing_columns(
        run.table(JOBS.name), *JOBS.identity, *_LISTED_COLUMNS, "has_active_works_order"
    )


def sync_feed_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert the latest feed summary for each job number and return it with the previous status.

    This backfills changes that an incremental sync missed. The jobs table is first bucketed by its key, if
    needed, so that detecting new jobs and status changes shuffles only the feed.
    """
    run = Run(spark, input_dir, output_dir, run_time)
    with run.step("bucket-jobs") as step:
        step.report(buckets=ensure_bucketed(step, JOBS).buckets)
    with run.sync_step("feed-jobs") as step:
        columns = required_job_columns() | {"customer_name": customer_name()}
        records = deduplicate_source_records(
            run.table("job_feed").select(*ARRIVAL_ORDER, *alias_columns(columns)),
            JOBS.key,
            ARRIVAL_ORDER,
        )
        changes = upsert(step, JOBS, records, "job_feed", few=True).changes
    status_changed = (F.col("outcome") == "updated") & (
        empty_if_null("previous_status") != F.col("job_status")
    )
    output_columns = ("job_number", "record_id", "previous_status", "job_status")
    return changes.select(
        *output_columns, status_changed.alias("status_changed"), "outcome"
    )


def sync_board_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert the jobs in the status board's stages from their documents. Returns one row per listed id."""
    with Run(spark, input_dir, output_dir, run_time).sync_step("board-jobs") as step:
        return write_board_jobs(step)


def write_board_jobs(step: Step) -> DataFrame:
    output_columns = (
        "job_number",
        "job_status",
        "customer_name",
        "record_id",
        "previous_status",
        "outcome",
    )
    synced = _upsert_by_id(
        step, board_records(step), ["stage", "section", "job_status", "customer_name"]
    )
    return synced.select("job_id", "stage", "section", *output_columns)


def board_records(step: Step) -> DataFrame:
    """Return each job id in a board stage with its latest stage and section, and its record if it has a document."""
    placements_future = step.in_background(_save_board_placements, step)
    record_columns = alias_columns(document_columns("job", step.run.date))
    placements = placements_future.result()
    details = step.run.table("job_details")
    invalid_responses = get_invalid_responses(details).join(
        placements.rows.select("job_id"), "job_id"
    )
    step.quarantine(invalid_responses, "job_details", F.col("problem"))
    records = select_from_latest_documents(
        prefilter_by_ids(details, placements.rows, "job_id", placements.count),
        *record_columns,
    )
    return placements.rows.join(records, "job_id", "left")


def _save_board_placements(step: Step) -> WriteResult:
    listings = step.screen(extract_job_ids_by_stage(step.run.table("api_responses")))
    placements = first_per_key(
        listings, ["job_id"], [*descending(*ARRIVAL_ORDER), "stage", "section"]
    )
    return step.replace(
        "board_job_places", placements.select("job_id", "stage", "section")
    ).result()


def sync_all_board_ids(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert every job referenced anywhere on the board, including archives and saved views.

    Permissions vary by team, so a team whose boards reference no jobs falls back to its active list.
    """
    with Run(spark, input_dir, output_dir, run_time).sync_step(
        "all-board-jobs"
    ) as step:
        return write_all_board_ids(step)


def write_all_board_ids(step: Step) -> DataFrame:
    responses = step.run.table("api_responses")
    mentions = step.screen(extract_mentioned_job_ids(responses))
    board_ids = mentions.select("job_id").distinct()

    teams_with_board = mentions.select(
        "team_id", F.lit(True).alias("has_board")
    ).distinct()
    pages = join_lookup_adaptive(
        filter_by_endpoints(responses, "active_jobs"),
        teams_with_board,
        "team_id",
        spread_by="row_id",
    )
    listings = step.screen(
        extract_listed_jobs(pages.filter(F.isnull("has_board")))
    ).filter(F.isnotnull("job_id"))
    list_only_jobs = first_per_key(
        listings, ["job_id"], descending(*LISTING_ORDER)
    ).join(board_ids, "job_id", "anti")

    board_jobs = _join_job_records(
        step,
        board_ids.withColumn("source", F.lit("board")),
        step.run.table("job_details"),
    )
    fallback_jobs = list_only_jobs.select(
        "job_id",
        F.lit("list").alias("source"),
        *alias_columns(summary_columns(step.run.date)),
    )
    jobs = board_jobs.unionByName(fallback_jobs, allowMissingColumns=True)
    synced = _upsert_by_id(step, jobs, ["source", "job_status", "job_type"])
    return synced.select(
        "job_id",
        "source",
        "job_number",
        "job_status",
        "job_type",
        "record_id",
        "outcome",
    )


def sync_job_slice(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    span: str = "0:100",
) -> DataFrame:
    """Upsert one slice of the board's sorted job ids, so that a large sync can run in batches.

    `span` is 'start:count'. The report's `end_index` is the start of the next slice.
    """
    if not (span_match := re.fullmatch(r"([0-9]+):(0*[1-9][0-9]*)", span)):
        raise ValueError(
            f"span must be 'start:count' with a count above 0, not {span!r}"
        )
    start, count = map(int, span_match.groups())

    with Run(spark, input_dir, output_dir, run_time).sync_step("slice-of-jobs") as step:
        ids = (
            step.screen(extract_mentioned_job_ids(step.run.table("api_responses")))
            .select("job_id")
            .distinct()
        )
        numbered, total = add_global_row_number(ids, ["job_id"], "seq")
        end = min(start + count, total)
        step.report(start_index=start, end_index=end, total_ids=total)

        indexed = numbered.select("job_id", (F.col("seq") - 1).alias("job_index"))
        staged_slice = stage(
            indexed.filter(F.col("job_index").between(min(start, total), end - 1))
        )
        details = prefilter_by_ids(
            step.run.table("job_details"),
            staged_slice.rows,
            "job_id",
            staged_slice.count,
        )
        synced = _upsert_by_id(
            step,
            _join_job_records(step, staged_slice.rows, details),
            ["job_index", "job_status"],
            few=True,
        )
        total_ids = F.lit(total).cast("bigint").alias("total_ids")
        return synced.select(
            "job_id", "job_index", total_ids, "job_number", "job_status", "outcome"
        )


def sync_non_active_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert finished and invoiced jobs, which the active list omits, and the other jobs on the board.

    Stored main and billing contacts are preserved, as are document-only fields when a job has no document.
    """
    with Run(spark, input_dir, output_dir, run_time).sync_step(
        "non-active-jobs"
    ) as step:
        feed = step.run.table("job_feed")
        matches_search = any_of(
            build_search_predicates(
                NON_ACTIVE_SEARCHES, job_status(), "brief_description"
            ).values()
        )
        step.quarantine(
            feed.filter(F.isnull("job_id") & matches_search), "job_feed", "no_job_id"
        )

        summaries = (
            get_latest_jobs(feed)
            .filter(matches_search)
            .select("job_id", *SHARED_FIELDS, "site_address")
        )
        matched_jobs = stage(summaries).rows.withColumn("source", F.lit("search"))
        board_ids = (
            step.screen(extract_mentioned_job_ids(step.run.table("api_responses")))
            .select("job_id")
            .distinct()
        )
        # The set of finished jobs grows without bound, so use a Bloom filter instead of broadcasting their ids.
        ids = stage(matched_jobs.select("job_id").union(board_ids))
        details = apply_bloom_filter(
            step.run.table("job_details"),
            ids.rows,
            "job_id",
            ids.count,
            BROADCAST_BYTES,
        )
        jobs = (
            matched_jobs.join(get_latest_documents(details), "job_id", "full")
            .join(board_ids.withColumn("on_board", F.lit(True)), "job_id", "left")
            .filter(F.isnotnull("source") | F.col("on_board"))
            .fillna({"source": "board"})
        )
        columns = document_columns(
            merge_with_summary("job"), step.run.date, roles=("site",)
        )
        for name in (
            "billing_address",
            "site_contact_name",
            "site_contact_email",
            "site_contact_phone",
        ):
            columns[name] = F.when(F.col("has_document"), columns[name])
        output_columns = ["source", "job_status", "description"]
        synced = _upsert_by_id(
            step,
            jobs.select("job_id", "source", *alias_columns(columns)),
            output_columns,
        )
        return synced.select(
            "job_id",
            "source",
            "job_number",
            "job_status",
            "description",
            "record_id",
            "outcome",
        )


def _join_job_records(step: Step, ids: DataFrame, details: DataFrame) -> DataFrame:
    """Left join distinct job ids to their latest document's record columns, which are null if there is no document."""
    return ids.join(
        select_from_latest_documents(
            details, *alias_columns(document_columns("job", step.run.date))
        ),
        "job_id",
        "left",
    )


def deduplicate_by_job_number(jobs: DataFrame) -> DataFrame:
    """Keep the highest job id per non-empty job number, since a reopened job reuses its number with a higher id."""
    return first_per_key(
        jobs.filter(F.col("job_number") != ""), ["job_number"], descending("job_id")
    )


def _upsert_by_id(
    step: Step, jobs: DataFrame, output_columns: Sequence[str], few: bool = False
) -> DataFrame:
    """Upsert records keyed by job id and return each id's outcome along with `output_columns`.

    Full records are computed only for rows that survive deduplication. Other ids are tracked in a narrow projection.
    """
    skip_reason = F.when(F.isnull("job_number"), "no_detail").when(
        F.col("job_number") == "", "no_number"
    )
    projected = jobs.select(
        "job_id", "job_number", *output_columns, skip_reason.alias("obstacle")
    )
    staging_future = step.in_background(
        stage, projected, build_count_metrics("obstacle", "no_detail", "no_number")
    )
    upsert_result = upsert(
        step, JOBS, deduplicate_by_job_number(jobs), erasable=["created_date"], few=few
    )

    staged = staging_future.result()
    if staged.figures["no_number"]:
        step.quarantine(
            staged.rows.filter(F.col("obstacle") == "no_number"),
            "job_details",
            "no_job_number",
        )
    step.report(
        **staged.figures,
        superseded=staged.count - sum(staged.figures.values()) - upsert_result.count,
    )

    changes_by_number = upsert_result.changes.select(
        "job_number",
        F.col("job_id").alias("winner"),
        "record_id",
        "previous_status",
        "outcome",
    )
    upsert_outcome = F.when(
        F.col("job_id") == F.col("winner"), F.col("outcome")
    ).otherwise("superseded")
    joined = join_lookup(
        staged.rows, changes_by_number, "job_number", spread_by="job_id"
    )
    return joined.withColumn("outcome", F.ifnull("obstacle", upsert_outcome))
