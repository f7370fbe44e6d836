"""Run summaries and duration estimates derived from the run log."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.job_fields import document_columns
from fieldledger.functions.job_numbers import job_number
from fieldledger.functions.values import false_if_null
from fieldledger.plans.contacts.master_list import backfill_outcome, get_backfill_rows
from fieldledger.plans.invoices.document_sync import (
    get_billed_job_invoices,
    stage_job_statuses,
)
from fieldledger.plans.jobs.polling import (
    EDIT_LOOKBACK_MINUTES,
    LOOKBACK_MINUTES,
    select_job_numbers,
)
from fieldledger.settings import DEFAULT_RUN_TIME
from fieldledger.sinks.run import RUN_LOG_TABLE, Run
from fieldledger.sources.board import extract_job_ids_by_stage
from fieldledger.sources.documents import select_from_latest_documents
from fieldledger.sources.job_lists import extract_listed_jobs
from fieldledger.sources.responses import filter_valid_rows


def run_log_rollup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return totals and seconds per record for each run. A run is successful only if every step logged success."""

    def sum_total_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("total"))))

    steps_df = Run(spark, input_dir, output_dir).table(RUN_LOG_TABLE).distinct()
    runs_df = steps_df.groupBy("run_id").agg(
        F.count("*").alias("step_count"),
        F.min("start_time").alias("started_at"),
        F.zeroifnull(F.sum("duration_seconds")).alias("total_seconds"),
        sum_total_where(F.col("step_name").contains("jobs")).alias("jobs_synced"),
        sum_total_where(F.col("step_name") == "invoices").alias("invoices_synced"),
        F.zeroifnull(F.sum("total")).alias("records"),
        F.zeroifnull(F.sum("errors")).alias("errors"),
        F.bool_and(false_if_null("success")).alias("success"),
    )
    return runs_df.withColumn(
        "seconds_per_record", F.try_divide("total_seconds", "records")
    )


def _get_pending_records(run: Run, step_name: str) -> DataFrame:
    """Return one row per record that a step would write, using the same selection logic as the step."""
    responses_df = run.table("api_responses")
    if step_name == "contact-backfill":
        backfill_df = get_backfill_rows(
            run, select_job_numbers(run, LOOKBACK_MINUTES, EDIT_LOOKBACK_MINUTES, ())
        )
        return backfill_df.filter(backfill_outcome() == "updated")
    if step_name == "active-jobs":
        keys_df = filter_valid_rows(extract_listed_jobs(responses_df)).select(
            job_number().alias("key")
        )
    elif step_name == "board-jobs":
        job_numbers_df = select_from_latest_documents(
            run.table("job_details"),
            document_columns("job", run.date)["job_number"].alias("key"),
        )
        keys_df = job_numbers_df.join(
            extract_job_ids_by_stage(responses_df).select("job_id").distinct(), "job_id"
        ).select("key")
    else:
        keys_df = get_billed_job_invoices(run, stage_job_statuses(run)).select(
            F.col("invoice_number").alias("key")
        )
    return keys_df.filter(F.col("key") != "").distinct()


def sync_time_estimate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Return each step's pending record count and estimated duration in minutes, based on its logged throughput.

    A step that has already completed for this run time has no pending records.
    """
    run = Run(spark, input_dir, output_dir, run_time)
    pending_count_dfs = []
    for name in ("active-jobs", "board-jobs", "invoices", "contact-backfill"):
        is_done = (run.store.progress(name) or {}).get(
            "run_time"
        ) == run.time.isoformat()
        pending_df = spark.range(0) if is_done else _get_pending_records(run, name)
        pending_count_dfs.append(
            pending_df.agg(
                F.lit(name).alias("step_name"), F.count("*").alias("pending_records")
            )
        )
    history_df = run.table(RUN_LOG_TABLE).filter(
        F.col("success") & (F.col("total") > 0) & F.isnotnull("duration_seconds")
    )
    seconds_per_record = (F.sum("duration_seconds") / F.sum("total")).alias(
        "seconds_per_record"
    )
    steps_df = reduce(DataFrame.union, pending_count_dfs).join(
        history_df.distinct().groupBy("step_name").agg(seconds_per_record),
        "step_name",
        "left",
    )
    return steps_df.withColumn(
        "estimated_minutes", F.col("pending_records") * F.col("seconds_per_record") / 60
    )
