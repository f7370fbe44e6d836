"""Streaming archival of the job feed, so that neither loads nor incremental syncs rescan old feed files."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.plans.jobs.archive import (
    ARCHIVE_TABLE,
    CHANGE_DAY_COLUMN,
    append_to_archive,
    read_polls_from_first_change,
)
from fieldledger.plans.runs.incremental import sync_changes
from fieldledger.settings import DEFAULT_RUN_TIME
from fieldledger.sinks.run import Run, Step
from fieldledger.streaming.batches import (
    Pace,
    consume_stream,
    take,
    read_table_or_empty,
)


def stream_feed_archive(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    pace: Pace = Pace(),
) -> DataFrame:
    """Stream new feed rows into the `archive_feed_by_change_day` archive and return its row count per day."""
    run = Run(spark, input_dir, output_dir, run_time)
    _archive_new_files(run, pace)
    return (
        read_table_or_empty(run, ARCHIVE_TABLE, {CHANGE_DAY_COLUMN: "date"})
        .groupBy(CHANGE_DAY_COLUMN)
        .agg(F.count("*").alias("row_count"))
    )


def _archive_new_files(run: Run, pace: Pace) -> None:
    def archive_batch(step: Step, batch: DataFrame) -> None:
        append_to_archive(step, take(step, batch).rows)

    consume_stream(
        run, "stream-archive", "job_feed", lambda feed: feed, archive_batch, pace
    )


def sync_incremental_from_archive(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the same sync as `sync_incremental_jobs` without rescanning old feed files.

    New feed files are archived first, and changes are then read from the archive's recent daily partitions.
    """
    run = Run(spark, input_dir, output_dir, run_time)
    _archive_new_files(run, Pace())
    if ARCHIVE_TABLE not in run.store.tables():
        return sync_changes(run, lambda _: run.table("job_feed")).jobs
    return sync_changes(run, partial(read_polls_from_first_change, run)).jobs
