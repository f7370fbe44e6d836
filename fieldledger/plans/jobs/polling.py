"""Select the job numbers to process in a polling cycle.

Jobs recently edited in the master list take priority. If there are none, recently modified jobs from
the feed are used. If too few jobs have a modification timestamp for that to be reliable, the cycle
falls back to the known job numbers, and then to the highest job numbers.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.job_numbers import (
    job_number,
    job_number_sort_key,
    ensure_prefix,
)
from fieldledger.functions.times import parse_timestamp
from fieldledger.functions.values import as_list
from fieldledger.operators.dedupe import get_latest_records
from fieldledger.operators.staging import WriteResult, stage
from fieldledger.plans.jobs.selection import FALLBACK_JOB_LIMIT
from fieldledger.settings import DEFAULT_RUN_TIME
from fieldledger.sinks.run import Run
from fieldledger.sinks.targets import MASTER_LIST

EDIT_LOOKBACK_MINUTES = 30
LOOKBACK_MINUTES = 15

# Minimum percentage of jobs that must have a modification timestamp to use timestamp-based change detection.
MIN_DATED_PERCENT = 10


def poll_candidates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    lookback_minutes: int = LOOKBACK_MINUTES,
    edit_minutes: int = EDIT_LOOKBACK_MINUTES,
    known_numbers: Sequence[str] = (),
) -> DataFrame:
    """Return the candidate job numbers from every source for a polling cycle, flagging those of the selected source."""
    run = Run(spark, input_dir, output_dir, run_time)
    edited = _stage_edited_job_numbers(run, edit_minutes)
    candidates, fallback_source = _get_feed_candidates(
        run, lookback_minutes, known_numbers
    )
    selected_source = "target" if edited.count else fallback_source
    return (
        _tag_with_source("target", edited.rows)
        .union(candidates)
        .withColumn("chosen", F.col("source") == selected_source)
    )


def select_job_numbers(
    run: Run, lookback_minutes: int, edit_minutes: int, known_numbers: Sequence[str]
) -> WriteResult:
    """Stage the distinct job numbers from the selected source. The feed is only read if there are no recent edits."""
    edited = _stage_edited_job_numbers(run, edit_minutes)
    if edited.count:
        return edited
    candidates, selected_source = _get_feed_candidates(
        run, lookback_minutes, known_numbers
    )
    return stage(
        candidates.filter(F.col("source") == selected_source).select("job_number")
    )


def _tag_with_source(source: str, jobs: DataFrame) -> DataFrame:
    return jobs.select(F.lit(source).alias("source"), "job_number")


def _stage_edited_job_numbers(run: Run, lookback_minutes: int) -> WriteResult:
    is_recently_edited = F.col("last_modified") > F.lit(
        run.time - timedelta(minutes=lookback_minutes)
    )
    edited = run.table(MASTER_LIST.name).filter(
        is_recently_edited & (F.col("job_number") != "")
    )
    return stage(edited.select("job_number").distinct())


def _get_feed_candidates(
    run: Run, lookback_minutes: int, known_numbers: Sequence[str]
) -> tuple[DataFrame, str]:
    """Return the candidates from the "modified", "known" and "highest" sources, and the name of the preferred source."""
    valid_feed = (
        run.table("job_feed")
        .filter(job_number() != "")
        .withColumn("job_number", ensure_prefix(job_number()))
    )
    jobs = stage(
        get_latest_records(valid_feed, "job_number").select(
            "job_number", "date_last_modified"
        ),
        {"dated": F.count_if(F.col("date_last_modified") != "")},
    )
    modified = jobs.rows.filter(
        parse_timestamp("date_last_modified")
        >= F.lit(run.time - timedelta(minutes=lookback_minutes))
    )
    highest = jobs.rows.orderBy(
        job_number_sort_key("job_number").desc(), "job_number"
    ).limit(FALLBACK_JOB_LIMIT)
    is_known = F.col("job_number").isin(as_list(known_numbers))
    known = run.table(MASTER_LIST.name).select("job_number").filter(is_known).distinct()
    candidates = (
        _tag_with_source("modified", modified)
        .union(_tag_with_source("known", known))
        .union(_tag_with_source("highest", highest))
    )

    if jobs.figures["dated"] * 100 >= jobs.count * MIN_DATED_PERCENT:
        return candidates, "modified"
    return candidates, "highest" if known.isEmpty() else "known"
