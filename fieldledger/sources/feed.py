"""The job feed: polled job summaries, including duplicates and late-arriving records."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.job_numbers import job_number
from fieldledger.functions.times import parse_timestamp, parse_utc_date
from fieldledger.operators.dedupe import ARRIVAL_ORDER, get_latest_records

# Order by event time, using arrival order only to break ties.
EVENT_ORDER = ("event_time", *ARRIVAL_ORDER)


def get_latest_jobs(feed_df: DataFrame) -> DataFrame:
    """Return the latest summary for each job id."""
    return get_latest_records(feed_df.filter(F.isnotnull("job_id")), "job_id")


def get_latest_jobs_by_number(feed_df: DataFrame) -> DataFrame:
    """Return the latest summary for each `job_number`. A reopened job has two ids under one number."""
    return get_latest_records(
        feed_df.withColumn("job_number", job_number()).filter(
            F.col("job_number") != ""
        ),
        "job_number",
    )


def event_time() -> Column:
    """Return a summary's modification time, falling back to its fetch time if missing or unparseable."""
    return F.ifnull(parse_timestamp("date_last_modified"), "fetched_at")


def event_hour() -> Column:
    return F.floor(F.unix_seconds("event_time") / 3600)


def is_modified_since(cutoff: datetime) -> Column:
    return parse_timestamp("date_last_modified") >= F.lit(cutoff)


def is_created_since(cutoff: datetime) -> Column:
    """Check whether a job was created on or after the cutoff's UTC date."""
    return parse_utc_date("created_at") >= F.lit(cutoff.astimezone(UTC).date())


def change_reason(cutoff: datetime) -> Column:
    """Classify a summary's change since the cutoff as 'modified' or 'new', or null if it is unchanged."""
    return F.when(is_modified_since(cutoff), "modified").when(
        is_created_since(cutoff), "new"
    )


def filter_from_first_change(feed_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Filter the feed to start at the first poll that contains a change since the cutoff.

    Any row that supersedes a changed row arrived after it, so earlier polls cannot affect
    which jobs count as changed. Both filters are simple enough for predicate pushdown.
    """
    # Timestamp strings start with their date, and no offset puts that more than a day before the UTC date.
    min_date = (cutoff.astimezone(UTC) - timedelta(days=1)).date().isoformat()
    date_filters = [
        F.col(column_name).between(min_date, "9999-99")
        for column_name in ("date_last_modified", "created_at")
    ]
    changes_df = feed_df.filter(date_filters[0] | date_filters[1]).filter(
        change_reason(cutoff).isNotNull()
    )
    first_poll_micros = changes_df.agg(F.min(F.unix_micros("fetched_at"))).first()[0]
    return feed_df.filter(
        F.col("fetched_at")
        >= F.timestamp_micros(F.lit(first_poll_micros).cast("bigint"))
    )
