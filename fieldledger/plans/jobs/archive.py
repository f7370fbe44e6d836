"""Archive of the full job feed, partitioned by change day so that incremental reads can prune older partitions."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.times import parse_timestamp, utc_date
from fieldledger.functions.values import false_if_null
from fieldledger.operators.dedupe import ARRIVAL_ORDER, drop_duplicates_by_key
from fieldledger.operators.lookup import prefilter_by_ids
from fieldledger.operators.staging import stage
from fieldledger.plans.runs.incremental import get_last_sync_time
from fieldledger.settings import DEFAULT_RUN_TIME
from fieldledger.sinks.layouts import DAILY_LAYOUT, DAY_COLUMN, PartitionLayout
from fieldledger.sinks.run import Run, Step
from fieldledger.sources.feed import change_reason

ARCHIVE_TABLE = "job_feed_archive"
CHANGE_DAY_COLUMN = "change_day"
# Keys of archived rows that arrived after their change day or have no change day, partitioned by arrival day.
LATE_KEYS_TABLE = "job_feed_late_keys"


def _change_day() -> Column:
    """Return the UTC date of the later of the modification and creation times, or null if neither can be parsed.

    A row cannot count as changed for any cutoff after this day.
    """
    return utc_date(
        F.greatest(parse_timestamp("date_last_modified"), parse_timestamp("created_at"))
    )


def append_to_archive(step: Step, feed: DataFrame) -> None:
    """Append feed rows that are not yet archived.

    Duplicates share a change day, so existing row IDs are only read from the partitions in the incoming batch.
    """
    step.claim(ARCHIVE_TABLE)
    rows = feed.withColumn(CHANGE_DAY_COLUMN, _change_day())
    change_day = F.col(CHANGE_DAY_COLUMN)
    if ARCHIVE_TABLE in step.store.tables():
        incoming = stage(
            rows.select("row_id", change_day),
            {
                "days": F.collect_set(change_day),
                "undated": F.count_if(change_day.isNull()),
            },
        )
        partition_filter = change_day.isin(incoming.figures["days"]) | (
            change_day.isNull() & F.lit(incoming.figures["undated"] > 0)
        )
        new_ids = stage(
            incoming.rows.select("row_id").subtract(
                step.store.read(ARCHIVE_TABLE, partition_filter).select("row_id")
            )
        )
        rows = (
            prefilter_by_ids(rows, new_ids.rows, "row_id", new_ids.count)
            .join(new_ids.rows, "row_id", "semi")
            .select(rows.columns)
        )
    appended = step.append(
        ARCHIVE_TABLE,
        drop_duplicates_by_key(rows, "row_id"),
        layout=PartitionLayout(CHANGE_DAY_COLUMN),
    ).result()
    step.count_written(created=appended.count)

    arrival_day = utc_date("fetched_at").alias(DAY_COLUMN)
    keys = appended.rows.select(
        *ARRIVAL_ORDER,
        "job_id",
        "internal_id",
        "internal_job_id",
        change_day,
        arrival_day
    )
    step.append(
        LATE_KEYS_TABLE,
        keys.filter(~false_if_null(change_day >= F.col(DAY_COLUMN))),
        layout=DAILY_LAYOUT,
    )


def read_changes_since(run: Run, since: datetime) -> DataFrame:
    """Read archived rows modified since `since`, or created on or after its date. Earlier partitions are pruned."""
    recent_rows = run.store.read(
        ARCHIVE_TABLE, F.col(CHANGE_DAY_COLUMN) >= since.astimezone(UTC).date()
    )
    return recent_rows.filter(change_reason(since).isNotNull())


def read_polls_from_first_change(run: Run, since: datetime) -> DataFrame:
    """Read the archived rows that arrived with or after the first change since `since`.

    A row with an earlier change day cannot be a change itself, but it may supersede one. Only its keys are
    needed, so they are read from the late keys table and its archive partition is not scanned.
    """
    first_poll_day = (
        read_changes_since(run, since).agg(F.min(utc_date("fetched_at"))).first()[0]
    )
    start_day = min(filter(None, [first_poll_day, since.astimezone(UTC).date()]))
    is_recent = F.col(CHANGE_DAY_COLUMN) >= start_day
    late_keys = run.store.read(LATE_KEYS_TABLE, F.col(DAY_COLUMN) >= start_day).filter(
        ~false_if_null(is_recent)
    )
    return run.store.read(ARCHIVE_TABLE, is_recent).unionByName(
        late_keys, allowMissingColumns=True
    )


def _load_archive(run: Run) -> None:
    with run.sync_step("archive-feed") as step:
        append_to_archive(step, run.table("job_feed"))


def archive_feed_by_change_day(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Append new feed rows, with all columns, to `job_feed_archive` and return summary statistics per change day.

    The load is append-only and idempotent. `changed_rows` counts the rows that changed since the
    last sync time.
    """
    run = Run(spark, input_dir, output_dir, run_time)
    _load_archive(run)
    return (
        run.table(ARCHIVE_TABLE)
        .groupBy(CHANGE_DAY_COLUMN)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("job_id").alias("jobs"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.count(change_reason(get_last_sync_time(run))).alias("changed_rows"),
        )
    )


def feed_changes_since(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    since: datetime | None = None,
) -> DataFrame:
    """Return the full archived rows modified since `since`, or created on or after its date.

    `since` defaults to the last sync time. Neither the feed nor earlier archive partitions are scanned,
    unless the archive does not exist yet, in which case the feed is archived first.
    """
    run = Run(spark, input_dir, output_dir, run_time)
    if since is not None and since.tzinfo is None:
        raise ValueError("since needs a time zone")
    if ARCHIVE_TABLE not in run.store.tables():
        _load_archive(run)
    return read_changes_since(run, since or get_last_sync_time(run))
