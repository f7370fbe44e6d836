"""Deduplicate overlapping polls into job versions, with bounded state and without dropping late rows.

A version is a job at one modification timestamp. Spark drops duplicates of recent versions and evicts a version from
state once the watermark has passed it. That operator also drops late rows, so every row is sent through a bypass branch
as well. Rows at or before the watermark are checked against the stored versions in their day partitions.
"""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.times import parse_timestamp, utc_date
from fieldledger.operators.dedupe import ARRIVAL_ORDER, first_per_key
from fieldledger.operators.lookup import prefilter_by_ids
from fieldledger.operators.staging import WriteResult, stage
from fieldledger.settings import DEFAULT_RUN_TIME
from fieldledger.sinks.layouts import DAILY_LAYOUT, DAY_COLUMN
from fieldledger.sinks.run import Run, Step
from fieldledger.streaming.batches import (
    Pace,
    consume_stream,
    take,
    read_table_or_empty,
)
from fieldledger.streaming.progress import read_progress_log

# The interval between polling cycles, and the lookback window each cycle covers.
POLL_INTERVAL = timedelta(minutes=15)
LOOKBACK = timedelta(minutes=30)
# How far the watermark lags the latest version. A shorter delay means less state but more rows to check against history.
WATERMARK_DELAY = timedelta(hours=2)

VERSIONS_TABLE = "job_versions"
UNVERSIONED_ROWS_TABLE = "job_rows_without_version"
WINDOWS_TABLE = "lookback_windows"

_VERSIONS_STREAM = "stream-versions"
_COUNTED_VERSIONS_TABLE = "counted_versions"
_VERSION_FIELDS = {"job_id": "bigint", "modified_at": "timestamp_ltz"}
_COUNT_COLUMNS = ("deliveries", "changes", "jobs")
_WINDOW_FIELDS = {
    "window_start": "timestamp_ltz",
    "window_end": "timestamp_ltz",
} | dict.fromkeys(_COUNT_COLUMNS, "bigint")


def _with_modified_at(feed: DataFrame) -> DataFrame:
    return feed.withColumn("modified_at", parse_timestamp("date_last_modified"))


def _has_version_key() -> Column:
    return F.isnotnull("job_id") & F.isnotnull("modified_at")


def _is_future_dated() -> Column:
    """Whether a row is dated over one poll interval after it was fetched.

    Such a row must not advance the watermark, or all other rows would be late.
    """
    return F.col("modified_at") > F.col("fetched_at") + F.lit(POLL_INTERVAL)


def _union_with_first_occurrences(stream: DataFrame) -> DataFrame:
    """Return every row, plus a copy flagged `is_first` of each row whose version is new to the state store."""
    eligible = stream.filter(_has_version_key() & ~_is_future_dated())
    watermarked = eligible.withWatermark(
        "modified_at", f"{WATERMARK_DELAY.total_seconds():.0f} seconds"
    )
    first_occurrences = watermarked.dropDuplicatesWithinWatermark(list(_VERSION_FIELDS))
    return stream.withColumn("is_first", F.lit(False)).union(
        first_occurrences.withColumn("is_first", F.lit(True))
    )


class _VersionDeduplicator:
    """Finds the versions in a batch that did not appear in any earlier batch.

    The watermark is recomputed here and committed with the batch. It never lags Spark's, so the state store's
    deduplication is reliable for rows after it, unless the version first arrived future-dated and bypassed the store.
    """

    def __init__(self, step: Step, history_table: str):
        self.step = step
        self.history = history_table
        self.ahead = f"{history_table}_dated_ahead"
        self.watermark = step.store.progress(f"{history_table}/watermark") or 0
        self.is_recent = F.col("modified_at") > F.timestamp_micros(
            F.lit(self.watermark)
        )
        self.is_trusted = F.col("is_first") & self.is_recent
        self.is_doubtful = (
            ~F.col("is_first")
            & _has_version_key()
            & (~self.is_recent | _is_future_dated())
        )

    def take(self, batch: DataFrame) -> WriteResult:
        metrics = {
            "newest": F.max(F.when(F.col("is_first"), F.unix_micros("modified_at"))),
            "checked": F.count_if(self.is_doubtful),
            "ahead": F.count_if(self.is_doubtful & self.is_recent),
            "days": F.collect_set(F.when(self.is_doubtful, utc_date("modified_at"))),
        }
        return take(self.step, batch, metrics)

    def stored(self, days: Collection[date]) -> DataFrame:
        return read_table_or_empty(
            self.step.run, self.history, _VERSION_FIELDS, F.col(DAY_COLUMN).isin(*days)
        )

    def new_versions(self, staged: WriteResult) -> DataFrame:
        step, key = self.step, list(_VERSION_FIELDS)
        batch_watermark = (
            staged.figures["newest"] or 0
        ) - WATERMARK_DELAY // timedelta(microseconds=1)
        step.remember(f"{self.history}/watermark", max(self.watermark, batch_watermark))
        step.report(checked_against_history=staged.figures["checked"])

        new_rows = deduplicated = staged.rows.filter(self.is_trusted)
        if self.ahead in step.store.tables():
            new_rows = deduplicated.join(
                step.store.read(self.ahead, self.is_recent), key, "anti"
            )
        if staged.figures["checked"]:
            candidates = first_per_key(
                staged.rows.filter(self.is_doubtful), key, ARRIVAL_ORDER
            )
            job_ids = candidates.select("job_id").distinct()
            stored = prefilter_by_ids(
                self.stored(staged.figures["days"]),
                job_ids,
                "job_id",
                staged.figures["checked"],
            )
            new_rows = new_rows.unionByName(
                candidates.join(
                    stored.unionByName(deduplicated.select(key)), key, "anti"
                )
            )
            if staged.figures["ahead"]:
                step.append(self.ahead, candidates.filter(self.is_recent).select(key))
        return new_rows.select(staged.rows.columns).drop("is_first")

    def save(self, versions: DataFrame) -> None:
        saved = self.step.append(
            self.history,
            versions.withColumn(DAY_COLUMN, utc_date("modified_at")),
            layout=DAILY_LAYOUT,
        )
        self.step.count_written(created=saved.result().count)


def stream_distinct_job_versions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append the full row of each job version (job and modification timestamp) to `job_versions` exactly once."""
    run = Run(spark, input_dir, output_dir, run_time)
    _publish_new_versions(run, pace)
    return read_table_or_empty(
        run, VERSIONS_TABLE, _VERSION_FIELDS | {"row_id": "bigint"}
    )


def stream_version_progress(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    files_per_batch: int = 100,
) -> DataFrame:
    """Process the feed as `stream_distinct_job_versions` does, and return the progress logged for each batch.

    Each entry has the rows processed and remaining, state size, throughput so far and estimated seconds remaining.
    """
    run = Run(spark, input_dir, output_dir, run_time)
    _publish_new_versions(run, Pace(files_per_batch, log_progress=True))
    return read_progress_log(run, _VERSIONS_STREAM)


def _publish_new_versions(run: Run, pace: Pace) -> None:
    def flag_first_occurrences(feed: DataFrame) -> DataFrame:
        return _union_with_first_occurrences(_with_modified_at(feed))

    def write_batch(step: Step, batch: DataFrame) -> None:
        deduplicator = _VersionDeduplicator(step, VERSIONS_TABLE)
        staged = deduplicator.take(
            batch.filter(
                deduplicator.is_trusted | deduplicator.is_doubtful | ~_has_version_key()
            )
        )
        step.report(
            set_aside=step.append(
                UNVERSIONED_ROWS_TABLE,
                staged.rows.filter(~_has_version_key()).drop("is_first"),
            )
        )
        deduplicator.save(deduplicator.new_versions(staged))

    consume_stream(
        run, _VERSIONS_STREAM, "job_feed", flag_first_occurrences, write_batch, pace
    )


def stream_lookback_windows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain exact counts of the deliveries, changes and jobs in each polling cycle's lookback window."""

    def flag_first_occurrences(feed: DataFrame) -> DataFrame:
        return _union_with_first_occurrences(
            _with_modified_at(feed)
            .select(*_VERSION_FIELDS, *ARRIVAL_ORDER)
            .filter(_has_version_key())
        )

    run = Run(spark, input_dir, output_dir, run_time)
    consume_stream(
        run,
        "stream-windows",
        "job_feed",
        flag_first_occurrences,
        _update_window_counts,
        pace,
    )
    return read_table_or_empty(run, WINDOWS_TABLE, _WINDOW_FIELDS)


def _update_window_counts(step: Step, batch: DataFrame) -> None:
    """Increment each window by the batch's deliveries, and by the changes and jobs not yet counted in that window."""
    deduplicator = _VersionDeduplicator(step, _COUNTED_VERSIONS_TABLE)
    modified_at = F.col("modified_at")
    staged = deduplicator.take(batch)
    bounds = {
        "from": modified_at - F.lit(LOOKBACK),
        "to": modified_at + F.lit(LOOKBACK),
    }
    day_metrics = {
        name: F.collect_set(utc_date(bound)) for name, bound in bounds.items()
    }
    new_versions = stage(
        deduplicator.new_versions(staged).select(*_VERSION_FIELDS), day_metrics
    )
    deduplicator.save(new_versions.rows)

    stored = deduplicator.stored(
        {*new_versions.figures["from"], *new_versions.figures["to"]}
    )
    already_counted = prefilter_by_ids(
        stored,
        new_versions.rows.select("job_id").distinct(),
        "job_id",
        new_versions.count,
    )
    tagged = (
        staged.rows.filter(~F.col("is_first"))
        .select(*_VERSION_FIELDS, F.lit(None).cast("boolean").alias("is_new"))
        .union(new_versions.rows.select(*_VERSION_FIELDS, F.lit(True)))
        .union(already_counted.select(*_VERSION_FIELDS, F.lit(False)))
    )
    window = F.window(
        "modified_at", f"{LOOKBACK.seconds} seconds", f"{POLL_INTERVAL.seconds} seconds"
    )
    by_job = tagged.groupBy(window, "job_id").agg(
        F.count_if(F.isnull("is_new")),
        F.count_if("is_new"),
        F.bool_and("is_new").cast("bigint"),
    )
    increments = by_job.toDF("window", "job_id", *_COUNT_COLUMNS).select(
        "window.start", "window.end", *_COUNT_COLUMNS
    )
    # The table has one row per 15 minutes, regardless of feed size.
    windows = (
        read_table_or_empty(step.run, WINDOWS_TABLE, _WINDOW_FIELDS)
        .union(increments)
        .groupBy("window_start", "window_end")
    )
    step.replace(
        WINDOWS_TABLE,
        windows.agg(
            *(F.zeroifnull(F.sum(column)).alias(column) for column in _COUNT_COLUMNS)
        ),
    )
