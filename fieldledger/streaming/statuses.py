"""Streaming job that maintains the status change log from the job feed.

In-order rows are compared with the job's last status in the state store and only append to the log. A late row triggers
a replay of the job's observations from that row's day onward. Only daily partitions that need correcting are rewritten.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.statuses import job_status
from fieldledger.functions.times import utc_date
from fieldledger.operators.dedupe import ARRIVAL_ORDER, first_per_key
from fieldledger.operators.lookup import join_lookup_adaptive
from fieldledger.operators.ordering import find_run_starts
from fieldledger.operators.staging import stage
from fieldledger.settings import DEFAULT_RUN_TIME
from fieldledger.sinks.layouts import DAILY_LAYOUT, DAY_COLUMN
from fieldledger.sinks.run import Run, Step
from fieldledger.sources.feed import EVENT_ORDER, event_hour, event_time
from fieldledger.streaming.batches import (
    Pace,
    consume_stream,
    take,
    read_table_or_empty,
)
from fieldledger.streaming.state import track_last_observations

STATUS_LOG_TABLE = "streamed_status_changes"
OBSERVATIONS_TABLE = "status_sightings"

_OBSERVATION_COLUMNS = ("job_id", *EVENT_ORDER, "status")
_STATUS_CHANGE_FIELDS = {
    **dict.fromkeys(("job_id", "row_id"), "bigint"),
    **dict.fromkeys(("previous_status", "new_status"), "string"),
    **dict.fromkeys(("changed_at", "fetched_at"), "timestamp_ltz"),
}


def stream_status_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the log of feed rows that changed a job's status. Late rows are applied in event order to correct it."""

    def build_observations_with_state(feed: DataFrame) -> DataFrame:
        observations = feed.select(
            "job_id",
            event_time().alias("event_time"),
            *ARRIVAL_ORDER,
            job_status().alias("status")
        )
        observations = observations.filter(
            F.isnotnull("job_id") & (F.col("status") != "")
        )
        return observations.unionByName(
            track_last_observations(observations), allowMissingColumns=True
        )

    run = Run(spark, input_dir, output_dir, run_time)
    consume_stream(
        run,
        "stream-status-changes",
        "job_feed",
        build_observations_with_state,
        _log_status_changes,
        pace,
    )
    return read_table_or_empty(run, STATUS_LOG_TABLE, _STATUS_CHANGE_FIELDS).drop(
        "fetched_at"
    )


def _changes(observations: DataFrame) -> DataFrame:
    transitions_df = find_run_starts(
        observations, "job_id", EVENT_ORDER, "status", event_hour()
    ).filter(F.isnotnull("previous_value"))
    column_renames = {
        "previous_value": "previous_status",
        "status": "new_status",
        "event_time": "changed_at",
    }
    return transitions_df.withColumnsRenamed(column_renames).select(
        *_STATUS_CHANGE_FIELDS
    )


def _log_status_changes(step: Step, batch: DataFrame) -> None:
    staged = take(
        step,
        batch,
        {
            "late_jobs": F.count("late_since"),
            "first_late_day": F.min(utc_date("late_since")),
        },
    )
    incoming_df = staged.rows.filter(F.isnull("first_seen")).select(
        *_OBSERVATION_COLUMNS
    )
    step.append(
        OBSERVATIONS_TABLE,
        incoming_df.withColumn(DAY_COLUMN, utc_date("event_time")),
        layout=DAILY_LAYOUT,
    )
    step.report(late_jobs=staged.figures["late_jobs"])

    observations = staged.rows.filter(F.isnull("late_since")).select(
        *_OBSERVATION_COLUMNS
    )
    if staged.figures["late_jobs"]:
        late_jobs_df = staged.rows.filter(F.isnotnull("late_since"))
        replay_df, invalidated_df = _prepare_late_replay(
            step, late_jobs_df, staged.figures["first_late_day"]
        )
        _reconcile_status_log(
            step,
            stage(_changes(observations.unionByName(replay_df))).rows,
            invalidated_df,
        )
    else:
        write_future = step.append(
            STATUS_LOG_TABLE,
            _changes(observations).withColumn(DAY_COLUMN, utc_date("changed_at")),
            layout=DAILY_LAYOUT,
        )
        step.count_written(created=write_future.result().count)


def _prepare_late_replay(
    step: Step, late_jobs_df: DataFrame, first_late_day: date
) -> tuple[DataFrame, DataFrame]:
    """Return the observations to replay from `late_since` onward and the logged changes they invalidate.

    A job's status before `late_since` is the `previous_status` of its first invalidated change, or else its last status.
    """

    def read_replay_window(table_name: str, time_column: str) -> DataFrame:
        recent_df = step.store.read(table_name, F.col(DAY_COLUMN) >= first_late_day)
        joined_df = join_lookup_adaptive(
            recent_df,
            late_jobs_df.select("job_id", "late_since"),
            "job_id",
            "row_id",
            how="inner",
        )
        return joined_df.filter(F.col(time_column) >= F.col("late_since")).drop(
            "late_since"
        )

    invalidated_df = stage(
        read_replay_window(STATUS_LOG_TABLE, "changed_at").select(
            *_STATUS_CHANGE_FIELDS
        )
    ).rows
    first_invalidated_df = first_per_key(
        invalidated_df, ["job_id"], ["changed_at", *ARRIVAL_ORDER]
    ).select("job_id", "previous_status")
    baseline_df = (
        late_jobs_df.filter(F.col("first_seen") < F.col("late_since"))
        .join(first_invalidated_df, "job_id", "left")
        .withColumns(
            {
                "event_time": F.col("first_seen"),
                "status": F.ifnull("previous_status", "status"),
            }
        )
    )
    return (
        read_replay_window(OBSERVATIONS_TABLE, "event_time").unionByName(
            baseline_df.select(*_OBSERVATION_COLUMNS)
        ),
        invalidated_df,
    )


def _reconcile_status_log(
    step: Step, changes_df: DataFrame, invalidated_df: DataFrame
) -> None:
    """Apply only the diff to the log, since the replay reproduces most invalidated changes and they can stay in place."""
    deletes = stage(
        invalidated_df.subtract(changes_df),
        {"days": F.collect_set(utc_date("changed_at"))},
    )
    inserts = stage(changes_df.subtract(invalidated_df))
    stale_partitions = step.store.partitions(STATUS_LOG_TABLE, deletes.figures["days"])
    retained_df = (
        step.store.scan(STATUS_LOG_TABLE, stale_partitions)
        .join(deletes.rows, "row_id", "anti")
        .select(*_STATUS_CHANGE_FIELDS)
    )
    step.append(
        STATUS_LOG_TABLE,
        retained_df.union(inserts.rows).withColumn(DAY_COLUMN, utc_date("changed_at")),
        instead_of=stale_partitions,
    )
    step.count_written(created=inserts.count)
    step.report(withdrawn=deletes.count)
