"""Job status history and time-in-status reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.statuses import normalize_status
from fieldledger.functions.times import SECONDS_PER_DAY, micros_between
from fieldledger.operators.dedupe import ARRIVAL_ORDER
from fieldledger.operators.ordering import find_run_starts
from fieldledger.sinks.run import Run
from fieldledger.sources.feed import EVENT_ORDER, event_hour, event_time
from fieldledger.sources.tables import read_table


def build_status_intervals(feed: DataFrame) -> DataFrame:
    """Return one row per interval that a job spent in a status. Late and duplicate polls are ordered by event time."""
    events = feed.select(
        "job_id",
        event_time().alias("event_time"),
        *ARRIVAL_ORDER,
        normalize_status().alias("status")
    )
    valid_events = events.filter(F.isnotnull("job_id") & (F.col("status") != ""))
    return find_run_starts(
        valid_events, "job_id", EVENT_ORDER, "status", event_hour()
    ).select(
        "job_id",
        "seq",
        "status",
        F.col("previous_value").alias("previous_status"),
        F.col("event_time").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
    )


def job_status_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each job's status history as SCD Type 2 validity intervals. The current status has a null `valid_to`."""
    with Run(spark, input_dir, output_dir).step("status-history") as step:
        return (
            step.replace(
                "job_status_history", build_status_intervals(step.run.table("job_feed"))
            )
            .result()
            .rows
        )


def status_bottlenecks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the mean and maximum time spent in each status, and the number of jobs currently in it."""
    duration_micros = micros_between("valid_from", "valid_to").cast("decimal(20,0)")
    micros_per_day = SECONDS_PER_DAY * 1e6
    is_open = F.isnull("valid_to")
    return (
        build_status_intervals(read_table(spark, input_dir, "job_feed"))
        .groupBy("status")
        .agg(
            F.count("valid_to").alias("closed_spells"),
            (F.avg(duration_micros) / micros_per_day).alias("mean_days"),
            (F.max(duration_micros) / micros_per_day).alias("max_days"),
            F.count_if(is_open).alias("waiting_jobs"),
            F.min(F.when(is_open, F.col("valid_from"))).alias("waiting_since"),
        )
    )
