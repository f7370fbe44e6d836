"""Reports on the contents of the job feed and its reliability for change detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.statuses import job_status
from fieldledger.functions.times import parse_timestamp, micros_between, utc_date
from fieldledger.functions.values import null_if_empty
from fieldledger.operators.cells import find_cells_containing
from fieldledger.operators.ordering import add_global_row_number
from fieldledger.plans.jobs.polling import MIN_DATED_PERCENT
from fieldledger.sinks.run import Run
from fieldledger.sources.feed import get_latest_jobs
from fieldledger.sources.tables import read_table

# An HLL sketch with 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14
# Accuracy for percentile_approx: the rank error is at most the number of values divided by this.
_QUANTILE_ACCURACY = 2000


def job_types_by_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count jobs by status and job type. Jobs without a type are grouped under a null `job_type`."""
    jobs = get_latest_jobs(read_table(spark, input_dir, "job_feed"))
    group_keys = [
        job_status(default="Unknown").alias("status"),
        null_if_empty("job_type_name").alias("job_type"),
    ]
    return jobs.groupBy(*group_keys).agg(F.count("*").alias("job_count"))


def job_status_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count jobs per status, ranked by descending count, and list the job types in each status.

    A status's job types are collected into an array that must fit in one row. `job_types_by_status` has no such limit.
    """
    counts = (
        job_types_by_status(spark, input_dir)
        .groupBy("status")
        .agg(
            F.sum("job_count").alias("job_count"),
            F.sort_array(F.collect_list("job_type")).alias("job_types"),
        )
    )
    # Statuses are free text with unbounded cardinality, so avoid ranking them in a single task.
    ranked, _ = add_global_row_number(counts, [F.desc("job_count"), "status"], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def modification_date_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count jobs with a modification timestamp, and flag coverage too low for timestamp-based change detection."""
    jobs = get_latest_jobs(read_table(spark, input_dir, "job_feed")).withColumn(
        "modified", parse_timestamp("date_last_modified")
    )
    counts = jobs.agg(
        F.count("*").alias("job_count"),
        F.count(null_if_empty("date_last_modified")).alias("dated_count"),
        F.count("modified").alias("readable_count"),
        F.max("modified").alias("newest_modified"),
    )
    is_low_coverage = (
        F.col("dated_count") * 100 < F.col("job_count") * MIN_DATED_PERCENT
    )
    return counts.withColumns(
        {
            "dated_share": F.try_divide("dated_count", "job_count"),
            "too_few_dates": is_low_coverage,
        }
    )


def scan_date_mentions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    texts: Sequence[str] = ("2025-05-01", "2025-05-02", "2025-05-03"),
) -> DataFrame:
    """Find string values in the feed that contain any of the given dates, to identify columns that indicate a change."""
    with Run(spark, input_dir, output_dir).step("date-mentions") as step:
        cells = find_cells_containing(
            step.run.table("job_feed"), ["row_id", "internal_id"], texts
        )
        mentions = cells.select(
            "row_id", "column_name", "internal_id", "cell"
        ).distinct()
        metrics = {
            "columns": F.concat_ws(",", F.sort_array(F.collect_set("column_name")))
        }
        write_result = step.replace("date_mentions", mentions, metrics, "json").result()
        step.report(matches=write_result.count, **write_result.figures)
        return write_result.rows


def approx_daily_feed_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct jobs and customers polled per day, and distinct jobs per trailing 7 days, for sizing syncs.

    The feed is scanned once. The 7-day counts are computed by merging the daily HLL sketches.
    """
    daily = (
        read_table(spark, input_dir, "job_feed")
        .groupBy(utc_date("fetched_at").alias("polled"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("job_id", _SKETCH_BITS).alias("job_sketch"),
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", _SKETCH_BITS)).alias(
                "customers"
            ),
        )
    )
    daily_metrics = F.struct(
        "row_count", F.hll_sketch_estimate("job_sketch").alias("jobs"), "customers"
    )
    rolling_7d = (
        daily.withColumn("days_later", F.explode(F.lit(list(range(7)))))
        .groupBy(F.date_add("polled", "days_later").alias("day"))
        .agg(
            F.max(F.when(F.col("days_later") == 0, daily_metrics)).alias("own"),
            F.hll_sketch_estimate(F.hll_union_agg("job_sketch")).alias("jobs_7d"),
        )
    )
    return rolling_7d.filter(F.isnotnull("own")).select("day", "own.*", "jobs_7d")


def approx_sync_lag_quantiles(
    spark: SparkSession, input_dir: str, lookback_minutes: int = 30
) -> DataFrame:
    """Estimate daily quantiles of the lag from modification to first poll, and count changes the lookback would miss."""
    changes = (
        read_table(spark, input_dir, "job_feed")
        .filter(F.isnotnull("job_id"))
        .groupBy("job_id", parse_timestamp("date_last_modified").alias("modified"))
        .agg(F.min("fetched_at").alias("first_seen"))
        .filter(F.isnotnull("modified"))
    )
    lag_seconds = micros_between("modified", "first_seen") / 1e6
    percentiles = (50, 90, 99)
    daily = changes.groupBy(utc_date("modified").alias("day")).agg(
        F.count("*").alias("changes"),
        F.count_if(lag_seconds > lookback_minutes * 60).alias("late_changes"),
        F.percentile_approx(
            lag_seconds, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_columns = [
        F.get("quantiles", i).alias(f"p{p}_seconds") for i, p in enumerate(percentiles)
    ]
    return daily.select("day", "changes", "late_changes", *quantile_columns)
