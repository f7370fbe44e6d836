"""Build and reconcile one record per job from multiple sources."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.job_fields import core_columns, merge_with_summary
from fieldledger.functions.job_numbers import job_number
from fieldledger.functions.statuses import job_status
from fieldledger.functions.values import (
    parse_digits,
    first_non_empty,
    false_if_null,
    alias_columns,
    empty_if_null,
)
from fieldledger.operators.dedupe import ARRIVAL_ORDER
from fieldledger.operators.staging import build_count_metrics
from fieldledger.settings import DEFAULT_RUN_TIME
from fieldledger.sinks.run import Run
from fieldledger.sinks.targets import JOBS
from fieldledger.sources.documents import get_latest_documents, get_valid_documents
from fieldledger.sources.feed import get_latest_jobs, get_latest_jobs_by_number
from fieldledger.sources.tables import read_table


def job_record(
    spark: SparkSession, input_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return a flattened record for each job in the feed, with its document taking precedence over its latest summary."""
    summaries = get_latest_jobs(read_table(spark, input_dir, "job_feed"))
    joined = summaries.join(
        get_latest_documents(read_table(spark, input_dir, "job_details")),
        "job_id",
        "left",
    )
    jobs = joined.withColumns(
        core_columns(merge_with_summary("job"), run_time.astimezone(UTC).date())
    )
    return jobs.select(
        "job_id",
        false_if_null("has_document").alias("has_detail"),
        "job_number",
        "customer_name",
        "description",
        "job_type",
        "job_status",
        "created_date",
        "detailed_description",
    )


def merge_job_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per job, taking all fields from its highest-priority source: feed, then documents, then search."""
    sources = {
        "feed": (
            read_table(spark, input_dir, "job_feed"),
            "job_id",
            job_number(),
            job_status(),
        ),
        "detail": (
            get_valid_documents(read_table(spark, input_dir, "job_details")),
            "job_id",
            job_number("job"),
            job_status("job"),
        ),
        "search": (
            read_table(spark, input_dir, "job_search_hits"),
            parse_digits("job_id"),
            first_non_empty("public_internal_job_id", "internal_job_id"),
            empty_if_null("job_status_name"),
        ),
    }
    feed, detail, search = (
        df.select(
            *ARRIVAL_ORDER,
            *alias_columns(
                {"job_id": job_id, "job_number": number, "job_status": status}
            ),
            F.lit(source).alias("source"),
            F.lit(1 << (len(sources) - i)).alias("trust"),
        )
        for i, (source, (df, job_id, number, status)) in enumerate(sources.items())
    )
    # `trust` encodes priority as one bit per source, so a single aggregation picks the best row and counts the sources.
    best_record = F.max(
        F.struct("trust", *ARRIVAL_ORDER, "source", "job_number", "job_status")
    ).alias("best")
    grouped = (
        feed.union(detail).union(search).filter(F.isnotnull("job_id")).groupBy("job_id")
    )
    return grouped.agg(
        best_record, F.bit_count(F.bit_or("trust")).alias("source_count")
    ).select(
        "job_id",
        "best.source",
        "best.row_id",
        "best.job_number",
        "best.job_status",
        "source_count",
    )


def reconcile_jobs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the feed with the jobs table by job number to preview a sync. Target tables are not modified."""
    with Run(spark, input_dir, output_dir).step("reconcile-jobs") as step:
        source = get_latest_jobs_by_number(step.run.table("job_feed"))
        target = (
            step.run.table(JOBS.name)
            .filter(F.col("job_number") != "")
            .groupBy("job_number")
            .agg(
                F.min_by(
                    empty_if_null("job_status"),
                    F.struct(F.isnull("record_id"), "record_id"),
                ).alias("target_status"),
                F.min("record_id").alias("record_id"),
                F.count("*").alias("target_records"),
            )
        )
        diff_type = (
            F.when(F.isnull("target_status"), "new")
            .when(F.isnull("source_status"), "target_only")
            .when(F.col("source_status") != F.col("target_status"), "status_changed")
            .otherwise("same_status")
        )
        comparison = source.select(
            "job_number", job_status().alias("source_status")
        ).join(target, "job_number", "full")
        comparison = comparison.withColumns(
            {"target_records": F.zeroifnull("target_records"), "verdict": diff_type}
        )

        metrics = build_count_metrics(
            "verdict", "new", "target_only", "status_changed", "same_status"
        )
        metrics["stored_twice"] = F.count_if(F.col("target_records") > 1)
        write_result = step.replace("job_reconciliation", comparison, metrics).result()
        step.report(**write_result.figures)
        return write_result.rows
