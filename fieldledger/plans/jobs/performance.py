"""Business performance metrics: job counts, amounts claimed and paid, and time to bill."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.statuses import job_status
from fieldledger.functions.times import (
    SECONDS_PER_DAY,
    parse_timestamp,
    local_date,
    micros_between,
)
from fieldledger.functions.values import (
    MONEY_SUM_TYPE,
    as_list,
    first_non_empty,
    alias_columns,
)
from fieldledger.operators.dedupe import ARRIVAL_ORDER
from fieldledger.operators.ordering import compute_exact_medians
from fieldledger.operators.staging import stage
from fieldledger.sinks.run import Run
from fieldledger.sources.feed import event_time

# Maps each aggregation level of the report to its grouping columns.
GROUPING_SETS = {
    "month_type": ("month", "job_type"),
    "month": ("month",),
    "type": ("job_type",),
    "all": (),
}


def _build_job_facts(feed: DataFrame) -> DataFrame:
    """Return one row per job with its latest summary fields, latest non-null amounts and time to first billing."""

    def get_latest_amount(column_name: str) -> Column:
        return F.zeroifnull(
            F.max(
                F.when(F.isnotnull(column_name), F.struct(*ARRIVAL_ORDER, column_name))
            )[column_name]
        )

    summary = F.struct(
        *ARRIVAL_ORDER,
        "created_at",
        "job_type_name",
        "customer_id",
        job_status().alias("status"),
    )
    jobs = (
        feed.filter(F.isnotnull("job_id"))
        .groupBy("job_id")
        .agg(
            F.max(summary).alias("latest"),
            get_latest_amount("total_claimed").alias("claimed"),
            get_latest_amount("total_paid").alias("paid"),
            F.min(F.when(F.col("total_claimed") > 0, event_time())).alias("billed_at"),
        )
    )
    created_at = parse_timestamp("latest.created_at")
    return jobs.select(
        "latest.customer_id",
        "latest.status",
        "claimed",
        "paid",
        local_date(created_at).alias("created_on"),
        first_non_empty(
            F.lower(F.trim("latest.job_type_name")), default="unknown"
        ).alias("job_type"),
        micros_between(created_at, "billed_at").alias("micros_to_bill"),
    )


def job_performance_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    created_from: date | None = None,
    created_until: date | None = None,
    statuses: Sequence[str] = (),
    customer_ids: Sequence[int] = (),
) -> DataFrame:
    """Aggregate jobs by local creation month and job type, with subtotals, and write the report to `job_performance` as CSV.

    Jobs can be filtered by an inclusive range of local creation dates, by current status and
    by customer. The median is exact.
    """
    with Run(spark, input_dir, output_dir).step("job-performance") as step:
        jobs, created_on = _build_job_facts(step.run.table("job_feed")), F.col(
            "created_on"
        )
        filters = [
            (created_from, created_on >= F.lit(created_from)),
            (created_until, created_on <= F.lit(created_until)),
            (statuses, F.col("status").isin(as_list(statuses))),
            (customer_ids, F.col("customer_id").isin(as_list(customer_ids))),
        ]
        for condition in (
            condition for filter_value, condition in filters if filter_value
        ):
            jobs = jobs.filter(condition)

        dimensions = {
            "month": F.trunc(created_on, "month"),
            "job_type": F.col("job_type"),
        }
        group_keys = [
            F.struct(
                F.lit(level).alias("level"),
                *alias_columns(
                    {
                        name: F.when(F.lit(name in grouping_set), col)
                        for name, col in dimensions.items()
                    }
                ),
            )
            for level, grouping_set in GROUPING_SETS.items()
        ]
        exploded = stage(jobs).rows.withColumn("group", F.explode(F.array(*group_keys)))
        totals = exploded.groupBy("group").agg(
            F.count("*").alias("jobs"),
            F.count_if(F.col("claimed") > 0).alias("billed_jobs"),
            *(
                F.sum(amount).cast(MONEY_SUM_TYPE).alias(amount)
                for amount in ("claimed", "paid")
            ),
        )
        median_days = (F.col("median") / (SECONDS_PER_DAY * 1e6)).alias(
            "median_days_to_bill"
        )
        aggregates = totals.join(
            compute_exact_medians(exploded, "group", "micros_to_bill"), "group", "left"
        )
        report = stage(
            aggregates.select("group.*", *totals.columns[1:], median_days)
        ).rows
        write_result = step.replace(
            "job_performance", report.orderBy("level", *dimensions), file_format="csv"
        ).result()
        step.report(lines=write_result.count, folder=write_result.path)
    return report
