"""Follow-up exports for unanswered quotes, and quote conversion metrics."""

from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.statuses import (
    job_status,
    is_quote_accepted,
    normalize_status,
)
from fieldledger.functions.times import parse_timestamp, local_date
from fieldledger.functions.values import MONEY_SUM_TYPE, as_string, first_non_empty
from fieldledger.operators.lookup import prefilter_by_ids
from fieldledger.operators.staging import stage
from fieldledger.settings import DEFAULT_RUN_TIME, SOURCE_TIMEZONE
from fieldledger.sinks.run import Run
from fieldledger.sources.feed import get_latest_jobs
from fieldledger.sources.quotes import join_cards_with_quotes
from fieldledger.sources.tables import read_table


def export_quote_followups(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    days_ago: int = 7,
    link_base: str = "https://example.org/jobs/view/",
) -> DataFrame:
    """Export the daily follow-up list: unanswered quotes sent `days_ago` days before the run, in the source timezone.

    If `days_ago` is 0, quotes sent on any day are included. Each run time gets its own JSON export.
    """
    with Run(spark, input_dir, output_dir, run_time).step("quote-followups") as step:
        run, cards = step.run, step.run.table("job_cards")

        def get_unanswered_jobs(feed: DataFrame) -> DataFrame:
            return get_latest_jobs(feed).filter(F.lower(job_status()) == "quote sent")

        quoted_job_ids = cards.filter(F.isnotnull("quote_id")).select("job_id")
        jobs_without_quote = (
            get_unanswered_jobs(run.table("job_feed"))
            .select("job_id", "internal_id")
            .join(quoted_job_ids, "job_id", "anti")
        )
        step.report(
            jobs_without_quote=step.replace("jobs_without_quote", jobs_without_quote)
        )

        sent_quotes = cards.select(
            "job_id",
            "quote_id",
            "customer",
            parse_timestamp("quote_published_at").alias("quote_sent_at"),
        )
        sent_quotes = sent_quotes.filter(F.isnotnull("quote_sent_at"))
        if days_ago:
            sent_date = run.time.astimezone(
                ZoneInfo(SOURCE_TIMEZONE)
            ).date() - timedelta(days=days_ago)
            sent_quotes = sent_quotes.filter(
                local_date("quote_sent_at") == F.lit(sent_date)
            )
        services = F.col("line_items.name").alias("services")
        quotes = stage(
            join_cards_with_quotes(
                sent_quotes, run.table("quote_totals"), "total", services
            )
        )
        # Prefilter the feed so that long descriptions are shuffled only for the selected jobs.
        feed = prefilter_by_ids(
            run.table("job_feed"), quotes.rows, "job_id", quotes.count
        )
        followups = (
            get_unanswered_jobs(feed)
            .join(quotes.rows, "job_id")
            .select(
                "job_id",
                F.col("internal_id").alias("job_number"),
                F.col("customer_full_name").alias("customer_name"),
                "site_address",
                "description",
                "quote_sent_at",
                first_non_empty("customer.email", default="No email").alias(
                    "contact_email"
                ),
                first_non_empty(
                    "customer.mobile", "customer.phone", default="No phone"
                ).alias("contact_phone"),
                F.lit("Pending").alias("follow_up_status"),
                F.concat(F.lit(link_base), as_string("job_id")).alias("job_link"),
                F.col("total").alias("quote_total"),
                F.ifnull("services", F.array()).alias("services"),
            )
        )
        write_result = step.replace(
            f"quote_followups/{run.time:%Y-%m-%dT%H-%M-%SZ}",
            followups,
            file_format="json",
        ).result()
        step.report(follow_ups=write_result.count, folder=write_result.path)
        return write_result.rows


def get_quote_decisions(feed: DataFrame) -> DataFrame:
    """Return whether each job's quote was `accepted`, based on its latest status; null if undecided."""
    return get_latest_jobs(feed).select(
        "job_id", is_quote_accepted(normalize_status()).alias("accepted")
    )


def quote_conversion_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate quote counts by outcome, quote values and acceptance rate by the local month the quote was sent."""
    month = F.trunc(local_date(parse_timestamp("quote_published_at")), "month").alias(
        "month"
    )
    sent_quotes = (
        read_table(spark, input_dir, "job_cards")
        .select("job_id", "quote_id", month)
        .dropna()
    )
    quotes = join_cards_with_quotes(
        sent_quotes, read_table(spark, input_dir, "quote_totals"), "total", how="left"
    )
    accepted = F.col("accepted")
    monthly = (
        quotes.join(
            get_quote_decisions(read_table(spark, input_dir, "job_feed")),
            "job_id",
            "left",
        )
        .groupBy("month")
        .agg(
            F.count("*").alias("quotes"),
            F.count_if(accepted).alias("accepted"),
            F.count_if(~accepted).alias("rejected"),
            F.count_if(accepted.isNull()).alias("undecided"),
            F.zeroifnull(F.sum("total")).cast(MONEY_SUM_TYPE).alias("quoted_value"),
            F.zeroifnull(F.sum(F.when(accepted, F.col("total"))))
            .cast(MONEY_SUM_TYPE)
            .alias("accepted_value"),
        )
    )
    return monthly.withColumn(
        "acceptance_rate", F.try_divide(accepted, accepted + F.col("rejected"))
    )
