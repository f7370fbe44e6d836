"""Aggregate jobs by customer and link duplicate customers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.contacts import normalize_channel
from fieldledger.functions.job_fields import customer_name
from fieldledger.functions.times import parse_timestamp
from fieldledger.functions.values import null_if_empty, first_non_empty
from fieldledger.operators.components import connected_components
from fieldledger.operators.dedupe import ARRIVAL_ORDER, drop_duplicates_by_key
from fieldledger.operators.lookup import join_lookup
from fieldledger.operators.staging import stage
from fieldledger.sinks.run import Run
from fieldledger.sources.documents import get_valid_documents
from fieldledger.sources.feed import get_latest_jobs
from fieldledger.sources.tables import read_table

DIRECTORY_TABLE = "customer_directory"

_CUSTOMER_CONTACT_PATHS = (
    "main_contact",
    "billing_contact",
    "customer.main_contact",
    "customer.billing_contact",
)


def _last_non_null(column_name: str, *order_by: str) -> Column:
    """Aggregate a column to its last non-null value, ordered by `order_by`."""
    return F.max_by(
        column_name, F.when(F.isnotnull(column_name), F.struct(*order_by))
    ).alias(column_name)


def customer_directory(run: Run) -> DataFrame:
    """Return one row per customer in the job feed, with current name, contact details and job history."""
    jobs = get_latest_jobs(run.table("job_feed")).select(
        "job_id",
        "customer_id",
        *ARRIVAL_ORDER,
        null_if_empty(customer_name()).alias("customer_name"),
        null_if_empty(F.lower(F.trim("site_address"))).alias("site"),
        parse_timestamp("created_at").alias("created"),
    )
    cards = drop_duplicates_by_key(run.table("job_cards"), "job_id").select(
        "job_id",
        null_if_empty("customer.email").alias("email"),
        first_non_empty("customer.mobile", "customer.phone", default=None).alias(
            "phone"
        ),
    )
    jobs_by_customer = (
        jobs.filter(F.isnotnull("customer_id"))
        .join(cards, "job_id", "left")
        .groupBy("customer_id")
    )
    return jobs_by_customer.agg(
        _last_non_null("customer_name", *ARRIVAL_ORDER),
        F.count("*").alias("job_count"),
        F.count_distinct("site").alias("site_count"),
        F.min("created").alias("first_job_at"),
        F.max("created").alias("last_job_at"),
        _last_non_null("email", "job_id"),
        _last_non_null("phone", "job_id"),
    )


def export_customer_directory(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one CSV row per customer, with current name, contact details and job history, for a CRM import."""
    with Run(spark, input_dir, output_dir).step("customer-directory") as step:
        write_result = step.replace(
            DIRECTORY_TABLE, customer_directory(step.run), file_format="csv"
        ).result()
        step.report(customers=write_result.count, folder=write_result.path)
        return write_result.rows


def link_customers_by_contact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group duplicate customers that are connected, directly or transitively, by shared emails and phones.

    Each customer is linked only to the minimum customer id on each of its channels rather than pairwise,
    so a widely shared placeholder email adds just one edge per customer.
    """
    contact_items = F.concat(
        *(
            F.ifnull(f"job.{path}.contact_items", F.array())
            for path in _CUSTOMER_CONTACT_PATHS
        )
    )
    channels = F.array_distinct(
        F.array_compact(F.transform(contact_items, normalize_channel))
    )
    jobs = get_valid_documents(read_table(spark, input_dir, "job_details")).filter(
        F.isnotnull("job.customer_id")
    )
    customer_channels = stage(
        jobs.select(
            "job.customer_id", F.explode_outer(channels).alias("channel")
        ).distinct()
    ).rows

    min_id_by_channel = customer_channels.groupBy("channel").agg(
        F.min("customer_id").alias("smallest")
    )
    edges = join_lookup(
        customer_channels, min_id_by_channel, "channel", spread_by="customer_id"
    )
    customers = connected_components(
        edges.select("customer_id", F.ifnull("smallest", "customer_id").alias("other"))
    )
    customers = customers.toDF("customer_id", "master_customer_id")

    group_sizes = customers.groupBy("master_customer_id").agg(
        F.count("*").alias("group_size")
    )
    with_group_size = join_lookup(
        customers, group_sizes, "master_customer_id", spread_by="customer_id"
    )
    return with_group_size.select("customer_id", "master_customer_id", "group_size")
