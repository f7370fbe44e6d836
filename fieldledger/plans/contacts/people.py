"""Extract and compare the site, main and billing contacts of each job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions import contacts
from fieldledger.functions.values import Value, false_if_null
from fieldledger.sources.documents import (
    get_latest_documents,
    select_from_latest_documents,
)
from fieldledger.sources.tables import read_table


def contact_channels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per job and contact, with the emails and phones picked by each selection strategy."""

    def build_channel_struct(role: str, contact: Value) -> Column:
        emails = contacts.channel_values(contact, contacts.EMAIL_TYPES)
        record_phones = contacts.channel_values(
            contact, contacts.JOB_RULE.phone_kinds(role)
        )
        row = F.struct(
            F.lit(role).alias("role"),
            contacts.full_name(contact).alias("name"),
            contacts.first_or_empty(emails).alias("first_email"),
            contacts.last_or_empty(emails).alias("last_email"),
            contacts.join_values(
                contacts.channel_values(contact, contacts.ALL_PHONE_TYPES)
            ).alias("all_phones"),
            contacts.join_values(record_phones).alias("record_phones"),
            contacts.first_or_empty(record_phones).alias("first_phone"),
        )
        return F.when(F.isnotnull(contact), row)

    channel_structs = F.array(
        *(
            build_channel_struct(role, contact)
            for role, contact in contacts.get_job_contacts("job").items()
        )
    )
    jobs = get_latest_documents(read_table(spark, input_dir, "job_details"))
    return jobs.select("job_id", F.inline(F.array_compact(channel_structs)))


def contact_bundle(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten each job's contacts, preferring customer-level ones. Omit the main contact if it duplicates billing."""
    jobs = get_latest_documents(read_table(spark, input_dir, "job_details")).select(
        "job_id",
        F.col("job.site_address").alias("site"),
        F.ifnull("job.customer.main_contact", "job.main_contact").alias("main"),
        F.ifnull("job.customer.billing_contact", "job.billing_contact").alias(
            "billing"
        ),
    )
    is_main_suppressed = false_if_null(contacts.has_same_contact_id("main", "billing"))
    bundles = jobs.withColumns(
        {
            "main_suppressed": is_main_suppressed,
            "main": F.when(~is_main_suppressed, F.col("main")),
        }
    )
    flattened_columns = [
        value.alias(f"{role}_{field}")
        for role in ("site", "main", "billing")
        for field, value in contacts.flatten_contact(
            role, role, contacts.BUNDLE_RULE
        ).items()
    ]
    return bundles.select("job_id", *flattened_columns, "main_suppressed")


def contact_overlap_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag job contacts that are the same person, matching main and billing by id and the site contact by name."""
    site, main, billing = contacts.get_job_contacts("job").values()
    return select_from_latest_documents(
        read_table(spark, input_dir, "job_details"),
        contacts.has_same_contact_id(main, billing).alias("main_is_billing"),
        contacts.has_same_name(site, main).alias("site_is_main"),
        contacts.has_same_name(site, billing).alias("site_is_billing"),
    )
