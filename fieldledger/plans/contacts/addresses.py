"""Parse, format and compare job site and billing addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions import addresses
from fieldledger.functions.values import alias_columns, empty_if_null
from fieldledger.operators.place_names import find_longest_name_matches
from fieldledger.operators.staging import stage
from fieldledger.sources.documents import (
    get_latest_documents,
    select_from_latest_documents,
)
from fieldledger.sources.feed import get_latest_jobs
from fieldledger.sources.tables import read_table

_PLACE_KINDS = ("suburb", "city")


def site_address_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each job's full and short site address with its suburb and city, regardless of the source format."""
    return select_from_latest_documents(
        read_table(spark, input_dir, "job_details"),
        addresses.site_address_format("job").alias("form"),
        addresses.format_site_address("job").alias("full_address"),
        addresses.format_site_address("job", short=True).alias("short_address"),
        *alias_columns(addresses.extract_site_locality("job")),
    )


def split_free_text_addresses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split the feed's free-text site addresses into street, suburb and city.

    Addresses that contain commas are split on them. The rest are matched against the suburbs and
    cities in the search hits, using the longest match.
    """
    hits_df = read_table(spark, input_dir, "job_search_hits")
    places_df = hits_df.select(
        *(F.trim(f"address_{kind}").alias(kind) for kind in _PLACE_KINDS)
    )
    names_df = places_df.unpivot([], None, "kind", "name").filter(F.col("name") != "")
    jobs_df = stage(
        get_latest_jobs(read_table(spark, input_dir, "job_feed")).select(
            "job_id", "site_address"
        )
    ).rows

    text = F.col("site_address")
    matches_df = find_longest_name_matches(
        jobs_df.filter(~text.contains(",")), "job_id", "site_address", names_df
    )
    matched_places_df = (
        matches_df.groupBy("job_id")
        .pivot("kind", list(_PLACE_KINDS))
        .agg(F.first("name"))
    )

    parsed_locality = addresses.infer_locality(text)
    parts = {
        "street": F.when(
            text.contains(","), addresses.get_address_part(text, 0)
        ).otherwise(text)
    }
    parts |= {
        kind: F.coalesce(parsed_locality[kind], kind, F.lit("Unknown"))
        for kind in _PLACE_KINDS
    }
    return jobs_df.join(matched_places_df, "job_id", "left").select(
        "job_id",
        *(
            F.when(text != "", part).otherwise("N/A").alias(name)
            for name, part in parts.items()
        ),
    )


def billing_address_choice(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each job's billing address under the five rules that the syncs use, one column per rule."""
    return get_latest_documents(read_table(spark, input_dir, "job_details")).select(
        "job_id",
        addresses.full_billing_address("job.customer").alias("full_sync_address"),
        addresses.short_billing_address("job.customer").alias("master_address"),
        addresses.format_short_address("job.customer.postal_address").alias(
            "postal_only"
        ),
        addresses.format_short_address("job.customer.billing_contact").alias(
            "billing_only"
        ),
        addresses.format_full_address("job.billing_contact").alias(
            "job_billing_address"
        ),
    )


def site_vs_billing_address(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag jobs whose site suburb or city differs from the customer's billing address, e.g. for a landlord."""
    text = F.col("job.site_address_text")
    parsed_locality = addresses.infer_locality(text)
    fallback = F.when(text != "", "Unknown")
    site_columns, billing_columns = {}, {}
    for kind in _PLACE_KINDS:
        field = f"address_{kind}"
        from_text = F.ifnull(parsed_locality[kind], fallback)
        site_columns[f"site_{kind}"] = empty_if_null(
            F.nvl2("job.site_address", f"job.site_address.{field}", from_text)
        )
        billing_value = F.col(f"job.customer.physical_address.{field}")
        for contact in ("job.customer.postal_address", "job.customer.billing_contact"):
            billing_value = F.nvl2(contact, f"{contact}.{field}", billing_value)
        billing_columns[f"billing_{kind}"] = empty_if_null(billing_value)
    places_df = select_from_latest_documents(
        read_table(spark, input_dir, "job_details"),
        *alias_columns(site_columns | billing_columns),
    )
    return places_df.withColumn(
        "differs", F.array(*site_columns) != F.array(*billing_columns)
    )
