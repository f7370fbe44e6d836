"""Parse the paginated list of active jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.addresses import format_full_address
from fieldledger.functions.json_values import (
    as_json_integer,
    get_json_string,
    get_json_value,
)
from fieldledger.sources.responses import (
    item_list_error,
    explode_objects,
    parse_json_responses,
    mark_invalid_responses,
)
from fieldledger.sources.schemas import (
    ADDRESS_FIELDS,
    JOB_SUMMARY_FIELDS,
    struct_array_ddl,
    struct_ddl,
)


def parse_job_pages(responses_df: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Return one row per page, with `total_pages` and its jobs as `items` (their `id` and the given fields)."""
    pages_df = parse_json_responses(responses_df, "active_jobs").withColumns(
        {
            "items": get_json_value(
                "document", "$.value", struct_array_ddl({"id": "variant", **fields})
            ),
            "total_pages": F.zeroifnull(
                get_json_value("document", "$.paging.total_pages", "bigint")
            ),
        }
    )
    return mark_invalid_responses(pages_df, item_list_error())


def extract_listed_jobs(responses_df: DataFrame) -> DataFrame:
    """Return one row per job on each page, in the job feed schema, with its `position` on the page.

    `site_address` is always a string. An address sent as an object is also kept as the `site` struct.
    """
    jobs_df = explode_objects(
        parse_job_pages(responses_df, JOB_SUMMARY_FIELDS | {"site_address": "variant"})
    ).select(
        "row_id",
        "fetched_at",
        "position",
        as_json_integer("item.id").alias("job_id"),
        *(f"item.{name}" for name in JOB_SUMMARY_FIELDS),
        get_json_value("item.site_address", "$", struct_ddl(ADDRESS_FIELDS)).alias(
            "site"
        ),
        "problem",
        "bad_body",
    )
    return jobs_df.withColumn(
        "site_address",
        F.nvl2(
            "site", format_full_address("site"), get_json_string("site_address", "$")
        ),
    )
