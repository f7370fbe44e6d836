"""Helpers for parsing raw API responses.

Readers built on these helpers parse each body once and never silently drop an invalid one. It is kept
as a row with the error in `problem` and the raw text in `bad_body`, so that it can be quarantined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.json_text import MAX_VARIANT_DIGITS, parse_json_fallback
from fieldledger.functions.json_values import parse_strict_json
from fieldledger.operators.dedupe import ARRIVAL_ORDER

# Sort key for list items: arrival order, then position within the response.
LISTING_ORDER = (*ARRIVAL_ORDER, "position")


def filter_by_endpoints(responses: DataFrame, *endpoints: str) -> DataFrame:
    return responses.filter(F.col("endpoint").isin(*endpoints))


def parse_json_responses(
    responses: DataFrame, *endpoints: str, long_integers: bool = False
) -> DataFrame:
    """Filter responses to the given endpoints and parse `body` into the VARIANT `document` (null for invalid JSON).

    Only bodies that Spark's parser rejects fall back to the Python parser. With `long_integers`,
    bodies containing an integer that Spark may have rounded also use the fallback.
    """
    parsed_df = filter_by_endpoints(responses, *endpoints).withColumn(
        "document", parse_strict_json("body")
    )
    needs_fallback = F.isnull("document")
    if long_integers:
        needs_fallback |= F.col("body").rlike(f"[0-9]{{{MAX_VARIANT_DIGITS + 1}}}")
    reparsed_df = parsed_df.withColumn(
        "_reread", parse_json_fallback(F.when(needs_fallback, F.col("body")))
    )
    return reparsed_df.withColumn("document", F.coalesce("_reread", "document")).drop(
        "_reread"
    )


def mark_invalid_responses(responses: DataFrame, error: Column) -> DataFrame:
    """Flag invalid responses in `problem`, copy their bodies to `bad_body`, and drop `body` and `document`."""
    flagged_df = responses.withColumn("problem", error)
    return flagged_df.withColumn(
        "bad_body", F.when(F.isnotnull("problem"), F.col("body"))
    ).drop("body", "document")


def item_list_error() -> Column:
    """Return the error code for a page expected to have a list in `items`, or null if the page is valid."""
    return F.when(F.isnull("document"), "invalid_json").when(
        F.isnull("items"), "no_list"
    )


def explode_items(responses: DataFrame) -> DataFrame:
    """Explode the `items` array into rows with `position` and `item`. An invalid response is kept as a single row."""
    exploded_df = responses.select(
        "*", F.posexplode_outer("items").alias("position", "item")
    ).drop("items")
    return exploded_df.filter(F.isnotnull("position") | F.isnotnull("problem"))


def explode_objects(pages: DataFrame) -> DataFrame:
    """Apply `explode_items` and flag elements that are not JSON objects."""
    return explode_items(pages).withColumn(
        "problem", F.ifnull("problem", F.when(F.isnull("item"), "not_an_object"))
    )


def filter_valid_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.isnull("problem")).drop("problem", "bad_body")
