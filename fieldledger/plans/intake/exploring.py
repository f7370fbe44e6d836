"""Schema discovery and profiling for API responses with an unknown structure."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldledger.functions.json_search import (
    extract_invoice_references,
    extract_typed_paths,
)
from fieldledger.functions.json_text import load_strict_json
from fieldledger.functions.values import MONEY_TYPE
from fieldledger.operators.isolation import RowFunction, map_rows_capturing_errors
from fieldledger.operators.staging import stage
from fieldledger.sinks.run import Run
from fieldledger.sources.responses import filter_by_endpoints
from fieldledger.sources.tables import read_table


def harvest_invoice_refs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract every object that references an invoice from the financial reports, as a last-resort invoice source."""
    reports = filter_by_endpoints(
        read_table(spark, input_dir, "api_responses"), "financial_data"
    )
    references = reports.select(
        "row_id", extract_invoice_references("body").alias("mentions")
    )
    return references.select("row_id", F.inline("mentions")).withColumn(
        "amount", F.col("amount").try_cast(MONEY_TYPE)
    )


def json_structure_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the JSON paths and types of each endpoint, with first-seen and last-seen timestamps.

    `mixed` flags paths with more than one non-null type. Bodies that are not a JSON object are
    counted per endpoint in `unreadable_bodies`.
    """
    with Run(spark, input_dir, output_dir).step("json-structure") as step:
        typed_paths = step.run.table("api_responses").select(
            "endpoint", "fetched_at", extract_typed_paths("body").alias("paths")
        )
        path_stats = stage(
            typed_paths.select(
                "endpoint",
                "fetched_at",
                F.isnull("paths").alias("unreadable"),
                F.inline_outer("paths"),
            )
            .groupBy("endpoint", "path", "json_type", "unreadable")
            .agg(
                F.count("*").alias("documents"),
                F.min("fetched_at").alias("first_seen"),
                F.max("fetched_at").alias("last_seen"),
            )
        ).rows
        step.replace(
            "unreadable_bodies",
            path_stats.filter(F.col("unreadable")).select("endpoint", "documents"),
        )

    type_count = F.count_if(F.col("json_type") != "null").over(
        Window.partitionBy("endpoint", "path")
    )
    return (
        path_stats.filter(F.isnotnull("path"))
        .drop("unreadable")
        .withColumn("mixed", type_count > 1)
    )


def top_level_keys(response: dict) -> str:
    """Return the sorted, comma-separated top-level keys of a response body, which must be a JSON object."""
    document = load_strict_json(response["body"])
    if not isinstance(document, dict):
        raise ValueError("the body is not a JSON object")
    return ",".join(sorted(document))


def isolated_row_transform(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    function: RowFunction = top_level_keys,
    result_type: str = "string",
) -> DataFrame:
    """Apply a function to every raw API response. Failed rows get a null result and are written to `failed_rows`."""
    with Run(spark, input_dir, output_dir).step("row-transform") as step:
        responses = step.run.table("api_responses")
        row_results = map_rows_capturing_errors(
            responses, "row_id", function, result_type
        )
        write_result = step.replace(
            "row_results", row_results, {"failed": F.count_if("failed")}
        ).result()
        errors = write_result.rows.filter(F.col("failed")).select("row_id", "error")
        step.replace("failed_rows", responses.join(errors, "row_id"))
        step.report(
            done=write_result.count - write_result.figures["failed"],
            **write_result.figures
        )
        return write_result.rows
