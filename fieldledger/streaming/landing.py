"""Ingestion of raw responses into the source tables, as a full load or incrementally as a collector writes files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldledger.functions.values import MONEY_TYPE, alias_columns
from fieldledger.operators.dedupe import get_latest_records
from fieldledger.operators.ordering import add_global_row_number
from fieldledger.operators.staging import stage
from fieldledger.sinks.run import Run, Step
from fieldledger.sources.job_lists import extract_listed_jobs
from fieldledger.sources.raw import (
    TABLE_BY_ENDPOINT,
    to_table_rows,
    parse_typed_responses,
)
from fieldledger.sources.responses import filter_valid_rows
from fieldledger.sources.schemas import SOURCE_SCHEMAS, TARGET_SCHEMAS, to_ddl
from fieldledger.sources.tables import create_literal_df, table_path
from fieldledger.streaming.batches import UNLIMITED_FILE_AGE_OPTIONS

# Schema of one line in a raw file. `body` holds the API response as text.
ENVELOPE_FIELDS = SOURCE_SCHEMAS["api_responses"] | SOURCE_SCHEMAS["record_responses"]
# Size of the row ID range that streaming ingestion reserves for the items of each response. No document that Spark
# can parse is large enough to exceed it.
MAX_ITEMS_PER_RESPONSE = 2**26

# The tables for these endpoints hold one row per ID, so a later response supersedes an earlier one.
_SINGLE_RECORD_ENDPOINTS = ("job_card", "quote_totals", "works_order")


def land_responses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all of `record_responses` into six typed tables under `landed/` and return each response's outcome.

    The result has one row per response or search hit, with a few summary values for validation. Unreadable,
    keyless and failed responses are written in full to `landed/quarantine`. All tables are overwritten
    together, so reruns are idempotent.
    """
    with Run(spark, input_dir, output_dir).step("land-responses") as step:
        futures = [
            step.in_background(_ingest_endpoint, step, endpoint)
            for endpoint in TABLE_BY_ENDPOINT
        ]
        responses = reduce(DataFrame.union, [future.result() for future in futures])

        invalid_df = responses.filter(
            F.col("outcome").isin("unreadable", "keyless", "failed")
        )
        step.replace(
            "landed/quarantine",
            invalid_df.select(
                *SOURCE_SCHEMAS["record_responses"], F.col("outcome").alias("reason")
            ),
        )
        counts = responses.groupBy("table_name", "outcome").count().collect()
        step.report(counts=[row.asDict() for row in sorted(counts)])
    return responses.select(
        "row_id", "position", "table_name", "outcome", "label", "total", "item_count"
    )


def _ingest_endpoint(step: Step, endpoint: str) -> DataFrame:
    """Write one endpoint's table and return its responses with their outcomes."""
    parsed_df = stage(
        parse_typed_responses(step.run.table("record_responses"), endpoint)
    ).rows
    is_landed = F.col("outcome") == "landed"
    if endpoint in _SINGLE_RECORD_ENDPOINTS:
        latest_df = get_latest_records(parsed_df.filter(is_landed), "asked_id").select(
            "row_id", F.lit(True).alias("is_newest")
        )
        outcome = F.when(is_landed & F.isnull("is_newest"), "superseded").otherwise(
            F.col("outcome")
        )
        parsed_df = parsed_df.join(latest_df, "row_id", "left").withColumn(
            "outcome", outcome
        )

    landed_df = parsed_df.filter(is_landed)
    if endpoint == "job_search":
        landed_df = add_global_row_number(landed_df, ["row_id", "position"], "number")[
            0
        ].withColumn("row_id", F.col("number"))
    step.replace(
        f"landed/{TABLE_BY_ENDPOINT[endpoint]}", to_table_rows(landed_df, endpoint)
    )

    record = F.when(is_landed, F.col("record"))
    null_col = F.lit(None)
    job = record.job_card.job
    label, total, item_count = {
        "job_document": (
            F.ifnull(job.site_address.address_city, job.site_address_text),
            record.total_claimed,
            F.array_size(record.invoices),
        ),
        "job_card": (record.quote.published_at, null_col, null_col),
        "quote_totals": (
            F.get(record.line_items, 0)["name"],
            record.total,
            F.array_size(record.line_items),
        ),
        "works_order": (
            record.customer["name"],
            record.total,
            F.array_size(record.invoices),
        ),
        "invoice": (record.doc_number, record.total, F.array_size(record.line_items)),
        "job_search": (record.job_id, null_col, null_col),
    }[endpoint]
    summary_columns = {
        "table_name": F.lit(TABLE_BY_ENDPOINT[endpoint]),
        "label": label,
        "total": total.cast(MONEY_TYPE),
        "item_count": item_count.cast("int"),
    }
    return parsed_df.select(
        *SOURCE_SCHEMAS["record_responses"],
        "position",
        "outcome",
        *alias_columns(summary_columns),
    )


def collect_responses(spark: SparkSession, input_dir: str, raw_dir: str) -> DataFrame:
    """Append new JSON Lines files from `raw_dir` to the tables in `input_dir`, ingesting each line exactly once.

    Every response is written unchanged to `api_responses`, so unparseable ones remain available for
    inspection. The typed tables are populated from there and are append-only. A malformed envelope fails
    the job instead of being dropped. Target tables missing from `input_dir` are created empty. Returns the
    response count per endpoint.
    """

    def start_append_query(table_name: str, df: DataFrame) -> StreamingQuery:
        writer = df.writeStream.option(
            "checkpointLocation", f"{input_dir}/_landing/{table_name}"
        )
        return writer.trigger(availableNow=True).start(
            table_path(input_dir, table_name), "parquet"
        )

    def read_stream(path: str, file_format: str) -> DataFrame:
        return spark.readStream.load(
            str(path),
            file_format,
            to_ddl(ENVELOPE_FIELDS),
            mode="FAILFAST",
            **UNLIMITED_FILE_AGE_OPTIONS,
        )

    start_append_query("api_responses", read_stream(raw_dir, "json")).awaitTermination()
    responses_path = table_path(input_dir, "api_responses")
    item_id = F.col("row_id") * MAX_ITEMS_PER_RESPONSE + F.col("position")

    jobs_df = filter_valid_rows(
        extract_listed_jobs(read_stream(responses_path, "parquet"))
    ).withColumn("row_id", item_id)
    queries = [
        start_append_query("job_feed", jobs_df.select(*SOURCE_SCHEMAS["job_feed"]))
    ]
    for endpoint, table_name in TABLE_BY_ENDPOINT.items():
        landed_df = parse_typed_responses(
            read_stream(responses_path, "parquet"), endpoint
        ).filter(F.col("outcome") == "landed")
        keyed_df = (
            landed_df.withColumn("row_id", item_id)
            if endpoint == "job_search"
            else landed_df
        )
        queries.append(
            start_append_query(table_name, to_table_rows(keyed_df, endpoint))
        )
    for target, fields in TARGET_SCHEMAS.items():
        create_literal_df(spark, fields, []).write.mode("ignore").parquet(
            table_path(input_dir, target)
        )
    for query in queries:
        query.awaitTermination()
    return (
        spark.read.schema(to_ddl(ENVELOPE_FIELDS))
        .parquet(responses_path)
        .groupBy("endpoint")
        .count()
    )
