"""Extract ids, counts and labels from status board snapshots."""

from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.json_search import (
    PENDING_INVOICE_LISTS,
    extract_labels_by_keys,
)
from fieldledger.operators.dedupe import get_latest_records
from fieldledger.operators.staging import WriteResult
from fieldledger.sinks.run import Run, Step
from fieldledger.sources.board import (
    ENDPOINT,
    parse_board_snapshots,
    extract_mentioned_job_ids,
    extract_waiting_ids,
)
from fieldledger.sources.responses import filter_by_endpoints, filter_valid_rows
from fieldledger.sources.tables import read_table


def export_board_job_ids(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the job ids found at any depth of the board as JSON, and return their counts and last-seen times."""
    with Run(spark, input_dir, output_dir).step("board-job-ids") as step:
        mentions = step.screen(
            extract_mentioned_job_ids(step.run.table("api_responses"))
        )
        write_result = step.replace(
            "board_job_ids", mentions.select("job_id").distinct(), file_format="json"
        ).result()
        step.report(job_ids=write_result.count, folder=write_result.path)
    return mentions.groupBy("job_id").agg(
        F.count("*").alias("mentions"),
        F.count_distinct("row_id").alias("documents"),
        F.max("fetched_at").alias("last_seen"),
    )


def board_section_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count jobs per stage and section across the latest valid board snapshot of each team."""
    latest_snapshots = get_latest_records(
        filter_valid_rows(
            parse_board_snapshots(read_table(spark, input_dir, "api_responses"))
        ),
        "team_id",
    )
    listings = latest_snapshots.select(F.inline("items")).select(
        "*", F.posexplode_outer("job_ids").alias("position", "job_id")
    )
    return listings.groupBy("stage", "section").agg(
        F.count("job_id").alias("id_count"),
        F.count_distinct("job_id").alias("distinct_jobs"),
        F.count_if(F.zeroifnull("position") == 0).alias("teams"),
    )


def save_waiting_lists(
    step: Step, listings: DataFrame
) -> dict[str, Future[WriteResult]]:
    """Write the distinct ids of each kind as JSON to `waiting_<kind>_ids`."""
    return {
        kind: step.replace(
            f"waiting_{kind}_ids",
            listings.filter(F.col("kind") == kind).select("id").distinct(),
            file_format="json",
        )
        for kind in PENDING_INVOICE_LISTS.values()
    }


def board_invoice_ids(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the board's pending works-order and invoice ids, and return when each was first and last seen."""
    with Run(spark, input_dir, output_dir).step("board-invoice-ids") as step:
        listings = step.screen(extract_waiting_ids(step.run.table("api_responses")))
        step.report(**save_waiting_lists(step, listings))
    aggregations = [
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    ]
    return listings.groupBy("kind", "id").agg(*aggregations)


def board_vocabulary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the status and job-type names used anywhere on the board, which status filters need to handle."""
    snapshots = filter_by_endpoints(
        read_table(spark, input_dir, "api_responses"), ENDPOINT
    )
    labels = snapshots.select(
        "row_id",
        extract_labels_by_keys("body", ["status_name", "job_type_name"]).alias(
            "labels"
        ),
    )
    return (
        labels.select("row_id", F.inline("labels"))
        .groupBy("field", "label")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("row_id").alias("documents"),
        )
    )
