"""Job document validation and snapshot export, fallback and restore."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.addresses import (
    site_address_format,
    format_site_address,
    extract_site_locality,
)
from fieldledger.functions.job_numbers import job_number
from fieldledger.functions.json_values import (
    as_json_integer,
    is_object,
    is_string,
    get_json_value,
)
from fieldledger.functions.statuses import job_status
from fieldledger.functions.values import (
    as_string,
    first_non_empty,
    alias_columns,
    empty_if_null,
    sum_amounts,
)
from fieldledger.operators.dedupe import (
    ARRIVAL_ORDER,
    descending,
    first_per_key,
    get_latest_records,
)
from fieldledger.operators.staging import build_count_metrics
from fieldledger.sinks.run import Run
from fieldledger.sources.documents import (
    JOB,
    get_latest_documents,
    get_valid_documents,
    job_invoices,
    response_error,
)
from fieldledger.sources.raw import parse_job
from fieldledger.sources.responses import parse_json_responses, mark_invalid_responses
from fieldledger.sources.schemas import struct_ddl
from fieldledger.sources.tables import validate_schema, read_table

SAMPLE_SIZE = 5

_VALIDATION_OUTCOMES = (
    "valid",
    "superseded",
    "failed",
    "no_payload",
    "no_job",
    "no_number",
)
_SNAPSHOT_SCHEMA = struct_ddl(
    dict.fromkeys(("id", "site_address"), "variant")
    | dict.fromkeys(
        ("internal_id", "internal_job_id", "job_status", "status_name"), "string"
    )
)


def validate_job_details(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the validation outcome of every job detail response.

    Each job's latest valid response is written to `valid_job_details`. Invalid responses are quarantined.
    """
    validate_schema(spark, input_dir, "job_details")
    with Run(spark, input_dir, output_dir).step("validate-details") as step:
        details = step.run.table("job_details")
        is_missing_number = (empty_if_null(f"{JOB}.internal_id") == "") & (
            F.zeroifnull(f"{JOB}.internal_job_id") == 0
        )
        error_reason = F.ifnull(
            response_error(), F.when(is_missing_number, "no_number")
        )
        step.quarantine(
            details.filter(error_reason.isNotNull()), "job_details", error_reason
        )
        valid_details = (
            step.replace(
                "valid_job_details",
                get_latest_records(details.filter(error_reason.isNull()), "job_id"),
            )
            .result()
            .rows
        )

        with_errors = details.select("row_id", "job_id", error_reason.alias("problem"))
        with_valid_marker = with_errors.join(
            valid_details.select("row_id", F.lit("valid").alias("verdict")),
            "row_id",
            "left",
        )
        outcome = F.coalesce("problem", "verdict", F.lit("superseded")).alias("verdict")
        outcomes = with_valid_marker.select("row_id", "job_id", outcome)
        write_result = step.replace(
            "job_detail_verdicts",
            outcomes,
            build_count_metrics("verdict", *_VALIDATION_OUTCOMES),
        ).result()
        step.report(**write_result.figures)
        return write_result.rows


def export_job_snapshots(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each job's latest document as self-contained JSON and summarise the snapshots as read back.

    The site contact and invoices that the source sends outside the job struct are nested into it.
    """
    with Run(spark, input_dir, output_dir).step("job-snapshots") as step:
        fallback_address = F.when(
            empty_if_null("job.site_address_text") == "", F.col("payload.site_contact")
        )
        job_with_address = F.col("job").withField(
            "site_address", F.ifnull("job.site_address", fallback_address)
        )
        snapshots = get_latest_documents(step.run.table("job_details")).select(
            "job_id",
            job_with_address.withField("invoices", job_invoices()).alias("job"),
        )
        write_result = step.replace(
            "job_snapshots", snapshots, file_format="json"
        ).result()
        step.replace(
            "job_snapshots_sample",
            write_result.rows.limit(SAMPLE_SIZE),
            file_format="json",
        )
        step.report(snapshots=write_result.count, folder=write_result.path)
        return write_result.rows.select(
            "job_id",
            "job.internal_id",
            "job.long_description",
            F.col("job.site_address.id").alias("site_contact_id"),
            F.array_size("job.invoices").alias("invoice_count"),
            sum_amounts("job.invoices.total").alias("invoice_total"),
        )


def detail_snapshot_fallback(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each job from its latest valid document, falling back to a saved snapshot (wrapped or bare)."""
    document_address_format = F.when(F.isnotnull("job.site_address"), "object").when(
        F.isnotnull("job.site_address_text"), "text"
    )
    documents = get_valid_documents(read_table(spark, input_dir, "job_details"))
    documents = documents.withColumns(
        {"source": F.lit("fresh"), "address_form": document_address_format}
    )

    snapshot_address_format = F.when(is_object("job.site_address"), "object").when(
        is_string("job.site_address"), "text"
    )
    snapshots = (
        parse_json_responses(
            read_table(spark, input_dir, "api_responses"), "job_snapshot"
        )
        .withColumn(
            "wrapped",
            get_json_value("document", "$.value.jobCard.job", _SNAPSHOT_SCHEMA),
        )
        .withColumn(
            "job",
            F.ifnull("wrapped", get_json_value("document", "$", _SNAPSHOT_SCHEMA)),
        )
        .withColumn("source", F.when(F.isnull("wrapped"), "bare").otherwise("wrapped"))
        .withColumns(
            {
                "job_id": as_json_integer("job.id"),
                "address_form": snapshot_address_format,
            }
        )
        .filter(F.isnotnull("job_id"))
    )
    common_columns = [
        "job_id",
        "source",
        first_non_empty(job_number("job"), as_string("job_id")).alias("job_number"),
        job_status("job", default="Unknown").alias("job_status"),
        F.ifnull("address_form", F.lit("none")).alias("address_form"),
        *ARRIVAL_ORDER,
    ]
    combined = documents.select(*common_columns).union(
        snapshots.select(*common_columns)
    )
    return first_per_key(
        combined, ["job_id"], [F.col("source") != "fresh", *descending(*ARRIVAL_ORDER)]
    ).drop(*ARRIVAL_ORDER)


def restore_job_snapshots(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each job's latest snapshot into a typed document and return the job's site address.

    The documents are written to `restored_jobs`. Snapshots with invalid JSON or no job ID are quarantined.
    """
    with Run(spark, input_dir, output_dir).step("restore-snapshots") as step:
        nested_job = get_json_value("document", "$.value.jobCard.job")
        snapshots = (
            parse_json_responses(step.run.table("api_responses"), "job_snapshot")
            .withColumn(
                "document",
                F.when(is_object(nested_job), nested_job).otherwise(F.col("document")),
            )
            .withColumns(
                {
                    "job_id": as_json_integer(get_json_value("document", "$.id")),
                    "job": parse_job("$"),
                }
            )
        )
        error_reason = F.when(F.isnull("document"), "invalid_json").when(
            F.isnull("job_id"), "no_job_id"
        )
        latest_snapshots = get_latest_records(
            step.screen(mark_invalid_responses(snapshots, error_reason)), "job_id"
        ).select("job_id", *ARRIVAL_ORDER, "job")
        return (
            step.replace("restored_jobs", latest_snapshots)
            .result()
            .rows.select(
                "job_id",
                "row_id",
                job_number("job").alias("job_number"),
                site_address_format("job").alias("form"),
                format_site_address("job").alias("site_address"),
                *alias_columns(extract_site_locality("job")),
            )
        )
