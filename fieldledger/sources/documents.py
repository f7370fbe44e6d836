"""Validate, deduplicate and look up job documents, the nested responses to single-job requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.job_numbers import JOB_NUMBER_PREFIX
from fieldledger.functions.values import Value, as_string, column
from fieldledger.operators.dedupe import (
    ARRIVAL_ORDER,
    descending,
    first_per_key,
    get_latest_records,
)
from fieldledger.operators.lookup import prefilter_by_ids, apply_salted_lookup
from fieldledger.operators.staging import stage

JOB = "payload.job_card.job"


def response_error() -> Column:
    """Return the reason a response has no usable job, or null if it is valid."""
    return (
        F.when(~F.equal_null("api_result", F.lit("success")), "failed")
        .when(F.isnull("payload"), "no_payload")
        .when(F.isnull(JOB), "no_job")
    )


def filter_successful(details_df: DataFrame) -> DataFrame:
    return details_df.filter(F.col("api_result") == "success")


def with_job(details_df: DataFrame) -> DataFrame:
    return details_df.withColumn("job", F.col(JOB))


def get_invalid_responses(details_df: DataFrame) -> DataFrame:
    """Return the identifiers and `problem` of each response without a usable job. Other fields are not read."""
    error_reason = response_error().alias("problem")
    return details_df.select(
        *ARRIVAL_ORDER, "job_id", "api_result", f"{JOB}.internal_id", error_reason
    ).filter(F.isnotnull("problem"))


def get_valid_documents(details_df: DataFrame) -> DataFrame:
    """Return the successful responses that contain a job, adding it as the `job` column."""
    return with_job(filter_successful(details_df).filter(F.isnotnull(JOB)))


def get_latest_documents(details_df: DataFrame) -> DataFrame:
    """Return the latest document for each `job_id`, as `job` and `payload`.

    After an outer join, check `has_document` rather than `job`, which would read every nested field.
    """
    return get_latest_records(get_valid_documents(details_df), "job_id").select(
        "job_id", "job", "payload", F.lit(True).alias("has_document")
    )


def select_from_latest_documents(details_df: DataFrame, *columns: Value) -> DataFrame:
    """Select `columns` from the latest document for each `job_id`, projecting first to reduce the shuffle size."""
    return get_latest_records(
        get_valid_documents(details_df).select("job_id", *columns, *ARRIVAL_ORDER),
        "job_id",
    ).drop(*ARRIVAL_ORDER)


def site_contact() -> Column:
    """Return a document's site contact. The source puts it at payload level when the job has no site address."""
    return F.ifnull("job.site_address", "payload.site_contact")


def job_invoices() -> Column:
    """Return a document's invoices. The source puts them at payload level when the job has no invoice list."""
    return F.ifnull("job.invoices", "payload.invoices")


def get_documents_by_digits(details_df: DataFrame) -> DataFrame:
    """Return the latest document for each job number, keyed by the number's `digits`."""
    keyed_df = get_valid_documents(details_df).withColumn(
        "digits", as_string("job.internal_job_id")
    )
    return get_latest_records(keyed_df.filter(F.isnotnull("digits")), "digits")


def _build_job_aliases(details_df: DataFrame) -> DataFrame:
    """Map every alias of a job (its number or id, with or without the prefix) to the best-matching document's `row_id`.

    An old job's id can collide with the digits of another job's number, so prefixed aliases prefer
    a match on number and unprefixed aliases prefer a match on id.
    """
    keys = {"number": as_string("job.internal_job_id"), "id": as_string("job_id")}
    alias_structs = [
        F.struct(
            F.concat(F.lit(prefix), keys[key_type]).alias("_spelling"),
            F.lit(key_type).alias("matched_by"),
            F.lit(priority).alias("preference"),
        )
        for prefix, key_types in (
            (JOB_NUMBER_PREFIX, ("number", "id")),
            ("", ("id", "number")),
        )
        for priority, key_type in enumerate(key_types)
    ]
    candidates_df = (
        get_valid_documents(details_df)
        .select(*ARRIVAL_ORDER, F.inline(F.array(*alias_structs)))
        .filter(F.isnotnull("_spelling"))
    )
    best_matches_df = first_per_key(
        candidates_df, ["_spelling"], ["preference", *descending(*ARRIVAL_ORDER)]
    )
    return best_matches_df.select("_spelling", "row_id", "matched_by")


def lookup_documents(
    df: DataFrame,
    lookup_key: Value,
    details_df: DataFrame,
    result_expr: Column,
    spread_by: str = "record_id",
) -> DataFrame:
    """Look up each record's document by job number or id and add a `found` column, which is null if none matches.

    `found` is `result_expr` evaluated on a row of `get_valid_documents`. The match type is added as `matched_by`.
    Documents are matched on their keys first, so `found` is only computed and shuffled for the matches.
    """

    def resolve_keys(keys_df: DataFrame) -> DataFrame:
        staged_matches = stage(
            keys_df.join(_build_job_aliases(details_df), "_spelling")
        )
        documents_df = prefilter_by_ids(
            get_valid_documents(details_df),
            staged_matches.rows.select("row_id").distinct(),
            "row_id",
            staged_matches.count,
        )
        return staged_matches.rows.join(
            documents_df.select("row_id", result_expr.alias("found")), "row_id"
        ).drop("row_id")

    return apply_salted_lookup(
        df.withColumn("_spelling", column(lookup_key)),
        "_spelling",
        spread_by,
        resolve_keys,
    ).drop("_spelling")
