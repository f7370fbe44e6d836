"""Update the customer directory from a contact list maintained outside the source system."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.job_numbers import JOB_NUMBER_PREFIX, normalize_job_number
from fieldledger.functions.values import false_if_null, alias_columns, quote_identifier
from fieldledger.operators.lookup import join_lookup_adaptive
from fieldledger.operators.staging import stage
from fieldledger.plans.contacts.customers import DIRECTORY_TABLE, customer_directory
from fieldledger.sinks.run import Run, Step
from fieldledger.sinks.targets import MASTER_LIST
from fieldledger.sources.documents import lookup_documents

# Maps each directory field to its source column in the contact list.
SOURCE_COLUMN_BY_FIELD = {
    "customer_name": "customer_name",
    "email": "billing_contact_email",
    "phone": "billing_contact_phone",
}


def _clean_contact_value(column_name: str) -> Column:
    """Return the trimmed value, or null if it is empty or a pasted job number."""
    value = F.trim(column_name)
    return F.when((value != "") & ~value.startswith(JOB_NUMBER_PREFIX), value)


def _collect_matching_names(conditions: dict[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(conditions[name], name) for name in sorted(conditions)))
    )


def apply_contact_list(
    step: Step, directory: DataFrame, contact_list: DataFrame
) -> DataFrame:
    """Write the directory with each field set to its latest valid value in the list, or unchanged if there is none.

    The list must have `record_id`, `job_number`, `last_modified` and the source columns in `SOURCE_COLUMN_BY_FIELD`.
    Records are matched to customers through their job number. Changes are appended to `customer_changes`, and
    unmatched records are written to `records_without_customer`. Returns the same output as `update_customers_from_list`.
    """
    cleaned_columns = {
        field: _clean_contact_value(name)
        for field, name in SOURCE_COLUMN_BY_FIELD.items()
    }
    cleaned_records = contact_list.select(
        "record_id", "job_number", "last_modified", *alias_columns(cleaned_columns)
    )
    details = step.run.table("job_details")
    resolved_records = lookup_documents(
        cleaned_records,
        normalize_job_number("job_number"),
        details,
        F.col("job.customer_id"),
    )
    records = stage(resolved_records.withColumnRenamed("found", "customer_id")).rows

    aggregations = {"records": F.count("*")}
    for field in SOURCE_COLUMN_BY_FIELD:
        candidate = F.struct("last_modified", "record_id", F.col(field).alias("value"))
        aggregations |= {
            field: F.max(F.when(F.isnotnull(field), candidate)),
            f"{field}_differs": F.min(field) != F.max(field),
        }
    by_customer = records.groupBy("customer_id").agg(
        F.struct(*alias_columns(aggregations)).alias("_list")
    )
    customers = stage(directory.join(by_customer, "customer_id", "left")).rows

    new_values = {
        field: F.ifnull(f"_list.{field}.value", field)
        for field in SOURCE_COLUMN_BY_FIELD
    }
    change_flags = {
        field: ~F.equal_null(field, value) for field, value in new_values.items()
    }
    updated_directory = customers.select(
        *alias_columns(
            {
                name: new_values.get(name, quote_identifier(name))
                for name in directory.columns
            }
        )
    )
    changes = [
        F.when(
            change_flags[field],
            F.struct(
                F.lit(field).alias("field"),
                F.col(field).alias("old_value"),
                new_values[field].alias("new_value"),
                F.col(f"_list.{field}.record_id").alias("record_id"),
            ),
        )
        for field in SOURCE_COLUMN_BY_FIELD
    ]
    matched_customers = customers.filter(F.isnotnull("_list")).select(
        "customer_id", F.lit(True).alias("is_stored")
    )
    unmatched_records = join_lookup_adaptive(
        records, matched_customers, "customer_id", spread_by="record_id"
    ).filter(F.isnull("is_stored"))
    changes = customers.select(
        "customer_id", F.inline(F.array_compact(F.array(*changes)))
    )
    unmatched_records = unmatched_records.select(
        "record_id", "job_number", "customer_id"
    )
    step.report(
        customers=step.replace(DIRECTORY_TABLE, updated_directory, file_format="csv"),
        changes=step.append("customer_changes", changes),
        without_customer=step.replace("records_without_customer", unmatched_records),
    )
    return customers.select(
        "customer_id",
        *alias_columns(new_values),
        F.zeroifnull("_list.records").alias("list_records"),
        _collect_matching_names(change_flags).alias("changed_fields"),
        _collect_matching_names(
            {
                field: false_if_null(f"_list.{field}_differs")
                for field in SOURCE_COLUMN_BY_FIELD
            }
        ).alias("conflicting_fields"),
    )


def update_customers_from_list(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    list_path: str | None = None,
) -> DataFrame:
    """Update the customer directory from the master list, or from the Parquet list at `list_path`.

    Existing values are never cleared. Returns each customer with the fields that changed and the fields that have
    conflicting values in the list. The directory is built first if it has not been exported yet.
    """
    with Run(spark, input_dir, output_dir).step("customers-from-list") as step:
        existing_directory = step.store.read_if_written(DIRECTORY_TABLE)
        contact_list = (
            spark.read.parquet(list_path)
            if list_path
            else step.run.table(MASTER_LIST.name)
        )
        return apply_contact_list(
            step,
            (
                customer_directory(step.run)
                if existing_directory is None
                else existing_directory
            ),
            contact_list,
        )
