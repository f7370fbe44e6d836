"""Adding columns to stored tables, and filling the address columns that a target lacks."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldledger.functions.addresses import full_billing_address, extract_site_locality
from fieldledger.functions.job_numbers import normalize_job_number
from fieldledger.functions.values import (
    as_list,
    as_string,
    alias_columns,
    quote_identifier,
)
from fieldledger.operators.lookup import join_lookup, join_lookup_adaptive
from fieldledger.operators.merge import missing_columns
from fieldledger.operators.staging import stage
from fieldledger.sinks.run import Run, Step
from fieldledger.sinks.targets import (
    INVOICES,
    JOBS,
    MASTER_LIST,
    TargetTable,
    overwrite_target,
)
from fieldledger.sources.documents import lookup_documents, select_from_latest_documents

ADDRESS_COLUMNS = ("suburb", "city", "billing_address")


def add_columns(
    spark: SparkSession,
    input_dir: str,
    table: str,
    columns: Sequence[str],
    output_dir: str | None = None,
) -> DataFrame:
    """Add columns such as 'suburb string' to a table without rewriting any of it, and return the table.

    Only the table's schema changes, so earlier records read the new columns as null. A column that the table
    has, in any letter case, is left as it is.
    """
    run = Run(spark, input_dir, output_dir)
    with run.step(f"add-columns-{table}") as step:
        wanted = {
            field.name.lower(): field
            for field in StructType.fromDDL(", ".join(as_list(columns)))
        }
        added = [
            wanted[name] for name in missing_columns(wanted, run.table(table).columns)
        ]
        if added:
            stored = run.store.describe(table)
            schema = StructType([*StructType.fromJson(stored["schema"]), *added])
            step.point(table, stored | {"schema": schema.jsonValue()})
        step.report(added=[field.name for field in added])
    return run.table(table)


def add_missing_address_columns(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Give each target the address columns that it lacks, filled from the document of each record's job.

    Columns that a table had keep every value, and a table that lacks none is not written. Returns every record's
    three address columns, with the outcome 'filled', 'unmatched' if it names no job, or 'unchanged'.
    """
    with Run(spark, input_dir, output_dir).step("address-columns") as step:
        stored = {
            target: target.read(step.run) for target in (JOBS, INVOICES, MASTER_LIST)
        }
        missing = {
            target: missing_columns(ADDRESS_COLUMNS, rows.columns)
            for target, rows in stored.items()
        }
        step.report(
            missing_columns={target.name: names for target, names in missing.items()}
        )

        tables = {
            target: rows.withColumn("outcome", F.lit("unchanged"))
            for target, rows in stored.items()
        }
        if lacking := [target for target in stored if missing[target]]:
            numbers = reduce(
                DataFrame.union,
                (stored[target].select("job_number") for target in lacking),
            )
            addresses = _lookup_addresses_by_job_number(
                step.run.table("job_details"), numbers.distinct()
            )
            filling = [
                step.in_background(
                    _populate_columns, step, target, missing[target], addresses
                )
                for target in lacking
            ]
            tables |= {
                target: started.result()
                for target, started in zip(lacking, filling, strict=True)
            }

    shown = [
        "record_id",
        *alias_columns({name: as_string(name) for name in ADDRESS_COLUMNS}),
        "outcome",
    ]
    lines = (
        rows.select(F.lit(target.name).alias("table_name"), *shown)
        for target, rows in tables.items()
    )
    return reduce(DataFrame.union, lines)


def _lookup_addresses_by_job_number(
    details: DataFrame, numbers: DataFrame
) -> DataFrame:
    """Each typed `job_number` that names a job, with the addresses in that job's latest document as `found`."""
    resolved = lookup_documents(
        numbers,
        normalize_job_number("job_number"),
        details,
        F.col("job_id"),
        "job_number",
    )
    jobs = stage(
        resolved.select("job_number", F.col("found").alias("job_id")).dropna()
    ).rows
    addresses = extract_site_locality("job") | {
        "billing_address": full_billing_address("job.customer")
    }
    latest = select_from_latest_documents(
        details, F.struct(*alias_columns(addresses)).alias("found")
    )
    return stage(
        join_lookup(jobs, latest, "job_id", spread_by="job_number", how="inner").drop(
            "job_id"
        )
    ).rows


def _populate_columns(
    step: Step, target: TargetTable, names: list[str], addresses: DataFrame
) -> DataFrame:
    stored = target.read(step.run)
    rows = join_lookup_adaptive(stored, addresses, "job_number", spread_by="record_id")
    outcome = F.nvl2("found", F.lit("filled"), F.lit("unmatched"))
    added = {name: f"found.{name}" for name in names} | {"outcome": outcome}
    return (
        overwrite_target(
            step,
            target,
            rows.select(*map(quote_identifier, stored.columns), *alias_columns(added)),
        )
        .result()
        .rows
    )
