"""Column expressions for the jobs table, built from a job summary, a job document, or a merge of the two."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldledger.functions.addresses import (
    full_billing_address,
    format_site_address,
    extract_site_locality,
)
from fieldledger.functions.contacts import JOB_RULE, contact_columns, get_job_contacts
from fieldledger.functions.job_numbers import job_number
from fieldledger.functions.statuses import job_status
from fieldledger.functions.times import parse_utc_date_or_default
from fieldledger.functions.values import (
    Record,
    as_string,
    field,
    null_if_empty,
    first_non_empty,
    empty_if_null,
)

# Fields present in both job summaries and job documents.
SHARED_FIELDS = (
    "internal_id",
    "internal_job_id",
    "job_status",
    "status_name",
    "job_type_name",
    "brief_description",
    "customer_full_name",
    "customer_name",
    "created_at",
)
_DOCUMENT_FIELDS = (
    "long_description",
    "site_address",
    "main_contact",
    "billing_contact",
    "customer",
)


def merge_with_summary(job: Record) -> Record:
    """Fill a job document's null fields from the summary in the same row. A null never overwrites a value."""
    return {
        **{name: F.ifnull(as_string(field(job, name)), name) for name in SHARED_FIELDS},
        **{name: field(job, name) for name in _DOCUMENT_FIELDS},
        "site_address_text": F.ifnull(field(job, "site_address_text"), "site_address"),
    }


def customer_name(job: Record = None) -> Column:
    return first_non_empty(
        field(job, "customer_full_name"), field(job, "customer_name")
    )


def required_job_columns(job: Record = None) -> dict[str, Column]:
    """Return the columns that every job sync writes, even when their value is ''."""
    return {
        "job_number": job_number(job),
        "description": empty_if_null(field(job, "brief_description")),
        "job_type": first_non_empty(field(job, "job_type_name"), default="Unknown"),
        "job_status": job_status(job),
    }


def summary_columns(run_date: date) -> dict[str, Column]:
    """Return all job columns derived from a summary in the active job list."""
    return required_job_columns() | {
        "customer_name": customer_name(),
        "created_date": parse_utc_date_or_default("created_at", run_date),
        "site_address": empty_if_null("site_address"),
        **extract_site_locality(
            {"site_address": "site", "site_address_text": "site_address"}
        ),
    }


def core_columns(job: Record, run_date: date) -> dict[str, Column]:
    """Return the columns derived from a job document, excluding addresses and contacts."""
    nested_name = field(field(job, "customer"), "customer_full_name")
    return required_job_columns(job) | {
        "customer_name": first_non_empty(
            field(job, "customer_full_name"), field(job, "customer_name"), nested_name
        ),
        "created_date": parse_utc_date_or_default(field(job, "created_at"), run_date),
        "detailed_description": null_if_empty(field(job, "long_description")),
    }


def document_columns(
    job: Record, run_date: date, roles: tuple[str, ...] = ("site", "main", "billing")
) -> dict[str, Column]:
    """Return all columns derived from a job document, including the contacts for the given roles."""
    contacts = get_job_contacts(job)
    return core_columns(job, run_date) | {
        "site_address": format_site_address(job),
        **extract_site_locality(job),
        "billing_address": full_billing_address(field(job, "customer")),
        **contact_columns({role: contacts[role] for role in roles}, JOB_RULE),
    }
