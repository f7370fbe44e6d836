"""Conversions between job number formats: 'NW-200123', '200123' and the search term 'nw-200123'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldledger.functions.values import (
    Record,
    Value,
    as_string,
    field,
    first_non_empty,
)

JOB_NUMBER_PREFIX = "NW-"


def job_number(job: Record = None) -> Column:
    """Return the job number used as the storage key, or '' if the source provides none."""
    return first_non_empty(
        field(job, "internal_id"), as_string(field(job, "internal_job_id"))
    )


def normalize_job_number(raw_number: Value) -> Column:
    """Trim surrounding spaces from a user-entered job number and uppercase its prefix."""
    return F.regexp_replace(
        F.trim(raw_number), f"(?i)^{JOB_NUMBER_PREFIX}", JOB_NUMBER_PREFIX
    )


def strip_prefix(number: Value, prefix: str = JOB_NUMBER_PREFIX) -> Column:
    """Remove one leading occurrence of the prefix (case-sensitive)."""
    start = F.when(F.startswith(number, F.lit(prefix)), len(prefix) + 1).otherwise(1)
    return F.substr(number, start)


def ensure_prefix(number: Value, prefix: str = JOB_NUMBER_PREFIX) -> Column:
    return F.concat(F.lit(prefix), strip_prefix(number, prefix))


def search_term(number: Value) -> Column:
    """Convert a job number to the lowercase, prefixed format that the source's search expects."""
    return ensure_prefix(F.lower(number), JOB_NUMBER_PREFIX.lower())


def job_number_sort_key(number: Value) -> Column:
    """Return an integer sort key, or 0 unless the number is 1 to 18 digits with an optional prefix."""
    digits = F.regexp_extract(
        number, rf"\A(?:{JOB_NUMBER_PREFIX})?([0-9]{{1,18}})\z", 1
    )
    return F.zeroifnull(digits.try_cast("bigint"))
