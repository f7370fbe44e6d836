"""Job classification by status, type and description, mainly to determine whether a job has been billed."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldledger.functions.times import parse_timestamp
from fieldledger.functions.values import (
    Record,
    Value,
    any_of,
    column,
    contains_any,
    field,
    first_non_empty,
    false_if_null,
    empty_if_null,
)

# Status keywords, matched as case-insensitive substrings.
BILLED_TERMS = ("completed", "invoiced", "paid")
BILLING_TERMS = (
    "invoiced",
    "payment",
    "paid",
    "complete",
    "finish",
    "ready to invoice",
    "ready for invoice",
)
FINISHED_TERMS = ("complete", "invoiced", "paid")
OPEN_TERMS = ("quote sent", "active")

# Statuses that make a job billable, matched exactly.
BILLABLE_STATUSES = ("Completed", "Invoiced", "Won", "Paid")

# A search query with this prefix requires an exact match on the status that follows it.
STATUS_SEARCH_PREFIX = "status:"

# Search queries that find jobs missing from the active list.
NON_ACTIVE_SEARCHES = (
    "status:completed",
    "status:invoiced",
    "status:paid",
    "status:closed",
    "status:won",
    "status:done",
    "status:finished",
    "invoice",
    "completed",
    "archived",
)

# Hand-tuned weights for the heuristic score of how likely a job is to have invoices.
STATUS_WEIGHTS = {"invoice": 10, "paid": 8, "complete": 6, "active": 3}
JOB_TYPE_WEIGHTS = {"service": 5, "repair": 5, "maintenance": 4}
DESCRIPTION_WEIGHTS = {"invoice": 3, "payment": 3, "paid": 3, "complete": 3, "bill": 3}
NON_QUOTE_WEIGHT = 2
RECENCY_WEIGHT = 2
RECENCY_WINDOW = timedelta(days=30)

# Keywords indicating that a job is likely to have invoices, keyed by the field to search.
LIKELY_INVOICED_TERMS = {
    "job_type_name": ("service", "repair", "maintenance", "installation"),
    "status_name": ("complete", "invoice", "paid", "done"),
    "brief_description": ("invoice", "payment", "bill"),
}

# Normalized statuses of a job whose quote was rejected or is still pending.
QUOTE_REJECTED = "quote rejected"
QUOTE_UNDECIDED = ("", "to price", "quote sent")


def job_status(job: Record = None, default: str = "") -> Column:
    """Return the status from `job_status`, falling back to `status_name` and then `default`."""
    return first_non_empty(
        field(job, "job_status"), field(job, "status_name"), default=default
    )


def normalize_status(job: Record = None) -> Column:
    return F.lower(F.trim(job_status(job)))


def status_matches(status: Value, terms: Sequence[str]) -> Column:
    """Check whether the status contains any of the terms. If `terms` is empty, every status matches."""
    return contains_any(status, terms) if terms else F.lit(True)


def is_billable() -> Column:
    return false_if_null(F.col("job_status").isin(*BILLABLE_STATUSES))


def has_financial_activity() -> Column:
    positive_checks = [
        F.col(name) > 0 for name in ("total_claimed", "total_paid", "invoice_count")
    ]
    return any_of([*positive_checks, F.col("has_invoice")])


def billing_indicators() -> list[Column]:
    """Return indicators that a job summary has invoices, strongest first. List position determines the tier."""
    status = job_status()
    return [
        contains_any(status, BILLED_TERMS),
        has_financial_activity(),
        contains_any(status, ["won"]),
    ]


def build_search_predicates(
    searches: Sequence[str], status: Value, *texts: Value
) -> dict[str, Column]:
    """Build a predicate per search query: 'status:x' matches that status, and any other query matches a substring."""
    lowercase_columns = [F.lower(text) for text in (status, *texts)]

    def build_predicate(search: str) -> Column:
        if search.startswith(STATUS_SEARCH_PREFIX):
            return lowercase_columns[0] == search.removeprefix(STATUS_SEARCH_PREFIX)
        return any_of(text.contains(search) for text in lowercase_columns)

    return {search: build_predicate(search.lower()) for search in searches}


def is_likely_invoiced(job: Record) -> Column:
    indicators = [
        contains_any(field(job, name), terms)
        for name, terms in LIKELY_INVOICED_TERMS.items()
    ]
    return any_of([*indicators, ~contains_any(field(job, "job_type_name"), ["quote"])])


def invoice_score(run_time: datetime) -> Column:
    """Compute the heuristic score of a job summary; higher means more likely to have invoices."""
    job_type = F.lower(empty_if_null("job_type_name"))
    weighted_fields = (
        (F.lower(job_status()), STATUS_WEIGHTS),
        (job_type, JOB_TYPE_WEIGHTS),
        (F.lower("brief_description"), DESCRIPTION_WEIGHTS),
    )
    rules = [
        (text.contains(term), weight)
        for text, weights in weighted_fields
        for term, weight in weights.items()
    ]
    rules.append((~job_type.contains("quote"), NON_QUOTE_WEIGHT))
    rules.append(
        (
            parse_timestamp("created_at") > F.lit(run_time - RECENCY_WINDOW),
            RECENCY_WEIGHT,
        )
    )
    return sum(F.when(condition, weight).otherwise(0) for condition, weight in rules)


def is_quote_accepted(normalized_status: Value) -> Column:
    """Return true if the job is past the quote stage, false if the quote was rejected, and null while pending."""
    status = column(normalized_status)
    return F.when(~status.isin(*QUOTE_UNDECIDED), status != QUOTE_REJECTED)
