"""Column mappings for the invoices table.

The source sends invoices in four formats, and each sync uses the mapping that matches its input:

* listed: the paginated invoice lists, which accept any non-zero amount;
* canonical: discovery and the feed, which accept only positive amounts and default to a minimum of one cent;
* claim: the incremental sync, which is keyed on the public id and uses the claim amounts;
* step: the invoice step of the full sync, which is keyed on the source's numeric id.

Every `*_number` function returns null for an invoice without an identifier.
"""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldledger.functions.contacts import EMAIL_TYPES, channel_values, first_or_empty
from fieldledger.functions.times import parse_utc_date, parse_utc_date_or_default
from fieldledger.functions.values import (
    Record,
    Value,
    as_string,
    field,
    null_if_empty,
    first_nonzero,
    first_positive,
    first_non_empty,
    false_if_null,
    join_non_empty,
    money_literal,
    empty_if_null,
)

# Placeholder values for work that has not been invoiced yet.
PLACEHOLDER_PREFIX = "WO-"
READY_TO_INVOICE = "Ready to invoice"
MIN_AMOUNT = Decimal("0.01")
DAYS_UNTIL_DUE = 30


def _get_fields(record: Record, *names: str) -> list[Value]:
    return [field(record, name) for name in names]


def _status(invoice: Record, default: str) -> Column:
    return first_non_empty(field(invoice, "status"), default=default)


def _issue_date(invoice: Record) -> Column:
    return parse_utc_date(
        first_non_empty(*_get_fields(invoice, "doc_date", "created_at", "invoice_date"))
    )


def listed_number(invoice: Record = None) -> Column:
    return first_non_empty(
        *_get_fields(invoice, "invoice_number", "doc_number"), default=None
    )


def listed_amounts(invoice: Record = None) -> dict[str, Column]:
    paid, amount, total = _get_fields(invoice, "amount_paid", "amount", "total")
    return {
        "amount_paid": F.ifnull(first_nonzero(paid, amount, total), money_literal(0)),
        "total": F.ifnull(first_nonzero(total, paid, amount), money_literal(0)),
    }


def listed_columns(invoice: Record = None) -> dict[str, Column]:
    return listed_amounts(invoice) | {
        "invoice_reference": first_non_empty(
            *_get_fields(invoice, "reference", "doc_ref")
        ),
        "invoice_status": _status(invoice, "UNKNOWN"),
        "invoice_date": _issue_date(invoice),
        "credit_note": null_if_empty(field(invoice, "credit_note")),
    }


def canonical_number(invoice: Record = None) -> Column:
    return F.ifnull(
        listed_number(invoice), as_string(first_positive(field(invoice, "id")))
    )


def canonical_status(invoice: Record = None) -> Column:
    return _status(invoice, "Unknown")


def canonical_amounts(invoice: Record = None) -> dict[str, Column]:
    paid = first_positive(*_get_fields(invoice, "amount_paid", "amount"))
    billed = first_positive(
        *_get_fields(invoice, "total", "draft_claim_amount_incl_tax")
    )
    min_amount = money_literal(MIN_AMOUNT)
    return {
        "amount_paid": F.coalesce(paid, billed, min_amount),
        "total": F.coalesce(billed, paid, min_amount),
    }


def canonical_columns(invoice: Record, run_date: date) -> dict[str, Column]:
    status, is_final, is_sent = _get_fields(invoice, "status", "is_final", "is_sent")
    return {
        "invoice_reference": first_non_empty(
            *_get_fields(invoice, "reference", "doc_ref")
        ),
        "invoice_status": canonical_status(invoice),
        **canonical_amounts(invoice),
        "invoice_date": F.ifnull(_issue_date(invoice), F.lit(run_date)),
        "due_date": parse_utc_date(field(invoice, "due_date")),
        "creation_date": parse_utc_date(field(invoice, "created_at")),
        "done": false_if_null(F.lower(status) == "paid")
        | (false_if_null(is_final) & false_if_null(is_sent)),
    }


def claim_number(invoice: Record = None) -> Column:
    source_id = as_string(first_nonzero(field(invoice, "id")))
    return first_non_empty(
        *_get_fields(invoice, "public_id", "invoice_number"), source_id, default=None
    )


def claim_total(invoice: Record = None) -> Column:
    return F.ifnull(
        first_nonzero(*_get_fields(invoice, "claim_amount_incl_tax", "claim_amount")),
        money_literal(0),
    )


def claim_columns(invoice: Record) -> dict[str, Column]:
    return {
        "invoice_reference": first_non_empty(
            *_get_fields(invoice, "doc_ref", "reference")
        ),
        "amount_paid": F.ifnull(field(invoice, "paid_amount"), money_literal(0)),
        "total": claim_total(invoice),
        "invoice_status": _status(invoice, ""),
        "invoice_date": parse_utc_date(field(invoice, "created_at")),
        "due_date": parse_utc_date(field(invoice, "due_date")),
    }


def step_number(invoice: Record = None) -> Column:
    source_id = as_string(first_nonzero(*_get_fields(invoice, "id", "invoice_id")))
    return F.ifnull(source_id, null_if_empty(field(invoice, "invoice_number")))


def step_total(invoice: Record = None) -> Column:
    return F.ifnull(
        first_nonzero(*_get_fields(invoice, "total", "amount")),
        money_literal(MIN_AMOUNT),
    )


def step_columns(invoice: Record, run_date: date) -> dict[str, Column]:
    return {
        "total": step_total(invoice),
        "amount_paid": F.ifnull(field(invoice, "amount_paid"), money_literal(0)),
        "invoice_status": _status(invoice, "Unknown"),
        "invoice_date": parse_utc_date_or_default(
            first_non_empty(*_get_fields(invoice, "invoice_date", "doc_date")), run_date
        ),
        "due_date": parse_utc_date(field(invoice, "due_date")),
    }


def placeholder_columns(
    job_number: Value,
    run_date: date,
    total: Decimal = MIN_AMOUNT,
    amount_paid: Decimal = MIN_AMOUNT,
    days_until_due: int = DAYS_UNTIL_DUE,
) -> dict[str, Column]:
    """Build a job's placeholder invoice. Its number is derived from the job number, so reruns match the same row."""
    return {
        "invoice_number": F.concat(F.lit(PLACEHOLDER_PREFIX), job_number),
        "invoice_date": F.lit(run_date),
        "due_date": F.lit(run_date + timedelta(days=days_until_due)),
        "total": money_literal(total),
        "amount_paid": money_literal(amount_paid),
        "invoice_status": F.lit(READY_TO_INVOICE),
    }


def fallback_job_columns(invoice: Record = None) -> dict[str, Column]:
    """Return job columns from the invoice itself, for use when no job document is available."""
    return {
        "job_number": empty_if_null(field(invoice, "job_number")),
        "site_address": empty_if_null(field(invoice, "site_address")),
        "customer_name": first_non_empty(
            *_get_fields(invoice, "customer_name", "customer_full_name")
        ),
    }


def split_name(name: Value) -> dict[str, Column]:
    """Split a customer name into first and last name at the first space."""
    parts = F.split(name, " ", 2)
    return {"first_name": F.get(parts, 0), "last_name": empty_if_null(F.get(parts, 1))}


def payer_columns(job: Record, customer_name: Value) -> dict[str, Column]:
    """Build a job's invoice recipient columns. The label is the company, else the site contact, else the customer."""
    site_contact, main_contact, company_name = _get_fields(
        job, "site_address", "main_contact", "company_name"
    )
    first_name, last_name = _get_fields(site_contact, "first_name", "last_name")
    site_contact_name = F.concat(
        null_if_empty(first_name), F.lit(" "), null_if_empty(last_name)
    )
    return {
        "first_name": empty_if_null(first_name),
        "last_name": empty_if_null(last_name),
        "site_contact_email": first_or_empty(
            channel_values(site_contact, EMAIL_TYPES, count_empty_items=True)
        ),
        "customer_email": first_or_empty(
            channel_values(main_contact, EMAIL_TYPES, count_empty_items=True)
        ),
        "payer_label": first_non_empty(company_name, site_contact_name, customer_name),
    }


def _format_decimal(number: Column, default: str) -> Column:
    """Format a decimal without trailing zeros or a trailing decimal point, using `default` for null."""
    return F.ifnull(
        F.regexp_replace(as_string(number), r"\.0*$|(\.[0-9]*[1-9])0*$", "$1"),
        F.lit(default),
    )


def _format_line_item(item: Column) -> Column:
    description = item["description"]
    quantity = item["quantity"]
    return F.concat(
        F.when(description != "", description).otherwise("Item"),
        F.lit(": "),
        _format_decimal(F.when(quantity != 0, quantity), "1"),
        F.lit(" × $"),
        _format_decimal(item["unit_price"], "0"),
    )


def format_invoice_note(invoice: Record = None) -> Column:
    """Format the description and one line per item, such as 'Labour: 0.25 × $120'. Returns null if both are empty."""
    lines = F.array_join(
        F.transform(field(invoice, "line_items"), _format_line_item), "\n"
    )
    return null_if_empty(join_non_empty("\n\n", field(invoice, "description"), lines))
