"""Flatten nested contacts into name, email and phone columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldledger.functions.values import (
    Record,
    Value,
    column,
    field,
    false_if_null,
    join_non_empty,
    empty_if_null,
)

# `contact_type` values used by the source system.
EMAIL_TYPES = ("email",)
LANDLINE_TYPES = ("phone",)
ALL_PHONE_TYPES = ("phone", "phone_mob")


@dataclass(frozen=True)
class ContactRule:
    """Per-table settings for reducing a contact's emails and phone numbers to one value each."""

    last_email: bool
    all_phones: bool
    site_mobiles: bool
    count_empty_items: bool = False
    trim_name: bool = False

    def phone_kinds(self, role: str) -> Sequence[str]:
        return (
            ALL_PHONE_TYPES if role != "site" or self.site_mobiles else LANDLINE_TYPES
        )


JOB_RULE = ContactRule(last_email=True, all_phones=True, site_mobiles=False)
BUNDLE_RULE = ContactRule(last_email=True, all_phones=True, site_mobiles=True)
BACKFILL_RULE = ContactRule(last_email=False, all_phones=True, site_mobiles=True)
MASTER_RULE = ContactRule(
    last_email=False,
    all_phones=False,
    site_mobiles=False,
    count_empty_items=True,
    trim_name=True,
)


def get_job_contacts(job: Record) -> dict[str, Value]:
    """Return a job's own contacts keyed by role. The source stores the site contact in the site address."""
    return {
        "site": field(job, "site_address"),
        "main": field(job, "main_contact"),
        "billing": field(job, "billing_contact"),
    }


def full_name(contact: Record) -> Column:
    return join_non_empty(
        " ", field(contact, "first_name"), field(contact, "last_name")
    )


def channel_values(
    contact: Record, contact_types: Sequence[str], count_empty_items: bool = False
) -> Column:
    """Return the values of the contact items with the given types, preserving array order."""

    def should_include(item: Column) -> Column:
        matches_type = item["contact_type"].isin(*contact_types)
        return (
            matches_type
            if count_empty_items
            else matches_type & (item["contact_val"] != "")
        )

    return F.filter(field(contact, "contact_items"), should_include)["contact_val"]


def first_or_empty(values: Value) -> Column:
    return empty_if_null(F.get(values, 0))


def last_or_empty(values: Value) -> Column:
    return empty_if_null(F.try_element_at(values, F.lit(-1)))


def join_values(values: Value) -> Column:
    return empty_if_null(F.array_join(values, ", "))


def flatten_contact(role: str, contact: Record, rule: ContactRule) -> dict[str, Column]:
    """Flatten a contact into `name`, `email` and `phone` columns, using '' for missing values."""
    emails = channel_values(contact, EMAIL_TYPES, rule.count_empty_items)
    phones = channel_values(contact, rule.phone_kinds(role), rule.count_empty_items)
    return {
        "name": F.trim(full_name(contact)) if rule.trim_name else full_name(contact),
        "email": last_or_empty(emails) if rule.last_email else first_or_empty(emails),
        "phone": join_values(phones) if rule.all_phones else first_or_empty(phones),
    }


def contact_columns(
    contacts: Mapping[str, Record], rule: ContactRule
) -> dict[str, Column]:
    """Build the target tables' `<role>_contact_name`, `_email` and `_phone` columns from contacts keyed by role."""
    return {
        f"{role}_contact_{suffix}": value
        for role, contact in contacts.items()
        for suffix, value in flatten_contact(role, contact, rule).items()
    }


def has_same_contact_id(left: Value, right: Value) -> Column:
    """Compare two contacts' ids with null-safe equality. Returns null if either contact is null."""
    return F.when(
        F.isnotnull(left) & F.isnotnull(right),
        F.equal_null(field(left, "id"), field(right, "id")),
    )


def has_same_name(left: Value, right: Value) -> Column:
    """Compare two contacts' names case-insensitively, requiring a first name. Returns null if either contact is null."""

    def field_matches(name: str) -> Column:
        return F.lower(empty_if_null(field(left, name))) == F.lower(
            empty_if_null(field(right, name))
        )

    has_first_name = false_if_null(column(field(left, "first_name")) != "")
    return F.when(
        F.isnotnull(left) & F.isnotnull(right),
        has_first_name & field_matches("first_name") & field_matches("last_name"),
    )


def normalize_channel(item: Column) -> Column:
    """Normalize an email or phone item to a canonical form for matching. Returns null for any other item."""
    email = F.lower(F.trim(item["contact_val"]))
    digits = F.regexp_replace(item["contact_val"], "[^0-9]", "")
    is_email = item["contact_type"].isin(*EMAIL_TYPES) & email.contains("@")
    is_phone = item["contact_type"].isin(*ALL_PHONE_TYPES) & (F.length(digits) >= 7)
    return F.when(is_email, email).when(is_phone, digits)
