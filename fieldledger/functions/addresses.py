"""Format addresses and extract the suburb and city from structured or free-text addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldledger.functions.values import (
    Record,
    Value,
    column,
    field,
    first_non_empty,
    is_blank,
    join_non_empty,
    empty_if_null,
)

_FULL_ADDRESS_FIELDS = (
    "address_1",
    "address_2",
    "address_suburb",
    "address_city",
    "address_region",
    "address_country",
    "address_postcode",
)
_SHORT_ADDRESS_FIELDS = (
    "address_1",
    "address_2",
    "address_suburb",
    "address_city",
    "address_postcode",
)


def format_full_address(contact: Record) -> Column:
    """Join all non-empty address fields with commas."""
    return join_non_empty(
        ", ", *(field(contact, name) for name in _FULL_ADDRESS_FIELDS)
    )


def format_short_address(
    contact: Record, drop_blank_second_line: bool = False
) -> Column:
    """Join the non-empty address fields with spaces, omitting region and country."""
    parts = {name: field(contact, name) for name in _SHORT_ADDRESS_FIELDS}
    if drop_blank_second_line:
        parts["address_2"] = F.when(
            ~is_blank(parts["address_2"]), column(parts["address_2"])
        )
    return join_non_empty(" ", *parts.values())


def get_address_part(address: Value, index: int) -> Column:
    """Return the trimmed comma-separated part at a zero-based index, or null if the index is out of range."""
    return F.trim(F.get(F.split(address, ","), index))


def _extract_city(address: Value) -> Column:
    """Return the first word of the third address part, dropping the postcode that usually follows the city."""
    return F.substring_index(get_address_part(address, 2), " ", 1)


def parse_locality(address: Value) -> dict[str, Column]:
    """Parse the suburb and city from 'street, suburb, city postcode'. Both are '' if there are fewer parts."""
    city = _extract_city(address)
    return {
        "suburb": F.when(city.isNull(), "").otherwise(get_address_part(address, 1)),
        "city": empty_if_null(city),
    }


def infer_locality(address: Value) -> dict[str, Column]:
    """Like `parse_locality`, but use the place in 'street, place' for both. Both are null if there is no comma."""
    suburb = get_address_part(address, 1)
    return {"suburb": suburb, "city": F.ifnull(_extract_city(address), suburb)}


def site_address_format(job: Record) -> Column:
    """Return the source format of a job's site address: 'object', 'text' or 'none'."""
    return (
        F.when(F.isnotnull(field(job, "site_address")), "object")
        .when(column(field(job, "site_address_text")) != "", "text")
        .otherwise("none")
    )


def format_site_address(job: Record, short: bool = False) -> Column:
    """Format a job's structured site address as one line, falling back to the free-text address."""
    site = field(job, "site_address")
    return F.nvl2(
        site,
        format_short_address(site) if short else format_full_address(site),
        empty_if_null(field(job, "site_address_text")),
    )


def extract_site_locality(job: Record) -> dict[str, Column]:
    """Extract the suburb and city from a job's structured site address, falling back to the free-text address."""
    site = field(job, "site_address")
    parsed_locality = parse_locality(field(job, "site_address_text"))
    return {
        name: F.nvl2(
            site, empty_if_null(field(site, f"address_{name}")), parsed_locality[name]
        )
        for name in parsed_locality
    }


def full_billing_address(customer: Record) -> Column:
    """Return the billing contact's address if it has a street or city, else the postal, else the physical address."""
    billing = field(customer, "billing_contact")
    has_street_or_city = (
        first_non_empty(field(billing, "address_1"), field(billing, "address_city"))
        != ""
    )
    postal = field(customer, "postal_address")
    fallback = F.nvl2(
        postal,
        format_full_address(postal),
        format_full_address(field(customer, "physical_address")),
    )
    return F.when(has_street_or_city, format_full_address(billing)).otherwise(fallback)


def short_billing_address(customer: Record) -> Column:
    """Return the billing contact's short address, falling back to the postal address, or '' if both are blank."""
    billing = format_short_address(field(customer, "billing_contact"))
    postal = format_short_address(field(customer, "postal_address"))
    return (
        F.when(~is_blank(billing), billing)
        .when(~is_blank(postal), postal)
        .otherwise("")
    )
