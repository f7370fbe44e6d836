"""Parsing of the source's timestamp strings. All functions are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldledger.functions.values import Value, empty_if_null
from fieldledger.settings import SOURCE_TIMEZONE

SECONDS_PER_DAY = 86_400

_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_TIMESTAMP_PATTERN = rf"\A\d{{4}}-\d\d-\d\d(?:T{_TIME_PATTERN}(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)| {_TIME_PATTERN})?\z"


def parse_timestamp(text: Value, zone: str = SOURCE_TIMEZONE) -> Column:
    """Parse a timestamp string; return null if the format is unsupported or the date or time is invalid.

    Supported formats are `2025-06-30T21:08:05Z` (also with fractional seconds or an offset), `2025-07-01 09:08:05`
    (local time in `zone`; DST transitions use the pre-transition offset) and `2025-06-30` (midnight UTC).
    """
    length = F.octet_length(text)
    suffix = (
        F.when(length == len("yyyy-mm-dd"), "T00:00:00Z")
        .when(length == len("yyyy-mm-dd hh:mm:ss"), f" {zone}")
        .otherwise("")
    )
    return F.when(
        F.rlike(text, F.lit(_TIMESTAMP_PATTERN)),
        F.concat(text, suffix).try_cast("timestamp_ltz"),
    )


def utc_date(timestamp: Value) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def local_date(timestamp: Value, zone: str = SOURCE_TIMEZONE) -> Column:
    return utc_date(F.from_utc_timestamp(timestamp, zone))


def parse_utc_date(text: Value) -> Column:
    """Return the UTC date of a timestamp string, or null if it cannot be parsed."""
    return utc_date(parse_timestamp(text))


def parse_utc_date_or_default(text: Value, default: date) -> Column:
    """Like `parse_utc_date`, but return `default` for null or empty input. Malformed input still returns null."""
    return F.when(empty_if_null(text) == "", F.lit(default)).otherwise(
        parse_utc_date(text)
    )


def micros_between(start: Value, end: Value) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)
