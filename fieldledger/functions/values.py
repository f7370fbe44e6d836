"""Column helpers for handling null or empty source fields and coalescing alternatives."""

import operator
from collections.abc import Iterable, Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Column or a column name.
Value = Column | str
# A source of named fields: a struct column or its name, a mapping of names to values, or None for top-level columns.
Record = Value | Mapping[str, Value] | None

MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(28,2)"


def as_list(values: Iterable | str | int) -> list:
    """Convert an iterable to a list, or wrap a single string or integer in a one-element list."""
    return [values] if isinstance(values, str | int) else list(values)


def column(value: Value) -> Column:
    return F.col(value) if isinstance(value, str) else value


def field(record: Record, name: str) -> Value:
    if record is None:
        return name
    return f"{record}.{name}" if isinstance(record, str) else record[name]


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks, for user-defined names that contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, Value]) -> list[Column]:
    return [column(value).alias(name) for name, value in columns.items()]


def as_string(value: Value) -> Column:
    return column(value).cast("string")


def money_literal(amount: Decimal | int) -> Column:
    return F.lit(amount).cast(MONEY_TYPE)


def null_if_empty(text: Value) -> Column:
    """Replace an empty string with null."""
    # Spark moves a computed nullif argument into a separate projection, which prevents nested schema pruning.
    return (
        F.nullif(text, F.lit("")) if isinstance(text, str) else F.when(text != "", text)
    )


def empty_if_null(text: Value) -> Column:
    return F.ifnull(text, F.lit(""))


def false_if_null(condition: Value) -> Column:
    """Return the condition, treating null as false."""
    return F.ifnull(condition, F.lit(False))


def is_blank(text: Value) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return F.trim(empty_if_null(text)) == ""


def first_non_empty(*texts: Value, default: str | None = "") -> Column:
    """Return the first string that is neither null nor empty, or `default`. Values are not trimmed."""
    *leading, last = texts
    return F.coalesce(
        *map(null_if_empty, leading),
        last if default == "" else null_if_empty(last),
        F.lit(default),
    )


def first_nonzero(*numbers: Value) -> Column:
    """Return the first number that is neither null nor 0, or null if there is none."""
    return F.coalesce(*map(F.nullifzero, numbers))


def first_positive(*numbers: Value) -> Column:
    """Return the first positive number, or null if there is none."""
    return F.coalesce(*(F.when(number > 0, number) for number in map(column, numbers)))


def join_non_empty(separator: str, *texts: Value) -> Column:
    """Concatenate the non-empty strings with `separator`; return '' if there are none."""
    return F.concat_ws(separator, *map(null_if_empty, texts))


def any_of(conditions: Iterable[Column]) -> Column:
    """Check whether any condition is true. The result is never null."""
    return false_if_null(reduce(operator.or_, conditions, F.lit(False)))


def contains_any(text: Value, terms: Iterable[str]) -> Column:
    """Check whether the string contains any of the terms (case-insensitive)."""
    lowercase_text = F.lower(text)
    return any_of(lowercase_text.contains(term.lower()) for term in terms)


def parse_digits(text: Value) -> Column:
    """Parse a digits-only string as a bigint; return null for other input or on overflow."""
    return F.when(column(text).rlike(r"\A[0-9]+\z"), column(text).try_cast("bigint"))


def parse_number(text: Value, number_type: str) -> Column:
    """Parse a numeric string such as '-12.50'. Thousands separators, exponents and a leading plus yield null."""
    return F.when(
        column(text).rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"),
        column(text).try_cast(number_type),
    )


def sum_amounts(amounts: Value) -> Column:
    """Return the exact sum of an array of amounts, or null if it has no non-null elements."""
    return F.aggregate(
        amounts,
        F.lit(None).cast(MONEY_SUM_TYPE),
        lambda total, amount: F.coalesce(total + amount, total, amount).cast(
            MONEY_SUM_TYPE
        ),
    )
