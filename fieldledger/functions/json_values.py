"""JVM-native extraction of JSON values at known paths, using Spark's VARIANT type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldledger.functions.values import Value

_END_SENTINEL = "end-of-landed-body"


def parse_strict_json(text: Value) -> Column:
    """Parse a string containing exactly one JSON value; return null for any other input.

    Spark's parser stops after the first value and ignores the rest. Wrapping the input in an
    array that ends with a sentinel turns trailing content into a syntax error.

    The result is a single-row generator, so it must be a top-level expression in a projection.
    This prevents the optimizer from inlining the parse into every downstream filter.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )

    def unwrap(pair: Column) -> Column:
        return F.when(
            get_json_string(pair, "$[1]") == _END_SENTINEL, get_json_value(pair, "$[0]")
        )

    return F.explode_outer(F.transform(F.array(wrapped), unwrap))


def get_json_value(document: Value, path: str, schema: str = "variant") -> Column:
    """Extract the value at `path` and cast it to `schema`. Each field that fails the cast becomes null."""
    return F.try_variant_get(document, path, schema)


def get_json_string(document: Value, path: str) -> Column:
    return get_json_value(document, path, "string")


def is_object(value: Value) -> Column:
    return F.schema_of_variant(value).startswith("OBJECT")


def is_string(value: Value) -> Column:
    return F.schema_of_variant(value) == "STRING"


def as_json_integer(value: Value) -> Column:
    """Return a JSON integer as a bigint. Unlike a cast, this returns null for 1.5, "1" and true."""
    return F.when(
        F.schema_of_variant(value) == "BIGINT", get_json_value(value, "$", "bigint")
    )
