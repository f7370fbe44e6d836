"""Python-based JSON parsing for input that exceeds Spark's limits on nesting depth and key or value length."""

import json
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from decimal import Decimal
from json.scanner import py_make_scanner
from typing import Any

from pyspark.sql import Column
from pyspark.sql.variant_utils import VariantBuilder

from fieldledger.functions.per_text import apply_text_udf
from fieldledger.functions.values import Value

NODE_SCHEMA = "struct<parent: int, depth: int, key: string, place: int, type: string, value: string, first: int, size: int>"

# Maximum size and numeric precision of a VARIANT value.
MAX_VARIANT_BYTES = 128 << 20
MAX_VARIANT_DIGITS = 38
# Spark traverses a VARIANT recursively, so subtrees rooted at this depth are stored as JSON strings.
MAX_VARIANT_DEPTH = 200


class RawNumber(str):
    """A JSON number kept as its source string, so that numbers of any length can be parsed."""

    @property
    def is_integer(self) -> bool:
        return self.lstrip("-").isdigit()


_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    RawNumber: "number",
    bool: "boolean",
    type(None): "null",
}


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


@contextmanager
def _raised_recursion_limit(text: str) -> Iterator[None]:
    """Temporarily raise the recursion limit to fit `text`. Safe because pure-Python calls do not use the C stack."""
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(
        min(original_limit + 2 * (text.count("{") + text.count("[")), 2**31 - 1)
    )
    try:
        yield
    finally:
        sys.setrecursionlimit(original_limit)


def load_strict_json(text: str, number: type = Decimal) -> Any:
    """Parse standard JSON of any depth, or raise ValueError. Duplicate keys keep their last value."""
    decoder = json.JSONDecoder(
        parse_float=number, parse_int=number, parse_constant=_reject_constant
    )
    try:
        return decoder.decode(text)
    except RecursionError:
        decoder.scan_once = py_make_scanner(decoder)
        with _raised_recursion_limit(text):
            return decoder.decode(text)


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON allows but UTF-8 cannot encode."""
    return text if text.isascii() else text.encode(errors="replace").decode()


def _flatten(text: str | None) -> list[tuple] | None:
    try:
        queue = [(None, 0, None, None, load_strict_json(text or "", RawNumber))]
    except ValueError:
        return None
    nodes = []
    for node_index, (parent, depth, key, array_index, value) in enumerate(queue):
        json_type = _JSON_TYPE_NAMES[type(value)]
        first_child = len(queue)
        if json_type == "object":
            queue += [
                (node_index, depth + 1, _sanitize_surrogates(name), None, child)
                for name, child in value.items()
            ]
        elif json_type == "array":
            queue += [
                (node_index, depth + 1, None, index, child)
                for index, child in enumerate(value)
            ]
        scalar = (
            _sanitize_surrogates(value)
            if isinstance(value, str)
            else json.dumps(value) if json_type == "boolean" else None
        )
        nodes.append(
            (
                parent,
                depth,
                key,
                array_index,
                json_type,
                scalar,
                first_child,
                len(queue) - first_child,
            )
        )
    return nodes


def flatten_json(body: Value) -> Column:
    """Flatten a JSON string into an array of nodes in breadth-first order, or return null if the JSON is invalid.

    Each node has its `parent` index, its `depth`, its object `key` or array index (`place`), its `type` and, for
    scalars, its `value` as a string. Its children are the `size` consecutive nodes starting at index `first`.
    """
    return apply_text_udf(_flatten, body, f"array<{NODE_SCHEMA}>")


def _serialize_for_variant(value: Any, depth: int, parts: list[str]) -> None:
    if isinstance(value, RawNumber):
        parts.append(
            f'"{value}"'
            if value.is_integer and len(value.lstrip("-")) > MAX_VARIANT_DIGITS
            else value
        )
    elif not isinstance(value, dict | list):
        parts.append(
            json.dumps(_sanitize_surrogates(value) if isinstance(value, str) else value)
        )
    else:
        start = len(parts)
        is_object = isinstance(value, dict)
        parts.append("{" if is_object else "[")
        for index, item in enumerate(value):
            parts.append(
                "," * bool(index)
                + (f"{json.dumps(_sanitize_surrogates(item))}:" if is_object else "")
            )
            _serialize_for_variant(value[item] if is_object else item, depth + 1, parts)
        parts.append("}" if is_object else "]")
        if depth == MAX_VARIANT_DEPTH:
            parts[start:] = [json.dumps("".join(parts[start:]))]


class _LargeVariantBuilder(VariantBuilder):
    """VariantBuilder with 4-byte offsets. The format allows them, but PySpark's builder is limited to 3 bytes."""

    def _get_integer_size(self, value: int) -> int:
        return max((value.bit_length() + 7) // 8, 1)


def _to_variant(text: str | None) -> dict | None:
    if not text:
        return None
    parts = []
    try:
        with _raised_recursion_limit(text):
            _serialize_for_variant(load_strict_json(text, RawNumber), 0, parts)
        value, metadata = _LargeVariantBuilder(MAX_VARIANT_BYTES).build("".join(parts))
    except ValueError:
        return None
    return {"value": value, "metadata": metadata}


def parse_json_fallback(body: Value) -> Column:
    """Parse JSON that Spark's parser rejects into a VARIANT; null if it is invalid or exceeds `MAX_VARIANT_BYTES`.

    Spark's parser rejects duplicate keys, deep nesting, and very long keys, strings and numbers. Integers that
    exceed VARIANT precision are stored as numeric strings.
    """
    return apply_text_udf(_to_variant, body, "variant")
